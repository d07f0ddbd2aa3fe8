"""Test boundary conditions and ties that random data rarely hits, using hand-computed results."""

from datetime import date, datetime, timedelta
from functools import cache
from itertools import product

import pytest

from beatbook.operators import history, patrol, polygons, quality, trends
from tests import builders
from tests.builders import collect_tuples


def make_daily_reports(spark, counts: list[int]):
    days = (
        date(2016, 1, 1) + timedelta(n)
        for n, count in enumerate(counts)
        for _ in range(count)
    )
    return builders.reports(
        spark, [{"date_text": f"{day:%m/%d/%Y}"} for day in days], district="PARK"
    )


def make_monthly_reports(spark, counts: list[int]):
    """Build zone reports for consecutive months, plus one in a final month that trends exclude."""
    months = (n for n, count in enumerate([*counts, 1], 1) for _ in range(count))
    rows = [{"date_text": f"{month:02d}/15/2016"} for month in months]
    return builders.reports(spark, rows, district="PARK", category="A", zone_flag_a="1")


@pytest.mark.parametrize(
    ("last_day", "spikes"), [(5, []), (6, [("PARK", date(2016, 1, 29), 6, 2, 1)])]
)
def test_spike_must_exceed_three_standard_deviations(spark, last_day, spikes):
    assert (
        collect_tuples(
            trends.daily_spikes(make_daily_reports(spark, [1, 3] * 14 + [last_day]))
        )
        == spikes
    )


def test_spike_after_four_empty_weeks_has_a_baseline_of_zero(spark):
    spikes = trends.daily_spikes(make_daily_reports(spark, [9] + [0] * 28 + [3]))
    assert collect_tuples(spikes) == [("PARK", date(2016, 1, 30), 3, 0, 0)]


@pytest.mark.parametrize(
    ("counts", "slope"), [([4], None), ([3, 0, 3], 0), ([1, 3, 5], 2)]
)
def test_slope_of_short_series(spark, counts, slope):
    assert collect_tuples(
        trends.category_trend_slopes(make_monthly_reports(spark, counts))
    ) == [("PARK", "A", sum(counts), slope)]


@pytest.mark.parametrize(
    ("counts", "breaks"),
    [
        ([5], []),
        ([2, 2, 2, 2], [("A", date(2016, 2, 1), 2, 2)]),
        ([3, 0, 0, 3], [("A", date(2016, 2, 1), 3, 1)]),
        ([1, 1, 1, 7, 9], [("A", date(2016, 4, 1), 1, 8)]),
    ],
)
def test_trend_break_ties_resolve_to_earliest_month(spark, counts, breaks):
    assert (
        collect_tuples(trends.zone_trend_breaks(make_monthly_reports(spark, counts)))
        == breaks
    )


def test_trends_handle_full_date_range(spark):
    rows = [
        {"date_text": text}
        for text in ("01/01/0001", "11/30/9999", "11/30/9999", "12/31/9999")
    ]
    reports = builders.reports(
        spark, rows, district="PARK", category="A", zone_flag_b="1"
    )
    assert collect_tuples(trends.zone_trend_breaks(reports)) == [
        ("A", date(9999, 11, 1), 1 / 119_986, 2)
    ]
    assert trends.category_trend_slopes(reports).first().slope == pytest.approx(
        6 / 119_987 / 119_988
    )


def test_no_officers_are_allocated_without_incidents(spark):
    districts = builders.make_dataframe(
        spark, "police_districts", [{"district": "PARK", "officers": 5}]
    )
    allocation = patrol.patrol_allocation(
        builders.reports(spark, [{"district": "PARK"}]), districts
    )
    assert sorted(collect_tuples(allocation)) == [
        ("PARK", start, 0, 0) for start in (0, 8, 16)
    ]


def test_peak_window_crosses_midnight_and_may_start_in_an_empty_hour(spark):
    rows = [{"time_text": text} for text in ("23:10", "00:10", "12:00")]
    windows = patrol.peak_patrol_windows(
        builders.reports(spark, rows, district="PARK", category="A")
    )
    assert collect_tuples(windows) == [("PARK", "A", 21, 2, 3, 2 / 3)]


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("labels", [["AÉ🚲AÉ", "🚲🚲AAÉÉ", "ÉAÉ"], [""], ["A", "É🚲"]])
def test_category_cleanup_maps_short_strings_to_nearest_label_by_edit_distance(
    spark, labels
):
    raw_categories = [
        "".join(chars) for n in range(8) for chars in product("AÉ🚲", repeat=n)
    ]
    reports = builders.reports(
        spark, [{"category": category} for category in raw_categories]
    )
    code_list = builders.make_dataframe(
        spark, "offense_categories", [{"category": label} for label in labels]
    )
    mapped = quality.category_cleanup(reports, code_list).collect()
    assert len(mapped) == len(raw_categories)
    for row in mapped:
        nearest = min((edits(row.raw_category, label), label) for label in labels)
        assert (row.edit_distance, row.category) == (
            nearest if nearest[0] <= 2 else (None, None)
        )


def test_zone_join_includes_boundary_and_excludes_points_one_metre_outside(spark):
    diamond = builders.make_ring((1000, 0), (0, 1000), (-1000, 0), (0, -1000))
    zones = builders.make_dataframe(
        spark, "watch_zones", [{"zone_id": 1, "ring": diamond}]
    )
    coords = [
        -1001,
        -1000,
        -873,
        -872,
        -128,
        -1,
        0,
        1,
        127,
        128,
        872,
        873,
        999,
        1000,
        1001,
    ]
    points = set(product(coords, repeat=2))
    matched_df = polygons.join_zones(
        builders.reports(spark, [{"x_m": x, "y_m": y} for x, y in points]), zones
    )
    expected = [(x, y) for x, y in points if 0 < abs(x) + abs(y) <= 1000]
    assert sorted(collect_tuples(matched_df.select("x_m", "y_m"))) == sorted(expected)


def test_history_supports_point_in_time_queries(spark):
    def make_timestamp(day: int) -> datetime:
        return datetime(2016, 3, day, 2, 30)

    changes = [
        {"changed_at": make_timestamp(13), "resolution": "ARREST, CITED"},
        {"changed_at": make_timestamp(13), "resolution": "ARREST, BOOKED"},
        {"changed_at": make_timestamp(20), "change_kind": "delete"},
    ]
    versions = history.resolution_history(
        builders.reports(
            spark, [{"resolution": "NONE", "filed_at": make_timestamp(10)}]
        ),
        builders.make_updates(spark, changes, report_id=1),
    )
    snapshots = [
        collect_tuples(history.resolutions_as_of(versions, make_timestamp(day)))
        for day in (9, 10, 13, 20)
    ]
    assert snapshots == [[], [(1, "NONE")], [(1, "ARREST, BOOKED")], []]
