"""Tests for the analyses, using small synthetic datasets with hand-computed results."""

from datetime import date, datetime

from pytest import approx

from beatbook.models.nowcast import recent_count_nowcast
from beatbook.operators import (
    addresses,
    cases,
    cube,
    districts,
    history,
    hotspots,
    near_repeats,
    patrol,
    quality,
    resolutions,
    trends,
    zones,
)
from beatbook.sources.tables import with_study_keys
from tests import builders

BOOKED, CITED = "ARREST, BOOKED", "ARREST, CITED"


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def reports(spark, columns: str, *rows: tuple, **defaults):
    """Build a reports DataFrame with ``columns``. An optional ``n`` column repeats each row."""
    records = [
        row for row in rows_to_dicts(columns, *rows) for _ in range(row.pop("n", 1))
    ]
    return with_study_keys(builders.reports(spark, records, **defaults))


def make_code_list(spark, *rows: tuple):
    category_rows = rows_to_dicts("category offense_group severity", *rows)
    return builders.make_dataframe(spark, "offense_categories", category_rows)


def assert_rows(result, *expected: tuple) -> None:
    approx_rows = [
        tuple(approx(v) if isinstance(v, float) else v for v in row) for row in expected
    ]
    actual = builders.collect_tuples(result)
    assert len(actual) == len(expected), actual
    assert all(row in actual for row in approx_rows), actual


def test_resolution_flow(spark):
    df = reports(spark, "resolution n", ("NONE", 3), filed_at=datetime(2016, 1, 5))
    changes = rows_to_dicts(
        "report_id change_kind resolution changed_at",
        (1, "upsert", CITED, datetime(2016, 1, 20)),
        (2, "delete", None, datetime(2016, 3, 1)),
        (3, "upsert", "NONE", datetime(2016, 4, 1)),
    )
    history_df = history.resolution_history(df, builders.make_updates(spark, changes))
    assert_rows(
        history.resolution_flow(history_df),
        ("NONE", date(2016, 1, 1), 3, 1, 2),
        ("NONE", date(2016, 3, 1), 0, 1, 1),
        (CITED, date(2016, 1, 1), 1, 0, 1),
    )


def test_time_to_resolution(spark):
    counts = [("A", "NONE", 4), ("B", "NONE", 1), ("C", CITED, 1)]
    df = reports(spark, "category resolution n", *counts)
    changes = rows_to_dicts(
        "report_id changed_at",
        (1, datetime(2016, 1, 2, 23)),
        (1, datetime(2016, 1, 9)),
        (2, datetime(2016, 1, 4)),
        (3, datetime(2016, 1, 11)),
        (4, datetime(2015, 12, 31)),
    )
    result = history.time_to_resolution(
        df, builders.make_updates(spark, changes, resolution=CITED)
    )
    assert_rows(result, ("A", 4, 3, 3, 10), ("B", 1, 0, None, None))


def test_zone_displacement(spark):
    def make_year_rows(year: str, *counts: tuple) -> list[tuple]:
        return [(f"01/01/{year}", *row) for row in counts]

    before = make_year_rows("2015", (10, "1", 6), (210, None, 1), (900, None, 4))
    after = make_year_rows("2016", (10, "1", 2), (210, None, 4), (900, None, 4))
    df = reports(
        spark, "date_text x_m zone_flag_a n", *before, *after, category="A", y_m=10
    )
    assert_rows(
        zones.zone_displacement(df),
        ("A", 2015, 6, 1, 4, None, None, None),
        ("A", 2016, 2, 4, 4, -1.0, 0.75, -0.75),
    )


def test_zone_versus_city(spark):
    counts = [("A", "1", 3), ("A", "0", 1), ("B", "1", 1), ("B", None, 5)]
    df = reports(spark, "category zone_flag_b n", *counts, date_text="2016")
    result = zones.zone_versus_city(df)
    assert_rows(
        result, ("2016", "A", 4, 3, 0.75, 1.875), ("2016", "B", 6, 1, 1 / 6, 5 / 12)
    )


def test_zone_boundary_comparison(spark):
    flags = [
        ("P", "1", "1.0", 3),
        ("P", "01", "x", 1),
        ("P", None, " 1", 2),
        ("Q", "2", None, 5),
    ]
    df = reports(spark, "district zone_flag_a zone_flag_b n", *flags)
    result = zones.zone_boundary_comparison(df)
    assert_rows(result, (None, "P", 3, 1, 2, 0, 0.5), (None, "Q", 0, 0, 0, 5, None))


def test_visitor_advisory(spark):
    categories_df = make_code_list(
        spark, ("ROB", "violent", 9), ("STEAL", "property", None), ("BET", "vice", 5)
    )
    counts = [("ROB", "22:00", 1), ("STEAL", "23:59", 3)]
    counts += [("STEAL", "09:00", 4), ("BET", "09:00", 7)]
    df = reports(spark, "category time_text n", *counts, district="P")
    assert_rows(
        districts.visitor_advisory(
            df, builders.make_districts(spark, "P"), categories_df
        ),
        ("P", 9, "STEAL", 4, 4, 2.0),
        ("P", 21, "ROB", 4, 12, 6.0),
    )


def test_district_hour_comparison(spark):
    counts = [("P", "01:00", 2), ("Q", "01:30", 2), ("R", "01:59", 1)]
    counts += [("P", "02:00", 6), ("NA", "01:00", 9)]
    assert_rows(
        districts.district_hour_comparison(
            reports(spark, "district time_text n", *counts)
        ),
        ("P", 1, 2, 0.25, 0.4, 1),
        ("Q", 1, 2, 1.0, 0.4, 1),
        ("R", 1, 1, 1.0, 0.2, 3),
        ("P", 2, 6, 0.75, 1.0, 1),
    )


def test_district_category_lift(spark):
    counts = [("P", "A", 3), ("P", "B", 1), ("Q", "B", 4), ("Q", None, 5)]
    df = reports(spark, "district category n", *counts)
    assert_rows(
        districts.district_category_lift(df),
        ("P", "A", 3, 1.5, 2.0),
        ("P", "B", 1, 2.5, 0.4),
        ("Q", "B", 4, 2.5, 1.6),
    )


def test_district_safety_grades(spark):
    district_rows = rows_to_dicts(
        "district residents", ("P", 500), ("Q", 4000), ("R", 10), ("S", 0)
    )
    df = reports(
        spark, "district n", ("P", 1), ("Q", 2), ("S", 3), date_text="01/01/2016"
    )
    assert_rows(
        districts.district_safety_grades(
            df, builders.make_dataframe(spark, "police_districts", district_rows)
        ),
        (2016, "R", 0, 0.0, 1, "A"),
        (2016, "Q", 2, 0.5, 2, "B"),
        (2016, "P", 1, 2.0, 3, "D"),
    )


def test_arrest_rates_by_year(spark):
    counts = [
        ("01/01/2014", BOOKED, 1),
        ("01/01/2014", "NONE", 2),
        ("01/01/2014", None, 1),
    ]
    counts += [("01/01/2015", CITED, 1), ("01/01/2017", "NONE", 1)]
    df = reports(spark, "date_text resolution n", *counts, category="A")
    assert_rows(
        resolutions.arrest_rates_by_year(df),
        ("A", 2014, 4, 0.25, 0.5, None),
        ("A", 2015, 1, 1.0, 0.0, 0.25),
        ("A", 2017, 1, 0.0, 1.0, None),
    )


def test_adjusted_arrest_ratio(spark):
    counts = [("P", "EASY", BOOKED, 3), ("P", "HARD", "NONE", 1)]
    counts += [("Q", "HARD", CITED, 1), ("Q", "HARD", None, 2)]
    df = reports(
        spark, "district category resolution n", *counts, date_text="01/01/2016"
    )
    result = resolutions.adjusted_arrest_ratio(df)
    assert_rows(
        result, ("P", 2016, 4, 3, 3.25, 12 / 13), ("Q", 2016, 3, 1, 0.75, 4 / 3)
    )


def test_case_rollup(spark):
    early = datetime(2016, 1, 1)
    late = datetime(2016, 1, 2)
    offenses = [
        (7, None, CITED, early),
        (7, "MINOR", None, late),
        (7, "GRAVE", None, late),
    ]
    offenses += [(7, "GRAVE", None, late), (8, "UNLISTED", "NONE", late)]
    offenses += [(None, "GRAVE", None, late)]
    df = reports(spark, "case_no category resolution filed_at", *offenses)
    categories_df = make_code_list(spark, ("MINOR", None, 1), ("GRAVE", None, 9))
    result = cases.case_rollup(df.union(df), categories_df)
    assert_rows(
        result,
        (7, 4, 2, 3, "GRAVE", True, early),
        (8, 1, 1, 5, "UNLISTED", False, late),
    )


def test_category_pairs(spark):
    case_categories = ["AAB", "ABC", "A", "D"]
    offenses = [
        (case_no, category)
        for case_no, categories in enumerate(case_categories)
        for category in categories
    ]
    assert_rows(
        cases.category_pairs(reports(spark, "case_no category", *offenses)),
        ("A", "B", 2, 3, 2, 4 / 3),
        ("A", "C", 1, 3, 1, 4 / 3),
        ("B", "C", 1, 2, 1, 2.0),
    )


def test_incident_cube(spark):
    offenses = [(1, "P", "A", BOOKED), (1, "P", "B", "NONE")]
    offenses += [(2, None, "A", "NONE"), (None, "P", "A", None)]
    df = reports(spark, "case_no district category resolution", *offenses)
    assert_rows(
        cube.incident_cube(df, ["district", "category"]),
        ("", None, None, 4, 1, 2, 2),
        ("district", "P", None, 3, 1, 1, 1),
        ("district", None, None, 1, 0, 1, 1),
        ("category", None, "A", 3, 1, 1, 2),
        ("category", None, "B", 1, 0, 1, 1),
        ("district,category", "P", "A", 2, 1, 0, 1),
        ("district,category", "P", "B", 1, 0, 1, 1),
        ("district,category", None, "A", 1, 0, 1, 1),
    )


def test_column_profile(spark):
    df = reports(spark, "category n", (None, 3), ("", 1), ("B", 2), ("A🚲🚲", 2))
    assert_rows(
        quality.column_profile(df, ["category", "district"]),
        ("category", 8, 3, 1, 3, 3, "A🚲🚲", 2),
        ("district", 8, 8, 0, 0, None, None, None),
    )


def test_double_entries(spark):
    entries = [(7, "Shoved", 3), (7, " SHOVED ", 2), (7, "shoved", 2)]
    entries += [(7, "SHOVED!", 1), (8, "SHOVED", 1)]
    rows = (
        (case_no, description, datetime(2016, 1, day))
        for case_no, description, day in entries
    )
    df = reports(spark, "case_no descript filed_at", *rows)
    assert_rows(quality.double_entries(df), (1, 7, 2, 3), (3, 7, 2, 3))


def test_year_to_date_change(spark):
    counts = [
        ("03/10/2015", 4),
        ("03/11/2015", 9),
        ("01/01/2016", 4),
        ("03/10/2016", 1),
    ]
    result = trends.year_to_date_change(
        reports(spark, "date_text n", *counts, category="A")
    )
    assert_rows(result, ("A", 2015, 4, 0, None), ("A", 2016, 5, 4, 0.25))


def test_daily_moving_average(spark):
    df = reports(
        spark, "date_text n", ("02/28/2016", 4), ("03/01/2016", 2), district="P"
    )
    assert_rows(
        trends.daily_moving_average(
            df, builders.make_districts(spark, "P"), spans=(2, 7)
        ),
        ("P", date(2016, 2, 28), 4, 4.0, 4.0),
        ("P", date(2016, 2, 29), 0, 2.0, 2.0),
        ("P", date(2016, 3, 1), 2, 1.0, 2.0),
    )


def test_weekday_hour_matrix(spark):
    counts = [
        ("01/04/2016", "05:10", 2),
        ("01/10/2016", "05:59", 1),
        ("01/10/2016", "5:00", 4),
    ]
    df = reports(spark, "date_text time_text n", *counts, district="P")
    result = patrol.weekday_hour_matrix(df)
    zero_count_rows = [("P", hour, *[0] * 8) for hour in range(24) if hour != 5]
    assert_rows(result, ("P", 5, 2, 0, 0, 0, 0, 0, 1, 3), *zero_count_rows)


def test_repeat_addresses(spark):
    counts = [("X", "B", 2), ("X", "A", 2), ("Y", None, 2), ("Z", "A", 2), ("", "A", 9)]
    df = reports(spark, "address category n", *counts, district="P")
    result = addresses.repeat_addresses(df, k=2)
    assert_rows(result, ("P", "X", 4, 1, 0.5, "A"), ("P", "Y", 2, 2, 0.75, None))


def test_address_history(spark):
    times = [("01/01/2016", "10:00")] * 2 + [
        ("01/31/2016", "10:00"),
        ("01/31/2016", "10:01"),
    ]
    assert_rows(
        addresses.address_history(
            reports(spark, "date_text time_text", *times, address="X")
        ),
        (1, "X", datetime(2016, 1, 1, 10), None, 0),
        (2, "X", datetime(2016, 1, 1, 10), None, 0),
        (3, "X", datetime(2016, 1, 31, 10), 43_200, 2),
        (4, "X", datetime(2016, 1, 31, 10, 1), 1, 1),
    )


def test_hotspot_grid(spark):
    counts = [(-1, -1, 2), (0, 199, 1), (400, 5, 2)]
    df = reports(spark, "x_m y_m n", *counts, date_text="01/01/2016")
    result = hotspots.hotspot_grid(df)
    assert_rows(
        result, (2016, -1, -1, 2, 3, 1), (2016, 0, 0, 1, 3, 1), (2016, 2, 0, 2, 2, 3)
    )


def test_hotspot_regions(spark):
    low_count_cells = [(200 * n, 5000, 1) for n in range(7)]
    df = reports(
        spark, "x_m y_m n", (1, 201, 8), (201, 1, 6), (601, 1, 9), *low_count_cells
    )
    result = hotspots.hotspot_regions(df)
    assert_rows(
        result, (0, 1, 8, 0, 1, 2, 14), (1, 0, 6, 0, 1, 2, 14), (3, 0, 9, 3, 0, 1, 9)
    )


def test_near_repeat_chains(spark):
    events = [
        ("A", 1, 1),
        ("A", 399, 3),
        ("A", 400, 5),
        ("A", 400, 8),
        ("B", 1, 1),
        ("A", 800, 5),
    ]
    rows = ((category, x, f"01/0{day}/2016") for category, x, day in events)
    df = reports(spark, "category x_m date_text", *rows, y_m=1)
    assert_rows(
        hotspots.near_repeat_chains(df), (1, "A", 1, 3), (2, "A", 1, 3), (3, "A", 1, 3)
    )


def test_near_repeat_risk(spark):
    events = [
        ("A", 1, "01/01/2016", 3),
        ("A", 1, "01/09/2016", 1),
        ("A", 900, "01/09/2016", 1),
    ]
    df = reports(
        spark, "category x_m date_text n", *events, ("B", 1, "01/01/2016", 1), y_m=1
    )
    assert_rows(
        near_repeats.near_repeat_risk(df.union(df), far_cells=1, far_days=1),
        ("A", 0, 0, 3, 2.4, 1.25),
        ("A", 0, 1, 3, 3.6, 5 / 6),
        ("A", 1, 0, 1, 1.6, 0.625),
        ("A", 1, 1, 3, 2.4, 1.25),
    )


def test_recent_count_nowcast(spark):
    filings = [(1, 1, 2), (1, 2, 1), (1, 4, 1), (9, 9, 1), (9, 10, 2)]
    filings += [(10, 9, 3), (10, 11, 4), (11, 9, 1)]
    counts = (
        (f"01/{day:02d}/2016", datetime(2016, 1, filed_day, 23), n)
        for day, filed_day, n in filings
    )
    df = reports(spark, "date_text filed_at n", *counts)
    # Of the six reports with a filing lag of at most one day, three have a shorter lag;
    # of the four with a lag of at most three days, three have a shorter lag.
    assert_rows(
        recent_count_nowcast(df, date(2016, 1, 10), days=4),
        (None, date(2016, 1, 10), 3, 0.375, 8.0, 7),
        (None, date(2016, 1, 9), 3, 0.75, 4.0, 3),
        (None, date(2016, 1, 8), 0, 0.75, 0.0, 0),
        (None, date(2016, 1, 7), 0, 1.0, 0.0, 0),
    )
