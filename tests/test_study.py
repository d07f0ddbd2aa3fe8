"""Tests for the study's analyses, using sixteen synthetic records with hand-computed results."""

import pytest

from beatbook.operators import districts, outputs, resolutions, volume, zones
from beatbook.sources.exports import normalize, read_raw
from beatbook.sources.views import run_sql
from tests import builders
from tests.builders import collect_tuples

EXPORT_CSV = """\
Category,Date,Time,PdDistrict,Resolution,Central Market/Tenderloin Boundary 2 2,\
Central Market/Tenderloin Boundary Polygon - Updated 2 2
ASSAULT,12/15/2015,12:00,SOUTHERN,NONE,1,
ASSAULT,12/15/2016,12:30,SOUTHERN,NONE,,1
ASSAULT,12/15/2017,18:05,MISSION,NONE,,
ASSAULT,01/10/2015,18:10,MISSION,"ARREST, BOOKED",1,1
ASSAULT,01/11/2015,00:00,NORTHERN,"ARREST, BOOKED",0,0
ASSAULT,01/05/2018,23:59,NORTHERN,UNFOUNDED,,
ASSAULT,01/06/2018,12:15,PARK,UNFOUNDED,,
ASSAULT,01/07/2018,09:00,NA,"ARREST, CITED",0,
LARCENY/THEFT,12/15/2015,12:10,SOUTHERN,NONE,1,
LARCENY/THEFT,12/15/2015,12:45,SOUTHERN,NONE,1,
LARCENY/THEFT,12/15/2016,18:00,SOUTHERN,NONE,,
LARCENY/THEFT,12/15/2014,18:20,MISSION,"ARREST, CITED",,1
DRUG/NARCOTIC,02/29/2016,12:05,SOUTHERN,"ARREST, BOOKED",1,
DRUG/NARCOTIC,03/13/2016,02:30,MISSION,"ARREST, CITED",,1
VANDALISM,10/31/2017,22:00,,,,
,10/31/2017,22:30,NORTHERN,NONE,,
"""

THEFT, DRUG = "LARCENY/THEFT", "DRUG/NARCOTIC"


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("export") / "export.csv"
    path.write_text(EXPORT_CSV)
    return read_raw(spark, str(path))


@pytest.fixture(scope="module")
def incidents(raw):
    return normalize(raw).repartition(3)


def test_category_counts_sort_null_category_last_in_ties(incidents):
    expected = [("ASSAULT", 8), (THEFT, 4), (DRUG, 2), ("VANDALISM", 1), (None, 1)]
    assert collect_tuples(volume.category_counts(incidents)) == expected


def test_unknown_districts_are_excluded_by_default(incidents):
    known_counts = [("SOUTHERN", 6), ("MISSION", 4), ("NORTHERN", 3), ("PARK", 1)]
    assert collect_tuples(districts.district_counts(incidents)) == known_counts
    assert collect_tuples(districts.busiest_districts(incidents)) == known_counts[:3]
    all_counts = [*known_counts[:3], ("NA", 1), ("PARK", 1), (None, 1)]
    assert (
        collect_tuples(districts.district_counts(incidents, unknown=None)) == all_counts
    )


def test_monthly_counts_filter_by_year(incidents):
    assert collect_tuples(volume.monthly_counts(incidents, years=[2014, 2017])) == [
        ("2014", "12", "2014-12", 1),
        ("2017", "10", "2017-10", 2),
        ("2017", "12", "2017-12", 1),
    ]


def test_seasonality_averages_over_years_with_data_and_rounds_half_up(incidents):
    assert collect_tuples(volume.month_seasonality(incidents)) == [
        ("01", 5, 2, 3.0),
        ("02", 1, 1, 1.0),
        ("03", 1, 1, 1.0),
        ("10", 2, 1, 2.0),
        ("12", 6, 3, 2.0),
    ]


def test_hourly_counts_default_to_study_dates(incidents):
    assert collect_tuples(volume.hourly_totals(incidents)) == [("12", 4), ("18", 2)]
    assert collect_tuples(volume.hourly_category_counts(incidents)) == [
        ("12", "ASSAULT", 2),
        ("12", THEFT, 2),
        ("18", "ASSAULT", 1),
        ("18", THEFT, 1),
    ]


def test_selected_dates_sort_chronologically_not_lexicographically(incidents):
    counts_df = volume.hourly_counts_by_date(
        incidents, dates=["01/05/2018", "12/15/2015"]
    )
    assert collect_tuples(counts_df) == [
        ("12", "12/15/2015", 3),
        ("23", "01/05/2018", 1),
    ]


def test_profile_covers_busiest_districts_and_keeps_null_categories(incidents):
    profile = collect_tuples(districts.district_hour_profile(incidents))
    assert len(profile) == 10 and sum(row[-1] for row in profile) == 13
    assert ("22", "NORTHERN", None, 1) in profile


def test_profile_filters_by_district_or_date(incidents):
    assert collect_tuples(districts.district_hour_profile(incidents, ["NA"])) == [
        ("09", "NA", "ASSAULT", 1)
    ]
    # Only MISSION has an incident on the first date, but SOUTHERN is busiest over all dates.
    filtered_df = districts.district_hour_profile(
        incidents, dates=["12/15/2017", "02/29/2016"], busiest=1
    )
    assert collect_tuples(filtered_df) == [("12", "SOUTHERN", DRUG, 1)]


def test_tied_categories_are_ranked_by_label(incidents):
    assert districts.top_categories_by_hour(incidents).count() == 10
    assert sorted(
        collect_tuples(districts.district_top_categories(incidents, "SOUTHERN", k=2))
    ) == [
        ("12", "SOUTHERN", "ASSAULT", 2, 1),
        ("12", "SOUTHERN", THEFT, 2, 2),
        ("18", "SOUTHERN", THEFT, 1, 1),
    ]


def test_null_category_has_null_total_and_share(incidents):
    shares = {
        row[:2]: row[2:]
        for row in collect_tuples(resolutions.resolution_shares(incidents))
    }
    assert len(shares) == 10
    assert shares["ASSAULT", "NONE"] == (3, 8, 0.375)
    assert shares["VANDALISM", None] == (1, 1, 1.0)
    assert shares[None, "NONE"] == (1, None, None)


def test_fourth_ranked_arrest_resolution_is_excluded_by_default(incidents):
    assert resolutions.top_resolutions(incidents).count() == 9
    leaders = collect_tuples(resolutions.arrest_leaders(incidents))
    assert leaders == [(DRUG, 1.0), ("ASSAULT", 0.25), (THEFT, 0.25)]
    assert collect_tuples(resolutions.arrest_leaders(incidents, within_top=None))[
        1
    ] == ("ASSAULT", 0.375)


def test_unresolved_leaders(incidents):
    expected = [(THEFT, 0.75), ("ASSAULT", 0.375), (None, None)]
    assert collect_tuples(resolutions.unresolved_leaders(incidents)) == expected


def test_zone_counts_a_row_with_both_flags_once(incidents):
    assert collect_tuples(zones.zone_yearly_totals(incidents)) == [
        ("2014", 1),
        ("2015", 4),
        ("2016", 3),
    ]
    assert zones.filter_zone_incidents(incidents, flags=["zone_flag_b"]).count() == 4
    assert collect_tuples(
        zones.zone_category_trends(incidents, categories=[THEFT, DRUG])
    ) == [
        ("2016", DRUG, 2),
        ("2014", THEFT, 1),
        ("2015", THEFT, 2),
    ]


def test_zone_flag_must_parse_as_numeric_one(spark):
    matching_flags = ["1", "01", "1.0", " 1", "1 ", "+1", "1."]
    non_matching_flags = [
        None,
        "",
        "0",
        "1.5",
        "11",
        "-1",
        "x",
        "1d",
        "1\n",
        "1.0000000000000000001",
    ]
    df = builders.reports(
        spark, [{"zone_flag_a": flag} for flag in matching_flags + non_matching_flags]
    )
    assert sorted(
        row.zone_flag_a for row in zones.filter_zone_incidents(df).collect()
    ) == sorted(matching_flags)


def test_zone_filter_accepts_raw_header_column_names(raw):
    assert zones.filter_zone_incidents(raw, flags=raw.columns[-2:]).count() == 8


def test_sql_and_dataframe_operations_chain_on_raw_columns(spark, raw):
    query = "SELECT pddistrict, left(TIME, 2) AS hour, count(*) AS n FROM export GROUP BY 1, 2"
    noon_df = run_sql(spark, query, export=raw).filter("hour = '12'")
    assert collect_tuples(run_sql(spark, "SELECT max(n) FROM noon", noon=noon_df)) == [
        (5,)
    ]
    assert collect_tuples(run_sql(spark, "SELECT count(*) FROM export")) == [(16,)]


def test_single_scan_charts_match_individual_analyses(incidents):
    charts = collect_tuples(outputs.build_study_charts(incidents))
    for series in (
        outputs.chart_series(
            districts.district_counts(incidents), "district", "district"
        ),
        outputs.chart_series(volume.monthly_counts(incidents), "month", "year_month"),
        outputs.chart_series(
            volume.month_seasonality(incidents), "season", "month", "avg_incidents"
        ),
        outputs.chart_series(volume.hourly_totals(incidents), "hour", "hour"),
        outputs.chart_series(zones.zone_yearly_totals(incidents), "zone", "year"),
    ):
        points = collect_tuples(series)
        assert points == [point for point in charts if point[0] == points[0][0]]


def test_preview_is_independent_of_partitioning(incidents):
    preview_rows = collect_tuples(outputs.preview(incidents, 5))
    assert len(preview_rows) == 5 and preview_rows == collect_tuples(
        outputs.preview(incidents.repartition(7), 5)
    )
