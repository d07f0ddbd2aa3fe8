"""Tests for the physical plan properties that determine how queries scale to large tables."""

import re

import pytest

from beatbook.plans.catalog import QUERIES
from tests.compare import get_physical_plan

FLAGS = ["zone_flag_a", "zone_flag_b"]


@pytest.fixture(scope="module")
def plan(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_physical_plan(QUERIES[name].run(session, small_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("category_counts", ["category"]),
        ("month_seasonality", ["date_text"]),
        ("top_categories_by_hour", ["category", "time_text", "district"]),
        ("arrest_leaders", ["category", "resolution"]),
        ("zone_yearly_totals", ["date_text", *FLAGS]),
        ("sql_over_views", ["district", "resolution", *FLAGS]),
        ("chart_series", ["category", "date_text", "time_text", "district", *FLAGS]),
        ("repeat_addresses", ["category", "district", "address"]),
        ("audit_sample", ["report_id", "category", "district"]),
        ("with_time_features", ["report_id", "occurred_on"]),
    ],
)
def test_plan_has_single_column_pruned_scan_and_no_python_udfs(plan, name, columns):
    plan_text = plan(name)
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan_text)
    assert re.findall(r"(\w+):", read_schema) == columns
    assert not re.search("Python|Pandas|Arrow", plan_text)


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("hourly_totals", "In(date_text"),
        ("district_top_categories", "EqualTo(district,SOUTHERN)"),
        ("zone_category_trends", "In(category"),
    ],
)
def test_filter_is_pushed_down_to_scan(plan, name, condition):
    assert condition in re.search(r"PushedFilters: (.*), ReadSchema", plan(name))[1]


def test_date_is_parsed_once_per_row(plan):
    assert plan("arrest_rates_by_year").count("RLIKE") == 1


@pytest.mark.parametrize("name", ["address_history", "case_rollup", "double_entries"])
def test_single_shuffle_without_key_skew(plan, name):
    assert plan(name).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("name", ["audit_sample", "repeat_addresses"])
def test_partial_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "category_cleanup",
        "watch_zone_trends",
        "daily_moving_average",
        "patrol_allocation",
    ],
)
def test_only_equi_joins(plan, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan(name))
