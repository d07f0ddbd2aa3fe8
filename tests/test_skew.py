"""Skew handling for hot keys must return the same rows as the default code path."""

import pytest
from pyspark.sql.functions import spark_partition_id

from beatbook.operators import (
    addresses,
    cases,
    cube,
    history,
    hotspots,
    quality,
    reconcile,
)
from beatbook.operators.skew import HotKeys, broadcast_if_small, salted_join
from beatbook.plans.catalog import QUERIES
from beatbook.session import get_parallelism
from beatbook.sources.tables import load_incidents, load_table
from tests.builders import collect_tuples
from tests.compare import assert_matches_sql, get_physical_plan


@pytest.mark.parametrize("hot_rows", [2, 40])
@pytest.mark.parametrize(
    ("operator", "tables"),
    [
        (addresses.address_history, ["incident_reports"]),
        (hotspots.near_repeat_chains, ["incident_reports"]),
        (quality.double_entries, ["incident_reports"]),
        (cases.case_rollup, ["incident_reports", "offense_categories"]),
        (history.resolution_history, ["incident_reports", "report_updates"]),
        (history.time_to_resolution, ["incident_reports", "report_updates"]),
    ],
)
def test_operator_matches_sql_with_hot_keys(
    spark, awkward_dir, operator, tables, hot_rows
):
    inputs = (load_table(spark, awkward_dir, name) for name in tables)
    result = operator(*inputs, hot_rows=hot_rows)
    assert_matches_sql(result, QUERIES[operator.__name__].sql, awkward_dir)


@pytest.mark.parametrize("hot_rows", [2, 40])
def test_cube_matches_sql_with_hot_case_keys(spark, awkward_dir, hot_rows):
    result = cube.incident_cube(load_incidents(spark, awkward_dir), hot_rows=hot_rows)
    assert_matches_sql(result, QUERIES["incident_cube"].sql, awkward_dir)


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "30")
    skewed_df = session.range(90_000).selectExpr("id", "if(id % 3 = 0, -1, id) AS key")
    lookup_df = session.range(-1, 90_000).selectExpr("id AS key").hint("merge")

    hot_keys = HotKeys.find(skewed_df, "key", hot_rows=1_000)
    assert len(hot_keys.lanes) == 1
    joined_df = salted_join(skewed_df, lookup_df, ["key"], hot_keys, spread_by="id")
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 9_000


def test_hot_key_detection_uses_share_of_total_rows(spark):
    skewed_df = spark.range(600_000).selectExpr("if(id % 3 = 0, id, -1) AS key")
    uniform_df = spark.range(400_000 * get_parallelism(spark)).selectExpr(
        "id div 100000 AS key"
    )
    assert len(HotKeys.find(skewed_df, "key").lanes) == 1
    assert not HotKeys.find(uniform_df, "key")
    assert not HotKeys.find(skewed_df.limit(3_000), "key")


def test_reconcile_returns_one_row_for_heavily_duplicated_report(spark):
    stored_df = spark.range(600_000).selectExpr(
        "if(id < 2, id, 7) AS report_id", "'A' AS category"
    )
    export_df = spark.range(1, 8, 6).selectExpr(
        "string(id) AS report_id", "'B' AS category"
    )
    result = reconcile.export_reconcile(export_df, stored_df, fields=["category"])
    assert sorted(collect_tuples(result)) == [
        (1, 1, "changed", "category"),
        (7, 1, "changed", "category"),
    ]


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_below_size_threshold(spark, max_bytes, join):
    lookup_df = broadcast_if_small(spark.range(100), max_bytes)
    assert join in get_physical_plan(spark.range(10).join(lookup_df, "id"))
