"""Task count must scale with table size while task size stays bounded. Uses synthetic reports."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from beatbook.operators import (
    addresses,
    cases,
    components,
    cube,
    history,
    hotspots,
    quality,
    skew,
)
from beatbook.session import get_parallelism
from beatbook.sources.folders import scratch_table
from tests import builders

NUM_REPORTS = 600_000
MAX_ROWS_PER_TASK = 260_000


@pytest.fixture(scope="module")
def reports(spark) -> DataFrame:
    """Return pairs of near-duplicate reports in a session with a single shuffle partition."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    df = session.range(NUM_REPORTS).selectExpr(
        "id AS report_id",
        "id div 2 AS case_no",
        "'A' AS category",
        "'B' AS descript",
        "'01/01/2016' AS date_text",
        "'12:00' AS time_text",
        "string(id % 2) AS district",
        "'NONE' AS resolution",
        "string(id div 2) AS address",
        "int(id div 2 % 500 * 400 + 1) AS x_m",
        "int(id div 1000 * 400) AS y_m",
        "TIMESTAMP_NTZ '2016-01-02 00:00:00' AS filed_at",
    )
    # Materialize so that constant folding does not remove the literal columns from the keys.
    return scratch_table(df, "reports")


def assert_balanced_partitions(result: DataFrame, reports_per_row: str = "1") -> None:
    """Assert that the result accounts for all reports and no partition exceeds the size limit."""
    sizes_df = result.groupBy(spark_partition_id()).agg(expr(f"sum({reports_per_row})"))
    partition_sizes = [size for _, size in sizes_df.collect()]
    assert sum(partition_sizes) == NUM_REPORTS
    assert max(partition_sizes) <= MAX_ROWS_PER_TASK


def test_partition_count_scales_with_row_count(spark):
    for num_tasks in (2 * get_parallelism(spark), 20 * get_parallelism(spark)):
        shuffled_df = skew.repartition_by_size(
            spark.range(10), ["id"], num_tasks * skew.ROWS_PER_TASK
        )
        assert shuffled_df.rdd.getNumPartitions() == num_tasks


def test_key_with_high_row_count_is_hot_regardless_of_share(spark):
    df = spark.range(4_000_000 * get_parallelism(spark))
    keys_df = df.selectExpr("if(id < 1000000, -1, id) AS key")
    assert len(skew.HotKeys.find(keys_df, "key").lanes) == 1


def test_case_rollup_has_bounded_task_size(reports):
    categories_df = builders.make_dataframe(
        reports.sparkSession, "offense_categories", [{"category": "A"}]
    )
    assert_balanced_partitions(cases.case_rollup(reports, categories_df), "reports")


def test_double_entries_has_bounded_task_size(reports):
    assert_balanced_partitions(quality.double_entries(reports), "copies")


def test_resolution_history_has_bounded_task_size(reports):
    assert_balanced_partitions(
        history.resolution_history(
            reports, builders.make_updates(reports.sparkSession, [])
        )
    )


def test_near_repeat_chains_has_bounded_task_size(reports, monkeypatch):
    max_partition_sizes = {}

    def scratch_table_spy(df: DataFrame, label: str) -> DataFrame:
        materialized_df = scratch_table(
            df.withColumn("task", spark_partition_id()), label
        )
        max_partition_sizes[label] = (
            materialized_df.groupBy("task").count().agg(F.max("count")).first()[0]
        )
        return materialized_df.drop("task")

    for module in (hotspots, components):
        monkeypatch.setattr(module, "scratch_table", scratch_table_spy)
    chains_df = hotspots.near_repeat_chains(reports)
    assert (
        max(max_partition_sizes["members"], max_partition_sizes["pieces"])
        <= MAX_ROWS_PER_TASK
    )
    assert_balanced_partitions(
        chains_df.filter("chain_size = 2 AND chain_id = report_id - report_id % 2")
    )


def test_cube_distinct_case_marking_has_bounded_task_size(reports, monkeypatch):
    marked_dfs = []
    original_with_marks = cube._with_marks

    def with_marks_spy(*args) -> DataFrame:
        marked_dfs.append(original_with_marks(*args))
        return marked_dfs[-1]

    monkeypatch.setattr(cube, "_with_marks", with_marks_spy)
    counts_df = cube.incident_cube(reports, ["district"]).select("district", "cases")
    assert dict(counts_df.collect()) == dict.fromkeys(
        [None, "0", "1"], NUM_REPORTS // 2
    )
    assert_balanced_partitions(*marked_dfs, "2 * mark")


def test_address_history_has_bounded_task_size(reports):
    assert_balanced_partitions(addresses.address_history(reports))
