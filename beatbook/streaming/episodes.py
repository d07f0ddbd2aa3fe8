"""Sessionize reports into episodes of repeated incidents at the same address."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    lit,
    when,
    year,
)

from beatbook.functions.dates import epoch_minute
from beatbook.functions.predicates import has_text
from beatbook.sources.folders import workspace
from beatbook.sources.versioned import VersionedTable
from beatbook.streaming.job import StreamingJob

_EPISODES_SCHEMA = (
    "address string, first_filed_at timestamp_ntz, last_filed_at timestamp_ntz, incidents bigint, "
    "last_year int"
)


def address_episodes(
    reports: DataFrame, folder: str, gap_hours: int = 24, min_incidents: int = 2
) -> StreamingJob:
    """Build a job that sessionizes reports by address.

    An episode has at least ``min_incidents`` reports, each filed within ``gap_hours`` of the
    previous one.

    Spark's session windows would either drop late rows or rewrite all sessions in every batch, and
    they send all rows for an address to one task. Instead, each micro-batch is pre-aggregated to
    one span per address and tumbling window of ``gap_hours``, within which rows cannot exceed the
    gap. The spans are merged with nearby stored episodes, and only changed episodes are written.
    Episodes are partitioned and sorted by end time, so a batch skips those that ended long before.
    """
    spark = reports.sparkSession
    key_cols = ("address", "first_filed_at")
    layout = {"partition_by": "last_year", "sort_by": "last_filed_at"}
    table = VersionedTable(
        spark,
        f"{folder}/output",
        _EPISODES_SCHEMA,
        key_cols,
        live="incidents > 0",
        **layout,
    )
    gap = f"INTERVAL {gap_hours} HOURS"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(spark, "episodes") as materialize:
            spans_df = materialize(
                batch_df.groupBy(
                    "address", floor(epoch_minute("filed_at") / (gap_hours * 60))
                )
                .agg(
                    F.min("filed_at").alias("first_filed_at"),
                    F.max("filed_at").alias("last_filed_at"),
                    count("*").alias("incidents"),
                )
                .select(*key_cols, "last_filed_at", "incidents")
            )
            nearby_df = _find_nearby_episodes(
                table.read(where=_is_within_gap(spans_df, gap)), spans_df, gap
            )
            changes_df = _compute_episode_changes(
                spans_df, nearby_df.drop("last_year"), gap
            )
            table.add(
                changes_df.withColumn("last_year", year("last_filed_at")), batch_id
            )

    filings_df = reports.filter(has_text("address")).select("address", "filed_at")
    return StreamingJob(
        spark,
        folder,
        filings_df.writeStream.foreachBatch(process_batch),
        lambda: table.read()
        .filter(col("incidents") >= min_incidents)
        .drop("last_year"),
    )


def _is_within_gap(spans_df: DataFrame, gap: str) -> Column:
    """Return a predicate for episodes within ``gap`` of the time range of ``spans_df``.

    Episodes only grow, so once the predicate is true it stays true for later versions.
    """
    bounds = (
        f"string(min(first_filed_at) - {gap})",
        f"string(max(last_filed_at) + {gap})",
    )
    start, end = (
        lit(ts).cast("timestamp_ntz") for ts in spans_df.selectExpr(*bounds).first()
    )
    ends_after_start = (col("last_year") >= year(start)) & (
        col("last_filed_at") >= start
    )
    return ends_after_start & (col("first_filed_at") <= end)


def _find_nearby_episodes(
    episodes_df: DataFrame, spans_df: DataFrame, gap: str
) -> DataFrame:
    """Return episodes within ``gap`` of the time range of the spans at the same address."""
    bounds_df = spans_df.groupBy(col("address").alias("place")).agg(
        expr(f"min(first_filed_at) - {gap} AS since"),
        expr(f"max(last_filed_at) + {gap} AS until"),
    )
    condition = expr(
        "address = place AND last_filed_at >= since AND first_filed_at <= until"
    )
    return episodes_df.join(bounds_df, condition, "left_semi")


def _compute_episode_changes(
    spans_df: DataFrame, episodes_df: DataFrame, gap: str
) -> DataFrame:
    """Return new and extended episodes, plus zero-incident tombstones for those merged away."""
    # Skew is bounded: an address has about two rows per gap interval, regardless of report count.
    address_window = Window.partitionBy("address").orderBy("first_filed_at", "stored")
    prev_end = F.max("last_filed_at").over(
        address_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_episode_start = coalesce(col("first_filed_at") > prev_end + expr(gap), lit(True))
    episode_window = Window.partitionBy("address", "episode")
    return (
        spans_df.withColumn("stored", lit(False))
        .unionByName(episodes_df.withColumn("stored", lit(True)))
        .withColumn("opens", is_episode_start)
        .withColumn("episode", count_if("opens").over(address_window))
        .withColumns(
            {
                "last_filed_at": F.max("last_filed_at").over(episode_window),
                "incidents": when(
                    col("opens"), F.sum("incidents").over(episode_window)
                ).otherwise(0),
                "untouched": bool_and("stored").over(episode_window),
            }
        )
        .filter("NOT untouched AND (opens OR stored)")
        .select(spans_df.columns)
    )
