"""Report version history and time-to-resolution metrics derived from the change feed."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    trunc,
    when,
)

from beatbook.functions.predicates import has_text, is_delete, is_unresolved
from beatbook.operators.relational import count_by
from beatbook.operators.skew import HotKeys, salted_join
from beatbook.sources.folders import checkpoint

WAIT_PERCENTILES = {"median_days": 50, "p90_days": 90}

# Stored rows have a null update_id and nulls sort first, so they precede updates on timestamp ties.
_EVENT_ORDER = ("valid_from", "update_id")


def resolution_history(
    reports: DataFrame, updates: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each report's resolution, with numbered versions.

    The stored row and its updates are ordered by time. Only events that change the state create a
    version, including deletes. To handle skew, the events of hot keys are range-partitioned into
    consecutive segments, which are versioned in parallel and then merged.
    """
    base_events = reports.selectExpr(
        "report_id",
        "filed_at AS valid_from",
        "bigint(NULL) AS update_id",
        "struct(resolution, false AS deleted) AS state",
    )
    resolution = when(~is_delete(), col("resolution")).alias("resolution")
    state = struct(resolution, is_delete().alias("deleted"))
    events = base_events.union(
        updates.select("report_id", "changed_at", "update_id", state)
    )

    hot_keys = HotKeys.find(events, "report_id", hot_rows=hot_rows)

    def version_by_segment(df: DataFrame) -> DataFrame:
        segmented = _with_segments(
            df, sum(num_buckets for _, num_buckets in hot_keys.lanes)
        )
        return _merge_segment_versions(_assign_versions(segmented, "segment"))

    versions = hot_keys.split(
        events,
        ordinary=lambda df: _assign_versions(hot_keys.gather(df)),
        hot=version_by_segment,
    )
    return versions.select("report_id", "version", "state.*", "valid_from", "valid_to")


def resolutions_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return each existing report's resolution at the wall-clock time ``as_of``."""
    ts = lit(as_of.isoformat()).cast("timestamp_ntz")
    is_current = (col("valid_from") <= ts) & coalesce(col("valid_to") > ts, lit(True))
    return history.filter(is_current & ~col("deleted")).select(
        "report_id", "resolution"
    )


def resolution_flow(history: DataFrame) -> DataFrame:
    """Count reports entering and exiting each resolution per month, with the month-end balance.

    For unresolved reports the balance is the backlog. Months without transitions are omitted.
    """
    transitions = history.filter("NOT deleted").selectExpr(
        "resolution",
        "stack(2, valid_from, true, valid_to, false) AS (moment, entering)",
    )
    cumulative_window = Window.partitionBy("resolution").orderBy("month_start")
    return (
        transitions.filter("moment IS NOT NULL")
        .groupBy("resolution", trunc(to_date("moment"), "month").alias("month_start"))
        .agg(
            expr("count_if(entering) AS entered"),
            expr("count_if(NOT entering) AS exited"),
        )
        .withColumn(
            "at_month_end", F.sum(expr("entered - exited")).over(cumulative_window)
        )
    )


def time_to_resolution(
    reports: DataFrame,
    updates: DataFrame,
    percentiles: Mapping[str, int] = WAIT_PERCENTILES,
    hot_rows: int | None = None,
) -> DataFrame:
    """Count open and later-resolved reports per category, with percentiles of whole days taken.

    The percentiles are exact. They are computed from a histogram of days to resolution, so a
    category's individual durations are never collected in a single task.
    """
    open_reports = reports.filter(is_unresolved()).select(
        "report_id", "category", "filed_at"
    )
    open_reports = open_reports.filter(
        "report_id IS NOT NULL AND filed_at IS NOT NULL"
    ).distinct()
    resolving_updates = updates.filter(
        ~is_delete() & has_text("resolution") & ~is_unresolved()
    )
    hot_keys = HotKeys.find(resolving_updates, "report_id", hot_rows=hot_rows)
    resolution_times = resolving_updates.select("report_id", "changed_at").distinct()
    durations = (
        salted_join(
            resolution_times,
            open_reports,
            ["report_id"],
            hot_keys,
            spread_by="changed_at",
        )
        .filter("changed_at >= filed_at")
        .groupBy("report_id", "category")
        .agg(expr("bigint(min(extract(DAY FROM changed_at - filed_at))) AS days"))
    )
    by_category = Window.partitionBy("category")
    histogram = count_by(durations, "category", "days", name="resolved").withColumns(
        {
            "so_far": F.sum("resolved").over(by_category.orderBy("days")),
            "total": F.sum("resolved").over(by_category),
        }
    )
    return (
        count_by(open_reports, "category", name="opened")
        .unionByName(histogram, allowMissingColumns=True)
        .groupBy("category")
        .agg(
            F.sum("opened").alias("open_reports"),
            expr("coalesce(sum(resolved), 0) AS resolved_reports"),
            *(
                expr(
                    f"min(days) FILTER (WHERE 100 * so_far >= {percent} * total) AS {name}"
                )
                for name, percent in percentiles.items()
            ),
        )
    )


def _assign_versions(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Assign version numbers to events that change a report's state, ignoring duplicates."""
    partition_keys = ("report_id", *extra_keys)
    event_window = Window.partitionBy(*partition_keys).orderBy(*_EVENT_ORDER)
    with_prev_state = events.withColumn("before", lag("state").over(event_window))
    return with_prev_state.filter("state IS DISTINCT FROM before").select(
        *partition_keys,
        "state",
        "valid_from",
        row_number().over(event_window).alias("version"),
        lead("valid_from").over(event_window).alias("valid_to"),
    )


def _with_segments(events: DataFrame, num_segments: int) -> DataFrame:
    """Range-partition distinct events into similarly sized segments and add a ``segment`` ID."""
    partitioned = events.distinct().repartitionByRange(
        num_segments, "report_id", *_EVENT_ORDER
    )
    # Checkpoint because recomputation could produce different range boundaries.
    return checkpoint(partitioned.withColumn("segment", spark_partition_id()))


def _merge_segment_versions(versions: DataFrame) -> DataFrame:
    """Merge per-segment versions into a single version sequence per report."""
    segment_stats = versions.groupBy("report_id", "segment").agg(
        F.max("version").alias("versions"),
        min_by("state", "version").alias("first_state"),
        max_by("state", "version").alias("last_state"),
        F.min("valid_from").alias("first_from"),
        expr("min(valid_from) FILTER (WHERE version > 1) AS second_from"),
    )
    by_report = Window.partitionBy("report_id")
    preceding = by_report.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    following = by_report.orderBy(desc("segment")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # A segment's first version is redundant if the previous segment ended in the same state.
    is_redundant = col("first_state").eqNullSafe(
        lag("last_state").over(by_report.orderBy("segment"))
    )
    segment_offsets = segment_stats.withColumn(
        "skipped", is_redundant.cast("int")
    ).select(
        "report_id",
        "segment",
        "skipped",
        F.sum(expr("versions - skipped")).over(preceding).alias("versions_before"),
        F.min(expr("if(skipped = 1, second_from, first_from)"))
        .over(following)
        .alias("next_from"),
    )
    return (
        versions.join(segment_offsets, ["report_id", "segment"])
        .filter("version > skipped")
        .selectExpr(
            "report_id",
            "state",
            "valid_from",
            "int(version - skipped + coalesce(versions_before, 0)) AS version",
            "coalesce(valid_to, next_from) AS valid_to",
        )
    )
