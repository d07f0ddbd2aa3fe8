"""Analyses of repeat incidents at the same address."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, lit

from beatbook.functions.dates import MINUTES_PER_DAY, from_epoch_minute, incident_minute
from beatbook.functions.grid import floor_div
from beatbook.functions.predicates import has_district, has_text
from beatbook.operators.relational import (
    count_by,
    argmax_label,
    sum_by,
    top_k_per_group,
    parse_and_drop_invalid,
)
from beatbook.operators.skew import HotKeys, salted_join

# Time bucket length in lookback periods. One count in six is replicated to the next bucket.
_LOOKBACKS_PER_BUCKET = 6


def repeat_addresses(reports: DataFrame, k: int = 10) -> DataFrame:
    """Return each district's ``k`` busiest addresses with cumulative share and top category."""
    valid_reports = reports.filter(has_district() & has_text("address"))
    counts = count_by(valid_reports, "district", "address", "category")
    addresses = counts.groupBy("district", "address").agg(
        F.sum("incidents").alias("incidents"),
        argmax_label("incidents", "category").alias("top_category"),
    )
    # Aggregate the totals separately so each task only shuffles its local top k per district.
    top_addresses = top_k_per_group(addresses, k, ["district"], "incidents", "address")
    totals = sum_by(counts, "district").withColumnRenamed("incidents", "total")
    running_total = F.sum("incidents").over(
        Window.partitionBy("district").orderBy("rank")
    )
    return top_addresses.join(totals, "district").select(
        "district",
        "address",
        "incidents",
        "rank",
        (running_total / col("total")).alias("cumulative_share"),
        "top_category",
    )


def address_history(
    reports: DataFrame, days: int = 30, hot_rows: int | None = None
) -> DataFrame:
    """Return each report's time since the previous one at its address and its prior report count.

    The count covers the preceding ``days`` days. Each ``report_id`` counts once, and reports in the
    same minute are excluded from each other's history. A non-skewed address uses one window
    partition. A hot address is pre-aggregated by minute, and its history is computed in time
    buckets and then joined back to the reports.
    """
    lookback = days * MINUTES_PER_DAY
    with_address = reports.filter(has_text("address"))
    hot_keys = HotKeys.find(with_address, "address", hot_rows=hot_rows)

    def extract_events(df: DataFrame) -> DataFrame:
        return parse_and_drop_invalid(df, minute=incident_minute()).select(
            "report_id", "address", "minute"
        )

    def compute_per_report(df: DataFrame) -> DataFrame:
        deduplicated = (
            hot_keys.gather(extract_events(df))
            .distinct()
            .withColumn("incidents", lit(1))
        )
        return _with_history(deduplicated, ["address"], lookback).drop("incidents")

    def compute_per_minute(df: DataFrame) -> DataFrame:
        deduplicated = extract_events(df).distinct()
        join_keys = ["minute", "address"]
        history = _compute_bucketed_history(
            count_by(deduplicated, *join_keys), lookback
        )
        hot_minutes = HotKeys.find(extract_events(df), *join_keys, hot_rows=hot_rows)
        return salted_join(
            deduplicated, history, join_keys, hot_minutes, spread_by="report_id"
        )

    return hot_keys.split(
        with_address, ordinary=compute_per_report, hot=compute_per_minute
    ).select(
        "report_id",
        "address",
        from_epoch_minute(col("minute")).alias("incident_ts"),
        "minutes_since_previous",
        col("prior").alias(f"prior_{days}_days"),
    )


def _with_history(df: DataFrame, partition_keys: list[str], lookback: int) -> DataFrame:
    """Add the gap since the previous ``minute`` and the lookback's incident count per partition."""

    def window_up_to(minutes_ago: int) -> WindowSpec:
        window = Window.partitionBy(*partition_keys).orderBy("minute")
        return window.rangeBetween(Window.unboundedPreceding, -minutes_ago)

    def running_total(minutes_ago: int) -> Column:
        return coalesce(F.sum("incidents").over(window_up_to(minutes_ago)), lit(0))

    # Two running sums take one pass; a sliding frame would be recomputed for every row.
    prior = running_total(1) - running_total(lookback + 1)
    gap = col("minute") - F.max("minute").over(window_up_to(1))
    return df.withColumns({"minutes_since_previous": gap, "prior": prior})


def _compute_bucketed_history(counts: DataFrame, lookback: int) -> DataFrame:
    """Compute history per address and minute, partitioning by time bucket to bound window size.

    Each bucket (``stretch``) gets copies of the earlier rows it needs: the counts within its
    lookback, and the last minute with incidents before it, regardless of age.
    """
    bucket_size = lookback * _LOOKBACKS_PER_BUCKET
    bucketed = counts.withColumn("home", floor_div("minute", bucket_size))
    target_buckets = expr(
        f"explode(sequence(home, int(floor((minute + {lookback}) / {bucket_size}))))"
    )
    last_minutes = (
        bucketed.groupBy("address", "home")
        .agg(F.max("minute").alias("minute"), F.sum("incidents").alias("incidents"))
        .withColumn(
            "stretch", lead("home").over(Window.partitionBy("address").orderBy("home"))
        )
        .filter(f"minute + {lookback} < bigint(stretch) * {bucket_size}")
    )
    replicated = bucketed.withColumn("stretch", target_buckets).unionByName(
        last_minutes
    )
    history = _with_history(replicated, ["stretch", "address"], lookback)
    return history.filter("stretch = home").drop("stretch", "home", "incidents")
