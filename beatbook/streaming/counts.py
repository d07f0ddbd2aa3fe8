"""Streaming counts. Late data updates earlier output; tasks pre-aggregate before the shuffle."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from beatbook.functions.dates import (
    from_epoch_minute,
    hour_key,
    incident_minute,
    month_key,
    year_key,
)
from beatbook.functions.predicates import has_district, in_zone, is_arrest
from beatbook.operators.districts import leading_categories
from beatbook.operators.relational import count_by, parse_and_drop_invalid
from beatbook.operators.resolutions import with_category_shares
from beatbook.sources.versioned import VersionedTable
from beatbook.streaming.job import StreamingJob, build_overwrite_job, build_upsert_job
from beatbook.warehouse.current import ReportCounts, ReportTable


def hourly_counts(
    reports: DataFrame, folder: str, late_hours: int = 24
) -> StreamingJob:
    """Build a job that counts incidents per district and hour of occurrence.

    ``filed_late`` counts those filed more than ``late_hours`` after they occurred.
    """
    hour_start = from_epoch_minute(expr("minute - pmod(minute, 60)")).alias(
        "hour_start"
    )
    is_late = col("filed_at") > from_epoch_minute(col("minute") + late_hours * 60)
    counts_df = (
        parse_and_drop_invalid(reports, minute=incident_minute())
        .groupBy("district", hour_start)
        .agg(count("*").alias("incidents"), count_if(is_late).alias("filed_late"))
    )
    return build_upsert_job(counts_df, folder, ["district", "hour_start"])


def patrol_board(reports: DataFrame, folder: str, k: int = 5) -> StreamingJob:
    """Build a job that ranks the top ``k`` categories per known district and hour of day.

    All categories are counted, so one that drops out of the top ``k`` can re-enter it.
    """
    with_district_df = reports.filter(has_district())
    counts_df = count_by(
        with_district_df, "district", hour_key().alias("hour"), "category"
    )
    return build_overwrite_job(counts_df, folder, partial(leading_categories, k=k))


def zone_trends(reports: DataFrame, folder: str, code_list: DataFrame) -> StreamingJob:
    """Build a job that counts the flagged zone's incidents and arrests by month and offense group.

    The offense group is null for categories missing from ``code_list``.
    """
    key_cols = ["year", "month", "offense_group"]
    counts_df = (
        reports.filter(in_zone())
        .withColumns({"year": year_key(), "month": month_key()})
        .join(code_list.select("category", "offense_group"), "category", "left")
        .groupBy(*key_cols)
        .agg(count("*").alias("incidents"), count_if(is_arrest()).alias("arrests"))
    )
    return build_upsert_job(counts_df, folder, key_cols)


def resolution_shares(
    updates: DataFrame, folder: str, reports: DataFrame
) -> StreamingJob:
    """Build a job that maintains each category's resolution shares from the change feed.

    ``reports`` is the initial snapshot. Each micro-batch is merged into a table of current reports,
    and the counts are updated incrementally from the changed reports. Both steps are idempotent,
    so the job can safely restart at any point.
    """
    spark = updates.sparkSession
    fields = ("category", "resolution")
    report_table = ReportTable(spark, f"{folder}/reports", fields)
    counts = ReportCounts(
        report_table, f"{folder}/counts", {name: col(name) for name in fields}
    )
    shares = VersionedTable(
        spark, f"{folder}/output", with_category_shares(counts.read()).schema
    )

    def publish_shares() -> None:
        if shares.version < (latest_version := report_table.table.version):
            counts.refresh()
            shares.replace(with_category_shares(counts.read()), latest_version)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        report_table.merge(batch_df)
        publish_shares()

    report_table.start_from(reports)
    publish_shares()
    return StreamingJob(
        spark, folder, updates.writeStream.foreachBatch(process_batch), shares.read
    )
