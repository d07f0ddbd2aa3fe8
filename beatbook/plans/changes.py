"""Queries over the records system's change data capture (CDC) feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from beatbook.functions.dates import month_key, year_key
from beatbook.operators import history
from beatbook.operators.relational import split_into_batches
from beatbook.plans.shared_sql import MERGED_CTE
from beatbook.sources.folders import scratch_folder
from beatbook.sources.published import publish
from beatbook.sources.tables import load_reports, load_table
from beatbook.warehouse.current import ReportCounts, ReportTable


def merge_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the stored reports in two batches, in arrival order."""
    table = ReportTable(spark, scratch_folder(spark, "reports").path)
    table.start_from(load_reports(spark, data_dir))
    for batch in split_into_batches(
        load_table(spark, data_dir, "report_updates"), col("update_id"), 2
    ):
        table.merge(batch)
    return table.read()


MERGE_REPORT_UPDATES_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"


def refresh_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored monthly counts per category before and after a refresh from the change feed."""
    work_dir = scratch_folder(spark, "summary")
    reports = ReportTable(
        spark, work_dir.child("reports"), fields=("date_text", "category")
    )
    group_keys = {"year": year_key(), "month": month_key(), "category": col("category")}
    summary = ReportCounts(reports, work_dir.child("monthly"), group_keys)

    reports.start_from(load_reports(spark, data_dir))
    summary.refresh()
    reports.merge(load_table(spark, data_dir, "report_updates"))
    summary.refresh()
    return summary.compared_with(version=0)


REFRESH_MONTHLY_SUMMARY_SQL = f"""
    WITH {MERGED_CTE}
    SELECT right(date_text, 4) AS year, left(date_text, 2) AS month, category,
           count(*) FILTER (NOT is_merged) AS incidents_before,
           count(*) FILTER (is_merged) AS incidents_after
    FROM (SELECT report_id, date_text, category, false AS is_merged FROM incident_reports
          UNION SELECT report_id, date_text, category, true FROM merged)
    GROUP BY ALL"""


def resolution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an SCD Type 2 table of each report's resolutions and their validity intervals."""
    updates = load_table(spark, data_dir, "report_updates")
    versions = history.resolution_history(load_reports(spark, data_dir), updates)
    return publish(versions, scratch_folder(spark, "history").path)


RESOLUTION_HISTORY_SQL = """
    WITH events AS (
        SELECT report_id, filed_at AS valid_from, NULL AS update_id, resolution, false AS deleted
        FROM incident_reports
        UNION
        SELECT report_id, changed_at, update_id, if(change_kind = 'delete', NULL, resolution),
               change_kind = 'delete'
        FROM report_updates),
    changes AS (
        SELECT *, row_number() OVER life AS place FROM events
        WINDOW life AS (PARTITION BY report_id ORDER BY valid_from, update_id NULLS FIRST)
        QUALIFY deleted IS DISTINCT FROM lag(deleted) OVER life
             OR resolution IS DISTINCT FROM lag(resolution) OVER life)
    SELECT report_id, row_number() OVER kept::INT AS version, resolution, deleted, valid_from,
           lead(valid_from) OVER kept AS valid_to
    FROM changes WINDOW kept AS (PARTITION BY report_id ORDER BY place)"""


def resolution_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports entering and leaving each resolution per month, with the month-end backlog."""
    updates = load_table(spark, data_dir, "report_updates")
    versions = history.resolution_history(load_reports(spark, data_dir), updates)
    return history.resolution_flow(versions)


RESOLUTION_FLOW_SQL = f"""
    WITH spans AS (
        SELECT resolution, date_trunc('month', valid_from)::DATE AS since,
               date_trunc('month', valid_to)::DATE AS till, count(*) AS n
        FROM ({RESOLUTION_HISTORY_SQL}) WHERE NOT deleted GROUP BY ALL),
    months AS (SELECT DISTINCT resolution, unnest([since, till]) AS m FROM spans)
    SELECT months.resolution, m AS month_start, sum(if(since = m, n, 0))::BIGINT AS entered,
           sum(if(till = m, n, 0))::BIGINT AS exited,
           sum(if(till <= m, 0, n))::BIGINT AS at_month_end
    FROM months JOIN spans ON spans.resolution IS NOT DISTINCT FROM months.resolution AND since <= m
    GROUP BY ALL"""


def time_to_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open reports that are later resolved, with time to resolution, per category."""
    updates = load_table(spark, data_dir, "report_updates")
    return history.time_to_resolution(load_reports(spark, data_dir), updates)


TIME_TO_RESOLUTION_SQL = """
    WITH waits AS (
        SELECT r.report_id, r.category,
               min(epoch_us(changed_at) - epoch_us(filed_at)) // 86400000000 AS days
        FROM (SELECT DISTINCT * FROM incident_reports) r
        LEFT JOIN (SELECT DISTINCT * FROM report_updates
                   WHERE change_kind <> 'delete' AND resolution NOT IN ('', 'NONE')) u
               ON u.report_id = r.report_id AND changed_at >= filed_at
        WHERE r.resolution = 'NONE' GROUP BY ALL)
    SELECT category, count(*) AS open_reports, count(days) AS resolved_reports,
           list(days ORDER BY days)[(count(days) + 1) // 2] AS median_days,
           list(days ORDER BY days)[(9 * count(days) + 9) // 10] AS p90_days
    FROM waits GROUP BY category"""
