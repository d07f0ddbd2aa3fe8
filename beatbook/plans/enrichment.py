"""Queries that derive date fields for every report."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import enrichment
from beatbook.plans.shared_sql import INCIDENTS_CTE
from beatbook.sources.tables import load_reports


def with_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date, timestamp, hour and weekday from the reported incident start time."""
    start_times = load_reports(spark, data_dir).select("report_id", "occurred_on")
    return enrichment.with_time_features(start_times)


WITH_TIME_FEATURES_SQL = r"""
    SELECT report_id, occurred_on, ts::DATE AS incident_date, ts AS incident_ts,
           hour(ts)::INT AS hour_num, dayname(ts) AS weekday
    FROM (SELECT *, CASE WHEN regexp_full_match(occurred_on, '\d\d/\d\d/\d\d \d\d:\d\d')
                         THEN try_strptime(occurred_on[:6] || '20' || occurred_on[7:],
                                           '%m/%d/%Y %H:%M') END AS ts
          FROM incident_reports)"""


def with_month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a date and year/month label from the date string, with or without zero padding."""
    return enrichment.with_month_label(_load_report_dates(spark, data_dir))


WITH_MONTH_LABEL_SQL = r"""
    SELECT report_id, date_text, strftime(day, '%Y/%m') AS month_label, day AS incident_date
    FROM (SELECT *, CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d\d\d\d')
                              AND date_text NOT LIKE '%0000'
                         THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS day
          FROM incident_reports)"""


def with_period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract year and month keys as fixed-position substrings of the date string."""
    return enrichment.with_period_keys(_load_report_dates(spark, data_dir))


WITH_PERIOD_KEYS_SQL = """
    SELECT report_id, date_text, date_text[7:] AS year, date_text[:2] AS month
    FROM incident_reports"""


def with_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date string into a date with numeric year and month columns."""
    return enrichment.with_date_parts(_load_report_dates(spark, data_dir))


WITH_DATE_PARTS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT report_id, date_text, day AS incident_date, year_num, month(day)::INT AS month_num
    FROM incidents"""


def _load_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_reports(spark, data_dir).select("report_id", "date_text")
