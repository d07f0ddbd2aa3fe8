"""Queries on incident volume."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import volume
from beatbook.plans.shared_sql import INCIDENTS_CTE
from beatbook.sources.tables import load_incidents


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by category, most frequent first."""
    return volume.category_counts(load_incidents(spark, data_dir))


CATEGORY_COUNTS_SQL = """
    SELECT category, count(*) AS incidents FROM incident_reports
    GROUP BY ALL ORDER BY incidents DESC, category"""


def monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents in each month of the study years."""
    return volume.monthly_counts(load_incidents(spark, data_dir))


MONTHLY_COUNTS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT year, month, year || '-' || month AS year_month, count(*) AS incidents
    FROM incidents WHERE in_years GROUP BY ALL ORDER BY year_month"""


def month_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each calendar month's incident count over the study years that have data for it."""
    return volume.month_seasonality(load_incidents(spark, data_dir))


MONTH_SEASONALITY_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT month, count(*) AS incidents, count(DISTINCT year) AS years_observed,
           floor(count(*) / count(DISTINCT year) + 0.5) AS avg_incidents
    FROM incidents WHERE in_years GROUP BY month ORDER BY month"""


def hourly_counts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by hour for each study date."""
    return volume.hourly_counts_by_date(load_incidents(spark, data_dir))


HOURLY_COUNTS_BY_DATE_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT hour, date_text, count(*) AS incidents FROM incidents WHERE on_dates
    GROUP BY hour, date_text ORDER BY min(day), hour"""


def hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by hour across all study dates."""
    return volume.hourly_totals(load_incidents(spark, data_dir))


HOURLY_TOTALS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT hour, count(*) AS incidents FROM incidents WHERE on_dates GROUP BY ALL ORDER BY hour"""


def hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by hour and category across all study dates."""
    return volume.hourly_category_counts(load_incidents(spark, data_dir))


HOURLY_CATEGORY_COUNTS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT hour, category, count(*) AS incidents FROM incidents WHERE on_dates
    GROUP BY ALL ORDER BY hour, category"""
