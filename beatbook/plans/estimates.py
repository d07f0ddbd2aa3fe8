"""Approximate queries based on sketches or sampling."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import estimates
from beatbook.sources.folders import scratch_folder
from beatbook.sources.published import publish
from beatbook.sources.tables import load_incidents, load_reports


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cases per year, district and category."""
    return estimates.approx_distinct_cases(load_incidents(spark, data_dir))


def approx_address_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses per district over a trailing twelve-month window."""
    sketches = estimates.monthly_address_sketches(load_reports(spark, data_dir))
    return estimates.approx_address_reach(
        publish(sketches, scratch_folder(spark, "sketches").path)
    )


def approx_heavy_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: address and category pairs with at least 0.1% of all incidents."""
    return estimates.approx_heavy_places(load_reports(spark, data_dir))


APPROX_HEAVY_PLACES_SQL = """
    SELECT address, category, count(*) AS approx_incidents FROM incident_reports
    WHERE address <> '' AND category IS NOT NULL GROUP BY address, category
    QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()"""


def approx_filing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the incident-to-filing delay per category."""
    return estimates.approx_filing_delay(load_reports(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 20 reports per district/category, with weights."""
    return estimates.audit_sample(load_reports(spark, data_dir))
