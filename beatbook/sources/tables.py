"""Load stored tables, each a ``<name>.parquet`` file or directory under one data directory."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.functions.dates import hour_key, month_key, year_key
from beatbook.schema import TABLE_SCHEMAS


def with_study_keys(reports: DataFrame) -> DataFrame:
    """Add the study's grouping keys ``year``, ``month`` and ``hour`` as string columns."""
    return reports.withColumns(
        {"year": year_key(), "month": month_key(), "hour": hour_key()}
    )


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema to avoid schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incident reports as stored."""
    return load_table(spark, data_dir, "incident_reports")


def load_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incident reports and add the study's grouping keys."""
    return with_study_keys(load_reports(spark, data_dir))
