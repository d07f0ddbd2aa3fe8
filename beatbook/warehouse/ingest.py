"""Ingestion of the CSV export into a Parquet table partitioned by year."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from beatbook.schema import INCIDENT_COLUMNS, STUDY_KEYS, text_schema
from beatbook.sources.exports import column_names, naming_header_faults, read_incidents
from beatbook.sources.published import (
    get_published_path,
    publishing,
    read_with_schema,
    write_by_year,
)
from beatbook.sources.tables import with_study_keys


def read_incident_table(
    spark: SparkSession, destination: str, columns: Mapping[str, str] = INCIDENT_COLUMNS
) -> DataFrame:
    """Read the table last published by :func:`ingest`, with all columns as strings."""
    schema = text_schema(*column_names(columns), *STUDY_KEYS)
    return read_with_schema(spark, get_published_path(spark, destination), schema)


def ingest(
    spark: SparkSession,
    source: str,
    destination: str,
    columns: Mapping[str, str] = INCIDENT_COLUMNS,
) -> DataFrame:
    """Overwrite the table at ``destination`` with the full export, and read it back.

    ``columns`` maps header fields to column names and must provide ``date_text`` and ``time_text``.
    Files may differ in the names, order and number of their fields. Readers see the previous
    table until the new one is published.

    :raises MissingFieldError: if a file's header has none of the mapped fields.
    """
    with naming_header_faults(), publishing(spark, destination) as path:
        write_by_year(with_study_keys(read_incidents(spark, source, columns)), path)
    return read_incident_table(spark, destination, columns)
