"""Validated ingestion of the export: valid records are loaded and the rest are quarantined."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from beatbook.functions.dates import parse_hour, parse_date_strict
from beatbook.schema import EXPORT_COLUMNS, STUDY_KEYS, text_schema
from beatbook.sources.exports import (
    QUOTED_FIELD,
    column_names,
    naming_header_faults,
    read_records,
)
from beatbook.sources.folders import workspace
from beatbook.sources.published import (
    get_published_path,
    publishing,
    read_with_schema,
    write_by_year,
)
from beatbook.sources.tables import with_study_keys

ACCEPTED = "accepted"

_ORIGIN = ("source_file", "line_text")

_FIELD = f'(?:{QUOTED_FIELD}|[^",]*+)'
_WELL_QUOTED = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


class ValidatedLoad(NamedTuple):
    """The accepted and quarantined records of a load, as read back from storage."""

    accepted: DataFrame
    quarantine: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, columns: Mapping[str, str]
    ) -> "ValidatedLoad":
        """Read both tables from the run directory ``path``."""
        schema = text_schema(*_ORIGIN, *column_names(columns), *STUDY_KEYS)
        return cls(
            read_with_schema(spark, f"{path}/incidents", schema),
            read_with_schema(
                spark, f"{path}/quarantine", text_schema(*_ORIGIN, "verdict")
            ),
        )

    def verdicts(self) -> DataFrame:
        """Return the ``source_file``, ``line_text`` and ``verdict`` of every record."""
        accepted = self.accepted.select(*_ORIGIN, lit(ACCEPTED).alias("verdict"))
        return accepted.unionByName(self.quarantine)


def validate_records(records: DataFrame) -> DataFrame:
    """Return each record with its source file, raw line and the first matching ``verdict``.

    * ``bad_shape``: the quoting is malformed, or the field count differs from the header's.
    * ``bad_date``: the date isn't a valid date formatted exactly as ``MM/dd/yyyy``.
    * ``bad_time``: the time isn't exactly ``HH:mm``, from 00:00 to 23:59.
    * ``no_category``: the category is empty.
    * ``accepted``.
    """
    is_well_formed = col("_origin.fits") & col("_origin.line_text").rlike(_WELL_QUOTED)
    verdict = (
        when(~is_well_formed, "bad_shape")
        .when(parse_date_strict().isNull(), "bad_date")
        .when(parse_hour().isNull(), "bad_time")
        .when(col("category").isNull(), "no_category")
        .otherwise(ACCEPTED)
    )
    origin_columns = (f"_origin.{name}" for name in _ORIGIN)
    return records.select(*origin_columns, "*", verdict.alias("verdict")).drop(
        "_origin"
    )


def ingest_validated(
    spark: SparkSession,
    source: str,
    destination: str,
    columns: Mapping[str, str] = EXPORT_COLUMNS,
) -> ValidatedLoad:
    """Atomically replace the ``incidents`` and ``quarantine`` tables in ``destination``.

    Invalid records never fail the load. If the number of records written differs from the number
    read, the load fails and leaves the previous tables in place.

    :raises MissingFieldError: if a file's header has none of the mapped fields.
    """
    with (
        naming_header_faults(),
        workspace(spark, "validation") as materialize,
        publishing(spark, destination) as path,
    ):
        # Materialize so that the export is read and parsed only once for both outputs.
        validated = materialize(validate_records(read_records(spark, source, columns)))
        is_accepted = col("verdict") == ACCEPTED
        accepted = with_study_keys(validated.filter(is_accepted).drop("verdict"))
        write_by_year(accepted, f"{path}/incidents")
        rejected = validated.filter(~is_accepted).select(*_ORIGIN, "verdict")
        rejected.hint("rebalance").write.parquet(f"{path}/quarantine")

        num_read = validated.count()
        num_written = ValidatedLoad.read(spark, path, columns).verdicts().count()
        if num_read != num_written:
            raise RuntimeError(
                f"{num_read} records were read from {source}, but {num_written} were stored"
            )
    return ValidatedLoad.read(spark, get_published_path(spark, destination), columns)
