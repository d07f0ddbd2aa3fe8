"""Report cleaning that repairs dates, times and positions that analyses would otherwise drop."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, nullif, struct, trim, when

from beatbook.functions.dates import (
    normalize_date_string,
    normalize_time_string,
    parse_date_strict,
)
from beatbook.functions.predicates import has_position
from beatbook.functions.text import normalize_text
from beatbook.operators.relational import (
    count_by,
    sum_by,
    with_parsed_columns,
    parse_and_drop_invalid,
)
from beatbook.operators.skew import HotKeys, salted_join, repartition_by_size
from beatbook.sources.folders import checkpoint, workspace, write_table
from beatbook.sources.published import get_published_path, publishing

QUARANTINED = "quarantined"

_LABEL_COLUMNS = ("category", "district", "resolution")
REPAIRABLE_COLUMNS = (*_LABEL_COLUMNS, "date_text", "time_text", "x_m", "y_m")

_LOCATION_COLUMNS = ("address", "x_m", "y_m")


class Repair(NamedTuple):
    """Cleaned reports, and quarantined undated reports with their ``original`` values."""

    cleaned: DataFrame
    quarantine: DataFrame

    def outcomes(self) -> DataFrame:
        """Return the repairable columns and ``status`` of every report."""
        combined = self.cleaned.unionByName(self.quarantine.drop("original"))
        return combined.select("report_id", *REPAIRABLE_COLUMNS, "status")

    def stored_at(self, path: str) -> "Repair":
        """Read both tables back from the run directory ``path``."""
        return self._make(
            df.sparkSession.read.schema(df.schema).parquet(f"{path}/{name}")
            for name, df in self._asdict().items()
        )


def impute_positions(reports: DataFrame, location_counts: DataFrame) -> DataFrame:
    """Return reports lacking a position, imputed with the address's mode, plus ``original`` values.

    ``location_counts`` holds the full table's ``incidents`` per ``address``, ``x_m`` and ``y_m``.
    """
    known = parse_and_drop_invalid(
        location_counts.filter(has_position()), place=_normalize_label("address")
    )
    modes = checkpoint(
        sum_by(known, "place", "x_m", "y_m")
        .groupBy("place")
        .agg(expr("min(struct(-incidents AS rarity, x_m, y_m)) AS usual"))
        .select("place", "usual.x_m", "usual.y_m")
    )
    missing = _with_original_values(reports.filter(~has_position())).drop("x_m", "y_m")
    missing = missing.withColumn("place", _normalize_label("address"))
    imputed = salted_join(
        missing, modes, ["place"], HotKeys.find(missing, "place"), "report_id", "left"
    )
    return imputed.drop("place")


def repair_reports(reports: DataFrame, imputed: DataFrame | None = None) -> DataFrame:
    """Clean already deduplicated reports, and add their ``original`` values and a ``status``.

    Labels are trimmed and uppercased, and dates and times are normalized to the standard format.
    A missing position is imputed with the most frequent one for its address, with ties going to the
    westernmost and then southernmost. Unrecoverable values become null. The status is
    ``quarantined`` if the date is null, and otherwise ``repaired`` or ``unchanged``.

    :param imputed: the result of :func:`impute_positions` for these reports, if already computed.
    """
    if imputed is None:
        imputed = impute_positions(reports, count_by(reports, *_LOCATION_COLUMNS))
    combined = _with_original_values(reports.filter(has_position())).unionByName(
        imputed
    )
    # Dates and times containing letters become null anyway, so there is no need to uppercase them.
    trimmed = combined.withColumns(
        {name: trim(name) for name in ("date_text", "time_text")}
    )
    repaired = with_parsed_columns(
        trimmed, _date_text=normalize_date_string()
    ).withColumns(
        {
            "date_text": col("_date_text"),
            "time_text": normalize_time_string(),
            **{name: _normalize_label(name) for name in _LABEL_COLUMNS},
        }
    )
    status = (
        when(col("date_text").isNull(), QUARANTINED)
        .when(struct(*REPAIRABLE_COLUMNS) == col("original"), "unchanged")
        .otherwise("repaired")
    )
    return repaired.select(*reports.columns, "original", status.alias("status"))


def publish_repaired(reports: DataFrame, destination: str) -> Repair:
    """Atomically replace the ``cleaned`` and ``quarantine`` tables in ``destination``.

    Reports are deduplicated first. Unless every report ends up in exactly one of the new tables,
    the job fails and leaves the previous tables in place.

    Only reports without a position or a standard date are staged in scratch storage, so neither
    position imputation nor the quarantine has to process the full table.
    """
    spark = reports.sparkSession
    hot_keys = HotKeys.find(reports, "report_id")

    def deduplicate(df: DataFrame) -> DataFrame:
        return hot_keys.split(
            df,
            lambda cold_df: hot_keys.gather(cold_df).distinct(),
            lambda hot_df: hot_df.distinct(),
        )

    with workspace(spark, "repair") as materialize, publishing(
        spark, destination
    ) as path:
        location_counts = materialize(
            count_by(
                deduplicate(reports.select("report_id", *_LOCATION_COLUMNS)),
                *_LOCATION_COLUMNS,
            )
        )
        invalid = materialize(
            deduplicate(reports.filter(~has_position() | parse_date_strict().isNull()))
        )
        imputed = materialize(impute_positions(invalid, location_counts))
        # Filtering on status would re-evaluate the cleaning expressions for all seven columns.
        is_undated = isnull("date_text")
        tables = Repair(
            repair_reports(deduplicate(reports), imputed)
            .filter(~is_undated)
            .drop("original"),
            repair_reports(invalid, imputed).filter(is_undated).hint("rebalance"),
        )
        for name, df in tables._asdict().items():
            write_table(df, f"{path}/{name}")

        num_read = location_counts.agg(F.sum("incidents")).first()[0] or 0
        outcomes = tables.stored_at(path).outcomes()
        written_ids = repartition_by_size(
            outcomes.select("report_id"), ["report_id"], num_read
        )
        num_written, num_ids = written_ids.selectExpr(
            "count(*)", "count(DISTINCT report_id)"
        ).first()
        if not num_written == num_ids == num_read:
            raise RuntimeError(
                f"{num_read} reports were read, but {num_written} rows with {num_ids} ids stored"
            )
    return tables.stored_at(get_published_path(spark, destination))


def _normalize_label(name: str) -> Column:
    return nullif(normalize_text(name), lit(""))


def _with_original_values(reports: DataFrame) -> DataFrame:
    return reports.withColumn("original", struct(*REPAIRABLE_COLUMNS))
