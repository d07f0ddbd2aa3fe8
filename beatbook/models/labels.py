"""Helpers for splitting reports into labelled training data and reports that need a label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from beatbook.models import HOLDOUT_YEAR


def filed_before(year: int = HOLDOUT_YEAR) -> Column:
    """Return a predicate for reports filed before the start of ``year``."""
    return expr(f"filed_at < TIMESTAMP_NTZ '{year:04d}-01-01 00:00:00'")


def split_trusted_reports(
    reports: DataFrame, valid_labels: DataFrame, label: str, year: int = HOLDOUT_YEAR
) -> tuple[DataFrame, DataFrame]:
    """Return the reports filed before ``year`` with ``label`` in ``valid_labels``, and the rest."""
    flagged = reports.join(
        valid_labels.select(label, lit(True).alias("_listed")), label, "left"
    )
    is_trusted = filed_before(year) & col("_listed").isNotNull()
    return flagged.filter(is_trusted).drop("_listed"), flagged.filter(~is_trusted).drop(
        "_listed"
    )
