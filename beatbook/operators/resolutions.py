"""Incident resolution metrics: outcome shares, and arrest rates by category and district."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide, when, year

from beatbook.functions.dates import parse_date_strict
from beatbook.functions.predicates import has_district, is_arrest, is_unresolved
from beatbook.operators.relational import (
    count_by,
    top_k,
    top_k_per_group,
    group_total,
    parse_and_drop_invalid,
    previous_year_value,
)
from beatbook.schema import ARREST_OUTCOMES, UNRESOLVED


def with_category_shares(counts: DataFrame) -> DataFrame:
    """Add ``category_total`` and ``share`` to counts per category and resolution.

    Both are null for a null category, since uncategorized incidents are not a meaningful group.
    """
    category_total = when(col("category").isNotNull(), group_total("category"))
    with_totals = counts.withColumn("category_total", category_total)
    return with_totals.withColumn("share", expr("incidents / category_total"))


def resolution_shares(incidents: DataFrame) -> DataFrame:
    """Compute each resolution's share of its category in a single scan."""
    return with_category_shares(count_by(incidents, "category", "resolution"))


def top_resolutions(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` resolutions with the largest share in each category."""
    return top_k_per_group(
        resolution_shares(incidents), k, ["category"], "share", "resolution"
    )


def arrest_leaders(
    incidents: DataFrame,
    outcomes: Sequence[str] = ARREST_OUTCOMES,
    n: int = 5,
    within_top: int | None = 3,
) -> DataFrame:
    """Return the top ``n`` categories by share of incidents with a resolution in ``outcomes``.

    Only a category's ``within_top`` most frequent resolutions count, which understates the rate
    when an arrest outcome ranks lower. Pass ``within_top=None`` for the full rate.
    """
    arrests = _get_leading_resolutions(incidents, within_top).filter(
        is_arrest(outcomes)
    )
    # Divide once after summing so equal fractions stay equal; summing shares adds rounding error.
    share = (F.sum("incidents") / F.max("category_total")).alias("arrest_share")
    return top_k(arrests.groupBy("category").agg(share), n, "arrest_share", "category")


def unresolved_leaders(
    incidents: DataFrame,
    outcome: str = UNRESOLVED,
    n: int = 5,
    within_top: int | None = 3,
) -> DataFrame:
    """Return the top ``n`` categories by share of incidents whose resolution is ``outcome``.

    A category qualifies only if ``outcome`` is among its ``within_top`` most frequent resolutions.
    """
    unresolved = _get_leading_resolutions(incidents, within_top).filter(
        col("resolution") == outcome
    )
    return top_k(unresolved.select("category", "share"), n, "share", "category")


def arrest_rates_by_year(reports: DataFrame) -> DataFrame:
    """Compute full arrest and unresolved rates per category and year.

    Each row also includes the previous year's arrest rate.
    """
    rates = (
        parse_and_drop_invalid(reports, year_num=year(parse_date_strict()))
        .groupBy("category", "year_num")
        .agg(
            count("*").alias("incidents"),
            (count_if(is_arrest()) / count("*")).alias("arrest_share"),
            (count_if(is_unresolved()) / count("*")).alias("unresolved_share"),
        )
    )
    return rates.withColumn(
        "previous_arrest_share", previous_year_value("arrest_share", "category")
    )


def adjusted_arrest_ratio(reports: DataFrame) -> DataFrame:
    """Compute the ratio of observed to expected arrests per district and year.

    Expected arrests use each category's citywide arrest rate for that year. This adjusts for
    category mix, so a district isn't credited merely for having offenses that are easy to clear.
    """
    counts = (
        parse_and_drop_invalid(
            reports.filter(has_district()), year_num=year(parse_date_strict())
        )
        .groupBy("district", "year_num", "category")
        .agg(count("*").alias("incidents"), count_if(is_arrest()).alias("arrests"))
    )
    citywide_keys = ("year_num", "category")
    citywide_rate = group_total(*citywide_keys, measure="arrests") / group_total(
        *citywide_keys
    )
    measures = ("incidents", "arrests", "expected_arrests")
    return (
        counts.withColumn("expected_arrests", col("incidents") * citywide_rate)
        .groupBy("district", "year_num")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
        .withColumn("ratio", try_divide("arrests", "expected_arrests"))
    )


def _get_leading_resolutions(incidents: DataFrame, k: int | None) -> DataFrame:
    return resolution_shares(incidents) if k is None else top_resolutions(incidents, k)
