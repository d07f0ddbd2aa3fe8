"""Incident counts by category, month and hour of the day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit

from beatbook.functions.dates import parse_date_lenient
from beatbook.operators.relational import (
    asc_nulls_last,
    count_by,
    desc_with_tiebreakers,
)
from beatbook.schema import STUDY_DATES, STUDY_YEARS


def filter_by_years(
    incidents: DataFrame, years: Sequence[int | str] = STUDY_YEARS
) -> DataFrame:
    """Filter incidents to ``years``. Partition pruning applies when reading an ingested table."""
    return incidents.filter(col("year").isin([str(year) for year in years]))


def filter_by_dates(
    incidents: DataFrame, dates: Sequence[str] = STUDY_DATES
) -> DataFrame:
    """Filter to incidents whose ``date_text`` exactly matches one of ``dates``."""
    years = sorted({date[-4:] for date in dates})
    return filter_by_years(incidents, years).filter(col("date_text").isin(list(dates)))


def category_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per category, most frequent first. Null categories form their own group."""
    return count_by(incidents, "category").orderBy(
        *desc_with_tiebreakers("incidents", "category")
    )


def monthly_counts(
    incidents: DataFrame, years: Sequence[int | str] = STUDY_YEARS
) -> DataFrame:
    """Count incidents per month of ``years`` in chronological order, omitting empty months."""
    counts = count_by(filter_by_years(incidents, years), "year", "month")
    year_month = concat("year", lit("-"), "month").alias("year_month")
    return counts.select("year", "month", year_month, "incidents").orderBy("year_month")


def month_seasonality(
    incidents: DataFrame, years: Sequence[int | str] = STUDY_YEARS
) -> DataFrame:
    """Compute each calendar month's total and its average over the ``years`` with data for it.

    Totals alone would be biased towards the months covered by an incomplete final year. The
    average is rounded half up to a whole number.
    """
    return (
        count_by(filter_by_years(incidents, years), "year", "month")
        .groupBy("month")
        .agg(
            F.sum("incidents").alias("incidents"), count("year").alias("years_observed")
        )
        .withColumn("avg_incidents", expr("round(incidents / years_observed)"))
        .orderBy("month")
    )


def hourly_counts_by_date(
    incidents: DataFrame, dates: Sequence[str] = STUDY_DATES
) -> DataFrame:
    """Count incidents per hour on each of ``dates``, earliest date first."""
    counts = count_by(filter_by_dates(incidents, dates), "hour", "date_text")
    return counts.orderBy(*asc_nulls_last(parse_date_lenient(), "date_text", "hour"))


def hourly_totals(
    incidents: DataFrame, dates: Sequence[str] = STUDY_DATES
) -> DataFrame:
    """Count incidents per hour, aggregated across ``dates``."""
    return count_by(filter_by_dates(incidents, dates), "hour").orderBy(
        *asc_nulls_last("hour")
    )


def hourly_category_counts(
    incidents: DataFrame, dates: Sequence[str] = STUDY_DATES
) -> DataFrame:
    """Count incidents per hour and category, aggregated across ``dates``."""
    counts = count_by(filter_by_dates(incidents, dates), "hour", "category")
    return counts.orderBy(*asc_nulls_last("hour", "category"))
