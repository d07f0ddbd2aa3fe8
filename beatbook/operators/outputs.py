"""Small, sorted results for display: row previews and chart series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, inline, lit, struct, when

from beatbook.functions.predicates import has_district, in_zone
from beatbook.operators.relational import asc_nulls_last, count_by
from beatbook.schema import STUDY_DATES, STUDY_YEARS, STUDY_ZONE_CATEGORIES


def preview(
    df: DataFrame, n: int = 100, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` or all columns, regardless of storage order."""
    return df.orderBy(*asc_nulls_last(*(order_by or df.columns))).limit(n)


def chart_series(df: DataFrame, name: str, x: str, y: str = "incidents") -> DataFrame:
    """Convert a DataFrame to chart points (``series``, ``x``, ``y``), sorted by ``x``."""
    return df.orderBy(*asc_nulls_last(x)).select(
        lit(name).alias("series"),
        col(x).cast("string").alias("x"),
        col(y).cast("double").alias("y"),
    )


def build_study_charts(
    incidents: DataFrame,
    years: Sequence[int | str] = STUDY_YEARS,
    dates: Sequence[str] = STUDY_DATES,
    categories: Sequence[str] = STUDY_ZONE_CATEGORIES,
) -> DataFrame:
    """Compute the data points for all study charts in a single scan.

    The series are ``district``, ``month``, ``season``, ``hour``, ``zone``, and one zone series
    named after each of ``categories``. Each row is exploded into the points it contributes to.
    ``y`` is the mean count over a point's parts; only ``season`` has multiple parts, one per year.
    """
    in_years = col("year").isin([str(year) for year in years])
    is_in_zone = col("zoned")
    points = array(
        _build_chart_point(has_district(), lit("district"), col("district")),
        _build_chart_point(in_years, lit("month"), concat("year", lit("-"), "month")),
        _build_chart_point(in_years, lit("season"), col("month"), part=col("year")),
        _build_chart_point(
            col("date_text").isin(list(dates)), lit("hour"), col("hour")
        ),
        _build_chart_point(is_in_zone, lit("zone"), col("year")),
        _build_chart_point(
            is_in_zone & col("category").isin(list(categories)),
            col("category"),
            col("year"),
        ),
    )
    exploded = incidents.withColumn("zoned", in_zone()).select(inline(points))
    return (
        count_by(exploded.filter("series IS NOT NULL"), "series", "x", "part")
        .groupBy("series", "x")
        .agg(F.round(avg("incidents")).alias("y"))
        .orderBy(*asc_nulls_last("series", "x"))
    )


def _build_chart_point(
    condition: Column, series: Column, x: Column, part: Column | str = ""
) -> Column:
    point = struct(series.alias("series"), x.alias("x"), lit(part).alias("part"))
    return when(condition, point)
