"""Nowcasts that adjust recent counts for reporting delay.

Uses the chain-ladder method (Lawless, 1994). Among reports at least d days old and filed within d
days, the factor for d is the fraction filed in fewer than d. The product of the factors for all d
greater than a date's age estimates the share of that date's reports filed so far.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    datediff,
    expr,
    lit,
    product,
    sort_array,
    struct,
    try_divide,
    when,
)

from beatbook.functions.dates import parse_date_strict
from beatbook.operators.relational import parse_and_drop_invalid


def recent_count_nowcast(reports: DataFrame, as_of: date, days: int = 56) -> DataFrame:
    """Estimate daily counts per category for the ``days`` days up to ``as_of``.

    Each ``report_id`` is counted once. ``reported`` counts the reports filed by ``as_of``,
    ``completeness`` is their expected share of the final count, and ``nowcast`` is
    ``reported / completeness``. ``eventual`` counts reports regardless of filing date. Categories
    with no reports filed by ``as_of`` are omitted.
    """
    report_delays = parse_and_drop_invalid(reports, date=parse_date_strict()).select(
        "report_id",
        "category",
        datediff(lit(as_of), "date").alias("age"),
        expr("greatest(datediff(date(filed_at), date), 0) AS delay"),
    )
    # A report contributes to the factor for d when delay <= d <= age, so histograms of delay and
    # age are sufficient. They have at most one row per category and calendar day.
    unpivoted = (
        report_delays.filter("age >= 0")
        .distinct()
        .selectExpr(
            "category",
            "delay <= age AS known",
            "stack(2, delay, true, age, false) AS (d, is_delay)",
        )
    )
    histograms = unpivoted.groupBy("category", "d").agg(
        expr("count_if(is_delay AND known) AS filed"),
        expr("count_if(NOT is_delay AND known) AS reported"),
        expr("count_if(NOT is_delay) AS eventual"),
    )
    window = Window.partitionBy("category").orderBy("d")
    risk_set_size = F.sum(expr("filed - reported")).over(window) + col("reported")
    factor = coalesce(1 - try_divide("filed", risk_set_size), lit(1.0))
    factors = histograms.withColumn("factor", factor)

    recent = when(col("d") < days, struct("d", "factor", "reported", "eventual"))
    category_stats = factors.groupBy("category").agg(
        F.sum("reported").alias("known"),
        product(when(col("d") >= days, col("factor")).otherwise(1.0)).alias("beyond"),
        sort_array(collect_list(recent)).alias("recent"),
    )
    day_stats_sql = "get(filter(recent, day -> day.d = age), 0)"
    return (
        category_stats.filter("known > 0")
        .withColumn("age", expr(f"explode(sequence(0, {days - 1}))"))
        .selectExpr(
            "category",
            f"date_sub(DATE '{as_of}', age) AS incident_date",
            f"coalesce({day_stats_sql}.reported, 0) AS reported",
            """aggregate(filter(recent, day -> day.d > age).factor, beyond, (a, b) -> a * b)
               AS completeness""",
            "try_divide(reported, completeness) AS nowcast",
            f"coalesce({day_stats_sql}.eventual, 0) AS eventual",
        )
    )
