"""Time series analyses: year-to-date growth, moving averages, spikes, slopes and change points.

Only reports with a valid ``MM/dd/yyyy`` date are included. Each analysis aggregates them into daily
or monthly counts in one scan. Window functions run over those counts, so window sizes depend on
the date range rather than the number of reports.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_from_unix_date,
    expr,
    lit,
    row_number,
    sqrt,
    try_divide,
    unix_date,
    when,
    year,
)

from beatbook.functions.dates import month_index, month_start, parse_date_strict
from beatbook.functions.predicates import has_district, in_zone
from beatbook.operators.relational import (
    count_by,
    scalar,
    group_total,
    parse_and_drop_invalid,
    previous_year_value,
)
from beatbook.schema import ZONE_FLAGS
from beatbook.session import get_parallelism
from beatbook.sources.folders import checkpoint


def year_to_date_change(reports: DataFrame) -> DataFrame:
    """Compute each category's year-over-year growth in year-to-date incidents.

    Every year is cut off at the month and day of the table's latest date, so an incomplete final
    year is comparable. ``growth`` is null if the previous year had no incidents by the cutoff.
    """
    daily = checkpoint(
        count_by(
            parse_and_drop_invalid(reports, date=parse_date_strict()),
            "category",
            "date",
        )
    )
    within_cutoff = "month(date) * 100 + day(date) <= month(latest) * 100 + day(latest)"
    yearly = (
        daily.withColumn("latest", scalar(daily, F.max("date")))
        .groupBy("category", year("date").alias("year_num"))
        .agg(expr(f"sum(if({within_cutoff}, incidents, 0)) AS incidents"))
    )
    previous_incidents = coalesce(previous_year_value("incidents", "category"), lit(0))
    growth = expr("try_divide(incidents - previous_incidents, previous_incidents)")
    return yearly.withColumn("previous_incidents", previous_incidents).withColumn(
        "growth", growth
    )


def daily_moving_average(
    reports: DataFrame, districts: DataFrame, spans: Sequence[int] = (7, 28)
) -> DataFrame:
    """Build zero-filled daily counts per listed district, with trailing means over ``spans`` days.

    The calendar runs from the table's first date to its last. Near its start, each mean covers
    only the days available.
    """
    daily = _daily_district_counts(reports)
    partitioned_districts = districts.repartition(
        get_parallelism(reports.sparkSession), "district"
    )
    calendar = partitioned_districts.select(
        "district",
        scalar(daily, F.min("day")).alias("first_day"),
        scalar(daily, F.max("day")).alias("last_day"),
    ).selectExpr("district", "explode(sequence(first_day, last_day)) AS day")
    series = calendar.join(daily, ["district", "day"], "left").fillna({"incidents": 0})
    district_window = Window.partitionBy("district").orderBy("day")
    moving_averages = [
        avg("incidents")
        .over(district_window.rowsBetween(1 - days, 0))
        .alias(f"avg_{days}")
        for days in spans
    ]
    date = date_from_unix_date("day").alias("incident_date")
    return series.select("district", date, "incidents", *moving_averages)


def daily_spikes(
    reports: DataFrame,
    baseline_days: int = 28,
    z_threshold: int = 3,
    min_incidents: int = 3,
) -> DataFrame:
    """Find days when a district's z-score against its trailing baseline exceeds ``z_threshold``.

    Days without incidents count as zeros in the baseline. They don't affect its sums, so no gap
    filling is needed. The comparison uses integer arithmetic so that rounding errors can't flag a
    day exactly ``z_threshold`` standard deviations above the mean.
    """
    daily = _daily_district_counts(reports)
    baseline_window = (
        Window.partitionBy("district").orderBy("day").rangeBetween(-baseline_days, -1)
    )
    count = col("incidents").cast("decimal(16, 0)")
    baseline_sums = daily.filter(has_district()).withColumns(
        {
            "total": coalesce(F.sum(count).over(baseline_window), lit(0)),
            "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
        }
    )
    # With n = baseline_days, these are n * (count - mean) and n^2 * variance.
    scaled_excess = baseline_days * count - col("total")
    scaled_variance = baseline_days * col("squares") - col("total") * col("total")
    has_baseline = col("day") >= scalar(daily, F.min("day")) + baseline_days
    is_spike = (
        (count >= min_incidents)
        & (scaled_excess > 0)
        & (scaled_excess * scaled_excess > z_threshold**2 * scaled_variance)
    )
    return baseline_sums.filter(has_baseline & is_spike).select(
        "district",
        date_from_unix_date("day").alias("incident_date"),
        "incidents",
        (col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
    )


def category_trend_slopes(reports: DataFrame) -> DataFrame:
    """Compute the least-squares slope of monthly counts for each district and category.

    The last month may be incomplete and is excluded; empty months count as zero. Month positions
    are 0 to n - 1, so their sums have a closed form and only months with incidents are needed.
    """
    monthly = _count_by_complete_month(reports, "district", "category")
    n = col("months").cast("double")
    scaled_covariance = expr(
        "double(2 * moment - (months - 1) * cast(incidents AS decimal(20, 0)))"
    )
    slope = try_divide(6 * scaled_covariance, n * (n * n - 1)).alias("slope")
    return (
        monthly.filter(has_district() & col("category").isNotNull())
        .groupBy("district", "category", "months")
        .agg(
            F.sum("incidents").alias("incidents"),
            expr("sum(position * cast(incidents AS decimal(20, 0))) AS moment"),
        )
        .select("district", "category", "incidents", slope)
    )


def zone_trend_breaks(
    reports: DataFrame, flags: Sequence[str] = ZONE_FLAGS
) -> DataFrame:
    """Find the change point in the mean of each category's monthly zone counts.

    The chosen split minimizes the squared deviation from the two segment means, with ties broken
    by the earliest month. Given a total of T over n months, of which S falls in the first k, this
    is the split that maximizes (nS - kT)^2 / (k(n - k)).
    """
    masked_reports = reports.withColumn(
        "category", when(in_zone(flags), col("category"))
    )
    monthly = _count_by_complete_month(masked_reports, "category").filter(
        "category IS NOT NULL"
    )
    calendar = (
        monthly.select("category", "months")
        .distinct()
        .withColumn("position", expr("explode(sequence(0, months - 1))"))
    )
    series = calendar.join(monthly.drop("months"), ["category", "position"], "left")
    category_window = Window.partitionBy("category")
    splits = series.fillna({"incidents": 0}).select(
        "category",
        "months",
        (col("position") + 1).alias("k"),
        F.max("first_month").over(category_window).alias("first_month"),
        F.sum("incidents").over(category_window.orderBy("position")).alias("before"),
        group_total("category").alias("total"),
    )
    scored = splits.filter("k < months").selectExpr(
        "*",
        "cast(months * before - k * total AS decimal(18, 0)) AS gap",
        "cast(bigint(k) * (months - k) AS decimal(10, 0)) AS weight",
    )
    # Compare quotient and remainder as decimals; doubles can't tell exact ties from near ties.
    quotient = expr("(gap * gap - gap * gap % weight) / weight")
    remainder = expr("cast(gap * gap % weight AS decimal(20, 10)) / weight")
    rank_window = category_window.orderBy(quotient.desc(), remainder.desc(), "k")
    best_splits = scored.withColumn("place", row_number().over(rank_window)).filter(
        "place = 1"
    )
    return best_splits.select(
        "category",
        month_start(expr("first_month + k")).alias("break_month"),
        expr("before / k AS mean_before"),
        expr("(total - before) / (months - k) AS mean_after"),
    )


def _daily_district_counts(reports: DataFrame) -> DataFrame:
    """Count incidents per district and ``day`` since the Unix epoch, including unknown districts."""
    parsed = parse_and_drop_invalid(reports, day=unix_date(parse_date_strict()))
    return checkpoint(count_by(parsed, "district", "day"))


def _count_by_complete_month(reports: DataFrame, *keys: str) -> DataFrame:
    """Count incidents per ``keys`` and month, excluding the table's last month.

    ``position`` is the offset from the first month, and ``months`` is the number of months covered.
    """
    parsed = parse_and_drop_invalid(reports, date=parse_date_strict())
    monthly = checkpoint(count_by(parsed, *keys, month_index("date").alias("index")))
    with_bounds = monthly.withColumns(
        {
            "first_month": scalar(monthly, F.min("index")),
            "last": scalar(monthly, F.max("index")),
        }
    )
    return with_bounds.filter("index < last").selectExpr(
        *keys,
        "incidents",
        "first_month",
        "index - first_month AS position",
        "last - first_month AS months",
    )
