"""Forecast each district's incidents a year ahead, by month or by hour of the week.

The baseline is seasonal naive (last year's count for the same time slot), with four corrections:

* a calendar adjustment for the number of days in the slot in each year;
* shrinkage towards the district's own seasonal pattern, weighting recent years most;
* shrinkage towards the citywide seasonal pattern;
* growth, estimated as the median of the city's last three year-on-year ratios.

Their weights are fitted on earlier years, so nothing depends on the size of the table. Only
complete years are compared. With too few of them, the forecast falls back to the baseline.

An outlier far above the same slot in adjacent years, such as a bulk entry on one day, would distort
the patterns, so it is replaced with the larger adjacent count. Only last year's excess is added
back, since a single year can't distinguish a one-off spike from a level shift.
"""

from calendar import isleap
from collections.abc import Mapping
from itertools import pairwise
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    explode,
    flatten,
    greatest,
    lit,
    month,
    try_divide,
    weekday,
)

from beatbook.functions.dates import parse_hour, parse_date_strict
from beatbook.models import HOLDOUT_YEAR
from beatbook.models.blending import apply_corrections
from beatbook.operators.relational import (
    count_by,
    sum_by,
    group_total,
    parse_and_drop_invalid,
)
from beatbook.sources.folders import checkpoint, scratch_table

# Exponential decay factor: each year's weight relative to the following year.
_DECAY = 0.8

_GROWTH_YEARS = 3

# A count is an outlier above three times the larger adjacent-year count, plus a margin for noise.
_OUTLIER_THRESHOLD_EXPR = "3 * nearby + 10 * sqrt(nearby + 1)"


class _Slots(NamedTuple):
    """Time slot columns with their ranges, and SQL for a slot's number of days in ``{year}``."""

    columns: Mapping[str, tuple[int, int]]
    days: str


_MONTH_SLOTS = _Slots(
    {"month_num": (1, 12)}, "day(last_day(make_date({year}, month_num, 1)))"
)
_WEEK_HOUR_SLOTS = _Slots(
    {"weekday_num": (1, 7), "hour_num": (0, 23)},
    """ceil((dayofyear(make_date({year}, 12, 31))
             - pmod(weekday_num - 1 - weekday(make_date({year}, 1, 1)), 7)) / 7)""",
)


def district_volume_forecast(
    reports: DataFrame, districts: DataFrame, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return each listed district's ``forecast`` and ``actual`` count per month of ``year``."""
    parsed = parse_and_drop_invalid(reports, date=parse_date_strict()).withColumn(
        "month_num", month("date")
    )
    month_start = f"make_date({year}, month_num, 1) AS month_start"
    monthly = _forecast_slots(parsed, districts, _MONTH_SLOTS, year)
    return monthly.selectExpr("district", month_start, "actual", "forecast")


def hourly_demand_forecast(
    reports: DataFrame, districts: DataFrame, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Like :func:`district_volume_forecast`, for each hour of each weekday (1 is Monday)."""
    parsed = parse_and_drop_invalid(
        reports, date=parse_date_strict(), hour_num=parse_hour()
    )
    parsed = parsed.withColumn("weekday_num", weekday("date") + 1)
    return _forecast_slots(parsed, districts, _WEEK_HOUR_SLOTS, year)


def _forecast_slots(
    reports: DataFrame, districts: DataFrame, slots: _Slots, year: int
) -> DataFrame:
    """Forecast every slot from the rows before ``year``."""
    grid = districts.select("district")
    daily = count_by(reports, "district", *slots.columns, "date").join(grid, "district")
    daily = scratch_table(daily.withColumn("year_num", F.year("date")), "daily")
    years = [*_find_complete_years(daily, year - 1), year]
    for name, (first, last) in slots.columns.items():
        grid = grid.withColumn(name, F.expr(f"explode(sequence({first}, {last}))"))
    grid = grid.withColumn("year_num", explode(lit(years)))
    counts = grid.join(sum_by(daily, *grid.columns), grid.columns, "left").fillna(0)

    history = checkpoint(_with_lag_features(counts, slots, year))
    history = history.withColumns(_build_corrections(history, slots, year))
    training = history.filter(f"year_num < {year} AND previous IS NOT NULL")
    corrections = [
        col(name) for name in ("calendar", "own_pattern", "city_pattern", "growth")
    ]
    forecast = apply_corrections(training, "previous", corrections) + col("surplus")
    return history.filter(col("year_num") == year).select(
        "district",
        *slots.columns,
        col("incidents").alias("actual"),
        forecast.alias("forecast"),
    )


def _find_complete_years(daily: DataFrame, last_year: int) -> list[int]:
    """Return the complete years up to ``last_year``, or just ``last_year`` if it is incomplete.

    A complete year has no nearly empty month, and no gap at either end longer than chance explains.
    """
    months = daily.filter(col("year_num") <= last_year).groupBy(
        "year_num", month("date")
    )
    years = months.agg(
        F.expr("sum(incidents) AS n"), F.expr("collect_set(dayofyear(date)) days")
    )
    # Safe to collect: at most 366 day numbers for each of 9,999 years.
    years = years.groupBy("year_num").agg(
        collect_list("n"), flatten(collect_list("days"))
    )
    complete_years = []
    for year, counts, days in sorted(years.collect()):
        n_days = 365 + isleap(year)
        edge_gap = max(min(days) - 1, n_days - max(days))
        mean_gap = n_days / len(days) - 1
        has_all_months = len(counts) == 12 and 5 * min(counts) >= sorted(counts)[-2]
        if has_all_months and edge_gap <= 1 + 10 * mean_gap:
            complete_years.append(year)
    return complete_years if last_year in complete_years else [last_year]


def _with_lag_features(counts: DataFrame, slots: _Slots, year: int) -> DataFrame:
    """Add each slot's outlier-adjusted ``actual`` count and its one-year lag features.

    These are the ``previous`` year's count, the ``surplus`` removed from it as an outlier, and
    ``past``, the exponentially decayed sum of all earlier years.
    """
    window = Window.partitionBy("district", *slots.columns).orderBy("year_num")

    def shift_years(expr: str, offset: int) -> Column:
        return F.max(F.expr(expr)).over(window.rangeBetween(offset, offset))

    observed = f"if(year_num < {year}, incidents, NULL)"
    decayed = F.expr(f"actual * pow({_DECAY}, {year} - year_num)")
    return (
        counts.withColumn(
            "nearby", greatest(shift_years(observed, -1), shift_years(observed, 1))
        )
        .withColumn(
            "actual",
            F.expr(f"if(incidents > {_OUTLIER_THRESHOLD_EXPR}, nearby, incidents)"),
        )
        .withColumns(
            {
                "previous": shift_years("actual", -1),
                "surplus": shift_years("incidents - actual", -1),
                "past": F.sum(decayed).over(
                    window.rangeBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
    )


def _build_corrections(
    history: DataFrame, slots: _Slots, year: int
) -> dict[str, Column]:
    """Build the additive corrections to the ``previous`` year's count."""

    def seasonal_correction(slot_total: Column, overall_total: Column) -> Column:
        level = group_total("district", "year_num", measure="previous")
        return level * try_divide(slot_total, overall_total) - col("previous")

    def decayed_total(*keys: str) -> Column:
        return group_total("year_num", *keys, measure="past")

    days, previous_days = (
        slots.days.format(year=expr) for expr in ("year_num", "year_num - 1")
    )
    return {
        "calendar": F.expr(f"previous * ({days} / {previous_days} - 1)"),
        "own_pattern": seasonal_correction(col("past"), decayed_total("district")),
        "city_pattern": seasonal_correction(
            decayed_total(*slots.columns), decayed_total()
        ),
        "growth": col("previous")
        * (_estimate_growth(history.filter(col("year_num") < year)) - 1),
    }


def _estimate_growth(history: DataFrame) -> Column:
    """Estimate the growth ratio for each ``year_num`` from earlier years; null if unavailable."""
    totals = sorted(sum_by(history, "year_num", measure="actual").collect())
    ratios, map_args = [], []
    for (previous_year, previous_total), (year, total) in pairwise(totals):
        if year == previous_year + 1 and previous_total:
            ratios.append(total / previous_total)
            map_args += [year + 1, median(ratios[-_GROWTH_YEARS:])]
    return create_map(*map(lit, map_args or [0, 1.0]))[col("year_num")]
