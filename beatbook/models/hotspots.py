"""Weekly incident forecasts per grid cell.

A cell's baseline forecast is its weekly rate over the last year. It is adjusted towards the rates
of the last quarter, to track moving hot spots, and of the last three years, to reduce noise in
low-volume cells. The corrections are weighted by backtesting on the weeks of the previous year.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, desc, expr, floor, lit, row_number

from beatbook.functions.dates import parse_date_strict
from beatbook.functions.grid import CELL_METRES, cell_columns
from beatbook.functions.predicates import has_position
from beatbook.models import HOLDOUT_YEAR
from beatbook.models.blending import apply_corrections
from beatbook.operators.relational import count_by, parse_and_drop_invalid
from beatbook.sources.folders import scratch_table

_CELL_KEYS = ("cell_x", "cell_y")
_LOOKBACK_WEEKS = {"quarter": 13, "year": 52, "years": 156}
_BACKTEST_WEEKS = 52

# Start of the longest lookback window. Older reports only establish that a cell has a history.
_EARLIEST_WEEK = -_BACKTEST_WEEKS - _LOOKBACK_WEEKS["years"]


def hotspot_forecast(
    reports: DataFrame, year: int = HOLDOUT_YEAR, cell_metres: int = CELL_METRES
) -> DataFrame:
    """Return each known cell's weekly ``forecast`` and ``rank`` for every Monday of ``year``.

    A forecast uses only reports that were both dated and filed before that Monday, and a cell is
    known once it has such a report. ``actual`` counts the reports dated in the week, regardless of
    filing date.
    """
    first_monday = date(year, 1, 1) + timedelta(-date(year, 1, 1).weekday() % 7)
    num_weeks = (date(year, 12, 31) - first_monday).days // 7 + 1
    counts = scratch_table(
        _weekly_counts(reports, first_monday, num_weeks, cell_metres), "weekly"
    )
    rates = scratch_table(_compute_rolling_rates(counts, num_weeks), "rates")

    backtest = rates.filter((col("week") < 0) & lit(_has_full_backtest_history(counts)))
    forecast = apply_corrections(
        backtest, "year", [expr("quarter - year"), expr("years - year")]
    )
    rank_window = Window.partitionBy("week").orderBy(desc("forecast"), *_CELL_KEYS)
    return (
        rates.filter("week >= 0")
        .withColumn("forecast", forecast)
        .select(
            date_add(lit(first_monday), 7 * col("week")).alias("week_start"),
            *(*_CELL_KEYS, "actual", "forecast"),
            row_number().over(rank_window).alias("rank"),
        )
    )


def _weekly_counts(
    reports: DataFrame, first_monday: date, num_weeks: int, cell_metres: int
) -> DataFrame:
    """Count incidents by cell, incident week (``dated``) and first week available (``known``)."""

    def week_index_sql(date_sql: str) -> str:
        return f"int(floor(datediff({date_sql}, DATE '{first_monday}') / 7))"

    incident_week = expr(
        f"greatest({week_index_sql('date')}, {_EARLIEST_WEEK - 1}) AS dated"
    )
    known_sql = f"greatest({week_index_sql('greatest(date, date(filed_at))')} + 1, {-_BACKTEST_WEEKS})"
    valid_reports = parse_and_drop_invalid(
        reports.filter(has_position()), date=parse_date_strict()
    )
    keys = (
        *cell_columns(cell_metres),
        incident_week,
        expr(f"least({known_sql}, {num_weeks}) AS known"),
    )
    return count_by(valid_reports, *keys).filter(col("dated") < num_weeks)


def _compute_rolling_rates(counts: DataFrame, num_weeks: int) -> DataFrame:
    """Compute the ``actual`` count and each lookback's weekly rate per known cell and ``week``.

    A count is added to a rolling sum when it becomes known and subtracted when it leaves the
    lookback window, so a running sum of these deltas takes one pass over a cell's weeks. To prevent
    data leakage, ``actual`` for a backtest week excludes reports filed after the year began.
    """
    actual_sql = "if(dated >= 0 OR known <= 0, incidents, 0)"
    delta_exprs = [f"dated, 'actual', {actual_sql}", "known, 'known', incidents"]
    delta_exprs += [
        f"greatest(known, dated + {n + 1}), '{span}', incidents"
        for span, n in _LOOKBACK_WEEKS.items()
    ]
    stack_sql = (
        f"stack({len(delta_exprs)}, {', '.join(delta_exprs)}) AS (week, kind, n)"
    )
    deltas = counts.selectExpr(*_CELL_KEYS, stack_sql)
    all_weeks = expr(f"explode(sequence({-_BACKTEST_WEEKS}, {num_weeks - 1}))")
    calendar = counts.select(*_CELL_KEYS).distinct().withColumn("week", all_weeks)
    kinds = ("actual", "known", *_LOOKBACK_WEEKS)
    sums = (expr(f"sum(if(kind = '{kind}', n, 0)) AS {kind}") for kind in kinds)
    weekly = (
        deltas.filter(col("week").between(-_BACKTEST_WEEKS, num_weeks - 1))
        .unionByName(calendar, allowMissingColumns=True)
        .repartition(*_CELL_KEYS)
        .groupBy(*_CELL_KEYS, "week")
        .agg(*sums)
    )
    window = Window.partitionBy(*_CELL_KEYS).orderBy("week")
    rates = {
        span: F.sum(expr(f"known - {span}")).over(window) / n
        for span, n in _LOOKBACK_WEEKS.items()
    }
    return weekly.withColumns({**rates, "known": F.sum("known").over(window)}).filter(
        "known > 0"
    )


def _has_full_backtest_history(counts: DataFrame) -> bool:
    """Check that every quarter the backtest uses had enough reports filed before the year began.

    The smallest quarterly total must be at least a fifth of the second largest.
    """
    history = counts.filter(f"known <= 0 AND dated >= {_EARLIEST_WEEK}")
    quarters = history.groupBy(floor(col("dated") / _LOOKBACK_WEEKS["quarter"])).agg(
        F.sum("incidents")
    )
    totals = sorted(total for _, total in quarters.collect())
    return (
        len(totals) * _LOOKBACK_WEEKS["quarter"] == -_EARLIEST_WEEK
        and 5 * totals[0] >= totals[-2]
    )
