"""Alerts for spikes in reports per district and category between consecutive 24-hour windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor, inline

from beatbook.functions.dates import MINUTES_PER_DAY, epoch_minute, from_epoch_minute
from beatbook.functions.predicates import has_district
from beatbook.streaming.job import StreamingJob, build_upsert_job

# Windows are 24 hours long and slide in six-hour steps.
_STEPS_PER_DAY = 4
_STEP_MINUTES = MINUTES_PER_DAY // _STEPS_PER_DAY
_STEPS_PER_WEEK = 7 * _STEPS_PER_DAY

# Counters cover the preceding day, the week itself, and its last window's overlap with the next.
_NUM_COUNTERS = _STEPS_PER_DAY + _STEPS_PER_WEEK + _STEPS_PER_DAY - 1


def surge_alerts(
    reports: DataFrame, folder: str, min_incidents: int = 3, factor: int = 2
) -> StreamingJob:
    """Flag windows with at least ``min_incidents`` reports and ``factor`` times the prior day's.

    The state holds one row of six-hour counters per district, category and week, which is enough to
    compute that week's alerts. When a micro-batch updates a week, its list of alerts is rewritten.
    This retracts alerts invalidated by late data without a join or a read of the output table.
    """
    if min_incidents < 1:
        raise ValueError("min_incidents must be at least 1")
    key = ["district", "category", "week"]
    first_week = f"floor((step - {_STEPS_PER_DAY - 1}) / {_STEPS_PER_WEEK})"
    last_week = f"floor((step + {_STEPS_PER_DAY}) / {_STEPS_PER_WEEK})"
    counters = ", ".join(
        f"count_if(counter = {index})" for index in range(_NUM_COUNTERS)
    )
    weekly_counts = (
        reports.filter(has_district() & col("category").isNotNull())
        .withColumn("step", floor(epoch_minute("filed_at") / _STEP_MINUTES))
        .withColumn("week", expr(f"explode(sequence({first_week}, {last_week}))"))
        .withColumn(
            "counter", expr(f"step - week * {_STEPS_PER_WEEK} + {_STEPS_PER_DAY}")
        )
        .groupBy(*key)
        .agg(expr(f"array({counters}) AS counters"))
    )

    def sum_window(offset: int) -> str:
        return " + ".join(
            f"counters[step + {offset + i}]" for i in range(_STEPS_PER_DAY)
        )

    window = f"struct(step, {sum_window(_STEPS_PER_DAY)} AS incidents, {sum_window(0)} AS previous)"
    alerts = f"""filter(transform(sequence(0, {_STEPS_PER_WEEK - 1}), step -> {window}),
                        w -> w.incidents >= greatest({min_incidents}, {factor} * w.previous))"""
    return build_upsert_job(
        weekly_counts.selectExpr(*key, f"{alerts} AS alerts"),
        folder,
        key,
        _explode_alerts,
    )


def _explode_alerts(weeks: DataFrame) -> DataFrame:
    start = from_epoch_minute(
        expr(f"(week * {_STEPS_PER_WEEK} + step) * {_STEP_MINUTES}")
    )
    return weeks.select("*", inline("alerts")).select(
        "district",
        "category",
        start.alias("window_start"),
        "incidents",
        col("previous").alias("previous_incidents"),
    )
