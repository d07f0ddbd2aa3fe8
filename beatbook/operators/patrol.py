"""Patrol planning: weekly incident profiles, peak hours, officer allocation and beat selection."""

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    row_number,
    struct,
    try_mod,
    weekday,
)

from beatbook.functions.dates import (
    WEEKDAYS,
    parse_hour,
    shift_start,
    parse_date_strict,
)
from beatbook.functions.grid import CELL_METRES
from beatbook.functions.predicates import has_district
from beatbook.operators.hotspots import cell_counts, explode_to_neighbours
from beatbook.operators.relational import (
    count_by,
    scalar,
    create_small_dataframe,
    top_k,
    top_k_per_group,
    parse_and_drop_invalid,
)
from beatbook.sources.folders import checkpoint

SHIFT_HOURS = 8

_BEATS_SCHEMA = (
    "pick int, cell_x int, cell_y int, new_incidents bigint, covered_share double"
)

# A beat is 3x3 cells, so it overlaps the beats centred in its 5x5 neighbourhood.
_MAX_OVERLAPPING_BEATS = 25


def weekday_hour_matrix(reports: DataFrame) -> DataFrame:
    """Count incidents per known district, with 24 hourly rows and one column per weekday."""
    weekdays = [day.lower() for day in WEEKDAYS]
    parsed = parse_and_drop_invalid(
        reports.filter(has_district()),
        hour_num=parse_hour(),
        day=weekday(parse_date_strict()),
    )
    weekday_aggs = [
        expr(f"count_if(day = {i}) AS {day}") for i, day in enumerate(weekdays)
    ]
    counts = parsed.groupBy("district", "hour_num").agg(
        *weekday_aggs, count("*").alias("incidents")
    )
    map_entry = struct("hour_num", struct(*weekdays, "incidents"))
    return (
        counts.groupBy("district")
        .agg(map_from_entries(collect_list(map_entry)).alias("hours"))
        .withColumn("hour_num", expr("explode(sequence(0, 23))"))
        .selectExpr(
            "district",
            "hour_num",
            *(
                f"coalesce(hours[hour_num].{name}, 0) AS {name}"
                for name in [*weekdays, "incidents"]
            ),
        )
    )


def peak_patrol_windows(reports: DataFrame, window_hours: int = 4) -> DataFrame:
    """Find the ``window_hours`` consecutive hours with the most incidents per district and category.

    A window may cross midnight. Ties are broken by the earliest start hour.
    """
    group_keys = ["district", "category"]
    valid_reports = reports.filter(has_district() & col("category").isNotNull())
    counts = count_by(
        parse_and_drop_invalid(valid_reports, hour_num=parse_hour()),
        *group_keys,
        "hour_num",
    )
    window_counts = (
        counts.withColumn("lead", expr(f"explode(sequence(0, {window_hours - 1}))"))
        .groupBy(*group_keys, expr("pmod(hour_num - lead, 24) AS start_hour"))
        .agg(F.sum("incidents").alias("window_incidents"))
        .withColumn(
            "counted", F.sum("window_incidents").over(Window.partitionBy(*group_keys))
        )
        .withColumn("incidents", expr(f"counted div {window_hours}"))
    )
    peaks = top_k_per_group(
        window_counts, 1, group_keys, "window_incidents", "start_hour"
    )
    share = expr("window_incidents / incidents AS share")
    return peaks.select(
        *group_keys, "start_hour", "window_incidents", "incidents", share
    )


def patrol_allocation(
    reports: DataFrame, districts: DataFrame, shift_hours: int = SHIFT_HOURS
) -> DataFrame:
    """Allocate all officers across the listed districts and shifts in proportion to incidents.

    Uses the largest remainder method with integer arithmetic, so allocations sum to the total
    number of officers. Exact ties are broken by district, then by shift start, both ascending.
    """
    allocation_keys = ["district", "shift_start"]
    counts = count_by(
        reports, "district", shift_start(shift_hours).alias("shift_start")
    )
    shifts = explode(lit(list(range(0, 24, shift_hours)))).alias("shift_start")
    total_officers = scalar(districts, F.sum(greatest("officers", lit(0)))).alias(
        "pool"
    )
    district_shifts = (
        districts.select("district", total_officers)
        .select("*", shifts)
        .join(counts, allocation_keys, "left")
    )
    # A single partition is safe: it has one row per listed district and shift at any report volume.
    global_window = Window.partitionBy("pool")
    quotas = (
        district_shifts.fillna({"incidents": 0})
        .withColumn("counted", F.sum("incidents").over(global_window))
        .withColumn("claim", expr("cast(pool AS decimal(19, 0)) * incidents"))
        .withColumn("whole", expr("claim div greatest(counted, 1)"))
    )
    remainder_rank = row_number().over(
        global_window.orderBy(try_mod("claim", "counted").desc(), *allocation_keys)
    )
    unallocated = col("pool") - F.sum("whole").over(global_window)
    gets_extra_officer = (col("counted") > 0) & (remainder_rank <= unallocated)
    officers = (col("whole") + gets_extra_officer.cast("int")).alias("officers")
    return quotas.select(*allocation_keys, "incidents", officers)


def patrol_beat_cover(
    reports: DataFrame, max_beats: int = 12, cell_metres: int = CELL_METRES
) -> DataFrame:
    """Greedily select beats of 3x3 cells, each covering the most incidents not yet covered.

    Each selection reduces the marginal gain of at most 25 beats. The top 25 * ``max_beats``
    candidates therefore always include an unaffected beat that no excluded beat can outrank. Spark
    ranks all beats once, and selecting from the top candidates matches a full grid search exactly.
    """
    cells = checkpoint(cell_counts(reports, cell_metres))
    member_cell = expr("struct(cell_x - dx AS x, cell_y - dy AS y, incidents)")
    candidates = (
        explode_to_neighbours(cells)
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("incidents").alias("worth"),
            collect_list(member_cell).alias("members"),
            bool_or("is_centre").alias("occupied"),
        )
        .filter("occupied")
        .withColumn("total", scalar(cells, F.sum("incidents")))
    )
    top_candidates = top_k(
        candidates, _MAX_OVERLAPPING_BEATS * max_beats, "worth", "cell_x", "cell_y"
    )
    return create_small_dataframe(
        reports.sparkSession,
        _select_beats_greedily(top_candidates.collect(), max_beats),
        _BEATS_SCHEMA,
    )


def _select_beats_greedily(candidates: list[Row], max_beats: int) -> list[tuple]:
    """Select up to ``max_beats`` beats by marginal gain, stopping early if none adds coverage."""
    covered_cells: dict[tuple[int, int], int] = {}

    def marginal_gain(beat: Row) -> int:
        return sum(
            incidents for x, y, incidents in beat.members if (x, y) not in covered_cells
        )

    selected = []
    while candidates and len(selected) < max_beats:
        best = min(
            candidates,
            key=lambda beat: (-marginal_gain(beat), beat.cell_x, beat.cell_y),
        )
        new_incidents = marginal_gain(best)
        covered_cells.update({(x, y): incidents for x, y, incidents in best.members})
        covered_share = sum(covered_cells.values()) / best.total
        selected.append(
            (len(selected) + 1, best.cell_x, best.cell_y, new_incidents, covered_share)
        )
        candidates = [beat for beat in candidates if marginal_gain(beat)]
    return selected
