"""Outbreak detection based on Kulldorff's space-time permutation scan statistic (2005).

A scan window is a square area over a period. If location and time are independent, its expected
count is the area's cases in a category times the share of the city's cases in that period. This
controls for both consistently high-volume locations and citywide daily spikes.

Areas overlap by half and double in size at each scale, until one covers all reports. The search
covers every period that starts and ends on days with a case in the area, since adding an empty day
can only lower the score. Each area's best disjoint periods become candidates, which are selected
greedily by descending score.

P-values use an analytic bound, since Monte Carlo simulation would repeat the scan a thousand times.
The probability that a window reaches a log-likelihood ratio L is at most exp(-L) (Chernoff), which
is multiplied by the number of windows examined (Bonferroni). Windows overlap heavily, so the
p-value is conservative: it favours missing weak outbreaks over reporting false positives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, lit, log, unix_date

from beatbook.functions.dates import parse_date_strict
from beatbook.functions.grid import CELL_METRES, cell_columns, neighbour_offsets
from beatbook.functions.predicates import has_position
from beatbook.operators.periods import CumulativeCounts, find_disjoint_periods
from beatbook.operators.relational import (
    scalar,
    sum_by,
    group_total,
    parse_and_drop_invalid,
)
from beatbook.operators.skew import broadcast_if_small
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import checkpoint, scratch_table

register_pickle_by_value(__name__)

# An area is 2 by 2 blocks of 2 ** scale cells per side, and is keyed by its south-west block.
_AREA_KEYS = ("category", "scale", "area_x", "area_y")

# A task scans 16 by 16 areas at a time: at most 17 by 17 blocks times the number of calendar days.
_TILE = ("tile_x", "tile_y", "scale", "category")
_TILE_SIDE = 16

_SCAN_WINDOWS_SCHEMA = (
    "category string, scale int, area_x int, area_y int, first_day int, last_day int, "
    "cases bigint, expected double, score double, examined bigint"
)


def space_time_cluster_scan(
    reports: DataFrame, alpha: float = 0.01, cell_metres: int = CELL_METRES
) -> DataFrame:
    """Find areas and periods where a category has significant excess cases at level ``alpha``.

    Reports are deduplicated by case, category, cell and day. A window is suppressed only by an
    overlapping, higher-ranked window that is itself returned. East and north bounds are exclusive.
    """
    cells = scratch_table(_count_daily_cases(reports, cell_metres), "daily-cases")
    scales = _get_num_scales(cells)
    # The scan examines more windows than there are rows, so no lower score can be significant.
    min_score = np.log(max(cells.count(), 1) / alpha)

    def scan(tile: pa.Table) -> pa.Table:
        return _scan_tile(tile, min_score)

    tiles = _aggregate_blocks_by_tile(cells, scales).groupBy(*_TILE)
    windows = scratch_table(tiles.applyInArrow(scan, _SCAN_WINDOWS_SCHEMA), "windows")
    p_value = exp(log(scalar(windows, F.sum("examined"))) - col("score"))
    significant = checkpoint(
        windows.withColumn("p_value", p_value).filter(f"p_value <= {alpha}")
    )

    block_metres = f"shiftleft(bigint({cell_metres}), scale)"
    return select_non_overlapping_windows(significant, scales).selectExpr(
        "category",
        "date_from_unix_date(first_day) AS first_date",
        "date_from_unix_date(last_day) AS last_date",
        f"area_x * {block_metres} AS west_m",
        f"area_y * {block_metres} AS south_m",
        f"(area_x + 2) * {block_metres} AS east_m",
        f"(area_y + 2) * {block_metres} AS north_m",
        "cases",
        "expected",
        "cases / expected AS relative_risk",
        "score AS log_likelihood_ratio",
        "p_value",
    )


def select_non_overlapping_windows(windows: DataFrame, scales: int) -> DataFrame:
    """Apply non-maximum suppression: keep the top-scoring window, drop its overlaps, and repeat.

    Each iteration selects all windows that no longer overlap a higher-ranked window.
    """
    sort_key = expr(
        f"struct(-score AS weakness, {', '.join(_AREA_KEYS)}, first_day, last_day)"
    )
    ranked = windows.withColumn("standing", sort_key)
    overlaps = checkpoint(_find_overlapping_windows(ranked, scales))
    while not overlaps.isEmpty():
        outranked = overlaps.selectExpr("weaker AS stronger").distinct()
        resolved_overlaps = overlaps.join(outranked, "stronger", "left_anti")
        suppressed = checkpoint(resolved_overlaps.select("weaker").distinct())
        ranked = ranked.join(suppressed.toDF("standing"), "standing", "left_anti")
        for column in overlaps.columns:
            overlaps = overlaps.join(suppressed.toDF(column), column, "left_anti")
        overlaps = checkpoint(overlaps)
    return ranked.select(*windows.columns)


def _count_daily_cases(reports: DataFrame, cell_metres: int) -> DataFrame:
    """Count distinct cases per category, day and cell. A report with no case is its own case."""
    valid_reports = reports.filter(has_position() & col("category").isNotNull())
    return (
        parse_and_drop_invalid(valid_reports, day=unix_date(parse_date_strict()))
        .groupBy("category", "day", *cell_columns(cell_metres))
        .agg(
            expr(
                "count(DISTINCT case_no IS NULL, coalesce(case_no, report_id)) AS cases"
            )
        )
    )


def _get_num_scales(cells: DataFrame) -> int:
    """Return the number of scales needed for the largest area to be as wide as the grid extent."""
    spans = (f"bigint(max(cell_{axis})) - min(cell_{axis})" for axis in "xy")
    return cells.selectExpr(f"greatest({', '.join(spans)}, 1)").first()[0].bit_length()


def _aggregate_blocks_by_tile(cells: DataFrame, scales: int) -> DataFrame:
    """Sum daily cases per block at every scale, replicated to each tile whose areas use the block.

    ``before`` and ``through`` are the cumulative shares of the category's citywide cases, excluding
    and including that day respectively.
    """
    cumulative = F.sum("cases").over(Window.partitionBy("category").orderBy("day"))
    total = group_total("category", measure="cases")
    shares = {
        "before": (cumulative - col("cases")) / total,
        "through": cumulative / total,
    }
    city_shares = (
        sum_by(cells, "category", "day", measure="cases")
        .withColumns(shares)
        .drop("cases")
    )

    blocks = cells.withColumn("scale", lit(0))
    if scales > 1:
        exploded = cells.withColumn(
            "scale", expr(f"explode(sequence(1, {scales - 1}))")
        )
        coords = (
            expr(f"shiftright({name}, scale) AS {name}")
            for name in ("cell_x", "cell_y")
        )
        coarse_blocks = sum_by(
            exploded, "category", "day", "scale", *coords, measure="cases"
        )
        blocks = blocks.unionByName(coarse_blocks)
    for axis in "xy":
        first, last = (
            f"int(floor((cell_{axis} - {offset}) / {_TILE_SIDE}))" for offset in (1, 0)
        )
        blocks = blocks.withColumn(
            f"tile_{axis}", expr(f"explode(sequence({first}, {last}))")
        )
    # Join after repartitioning to keep the share columns out of the shuffle.
    return blocks.repartition(*_TILE).join(
        broadcast_if_small(city_shares), ["category", "day"]
    )


def _find_overlapping_windows(windows: DataFrame, scales: int) -> DataFrame:
    """Return the (``stronger``, ``weaker``) pairs of windows that overlap in both space and time.

    An area overlaps at most nine areas at its own or any larger scale, so an equi-join finds them.
    """
    target_scale = expr(f"explode(sequence(scale, {scales - 1}))").alias("larger")
    probes = (
        windows.select(col("standing").alias("one"), target_scale)
        .select("*", neighbour_offsets())
        .selectExpr(
            "one",
            "one.category",
            "larger AS scale",
            "shiftright(one.area_x, larger - one.scale) + dx AS area_x",
            "shiftright(one.area_y, larger - one.scale) + dy AS area_y",
        )
        .filter("area_x <= shiftright(one.area_x + 1, scale - one.scale)")
        .filter("area_y <= shiftright(one.area_y + 1, scale - one.scale)")
    )
    return (
        probes.join(
            windows.selectExpr(*_AREA_KEYS, "standing AS other"), list(_AREA_KEYS)
        )
        .filter("one != other")
        .filter("one.first_day <= other.last_day AND other.first_day <= one.last_day")
        .selectExpr("least(one, other) AS stronger", "greatest(one, other) AS weaker")
    )


def _scan_tile(tile: pa.Table, min_score: float) -> pa.Table:
    """Return the tile's windows that reach ``min_score``, plus a final ``examined`` count row."""
    area, day, cumulative_counts = _build_area_series(tile)
    _, starts, lengths = np.unique(area, return_index=True, return_counts=True)
    first, last = find_disjoint_periods(
        cumulative_counts, starts, starts + lengths - 1, min_score
    )

    key = tile.take(np.zeros_like(first))
    x, y = np.divmod(area[first].astype(np.int32), _TILE_SIDE)
    windows = {
        "category": key["category"],
        "scale": key["scale"],
        "area_x": key["tile_x"].to_numpy() * _TILE_SIDE + x,
        "area_y": key["tile_y"].to_numpy() * _TILE_SIDE + y,
        "first_day": day[first],
        "last_day": day[last],
        **cumulative_counts.measure(first, last),
    }
    summary_row = pa.table({"examined": [(lengths * (lengths + 1) // 2).sum()]})
    return pa.concat_tables([pa.table(windows), summary_row], promote_options="default")


def _build_area_series(
    tile: pa.Table,
) -> tuple[np.ndarray, np.ndarray, CumulativeCounts]:
    """Build each area's sorted series of days with cases. Each block contributes to four areas."""
    x = tile["cell_x"].to_numpy() - tile["tile_x"].to_numpy() * _TILE_SIDE
    y = tile["cell_y"].to_numpy() - tile["tile_y"].to_numpy() * _TILE_SIDE
    x = np.concatenate([x, x, x - 1, x - 1])
    y = np.concatenate([y, y - 1, y, y - 1])
    in_tile = np.flatnonzero((x >= 0) & (x < _TILE_SIDE) & (y >= 0) & (y < _TILE_SIDE))
    area, row = (x * _TILE_SIDE + y)[in_tile].astype(np.int64), in_tile % len(tile)

    area_day = (area << 32) + tile["day"].to_numpy()[row]
    order = np.argsort(area_day)
    starts = np.flatnonzero(np.r_[True, np.diff(area_day[order]) != 0])
    cases = np.add.reduceat(tile["cases"].to_numpy()[row[order]], starts)
    area, row = area[order[starts]], row[order[starts]]

    day, before, through = (
        tile[name].to_numpy()[row] for name in ("day", "before", "through")
    )
    totals = np.bincount(area, cases)
    cumulative = np.cumsum(cases) - (np.cumsum(totals) - totals).astype(np.int64)[area]
    return (
        area,
        day,
        CumulativeCounts(
            cumulative - cases,
            cumulative,
            totals[area] * before,
            totals[area] * through,
        ),
    )
