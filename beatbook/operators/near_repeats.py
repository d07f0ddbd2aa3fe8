"""Knox (1964) contingency table: counts of incident pairs by spatial and temporal distance.

Report pairs are never materialized. Reports with the same category, cell and day collapse into one
weighted point, and the pair count for two points is the product of their weights. Only points
within the search radius are compared, in bounded-size tiles. Far pairs are derived by subtraction.

Each pair is assigned to the tile that contains its minimum coordinate on each axis. A tile
therefore needs only its own points plus a halo along its upper edges.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide, unix_date

from beatbook.functions.dates import parse_date_strict
from beatbook.functions.grid import CELL_METRES, cell_columns
from beatbook.functions.predicates import has_position
from beatbook.operators.hotspots import BLOCK_CELLS, BLOCK_DAYS
from beatbook.operators.relational import count_by, group_total, parse_and_drop_invalid
from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

_AXES = ("cell_x", "cell_y", "day")
_TILE_KEYS = tuple(f"tile_{axis}" for axis in _AXES)
_POINTS_PER_BATCH = 2048


def near_repeat_risk(
    reports: DataFrame,
    far_cells: int = 5,
    far_days: int = 15,
    cell_metres: int = CELL_METRES,
    block_cells: int = BLOCK_CELLS,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Count observed and expected report pairs per category, ``cells_apart`` and ``days_apart``.

    ``far_cells`` and ``far_days`` are open-ended bins (that distance or more). ``expected_pairs``
    assumes location and time are independent, and ``risk_ratio`` is observed over expected. Each
    ``report_id`` with a category, a date and a position is counted once.
    """
    radii = (far_cells - 1, far_cells - 1, far_days - 1)
    tile_sizes = (block_cells, block_cells, block_days)
    tiled = _build_weighted_points(reports, cell_metres)
    for axis, tile_key, near, size in zip(_AXES, _TILE_KEYS, radii, tile_sizes):
        first = f"floor(({axis} - {near}) / {size})"
        last = f"floor({axis} / {size})"
        tiled = tiled.withColumn(
            tile_key, expr(f"explode_outer(sequence({first}, {last}))")
        )

    def count_tile_pairs(tile: pa.Table) -> pa.Table:
        return _count_pairs(tile, far_cells, far_days, tile_sizes)

    # Repartition explicitly, or applyInArrow would shuffle a second copy of the grouping columns.
    near = (
        tiled.repartition("category", *_TILE_KEYS)
        .groupBy("category", *_TILE_KEYS)
        .applyInArrow(
            count_tile_pairs, "category string, cells long, days long, pairs long"
        )
        .groupBy("category", "cells", "days")
        .agg(F.sum("pairs").alias("pairs"))
    )

    def sum_pairs(*keys: str) -> Column:
        return group_total("category", *keys, measure="pairs").cast("double")

    expected = sum_pairs("cells_apart") * sum_pairs("days_apart") / sum_pairs()
    knox_table = _with_far_pairs(near, far_cells, far_days).withColumn(
        "expected_pairs", expected
    )
    return knox_table.withColumn("risk_ratio", try_divide("pairs", "expected_pairs"))


def _build_weighted_points(reports: DataFrame, cell_metres: int) -> DataFrame:
    """Build weighted points by cell and day, by each alone, and overall. Unused axes are null."""
    valid_reports = reports.filter(has_position() & col("category").isNotNull())
    with_day = parse_and_drop_invalid(valid_reports, day=unix_date(parse_date_strict()))
    deduped = with_day.select(
        "report_id", "category", *cell_columns(cell_metres), "day"
    ).distinct()
    grouping_sets = """stack(
        4, cell_x, cell_y, day, cell_x, cell_y, NULL,
           NULL, NULL, day, NULL, NULL, NULL
    ) AS (cell_x, cell_y, day)"""
    return count_by(
        deduped.selectExpr("category", grouping_sets), "category", *_AXES, name="weight"
    )


def _with_far_pairs(near_pairs: DataFrame, far_cells: int, far_days: int) -> DataFrame:
    """Complete the table. On each axis, far pairs are the marginal total minus the near pairs."""

    def sign_expr(axis: str, far_bin: int) -> str:
        case_expr = (
            f"CASE {axis}_apart WHEN {axis} THEN 1 WHEN {far_bin} THEN -1 ELSE 0 END"
        )
        return f"if({axis} IS NOT NULL, {case_expr}, int({axis}_apart = {far_bin}))"

    signed_pairs = (
        f"pairs * {sign_expr('cells', far_cells)} * {sign_expr('days', far_days)}"
    )
    return (
        near_pairs.withColumn("cells_apart", expr(f"explode(sequence(0, {far_cells}))"))
        .withColumn("days_apart", expr(f"explode(sequence(0, {far_days}))"))
        .groupBy("category", "cells_apart", "days_apart")
        .agg(expr(f"sum({signed_pairs}) AS pairs"))
    )


def _count_pairs(
    tile: pa.Table, far_cells: int, far_days: int, tile_sizes: Sequence[int]
) -> pa.Table:
    """Count the near pairs assigned to this tile. The distance along an unused axis is null."""

    def to_array(columns: Sequence[str]) -> np.ndarray:
        return np.array(
            [tile[name].fill_null(0).to_numpy() for name in columns], np.int64
        )

    tile = tile.sort_by([(axis, "ascending") for axis in _AXES])
    x, y, day = points = to_array(_AXES)
    in_x, in_y, in_day = points // np.vstack(tile_sizes) == to_array(_TILE_KEYS)
    weights = tile["weight"].to_numpy()
    in_tile = in_x & in_y & in_day
    anchors = np.flatnonzero(in_x)
    # Pad each axis by the search radius so offsets in the flattened index don't wrap around.
    y_size = np.ptp(y) + far_cells
    day_size = np.ptp(day) + far_days
    flat_index = ((x - x.min()) * y_size + y - y.min()) * day_size + day - day.min()
    dx, dy = np.mgrid[0:far_cells, 1 - far_cells : far_cells].reshape(2, -1)[
        :, far_cells - 1 :
    ]

    pairs = np.zeros((far_cells, far_days), np.int64)
    pairs[0, 0] = (weights[in_tile] * (weights[in_tile] - 1) // 2).sum()
    for batch in np.split(
        anchors, range(_POINTS_PER_BATCH, len(anchors), _POINTS_PER_BATCH)
    ):
        centres = flat_index[batch, None] + (dx * y_size + dy) * day_size
        starts, ends = (
            flat_index.searchsorted(centres + days) for days in (1 - far_days, far_days)
        )
        starts[:, 0] = batch + 1
        num_matches = (ends - starts).ravel()
        anchor_idx, offset_idx = np.divmod(
            np.repeat(np.arange(len(num_matches)), num_matches), len(dx)
        )
        a = batch[anchor_idx]
        b = np.arange(num_matches.sum()) + np.repeat(
            ends.ravel() - num_matches.cumsum(), num_matches
        )
        distance_bins = (np.maximum(dx, abs(dy))[offset_idx], abs(day[a] - day[b]))
        pair_in_tile = (in_y[a] | in_y[b]) & (in_day[a] | in_day[b])
        np.add.at(pairs, distance_bins, weights[a] * weights[b] * pair_in_tile)

    cells, days = pairs.nonzero()
    key = tile.take(np.zeros_like(cells))
    distances = {
        "cells": pc.if_else(key["cell_x"].is_valid(), cells, None),
        "days": pc.if_else(key["day"].is_valid(), days, None),
    }
    return pa.table(
        {"category": key["category"], **distances, "pairs": pairs[cells, days]}
    )
