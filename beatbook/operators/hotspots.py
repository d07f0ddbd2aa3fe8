"""Hotspot detection on a square grid: dense cells, connected regions and near-repeat chains."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, unix_date, year

from beatbook.functions.dates import parse_date_strict
from beatbook.functions.grid import CELL_METRES, cell_columns, neighbour_offsets
from beatbook.functions.predicates import has_position
from beatbook.operators.components import Axis, grid_components
from beatbook.operators.relational import count_by, scalar, parse_and_drop_invalid
from beatbook.operators.skew import HotKeys, salted_join
from beatbook.sources.folders import checkpoint, scratch_table

# Each task labels at most 64 by 64 cells over 256 days: about a million points.
BLOCK_CELLS = 64
BLOCK_DAYS = 256


def cell_counts(
    reports: DataFrame, cell_metres: int = CELL_METRES, *by: str
) -> DataFrame:
    """Count geolocated incidents, grouped by grid cell and the ``by`` columns."""
    return count_by(reports.filter(has_position()), *by, *cell_columns(cell_metres))


def explode_to_neighbours(cells: DataFrame) -> DataFrame:
    """Explode each row to its 3x3 cell neighbourhood, with offsets ``dx`` and ``dy``."""
    exprs = {
        "cell_x": "cell_x + dx",
        "cell_y": "cell_y + dy",
        "is_centre": "dx = 0 AND dy = 0",
    }
    exploded = cells.select("*", neighbour_offsets())
    return exploded.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def hotspot_grid(reports: DataFrame, cell_metres: int = CELL_METRES) -> DataFrame:
    """Rank each year's non-empty cells by the incident count in their 3x3 neighbourhood."""
    with_year = parse_and_drop_invalid(reports, year_num=year(parse_date_strict()))
    cells = checkpoint(
        explode_to_neighbours(cell_counts(with_year, cell_metres, "year_num"))
        .groupBy("year_num", "cell_x", "cell_y")
        .agg(
            F.expr("sum(incidents) FILTER (WHERE is_centre) AS incidents"),
            F.sum("incidents").alias("nearby_incidents"),
        )
        .filter("incidents IS NOT NULL")
    )
    # Rank the few distinct counts to avoid shuffling all of a year's cells to a single task.
    join_keys = ["year_num", "nearby_incidents"]
    rank_window = Window.partitionBy("year_num").orderBy(desc("nearby_incidents"))
    rank = (
        (F.sum("cells").over(rank_window) - col("cells") + 1).cast("int").alias("rank")
    )
    ranks = count_by(cells, *join_keys, name="cells").select(*join_keys, rank)
    return cells.join(ranks, join_keys).select(*cells.columns, "rank")


def hotspot_regions(
    reports: DataFrame,
    cell_metres: int = CELL_METRES,
    mean_multiplier: float = 2,
    block_cells: int = BLOCK_CELLS,
) -> DataFrame:
    """Find connected regions of cells with at least ``mean_multiplier`` times the mean count.

    A region is identified by its minimum cell, ordered by ``cell_x`` and then ``cell_y``.
    """
    cells = checkpoint(cell_counts(reports, cell_metres))
    scaled_count = col("incidents").cast("decimal(19, 0)") * scalar(cells, count("*"))
    hot_cells = cells.filter(
        scaled_count >= mean_multiplier * scalar(cells, F.sum("incidents"))
    )
    # Pack both coordinates into one bigint that preserves the (cell_x, cell_y) sort order.
    y_offset = 2**31
    node_expr = f"shiftleft(bigint(cell_x), 32) + (cell_y + {y_offset}) AS node"
    regions = grid_components(
        hot_cells.selectExpr("cell_x", "cell_y", node_expr, "incidents AS weight"),
        [Axis("cell_x", 1, block_cells), Axis("cell_y", 1, block_cells)],
    )
    return regions.selectExpr(
        "cell_x",
        "cell_y",
        "weight AS incidents",
        "int(shiftright(component, 32)) AS region_x",
        f"int(pmod(component, {2 * y_offset}) - {y_offset}) AS region_y",
        "component_points AS region_cells",
        "component_weight AS region_incidents",
    )


def near_repeat_chains(
    reports: DataFrame,
    cell_metres: int = CELL_METRES,
    days: int = 2,
    block_cells: int = BLOCK_CELLS,
    block_days: int = BLOCK_DAYS,
    hot_rows: int | None = None,
) -> DataFrame:
    """Find chains of same-category reports, each within ``days`` days and one cell of another.

    A chain's ID is its minimum ``report_id``, and singletons are excluded. Reports with the same
    category, cell and day collapse into one point, which avoids generating report pairs. A point's
    ID is also its minimum ``report_id``, so only its remaining reports are joined to the chains.
    """
    point_keys = ["date_text", "cell_x", "cell_y", "category"]
    valid_reports = reports.filter(has_position() & col("category").isNotNull())
    gridded = valid_reports.select(
        "report_id", "category", *cell_columns(cell_metres), "date_text"
    )
    hot_keys = HotKeys.find(gridded, *point_keys, hot_rows=hot_rows)
    aggs = {"node": F.min("report_id"), "weight": count("*")}

    def agg_with_window(df: DataFrame) -> DataFrame:
        deduped = hot_keys.gather(df).distinct()
        by_point = Window.partitionBy(*point_keys)
        return deduped.withColumns(
            {name: agg.over(by_point) for name, agg in aggs.items()}
        )

    def agg_with_join(df: DataFrame) -> DataFrame:
        deduped = df.distinct()
        totals = deduped.groupBy(*point_keys).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        return salted_join(deduped, totals, point_keys, hot_keys, spread_by="report_id")

    with_day = parse_and_drop_invalid(gridded, day=unix_date(parse_date_strict()))
    members = scratch_table(
        hot_keys.split(with_day, agg_with_window, agg_with_join).drop("date_text"),
        "members",
    )
    points = members.filter("report_id = node").drop("report_id")
    axes = [
        Axis("day", days, block_days),
        Axis("cell_x", 1, block_cells),
        Axis("cell_y", 1, block_cells),
    ]
    chains = grid_components(points, axes, within=["category"]).filter(
        "component_weight > 1"
    )
    remaining = members.filter("report_id != node").select("report_id", "node")
    hot_nodes = (
        HotKeys.find(remaining, "node", hot_rows=hot_rows)
        if hot_keys
        else HotKeys(("node",))
    )
    multi_report_points = chains.filter("weight > 1")
    joined = salted_join(
        remaining,
        multi_report_points,
        ["node"],
        hot_nodes,
        "report_id",
        size=remaining.count(),
    )
    chain_members = chains.withColumn("report_id", col("node")).unionByName(joined)
    return chain_members.selectExpr(
        "report_id",
        "category",
        "component AS chain_id",
        "component_weight AS chain_size",
    )
