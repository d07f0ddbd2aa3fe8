"""Assign incidents to zones with a point-in-polygon join in exact integer arithmetic.

Each zone is indexed on a grid of tiles. A tile with no nearby edge is entirely inside or outside
the zone and is classified once. Boundary tiles store only the edges that a ray cast from them can
intersect. Points are then equi-joined to their tile, and only those near a boundary are tested.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit

from beatbook.functions.predicates import has_position
from beatbook.operators.relational import count_by, sum_by
from beatbook.operators.skew import broadcast_if_small

# Tiles are 2 ** level metres wide. Each zone uses the first level at which it is no wider than
# _TILES_ACROSS tiles, so its index stays small regardless of its size.
_LEVELS = (7, 11, 15, 19, 23, 27)
_TILES_ACROSS = 64


def join_zones(reports: DataFrame, zones: DataFrame) -> DataFrame:
    """Join reports with coordinates to each containing zone, adding ``zone_id`` and ``zone_name``.

    A zone contains the points on its boundary and those inside by the even-odd rule. Rings that
    are null, have fewer than three vertices or contain a null are skipped.
    """
    tile_index = broadcast_if_small(_build_tile_index(zones))
    levels = [row.level for row in tile_index.select("level").distinct().collect()] or [
        _LEVELS[0]
    ]
    tiled_reports = (
        reports.filter(has_position())
        .withColumn("level", explode(lit(levels)))
        .selectExpr(
            "*", "shiftright(x_m, level) AS tile_x", "shiftright(y_m, level) AS tile_y"
        )
    )
    return (
        tiled_reports.join(tile_index, ["level", "tile_x", "tile_y"])
        .filter(f"edges IS NULL OR {_point_in_polygon_sql('x_m', 'y_m')}")
        .select(*reports.columns, "zone_id", "zone_name")
    )


def watch_zone_trends(incidents: DataFrame, zones: DataFrame) -> DataFrame:
    """Count incidents per zone, year and category. An incident counts in every containing zone."""
    position_counts = count_by(incidents, "x_m", "y_m", "year", "category")
    return sum_by(
        join_zones(position_counts, zones), "zone_id", "zone_name", "year", "category"
    )


def _build_tile_index(zones: DataFrame) -> DataFrame:
    """Return each zone's tiles with the ``edges`` to test, or null for tiles entirely inside it."""
    zone_columns = ("zone_id", "zone_name")
    is_valid_ring = (
        "size(ring) >= 3 AND forall(ring, p -> p.x_m IS NOT NULL AND p.y_m IS NOT NULL)"
    )
    polygons = zones.filter(is_valid_ring).selectExpr(
        *zone_columns,
        "array_min(ring.x_m) AS west",
        "array_max(ring.x_m) AS east",
        "array_min(ring.y_m) AS south",
        "array_max(ring.y_m) AS north",
        """transform(ring, (p, i) -> struct(
               bigint(p.x_m) AS x0, bigint(ring[(i + 1) % size(ring)].x_m) AS x1,
               bigint(p.y_m) AS y0, bigint(ring[(i + 1) % size(ring)].y_m) AS y1
           )) AS edges""",
    )
    extent = "greatest(bigint(east) - west, bigint(north) - south)"
    level = f"filter(array{_LEVELS}, level -> shiftright({extent}, level) < {_TILES_ACROSS})[0]"

    def explode_tile_range(low: str, high: str) -> Column:
        return expr(
            f"explode(sequence(shiftright({low}, level), shiftright({high}, level)))"
        )

    in_tile_row = """tile_y BETWEEN shiftright(least(e.y0, e.y1), level)
                           AND shiftright(greatest(e.y0, e.y1), level)"""
    not_west_of_tile = "shiftright(greatest(e.x0, e.x1), level) >= tile_x"
    not_east_of_tile = "shiftright(least(e.x0, e.x1), level) <= tile_x"
    is_corner_inside = _point_in_polygon_sql(
        "shiftleft(tile_x, level)", "shiftleft(tile_y, level)"
    )
    return (
        polygons.withColumn("level", expr(level))
        .withColumn("tile_y", explode_tile_range("south", "north"))
        .withColumn("edges", expr(f"filter(edges, e -> {in_tile_row})"))
        .withColumn("tile_x", explode_tile_range("west", "east"))
        .withColumn("edges", expr(f"filter(edges, e -> {not_west_of_tile})"))
        .withColumn("near_outline", expr(f"exists(edges, e -> {not_east_of_tile})"))
        .filter(f"near_outline OR {is_corner_inside}")
        .selectExpr(
            *zone_columns,
            "level",
            "tile_x",
            "tile_y",
            "if(near_outline, edges, NULL) AS edges",
        )
    )


def _point_in_polygon_sql(x: str, y: str) -> str:
    """Build a ray-casting SQL predicate that tests a point against ``edges``.

    It is true if the point lies on an edge or an eastward ray crosses an odd number of edges.
    """
    # Positive when the point is left of the edge. Use decimals, as the products can exceed 64 bits.
    cross_product = (
        f"(decimal(e.x1 - e.x0) * ({y} - e.y0) - decimal(e.y1 - e.y0) * ({x} - e.x0))"
    )
    on_edge = f"""{x} BETWEEN least(e.x0, e.x1) AND greatest(e.x0, e.x1)
                  AND {y} BETWEEN least(e.y0, e.y1) AND greatest(e.y0, e.y1) AND {cross_product} = 0"""
    crosses_ray = (
        f"(e.y0 > {y}) != (e.y1 > {y}) AND ({cross_product} > 0) = (e.y1 > e.y0)"
    )
    return f"(size(filter(edges, e -> {crosses_ray})) % 2 = 1 OR exists(edges, e -> {on_edge}))"
