"""Queries on the downtown zone (defined by flags) and watch zones (defined by polygons)."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import polygons, zones
from beatbook.plans.shared_sql import (
    INCIDENT_SELECT_LIST,
    INCIDENTS_CTE,
    neighbour_cells_sql,
)
from beatbook.schema import INCIDENT_FIELDS
from beatbook.sources.tables import load_incidents, load_reports, load_table


def zone_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incidents inside either version of the downtown zone boundary."""
    return zones.filter_zone_incidents(
        load_reports(spark, data_dir).select("report_id", *INCIDENT_FIELDS)
    )


ZONE_INCIDENTS_SQL = f"WITH {INCIDENTS_CTE} SELECT report_id, {INCIDENT_SELECT_LIST} FROM incidents WHERE in_zone"


def zone_year_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downtown zone incidents by year and category."""
    return zones.zone_year_category_counts(load_incidents(spark, data_dir))


ZONE_YEAR_CATEGORY_COUNTS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT year, category, count(*) AS incidents FROM incidents WHERE in_zone
    GROUP BY year, category ORDER BY count(*) DESC, year, category"""


def zone_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count downtown zone incidents by year."""
    return zones.zone_yearly_totals(load_incidents(spark, data_dir))


ZONE_YEARLY_TOTALS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT year, count(*) AS incidents FROM incidents WHERE in_zone GROUP BY ALL ORDER BY year"""


def zone_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count drug, theft and assault incidents in the downtown zone by year."""
    return zones.zone_category_trends(load_incidents(spark, data_dir))


ZONE_CATEGORY_TRENDS_SQL = f"""
    SELECT * FROM ({ZONE_YEAR_CATEGORY_COUNTS_SQL})
    WHERE category IN ('DRUG/NARCOTIC', 'LARCENY/THEFT', 'ASSAULT') ORDER BY category, year"""


def zone_versus_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's yearly concentration in the downtown zone relative to the city."""
    return zones.zone_versus_city(load_incidents(spark, data_dir))


ZONE_VERSUS_CITY_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT year, category, count(*) AS city_incidents, count(*) FILTER (in_zone) AS zone_incidents,
           avg(in_zone::INT) AS zone_share, zone_share / nullif(usual, 0) AS concentration
    FROM (SELECT *, avg(in_zone::INT) OVER (PARTITION BY year) AS usual FROM incidents)
    GROUP BY year, category, usual"""


def zone_boundary_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare incident coverage of the original and updated downtown zone boundaries."""
    return zones.zone_boundary_comparison(load_incidents(spark, data_dir))


ZONE_BOUNDARY_COMPARISON_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT year, district, count(*) FILTER (in_a AND in_b) AS in_both,
           count(*) FILTER (in_a > in_b) AS only_a, count(*) FILTER (in_a < in_b) AS only_b,
           count(*) FILTER (NOT in_zone) AS in_neither,
           avg((in_a = in_b)::INT) FILTER (in_zone) AS agreement
    FROM incidents GROUP BY ALL"""


def zone_displacement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure displacement to nearby blocks for categories that declined in the downtown zone."""
    return zones.zone_displacement(load_reports(spark, data_dir))


ZONE_DISPLACEMENT_SQL = f"""
    WITH {INCIDENTS_CTE},
    counted AS (FROM incidents WHERE located AND day IS NOT NULL),
    core AS (SELECT cell_x, cell_y FROM counted GROUP BY ALL HAVING avg(in_zone::INT) > 0.5),
    yearly AS (
        SELECT category, year_num, count(*) FILTER (in_zone) AS a,
               count(*) FILTER (near AND NOT in_zone) AS b, count(*) - a - b AS c
        FROM (SELECT *, [cell_x, cell_y] IN (SELECT [near_x, near_y] FROM {neighbour_cells_sql("core")}) AS near
              FROM counted)
        GROUP BY category, year_num)
    SELECT y.category, y.year_num, y.a AS in_zone, y.b AS in_fringe, y.c AS elsewhere,
           y.a / nullif(y.c, 0) - p.a / nullif(p.c, 0) AS zone_change,
           y.b / nullif(y.c, 0) - p.b / nullif(p.c, 0) AS fringe_change,
           if(zone_change < 0, fringe_change / zone_change, NULL) AS displacement
    FROM yearly y LEFT JOIN yearly p ON p.category IS NOT DISTINCT FROM y.category
                                    AND p.year_num = y.year_num - 1"""


def watch_zone_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by watch zone, year and category using point-in-polygon matching."""
    watch_zones = load_table(spark, data_dir, "watch_zones")
    return polygons.watch_zone_trends(load_incidents(spark, data_dir), watch_zones)


WATCH_ZONE_TRENDS_SQL = f"""
    WITH {INCIDENTS_CTE},
    edges AS (
        SELECT zone_id, zone_name, p.x_m::HUGEINT AS x0, p.y_m::HUGEINT AS y0,
               q.x_m::HUGEINT AS x1, q.y_m::HUGEINT AS y1
        FROM (SELECT zone_id, zone_name, unnest(ring) AS p, unnest(ring[2:] || ring[:1]) AS q
              FROM watch_zones
              WHERE len(ring) >= 3
                AND len([1 FOR c IN ring IF c.x_m IS NULL OR c.y_m IS NULL]) = 0)),
    sides AS (
        SELECT *, (x1 - x0) * (y_m - y0) - (y1 - y0) * (x_m - x0) AS side
        FROM (SELECT DISTINCT x_m, y_m FROM incidents WHERE located)
        JOIN edges ON x_m BETWEEN least(x0, x1) AND greatest(x0, x1)),
    held AS (
        SELECT zone_id, zone_name, x_m, y_m FROM sides GROUP BY ALL
        HAVING bool_or(side = 0 AND y_m BETWEEN least(y0, y1) AND greatest(y0, y1))
            OR count(*) FILTER (x_m < greatest(x0, x1) AND sign(side) * sign(x1 - x0) < 0) % 2 = 1)
    SELECT zone_id, zone_name, year, category, count(*) AS incidents
    FROM incidents JOIN held USING (x_m, y_m) GROUP BY ALL"""
