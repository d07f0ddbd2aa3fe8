"""Queries on repeat addresses, hotspots and spatial clusters of incidents."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import addresses, hotspots, near_repeats, outbreaks
from beatbook.plans.shared_sql import INCIDENTS_CTE, neighbour_cells_sql
from beatbook.sources.tables import load_reports


def repeat_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top ten addresses by incident count, with their cumulative share."""
    return addresses.repeat_addresses(load_reports(spark, data_dir))


REPEAT_ADDRESSES_SQL = """
    SELECT district, address, sum(n)::BIGINT AS incidents, row_number() OVER busiest::INT AS rank,
           sum(sum(n)) OVER busiest / sum(sum(n)) OVER (PARTITION BY district) AS cumulative_share,
           first(category ORDER BY category IS NULL, n DESC, category) AS top_category
    FROM (SELECT district, address, category, count(*) AS n FROM incident_reports
          WHERE district <> 'NA' AND address <> '' GROUP BY ALL)
    GROUP BY district, address
    WINDOW busiest AS (PARTITION BY district ORDER BY sum(n) DESC, address) QUALIFY rank <= 10"""


def address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency and 30-day count of prior incidents at each report's address."""
    return addresses.address_history(load_reports(spark, data_dir))


ADDRESS_HISTORY_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT report_id, address, ts AS incident_ts,
           date_diff('minute', max(ts) OVER (
               place RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING), ts)
               AS minutes_since_previous,
           count(*) OVER (
               place RANGE BETWEEN INTERVAL 30 DAY PRECEDING AND INTERVAL 1 MINUTE PRECEDING)
               AS prior_30_days
    FROM reports WHERE address <> '' AND ts IS NOT NULL
    WINDOW place AS (PARTITION BY address ORDER BY ts)"""


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per year in each 200-metre grid cell and its 3x3 neighbourhood."""
    return hotspots.hotspot_grid(load_reports(spark, data_dir))


HOTSPOT_GRID_SQL = f"""
    WITH {INCIDENTS_CTE},
    cells AS (
        SELECT year_num, cell_x, cell_y, count(*) AS n FROM incidents
        WHERE located AND day IS NOT NULL GROUP BY ALL)
    SELECT c.year_num, c.cell_x, c.cell_y, c.n AS incidents, sum(o.n)::BIGINT AS nearby_incidents,
           rank() OVER (PARTITION BY c.year_num ORDER BY sum(o.n) DESC)::INT AS rank
    FROM {neighbour_cells_sql("cells")} c
    JOIN cells o ON o.year_num = c.year_num AND o.cell_x = c.near_x AND o.cell_y = c.near_y
    GROUP BY c.year_num, c.cell_x, c.cell_y, c.n"""


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent high-density grid cells into contiguous hotspot regions."""
    return hotspots.hotspot_regions(load_reports(spark, data_dir))


# Connected components: propagate the minimum id along links(a, b) until convergence.
# The edge list must include both directions and self-loops.
_LEAST_LINKED = """
    labels(id, label) USING KEY (id) AS (
        SELECT a, min(b) FROM links GROUP BY a
        UNION ALL
        SELECT links.b, min(fresh.label)
        FROM labels fresh JOIN links ON links.a = fresh.id
        JOIN recurring.labels known ON known.id = links.b AND fresh.label < known.label
        GROUP BY links.b)"""

HOTSPOT_REGIONS_SQL = f"""
    WITH RECURSIVE {INCIDENTS_CTE},
    hot AS (
        SELECT cell_x, cell_y, count(*) AS n, row_number() OVER (ORDER BY cell_x, cell_y) AS id
        FROM incidents WHERE located GROUP BY cell_x, cell_y
        QUALIFY n * count(*) OVER () >= 2 * sum(n) OVER ()),
    links AS MATERIALIZED (
        SELECT c.id AS a, o.id AS b
        FROM {neighbour_cells_sql("hot")} c JOIN hot o ON o.cell_x = c.near_x AND o.cell_y = c.near_y),
    {_LEAST_LINKED}
    SELECT cell_x, cell_y, n AS incidents, arg_min(cell_x, id) OVER region AS region_x,
           arg_min(cell_y, id) OVER region AS region_y, count(*) OVER region AS region_cells,
           sum(n) OVER region::BIGINT AS region_incidents
    FROM hot JOIN labels USING (id) WINDOW region AS (PARTITION BY label)"""


def near_repeat_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of same-category incidents that are close in space and time."""
    return hotspots.near_repeat_chains(load_reports(spark, data_dir))


NEAR_REPEAT_CHAINS_SQL = f"""
    WITH RECURSIVE {INCIDENTS_CTE},
    placed AS MATERIALIZED (
        SELECT report_id, category, cell_x, cell_y, day FROM reports
        WHERE located AND category IS NOT NULL AND day IS NOT NULL),
    links AS MATERIALIZED (
        SELECT r.report_id AS a, o.report_id AS b
        FROM (SELECT *, day + unnest([-2, -1, 0, 1, 2]) AS near_day FROM {neighbour_cells_sql("placed")}) r
        JOIN placed o ON o.category = r.category AND o.day = r.near_day
                     AND o.cell_x = r.near_x AND o.cell_y = r.near_y),
    {_LEAST_LINKED}
    SELECT report_id, category, label AS chain_id, count(*) OVER (PARTITION BY label) AS chain_size
    FROM placed JOIN labels ON id = report_id QUALIFY chain_size > 1"""


def near_repeat_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed-to-expected ratios of same-category pairs by distance and days apart."""
    return near_repeats.near_repeat_risk(load_reports(spark, data_dir))


NEAR_REPEAT_RISK_SQL = f"""
    WITH {INCIDENTS_CTE},
    placed AS MATERIALIZED (
        SELECT report_id, category, cell_x, cell_y, day FROM reports
        WHERE located AND day IS NOT NULL),
    counted AS (
        SELECT category, least(abs(a.day - b.day), 15)::INT AS days_apart, count(*) AS n,
               least(greatest(abs(a.cell_x - b.cell_x), abs(a.cell_y - b.cell_y)), 5) AS cells_apart
        FROM placed a JOIN placed b USING (category) WHERE a.report_id < b.report_id GROUP BY ALL)
    SELECT *, pairs / nullif(expected_pairs, 0) AS risk_ratio
    FROM (SELECT category, cells_apart, days_apart, coalesce(n, 0) AS pairs,
                 sum(coalesce(n, 0)) OVER (PARTITION BY category, cells_apart)
                 * sum(coalesce(n, 0)) OVER (PARTITION BY category, days_apart)
                 / sum(n) OVER (PARTITION BY category) AS expected_pairs
          FROM (SELECT DISTINCT category, (unnest(range(96)) // 16)::INT AS cells_apart,
                                (unnest(range(96)) % 16)::INT AS days_apart FROM counted)
          LEFT JOIN counted USING (category, cells_apart, days_apart))"""


def space_time_cluster_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find space-time clusters of any size where a category occurs more than expected by chance."""
    return outbreaks.space_time_cluster_scan(load_reports(spark, data_dir))
