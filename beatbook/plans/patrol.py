"""Queries for planning shifts, posts and beats."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.models import posts
from beatbook.operators import patrol
from beatbook.plans.shared_sql import INCIDENTS_CTE
from beatbook.sources.tables import load_reports, load_table


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents by district and hour, pivoted by weekday."""
    return patrol.weekday_hour_matrix(load_reports(spark, data_dir))


WEEKDAY_HOUR_MATRIX_SQL = f"""
    WITH {INCIDENTS_CTE},
    counted AS (
        SELECT district, hour_num, isodow(day) AS d FROM incidents
        WHERE district <> 'NA' AND ts IS NOT NULL)
    SELECT district, hour_num,
           count(*) FILTER (d = 1) AS monday, count(*) FILTER (d = 2) AS tuesday,
           count(*) FILTER (d = 3) AS wednesday, count(*) FILTER (d = 4) AS thursday,
           count(*) FILTER (d = 5) AS friday, count(*) FILTER (d = 6) AS saturday,
           count(*) FILTER (d = 7) AS sunday, count(d) AS incidents
    FROM (SELECT *, unnest(range(24))::INT AS hour_num FROM (SELECT DISTINCT district FROM counted))
    LEFT JOIN counted USING (district, hour_num) GROUP BY ALL"""


def peak_patrol_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the four-hour window with the most incidents for each district and category."""
    return patrol.peak_patrol_windows(load_reports(spark, data_dir))


PEAK_PATROL_WINDOWS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT district, category, start_hour,
           count(*) FILTER ((hour_num - start_hour + 24) % 24 < 4) AS window_incidents,
           count(*) AS incidents, window_incidents / count(*) AS share
    FROM (SELECT district, category, hour_num, unnest(range(24))::INT AS start_hour FROM incidents
          WHERE district <> 'NA' AND category IS NOT NULL AND hour_num IS NOT NULL)
    GROUP BY district, category, start_hour
    QUALIFY row_number() OVER (
        PARTITION BY district, category ORDER BY window_incidents DESC, start_hour) = 1"""


def patrol_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate the city's officers to districts and shifts in proportion to incident counts."""
    districts = load_table(spark, data_dir, "police_districts")
    return patrol.patrol_allocation(load_reports(spark, data_dir), districts)


PATROL_ALLOCATION_SQL = f"""
    WITH {INCIDENTS_CTE},
    posts AS (
        SELECT district, shift_start, count(report_id) AS n, nullif(sum(n) OVER (), 0) AS total,
               (SELECT sum(officers) FROM police_districts WHERE officers > 0) AS pool
        FROM (SELECT district, unnest([0, 8, 16]) AS shift_start FROM police_districts)
        LEFT JOIN (SELECT *, hour_num // 8 * 8 AS shift_start FROM incidents)
        USING (district, shift_start) GROUP BY district, shift_start)
    SELECT district, shift_start, n AS incidents,
           coalesce(pool * n // total + (
               row_number() OVER (ORDER BY pool * n % total DESC, district, shift_start)
                   <= pool - sum(pool * n // total) OVER ())::INT, 0)::BIGINT AS officers
    FROM posts"""


def patrol_post_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the point that minimizes mean distance to incidents for each district and shift."""
    return posts.patrol_post_locations(load_reports(spark, data_dir))


def patrol_beat_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 12 foot beats, each maximizing coverage of the remaining incidents."""
    return patrol.patrol_beat_cover(load_reports(spark, data_dir))
