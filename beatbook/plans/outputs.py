"""Reporting queries: SQL over views, an incident preview, chart series and an aggregate cube."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import cube, outputs, zones
from beatbook.plans.districts import DISTRICT_COUNTS_SQL
from beatbook.plans.shared_sql import INCIDENT_SELECT_LIST, INCIDENTS_CTE
from beatbook.plans.volume import (
    HOURLY_TOTALS_SQL,
    MONTH_SEASONALITY_SQL,
    MONTHLY_COUNTS_SQL,
)
from beatbook.plans.zones import ZONE_CATEGORY_TRENDS_SQL, ZONE_YEARLY_TOTALS_SQL
from beatbook.schema import INCIDENT_FIELDS
from beatbook.sources.folders import scratch_folder
from beatbook.sources.published import publish
from beatbook.sources.tables import load_incidents, load_reports
from beatbook.sources.views import run_sql

# Typical ad hoc Spark SQL. Column names are case-insensitive.
ZONE_SHARES_STATEMENT = """
    WITH outcomes AS (
        SELECT district, resolution, count(*) AS incidents
        FROM zone WHERE District IS NOT NULL GROUP BY 1, 2
    ),
    totals AS (SELECT district, sum(incidents) AS district_total FROM outcomes GROUP BY 1)
    SELECT o.*, t.district_total, o.incidents / t.district_total AS share
    FROM outcomes o LEFT JOIN totals t ON o.district = t.District"""

LEADING_SHARES_STATEMENT = """
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY district ORDER BY incidents DESC, resolution NULLS LAST) AS rank
        FROM zone_shares)
    WHERE rank <= 3"""


def sql_over_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each district's top three resolutions in the downtown zone using Spark SQL."""
    incidents = load_incidents(spark, data_dir)
    zone_incidents = zones.filter_zone_incidents(incidents)
    shares = run_sql(
        spark, ZONE_SHARES_STATEMENT, incidents=incidents, zone=zone_incidents
    )
    return run_sql(spark, LEADING_SHARES_STATEMENT, zone_shares=shares)


SQL_OVER_VIEWS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT district, resolution, count(*) AS incidents,
           sum(count(*)) OVER (PARTITION BY district)::BIGINT AS district_total,
           count(*) / district_total AS share,
           row_number() OVER (PARTITION BY district ORDER BY count(*) DESC, resolution)::INT AS rank
    FROM incidents WHERE in_zone AND district IS NOT NULL
    GROUP BY district, resolution QUALIFY rank <= 3"""


def incident_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 incidents in a deterministic order, regardless of storage layout."""
    reports = load_reports(spark, data_dir).select("report_id", *INCIDENT_FIELDS)
    return outputs.preview(reports, order_by=[*INCIDENT_FIELDS, "report_id"])


INCIDENT_PREVIEW_SQL = f"""
    SELECT report_id, {INCIDENT_SELECT_LIST} FROM incident_reports ORDER BY {INCIDENT_SELECT_LIST}, report_id LIMIT 100"""


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the study's eight charts in one small DataFrame."""
    return outputs.build_study_charts(load_incidents(spark, data_dir))


CHART_SERIES_SQL = f"""
    SELECT 'district' AS series, district AS x, incidents::DOUBLE AS y FROM ({DISTRICT_COUNTS_SQL})
    UNION ALL SELECT 'month', year_month, incidents FROM ({MONTHLY_COUNTS_SQL})
    UNION ALL SELECT 'season', month, avg_incidents FROM ({MONTH_SEASONALITY_SQL})
    UNION ALL SELECT 'hour', hour, incidents FROM ({HOURLY_TOTALS_SQL})
    UNION ALL SELECT 'zone', year, incidents FROM ({ZONE_YEARLY_TOTALS_SQL})
    UNION ALL SELECT category, year, incidents FROM ({ZONE_CATEGORY_TRENDS_SQL})
    ORDER BY series, x"""


def incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a cube of counts by year, district and category."""
    counts = cube.incident_cube(load_incidents(spark, data_dir))
    return publish(counts, scratch_folder(spark, "cube").path)


INCIDENT_CUBE_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT concat_ws(',', if(grouping(year) = 0, 'year', NULL),
                          if(grouping(district) = 0, 'district', NULL),
                          if(grouping(category) = 0, 'category', NULL)) AS grouped_by,
           year, district, category, count(*) AS incidents, count(*) FILTER (arrested) AS arrests,
           count(*) FILTER (resolution = 'NONE') AS unresolved, count(DISTINCT case_no) AS cases
    FROM incidents GROUP BY CUBE (year, district, category) HAVING count(*) > 0"""
