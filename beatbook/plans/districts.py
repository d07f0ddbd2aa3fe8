"""Queries that rank and compare police districts."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import districts
from beatbook.plans.shared_sql import INCIDENTS_CTE
from beatbook.schema import STUDY_DISTRICT
from beatbook.sources.tables import load_incidents, load_reports, load_table


def district_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per known district, busiest first."""
    return districts.district_counts(load_incidents(spark, data_dir))


DISTRICT_COUNTS_SQL = """
    SELECT district, count(*) AS incidents FROM incident_reports WHERE district <> 'NA'
    GROUP BY ALL ORDER BY incidents DESC, district"""


def busiest_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three districts with the most incidents."""
    return districts.busiest_districts(load_incidents(spark, data_dir))


BUSIEST_DISTRICTS_SQL = f"{DISTRICT_COUNTS_SQL} LIMIT 3"


def district_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incidents per hour and category in the three busiest districts."""
    return districts.district_hour_profile(load_incidents(spark, data_dir))


DISTRICT_HOUR_PROFILE_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT hour, district, category, count(*) AS incidents
    FROM incidents SEMI JOIN ({BUSIEST_DISTRICTS_SQL}) USING (district)
    GROUP BY ALL ORDER BY district, hour, category"""


def top_categories_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories per hour in each of the three busiest districts."""
    return districts.top_categories_by_hour(load_incidents(spark, data_dir))


TOP_CATEGORIES_BY_HOUR_SQL = " UNION ALL ".join(f"""(SELECT *, row_number() OVER (
                       PARTITION BY hour ORDER BY incidents DESC, category)::INT AS rank
         FROM ({DISTRICT_HOUR_PROFILE_SQL})
         SEMI JOIN ({DISTRICT_COUNTS_SQL} LIMIT 1 OFFSET {offset}) USING (district)
         QUALIFY rank <= 5)""" for offset in range(3))


def district_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories per hour in the study district."""
    return districts.district_top_categories(
        load_incidents(spark, data_dir), STUDY_DISTRICT
    )


DISTRICT_TOP_CATEGORIES_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT hour, district, category, count(*) AS incidents,
           row_number() OVER (PARTITION BY hour ORDER BY count(*) DESC, category)::INT AS rank
    FROM incidents WHERE district = 'SOUTHERN'
    GROUP BY hour, district, category QUALIFY rank <= 5"""


def district_hour_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank districts by incidents per hour and compute each district's hourly distribution."""
    return districts.district_hour_comparison(load_reports(spark, data_dir))


DISTRICT_HOUR_COMPARISON_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT district, hour_num, count(*) AS incidents,
           count(*) / sum(count(*)) OVER (PARTITION BY district) AS share_of_district,
           count(*) / sum(count(*)) OVER (PARTITION BY hour_num) AS share_of_hour,
           rank() OVER (PARTITION BY hour_num ORDER BY count(*) DESC)::INT AS rank
    FROM incidents WHERE district <> 'NA' AND hour_num IS NOT NULL GROUP BY district, hour_num"""


def district_category_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift (observed / expected incidents) per district and category."""
    return districts.district_category_lift(load_reports(spark, data_dir))


DISTRICT_CATEGORY_LIFT_SQL = """
    SELECT *, incidents / expected AS lift
    FROM (SELECT district, category, count(*) AS incidents,
                 sum(count(*)) OVER (PARTITION BY district)
                     * sum(count(*)) OVER (PARTITION BY category)
                     / sum(count(*)) OVER () AS expected
          FROM incident_reports WHERE district <> 'NA' AND category IS NOT NULL
          GROUP BY district, category)"""


def district_safety_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each populated district a yearly grade from A to E by incidents per capita."""
    district_lookup = load_table(spark, data_dir, "police_districts")
    return districts.district_safety_grades(
        load_reports(spark, data_dir), district_lookup
    )


DISTRICT_SAFETY_GRADES_SQL = f"""
    WITH {INCIDENTS_CTE},
    graded AS (
        SELECT *, unnest((SELECT list_distinct(list(year_num)) FROM incidents)) AS year_num
        FROM police_districts WHERE residents > 0),
    rates AS (
        SELECT year_num, district, count(report_id) AS n, 1000 * n / residents AS per_1000
        FROM graded LEFT JOIN incidents USING (year_num, district)
        GROUP BY year_num, district, residents)
    SELECT year_num, district, n AS incidents, per_1000,
           rank() OVER (PARTITION BY year_num ORDER BY per_1000)::INT AS rank,
           chr((65 + 5 * (rank - 1) // count(*) OVER (PARTITION BY year_num))::INT) AS grade
    FROM rates"""


def visitor_advisory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute severity-weighted visitor risk and its top category per district and time of day."""
    district_lookup = load_table(spark, data_dir, "police_districts")
    code_list = load_table(spark, data_dir, "offense_categories")
    return districts.visitor_advisory(
        load_reports(spark, data_dir), district_lookup, code_list
    )


VISITOR_ADVISORY_SQL = f"""
    WITH {INCIDENTS_CTE},
    weighed AS (
        SELECT district, hour_num // 3 * 3 AS start_hour, category,
               if(severity > 1, severity, 1) AS weight,
               sum(weight) OVER (PARTITION BY district, start_hour, category) AS category_harm
        FROM incidents JOIN police_districts USING (district)
        JOIN offense_categories USING (category)
        WHERE offense_group IN ('violent', 'property') AND hour_num IS NOT NULL)
    SELECT district, start_hour,
           first(category ORDER BY category_harm DESC, category) AS main_threat,
           count(*) AS incidents, sum(weight)::BIGINT AS harm,
           8 * harm / sum(harm) OVER (PARTITION BY district) AS relative_harm
    FROM weighed GROUP BY district, start_hour ORDER BY district, start_hour"""
