"""Queries on incident resolutions and case outcomes."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import cases, resolutions
from beatbook.plans.shared_sql import INCIDENTS_CTE
from beatbook.sources.tables import load_reports, load_table


def resolution_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each resolution's share of incidents within each category."""
    return resolutions.resolution_shares(load_reports(spark, data_dir))


RESOLUTION_SHARES_SQL = """
    SELECT *, incidents / category_total AS share
    FROM (SELECT category, resolution, count(*) AS incidents FROM incident_reports GROUP BY ALL)
    LEFT JOIN (SELECT category, count(*) AS category_total FROM incident_reports GROUP BY ALL)
    USING (category)"""


def top_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent resolutions for each category."""
    return resolutions.top_resolutions(load_reports(spark, data_dir))


TOP_RESOLUTIONS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY share DESC, resolution)::INT AS rank
    FROM ({RESOLUTION_SHARES_SQL}) QUALIFY rank <= 3"""


def arrest_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by arrest share, counting only their top three resolutions."""
    return resolutions.arrest_leaders(load_reports(spark, data_dir))


ARREST_LEADERS_SQL = f"""
    SELECT category, sum(incidents) / category_total AS arrest_share
    FROM ({TOP_RESOLUTIONS_SQL}) WHERE resolution IN ('ARREST, BOOKED', 'ARREST, CITED')
    GROUP BY category, category_total ORDER BY arrest_share DESC, category LIMIT 5"""


def unresolved_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by share of unresolved incidents."""
    return resolutions.unresolved_leaders(load_reports(spark, data_dir))


UNRESOLVED_LEADERS_SQL = f"""
    SELECT category, share FROM ({TOP_RESOLUTIONS_SQL}) WHERE resolution = 'NONE'
    ORDER BY share DESC, category LIMIT 5"""


def arrest_rates_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute arrest and unresolved rates by category and year, counting all resolutions."""
    return resolutions.arrest_rates_by_year(load_reports(spark, data_dir))


ARREST_RATES_BY_YEAR_SQL = f"""
    WITH {INCIDENTS_CTE},
    rates AS (
        SELECT category, year_num, count(*) AS incidents, avg(arrested::INT) AS arrest_share,
               count(*) FILTER (resolution = 'NONE') / count(*) AS unresolved_share
        FROM incidents WHERE day IS NOT NULL GROUP BY ALL)
    SELECT r.*, p.arrest_share AS previous_arrest_share
    FROM rates r LEFT JOIN rates p ON p.category IS NOT DISTINCT FROM r.category
                                  AND p.year_num = r.year_num - 1"""


def adjusted_arrest_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute observed-to-expected arrests by district and year, adjusted for category mix."""
    return resolutions.adjusted_arrest_ratio(load_reports(spark, data_dir))


ADJUSTED_ARREST_RATIO_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT district, year_num, count(*) AS incidents, count(*) FILTER (arrested) AS arrests,
           sum(rate) AS expected_arrests, arrests / nullif(expected_arrests, 0) AS ratio
    FROM (SELECT *, avg(arrested::INT) OVER (PARTITION BY year_num, category) AS rate
          FROM incidents WHERE district <> 'NA' AND day IS NOT NULL)
    GROUP BY district, year_num"""


def case_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reports to one row per case, classified by its most severe offense."""
    offense_categories = load_table(spark, data_dir, "offense_categories")
    return cases.case_rollup(load_reports(spark, data_dir), offense_categories)


CASE_ROLLUP_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT case_no, count(*) AS reports, count(DISTINCT category) AS categories,
           first(report_id ORDER BY severity DESC, report_id) AS lead_report_id,
           first(category ORDER BY severity DESC, report_id) AS lead_category,
           bool_or(arrested) AS arrested, min(filed_at) AS first_filed_at
    FROM reports LEFT JOIN offense_categories USING (category)
    WHERE case_no IS NOT NULL GROUP BY case_no"""


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for category pairs reported in the same case."""
    return cases.category_pairs(load_reports(spark, data_dir))


CATEGORY_PAIRS_SQL = """
    WITH held AS (
        SELECT case_no, category, count(*) OVER (PARTITION BY category) AS holders
        FROM incident_reports WHERE case_no IS NOT NULL AND category IS NOT NULL
        GROUP BY case_no, category)
    SELECT a.category AS category_a, b.category AS category_b, count(*) AS cases,
           a.holders AS cases_a, b.holders AS cases_b,
           count(*) * (SELECT count(DISTINCT case_no) FROM held) / (a.holders * b.holders) AS lift
    FROM held a JOIN held b ON a.case_no = b.case_no AND a.category < b.category
    GROUP BY a.category, b.category, a.holders, b.holders"""
