"""Queries on incident trends over time."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import trends
from beatbook.plans.shared_sql import INCIDENTS_CTE
from beatbook.sources.tables import load_reports, load_table

_ALL_DAYS = """unnest((
    SELECT generate_series(min(day), max(day), INTERVAL 1 DAY) FROM incidents))::DATE"""

_COMPLETE_MONTHS = """unnest((
    SELECT range(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)
    FROM incidents))::DATE"""


def year_to_date_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's year-to-date growth over the same period of the previous year."""
    return trends.year_to_date_change(load_reports(spark, data_dir))


YEAR_TO_DATE_CHANGE_SQL = f"""
    WITH {INCIDENTS_CTE},
    yearly AS (
        SELECT category, year_num, count(*) FILTER (
                   strftime(day, '%m%d') <= (SELECT strftime(max(day), '%m%d') FROM incidents)) AS n
        FROM incidents WHERE day IS NOT NULL GROUP BY category, year_num)
    SELECT y.category, y.year_num, y.n AS incidents, coalesce(p.n, 0) AS previous_incidents,
           (y.n - p.n) / nullif(p.n, 0) AS growth
    FROM yearly y LEFT JOIN yearly p ON p.category IS NOT DISTINCT FROM y.category
                                    AND p.year_num = y.year_num - 1"""


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zero-filled daily counts with 7- and 28-day moving averages per listed district."""
    districts = load_table(spark, data_dir, "police_districts")
    return trends.daily_moving_average(load_reports(spark, data_dir), districts)


DAILY_MOVING_AVERAGE_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT district, day AS incident_date, count(report_id) AS incidents,
           avg(count(report_id)) OVER (days ROWS 6 PRECEDING) AS avg_7,
           avg(count(report_id)) OVER (days ROWS 27 PRECEDING) AS avg_28
    FROM (SELECT district, {_ALL_DAYS} AS day FROM police_districts)
    LEFT JOIN incidents USING (district, day)
    GROUP BY district, day WINDOW days AS (PARTITION BY district ORDER BY day)"""


def daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each district's daily counts against a trailing 28-day baseline."""
    return trends.daily_spikes(load_reports(spark, data_dir))


DAILY_SPIKES_SQL = f"""
    WITH {INCIDENTS_CTE},
    known AS (SELECT DISTINCT district FROM incidents WHERE district <> 'NA'),
    series AS (
        SELECT district, day, count(report_id) AS n,
               list(n) OVER (PARTITION BY district ORDER BY day
                             ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline
        FROM (SELECT district, {_ALL_DAYS} AS day FROM known)
        LEFT JOIN incidents USING (district, day)
        GROUP BY district, day)
    SELECT district, day AS incident_date, n AS incidents, list_avg(baseline) AS baseline_mean,
           list_stddev_pop(baseline) AS baseline_sd
    FROM series
    WHERE len(baseline) = 28 AND n >= 3 AND n - baseline_mean > 3 * baseline_sd + 1e-9"""


def category_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression slope of monthly incident counts for each district and category."""
    return trends.category_trend_slopes(load_reports(spark, data_dir))


CATEGORY_TREND_SLOPES_SQL = f"""
    WITH {INCIDENTS_CTE},
    counted AS (
        SELECT district, category, date_trunc('month', day)::DATE AS start, report_id
        FROM incidents WHERE district <> 'NA' AND category IS NOT NULL),
    series AS (
        SELECT district, category, year(start) * 12 + month(start) AS place, count(report_id) AS n
        FROM (SELECT *, {_COMPLETE_MONTHS} AS start
              FROM (SELECT DISTINCT district, category FROM counted))
        LEFT JOIN counted USING (district, category, start) GROUP BY ALL)
    SELECT district, category, sum(n)::BIGINT AS incidents,
           if(count(*) > 1, regr_slope(n, place), NULL) AS slope
    FROM series GROUP BY ALL HAVING sum(n) > 0"""


def zone_trend_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each category's monthly counts in the downtown zone."""
    return trends.zone_trend_breaks(load_reports(spark, data_dir))


ZONE_TREND_BREAKS_SQL = f"""
    WITH {INCIDENTS_CTE},
    counted AS (
        SELECT category, date_trunc('month', day)::DATE AS start, report_id
        FROM incidents WHERE in_zone AND category IS NOT NULL),
    cuts AS (
        SELECT category, start, count(report_id) AS n,
               list(n) OVER (months ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier,
               list(n) OVER (months ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS later
        FROM (SELECT *, {_COMPLETE_MONTHS} AS start FROM (SELECT DISTINCT category FROM counted))
        LEFT JOIN counted USING (category, start)
        GROUP BY category, start WINDOW months AS (PARTITION BY category ORDER BY start))
    SELECT category, start AS break_month, list_avg(earlier) AS mean_before,
           list_avg(later) AS mean_after
    FROM cuts WHERE list_sum(earlier) + list_sum(later) > 0
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY
        round(len(earlier) * list_var_pop(earlier) + len(later) * list_var_pop(later), 7),
        start) = 1"""
