"""Queries that fit a model. Predictive models train on data before 2017 and score the rest."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from beatbook.models import (
    arrests,
    centres,
    forecasts,
    hotspots,
    nowcast,
    seasons,
    themes,
)
from beatbook.models.borders import BorderMap
from beatbook.models.categories import CategoryModel
from beatbook.models.labels import filed_before, split_trusted_reports
from beatbook.plans.shared_sql import INCIDENTS_CTE
from beatbook.sources.folders import scratch_folder
from beatbook.sources.tables import load_reports, load_table

# The last day that the stored export covers.
EXPORT_DAY = date(2018, 5, 15)


def arrest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model to predict each new report's arrest probability."""
    reports = load_reports(spark, data_dir)
    model_path = scratch_folder(spark, "arrest-model").path
    arrests.train_arrest_model(reports.filter(filed_before()), model_path)
    return arrests.score_arrests(reports.filter(~filed_before()), model_path)


def category_from_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for new reports and those whose category is not in the code list."""
    code_list = load_table(spark, data_dir, "offense_categories")
    training_reports, scoring_reports = split_trusted_reports(
        load_reports(spark, data_dir), code_list, "category"
    )
    return CategoryModel.train(training_reports).predict(scoring_reports)


def district_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a district from coordinates for new reports and those with an unknown district."""
    training_reports, scoring_reports = split_trusted_reports(
        *_load_reports_and_districts(spark, data_dir), "district"
    )
    return BorderMap.train(training_reports).predict(scoring_reports)


def district_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast monthly incidents per district one year ahead, alongside actuals."""
    return forecasts.district_volume_forecast(
        *_load_reports_and_districts(spark, data_dir)
    )


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast one year of incidents per district, weekday and hour, alongside actuals."""
    return forecasts.hourly_demand_forecast(
        *_load_reports_and_districts(spark, data_dir)
    )


def hotspot_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast weekly incidents per grid cell from previously filed reports and rank the cells."""
    return hotspots.hotspot_forecast(load_reports(spark, data_dir))


def recent_count_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast daily counts for the last eight weeks, adjusting for reporting delay."""
    return nowcast.recent_count_nowcast(load_reports(spark, data_dir), EXPORT_DAY)


RECENT_COUNT_NOWCAST_SQL = f"""
    WITH {INCIDENTS_CTE},
    aged AS MATERIALIZED (
        SELECT category, DATE '{EXPORT_DAY}' - day AS age,
               greatest(filed_at::DATE - day, 0) AS delay,
               greatest(day, filed_at::DATE) <= DATE '{EXPORT_DAY}' AS known
        FROM reports WHERE day IS NOT NULL),
    factors AS (
        SELECT f.category, d, avg((delay < d)::INT) AS factor
        FROM (SELECT DISTINCT category, delay AS d FROM aged WHERE known AND delay > 0) f
        JOIN aged a ON a.category IS NOT DISTINCT FROM f.category AND known
                   AND age >= d AND delay <= d
        GROUP BY ALL),
    days AS (
        SELECT g.category, g.age, count(*) FILTER (known) AS reported, count(known) AS eventual
        FROM (SELECT category, unnest(range(56)) AS age
              FROM (SELECT DISTINCT category FROM aged WHERE known)) g
        LEFT JOIN aged a ON a.category IS NOT DISTINCT FROM g.category AND a.age = g.age
        GROUP BY ALL)
    SELECT days.category, DATE '{EXPORT_DAY}' - age::INT AS incident_date, reported,
           coalesce(product(factor), 1) AS completeness,
           reported / nullif(completeness, 0) AS nowcast, eventual
    FROM days LEFT JOIN factors f ON f.category IS NOT DISTINCT FROM days.category AND d > age
    GROUP BY days.category, age, reported, eventual"""


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly seasonality per district, controlling for yearly level and month length."""
    return seasons.seasonal_factors(*_load_reports_and_districts(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sixteen cluster centres of incident activity using only coordinates."""
    return centres.hotspot_clusters(load_reports(spark, data_dir))


def description_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract cross-category topics from the descriptions and track them by year."""
    return themes.description_themes(load_reports(spark, data_dir))


def _load_reports_and_districts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_reports(spark, data_dir), load_table(
        spark, data_dir, "police_districts"
    )
