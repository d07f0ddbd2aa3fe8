"""Tests for the predictive models: holdout accuracy, data leakage and robustness."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, weekday

from beatbook.models import arrests, forecasts
from beatbook.models.borders import BorderMap
from beatbook.models.categories import CategoryModel
from beatbook.models.hotspots import hotspot_forecast
from beatbook.models.labels import split_trusted_reports
from beatbook.plans import models as queries
from beatbook.sources.tables import load_reports, load_table
from tests import builders
from tests.compare import query_duckdb

EARLY_FILING_FILTER = "filed_at < TIMESTAMP '2017-01-01'"


def test_arrest_model_beats_category_rate_baseline(spark, data_dir):
    scored = query_duckdb(
        data_dir,
        f"""WITH training AS (SELECT * FROM reports WHERE {EARLY_FILING_FILTER} AND resolution IS NOT NULL)
            SELECT probability, r.report_id, r.arrested::INT AS label, resolution,
                   s.arrested IS NOT DISTINCT FROM if(resolution IS NULL, NULL, r.arrested)
                       AS agrees,
                   coalesce(rate, (SELECT avg(arrested::INT) FROM training)) AS rate
            FROM (FROM reports WHERE NOT {EARLY_FILING_FILTER}) r FULL JOIN result s ON s.report_id = r.report_id
            LEFT JOIN (SELECT category, avg(arrested::INT) AS rate FROM training GROUP BY ALL)
            USING (category)""",
        result=queries.arrest_prediction(spark, data_dir),
    )
    assert scored.report_id.is_unique and scored.report_id.notna().all()
    assert scored.agrees.all() and scored.probability.between(0, 1).all()
    labelled = scored[scored.resolution.notna()]
    if len(labelled) >= 1000:
        brier_scores = (
            labelled[["probability", "rate"]].sub(labelled.label, axis=0) ** 2
        ).mean()
        assert brier_scores.probability < brier_scores.rate


def test_arrest_model_has_no_label_leakage_and_handles_single_class_training(
    spark, tmp_path
):
    model_path = str(tmp_path / "model")
    arrests.train_arrest_model(
        builders.reports(spark, [{}] * 50, category="A", resolution="NONE"), model_path
    )
    rows = [
        {"resolution": "NONE"},
        {"resolution": "ARREST, CITED"},
        {},
        {"category": "UNSEEN"},
    ]
    scored = sorted(
        arrests.score_arrests(
            builders.reports(spark, rows, category="A"), model_path
        ).collect()
    )
    assert [row.arrested for row in scored] == [False, True, None, None]
    assert (
        scored[0].probability == scored[1].probability == scored[2].probability < 0.05
    )
    assert 0 <= scored[3].probability <= 1


def test_category_model_halves_majority_class_error_rate(spark, data_dir):
    predictions = query_duckdb(
        data_dir,
        f"""WITH described AS (
                SELECT *, coalesce(category IN (SELECT category FROM offense_categories), false)
                              AS listed
                FROM reports WHERE descript <> ''),
            training AS (SELECT category FROM described WHERE listed AND {EARLY_FILING_FILTER})
            SELECT r.report_id, listed, r.category IS NOT DISTINCT FROM s.category AS unchanged,
                   coalesce(predicted_category IN (FROM training), false) AS seen,
                   predicted_category <> r.category AS wrong,
                   (SELECT mode(category) FROM training) <> r.category AS naive_wrong
            FROM (FROM described WHERE NOT (listed AND {EARLY_FILING_FILTER})) r
            FULL JOIN result s ON s.report_id = r.report_id""",
        result=queries.category_from_description(spark, data_dir),
    )
    assert predictions.report_id.is_unique and predictions.report_id.notna().all()
    assert predictions.unchanged.all() and predictions.seen.all()
    labelled = predictions[predictions.listed]
    if len(labelled) >= 1000:
        assert labelled.wrong.mean() <= 0.5 * labelled.naive_wrong.mean()


def test_category_model_uses_full_description_and_is_case_insensitive(spark):
    train_rows = [{"category": "THEFT", "descript": "SNATCHED WALLET"}] * 6
    train_rows += [{"category": "ASSAULT", "descript": "PUNCHED CLERK"}] * 5
    texts = ["  punched Clerk ", "AND THEN " * 5000 + "PUNCHED", "???", "", None]
    model = CategoryModel.train(builders.reports(spark, train_rows))
    predictions = model.predict(
        builders.reports(spark, [{"descript": text} for text in texts])
    )
    assert sorted(builders.collect_tuples(predictions)) == [
        (1, None, "ASSAULT"),
        (2, None, "ASSAULT"),
        (3, None, "THEFT"),
    ]


def test_category_model_trained_on_single_class_predicts_that_class(spark):
    model = CategoryModel.train(
        builders.reports(spark, [{"category": "THEFT", "descript": "?"}])
    )
    predictions = model.predict(
        builders.reports(spark, [{"descript": "PUNCHED CLERK"}])
    )
    assert builders.collect_tuples(predictions) == [(1, None, "THEFT")]


def test_district_imputation_is_no_worse_than_nearest_centroid(spark, data_dir):
    imputed = query_duckdb(
        data_dir,
        f"""WITH placed AS (
                SELECT *, coalesce(district IN (SELECT district FROM police_districts), false)
                              AS listed
                FROM reports WHERE located),
            means AS (
                SELECT district AS d, avg(x_m) AS x, avg(y_m) AS y FROM placed
                WHERE listed AND {EARLY_FILING_FILTER} GROUP BY ALL)
            SELECT r.report_id, listed, r.district IS NOT DISTINCT FROM s.district AS unchanged,
                   coalesce(predicted_district IN (SELECT d FROM means), false) AS seen,
                   count(DISTINCT predicted_district) OVER (PARTITION BY x_m, y_m) AS answers,
                   predicted_district <> r.district AS wrong,
                   (SELECT arg_min(d, (x - x_m) ** 2 + (y - y_m) ** 2) FROM means) <> r.district
                       AS naive_wrong
            FROM (FROM placed WHERE NOT (listed AND {EARLY_FILING_FILTER})) r
            FULL JOIN result s ON s.report_id = r.report_id""",
        result=queries.district_imputation(spark, data_dir),
    )
    assert imputed.report_id.is_unique and imputed.report_id.notna().all()
    assert (
        imputed.unchanged.all() and imputed.seen.all() and (imputed.answers == 1).all()
    )
    labelled = imputed[imputed.listed]
    if len(labelled) >= 1000:
        assert labelled.wrong.sum() <= labelled.naive_wrong.sum()


def test_border_map_learns_enclave_and_ignores_mislabelled_point(spark):
    train_points = [
        (x, y) for x in range(-1010, 1011, 40) for y in range(-1010, 1011, 40)
    ]
    train_rows = [
        {
            "x_m": x,
            "y_m": y,
            "district": "INNER" if max(abs(x), abs(y)) < 300 else "OUTER",
        }
        for x, y in train_points
    ]
    train_rows.append({"x_m": 700, "y_m": 700, "district": "INNER"})
    test_points = [(5, -200), (700, 700), (-900, 0), (2**31 - 1, 0), (0, 0)]
    model = BorderMap.train(builders.reports(spark, train_rows))
    predictions = model.predict(
        builders.reports(spark, [{"x_m": x, "y_m": y} for x, y in test_points])
    )
    districts = [row.predicted_district for row in sorted(predictions.collect())]
    assert districts == ["INNER", "OUTER", "OUTER", "OUTER"]


@pytest.mark.parametrize(("seed", "reach"), [(0, 6000), (1, 6000), (2, 60_000)])
def test_no_worse_than_nearest_centroid_on_linear_boundary_and_distant_points(
    spark, seed, reach
):
    rng = np.random.default_rng(seed)
    train = rng.integers(-6000, 6000, (27_000, 2))
    test = rng.integers(-reach, reach, (3000, 2))

    def make_reports(points: np.ndarray):
        rows = [
            {"x_m": x + 10, "y_m": y, "district": "WE"[x >= 0]}
            for x, y in points.tolist()
        ]
        return builders.reports(spark, rows)

    predictions = BorderMap.train(make_reports(train)).predict(make_reports(test))
    misclassified = predictions.where("district != predicted_district")
    centroids = (
        train[mask].mean(axis=0) for mask in (train[:, 0] < 0, train[:, 0] >= 0)
    )
    west_dist, east_dist = (np.hypot(*(test - centroid).T) for centroid in centroids)
    assert misclassified.count() <= ((east_dist < west_dist) != (test[:, 0] >= 0)).sum()


@pytest.mark.parametrize("model", [BorderMap, CategoryModel])
def test_model_without_training_reports_predicts_null(spark, model):
    report = builders.reports(
        spark, [{"descript": "PUNCHED CLERK", "x_m": 1, "y_m": 1}]
    )
    trained = model.train(builders.reports(spark, []))
    assert builders.collect_tuples(trained.predict(report)) == [(1, None, None)]


def test_only_reports_before_cutoff_with_valid_label_are_trusted(spark):
    rows = [
        {"district": "PARK", "filed_at": datetime(2016, 12, 31, 23, 59, 59)},
        {"district": "PARK", "filed_at": datetime(2017, 1, 1)},
        {"district": "Park"},
        {"district": None},
    ]
    splits = split_trusted_reports(
        builders.reports(spark, rows),
        builders.make_districts(spark, "PARK"),
        "district",
    )
    assert [sorted(row.report_id for row in df.collect()) for df in splits] == [
        [1],
        [2, 3, 4],
    ]


@pytest.mark.parametrize(
    ("query", "slots", "slot_of_result", "slot_of_incident", "power"),
    [
        (queries.district_volume_forecast, 12, "month(month_start)", "month(day)", 1),
        (
            queries.hourly_demand_forecast,
            168,
            "weekday_num * 24 + hour_num",
            "isodow(day) * 24 + hour_num",
            2,
        ),
    ],
)
def test_forecast_beats_seasonal_naive_baseline(
    spark, data_dir, query, slots, slot_of_result, slot_of_incident, power
):
    rows = query_duckdb(
        data_dir,
        f"""SELECT district, actual, forecast, count(*) FILTER (year_num = 2017) AS happened,
                   count(*) FILTER (year_num = 2016) AS last_year,
                   sum(count(*) FILTER (year_num < 2017)) OVER (PARTITION BY district) AS training
            FROM police_districts FULL JOIN (SELECT *, {slot_of_result} AS slot FROM result)
            USING (district)
            LEFT JOIN (SELECT *, {slot_of_incident} AS slot FROM incidents) USING (district, slot)
            GROUP BY district, slot, actual, forecast""",
        result=query(spark, data_dir),
    )
    assert (rows.district.value_counts() == slots).all()
    assert (rows.actual == rows.happened).all()
    assert np.isfinite(rows.forecast).all() and (rows.forecast >= 0).all()
    assert (rows.forecast[rows.training == 0] == 0).all()
    if min(rows.happened.sum(), rows.last_year.sum()) >= 1000:
        error, naive_error = (
            abs(rows[name] - rows.actual) ** power for name in ("forecast", "last_year")
        )
        assert error.sum() < naive_error.sum()


@pytest.mark.parametrize("rows", [10_000, 1_000_000])
@pytest.mark.parametrize(
    "start", ["2016-01-01", "2015-07-01", "2015-01-01", "2014-07-01"]
)
def test_constant_rate_forecasts_are_accurate_across_history_lengths_and_sizes(
    spark, start, rows
):
    day_expr = (
        f"DATE '{start}' + pmod(hash(id), datediff(DATE '2018-01-01', DATE '{start}'))"
    )
    samples = spark.range(rows).selectExpr(
        "string(id % 3) AS district",
        f"{day_expr} AS day",
        "pmod(hash(id, 1), 24) AS hour_num",
    )
    reports = samples.selectExpr(
        "district",
        "date_format(day, 'MM/dd/yyyy') AS date_text",
        "lpad(hour_num, 2, '0') || ':00' AS time_text",
    )
    calendar_columns = {"month_num": F.month("day"), "weekday_num": weekday("day") + 1}
    last_year = samples.where("year(day) = 2016").withColumns(calendar_columns)

    districts = builders.make_districts(spark, "0", "1", "2")
    monthly = forecasts.district_volume_forecast(reports, districts)
    monthly = monthly.withColumn("month_num", F.month("month_start"))
    for result, power in [
        (monthly, 1),
        (forecasts.hourly_demand_forecast(reports, districts), 2),
    ]:
        join_keys = [name for name in last_year.columns if name in result.columns]
        joined = result.join(
            last_year.groupBy(*join_keys).count(), join_keys
        ).toPandas()
        errors = (
            joined[["forecast", "count"]].sub(joined.actual, axis=0).abs() ** power
        ).sum()
        assert errors["forecast"] <= 1.1 * errors["count"]


def test_hotspot_forecast_covers_known_cells_and_matches_trailing_year_baseline(
    spark, data_dir
):
    rows = query_duckdb(
        data_dir,
        """WITH weeks AS (
               SELECT week_start, cell_x, cell_y,
                      count(*) FILTER (day - week_start BETWEEN 0 AND 6) AS happened,
                      count(*) FILTER (known AND week_start - day <= 364) / 52 AS rate
               FROM (SELECT *, day < week_start AND filed_at < week_start AS known
                     FROM (SELECT day, filed_at, cell_x, cell_y,
                                  DATE '2017-01-02' + 7 * unnest(range(52))::INT AS week_start
                           FROM incidents WHERE located AND day IS NOT NULL))
               GROUP BY ALL HAVING bool_or(known))
           SELECT *, row_number() OVER (week ORDER BY rate DESC, cell_x, cell_y) AS by_rate,
                  row_number() OVER (week ORDER BY forecast DESC, cell_x, cell_y) AS by_forecast
           FROM weeks FULL JOIN result USING (week_start, cell_x, cell_y)
           WINDOW week AS (PARTITION BY week_start)""",
        result=queries.hotspot_forecast(spark, data_dir),
    )
    assert len(rows) and rows.notna().all().all() and (rows.forecast >= 0).all()
    assert (rows.actual == rows.happened).all() and (
        rows["rank"] == rows.by_forecast
    ).all()
    assert ((rows.forecast - rows.actual) ** 2).sum() <= (
        (rows.rate - rows.actual) ** 2
    ).sum()
    assert (
        rows.actual[rows["rank"] <= 100].sum()
        >= 0.97 * rows.actual[rows.by_rate <= 100].sum()
    )


def test_hotspot_forecast_ignores_reports_filed_after_cutoff(spark, small_dir):
    def forecast_first_week(df) -> list:
        return sorted(
            hotspot_forecast(df).where("week_start = DATE '2017-01-02'").collect()
        )

    reports = load_reports(spark, small_dir)
    location = {"x_m": 5, "y_m": 5}
    on_time_rows = [{"date_text": "10/01/2016", "filed_at": datetime(2016, 10, 1)}] * 50
    late_rows = [{"date_text": "11/01/2016", "filed_at": datetime(2017, 1, 2)}] * 500
    reports = reports.union(
        builders.reports(spark, on_time_rows + late_rows, **location)
    )
    with_future = forecast_first_week(reports)
    past_only = forecast_first_week(
        reports.where("filed_at < TIMESTAMP_NTZ '2017-01-02 00:00:00'")
    )
    assert [row[:3] for row in with_future] == [row[:3] for row in past_only]
    assert [row.forecast for row in with_future] == pytest.approx(
        [row.forecast for row in past_only]
    )


def test_forecast_ignores_data_from_target_year_onward(spark, small_dir):
    reports = load_reports(spark, small_dir)
    districts = load_table(spark, small_dir, "police_districts")
    past_reports = reports.where(~col("date_text").rlike("201[78]$"))
    with_future, past_only = (
        [
            row.forecast
            for row in sorted(
                forecasts.district_volume_forecast(df, districts).collect()
            )
        ]
        for df in (reports, past_reports)
    )
    assert with_future == pytest.approx(past_only)


@pytest.mark.parametrize("year", [2003, 2015])
def test_forecast_is_robust_to_single_day_spike(spark, medium_dir, year):
    reports = load_reports(spark, medium_dir).select("district", "date_text")
    spike = spark.range(10**6).selectExpr(
        "'MISSION' AS district", f"'12/15/{year}' AS date_text"
    )
    districts = load_table(spark, medium_dir, "police_districts")
    baseline, with_spike = (
        [
            row.forecast
            for row in sorted(
                forecasts.district_volume_forecast(df, districts).collect()
            )
        ]
        for df in (reports, reports.union(spike))
    )
    assert with_spike == pytest.approx(baseline, rel=0.1)


def test_forecast_extrapolates_trend_and_seasonality(spark):
    rows = [
        {"date_text": f"{month:02d}/10/{2013 + year_offset}"}
        for year_offset in range(4)
        for month in range(1, 13)
        for _ in range(2**year_offset * (3 if month == 10 else 1))
    ]
    reports = builders.reports(spark, rows, district="PARK")
    monthly = forecasts.district_volume_forecast(
        reports, builders.make_districts(spark, "PARK")
    )
    assert [row.forecast for row in sorted(monthly.collect())] == pytest.approx(
        [16] * 9 + [48, 16, 16]
    )
