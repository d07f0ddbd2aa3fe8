"""Test sketch estimates against exact values, and the audit sample's stratification and bias."""

import numpy as np
import pandas as pd
import pytest

from beatbook.operators import estimates
from beatbook.plans import estimates as queries
from beatbook.sources.tables import load_reports
from tests import builders
from tests.compare import query_duckdb


def assert_close_counts(comparison: pd.DataFrame) -> None:
    assert len(comparison) > 0
    assert not comparison.isna().any(axis=None)
    assert (comparison.incidents == comparison.true_incidents).all()
    assert (
        abs(comparison.estimate - comparison.truth)
        <= np.maximum(2, 0.05 * comparison.truth)
    ).all()


def test_distinct_cases_are_within_five_percent(spark, data_dir):
    comparison = query_duckdb(
        data_dir,
        """SELECT r.incidents, true_incidents, approx_cases AS estimate, truth
           FROM (SELECT [year, district, category] AS key, * FROM result) r
           FULL JOIN (SELECT [year, district, category] AS key, count(*) AS true_incidents,
                             count(DISTINCT case_no) AS truth
                      FROM incidents GROUP BY ALL) USING (key)""",
        result=queries.approx_distinct_cases(spark, data_dir),
    )
    assert_close_counts(comparison)
    assert (comparison.estimate[comparison.truth == 0] == 0).all()


def test_distinct_cases_stay_accurate_at_high_cardinality(spark):
    df = spark.range(600_000).selectExpr("id div 2 AS case_no", "'2016' AS year")
    [(_, incidents, cases)] = builders.collect_tuples(
        estimates.approx_distinct_cases(df, by=["year"])
    )
    assert incidents == 600_000
    assert cases == pytest.approx(300_000, rel=0.05)


def test_address_reach_counts_distinct_addresses_over_rolling_twelve_months(
    spark, data_dir
):
    comparison = query_duckdb(
        data_dir,
        """WITH counted AS (
               SELECT district, date_trunc('month', day)::DATE AS month_start, address
               FROM incidents WHERE district <> 'NA' AND address <> '' AND day IS NOT NULL)
           SELECT result.incidents, true_incidents, approx_addresses AS estimate, truth
           FROM result FULL JOIN (
               SELECT m.district, m.month_start, count(*) AS true_incidents,
                      count(DISTINCT address) AS truth
               FROM (SELECT DISTINCT district, month_start FROM counted) m
               JOIN counted c ON c.district = m.district
                   AND c.month_start BETWEEN m.month_start - INTERVAL 11 MONTH AND m.month_start
               GROUP BY ALL) USING (district, month_start)""",
        result=queries.approx_address_reach(spark, data_dir),
    )
    assert_close_counts(comparison)


def test_filing_delay_percentiles_have_rank_error_within_half_a_percent(
    spark, data_dir
):
    comparison = query_duckdb(
        data_dir,
        """SELECT * FROM (SELECT [category] AS key, * FROM result)
           FULL JOIN (SELECT [category] AS key,
                             list_sort(list(floor(epoch_us(filed_at - ts) / 6e7))) AS delays
                      FROM incidents WHERE ts IS NOT NULL GROUP BY ALL) USING (key)""",
        result=queries.approx_filing_delay(spark, data_dir),
    )
    for row in comparison.itertuples():
        assert row.incidents == len(row.delays)
        for name, per_mille in [
            ("p50_minutes", 500),
            ("p90_minutes", 900),
            ("p99_minutes", 990),
        ]:
            low, high = (
                -(-row.incidents * rank // 1000) - 1
                for rank in (per_mille - 5, per_mille + 5)
            )
            assert row.delays[low] <= getattr(row, name) <= row.delays[high]


def test_detects_heavy_hitter_spread_across_all_partitions(spark):
    # The heavy hitter makes up exactly 0.1% of rows; every other address is unique.
    df = spark.range(200_000, numPartitions=20).selectExpr(
        "if(id % 1000 = 0, 'DESK', string(id)) AS address", "'THEFT' AS category"
    )
    assert builders.collect_tuples(estimates.approx_heavy_places(df)) == [
        ("DESK", "THEFT", 200)
    ]


def test_audit_sample_selects_up_to_twenty_existing_reports_per_stratum(
    spark, data_dir
):
    strata = query_duckdb(
        data_dir,
        """SELECT count(r.report_id) AS size, count(weight) AS drawn, sum(weight) AS weight,
                  min(stratum_reports) AS stated
           FROM reports r FULL JOIN result s ON s.report_id = r.report_id
               AND s.district IS NOT DISTINCT FROM r.district
               AND s.category IS NOT DISTINCT FROM r.category
           GROUP BY r.district, r.category""",
        result=queries.audit_sample(spark, data_dir),
    )
    assert (strata.drawn == np.minimum(strata["size"], 20)).all()
    assert (strata.stated == strata["size"]).all()
    np.testing.assert_allclose(strata.weight, strata["size"])


def test_audit_sample_is_not_biased_by_report_id(spark, medium_dir):
    sample = query_duckdb(
        medium_dir,
        """SELECT report_id < middle AS is_low
           FROM (SELECT report_id,
                        median(report_id) OVER (PARTITION BY district, category) AS middle
                 FROM reports)
           JOIN result USING (report_id) WHERE stratum_reports > 40""",
        result=queries.audit_sample(spark, medium_dir),
    )
    assert len(sample) >= 1000
    assert 0.45 <= sample.is_low.mean() <= 0.55


def test_audit_sample_depends_on_the_seed_and_not_on_row_order(spark, awkward_dir):
    reports = load_reports(spark, awkward_dir)
    sample = set(builders.collect_tuples(estimates.audit_sample(reports)))
    assert sample == set(
        builders.collect_tuples(estimates.audit_sample(reports.repartition(5)))
    )
    assert sample != set(
        builders.collect_tuples(estimates.audit_sample(reports, seed=1))
    )
