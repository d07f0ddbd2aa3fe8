"""Tests comparing each catalog query with its DuckDB SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from beatbook.plans.catalog import QUERIES
from tests.compare import assert_matches_sql

ORDERED_QUERIES = {
    "arrest_leaders",
    "busiest_districts",
    "category_counts",
    "chart_series",
    "district_counts",
    "district_hour_profile",
    "hourly_category_counts",
    "hourly_counts_by_date",
    "hourly_totals",
    "incident_preview",
    "month_seasonality",
    "monthly_counts",
    "unresolved_leaders",
    "visitor_advisory",
    "zone_category_trends",
    "zone_year_category_counts",
    "zone_yearly_totals",
}


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, as one small query leaves most cores idle."""

    def compare(name: str, data_dir: str) -> None:
        result = QUERIES[name].run(spark.newSession(), data_dir)
        assert_matches_sql(
            result, QUERIES[name].sql, data_dir, ordered=name in ORDERED_QUERIES
        )

    selected = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(compare, name, request.getfixturevalue(tables))
        for name, tables in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name, query in QUERIES.items() if query.sql])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if not query.sql]
)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name].run(spark, empty_dir).collect() == []
