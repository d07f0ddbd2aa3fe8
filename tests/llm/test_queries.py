"""Test the built-in corpus queries: parity with reference SQL, empty inputs and physical plans."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from beatbook.llm import queries
from beatbook.llm.__main__ import COMMANDS, main
from tests.compare import assert_matches_sql, get_physical_plan
from tests.llm.corpus import make_edge_case_rows, write_corpus

WITH_SQL = {
    "exact_duplicates": queries.EXACT_DUPLICATES_SQL,
    "quality_verdicts": queries.QUALITY_VERDICTS_SQL,
    "near_duplicates": queries.NEAR_DUPLICATES_SQL,
}


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, medium_dir, name):
    assert_matches_sql(
        getattr(queries, name)(spark, medium_dir), WITH_SQL[name], medium_dir
    )


@pytest.mark.parametrize("name", ["exact_duplicates", "quality_verdicts"])
def test_query_matches_reference_sql_on_edge_case_rows(spark, tmp_path, name):
    corpus_dir = write_corpus(tmp_path, make_edge_case_rows())
    assert_matches_sql(
        getattr(queries, name)(spark, corpus_dir), WITH_SQL[name], corpus_dir
    )


@pytest.mark.parametrize("query", COMMANDS)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    columns = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    pq.write_table(pa.schema(columns).empty_table(), tmp_path / "conversations.parquet")
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize(
    "name", ["toxicity_scores", "secret_spans", "token_round_trip"]
)
def test_per_document_queries_use_one_pruned_scan_and_no_shuffle(
    spark, small_dir, name
):
    plan = get_physical_plan(getattr(queries, name)(spark, small_dir))
    assert "Exchange" not in plan and "BatchEvalPython" not in plan
    assert (
        plan.count("FileScan") == plan.count("struct<doc_id:bigint,text:string>") == 1
    )


def test_cli_writes_full_result(spark, tmp_path):
    main(
        [
            "secret_spans",
            write_corpus(tmp_path, make_edge_case_rows()),
            str(tmp_path / "spans"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "spans")).count() == len(
        make_edge_case_rows()
    )
