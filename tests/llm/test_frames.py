"""Test the shared helpers, including skew handling when one key has a third of the rows."""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from beatbook.llm.batches import pack_integers, unpack_integers
from beatbook.llm.counting import (
    aggregate_corpus_counts,
    unpack_totals,
    map_chunks_with_counts,
    tokenize_into_chunks,
)
from beatbook.llm.frames import with_occurrence_index, spread_join, with_prefix_sums
from beatbook.sources.folders import scratch_table
from tests.llm.corpus import collect_multiset, documents, generate_text


@given(st.lists(st.integers(0, 2**64 - 1)))
def test_packed_integers_round_trip(values):
    assert (
        unpack_integers(pack_integers(np.array(values, np.uint64))).tolist() == values
    )


def test_spread_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(9000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = session.range(8000).selectExpr("id AS key", "-id AS value")
    joined_df = spread_join(skewed_df, lookup_df, "key", ["id"], "left")
    assert collect_multiset(joined_df, "id", "value") == collect_multiset(
        skewed_df.join(lookup_df, "key", "left"), "id", "value"
    )
    partition_sizes = collect_multiset(joined_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < 9000 / 4


def test_prefix_sums_accumulate_across_nested_blocks(spark):
    columns = ("id", "nullif(id % 2, 0) AS g", "id DIV 90 AS a", "id DIV 7 AS b")
    df = spark.range(500).selectExpr(*columns)
    sums_df = with_prefix_sums(
        df, ["g"], ["a", "b"], ["id"], total=col("id"), rank=lit(1)
    )
    expected = Counter((n, sum(range(n % 2, n, 2)), n // 2) for n in range(500))
    assert collect_multiset(sums_df, "id", "total", "rank") == expected


def test_occurrence_index_is_contiguous_across_batches(spark):
    df = spark.range(150_000).selectExpr("if(id < 140000, NULL, id) AS value")
    indexed_df = with_occurrence_index(df)
    assert tuple(indexed_df.selectExpr("count(*)", "max(occurrence)").first()) == (
        150_000,
        139_999,
    )
    assert indexed_df.distinct().count() == 150_000


@pytest.mark.parametrize("max_fan_out", [100, 3])
def test_chunks_receive_corpus_counts_with_direct_or_relayed_fan_out(
    spark, max_fan_out
):
    texts = [generate_text(seed, 80, vocabulary=300) for seed in range(60)]
    df = documents(spark, enumerate(texts)).select("doc_id", "text")
    materialize = partial(scratch_table, label="counts")
    chunks_df = materialize(tokenize_into_chunks(df, chunk_bytes=2000))

    def count_words(chunk):
        return np.unique(chunk.words, return_counts=True)

    counts_df = aggregate_corpus_counts(
        chunks_df,
        count_words,
        4800,
        materialize,
        keys_per_range=400,
        max_fan_out=max_fan_out,
    )

    def sum_counts_per_doc(chunk, packed_totals):
        totals = unpack_totals(packed_totals)[
            np.unique(chunk.words, return_inverse=True)[1]
        ]
        sums = totals.reshape(len(chunk.rows), -1).sum(axis=1)
        return pa.table({"doc_id": chunk.rows["doc_id"], "total": sums})

    word_counts = Counter(word for text in texts for word in text.split())
    expected = {
        doc_id: sum(map(word_counts.get, text.split()))
        for doc_id, text in enumerate(texts)
    }
    assert chunks_df.count() > 10 and max(
        collect_multiset(counts_df, "asker").values()
    ) == min(12, max_fan_out)
    sums_df = map_chunks_with_counts(
        chunks_df, counts_df, sum_counts_per_doc, "doc_id long, total long"
    )
    assert dict(sums_df.collect()) == expected
    assert counts_df.agg(F.sum("n_counted")).first()[0] == len(word_counts)
