"""Test sequence packing against a brute-force search and check per-bin invariants."""

from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from beatbook.llm.packing import best_fit, pack_sequences
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

BITS = st.sampled_from([0, 1, 2, 4])


def validate_and_group_bins(
    placements: list, capacity: int, per_source: int
) -> dict[int, list]:
    """Group chunks by bin, checking offsets, capacity, and the source and cluster limits."""
    bins = defaultdict(list)
    for chunk in sorted(placements, key=lambda chunk: chunk.bin_offset):
        bins[chunk.bin_id].append(chunk)
    for chunks in bins.values():
        *starts, end = accumulate((chunk.n_tokens for chunk in chunks), initial=0)
        assert [chunk.bin_offset for chunk in chunks] == starts and end <= capacity
        for name, limit in (("source", per_source), ("cluster", 1)):
            counts = Counter(chunk[name] for chunk in chunks if chunk[name] is not None)
            assert max(counts.values(), default=0) <= limit
    return bins


@given(st.lists(st.tuples(st.integers(1, 12), BITS, BITS)), st.integers(1, 3))
def test_best_fit_assigns_each_chunk_to_fullest_eligible_bin(chunks, per_source):
    bins = defaultdict(list)
    for (size, source, cluster), (assigned_bin, offset) in zip(
        chunks, best_fit(chunks, 12, per_source)
    ):
        eligible = {
            bin_id: used
            for bin_id, bin_chunks in bins.items()
            if (used := sum(other[0] for other in bin_chunks)) + size <= 12
            if not source
            or sum(other[1] == source for other in bin_chunks) < per_source
            if not cluster or all(other[2] != cluster for other in bin_chunks)
        }
        assert offset == max(eligible.values(), default=0)
        assert (
            eligible[assigned_bin] == offset if eligible else assigned_bin not in bins
        )
        bins[assigned_bin].append((size, source, cluster))


@pytest.mark.parametrize("per_source", [1, 3])
def test_packs_every_token_once_for_edge_case_and_skewed_rows(spark, per_source):
    rows = [
        (n, generate_text(n % 50, n % 50 * 3), "hot" if n % 3 else f"s{n % 17}")
        for n in range(600)
    ]
    rows += make_edge_case_rows() + [(1, "same row", "a")] * 300
    placements = pack_sequences(
        documents(spark, rows), 128, per_source, pool_pieces=200
    ).collect()
    validate_and_group_bins(placements, 128, per_source)

    sizes = [(doc_id, len(split_words(text)) + 1) for doc_id, text, _ in rows]
    expected = Counter(
        (doc_id, start, min(n - start, 128))
        for doc_id, n in sizes
        for start in range(0, n, 128)
    )
    assert (
        Counter((p.doc_id, p.token_start, p.n_tokens) for p in placements) == expected
    )
    assert max(Counter(chunk.bin_id >> 32 for chunk in placements).values()) < 300


def test_precomputed_lengths_pack_densely_regardless_of_partitioning(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "id % 40 AS source",
        "nullif(id * 7919 % 700, 5) AS length",
        "id DIV 3 AS family",
    )

    def pack(df):
        return pack_sequences(
            df, 1024, 1, n_tokens=col("length"), cluster=col("family")
        )

    placements = pack(docs_df).collect()
    assert sum(chunk.n_tokens for chunk in placements) > 0.99 * 1024 * len(
        validate_and_group_bins(placements, 1024, 1)
    )
    assert collect_multiset(pack(docs_df.repartition(5))) == Counter(
        map(tuple, placements)
    )
