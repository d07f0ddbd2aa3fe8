"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Duplicate texts within a sequence teach a model to copy, and a sequence filled from a single source
reduces batch diversity. Each bin therefore tracks two bitmaps: the duplicate clusters it contains
and the sources that have reached their limit.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from math import ceil
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    when,
    xxhash64,
)

from beatbook.llm.frames import (
    WORD_PATTERN,
    doc_id,
    with_occurrence_index,
    text_or_empty,
)
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import scratch_table

register_pickle_by_value(__name__)

POOL_PIECES = 4096

_PLACEMENT_SCHEMA = (
    "doc_id long, source string, cluster long, token_start long, n_tokens long, "
    "bin_id long, bin_offset long"
)

# Uniquely identifies a piece and breaks ties between pieces of equal size.
_PIECE_KEYS = ("doc_id", "source", "cluster", "doc_tokens", "occurrence", "token_start")


@dataclass(slots=True)
class _Bin:
    number: int
    room: int
    closed_sources: int = 0
    clusters: int = 0
    pieces_by_source: Counter = field(default_factory=Counter)


def pack_sequences(
    documents: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 4,
    n_tokens: Column | None = None,
    cluster: Column | None = None,
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Pack all documents into bins of ``capacity`` tokens without dropping any tokens.

    Only documents longer than a bin are split, into full bins and a remainder. A bin holds at most
    ``max_per_source`` pieces per ``source`` and one per ``cluster``. By default, ``n_tokens`` is the
    word count plus an end-of-text token, and a cluster is a group of identical texts.

    Pieces are hash-partitioned into pools of about ``pool_pieces``, so each pool is representative
    of the corpus, and each pool is packed by best-fit decreasing. Returns one row per piece:
    ``doc_id``, ``source``, ``cluster`` (hashed), ``token_start`` and ``n_tokens`` in the document,
    ``bin_id`` (unique but not consecutive) and ``bin_offset``.

    A null or empty text takes one token, as does a count that is null or below 1. Null sources and
    clusters never conflict. Ties go to the smaller id and the least recently used bin. Duplicate
    rows are all packed, and ids may be null. Empty input yields empty output. Other columns are
    ignored.
    """
    if min(capacity, max_per_source, pool_pieces) < 1:
        raise ValueError("capacity, per_source and pool_pieces must be at least 1")
    n_tokens = (
        regexp_count(text_or_empty(), lit(WORD_PATTERN)) + 1
        if n_tokens is None
        else n_tokens
    )
    cluster = text_or_empty() if cluster is None else cluster
    doc_sizes = documents.select(
        doc_id(),
        col("source").cast("string").alias("source"),
        when(cluster.isNotNull(), xxhash64(cluster)).alias("cluster"),
        greatest(n_tokens.cast("bigint"), lit(1)).alias("doc_tokens"),
    )
    pieces = scratch_table(
        with_occurrence_index(doc_sizes)
        .withColumn(
            "token_start", expr(f"explode(sequence(0, doc_tokens - 1, {capacity}))")
        )
        .withColumn("n_tokens", expr(f"least(doc_tokens - token_start, {capacity})")),
        "pieces",
    )
    n_pools = max(1, ceil(pieces.count() / pool_pieces))

    def pack(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, capacity, max_per_source)

    pooled_pieces = pieces.withColumn(
        "pool", pmod(xxhash64(*_PIECE_KEYS), lit(n_pools))
    )
    return pooled_pieces.groupBy("pool").applyInArrow(pack, _PLACEMENT_SCHEMA)


def best_fit(
    pieces: Iterable[tuple[int, int, int]], capacity: int, max_per_source: int
) -> Iterator[tuple[int, int]]:
    """Yield the bin number and offset for each ``(size, source_bit, cluster_bit)`` piece.

    Bins stay sorted by remaining capacity. The search starts at the first bin that fits the piece
    and scans forward until one has no source or cluster conflict.
    """
    remaining_capacity = attrgetter("room")
    bins: list[_Bin] = []
    for size, source_bit, cluster_bit in pieces:
        for index in range(bisect_left(bins, size, key=remaining_capacity), len(bins)):
            if not (
                bins[index].closed_sources & source_bit
                or bins[index].clusters & cluster_bit
            ):
                best_bin = bins.pop(index)
                break
        else:
            best_bin = _Bin(len(bins), capacity)
        yield best_bin.number, capacity - best_bin.room
        best_bin.room -= size
        best_bin.clusters |= cluster_bit
        best_bin.pieces_by_source[source_bit] += 1
        if best_bin.pieces_by_source[source_bit] == max_per_source:
            best_bin.closed_sources |= source_bit
        insort(bins, best_bin, key=remaining_capacity)


def _pack_pool(pool: pa.Table, capacity: int, max_per_source: int) -> pa.Table:
    pool = pool.sort_by(
        [("n_tokens", "descending"), *((name, "ascending") for name in _PIECE_KEYS)]
    )
    pieces = zip(
        pool["n_tokens"].to_pylist(), _bits(pool["source"]), _bits(pool["cluster"])
    )
    bin_numbers, offsets = zip(*best_fit(pieces, capacity, max_per_source))
    base_bin_id = pool["pool"][0].as_py() << 32
    return (
        pool.select(["doc_id", "source", "cluster", "token_start", "n_tokens"])
        .append_column(
            "bin_id", pa.array([base_bin_id + number for number in bin_numbers])
        )
        .append_column("bin_offset", pa.array(offsets))
    )


def _bits(column: pa.ChunkedArray) -> list[int]:
    """Map each repeated value to its own bit. Unique values and nulls cannot conflict, so map to 0."""
    values = column.to_pylist()
    repeated = (
        value for value, n in Counter(values).items() if n > 1 and value is not None
    )
    bit_by_value = {value: 1 << position for position, value in enumerate(repeated)}
    return [bit_by_value.get(value, 0) for value in values]
