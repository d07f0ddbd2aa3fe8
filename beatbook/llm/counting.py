"""Count n-grams across a corpus and join the counts back to the documents.

Shuffling one row per n-gram would move many times more data than the corpus itself. Instead,
documents are tokenized once into chunks of a few megabytes. Each chunk pre-aggregates its n-grams
and sends them, as packed 64-bit hashes, to the task that owns each hash range. Those tasks reply
with the corpus totals in the same order. Even a very frequent n-gram is sent only once per chunk.

A large corpus has so many ranges that a chunk's request to each would be tiny. Requests are then
routed through relays, which merge the requests of several chunks for a wide range and forward them.
"""

from collections.abc import Callable, Iterable, Iterator
from math import ceil, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod, xxhash64
from pyspark.sql.types import ArrayType, StructType

from beatbook.llm.batches import (
    lengths_to_offsets,
    pack_integers,
    find_runs,
    slice_batches,
    unpack_integers,
)
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import Materializer, workspace

register_pickle_by_value(__name__)

CHUNK_BYTES = 4 << 20

# Target number of hashes per range, which bounds the memory of the task that aggregates them.
KEYS_PER_RANGE = 500_000

# Maximum number of ranges that a single chunk or relay sends requests to.
MAX_FAN_OUT = 1024

_REQUEST_SCHEMA = "asker long, key_range long, gaps binary, counts binary"
_REPLY_SCHEMA = "asker long, key_range long, totals binary, n_counted long"


class Chunk(NamedTuple):
    """A batch of tokenized documents: ``rows``, including ``n_words``, and word hashes in order."""

    rows: pa.RecordBatch
    words: np.ndarray

    @classmethod
    def read(cls, encoded: pa.RecordBatch | pa.Table, row_index: int = 0) -> "Chunk":
        """Decode a row produced by :func:`tokenize_into_chunks`."""
        vocabulary, word_ids = (
            unpack_integers(encoded[name][row_index].as_py())
            for name in ("vocabulary", "word_ids")
        )
        return cls(
            pa.RecordBatch.from_struct_array(encoded["rows"][row_index].values),
            vocabulary[word_ids],
        )

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each document."""
        return self.rows["n_words"].to_numpy()


def tokenize_into_chunks(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Lowercase A-Z, split ``text`` on ASCII whitespace, and group the documents into chunks.

    All other columns are preserved in the ``rows`` array. Materialize the result before using it,
    because the ``chunk`` IDs are not stable across evaluations.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_encode_chunk, slice_batches(batches, max_bytes=chunk_bytes))

    row_schema = StructType([*documents.drop("text").schema]).add("n_words", "long")
    schema = StructType().add("rows", ArrayType(row_schema))
    schema = schema.add("vocabulary", "binary").add("word_ids", "binary")
    return documents.mapInArrow(encode_batches, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )


def aggregate_corpus_counts(
    chunks: DataFrame,
    count_fn: Callable[[Chunk], tuple[np.ndarray, np.ndarray]],
    n_keys: int,
    materialize: Materializer,
    keys_per_range: int = KEYS_PER_RANGE,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Sum the per-chunk counts from ``count_fn`` and materialize the totals, keyed by chunk.

    ``count_fn`` returns distinct hashes in ascending order and their counts, with at most
    ``n_keys`` hashes across all chunks. A count of 0 looks up a total without contributing to it.
    The result's ``n_counted`` column sums to the number of hashes with a positive total.
    """
    n_ranges = max(1, ceil(n_keys / keys_per_range))
    n_hops = max(1, ceil(log(n_ranges, max_fan_out)))
    fan_out = ceil(n_ranges ** (1 / n_hops))

    def generate_requests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, chunk_id in enumerate(batch["chunk"].to_pylist()):
                keys, counts = count_fn(Chunk.read(batch, row_index))
                if len(keys):
                    yield from _build_requests(
                        chunk_id, keys, counts, fan_out
                    ).to_batches()

    with workspace(chunks.sparkSession, "relays") as materialize_temp:
        requests = chunks.mapInArrow(generate_requests, _REQUEST_SCHEMA)
        return materialize(
            _resolve_requests(
                requests, [fan_out**n for n in range(1, n_hops + 1)], materialize_temp
            )
        )


def map_chunks_with_counts(
    chunks: DataFrame,
    replies: DataFrame,
    map_fn: Callable[[Chunk, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each chunk and its replies from :func:`aggregate_corpus_counts`."""

    def process_chunk(encoded: pa.Table, chunk_replies: pa.Table) -> pa.Table:
        return map_fn(Chunk.read(encoded), chunk_replies)

    return (
        chunks.groupBy("chunk")
        .cogroup(replies.groupBy("asker"))
        .applyInArrow(process_chunk, schema)
    )


def unpack_totals(replies: pa.Table) -> np.ndarray:
    """Decode the corpus totals from one requester's replies, in the order of its hashes."""
    parts = [
        unpack_integers(part)
        for part in replies.sort_by("key_range")["totals"].to_pylist()
    ]
    return np.concatenate(parts or [[]]).astype(np.int64)


def _encode_chunk(batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(batch["text"]))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    words = tokens.flatten().filter(is_word).dictionary_encode()
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)

    lengths = pa.array(np.bincount(doc_indices, minlength=len(batch)))
    rows = (
        batch.drop_columns(["text"]).append_column("n_words", lengths).to_struct_array()
    )
    return pa.record_batch(
        {
            "rows": pa.ListArray.from_arrays([0, len(rows)], rows),
            "vocabulary": [
                pack_integers(
                    np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
                )
            ],
            "word_ids": [pack_integers(words.indices.to_numpy())],
        }
    )


def _resolve_requests(
    requests: DataFrame, ranges_per_hop: list[int], materialize: Materializer
) -> DataFrame:
    """Return one reply per request, given the number of ranges at this hop and each later one."""
    if len(ranges_per_hop) == 1:
        return requests.groupBy("key_range").applyInArrow(
            lambda group: _build_replies(group), _REPLY_SCHEMA
        )

    def forward_requests(relay_requests: pa.Table) -> pa.Table:
        keys, sums, _ = _merge_requests(relay_requests)
        return _build_requests(
            relay_requests["relay"][0].as_py(), keys, sums, ranges_per_hop[1]
        )

    relays_per_range = ranges_per_hop[-1] // ranges_per_hop[0]
    relay_id = col("key_range") * relays_per_range + pmod(
        xxhash64("asker"), lit(relays_per_range)
    )
    by_relay = materialize(requests.withColumn("relay", relay_id)).groupBy("relay")
    replies = _resolve_requests(
        by_relay.applyInArrow(forward_requests, _REQUEST_SCHEMA),
        ranges_per_hop[1:],
        materialize,
    )
    return by_relay.cogroup(materialize(replies).groupBy("asker")).applyInArrow(
        _build_replies, _REPLY_SCHEMA
    )


def _build_requests(
    requester_id: int, keys: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.Table:
    """Build one request per hash range, delta-encoding the sorted hashes so they pack better."""
    shift = np.uint64(32)
    range_ids = ((keys >> shift) * np.uint64(n_ranges)) >> shift
    bounds = find_runs(range_ids)
    return pa.table(
        {
            "asker": [requester_id] * len(bounds),
            "key_range": [int(range_ids[start]) for start, _ in bounds],
            "gaps": [
                pack_integers(np.diff(keys[start:end], prepend=np.uint64(0)))
                for start, end in bounds
            ],
            "counts": [pack_integers(counts[start:end]) for start, end in bounds],
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct hashes, their summed counts, and each request's indices into them."""
    keys = [
        np.cumsum(unpack_integers(deltas)) for deltas in requests["gaps"].to_pylist()
    ]
    counts = np.concatenate(
        [unpack_integers(part) for part in requests["counts"].to_pylist()]
    )
    distinct_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    indices_by_request = np.split(
        key_indices, lengths_to_offsets([len(part) for part in keys])[1:-1]
    )
    return distinct_keys, np.bincount(key_indices, counts), indices_by_request


def _build_replies(requests: pa.Table, relayed: pa.Table | None = None) -> pa.Table:
    """Build replies from the summed request counts or, in a relay, from the next hop's replies."""
    _, totals, indices_by_request = _merge_requests(requests)
    n_counted = np.count_nonzero(totals)
    if relayed is not None:
        totals, n_counted = (
            unpack_totals(relayed),
            relayed["n_counted"].to_numpy().sum(),
        )
    return pa.table(
        {
            "asker": requests["asker"],
            "key_range": requests["key_range"],
            "totals": [
                pack_integers(totals[indices]) for indices in indices_by_request
            ],
            "n_counted": [n_counted] + [0] * (len(indices_by_request) - 1),
        }
    )
