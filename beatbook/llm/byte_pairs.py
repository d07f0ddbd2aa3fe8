"""Byte-level BPE encoding and decoding using a published merge ranks file.

Each task pre-tokenizes a few megabytes of text into pieces and encodes each distinct piece once.
Pieces of similar length are batched as rows of a padded matrix. Each iteration merges the leftmost
lowest-rank pair in every row, shrinks the matrix by one column and removes fully merged rows.
"""

import base64
import heapq
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from beatbook.llm.batches import flatten_strings, lengths_to_offsets, slice_batches
from beatbook.llm.frames import doc_id, text_or_empty
from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization pattern for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Matrix merging is quadratic in row width, so longer pieces use an equivalent heap-based merge.
MAX_ROW_WIDTH = 1024

# Used both as row padding and as the rank of an unmergeable pair.
_SENTINEL_ID = np.iinfo(np.int32).max

_EMPTY_SLOT = -1
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class PairRanks:
    """An open-addressing hash table mapping pairs of adjacent token ids to their merged id."""

    def __init__(self, merges: dict[tuple[int, int], int]) -> None:
        self._bits = (4 * len(merges) + 1).bit_length()
        self._keys = np.full(1 << self._bits, _EMPTY_SLOT)
        self._ranks = np.full(1 << self._bits, _SENTINEL_ID, np.int32)
        keys = np.array([left << 32 | right for left, right in merges], np.int64)
        for slot, key, rank in zip(
            self._first_slots(keys).tolist(), keys, merges.values()
        ):
            while self._keys[slot] != _EMPTY_SLOT:
                slot = (slot + 1) % len(self._keys)
            self._keys[slot], self._ranks[slot] = key, rank

    def lookup(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's rank by vectorized linear probing until a match or an empty slot."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots = self._first_slots(keys)
        pending = np.arange(len(keys))
        while len(pending):
            slot_keys = self._keys[slots[pending]]
            pending = pending[(slot_keys != keys[pending]) & (slot_keys != _EMPTY_SLOT)]
            slots[pending] = (slots[pending] + 1) % len(self._keys)
        return self._ranks[slots].reshape(left.shape)

    def as_dict(self) -> dict[tuple[int, int], int]:
        """Return the table as a dict for single-pair lookups."""
        is_occupied = self._keys != _EMPTY_SLOT
        pairs = (divmod(key, 1 << 32) for key in self._keys[is_occupied].tolist())
        return dict(zip(pairs, self._ranks[is_occupied].tolist()))

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _GOLDEN_RATIO >> np.uint64(64 - self._bits)
        ).view(np.int64)


class Vocabulary:
    """BPE tokens in rank order and a pre-tokenization pattern. A token's rank is also its id."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN) -> None:
        token_to_id = {token: rank for rank, token in enumerate(tokens)}
        if any(bytes([value]) not in token_to_id for value in range(256)):
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self.split = regex.compile(pattern)
        if self.split.groups:
            raise ValueError("a split pattern must have no capturing groups")
        self.tokens = pa.array(tokens, pa.large_binary())
        self.byte_ids = np.array(
            [token_to_id[bytes([value])] for value in range(256)], np.int32
        )
        self.pairs = PairRanks(
            {
                (token_to_id[token[:split_pos]], token_to_id[token[split_pos:]]): rank
                for token, rank in token_to_id.items()
                for split_pos in range(1, len(token))
                if token[:split_pos] in token_to_id and token[split_pos:] in token_to_id
            }
        )

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens.get(rank, b"") for rank in range(max(tokens) + 1)], pattern)

    def encode(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts, returning the concatenated token ids and per-text offsets."""
        pieces = pa.array(
            map(self.split.findall, texts), pa.large_list(pa.large_string())
        )
        dict_array = pieces.flatten().cast(pa.large_binary()).dictionary_encode()
        encoded = _encode_pieces(dict_array.dictionary, self).take(dict_array.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[pieces.offsets.to_numpy()],
        )


def encode_texts(
    documents_df: DataFrame, vocabulary: Vocabulary, *passthrough_cols: Column | str
) -> DataFrame:
    """Tokenize rows, returning ``doc_id``, ``passthrough_cols``, ``n_tokens`` and ``token_ids``.

    Token ids are packed for training jobs to read with ``numpy.frombuffer(token_ids, "<u4")``.
    Special token strings are encoded as ordinary text. No shuffle is needed, and passing columns
    through avoids a downstream join. Passthrough columns need unique names other than ``text``.

    Null or empty text produces no tokens, and long text is not truncated. Rank ties are broken by
    merging the leftmost pair first. Rows are processed independently, so null ids and duplicate
    rows are allowed. Empty input produces empty output. Other columns are ignored.
    """

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            ids, offsets = vocabulary.encode(batch["text"].to_pylist())
            packed = _to_binary_array(ids.astype("<u4"), 4 * offsets)
            batch_with_counts = batch.append_column(
                "n_tokens", pa.array(np.diff(offsets))
            )
            yield batch_with_counts.append_column("token_ids", packed).drop_columns(
                ["text"]
            )

    texts_df = documents_df.select(text_or_empty(), doc_id(), *passthrough_cols)
    schema = (
        StructType(texts_df.schema.fields[1:])
        .add("n_tokens", "long")
        .add("token_ids", "binary")
    )
    names = ["text", *map(str.lower, schema.names)]
    if len(set(names)) < len(names):
        raise ValueError(
            f"carried columns need names of their own, but the names are {names}"
        )
    return texts_df.mapInArrow(encode_batches, schema)


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the packed ``token_ids`` to bytes, adding or replacing the ``decoded`` column.

    Null ``token_ids`` decode to empty bytes. An out-of-range token id raises an error.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "token_ids"):
            packed, offsets = flatten_strings(batch["token_ids"].fill_null(b""))
            data, token_offsets = flatten_strings(
                vocabulary.tokens.take(packed.view("<u4"))
            )
            yield batch.append_column(
                "decoded", _to_binary_array(data, token_offsets[offsets // 4])
            )

    encoded_df = encoded_df.drop("decoded")
    return encoded_df.mapInArrow(
        decode_batches, StructType([*encoded_df.schema]).add("decoded", "binary")
    )


def _encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.LargeListArray:
    """Encode each piece by overwriting its byte ids with merged ids, then removing the padding."""
    data, offsets = flatten_strings(pieces)
    ids = vocabulary.byte_ids[data]
    starts = offsets[:-1]
    lengths = np.diff(offsets)

    # A piece found in the vocabulary maps directly to its token, even if no merges would produce it.
    matched_ids = (
        pc.index_in(pieces, vocabulary.tokens).fill_null(_SENTINEL_ID).to_numpy()
    )
    is_token = matched_ids != _SENTINEL_ID
    ids[np.repeat(is_token, lengths)] = _SENTINEL_ID
    ids[starts[is_token]] = matched_ids[is_token]

    widths = np.where(is_token, 0, 1 << np.ceil(np.log2(lengths)).astype(np.int64))
    for width in np.unique(widths[(widths > 0) & (widths <= MAX_ROW_WIDTH)]):
        rows = np.flatnonzero(widths == width)
        columns = np.arange(width + 1)
        data_mask = columns < lengths[rows, None]
        flat_indices = (starts[rows, None] + columns)[data_mask]
        matrix = np.full(data_mask.shape, _SENTINEL_ID, np.int32)
        matrix[data_mask] = ids[flat_indices]
        ids[flat_indices] = _merge_rows(matrix, vocabulary.pairs)[data_mask]
    if len(oversized_rows := np.flatnonzero(widths > MAX_ROW_WIDTH)):
        merges = vocabulary.pairs.as_dict()
        for piece_slice in (
            slice(offsets[row], offsets[row + 1]) for row in oversized_rows
        ):
            ids[piece_slice] = _merge_by_heap(ids[piece_slice].tolist(), merges)

    token_mask = ids != _SENTINEL_ID
    return pa.LargeListArray.from_arrays(
        lengths_to_offsets(token_mask)[offsets], ids[token_mask]
    )


def _merge_rows(ids: np.ndarray, pair_ranks: PairRanks) -> np.ndarray:
    """Apply all BPE merges to each row. The last column is padding, a sentinel for both ends."""
    result = np.full_like(ids, _SENTINEL_ID)
    ranks, rows = pair_ranks.lookup(ids, np.roll(ids, -1, axis=1)), np.arange(len(ids))
    while len(rows):
        merge_pos = ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(rows)), merge_pos]
        can_merge = merged_ids != _SENTINEL_ID
        result[rows[~can_merge], : ids.shape[1]] = ids[~can_merge]

        keep_mask = can_merge[:, None] & (
            np.arange(ids.shape[1]) != merge_pos[:, None] + 1
        )
        rows, merge_pos, merged_ids = (
            rows[can_merge],
            merge_pos[can_merge],
            merged_ids[can_merge],
        )
        ids, ranks = (
            matrix[keep_mask].reshape(len(rows), matrix.shape[1] - 1)
            for matrix in (ids, ranks)
        )
        row_idx = np.arange(len(rows))
        ids[row_idx, merge_pos] = merged_ids
        ranks[row_idx, merge_pos - 1] = pair_ranks.lookup(
            ids[row_idx, merge_pos - 1], merged_ids
        )
        ranks[row_idx, merge_pos] = pair_ranks.lookup(
            merged_ids, ids[row_idx, merge_pos + 1]
        )
    return result


def _merge_by_heap(ids: list[int], merges: dict[tuple[int, int], int]) -> list[int]:
    """Merge one long row in place using a heap and a linked list. Consumed ids become padding."""
    ids.append(_SENTINEL_ID)
    next_pos = list(range(1, len(ids) + 1))
    prev_pos = list(range(-1, len(ids) - 1))
    heap = [
        (merges[pair], pos)
        for pos, pair in enumerate(zip(ids, ids[1:]))
        if pair in merges
    ]
    heapq.heapify(heap)
    while heap:
        rank, pos = heapq.heappop(heap)
        right = next_pos[pos]
        if merges.get((ids[pos], ids[right])) == rank:
            ids[pos], ids[right] = rank, _SENTINEL_ID
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and (pair := (ids[left], ids[next_pos[left]])) in merges:
                    heapq.heappush(heap, (merges[pair], left))
    return ids[:-1]


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
