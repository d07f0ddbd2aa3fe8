"""Array helpers for processing Arrow batches on executors."""

import struct
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 << 20

# Packed integer header: the byte width of the largest value, then the value count.
_HEADER = "<BQ"


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``column``, plus one whole value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in find_runs(lengths_to_offsets(sizes)[:-1] // max_bytes):
            yield batch.slice(start, end - start)


def find_runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and exclusive end index of each run of equal values."""
    boundaries = np.flatnonzero(values[1:] != values[:-1]) + 1
    return list(pairwise([0, *boundaries.tolist(), len(values)])) if len(values) else []


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent segment index of each element in a flattened array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def flatten_strings(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for unsigned 64-bit integers."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def pack_integers(values: np.ndarray) -> bytes:
    """Split non-negative integers into byte planes and compress them with zstd."""
    width = (int(values.max(initial=1)).bit_length() + 7) // 8
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.copy()
    header = struct.pack(_HEADER, width, len(values))
    return header + pa.compress(planes.ravel(), "zstd", asbytes=True)


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_integers` as unsigned 64-bit integers."""
    width, count = struct.unpack_from(_HEADER, packed)
    planes = pa.decompress(packed[struct.calcsize(_HEADER) :], width * count, "zstd")
    value_bytes = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, count)
    ):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<u8").ravel()
