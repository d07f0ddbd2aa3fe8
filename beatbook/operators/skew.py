"""Data skew handling for joins and windows: hot key detection, salting and repartitioning."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from beatbook.operators.relational import create_small_dataframe, top_k
from beatbook.session import get_parallelism
from beatbook.sources.folders import checkpoint

BROADCAST_BYTES = 64 * 1024 * 1024

# Number of rows that one task can sort and aggregate several times within about 200 MB.
ROWS_PER_TASK = 250_000

# A key with fewer rows is faster to process in one task, regardless of its share of the table.
_MIN_HOT_KEY_THRESHOLD = 50_000

# A key with more rows uses too much of one task's memory, regardless of its share of the table.
_MAX_HOT_KEY_THRESHOLD = 2 * ROWS_PER_TASK

# Expected number of sampled rows, and number of salt buckets, for a hot key of minimum size.
_PROBES = 100
_SALT_FACTOR = 4

# Caps the hot key list at 1.6 MB. Any key beyond the cap has under 0.001% of the rows.
_MAX_HOT_KEYS = 100_000

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets for each.

    The list only affects where rows are processed. Results are identical and complete regardless
    of which keys it contains.

    :param columns: the columns that form the key.
    :param lanes: pairs of a key's 64-bit hash and its number of salt buckets.
    :param ordinary_rows: estimated total row count of the non-hot keys; 0 for a small table.
    """

    columns: tuple[str, ...]
    lanes: tuple[tuple[int, int], ...] = ()
    ordinary_rows: int = 0

    SCHEMA = "_key bigint, lanes bigint"

    @classmethod
    def find(
        cls, df: DataFrame, *columns: str, hot_rows: int | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling in one scan, as Spark does for range partition bounds.

        A key is hot if it has more than ``hot_rows`` rows. The default is half the average rows
        per task, clamped between 50,000 and 500,000.
        """
        min_threshold = hot_rows or _MIN_HOT_KEY_THRESHOLD
        fraction = min(1.0, _PROBES / min_threshold)
        sampled_keys = df.sample(fraction, seed=0).select(
            xxhash64(*columns).alias("_key")
        )
        estimates = sampled_keys.rollup("_key").agg(
            (count("*") / fraction).alias("size")
        )
        candidates = top_k(
            estimates.filter(col("size") > min_threshold), _MAX_HOT_KEYS, "size", "_key"
        )
        key_sizes = dict(candidates.collect())
        total_rows = key_sizes.pop(None, 0)
        half_task_rows = total_rows / get_parallelism(df.sparkSession) / 2
        threshold = hot_rows or max(
            min_threshold, min(half_task_rows, _MAX_HOT_KEY_THRESHOLD)
        )
        salt_buckets = (
            (key, ceil(_SALT_FACTOR * size / threshold))
            for key, size in key_sizes.items()
            if size > threshold
        )
        non_hot_rows = total_rows - sum(
            size for size in key_sizes.values() if size > threshold
        )
        return cls(columns, tuple(salt_buckets), round(non_hot_rows))

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def with_lanes(self, df: DataFrame) -> DataFrame:
        """Add a ``lanes`` column with each key's salt bucket count, which is 1 for non-hot keys."""
        hot_keys = broadcast(
            create_small_dataframe(df.sparkSession, self.lanes, self.SCHEMA)
        )
        tagged = df.withColumn("_key", xxhash64(*self.columns)).join(
            hot_keys, "_key", "left"
        )
        return tagged.withColumn("lanes", coalesce("lanes", lit(1))).drop("_key")

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition rows with non-hot keys by key, into partitions of bounded size."""
        return repartition_by_size(df, self.columns, self.ordinary_rows)

    def split(self, df: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Apply separate transforms to rows with non-hot and hot keys, then union the results.

        ``ordinary`` may use :meth:`gather` to colocate each key's rows with a single shuffle.
        ``hot`` must give the same result without doing so, and is skipped if there are no hot keys.
        """
        if not self:
            return ordinary(df)
        tagged = self.with_lanes(df)
        non_hot_df, hot_df = (
            tagged.filter(condition).drop("lanes")
            for condition in ("lanes = 1", "lanes > 1")
        )
        return ordinary(non_hot_df).unionByName(hot(hot_df))


def repartition_by_size(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated row count ``size``.

    By default, Spark coalesces partitions by compressed size. Narrow rows use about thirty times
    that much memory once a task holds them in a few hash tables and sort buffers.
    """
    if size <= ROWS_PER_TASK:
        return df.repartition(*keys)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(parallelism, ceil(size / ROWS_PER_TASK)), *keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    hot: HotKeys,
    spread_by: str,
    how: str = "inner",
    size: int = 0,
) -> DataFrame:
    """Perform a many-to-one inner or left join of ``df`` to ``lookup``, salting the hot keys.

    Rows with a hot key are assigned to salt buckets by hashing ``spread_by``, and only that key's
    lookup row is replicated to each bucket. Both sides need ``hot.columns``, with the same types.

    If ``lookup`` is too large to broadcast, pass the estimated row count of ``df`` as ``size`` to
    limit how many rows each task sorts.
    """

    def repartition_and_join(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        if size > ROWS_PER_TASK:
            left = repartition_by_size(left, keys, size)
            right = repartition_by_size(right, keys, size)
        return left.join(right, keys, how)

    if not hot:
        return repartition_and_join(df, lookup, list(on))
    salted = hot.with_lanes(df).withColumn("_lane", pmod(xxhash64(spread_by), "lanes"))
    replicated = hot.with_lanes(lookup).withColumn(
        "_lane", expr("explode(sequence(0, lanes - 1))")
    )
    return repartition_and_join(
        salted.drop("lanes"), replicated.drop("lanes"), [*on, "_lane"]
    ).drop("_lane")


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Materialize ``lookup`` and hint a broadcast or sort-merge join based on its measured size.

    Intended for derived tables whose size Spark can't estimate. Above ``max_bytes``, adaptive query
    execution splits any partitions skewed by a hot key.
    """
    materialized = checkpoint(lookup)
    size_bytes = (
        materialized.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return materialized.hint("broadcast" if size_bytes <= max_bytes else "merge")
