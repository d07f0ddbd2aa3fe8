"""Connected components for graphs and for points on a grid."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import count, product
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import StructType

from beatbook.operators.skew import (
    HotKeys,
    broadcast_if_small,
    salted_join,
    repartition_by_size,
)
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import scratch_table

register_pickle_by_value(__name__)

# A single task resolves this many edges (16 MB of input) in about a second.
EDGES_PER_TASK = 1_000_000

_PIECE_COLUMNS = (
    "at_home boolean, piece bigint, piece_points bigint, piece_weight bigint"
)


class Axis(NamedTuple):
    """An integer coordinate column with its maximum link distance (``reach``) and block size."""

    column: str
    reach: int
    block: int


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, hot_rows: int | None = None
) -> DataFrame:
    """Assign a ``root`` to every ``node`` linked to another node by the bigint edges ``a``, ``b``.

    Nodes have the same root if and only if they are connected, and the root is one of them.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each step every node merges
    into its neighbour with the smallest hash, which removes a constant fraction of the nodes even
    on a long chain. Once at most ``edges_per_task`` edges remain, a single task resolves them.
    Every join is salted, because contraction turns a giant component into a few high-degree nodes.
    """
    edges = scratch_table(edges.filter("a != b").select("a", "b"), "edges")
    merges = []
    for step in count():
        if edges.count() <= edges_per_task:
            break
        merges.append(scratch_table(_choose_merge_targets(edges, step), "merges"))
        edges = scratch_table(_contract_edges(edges, merges[-1], hot_rows), "edges")

    roots = edges.coalesce(1).mapInArrow(_resolve_edges, "node bigint, root bigint")
    for merge_targets in reversed(merges):
        resolved = rename_nodes(merge_targets, "target", roots, hot_rows)
        roots = scratch_table(resolved.toDF("node", "root"), "roots")
    return roots


def rename_nodes(
    pairs: DataFrame, end: str, mapping: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Apply an (old, new) node ``mapping`` to column ``end``, leaving unmapped nodes unchanged."""
    (other_end,) = set(pairs.columns) - {end}
    hot_keys = HotKeys.find(pairs, end, hot_rows=hot_rows)
    joined = salted_join(
        pairs,
        mapping.toDF(end, "new"),
        [end],
        hot_keys,
        spread_by=other_end,
        how="left",
    )
    return joined.withColumn(end, coalesce("new", end)).select(*pairs.columns)


def grid_components(
    points: DataFrame,
    axes: Sequence[Axis],
    within: Sequence[str] = (),
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Transitively link points that match on ``within`` and are within reach on all ``axes``.

    ``points`` has one row per location, a unique bigint ``node`` and a bigint ``weight``. The
    result adds ``component`` (its smallest node), ``component_points`` and ``component_weight``.

    The grid is partitioned into blocks that overlap by the reach, so every edge lies inside some
    block and a block's volume bounds its row count. Tasks label each block's local components
    (``piece``) without materialising the edges in Spark. Only local components that share a point
    in an overlap are passed to :func:`connected_components`.
    """
    labelled = scratch_table(_label_blocks(points, axes, within), "pieces")
    owned_points = labelled.filter("at_home")
    totals = _merge_local_components(labelled, axes, edges_per_task)
    return owned_points.join(broadcast_if_small(totals), "piece", "left").selectExpr(
        *points.columns,
        "coalesce(component, piece) AS component",
        "coalesce(component_points, piece_points) AS component_points",
        "coalesce(component_weight, piece_weight) AS component_weight",
    )


def _label_blocks(
    points: DataFrame, axes: Sequence[Axis], within: Sequence[str]
) -> DataFrame:
    """Label each point in the block that owns it and, as a replica, in every overlapping block."""
    block_columns = [f"_block_{axis.column}" for axis in axes]
    replicated = points
    for name, (column, reach, block_size) in zip(block_columns, axes):
        first_block = f"floor(({column} - {reach}) / {block_size})"
        owner_block = f"floor({column} / {block_size})"
        replicated = replicated.withColumn(
            name, expr(f"explode(sequence({first_block}, {owner_block}))")
        )
    is_owned = " AND ".join(
        f"{name} = floor({axis.column} / {axis.block})"
        for name, axis in zip(block_columns, axes)
    )

    def label_group(block: pa.Table) -> pa.Table:
        return _label_block(block, axes).drop_columns(block_columns)

    schema = StructType([*points.schema, *StructType.fromDDL(_PIECE_COLUMNS)])
    replicated = replicated.withColumn("at_home", expr(is_owned))
    keys = [*block_columns, *within]
    return (
        repartition_by_size(replicated, keys, points.count())
        .groupBy(*keys)
        .applyInArrow(label_group, schema)
    )


def _merge_local_components(
    labelled: DataFrame, axes: Sequence[Axis], edges_per_task: int
) -> DataFrame:
    """Return the global component and totals of each ``piece`` that shares a point with another."""
    owned_points = labelled.filter("at_home")
    replicas = labelled.filter("NOT at_home")
    in_overlap = " OR ".join(
        f"pmod({column}, {block_size}) < {reach}" for column, reach, block_size in axes
    )
    edges = owned_points.filter(in_overlap).selectExpr("node", "piece AS a")
    edges = (
        edges.join(replicas.selectExpr("node", "piece AS b"), "node")
        .select("a", "b")
        .distinct()
    )
    local_components = owned_points.filter("node = piece").select(
        "node", "piece_points", "piece_weight"
    )
    roots = connected_components(edges, edges_per_task)
    joined = scratch_table(local_components.join(roots, "node"), "joined-pieces")

    components = joined.groupBy("root").agg(
        F.min("node").alias("component"),
        F.sum("piece_points").alias("component_points"),
        F.sum("piece_weight").alias("component_weight"),
    )
    # One component may contain most of the points, so join its totals via ``piece`` to avoid skew.
    totals = salted_join(
        joined, components, ["root"], HotKeys.find(joined, "root"), spread_by="node"
    )
    return totals.selectExpr("node AS piece", *components.columns[1:])


def _choose_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the smallest hash this step."""
    target_sql = f"if(xxhash64(a, {step}) <= xxhash64(b, {step}), a, b) AS target"
    candidates = edges.selectExpr("explode(array(a, b)) AS node", target_sql)
    return candidates.groupBy("node").agg(
        expr(f"min_by(target, xxhash64(target, {step})) AS target")
    )


def _contract_edges(
    edges: DataFrame, merge_targets: DataFrame, hot_rows: int | None
) -> DataFrame:
    """Map both endpoints to their merge targets, dropping self-loops and duplicate edges."""
    a_remapped = scratch_table(
        rename_nodes(edges, "a", merge_targets, hot_rows).distinct(), "edges"
    )
    remaining = rename_nodes(a_remapped, "b", merge_targets, hot_rows).filter("a != b")
    return remaining.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def _resolve_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each node's root in memory. The graph must fit in a single task."""
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = _union_find(np.arange(len(nodes)), *np.split(node_indices, 2))
        yield pa.record_batch({"node": nodes, "root": nodes[roots]})


def _label_block(block: pa.Table, axes: Sequence[Axis]) -> pa.Table:
    """Add each point's local component in this block (``piece``) and that component's totals.

    Totals count only the points this block owns. A local component's id is its smallest owned node,
    which makes the id unique; a component with only replicas uses its smallest replica instead.
    """
    roots = _block_roots(block, axes)
    nodes, weights, is_owned = (
        block[name].to_numpy() for name in ("node", "weight", "at_home")
    )
    order = np.lexsort((nodes, ~is_owned, roots))
    starts = np.flatnonzero(np.diff(roots[order], prepend=-1))
    component_stats = {
        "piece": nodes[order[starts]],
        "piece_points": np.add.reduceat(is_owned[order], starts, dtype=np.int64),
        "piece_weight": np.add.reduceat((weights * is_owned)[order], starts),
    }
    component_indices = np.searchsorted(roots[order[starts]], roots)
    for name, values in component_stats.items():
        block = block.append_column(name, pa.array(values[component_indices]))
    return block


def _block_roots(block: pa.Table, axes: Sequence[Axis]) -> np.ndarray:
    """Return each row's root index. Rows share a root if and only if they are connected."""
    coordinates = [block[axis.column].to_numpy().astype(np.int64) for axis in axes]
    # Pad each axis by its reach so neighbour offsets can't wrap around to the opposite edge.
    extents = [
        int(np.ptp(values)) + 1 + axis.reach for values, axis in zip(coordinates, axes)
    ]
    strides = [prod(extents[i + 1 :]) for i in range(len(axes))]
    flat_indices = sum(
        (values - values.min()) * stride for values, stride in zip(coordinates, strides)
    )
    order = np.argsort(flat_indices)
    flat_indices = flat_indices[order]

    roots = np.arange(len(flat_indices))
    offsets = product(*(range(-axis.reach, axis.reach + 1) for axis in axes))
    for step in {abs(np.dot(offset, strides)) for offset in offsets} - {0}:
        candidates = np.minimum(
            np.searchsorted(flat_indices, flat_indices + step), len(flat_indices) - 1
        )
        is_linked = flat_indices[candidates] == flat_indices + step
        roots = _union_find(roots, order[is_linked], order[candidates[is_linked]])
    return roots


def _union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the sets of ``a`` and ``b`` using vectorised union-find with full path compression."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, compressed := roots[roots]):
            roots = compressed
    return roots
