"""Size-balanced sharding that co-locates linked documents, using only DataFrame operations.

Implements balanced label propagation (Ugander and Backstrom, 2013). Linked documents start evenly
distributed. Each iteration proposes moving them to the shard with most of their neighbours, and
quotas admit as many moves as shard capacity allows. Unlinked documents never affect the edge cut,
so they are assigned last to balance the shards: large documents first, then small ones.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    expr,
    lit,
    octet_length,
    shiftright,
    struct,
    xxhash64,
)

from beatbook.llm.frames import (
    doc_id,
    with_occurrence_index,
    spread_join,
    text_digest,
    text_or_empty,
    with_prefix_sums,
)
from beatbook.sources.folders import Materializer, scratch_table, workspace

# Per-record overhead in a shard file, in bytes: the id, the length and a checksum.
RECORD_OVERHEAD = 16

# Quotas are computed from the total bytes per move grade and shard pair. These limits cap that
# table at about two million entries.
MAX_SHARDS = 256
_GAIN_CLASSES, _LOTS = 4, 8

# Documents are sorted by a hash, whose top bits range-partition them into 8,192 blocks.
_BLOCK_SHIFT = 51
_SORT_KEYS = ["draw", "doc_id", "size", "text_crc32", "occurrence"]


class Flow(NamedTuple):
    """Total bytes proposed to move between two shards. A lower grade reduces the edge cut more."""

    grade: int
    shard: int
    target: int
    size: int


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Link each document ``a`` to the smallest id ``b`` with the same text, treating null as empty."""
    digests = documents.select(doc_id(), text_digest().alias("digest"))
    digests = scratch_table(digests.distinct(), "digests")
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("b"), count("*").alias("n")
    )
    duplicates = spread_join(digests, groups.filter("n > 1"), "digest", ["doc_id"])
    return duplicates.selectExpr("doc_id AS a", "b").filter("a != b")


def assign_shards(
    documents: DataFrame,
    links: DataFrame,
    n_shards: int,
    max_iterations: int = 8,
    slack: float = 0.02,
) -> DataFrame:
    """Assign each document to a shard, cutting few of the undirected ``links`` between ids a and b.

    Returns one row per input row: ``doc_id``, ``size`` (record size in bytes), ``text_crc32``,
    ``shard`` and ``slot``, the zero-based position within the shard in a deterministic pseudorandom
    order. A shard's size differs from the mean by at most the fraction ``slack`` plus the largest
    record. Propagation stops after ``max_iterations``, or as soon as no moves are admitted.

    Null text is treated as empty, and long texts are not split. Rows with null or duplicate ids are
    all assigned as unlinked documents. Duplicate links, self-loops and dangling links are ignored.
    Ties are broken by hash. Empty input yields empty output. Other columns are ignored.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must be between 1 and {MAX_SHARDS}")
    with workspace(documents.sparkSession, "sharding") as materialize:
        edges = materialize(_symmetrize_edges(links))
        nodes = _build_nodes(documents, edges, materialize)
        total_size, mean_size = nodes.selectExpr(
            "coalesce(sum(size), 0)", "coalesce(avg(size), 0)"
        ).first()

        linked_nodes = materialize(
            _assign_balanced_shards(nodes.filter("degree > 0"), [0] * n_shards)
        )
        loads = _collect_shard_loads(linked_nodes, n_shards)
        # No minimum load is needed if there are enough unlinked documents to rebalance the shards.
        mean_load = total_size / n_shards
        mean_linked_load = sum(loads) / n_shards
        max_load = max(mean_load, (1 + slack) * mean_linked_load)
        min_load = (1 - slack) * mean_load if max_load > mean_load else 0
        for iteration in range(max_iterations):
            proposals = materialize(_propose_moves(linked_nodes, edges, iteration))
            flows = (
                proposals.groupBy("grade", "shard", "target")
                .agg(F.sum("size"))
                .collect()
            )
            admitted, loads = admit_flows(
                [Flow(*flow) for flow in flows], loads, min_load, max_load
            )
            if not admitted:
                break
            linked_nodes = materialize(
                _apply_moves(linked_nodes, proposals, admitted, n_shards)
            )

        large_nodes = materialize(
            _assign_balanced_shards(
                nodes.filter(f"degree = 0 AND size > {mean_size}"), loads
            )
        )
        loads = [
            sum(pair)
            for pair in zip(loads, _collect_shard_loads(large_nodes, n_shards))
        ]
        small_nodes = materialize(
            _assign_balanced_shards(
                nodes.filter(f"degree = 0 AND size <= {mean_size}"), loads
            )
        )
        assignments = reduce(
            DataFrame.unionByName, [linked_nodes, large_nodes, small_nodes]
        )
        with_slots = with_prefix_sums(
            assignments, ["shard"], ["block"], _SORT_KEYS, slot=lit(1)
        )
        result = with_slots.select("doc_id", "size", "text_crc32", "shard", "slot")
        return scratch_table(result, "shards")


def admit_flows(
    flows: Sequence[Flow], loads: Sequence[int], min_load: float, max_load: float
) -> tuple[set[Flow], list[int]]:
    """Return the admitted flows and resulting loads. No shard moves further out of bounds.

    All flows are admitted initially, so that opposing flows offset each other. Each overloaded or
    underloaded shard then reverts its lowest-gain flows.
    """
    admitted, new_loads = set(flows), list(loads)
    inflows = defaultdict(list)
    outflows = defaultdict(list)
    for flow in sorted(flows):
        inflows[flow.target].append(flow)
        outflows[flow.shard].append(flow)
        new_loads[flow.target] += flow.size
        new_loads[flow.shard] -= flow.size

    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards[-1]
        if (
            min(min_load, loads[shard])
            <= new_loads[shard]
            <= max(max_load, loads[shard])
        ):
            pending_shards.pop()
            continue
        worst_flow = (inflows if new_loads[shard] > loads[shard] else outflows)[
            shard
        ].pop()
        if worst_flow in admitted:
            admitted.remove(worst_flow)
            new_loads[worst_flow.target] -= worst_flow.size
            new_loads[worst_flow.shard] += worst_flow.size
            pending_shards += [worst_flow.shard, worst_flow.target]
    return admitted, new_loads


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    edges = links.selectExpr("bigint(a) AS a", "bigint(b) AS b").filter("a != b")
    return edges.selectExpr("stack(2, a, b, b, a) AS (doc_id, neighbour)").distinct()


def _build_nodes(
    documents: DataFrame, edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Build one node per row with its record size, checksum, sort keys and ``degree``."""
    text_bytes = text_or_empty().cast("binary")
    records = documents.select(
        doc_id(),
        (octet_length(text_bytes).cast("bigint") + RECORD_OVERHEAD).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    hashed = with_occurrence_index(records).withColumn(
        "draw", xxhash64(*_SORT_KEYS[1:])
    )
    rows = materialize(hashed.withColumn("block", shiftright("draw", _BLOCK_SHIFT)))
    unique_ids = rows.groupBy("doc_id").count().filter("count = 1")
    degrees = edges.groupBy("doc_id").agg(count("*").alias("degree"))
    valid_degrees = degrees.join(unique_ids, "doc_id", "left_semi")
    nodes = spread_join(rows, valid_degrees, "doc_id", ["draw"], "left")
    return materialize(nodes.fillna(0, "degree"))


def _assign_balanced_shards(nodes: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Add ``shard``, splitting ``nodes`` by cumulative size to equalise the least loaded shards."""
    added_size = nodes.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (added_size + load_sum) / n
        for n, load_sum in enumerate(accumulate(sorted(loads)), start=1)
    )
    bounds = _bigint_array(
        [
            round(bound)
            for bound in accumulate(max(0, target_load - load) for load in loads)
        ][:-1]
    )
    with_offsets = with_prefix_sums(
        nodes, [], ["block"], _SORT_KEYS, before=col("size")
    )
    preceding_bounds = F.filter(
        bounds, lambda bound: bound <= col("before") + col("size") / 2
    )
    return with_offsets.withColumn("shard", F.size(preceding_bounds)).drop("before")


def _collect_shard_loads(nodes: DataFrame, n_shards: int) -> list[int]:
    size_by_shard = dict(nodes.groupBy("shard").agg(F.sum("size")).collect())
    return [size_by_shard.get(shard, 0) for shard in range(n_shards)]


def _propose_moves(
    linked_nodes: DataFrame, edges: DataFrame, iteration: int
) -> DataFrame:
    """Propose moves for documents with more neighbours in a ``target`` shard than in their own.

    Two neighbours moving simultaneously would just swap shards, so the target must contain a
    higher-ranked neighbour. Nodes are ranked by degree, then by a hash that changes each iteration.
    """
    tiebreaker = xxhash64("draw", lit(iteration)).alias("lot")
    ranked = linked_nodes.withColumn("standing", struct("degree", tiebreaker))
    neighbours = ranked.selectExpr("doc_id AS neighbour", "shard AS target", "standing")
    votes = (
        spread_join(edges, neighbours, "neighbour", ["doc_id"])
        .groupBy("doc_id", "target")
        .agg(count("*").alias("votes"), F.max("standing").alias("highest"))
        .groupBy("doc_id")
        .agg(collect_list(struct("votes", "highest", "target")).alias("shards"))
    )
    candidates = ranked.join(votes, "doc_id").selectExpr(
        "*",
        "array_max(filter(shards, s -> s.target != shard AND s.highest > standing)) AS best",
        "coalesce(get(filter(shards, s -> s.target = shard), 0).votes, 0) AS at_home",
    )
    gain_class = f"greatest({_GAIN_CLASSES - 1} - floor(log2(best.votes - at_home)), 0)"
    return candidates.filter("best.votes > at_home").selectExpr(
        "doc_id",
        "size",
        "shard",
        "best.target",
        f"{gain_class} * {_LOTS} + pmod(standing.lot, {_LOTS}) AS grade",
    )


def _apply_moves(
    linked_nodes: DataFrame, proposals: DataFrame, admitted: set[Flow], n_shards: int
) -> DataFrame:
    """Apply the admitted moves. Each shard pair admits its lowest grades, so one cutoff suffices."""
    max_grades = [-1] * n_shards**2
    for flow in sorted(admitted):
        max_grades[flow.shard * n_shards + flow.target] = flow.grade
    max_grade = _bigint_array(max_grades)[col("shard") * n_shards + col("target")]
    moves = proposals.filter(col("grade") <= max_grade).select("doc_id", "target")
    with_targets = linked_nodes.join(moves, "doc_id", "left")
    return with_targets.withColumn("shard", coalesce("target", "shard")).drop("target")


def _bigint_array(values: Sequence[int]) -> Column:
    return expr(f"CAST(array({', '.join(map(str, values))}) AS array<bigint>)")
