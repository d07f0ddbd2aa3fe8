"""Near-duplicate grouping by an exact Jaccard self-join of word shingles, using prefix trees.

1. Count all shingles and sort every set by the same global order, rarest shingle first.
2. Apply prefix filtering: similar sets must overlap in their prefixes, so a set that starts with
   too many unique shingles has no match. Group the rest into equivalence classes by size and shared
   shingles. Members of a class have the same matches, so duplicates and templated documents are
   processed as a single set.
3. Assign each prefix shingle to a partition (``home``), keyed by a set that contains it. Shingles
   of similar sets mostly share a partition, so a set is replicated to a few partitions instead of
   once per shingle.
4. In each partition, split into tiles if it is large, index the sets in a trie and probe it. A pair
   is counted only in the partition of its first common shingle. Tasks emit link counts and a
   spanning forest, never the pairs themselves.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    collect_list,
    count,
    expr,
    first,
    inline,
    monotonically_increasing_id,
    xxhash64,
)

from beatbook.llm.batches import lengths_to_offsets, lengths_to_parent_indices, mix64
from beatbook.llm.counting import (
    Chunk,
    aggregate_corpus_counts,
    unpack_totals,
    map_chunks_with_counts,
    tokenize_into_chunks,
)
from beatbook.llm.frames import (
    doc_id,
    deduplicate_documents,
    spread_join,
    text_or_empty,
)
from beatbook.llm.prefix_tree import TokenSets, find_similar_sets
from beatbook.operators.components import connected_components
from beatbook.operators.skew import HotKeys, salted_join
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import Materializer, scratch_table, workspace

register_pickle_by_value(__name__)

# Target shingles per side of a tile. Each set adds a fixed weight so tiny sets also fill a tile.
TILE_SHINGLES = 400_000
_SET_WEIGHT = 256

# A token is a shingle hash with its frequency bucket in the top bits, giving a global sort order.
_CLASS_SHIFT = 58
_LAST_CLASS = 31

_SET_SCHEMA = "doc_id long, text_hash long, n_shingles long, n_shared long, class binary, tokens array<long>"

# Sort key for the documents in a group: by ID, nulls last.
_RANK_EXPR = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"


def find_near_duplicates(
    documents: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is ``width`` consecutive words,
    or all words of a shorter text, and is identified by its hash. Returns one row per input row:

    - ``doc_id``, ``text_hash`` and ``n_shingles``, the size of its shingle set;
    - ``component_id``, the smallest ID in its connected component, including its own;
    - ``n_links``, the number of other rows it is directly linked to;
    - ``leads``, true for the first document of each group and for duplicates of that row.

    Null or blank text has an empty set and no links. Long texts are compared in full. The threshold
    is inclusive. Duplicate rows are linked like any other identical texts, and rows that share an
    ID are compared by their own text. Rows with a null ID are matched but never supply the
    ``component_id``, which is null if all IDs in the group are null. Empty input produces empty
    output. Other columns are ignored.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    with workspace(documents.sparkSession, "jaccard") as materialize:
        shingle_sets = _build_ordered_sets(
            documents, width, min_similarity, materialize
        )
        classes = materialize(_build_equivalence_classes(shingle_sets))
        assignments = materialize(_assign_partitions(classes, min_similarity))
        links = materialize(
            _join_tiles(assignments, classes, min_similarity, tile_shingles)
        )
        groups = _group_linked_classes(classes, links, min_similarity, materialize)
        result = spread_join(
            shingle_sets.drop("tokens"), groups, "class", ["row"], "left"
        ).selectExpr(
            "doc_id",
            "text_hash",
            "n_shingles",
            "coalesce(leader.doc_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
            f"leader IS NULL OR leader = {_RANK_EXPR} AS leads",
        )
        return scratch_table(result, "jaccard-groups")


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the full row with the smallest ID in each group found by :func:`find_near_duplicates`.

    Rows without words are deduplicated only when both their ID and text are identical.
    """
    leaders = find_near_duplicates(documents, width, threshold).filter("leads")
    return deduplicate_documents(
        documents, leaders.select("doc_id", "text_hash"), xxhash64(text_or_empty())
    )


def _build_ordered_sets(
    documents: DataFrame, width: int, least: Fraction, materialize: Materializer
) -> DataFrame:
    """Build each document's shingle set, with a ``row`` ID and, if it can match, a ``class``."""
    texts = documents.select(
        doc_id(), xxhash64(text_or_empty()).alias("text_hash"), text_or_empty()
    )
    with workspace(documents.sparkSession, "shingles") as materialize_temp:
        chunks = materialize_temp(tokenize_into_chunks(texts))
        n_words = chunks.select(inline("rows")).agg(F.sum("n_words")).first()[0] or 0
        counts = aggregate_corpus_counts(
            chunks, partial(_count_shingles, width), n_words, materialize_temp
        )
        shingle_sets = map_chunks_with_counts(
            chunks, counts, partial(_build_chunk_sets, width, least), _SET_SCHEMA
        )
        return materialize(
            shingle_sets.withColumn("row", monotonically_increasing_id())
        )


def _build_equivalence_classes(shingle_sets: DataFrame) -> DataFrame:
    """Return one row per class with a ``node`` ID, its tokens, member count and first member."""
    by_class = shingle_sets.filter("class IS NOT NULL").groupBy(
        "class", "n_shingles", "n_shared"
    )
    return by_class.agg(
        count("*").alias("members"),
        expr(f"min({_RANK_EXPR}) AS leader"),
        first("tokens", ignorenulls=True).alias("tokens"),
    ).withColumn("node", monotonically_increasing_id())


def _assign_partitions(classes: DataFrame, least: Fraction) -> DataFrame:
    """Return each node's partitions, its prefix tokens in each, and whether it is indexed there.

    At threshold t (``least``), a set shares at least a fraction t of its shingles with any match,
    and 2t / (1 + t) with one that is no smaller. Its indexing prefix can therefore be shorter than
    its probing prefix.
    """

    def prefix_length_expr(overlap_ratio: Fraction) -> str:
        min_overlap = f"(n_shingles * {overlap_ratio.numerator} - 1) DIV {overlap_ratio.denominator} + 1"
        return f"int(n_shared - ({min_overlap}) + 1)"

    prefix_tokens = classes.selectExpr(
        "node",
        "n_shingles",
        "n_shared",
        f"posexplode(slice(tokens, 1, {prefix_length_expr(least)}))",
    ).selectExpr(
        "node",
        "n_shingles",
        "n_shared",
        "col AS token",
        f"pos < {prefix_length_expr(2 * least / (1 + least))} AS stored",
    )
    token_partitions = prefix_tokens.groupBy("token").agg(
        count("*").alias("holders"),
        expr("min(xxhash64(node)) FILTER (WHERE stored) AS home"),
        expr("min(n_shingles) FILTER (WHERE stored) AS smallest"),
        expr("max(n_shingles) FILTER (WHERE stored) AS largest"),
    )
    token_partitions = token_partitions.filter("holders > 1 AND home IS NOT NULL")
    assigned = salted_join(
        prefix_tokens,
        token_partitions,
        ["token"],
        HotKeys.find(prefix_tokens, "token"),
        spread_by="node",
    )
    max_size = f"largest * {least.denominator} DIV {least.numerator}"
    size_filter = f"n_shingles BETWEEN smallest AND {max_size}"
    return (
        assigned.filter(size_filter)
        .groupBy("node", "n_shared", "home")
        .agg(collect_list("token").alias("anchors"), bool_or("stored").alias("stored"))
    )


def _join_tiles(
    assignments: DataFrame, classes: DataFrame, least: Fraction, tile_shingles: int
) -> DataFrame:
    """Self-join the sets in each partition, splitting large ones into probe and trie blocks."""
    n_blocks_template = (
        f"ceil(sum(if({{}}, n_shared + {_SET_WEIGHT}, 0)) / {tile_shingles})"
    )
    partition_stats = assignments.groupBy("home").agg(
        count("*").alias("visitors"),
        expr(n_blocks_template.format("true")).alias("probe_blocks"),
        expr(n_blocks_template.format("stored")).alias("trie_blocks"),
    )
    with_blocks = spread_join(
        assignments, partition_stats.filter("visitors > 1"), "home", ["node"]
    ).selectExpr(
        "*",
        "pmod(xxhash64(node, home), probe_blocks) AS own_probes",
        "pmod(xxhash64(node, home), trie_blocks) AS own_trie",
    )
    tiles_expr = """inline(array_union(
        transform(sequence(0, trie_blocks - 1), trie -> struct(own_probes AS probes, trie)),
        filter(
            transform(sequence(0, probe_blocks - 1), probes -> struct(probes, own_trie AS trie)),
            tile -> stored
        )
    )) AS (probes, trie)"""
    with_tokens = with_blocks.join(
        classes.select("node", "n_shingles", "members", "tokens"), "node"
    )
    tiled = with_tokens.selectExpr("*", tiles_expr).selectExpr(
        *(
            "home",
            "probes",
            "trie",
            "node",
            "n_shingles",
            "members",
            "tokens",
            "anchors",
        ),
        "probes = own_probes AS probing",
        "stored AND trie = own_trie AS stored",
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile, least)

    by_tile = tiled.groupBy("home", "probes", "trie")
    return by_tile.applyInArrow(join_tile, "node long, root long, n_links long")


def _group_linked_classes(
    classes: DataFrame, links: DataFrame, least: Fraction, materialize: Materializer
) -> DataFrame:
    """Return the component ``leader`` and per-member ``n_links`` for each class with links."""
    components = connected_components(links.selectExpr("node AS a", "root AS b"))
    external_link_counts = links.groupBy("node").agg(F.sum("n_links").alias("outward"))
    members_match = f"n_shared * {least.denominator} >= (2 * n_shingles - n_shared) * {least.numerator}"
    joined = classes.join(external_link_counts, "node", "left").join(
        components, "node", "left"
    )
    linked = joined.selectExpr(
        "class",
        "leader",
        "coalesce(root, node) AS root",
        f"coalesce(outward, 0) + if({members_match}, members - 1, 0) AS n_links",
    )
    linked = materialize(linked.filter("n_links > 0"))
    leaders = linked.groupBy("root").agg(F.min("leader").alias("leader"))
    return spread_join(linked.drop("leader"), leaders, "root", ["class"]).drop("root")


def _hash_shingles(
    chunk: Chunk, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a chunk's distinct shingle hashes and distinct (document index, hash index) pairs."""
    lengths = chunk.lengths
    doc_indices = lengths_to_parent_indices(lengths)
    positions = np.arange(len(doc_indices)) - lengths_to_offsets(lengths)[doc_indices]
    hashes = chunk.words
    for _ in range(width - 1):
        hashes = np.where(
            positions > 0, mix64(np.roll(hashes, 1)) + chunk.words, chunk.words
        )
    is_complete = positions >= np.minimum(lengths, width)[doc_indices] - 1
    distinct_hashes, hash_indices = np.unique(hashes[is_complete], return_inverse=True)
    pairs = np.sort(doc_indices[is_complete] * len(distinct_hashes) + hash_indices)
    return distinct_hashes, *np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], max(len(distinct_hashes), 1)
    )


def _count_shingles(width: int, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    distinct_hashes, _, hash_indices = _hash_shingles(chunk, width)
    return distinct_hashes, np.bincount(hash_indices)


def _build_chunk_sets(
    width: int, least: Fraction, chunk: Chunk, replies: pa.Table
) -> pa.Table:
    """Build a chunk's shingle sets, storing tokens only on each class's first row in the chunk."""
    distinct_hashes, doc_indices, hash_indices = _hash_shingles(chunk, width)
    frequencies = unpack_totals(replies)
    frequency_buckets = np.minimum(np.log2(frequencies).astype(np.int64), _LAST_CLASS)
    tokens = (frequency_buckets << _CLASS_SHIFT) | (
        distinct_hashes >> np.uint64(64 - _CLASS_SHIFT)
    ).astype(np.int64)

    is_shared = frequencies[hash_indices] > 1
    sizes = np.bincount(doc_indices, minlength=len(chunk.rows))
    n_shared = np.bincount(doc_indices[is_shared], minlength=len(chunk.rows))
    shared_tokens = tokens[hash_indices[is_shared]]
    offsets = lengths_to_offsets(n_shared)
    is_candidate = (sizes > 0) & (
        n_shared * least.denominator >= sizes * least.numerator
    )

    class_ids = [None] * len(sizes)
    class_tokens = [None] * len(sizes)
    seen = set()
    for row in np.flatnonzero(is_candidate):
        sorted_tokens = np.sort(shared_tokens[offsets[row] : offsets[row + 1]])
        class_ids[row] = xxhash.xxh3_128_digest(
            sorted_tokens.tobytes(), seed=int(sizes[row])
        )
        if class_ids[row] not in seen:
            seen.add(class_ids[row])
            class_tokens[row] = sorted_tokens
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "text_hash": chunk.rows["text_hash"],
            "n_shingles": sizes,
            "n_shared": n_shared,
            "class": pa.array(class_ids, pa.binary()),
            "tokens": pa.array(class_tokens, pa.list_(pa.int64())),
        }
    )


def _join_tile(tile: pa.Table, least: Fraction) -> pa.Table:
    """Return the link count and local component root of each node with links in this tile."""
    tile = tile.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
    token_lists = tile["tokens"].combine_chunks()
    distinct_tokens, token_indices = np.unique(
        token_lists.flatten().to_numpy(), return_inverse=True
    )
    is_anchor = np.zeros(len(distinct_tokens), bool)
    is_anchor[
        distinct_tokens.searchsorted(
            tile["anchors"].combine_chunks().flatten().to_numpy()
        )
    ] = True
    tokens = np.split(
        token_indices, lengths_to_offsets(token_lists.value_lengths().to_numpy())[1:-1]
    )
    token_sets = TokenSets(tokens, tile["n_shingles"].to_numpy(), is_anchor)
    indexed_rows, probe_rows = (
        np.flatnonzero(tile[flag].to_numpy()) for flag in ("stored", "probing")
    )

    nodes = tile["node"].to_numpy()
    member_counts = tile["members"].to_numpy()
    roots = np.arange(len(nodes))
    n_links = np.zeros(len(nodes), np.int64)
    for row, matches in find_similar_sets(token_sets, indexed_rows, probe_rows, least):
        n_links[row] += member_counts[matches].sum()
        n_links[matches] += member_counts[row]
        should_merge = np.bincount(roots[matches], minlength=len(nodes)) > 0
        roots[should_merge[roots]] = roots[row]
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        n_links > 0
    )
