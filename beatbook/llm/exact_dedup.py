"""Exact deduplication using Patricia tries over full byte strings.

Each input task first deduplicates locally in a trie, so even a text that makes up a third of the
corpus is shuffled only about once per task. The remaining strings are partitioned by length and
hash, and a second trie in each partition forms the final groups. Hashes are used only for
partitioning; equality is checked byte by byte.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from hashlib import sha256
from itertools import batched
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    xxhash64,
)

from beatbook.llm.batches import slice_batches
from beatbook.llm.frames import (
    doc_id,
    deduplicate_documents,
    lower_ascii,
    text_or_empty,
)
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import scratch_table, workspace

register_pickle_by_value(__name__)

TRIE_BYTES = 32 << 20

# Estimated Python memory overhead per terminal member, including any nodes it adds.
_MEMBER_BYTES = 512
_TERMINALS_PER_BATCH = 512

_TERMINAL_SCHEMA = "content binary, owner long, copies long, members array<long>"
_TERMINAL_TYPES = (pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64()))


@dataclass(slots=True)
class Node:
    """A trie node: its incoming edge label and the duplicates of any string that ends here.

    ``owner`` is the smallest ID for that string; the corresponding member is first in ``members``.
    """

    edge: bytes
    children: dict[int, "Node"] = field(default_factory=dict)
    owner: int | None = None
    copies: int = 0
    members: list[int | None] = field(default_factory=list)

    def terminals(self, prefix: bytes = b"") -> Iterator[tuple]:
        """Yield (content, owner, copies, members) per terminal, prepending ``prefix`` to content."""
        stack = [(prefix, self)]
        while stack:
            prefix, node = stack.pop()
            content = prefix + node.edge
            stack.extend((content, child) for child in node.children.values())
            if node.members:
                yield content, node.owner, node.copies, node.members


class PatriciaTrie:
    """A radix trie of byte strings in which every node is a terminal or a branch."""

    def __init__(self) -> None:
        self.root = Node(b"")
        self.held_bytes = 0
        self._bytes_by_subtree: Counter[bytes] = Counter()

    def insert(
        self, content: bytes, owner: int | None, copies: int, member: int | None
    ) -> None:
        """Record ``copies`` occurrences of a string. A non-null ``owner`` is preferred to None."""
        node = self._end_of(content)
        node.copies += copies
        node.members.append(member)
        if owner is not None and (node.owner is None or owner < node.owner):
            node.owner = owner
            node.members[0], node.members[-1] = member, node.members[0]
        self._charge(content, _MEMBER_BYTES)

    def spill_heaviest(self) -> Iterator[tuple]:
        """Evict the top-level subtree that uses the most memory and return its terminals."""
        [(first_byte, n_bytes)] = self._bytes_by_subtree.most_common(1)
        self._charge(first_byte, -n_bytes)
        if first_byte:
            return self.root.children.pop(first_byte[0]).terminals()
        empty_string_node, self.root = replace(self.root, children={}), Node(
            b"", self.root.children
        )
        return empty_string_node.terminals()

    def spill_beside(self, content: bytes) -> Iterator[tuple]:
        """Evict every string except ``content`` and return the evicted terminals."""
        old_node = self._end_of(content)
        old_root = self.root
        self.root, self.held_bytes, self._bytes_by_subtree = Node(b""), 0, Counter()
        node = self._end_of(content)
        node.owner, node.copies, node.members, old_node.members = (
            old_node.owner,
            old_node.copies,
            old_node.members,
            [],
        )
        return old_root.terminals()

    def _charge(self, content: bytes, n_bytes: int) -> None:
        self._bytes_by_subtree[content[:1]] += n_bytes
        self.held_bytes += n_bytes

    def _end_of(self, content: bytes) -> Node:
        """Return the node where ``content`` ends, creating it or splitting an edge if needed."""
        node, depth = self.root, 0
        while depth < len(content):
            child = node.children.get(content[depth])
            if child is None:
                child = node.children[content[depth]] = Node(content[depth:])
                self._charge(content, len(child.edge))
            elif not content.startswith(child.edge, depth):
                prefix_length = _common_prefix_length(
                    child.edge, content[depth : depth + len(child.edge)]
                )
                branch = Node(
                    child.edge[:prefix_length], {child.edge[prefix_length]: child}
                )
                child.edge = child.edge[prefix_length:]
                child = node.children[content[depth]] = branch
            node, depth = child, depth + len(child.edge)
        return node


def find_exact_duplicates(
    documents: DataFrame,
    fold_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = TRIE_BYTES,
) -> DataFrame:
    """Group documents with identical text, lowercasing A-Z first if ``fold_case`` is set.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest or largest ID),
    ``group_size``, ``kept`` and ``text_sha256`` (the digest of the text as compared). A trie spills
    subtrees whenever it exceeds ``trie_bytes``; this does not affect the result.

    Null text is treated as empty, and long texts are compared in full. Exactly one row per group is
    kept, even if its ID is duplicated. Rows that share an ID are grouped by their own text. A row
    with a null ID is kept only if all IDs in its group are null, in which case ``keep_id`` is null.
    Empty input produces empty output. Other columns are ignored.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    # Terminals track the smallest ID, so reverse the order with bitwise NOT to keep the largest.
    maybe_invert = bitwise_not if keep == "largest" else lambda identifier: identifier
    entries = documents.select(
        text_or_empty().cast("binary").alias("content"),
        maybe_invert(doc_id()).alias("owner"),
        lit(1).alias("copies"),
        doc_id().alias("member"),
    )
    with workspace(documents.sparkSession, "exact-dedup") as materialize:
        merged = entries.mapInArrow(
            partial(_merge_local_duplicates, fold_case, trie_bytes), _TERMINAL_SCHEMA
        )
        partial_groups = materialize(
            merged.withColumn("lot", monotonically_increasing_id())
        )
        groups = (
            partial_groups.select("content", "owner", "copies", "lot")
            .repartition(octet_length("content"), xxhash64("content"))
            .sortWithinPartitions("content")
            .mapInArrow(partial(_assign_owners, trie_bytes), _TERMINAL_SCHEMA)
        )
        group_assignments = groups.select(
            posexplode("members").alias("lot_place", "lot"),
            maybe_invert(col("owner")).alias("keep_id"),
            col("copies").alias("group_size"),
            col("content").alias("digest"),
        )
        joined = partial_groups.select("lot", "members").join(group_assignments, "lot")
        result = joined.select(
            "*", posexplode("members").alias("place", "doc_id")
        ).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "lot_place = 0 AND place = 0 AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
        return scratch_table(result, "exact-copies")


def drop_exact_duplicates(
    documents: DataFrame,
    fold_case: bool = False,
    keep: Literal["smallest", "largest"] = "smallest",
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_exact_duplicates`."""
    keys_to_keep = (
        find_exact_duplicates(documents, fold_case, keep)
        .filter("kept")
        .select("doc_id", "text_sha256")
    )
    normalized_text = lower_ascii(text_or_empty()) if fold_case else text_or_empty()
    return deduplicate_documents(documents, keys_to_keep, sha2(normalized_text, 256))


def _merge_local_duplicates(
    fold_case: bool, trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates within a task. A spilled string that recurs starts a new partial group."""
    trie = PatriciaTrie()
    for content, *entry in _iter_rows(batches):
        trie.insert(content.lower() if fold_case else content, *entry)
        while trie.held_bytes > trie_bytes:
            yield from _to_record_batches(trie.spill_heaviest())
    yield from _to_record_batches(trie.root.terminals())


def _assign_owners(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Return the digest, owner, occurrence count and partial group IDs of each distinct string.

    The input is already sorted by Spark, which can spill to disk. Every group before the current
    string is therefore complete and can be evicted from memory.
    """

    def iter_terminals() -> Iterator[tuple]:
        trie = PatriciaTrie()
        for content, *entry in _iter_rows(batches):
            trie.insert(content, *entry)
            if trie.held_bytes > trie_bytes:
                yield from trie.spill_beside(content)
        yield from trie.root.terminals()

    return _to_record_batches(
        (sha256(content).digest(), *rest) for content, *rest in iter_terminals()
    )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_batches(batches, "content"):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _to_record_batches(terminals: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    for batch in batched(terminals, _TERMINALS_PER_BATCH):
        columns = [
            pa.array(values, dtype)
            for values, dtype in zip(zip(*batch), _TERMINAL_TYPES)
        ]
        yield pa.record_batch(columns, ["content", "owner", "copies", "members"])


def _common_prefix_length(edge: bytes, segment: bytes) -> int:
    """Return the length of the common prefix. ``segment`` must be no longer than ``edge``."""
    mismatches = np.frombuffer(edge, np.uint8, len(segment)) != np.frombuffer(
        segment, np.uint8
    )
    return int(mismatches.argmax()) if mismatches.any() else len(segment)
