"""Construction and traversal of the per-task trie used by the Jaccard similarity join."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from beatbook.llm.batches import lengths_to_offsets, lengths_to_parent_indices
from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Size limit for the token-by-probe membership matrix, at one byte per cell.
_MEMBERSHIP_CELLS = 16 << 20


class TokenSets(NamedTuple):
    """Token sets in ascending order of size.

    :param tokens: each set's sorted, zero-based ids of the tokens that other sets may share.
    :param sizes: each set's full size, including the tokens unique to it.
    :param anchors: for each token, whether this task emits pairs whose first common token it is.
    """

    tokens: list[np.ndarray]
    sizes: np.ndarray
    anchors: np.ndarray


class Node(NamedTuple):
    """A compressed trie node. A leaf represents the set at index ``first``.

    :param edge: the tokens on the edge from the parent.
    :param remaining: the maximum number of tokens after that edge for any set in the subtree.
    :param first: the lowest set index in the subtree, which is also its smallest set.
    """

    edge: np.ndarray
    remaining: int
    first: int
    children: list["Node"]


def find_similar_sets(
    sets: TokenSets, indexed_ids: np.ndarray, probe_ids: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ids from ``indexed_ids`` with the higher ``probe_ids`` that meet the Jaccard threshold.

    Only pairs whose first common token is an anchor are reported.
    """
    if len(indexed_ids):
        root = _build_tree(sets.tokens, indexed_ids)
        batch_size = max(1, _MEMBERSHIP_CELLS // len(sets.anchors))
        for start in range(0, len(probe_ids), batch_size):
            yield from _traverse(
                root, sets, probe_ids[start : start + batch_size], threshold
            )


def _build_tree(tokens: list[np.ndarray], indexed_ids: np.ndarray) -> Node:
    """Build the trie from lexicographically sorted sets, branching where adjacent sets diverge.

    Sorting makes each subtree a contiguous range of sets.
    """
    sorted_ids = np.array(
        sorted(indexed_ids, key=lambda set_id: tokens[set_id].astype(">u4").tobytes())
    )
    lengths = np.array([len(tokens[set_id]) for set_id in sorted_ids])
    prefix_lengths = np.array(
        [_common_prefix_length(tokens[a], tokens[b]) for a, b in pairwise(sorted_ids)],
        int,
    )

    roots: list[Node] = []
    stack = [(0, len(sorted_ids), 0, roots)]
    while stack:
        low, high, depth, siblings = stack.pop()
        range_prefix_lengths = prefix_lengths[low : high - 1]
        split_depth = range_prefix_lengths.min(initial=lengths[low])
        edge = tokens[sorted_ids[low]][depth:split_depth]
        node = Node(
            edge, lengths[low:high].max() - split_depth, sorted_ids[low:high].min(), []
        )
        siblings.append(node)
        if len(range_prefix_lengths):
            boundaries = [
                low,
                *(low + 1 + np.flatnonzero(range_prefix_lengths == split_depth)),
                high,
            ]
            stack.extend(
                (start, end, split_depth, node.children)
                for start, end in pairwise(boundaries)
            )
    return roots[0]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    mismatches = a[: len(b)] != b[: len(a)]
    return mismatches.argmax() if mismatches.any() else len(mismatches)


def _traverse(
    root: Node, sets: TokenSets, probe_ids: np.ndarray, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray]]:
    """Traverse the trie with a batch of probes, computing prefix overlap once per subtree."""
    lengths = [len(sets.tokens[probe_id]) for probe_id in probe_ids]
    tokens = np.concatenate([sets.tokens[probe_id] for probe_id in probe_ids])
    probe_indices = lengths_to_parent_indices(lengths)
    n_tokens = len(sets.anchors)
    end_offsets = lengths_to_offsets(lengths)[1:]
    probe_token_keys = probe_indices * n_tokens + tokens
    membership = np.zeros((n_tokens, len(probe_ids)), bool)
    membership[tokens, probe_indices] = True
    numerator = threshold.numerator
    denominator = threshold.denominator

    stack = [(root, np.arange(len(probe_ids)), np.zeros(len(probe_ids), np.int64))]
    while stack:
        node, active, parent_overlap = stack.pop()
        hits = membership[node.edge].take(active, axis=1)
        max_overlap = overlap = parent_overlap + hits.sum(axis=0)
        if node.remaining and len(node.edge):
            suffix_lengths = end_offsets[active] - probe_token_keys.searchsorted(
                active * n_tokens + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(suffix_lengths, node.remaining)
        elif node.remaining:
            max_overlap = overlap + node.remaining

        active_ids = probe_ids[active]
        min_size_sum = sets.sizes[active_ids] + sets.sizes[node.first]
        is_candidate = (active_ids > node.first) & (
            max_overlap * (denominator + numerator) >= min_size_sum * numerator
        )
        if (
            is_first_match := is_candidate & (parent_overlap == 0) & (overlap > 0)
        ).any():
            is_candidate[is_first_match] = sets.anchors[
                node.edge[hits[:, is_first_match].argmax(axis=0)]
            ]
        if not is_candidate.any():
            continue
        if not node.children:
            yield node.first, active_ids[is_candidate]
        active, overlap = active[is_candidate], overlap[is_candidate]
        stack.extend((child, active, overlap) for child in node.children)
