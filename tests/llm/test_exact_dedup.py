"""Test exact deduplication against a dictionary-based reference implementation."""

from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from beatbook.llm.exact_dedup import (
    PatriciaTrie,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

BYTE_STRING_LISTS = st.lists(st.text("ab", max_size=6).map(str.encode), max_size=40)


@given(BYTE_STRING_LISTS)
def test_trie_stores_each_distinct_string_with_min_id(strings):
    trie, expected = PatriciaTrie(), defaultdict(list)
    for i, content in enumerate(strings):
        doc_id = i * 37 % 41
        trie.insert(content, doc_id, 1, doc_id)
        expected[content].append(doc_id)
    actual = [
        (text, min_id, n, members[0])
        for text, min_id, n, members in trie.root.terminals()
    ]
    assert sorted(actual) == sorted(
        (c, min(ids), len(ids), min(ids)) for c, ids in expected.items()
    )


def test_trie_spills_largest_subtree_first_until_empty():
    trie = PatriciaTrie()
    for content in (b"a" * 5000, b"ab", b"", b"", b"b"):
        trie.insert(content, 0, 1, 0)
    spills = [{content for content, *_ in trie.spill_heaviest()} for _ in range(3)]
    assert spills == [{b"a" * 5000, b"ab"}, {b""}, {b"b"}]
    assert trie.held_bytes == 0 and not list(trie.root.terminals())


@given(BYTE_STRING_LISTS)
def test_spilling_sorted_input_does_not_split_duplicate_groups(strings):
    trie, groups = PatriciaTrie(), []
    for content in sorted(strings):
        trie.insert(content, 0, 1, 0)
        groups += trie.spill_beside(content)
    groups += trie.root.terminals()
    assert sorted((content, n) for content, _, n, _ in groups) == sorted(
        Counter(strings).items()
    )


def test_common_prefix_is_stored_on_one_edge():
    trie = PatriciaTrie()
    for content in (b"romane", b"romanus", b"romulus"):
        trie.insert(content, 0, 1, 0)
    (prefix_node,) = trie.root.children.values()
    assert prefix_node.edge == b"rom"
    assert {child.edge for child in prefix_node.children.values()} == {b"an", b"ulus"}


@pytest.mark.parametrize(
    ("fold_case", "keep", "trie_bytes"),
    [(True, "largest", 1 << 20), (False, "smallest", 2000)],
)
def test_duplicate_groups_match_reference_regardless_of_spills(
    spark, fold_case, keep, trie_bytes
):
    rows = [
        (n, generate_text(0 if n % 3 == 0 else n % 70, 1 + n % 2)) for n in range(300)
    ]
    rows += [row[:2] for row in make_edge_case_rows()] + [(400, "É"), (401, "é")]

    def normalize(text: str | None) -> bytes:
        return (text or "").encode().lower() if fold_case else (text or "").encode()

    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[sha256(normalize(text)).hexdigest()].append(doc_id)
    for digest, ids in groups.items():
        canonical_id = (max if keep == "largest" else min)(
            set(ids) - {None}, default=None
        )
        canonical_idx = ids.index(canonical_id)
        expected.update(
            (member_id, canonical_id, len(ids), i == canonical_idx, digest)
            for i, member_id in enumerate(ids)
        )
    assert (
        collect_multiset(
            find_exact_duplicates(documents(spark, rows), fold_case, keep, trie_bytes)
        )
        == expected
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    corpus_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_exact_duplicates(corpus_df, fold_case=True, keep="largest")
    assert deduped_df.columns == corpus_df.columns
    rows = collect_multiset(deduped_df)
    assert rows <= collect_multiset(corpus_df)
    expected_ids = [901, 902, 904, 905, 906, 907, 907, None, 2**63 - 1]
    assert Counter(row[0] for row in rows.elements()) == Counter(expected_ids)
