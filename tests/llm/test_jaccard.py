"""Test the Jaccard similarity join against a brute-force all-pairs reference."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from beatbook.llm.jaccard import drop_near_duplicates, find_near_duplicates
from beatbook.llm.prefix_tree import TokenSets, find_similar_sets
from tests.llm.corpus import (
    collect_multiset,
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def brute_force_jaccard(
    rows: list[tuple], shingle_size: int, threshold: Fraction
) -> Counter:
    shingles = []
    for _, text in rows:
        words = split_words(text, fold=True)
        starts = range(max(len(words) - shingle_size, 0) + 1 if words else 0)
        shingles.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update((a, b))
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (row[0], len(shingles[i]), component_ids[i], degrees[i])
        for i, row in enumerate(rows)
    )


def make_similarity_texts() -> list[str]:
    """Generate exact, near and chained duplicates, templates, shared passages and short texts."""
    base = generate_text("base", 120)
    chain = generate_text("chain", 400).split()
    passage = generate_text("passage", 60)
    return [
        *[base] * 30,
        *(
            apply_random_edits(base, seed, 1 + seed % 6, vocabulary=3)
            for seed in range(90)
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 300, 10)),
        *(f"{passage} {generate_text(seed, seed % 20)}" for seed in range(60)),
        *(generate_text(seed, seed % 12, vocabulary=2) for seed in range(90)),
        base.upper().replace(" ", " \n"),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        max_size=14,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.lists(st.booleans(), min_size=10, max_size=10),
)
def test_finds_only_similar_pairs_whose_first_shared_token_is_anchor(
    records, threshold, is_anchor
):
    records = sorted(records, key=lambda record: len(record[0]) + record[1])
    sizes = np.array([len(shared) + n_unique for shared, n_unique in records])
    sets = TokenSets(
        [np.array(sorted(shared)) for shared, _ in records], sizes, np.array(is_anchor)
    )
    indices = np.arange(len(records))
    actual = [
        (a, b)
        for a, matches in find_similar_sets(sets, indices, indices, threshold)
        for b in matches
    ]
    expected = [
        (a, b)
        for a, b in combinations(indices, 2)
        if (intersection := records[a][0] & records[b][0])
        and is_anchor[min(intersection)]
        if len(intersection) >= threshold * int(sizes[a] + sizes[b] - len(intersection))
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize(
    ("width", "threshold", "tile_shingles"),
    [(5, "0.75", 400_000), (5, "0.75", 5000), (2, "0.4", 9000)],
)
def test_near_duplicates_match_brute_force_for_any_tile_size(
    spark, width, threshold, tile_shingles
):
    rows = [(i * 211 % 701, text) for i, text in enumerate(make_similarity_texts())]
    rows += [row[:2] for row in make_edge_case_rows()] + [
        (950, apply_random_edits(generate_text("long", 60_000), 0, 200))
    ]
    components_df = find_near_duplicates(
        documents(spark, rows), width, float(threshold), tile_shingles
    )
    assert collect_multiset(components_df, *RESULT_COLUMNS) == brute_force_jaccard(
        rows, width, Fraction(threshold)
    )


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (3, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (1, "p q r s t u"),
        (0, "p q r s t u v"),
    ]
    expected = Counter([(3, 3, 2, 1), (2, 4, 2, 1), (1, 2, 1, 0), (0, 3, 0, 0)])
    assert (
        collect_multiset(find_near_duplicates(documents(spark, rows)), *RESULT_COLUMNS)
        == expected
    )


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    corpus_df = documents(spark, make_edge_case_rows())
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.columns == corpus_df.columns
    rows = collect_multiset(deduped_df)
    assert rows <= collect_multiset(corpus_df)
    expected_ids = [-7, 901, 902, 903, 905, 906, 907, 907, None, None, -(2**63)]
    assert Counter(row[0] for row in rows.elements()) == Counter(expected_ids)
