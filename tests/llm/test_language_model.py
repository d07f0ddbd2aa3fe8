"""Test deleted interpolation against a dict-based reference model and on held-out texts."""

from collections import Counter, defaultdict
from math import log10
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from beatbook.llm.language_model import fit_mixture_weights, score_texts
from beatbook.llm.queries import language_model_scores
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    read_rows,
    split_words,
)


def ngrams(text: str | None, order: int) -> list[tuple]:
    """Return the n-gram ending at each token, with 0 as start padding and 1 as the end token."""
    tokens = [0] * (order - 1) + split_words(text, fold=True) + [1]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def count_ngrams(texts: list[str | None], order: int) -> Counter:
    """Count n-grams up to `order` and their contexts. Context keys end in None."""
    suffixes = [
        gram[i:] for text in texts for gram in ngrams(text, order) for i in range(order)
    ]
    return Counter(suffixes) + Counter((*gram[:-1], None) for gram in suffixes)


def reference_ngram_estimates(
    gram: tuple, counts: Counter, excluded_counts: Counter, uniform_prob: float
) -> tuple[tuple, list]:
    bucket, estimates = (0, 0), [uniform_prob]
    for n in range(1, len(gram) + 1):
        context = (*gram[-n:-1], None)
        if context_count := counts[context] - excluded_counts[context]:
            bucket = (n, context_count.bit_length())
            estimates.append(
                (counts[gram[-n:]] - excluded_counts[gram[-n:]]) / context_count
            )
    return bucket, estimates


def reference_scores(
    train_texts: list[str | None], texts: list[str | None], order: int
) -> list[float]:
    counts = count_ngrams(train_texts, order)
    uniform_prob = 1 / (
        len({gram for text in train_texts for gram in ngrams(text, 1)}) + 1
    )
    events = defaultdict(list)
    for text in train_texts:
        doc_counts = count_ngrams([text], order)
        for gram in ngrams(text, order):
            bucket, estimates = reference_ngram_estimates(
                gram, counts, doc_counts, uniform_prob
            )
            events[bucket].append(estimates)
    weights = {
        b: fit_mixture_weights(np.array(e).T, np.ones(len(e)))
        for b, e in events.items()
    }

    def interpolate_probability(gram: tuple) -> float:
        bucket, estimates = reference_ngram_estimates(
            gram, counts, Counter(), uniform_prob
        )
        return np.average(estimates, weights=weights.get(bucket))

    return [
        sum(log10(interpolate_probability(gram)) for gram in ngrams(text, order))
        for text in texts
    ]


def assert_unigram_metrics(
    scored: list, rows: list[tuple], is_held_out, score_col: str
) -> None:
    counts = Counter(
        gram
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for gram in ngrams(text, 1)
    )
    total, expected = counts.total(), []
    for doc_id, text in rows:
        train_counts = [counts[gram] for gram in ngrams(text, 1)]
        unigram_score = sum(
            log10((count + 1) / (total + len(counts) + 1)) for count in train_counts
        )
        token_stats = (len(train_counts), sum(map(bool, train_counts)), total)
        expected.append((str(doc_id), is_held_out(doc_id), *token_stats, unigram_score))
    metric_cols = ("held_out", "n_tokens", "n_known", "train_tokens", score_col)
    actual = [(str(row.doc_id), *(row[name] for name in metric_cols)) for row in scored]
    for actual_row, expected_row in zip(sorted(actual), sorted(expected), strict=True):
        assert actual_row == (
            *expected_row[:-1],
            pytest.approx(expected_row[-1], rel=1e-9),
        )


def test_expectation_maximisation_recovers_a_known_mixture():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.8, 0.1], [0.0, 0.1, 0.9]])
    event_counts = 1e6 * np.array([0.5, 0.2, 0.3]) @ components
    assert fit_mixture_weights(components, event_counts) == pytest.approx(
        [0.5, 0.2, 0.3], abs=1e-3
    )


@pytest.mark.parametrize("order", [1, 3])
def test_scores_match_reference_model(spark, order):
    texts = [
        apply_random_edits(
            generate_text(n % 25, 40, vocabulary=150), n, 25, vocabulary=900
        )
        for n in range(200)
    ]
    texts += [None, "", "alone"]
    scored = score_texts(
        documents(spark, enumerate(texts)), col("doc_id") % 5 == 0, order
    )
    expected = reference_scores(
        [text for n, text in enumerate(texts) if n % 5], texts, order
    )
    # The weights are fitted on rounded estimates, so scores differ slightly from the reference.
    assert [row.score for row in sorted(scored.collect())] == pytest.approx(
        expected, rel=0.01
    )


def test_edge_case_rows_are_all_counted_and_scored(spark):
    rows = [row[:2] for row in make_edge_case_rows()]
    scored = score_texts(
        documents(spark, rows), col("doc_id").isin(902, 904, 905)
    ).collect()
    assert_unigram_metrics(
        scored, rows, lambda doc_id: doc_id in (902, 904, 905), "unigram_score"
    )
    assert all(-np.inf < row.score < 0 and row.perplexity > 1 for row in scored)


def test_empty_training_set_gives_perplexity_of_one(spark):
    scored = score_texts(documents(spark, [(1, "a b"), (2, None)]), lit(True)).collect()
    assert {tuple(row)[3:] for row in scored} == {(0, 0, 0.0, 0.0, 1.0)}


def test_model_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    scored = language_model_scores(spark, medium_dir).collect()
    rows = read_rows(medium_dir, "doc_id", "text")
    assert_unigram_metrics(
        scored, rows, lambda doc_id: crc32(b"%d" % doc_id) % 7 == 2, "base_score"
    )
    held_out = [row for row in scored if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )
