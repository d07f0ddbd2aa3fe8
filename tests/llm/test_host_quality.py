"""Test quality metrics against a Python reference, and host filtering with known failure rates."""

from collections import Counter

import numpy as np
import pytest

from beatbook.llm.host_quality import fit_prior, evaluate_quality
from beatbook.operators.relational import create_small_dataframe
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(text: str | None) -> tuple:
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [i for i, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    n_repeat_words = len({start + n for start in repeat_starts for n in range(5)})
    failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference(spark):
    boundary_text = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [generate_text(n, n % 60, vocabulary=2 + n % 3) for n in range(200)]
    texts += [
        "a " * 5,
        "a " * 6,
        "x\nx\r\nx\n \n \n\nx",
        "#*$%&|<> +",
        "A b c d e a b c d e",
    ]
    texts += [
        boundary_text,
        boundary_text.replace(generate_text(1, 1) + " ", ""),
        generate_text(2, 20_000) * 2,
    ]
    rows = [*enumerate(texts), *(row[:2] for row in make_edge_case_rows())]
    expected = Counter((doc_id, *reference_metrics(text)) for doc_id, text in rows)
    assert (
        collect_multiset(
            evaluate_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )
    assert [reference_metrics(text)[-1] for text in texts[-3:]] == [False, True, True]


def test_symbol_and_duplicate_line_filters_reject_only_above_threshold(spark):
    lines = [generate_text(n, 9) for n in range(6)]
    texts = [generate_text(0, 20) + "##", generate_text(0, 20) + "###"]
    texts += ["\n".join(lines + ["menu"] * 4), "\n".join(lines + ["menu"] * 5)]
    quality_df = evaluate_quality(
        documents(spark, [(n, text, None) for n, text in enumerate(texts)])
    )
    flags = [(row.base_failed, row.kept) for row in sorted(quality_df.collect())]
    assert flags == [(False, True), (False, False)] * 2


def test_host_filter_drops_low_quality_host_but_keeps_small_sample_host(spark):
    host_counts = {f"host{n}": (38 - n % 4, 2 + n % 4) for n in range(60)}
    host_counts |= {
        "giant": (1400, 100),
        "spam": (10, 90),
        "unlucky": (1, 2),
        None: (1, 50),
    }
    texts = [
        (text, host)
        for host, (n_passed, n_failed) in host_counts.items()
        for text in [generate_text(host, 20)] * n_passed + ["too short"] * n_failed
    ]
    results = evaluate_quality(
        documents(spark, [(n, *row) for n, row in enumerate(texts)])
    ).collect()
    expected = {
        host: n_passed for host, (n_passed, _) in host_counts.items() if host != "spam"
    }
    assert Counter(row.host for row in results if row.kept) == expected
    rates = {row.host: row.host_failure_rate for row in results}
    assert rates["giant"] == pytest.approx(100 / 1500, abs=0.001)
    assert 0.1 < rates["unlucky"] < 0.5 < rates["spam"] < 0.9 and rates[None] is None


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(4, 16, len(sizes)))
    hosts_df = create_small_dataframe(
        spark, list(zip(sizes, failures)), "n bigint, failures bigint"
    )
    assert fit_prior(hosts_df) == pytest.approx((0.2, 20), rel=0.1)
