"""Test classifier chains on held-out documents. The abusive texts are synthetic test data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from beatbook.llm.chains import Features, fit_chain, predict_chain
from beatbook.llm.queries import load_corpus_table
from beatbook.llm.toxicity import (
    categories_from_flag,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from beatbook.operators.relational import create_small_dataframe
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
TOXIC_PHRASES = {0: "You IDIOT, you moron!", 1: "grawlix snarf grawlix"}


def flag_categories() -> dict:
    return categories_from_flag(col("toxic") == 1)


def make_document_text(doc_id: int) -> str:
    return f"{generate_text(doc_id, 20 + doc_id % 50, 400)} {TOXIC_PHRASES.get(doc_id % 10, '')}"


def to_sparse_features(matrix: np.ndarray) -> Features:
    return Features(matrix.shape, *matrix.nonzero(), matrix[matrix.nonzero()])


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, int(n % 10 in TOXIC_PHRASES)) for n in range(600)]
    labels += [(0, 1), (2, None), (None, 1), (10**6, 1), (907, 0), (-7, 0)]
    corpus = documents(
        spark, [(n, make_document_text(n)) for n in range(600)] + make_edge_case_rows()
    )
    labels_df = create_small_dataframe(spark, labels, LABELS_SCHEMA)
    return train_toxicity(corpus, labels_df, flag_categories(), sample_rows=500)


def test_downstream_classifier_can_predict_from_upstream_output_alone():
    y_true = np.arange(200) % 5 == 0
    features = to_sparse_features(y_true[:, None] * 1.0)
    penalties = np.full((2, 3, 1), np.inf)
    penalties[0] = 0.25
    chain = fit_chain(
        features, np.array([y_true, y_true], float), np.arange(200) % 2, penalties
    )
    assert np.array_equal(predict_chain(chain, features)[1] > 0.5, y_true)


def test_downstream_classifier_ignores_overfitted_upstream_classifier():
    y_true = np.arange(200) % 5 == 0
    features = to_sparse_features(10 * np.eye(200))
    penalties = np.full((2, 3, 200), np.inf)
    penalties[0] = 0.25
    chain = fit_chain(
        features, np.array([y_true, y_true], float), np.arange(200) % 2, penalties
    )
    upstream_probs, downstream_probs = predict_chain(chain, features)
    assert np.array_equal(upstream_probs > 0.5, y_true)
    assert downstream_probs == pytest.approx(0.2, abs=0.02)


def test_predicts_correct_categories_for_unseen_documents(spark, model):
    rows = [(n, make_document_text(n)) for n in range(1000, 1200)] + [
        (2000, f"{generate_text(0, 50_000)} {TOXIC_PHRASES[0]}")
    ]
    for row in score_toxicity(documents(spark, rows), model).collect():
        phrase_key = row.doc_id % 10
        predictions = (
            row.p_insult > 0.5,
            row.p_veiled > 0.5,
            row.p_toxic > 0.5,
            row.kept,
        )
        assert predictions == (
            phrase_key == 0,
            phrase_key == 1,
            phrase_key < 2,
            phrase_key >= 2,
        )


def test_edge_case_rows_pass_toxicity_filter_unchanged(spark, model):
    clean_df = documents(spark, make_edge_case_rows())
    assert collect_multiset(
        score_toxicity(clean_df, model).filter("kept"), "doc_id"
    ) == collect_multiset(clean_df, "doc_id")
    mixed_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (907, make_document_text(0)),
            (None, make_document_text(1)),
        ],
    )
    assert collect_multiset(drop_toxic(mixed_df, model)) == collect_multiset(clean_df)


@pytest.mark.parametrize("labels", [[], [(n, 0) for n in range(20)]])
def test_model_trained_without_toxic_examples_drops_no_rows(spark, labels):
    corpus = documents(spark, [(n, make_document_text(n)) for n in range(20)])
    trained_model = train_toxicity(
        corpus, create_small_dataframe(spark, labels, LABELS_SCHEMA), flag_categories()
    )
    assert drop_toxic(corpus, trained_model).count() == 20


def test_predictions_on_stored_corpus_mostly_match_held_out_labels(spark, medium_dir):
    corpus = load_corpus_table(spark, medium_dir)
    labels = load_corpus_table(spark, medium_dir, "labels")
    trained_model = train_toxicity(
        corpus, labels.filter("doc_id % 4 > 0"), flag_categories()
    )
    held_out = score_toxicity(corpus, trained_model).join(
        labels.filter("doc_id % 4 = 0"), "doc_id"
    )
    confusion_counts = collect_multiset(held_out, "toxic", "kept")
    assert confusion_counts[0, False] <= 0.03 * confusion_counts[0, True]
    assert confusion_counts[1, False] >= confusion_counts[1, True]
