"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates the uniform distribution and the maximum-likelihood estimates of
all orders. The weights are bucketed by the token's longest context seen in training and the log2 of
that context's frequency. They are learned by leave-one-out estimation: each training document is
subtracted from the counts and predicted from the rest. Expectation-maximisation (EM) then finds the
weights that maximise the likelihood of those held-out tokens.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from beatbook.llm.batches import lengths_to_offsets, lengths_to_parent_indices, mix64
from beatbook.llm.counting import (
    Chunk,
    aggregate_corpus_counts,
    unpack_totals,
    map_chunks_with_counts,
    tokenize_into_chunks,
)
from beatbook.llm.frames import doc_id, text_or_empty
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import Materializer, scratch_table, workspace

register_pickle_by_value(__name__)

MAX_ORDER = 4

# Sentinel word hashes that mark the start and end of a text.
_START = np.uint64(0x243F6A8885A308D3)
_END = np.uint64(0x13198A2E03707344)

_FREQUENCY_CLASSES = 64

# To bound the histogram rows per bucket, each held-out token's estimates are quantized relative to
# its highest estimate, in factors of sqrt(2). The last level represents zero probability.
_QUANTIZATION_BITS = 6
_ZERO_PROBABILITY_LEVEL = 2**_QUANTIZATION_BITS - 1
_LEVELS_PER_DOUBLING = 2

_EM_ITERATIONS = 200
_EM_TOLERANCE = 1e-6

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "unigram_score double, score double"
)


class TrainingStats(NamedTuple):
    """The model order and the training set's document count, token count and vocabulary size."""

    order: int
    documents: int
    tokens: int
    vocabulary: int


def score_texts(documents: DataFrame, held_out: Column, order: int = 3) -> DataFrame:
    """Score all documents with a model trained on those where ``held_out`` is false or null.

    Texts are split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    N-grams are keyed by 64-bit hashes and never pruned. Returns one row per input row:

    - ``doc_id`` and ``held_out``;
    - ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (total training tokens);
    - ``unigram_score``, a baseline log10 probability from unigrams with add-one smoothing;
    - ``score``, the text's log10 probability under the model, and ``perplexity``.

    A null or empty text has only the end-of-text token, and long texts are not truncated. Duplicate
    rows are each counted in training and scored. Ids are passed through, so they may be null or
    duplicated. Without training data, every score is 0. Empty input yields empty output. Other
    columns are ignored.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    with workspace(documents.sparkSession, "language-model") as materialize:
        chunks = materialize(
            tokenize_into_chunks(
                documents.select(doc_id(), is_held_out, text_or_empty())
            )
        )
        counts, training = _count_ngrams(chunks, order, materialize)
        weights = _build_weight_matrix(
            materialize(_learn_weights(chunks, counts, training)), order
        )
        scores = map_chunks_with_counts(
            chunks, counts, partial(_score_chunk, training, weights), _SCORE_SCHEMA
        )
        perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
        return scratch_table(scores.withColumn("perplexity", perplexity), "text-scores")


def fit_mixture_weights(estimates: np.ndarray, event_counts: np.ndarray) -> np.ndarray:
    """Fit mixture weights for the rows of ``estimates`` by EM, weighting columns by ``event_counts``.

    Each component gets a pseudocount of one so that no weight drops to zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_EM_ITERATIONS):
        expected_counts = 1 + weights * (
            estimates @ (event_counts / (weights @ estimates))
        )
        weights, prev_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - prev_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _count_ngrams(
    chunks: DataFrame, order: int, materialize: Materializer
) -> tuple[DataFrame, TrainingStats]:
    """Compute the training counts of each chunk's n-grams, shuffling one order at a time."""
    totals = chunks.select(inline("rows")).selectExpr(
        "coalesce(sum(n_words + 1), 0)",
        "count_if(NOT held_out)",
        "coalesce(sum(n_words + 1) FILTER (WHERE NOT held_out), 0)",
    )
    total_tokens, train_docs, train_tokens = totals.first()
    count_tables = [
        aggregate_corpus_counts(
            chunks, partial(_count_chunk_ngrams, n), total_tokens, materialize
        ).withColumn("n", lit(n))
        for n in range(1, order + 1)
    ]
    vocab_size = count_tables[0].agg(F.sum("n_counted")).first()[0] or 0
    return reduce(DataFrame.unionByName, count_tables), TrainingStats(
        order, train_docs, train_tokens, vocab_size
    )


def _learn_weights(
    chunks: DataFrame, counts: DataFrame, training: TrainingStats
) -> DataFrame:
    """Fit interpolation ``weights`` for each ``bucket`` that has held-out tokens."""
    events = map_chunks_with_counts(
        chunks,
        counts,
        partial(_count_held_out_events, training),
        "bucket long, steps long, events long",
    )
    histogram = events.groupBy("bucket", "steps").agg(F.sum("events").alias("events"))
    return histogram.groupBy("bucket").applyInArrow(
        _fit_bucket_weights, "bucket long, weights array<double>"
    )


def _build_weight_matrix(fitted_weights: DataFrame, order: int) -> np.ndarray:
    """Build one row of weights per bucket. Unfitted buckets weight their orders uniformly."""
    order_mask = np.tri(order + 1).repeat(_FREQUENCY_CLASSES, axis=0)
    weights = order_mask / order_mask.sum(axis=1, keepdims=True)
    for bucket, bucket_weights in fitted_weights.collect():
        weights[bucket, : len(bucket_weights)] = bucket_weights
    return weights


def _hash_ngrams(chunk: Chunk, order: int) -> Iterator[np.ndarray]:
    """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
    hashes = tokens = np.insert(
        chunk.words, lengths_to_offsets(chunk.lengths)[1:], _END
    )
    yield hashes
    for _ in range(order - 1):
        hashes = mix64(_lag_values(hashes, chunk, _START)) + tokens
        yield hashes


def _lag_values(values: np.ndarray, chunk: Chunk, fill_value) -> np.ndarray:
    """Lag ``values`` by one token, using ``fill_value`` for the first token of each text."""
    shifted = np.roll(values, 1)
    shifted[lengths_to_offsets(chunk.lengths + 1)[:-1]] = fill_value
    return shifted


def _training_mask(chunk: Chunk) -> np.ndarray:
    return np.repeat(
        ~chunk.rows["held_out"].to_numpy(zero_copy_only=False), chunk.lengths + 1
    )


def _count_chunk_ngrams(n: int, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    *_, hashes = _hash_ngrams(chunk, n)
    unique_hashes, ngram_ids = np.unique(hashes, return_inverse=True)
    return unique_hashes, np.bincount(ngram_ids, _training_mask(chunk))


def _estimate_probabilities(
    training: TrainingStats, chunk: Chunk, replies: pa.Table, deleted: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and one row of estimates per order, starting at 0 (uniform).

    If ``deleted`` is true, each document's own n-grams are excluded from its counts (leave-one-out).
    """
    lengths = chunk.lengths + 1
    doc_indices = lengths_to_parent_indices(lengths)
    buckets = np.zeros(len(doc_indices), np.int64)
    estimates = np.full(
        (training.order + 1, len(doc_indices)), 1 / (training.vocabulary + 1)
    )
    context_counts = (training.tokens - deleted * lengths)[doc_indices]
    for n, hashes in enumerate(_hash_ngrams(chunk, training.order), start=1):
        _, ngram_ids = np.unique(hashes, return_inverse=True)
        counts = unpack_totals(replies.filter(pc.equal(replies["n"], n)))[ngram_ids]
        if deleted:
            doc_ngram_keys = doc_indices * len(doc_indices) + ngram_ids
            _, inverse, in_doc_counts = np.unique(
                doc_ngram_keys, return_inverse=True, return_counts=True
            )
            counts -= in_doc_counts[inverse]
        seen = context_counts > 0
        buckets[seen] = n * _FREQUENCY_CLASSES + np.log2(context_counts[seen]).astype(
            np.int64
        )
        estimates[n] = counts / np.maximum(context_counts, 1)
        # An n-gram's count is also the context count of the next token's (n+1)-gram.
        context_counts = _lag_values(counts, chunk, training.documents - deleted)
    return buckets, estimates


def _count_held_out_events(
    training: TrainingStats, chunk: Chunk, replies: pa.Table
) -> pa.Table:
    """Count training tokens by bucket and quantized leave-one-out estimates."""
    buckets, estimates = _estimate_probabilities(training, chunk, replies, deleted=True)
    is_training = _training_mask(chunk)
    packed_keys = buckets[is_training]
    max_estimate = estimates.max(axis=0)[is_training]
    for estimate in estimates[::-1]:
        with np.errstate(divide="ignore"):
            levels = np.rint(
                _LEVELS_PER_DOUBLING * np.log2(max_estimate / estimate[is_training])
            )
        packed_keys = (packed_keys << _QUANTIZATION_BITS) | np.minimum(
            levels, _ZERO_PROBABILITY_LEVEL
        ).astype(np.int64)
    packed_keys, event_counts = np.unique(packed_keys, return_counts=True)
    buckets, levels = np.divmod(packed_keys, 1 << (_QUANTIZATION_BITS * len(estimates)))
    return pa.table({"bucket": buckets, "steps": levels, "events": event_counts})


def _fit_bucket_weights(histogram: pa.Table) -> pa.Table:
    histogram = histogram.sort_by("steps")
    bucket = histogram["bucket"][0].as_py()
    orders = np.arange(bucket // _FREQUENCY_CLASSES + 1)[:, None]
    levels = (
        histogram["steps"].to_numpy() >> (_QUANTIZATION_BITS * orders)
    ) & _ZERO_PROBABILITY_LEVEL
    estimates = np.where(
        levels == _ZERO_PROBABILITY_LEVEL, 0, 0.5 ** (levels / _LEVELS_PER_DOUBLING)
    )
    weights = fit_mixture_weights(estimates, histogram["events"].to_numpy())
    return pa.table({"bucket": [bucket], "weights": [weights]})


def _score_chunk(
    training: TrainingStats, weights: np.ndarray, chunk: Chunk, replies: pa.Table
) -> pa.Table:
    buckets, estimates = _estimate_probabilities(
        training, chunk, replies, deleted=False
    )
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    unigram_counts = np.rint(estimates[1] * training.tokens)
    add_one_probs = (unigram_counts + 1) / (training.tokens + training.vocabulary + 1)
    doc_offsets = lengths_to_offsets(chunk.lengths + 1)[:-1]
    return pa.table(
        {
            "doc_id": chunk.rows["doc_id"],
            "held_out": chunk.rows["held_out"],
            "n_tokens": chunk.lengths + 1,
            "n_known": np.add.reduceat(unigram_counts > 0, doc_offsets, dtype=np.int64),
            "train_tokens": np.full(len(doc_offsets), training.tokens),
            "unigram_score": np.add.reduceat(np.log10(add_one_probs), doc_offsets),
            "score": np.add.reduceat(np.log10(interpolated_probs), doc_offsets),
        }
    )
