"""Toxicity detection with a classifier chain: one linear classifier per category.

Spark draws a bounded sample of labelled documents and selects the predictive words per category.
Only those words' counts are collected to fit the chain. Scoring is one pass over the corpus,
without a shuffle.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from beatbook.functions.text import quoted
from beatbook.llm.batches import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_batches,
)
from beatbook.llm.chains import Features, CategoryClassifier, fit_chain, predict_chain
from beatbook.llm.frames import doc_id, text_or_empty
from beatbook.operators.relational import top_k_per_group
from beatbook.session import default_settings
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import Materializer, workspace

register_pickle_by_value(__name__)

# Common English insults. Used only to categorise toxic examples, not to decide what is toxic.
INSULTS = """
    bastard clown cretin dimwit disgusting dumb fool idiot imbecile jerk loser moron pathetic scum
    stupid trash ugly worthless
""".split()

_WORD_SEPARATOR = r"[^\pL\pM\pN]+"

# Prefixes of these lengths count as words too, so that unseen inflections are recognised.
_STEM_LENGTHS = (5, 7)

# A word's rate is its count per this many words, smoothed by adding this to the text's length.
_RATE_WORDS = 100

# Long texts dilute rates, so rate features get this extra penalty and are used only where needed.
_RATE_PENALTY = 0.5

# Feature selection thresholds: the minimum odds ratio for a category, which excludes words that
# only indicate a language or topic, and the minimum log-likelihood ratio, in nats.
_MIN_ODDS_RATIO = 4
_MIN_EVIDENCE = 6.0

# Token lists are several times larger than their texts, and both the JVM and Python retain buffers.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


class ToxicityModel(NamedTuple):
    """A fitted classifier chain: its categories in chain order, vocabulary and classifiers."""

    categories: tuple[str, ...]
    words: pa.Array
    links: Sequence[CategoryClassifier]

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities. ``text`` must not be null."""

        @arrow_udf("array<double>")
        def predict(texts: pa.Array) -> pa.Array:
            predictions = []
            for batch in slice_batches([pa.record_batch({"text": texts})]):
                features = _build_features(
                    _count_words(batch, only=self.words), self.words
                )
                predictions.append(np.column_stack(predict_chain(self.links, features)))
            offsets = len(self.links) * np.arange(len(texts) + 1)
            return pa.ListArray.from_arrays(
                offsets, np.concatenate(predictions).ravel()
            )

        probs = predict(text)
        return struct(*(probs[i].alias(name) for i, name in enumerate(self.categories)))


def categories_from_flag(toxic: Column) -> dict[str, Column]:
    """Derive categories from a binary toxicity label: explicit insult, veiled abuse, and either."""
    has_insult = text_or_empty().rlike(rf"(?i)\b({'|'.join(INSULTS)})s?\b")
    return {"insult": toxic & has_insult, "veiled": toxic & ~has_insult, "toxic": toxic}


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    categories: Mapping[str, Column],
    sample_rows: int = 50_000,
    max_words: int = 500,
    n_folds: int = 4,
) -> ToxicityModel:
    """Fit a classifier chain whose last category is the overall toxicity label.

    ``categories`` are conditions on the columns of ``labels`` and on the document's ``text``. The
    chain is fitted on at most ``sample_rows`` labelled texts, sampled by hash, and each model on at
    most ``max_words`` words, which are selected without using its held-out fold.

    A null condition is a missing label, so the row is ignored for that category. Labels without a
    document are ignored. Identical texts are deduplicated, and positive if any of their labels is.
    """
    spark = documents.sparkSession
    with workspace(spark, "toxicity") as materialize, default_settings(
        spark, _SMALL_BATCH_CONF
    ):
        sample = _sample_training_texts(
            documents, labels, list(categories.values()), sample_rows, materialize
        )
        sample = sample.withColumn("fold", pmod("draw", lit(n_folds)))
        selected = _select_predictive_words(
            sample, len(categories), n_folds, max_words
        ).toArrow()
        vocabulary = selected["word"].unique().sort()
        examples = _filter_to_vocabulary(sample, vocabulary).toArrow().sort_by("draw")

    # Words with stronger evidence are regularised less.
    penalties = np.full((len(categories), n_folds + 1, len(vocabulary)), np.inf)
    index = (
        selected["category"],
        selected["left_out"],
        pc.index_in(selected["word"], vocabulary),
    )
    penalties[tuple(i.to_numpy() for i in index)] = (
        _MIN_EVIDENCE / selected["evidence"].to_numpy()
    )
    targets = (
        pc.list_flatten(examples["truth"]).to_numpy().reshape(-1, len(categories)).T
    )
    features = _build_features(examples, vocabulary)
    penalties = np.concatenate([penalties, penalties + _RATE_PENALTY], axis=-1)
    classifiers = fit_chain(features, targets, examples["fold"].to_numpy(), penalties)
    return ToxicityModel(tuple(categories), vocabulary, classifiers)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id``, its probabilities ``p_<category>``, and a ``kept`` flag.

    A document is rejected if its last category's probability is strictly above ``threshold``. A
    model trained with no labels, or no toxic ones, rejects nothing. Null text is treated as empty,
    and long text is not truncated. Rows are scored independently, so null ids and duplicates are
    allowed. Empty input gives empty output. Other columns are ignored.
    """
    scored = documents.select(
        doc_id(), model.probabilities(text_or_empty()).alias("chances")
    )
    prob_cols = [col("chances")[name].alias(f"p_{name}") for name in model.categories]
    return scored.select(
        "doc_id", *prob_cols, (prob_cols[-1] <= threshold).alias("kept")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`score_toxicity` keeps, preserving all columns."""
    return documents.filter(
        model.probabilities(text_or_empty())[model.categories[-1]] <= threshold
    )


def _sample_training_texts(
    documents: DataFrame,
    labels: DataFrame,
    conditions: list[Column],
    max_rows: int,
    materialize: Materializer,
) -> DataFrame:
    """Sample up to ``max_rows`` distinct texts: hash ``draw``, labels ``truth`` and word counts."""
    sampled = (
        labels.drop("text").withColumn("doc_id", doc_id()).filter("doc_id IS NOT NULL")
    )
    sampled = sampled.orderBy(xxhash64("doc_id"), *map(quoted, sampled.columns)).limit(
        max_rows
    )
    labelled = documents.select(doc_id(), text_or_empty()).join(
        broadcast(sampled), "doc_id"
    )
    targets = array(*(condition.cast("double") for condition in conditions))

    def count_batch_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(_count_words, slice_batches(batches))

    texts = labelled.select(
        xxhash64("text").alias("draw"), targets.alias("truth"), "text"
    )
    counts_schema = "n_words long, words array<string>, counts array<long>"
    counts = texts.mapInArrow(
        count_batch_words, f"draw long, truth array<double>, {counts_schema}"
    )
    counts = materialize(counts.withColumn("row", monotonically_increasing_id()))
    merged_targets = array(*(F.max(col("truth")[i]) for i in range(len(conditions))))
    deduped = counts.groupBy("draw").agg(
        F.min("row").alias("row"), merged_targets.alias("truth")
    )
    limited = materialize(deduped.orderBy("draw").limit(max_rows))
    return counts.drop("draw", "truth").join(broadcast(limited), "row")


def _select_predictive_words(
    sample: DataFrame, n_categories: int, n_folds: int, max_words: int
) -> DataFrame:
    """Select the most predictive words for each ``category`` and held-out fold ``left_out``."""
    model_keys = list(product(range(n_categories), range(n_folds + 1)))
    counts_sql = ", ".join(f"""struct(
            {category} AS category,
            {held_out} AS left_out,
            sum(count) FILTER (WHERE fold != {held_out} AND truth[{category}] IS NOT NULL) AS texts,
            sum(count * truth[{category}]) FILTER (WHERE fold != {held_out}) AS positives
        )""" for category, held_out in model_keys)

    def count_labels(df: DataFrame, *keys: str) -> DataFrame:
        counts = df.groupBy(*keys, "fold", "truth").count()
        aggregated = counts.groupBy(*keys).agg(expr(f"array({counts_sql}) AS tallies"))
        return aggregated.select(*keys, inline("tallies")).filter("positives > 0")

    priors = count_labels(sample).selectExpr(
        "category", "left_out", "positives / texts AS usual"
    )
    words = count_labels(sample.withColumn("word", explode("words")), "word")
    odds_filter = (
        f"positives * (1 - usual) > {_MIN_ODDS_RATIO} * usual * (texts - positives)"
    )
    words = words.join(broadcast(priors), ["category", "left_out"]).filter(odds_filter)
    llr_sql = """
        positives * ln(positives / texts / usual)
        + coalesce((texts - positives) * ln(try_divide(1 - positives / texts, 1 - usual)), 0)
    """
    candidates = words.withColumn("evidence", expr(llr_sql)).filter(
        f"evidence >= {_MIN_EVIDENCE}"
    )
    return top_k_per_group(
        candidates, max_words, ["category", "left_out"], "evidence", "word"
    )


def _filter_to_vocabulary(sample: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Drop out-of-vocabulary words and their counts from the sample."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_vocab = pc.is_in(batch["words"].flatten(), vocabulary)
            row_ids = pc.list_parent_indices(batch["words"]).filter(in_vocab).to_numpy()
            for name in ("words", "counts"):
                filtered = _to_list_array(
                    batch[name].flatten().filter(in_vocab), row_ids, len(batch)
                )
                batch = batch.set_column(
                    batch.schema.get_field_index(name), name, filtered
                )
            yield batch

    return sample.mapInArrow(filter_batches, sample.schema)


def _count_words(batch: pa.RecordBatch, only: pa.Array | None = None) -> pa.RecordBatch:
    """Replace ``text`` with ``n_words``, its distinct ``words`` and stems, and their ``counts``."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(batch["text"]), _WORD_SEPARATOR)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    row_ids = pc.list_parent_indices(tokens).filter(is_word).to_numpy()

    stems = (_extract_stems(words.dictionary, length) for length in _STEM_LENGTHS)
    terms = pa.concat_arrays([words.dictionary, *stems])
    vocabulary = terms.drop_null().unique() if only is None else only
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    term_ids = term_ids.reshape(1 + len(_STEM_LENGTHS), -1)[:, words.indices.to_numpy()]
    pairs, counts = np.unique(
        (row_ids << 32 | term_ids)[term_ids >= 0], return_counts=True
    )
    pair_row_ids, term_ids = np.divmod(pairs, 1 << 32)
    return (
        batch.append_column(
            "n_words", pa.array(np.bincount(row_ids, minlength=len(batch)))
        )
        .append_column(
            "words", _to_list_array(vocabulary.take(term_ids), pair_row_ids, len(batch))
        )
        .append_column(
            "counts", _to_list_array(pa.array(counts), pair_row_ids, len(batch))
        )
        .drop_columns(["text"])
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's prefix plus a hyphen, or null unless it is longer than ``length``."""
    stems = pc.utf8_rpad(pc.utf8_slice_codeunits(words, 0, length), length + 1, "-")
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _to_list_array(values: pa.Array, row_ids: np.ndarray, n_rows: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_ids, minlength=n_rows)), values
    )


def _build_features(
    word_counts: pa.RecordBatch | pa.Table, vocabulary: pa.Array
) -> Features:
    """Build two features per word: its presence, which is unaffected by length, and its rate."""
    rows = lengths_to_parent_indices(
        pc.list_value_length(word_counts["words"]).to_numpy()
    )
    columns = pc.index_in(pc.list_flatten(word_counts["words"]), vocabulary).to_numpy()
    lengths = word_counts["n_words"].to_numpy()[rows] + _RATE_WORDS
    rates = pc.list_flatten(word_counts["counts"]).to_numpy() * _RATE_WORDS / lengths
    return Features(
        (len(word_counts), 2 * len(vocabulary)),
        np.tile(rows, 2),
        np.append(columns, columns + len(vocabulary)),
        np.append(np.ones(len(rows)), rates),
    )
