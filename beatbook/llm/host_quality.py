"""Document-level and host-level quality filters, using only DataFrame operations.

If most of a host's documents fail a rule, its remaining documents are rejected too. Failure rates
of small hosts are noisy, so rates are shrunk towards a beta prior fitted to all hosts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    split,
    struct,
    var_samp,
)

from beatbook.functions.text import quoted
from beatbook.llm.frames import WORD_PATTERN, doc_id, spread_join, text_or_empty
from beatbook.sources.folders import scratch_table

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5

# Lower and upper bounds on the fitted prior's effective sample size, in documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


class QualityThresholds(NamedTuple):
    """Thresholds for the four rules. Failing any rejects a document and counts against its host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbol_percent: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


class BetaPrior(NamedTuple):
    """A beta prior over failure rates, parameterized by mean and effective sample size."""

    mean: float
    weight: float


def compute_text_metrics(documents: DataFrame, *passthrough_cols: Column) -> DataFrame:
    """Return each row's ``doc_id``, the ``passthrough_cols``, and its text quality metrics.

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, their length in code points;
    - ``n_symbols``, the number of characters matching :data:`SYMBOL_PATTERN`;
    - ``n_lines``, the non-blank line count, and ``n_dup_lines``, how many repeat an earlier line;
    - ``n_repeat_words``, the number of words covered by 5-grams that occur more than once.
    """
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    tokenized = documents.select(
        struct(doc_id(), *passthrough_cols).alias("row"),
        regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).alias("n_symbols"),
        regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0).alias("words"),
        lines.alias("lines"),
    )
    return _with_repeat_words(tokenized).selectExpr(
        "row.*",
        "bigint(size(words)) AS n_words",
        "bigint(length(array_join(words, ''))) AS word_chars",
        "bigint(n_symbols) AS n_symbols",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        "n_repeat_words",
    )


def evaluate_quality(
    documents: DataFrame,
    host: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Evaluate each document on its text metrics and the failure rate of its ``host``.

    For web pages, pass an expression such as ``F.try_parse_url("url", F.lit("HOST"))``. Returns one
    row per input row with the columns of :func:`compute_text_metrics`, plus:

    - ``base_failed``: the document has too few words or too many repeated words;
    - ``rule_failed``: ``base_failed``, too many symbols per word, or too many duplicate lines;
    - ``host``, its smoothed ``host_failure_rate`` across all four rules, and ``host_rejected``;
    - ``kept``: neither ``rule_failed`` nor ``host_rejected`` is true.

    Null or empty text has no words and fails; long texts are measured in full. A metric exactly at
    its threshold passes. A null host has no failure rate and is never rejected. Duplicate rows are
    each counted, and IDs may be null. Empty input produces empty output. Other columns are ignored.
    """
    host = col(quoted(host)) if isinstance(host, str) else host
    metrics = compute_text_metrics(documents, host.cast("string").alias("host"))
    with_row_id = metrics.withColumn("row", monotonically_increasing_id())
    metrics = scratch_table(with_row_id, "measures")

    def exceeds_percent(count_col: str, percent: int, total_col: str) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    too_short = col("n_words") < thresholds.min_words
    base_failed = too_short | exceeds_percent(
        "n_repeat_words", thresholds.max_repeat_percent, "n_words"
    )
    rule_failed = (
        base_failed
        | exceeds_percent("n_symbols", thresholds.max_symbol_percent, "n_words")
        | exceeds_percent("n_dup_lines", thresholds.max_dup_line_percent, "n_lines")
    )
    rule_results = metrics.withColumns(
        {"base_failed": base_failed, "rule_failed": rule_failed}
    )
    with_host_rates = spread_join(
        rule_results, host_failure_rates(rule_results), "host", ["row"], "left"
    )
    host_rejected = coalesce(
        col("host_failure_rate") > thresholds.max_host_failure_rate, lit(False)
    )
    return with_host_rates.select(
        *rule_results.drop("row").columns,
        "host_failure_rate",
        host_rejected.alias("host_rejected"),
        (~col("rule_failed") & ~host_rejected).alias("kept"),
    )


def host_failure_rates(rule_results: DataFrame) -> DataFrame:
    """Return the posterior mean of the ``rule_failed`` rate for each ``host``."""
    host_counts = (
        rule_results.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").cast("double").alias("n"),
            count_if("rule_failed").alias("failures"),
        )
    )
    prior_mean, prior_weight = fit_prior(host_counts)
    posterior_mean = (col("failures") + prior_mean * prior_weight) / (
        col("n") + prior_weight
    )
    return host_counts.select("host", posterior_mean.alias("host_failure_rate"))


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to per-host ``failures`` out of ``n`` documents by the method of moments.

    Hosts are weighted equally so that a very large one doesn't dominate. Variance in their rates
    comes from sampling noise and true differences; the smaller the latter, the stronger the prior.
    """
    rate = col("failures") / col("n")
    moments = host_counts.agg(avg(rate), var_samp(rate), avg(1 / col("n")))
    mean, variance, mean_inverse_n = moments.first()
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if not variance or mean_inverse_n == 1:
        return BetaPrior(mean or 0.0, max_weight)
    overdispersion = (variance / (mean * (1 - mean)) - mean_inverse_n) / (
        1 - mean_inverse_n
    )
    return BetaPrior(
        mean, max(min_weight, 1 / max(overdispersion, 1 / (max_weight + 1)) - 1)
    )


def _with_repeat_words(tokenized: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, sorting each text's n-grams so that duplicates are adjacent.

    Equal n-grams have equal hashes, so the sort is skipped when all of a text's hashes are distinct.
    """
    ngram_words = ", ".join(
        f"words[start + {offset}]" for offset in range(WINDOW_WORDS)
    )
    starts = f"sequence(0, size(words) - {WINDOW_WORDS})"
    n_hashes = (
        f"size(array_distinct(transform({starts}, start -> xxhash64({ngram_words}))))"
    )
    sorted_ngrams = f"""
        CASE WHEN size(words) > {WINDOW_WORDS} AND {n_hashes} <= size(words) - {WINDOW_WORDS} THEN
            sort_array(
                transform({starts}, start -> struct(concat_ws(' ', {ngram_words}) AS text, start))
            )
        END
    """
    repeat_starts = """
        sort_array(filter(
            windows, (w, at) -> w.text IN (get(windows, at - 1).text, get(windows, at + 1).text)
        ).start)
    """
    # Count each repeated n-gram's words only up to the start of the next; the last counts in full.
    words_per_repeat = f"least(get(repeats, at + 1) - start, {WINDOW_WORDS})"
    n_covered = f"aggregate(transform(repeats, (start, at) -> {words_per_repeat}), 0L, (a, b) -> a + b)"
    return (
        tokenized.withColumn("windows", expr(sorted_ngrams))
        .withColumn("repeats", expr(repeat_starts))
        .withColumn("n_repeat_words", expr(f"coalesce({n_covered}, 0)"))
    )
