"""Ready-to-run queries that apply the corpus operators to a data directory with production settings.

Each query returns metrics and digests for auditing a run. To get texts, spans and token ids, call
the operator directly.
"""

import os
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from beatbook.llm.byte_pairs import Vocabulary, decode_tokens, encode_texts
from beatbook.llm.chats import format_chats
from beatbook.llm.exact_dedup import find_exact_duplicates
from beatbook.llm.frames import WORD_PATTERN
from beatbook.llm.host_quality import evaluate_quality
from beatbook.llm.jaccard import find_near_duplicates
from beatbook.llm.language_model import score_texts
from beatbook.llm.packing import pack_sequences
from beatbook.llm.secret_scan import BASE_RULES, find_secrets
from beatbook.llm.sharding import assign_shards, link_exact_duplicates
from beatbook.llm.toxicity import (
    ToxicityModel,
    categories_from_flag,
    score_toxicity,
    train_toxicity,
)

N_SHARDS = 40
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Shared SQL fragments for the DuckDB equivalents of some queries.
_TEXT = "coalesce(text, '')"
_LOWER_TEXT = f"translate({_TEXT}, '{ascii_uppercase}', '{ascii_lowercase}')"


def load_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier chain on ``documents`` using the ``labels`` table."""
    labels = load_corpus_table(documents.sparkSession, data_dir, "labels").select(
        "doc_id", "toxic"
    )
    return train_toxicity(documents, labels, categories_from_flag(col("toxic") != 0))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's label and explicit insult, implicit abuse and toxicity probabilities."""
    documents = load_corpus_table(spark, data_dir)
    return score_toxicity(documents, toxicity_model(documents, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark each group's largest id as kept."""
    return find_exact_duplicates(
        load_corpus_table(spark, data_dir), fold_case=True, keep="largest"
    )


EXACT_DUPLICATES_SQL = f"""
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
           row_number() OVER (same ORDER BY doc_id DESC) = 1 AS kept,
           sha256(compared) AS text_sha256
    FROM (SELECT doc_id, {_LOWER_TEXT} AS compared FROM documents)
    WINDOW same AS (PARTITION BY compared)"""


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus match counts and a digest for the three base rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(load_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text.

    ``ranks`` defaults to ``RANKS_FILE`` in the directory set by the ``TOKENIZER_DIR`` env variable.
    """
    vocabulary = Vocabulary.read(ranks or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    encoded = encode_texts(load_corpus_table(spark, data_dir), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the placement of each piece."""
    return pack_sequences(load_corpus_table(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating exact duplicates."""
    documents = load_corpus_table(spark, data_dir)
    return assign_shards(
        documents, link_exact_duplicates(documents), N_SHARDS
    ).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law"),
        *("shard", "slot", "int(NULL) AS grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its source's failure rate and whether it is kept."""
    return evaluate_quality(load_corpus_table(spark, data_dir), host="source").select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule_failed", "host", "host_failure_rate"),
    )


QUALITY_VERDICTS_SQL = f"""
    WITH split AS MATERIALIZED (
        SELECT row_number() OVER () AS id, doc_id, source AS host,
               regexp_extract_all({_TEXT}, '{WORD_PATTERN}') AS words,
               len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
               [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, '{WORD_PATTERN}')]
                   AS lines
        FROM documents),
    repeated AS (
        SELECT id, place
        FROM (SELECT id, place, list(word) OVER (
                  PARTITION BY id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
              FROM (SELECT id, unnest(words) AS word, generate_subscripts(words, 1) AS place
                    FROM split))
        WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY id, five) > 1),
    covered AS (
        SELECT id, count(DISTINCT place) AS places
        FROM (SELECT id, unnest(range(place, place + 5)) AS place FROM repeated) GROUP BY id),
    ruled AS (
        SELECT doc_id, host, len(words) AS n_words,
               coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
               len(lines) - len(list_distinct(lines)) AS n_dup_lines,
               coalesce(places, 0) AS n_repeat_words,
               n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
               base_failed OR 10 * n_symbols > n_words OR 10 * n_dup_lines > 3 * len(lines)
                   AS rule_failed
        FROM split LEFT JOIN covered USING (id)),
    hosts AS (
        SELECT host, count(*) AS n, count(*) FILTER (rule_failed) AS failures
        FROM ruled WHERE host IS NOT NULL GROUP BY host),
    moments AS (
        SELECT *, avg(failures / n) OVER () AS mean, avg(1 / n) OVER () AS chance,
               var_samp(failures / n) OVER () AS spread
        FROM hosts),
    rates AS (
        SELECT host,
               (spread / nullif(mean * (1 - mean), 0) - chance) / nullif(1 - chance, 0) AS share,
               if(share > 0, least(greatest(1 / share - 1, 2), 1000), 1000) AS weight,
               (failures + mean * weight) / (n + weight) AS host_failure_rate
        FROM moments)
    SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
           NOT rule_failed AND coalesce(host_failure_rate, 0) <= 0.5 AS kept,
           rule_failed, host, host_failure_rate
    FROM ruled LEFT JOIN rates USING (host)"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(load_corpus_table(spark, data_dir), held_out, order=3)
    return scores.withColumnRenamed("unigram_score", "base_score")


def rendered_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations as ChatML with training spans, dropping prefixes of other conversations."""
    return format_chats(load_corpus_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.75 on five-word shingles."""
    components = find_near_duplicates(
        load_corpus_table(spark, data_dir), width=5, threshold=0.75
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE words AS (
        SELECT doc_id, len(words) AS n, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '{WORD_PATTERN}') AS words FROM documents)),
    shingles AS (
        SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
                   PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS shingle
        FROM words QUALIFY place >= least(n, 5)),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    links AS (
        SELECT a, b
        FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
              FROM shingles x JOIN shingles y USING (shingle) WHERE a <> b GROUP BY ALL)
        JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * common >= 75 * (x.size + y.size - common)),
    reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
    SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n, 0) AS n_links
    FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
    LEFT JOIN sizes USING (doc_id)
    LEFT JOIN (SELECT a AS doc_id, count(*) AS n FROM links GROUP BY a) USING (doc_id)"""
