"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the directory of the input tables.
All but the last preserve their input columns. Every stage accepts nulls in any column, empty and
very long texts, duplicate rows and ids, extra columns of any name, and empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from beatbook.llm.exact_dedup import drop_exact_duplicates
from beatbook.llm.jaccard import drop_near_duplicates
from beatbook.llm.packing import pack_sequences
from beatbook.llm.queries import load_corpus_table, toxicity_model
from beatbook.llm.secret_scan import redact_secrets
from beatbook.llm.toxicity import drop_toxic
from beatbook.sources.folders import scratch_table, workspace


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged by a classifier chain fit on ``sf_dir`` labels, scoring each text alone."""
    return drop_toxic(docs, toxicity_model(docs, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs, fold_case=True, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (smallest id) per near-duplicate cluster. Texts with no words are retained."""
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and null texts remain null."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every document chunk into a sequence. A null or empty text counts as one token."""
    return pack_sequences(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = load_corpus_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with workspace(spark, "pipeline") as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch_table(final_stage(spark, docs, sf_dir), "sequences")
