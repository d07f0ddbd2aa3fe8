"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from beatbook.functions.text import quoted

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_DUPLICATES_PER_BATCH = 65_536


def doc_id() -> Column:
    """Return the document ID as a 64-bit integer."""
    return col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # lower() is much faster than translate() and gives the same result for ASCII-only text.
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(length(text) == octet_length(text), lower(text)).otherwise(translated)


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of :func:`text_or_empty`."""
    return unhex(sha2(text_or_empty(), 256))


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with one row per key, salting the join key to handle skew.

    The salt is a hash of ``salt_cols``, and each lookup row is replicated only for the salts that
    occur with its key. ``rows`` is read twice, so it should be materialized.
    """
    n_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_rows = rows.withColumn("_lane", pmod(xxhash64(*salt_cols), lit(n_salts)))
    salted_lookup = salted_rows.select(on, "_lane").distinct().join(lookup, on)
    return salted_rows.join(salted_lookup, [on, "_lane"], how).drop("_lane")


def with_prefix_sums(
    rows: DataFrame,
    group: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    **values: Column,
) -> DataFrame:
    """Add a column for each entry in ``values`` with its exclusive prefix sum within the group.

    Rows are ordered by ``blocks``, from coarse to fine, and then by ``order``. No task processes a
    whole group: one window runs within each block, and others run over the block totals.
    """

    def exclusive_sum(value: Column, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        preceding_rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(value).over(preceding_rows), lit(0))

    if not blocks:
        return rows.withColumns(
            {name: exclusive_sum(v, *group) for name, v in values.items()}
        )
    block_key = struct(*group, *blocks).alias("_cell")
    block_sums = rows.groupBy(*group, *blocks).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    block_offsets = with_prefix_sums(
        block_sums,
        group,
        blocks[:-1],
        blocks[-1:],
        **{name: col(name) for name in values},
    ).select(block_key, struct(*values).alias("_starts"))
    prefix_sums = {
        name: col(f"_starts.{name}") + exclusive_sum(v, "_cell")
        for name, v in values.items()
    }
    return (
        rows.select("*", block_key)
        .join(block_offsets, "_cell")
        .withColumns(prefix_sums)
        .drop("_cell", "_starts")
    )


def with_occurrence_index(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``occurrence`` index among identical rows, making every row unique.

    Duplicates are counted and then regenerated in batches, to avoid shuffling them all to one task.
    """
    counts = rows.groupBy(*rows.columns).agg(count("*").alias("_n"))
    batches = counts.withColumn(
        "_from", expr(f"explode(sequence(0, _n - 1, {_DUPLICATES_PER_BATCH}))")
    )
    return batches.repartition(*rows.columns, "_from").select(
        *rows.columns,
        expr(
            f"explode(sequence(_from, least(_from + {_DUPLICATES_PER_BATCH}, _n) - 1)) occurrence"
        ),
    )


def deduplicate_documents(
    documents: DataFrame, keys_to_keep: DataFrame, fingerprint: Column
) -> DataFrame:
    """Return one full row of ``documents`` per ID and text fingerprint in ``keys_to_keep``.

    ``keys_to_keep`` must have exactly those two columns, and the join is null-safe. Ties between
    rows with the same key are broken by their values, so the result is deterministic.
    """
    non_text_cols = [col(quoted(name)) for name in documents.columns if name != "text"]
    keyed = documents.select(
        struct(doc_id(), fingerprint.alias("fingerprint")).alias("key"),
        to_json(struct(*non_text_cols)).alias("others"),
        struct("*").alias("row"),
    )
    join_keys = keys_to_keep.toDF("doc_id", "fingerprint").select(
        struct("*").alias("key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64("row.text"), "others")
    )
    deduplicated = keyed.withColumn("place", row_number).filter("place = 1")
    return deduplicated.join(join_keys, "key", "left_semi").select("row.*")
