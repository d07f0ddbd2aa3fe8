"""Aggregation, ranking and join helpers shared by the analyses."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc_nulls_last,
    inline,
    lit,
    row_number,
    struct,
)
from pyspark.sql.types import StructType


def with_parsed_columns(rows: DataFrame, **parsed_columns: Column) -> DataFrame:
    """Add parsed columns that are evaluated once per row, even if a later filter uses them.

    Predicate pushdown would inline a regular column's expression into the filter and parse every
    row twice. Spark does not do this for the output of a generator.
    """
    parsed_struct = struct(*(expr.alias(name) for name, expr in parsed_columns.items()))
    return rows.select("*", inline(array(parsed_struct)))


def parse_and_drop_invalid(rows: DataFrame, **parsed_columns: Column) -> DataFrame:
    """Apply :func:`with_parsed_columns` and drop rows in which any new column is null."""
    is_valid = " AND ".join(f"{name} IS NOT NULL" for name in parsed_columns)
    return with_parsed_columns(rows, **parsed_columns).filter(is_valid)


def count_by(
    rows: DataFrame, *keys: Column | str, name: str = "incidents"
) -> DataFrame:
    """Count rows per group. Partial aggregation before the shuffle means skew adds no cost."""
    return rows.groupBy(*keys).agg(count("*").alias(name))


def sum_by(
    counts: DataFrame, *keys: Column | str, measure: str = "incidents"
) -> DataFrame:
    """Roll counts up to coarser groups by summing ``measure``."""
    return counts.groupBy(*keys).agg(F.sum(measure).alias(measure))


def asc_nulls_last(*columns: Column | str) -> list[Column]:
    """Return the library's standard label sort order: ascending by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def desc_with_tiebreakers(measure: str, *tiebreakers: str) -> list[Column]:
    """Return a descending sort order on ``measure``, with ``tiebreakers`` for determinism."""
    return [desc_nulls_last(measure), *asc_nulls_last(*tiebreakers)]


def top_k(rows: DataFrame, k: int, measure: str, *tiebreakers: str) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, sorted. Each task keeps only its own top ``k``."""
    return rows.orderBy(*desc_with_tiebreakers(measure, *tiebreakers)).limit(k)


def top_k_per_group(
    rows: DataFrame, k: int, group_keys: Sequence[str], measure: str, *tiebreakers: str
) -> DataFrame:
    """Return each group's top ``k`` rows by ``measure``, with a 1-based ``rank`` column."""
    window = Window.partitionBy(*group_keys).orderBy(
        *desc_with_tiebreakers(measure, *tiebreakers)
    )
    return rows.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def argmax_label(measure: str, label: str) -> Column:
    """Aggregate to the non-null label with the largest ``measure``, the smallest label on ties."""
    argmax_sql = f"min(struct(-{measure}, {label})) FILTER (WHERE {label} IS NOT NULL)"
    return F.expr(argmax_sql)[label]


def previous_year_value(column: Column | str, *group_keys: str) -> Column:
    """Return the group's value of ``column`` for ``year_num`` - 1, or null if that year is absent."""
    return F.max(column).over(
        Window.partitionBy(*group_keys).orderBy("year_num").rangeBetween(-1, -1)
    )


def group_total(*group_keys: str, measure: str = "incidents") -> Column:
    """Sum ``measure`` over a window per group. Intended for aggregated counts, not raw reports."""
    return F.sum(measure).over(Window.partitionBy(*group_keys))


def group_share(*group_keys: str, measure: str = "incidents") -> Column:
    """Return each row's ``measure`` as a fraction of its :func:`group_total`."""
    return col(measure) / group_total(*group_keys, measure=measure)


def scalar(rows: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all ``rows`` as a scalar subquery usable from any DataFrame."""
    return rows.agg(aggregate).scalar()


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left equi-join, keeping the left side's join keys."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def split_into_batches(
    rows: DataFrame, sort_key: Column, num_batches: int
) -> list[DataFrame]:
    """Split rows into similarly sized, consecutive ranges of a non-null numeric ``sort_key``."""
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = rows.select(sort_key.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    batch_index = sum(
        ((sort_key > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [rows.filter(batch_index == i) for i in range(num_batches)]


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark knows its size and starts no Python tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
