"""Data quality checks: column profiling, duplicate detection and fuzzy matching of labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, levenshtein, struct, when

from beatbook.functions.text import fingerprint, normalize_text
from beatbook.operators.relational import count_by, create_small_dataframe
from beatbook.operators.skew import HotKeys, salted_join

ENTRY_FIELDS = ("category", "descript", "date_text", "time_text", "address")


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Profile each string column: null, empty and exact distinct counts, and most frequent value.

    All columns are profiled with one scan and one large shuffle of their distinct values.
    """
    columns = list(columns or (name for name, dtype in df.dtypes if dtype == "string"))
    unpivoted = df.select(*columns).unpivot([], columns, "column_name", "value")
    value_counts = count_by(unpivoted, "column_name", "value", name="n")
    # Add a zero null count for every column so that an empty table still produces a profile.
    zero_rows = [(name, None, 0) for name in columns]
    zero_counts = create_small_dataframe(
        df.sparkSession, zero_rows, "column_name string, value string, n bigint"
    )
    metrics = {
        "total_rows": "sum(n)",
        "null_rows": "sum(if(value IS NULL, n, 0))",
        "empty_rows": "sum(if(value = '', n, 0))",
        "distinct_values": "count(value)",
        "max_length": "max(length(value))",
        "top": "min(struct(-n AS negated, value)) FILTER (WHERE value IS NOT NULL)",
    }
    profile = (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(*(F.expr(expr).alias(name) for name, expr in metrics.items()))
    )
    return profile.selectExpr(
        "*", "top.value AS top_value", "-top.negated AS top_rows"
    ).drop("top")


def double_entries(
    reports: DataFrame,
    fields: Sequence[str] = ENTRY_FIELDS,
    hot_rows: int | None = None,
) -> DataFrame:
    """Find reports duplicated under a new id, each with the id to keep and its group's size.

    Reports are duplicates if they share a case and match on ``fields``, ignoring surrounding spaces
    and ASCII letter case. The earliest filed report is kept. Long strings are replaced by a
    fingerprint of the full text before the shuffle, and skewed groups are spread across tasks.
    """
    case_reports = reports.filter("case_no IS NOT NULL")
    hot_cases = HotKeys.find(case_reports, "case_no", hot_rows=hot_rows)
    dedup_keys = ["case_no", "content"]
    aggregates = {"kept": F.min(struct("filed_at", "report_id")), "copies": count("*")}

    def fingerprint_reports(df: DataFrame) -> DataFrame:
        content = array(*(fingerprint(col(field)) for field in fields)).alias("content")
        normalized = df.withColumns({field: normalize_text(field) for field in fields})
        return normalized.select("report_id", "filed_at", "case_no", content)

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        distinct_reports = hot_cases.gather(fingerprint_reports(df)).distinct()
        window = Window.partitionBy(*dedup_keys)
        return distinct_reports.withColumns(
            {name: agg.over(window) for name, agg in aggregates.items()}
        )

    def aggregate_with_salted_join(df: DataFrame) -> DataFrame:
        distinct_reports = fingerprint_reports(df).distinct()
        groups = distinct_reports.groupBy(*dedup_keys).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        hot_groups = HotKeys.find(
            fingerprint_reports(df), *dedup_keys, hot_rows=hot_rows
        )
        return salted_join(
            distinct_reports,
            groups.filter("copies > 1"),
            dedup_keys,
            hot_groups,
            spread_by="report_id",
        )

    return (
        hot_cases.split(
            case_reports, ordinary=aggregate_with_window, hot=aggregate_with_salted_join
        )
        .filter("report_id IS DISTINCT FROM kept.report_id")
        .selectExpr(
            "report_id", "case_no", "kept.report_id AS kept_report_id", "copies"
        )
    )


def category_cleanup(
    reports: DataFrame, code_list: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Map each raw category to the closest label in ``code_list`` within ``max_edits`` edits.

    Surrounding spaces and ASCII letter case are ignored. To avoid a cross join, each label is split
    into ``max_edits`` + 1 segments. Any string within the edit distance contains at least one
    segment unchanged, shifted by at most ``max_edits`` positions, so joining on segments finds
    every match.
    """
    raw_categories = count_by(
        reports.filter("category IS NOT NULL"), col("category").alias("raw_category")
    ).withColumn("spelt", normalize_text("raw_category"))
    canonical_labels = code_list.select(
        "category", normalize_text("category").alias("label")
    )

    offsets = F.expr(f"explode(sequence(-{max_edits}, {max_edits}))")
    alignments = raw_categories.withColumn("longer", offsets).withColumn(
        "moved", offsets
    )
    probe_segments = _split_into_segments(
        alignments, "spelt", "length(spelt) + longer", "moved", max_edits + 1
    )
    segment_index = _split_into_segments(
        canonical_labels, "label", "length(label)", "0", max_edits + 1
    )

    distance = levenshtein("spelt", "label").alias("edit_distance")
    nearest = F.min(when(distance <= max_edits, struct(distance, "category"))).alias(
        "nearest"
    )
    return (
        probe_segments.join(
            segment_index, ["label_length", "piece_no", "piece"], "left"
        )
        .groupBy("raw_category", "incidents")
        .agg(nearest)
        .select(
            "raw_category", "nearest.category", "nearest.edit_distance", "incidents"
        )
    )


def _split_into_segments(
    df: DataFrame,
    text_column: str,
    length_expr: str,
    offset_expr: str,
    num_segments: int,
) -> DataFrame:
    """Split ``text_column`` into one row per segment.

    Boundaries are those of a label of length ``length_expr``, shifted right by ``offset_expr``.
    """
    start = f"label_length * piece_no div {num_segments}"
    end = f"label_length * (piece_no + 1) div {num_segments}"
    exploded = df.selectExpr(
        "*",
        f"{length_expr} AS label_length",
        f"explode(sequence(0, {num_segments - 1})) AS piece_no",
    )
    segment = F.expr(
        f"substr({text_column}, int({start} + {offset_expr} + 1), int({end} - {start}))"
    )
    return exploded.withColumn("piece", segment)
