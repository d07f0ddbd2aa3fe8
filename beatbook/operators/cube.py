"""A cube of incident counts over every combination of a few dimensions, for drill-down."""

from collections.abc import Iterator, Sequence
from itertools import combinations, permutations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    isnotnull,
    lag,
    when,
)

from beatbook.functions.predicates import is_arrest, is_unresolved
from beatbook.operators.skew import HotKeys

DIMENSIONS = ("year", "district", "category")
MEASURES = ("incidents", "arrests", "unresolved")


def incident_cube(
    incidents: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    hot_rows: int | None = None,
) -> DataFrame:
    """Count incidents, arrests, unresolved incidents and exact distinct cases per grouping set.

    ``grouped_by`` names the subset of dimensions, which distinguishes a rolled-up null from a
    missing value.

    Distinct counts aren't additive, and Spark's built-in approach shuffles every case once per
    subset. Instead, a case's cells are co-located once, and for each subset one cell per group is
    marked to represent the case. Markers are additive, so only a small pre-aggregated table is
    rolled up. Non-skewed cases are shuffled once. Hot cases are first aggregated to their cells
    across many tasks.
    """

    def aggregate_and_mark(df: DataFrame) -> DataFrame:
        cells = df.groupBy("case_no", *dimensions).agg(
            count("*").alias("incidents"),
            count_if("arrests").alias("arrests"),
            count_if("unresolved").alias("unresolved"),
        )
        return _with_marks(cells, dimensions)

    offenses = incidents.select(
        "case_no",
        *dimensions,
        is_arrest().alias("arrests"),
        is_unresolved().alias("unresolved"),
    )
    hot_keys = HotKeys.find(incidents, "case_no", hot_rows=hot_rows)
    subsets = _subsets(dimensions)
    sums = [
        F.sum(name).alias(name)
        for name in (*MEASURES, *map(_marker_column_name, subsets))
    ]
    grouped_by = concat_ws(
        ",", *(when(grouping(name) == 0, name) for name in dimensions)
    )
    when_clauses = " ".join(
        f"WHEN '{','.join(subset)}' THEN {_marker_column_name(subset)}"
        for subset in subsets
    )
    return (
        hot_keys.split(
            offenses,
            ordinary=lambda df: aggregate_and_mark(hot_keys.gather(df)),
            hot=aggregate_and_mark,
        )
        .groupBy(*dimensions)
        .agg(*sums)
        .cube(*dimensions)
        .agg(grouped_by.alias("grouped_by"), *sums)
        .selectExpr(
            "grouped_by",
            *dimensions,
            *MEASURES,
            f"CASE grouped_by {when_clauses} END AS cases",
        )
    )


def _subsets(dimensions: Sequence[str]) -> list[tuple[str, ...]]:
    sizes = range(len(dimensions) + 1)
    return [subset for size in sizes for subset in combinations(dimensions, size)]


def _prefixes(order: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [order[:size] for size in range(len(order) + 1)]


def _marker_column_name(subset: Sequence[str]) -> str:
    return "_".join(["mark", *sorted(subset)])


def _with_marks(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Add a marker column per subset: 1 for a case's first cell in each group, otherwise 0.

    Window partitions are bounded, because a case never has more cells than the cube.
    """
    for order, subsets in _sort_orders(dimensions):
        case_window = Window.partitionBy("case_no").orderBy(*order)
        markers = {}
        for subset in subsets:
            is_group_start = lag("case_no").over(case_window).isNull()
            for name in subset:
                is_group_start |= ~lag(name).over(case_window).eqNullSafe(col(name))
            markers[_marker_column_name(subset)] = (
                isnotnull("case_no") & is_group_start
            ).cast("bigint")
        cells = cells.withColumns(markers)
    return cells


def _sort_orders(dimensions: Sequence[str]) -> Iterator[tuple[tuple, list[tuple]]]:
    """Greedily choose sort orders whose prefixes cover every subset of ``dimensions``.

    Yields each order with the subsets it newly covers. Three orders cover all eight subsets of
    three dimensions.
    """
    uncovered = set(map(_marker_column_name, _subsets(dimensions)))

    def get_uncovered_prefixes(order: tuple[str, ...]) -> list[tuple[str, ...]]:
        return [
            prefix
            for prefix in _prefixes(order)
            if _marker_column_name(prefix) in uncovered
        ]

    while uncovered:
        order = max(
            permutations(dimensions),
            key=lambda order: len(get_uncovered_prefixes(order)),
        )
        newly_covered = get_uncovered_prefixes(order)
        uncovered.difference_update(map(_marker_column_name, newly_covered))
        yield order, newly_covered
