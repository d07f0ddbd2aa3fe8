"""Incident trends within a zone, identified in the export by one flag per boundary version."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr, try_divide, year

from beatbook.functions.dates import parse_date_strict
from beatbook.functions.grid import CELL_METRES, cell_columns
from beatbook.functions.predicates import flag_is_set, has_position, in_zone
from beatbook.operators.hotspots import explode_to_neighbours
from beatbook.operators.relational import (
    asc_nulls_last,
    count_by,
    desc_with_tiebreakers,
    group_total,
    parse_and_drop_invalid,
    previous_year_value,
)
from beatbook.schema import STUDY_ZONE_CATEGORIES, ZONE_FLAGS
from beatbook.sources.folders import checkpoint


def filter_zone_incidents(
    incidents: DataFrame, flags: Sequence[str] = ZONE_FLAGS
) -> DataFrame:
    """Filter to rows where any of ``flags`` parses as 1. Unparseable flags are treated as unset."""
    return incidents.filter(in_zone(flags))


def zone_year_category_counts(
    incidents: DataFrame, flags: Sequence[str] = ZONE_FLAGS
) -> DataFrame:
    """Count zone incidents per year and category, largest count first."""
    counts = count_by(filter_zone_incidents(incidents, flags), "year", "category")
    return counts.orderBy(*desc_with_tiebreakers("incidents", "year", "category"))


def zone_yearly_totals(
    incidents: DataFrame, flags: Sequence[str] = ZONE_FLAGS
) -> DataFrame:
    """Count zone incidents per year."""
    return count_by(filter_zone_incidents(incidents, flags), "year").orderBy(
        *asc_nulls_last("year")
    )


def zone_category_trends(
    incidents: DataFrame,
    flags: Sequence[str] = ZONE_FLAGS,
    categories: Sequence[str] = STUDY_ZONE_CATEGORIES,
) -> DataFrame:
    """Count zone incidents per year for each of ``categories``."""
    filtered = incidents.filter(col("category").isin(list(categories)))
    counts = count_by(filter_zone_incidents(filtered, flags), "year", "category")
    return counts.orderBy(*asc_nulls_last("category", "year"))


def zone_versus_city(
    incidents: DataFrame, flags: Sequence[str] = ZONE_FLAGS
) -> DataFrame:
    """Compute the zone's yearly share of each category and the ratio to its overall share."""
    counts = incidents.groupBy("year", "category").agg(
        count("*").alias("city_incidents"),
        count_if(in_zone(flags)).alias("zone_incidents"),
    )
    share = expr("zone_incidents / city_incidents")
    yearly_zone_total = group_total("year", measure="zone_incidents")
    overall_share = yearly_zone_total / group_total("year", measure="city_incidents")
    concentration = try_divide(share, overall_share)
    return counts.withColumns({"zone_share": share, "concentration": concentration})


def zone_boundary_comparison(
    incidents: DataFrame, flags: Sequence[str] = ZONE_FLAGS
) -> DataFrame:
    """Compute the agreement (Jaccard index) of the two boundary flags per year and district."""
    in_boundary_a, in_boundary_b = map(flag_is_set, flags)
    return (
        incidents.select(
            "year", "district", in_boundary_a.alias("a"), in_boundary_b.alias("b")
        )
        .groupBy("year", "district")
        .agg(
            expr("count_if(a AND b) AS in_both"),
            expr("count_if(a AND NOT b) AS only_a"),
            expr("count_if(b AND NOT a) AS only_b"),
            expr("count_if(NOT a AND NOT b) AS in_neither"),
        )
        .withColumn("agreement", expr("try_divide(in_both, in_both + only_a + only_b)"))
    )


def zone_displacement(
    reports: DataFrame,
    flags: Sequence[str] = ZONE_FLAGS,
    cell_metres: int = CELL_METRES,
) -> DataFrame:
    """Measure spatial displacement of incidents from the zone to its fringe per category and year.

    Reports with coordinates are classified as ``in_zone`` if flagged, as ``in_fringe`` if unflagged
    but in or adjacent to a majority-flagged grid cell, and otherwise as ``elsewhere``.
    ``zone_change`` and ``fringe_change`` are the year-over-year changes in each area's ratio to
    ``elsewhere``. Where the zone's ratio fell, ``displacement`` is ``fringe_change / zone_change``
    (Bowers and Johnson, 2003): values near -1 indicate displacement, and values above 0 mean the
    fringe also improved.
    """
    cell_keys = ["cell_x", "cell_y"]
    valid_reports = parse_and_drop_invalid(
        reports.filter(has_position()), year_num=year(parse_date_strict())
    )
    group_keys = (
        "category",
        "year_num",
        *cell_columns(cell_metres),
        in_zone(flags).alias("flagged"),
    )
    counts = checkpoint(count_by(valid_reports, *group_keys))
    flagged_margin = expr("sum(if(flagged, incidents, -incidents)) AS majority")
    zone_cells = counts.groupBy(*cell_keys).agg(flagged_margin).filter("majority > 0")
    nearby_cells = (
        explode_to_neighbours(zone_cells)
        .selectExpr(*cell_keys, "true AS near")
        .distinct()
    )

    area_predicates = {
        "in_zone": "flagged",
        "in_fringe": "NOT flagged AND near",
        "elsewhere": "NOT flagged AND near IS NULL",
    }
    agg_exprs = (
        expr(f"sum(if({predicate}, incidents, 0)) AS {area}")
        for area, predicate in area_predicates.items()
    )

    def compute_yoy_change(area: str) -> Column:
        ratio = try_divide(area, "elsewhere")
        return ratio - previous_year_value(ratio, "category")

    return (
        counts.join(nearby_cells, cell_keys, "left")
        .groupBy("category", "year_num")
        .agg(*agg_exprs)
        .withColumns(
            {
                "zone_change": compute_yoy_change("in_zone"),
                "fringe_change": compute_yoy_change("in_fringe"),
            }
        )
        .withColumn(
            "displacement", expr("try_divide(fringe_change, least(zone_change, 0))")
        )
    )
