"""District-level incident counts, hourly and category profiles, and cross-district comparisons."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    rank,
)

from beatbook.functions.dates import parse_hour, shift_start, parse_date_strict
from beatbook.functions.predicates import has_district
from beatbook.operators.relational import (
    asc_nulls_last,
    count_by,
    argmax_label,
    desc_with_tiebreakers,
    scalar,
    group_share,
    sum_by,
    top_k,
    top_k_per_group,
    group_total,
    parse_and_drop_invalid,
)
from beatbook.operators.volume import filter_by_dates
from beatbook.schema import UNKNOWN_DISTRICT
from beatbook.sources.folders import checkpoint

GRADES = "ABCDE"

# Offense groups in the code list that can affect visitors.
VISITOR_OFFENSES = ("violent", "property")


def district_counts(
    incidents: DataFrame, unknown: str | None = UNKNOWN_DISTRICT
) -> DataFrame:
    """Count incidents per district, sorted by descending count.

    Null districts and the placeholder ``unknown`` are excluded; ``unknown=None`` keeps both.
    """
    if unknown is not None:
        incidents = incidents.filter(has_district(unknown))
    return count_by(incidents, "district").orderBy(
        *desc_with_tiebreakers("incidents", "district")
    )


def busiest_districts(incidents: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` known districts with the most incidents."""
    return district_counts(incidents).limit(k)


def district_hour_profile(
    incidents: DataFrame,
    districts: Sequence[str] | None = None,
    dates: Sequence[str] | None = None,
    busiest: int = 3,
) -> DataFrame:
    """Count incidents per district, hour and category, optionally filtered to ``dates``.

    ``districts`` defaults to the top ``busiest`` districts by incident count across all dates.
    """
    profile = _build_hour_profile(incidents, districts, dates, busiest)
    return profile.orderBy(*asc_nulls_last("district", "hour", "category"))


def top_categories_by_hour(
    incidents: DataFrame,
    districts: Sequence[str] | None = None,
    k: int = 5,
    busiest: int = 3,
) -> DataFrame:
    """Return the top ``k`` categories per hour in ``districts``, or in the ``busiest`` ones."""
    return leading_categories(
        _build_hour_profile(incidents, districts, None, busiest), k
    )


def district_top_categories(
    incidents: DataFrame, district: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` categories per hour for a single district."""
    return top_categories_by_hour(incidents, [district], k)


def leading_categories(profile: DataFrame, k: int = 5) -> DataFrame:
    """Rank categories by incident count and keep the top ``k`` per district and hour."""
    return top_k_per_group(profile, k, ["district", "hour"], "incidents", "category")


def district_hour_comparison(reports: DataFrame) -> DataFrame:
    """Compute each district-hour's share of the district and hour totals, and its rank in the hour.

    Rows with invalid times are dropped. Districts with equal counts share a rank.
    """
    with_hour = parse_and_drop_invalid(
        reports.filter(has_district()), hour_num=parse_hour()
    )
    counts = count_by(with_hour, "district", "hour_num")
    rank_window = Window.partitionBy("hour_num").orderBy(desc("incidents"))
    return counts.withColumns(
        {
            "share_of_district": group_share("district"),
            "share_of_hour": group_share("hour_num"),
            "rank": rank().over(rank_window),
        }
    )


def district_category_lift(reports: DataFrame) -> DataFrame:
    """Compute each category's lift per district relative to the citywide category distribution."""
    valid_reports = reports.filter(has_district() & col("category").isNotNull())
    counts = count_by(valid_reports, "district", "category")
    city_share = group_total("category") / scalar(counts, F.sum("incidents"))
    with_expected = counts.withColumn("expected", group_total("district") * city_share)
    return with_expected.withColumn("lift", expr("incidents / expected"))


def district_safety_grades(reports: DataFrame, districts: DataFrame) -> DataFrame:
    """Grade populated districts each year by incidents per capita; A is the safest quintile."""
    year = F.year(parse_date_strict()).alias("year_num")
    counts = checkpoint(count_by(reports, year, "district"))
    # There are at most 9,999 distinct years, so the collected set is small for any input size.
    years = scalar(counts, collect_set("year_num"))
    rates = (
        districts.filter("residents > 0")
        .withColumn("years", years)
        .select(explode("years").alias("year_num"), "district", "residents")
        .join(counts, ["year_num", "district"], "left")
        .fillna({"incidents": 0})
        .withColumn("per_1000", expr("1000 * incidents / residents"))
    )
    by_year = Window.partitionBy("year_num")
    ranked = rates.withColumns(
        {
            "rank": rank().over(by_year.orderBy("per_1000")),
            "graded": count("*").over(by_year),
        }
    )
    grade_index = expr(f"int({len(GRADES)} * (rank - 1) div graded)")
    grade = get(lit(list(GRADES)), grade_index).alias("grade")
    return ranked.select("year_num", "district", "incidents", "per_1000", "rank", grade)


def visitor_advisory(
    reports: DataFrame,
    districts: DataFrame,
    code_list: DataFrame,
    offense_groups: Sequence[str] = VISITOR_OFFENSES,
    period_hours: int = 3,
) -> DataFrame:
    """Score the risk to visitors for each listed district and time of day.

    Times are bucketed into periods of ``period_hours``. ``harm`` is the total severity of incidents
    in ``offense_groups``, with null severity treated as 1. ``relative_harm`` is its ratio to the
    district's average per period, and ``main_threat`` is the category with the highest harm.
    """
    group_keys = ["district", "start_hour"]
    with_period = parse_and_drop_invalid(reports, start_hour=shift_start(period_hours))
    offense_codes = code_list.filter(col("offense_group").isin(list(offense_groups)))
    return (
        count_by(with_period, *group_keys, "category")
        .join(districts.select("district"), "district")
        .join(offense_codes, "category")
        .withColumn("harm", expr("incidents * greatest(severity, 1)"))
        .groupBy(*group_keys)
        .agg(
            argmax_label("harm", "category").alias("main_threat"),
            F.sum("incidents").alias("incidents"),
            F.sum("harm").alias("harm"),
        )
        .withColumn(
            "relative_harm", group_share("district", measure="harm") * 24 / period_hours
        )
        .orderBy(*group_keys)
    )


def _build_hour_profile(
    incidents: DataFrame,
    districts: Sequence[str] | None,
    dates: Sequence[str] | None,
    busiest: int,
) -> DataFrame:
    keys = ("hour", "district", "category")
    predicate = (
        has_district() if districts is None else col("district").isin(list(districts))
    )
    incidents = incidents.filter(predicate)
    counts = count_by(
        incidents if dates is None else filter_by_dates(incidents, dates), *keys
    )
    if districts is not None:
        return counts
    # Deriving the totals from the counts reuses their shuffle, so the table is scanned once.
    totals = (
        sum_by(counts, "district") if dates is None else count_by(incidents, "district")
    )
    top_districts = top_k(totals, busiest, "incidents", "district").select("district")
    return counts.join(broadcast(top_districts), "district").select(*keys, "incidents")
