"""Approximate aggregations using bounded-size sketches, and stratified sampling for manual audits.

Each task pre-aggregates its rows into sketches, so only the sketches are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    struct,
    trunc,
    xxhash64,
)

from beatbook.functions.dates import (
    epoch_minute,
    incident_minute,
    month_index,
    month_start,
    parse_date_strict,
)
from beatbook.functions.predicates import has_district, has_text
from beatbook.operators.relational import (
    count_by,
    join_null_safe,
    scalar,
    top_k_per_group,
    parse_and_drop_invalid,
)
from beatbook.session import get_parallelism
from beatbook.sources.folders import checkpoint

# 2 ** 14 HyperLogLog buckets: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14

DELAY_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def approx_distinct_cases(
    incidents: DataFrame, by: Sequence[str] = ("year", "district", "category")
) -> DataFrame:
    """Return the exact incident count and approximate distinct case count per group."""
    cases = hll_sketch_estimate(hll_sketch_agg("case_no", SKETCH_BITS))
    return incidents.groupBy(*by).agg(
        count("*").alias("incidents"), cases.alias("approx_cases")
    )


def monthly_address_sketches(reports: DataFrame) -> DataFrame:
    """Return the incident count and an HLL sketch of addresses per known district and month."""
    valid_reports = reports.filter(has_district() & has_text("address"))
    return (
        parse_and_drop_invalid(
            valid_reports, month_start=trunc(parse_date_strict(), "month")
        )
        .groupBy("district", "month_start")
        .agg(
            count("*").alias("incidents"),
            hll_sketch_agg("address", SKETCH_BITS).alias("addresses"),
        )
    )


def approx_address_reach(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Merge monthly sketches into trailing incident and distinct address counts per district."""
    target_month = month_start(month_index("month_start") + col("age"))
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(months - 1))))
        .groupBy("district", target_month.alias("month_start"))
        .agg(
            F.sum("incidents").alias("incidents"),
            hll_sketch_estimate(hll_union_agg("addresses")).alias("approx_addresses"),
            F.min("age").alias("age"),
        )
        .filter("age = 0")
        .drop("age")
    )


def approx_heavy_places(reports: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find heavy hitters: (address, category) pairs with at least ``min_share`` of the incidents.

    The first pass (Misra-Gries) keeps 1 / ``min_share`` counters and has no false negatives.
    The second pass counts each candidate and collapses all other pairs into one group, which gives
    exact counts without shuffling every pair.
    """
    pairs = reports.filter(has_text("address") & col("category").isNotNull()).select(
        struct("address", "category").alias("pair"),
        xxhash64("address", "category").alias("id"),
    )
    # Coalesce to one set of counters per core, not per file split, since a single task merges them.
    frequent = pairs.coalesce(get_parallelism(reports.sparkSession)).freqItems(
        ["id"], min_share
    )
    candidates = frequent.selectExpr("explode(id_freqItems) AS id", "true AS frequent")
    flagged = pairs.join(broadcast(candidates), "id", "left")
    counts = checkpoint(count_by(flagged, expr("if(frequent, pair, NULL) AS pair")))
    is_heavy_hitter = col("incidents") / scalar(counts, F.sum("incidents")) >= min_share
    return counts.filter(is_heavy_hitter & col("pair").isNotNull()).selectExpr(
        "pair.*", "incidents AS approx_incidents"
    )


def approx_filing_delay(
    reports: DataFrame,
    quantiles: Mapping[str, float] = DELAY_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of the incident-to-filing delay per category, in whole minutes."""
    delays = parse_and_drop_invalid(
        reports, delay=epoch_minute("filed_at") - incident_minute()
    )
    # Coalesce to one sketch per core, not per file split: one task merges a category's sketches.
    delays = delays.coalesce(get_parallelism(reports.sparkSession))
    estimates = percentile_approx(
        "delay", list(quantiles.values()), round(1 / rank_error)
    )
    stats = delays.groupBy("category").agg(
        count("*").alias("incidents"), estimates.alias("estimates")
    )
    quantile_exprs = (
        f"estimates[{index}] AS {name}" for index, name in enumerate(quantiles)
    )
    return stats.selectExpr("category", "incidents", *quantile_exprs)


def audit_sample(
    reports: DataFrame,
    sample_size: int = 20,
    strata: Sequence[str] = ("district", "category"),
    seed: int = 0,
) -> DataFrame:
    """Sample ``sample_size`` distinct reports per stratum; weights sum to the population size.

    Selects the reports with the largest hashes of ``seed`` and ``report_id``, so the sample is
    independent of row order. Each task emits only its local top rows per stratum.
    """
    population = reports.select("report_id", *strata).distinct()
    hashed = population.withColumn("lot", xxhash64(lit(seed), "report_id"))
    sampled = top_k_per_group(hashed, sample_size, strata, "lot", "report_id")
    stratum_sizes = count_by(population, *strata, name="stratum_reports")
    return join_null_safe(sampled, stratum_sizes, strata).selectExpr(
        "report_id",
        *strata,
        "stratum_reports",
        f"stratum_reports / least(stratum_reports, {sample_size}) AS weight",
    )
