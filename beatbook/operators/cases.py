"""Case-level aggregations. A case groups the reports of all offenses committed in one event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
)

from beatbook.functions.predicates import is_arrest
from beatbook.operators.relational import count_by, scalar, sum_by
from beatbook.operators.skew import HotKeys
from beatbook.sources.folders import checkpoint


def case_rollup(
    reports: DataFrame, code_list: DataFrame, hot_rows: int | None = None
) -> DataFrame:
    """Return one row per case with its most severe offense, counting each ``report_id`` once.

    The lead report has the highest severity in ``code_list``, with ties broken by smallest id;
    categories without a severity sort last. Non-skewed cases are shuffled once and aggregated
    within their partition. Hot cases are aggregated in stages across many tasks.
    """
    case_reports = reports.filter("case_no IS NOT NULL")
    arrested = coalesce(is_arrest(), lit(False)).alias("arrested")
    offenses = case_reports.join(code_list, "category", "left").select(
        "case_no", "report_id", "category", "severity", arrested, "filed_at"
    )
    hot_keys = HotKeys.find(case_reports, "case_no", hot_rows=hot_rows)
    return hot_keys.split(
        offenses, ordinary=lambda df: _roll_up(hot_keys.gather(df)), hot=_roll_up
    )


def category_pairs(reports: DataFrame) -> DataFrame:
    """Return co-occurrence counts and lift for pairs of categories that appear in the same case.

    Each case is reduced to its category set, whose size is bounded by the number of labels, and
    cases with the same set are counted together. Pairs are generated from the distinct sets, so
    their number scales with the result rather than with the number of reports or cases.
    """
    category_sets = (
        reports.filter("case_no IS NOT NULL AND category IS NOT NULL")
        .groupBy("case_no")
        .agg(sort_array(collect_set("category")).alias("mix"))
    )
    category_sets = checkpoint(count_by(category_sets, "mix", name="cases"))
    exploded = category_sets.selectExpr(
        "cases", "mix", "posexplode(mix) AS (place, category_a)"
    )
    pairs = exploded.withColumn(
        "category_b", expr("explode(slice(mix, place + 2, size(mix)))")
    )
    category_totals = sum_by(exploded, "category_a", measure="cases")
    lift = expr("double(cases) * all_cases / (double(cases_a) * cases_b) AS lift")
    return (
        sum_by(pairs, "category_a", "category_b", measure="cases")
        .join(category_totals.toDF("category_a", "cases_a"), "category_a")
        .join(category_totals.toDF("category_b", "cases_b"), "category_b")
        .withColumn("all_cases", scalar(category_sets, F.sum("cases")))
        .select("category_a", "category_b", "cases", "cases_a", "cases_b", lift)
    )


def _roll_up(offenses: DataFrame) -> DataFrame:
    shared_aggs = (
        bool_or("arrested").alias("arrested"),
        F.min("filed_at").alias("filed_at"),
    )
    severity_sort_key = expr(
        "struct(severity IS NULL, -bigint(severity), report_id, category)"
    )
    return (
        offenses.distinct()
        .groupBy("case_no", "category", "severity")
        .agg(
            count("*").alias("reports"),
            F.min("report_id").alias("report_id"),
            *shared_aggs,
        )
        .groupBy("case_no")
        .agg(
            F.sum("reports").alias("reports"),
            count("category").alias("categories"),
            F.min(severity_sort_key).alias("lead"),
            *shared_aggs,
        )
        .selectExpr(
            "case_no",
            "reports",
            "categories",
            "lead.report_id AS lead_report_id",
            "lead.category AS lead_category",
            "arrested",
            "filed_at AS first_filed_at",
        )
    )
