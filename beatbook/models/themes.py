"""Recurring themes in descriptions that cut across the official categories.

1. Descriptions are cut into words, and those that are common enough are kept.
2. Words that mostly stand next to each other, such as BUS and STOP, are joined into one theme.
   Stop words may be part of a theme, as in NO WITNESS, but aren't one by themselves.
3. A theme cuts across categories if no single category accounts for most of its reports. That
   leaves out words like HOTWIRED, which only restate a category.

Topic models such as LDA tend to rediscover the categories, since those explain most of the wording,
and their topics differ from run to run. These themes are exact counts that can be checked by hand.
"""

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    split,
    year,
)

from beatbook.functions.dates import parse_date_strict
from beatbook.functions.predicates import has_text
from beatbook.functions.text import normalize_text, words
from beatbook.operators.relational import count_by, argmax_label, scalar, sum_by
from beatbook.operators.skew import broadcast_if_small
from beatbook.sources.folders import checkpoint, scratch_table


def description_themes(
    reports: DataFrame,
    min_share: float = 0.005,
    max_category_share: float = 0.6,
    cohesion: float = 0.8,
    stop_words: Sequence[str] | None = None,
) -> DataFrame:
    """Each theme's reports and share of all described reports, for every year in which it occurs.

    Each ``report_id`` with a description counts once, for every theme whose words it holds in a
    row. One without a valid date helps to find the themes, but counts in no year.

    :param min_share: the fraction of reports that must hold a word for it to be recurring.
    :param max_category_share: the largest fraction of a theme's reports that one category may have.
    :param cohesion: the fraction, above a half, of each of two words' uses that must be side by
        side for them to form a phrase.
    :param stop_words: words that make no theme alone; by default the usual English ones.
    """
    if cohesion <= 0.5:
        raise ValueError(
            "cohesion must be above 0.5, so that a word belongs to one phrase"
        )
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    texts = scratch_table(_distinct_texts(reports), "descriptions")
    stop_list = split(lit(" ".join(stop_words).upper()), " ")
    themes = (
        _extract_phrases(_find_frequent_words(texts, min_share), cohesion)
        .filter(size(array_except("phrase", stop_list)) > 0)
        .selectExpr("phrase[0] AS word", "phrase", "array_join(phrase, ' ') AS theme")
    )
    mentions = (
        texts.selectExpr("*", "posexplode(words) AS (place, word)")
        .join(broadcast_if_small(themes), "word")
        .filter("slice(words, place + 1, size(phrase)) = phrase")
        .select("id", "theme", "year_num", "category", "reports")
        .distinct()
    )
    counts = checkpoint(
        sum_by(mentions, "theme", "year_num", "category", measure="reports")
    )
    spread = _category_spread(counts).filter(
        col("top_category_share") <= max_category_share
    )
    years = sum_by(texts, "year_num", measure="reports").toDF("year_num", "described")
    return (
        sum_by(counts, "theme", "year_num", measure="reports")
        .join(spread, "theme")
        .join(years, "year_num")
        .withColumn("share_of_year", expr("reports / described"))
        .select("theme", "year_num", "reports", "share_of_year", *spread.columns[1:])
        .orderBy("theme", "year_num")
    )


def _distinct_texts(reports: DataFrame) -> DataFrame:
    """The ``words`` of each description once per year and category, with an ``id`` and a count."""
    described = (
        reports.filter(has_text("descript"))
        .withColumn("year_num", year(parse_date_strict()))
        .select(
            "report_id",
            "year_num",
            "category",
            normalize_text("descript").alias("text"),
        )
        .distinct()
    )
    return (
        count_by(described, "year_num", "category", "text", name="reports")
        .withColumns({"words": words("text"), "id": monotonically_increasing_id()})
        .drop("text")
    )


def _category_spread(counts: DataFrame) -> DataFrame:
    """Over how many categories each theme is spread, and how much of it the largest one has."""
    return (
        sum_by(
            counts.filter("category IS NOT NULL"),
            "theme",
            "category",
            measure="reports",
        )
        .groupBy("theme")
        .agg(
            count("*").alias("categories"),
            argmax_label("reports", "category").alias("top_category"),
            expr("max(reports) / sum(reports) AS top_category_share"),
        )
    )


def _find_frequent_words(texts: DataFrame, min_share: float) -> DataFrame:
    """Each common ``word``, its ``uses``, its commonest ``follower`` and how often that follows."""
    tokens = texts.selectExpr("reports", "words", "posexplode(words) AS (place, word)")
    pairs = sum_by(
        tokens, "word", expr("get(words, place + 1) AS follower"), measure="reports"
    )
    holders = texts.selectExpr(
        "reports AS holders", "explode(array_distinct(words)) AS word"
    )
    holders = sum_by(holders, "word", measure="holders")
    enough = greatest(min_share * scalar(texts, F.sum("reports")), lit(2))
    return checkpoint(
        pairs.unionByName(holders, allowMissingColumns=True)
        .groupBy("word")
        .agg(
            F.sum("holders").alias("holders"),
            F.sum("reports").alias("uses"),
            expr("max(struct(reports AS together, follower)) AS usual"),
        )
        .filter(col("holders") >= enough)
        .select("word", "uses", "usual.*")
    )


def _extract_phrases(recurring: DataFrame, cohesion: float) -> DataFrame:
    """Each ``phrase``: a whole chain of words that are tied to the next, or a word on its own."""
    tied = f"together >= {cohesion} * greatest(uses, follower_uses)"
    follower_uses = recurring.selectExpr("word AS follower", "uses AS follower_uses")
    links = checkpoint(
        recurring.join(follower_uses, "follower", "left").selectExpr(
            "word", "array(word) AS phrase", f"if({tied}, follower, NULL) AS follower"
        )
    )
    # A word has at most one link in and one out. Each pass doubles the length of the chains.
    followers = links.selectExpr("follower AS word")
    chains = links
    while (
        not chains.join(followers, "word", "left_anti")
        .filter("follower IS NOT NULL")
        .isEmpty()
    ):
        extended = chains.join(
            chains.toDF("follower", "rest", "next"), "follower", "left"
        )
        longer = "coalesce(concat(phrase, rest), phrase) AS phrase"
        chains = checkpoint(extended.selectExpr("word", longer, "next AS follower"))
    phrases = chains.join(followers, "word", "left_anti").select("phrase")
    # Words tied into a circle have no first one, and each stands for itself.
    circling = links.join(
        phrases.selectExpr("explode(phrase) AS word"), "word", "left_anti"
    )
    return phrases.union(circling.select("phrase"))
