"""Predict an incident's probability of arrest from its category, district and hour."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from beatbook.functions.dates import parse_hour
from beatbook.functions.predicates import is_arrest
from beatbook.operators.relational import count_by
from beatbook.sources.folders import checkpoint

FEATURES = ("category", "district", "hour_of_day")

# Feature hashing bounds the model's size at any cardinality, and gives unseen values no effect.
_HASHED_FEATURES = 2**15


def train_arrest_model(reports: DataFrame, path: str, reg_param: float = 0.002) -> None:
    """Fit a logistic regression to the reports with a resolution, and save it at a new ``path``.

    Reports with the same features and outcome are aggregated into one weighted row, so the cost of
    an optimiser iteration is independent of the number of reports.
    """
    counts = count_by(
        _prepare_examples(reports).filter("arrested IS NOT NULL"), *FEATURES, "arrested"
    )
    # A pseudocount of 0.5 per class keeps the fit defined when one or both classes are absent.
    prior = reports.sparkSession.range(0, 2, numPartitions=1)
    prior = prior.selectExpr("id = 1 AS arrested", "0.5D AS incidents")
    weighted = counts.unionByName(prior, allowMissingColumns=True).hint("rebalance")
    labelled = weighted.withColumn("label", col("arrested").cast("double"))
    # Sort to fix the summation order, which makes the model reproducible across runs.
    examples = checkpoint(labelled.sortWithinPartitions(*FEATURES, "label"))

    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES, inputCols=list(FEATURES), outputCol="features"
    )
    regression = LogisticRegression(weightCol="incidents", regParam=reg_param, tol=1e-5)
    PipelineModel([hasher, regression.fit(hasher.transform(examples))]).save(path)


def score_arrests(reports: DataFrame, path: str) -> DataFrame:
    """Return each report's arrest ``probability`` from the saved model, and its actual outcome."""
    scored = PipelineModel.load(path).transform(_prepare_examples(reports))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return scored.select("report_id", "arrested", probability)


def _prepare_examples(reports: DataFrame) -> DataFrame:
    hour = parse_hour().cast("string").alias("hour_of_day")
    arrested = is_arrest().alias("arrested")
    examples = reports.select(
        "report_id", "category", "district", hour, arrested
    ).distinct()
    # Encode nulls as a separate value so that a missing feature gets its own coefficient.
    return examples.fillna("", FEATURES)
