"""Predict the official category of a report from its description."""

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from beatbook.functions.predicates import has_text
from beatbook.functions.text import normalize_text, words
from beatbook.operators.relational import count_by
from beatbook.session import get_parallelism
from beatbook.sources.folders import scratch_table

# Words are hashed, so the model has this many parameters per category and no vocabulary.
_NUM_HASHED_FEATURES = 2**15


@dataclass(frozen=True)
class CategoryModel:
    """A naive Bayes classifier over binary bag-of-words features of the full description."""

    bayes: NaiveBayesModel | None
    categories: list[str]

    @classmethod
    def train(cls, reports: DataFrame, smoothing: float = 0.01) -> "CategoryModel":
        """Train on reports whose category is on the code list, which bounds the model's size."""
        texts = scratch_table(
            count_by(_get_distinct_descriptions(reports), "category", "text"),
            "descriptions",
        )
        if texts.isEmpty():
            return cls(None, [])
        indexer = StringIndexer(
            inputCol="category", outputCol="label", stringOrderType="alphabetAsc"
        ).fit(texts)
        # Every task sends a dense vector per category, so use one task per core, not per file.
        examples = indexer.transform(texts).coalesce(
            get_parallelism(reports.sparkSession)
        )
        model = NaiveBayes(weightCol="incidents", smoothing=smoothing).fit(
            _with_features(examples)
        )
        return cls(model, indexer.labels)

    def predict(self, reports: DataFrame) -> DataFrame:
        """Return ``predicted_category`` per report with a description; null if untrained."""
        texts = _get_distinct_descriptions(reports)
        if self.bayes is None:
            predictions = texts.withColumn(
                "predicted_category", lit(None).cast("string")
            )
        else:
            label_decoder = IndexToString(
                inputCol="prediction",
                outputCol="predicted_category",
                labels=self.categories,
            )
            predictions = label_decoder.transform(
                self.bayes.transform(_with_features(texts))
            )
        return predictions.select("report_id", "category", "predicted_category")


def _get_distinct_descriptions(reports: DataFrame) -> DataFrame:
    text = normalize_text("descript").alias("text")
    return (
        reports.filter(has_text("descript"))
        .select("report_id", "category", text)
        .distinct()
    )


def _with_features(texts: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASHED_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    return hashing_tf.transform(texts.withColumn("words", words("text")))
