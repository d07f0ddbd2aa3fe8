"""Run SQL queries against DataFrames and the raw export."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources.exports import read_raw


def run_sql(spark: SparkSession, text: str, /, **views: DataFrame) -> DataFrame:
    """Register each DataFrame as a temp view named after its keyword, then run the query ``text``.

    The views remain available to later statements. The result is lazy: chaining DataFrame
    operations or passing it to another call as a view still produces a single query plan.
    """
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)


def run_sql_on_export(spark: SparkSession, text: str, path: str) -> DataFrame:
    """Run the query ``text`` directly on the CSV files, exposed as the view ``export``.

    The view has every field under its header name. Quote names that contain spaces or special
    characters with backticks.
    """
    return run_sql(spark, text, export=read_raw(spark, path))
