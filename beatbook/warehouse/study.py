"""End-to-end study job that reads a CSV export and writes a table for each of seven topics."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import districts, resolutions, volume, zones
from beatbook.operators.relational import count_by
from beatbook.schema import INCIDENT_COLUMNS, text_schema
from beatbook.sources.exports import column_names, naming_header_faults, read_records
from beatbook.sources.folders import workspace
from beatbook.sources.published import get_published_path, publishing, read_with_schema
from beatbook.sources.tables import with_study_keys


class Topic(NamedTuple):
    """An analysis, its grouping keys, and any output columns besides the keys and the count."""

    analysis: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    extra: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        return ", ".join([text_schema(*self.keys), "incidents bigint", *self.extra])


def _count_by_date_hour_category(incidents: DataFrame) -> DataFrame:
    return count_by(volume.filter_by_dates(incidents), "date_text", "hour", "category")


TOPICS = {
    "category": Topic(volume.category_counts, ("category",)),
    "district": Topic(districts.district_counts, ("district",)),
    "month": Topic(volume.monthly_counts, ("year", "month"), ("year_month string",)),
    "hour": Topic(_count_by_date_hour_category, ("date_text", "hour", "category")),
    "patrol": Topic(
        districts.top_categories_by_hour,
        ("district", "hour", "category"),
        ("rank int",),
    ),
    "resolution": Topic(
        resolutions.resolution_shares,
        ("category", "resolution"),
        ("category_total bigint", "share double"),
    ),
    "zone": Topic(zones.zone_year_category_counts, ("year", "category")),
}


def run_study(
    spark: SparkSession,
    source: str,
    destination: str,
    columns: Mapping[str, str] = INCIDENT_COLUMNS,
) -> dict[str, DataFrame]:
    """Write one table per topic under ``destination``, and read them back.

    Each run writes to its own directory, which is published once all tables are complete.
    Readers therefore always see tables from a single run, even if a run is interrupted.

    :raises MissingFieldError: if a file lacks one of ``columns``.
    """
    with (
        naming_header_faults(),
        workspace(spark, "study") as materialize,
        publishing(spark, destination) as run_path,
    ):
        # Parse the CSV once; each topic then reads only the columns it needs.
        records = read_records(spark, source, columns, required=column_names(columns))
        incidents = materialize(with_study_keys(records.drop("_origin")))

        def write_topic(name: str) -> None:
            TOPICS[name].analysis(incidents).write.parquet(f"{run_path}/{name}")

        with ThreadPoolExecutor(len(TOPICS)) as pool:
            futures = [
                pool.submit(inheritable_thread_target(spark)(write_topic), name)
                for name in TOPICS
            ]
        for future in futures:
            future.result()
    return read_study(spark, destination)


def read_study(spark: SparkSession, destination: str) -> dict[str, DataFrame]:
    """Read the tables of the last published run, keyed by topic."""
    run_path = get_published_path(spark, destination)
    return {
        name: read_with_schema(spark, f"{run_path}/{name}", TOPICS[name].schema)
        for name in TOPICS
    }


def union_topics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the tables as ``topic``, ``key1`` to ``key3`` (null if unused) and ``incidents``."""

    def align_schema(name: str) -> DataFrame:
        keys = zip((*TOPICS[name].keys, "NULL", "NULL"), ("key1", "key2", "key3"))
        key_exprs = (f"string({key}) AS {alias}" for key, alias in keys)
        return tables[name].selectExpr(f"'{name}' AS topic", *key_exprs, "incidents")

    return reduce(DataFrame.union, map(align_schema, tables))
