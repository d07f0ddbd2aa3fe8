"""Publish plain Parquet outputs that each rerun replaces in full.

A run writes to a hidden staging directory, which is renamed on completion::

    destination/current/               tables from the last completed run
    destination/_superseded/000000/    previous runs, for the owner to expire
    destination/_unfinished/3f9c.../   an in-progress or aborted run

Readers ignore names that start with an underscore, so they never see two runs at once. Nothing is
deleted. A destination supports one writer at a time and requires atomic directory renames.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from beatbook.sources.folders import Folder

CURRENT = "current"
_SUPERSEDED = "_superseded"
_UNFINISHED = "_unfinished"


@contextmanager
def publishing(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a staging path and promote it to the current output if the block succeeds."""
    root_dir = Folder(spark, destination)
    run_id = uuid.uuid4().hex
    staging_dir = root_dir.subfolder(_UNFINISHED)
    superseded_dir = root_dir.subfolder(_SUPERSEDED)
    yield staging_dir.child(run_id)
    if CURRENT in root_dir.names():
        superseded_dir.create()
        next_index = max(map(int, superseded_dir.names()), default=-1) + 1
        root_dir.move(CURRENT, superseded_dir, f"{next_index:06d}")
    staging_dir.move(run_id, root_dir, CURRENT)


def get_published_path(spark: SparkSession, destination: str) -> str:
    """Return the last published output's path, even if a run failed between its two renames."""
    root_dir = Folder(spark, destination)
    if CURRENT in root_dir.names():
        return root_dir.child(CURRENT)
    if previous_runs := root_dir.subfolder(_SUPERSEDED).names():
        return root_dir.child(f"{_SUPERSEDED}/{previous_runs[-1]}")
    raise FileNotFoundError(f"{destination} holds no complete output")


def publish(rows: DataFrame, destination: str) -> DataFrame:
    """Replace the table at ``destination`` with ``rows`` and read the published table back."""
    spark = rows.sparkSession
    with publishing(spark, destination) as path:
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(
        get_published_path(spark, destination)
    )


def write_by_year(rows: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``year``.

    Rebalancing splits a large partition across tasks and writes a small one as a single file.
    """
    rows.hint("rebalance", "year").write.parquet(path, partitionBy="year")


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with the column order and types of ``schema``.

    The explicit schema keeps the ``year`` partition column as a string.
    """
    parsed_schema = StructType.fromDDL(schema)
    return spark.read.schema(parsed_schema).parquet(path).select(*parsed_schema.names)
