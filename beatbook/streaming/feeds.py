"""Read feeds as file streams, and replay stored tables through a job to backfill its output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.types import StructType

from beatbook.sources.folders import (
    FILES_PER_BATCH,
    Folder,
    create_file_stream_reader,
    scratch_folder,
)
from beatbook.streaming.job import StreamingJob

NUM_DELIVERIES = 3


def read_feed(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``path``, using the given schema."""
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )


def replay(
    build_job: Callable[..., StreamingJob],
    *tables: DataFrame,
    deliveries: int = NUM_DELIVERIES,
) -> DataFrame:
    """Replay stored tables through a job in ``deliveries`` batches and return its final output.

    ``build_job`` is called with one stream per table, followed by the job's directory. Every row
    is assigned to a random delivery, so rows arrive out of order. The job is stopped after each
    delivery and restarted from its directory for the next.
    """
    root_dir = scratch_folder(tables[0].sparkSession, "replay")
    feeds = [
        _ReplayedFeed(rows, root_dir.subfolder(f"feed-{index}"), deliveries)
        for index, rows in enumerate(tables)
    ]
    for delivery_id in range(deliveries):
        job = build_job(
            *(feed.stream_after(delivery_id) for feed in feeds), root_dir.child("job")
        )
        job.catch_up()
    return job.read()


class _ReplayedFeed:
    """A table staged once as partitions that move one at a time into a stream's input directory."""

    def __init__(self, rows: DataFrame, folder: Folder, deliveries: int):
        self.schema = rows.schema
        self.waiting = folder.subfolder("waiting")
        self.arrived = folder.subfolder("arrived")
        with_delivery_df = rows.withColumn("delivery", floor(rand(0) * deliveries))
        with_delivery_df.write.parquet(self.waiting.path, partitionBy="delivery")
        self.arrived.create()

    def stream_after(self, delivery_id: int) -> DataFrame:
        """Move a delivery's partition, if any, into the input directory and return the stream."""
        partition_name = f"delivery={delivery_id}"
        if partition_name in self.waiting.names():
            self.waiting.move(partition_name, self.arrived)
        return read_feed(self.arrived.spark, self.arrived.path, self.schema)
