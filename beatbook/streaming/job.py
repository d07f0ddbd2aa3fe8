"""A resumable streaming job, with builders for append, upsert and overwrite sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from beatbook.session import default_settings, get_parallelism
from beatbook.sources.versioned import VersionedTable

# Subdirectory of a job's folder where Spark stores offsets and state.
CHECKPOINT_DIR = "progress"

_STATE_PROVIDER_CONF_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_PROVIDER_CONF_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Unless this is capped, file listing launches one task per file in the backlog.
_LISTING_PARALLELISM_CONF_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# A query copies the session config on start and must not see another's partially reverted settings.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingJob:
    """A job that stores its checkpoint and output in ``folder`` and resumes from there.

    ``read`` returns the output as of the last completed micro-batch.
    """

    spark: SparkSession
    folder: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the job, passing keyword arguments to ``DataStreamWriter.trigger``.

        Defaults to RocksDB state with one partition per core, unless the session overrides this.
        Spark fixes both on the first start, so set ``spark.sql.shuffle.partitions`` beforehand.
        """
        writer = self.writer.option(
            "checkpointLocation", f"{self.folder}/{CHECKPOINT_DIR}"
        )
        with _START_LOCK:
            settings = {
                "spark.sql.shuffle.partitions": str(get_parallelism(self.spark))
            }
            if self.spark.conf.get(_STATE_PROVIDER_CONF_KEY, None) is None:
                settings |= _ROCKSDB_STATE_CONF
            with default_settings(self.spark, settings):
                return writer.trigger(
                    **trigger or {"processingTime": "0 seconds"}
                ).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        with default_settings(
            self.spark,
            {_LISTING_PARALLELISM_CONF_KEY: str(get_parallelism(self.spark))},
        ):
            query = self.start(availableNow=True)
            try:
                query.awaitTermination()
            finally:
                query.stop()


def build_append_job(
    stream: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> StreamingJob:
    """Build a job that appends to a Parquet table. Spark's file log ensures exactly-once output."""
    spark = stream.sparkSession
    path = f"{folder}/output"
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )

    def read_output() -> DataFrame:
        return spark.read.schema(stream.schema).parquet(path).select(stream.columns)

    return StreamingJob(spark, folder, writer, read_output)


def build_upsert_job(
    totals: DataFrame,
    folder: str,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> StreamingJob:
    """Build a job that upserts a streaming aggregate, writing only each batch's changed groups.

    ``transform`` is applied to the stored groups on read.
    """
    table = VersionedTable(
        totals.sparkSession, f"{folder}/output", totals.schema, key=tuple(key)
    )
    # The rows are totals, not increments, so replaying a batch after a restart is idempotent.
    writer = totals.writeStream.outputMode("update").foreachBatch(
        lambda df, _: table.add(df)
    )
    return StreamingJob(
        totals.sparkSession, folder, writer, lambda: transform(table.read())
    )


def build_overwrite_job(
    totals: DataFrame, folder: str, transform: Callable[[DataFrame], DataFrame]
) -> StreamingJob:
    """Build a job that rewrites a small aggregate in full every batch, applying ``transform``."""
    table = VersionedTable(
        totals.sparkSession, f"{folder}/output", transform(totals).schema
    )
    writer = totals.writeStream.outputMode("complete")
    writer = writer.foreachBatch(lambda df, _: table.replace(transform(df)))
    return StreamingJob(totals.sparkSession, folder, writer, table.read)
