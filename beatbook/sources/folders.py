"""Hadoop file system utilities and scratch storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from beatbook.session import default_settings

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

# Lets Spark delete a query's shuffle files when it ends instead of waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Maximum number of files per micro-batch when processing a file stream's backlog.
FILES_PER_BATCH = 10_000

Materializer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Folder:
    """A local, HDFS or object store directory, accessed via the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        fs, path = self._resolve(self.path)
        return fs.makeQualified(path).toString()

    def child(self, name: str) -> str:
        """Return the path of the child entry ``name``."""
        return f"{self.path.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> "Folder":
        """Return the subdirectory ``name`` as a :class:`Folder`."""
        return Folder(self.spark, self.child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        fs, path = self._resolve(self.path)
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def create(self) -> None:
        """Create the directory and any missing parents."""
        fs, path = self._resolve(self.path)
        fs.mkdirs(path)

    def touch(self, name: str) -> None:
        """Create an empty file, failing if it already exists."""
        fs, path = self._resolve(self.child(name))
        fs.create(path, False).close()

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move an entry to another directory on the same file system."""
        fs, source_path = self._resolve(self.child(name))
        _, target_path = self._resolve(target.child(new_name or name))
        if not fs.rename(source_path, target_path):
            raise OSError(f"could not move {self.child(name)} to {target.path}")

    def _resolve(self, path: str):
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )


def head_reader(spark: SparkSession, num_bytes: int) -> Callable[[str], bytes]:
    """Return a function that reads a URI's first ``num_bytes``, decompressed by Spark's codecs."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    as_uri = jvm.java.net.URI
    as_path = jvm.org.apache.hadoop.fs.Path
    open_file = (
        jvm.org.apache.spark.sql.execution.datasources.CodecStreams.createInputStream
    )

    def read_head(uri: str) -> bytes:
        with closing(open_file(hadoop_conf, as_path(as_uri(uri)))) as stream:
            return stream.readNBytes(num_bytes)

    return read_head


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int = FILES_PER_BATCH
) -> DataStreamReader:
    """Create a recursive file stream reader that accepts files of any modification time.

    By default, Spark ignores files that are more than a week older than the newest one.
    """
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch,
        maxFileAge="36500d",
        recursiveFileLookup=True,
    )


def get_shared_root(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. On a cluster a temporary folder of one machine
    would be invisible to the others, so its absence is an error.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF_KEY, None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="beatbook-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Return a uniquely named scratch directory in shared storage."""
    return Folder(spark, f"{get_shared_root(spark)}/{label}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_root(frame.sparkSession)
    return frame.checkpoint()


def scratch_table(frame: DataFrame, label: str) -> DataFrame:
    """Like :func:`checkpoint`, but use Parquet for column pruning and accurate size statistics."""
    return write_table(frame, scratch_folder(frame.sparkSession, label).path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that materializes temporary tables, like :func:`scratch_table`.

    The tables are written to a new directory that is deleted on exit. Any result needed after the
    block must be written elsewhere first.
    """
    folder = scratch_folder(spark, label)
    folder.create()
    try:
        yield lambda frame: write_table(frame, folder.child(uuid.uuid4().hex))
    finally:
        fs, path = folder._resolve(folder.path)
        fs.delete(path, True)


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` to Parquet and read it back, cleaning up shuffle files no longer needed."""
    spark = frame.sparkSession
    with default_settings(spark, {_SHUFFLE_CLEANUP_CONF_KEY: "true"}):
        frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
