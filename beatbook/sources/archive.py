"""Extract the download archive, a table with one complete CSV file per row, to a directory."""

import re
import uuid
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_extract

from beatbook.functions.dates import epoch_minute
from beatbook.operators.relational import split_into_batches
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import Folder

register_pickle_by_value(__name__)


def unpack_archive(files_df: DataFrame, path: str) -> None:
    """Write each row's ``content`` to its own file in the shared directory ``path``.

    The executors write files atomically, so a stream monitoring the directory never sees a
    partial file.

    Spark's text writer supports any file system. It names the file ``file_id=<id>/part-...`` and
    appends a newline, which does not add a record. On a mounted file system, tasks write
    ``<id>.csv`` directly, which is several times faster to write and to list.
    """
    folder = Folder(files_df.sparkSession, path)
    contents_df = files_df.select("file_id", "content")
    folder.create()
    local_match = re.fullmatch("file:/*(/.*)", folder.uri)
    if not local_match:
        contents_df.write.partitionBy("file_id").mode("append").text(path)
        return
    target_dir = Path(local_match[1])

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                _write_once(
                    target_dir / f"{file_id}.csv", content.as_buffer().to_pybytes()
                )
            yield batch.select(["file_id"])

    contents_df.mapInArrow(write_files, "file_id bigint").count()


def split_by_arrival(files_df: DataFrame, deliveries: int) -> list[DataFrame]:
    """Split files by ``fetched_at`` into ``deliveries`` batches of similar size, earliest first."""
    return split_into_batches(files_df, epoch_minute("fetched_at"), deliveries)


def archived_file_id(path_col: str = "source_file") -> Column:
    """Extract the ``file_id`` from the path of a file written by :func:`unpack_archive`."""
    file_id = regexp_extract(
        path_col, r"(?:/file_id=|/)(-?\d+)(?:/part-[^/]*|\.csv)\z", 1
    )
    return file_id.cast("bigint").alias("file_id")


def _write_once(path: Path, content: bytes) -> None:
    """Write a file atomically, unless a previous task attempt already wrote it."""
    if not path.exists():
        temp_path = path.with_name(f".{uuid.uuid4().hex}")
        temp_path.write_bytes(content)
        temp_path.rename(path)
    elif path.read_bytes() != content:
        raise FileExistsError(f"{path} holds something else")
