"""Incremental, exactly-once loading of export files."""

from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from beatbook.operators.relational import create_small_dataframe
from beatbook.schema import EXPORT_COLUMNS, text_schema
from beatbook.sources.exports import (
    column_names,
    list_files,
    naming_header_faults,
    read_records,
)
from beatbook.sources.versioned import VersionedTable

_FILES = "source_file string"


class IncrementalFileLoader:
    """Loads new files from the ``source`` directory into the ``records`` table in ``destination``.

    Files are identified by path. Each load commits its records, then logs its files in
    ``loaded_files`` under the same version. If it is interrupted in between, the next run finds
    ``records`` one version ahead and logs their source files, so nothing is lost or loaded twice.

    :param files_per_load: maximum number of files per load. A run performs as many loads as needed.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        destination: str,
        columns: Mapping[str, str] = EXPORT_COLUMNS,
        files_per_load: int = 50_000,
    ):
        self.spark = spark
        self.source = source
        self.columns = columns
        self.files_per_load = files_per_load
        schema = text_schema("source_file", *column_names(columns))
        self.records = VersionedTable(spark, f"{destination}/records", schema)
        self.loaded_files = VersionedTable(spark, f"{destination}/loaded_files", _FILES)

    def run(self) -> int:
        """Recover any interrupted load, then load all pending files and return their count."""
        logged_version = self.loaded_files.version
        if self.records.version > logged_version:
            self._note(
                self.records.added_since(logged_version)
                .select("source_file")
                .distinct()
            )
        num_loaded = 0
        for files in self.pending():
            self.store(files)
            self._note(
                create_small_dataframe(
                    self.spark, [(name,) for name in files], _FILES
                ).coalesce(1)
            )
            num_loaded += len(files)
        return num_loaded

    def pending(self) -> Iterator[Sequence[str]]:
        """Return the pending files, one batch per load, from a single directory listing.

        Zero-byte files have no records and are never listed.
        """
        source_files = list_files(self.spark, self.source)
        new_files = source_files.join(
            self.loaded_files.read(), "source_file", "left_anti"
        )
        # Spark already holds the full listing in memory, so these paths are safe to collect.
        return batched(
            sorted(new_files.toArrow()["source_file"].to_pylist()), self.files_per_load
        )

    def store(self, files: Sequence[str]) -> None:
        """Run the first phase of a load: append the records of ``files``, reading no other file."""
        with naming_header_faults():
            records = read_records(self.spark, files, self.columns)
            self.records.add(
                records.select("_origin.source_file", *column_names(self.columns))
            )

    def records_per_file(self) -> DataFrame:
        """Count ``records`` and ``dated_records`` (those with a date) per ``source_file``."""
        counts = (
            count("*").alias("records"),
            count("date_text").alias("dated_records"),
        )
        return self.records.read().groupBy("source_file").agg(*counts)

    def _note(self, files: DataFrame) -> None:
        self.loaded_files.add(files, self.records.version)
