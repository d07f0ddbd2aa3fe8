"""Versioned Parquet tables with atomic overwrites, appends and upserts.

Each write goes to its own directory and is committed by creating an empty marker file::

    table/commit=000000000-full-3f9c.../            full snapshot at version 0
    table/commit=000000001-delta-a71e.../           rows inserted or updated in version 1
    table/commit=000000032-merged-04b2.../          all deltas since the last snapshot, compacted
    table/_commits/0000000/000000000-full-3f9c...   commit markers, 100 versions per directory

An incomplete write has no marker and is never read. Files are never overwritten or deleted;
:meth:`VersionedTable.superseded` lists the directories that the table's owner may expire. A table
supports one writer at a time.
"""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from beatbook.operators.relational import join_null_safe
from beatbook.sources.folders import Folder

_FULL, _DELTA, _MERGED = "full", "delta", "merged"
_VERSIONS_PER_MARKER_FOLDER = 100

# Compaction rewrites the full table only once delta rows reach this fraction of the snapshot.
_REWRITE_THRESHOLD = 0.25


class _Commit(NamedTuple):
    version: int
    kind: str
    attempt: str

    @classmethod
    def parse(cls, marker: str) -> "_Commit":
        version, kind, attempt = marker.split("-")
        return cls(int(version), kind, attempt)

    @property
    def marker(self) -> str:
        return f"{self.version:09d}-{self.kind}-{self.attempt}"


@dataclass(frozen=True)
class VersionedTable:
    """A versioned Parquet table stored at ``path``.

    :param schema: the table schema, as a DDL string or ``StructType``.
    :param key: primary key columns. With a key, added rows are upserted; without one they are
        appended.
    :param partition_by: the partition column, which enables partition pruning.
    :param live: a SQL predicate. An added row that fails it is a tombstone that deletes its key.
    :param compact_after: the number of deltas that triggers compaction of a keyed table, which
        bounds the read cost.
    :param sort_by: the column to sort by within partitions, which enables row group skipping.
    """

    spark: SparkSession
    path: str
    schema: str | StructType
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    live: str = "true"
    compact_after: int = 32
    sort_by: str | None = None

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there are no commits."""
        return next((commit.version for commit in self._newest_first()), -1)

    def replace(
        self, df: DataFrame, version: int | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite the table with ``df``. Passing an existing ``version`` is a no-op.

        Disable ``rebalance`` to avoid a shuffle when the input partitions are evenly sized and
        each contains few distinct ``partition_by`` values.
        """
        self._write_once(df, version, _FULL, rebalance)

    def add(self, df: DataFrame, version: int | None = None) -> None:
        """Append or upsert ``df``, which must have at most one row per key.

        Passing an existing ``version`` leaves the data unchanged.
        """
        self._write_once(df, version, _DELTA)
        if self.key:
            self._compact_if_due()

    def read(
        self,
        version: int | None = None,
        among: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``among`` holds some or all key columns and filters the table with a semi join. ``where``
        must be a monotonic predicate: once true for a key, it stays true for later versions of
        that key. Both are applied before deduplication, so only matching rows are merged.
        """

        def scan_filtered(commits: list[_Commit]) -> DataFrame:
            df = (
                self._scan(commits)
                if where is None
                else self._scan(commits).filter(where)
            )
            if among is None:
                return df
            return df.join(among, among.columns, "left_semi").select(*df.columns)

        snapshot, deltas = self._parts(version)
        if not self.key or not deltas:
            return scan_filtered(snapshot + deltas).drop("commit").filter(self.live)
        changes_df = scan_filtered(deltas)
        latest_df = self._latest(changes_df, len(deltas))
        if snapshot:
            unchanged_df = join_null_safe(
                scan_filtered(snapshot),
                changes_df.select(*self.key),
                self.key,
                "left_anti",
            )
            latest_df = unchanged_df.drop("commit").unionByName(latest_df)
        return latest_df.filter(self.live)

    def added_since(self, version: int, until: int | None = None) -> DataFrame:
        """Return rows written by :meth:`add` after ``version``; if keyed, the latest per key."""
        commits = takewhile(
            lambda commit: commit.version > version, self._newest_first(until)
        )
        deltas = [commit for commit in commits if commit.kind == _DELTA]
        return self._latest(self._scan(deltas), len(deltas))

    def superseded(self) -> list[str]:
        """List directories the latest version doesn't need: older versions and aborted writes."""
        latest_version = self.version
        snapshot, deltas = self._parts(latest_version)
        dir_names = (
            name for name in self._folder.names() if name.startswith("commit=")
        )
        all_commits = {
            _Commit.parse(name.removeprefix("commit=")) for name in dir_names
        }
        unused = sorted(all_commits - {*snapshot, *deltas})
        return [
            self._path_of(commit)
            for commit in unused
            if commit.version <= latest_version
        ]

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def _path_of(self, commit: _Commit) -> str:
        return self._folder.child(f"commit={commit.marker}")

    def _newest_first(self, until: int | None = None) -> Iterator[_Commit]:
        """Yield commits up to version ``until``, newest first, listing older markers lazily."""
        markers_dir = self._folder.subfolder("_commits")
        for group in reversed(markers_dir.names()):
            commits = map(_Commit.parse, reversed(markers_dir.subfolder(group).names()))
            yield from (
                commit for commit in commits if until is None or commit.version <= until
            )

    def _parts(self, version: int | None = None) -> tuple[list[_Commit], list[_Commit]]:
        """Return the latest snapshot as of ``version``, if any, and the deltas to apply to it."""
        deltas = []
        for commit in self._newest_first(version):
            if commit.kind == _FULL:
                return [commit], deltas
            if not deltas or deltas[-1].kind != _MERGED:
                deltas.append(commit)
        return [], deltas

    def _compact_if_due(self) -> None:
        snapshot, deltas = self._parts()
        if len(deltas) >= self.compact_after:
            changes_df = self._scan(deltas)
            if changes_df.count() < _REWRITE_THRESHOLD * self._scan(snapshot).count():
                self._write(
                    self._latest(changes_df, len(deltas)), self.version, _MERGED
                )
            else:
                self._write(self.read(), self.version, _FULL)

    def _write_once(
        self, df: DataFrame, version: int | None, kind: str, rebalance: bool = True
    ) -> None:
        latest_version = self.version
        if version is None:
            self._write(df, latest_version + 1, kind, rebalance)
        elif version > latest_version:
            self._write(df, version, kind, rebalance)

    def _write(
        self, df: DataFrame, version: int, kind: str, rebalance: bool = True
    ) -> None:
        commit = _Commit(version, kind, uuid.uuid4().hex)
        if self.partition_by:
            # Rebalancing splits a large partition across tasks and writes a small one as one file.
            df = df.hint("rebalance", self.partition_by) if rebalance else df
            df = df.sortWithinPartitions(
                self.partition_by, *filter(None, [self.sort_by])
            )
        df.write.parquet(self._path_of(commit), partitionBy=self.partition_by)
        group = version // _VERSIONS_PER_MARKER_FOLDER
        self._folder.touch(f"_commits/{group:07d}/{commit.marker}")

    def _scan(self, commits: list[_Commit]) -> DataFrame:
        """Read the rows of ``commits``, with a ``commit`` column that sorts in version order."""
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        schema = StructType(list(schema.fields)).add("commit", "string")
        reader = self.spark.read.schema(schema)
        if commits:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*map(self._path_of, commits)).select(*schema.names)

    def _latest(self, df: DataFrame, num_commits: int) -> DataFrame:
        if self.key and num_commits > 1:
            # Each delta has at most one row per key, so the window partitions stay small.
            row_num = row_number().over(
                Window.partitionBy(*self.key).orderBy(desc("commit"))
            )
            df = df.withColumn("_age", row_num).filter("_age = 1").drop("_age")
        return df.drop("commit")
