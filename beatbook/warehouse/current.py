"""The current state of each report and aggregate counts, maintained from the change feed."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    lit,
    rank,
    row_number,
    struct,
)

from beatbook.functions.predicates import is_delete
from beatbook.operators.relational import (
    count_by,
    join_null_safe,
    create_small_dataframe,
    sum_by,
)
from beatbook.operators.skew import ROWS_PER_TASK, HotKeys
from beatbook.schema import INCIDENT_FIELDS, text_schema
from beatbook.sources.versioned import VersionedTable

_CHANGE_METADATA_SCHEMA = (
    "changed_at timestamp_ntz, last_update_id bigint, deleted boolean"
)

# Bucket by ranges of 65,536 ids so that recent reports, which change most, span few partitions.
_BUCKET_SHIFT = 16
_NUM_BUCKETS = 256


def report_bucket() -> Column:
    """Return the ``bucket`` partition column, derived from ``report_id``."""
    return expr(
        f"int(pmod(shiftright(report_id, {_BUCKET_SHIFT}), {_NUM_BUCKETS})) AS bucket"
    )


def report_pruning_predicate(df: DataFrame) -> Column:
    """Build a predicate that prunes partitions and row groups without the reports in ``df``."""
    bounds = (collect_set(report_bucket()), F.min("report_id"), F.max("report_id"))
    buckets, min_id, max_id = df.agg(*bounds).first()
    return col("bucket").isin(buckets) & col("report_id").between(min_id, max_id)


def _repartition_by_bucket(df: DataFrame) -> DataFrame:
    """Shuffle reports into partitions of bounded size with few buckets each, and add ``_task``.

    Buckets are concatenated and split into equal row ranges, so small buckets share a task and
    large ones span several. Hashing the id to an offset within the bucket co-locates duplicates.
    """
    sizes = dict(count_by(df, "bucket").collect())
    if any(size > ROWS_PER_TASK for size in sizes.values()):
        # Deduplicate hot keys first, since duplicates of a single report could overload a task.
        hot_keys = HotKeys.find(df, "report_id")
        df = hot_keys.split(
            df, ordinary=lambda cold_df: cold_df, hot=lambda hot_df: hot_df.distinct()
        )

    *offsets, total_rows = accumulate(sizes.values(), initial=0)
    num_tasks = max(1, ceil(total_rows / ROWS_PER_TASK))
    task_size = max(1, ceil(total_rows / num_tasks))
    schema = "bucket int, _size bigint, _start bigint"
    ranges = create_small_dataframe(
        df.sparkSession, list(zip(sizes, sizes.values(), offsets)), schema
    )
    task_id = expr(
        f"int((_start + pmod(xxhash64(report_id), _size)) div {task_size}) AS _task"
    )
    joined = join_null_safe(df, broadcast(ranges), ["bucket"], "left")
    return joined.select(*df.columns, task_id).repartitionById(num_tasks, "_task")


def _deduplicate_by_bucket(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop duplicate rows, reusing the shuffle and sort that the write already requires."""
    window = Window.partitionBy("bucket", "report_id", "_task").orderBy(*fields)
    is_first_copy = row_number().over(window) == rank().over(window)
    flagged = _repartition_by_bucket(df).withColumn("_first_copy", is_first_copy)
    return flagged.filter("_first_copy").select(*df.columns)


class ReportTable:
    """A table with one row per ``report_id``, holding ``fields`` as of the latest change.

    Changes are ordered by ``changed_at``, then ``update_id``, and any change supersedes the initial
    row. Deletes are kept as tombstones, so a late-arriving older update can't restore a deleted
    report. Merges are therefore idempotent and can be applied in any order.

    A merge reads only the buckets of the affected reports and writes only the changed rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, fields: Sequence[str] = INCIDENT_FIELDS
    ):
        self.fields = tuple(fields)
        schema = f"report_id bigint, {_CHANGE_METADATA_SCHEMA}, {text_schema(*fields)}, bucket int"
        self.table = VersionedTable(
            spark,
            path,
            schema,
            key=("report_id",),
            partition_by="bucket",
            sort_by="report_id",
        )

    def start_from(self, reports: DataFrame) -> None:
        """Write the initial snapshot, unless the table already exists."""
        if self.table.version >= 0:
            return
        df = reports.select("report_id", *self.fields, report_bucket())
        df = _deduplicate_by_bucket(df, self.fields)
        null_metadata = (
            "cast(NULL AS timestamp_ntz) AS changed_at",
            "bigint(NULL) AS last_update_id",
        )
        df = df.selectExpr("*", *null_metadata, "false AS deleted")
        self.table.replace(df, version=0, rebalance=False)

    def merge(self, updates: DataFrame) -> None:
        """Merge a batch of the change feed. Readers see the previous version until it commits."""
        if self.table.version < 0:
            raise RuntimeError(
                f"{self.table.path} has no starting rows; call start_from first"
            )
        incoming = updates.select(
            "report_id",
            "changed_at",
            col("update_id").alias("last_update_id"),
            is_delete().alias("deleted"),
            *self.fields,
            lit(False).alias("applied"),
        )
        # Only previously updated rows can take precedence; Parquet statistics skip files with none.
        existing = self._stored(updates.select("report_id").distinct()).drop("bucket")
        applied = existing.filter("last_update_id IS NOT NULL").withColumn(
            "applied", lit(True)
        )
        latest = F.max(
            struct("changed_at", "last_update_id", "applied", "deleted", *self.fields)
        )
        merged = (
            incoming.unionByName(applied)
            .groupBy("report_id")
            .agg(latest.alias("winner"))
        )
        changes = merged.filter("NOT winner.applied").select("report_id", "winner.*")
        self.table.add(changes.drop("applied").select("*", report_bucket()))

    def read(self, version: int | None = None) -> DataFrame:
        """Return non-deleted reports with ``last_update_id``, which is null if never updated."""
        df = self.table.read(version).filter("NOT deleted")
        return df.select("report_id", *self.fields, "last_update_id")

    def changes_since(self, version: int, until: int | None = None) -> DataFrame:
        """Return changes after ``version``: pre-images with ``sign`` -1, post-images with 1."""
        after = self.table.added_since(version, until)
        before = self._stored(after.select("report_id"), version)
        images = before.withColumn("sign", lit(-1)).union(
            after.withColumn("sign", lit(1))
        )
        return images.filter("NOT deleted").select(*self.fields, "sign")

    def _stored(self, ids: DataFrame, version: int | None = None) -> DataFrame:
        return self.table.read(version, among=ids, where=report_pruning_predicate(ids))


class ReportCounts:
    """Materialized counts of a :class:`ReportTable` by string ``keys``, refreshed incrementally.

    The counts share the version number of the reports they reflect, so a refresh can resume after
    an interruption and is a no-op when nothing has changed.
    """

    def __init__(self, reports: ReportTable, path: str, keys: Mapping[str, Column]):
        self.reports = reports
        self.keys = keys
        schema = f"{text_schema(*keys)}, incidents bigint"
        self.table = VersionedTable(reports.table.spark, path, schema)

    def refresh(self) -> None:
        """Count all reports on the first run, and apply only the deltas on later runs."""
        counts_version = self.table.version
        reports_version = self.reports.table.version
        if counts_version == reports_version:
            return
        keys = [key.alias(name) for name, key in self.keys.items()]
        if counts_version < 0:
            counts = count_by(self.reports.read(reports_version), *keys)
        else:
            deltas = self.reports.changes_since(counts_version, reports_version).select(
                *keys, "sign"
            )
            counts = sum_by(self.table.read().union(deltas), *self.keys).filter(
                "incidents != 0"
            )
        self.table.replace(counts, reports_version)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the counts as of a report table version, defaulting to the last refresh."""
        return self.table.read(version)

    def compared_with(self, version: int) -> DataFrame:
        """Return ``incidents_before`` at ``version`` and ``incidents_after`` now; 0 if absent."""
        before = self.read(version).selectExpr(
            *self.keys, "incidents AS before", "0L AS after"
        )
        after = self.read().selectExpr(*self.keys, "0L AS before", "incidents AS after")
        sums = (F.sum(side).alias(f"incidents_{side}") for side in ("before", "after"))
        return before.union(after).groupBy(*self.keys).agg(*sums)
