"""Exactly-once streaming jobs for new exports, new reports and follow-up arrests."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit, struct

from beatbook.functions.predicates import is_arrest, is_delete, is_unresolved
from beatbook.operators.skew import HotKeys, salted_join
from beatbook.schema import INCIDENT_COLUMNS, STUDY_KEYS, text_schema
from beatbook.sources.exports import column_names, parse_records, stream_lines
from beatbook.sources.folders import FILES_PER_BATCH, workspace
from beatbook.sources.tables import with_study_keys
from beatbook.sources.versioned import VersionedTable
from beatbook.streaming.job import StreamingJob, build_append_job
from beatbook.warehouse.current import report_pruning_predicate, report_bucket

REPORT_COLUMNS = (
    "report_id",
    "case_no",
    "category",
    "date_text",
    "time_text",
    "district",
    "resolution",
    "filed_at",
)

_ARREST_COLUMNS = ("update_id", "report_id", "resolution", "changed_at")
_PENDING_ARRESTS_SCHEMA = (
    "update_id bigint, report_id bigint, resolution string, changed_at timestamp_ntz, "
    "waiting boolean, bucket int"
)
_EMITTED_ARRESTS_SCHEMA = (
    "update_id bigint, report_id bigint, category string, resolution string, "
    "filed_at timestamp_ntz, changed_at timestamp_ntz"
)


def build_export_ingest_job(
    spark: SparkSession,
    source_dir: str,
    folder: str,
    columns: Mapping[str, str] = INCIDENT_COLUMNS,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingJob:
    """Build a job that appends new CSV files in ``source_dir`` to a table partitioned by year.

    Each file is parsed using its own header. The job fails if a header has none of ``columns``.
    """
    schema = text_schema(*column_names(columns), *STUDY_KEYS)
    table = VersionedTable(spark, f"{folder}/output", schema, partition_by="year")

    def append_batch(lines: DataFrame, batch_id: int) -> None:
        table.add(
            with_study_keys(parse_records(lines, columns).drop("_origin")), batch_id
        )

    writer = stream_lines(spark, source_dir, files_per_batch).writeStream.foreachBatch(
        append_batch
    )
    return StreamingJob(spark, folder, writer, table.read)


def dedup_reports(
    reports: DataFrame, folder: str, columns: Sequence[str] = REPORT_COLUMNS
) -> StreamingJob:
    """Build a job that appends each ``report_id`` once, no matter how late a duplicate arrives."""
    return build_append_job(
        deduplicate_stream(reports.select(*columns), "report_id"), folder
    )


def arrest_followups(
    reports: DataFrame,
    updates: DataFrame,
    folder: str,
    days: int = 30,
    hot_rows: int | None = None,
) -> StreamingJob:
    """Build a job that emits each arrest update within ``days`` days of an unresolved report once.

    Either side may arrive first. A stream-stream join would keep all updates for a report in one
    task's state. Instead, the state holds one row per report, fetched once per micro-batch however
    many updates reference it. Updates are joined per micro-batch, so a report can safely become a
    hot key at any time. Updates that arrive before their report are buffered in a table.
    """
    spark, key = reports.sparkSession, ("update_id",)
    output = VersionedTable(spark, f"{folder}/output", _EMITTED_ARRESTS_SCHEMA, key)
    buffer = VersionedTable(
        spark, f"{folder}/early", _PENDING_ARRESTS_SCHEMA, key, "bucket", live="waiting"
    )

    arrests = updates.filter(is_arrest() & ~is_delete()).select(*_ARREST_COLUMNS)
    report = struct("category", "filed_at", is_unresolved().alias("open")).alias(
        "report"
    )
    report_state = (
        reports.select("report_id", report)
        .unionByName(arrests.select("report_id"), allowMissingColumns=True)
        .groupBy("report_id")
        .agg(F.max("report").alias("report"))
    )
    in_window = (
        f"changed_at - report.filed_at BETWEEN INTERVAL 0 DAYS AND INTERVAL {days} DAYS"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with workspace(spark, "followups") as materialize:
            batch = materialize(batch)
            batch_reports = batch.filter("update_id IS NULL").select(
                "report_id", "report"
            )
            pending_arrests = buffer.read(
                batch_id - 1, where=report_pruning_predicate(batch_reports)
            )
            new_arrests = batch.filter("update_id IS NOT NULL")
            joined = materialize(
                match_arrests(new_arrests, pending_arrests, batch_reports, hot_rows)
            )

            matches = joined.filter(f"report.open AND {in_window}")
            output.add(
                matches.select(*_ARREST_COLUMNS, "report.category", "report.filed_at"),
                batch_id,
            )
            changed = joined.filter("waiting = (report IS NOT NULL)")
            toggled_waiting = expr("NOT waiting AS waiting")
            buffer.add(
                changed.select(*_ARREST_COLUMNS, toggled_waiting, report_bucket()),
                batch_id,
            )

    stream = report_state.unionByName(arrests, allowMissingColumns=True)
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamingJob(spark, folder, writer, output.read)


def match_arrests(
    new_arrests: DataFrame,
    pending_arrests: DataFrame,
    reports: DataFrame,
    hot_rows: int | None = None,
) -> DataFrame:
    """Join distinct arrests to reports on ``report_id``, flagging pending ones as ``waiting``."""
    arrests = new_arrests.select(*_ARREST_COLUMNS, lit(False).alias("waiting"))
    arrests = arrests.union(pending_arrests.select(*arrests.columns))
    deduplicated = arrests.groupBy(*_ARREST_COLUMNS).agg(
        bool_or("waiting").alias("waiting")
    )
    hot_keys = HotKeys.find(arrests, "report_id", hot_rows=hot_rows)
    return salted_join(
        deduplicated, reports, ["report_id"], hot_keys, spread_by="update_id"
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each value of the integer ``key``. The state holds only the keys.

    Spark's streaming deduplication shuffles every duplicate to the task that owns its key.
    Deduplicating within each Arrow batch first prevents a hot key from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])
