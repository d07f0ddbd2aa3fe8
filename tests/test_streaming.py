"""Tests for streaming jobs across micro-batches: late data, restarts, and batch replays."""

import os
import time
from datetime import datetime, timedelta
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from beatbook.schema import TABLE_SCHEMAS
from beatbook.streaming import counts, episodes, intake, surges
from beatbook.streaming.feeds import read_feed
from beatbook.streaming.job import CHECKPOINT_DIR
from tests import builders
from tests.builders import collect_tuples

# Midnight before daylight saving time starts in the session time zone.
START = datetime(2016, 3, 13)


def timestamp_at(hours: float, microseconds: int = 0) -> datetime:
    return START + timedelta(hours=hours, microseconds=microseconds)


class StreamingJobHarness:
    """Writes rows to a job's source directories, rebuilding and rerunning it after each write."""

    def __init__(self, spark, base_dir: Path, build_job, feeds=("incident_reports",)):
        self.spark = spark
        self.home = base_dir
        self.build = build_job
        self.feeds = feeds
        self.numbers = count()
        for feed in feeds:
            (base_dir / feed).mkdir()

    def job(self):
        streams = [
            read_feed(self.spark, str(self.home / feed), TABLE_SCHEMAS[feed])
            for feed in self.feeds
        ]
        return self.build(*streams, str(self.home / "job"))

    def place(self, rows: list[dict], feed: str | None = None, **defaults) -> None:
        feed = feed or self.feeds[0]
        table = builders.make_arrow_table(feed, [{**defaults, **row} for row in rows])
        staging_path = self.home / f"{next(self.numbers)}.parquet"
        pq.write_table(table, staging_path)
        staging_path.rename(self.home / feed / staging_path.name)

    def run(self) -> list[tuple]:
        job = self.job()
        job.catch_up()
        return sorted(collect_tuples(job.read()), key=str)

    def deliver(
        self, rows: list[dict], feed: str | None = None, **defaults
    ) -> list[tuple]:
        self.place(rows, feed, **defaults)
        return self.run()

    def repeat_last_batch(self) -> list[tuple]:
        """Replay the last batch, simulating a crash between sink write and checkpoint commit."""
        commit_log_dir = self.home / "job" / CHECKPOINT_DIR / "commits"
        last_batch_id = max(int(path.name) for path in commit_log_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commit_log_dir / name).unlink(missing_ok=True)
        return self.run()


@pytest.fixture
def rig(spark, tmp_path):
    return partial(StreamingJobHarness, spark, tmp_path)


def test_export_with_old_mtime_is_ingested_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "exports"
    source_dir.mkdir()
    for name, mtime in [
        ("A", time.time()),
        ("B", START.timestamp()),
        ("C", START.timestamp()),
    ]:
        (source_dir / name).write_text(f"{builders.HEADER}\n1,{name}")
        os.utime(source_dir / name, (mtime, mtime))
        job = intake.build_export_ingest_job(
            spark, str(source_dir), str(tmp_path / "job")
        )
        job.catch_up()
    assert sorted(row.category for row in job.read().collect()) == ["A", "B", "C"]


def test_dedup_drops_duplicates_and_keeps_new_reports_arriving_years_late(rig):
    harness = rig(partial(intake.dedup_reports, columns=["report_id"]))
    harness.deliver(
        [{"report_id": 1}] * 3 + [{"report_id": 2, "filed_at": timestamp_at(10**5)}],
        filed_at=START,
    )
    assert harness.deliver([{"report_id": 1}, {"report_id": 3}], filed_at=START) == [
        (1,),
        (2,),
        (3,),
    ]
    assert harness.repeat_last_batch() == [(1,), (2,), (3,)]


def test_late_report_updates_existing_hourly_count(rig):
    harness = rig(counts.hourly_counts)
    incident = {"date_text": "03/13/2016", "time_text": "02:30"}
    assert harness.deliver([incident], filed_at=timestamp_at(26.5)) == [
        (None, timestamp_at(2), 1, 0)
    ]
    assert harness.deliver([incident], filed_at=timestamp_at(26.5, 1)) == [
        (None, timestamp_at(2), 2, 1)
    ]
    assert harness.repeat_last_batch() == [(None, timestamp_at(2), 2, 1)]


def test_category_reenters_top_k_with_its_full_count(rig):
    harness = rig(partial(counts.patrol_board, k=1))
    defaults = {"district": "PARK", "time_text": "09:00"}
    assert harness.deliver([{"category": name} for name in "ABB"], **defaults) == [
        ("PARK", "09", "B", 2, 1)
    ]
    assert harness.deliver([{"category": "A"}] * 2, **defaults) == [
        ("PARK", "09", "A", 3, 1)
    ]
    assert harness.repeat_last_batch() == [("PARK", "09", "A", 3, 1)]


def test_running_job_processes_new_files_and_preserves_session_conf(spark, rig):
    harness = rig(counts.patrol_board)
    original_conf = spark.conf.getAll
    job = harness.job()
    query = job.start()
    try:
        for total in (1, 2):
            harness.place([{"district": "PARK"}])
            query.processAllAvailable()
            assert collect_tuples(job.read()) == [("PARK", None, None, total, 1)]
        assert any(
            "rocksdb" in name
            for name in query.lastProgress.stateOperators[0].customMetrics
        )
    finally:
        query.stop()
    assert spark.conf.getAll == original_conf


def test_stale_update_does_not_restore_deleted_report(spark, rig):
    reports_df = builders.reports(
        spark, [{}, {"resolution": "UNFOUNDED"}], category="A", resolution="NONE"
    )
    harness = rig(
        partial(counts.resolution_shares, reports=reports_df), ["report_updates"]
    )
    assert harness.run() == [("A", "NONE", 1, 2, 0.5), ("A", "UNFOUNDED", 1, 2, 0.5)]

    deletion = {"update_id": 1, "change_kind": "delete", "changed_at": timestamp_at(5)}
    stale_upsert = {
        "update_id": 2,
        "change_kind": "upsert",
        "changed_at": timestamp_at(4),
        "category": "A",
    }
    assert harness.deliver([deletion], report_id=2) == [("A", "NONE", 1, 1, 1.0)]
    assert harness.repeat_last_batch() == [("A", "NONE", 1, 1, 1.0)]
    assert harness.deliver([stale_upsert], report_id=2) == [("A", "NONE", 1, 1, 1.0)]


def test_late_reports_retract_surge_alert(rig):
    harness = rig(surges.surge_alerts)
    defaults = {"district": "PARK", "category": "A"}
    surge_rows = [
        {"filed_at": ts}
        for ts in (timestamp_at(0), timestamp_at(2.5), timestamp_at(24, -1))
    ]
    assert harness.deliver(surge_rows, **defaults) == [("PARK", "A", START, 3, 0)]
    assert harness.deliver([{"filed_at": timestamp_at(-24)}], **defaults) == [
        ("PARK", "A", START, 3, 1)
    ]
    assert harness.deliver([{"filed_at": timestamp_at(-24)}], **defaults) == []


def test_late_report_merges_two_episodes(rig):
    harness = rig(episodes.address_episodes)
    initial_rows = [
        {"filed_at": ts}
        for ts in (
            timestamp_at(0),
            timestamp_at(24),
            timestamp_at(72),
            timestamp_at(72),
            timestamp_at(96, 1),
        )
    ]
    assert harness.deliver(initial_rows, address="X") == [
        ("X", timestamp_at(0), timestamp_at(24), 2),
        ("X", timestamp_at(72), timestamp_at(72), 2),
    ]
    expected = [("X", timestamp_at(-24), timestamp_at(72), 6)]
    assert (
        harness.deliver(
            [{"filed_at": timestamp_at(48)}, {"filed_at": timestamp_at(-24)}],
            address="X",
        )
        == expected
    )
    assert harness.repeat_last_batch() == expected


def test_new_report_does_not_read_prior_year_episode_partitions(rig, tmp_path):
    harness = rig(episodes.address_episodes)
    years = range(2005, 2017)
    harness.deliver(
        [{"filed_at": START.replace(year=year)} for year in years], address="X"
    )
    data_files = tmp_path.glob("job/output/*/*/*.parquet")
    prior_year_files = {
        path: path.read_bytes()
        for path in data_files
        if path.parent.name != "last_year=2016"
    }
    for path in prior_year_files:
        path.write_bytes(b"unreadable")
    harness.place([{"filed_at": timestamp_at(1)}], address="X")
    harness.job().catch_up()
    for path, content in prior_year_files.items():
        path.write_bytes(content)
    assert len(prior_year_files) == 11 and harness.run() == [
        ("X", timestamp_at(0), timestamp_at(1), 2)
    ]


def test_late_report_updates_monthly_zone_counts(spark, rig):
    category_rows = [{"category": "A", "offense_group": "vice"}]
    categories_df = builders.make_dataframe(spark, "offense_categories", category_rows)
    harness = rig(partial(counts.zone_trends, code_list=categories_df))
    defaults = {"date_text": "03/01/2016", "zone_flag_a": "1", "category": "A"}
    harness.deliver([{}, {"category": "UNLISTED"}, {"zone_flag_a": "0"}], **defaults)
    result = harness.deliver([{"resolution": "ARREST, CITED"}], **defaults)
    assert result == [("2016", "03", "vice", 2, 1), ("2016", "03", None, 1, 0)]


def test_match_arrests_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    columns = (
        "id AS update_id",
        "7L AS report_id",
        "'CITED' AS resolution",
        "0 AS changed_at",
    )
    arrests_df = session.range(8000).selectExpr(*columns, "true AS waiting")
    reports_df = session.range(10).toDF("report_id").hint("merge")
    matched_df = intake.match_arrests(
        arrests_df, arrests_df.limit(10), reports_df, hot_rows=1000
    )
    partition_sizes = [
        size for _, size in matched_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 3000


def test_arrests_match_in_either_arrival_order_and_after_key_becomes_hot(rig):
    harness = rig(
        partial(intake.arrest_followups, hot_rows=4),
        ["incident_reports", "report_updates"],
    )
    arrest = {"report_id": 1, "change_kind": "upsert", "resolution": "ARREST, CITED"}

    def process_arrests(changed_at_by_id: dict[int, datetime]) -> list[int]:
        rows = [
            {"update_id": update_id, "changed_at": ts}
            for update_id, ts in changed_at_by_id.items()
        ]
        return [row[0] for row in harness.deliver(rows, "report_updates", **arrest)]

    assert (
        process_arrests(
            {
                1: timestamp_at(0, -1),
                2: timestamp_at(0),
                3: timestamp_at(720),
                4: timestamp_at(720, 1),
            }
        )
        == []
    )
    harness.place([{"report_id": 1, "resolution": "NONE", "filed_at": START}] * 2)
    assert process_arrests({2: timestamp_at(0), 5: timestamp_at(1)}) == [2, 3, 5]
    assert process_arrests(dict.fromkeys(range(60, 70), timestamp_at(2))) == [
        2,
        3,
        5,
        *range(60, 70),
    ]
    assert len(harness.repeat_last_batch()) == 13
