"""Queries that run the streaming jobs over the full stored tables.

Each query replays its tables as a stream in three batches, stopping and restarting the job between
batches, and returns the final state of the job's output table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators.relational import count_by
from beatbook.plans.shared_sql import INCIDENTS_CTE, MERGED_CTE, RECORDS_CTE
from beatbook.schema import ZONE_FLAGS
from beatbook.sources.archive import split_by_arrival, unpack_archive
from beatbook.sources.folders import scratch_folder
from beatbook.sources.tables import load_reports, load_table
from beatbook.streaming import counts, episodes, intake, surges
from beatbook.streaming.feeds import NUM_DELIVERIES, replay

_CHANGE = ("update_id", "report_id", "change_kind", "changed_at")


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a watched export folder into a table and count its records per month and district."""
    work_dir = scratch_folder(spark, "watched-export")
    for batch in split_by_arrival(
        load_table(spark, data_dir, "export_files"), NUM_DELIVERIES
    ):
        unpack_archive(batch, work_dir.child("export"))
        job = intake.build_export_ingest_job(
            spark, work_dir.child("export"), work_dir.child("job")
        )
        job.catch_up()
    return count_by(job.read(), "year", "month", "district", name="records")


STREAM_EXPORT_INGEST_SQL = f"""
    WITH {RECORDS_CTE} SELECT year, month, district, count(*) AS records FROM records GROUP BY ALL"""


def stream_dedup_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream, emitting each report exactly once."""
    feed = load_reports(spark, data_dir).select(*intake.REPORT_COLUMNS)
    return replay(intake.dedup_reports, feed)


STREAM_DEDUP_REPORTS_SQL = """
    SELECT DISTINCT report_id, case_no, category, date_text, time_text, district, resolution,
                    filed_at
    FROM incident_reports"""


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain counts per district and event-time hour, updating them as late reports arrive."""
    feed = load_reports(spark, data_dir).select(
        "district", "date_text", "time_text", "filed_at"
    )
    return replay(counts.hourly_counts, feed)


STREAM_HOURLY_COUNTS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT district, date_trunc('hour', ts) AS hour_start, count(*) AS incidents,
           count(*) FILTER (filed_at > ts + INTERVAL 24 HOUR) AS filed_late
    FROM incidents WHERE ts IS NOT NULL GROUP BY ALL"""


def stream_patrol_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a streaming ranking of the top five categories per district and hour of the day."""
    feed = load_reports(spark, data_dir).select("district", "time_text", "category")
    return replay(counts.patrol_board, feed)


STREAM_PATROL_BOARD_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT district, hour, category, count(*) AS incidents,
           row_number() OVER (
               PARTITION BY district, hour ORDER BY count(*) DESC, category)::INT AS rank
    FROM incidents WHERE district <> 'NA' GROUP BY district, hour, category QUALIFY rank <= 5"""


def stream_zone_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming monthly counts per offense group for the downtown zone."""
    feed = load_reports(spark, data_dir).select(
        "category", "date_text", "resolution", *ZONE_FLAGS
    )
    code_list = load_table(spark, data_dir, "offense_categories")
    return replay(partial(counts.zone_trends, code_list=code_list), feed)


STREAM_ZONE_TRENDS_SQL = f"""
    WITH {INCIDENTS_CTE}
    SELECT year, month, offense_group, count(*) AS incidents, count(*) FILTER (arrested) AS arrests
    FROM incidents LEFT JOIN offense_categories USING (category) WHERE in_zone GROUP BY ALL"""


def stream_resolution_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain resolution shares as updates and deletes arrive out of order."""
    feed = load_table(spark, data_dir, "report_updates").select(
        *_CHANGE, "category", "resolution"
    )
    build_job = partial(counts.resolution_shares, reports=load_reports(spark, data_dir))
    return replay(build_job, feed)


STREAM_RESOLUTION_SHARES_SQL = f"""
    WITH {MERGED_CTE}
    SELECT *, incidents / category_total AS share
    FROM (SELECT category, resolution, count(*) AS incidents FROM merged GROUP BY ALL)
    LEFT JOIN (SELECT category, count(*) AS category_total FROM merged GROUP BY ALL)
    USING (category)"""


def stream_surge_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit alerts when filings for a district and category at least double day over day."""
    feed = load_reports(spark, data_dir).select("district", "category", "filed_at")
    return replay(surges.surge_alerts, feed)


STREAM_SURGE_ALERTS_SQL = """
    WITH windows AS (
        SELECT district, category, window_start, count(*) AS incidents
        FROM (SELECT district, category,
                     time_bucket(INTERVAL 6 HOUR, filed_at) - to_hours(unnest([0, 6, 12, 18]))
                         AS window_start
              FROM incident_reports WHERE district <> 'NA' AND category IS NOT NULL)
        GROUP BY ALL)
    SELECT w.*, coalesce(p.incidents, 0) AS previous_incidents
    FROM windows w LEFT JOIN windows p ON p.district = w.district AND p.category = w.category
                                      AND p.window_start = w.window_start - INTERVAL 24 HOUR
    WHERE w.incidents >= 3 AND w.incidents >= 2 * previous_incidents"""


def stream_address_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize repeat reports per address into episodes with a maximum gap of 24 hours."""
    feed = load_reports(spark, data_dir).select("address", "filed_at")
    return replay(episodes.address_episodes, feed)


STREAM_ADDRESS_EPISODES_SQL = """
    WITH gaps AS (
        SELECT address, filed_at,
               filed_at > lag(filed_at) OVER (PARTITION BY address ORDER BY filed_at)
                          + INTERVAL 24 HOUR AS opens
        FROM incident_reports WHERE address <> '')
    SELECT address, min(filed_at) AS first_filed_at, max(filed_at) AS last_filed_at,
           count(*) AS incidents
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY address ORDER BY filed_at) AS episode
          FROM gaps)
    GROUP BY address, episode HAVING count(*) >= 2"""


def stream_arrest_followups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match unresolved reports to arrests within 30 days using a stream-stream join."""
    reports = load_reports(spark, data_dir)
    reports = reports.select("report_id", "category", "resolution", "filed_at")
    updates = load_table(spark, data_dir, "report_updates").select(
        *_CHANGE, "resolution"
    )
    return replay(intake.arrest_followups, reports, updates)


STREAM_ARREST_FOLLOWUPS_SQL = """
    SELECT update_id, report_id, r.category, u.resolution, filed_at, changed_at
    FROM (SELECT DISTINCT * FROM incident_reports) r
    JOIN (SELECT DISTINCT * FROM report_updates) u USING (report_id)
    WHERE r.resolution = 'NONE' AND change_kind <> 'delete'
      AND u.resolution IN ('ARREST, BOOKED', 'ARREST, CITED')
      AND changed_at BETWEEN filed_at AND filed_at + INTERVAL 720 HOUR"""
