"""Queries that load the CSV export. Each first unpacks the archive of downloads into a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from beatbook.operators import reconcile
from beatbook.plans.shared_sql import INCIDENT_SELECT_LIST, RECORDS_CTE
from beatbook.schema import INCIDENT_FIELDS
from beatbook.sources.archive import archived_file_id, split_by_arrival, unpack_archive
from beatbook.sources.exports import read_incidents
from beatbook.sources.folders import scratch_folder
from beatbook.sources.tables import load_reports, load_table
from beatbook.sources.views import run_sql_on_export
from beatbook.warehouse import study, validation
from beatbook.warehouse.deliveries import IncrementalFileLoader
from beatbook.warehouse.ingest import ingest


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export as strings without dropping or modifying any records."""
    return read_incidents(spark, _prepare_export_folder(spark, data_dir))


CSV_SCAN_SQL = f"""
    WITH {RECORDS_CTE}
    SELECT report_id, category, descript, date_text, time_text, district, resolution,
           zone_flag_a, zone_flag_b
    FROM records"""


def sql_over_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per category and description by running SQL directly on the CSV files."""
    statement = """
        SELECT Category AS category, Descript AS descript, count(*) AS records,
               count_if(`Central Market/Tenderloin Boundary Polygon - Updated 2 2` = '1')
                   AS flagged,
               count(DISTINCT ReportId) AS report_ids
        FROM export GROUP BY 1, 2"""
    return run_sql_on_export(spark, statement, _prepare_export_folder(spark, data_dir))


SQL_OVER_RAW_EXPORT_SQL = f"""
    WITH {RECORDS_CTE}
    SELECT category, descript, count(*) AS records, count(*) FILTER (zone_flag_b = '1') AS flagged,
           count(DISTINCT report_id) AS report_ids
    FROM records GROUP BY ALL"""


def ingest_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into a Parquet table partitioned by year and read it back."""
    return ingest(
        spark,
        _prepare_export_folder(spark, data_dir),
        scratch_folder(spark, "incidents").path,
    )


INGEST_PARQUET_SQL = (
    f"WITH {RECORDS_CTE} SELECT {INCIDENT_SELECT_LIST}, year, month, hour FROM records"
)


def full_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the study end to end from the CSV export and union its seven result tables."""
    output_dir = scratch_folder(spark, "study").path
    return study.union_topics(
        study.run_study(spark, _prepare_export_folder(spark, data_dir), output_dir)
    )


FULL_REPORT_RUN_SQL = f"""
    WITH {RECORDS_CTE},
    busiest AS (
        SELECT district FROM records WHERE district <> 'NA'
        GROUP BY district ORDER BY count(*) DESC, district LIMIT 3)
    SELECT 'category' AS topic, category AS key1, NULL::VARCHAR AS key2, NULL::VARCHAR AS key3,
           count(*) AS incidents
    FROM records GROUP BY category
    UNION ALL SELECT 'district', district, NULL, NULL, count(*) FROM records
              WHERE district <> 'NA' GROUP BY district
    UNION ALL SELECT 'month', year, month, NULL, count(*) FROM records
              WHERE in_years GROUP BY year, month
    UNION ALL SELECT 'hour', date_text, hour, category, count(*) FROM records
              WHERE on_dates GROUP BY date_text, hour, category
    UNION ALL SELECT 'patrol', district, hour, category, count(*) AS n
              FROM records SEMI JOIN busiest USING (district) GROUP BY district, hour, category
              QUALIFY row_number() OVER (PARTITION BY district, hour ORDER BY n DESC, category) <= 5
    UNION ALL SELECT 'resolution', category, resolution, NULL, count(*) FROM records
              GROUP BY category, resolution
    UNION ALL SELECT 'zone', year, category, NULL, count(*) FROM records
              WHERE in_zone GROUP BY year, category"""


def ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export and return the validation status of each accepted or quarantined record."""
    output_dir = scratch_folder(spark, "validated").path
    load_result = validation.ingest_validated(
        spark, _prepare_export_folder(spark, data_dir), output_dir
    )
    return load_result.verdicts().select(archived_file_id(), "line_text", "verdict")


INGEST_VALIDATED_SQL = f"""
    WITH {RECORDS_CTE}
    SELECT file_id, line_text,
           CASE WHEN NOT well_formed THEN 'bad_shape' WHEN day IS NULL THEN 'bad_date'
                WHEN clock IS NULL THEN 'bad_time' WHEN category IS NULL THEN 'no_category'
                ELSE 'accepted' END AS verdict
    FROM records"""


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored records per file after ingesting two batches with one interrupted load.

    The first load stops after writing its records, so the next run must recover.
    """
    files = load_table(spark, data_dir, "export_files")
    work_dir = scratch_folder(spark, "deliveries")
    loader = IncrementalFileLoader(
        spark, work_dir.child("export"), work_dir.child("tables")
    )
    first_batch, second_batch = split_by_arrival(files, deliveries=2)

    unpack_archive(first_batch, loader.source)
    if interrupted_load := next(loader.pending(), None):
        loader.store(interrupted_load)
    loader.run()
    unpack_archive(second_batch, loader.source)
    loader.run()

    file_counts = loader.records_per_file().withColumn("file_id", archived_file_id())
    count_cols = (
        coalesce(name, lit(0)).alias(name) for name in ("records", "dated_records")
    )
    return files.join(file_counts, "file_id", "left").select(
        "file_id", "file_name", *count_cols
    )


INGEST_RESUME_SQL = f"""
    WITH {RECORDS_CTE}
    SELECT file_id, file_name, count(line_text) AS records, count(date_text) AS dated_records
    FROM export_files LEFT JOIN records USING (file_id) GROUP BY ALL"""


def export_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the export against stored reports to identify new reports and changed fields."""
    return reconcile.export_reconcile(
        csv_scan(spark, data_dir), load_reports(spark, data_dir)
    )


_DIFFERING_FIELDS = ", ".join(
    f"if(bool_or(d.{field} IS DISTINCT FROM nullif(s.{field}, '')), '{field}', NULL)"
    for field in INCIDENT_FIELDS
)

EXPORT_RECONCILE_SQL = f"""
    WITH {RECORDS_CTE}
    SELECT id AS report_id, n AS records,
           CASE WHEN NOT is_stored THEN 'new' WHEN differing = '' THEN 'same' ELSE 'changed' END
               AS status,
           if(is_stored, differing, NULL) AS changed_fields
    FROM (SELECT try_cast(d.report_id AS BIGINT) AS id, count(*) AS n,
                 count(s.report_id) > 0 AS is_stored,
                 concat_ws(',', {_DIFFERING_FIELDS}) AS differing
          FROM records d LEFT JOIN (SELECT DISTINCT * FROM incident_reports) s
                         ON s.report_id = try_cast(d.report_id AS BIGINT)
          WHERE regexp_full_match(d.report_id, '[0-9]{{1,18}}') GROUP BY id)"""


def _prepare_export_folder(spark: SparkSession, data_dir: str) -> str:
    export_dir = scratch_folder(spark, "export").path
    unpack_archive(load_table(spark, data_dir, "export_files"), export_dir)
    return export_dir
