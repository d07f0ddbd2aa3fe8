"""Data quality queries that check and repair the stored reports."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.operators import quality
from beatbook.sources.folders import scratch_folder
from beatbook.sources.tables import load_reports, load_table
from beatbook.warehouse.repair import publish_repaired

_TEXT_COLUMNS = (
    "category descript date_text time_text district resolution zone_flag_a zone_flag_b "
    "occurred_on address"
).split()

_FOLDED = "translate(trim({}, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')"


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, empty and distinct counts and most frequent value of each text column."""
    return quality.column_profile(load_reports(spark, data_dir))


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""(WITH top AS (SELECT {name} AS text, count(*) AS n FROM incident_reports
                      WHERE {name} IS NOT NULL GROUP BY ALL ORDER BY n DESC, text LIMIT 1)
         SELECT '{name}' AS column_name, count(*) AS total_rows,
                count(*) - count({name}) AS null_rows, count(*) FILTER ({name} = '') AS empty_rows,
                count(DISTINCT {name}) AS distinct_values, max(length({name}))::INT AS max_length,
                (SELECT text FROM top) AS top_value, (SELECT n FROM top) AS top_rows
         FROM incident_reports)""" for name in _TEXT_COLUMNS
)


def double_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports entered under a different report ID."""
    return quality.double_entries(load_reports(spark, data_dir))


DOUBLE_ENTRIES_SQL = f"""
    SELECT report_id, case_no,
           first(report_id) OVER (alike ORDER BY filed_at, report_id) AS kept_report_id,
           count(*) OVER alike AS copies
    FROM (SELECT DISTINCT * FROM incident_reports WHERE case_no IS NOT NULL)
    WINDOW alike AS (PARTITION BY case_no, {", ".join(map(_FOLDED.format, quality.ENTRY_FIELDS))})
    QUALIFY report_id <> kept_report_id"""


def category_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each raw category value to the closest category in the lookup table."""
    offense_categories = load_table(spark, data_dir, "offense_categories")
    return quality.category_cleanup(load_reports(spark, data_dir), offense_categories)


# DuckDB computes edit distance in bytes, so first map each pair's non-ASCII characters to lowercase
# ASCII letters. These cannot collide with existing characters after normalization to uppercase.
CATEGORY_CLEANUP_SQL = rf"""
    WITH spellings AS (
        SELECT category AS raw_category, {_FOLDED.format("category")} AS spelt,
               count(*) AS incidents
        FROM incident_reports WHERE category IS NOT NULL GROUP BY ALL),
    listed AS (SELECT category, {_FOLDED.format("category")} AS label FROM offense_categories),
    distances AS (
        SELECT raw_category, category,
               regexp_replace(spelt || label, '[[:ascii:]]', '', 'g') AS wide,
               'abcdefghijklmnopqrstuvwxyz' AS spare,
               levenshtein(translate(spelt, wide, spare),
                           translate(label, wide, spare))::INT AS edit_distance
        FROM spellings JOIN listed ON length(label) BETWEEN length(spelt) - 2 AND length(spelt) + 2)
    SELECT raw_category, category, edit_distance, incidents
    FROM spellings LEFT JOIN (FROM distances WHERE edit_distance <= 2) USING (raw_category)
    QUALIFY row_number() OVER (PARTITION BY raw_category ORDER BY edit_distance, category) = 1"""


def repair_incident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean or quarantine each report, publish both tables and read back the results."""
    output_path = scratch_folder(spark, "repaired").path
    return publish_repaired(load_reports(spark, data_dir), output_path).outcomes()


_CLEANED = f"nullif({_FOLDED}, '')"

REPAIR_INCIDENT_TABLE_SQL = rf"""
    WITH tidied AS MATERIALIZED (
        SELECT *, {_CLEANED.format("address")} AS place, trim(date_text, ' ') AS d,
               trim(time_text, ' ') AS t, coalesce(abs(x_m::BIGINT) + abs(y_m::BIGINT) > 0, false)
                   AS located
        FROM (SELECT DISTINCT * FROM incident_reports)),
    usual AS (
        SELECT place, x_m AS usual_x, y_m AS usual_y FROM tidied WHERE located
        GROUP BY place, x_m, y_m
        QUALIFY row_number() OVER (PARTITION BY place ORDER BY count(*) DESC, x_m, y_m) = 1),
    parsed AS (
        SELECT *,
               CASE WHEN regexp_full_match(d, '\d\d?/\d\d?/\d{{4}}')
                        THEN try_strptime(d, '%m/%d/%Y')
                    WHEN regexp_full_match(d, '\d\d/\d\d/\d\d')
                        THEN try_strptime(d[:6] || '20' || d[7:], '%m/%d/%Y')
                    WHEN regexp_full_match(d, '\d{{4}}-\d\d-\d\d') THEN try_strptime(d, '%Y-%m-%d')
               END AS day,
               CASE WHEN regexp_full_match(t, '\d\d?:[0-5]\d|\d\d:[0-5]\d:[0-5]\d')
                        THEN lpad(t, 5, '0')
                    WHEN regexp_full_match(t, '\d\d[0-5]\d') THEN t[:2] || ':' || t[3:]
               END AS clock
        FROM tidied LEFT JOIN usual USING (place))
    SELECT * EXCLUDE (before),
           CASE WHEN date_text IS NULL THEN 'quarantined'
                WHEN before = to_json([category, district, resolution, date_text, time_text,
                                       x_m::VARCHAR, y_m::VARCHAR]) THEN 'unchanged'
                ELSE 'repaired' END AS status
    FROM (SELECT report_id, {_CLEANED.format("category")} AS category,
                 {_CLEANED.format("district")} AS district,
                 {_CLEANED.format("resolution")} AS resolution,
                 if(year(day) > 0, strftime(day, '%m/%d/') || printf('%04d', year(day)), NULL)
                     AS date_text,
                 if(clock < '24', clock, NULL) AS time_text,
                 if(located, x_m, usual_x) AS x_m, if(located, y_m, usual_y) AS y_m,
                 to_json([category, district, resolution, date_text, time_text,
                          x_m::VARCHAR, y_m::VARCHAR]) AS before
          FROM parsed)"""
