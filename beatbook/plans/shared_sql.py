"""Common table expressions that the DuckDB statements beside the queries start from."""


def neighbour_cells_sql(table: str) -> str:
    """Each row of ``table`` once for each of the nine cells ``near_x``, ``near_y`` around it."""
    return f"""(SELECT *, cell_y + unnest([-1, 0, 1]) AS near_y
                FROM (SELECT *, cell_x + unnest([-1, 0, 1]) AS near_x FROM {table}))"""


def _flag_is_set_sql(name: str) -> str:
    return rf"""coalesce(regexp_full_match({name}, ' *[+-]?[0-9]*\.?[0-9]* *')
                         AND try_cast(trim({name}, ' ') AS DOUBLE) = 1, false)"""


def _parsed_fields_sql(table: str) -> str:
    return rf"""
        SELECT *, right(date_text, 4) AS year, left(date_text, 2) AS month,
               left(time_text, 2) AS hour,
               CASE WHEN regexp_full_match(date_text, '\d\d/\d\d/\d\d\d\d') AND year <> '0000'
                    THEN try_strptime(date_text, '%m/%d/%Y')::DATE END AS day,
               CASE WHEN regexp_full_match(time_text, '\d\d:[0-5]\d') AND hour < '24'
                    THEN try_cast(time_text AS TIME) END AS clock,
               year(day)::INT AS year_num, hour(clock)::INT AS hour_num, day + clock AS ts,
               {_flag_is_set_sql("zone_flag_a")} AS in_a, {_flag_is_set_sql("zone_flag_b")} AS in_b,
               in_a OR in_b AS in_zone,
               coalesce(resolution IN ('ARREST, BOOKED', 'ARREST, CITED'), false) AS arrested,
               year IN ('2015', '2016', '2017', '2018') AS in_years,
               date_text IN ('12/15/2015', '12/15/2016', '12/15/2017') AS on_dates
        FROM {table}"""


# incidents: every stored row with its parsed fields. reports: the same, each report_id once.
INCIDENTS_CTE = f"""
    incidents AS (
        SELECT *, x_m IS NOT NULL AND y_m IS NOT NULL AND NOT (x_m = 0 AND y_m = 0) AS located,
               floor(x_m / 200)::INT AS cell_x, floor(y_m / 200)::INT AS cell_y
        FROM ({_parsed_fields_sql("incident_reports")})),
    reports AS (SELECT DISTINCT * FROM incidents)"""

# records: every non-blank line after a header, split into fields and parsed in the same way.
RECORDS_CTE = rf"""
    lines AS (
        SELECT file_id, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line_text
        FROM export_files),
    split AS (
        SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw,
               array_to_string(raw, ',') = line_text AND len(raw) = 9 AS well_formed,
               [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw] AS field
        FROM lines WHERE trim(line_text, ' ') <> ''),
    named AS (
        SELECT file_id, line_text, well_formed, field[1] AS report_id, field[2] AS category,
               field[3] AS descript, field[4] AS date_text, field[5] AS time_text,
               field[6] AS district, field[7] AS resolution, field[8] AS zone_flag_a,
               field[9] AS zone_flag_b
        FROM split),
    records AS ({_parsed_fields_sql("named")})"""

INCIDENT_SELECT_LIST = (
    "category, date_text, time_text, district, resolution, zone_flag_a, zone_flag_b"
)

# merged: each report as it stands after all updates.
MERGED_CTE = f"""
    merged AS (
        SELECT report_id, {INCIDENT_SELECT_LIST}, update_id AS last_update_id
        FROM (SELECT * FROM report_updates
              QUALIFY row_number() OVER (
                  PARTITION BY report_id ORDER BY changed_at DESC, update_id DESC) = 1)
        WHERE change_kind <> 'delete'
        UNION
        SELECT report_id, {INCIDENT_SELECT_LIST}, NULL
        FROM incident_reports ANTI JOIN report_updates USING (report_id))"""
