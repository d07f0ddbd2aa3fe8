"""Schemas for the stored tables and the raw export, plus domain constants."""

# Coded values written by the source records system.
UNKNOWN_DISTRICT = "NA"
UNRESOLVED = "NONE"
ARREST_OUTCOMES = ("ARREST, BOOKED", "ARREST, CITED")
DELETE = "delete"

# Default filters for the standard study. Callers can override them.
STUDY_YEARS = ("2015", "2016", "2017", "2018")
STUDY_DATES = ("12/15/2015", "12/15/2016", "12/15/2017")
STUDY_DISTRICT = "SOUTHERN"
STUDY_ZONE_CATEGORIES = ("DRUG/NARCOTIC", "LARCENY/THEFT", "ASSAULT")

# Maps CSV export headers to column names, in file order.
EXPORT_COLUMNS = {
    "ReportId": "report_id",
    "Category": "category",
    "Descript": "descript",
    "Date": "date_text",
    "Time": "time_text",
    "PdDistrict": "district",
    "Resolution": "resolution",
    "Central Market/Tenderloin Boundary 2 2": "zone_flag_a",
    "Central Market/Tenderloin Boundary Polygon - Updated 2 2": "zone_flag_b",
}

ZONE_FLAGS = ("zone_flag_a", "zone_flag_b")

# String columns shared by the export, the stored reports and the change feed.
INCIDENT_FIELDS = (
    "category",
    "date_text",
    "time_text",
    "district",
    "resolution",
    *ZONE_FLAGS,
)
INCIDENT_COLUMNS = {
    header: column
    for header, column in EXPORT_COLUMNS.items()
    if column in INCIDENT_FIELDS
}

# Grouping keys extracted from the date and time strings.
STUDY_KEYS = ("year", "month", "hour")


def text_schema(*columns: str) -> str:
    """Build a DDL schema that declares each of ``columns`` as a string."""
    return ", ".join(f"{column} string" for column in columns)


TABLE_SCHEMAS = {
    "incident_reports": (
        "report_id bigint, case_no bigint, category string, descript string, date_text string, "
        "time_text string, district string, resolution string, zone_flag_a string, "
        "zone_flag_b string, occurred_on string, address string, x_m int, y_m int, "
        "filed_at timestamp_ntz"
    ),
    "report_updates": (
        "update_id bigint, report_id bigint, change_kind string, changed_at timestamp_ntz, "
        + text_schema(*INCIDENT_FIELDS)
    ),
    "export_files": "file_id bigint, file_name string, fetched_at timestamp_ntz, content string",
    "police_districts": "district string, residents int, officers int",
    "offense_categories": "category string, offense_group string, severity int",
    "watch_zones": "zone_id bigint, zone_name string, ring array<struct<x_m: int, y_m: int>>",
}
