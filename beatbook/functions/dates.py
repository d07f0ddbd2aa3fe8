"""Column expressions for parsing and normalizing report dates and times.

Reports use wall-clock times. These expressions ignore the session time zone, so 02:30 stays 02:30
during a daylight saving transition. Invalid strings parse to null and never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    floor,
    get,
    hour,
    lit,
    lpad,
    make_date,
    month,
    overlay,
    regexp_replace,
    right,
    rlike,
    substring,
    substring_index,
    to_date,
    unix_date,
    weekday,
    when,
)

MINUTES_PER_DAY = 24 * 60
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Format patterns. Java's \d matches only ASCII digits, and \z, unlike $, rejects a trailing newline.
_HH_MM = r"([01]\d|2[0-3]):[0-5]\d"
_TIME = rf"\A{_HH_MM}\z"
_UNPADDED_TIME = r"\A\d:[0-5]\d\z"
_COMPACT_TIME = _TIME.replace(":", "")
_PADDED_DATE = r"\A\d\d/\d\d/(?!0000)\d{4}\z"
_UNPADDED_DATE = r"\A\d\d?/\d\d?/(?!0000)\d{4}\z"
_SHORT_DATE = r"\A\d\d/\d\d/\d\d\z"
_ISO_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_SHORT_TIMESTAMP = rf"\A\d\d/\d\d/\d\d {_HH_MM}\z"


def year_key(name: str = "date_text") -> Column:
    """Extract the year (last four characters) from a date string without validation."""
    return right(name, lit(4))


def month_key(name: str = "date_text") -> Column:
    """Extract the month (first two characters) from a date string without validation."""
    return substring(name, 1, 2)


def hour_key(name: str = "time_text") -> Column:
    """Extract the hour (first two characters) from a time string without validation."""
    return substring(name, 1, 2)


def parse_date_strict(name: str = "date_text") -> Column:
    """Parse a date in exact ``MM/dd/yyyy`` format, returning null if invalid."""
    iso_date = concat_ws("-", year_key(name), month_key(name), substring(name, 4, 2))
    return when(rlike(name, lit(_PADDED_DATE)), iso_date).try_cast("date")


def parse_date_lenient(name: str = "date_text") -> Column:
    """Parse a date like :func:`parse_date_strict`, but allow single-digit months and days."""
    day = substring_index(substring_index(name, "/", 2), "/", -1)
    iso_date = concat_ws("-", year_key(name), substring_index(name, "/", 1), day)
    return when(rlike(name, lit(_UNPADDED_DATE)), iso_date).try_cast("date")


def normalize_date_string(name: str = "date_text") -> Column:
    """Normalize valid ``M/d/yyyy``, ``MM/dd/yy`` (20yy) or ``yyyy-MM-dd`` to ``MM/dd/yyyy``."""
    year = concat(lit("20"), substring(name, 7, 2))
    expanded_date = concat_ws("-", year, month_key(name), substring(name, 4, 2))
    iso_date = when(rlike(name, lit(_ISO_DATE)), col(name))
    iso_date = iso_date.when(rlike(name, lit(_SHORT_DATE)), expanded_date)
    date = coalesce(parse_date_lenient(name), iso_date.try_cast("date"))
    formatted = regexp_replace(date.cast("string"), r"(\d+)-(\d+)-(\d+)", "$2/$3/$1")
    # Most dates are already in the target format, and checking is much cheaper than reformatting.
    return when(parse_date_strict(name).isNotNull(), col(name)).otherwise(formatted)


def normalize_time_string(name: str = "time_text") -> Column:
    """Normalize a valid ``H:mm``, ``HH:mm``, ``HHmm`` or ``HH:mm:ss`` time to ``HH:mm``."""
    return (
        when(rlike(name, lit(rf"\A{_HH_MM}(:[0-5]\d)?\z")), substring(name, 1, 5))
        .when(rlike(name, lit(_UNPADDED_TIME)), lpad(name, 5, "0"))
        .when(rlike(name, lit(_COMPACT_TIME)), overlay(name, lit(":"), 3, 0))
    )


def parse_short_timestamp(name: str) -> Column:
    """Parse ``MM/dd/yy HH:mm`` as ``timestamp_ntz``, mapping two-digit years to 2000-2099."""
    year = concat(lit("20"), substring(name, 7, 2))
    day_and_time = concat(substring(name, 4, 2), substring(name, 9, 6), lit(":00"))
    iso_timestamp = concat_ws("-", year, month_key(name), day_and_time)
    return when(rlike(name, lit(_SHORT_TIMESTAMP)), iso_timestamp).try_cast(
        "timestamp_ntz"
    )


def parse_hour(name: str = "time_text") -> Column:
    """Parse the hour from an exact ``HH:mm`` time (00:00 to 23:59), returning null if invalid."""
    return when(rlike(name, lit(_TIME)), hour_key(name)).try_cast("int")


def incident_minute(date_col: str = "date_text", time_col: str = "time_text") -> Column:
    """Return the incident time in minutes since the epoch, or null if either input is invalid."""
    epoch_day = unix_date(parse_date_strict(date_col)).cast("bigint")
    return (
        epoch_day * MINUTES_PER_DAY
        + parse_hour(time_col) * 60
        + substring(time_col, 4, 2).try_cast("int")
    )


def epoch_minute(name: str) -> Column:
    """Convert a ``timestamp_ntz`` to minutes since the Unix epoch, rounded down."""
    epoch_day = unix_date(to_date(name)).cast("bigint")
    return epoch_day * MINUTES_PER_DAY + hour(name) * 60 + F.minute(name)


def from_epoch_minute(minute: Column) -> Column:
    """Convert minutes since the Unix epoch to a ``timestamp_ntz``."""
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + minute * expr(
        "INTERVAL 1 MINUTE"
    )


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one with each calendar month."""
    return F.year(date) * 12 + month(date) - 1


def month_start(index: Column) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return make_date(
        floor(index / 12).cast("int"), (index % 12 + 1).cast("int"), lit(1)
    )


def weekday_name(date: Column | str) -> Column:
    """Return the full English name of the day of the week."""
    return get(lit(list(WEEKDAYS)), weekday(date))


def shift_start(shift_hours: int, time_col: str = "time_text") -> Column:
    """Return the start hour of the incident's shift. The first shift starts at midnight."""
    return (floor(parse_hour(time_col) / shift_hours) * shift_hours).cast("int")
