"""Row-level transformations that add date columns without shuffles or Python UDFs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hour,
    lit,
    month,
    substr,
    to_date,
    try_to_date,
    year,
)

from beatbook.functions.dates import (
    parse_date_lenient,
    month_key,
    parse_short_timestamp,
    parse_date_strict,
    weekday_name,
)

EXPORT_DATE_FORMAT = "MM/dd/yyyy"


def with_time_features(df: DataFrame, column: str = "occurred_on") -> DataFrame:
    """Add ``incident_date``, ``incident_ts``, ``hour_num`` and ``weekday``.

    ``column`` is parsed as ``MM/dd/yy HH:mm``; all four columns are null if parsing fails.
    """
    parsed = df.withColumn("_parsed", parse_short_timestamp(column))
    new_columns = {
        "incident_date": to_date("_parsed"),
        "incident_ts": col("_parsed"),
        "hour_num": hour("_parsed"),
        "weekday": weekday_name(to_date("_parsed")),
    }
    return parsed.withColumns(new_columns).drop("_parsed")


def with_month_label(df: DataFrame, column: str = "date_text") -> DataFrame:
    """Add ``month_label`` (``yyyy/MM``) and ``incident_date``; input zero-padding is optional."""
    parsed = df.withColumn("_parsed", parse_date_lenient(column))
    label = expr("replace(left(string(_parsed), 7), '-', '/')")
    new_columns = {"month_label": label, "incident_date": col("_parsed")}
    return parsed.withColumns(new_columns).drop("_parsed")


def with_period_keys(df: DataFrame, column: str = "date_text") -> DataFrame:
    """Add ``year`` (character 7 onward) and ``month`` (first two characters) from ``column``."""
    return df.withColumns({"year": substr(column, lit(7)), "month": month_key(column)})


def with_date_parts(
    df: DataFrame, column: str = "date_text", fmt: str = EXPORT_DATE_FORMAT
) -> DataFrame:
    """Add ``incident_date``, ``year_num`` and ``month_num``; null unless input matches ``fmt``."""
    date = (
        parse_date_strict(column)
        if fmt == EXPORT_DATE_FORMAT
        else try_to_date(column, fmt)
    )
    parts = {"year_num": year("incident_date"), "month_num": month("incident_date")}
    return df.withColumn("incident_date", date).withColumns(parts)
