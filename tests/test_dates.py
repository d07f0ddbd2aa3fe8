"""Test date and time parsing against Python's datetime, in session time zones with DST."""

import re
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from beatbook.functions import dates
from beatbook.operators import enrichment
from tests import builders

# Synthetic, deliberately malformed date strings.
MALFORMED_DATES = [
    None,
    "",
    "UNKNOWN",
    "2015-12-15",
    "１２/15/2015",
    "12/15/2015\n",
    " 12/15/2015",
    "+1/1/2015",
]
NUMBERS = ["0", "00", "1", "01", "02", "10", "12", "13", "29", "30", "31", "001"]
YEARS = ["0000", "0001", "1582", "1900", "2000", "2011", "2016", "9999", "16", "20166"]
DATES = [*MALFORMED_DATES, *map("/".join, product(NUMBERS, NUMBERS, YEARS))]


def reference_parse_datetime(
    pattern: str, text: str | None, century: int = 0
) -> datetime | None:
    match = re.fullmatch(pattern, text or "", re.ASCII)
    if not match:
        return None
    month, day, year, *time_parts = map(int, match.groups())
    try:
        return datetime(century + year, month, day, *time_parts)
    except ValueError:
        return None


def column(spark, name: str, values: list):
    return builders.reports(spark, [{name: value} for value in values]).select(name)


@pytest.fixture(params=["America/Los_Angeles", "Pacific/Apia"])
def zoned(spark, request):
    """Yield the session in a time zone that skipped an hour (DST) or all of 30 December 2011."""
    original_tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", original_tz)


def test_date_parts_accept_only_valid_zero_padded_dates(zoned):
    for text, *parts in enrichment.with_date_parts(
        column(zoned, "date_text", DATES)
    ).collect():
        parsed = reference_parse_datetime(r"(\d\d)/(\d\d)/(\d{4})", text)
        assert parts == (
            [parsed.date(), parsed.year, parsed.month] if parsed else [None] * 3
        ), text


def test_month_label_also_accepts_unpadded_dates(zoned):
    for text, *parts in enrichment.with_month_label(
        column(zoned, "date_text", DATES)
    ).collect():
        parsed = reference_parse_datetime(r"(\d\d?)/(\d\d?)/(\d{4})", text)
        assert parts == (
            [f"{parsed.year:04d}/{parsed.month:02d}", parsed.date()]
            if parsed
            else [None] * 2
        ), text


def test_time_features_preserve_wall_clock_time(zoned):
    days = [
        "03/13/16",
        "11/06/16",
        "12/30/11",
        "03/04/99",
        "02/29/00",
        "02/29/01",
        "3/04/16",
    ]
    times = ["02:30", "00:00", "23:59", "24:00", "12:60", "9:05", "02:30:00", "02:30 "]
    df = column(
        zoned, "occurred_on", [*MALFORMED_DATES, *map(" ".join, product(days, times))]
    )
    for text, *parts in enrichment.with_time_features(df).collect():
        parsed = reference_parse_datetime(
            r"(\d\d)/(\d\d)/(\d\d) (\d\d):(\d\d)", text, century=2000
        )
        assert parts == (
            [parsed.date(), parsed, parsed.hour, f"{parsed:%A}"]
            if parsed
            else [None] * 4
        ), text


def test_period_keys_are_positional_substrings_without_validation(spark):
    df = column(spark, "date_text", ["3/4/2011", "1", "", "🚲🚲🚲🚲🚲🚲路口", None])
    assert builders.collect_tuples(
        enrichment.with_period_keys(df).drop("date_text")
    ) == [
        ("11", "3/"),
        ("", "1"),
        ("", ""),
        ("路口", "🚲🚲"),
        (None, None),
    ]


def test_date_parts_accept_custom_format(spark):
    df = column(spark, "date_text", ["2015-12-15", "12/15/2015"])
    parts = enrichment.with_date_parts(df, fmt="yyyy-MM-dd").drop("date_text")
    assert builders.collect_tuples(parts) == [
        (date(2015, 12, 15), 2015, 12),
        (None, None, None),
    ]


def test_epoch_minute_floors_and_round_trips(zoned):
    timestamps = [
        datetime.min,
        datetime.max,
        datetime(1969, 12, 31, 23, 59, 30),
        datetime(2016, 3, 13, 2, 30),
    ]
    minute_col = dates.epoch_minute("filed_at")
    df = column(zoned, "filed_at", timestamps).select(
        "*", minute_col, dates.from_epoch_minute(minute_col)
    )
    for timestamp, epoch_minute, round_tripped in df.collect():
        assert epoch_minute == (timestamp - datetime(1970, 1, 1)) // timedelta(
            minutes=1
        )
        assert round_tripped == timestamp.replace(second=0, microsecond=0)


def test_month_index_round_trips_at_date_range_limits(spark):
    df = column(spark, "date_text", ["01/31/0001", "12/31/9999"])
    month_start_col = dates.month_start(dates.month_index(col("day")))
    month_starts = df.withColumn("day", dates.parse_date_strict()).select(
        month_start_col
    )
    assert builders.collect_tuples(month_starts) == [
        (date(1, 1, 1),),
        (date(9999, 12, 1),),
    ]
