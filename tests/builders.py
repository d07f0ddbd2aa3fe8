"""Builders for small test tables. All rows are synthetic, including the deliberately dirty ones."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from beatbook.schema import EXPORT_COLUMNS, INCIDENT_FIELDS, TABLE_SCHEMAS

HEADER = ",".join(EXPORT_COLUMNS)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns default to null."""
    if table_name == "watch_zones":
        ring_type = pa.list_(pa.struct({"x_m": pa.int32(), "y_m": pa.int32()}))
        fields = {"zone_id": pa.int64(), "zone_name": pa.string(), "ring": ring_type}
    else:
        ddl_fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(", "))
        fields = {column: _ARROW_TYPES[data_type] for column, data_type in ddl_fields}
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def reports(spark: SparkSession, rows: list[dict], **common) -> DataFrame:
    """Build incident reports with ``common`` as default values. IDs default to 1, 2, ..."""
    defaults = {"filed_at": datetime(2016, 1, 1), **common}
    records = [{"report_id": n, **defaults, **row} for n, row in enumerate(rows, 1)]
    return make_dataframe(spark, "incident_reports", records)


def make_updates(spark: SparkSession, rows: list[dict], **common) -> DataFrame:
    """Build change feed records, defaulting to upserts with sequential IDs starting at 1."""
    defaults = {"change_kind": "upsert", **common}
    records = [{"update_id": n, **defaults, **row} for n, row in enumerate(rows, 1)]
    return make_dataframe(spark, "report_updates", records)


def make_districts(spark: SparkSession, *names: str) -> DataFrame:
    return make_dataframe(
        spark, "police_districts", [{"district": name} for name in names]
    )


def make_ring(*vertices: tuple) -> list[dict]:
    return [{"x_m": x, "y_m": y} for x, y in vertices]


def collect_tuples(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_dirty_tables(seed: int = 0, size: int = 1500) -> dict[str, list[dict]]:
    """Generate low-cardinality tables with frequent ties, duplicates and malformed values."""
    rng = random.Random(seed)
    ids = [-(2**63), -1, 0, 2**63 - 1, *range(1, size)]
    incidents = [_make_dirty_report(rng, report_id) for report_id in ids]
    incidents += [
        {**rng.choice(incidents[:40]), "report_id": size + n} for n in range(size // 10)
    ]
    incidents += [incidents[7]] * (size // 10) + rng.choices(incidents, k=size // 10)
    updates = [
        _make_dirty_update(rng, update_id, incidents)
        for update_id in range(-5, size // 2)
    ]
    updates += rng.choices(updates, k=size // 10)
    rng.shuffle(incidents)
    rng.shuffle(updates)
    return {
        "incident_reports": incidents,
        "report_updates": updates,
        "export_files": _make_dirty_exports(rng, incidents),
        "police_districts": _make_rows("district residents officers", _DISTRICT_LIST),
        "offense_categories": _make_rows("category offense_group severity", _CODE_LIST),
        "watch_zones": _make_rows("zone_id zone_name ring", _make_zones(rng)),
    }


# U+FF5A sorts before U+1F6B2 by code point, but after it in UTF-16.
_CATEGORIES = [
    "ASSAULT",
    "LARCENY/THEFT",
    "DRUG/NARCOTIC",
    "HIT, RUN",
    "\uff5a",
    "\U0001f6b2",
]
_DIRTY_CATEGORIES = [
    None,
    None,
    "",
    " ",
    "assault ",
    "ASSUALT",
    "CAFÉ",
    "café",
    "CAFE",
    "ASSAULT\xa0",
]
_DISTRICTS = ["SOUTHERN", "MISSION", "NORTHERN", "PARK"]
_RESOLUTIONS = [
    "NONE",
    "NONE",
    "ARREST, BOOKED",
    "ARREST, CITED",
    "UNFOUNDED",
    None,
    "",
    "none",
]
_FLAGS = [
    None,
    None,
    "0",
    "1",
    "01",
    "1.0",
    " 1",
    "1 ",
    "+1",
    "1.5",
    "-1",
    "11",
    "x",
    "",
    "1d",
    "١",
]
_TEXTS = [
    "SHOVED CLERK",
    " shoved clerk",
    'SAID "STOP, THIEF"',
    "C:\\scan\\",
    '"',
    "路口 🚲",
    "",
    None,
]
_ADDRESSES = [
    "1 MAIN ST",
    "1 MAIN ST",
    "1 main st",
    "2 SIDE AV",
    "CAFE\u0301 LANE",
    "",
    None,
]
_DIRTY_TIMES = [
    None,
    "",
    "9:05",
    "24:00",
    "25:10",
    "12:60",
    "0905",
    "09:05:00",
    "7",
    "１２:00",
]
_DIRTY_DATES = [
    *(
        None,
        "",
        "UNKNOWN",
        "02/30/2016",
        "02/29/2015",
        "13/01/2016",
        "3/4/2016",
        "12/15/15",
    ),
    *(
        "2015-12-15",
        "12/15/2015 ",
        "01/01/0000",
        "00/10/2016",
        "1",
        "路口/é=%2F",
        "+1/01/2016",
    ),
]
_DIRTY_TIMESTAMPS = [
    None,
    "",
    "02/30/16 10:00",
    "03/04/99 24:00",
    "3/04/16 10:00",
    "03/04/16 10:00 ",
]
_DIRTY_POSITIONS = [
    (0, 0),
    (None, 5),
    (5, None),
    (0, 200),
    (2**31 - 1, -(2**31)),
    (-(2**31), 7),
]
_DISTRICT_LIST = [
    ("SOUTHERN", 1000, 7),
    ("MISSION", 500, 2**31 - 1),
    ("NORTHERN", 0, -4),
    ("PARK", None, None),
    ("QUIET", 10, 2**31 - 1),
    ("STILL", 20, 0),
    ("NA", 300, 1),
]
_CODE_LIST = [
    ("ASSAULT", "violent", 8),
    ("assault", "violent", 8),
    ("LARCENY/THEFT", "property", 8),
    ("DRUG/NARCOTIC", None, -(2**31)),
    ("HIT, RUN", "traffic", None),
    ("CAFÉ", "order", 1),
    ("AB", "order", 1),
]


def _make_rows(columns: str, values: list[tuple]) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


def _maybe_corrupt(rng: random.Random, clean_value, dirty_values: list):
    return rng.choice(dirty_values) if rng.random() < 0.12 else clean_value


def _make_dirty_report(rng: random.Random, report_id: int) -> dict:
    # Cluster dates around both DST transitions, a leap day, the study dates and an isolated year.
    anchors = [
        "2016-03-13",
        "2016-11-06",
        "2016-02-29",
        "2015-12-15",
        "2017-12-15",
        "2013-01-01",
    ]
    day = date.fromisoformat(rng.choice([*anchors, "2018-03-01"]))
    day += timedelta(
        rng.choice([0, 0, 0, 1, -1, 2, 3, 30, -30, rng.randrange(-60, 60)])
    )
    occurred_at = datetime(
        day.year, day.month, day.day, rng.choice([0, 1, 2, 8, 23]), rng.choice([0, 30])
    )
    filing_delay = timedelta(
        hours=rng.choice([0, 6, 24, -3, 2000]), microseconds=rng.choice([0, 0, 1, -1])
    )
    x, y = _maybe_corrupt(
        rng,
        [rng.randint(-6, 6) * rng.choice([1, 100, 200]) for _ in "xy"],
        _DIRTY_POSITIONS,
    )
    return {
        "report_id": report_id,
        "case_no": _maybe_corrupt(rng, rng.randrange(600), [None, 1, 1]),
        "category": _maybe_corrupt(rng, rng.choice(_CATEGORIES), _DIRTY_CATEGORIES),
        "descript": rng.choice(_TEXTS),
        "date_text": _maybe_corrupt(rng, f"{day:%m/%d/%Y}", _DIRTY_DATES),
        "time_text": _maybe_corrupt(rng, f"{occurred_at:%H:%M}", _DIRTY_TIMES),
        "district": _maybe_corrupt(
            rng, rng.choice(_DISTRICTS), [None, "NA", "", "Southern"]
        ),
        "resolution": rng.choice(_RESOLUTIONS),
        "zone_flag_a": rng.choice(_FLAGS),
        "zone_flag_b": rng.choice(_FLAGS),
        "occurred_on": _maybe_corrupt(
            rng, f"{occurred_at:%m/%d/%y %H:%M}", _DIRTY_TIMESTAMPS
        ),
        "address": _maybe_corrupt(
            rng, rng.choice(_ADDRESSES), [f"{n} FAR RD" for n in range(40)]
        ),
        "x_m": x,
        "y_m": y,
        "filed_at": occurred_at + filing_delay,
    }


def _make_dirty_update(
    rng: random.Random, update_id: int, incidents: list[dict]
) -> dict:
    report = rng.choice([incidents[3], *rng.choices(incidents[:300], k=2)])
    delay = timedelta(
        days=rng.choice([0, 1, 2, 30, -1]), microseconds=rng.choice([0, 0, 1, -1])
    )
    new_values = _make_dirty_report(rng, 0)
    return {
        "update_id": update_id,
        "report_id": _maybe_corrupt(
            rng, report["report_id"], [10**9 + n for n in range(20)]
        ),
        "change_kind": rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE"]),
        "changed_at": report["filed_at"] + delay,
        **{field: new_values[field] for field in INCIDENT_FIELDS},
    }


def _make_dirty_csv_line(rng: random.Random, incidents: list[dict]) -> str:
    report = {**rng.choice(incidents[:200])}
    changed_field = rng.choice([*INCIDENT_FIELDS, *["descript"] * 7])
    report[changed_field] = _make_dirty_report(rng, 0)[changed_field]
    dirty_ids = ["", "007", "4.00E+10", " 7", "9" * 18, "9" * 19, "٧", 10**9]
    report["report_id"] = _maybe_corrupt(rng, report["report_id"], dirty_ids)
    fields = [report[name] for name in EXPORT_COLUMNS.values()]
    fields = _maybe_corrupt(
        rng, fields, [fields[:2], fields[:4], fields[:8], [*fields, "extra", 7]]
    )
    buffer = io.StringIO()
    csv.writer(buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
        fields
    )
    return _maybe_corrupt(
        rng,
        buffer.getvalue().removesuffix("\r\n"),
        ["", "  ", HEADER, "#1", ",,,,,,,,"],
    )


def _make_dirty_exports(rng: random.Random, incidents: list[dict]) -> list[dict]:
    contents = ["", HEADER, f"{HEADER}\r\n"]
    for header in (HEADER, HEADER.lower(), HEADER.upper()):
        for line_ending in ("\n", "\r\n"):
            lines = [header, *(_make_dirty_csv_line(rng, incidents) for _ in range(60))]
            contents.append(line_ending.join(lines) + rng.choice(["", line_ending]))
    contents.append(contents[-1])
    files = [
        (i - 2, "../same name.csv", datetime(2018, 7, rng.randint(1, 5)), content)
        for i, content in enumerate(contents)
    ]
    return _make_rows("file_id file_name fetched_at content", files)


def _make_zones(rng: random.Random) -> list[tuple]:
    int_min, int_max = -(2**31), 2**31 - 1
    rings = [
        make_ring((-600, -600), (600, -600), (600, 600), (-600, 600)),
        make_ring((-600, 600), (600, 600), (600, -600), (-600, -600), (-600, 600)),
        make_ring((-1200, -1200), (1200, 1200), (1200, -1200), (-1200, 1200)),
        make_ring((int_min, int_min), (int_max, int_max), (int_max, int_min)),
        make_ring((-90_000, -1), (90_000, 1), (0, 50_000)),
        make_ring((-400, -400), (0, 0), (400, 400)),
        make_ring((200, 200), (200, 200), (200, 200)),
        make_ring((0, 0), (1000, 0)),
        make_ring((0, 0), (1000, 0), (None, 1000), (0, 1000)),
        [*make_ring((0, 0), (1000, 0), (0, 1000)), None],
        [],
        None,
    ]
    for n_vertices in (5, 12, 40):
        rings.append(
            make_ring(
                *([rng.randint(-12, 12) * 100 for _ in "xy"] for _ in range(n_vertices))
            )
        )
    return [
        (zone_id, rng.choice(["DOCKS", None]), ring)
        for zone_id, ring in enumerate(rings)
    ]
