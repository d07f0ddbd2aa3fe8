"""Tests for reading and loading CSV exports. All files, including corrupt ones, are synthetic."""

import csv
import gzip
from collections import Counter
from itertools import product
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import raise_error

from beatbook.operators import volume
from beatbook.schema import EXPORT_COLUMNS
from beatbook.sources import exports
from beatbook.sources.archive import archived_file_id, unpack_archive
from beatbook.sources.exports import (
    MissingFieldError,
    read_incidents,
    read_raw,
    read_records,
)
from beatbook.streaming.intake import build_export_ingest_job
from beatbook.warehouse import deliveries, study, validation
from beatbook.warehouse.deliveries import IncrementalFileLoader
from beatbook.warehouse.ingest import read_incident_table, ingest
from beatbook.warehouse.validation import ingest_validated
from tests import builders
from tests.builders import HEADER, collect_tuples
from tests.counters import counting_rows

# Only LF and CRLF terminate a line, and a line is blank only if it contains nothing but spaces.
MIXED_LINE_ENDINGS_CSV = f'\ufeff{HEADER}\r\n1,"A\rB",,d\n2,A\rB,,d\r\n\t\r\n  \r\n\n3,C,,d\r\r\n{HEADER}\r\n4,"D"'
MIXED_LINE_ENDINGS_RECORDS = [
    ("A\rB", "d"),
    ("A\rB", "d"),
    (None, None),
    ("C", "d\r"),
    ("Category", "Date"),
    ("D", None),
]


def export(directory: Path, filename: str, *lines: str, header: str = HEADER) -> str:
    directory.mkdir(exist_ok=True)
    (directory / filename).write_text("\n".join([header, *lines]), encoding="utf-8")
    return str(directory)


def record(report_id: int, date: str = "12/15/2015") -> str:
    return f"{report_id},ASSAULT,SHOVED CLERK,{date},12:00,SOUTHERN,NONE,1,"


def test_quotes_commas_and_backslashes_round_trip(spark, tmp_path):
    texts = [
        "".join(chars) for n in range(1, 5) for chars in product('",\\ a#', repeat=n)
    ]
    rows = [(text, "NA", text, None, "null", text, "🚲", None, text) for text in texts]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([list(EXPORT_COLUMNS), *rows])
    assert collect_tuples(read_incidents(spark, str(tmp_path))) == rows


def test_unclosed_quote_does_not_affect_next_line(spark, tmp_path):
    input_dir = export(tmp_path, "a.csv", '1,"NEVER CLOSED,x', record(2))
    assert [row.report_id for row in read_incidents(spark, input_dir).collect()] == [
        "1",
        "2",
    ]


def test_ingest_maps_reordered_columns_by_name_and_ignores_extras(spark, tmp_path):
    input_dir = export(
        tmp_path / "in",
        "a.csv",
        "x,09:30,1,03/04/2011",
        header="Other,CLOCK,In.`A`,day",
    )
    column_mapping = {"Day": "date_text", "Clock": "time_text", "in.`a`": "zone_flag_a"}
    table = ingest(spark, input_dir, str(tmp_path / "out"), column_mapping)
    assert table.columns == [
        "date_text",
        "time_text",
        "zone_flag_a",
        "year",
        "month",
        "hour",
    ]
    assert collect_tuples(table) == [("03/04/2011", "09:30", "1", "2011", "03", "09")]


def test_missing_header_field_raises_with_field_name(spark, tmp_path):
    input_dir = export(
        tmp_path / "in", "a.csv", header=HEADER.replace("PdDistrict", "Precinct")
    )
    with pytest.raises(MissingFieldError, match="PdDistrict"):
        study.run_study(spark, input_dir, str(tmp_path / "out"))


@pytest.mark.parametrize("whole_file_bytes", [0, 10**6])
def test_only_lf_terminates_lines_in_whole_and_split_files(
    spark, tmp_path, whole_file_bytes
):
    (tmp_path / "a.csv").write_bytes(MIXED_LINE_ENDINGS_CSV.encode())
    export(tmp_path, "b.csv", *(f"{n},x" for n in range(200)), header='"DATE",category')
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    records = read_records(session, str(tmp_path), EXPORT_COLUMNS, (), whole_file_bytes)
    expected = MIXED_LINE_ENDINGS_RECORDS + [("x", str(n)) for n in range(200)]
    assert Counter(collect_tuples(records.select("category", "date_text"))) == Counter(
        expected
    )


def test_large_files_are_scanned_once(spark, tmp_path):
    export(tmp_path, "a.csv", *map(record, range(1000)))
    input_dir = export(tmp_path, "b.csv", *["A,1"] * 1000, header="Category,Date")
    with counting_rows(spark) as row_counts:
        assert (
            read_records(spark, input_dir, EXPORT_COLUMNS, whole_file_bytes=0).count()
            == 2000
        )
    assert 2000 < row_counts["read"] < 2100


@pytest.mark.parametrize(
    ("content", "records"),
    [
        (b"", []),
        (b" \r\n\n", []),
        (b"Date,Category", []),
        (b"Date," + b"x" * 20_000 + b",Category\n4,,C", [("C", "4")]),
        (b"\n" * 20_000 + b"Date\n4", [(None, "4")]),
    ],
    ids=["empty", "blank", "only a header", "long header", "late header"],
)
def test_large_file_edge_cases_use_per_file_headers(spark, tmp_path, content, records):
    contents = {
        "odd.csv": content,
        "100% [a].csv": b"\xef\xbb\xbf\n  \r\nCategory,Date\r\nA,1\r\nA,1\r\n,\r\nCategory,Date",
        "latin.csv": b"Caf\xe9,DATE\nx,2\n",
        "packed.csv.gz": gzip.compress(b"date,category\n3,B\n"),
    }
    for name, data in contents.items():
        (tmp_path / name).write_bytes(data)
    df = read_records(spark, str(tmp_path), EXPORT_COLUMNS, whole_file_bytes=0)
    others = [
        ("A", "1"),
        ("A", "1"),
        (None, None),
        ("Category", "Date"),
        (None, "2"),
        ("B", "3"),
    ]
    assert Counter(collect_tuples(df.select("category", "date_text"))) == Counter(
        others + records
    )


def test_headers_are_read_on_executors_when_file_count_exceeds_limit(
    spark, tmp_path, monkeypatch
):
    export(tmp_path, "a.csv", "A,1", header="Category,Date")
    input_dir = export(tmp_path, "b.csv", "2,B", header="Date,Category")
    monkeypatch.setattr(exports, "_MAX_HEADERS", 1)
    monkeypatch.setattr(exports, "head_reader", Mock(side_effect=AssertionError))
    df = read_records(spark, input_dir, EXPORT_COLUMNS, whole_file_bytes=0)
    assert sorted(collect_tuples(df.select("category", "date_text"))) == [
        ("A", "1"),
        ("B", "2"),
    ]


def test_listed_large_file_without_mapped_fields_raises_with_filename(spark, tmp_path):
    input_dir = export(tmp_path, "[a] stranger.csv", "", header="Price,Quantity")
    files = [row.source_file for row in exports.list_files(spark, input_dir).collect()]
    with pytest.raises(
        MissingFieldError, match="stranger.csv"
    ), exports.naming_header_faults():
        read_records(spark, files, EXPORT_COLUMNS, whole_file_bytes=0).collect()


def test_only_lf_terminates_lines_in_streaming_and_validated_ingest(spark, tmp_path):
    input_dir = export(tmp_path / "in", "a.csv", header="")
    (tmp_path / "in" / "b.csv").write_bytes(MIXED_LINE_ENDINGS_CSV.encode())
    job = build_export_ingest_job(spark, input_dir, str(tmp_path / "job"))
    job.catch_up()
    stored = collect_tuples(job.read().select("category", "date_text"))
    assert Counter(stored) == Counter(MIXED_LINE_ENDINGS_RECORDS)
    lines = (
        ingest_validated(spark, input_dir, str(tmp_path / "out"))
        .verdicts()
        .select("line_text")
    )
    expected = ["\t", '1,"A\rB",,d', "2,A\rB,,d", "3,C,,d\r", '4,"D"', HEADER]
    assert sorted(row.line_text for row in lines.collect()) == expected


def test_columns_are_aligned_using_per_file_headers(spark, tmp_path):
    export(tmp_path, "a.csv", "1,2", header="Date,Time")
    input_dir = export(tmp_path, "b.csv", "3,4,5", header="TIME,Note,date_text")
    mapped = read_incidents(spark, input_dir).select("date_text", "time_text")
    assert sorted(collect_tuples(mapped)) == [("1", "2"), ("5", "3")]
    raw = read_raw(spark, input_dir).select("time", "note")
    assert sorted(collect_tuples(raw)) == [("2", None), ("3", "4")]


def test_file_without_mapped_fields_raises_with_filename_and_preserves_table(
    spark, tmp_path
):
    input_dir = export(tmp_path / "in", "a.csv", record(1))
    output_dir = str(tmp_path / "out")
    ingest(spark, input_dir, output_dir)
    export(tmp_path / "in", "stranger.csv", "1,2", header="Price,Quantity")
    with pytest.raises(MissingFieldError, match="stranger.csv"):
        ingest(spark, input_dir, output_dir)
    assert (
        read_incident_table(spark, output_dir).count()
        == spark.read.parquet(output_dir).count()
        == 1
    )


def test_empty_files_yield_no_records(spark, tmp_path):
    assert read_incidents(spark, export(tmp_path, "a.csv", header="")).collect() == []


def test_archive_is_unpacked_byte_for_byte(spark, tmp_path):
    contents = {-1: "", 2: "a\r\n路口", 3: "b\n\n"}
    rows = [
        {"file_id": file_id, "content": content}
        for file_id, content in contents.items()
    ]
    output_dir = tmp_path / "with space"
    for _ in range(2):
        unpack_archive(
            builders.make_dataframe(spark, "export_files", rows), f"file:{output_dir}"
        )
    written = {path.name: path.read_bytes() for path in output_dir.iterdir()}
    assert written == {
        f"{file_id}.csv": text.encode() for file_id, text in contents.items()
    }


def test_archive_is_unpacked_and_loaded_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.test.link./work", tmp_path.as_uri()
    )
    contents = {-1: f"{HEADER}\n{record(1)}", 2: "", 3: f"{HEADER}\r\n2,A\r\n3,B\r\n"}
    rows = [
        {"file_id": file_id, "content": content}
        for file_id, content in contents.items()
    ]
    loader = IncrementalFileLoader(
        spark, "viewfs://test/work/in", "viewfs://test/work/out"
    )
    unpack_archive(builders.make_dataframe(spark, "export_files", rows), loader.source)
    assert loader.run() == 3
    record_counts = loader.records_per_file().select(archived_file_id(), "records")
    assert sorted(collect_tuples(record_counts)) == [(-1, 1), (3, 2)]


def test_ingest_preserves_malformed_years_and_overwrites_on_rerun(spark, tmp_path):
    years = ["2015", "0015", "5/15", "015 ", "NULL", "%2F", "a=b", "..", "路口"]
    input_dir = export(
        tmp_path / "in", "a.csv", record(0, ""), *(record(1, year) for year in years)
    )
    for _ in range(2):
        table = ingest(spark, input_dir, str(tmp_path / "out"))
        assert sorted(collect_tuples(table.select("year")), key=str) == sorted(
            zip([None, *years]), key=str
        )
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1 + len(years)


def test_single_year_queries_prune_other_partitions(spark, tmp_path):
    input_dir = export(
        tmp_path / "in", "a.csv", record(1, "12/15/2015"), record(2, "12/15/2016")
    )
    table = ingest(spark, input_dir, str(tmp_path / "out"))
    [other_year_file] = (tmp_path / "out").glob("*/year=2016/*.parquet")
    other_year_file.write_bytes(b"unreadable")
    assert collect_tuples(volume.monthly_counts(table, [2015])) == [
        ("2015", "12", "2015-12", 1)
    ]
    assert collect_tuples(volume.hourly_totals(table, ["12/15/2015"])) == [("12", 1)]


def test_validation_assigns_first_matching_verdict_to_each_line(spark, tmp_path):
    expected = {
        record(1): "accepted",
        '2,A,"' + 'say ""hi"", ' * 20_000 + '",02/29/2016,23:59,,,,': "accepted",
        "x, ,,01/01/2016,00:00,,,,": "accepted",
        '3,A,"NEVER CLOSED,12/15/2015,12:00,,,,': "bad_shape",
        '4,A,"CLOSED" EARLY,12/15/2015,12:00,,,,': "bad_shape",
        '5,A,BARE " QUOTE,12/15/2015,12:00,,,,': "bad_shape",
        "6,,,,,,,": "bad_shape",
        record(7) + ",": "bad_shape",
        "8,,,02/30/2016,25:00,,,,": "bad_date",
        record(9, "12/15/2015 "): "bad_date",
        HEADER: "bad_date",
        "10,,,12/15/2015,9:05,,,,": "bad_time",
        '11,"",,12/15/2015,12:00,,,,': "no_category",
    }
    input_dir = export(tmp_path / "in", "a.csv", "", "  ", *expected)
    result = ingest_validated(spark, input_dir, str(tmp_path / "out"))
    source_file = f"file:{input_dir}/a.csv"
    assert sorted(collect_tuples(result.verdicts())) == sorted(
        (source_file, *item) for item in expected.items()
    )
    assert sorted(row.year for row in result.accepted.collect()) == [
        "2015",
        "2016",
        "2016",
    ]


def test_validated_ingest_publishes_neither_table_on_count_mismatch(
    spark, tmp_path, monkeypatch
):
    input_dir = export(tmp_path / "in", "a.csv", record(1), "bad")
    output_dir = tmp_path / "out"
    ingest_validated(spark, input_dir, str(output_dir))
    export(tmp_path / "in", "b.csv", record(2), "worse")
    write = validation.write_by_year
    monkeypatch.setattr(
        validation, "write_by_year", lambda df, path: write(df.limit(0), path)
    )
    with pytest.raises(RuntimeError, match="4 records were read"):
        ingest_validated(spark, input_dir, str(output_dir))
    for name in ("incidents", "quarantine"):
        assert spark.read.parquet(str(output_dir / "current" / name)).count() == 1


def test_loader_lists_backlog_once_and_reads_files_in_batches(
    spark, tmp_path, monkeypatch
):
    for i in range(5):
        input_dir = export(tmp_path / "in", f"{i}.csv", record(i))
    for name in ("list_files", "read_records"):
        monkeypatch.setattr(deliveries, name, Mock(wraps=getattr(deliveries, name)))
    assert (
        IncrementalFileLoader(
            spark, input_dir, str(tmp_path / "out"), files_per_load=2
        ).run()
        == 5
    )
    assert deliveries.list_files.call_count == 1
    assert [len(call.args[1]) for call in deliveries.read_records.call_args_list] == [
        2,
        2,
        1,
    ]


def test_loader_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    def make_loader() -> IncrementalFileLoader:
        return IncrementalFileLoader(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), files_per_load=2
        )

    export(tmp_path / "in", "it's [the] first, 100%.csv", record(1), record(1))
    export(tmp_path / "in", "header only.csv")
    make_loader().store(next(make_loader().pending()))
    for name in ("b.csv", "c.csv"):
        export(tmp_path / "in", name, record(2), "3,ASSAULT")

    assert make_loader().run() == 3
    assert make_loader().run() == 0
    assert sorted(
        row[1:] for row in collect_tuples(make_loader().records_per_file())
    ) == [(2, 1), (2, 1), (2, 2)]
    assert make_loader().loaded_files.read().count() == 4


def test_loader_skips_already_loaded_files(spark, tmp_path):
    loader = IncrementalFileLoader(
        spark, export(tmp_path / "in", "a.csv", record(1)), str(tmp_path / "out")
    )
    loader.run()
    export(
        tmp_path / "in",
        "a.csv",
        record(1),
        record(1),
        header="a header that would fail the load",
    )
    export(tmp_path / "in", "b.csv", record(2))
    loader.run()
    assert sorted(collect_tuples(loader.records.read().select("report_id"))) == [
        ("1",),
        ("2",),
    ]


def test_failed_study_preserves_previous_results(spark, tmp_path, monkeypatch):
    def read_totals() -> set[int]:
        combined = study.union_topics(study.read_study(spark, output_dir))
        return {
            total for _, total in combined.groupBy("topic").sum("incidents").collect()
        }

    input_dir = export(tmp_path / "in", "a.csv", record(1))
    output_dir = str(tmp_path / "out")
    study.run_study(spark, input_dir, output_dir)
    export(tmp_path / "in", "b.csv", record(2))

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        failing_topic = study.Topic(
            lambda df: df.select(raise_error("power cut").cast("int")), ()
        )
        patch.setitem(study.TOPICS, "zone", failing_topic)
        study.run_study(spark, input_dir, output_dir)
    assert read_totals() == {1}

    study.run_study(spark, input_dir, output_dir)
    assert read_totals() == {2}
    assert [path.name for path in Path(output_dir).glob("[!_]*")] == ["current"]
