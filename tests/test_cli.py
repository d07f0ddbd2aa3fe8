"""Test the CLI on a synthetic two-record export."""

import pytest

from beatbook.cli import main
from beatbook.plans.catalog import QUERIES
from tests.builders import HEADER


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(
        f"{HEADER}\n1,ASSAULT,,12/15/2015,12:00,SOUTHERN,NONE,1,\n2,ARSON\n"
    )
    return path


def test_list_describes_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("study", "zone: 1 rows"),
        ("validate", "1 accepted, 1 in quarantine"),
        ("load-new", "1 new files"),
    ],
)
def test_load_commands_print_summary(run, export, tmp_path, command, message):
    assert message in run(command, export, tmp_path / "out")


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["ingest"], "3 records"),
        (["validate"], "2 accepted, 1 in quarantine"),
        (["load-new"], "2 new files"),
        (["watch", "--once"], "3 records"),
    ],
)
def test_load_commands_accept_column_mapping(
    run, export, tmp_path, capsys, command, message
):
    (tmp_path / "older.csv").write_text("CLOCK,Day,offense\n09:00,01/02/2003,ARSON\n")
    input_glob = tmp_path / "*.csv"
    mapping = ("Offense=category", "Day=date_text", "Clock=time_text")
    with pytest.raises(SystemExit):
        run(*command, input_glob, tmp_path / "out")
    assert "older.csv" in capsys.readouterr().err
    options = (f"--column={pair}" for pair in mapping)
    assert message in run(*command, input_glob, tmp_path / "out", *options)


def test_sql_raw_queries_arbitrary_export_columns(run, export):
    export.write_text("Weather / sky,X-1\nrain,1\nfog,2\n")
    output = run(
        "sql-raw", export, "SELECT `weather / sky` FROM export WHERE `X-1` = '2'"
    )
    assert "fog" in output and "rain" not in output


def test_sql_queries_ingested_export(run, export, tmp_path):
    assert run("ingest", export, tmp_path / "table") == "2 records\n"
    output = run("sql", tmp_path / "table", "SELECT category FROM zone")
    assert "ASSAULT" in output and "ARSON" not in output


def test_query_writes_full_result(spark, run, small_dir, tmp_path):
    run("query", "busiest_districts", small_dir, "--output", tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).count() == 3


def test_missing_column_exits_with_error_message(run, export, tmp_path, capsys):
    export.write_text("Category,Date\n")
    with pytest.raises(SystemExit):
        run("study", export, tmp_path / "out")
    assert "PdDistrict" in capsys.readouterr().err
