"""Tests for repairing reports and publishing the result, using synthetic malformed values."""

import pytest
from pyspark.sql import DataFrameWriter

from beatbook.warehouse.repair import publish_repaired, repair_reports
from tests import builders
from tests.builders import collect_tuples
from tests.compare import get_physical_plan

DATE_CASES = {
    "03/04/2011": "03/04/2011",
    " 3/4/2011 ": "03/04/2011",
    "12/15/99": "12/15/2099",
    "0001-02-28": "02/28/0001",
    **dict.fromkeys(
        ["02/29/15", "3/4/11", "2015-2-28", "0000-01-01", "١/٢/2011", "UNKNOWN", ""]
    ),
}
TIME_CASES = {
    **dict.fromkeys(["09:05", "9:05", "0905", " 09:05:59"], "09:05"),
    **dict.fromkeys(
        ["24:00", "2400", "905", "9:05:00", "09:05:60", "09:60", "09:05\n"]
    ),
}


@pytest.mark.parametrize(
    ("column", "repairs"), [("date_text", DATE_CASES), ("time_text", TIME_CASES)]
)
def test_dates_and_times_are_normalised_or_set_to_null(spark, column, repairs):
    repaired = repair_reports(
        builders.reports(spark, [{column: text} for text in repairs])
    )
    assert dict(repaired.select(f"original.{column}", column).collect()) == repairs


def test_missing_coordinates_are_imputed_with_mode_per_address(spark, tmp_path):
    rows = [
        {"address": "1 main st ", "x_m": 7, "y_m": 9},
        {
            "address": "1 MAIN ST",
            "x_m": 7,
            "y_m": 8,
            "date_text": "UNKNOWN",
            "category": " a",
        },
        {"address": "1 Main St", "x_m": 0, "y_m": 0},
        {"address": " ", "x_m": 3, "y_m": 3},
        {"address": "", "x_m": 3},
    ]
    reports = builders.reports(spark, rows, date_text="01/01/2016")
    tables = publish_repaired(
        reports.union(reports.filter("report_id = 1")), str(tmp_path)
    )
    cleaned = tables.cleaned.select("report_id", "address", "x_m", "y_m", "status")
    assert sorted(collect_tuples(cleaned)) == [
        (1, "1 main st ", 7, 9, "unchanged"),
        (3, "1 Main St", 7, 8, "repaired"),
        (4, " ", 3, 3, "unchanged"),
        (5, "", None, None, "repaired"),
    ]
    quarantined = tables.quarantine.select(
        "category", "original.category", "original.date_text", "status"
    )
    assert collect_tuples(quarantined) == [("A", " a", "UNKNOWN", "quarantined")]


def test_failed_validation_preserves_previously_published_tables(spark, tmp_path):
    rows = [{"date_text": "1/1/2016"}, {}]
    tables = publish_repaired(builders.reports(spark, rows), str(tmp_path))
    duplicate_id_reports = builders.reports(spark, rows, report_id=9)
    with pytest.raises(RuntimeError, match="2 rows with 1 ids"):
        publish_repaired(duplicate_id_reports, str(tmp_path))
    outcomes = tables.stored_at(str(tmp_path / "current")).outcomes()
    statuses = dict(outcomes.select("report_id", "status").collect())
    assert statuses == {1: "repaired", 2: "quarantined"}


def test_output_filters_do_not_recompute_text_cleaning(spark, tmp_path, monkeypatch):
    plans, write = {}, DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans[path.rpartition("/")[2]] = get_physical_plan(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    rows = [
        {"date_text": text, "x_m": x}
        for text in ("1/1/2016", "UNKNOWN")
        for x in (0, 1)
    ]
    publish_repaired(builders.reports(spark, rows, address="X", y_m=0), str(tmp_path))
    for table in ("cleaned", "quarantine"):
        filters = [line for line in plans[table].splitlines() if " Filter " in line]
        assert filters and not any("RLIKE" in line for line in filters)
