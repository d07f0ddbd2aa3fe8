"""Tests for near-repeat pair counts across tile boundaries, using synthetic reports."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import combinations, product

import pytest

from beatbook.operators.near_repeats import near_repeat_risk
from tests import builders
from tests.counters import counting_rows


def make_report_at(cell_x: int, cell_y: int, epoch_day: int) -> dict:
    day = date(1970, 1, 1) + timedelta(epoch_day)
    return {
        "x_m": cell_x * 200 + 1,
        "y_m": cell_y * 200 + 1,
        "date_text": f"{day:%m/%d/%Y}",
    }


def collect_pair_counts(risk_df) -> dict:
    return {tuple(row[:3]): row.pairs for row in risk_df.collect() if row.pairs}


@pytest.mark.parametrize(("block_cells", "block_days"), [(3, 8), (64, 256)])
def test_pairs_around_tile_corner_are_counted_once(spark, block_cells, block_days):
    rng = random.Random(0)
    points = [
        (rng.randint(-5, 4), rng.randint(-5, 4), rng.randint(-15, 14))
        for _ in range(150)
    ]
    points += points[:20]
    reports = builders.reports(
        spark, [make_report_at(*point) for point in points], category="A"
    )
    expected = Counter(
        ("A", min(5, max(abs(x1 - x2), abs(y1 - y2))), min(15, abs(day1 - day2)))
        for (x1, y1, day1), (x2, y2, day2) in combinations(points, 2)
    )
    risk_df = near_repeat_risk(reports, block_cells=block_cells, block_days=block_days)
    assert collect_pair_counts(risk_df) == expected


def test_ignores_duplicates_and_reports_missing_category_date_or_coordinates(spark):
    valid_rows = [
        {"report_id": 1},
        {"report_id": 1},
        {"report_id": None},
        {"report_id": None},
    ]
    unpaired = [
        {"category": None},
        {"category": None},
        {"category": "ALONE"},
        {"x_m": 0, "y_m": 0},
    ]
    unpaired += [
        {"x_m": None},
        {"y_m": None},
        {"date_text": None},
        {"date_text": "02/30/1970"},
    ]
    reports = builders.reports(
        spark, valid_rows + unpaired, category="", **make_report_at(0, 0, 0)
    )
    assert collect_pair_counts(near_repeat_risk(reports)) == {("", 0, 0): 1}
    assert near_repeat_risk(reports.limit(0)).collect() == []


def test_points_near_upper_tile_boundaries_are_not_replicated(spark):
    points = list(product(range(-4, 0), range(-4, 0), range(-14, 0)))
    shuffled_counts = []
    for offset in (0, 20):
        rows = [
            make_report_at(x - offset, y - offset, day - offset) for x, y, day in points
        ]
        reports = builders.reports(spark, rows, category="A")
        with counting_rows(spark) as row_counts:
            near_repeat_risk(reports).collect()
        shuffled_counts.append(row_counts["shuffled"])
    corner_count, interior_count = shuffled_counts
    assert corner_count == interior_count > 0
