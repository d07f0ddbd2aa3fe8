"""Test outbreak detection and theme extraction on injected patterns and against reference counts."""

import random
import re
from datetime import date, timedelta
from itertools import combinations
from math import log

import numpy as np
import pandas as pd
import pytest

from beatbook.models.themes import description_themes
from beatbook.operators.outbreaks import (
    space_time_cluster_scan,
    select_non_overlapping_windows,
)
from beatbook.operators.periods import CumulativeCounts, find_disjoint_periods
from beatbook.operators.relational import create_small_dataframe
from beatbook.plans import models, places
from tests import builders
from tests.compare import query_duckdb

FIRST_DAY = date(2014, 1, 1)


def make_random_reports(
    rng, n: int, x=(-6000, 6000), y=(-6000, 6000), days=(0, 1400), **overrides
) -> list[dict]:
    return [
        {
            "x_m": rng.randrange(*x),
            "y_m": rng.randrange(*y),
            "date_text": f"{FIRST_DAY + timedelta(rng.randrange(*days)):%m/%d/%Y}",
            **overrides,
        }
        for _ in range(n)
    ]


def test_persistent_hotspots_citywide_spikes_and_large_cases_are_not_outbreaks(spark):
    rng = random.Random(0)
    rows = make_random_reports(rng, 6000) + make_random_reports(
        rng, 3000, x=(100, 110), y=(100, 110)
    )
    rows += make_random_reports(rng, 400, days=(700, 701))
    rows += make_random_reports(rng, 200, x=(100, 110), y=(100, 110), days=(700, 701))
    rows += make_random_reports(
        rng, 60, x=(900, 901), y=(900, 901), days=(50, 51), case_no=1
    )
    rows += [
        {"date_text": "UNKNOWN", "x_m": 5, "y_m": 5},
        {"date_text": "01/01/2015", "x_m": 0, "y_m": 0},
    ] * 50
    assert (
        space_time_cluster_scan(builders.reports(spark, rows, category="A")).collect()
        == []
    )


def test_detects_short_local_and_long_widespread_outbreaks(spark):
    rng = random.Random(1)
    rows = make_random_reports(rng, 8000, category="A") + make_random_reports(
        rng, 8000, category="B"
    )
    rows += make_random_reports(
        rng, 12, x=(-150, 150), y=(-3350, -3050), days=(100, 105), category="A"
    )
    rows += make_random_reports(
        rng, 250, x=(1600, 4800), y=(1600, 4800), days=(800, 1000), category="B"
    )
    rows += make_random_reports(rng, 1, x=(2**31 - 2, 2**31 - 1), category="A")
    local, wide = sorted(
        space_time_cluster_scan(builders.reports(spark, rows)).collect()
    )

    assert (local.category, local.cases) == ("A", 12)
    assert (local.west_m, local.south_m, local.east_m, local.north_m) == (
        -200,
        -3400,
        200,
        -3000,
    )
    assert (wide.west_m, wide.south_m, wide.east_m, wide.north_m) == (
        1600,
        1600,
        4800,
        4800,
    )
    period = [(day - FIRST_DAY).days for day in (wide.first_date, wide.last_date)]
    assert period == pytest.approx([800, 1000], abs=40)


def test_detects_exact_bounds_of_large_area_week_long_and_four_case_outbreaks(spark):
    rng = random.Random(2)
    rows = [
        row
        for category in "ABC"
        for row in make_random_reports(rng, 6000, category=category)
    ]
    for day in range(300, 309):
        rows += make_random_reports(
            rng, 40, x=(-6000, 0), y=(0, 6000), days=(day, day + 1), category="A"
        )
    for day in range(500, 507):
        rows += make_random_reports(
            rng, 3, x=(200, 600), y=(200, 600), days=(day, day + 1), category="B"
        )
    for x, y in [(6800, 6800), (6800, 7000), (7000, 6800), (7000, 7000)]:
        rows += make_random_reports(
            rng, 1, x=(x, x + 1), y=(y, y + 1), days=(1400, 1401), category="C"
        )
    outbreaks = sorted(space_time_cluster_scan(builders.reports(spark, rows)).collect())

    periods = [
        tuple((day - FIRST_DAY).days for day in window[1:3]) for window in outbreaks
    ]
    assert periods == [(300, 308), (500, 506), (1400, 1400)]
    expected_bounds = [
        (-6400, 0, 0, 6400),
        (200, 200, 600, 600),
        (6800, 6800, 7200, 7200),
    ]
    assert [window[3:7] for window in outbreaks] == expected_bounds and outbreaks[
        2
    ].cases == 4


def test_only_selected_windows_suppress_overlapping_windows(spark):
    windows = [("A", 0, x, 0, 1, 9, 50.0 - x) for x in range(5)] + [
        ("A", 1, 2, 0, 9, 12, 10.0)
    ]
    area_schema = "category string, scale int, area_x int, area_y int"
    schema = f"{area_schema}, first_day int, last_day int, score double"
    selected_df = select_non_overlapping_windows(
        create_small_dataframe(spark, windows, schema), scales=2
    )
    assert sorted(builders.collect_tuples(selected_df)) == windows[0:5:2]


@pytest.mark.parametrize("seed", range(20))
def test_pruned_period_search_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    cumulative_expected = rng.uniform(0.05, 3, (300, 2)).cumsum().reshape(-1, 2)
    cases = 1 + rng.poisson(rng.choice([0.5, 2, 9], 30).repeat(10))
    counts = CumulativeCounts(
        cases.cumsum() - cases, cases.cumsum(), *cumulative_expected.T
    )
    starts = np.unique([0, *rng.integers(1, 300, 5)])
    ends = np.append(starts[1:], 300) - 1

    expected = []
    for start, end in zip(starts, ends):
        first, last = start + np.array(np.triu_indices(end - start + 1))
        scores = counts.measure(first, last)["score"]
        for i in np.argsort(-scores)[: (scores >= 4).sum()]:
            if all(first[i] > b or last[i] < a for a, b in expected):
                expected.append((first[i], last[i]))
    assert expected and sorted(
        zip(*find_disjoint_periods(counts, starts, ends, 4))
    ) == sorted(expected)


def test_outbreaks_match_reference_counts_and_do_not_overlap(spark, medium_dir):
    events_by_category = query_duckdb(
        medium_dir,
        """SELECT DISTINCT category, day, cell_x * 200 AS x, cell_y * 200 AS y,
                           coalesce(case_no, -report_id) AS event
           FROM incidents WHERE located AND day IS NOT NULL""",
    ).groupby("category")
    outbreaks = places.space_time_cluster_scan(spark, medium_dir).collect()
    assert outbreaks
    for window in outbreaks:
        events = events_by_category.get_group(window.category)
        in_area = events.x.between(window.west_m, window.east_m - 1)
        in_area &= events.y.between(window.south_m, window.north_m - 1)
        in_period = events.day.between(
            pd.Timestamp(window.first_date), pd.Timestamp(window.last_date)
        )
        cases = (in_area & in_period).sum()
        expected = in_area.sum() * in_period.mean()
        assert (window.cases, window.expected) == pytest.approx((cases, expected))
        assert window.log_likelihood_ratio == pytest.approx(
            cases * log(cases / expected) - cases + expected
        )
        assert 0 <= window.p_value <= 0.01
    for a, b in combinations(outbreaks, 2):
        assert not (
            a.category == b.category
            and max(a.first_date, b.first_date) <= min(a.last_date, b.last_date)
            and max(a.west_m, b.west_m) < min(a.east_m, b.east_m)
            and max(a.south_m, b.south_m) < min(a.north_m, b.north_m)
        )


def test_themes_include_cross_category_phrases_but_not_category_specific_words(spark):
    suffixes = [
        ", at bus stop",
        " AT OLD TOWN HALL STEPS",
        "; " + "- " * 9000 + "NO WITNESS",
        "",
    ]
    rows = [
        {"category": category, "descript": verb + suffix, "date_text": f"01/01/{year}"}
        for category, verb in [
            ("THEFT", "SNATCHED"),
            ("ASSAULT", "PUNCHED"),
            (None, ""),
        ]
        for year in (2015, 2016)
        for suffix in suffixes[year - 2015 :]
    ]
    for category in ("THEFT", "ASSAULT"):
        rows.append(
            {"category": category, "descript": "BUS STOP", "date_text": "UNKNOWN"}
        )
    reports = builders.reports(spark, rows)
    themes = description_themes(reports.union(reports)).select(
        "theme", "year_num", "reports", "share_of_year"
    )
    assert builders.collect_tuples(themes) == [
        ("BUS STOP", 2015, 3, 3 / 11),
        ("NO WITNESS", 2015, 3, 3 / 11),
        ("NO WITNESS", 2016, 3, 3 / 8),
        ("OLD TOWN HALL STEPS", 2015, 3, 3 / 11),
        ("OLD TOWN HALL STEPS", 2016, 3, 3 / 8),
    ]


def test_partial_phrase_matches_are_not_counted(spark):
    texts = ["NO WITNESS"] * 50 + ["NO PARKING"] * 5 + ["WITNESS SAID NO"]
    rows = [
        {"category": category, "descript": text} for category in "AB" for text in texts
    ]
    themes = description_themes(builders.reports(spark, rows, date_text="01/01/2015"))
    counts = dict(themes.select("theme", "reports").collect())
    assert counts == {"NO WITNESS": 100, "PARKING": 10, "SAID": 2}


def test_undated_reports_contribute_to_theme_extraction_but_not_yearly_counts(spark):
    rows = [
        {"category": "A", "date_text": "01/01/2015"},
        {"category": "B", "date_text": "UNKNOWN"},
    ]
    themes = description_themes(builders.reports(spark, rows, descript="BUS STOP"))
    assert builders.collect_tuples(themes) == [("BUS STOP", 2015, 1, 1.0, 2, "A", 0.5)]


def test_cyclic_word_sequences_are_not_merged_into_phrases(spark):
    rows = [
        {"category": category, "descript": "TICK TOCK " * 9 + "HA " * 9}
        for category in "AB"
    ]
    themes = description_themes(builders.reports(spark, rows, date_text="01/01/2015"))
    assert [row.theme for row in themes.collect()] == ["HA", "TICK", "TOCK"]


def test_theme_counts_match_reference_counts(spark, data_dir):
    reports = query_duckdb(
        data_dir,
        "SELECT year_num, descript FROM reports WHERE descript <> '' AND day IS NOT NULL",
    )
    normalised = reports.descript.map(
        lambda text: " ".join(["", *re.findall(r"\w+", text.upper()), ""])
    )
    themes = models.description_themes(spark, data_dir).toPandas()
    assert len(themes) and (themes.top_category_share <= 0.6).all()
    for theme, yearly_counts in themes.groupby("theme"):
        has_theme = normalised.str.contains(f" {theme.upper()} ", regex=False)
        assert (
            dict(zip(yearly_counts.year_num, yearly_counts.reports))
            == reports.year_num[has_theme].value_counts().to_dict()
        )
