"""Tests comparing patrol posts, beats and cluster centres with brute-force references."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from beatbook.models.centres import fit_centres, hotspot_clusters
from beatbook.models.posts import patrol_post_locations
from beatbook.operators.patrol import patrol_beat_cover
from beatbook.plans import models, patrol
from beatbook.sources.folders import scratch_table
from tests import builders
from tests.compare import query_duckdb

NEIGHBOUR_OFFSETS = list(product((-1, 0, 1), repeat=2))


def make_located_reports(spark, points):
    rows = [{"x_m": x, "y_m": y} for x, y in points]
    return builders.reports(spark, rows, district="PARK", time_text="09:00")


def mean_distance(points: np.ndarray, location) -> float:
    return np.hypot(*(points - location).T).mean()


def min_mean_distance(points: np.ndarray) -> float:
    """Minimise the mean distance by nested ternary search, which works because it is convex."""

    def ternary_search(cost, values):
        low, high = values.min(), values.max()
        while high - low > 1e-3:
            left = low + (high - low) * 0.49
            right = low + (high - low) * 0.51
            low, high = (low, right) if cost(left) <= cost(right) else (left, high)
        return cost(low)

    return ternary_search(
        lambda x: ternary_search(lambda y: mean_distance(points, (x, y)), points[:, 1]),
        points[:, 0],
    )


def assert_near_optimal_post(post, points: np.ndarray) -> None:
    assert post.incidents == len(points)
    assert post.mean_distance == pytest.approx(
        mean_distance(points, (post.post_x, post.post_y))
    )
    assert post.mean_distance <= 1.001 * min_mean_distance(points)


def test_every_post_is_within_tolerance_of_optimum(spark, data_dir):
    shifts = query_duckdb(
        data_dir,
        """SELECT district, hour_num // 8 * 8 AS shift, x_m, y_m FROM incidents
           WHERE district <> 'NA' AND located AND hour_num IS NOT NULL""",
    ).groupby(["district", "shift"])
    posts = patrol.patrol_post_locations(spark, data_dir).collect()
    assert sorted(post[:2] for post in posts) == sorted(shifts.groups)
    for post in posts:
        assert_near_optimal_post(
            post, shifts.get_group(post[:2])[["x_m", "y_m"]].to_numpy(float)
        )


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(7, -3)] * 3, id="one place"),
        pytest.param(
            [(10, 10)] * 501 + [(5000, 9000)] * 499,
            id="two places of nearly equal weight",
        ),
        pytest.param([(10, 10)] * 5000 + [(11, 10)], id="one place outweighs all"),
        pytest.param([(n**3, 2 * n**3) for n in range(1, 60)], id="a line"),
        pytest.param(
            [(1, 2), (3, 1), (2, 5), (4, 4), (2**31 - 1, -(2**31))], id="a far outlier"
        ),
    ],
)
def test_post_is_near_optimal_for_degenerate_inputs(spark, points):
    [post] = patrol_post_locations(make_located_reports(spark, points)).collect()
    assert_near_optimal_post(post, np.array(points, float))


def reference_greedy_beats(points, max_beats: int = 12) -> list[tuple]:
    uncovered = Counter((x // 200, y // 200) for x, y in points)
    centres, selected = sorted(uncovered), []
    while uncovered and len(selected) < max_beats:
        x, y = max(
            centres,
            key=lambda c: sum(
                uncovered[c[0] + dx, c[1] + dy] for dx, dy in NEIGHBOUR_OFFSETS
            ),
        )
        gain = sum(uncovered.pop((x + dx, y + dy), 0) for dx, dy in NEIGHBOUR_OFFSETS)
        selected.append(
            (
                len(selected) + 1,
                x,
                y,
                gain,
                (len(points) - uncovered.total()) / len(points),
            )
        )
    return selected


def test_beat_cover_matches_greedy_reference(spark, data_dir):
    points = (
        query_duckdb(data_dir, "SELECT x_m, y_m FROM incidents WHERE located")
        .to_numpy()
        .tolist()
    )
    assert builders.collect_tuples(
        patrol.patrol_beat_cover(spark, data_dir)
    ) == reference_greedy_beats(points)


@pytest.mark.parametrize("side", [1, 4, 40])
def test_beat_cover_on_uniform_grid_breaks_ties_and_stops_at_full_coverage(spark, side):
    points = [(200 * x - 401, 200 * y - 401) for x, y in product(range(side), repeat=2)]
    assert builders.collect_tuples(
        patrol_beat_cover(make_located_reports(spark, points))
    ) == reference_greedy_beats(points)


def assert_good_clusters(clusters, points: np.ndarray) -> None:
    clusters = sorted(clusters.collect())
    centres = [(cluster.centre_x, cluster.centre_y) for cluster in clusters]
    assert [c.cluster_id for c in clusters] == list(
        range(min(16, len(np.unique(points, axis=0))))
    )
    assert centres == sorted(centres)
    sq_dists = ((points[:, None] - np.array(centres)) ** 2).sum(axis=2)
    for cluster, centre in zip(clusters, centres):
        members = sq_dists.argmin(axis=1) == cluster.cluster_id
        assert cluster.incidents == members.sum() > 0
        assert cluster.squared_error == pytest.approx(
            sq_dists[members, cluster.cluster_id].sum()
        )
        assert np.hypot(*(points[members].mean(axis=0) - centre)) <= 25

    axis_bins = (
        (points - points.min(axis=0)) * 4 // np.maximum(np.ptp(points, axis=0), 1)
    )
    cell_ids = np.minimum(axis_bins, 3) @ [4, 1]
    grid_error = sum(
        points[cell_ids == i].var(axis=0).sum() * (cell_ids == i).sum()
        for i in set(cell_ids)
    )
    assert sum(cluster.squared_error for cluster in clusters) <= 1.001 * grid_error


def test_clusters_converge_and_are_no_worse_than_uniform_grid(spark, data_dir):
    points = query_duckdb(
        data_dir, "SELECT x_m, y_m FROM incidents WHERE located"
    ).to_numpy(float)
    assert_good_clusters(models.hotspot_clusters(spark, data_dir), points)


@pytest.mark.parametrize(
    "points",
    [
        pytest.param([(5, 5)] * 4, id="one position"),
        pytest.param(
            [(1, 1), (1, 2), (2, 1), (900_000, 1)] * 3,
            id="fewer positions than centres",
        ),
        pytest.param(
            [(n, 1) for n in range(16)] * 2, id="as many positions as centres"
        ),
        pytest.param(
            [*product(range(1, 900, 90), repeat=2), (2**31 - 1, 0)], id="a far outlier"
        ),
    ],
)
def test_clustering_handles_degenerate_inputs(spark, points):
    assert_good_clusters(
        hotspot_clusters(make_located_reports(spark, points)), np.array(points, float)
    )


def test_single_outlier_adds_few_iterations(spark):
    def fit(positions):
        return fit_centres(scratch_table(positions, "positions"), k=16, tolerance_m=24)

    columns = (
        "hash(id) % 6000 * 1D AS x",
        "hash(id, 1) % 6000 * 1D AS y",
        "9L AS incidents",
    )
    inliers = spark.range(4000, numPartitions=2).selectExpr(*columns)
    baseline = fit(inliers)
    with_outlier = fit(inliers.union(spark.sql("SELECT 2e6, 2e6, 1L")))
    assert with_outlier.centres[-1] == (2e6, 2e6, 1, 0)
    assert with_outlier.passes <= 1.5 * baseline.passes
