"""Hotspot clustering: k-means in Spark over positions, weighted by incident count.

Initialisation uses k-means|| (Bahmani et al., 2012), which is independent of the bounding box. An
outlier far from the city therefore costs one centre, but no extra iterations.
"""

from itertools import count
from math import dist, isqrt
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, least, lit

from beatbook.functions.predicates import has_position
from beatbook.operators.relational import count_by, create_small_dataframe, top_k
from beatbook.sources.folders import workspace

# MLlib's iterations are only a warm start for the refinement loop, which runs until convergence.
_INITIAL_PASSES = 200

_SCHEMA = "cluster_id int, centre_x double, centre_y double, incidents bigint, squared_error double"


class Clustering(NamedTuple):
    """Each centre's x, y, incident count and squared error, and the number of iterations run."""

    centres: list[tuple[float, float, int, float]]
    passes: int


def hotspot_clusters(
    reports: DataFrame, k: int = 16, tolerance_m: float = 24.0, seed: int = 0
) -> DataFrame:
    """Return ``k`` centres, or one per position if there are fewer, numbered from west to east.

    Every cluster is non-empty, with its centre within ``tolerance_m`` of its incidents' mean
    position. The counts and squared errors are exact.
    """
    counts = count_by(reports.filter(has_position()), "x_m", "y_m")
    with workspace(reports.sparkSession, "centres") as materialize:
        positions = materialize(
            counts.selectExpr("double(x_m) AS x", "double(y_m) AS y", "incidents")
        )
        centres = (
            []
            if positions.isEmpty()
            else fit_centres(positions, k, tolerance_m, seed).centres
        )
    return create_small_dataframe(
        reports.sparkSession,
        [(i, *centre) for i, centre in enumerate(centres)],
        _SCHEMA,
    )


def fit_centres(
    positions: DataFrame, k: int, tolerance_m: float, seed: int = 0
) -> Clustering:
    """Cluster ``x`` and ``y`` weighted by ``incidents``, with at most a uniform grid's error."""
    initial_centres, n_iter = _grid_means(positions, isqrt(k)), 0
    if 1 < k < positions.count():
        points = positions.select(
            array_to_vector(array("x", "y")).alias("features"), "incidents"
        )
        params = {"k": k, "tol": tolerance_m, "maxIter": _INITIAL_PASSES, "seed": seed}
        model = KMeans(weightCol="incidents", **params).fit(points)
        n_iter = model.summary.numIter
        grid_error = sum(
            cluster.error
            for cluster in _summarise_clusters(
                _assign_clusters(positions, initial_centres)
            )
        )
        if model.summary.trainingCost < grid_error:
            initial_centres = [
                tuple(centre.tolist()) for centre in model.clusterCenters()
            ]
    return _refine_centres(positions, initial_centres, k, tolerance_m, n_iter)


def _refine_centres(
    positions: DataFrame, centres: list[tuple], k: int, tolerance_m: float, n_iter: int
) -> Clustering:
    """Run Lloyd's algorithm, reseeding empty clusters. It terminates as the error only falls."""
    for iteration in count(n_iter + 1):
        centres = sorted(centres)
        assigned = _assign_clusters(positions, centres)
        clusters = _summarise_clusters(assigned)
        seeds = _find_farthest_positions(assigned, k - len(clusters))
        if not seeds and all(
            dist((c.x, c.y), centres[c.cluster]) <= tolerance_m for c in clusters
        ):
            return Clustering(
                [(*centres[c.cluster], c.incidents, c.error) for c in clusters],
                iteration,
            )
        centres = [(row.x, row.y) for row in clusters + seeds]


def _weighted_means() -> list[Column]:
    means = [
        expr(f"sum({axis} * incidents) / sum(incidents) AS {axis}") for axis in "xy"
    ]
    return [*means, F.sum("incidents").alias("incidents")]


def _grid_means(positions: DataFrame, n_bins: int) -> list[tuple]:
    """Return the cell centroids of an ``n_bins`` by ``n_bins`` grid over the bounding box."""
    bounds = positions.selectExpr("min(x)", "max(x)", "min(y)", "max(y)").first()
    cell_keys = [
        least(floor((col(axis) - low) * n_bins / max(high - low, 1)), lit(n_bins - 1))
        for axis, low, high in (("x", *bounds[:2]), ("y", *bounds[2:]))
    ]
    means = positions.groupBy(*cell_keys).agg(*_weighted_means())
    return [(mean.x, mean.y) for mean in means.collect()]


def _assign_clusters(positions: DataFrame, centres: list[tuple]) -> DataFrame:
    """Add the nearest ``cluster`` (lowest index on ties) and the ``squared`` distance to it."""
    sq_distances = (f"pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2)" for x, y in centres)
    return positions.withColumn(
        "squares", expr(f"array({', '.join(sq_distances)})")
    ).selectExpr(
        *positions.columns,
        "array_min(squares) AS squared",
        "array_position(squares, array_min(squares)) - 1 AS cluster",
    )


def _summarise_clusters(assigned: DataFrame) -> list[Row]:
    """Collect each non-empty cluster's centroid, incident count and error, sorted by cluster."""
    error = expr("sum(squared * incidents) AS error")
    return sorted(assigned.groupBy("cluster").agg(*_weighted_means(), error).collect())


def _find_farthest_positions(assigned: DataFrame, n_missing: int) -> list[Row]:
    """Pick up to ``n_missing`` new centres: the farthest positions that aren't already centres."""
    if not n_missing:
        return []
    return top_k(
        assigned.filter("squared > 1e-6"), n_missing, "squared", "x", "y"
    ).collect()
