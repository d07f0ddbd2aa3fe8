"""Patrol posts at the geometric median of each district's incidents in each shift.

The standard iterative algorithm needs dozens of passes over the positions. Here each pass buckets
them by sector and ring around the current post and aggregates each bucket's weight and centroid.
The median of this small summary is the next candidate. Replacing points with their centroid never
increases the total distance to any location, so the summary also gives a lower bound on the optimal
mean distance. A post has converged once its exact mean distance is within tolerance of that bound,
usually after two passes.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from beatbook.functions.dates import shift_start
from beatbook.functions.predicates import has_district, has_position
from beatbook.operators.patrol import SHIFT_HOURS
from beatbook.operators.relational import count_by, parse_and_drop_invalid
from beatbook.session import get_parallelism
from beatbook.shipping import register_pickle_by_value
from beatbook.sources.folders import scratch_table

register_pickle_by_value(__name__)

# These limit a group to about 100,000 buckets and underestimate distances by less than 0.01%.
_SECTORS = 256
_RINGS_PER_DOUBLING = 8

_MAX_PASSES = 50
_GROUP_KEYS = ["district", "shift_start"]
_RESULT_COLUMNS = [*_GROUP_KEYS, "incidents", "post_x", "post_y", "mean_distance"]
_PASS_SCHEMA = (
    "district string, shift_start int, incidents bigint, post_x double, post_y double, "
    "mean_distance double, next_x double, next_y double, floor double"
)


def patrol_post_locations(
    reports: DataFrame, shift_hours: int = SHIFT_HOURS, tolerance: float = 0.0005
) -> DataFrame:
    """Find a post per known district and shift, minimising mean distance within ``tolerance``."""
    located_reports = reports.where(has_district() & has_position())
    valid_reports = parse_and_drop_invalid(
        located_reports, shift_start=shift_start(shift_hours)
    )
    positions = scratch_table(
        count_by(valid_reports, *_GROUP_KEYS, "x_m", "y_m"), "positions"
    )
    centroids = positions.groupBy(*_GROUP_KEYS).agg(
        expr("sum(double(x_m) * incidents) / sum(incidents) AS post_x"),
        expr("sum(double(y_m) * incidents) / sum(incidents) AS post_y"),
    )
    posts = scratch_table(centroids, "posts")
    has_converged = expr(f"mean_distance <= floor * {1 + tolerance} + 1e-12")
    # Summaries are small but slow to solve, so repartition across all cores regardless of size.
    num_partitions = get_parallelism(reports.sparkSession)
    converged_posts = []
    for _ in range(_MAX_PASSES):
        groups = (
            _aggregate_polar_buckets(positions, posts)
            .repartition(num_partitions, *_GROUP_KEYS)
            .groupBy(*_GROUP_KEYS)
        )
        evaluated = scratch_table(
            groups.applyInPandas(_evaluate_post, _PASS_SCHEMA), "posts"
        )
        converged_posts.append(evaluated.where(has_converged).select(_RESULT_COLUMNS))
        posts = evaluated.where(~has_converged).selectExpr(
            *_GROUP_KEYS, "next_x AS post_x", "next_y AS post_y"
        )
        if posts.isEmpty():
            return reduce(DataFrame.union, converged_posts)
    raise ArithmeticError(
        f"some posts are not within {tolerance} after {_MAX_PASSES} passes"
    )


def geometric_median(
    points: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the point that minimises weighted mean distance, and a lower bound on that distance.

    Uses the ellipsoid method, which doesn't slow down when the median is one of the input points.
    """
    weights = weights / weights.sum()

    def norms(vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(vectors[:, 0] ** 2 + vectors[:, 1] ** 2)

    def cost(location: np.ndarray) -> float:
        return weights @ norms(points - location)

    centre = best = weights @ points
    best_cost, lower_bound = cost(centre), 0.0
    # The distance from the mean to the median is at most the sum of their mean distances.
    axes = 2 * best_cost * np.eye(2)
    for _ in range(1_000):
        offsets = centre - points
        distances = norms(offsets)
        if (current_cost := weights @ distances) < best_cost:
            best, best_cost = centre, current_cost
        gradient = axes.T @ (
            (weights / np.where(distances > 0, distances, 1)) @ offsets
        )
        lower_bound = max(lower_bound, current_cost - np.hypot(*gradient))
        if best_cost - lower_bound <= 1e-5 * best_cost:
            break
        # Continue with the smallest ellipse enclosing the half in which the cost decreases.
        direction = gradient / np.hypot(*gradient)
        centre = centre - axes @ direction / 3
        axes = (2 / np.sqrt(3)) * (
            axes - (1 - 3**-0.5) * np.outer(axes @ direction, direction)
        )
    nearest = points[np.argmin(norms(points - best))]
    return (nearest if cost(nearest) <= best_cost else best), lower_bound


def _aggregate_polar_buckets(positions: DataFrame, posts: DataFrame) -> DataFrame:
    """Aggregate incidents, mean offset and total distance by sector and ring around each post."""
    offsets = positions.join(posts, _GROUP_KEYS).selectExpr(
        "*",
        "x_m - post_x AS dx",
        "y_m - post_y AS dy",
        f"floor(atan2(dy, dx) / (2 * pi()) * {_SECTORS}) AS sector",
        f"floor(log2(greatest(hypot(dx, dy), 0.25)) * {_RINGS_PER_DOUBLING}) AS ring",
    )
    return offsets.groupBy(*_GROUP_KEYS, "post_x", "post_y", "sector", "ring").agg(
        F.sum("incidents").alias("incidents"),
        expr("sum(dx * incidents) / sum(incidents) AS dx"),
        expr("sum(dy * incidents) / sum(incidents) AS dy"),
        expr("sum(hypot(dx, dy) * incidents) AS distance"),
    )


def _evaluate_post(buckets: pd.DataFrame) -> pd.DataFrame:
    """Return a group's current post, exact mean distance, next candidate and lower bound."""
    buckets = buckets.sort_values(["sector", "ring"])
    weights = buckets["incidents"].to_numpy()
    offset, lower_bound = geometric_median(buckets[["dx", "dy"]].to_numpy(), weights)
    post, incidents = buckets.iloc[:1], weights.sum()
    return post[[*_GROUP_KEYS, "post_x", "post_y"]].assign(
        incidents=incidents,
        mean_distance=buckets["distance"].sum() / incidents,
        next_x=post["post_x"] + offset[0],
        next_y=post["post_y"] + offset[1],
        floor=lower_bound,
    )
