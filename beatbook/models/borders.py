"""Learn district borders from the positions of each district's reports.

The baseline prediction for a position is the district with the nearest centroid. A multi-resolution
grid overrides the baseline where it is clearly wrong. Reports vote in their own cell and, with less
weight, in neighbouring cells, and votes are grouped by the report's own baseline prediction. The
finest cell with a confident result decides, so borders are sharp where reports are dense, while an
isolated mislabelled report, or a cell that merely straddles a border, has no effect.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    explode,
    expr,
    hypot,
    lit,
    struct,
)

from beatbook.functions.grid import cell_columns, floor_div
from beatbook.functions.predicates import has_position
from beatbook.operators.hotspots import cell_counts, explode_to_neighbours
from beatbook.operators.relational import argmax_label, sum_by
from beatbook.operators.skew import broadcast_if_small
from beatbook.sources.folders import workspace

# Cell sizes in metres, each a multiple of the first. The coarsest cells cover every position.
RESOLUTIONS = (25, 100, 400, 1600, 25 * 2**27)

# A report's votes in its own cell. Adjacent cells get half as many, and diagonal cells a quarter.
_OWN_VOTES = 4

# To override the baseline, a district must lead by this many standard deviations of a 50/50 vote.
_MIN_LEAD_RATIO = 1.5

_VOTE_KEYS = ["metres", "cell_x", "cell_y", "guess"]


@dataclass(frozen=True)
class BorderMap:
    """A district classifier: the baseline ``guess``, and ``cells`` with a confident ``winner``."""

    guess: Column
    cells: DataFrame
    resolutions: Sequence[int]

    @classmethod
    def train(
        cls, reports: DataFrame, resolutions: Sequence[int] = RESOLUTIONS
    ) -> "BorderMap":
        """Train on deduplicated reports with a position. Districts must be on the district list."""
        finest = resolutions[0]
        factor = col("metres") / finest
        coarse_cols = (
            floor_div(name, factor).alias(name) for name in ("cell_x", "cell_y")
        )
        located = reports.filter(has_position()).select(
            "report_id", "district", "x_m", "y_m"
        )
        with workspace(reports.sparkSession, "borders") as materialize:
            deduped = materialize(located.distinct())
            baseline = _nearest_centroid_district(deduped)
            counts = cell_counts(
                deduped.withColumn("guess", baseline), finest, "guess", "district"
            )
            layers = counts.withColumn("metres", _explode_resolutions(resolutions))
            layers = sum_by(layers, "guess", "district", "metres", *coarse_cols)
            return cls(
                baseline, broadcast_if_small(_find_confident_cells(layers)), resolutions
            )

    def predict(self, reports: DataFrame) -> DataFrame:
        """``predicted_district`` for each located report; null only if there was no training."""
        return (
            reports.filter(has_position())
            .withColumn("guess", self.guess)
            .withColumn("metres", _explode_resolutions(self.resolutions))
            .select(
                "report_id", "district", "guess", "metres", *cell_columns(col("metres"))
            )
            .join(self.cells, _VOTE_KEYS, "left")
            .groupBy("report_id", "district", "guess")
            .agg(
                expr(
                    "min_by(winner, metres) FILTER (WHERE winner IS NOT NULL) AS winner"
                )
            )
            .selectExpr(
                "report_id", "district", "coalesce(winner, guess) AS predicted_district"
            )
        )


def _explode_resolutions(resolutions: Sequence[int]) -> Column:
    return explode(lit(list(resolutions)))


def _nearest_centroid_district(reports: DataFrame) -> Column:
    """Return the district with the nearest centroid. The district list bounds the collect."""
    centroids = reports.groupBy("district").agg(avg("x_m"), avg("y_m")).collect()
    distances = [
        struct(hypot(col("x_m") - x, col("y_m") - y), lit(name).alias("name"))
        for name, x, y in centroids
    ]
    return (
        array_min(array(*distances))["name"] if distances else lit(None).cast("string")
    )


def _find_confident_cells(layers: DataFrame) -> DataFrame:
    """Find cells where the baseline leads by over one report, or another district clearly wins."""
    votes = explode_to_neighbours(layers).withColumn(
        "votes", expr(f"incidents * shiftright({_OWN_VOTES}, abs(dx) + abs(dy))")
    )
    min_margin = f"if(winner = guess, {_OWN_VOTES}, {_MIN_LEAD_RATIO} * sqrt({_OWN_VOTES} * (own + rival)))"
    return (
        sum_by(votes, *_VOTE_KEYS, "district", measure="votes")
        .groupBy(*_VOTE_KEYS)
        .agg(
            argmax_label("votes", "district").alias("winner"),
            expr("max(if(district = guess, votes, 0)) AS own"),
            expr("max(if(district = guess, 0, votes)) AS rival"),
        )
        .filter(f"abs(own - rival) > {min_margin}")
        .select(*_VOTE_KEYS, "winner")
    )
