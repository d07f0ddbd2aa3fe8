"""Find the periods of any length in which daily case counts most exceed their expected values.

Scoring every pair of start and end days would take quadratic time, so the search uses branch and
bound. Day ranges are bisected repeatedly, and a pair of start and end ranges is pruned as soon as
its upper bound falls below the best score so far. The search is vectorized across all series.
"""

from typing import NamedTuple

import numpy as np

from beatbook.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Prevents rounding errors from pruning a period whose score equals its upper bound.
_TOLERANCE_FACTOR = 1 + 1e-9


class CumulativeCounts(NamedTuple):
    """Prefix sums of observed (``seen_*``) and expected (``due_*``) cases for concatenated series.

    Each day with cases has one entry. ``*_before`` excludes that day and ``*_through`` includes it.
    """

    seen_before: np.ndarray
    seen_through: np.ndarray
    due_before: np.ndarray
    due_through: np.ndarray

    def measure(self, first: np.ndarray, last: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the observed ``cases``, ``expected`` cases and ``score`` of each period."""
        cases = self.seen_through[last] - self.seen_before[first]
        expected = self.due_through[last] - self.due_before[first]
        return {
            "cases": cases,
            "expected": expected,
            "score": _log_likelihood_ratio(cases - expected, expected),
        }


def find_disjoint_periods(
    counts: CumulativeCounts, starts: np.ndarray, ends: np.ndarray, min_score: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last day indices of each series' top-scoring disjoint periods.

    Selects the best period, then repeats the search on either side of it. ``starts`` and ``ends``
    are the inclusive bounds of each series. Periods scoring below ``min_score`` are excluded.
    """
    min_tables = _build_range_min_tables(counts)
    first_days, last_days = [starts[:0]], [ends[:0]]
    while len(starts):
        series, first, last = _find_best_periods(
            counts, min_tables, starts, ends, min_score
        )
        first_days.append(first)
        last_days.append(last)
        starts = np.append(starts[series], last + 1)
        ends = np.append(first - 1, ends[series])
        starts, ends = starts[starts <= ends], ends[starts <= ends]
    return np.concatenate(first_days), np.concatenate(last_days)


def _log_likelihood_ratio(excess: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Compute the Poisson log-likelihood ratio.

    The ratio increases with ``excess`` and decreases with ``expected``.
    """
    excess = np.maximum(excess, 0)
    return (expected + excess) * np.log1p(excess / expected) - excess


def _build_range_min_tables(counts: CumulativeCounts) -> list[np.ndarray]:
    """Build range-minimum tables over blocks of 1, 2, 4, ... days.

    Each table holds the minima of the cumulative surplus before a day, the cumulative shortfall
    through a day, and the expected count for a single day.
    """
    surplus = counts.seen_before - counts.due_before
    shortfall = counts.due_through - counts.seen_through
    levels = [np.array([surplus, shortfall, counts.due_through - counts.due_before])]
    while (n := levels[-1].shape[1]) > 1:
        levels.append(np.minimum.reduceat(levels[-1], np.arange(0, n, 2), axis=1))
    return levels


def _find_best_periods(
    counts: CumulativeCounts,
    min_tables: list[np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    min_score: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each series that reaches ``min_score`` and its best period, the earliest on ties."""
    best_scores = np.full(len(starts), float(min_score))
    series = np.arange(len(starts))
    first = last = np.zeros_like(series)
    for level in reversed(range(len(min_tables))):
        series = np.repeat(series, 4)
        first = (2 * first[:, None] + [0, 0, 1, 1]).ravel()
        last = (2 * last[:, None] + [0, 1, 0, 1]).ravel()
        in_bounds = (first <= last) & (first >= starts[series] >> level)
        in_bounds &= last <= ends[series] >> level
        series = series[in_bounds]
        first = first[in_bounds]
        last = last[in_bounds]

        min_surplus, min_shortfall, min_expected = min_tables[level]
        start, end = starts[series], ends[series]
        latest_first = np.minimum(((first + 1) << level) - 1, end)
        earliest_last = np.maximum(last << level, start)
        shortest_expected = (
            counts.due_through[earliest_last] - counts.due_before[latest_first]
        )
        upper_bound = _TOLERANCE_FACTOR * _log_likelihood_ratio(
            -min_shortfall[last] - min_surplus[first],
            np.maximum(shortest_expected, min_expected[first]),
        )

        candidates = np.flatnonzero(upper_bound >= best_scores[series])
        longest_periods = (
            np.maximum(first << level, start),
            np.minimum(((last + 1) << level) - 1, end),
        )
        scores = counts.measure(
            *(endpoints[candidates] for endpoints in longest_periods)
        )["score"]
        np.maximum.at(best_scores, series[candidates], scores)
        candidates = upper_bound >= best_scores[series]
        series = series[candidates]
        first = first[candidates]
        last = last[candidates]

    order = np.lexsort((last, first, -counts.measure(first, last)["score"], series))
    best_indices = order[np.diff(series[order], prepend=-1) > 0]
    return series[best_indices], first[best_indices], last[best_indices]
