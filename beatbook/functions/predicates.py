"""Filter predicates shared by the analyses."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

from beatbook.functions.text import quoted
from beatbook.schema import (
    ARREST_OUTCOMES,
    DELETE,
    UNKNOWN_DISTRICT,
    UNRESOLVED,
    ZONE_FLAGS,
)

# Matches decimal 1 with optional surrounding spaces: 1, 01, +1 and 1.0, but not 1.5, 11 or 1d.
_NUMBER_ONE = r"\A *\+?0*1(\.0*)? *\z"


def flag_is_set(name: str) -> Column:
    """Check whether a string flag represents the number 1. Never returns null or raises."""
    return coalesce(col(quoted(name)).rlike(_NUMBER_ONE), lit(False))


def in_zone(flag_cols: Sequence[str] = ZONE_FLAGS) -> Column:
    """Check whether any of a zone's boundary flags is set."""
    return reduce(operator.or_, map(flag_is_set, flag_cols))


def has_district(placeholder: str = UNKNOWN_DISTRICT) -> Column:
    """Check that the district is neither null nor the unknown-district placeholder."""
    return col("district") != placeholder


def has_text(name: str) -> Column:
    """Check that a column is neither null nor empty."""
    return col(name) != ""


def has_position() -> Column:
    """Check whether the incident was geocoded. The geocoder writes (0, 0) on failure."""
    return expr("x_m IS NOT NULL AND y_m IS NOT NULL AND (x_m != 0 OR y_m != 0)")


def is_arrest(outcomes: Sequence[str] = ARREST_OUTCOMES) -> Column:
    """Check whether the resolution is an arrest. Returns null if the resolution is null."""
    return col("resolution").isin(*outcomes)


def is_unresolved() -> Column:
    """Check whether the resolution marks the incident as still open."""
    return col("resolution") == UNRESOLVED


def is_delete() -> Column:
    """Check whether a change feed row is a delete event."""
    return col("change_kind") == DELETE
