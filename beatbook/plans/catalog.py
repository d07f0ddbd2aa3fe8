"""Registry of all ready-to-run queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans import (
    changes,
    districts,
    enrichment,
    estimates,
    live,
    loading,
    models,
    outputs,
    patrol,
    places,
    quality,
    resolutions,
    trends,
    volume,
    zones,
)

_QUERY_MODULES = (
    loading,
    changes,
    volume,
    districts,
    resolutions,
    zones,
    outputs,
    enrichment,
    quality,
    trends,
    patrol,
    places,
    live,
    estimates,
    models,
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def summary(self) -> str:
        """The first line of the query function's docstring."""
        return inspect.getdoc(self.run).splitlines()[0]


QUERIES = {
    name: Query(member, getattr(module, f"{name.upper()}_SQL", None))
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
