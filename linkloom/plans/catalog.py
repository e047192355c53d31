"""Registry for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans import (
    change_feed,
    dump_health,
    dump_markup,
    dump_ranks,
    estimates,
    link_ranks,
    link_structure,
    models,
    steps,
    stored_graph,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    dump_ranks,
    dump_markup,
    dump_health,
    stored_graph,
    change_feed,
    link_ranks,
    link_structure,
    streams,
    estimates,
    models,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def expected_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
