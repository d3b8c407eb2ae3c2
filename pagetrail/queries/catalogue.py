"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagetrail.queries import (
    articles,
    changes,
    cleaning,
    crossings,
    graph,
    pages,
    topics,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public ``(spark, data_dir)`` function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            articles,
            changes,
            cleaning,
            crossings,
            graph,
            pages,
            topics,
            traffic,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
