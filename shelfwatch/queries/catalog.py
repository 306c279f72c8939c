"""Registry for looking up built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.queries import (
    archive,
    daily,
    feeds,
    highlights,
    measures,
    models,
    packs,
    reports,
    series,
    shelves,
    streams,
    updates,
    yearly,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    feeds,
    archive,
    daily,
    series,
    highlights,
    yearly,
    shelves,
    measures,
    packs,
    reports,
    updates,
    streams,
    models,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
