"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from coldhaul.queries import (
    lake,
    loads,
    logistics,
    messages,
    predictions,
    quality,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions, keyed by name and in module order."""
    return {
        name: member
        for module in (
            lake,
            loads,
            quality,
            sales,
            logistics,
            messages,
            streams,
            predictions,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
