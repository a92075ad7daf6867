"""Registry of all public queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from salesift.queries import (
    audit,
    cleanup,
    loading,
    reports,
    review,
    shop,
    streams,
    updates,
    verification,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        loading,
        audit,
        cleanup,
        verification,
        reports,
        review,
        updates,
        streams,
        shop,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
