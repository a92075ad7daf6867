"""Memoization for functions that build large lists of column expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import ParamSpec, TypeVar

from pyspark import SparkContext

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")


def built_once(build: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Cache the decorated function's results per ``SparkContext``.

    Building each expression node takes several JVM calls, which adds up for a stream that applies
    the same rules to every micro-batch.
    """

    @lru_cache(maxsize=16)
    def cached_build(
        _context: SparkContext, *args: Arguments.args, **kwargs: Arguments.kwargs
    ):
        return build(*args, **kwargs)

    @wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        return cached_build(SparkContext.getOrCreate(), *args, **kwargs)

    return wrapper
