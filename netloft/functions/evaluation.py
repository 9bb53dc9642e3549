"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark skips subexpression elimination in branches and lambdas."""
    return transform(array(value), lambda bound: func(bound))[0]


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters read the computed column instead of re-evaluating ``value``.

    Use it only as a top-level column expression, at most once per ``select`` or ``withColumn``.
    """
    return explode(array(value))
