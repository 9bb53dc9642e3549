"""Ordered chains of user-defined steps that transform or filter batch or streaming records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from netloft.functions.periods import Span


@dataclass(frozen=True, eq=False)
class Step:
    """A step that adds or replaces the columns in ``change``, then filters rows by the ``keep`` predicate."""

    name: str
    change: Mapping[str, Column] = field(default_factory=dict)
    keep: Column | None = None


def period_filter_step(time_col: str, time_range: Span) -> Step:
    return Step("period", keep=time_range.holds(col(time_col)))


def apply_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps in order and return the rows that pass every filter."""
    for step in steps:
        df = df.withColumns(dict(step.change))
        if step.keep is not None:
            df = df.filter(step.keep)
    return df


def trace_steps(df: DataFrame, steps: Sequence[Step]) -> DataFrame:
    """Apply the steps without removing rows, recording the step that rejected each row in ``dropped_by``.

    Later steps don't modify a rejected row. ``dropped_by`` is null for rows that pass every filter.
    """
    df = df.withColumn("dropped_by", lit(None).cast("string"))
    is_active = col("dropped_by").isNull()
    for step in steps:
        old_values = {name: col(name) for name in df.columns if name in step.change}
        df = df.withColumns(
            {
                name: when(is_active, value).otherwise(old_values.get(name))
                for name, value in step.change.items()
            }
        )
        if step.keep is not None:
            drop_reason = when(step.keep, None).otherwise(step.name)
            df = df.withColumn("dropped_by", coalesce("dropped_by", drop_reason))
    return df
