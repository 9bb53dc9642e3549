"""Union helpers for storing multiple record types in one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def tag_union(
    dfs_by_kind: Mapping[str, DataFrame], shared_columns: Sequence[str] = ()
) -> DataFrame:
    """Build a tagged union of ``shared_columns``, a ``kind`` tag and one struct per kind (null for other kinds)."""

    def tag_rows(kind: str, df: DataFrame) -> DataFrame:
        record = struct(*(name for name in df.columns if name not in shared_columns))
        return df.select(*shared_columns, lit(kind).alias("kind"), record.alias(kind))

    return union_all(tag_rows(kind, df) for kind, df in dfs_by_kind.items())


def split_union(tagged_df: DataFrame) -> dict[str, DataFrame]:
    """Split the output of ``tag_union`` back into its input DataFrames, keyed by kind."""
    kind_index = tagged_df.columns.index("kind")
    shared_columns = tagged_df.columns[:kind_index]
    kinds = tagged_df.columns[kind_index + 1 :]
    return {
        kind: tagged_df.filter(col("kind") == kind).select(
            *shared_columns, f"`{kind}`.*"
        )
        for kind in kinds
    }
