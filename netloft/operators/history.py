"""Per-key history: first and last access times, and change detection between record versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, struct

from netloft.functions.json import to_canonical_json
from netloft.operators.ordering import with_previous_row
from netloft.session import settle


def logs_to_profiles(logs: DataFrame, entity_col: str, time_col: str) -> DataFrame:
    """Convert each log row to a single-access profile, dropping rows with a null entity or time."""
    access_time = col(time_col)
    return logs.select(
        entity_col, access_time.alias("first_access"), access_time.alias("last_access")
    ).dropna()


def merge_profiles(profiles: DataFrame, entity_col: str) -> DataFrame:
    """Merge profiles into one per entity. The result is unaffected by row order or duplicates."""
    return profiles.groupBy(entity_col).agg(
        F.min("first_access").alias("first_access"),
        F.max("last_access").alias("last_access"),
    )


def add_record_signature(
    df: DataFrame, type_name: str, columns: Sequence[str]
) -> DataFrame:
    """Add ``signature``, an MD5 digest that is the same for two rows exactly when their ``columns`` are equal."""
    canonical_json = to_canonical_json(
        struct(*columns), df.select(*columns).schema, keep_nulls=True
    )
    return df.withColumn("signature", md5(concat(lit(type_name), canonical_json)))


def flag_changes(
    versions: DataFrame, key: str, order_by: Sequence[str], previous_id_col: str
) -> DataFrame:
    """Compare each version's ``signature`` with that of the previous version of the same key.

    Adds ``changed``, which is also true for a key's first version, and ``previous_id_col``, which holds the
    previous version's value of the last ``order_by`` column.
    """
    lagged = with_previous_row(
        settle(versions), [key], order_by, [order_by[-1], "signature"]
    )
    previous = col("previous")
    changed = previous.isNull() | ~previous["signature"].eqNullSafe(col("signature"))
    return lagged.withColumns(
        {previous_id_col: previous[order_by[-1]], "changed": changed}
    ).drop("previous")
