"""Helpers for preparing the lookup side of a join.

Spark's size estimates are unreliable after joins and explodes, so the lookup side is materialized and measured,
and broadcast only if it is small enough. Otherwise it enters a shuffle join as a plain scan, the only plan shape
for which adaptive query execution (AQE) splits skewed partitions on the other side.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from netloft.session import session_setting, settle, materialize_with_metrics

RESOURCE_BROADCAST_THRESHOLD_KEY = "spark.netloft.resourceBroadcastBytes"
DEFAULT_RESOURCE_BROADCAST_THRESHOLD = 256 << 20

_MAX_IN_FILTER_TERMS = 10_000
_SMALL_IN_FILTER_SIZE = 100


def broadcast_limit(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def broadcast_if_small(rows: DataFrame, size_bytes: int, threshold: int) -> DataFrame:
    return rows.hint("broadcast" if size_bytes <= threshold else "merge")


def prepare_lookup(rows: DataFrame, at_least: int = 0) -> DataFrame:
    """Materialize a lookup table that grows with the data, broadcasting it if it fits the session threshold.

    ``at_least`` sets a minimum threshold in bytes, which is useful when the other side has very large rows. It is
    ignored if broadcasting is disabled.
    """
    threshold = broadcast_limit(rows.sparkSession)
    return _prepare_join_side(
        rows, max(threshold, at_least) if threshold >= 0 else threshold
    )[0]


def prepare_lookup_with_stats(
    rows: DataFrame, **aggs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``prepare_lookup``, but also return the table's size and the results of ``aggs``."""
    return _prepare_join_side(rows, broadcast_limit(rows.sparkSession), **aggs)


def prepare_resource(rows: DataFrame) -> DataFrame:
    """Prepare a lookup table loaded from a resource file, such as a dictionary or the IP ranges."""
    return prepare_resource_with_stats(rows)[0]


def prepare_resource_with_stats(
    rows: DataFrame, **aggs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``prepare_resource``, but also return the table's size and the results of ``aggs``.

    Resources don't grow with log volume, and broadcasting them avoids shuffling the logs, so they use a higher
    threshold, ``spark.netloft.resourceBroadcastBytes``.
    """
    threshold = int(
        rows.sparkSession.conf.get(
            RESOURCE_BROADCAST_THRESHOLD_KEY, str(DEFAULT_RESOURCE_BROADCAST_THRESHOLD)
        )
    )
    return _prepare_join_side(rows, threshold, **aggs)


def lookup_join(
    table: DataFrame, lookup_df: DataFrame, keys: list[str], deal_by: str | None = None
) -> DataFrame:
    """Inner join a large table to ``lookup_df`` on ``keys``.

    If the result will be passed to ``repartition_by_key``, set ``deal_by`` to the table column it will be
    partitioned by. When ``lookup_df`` is broadcast, that shuffle then runs before the join, so each table row is
    shuffled once regardless of how many lookup rows it matches.
    """
    lookup, stats = prepare_lookup_with_stats(lookup_df, **_key_range_aggregates(keys))
    filtered = _push_down_key_filters(
        table, lookup.select(*keys), stats, _MAX_IN_FILTER_TERMS
    )
    if deal_by and stats["size"] <= broadcast_limit(table.sparkSession):
        filtered = repartition_by_key(filtered.join(lookup, keys, "left_semi"), deal_by)
    return filtered.join(lookup, keys)


def repartition_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Hash partition by ``key``. Spark skips the shuffle if the rows are already partitioned this way.

    The session's shuffle partition count is set explicitly so that AQE doesn't coalesce partitions, because the
    rows may still fan out downstream.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key
    )


def prefilter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``table`` to ``keys`` ahead of a shuffle, provided ``keys`` is small enough to broadcast."""
    lookup, stats = prepare_lookup_with_stats(
        keys, **_key_range_aggregates(keys.columns)
    )
    if stats["size"] > broadcast_limit(table.sparkSession):
        return table
    return _push_down_key_filters(table, lookup, stats, _SMALL_IN_FILTER_SIZE).join(
        lookup, keys.columns, "left_semi"
    )


def _key_range_aggregates(keys: list[str]) -> dict[str, Column]:
    return {
        f"extent_{name}": struct(F.count(name), F.min(name), F.max(name))
        for name in keys
    }


def _push_down_key_filters(
    table: DataFrame, keys: DataFrame, stats: dict[str, Any], max_in_values: int
) -> DataFrame:
    """Filter each join key by an IN list, or else a min/max range, to enable data skipping on sorted tables."""
    for name, data_type in keys.dtypes:
        count, min_value, max_value = stats[f"extent_{name}"]
        if 0 < count <= max_in_values:
            # Parsing one SQL expression is much faster than building thousands of literal columns.
            hex_keys = sorted(
                {
                    key
                    for (key,) in keys.select(F.hex(col(name).cast("string")))
                    .dropna()
                    .collect()
                }
            )
            in_list = ", ".join(
                f"CAST(string(X'{key}') AS {data_type})" for key in hex_keys
            )
            table = table.filter(f"`{name}` IN ({in_list})")
        else:
            table = table.filter(col(name).between(min_value, max_value))
    return table


def prepare_partitioned_lookup(rows: DataFrame, key: str) -> DataFrame:
    """Partition and sort a large lookup table with unique keys once, so repeated joins can reuse the layout."""
    materialized = settle(rows)
    partitioned = materialized.repartition(
        max(materialized.rdd.getNumPartitions(), 1), key
    ).sortWithinPartitions(key)
    # A checkpoint preserves its output partitioning only when AQE is disabled.
    with session_setting(rows.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return settle(partitioned).hint("merge")


def _prepare_join_side(
    rows: DataFrame, threshold: int, **aggs: Column
) -> tuple[DataFrame, dict[str, Any]]:
    size_exprs = [str(16 * len(rows.columns))]
    for name, data_type in rows.dtypes:
        if data_type in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif "<" in data_type:
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    size_bytes = expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")
    materialized, stats = materialize_with_metrics(rows, size=size_bytes, **aggs)
    return broadcast_if_small(materialized, stats["size"], threshold), stats
