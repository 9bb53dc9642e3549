"""Order-dependent operations that stay parallel under heavy key skew.

A window partitioned by key would send all rows of a hot key to a single task. These functions use partial
aggregation or range partitioning on the full sort order instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from netloft.operators.joins import prepare_lookup
from netloft.session import settle

_BLOCK_ROWS = 4000


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the last row per key according to ``order_by``, with any ``aggs`` computed over all the key's rows.

    With partial aggregation, each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("latest")
    grouped = df.groupBy(*keys).agg(
        latest, *(agg.alias(name) for name, agg in aggs.items())
    )
    return grouped.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns), *aggs
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col``, the 0-based row number by ``order_by``, either globally or per ``within`` group.

    Rows are range partitioned, sorted and materialized, then offset by the row count of the preceding partitions.
    Range partitioning samples the input, so materialize an expensive input first.
    """
    sorted_df = df.repartitionByRange(*within, *order_by).sortWithinPartitions(
        *within, *order_by
    )
    with_ids = settle(
        sorted_df.withColumns(
            {"_range": spark_partition_id(), output_col: monotonically_increasing_id()}
        )
    )
    partition_stats = (
        with_ids.groupBy("_range").agg(F.min(output_col), count("*")).collect()
    )  # One row per partition.
    offsets, total = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = total - first_id
        total += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    numbered = with_ids.withColumn(
        output_col, col(output_col) + expr(f"array({offsets_sql})[_range]")
    ).drop("_range")
    if not within:
        return numbered
    grouped = numbered.withColumn("_group", struct(*within))
    starts = prepare_lookup(
        grouped.groupBy("_group").agg(F.min(output_col).alias("_start"))
    )
    return (
        grouped.join(starts, "_group")
        .withColumn(output_col, col(output_col) - col("_start"))
        .drop("_group", "_start")
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    block_rows: int = _BLOCK_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row with the same key, or null for the first row.

    Rows are numbered globally and split into fixed-size blocks. The last row of each block is duplicated into the
    next, so the lag window only needs one block at a time.
    """
    numbered = add_row_numbers(df, [*keys, *order_by], "_number")
    block_id = expr(f"_number div {block_rows}")
    target_blocks = explode(sequence(block_id, expr(f"(_number + 1) div {block_rows}")))
    block_window = Window.partitionBy("_block").orderBy("_number")
    same_key = lag(struct(*keys)).over(block_window) == struct(*keys)
    return (
        numbered.withColumn("_block", target_blocks)
        .withColumn(
            "previous", when(same_key, lag(struct(*columns)).over(block_window))
        )
        .filter(col("_block") == block_id)
        .drop("_number", "_block")
    )


def take_ordered(
    df: DataFrame, order_by: Sequence[Column | str], n: int = 10
) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` as a DataFrame, using a per-task top-N instead of a full sort."""
    return df.orderBy(*order_by).limit(n)
