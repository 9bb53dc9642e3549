"""Connected components of an edge list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from netloft.operators.joins import prepare_lookup
from netloft.session import materialize_with_metrics


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``component_id``, the minimum reachable id, for each node of a two-column edge list.

    The minimum node of each component is omitted. In each iteration, a node's parent is its smallest neighbour.
    The edge to the parent is redirected to the grandparent (pointer jumping), and every other edge is moved to the
    parents of its endpoints, until only star graphs remain. This converges in a few iterations even for long
    chains, and never collects a node's adjacency list.
    """
    src, dst = map(col, edge_list_df.columns)
    edges_df, num_changed = _orient_edges(edge_list_df, src, dst, lit(True))
    while num_changed:
        parents_df = prepare_lookup(
            edges_df.groupBy("node").agg(F.min("lower").alias("parent"))
        )
        joined_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("lower", "lower_parent"), "lower", "left"
        )
        is_parent_edge = col("lower") == col("parent")
        edges_df, num_changed = _orient_edges(
            joined_df,
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("lower_parent", "lower"),
            ~is_parent_edge | col("lower_parent").isNotNull(),
        )
    return edges_df.select(
        col("node").alias("doc_id"), col("lower").alias("component_id")
    )


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> tuple[DataFrame, int]:
    """Materialize the distinct edges from ``node`` to a ``lower`` id, and return them with the number that changed."""
    grouped = df.filter(src != dst).groupBy(
        greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    )
    edges_df, metrics = materialize_with_metrics(
        grouped.agg(F.max(changed).alias("moved")), moving=count_if("moved")
    )
    return edges_df.drop("moved"), metrics["moving"]
