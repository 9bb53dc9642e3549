"""Approximate nearest neighbour search by inner product, using one vantage-point tree per shard.

Input DataFrames have ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its id or vector
is null, or if the vector is empty, all zeros or has a null or non-finite component. Only vectors of the same
dimension are compared. Duplicate rows count once, and empty input returns no rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from netloft.llm.batches import ranges
from netloft.llm.vantage_tree import build_tree, calibrated_search
from netloft.session import settle

_TREES_SCHEMA = (
    "dims int, shard long, place long, vec_id long, vector array<double>, radius double"
)
_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class VPTreeIndex:
    """A sharded VP-tree index. ``trees`` holds each vector's ``shard``, tree position (``place``) and ``radius``.

    Duplicates of a vector beyond ``spare_copies`` per shard are stored after the tree with ``place`` -1. They
    would lose every tie-break, so a search for fewer neighbours than that never needs them.
    """

    trees: DataFrame
    shards: int
    spare_copies: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 8192,
        leaf_rows: int = 128,
        spare_copies: int = 100,
    ) -> VPTreeIndex:
        """Hash-partition the vectors into shards by id, regardless of their values, and build a tree per shard."""
        valid_vectors = _filter_valid_vectors(vectors)
        num_shards = _group_count(valid_vectors, shard_rows)

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            shard = _deduplicate_by_id(shard)
            points = _to_matrix(shard)
            _, inverse, counts = np.unique(
                points + 0.0, axis=0, return_inverse=True, return_counts=True
            )
            by_vector = np.argsort(inverse, kind="stable")
            in_tree = ranges(0, counts) <= spare_copies
            order, radii = build_tree(points[by_vector[in_tree]], leaf_rows)
            padding = np.full(len(points) - len(order), -1)
            reordered = shard.take(
                np.concatenate([by_vector[in_tree][order], by_vector[~in_tree]])
            )
            positions = np.concatenate([np.arange(len(order)), padding])
            return reordered.append_column("place", [positions]).append_column(
                "radius", [np.concatenate([radii, padding])]
            )

        by_shard = valid_vectors.withColumn("shard", _assign_group(num_shards)).groupBy(
            "dims", "shard"
        )
        return cls(
            settle(by_shard.applyInArrow(build_shard_tree, _TREES_SCHEMA)),
            num_shards,
            spare_copies,
        )

    def search(
        self,
        queries: DataFrame,
        count: int,
        relaxation: float = 2.0,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's top ``count`` neighbours, excluding itself: ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``score`` is the double-precision inner product of the original vectors, and ties go to the smaller id.
        A ``relaxation`` of 1 gives exact results; larger factors prune more. Queries run against every shard in blocks
        of about ``block_rows``, and each run lowers the factor as needed based on its recall on probe queries.
        """
        if not (1 <= relaxation and 1 <= count <= self.spare_copies):
            raise ValueError(
                f"relaxation must be at least 1, and count from 1 to {self.spare_copies}"
            )
        valid_queries = _filter_valid_vectors(queries)
        num_blocks = _group_count(valid_queries, block_rows)

        def search_shard(tree: pa.Table, block: pa.Table) -> pa.Table:
            if not (tree.num_rows and block.num_rows):
                return _NEIGHBOURS_SCHEMA.empty_table()
            tree = tree.sort_by("place")
            block = _deduplicate_by_id(block)
            ids = tree["vec_id"].to_numpy()
            radii = tree["radius"].to_numpy()
            query_ids = block["vec_id"].to_numpy()
            neighbours = calibrated_search(
                ids,
                _to_matrix(tree),
                radii,
                query_ids,
                _to_matrix(block),
                count,
                relaxation,
            )
            return pa.table(list(neighbours), _NEIGHBOURS_SCHEMA)

        group_keys = ["dims", "shard", "block"]
        trees = (
            self.trees.where("place >= 0")
            .withColumn("block", _explode_groups(num_blocks))
            .groupBy(*group_keys)
        )
        shard_queries = valid_queries.withColumn(
            "block", _assign_group(num_blocks)
        ).withColumn("shard", _explode_groups(self.shards))
        candidates = trees.cogroup(shard_queries.groupBy(*group_keys)).applyInArrow(
            search_shard, from_arrow_schema(_NEIGHBOURS_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(col("rank") <= count)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined = exact.select(*join_keys).join(
        retrieved.select(*join_keys, lit(1.0).alias("hit")), join_keys, "left"
    )
    return joined.agg(coalesce(avg(coalesce("hit", lit(0.0))), lit(1.0))).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    return df.where(is_valid).withColumn("dims", size("vector"))


def _group_count(df: DataFrame, group_size: int) -> int:
    return max(math.ceil(df.count() / group_size), 1)


def _assign_group(num_groups: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_groups))


def _explode_groups(num_groups: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(num_groups - 1)))


def _deduplicate_by_id(table: pa.Table) -> pa.Table:
    return table.take(np.unique(table["vec_id"].to_numpy(), return_index=True)[1])


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
