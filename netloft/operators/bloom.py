"""Blocked Bloom filters stored as DataFrames, so neither building nor probing needs the whole filter on one node.

A key's hash selects one block of the filter, and all its bits lie in that block, so a probe is a single equi-join.
Blocks are large enough that the false-positive rate is within one percent of an unblocked filter's.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    col,
    conv,
    count,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from netloft.operators.joins import broadcast_limit, broadcast_if_small
from netloft.session import materialize_with_metrics

NUM_HASHES = 5
DEFAULT_CAPACITY = 1_048_576
DEFAULT_ERROR_RATE = 0.005

_BITMAP_BITS = 32_768


@dataclass(frozen=True)
class BloomShape:
    """Bloom filter parameters and the sizes derived from them."""

    capacity: int = DEFAULT_CAPACITY
    error_rate: float = DEFAULT_ERROR_RATE
    hashes: int = NUM_HASHES

    @property
    def bits(self) -> int:
        return math.ceil(
            -self.hashes
            * self.capacity
            / math.log(1 - self.error_rate ** (1 / self.hashes))
        )

    @property
    def blocks(self) -> int:
        return math.ceil(self.bits / _BITMAP_BITS)

    @property
    def size(self) -> int:
        """Total size of all bitmaps, in bytes."""
        return self.blocks * _BITMAP_BITS // 8

    def block_of(self, key_hash: Column) -> Column:
        return pmod(key_hash, lit(self.blocks))

    def bits_of(self, key_hash: Column) -> list[Column]:
        block_bits = lit(self.bits // self.blocks)
        return [
            pmod(xxhash64(key_hash, lit(salt)), block_bits)
            for salt in range(self.hashes)
        ]


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter, stored as its shape and one ``bitmap`` row per non-empty ``block``."""

    shape: BloomShape
    blocks: DataFrame

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key: str,
        capacity: int = DEFAULT_CAPACITY,
        error_rate: float = DEFAULT_ERROR_RATE,
    ) -> BloomFilter:
        """Build a filter of the non-null ``key`` values, sized for their distinct count or ``capacity`` if larger."""
        distinct_hashes = (
            df.filter(col(key).isNotNull()).select(_hash(key).alias("hash")).distinct()
        )
        hashes, metrics = materialize_with_metrics(distinct_hashes, keys=count("*"))
        shape = BloomShape(max(capacity, metrics["keys"]), error_rate)
        # Repartition the hashes before building bitmaps; otherwise every task would shuffle one bitmap per block.
        bits = (
            hashes.withColumn("block", shape.block_of(col("hash")))
            .repartition("block")
            .select("block", explode(array(*shape.bits_of(col("hash")))).alias("bit"))
        )
        return cls(
            shape,
            bits.groupBy("block").agg(bitmap_construct_agg("bit").alias("bitmap")),
        )

    def probe(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add ``flag_col``, which is true for every key in the filter and for occasional false positives."""

        def is_set(bit: Column) -> Column:
            byte = substring("_bitmap", (shiftright(bit, 3) + 1).cast("int"), 1)
            return (
                getbit(conv(F.hex(byte), 16, 10).cast("int"), (bit % 8).cast("int"))
                == 1
            )

        blocks = self.blocks.selectExpr("block AS _block", "bitmap AS _bitmap")
        blocks = broadcast_if_small(
            blocks, self.shape.size, broadcast_limit(df.sparkSession)
        )
        hashed = df.withColumn("_hash", _hash(key)).withColumn(
            "_block", self.shape.block_of(col("_hash"))
        )
        checks = [
            col(key).isNotNull(),
            col("_bitmap").isNotNull(),
            *map(is_set, self.shape.bits_of(col("_hash"))),
        ]
        return hashed.join(blocks, "_block", "left").select(
            *df.columns, reduce(and_, checks).alias(flag_col)
        )


def _hash(key: str) -> Column:
    # Cast to string so that equal keys hash the same across integer types.
    return xxhash64(col(key).cast("string"))
