"""Read and write Bloom filters."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from netloft.operators.bloom import BloomFilter, BloomShape
from netloft.sources.folders import Folder

_PARAMETERS_FILE = "_parameters.json"


def write_bloom(bloom_filter: BloomFilter, path: str) -> None:
    """Write the blocks, then the parameters file. The filter cannot be read until that file exists."""
    bloom_filter.blocks.write.parquet(path)
    Folder(bloom_filter.blocks.sparkSession, path).write_json(
        _PARAMETERS_FILE, asdict(bloom_filter.shape)
    )


def read_bloom(spark: SparkSession, path: str) -> BloomFilter:
    shape = BloomShape(**Folder(spark, path).read_json(_PARAMETERS_FILE))
    return BloomFilter(
        shape, spark.read.schema("block bigint, bitmap binary").parquet(path)
    )
