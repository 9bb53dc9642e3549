"""Read and write Avro datasets of key-value pairs or plain records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct

from netloft.session import session_setting

# The format class ships with Spark SQL; only the "avro" short name requires the separate connector.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"
DEFAULT_DEFLATE_LEVEL = 8


def resolve_format_name(name: str) -> str:
    """Return the Spark data source name for a file format's short name."""
    return AVRO_FORMAT if name == "avro" else name


def write_avro(
    df: DataFrame, path: str, key: str | None = None, level: int = DEFAULT_DEFLATE_LEVEL
) -> None:
    """Write deflate-compressed Avro: (key, row) pairs if a ``key`` column is given, otherwise plain records."""
    if key:
        df = df.select(col(key).alias("key"), struct("*").alias("value"))
    with session_setting(df.sparkSession, "spark.sql.avro.deflate.level", level):
        df.write.format(AVRO_FORMAT).option("compression", "deflate").save(path)


def read_avro(spark: SparkSession, *paths: str, files: str = "*") -> DataFrame:
    """Read each dataset with its own schema and union them as ``key`` and ``value``; plain records get a null key.

    ``files`` is a file name glob, e.g. ``data.avro`` to skip the index files that sorted tables store with their data.
    """

    def read_key_value_pairs(path: str) -> DataFrame:
        df = spark.read.load(
            path, AVRO_FORMAT, recursiveFileLookup=True, pathGlobFilter=files
        )
        if df.columns == ["key", "value"]:
            return df
        return df.select(lit(None).alias("key"), struct("*").alias("value"))

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(read_key_value_pairs, paths),
    )
