"""Tables that are hash-partitioned by key and sorted within each bucket."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from netloft.operators.joins import prepare_lookup
from netloft.operators.ordering import latest_per_key
from netloft.session import unique_name
from netloft.sources.folders import Folder

_METADATA_FILE = "_table.json"


def _bucket_id(keys: Sequence[Column | str], buckets: int) -> Column:
    return pmod(F.hash(*keys), lit(buckets))


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary external table name, since Spark only supports bucketing through catalog tables.

    The table is dropped on exit, but its data files are kept.
    """
    name = unique_name("keyed").replace("-", "_")
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


class BucketedTable:
    """A table with one directory per bucket, whose rows are sorted across that directory's files.

    Each bucket is range-partitioned, then sorted and written in parallel, so a large bucket or hot key doesn't
    overload one task. The table uses Spark's native bucketing, so joins on the keys don't shuffle the stored rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        metadata = Folder(spark, path).read_json(_METADATA_FILE)
        self.keys: list[str] = metadata["keys"]
        self.buckets: int = metadata["buckets"]
        self.schema = StructType.fromJson(metadata["schema"])

    @classmethod
    def write(
        cls,
        df: DataFrame,
        path: str,
        keys: Sequence[str],
        buckets: int,
        then_by: Sequence[Column | str] = (),
    ) -> BucketedTable:
        """Write a new table bucketed and sorted by ``keys``. Rows with duplicate keys are sorted by ``then_by``."""
        if buckets < 1:
            raise ValueError("a keyed table needs at least one bucket")
        folder = Folder(df.sparkSession, path)
        if folder.exists():
            raise FileExistsError(f"{path} exists already")
        order_by = ["bucket", *keys, *then_by]
        bucketed_df = df.withColumn("bucket", _bucket_id(keys, buckets))
        # Break ties by input partition ID so that rows with identical sort keys can be split across ranges.
        ranged_df = bucketed_df.withColumn(
            "_source", spark_partition_id()
        ).repartitionByRange(*order_by, "_source")
        output_df = ranged_df.drop("_source")
        sort_by = list(keys)
        if (
            then_by
        ):  # sortBy only supports ascending columns, so encode the secondary sort as an increasing ID.
            output_df = output_df.sortWithinPartitions(*order_by).withColumn(
                "_place", monotonically_increasing_id()
            )
            sort_by.append("_place")
        with _temp_external_table(df.sparkSession) as table_name:
            writer = (
                output_df.write.partitionBy("bucket")
                .bucketBy(buckets, *keys)
                .sortBy(*sort_by)
            )
            writer.saveAsTable(table_name, "parquet", path=folder.uri)
        metadata = {
            "keys": list(keys),
            "buckets": buckets,
            "schema": bucketed_df.schema.jsonValue(),
        }
        folder.write_json(_METADATA_FILE, metadata)
        return cls(df.sparkSession, path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def read_with_positions(self) -> DataFrame:
        """Read all rows with their 1-based ``position`` within the bucket, in storage order."""
        df = self.read().select("*", "_metadata.file_name", "_metadata.row_index")
        file_counts_df = df.groupBy("bucket", "file_name").count()
        part_number = regexp_extract("file_name", r"part-(\d+)", 1).cast("int")
        window = Window.partitionBy("bucket").orderBy(
            part_number, length("file_name"), "file_name"
        )
        row_offset = F.sum("count").over(window) - col("count")
        offsets_df = prepare_lookup(
            file_counts_df.select(
                "bucket", "file_name", row_offset.alias("earlier_rows")
            )
        )
        return df.join(offsets_df, ["bucket", "file_name"]).select(
            *self.schema.names,
            (col("earlier_rows") + col("row_index") + 1).alias("position"),
        )

    def get(self, *key: object) -> DataFrame:
        """Return the rows for one key. Only its bucket is scanned, and file statistics skip most of that data."""
        values = [
            lit(part).cast(self.schema[name].dataType)
            for name, part in zip(self.keys, key, strict=True)
        ]
        df = self.read().filter(col("bucket") == _bucket_id(values, self.buckets))
        for name, value in zip(self.keys, values):
            df = df.filter(col(name) == value)
        return df

    def read_by_bucket(self) -> DataFrame:
        """Read all rows, using one partition per bucket when that avoids a shuffle on the keys."""
        schema_ddl = StructType(
            [field for field in self.schema if field.name != "bucket"]
        ).toDDL()
        quoted_keys = ", ".join(f"`{key}`" for key in self.keys)
        with _temp_external_table(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet OPTIONS (recursiveFileLookup true) "
                f"CLUSTERED BY ({quoted_keys}) INTO {self.buckets} BUCKETS LOCATION {Folder(self.spark, self.path).uri!r}"
            )
            return self.spark.table(table_name)

    def lookup(
        self, probe_df: DataFrame, columns: Sequence[str], newest_by: Sequence[str]
    ) -> DataFrame:
        """Left join ``probe_df`` to the latest stored row per key, adding ``columns`` and a ``found`` flag.

        Only ``probe_df`` is shuffled.
        """
        stored_df = self.read_by_bucket().select(
            *dict.fromkeys([*self.keys, *columns, *newest_by])
        )
        latest_df = latest_per_key(stored_df, self.keys, newest_by).select(
            *self.keys, lit(True).alias("found"), *columns
        )
        repartitioned_df = probe_df.repartition(self.buckets, *self.keys)
        return repartitioned_df.join(latest_df.hint("merge"), self.keys, "left").fillna(
            {"found": False}
        )
