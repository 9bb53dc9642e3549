"""Readers and writers for line-oriented files: plain text, delimited key-value pairs and JSON Lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
    struct,
    translate,
    when,
)

from netloft.functions.json import to_canonical_json
from netloft.operators.ordering import add_row_numbers
from netloft.session import session_setting


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively read text files into a ``line`` column. Small files share a task; hidden files are ignored.

    A byte order mark (BOM) at the start of a file is stripped.
    """
    return spark.read.text(list(paths), recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )


def read_numbered_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Like ``read_lines``, but add ``file_name`` and a 1-based ``line_no`` that spans all files in path order."""
    lines_df = read_lines(spark, *paths).select(
        "line",
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("place"),
    )
    numbered_df = add_row_numbers(
        lines_df, ["file_path", "file_block_start", "place"], "line_no"
    )
    return numbered_df.select(
        (col("line_no") + 1).alias("line_no"), "file_name", "line"
    )


def count_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Return each distinct ``line`` in the files under ``paths``, with its occurrence count as ``copies``."""
    return read_lines(spark, *paths).groupBy("line").agg(count("*").alias("copies"))


def compact_lines(
    spark: SparkSession, source: str, target: str, file_size: str = "128m"
) -> None:
    """Compact small text files into files of up to ``file_size``. The scan combines them, so there is no shuffle."""
    with (
        session_setting(spark, "spark.sql.files.maxPartitionBytes", file_size),
        session_setting(spark, "spark.sql.files.openCostInBytes", "16k"),
        session_setting(spark, "spark.sql.files.minPartitionNum", 1),
    ):
        write_lines(read_lines(spark, source), target)


def escape_leading_bom(line: Column, is_first: Column) -> Column:
    """Prepend an extra BOM if a file's first line starts with one, since readers strip the leading BOM."""
    bom = "\N{BYTE ORDER MARK}"
    return when(is_first & line.startswith(bom), concat(lit(bom), line)).otherwise(line)


def write_lines(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write one text file per partition, so that every ``line`` round-trips exactly through ``read_lines``."""
    is_first = monotonically_increasing_id() == shiftleft(
        spark_partition_id().cast("bigint"), 33
    )
    writer = df.select(escape_leading_bom(col("line"), is_first)).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(path, compression=compression)


def replace_line_breaks(text: Column) -> Column:
    return translate(text, "\r\n", "  ")


def write_delimited(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    separator: str = "\t",
    compression: str = "gzip",
) -> None:
    """Write unquoted ``key<separator>value`` lines. Omits the separator if one field is null, the line if both are."""
    fields = [replace_line_breaks(col(name).cast("string")) for name in (key, value)]
    pairs_df = df.filter(col(key).isNotNull() | col(value).isNotNull())
    write_lines(
        pairs_df.select(concat_ws(separator, *fields).alias("line")), path, compression
    )


def write_json_lines(
    df: DataFrame, path: str, keep_nulls: bool = False, compression: str = "none"
) -> None:
    """Write one JSON object per row, serialized with ``to_canonical_json``."""
    df.select(to_canonical_json(struct("*"), df.schema, keep_nulls)).write.text(
        path, compression=compression
    )
