"""Read and write Hadoop SequenceFiles of standard Writables.

Spark has no DataFrame source for this format. PySpark's RDD methods would pickle every pair through Python and
store small longs as ints, so this module calls Hadoop's reader and writer directly on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, input_file_name, lit, replace

from netloft.functions.text import decode_utf8_lenient
from netloft.sources.tables import create_empty_df

# Maps each Spark type to its Dataset encoder and Hadoop Writable class.
_TYPE_MAPPING = {
    "string": ("STRING", "org.apache.hadoop.io.Text"),
    "binary": ("BINARY", "org.apache.hadoop.io.BytesWritable"),
    "bigint": ("LONG", "org.apache.hadoop.io.LongWritable"),
    "int": ("INT", "org.apache.hadoop.io.IntWritable"),
    "double": ("DOUBLE", "org.apache.hadoop.io.DoubleWritable"),
}
_OUTPUT_FORMAT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"

# Hadoop compression codec classes by short name.
CODECS = {
    "deflate": "DefaultCodec",
    "gzip": "GzipCodec",
    "bzip2": "BZip2Codec",
    "snappy": "SnappyCodec",
}


def _pair_encoder(jvm, types: list[str]):
    encoders = jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(
        *(getattr(encoders, _TYPE_MAPPING[name][0])() for name in types)
    )


def _writable_classes(jvm, types: list[str]) -> list:
    return [jvm.Class.forName(_TYPE_MAPPING[name][1]) for name in types]


def write_sequence_files(df: DataFrame, path: str, codec: str = "none") -> None:
    """Write two non-null columns as key-value pairs. Partition n is written to the file ``part-<n>``.

    All ``CODECS`` use block compression, so the files remain splittable.
    """
    if codec != "none" and codec not in CODECS:
        raise ValueError(
            f"unknown codec {codec!r}; choose one of none, {', '.join(CODECS)}"
        )
    jvm = df.sparkSession._jvm
    types = [dtype for _, dtype in df.dtypes]
    python_api = jvm.org.apache.spark.api.python
    converter = python_api.JavaToWritableConverter()
    dataset = getattr(df._jdf, "as")(_pair_encoder(jvm, types))
    writable_rdd = python_api.PythonHadoopUtil.convertRDD(
        dataset.rdd(), converter, converter
    )
    codec_args = (
        [jvm.Class.forName(f"org.apache.hadoop.io.compress.{CODECS[codec]}")]
        if codec in CODECS
        else []
    )
    jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
        writable_rdd.toJavaRDD()
    ).saveAsHadoopFile(
        path,
        *_writable_classes(jvm, types),
        jvm.Class.forName(_OUTPUT_FORMAT),
        *codec_args,
    )


def read_sequence_files(
    spark: SparkSession, paths: list[str], key_type: str, value_type: str
) -> DataFrame:
    """Read files, directories or glob patterns into ``key``, ``value`` and source ``file`` columns."""
    if not paths:
        return create_empty_df(
            spark, f"key {key_type}, value {value_type}, file string"
        )
    jvm = spark._jvm
    types = [key_type, value_type]
    python_api = jvm.org.apache.spark.api.python
    converter = python_api.WritableToJavaConverter(None)
    writable_rdd = spark._jsc.sequenceFile(
        ",".join(paths), *_writable_classes(jvm, types)
    )
    converted_rdd = python_api.PythonHadoopUtil.convertRDD(
        writable_rdd.rdd(), converter, converter
    )
    df = DataFrame(
        spark._jsparkSession.createDataset(
            converted_rdd, _pair_encoder(jvm, types)
        ).toDF(),
        spark,
    )
    return df.toDF("key", "value").withColumn("file", input_file_name())


def read_pages_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Read URL-content pairs as ``url`` and single-line ``text``, decoding as UTF-8 regardless of declared charset."""
    pages_df = read_sequence_files(spark, [path], "string", "binary")
    text = replace(decode_utf8_lenient(col("value")), lit("\n"), lit(" "))
    return pages_df.select(col("key").alias("url"), text.alias("text"))
