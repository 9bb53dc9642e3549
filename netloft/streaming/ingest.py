"""Ingest log events, which have ``headers`` and a ``body``, into directories partitioned by source and time."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    lit,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from netloft.functions.maps import merge_maps, string_map
from netloft.functions.times import event_time
from netloft.session import session_setting
from netloft.sources.avro import AVRO_FORMAT
from netloft.streaming.buckets import BucketSpec
from netloft.streaming.sinks import BatchSink, SequenceFileSink, TableSink, fan_out

_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SEQUENCE_FILE_BYTES = 128 << 20

# Maps each output format to its Spark format and default codec. Text formats store only the body, one per line,
# and SequenceFiles store (event time, body) pairs.
FORMATS = {
    "parquet": ("parquet", "snappy"),
    "avro": (AVRO_FORMAT, "deflate"),
    "text": ("text", "none"),
    "text.gz": ("text", "gzip"),
    "sequence": (None, "deflate"),
}

BY_SOURCE_HOUR_AND_HOST = BucketSpec(
    {
        "source": "%{s.n}",
        "version": "%{s.v}",
        "day": "%Y-%m-%d",
        "hour": "%H",
        "host": "%{host}",
    }
)


def add_collector_headers(
    events_df: DataFrame, defaults: Mapping[str, str] | None = None
) -> DataFrame:
    """Set the ``timestamp`` and ``host`` headers from the collector, and fill missing headers from ``defaults``."""
    arrival_millis = unix_millis("arrived_at").cast("string")
    overrides = create_map(
        lit("timestamp"), arrival_millis, lit("host"), col("collector")
    )
    return events_df.withColumn(
        "headers",
        merge_maps(
            merge_maps(string_map(**(defaults or {})), col("headers")), overrides
        ),
    )


@dataclass(frozen=True)
class EventStore:
    """Stores events exactly once, including late arrivals, in one directory per bucket under ``<path>/events``.

    Readers follow the file sink's metadata log of committed files, so files from a failed batch are never visible.
    A skewed bucket is split across tasks at ``bytes_per_file``, by default the session's advisory partition size.
    """

    path: str
    buckets: BucketSpec = BY_SOURCE_HOUR_AND_HOST
    format: str = "parquet"
    rows_per_file: int = 1_000_000
    bytes_per_file: int | None = None
    codec: str | None = None

    def __post_init__(self) -> None:
        if self.format not in FORMATS:
            raise ValueError(
                f"unknown format {self.format!r}; choose one of {', '.join(FORMATS)}"
            )

    def start(self, events_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query. Files roll over at ``rows_per_file``, near ``bytes_per_file`` and after each micro-batch."""
        spark_format, default_codec = FORMATS[self.format]
        if spark_format is None:
            return fan_out(
                events_df,
                [self.sink(events_df.sparkSession)],
                f"{self.path}/checkpoint",
                **trigger,
            )
        writer = (
            self._laid_out(events_df)
            .hint("rebalance", *self.buckets.levels)
            .writeStream.format(spark_format)
            .partitionBy(*self.buckets.levels)
            .options(
                path=f"{self.path}/events", checkpointLocation=f"{self.path}/checkpoint"
            )
            .options(
                compression=self.codec or default_codec,
                maxRecordsPerFile=self.rows_per_file,
            )
        )
        spark = events_df.sparkSession
        with session_setting(
            spark,
            _TASK_SIZE_SETTING,
            self.bytes_per_file or spark.conf.get(_TASK_SIZE_SETTING),
        ):
            return writer.trigger(**trigger).start()

    def sink(self, spark: SparkSession) -> BatchSink:
        """Return this store as a ``fan_out`` sink, for jobs that read back what each micro-batch has written."""
        spark_format = FORMATS[self.format][0]
        codec = self.codec or FORMATS[self.format][1]
        if spark_format is None:
            file_limits = (
                self.bytes_per_file or _SEQUENCE_FILE_BYTES,
                self.rows_per_file,
            )
            return SequenceFileSink(
                spark, f"{self.path}/events", self.buckets, *file_limits, codec
            )
        if spark_format == "text":
            raise ValueError("events can't be read back from text files")
        return TableSink(
            spark, f"{self.path}/events", self.buckets, spark_format, codec
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read stored events. ``schema`` may also include ``event_time`` and the unescaped ``bucket`` value."""
        if self.format == "sequence":
            return (
                self.sink(spark)
                .read()
                .select("bucket", timestamp_millis("stamp").alias("event_time"), "body")
            )
        partition_ddl = "".join(f", {name} string" for name in self.buckets.levels)
        return spark.read.load(
            f"{self.path}/events", FORMATS[self.format][0], schema + partition_ddl
        )

    def _laid_out(self, events_df: DataFrame) -> DataFrame:
        partition_columns = [
            label.alias(name) for name, label in self.buckets.folders().items()
        ]
        if FORMATS[self.format][0] == "text":
            return events_df.select(
                col("body").cast("string").alias("value"), *partition_columns
            )
        time = event_time(col("headers"), col("arrived_at"))
        bucket = concat_ws("/", *self.buckets.values().values())
        return events_df.select(
            "*", time.alias("event_time"), bucket.alias("bucket"), *partition_columns
        )
