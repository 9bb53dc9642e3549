"""Exactly-once micro-batch sinks, and fan-out of one stream to several sinks."""

from __future__ import annotations

import posixpath
import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterator, Sequence
from typing import Any, Protocol
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    count,
    expr,
    format_string,
    greatest,
    length,
    lit,
    pmod,
    substring_index,
    transform,
    try_divide,
    unix_millis,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from netloft.functions.text import folder_label
from netloft.functions.times import event_time
from netloft.operators.joins import prepare_lookup, prepare_lookup_with_stats
from netloft.operators.ordering import add_row_numbers
from netloft.session import settle, unique_name
from netloft.sources.folders import Folder
from netloft.sources.sequence_files import read_sequence_files, write_sequence_files
from netloft.sources.tables import SCHEMAS, create_empty_df
from netloft.streaming.buckets import BucketSpec


class BatchConsumer(Protocol):
    def add(self, events: DataFrame, batch: int) -> None:
        """Process a batch idempotently, completing any remaining work if it is a retry."""


class BatchSink(ABC):
    """Base class for sinks that commit complete batches to a directory.

    A batch is written to a staging directory, its final file names are recorded in a manifest, and only then are
    the files renamed. If the batch is retried after an interruption, the commit resumes from the manifest.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: BucketSpec):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.buckets = buckets

    def add(self, events: DataFrame, batch: int) -> None:
        manifest_path = f"_batches/{batch}.json"
        if not self.folder.exists(manifest_path):
            self.folder.write_json(
                manifest_path, self._write(events, unique_name(str(batch)), batch)
            )
        self._reveal(self.folder.read_json(manifest_path))

    @abstractmethod
    def read_bodies(self, **partition_filters: Collection[str]) -> DataFrame:
        """Read each event's ``body`` and exact bucket values from directories matching ``partition_filters``."""

    @abstractmethod
    def _write(self, events: DataFrame, attempt_id: str, batch: int) -> Any:
        """Stage a batch under ``_drafts/<attempt_id>`` and return the manifest to pass to ``_reveal``."""

    @abstractmethod
    def _reveal(self, manifest: Any) -> None:
        """Commit staged files by moving them to their final paths, skipping any already moved."""

    def _matching(
        self,
        partition_filters: dict[str, Collection[str]],
        dir_template: str,
        leaf_glob: str,
    ) -> list[str]:
        """Return a list with the glob for the buckets matching the filters, or an empty list if none match."""
        level_globs = {
            level: (
                f"{{{','.join(partition_filters[level])}}}"
                if level in partition_filters
                else "*"
            )
            for level in self.buckets.levels
        }
        pattern = "/".join(
            [
                *(
                    dir_template.format(level=level, label=glob)
                    for level, glob in level_globs.items()
                ),
                leaf_glob,
            ]
        )
        return (
            [self.folder / pattern]
            if all(partition_filters.values()) and self.folder.exists(pattern)
            else []
        )


class TableSink(BatchSink):
    """Writes full events to a table partitioned by bucket and then by batch."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: BucketSpec = BucketSpec({}),
        format: str = "parquet",
        codec: str = "snappy",
    ):
        super().__init__(spark, path, buckets)
        self.format = format
        self.codec = codec

    def read(self, schema: str) -> DataFrame:
        partition_ddl = "".join(f", {name} string" for name in self.buckets.levels)
        return self.spark.read.load(
            self.folder.path, self.format, f"{schema}{partition_ddl}, batch bigint"
        )

    def read_bodies(self, **partition_filters: Collection[str]) -> DataFrame:
        events = create_empty_df(self.spark, SCHEMAS["log_events"])
        if paths := self._matching(partition_filters, "{level}={label}", "batch=*"):
            events = self.spark.read.load(
                paths, self.format, events.schema, recursiveFileLookup=True
            )
        return events.withColumns(self.buckets.values()).select(
            *self.buckets.levels, "body"
        )

    def _write(self, events: DataFrame, attempt_id: str, batch: int) -> dict[str, str]:
        partition_columns = list(self.buckets.levels)
        staging_dir = f"_drafts/{attempt_id}"
        writer = events.withColumns(self.buckets.folders()).write.partitionBy(
            partition_columns
        )
        writer.save(self.folder / staging_dir, self.format, compression=self.codec)
        staged_paths = self.folder.find(
            "/".join([staging_dir, *(f"{column}=*" for column in partition_columns)])
        )
        return {
            path: f"{path}/batch={batch}".removeprefix(f"{staging_dir}/")
            for path in staged_paths
        }

    def _reveal(self, manifest: dict[str, str]) -> None:
        self.folder.reveal(manifest)


class SequenceFileSink(BatchSink):
    """Writes (event time in milliseconds, body) pairs as SequenceFiles, with one directory per bucket.

    Each bucket is split into as many files, and therefore tasks, as its byte size and row count require. Headers
    are client-controlled, so bucket cardinality is unbounded. For that reason a batch's file layout is stored as a
    table, which also maps each directory name to its exact bucket values, and files are moved on the executors
    using Arrow's filesystem API.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: BucketSpec,
        bytes_per_file: int = 128 << 20,
        rows_per_file: int = 0,
        codec: str = "none",
    ):
        super().__init__(spark, path, buckets)
        self.bytes_per_file = bytes_per_file
        self.rows_per_file = rows_per_file
        self.codec = codec

    def read(self) -> DataFrame:
        """Read all stored pairs as ``bucket``, ``stamp`` and ``body`` columns."""
        return self._pairs({}).select(
            array_join("levels", "/").alias("bucket"), "stamp", "body"
        )

    def read_bodies(self, **partition_filters: Collection[str]) -> DataFrame:
        level_columns = (
            col("levels")[i].alias(name) for i, name in enumerate(self.buckets.levels)
        )
        return self._pairs(partition_filters).select(*level_columns, "body")

    def _pairs(self, partition_filters: dict[str, Collection[str]]) -> DataFrame:
        if not (paths := self._matching(partition_filters, "{label}", "*.seq")):
            return create_empty_df(
                self.spark, "levels array<string>, stamp bigint, body binary"
            )
        depth = len(self.buckets.levels)
        bucket_dir = substring_index(
            substring_index("file", "/", -depth - 1), "/", depth
        )
        pairs_df = read_sequence_files(self.spark, paths, "bigint", "binary").toDF(
            "stamp", "body", "file"
        )
        bucket_lookup_df = prepare_lookup(
            self._layout("*").select("folder", "levels").distinct()
        )
        return pairs_df.withColumn("folder", bucket_dir).join(
            bucket_lookup_df, "folder"
        )

    def _layout(self, attempt_id: str) -> DataFrame:
        reader = self.spark.read.schema(
            "folder string, levels array<string>, draft string, name string"
        )
        return reader.parquet(self.folder / f"_layouts/{attempt_id}")

    def _write(self, events: DataFrame, attempt_id: str, batch: int) -> str:
        pairs_df = events.select(
            array(*self.buckets.values().values())
            .cast("array<string>")
            .alias("levels"),
            xxhash64("event_id").alias("draw"),
            unix_millis(event_time(col("headers"), col("arrived_at"))).alias("stamp"),
            "body",
        )
        num_files_by_rows = try_divide(count("*"), lit(self.rows_per_file))
        num_files = ceil(
            greatest(
                F.sum(length("body") + 20) / self.bytes_per_file, num_files_by_rows
            )
        ).alias("pieces")
        splits_df = (
            pairs_df.groupBy("levels")
            .agg(num_files)
            .withColumn("piece", expr("explode(sequence(0, pieces - 1))"))
        )
        files_df = add_row_numbers(settle(splits_df), ["levels", "piece"], "part")
        bucket_offsets_df, metrics = prepare_lookup_with_stats(
            files_df.filter("piece = 0"), files=F.sum("pieces")
        )
        if metrics["files"]:
            partition_id = (
                (col("part") + pmod("draw", "pieces")).cast("int").alias("part")
            )
            assigned_df = pairs_df.join(bucket_offsets_df, "levels").select(
                partition_id, "stamp", "body"
            )
            repartitioned_df = assigned_df.repartitionById(
                metrics["files"], "part"
            ).drop("part")
            write_sequence_files(
                repartitioned_df, self.folder / f"_drafts/{attempt_id}", self.codec
            )
        files_df.select(
            array_join(transform("levels", folder_label), "/").alias("folder"),
            "levels",
            format_string(f"_drafts/{attempt_id}/part-%05d", "part").alias("draft"),
            format_string(f"events-{batch}-%d.seq", "piece").alias("name"),
        ).write.parquet(self.folder / f"_layouts/{attempt_id}")
        return attempt_id

    def _reveal(self, manifest: str) -> None:
        uri = re.sub(r"\As3[an]:", "s3:", self.folder.uri)

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(quote(uri, safe="/:@"))
            for batch in batches:
                for row in batch.to_pylist():
                    staged_path, target_dir = (
                        posixpath.join(root, row[column])
                        for column in ("draft", "folder")
                    )
                    if filesystem.get_file_info(staged_path).is_file:
                        filesystem.create_dir(target_dir)
                        filesystem.move(
                            staged_path, posixpath.join(target_dir, row["name"])
                        )
                yield batch

        layout_df = self._layout(manifest).drop("levels")
        layout_df.mapInArrow(move_files, layout_df.schema).write.format("noop").mode(
            "append"
        ).save()


def fan_out(
    events: DataFrame, sinks: Sequence[BatchConsumer], checkpoint: str, **trigger: Any
) -> StreamingQuery:
    """Write a stream to every sink. After a restart mid-batch, only sinks that are missing the batch write it."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if len(sinks) > 1:
            batch.persist()
        try:
            for sink in sinks:
                sink.add(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        events.writeStream.foreachBatch(write_batch)
        .trigger(**trigger)
        .start(checkpointLocation=checkpoint)
    )
