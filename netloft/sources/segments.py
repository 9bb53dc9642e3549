"""Storage for crawl segments, laid out as ``<root>/<segment>/<part>/``."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, suppress
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from netloft.functions.text import (
    MAX_FOLDER_LABEL_LENGTH,
    folder_label,
    from_folder_label,
    is_shortened_label,
)
from netloft.operators.joins import prepare_lookup
from netloft.session import unique_name
from netloft.sources.fetch_lists import FetchLists
from netloft.sources.folders import ConcurrentModificationError, Folder
from netloft.sources.tables import create_empty_df

# Segment parts, in the order a crawl writes them.
OUTCOMES_DIR = "crawl_fetch"
CONTENT_DIR = "content"
LINKS_DIR = "crawl_parse"

_USED = "_USED"
_LONG_NAMES_DIR = "_long_names"


class Segments:
    """Stores crawl segments, along with the fetch ``lists`` of those still to be fetched.

    A row's segment is derived from its file path rather than stored in the data. Segment names that are too long
    for a directory name are kept in a separate lookup table.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.lists = FetchLists(spark, self.folder / "_fetch_lists")

    def write(self, part: str, df: DataFrame, gather: bool = True) -> None:
        """Write ``part`` for each ``segment`` in ``df``. Each is published atomically and never overwritten.

        Rows are first rebalanced by segment, which splits large segments. When writing a single segment,
        pass ``gather=False`` to skip that shuffle.
        """
        staging_dir = f"_drafts/{unique_name(part)}"
        labelled_df = df.withColumn("_label", folder_label(col("segment")))
        output_df = labelled_df.hint("rebalance", "_label") if gather else labelled_df
        output_df.drop("segment").write.partitionBy("_label").parquet(
            self.folder / staging_dir
        )
        with suppress(ConcurrentModificationError):
            self.folder.write_json(
                f"_schemas/{part}.json", df.drop("segment").schema.jsonValue()
            )
        labels = {
            path: path.rpartition("=")[2]
            for path in self.folder.find(f"{staging_dir}/_label=*")
        }
        if any(len(label) > MAX_FOLDER_LABEL_LENGTH for label in labels.values()):
            long_names_df = (
                labelled_df.filter(is_shortened_label(col("_label")))
                .select("_label", "segment")
                .distinct()
            )
            long_names_df.write.parquet(
                self.folder / f"{_LONG_NAMES_DIR}/{unique_name(part)}"
            )
        self.folder.reveal({path: f"{label}/{part}" for path, label in labels.items()})

    def names(self, part: str) -> list[str]:
        """Return the names of the segments that contain ``part``."""
        return list(self._folders(part))

    @contextmanager
    def consuming(
        self, part: str, names: Collection[str] | None = None
    ) -> Iterator[list[str]]:
        """Yield the segments in ``names`` that contain ``part``, or by default those where it is still unconsumed.

        The part is marked as consumed in each of those segments if the block succeeds.
        """
        folders = self._folders(part)
        selected = (
            folders.keys() - self._folders(f"{part}/{_USED}").keys()
            if names is None
            else folders.keys() & names
        )
        yield sorted(selected)
        self.folder.touch(f"{folders[name]}/{_USED}" for name in selected)

    def read(
        self, part: str, names: Collection[str] | None = None, schema: str | None = None
    ) -> DataFrame:
        """Read ``part`` from all segments, or those in ``names``, adding ``segment``. Skips segments that lack it."""
        read_schema = schema or StructType.fromJson(
            self.folder.read_json(f"_schemas/{part}.json")
        )
        requested = None if names is None else set(names)
        folders = [
            folder
            for name, folder in self._folders(part).items()
            if requested is None or name in requested
        ]
        return self._read(read_schema, folders).drop("part_name")

    def scan(self, schema: str) -> DataFrame:
        """Read the columns in ``schema`` from every part of every segment, adding ``segment`` and ``part_name``."""
        return self._read(schema, [""] if self.folder.exists() else [])

    def record_counts(self) -> DataFrame:
        """Count the ``records`` and distinct ``urls`` per segment and part."""
        grouped = self.scan("url string").groupBy("segment", "part_name")
        return grouped.agg(
            count("*").alias("records"), count_distinct("url").alias("urls")
        )

    def _folders(self, part: str) -> dict[str, str]:
        folders_by_label = {
            folder.partition("/")[0]: folder
            for folder in self.folder.find(f"[^_.]*/{part}")
        }
        names_by_label = {
            label: "" if label == "~" else unquote(label.replace("~", "%"))
            for label in folders_by_label
        }
        if any(
            len(label) > MAX_FOLDER_LABEL_LENGTH for label in folders_by_label
        ) and self.folder.exists(_LONG_NAMES_DIR):
            names_by_label |= dict(
                self._long_names().collect()
            )  # Safe to collect: at most one row per directory.
        return {
            names_by_label[label]: folder for label, folder in folders_by_label.items()
        }

    def _long_names(self) -> DataFrame:
        reader = self.spark.read.schema("_label string, segment string")
        return (
            reader.parquet(self.folder / f"{_LONG_NAMES_DIR}/*")
            .distinct()
            .toDF("_label", "_long_name")
        )

    def _read(self, schema: StructType | str, paths: Sequence[str]) -> DataFrame:
        if not paths:
            df = create_empty_df(self.spark, schema)
            file_path = lit("")
        else:
            reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
            df = reader.parquet(*(self.folder / path for path in paths))
            file_path = col("_metadata.file_path")
        # A part contains either data files or one level of partition directories, such as list=0.
        parent_dirs = substring_index(substring_index(file_path, "/", -4), "/", 3)
        dirs = col("_folders")
        is_nested = substring_index(dirs, "/", -1).contains("=")
        part_path = when(is_nested, substring_index(dirs, "/", 2)).otherwise(
            substring_index(dirs, "/", -2)
        )
        with_path_df = df.withColumn("_folders", parent_dirs).withColumn(
            "_folders", part_path
        )
        label, part = (substring_index(dirs, "/", index) for index in (1, -1))
        segment = from_folder_label(label)
        if self.folder.exists(_LONG_NAMES_DIR):
            with_path_df = with_path_df.join(
                prepare_lookup(self._long_names()), label == col("_label"), "left"
            )
            segment = coalesce(segment, "_long_name")
        return with_path_df.select(
            coalesce(segment, label).alias("segment"),
            part.alias("part_name"),
            *df.columns,
        )
