"""Storage for URLs selected for fetching, organized by selection, segment and fetch list."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from netloft.session import unique_name
from netloft.sources.folders import Folder, Manifest
from netloft.sources.tables import SCHEMAS, create_empty_df

_FETCH_LIST_SCHEMA = (
    f"{SCHEMAS['crawl_db']}, segment_no int, fetch_list int, position int"
)
ALL_SEGMENTS = range(1, 2**31)


class FetchLists:
    """Stores each selection as one dataset sorted by ``segment_no``, ``fetch_list`` and ``position``.

    Segments are row ranges within large files, located through file statistics, so the number of files and file
    operations doesn't grow with the segment count. The manifest tracks the ranges of pending segment numbers.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifest = Manifest(self.folder)

    def add(self, name: str, df: DataFrame) -> None:
        """Atomically add a selection from pre-sorted rows. Does nothing if the selection already exists."""
        version, selections = self._manifest.latest()
        if name not in selections:
            folder = unique_name(name)
            observation = Observation()
            df.observe(observation, F.max("segment_no").alias("last")).write.parquet(
                self.folder / folder
            )
            pending = [[1, observation.get["last"]]] if observation.get["last"] else []
            self._manifest.commit(
                version, selections | {name: {"folder": folder, "waiting": pending}}
            )

    def read(self) -> DataFrame:
        """Read all selections, including segments that have already been fetched."""
        return self._read(
            *(selection["folder"] for selection in self._manifest.latest()[1].values())
        )

    @contextmanager
    def taking(self, segments: range = ALL_SEGMENTS) -> Iterator[dict[str, DataFrame]]:
        """Yield a DataFrame for each contiguous range of pending segments within ``segments``, keyed by label.

        The segments are marked as fetched if the block succeeds. Other segments may be consumed in the meantime.
        """
        initial_selections = self._manifest.latest()[1]
        batches = {}
        for name, selection in initial_selections.items():
            for first, last in _clip_ranges(selection["waiting"], segments):
                label = "-".join(
                    [name, *(f"{number:06d}" for number in sorted({first, last}))]
                )
                batches[label] = self._read(selection["folder"]).filter(
                    col("segment_no").between(first, last)
                )
        yield batches
        if batches:
            version, selections = self._manifest.latest()
            complement = range(segments.start), range(segments.stop, ALL_SEGMENTS.stop)
            for selection in map(selections.get, initial_selections):
                selection["waiting"] = [
                    r
                    for bounds in complement
                    for r in _clip_ranges(selection["waiting"], bounds)
                ]
            self._manifest.commit(version, selections)

    def _read(self, *folders: str) -> DataFrame:
        paths = [self.folder / folder for folder in folders]
        return (
            self.spark.read.schema(_FETCH_LIST_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(self.spark, _FETCH_LIST_SCHEMA)
        )


def _clip_ranges(ranges: list[list[int]], bounds: range) -> list[list[int]]:
    """Clip inclusive ``[first, last]`` ranges to ``bounds``, dropping any that fall entirely outside."""
    clipped = (
        [max(first, bounds.start), min(last, bounds.stop - 1)] for first, last in ranges
    )
    return [[first, last] for first, last in clipped if first <= last]
