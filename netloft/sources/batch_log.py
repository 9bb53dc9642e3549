"""Append-only tables written by a stream one micro-batch at a time."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from netloft.session import unique_name
from netloft.sources.folders import Folder, Manifest
from netloft.sources.tables import create_empty_df


class BatchLog:
    """A merge-on-read table: each batch appends its rows exactly once, and ``merge`` combines all batches."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifest = Manifest(self.folder)
        self._schema = schema
        self._merge = merge

    def add(self, df: DataFrame, batch: int, **max_columns: Column) -> None:
        """Append a batch unless it is already committed, tracking the running maximum of each of ``max_columns``."""
        version, state = self._state()
        if batch <= state["batch"]:
            return
        folder = unique_name(f"batch-{batch}")
        observation = Observation()
        metrics = [
            count("*").alias("rows"),
            *(F.max(value).alias(name) for name, value in max_columns.items()),
        ]
        df.observe(observation, *metrics).write.parquet(self.folder / folder)
        new_folders = [folder] if observation.get["rows"] else []
        old_maxima = state["maxima"]
        batch_maxima = {
            name: value
            for name in max_columns
            if (value := observation.get[name]) is not None
        }
        new_maxima = old_maxima | {
            name: max(value, old_maxima.get(name, value))
            for name, value in batch_maxima.items()
        }
        changes = {
            "batch": batch,
            "folders": state["folders"] + new_folders,
            "latest": new_folders,
        }
        self._manifest.commit(
            version, changes | {"maxima": new_maxima, "maxima_before": old_maxima}
        )

    def read(self) -> DataFrame:
        return self._merge(self._read(self._state()[1]["folders"]))

    def latest(self) -> DataFrame:
        """Return the rows of the latest batch."""
        return self._read(self._state()[1]["latest"])

    def maximum(self, name: str) -> tuple[Any, Any]:
        """Return a running maximum before and after the latest batch; each is None if no value had been observed."""
        state = self._state()[1]
        return state["maxima_before"].get(name), state["maxima"].get(name)

    def compact(self) -> None:
        """Merge all batches into one directory so that readers open fewer files. Run only while the stream is idle."""
        (version, state), folder = self._state(), unique_name("merged")
        self._merge(self._read(state["folders"])).write.parquet(self.folder / folder)
        self._manifest.commit(version, state | {"folders": [folder]})

    def _state(self) -> tuple[int, dict[str, Any]]:
        version, state = self._manifest.latest()
        return version, state or {
            "batch": -1,
            "folders": [],
            "latest": [],
            "maxima": {},
            "maxima_before": {},
        }

    def _read(self, folders: list[str]) -> DataFrame:
        paths = [self.folder / folder for folder in folders]
        return (
            self.spark.read.schema(self._schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self._schema)
        )
