"""Snapshot tables that are fully replaced on each write, such as the crawl table, user profiles and lookups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from netloft.session import run_in_parallel, unique_name
from netloft.sources.folders import Folder, Manifest
from netloft.sources.tables import create_empty_df


class SnapshotTable:
    """A versioned table where each change writes a new snapshot, committed only once it is complete.

    An instance is pinned to the version it last saw. Commits use optimistic concurrency control and fail if another
    run has committed since, which prevents lost updates. Earlier snapshots are retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._partition_by = list(partition_by)
        self.folder = Folder(spark, path)
        self._manifest = Manifest(self.folder)
        self.refresh()

    def refresh(self) -> None:
        self.version, self._current = self._manifest.latest()

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        """Custom metadata committed with the current snapshot."""
        return self._current.get("notes", {})

    def read(self) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(
                f"no table has been installed at {self.folder.path}"
            )
        return self._read([self._changeable_path(), *self._final_paths()])

    def read_apart(self) -> tuple[DataFrame, DataFrame]:
        """Return the mutable rows, which ``advance`` replaces, and the finalized rows as separate DataFrames."""
        return self._read([self._changeable_path()]), self._read(self._final_paths())

    def install(
        self,
        rows: DataFrame,
        together_with: Iterable[Callable[[], Any]] = (),
        **notes: Any,
    ) -> None:
        """Write ``rows`` as a new snapshot and commit it once the ``together_with`` writes have also succeeded."""
        snapshot = self._write(rows, self._partition_by, together_with)
        self._commit(
            {
                "snapshot": snapshot,
                "schema": rows.schema.jsonValue(),
                "notes": self.notes | notes,
            }
        )

    def advance(
        self,
        rows: DataFrame,
        is_final: Column,
        together_with: Iterable[Callable[[], Any]] = (),
        **notes: Any,
    ) -> None:
        """Like ``install``, but accumulate ``is_final`` rows, which later snapshots reference instead of copying."""
        snapshot = self._write(
            rows.withColumn("final", is_final), ["final"], together_with
        )
        mutable_dir, final_dir = (
            f"{snapshot}/final={value}" for value in ("false", "true")
        )
        self.folder.touch(
            f"{partition_dir}/_SUCCESS" for partition_dir in (mutable_dir, final_dir)
        )
        content = {
            "snapshot": mutable_dir,
            "final": [*self._current.get("final", []), final_dir],
        }
        self._commit(
            content | {"schema": rows.schema.jsonValue(), "notes": self.notes | notes}
        )

    def adopt(self, path: str, schema: str) -> SnapshotTable:
        """Register an existing Parquet dataset as the current snapshot without copying or modifying it."""
        self._commit(
            {"adopted": path, "schema": StructType.fromDDL(schema).jsonValue()}
        )
        return self

    def merge_batch(
        self,
        batch_name: str,
        batch_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Apply ``merge_fn`` to the union of the table and the batch, then commit. Idempotent per ``batch_name``."""
        merged_batches = self.notes.get("batches", [])
        if batch_name not in merged_batches:
            combined_df = self.read().unionByName(batch_df) if self.exists else batch_df
            self.install(merge_fn(combined_df), batches=[*merged_batches, batch_name])

    @contextmanager
    def locked(self, force: bool = False) -> Iterator[None]:
        """Refresh, then lock the current version against other runs for the duration of the block."""
        self.refresh()
        with self.folder.lock(f"_lock-{self.version}", force):
            yield

    def _changeable_path(self) -> str:
        return self._current.get("adopted") or self.folder / self._current["snapshot"]

    def _final_paths(self) -> list[str]:
        return [self.folder / name for name in self._current.get("final", [])]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(self._current["schema"])
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, schema)
        )

    def _write(
        self,
        rows: DataFrame,
        partition_by: list[str],
        together_with: Iterable[Callable[[], Any]],
    ) -> str:
        snapshot = unique_name(f"snapshot-{self.version + 1}")
        writer = rows.write.partitionBy(partition_by)
        run_in_parallel(
            self.spark, [lambda: writer.parquet(self.folder / snapshot), *together_with]
        )
        return snapshot

    def _commit(self, content: dict[str, Any]) -> None:
        self._manifest.commit(self.version, content)
        self.version, self._current = self.version + 1, content
