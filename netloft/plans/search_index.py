"""A persistent, sharded inverted index that supports incremental updates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit
from pyspark.sql.types import StructType

from netloft.operators.bloom import BloomFilter, BloomShape
from netloft.operators.documents import (
    DocumentMapping,
    build_postings,
    shard_id,
    compute_term_statistics,
    build_typed_fields,
)
from netloft.operators.joins import broadcast_limit, prepare_lookup_with_stats
from netloft.operators.ordering import latest_per_key
from netloft.operators.tokens import Lexicon
from netloft.session import run_in_parallel, materialize_with_metrics, unique_name
from netloft.sources.folders import Folder, Manifest

_POSTINGS_SCHEMA = "field string, term string, key string, freq bigint, positions array<int>, change int"
_TERMS_SCHEMA = "field string, term string, doc_freq bigint, total_freq bigint"
_REMOVED_SCHEMA = "key string, change int"

_MAX_FILES_PER_TASK = 16


def write_sharded(
    rows: DataFrame,
    path: str,
    key: str,
    shards: int,
    sort_by: Sequence[str] = (),
    balanced: bool = False,
) -> None:
    """Write Parquet partitioned by shard, with all rows for a key in one shard. Large shards span multiple files.

    Set ``balanced`` if the input is already evenly partitioned. This skips the rebalance shuffle, unless there are
    so many shards that each task would write too many small files.
    """
    sharded = rows.withColumn("shard", shard_id(key, shards))
    if not balanced or shards > _MAX_FILES_PER_TASK:
        sharded = sharded.hint("rebalance", "shard")
    sharded.sortWithinPartitions("shard", *sort_by, key).write.partitionBy(
        "shard"
    ).parquet(path)


def write_typed_documents(
    records: DataFrame,
    path: str,
    key: str,
    revision: str,
    texts: Sequence[str] = (),
    dates: Sequence[str] = (),
    shards: int = 8,
) -> tuple[DataFrame, int]:
    """Write the latest record per key, with its other columns converted to ``fields`` by ``build_typed_fields``.

    Returns the written documents and the number of records skipped because of a null key.
    """
    fields = build_typed_fields(records.drop(key, revision).schema, texts, dates).alias(
        "fields"
    )
    documents = latest_per_key(
        records.filter(col(key).isNotNull()), [key], [revision]
    ).select(key, fields)
    write_documents = partial(write_sharded, documents, path, key, shards)
    _, skipped_count = run_in_parallel(
        records.sparkSession, [write_documents, records.filter(col(key).isNull()).count]
    )
    return (
        records.sparkSession.read.schema(documents.schema).parquet(path),
        skipped_count,
    )


@dataclass(frozen=True)
class IndexChange:
    """Counts of documents ``added``, documents ``removed`` or replaced, and records ``skipped`` for a null key."""

    added: int = 0
    removed: int = 0
    skipped: int = 0


class SearchIndex:
    """Documents, postings and term statistics, stored as a log of changes.

    Each change is an atomically committed directory containing new documents and postings, tombstones for removed
    keys, and the resulting term statistics deltas. Reads filter out removed document versions until ``compact``
    merges all changes into one. An instance is pinned to the index version that it opened or last committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        mapping: DocumentMapping | None = None,
        shards: int = 8,
    ):
        """Open an index. A new index requires a ``mapping``; an existing one uses its stored mapping and shards."""
        self.spark = spark
        self.folder = Folder(spark, path)
        self._manifest = Manifest(self.folder)
        self._version, self._state = self._manifest.latest()
        if not self._version:
            if mapping is None:
                raise FileNotFoundError(f"there is no index at {path}")
            self._state = {
                "mapping": asdict(mapping),
                "shards": shards,
                "size": 0,
                "folders": {},
            }
        self.mapping = DocumentMapping(**self._state["mapping"])
        self.shards: int = self._state["shards"]
        if mapping not in (None, self.mapping):
            raise ValueError(f"the index at {path} was built with another mapping")

    @property
    def size(self) -> int:
        """The number of documents."""
        return self._state["size"]

    def documents(self) -> DataFrame:
        return self._live("documents", StructType.fromJson(self._state["schema"]))

    def postings(self, with_removed: bool = False) -> DataFrame:
        """Return the postings, including those of removed documents if ``with_removed`` is set.

        This saves an anti join for callers that already join to ``documents`` on ``key`` and ``change``.
        """
        return self._live("postings", _POSTINGS_SCHEMA, with_removed)

    def terms(self) -> DataFrame:
        terms = self._read("terms", _TERMS_SCHEMA)
        if len(self._state["folders"]["terms"]) == 1:
            return terms
        totals = (F.sum(name).alias(name) for name in ("doc_freq", "total_freq"))
        return terms.groupBy("field", "term").agg(*totals).filter("doc_freq > 0")

    def add(self, records: DataFrame, lexicon: Lexicon) -> IndexChange:
        """Upsert records into the index by key. Other documents are not re-tokenized."""
        change = self._new_change()
        change_number = lit(self._version + 1)
        latest_records, counts = materialize_with_metrics(
            latest_per_key(
                self.mapping.versions(records),
                ["key"],
                ["revision"],
                records=count("*"),
            ),
            added=count("key"),
            skipped=expr("coalesce(sum(if(key IS NULL, records, 0)), 0)"),
        )
        documents = (
            latest_records.filter("key IS NOT NULL")
            .drop("records")
            .withColumn("change", change_number)
        )
        postings = build_postings(
            documents, self.mapping, lexicon, self.shards
        ).withColumn("change", change_number)
        self._write(change, balanced=True, documents=documents, postings=postings)

        tables = {
            "terms": compute_term_statistics(
                self._read("postings", _POSTINGS_SCHEMA, [change])
            )
        }
        removed_count = 0
        if self._version:
            tombstones, term_deltas, removed_count = self._removal(
                self.documents().join(documents, "key", "left_semi")
            )
            tables = {
                "removed": tombstones,
                "terms": tables["terms"].unionByName(term_deltas),
            }
        self._write(change, **tables)
        size = self.size + counts["added"] - removed_count
        self._commit(
            change,
            ["documents", "postings", *tables],
            size=size,
            schema=documents.schema.jsonValue(),
        )
        return IndexChange(removed=removed_count, **counts)

    def delete(self, criteria: Column | str | DataFrame) -> IndexChange:
        """Delete documents that match a filter condition, or whose ``key`` is in a DataFrame such as a search result."""
        documents = self.documents()
        to_delete = (
            documents.join(criteria, "key", "left_semi")
            if isinstance(criteria, DataFrame)
            else documents.filter(criteria)
        )
        tombstones, term_deltas, removed_count = self._removal(to_delete)
        if removed_count:
            change = self._new_change()
            self._write(change, removed=tombstones, terms=term_deltas)
            self._commit(change, ["removed", "terms"], size=self.size - removed_count)
        return IndexChange(removed=removed_count)

    def compact(self) -> None:
        """Merge all changes into one, combining small files and sparing readers from filtering removed versions."""
        change = self._new_change()
        tables = {
            "documents": self.documents(),
            "postings": self.postings(),
            "terms": self.terms(),
        }
        self._write(change, **tables)
        self._commit(change, tables, folders={})

    def _removal(self, documents: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        """Return the tombstones, negative term statistics deltas and document count for removing ``documents``."""
        tombstones, stats = prepare_lookup_with_stats(
            documents.select("key", "change"), removed=count("*")
        )
        postings = self._read("postings", _POSTINGS_SCHEMA)
        # Keys too large to broadcast may still fit as a Bloom filter, which drops unrelated postings before the shuffle.
        if (
            BloomShape(stats["removed"]).size
            <= broadcast_limit(self.spark)
            < stats["size"]
        ):
            postings = (
                BloomFilter.build(tombstones, "key", stats["removed"])
                .probe(postings, "key", "hit")
                .filter("hit")
            )
        removed_terms = compute_term_statistics(
            postings.join(tombstones, ["key", "change"])
        )
        return (
            tombstones,
            removed_terms.withColumns(
                {name: -col(name) for name in ("doc_freq", "total_freq")}
            ),
            stats["removed"],
        )

    def _new_change(self) -> str:
        return unique_name(f"change-{self._version + 1}")

    def _write(self, change: str, balanced: bool = False, **tables: DataFrame) -> None:
        sort_orders = {"documents": (), "postings": ("field", "term")}

        def write_table(name: str) -> None:
            path = self.folder / f"{change}/{name}"
            if name in sort_orders:
                write_sharded(
                    tables[name], path, "key", self.shards, sort_orders[name], balanced
                )
            else:
                tables[name].sortWithinPartitions(
                    *tables[name].columns[:2]
                ).write.parquet(path)

        run_in_parallel(self.spark, [partial(write_table, name) for name in tables])

    def _commit(self, change: str, tables: Iterable[str], **state_updates: Any) -> None:
        state = self._state | state_updates
        state["folders"] = state["folders"] | {
            name: [*state["folders"].get(name, []), change] for name in tables
        }
        self._manifest.commit(self._version, state)
        self._version, self._state = self._version + 1, state

    def _read(
        self, name: str, schema: StructType | str, changes: Sequence[str] = ()
    ) -> DataFrame:
        paths = (
            self.folder / f"{change}/{name}"
            for change in changes or self._state["folders"][name]
        )
        return (
            self.spark.read.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def _live(
        self, name: str, schema: StructType | str, with_removed: bool = False
    ) -> DataFrame:
        df = self._read(name, schema).withColumn("shard", shard_id("key", self.shards))
        if with_removed or "removed" not in self._state["folders"]:
            return df
        return df.join(
            self._read("removed", _REMOVED_SCHEMA), ["key", "change"], "left_anti"
        ).select(*df.columns)
