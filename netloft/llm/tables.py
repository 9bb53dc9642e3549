"""Helpers for reading corpus tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from netloft.operators.joins import prepare_lookup
from netloft.session import configure
from netloft.sources.tables import table_path

# Documents are roughly a thousand times larger than the rows that Spark's default batch sizes are tuned for.
_SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}
_DECISION_BROADCAST_BYTES = 32 << 20


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply ``netloft.configure`` and batch sizes suited to whole documents, unless the user has set their own."""
    for key, value in _SMALL_BATCH_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return configure(spark)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure_for_texts(spark).read.parquet(table_path(folder, name))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings, dropping rows with a null id."""
    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )
    return texts.filter(col("doc_id").isNotNull())


def broadcast_decisions_if_small(decisions: DataFrame) -> DataFrame:
    """Apply ``prepare_lookup`` to decisions about a minority of documents, with a higher broadcast threshold.

    Each byte broadcast can avoid shuffling a thousand bytes of text.
    """
    return prepare_lookup(decisions, at_least=_DECISION_BROADCAST_BYTES)
