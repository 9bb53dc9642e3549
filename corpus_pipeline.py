"""Turn raw documents into packed training sequences: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the full output of the previous stage.
Every stage except the last preserves the input columns.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from netloft.llm.jaccard import drop_near_duplicates
from netloft.llm.mixing import (
    compute_document_sizes,
    mix_documents,
    schedule_blocks,
    build_temperature_mixture,
)
from netloft.llm.packing import assemble_sequences
from netloft.llm.quality import fit_quality_model
from netloft.llm.queries import pack_with_default_tokenizer
from netloft.llm.secrets import ScanCache, redact_documents
from netloft.llm.tables import configure_for_texts, read_corpus_table
from netloft.session import build_session, work_folder
from netloft.sources.tables import store


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on weak labels from this corpus. Blank ones are dropped."""
    configure_for_texts(spark)
    return docs.filter(fit_quality_model(docs).score(col("text")) >= 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard threshold 0.8 on five-word shingles), keeping the lowest id per cluster."""
    configure_for_texts(spark)
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars``. No documents are dropped."""
    scan_cache = ScanCache(
        configure_for_texts(spark), work_folder(spark, "secret-ledger")
    )
    redacted = redact_documents(docs, scan_cache.scan(docs))
    return redacted.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by the square root of their size, dropping data beyond each source's share."""
    configure_for_texts(spark)
    sizes = compute_document_sizes(docs)
    return mix_documents(docs, schedule_blocks(sizes, build_temperature_mixture(sizes)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return their token ids as chunks packed into sequences of at most 2,048 tokens."""
    configure_for_texts(spark)
    return pack_with_default_tokenizer(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared work folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), work_folder(spark, name))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact, mix and pack a corpus."
    )
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new Parquet folder for the padded sequences")
    args = parser.parse_args()
    assemble_sequences(run(build_session("corpus"), args.tables)).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
