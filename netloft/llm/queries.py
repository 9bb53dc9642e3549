"""Predefined queries that run the corpus operators on a directory of tables. Each takes ``(spark, sf_dir)``.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text) as ``<name>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    sha2,
    size,
    transform,
)

from netloft.llm.chat import render_per_speaker
from netloft.llm.jaccard import similarity_components
from netloft.llm.mixing import (
    compute_document_sizes,
    schedule_blocks,
    build_temperature_mixture,
)
from netloft.llm.neighbours import VPTreeIndex
from netloft.llm.packing import PackingConfig, pack_documents
from netloft.llm.passages import find_duplicate_passages
from netloft.llm.quality import classify_quality, fit_quality_model
from netloft.llm.secrets import BASE_RULES, ScanCache
from netloft.llm.shingles import SimilarityConfig
from netloft.llm.tables import read_corpus_table
from netloft.llm.toxicity import classify_toxicity
from netloft.session import work_folder


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, from a model trained only on heuristic labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return classify_quality(docs, fit_quality_model(docs))


def near_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with a Jaccard similarity of at least 0.85 on four-word shingles."""
    return similarity_components(
        read_corpus_table(spark, sf_dir, "documents"),
        SimilarityConfig(words=4, threshold=0.85),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Search the other vectors for the top 20 by inner product, for each vector whose id is a multiple of 20."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings")
    return VPTreeIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), count=20
    )


def pack_with_default_tokenizer(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack with the subword tokenizer in ``tokenizer_dir`` or ``$TOKENIZER_DIR``, adding each piece's checksum."""
    tokenizer_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    pieces = pack_documents(
        docs, tokenizer_file, PackingConfig(end_id=1, capacity=2048)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into sequences of at most 2,048 tokens."""
    return pack_with_default_tokenizer(
        read_corpus_table(spark, sf_dir, "documents")
    ).drop("ids")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, with the labels of a quarter of the ids held out from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out)
    scored, _ = classify_toxicity(
        read_corpus_table(spark, sf_dir, "documents"), train_labels
    )
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.3D) AS predicted"),
    )


def copied_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find passages of 50 or more words to remove as exact or near duplicates of text in an earlier document."""
    return find_duplicate_passages(read_corpus_table(spark, sf_dir, "documents"))


def rotated_dialogues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant, including loss masks."""
    return render_per_speaker(read_corpus_table(spark, sf_dir, "conversations"))


ROTATED_DIALOGUES_SQL = r"""
WITH said AS (
    SELECT conv_id, if(regexp_matches(role, '\S'), role, 'unknown') AS speaker,
           regexp_replace(coalesce(text, ''), '<(\|im_(start|end)\|>)', '< \1', 'g') || '<|im_end|>' AS body,
           row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, coalesce(text, '')) - 1 AS place
    FROM conversations
), seen AS (
    SELECT said.*, perspective, place // 256 AS part,
           '<|im_start|>' || CASE speaker WHEN perspective THEN 'assistant' WHEN 'system' THEN 'system'
                             ELSE 'user name=' || speaker END || chr(10) || body || chr(10) AS line
    FROM said JOIN (SELECT DISTINCT conv_id, speaker AS perspective FROM said WHERE speaker <> 'system') speakers
    ON said.conv_id IS NOT DISTINCT FROM speakers.conv_id
)
SELECT conv_id, perspective, part, count(*)::INT AS n_turns, string_agg(line, '' ORDER BY place) AS text,
       coalesce(list({'start': (ending - length(body))::INT, 'end': ending::INT} ORDER BY place)
                FILTER (speaker = perspective), []) AS mask
FROM (SELECT *, sum(length(line)) OVER (PARTITION BY conv_id, perspective, part ORDER BY place) - 1 AS ending FROM seen)
GROUP BY conv_id, perspective, part
"""


def source_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's position in an interleaving that weights sources by the square root of their size."""
    sizes = compute_document_sizes(read_corpus_table(spark, sf_dir, "documents"))
    return schedule_blocks(sizes, build_temperature_mixture(sizes))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count per base kind, a digest of those spans, and all spans found."""
    cache = ScanCache(spark, work_folder(spark, "secret-ledger"))
    scanned = cache.scan(read_corpus_table(spark, sf_dir, "documents"))
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        "blob",
    )
