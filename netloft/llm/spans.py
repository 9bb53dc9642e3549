"""Remove or replace character spans in text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    col,
    collect_set,
    length,
    size,
    sort_array,
    struct,
    substring,
    when,
    zip_with,
)

from netloft.functions.evaluation import bind
from netloft.llm.tables import broadcast_decisions_if_small


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each region of ``text`` covered by ``spans`` with ``replacement``. Null ``spans`` leave it unchanged.

    Spans are structs of ``start`` and exclusive ``end``, in code points. They may be unsorted and may overlap.
    """

    def apply_replacement(span_array: Column) -> Column:
        # With starts and ends sorted independently, the uncovered text runs exactly from each end to the next start.
        gap_starts = array_prepend(sort_array(span_array["end"].cast("array<int>")), 0)
        gap_ends = array_append(
            sort_array(span_array["start"].cast("array<int>")), length(text)
        )
        gaps = zip_with(
            gap_starts,
            gap_ends,
            lambda start, end: substring(text, start + 1, end - start),
        )
        segments = F.filter(
            gaps,
            lambda gap, index: (gap != "") | (index == 0) | (index == size(span_array)),
        )
        return array_join(segments, replacement)

    return when(text.isNull() | spans.isNull(), text).otherwise(
        bind(spans, apply_replacement)
    )


def rewrite_documents(docs: DataFrame, spans: DataFrame, replacement: str) -> DataFrame:
    """Return all ``docs`` with ``replace_spans`` applied, given ``spans`` rows of ``doc_id``, ``start`` and ``end``."""
    spans_by_doc = broadcast_decisions_if_small(
        spans.groupBy("doc_id").agg(collect_set(struct("start", "end")).alias("spans"))
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        spans_by_doc, "doc_id", "left"
    )
    rewritten = col("row").withField(
        "text", replace_spans(col("row.text"), col("spans"), replacement)
    )
    return joined.select(rewritten.alias("row")).select("row.*")
