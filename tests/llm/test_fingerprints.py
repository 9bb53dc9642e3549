"""Test closed syncmer fingerprints against their definition, using synthetic texts."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, transform, xxhash64

from netloft.llm.fingerprints import (
    CHARACTER_PATTERN,
    SyncmerScheme,
    fingerprint_documents,
    fingerprint_similarity,
    position_of,
    anchor_shifts,
)
from tests.llm.texts import documents, generate_text, words
from tests.support import get_query_plan, collect_rows, table, evaluate_column_function


@pytest.mark.parametrize(
    "scheme",
    [SyncmerScheme(), SyncmerScheme(3, 2), SyncmerScheme(12, 4, CHARACTER_PATTERN)],
)
def test_anchors_are_kmers_with_minimum_smer_at_either_end(spark, scheme):
    text = " ".join([*words(1, 150), *["again"] * 9])
    tokens = list(text) if scheme.symbols == CHARACTER_PATTERN else text.split()
    smers = [
        tokens[start : start + scheme.s] for start in range(len(tokens) - scheme.s + 1)
    ]
    hashes = evaluate_column_function(spark, xxhash64, smers, "array<string>")
    hash_windows = [
        hashes[start : start + scheme.k - scheme.s + 1]
        for start in range(len(tokens) - scheme.k + 1)
    ]
    (positions,) = evaluate_column_function(
        spark, lambda col: transform(scheme.anchors(col), position_of), [text]
    )
    assert positions == [
        start
        for start, window in enumerate(hash_windows)
        if min(window) in (window[0], window[-1])
    ]
    assert (
        max(current - previous for previous, current in zip(positions, positions[1:]))
        <= scheme.k - scheme.s
    )


def test_anchors_are_context_independent_and_similarity_reflects_overlap(spark):
    text = generate_text(1, 330)
    other_texts = [
        text.upper(),
        f"{generate_text(2, 33)} {text}",
        generate_text(1, 110),
        generate_text(3, 330),
        None,
    ]
    scheme = SyncmerScheme()
    fingerprints_df = table(spark, "other string", zip(other_texts)).select(
        scheme.fingerprint(lit(text)).alias("left"),
        scheme.fingerprint(F.col("other")).alias("right"),
    )
    pair = F.col("left"), F.col("right")
    sizes, shifts, similarities = zip(
        *collect_rows(
            fingerprints_df.select(
                size("left"), anchor_shifts(*pair), fingerprint_similarity(*pair)
            )
        )
    )
    assert shifts[1] == [33] * sizes[1]
    assert similarities == (
        1,
        pytest.approx(0.9, abs=0.05),
        pytest.approx(0.33, abs=0.07),
        0,
        0,
    )


def test_handles_edge_case_documents(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "one"),
        (4, "one"),
        (5, "two"),
        (6, "x " * 5000),
    ]
    rows += [(7, generate_text(1, 200_000)), (8, "語" * 50 + "文字列"), (None, "no id")]
    result_df = fingerprint_documents(documents(spark, rows))
    fingerprints = dict(collect_rows(result_df))
    assert (
        fingerprints[1]
        == fingerprints[2]
        == fingerprints[3]
        != fingerprints[4]
        != fingerprints[5]
        and result_df.count() == 9
    )
    assert len(fingerprints[6]) == 1 and 90_000 < len(fingerprints[7]) < 110_000
    assert result_df.filter(
        fingerprint_similarity(F.col("fingerprint"), F.col("fingerprint")) != 1
    ).isEmpty()
    assert not re.search("Python|Arrow|Exchange", get_query_plan(result_df))
    assert fingerprint_documents(documents(spark, [])).isEmpty()
