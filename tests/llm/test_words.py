"""Tests for word spans, grouped batch processing, span replacement and connected components."""

import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from netloft.llm.batches import map_groups
from netloft.llm.components import connected_components
from netloft.llm.spans import replace_spans
from netloft.llm.words import WordSpans
from netloft.session import session_setting
from tests.support import assert_rows_equal, table


@given(
    st.lists(st.text("aAbé \t\n\x00\x85語", max_size=40), min_size=1, max_size=6),
    st.integers(1, 4),
)
def test_hashes_are_equal_iff_ngrams_are_equal(texts, ngram_size):
    matches_by_text = [
        list(re.finditer(r"[^\x20\x09-\x0d]+", text.replace("A", "a")))
        for text in texts
    ]
    ngrams = [
        tuple(match[0] for match in matches[pos : pos + ngram_size])
        for matches in matches_by_text
        for pos in range(len(matches))
    ]
    words = WordSpans(pa.array(texts))
    hashes = words.gram_hashes(ngram_size).tolist()
    assert (
        len(set(zip(ngrams, hashes, strict=True)))
        == len(set(ngrams))
        == len(set(hashes))
    )
    assert words.character_offsets(words.owners, words.starts).tolist() == [
        match.start() for matches in matches_by_text for match in matches
    ]


def test_map_groups_keeps_groups_intact_across_batch_boundaries(spark):
    def get_group_sizes(batch, bounds):
        return {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}

    df = spark.range(400).selectExpr("bigint(sqrt(id)) AS key", "id")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert_rows_equal(
            map_groups(df, ["key"], ["id"], get_group_sizes, "key long, size long"),
            enumerate(range(1, 40, 2)),
        )


def test_replaces_overlapping_spans_with_single_placeholder(spark):
    rng, cases = random.Random(1), []
    for _ in range(200):
        spans = [sorted(rng.sample(range(11), 2)) for _ in range(rng.randint(0, 4))]
        masked_chars = (
            "#" if any(start <= pos < end for start, end in spans) else char
            for pos, char in enumerate("abcdé語ghij")
        )
        cases.append(
            ([tuple(span) for span in spans], re.sub("#+", "#", "".join(masked_chars)))
        )
    cases_df = table(
        spark, "spans array<struct<start:long,end:long>>, wanted string", cases
    )
    replaced = replace_spans(lit("abcdé語ghij"), col("spans"), "#")
    assert cases_df.filter(~replaced.eqNullSafe(col("wanted"))).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    path_nodes = random.Random(2).sample(range(-5, 295), 300)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2000, leaf) for leaf in range(1000, 1100)),
        (7000, 7000),
    ]
    expected = [(node, -5) for node in path_nodes if node != -5] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert_rows_equal(
        connected_components(table(spark, "one long, other long", edges)), expected
    )
