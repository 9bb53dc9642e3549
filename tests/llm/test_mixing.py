"""Test the source mixing schedule against a sequential earliest-deadline-first reference implementation."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import count, count_distinct, lit

from netloft.llm import queries
from netloft.llm.mixing import (
    Mixture,
    compute_document_sizes,
    mix_documents,
    schedule_blocks,
    build_temperature_mixture,
)
from tests.llm.texts import read_document_texts, with_clashing_columns
from tests.support import assert_rows_equal, get_query_plan, collect_rows, table


def make_documents_df(spark, rows):
    return with_clashing_columns(
        table(spark, "doc_id long, source string, text string", rows)
    )


def earliest_deadline_first(weights: dict[str, Fraction], num_slots: int):
    block_counts = Counter()
    for slot in range(num_slots):
        windows = {
            source: (
                math.floor(block_counts[source] / w),
                math.ceil((block_counts[source] + 1) / w),
            )
            for source, w in weights.items()
        }
        _, source = min(
            (deadline, source)
            for source, (release, deadline) in windows.items()
            if release <= slot
        )
        yield slot, source, block_counts[source], *windows[source]
        block_counts[source] += 1
        assert all(
            abs(block_counts[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )


def test_matches_sequential_schedule_until_a_source_is_exhausted(spark):
    weights = {"big": 61, **{f"small{i}": i + 1 for i in range(8)}}
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id < 7000, 'big', concat('small', id % 8)) AS source"
    )
    schedule_df = schedule_blocks(
        compute_document_sizes(docs_df, lit(1)),
        Mixture(weights | {"absent": 5}),
        block_size=1,
    ).cache()
    expected = list(
        earliest_deadline_first(
            {source: Fraction(weight, 97) for source, weight in weights.items()}, 12_000
        )
    )
    end_slot = next(
        slot
        for slot, source, block, _, _ in expected
        if (source, block) == ("big", 7000)
    )
    assert_rows_equal(
        schedule_df.where("in_mix").select(
            "slot", "source", "block", "release", "deadline"
        ),
        expected[:end_slot],
    )
    assert_rows_equal(
        schedule_df.select(
            count("*"), count_distinct("doc_id"), count_distinct("slot")
        ),
        [(20_000,) * 3],
    )


def test_irrational_weights_do_not_drift(spark):
    sqrt_sizes = {
        f"s{size}": math.sqrt(size)
        for size in (2, 3, 50, 700, 1100, 13_000, 170_000, 190_000)
    }
    total = sum(map(Fraction, sqrt_sizes.values()))
    weights = {
        source: Fraction(sqrt_size) / total for source, sqrt_size in sqrt_sizes.items()
    }
    docs_df = make_documents_df(
        spark,
        [
            (i, source, "x" * math.ceil(weights[source] * 40_000))
            for i, source in enumerate(weights)
        ],
    )
    mixed_df = schedule_blocks(
        compute_document_sizes(docs_df),
        Mixture(sqrt_sizes, budget=40_000),
        block_size=1,
    ).where("in_mix")
    expected = list(earliest_deadline_first(weights, 40_000))
    assert_rows_equal(
        mixed_df.select("slot", "source", "block", "release", "deadline"), expected
    )


def test_tiny_weight_is_not_rounded_up(spark):
    docs_df = make_documents_df(
        spark, [(1, "a", "x" * 700), (2, "b", "x" * 300), (3, "tiny", "xxx")]
    )
    weights = {"a": 0.7, "b": 0.3 - 1e-9, "tiny": 1e-9}
    for row in schedule_blocks(
        compute_document_sizes(docs_df), Mixture(weights), block_size=1
    ).collect():
        assert (
            weights[row.source] * row.slot - 1
            < row.block
            < weights[row.source] * (row.slot + 1)
        )


def test_edge_case_rows_are_packed_into_full_blocks(spark):
    rows = [
        (1, "a", "x" * 250_050),
        (2, "a", None),
        (3, "a", ""),
        (4, None, "é" * 30),
        (4, None, "é" * 30),
    ]
    docs_df = make_documents_df(
        spark,
        [*rows, (5, "unlisted", "y" * 70), (6, "muted", "z"), (None, "a", "no id")],
    )
    schedule_df = schedule_blocks(
        compute_document_sizes(docs_df),
        Mixture({"a": 0.75, "muted": 0}, 0.25, 10**6),
        100,
    ).cache()
    assert_rows_equal(
        schedule_df.groupBy("doc_id").sum("length"),
        [(1, 250_050), (2, 1), (3, 1), (4, 60), (5, 70), (6, 1)],
    )
    length_by_slot = dict(collect_rows(schedule_df.groupBy("slot").sum("length")))
    assert (
        Counter(length_by_slot.values()) == {100: 2501, 52: 1, 30: 1, 1: 1}
        and length_by_slot[None] == 1
    )
    assert schedule_df.where("slot < release OR slot >= deadline").isEmpty()
    mixed_df = mix_documents(docs_df, schedule_df)
    assert mixed_df.columns == docs_df.columns and sorted(
        row[0] for row in collect_rows(mixed_df)
    ) == [1, 2, 3, 4, 4, 5]


def test_temperature_mixture_downsamples_large_source_and_is_not_capped_by_tiny_source(
    spark,
):
    rows = [(1, "large", "x" * 1600), (2, "medium", "x" * 900)]
    balanced_mixture = build_temperature_mixture(
        compute_document_sizes(make_documents_df(spark, rows))
    )
    assert (balanced_mixture.weights, balanced_mixture.budget) == (
        pytest.approx({"large": 1200, "medium": 900}),
        pytest.approx(2100),
    )
    rows += [(3, "tiny", "x" * 5), (4, None, "x" * 5)]
    skewed_mixture = build_temperature_mixture(
        compute_document_sizes(make_documents_df(spark, rows)), named=2
    )
    assert (
        sorted(skewed_mixture.weights),
        skewed_mixture.other,
        skewed_mixture.budget,
    ) == (["large", "medium"], 10, pytest.approx(2008))


def test_many_equal_sources_are_not_downsampled(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "nullif(string(id % 1000), '7') AS source"
    )
    sizes_df = compute_document_sizes(docs_df, lit(50))
    schedule = schedule_blocks(
        sizes_df, build_temperature_mixture(sizes_df), block_size=100
    ).collect()
    assert all(
        row.in_mix
        and row.weight == pytest.approx(0.001)
        and row.slot // 1000 == row.block
        for row in schedule
    )
    assert len({row.slot for row in schedule}) == 2000


def test_many_unequal_sources_each_meet_their_target(spark):
    source_sizes = {f"s{i}": 20 + i // 4 for i in range(400)}
    sizes_df = compute_document_sizes(
        make_documents_df(
            spark,
            [
                (i, source, "x" * source_sizes[source])
                for i, source in enumerate(source_sizes)
            ],
        )
    )
    schedule = schedule_blocks(
        sizes_df, build_temperature_mixture(sizes_df, least=0), block_size=1
    ).collect()
    block_counts = Counter(row.source for row in schedule if row.in_mix)
    total_weight = sum(map(math.sqrt, source_sizes.values()))
    assert block_counts == {
        source: math.ceil(math.sqrt(20 * size)) for source, size in source_sizes.items()
    }
    assert len({row.slot for row in schedule}) == sum(source_sizes.values())
    for row in schedule:
        assert math.isclose(
            row.weight, math.sqrt(source_sizes[row.source]) / total_weight
        )
        assert row.release <= row.slot < row.deadline
        assert row.weight * row.slot - 1 < row.block < row.weight * (row.slot + 1)


def test_documents_are_returned_in_schedule_order(spark):
    docs_df = make_documents_df(spark, [(i, "ab"[i % 2], "x") for i in range(12)])
    schedule_df = schedule_blocks(
        compute_document_sizes(docs_df), Mixture({"a": 2, "b": 1}), block_size=1
    )
    assert (
        "".join(row[1] for row in collect_rows(mix_documents(docs_df, schedule_df)))
        == "aabaabaab"
    )


def test_handles_empty_input(spark):
    sizes_df = compute_document_sizes(make_documents_df(spark, []))
    assert schedule_blocks(sizes_df, build_temperature_mixture(sizes_df)).isEmpty()


def test_source_schedule_covers_all_text_and_stays_within_one_block_of_weights(
    spark, corpus
):
    schedule_df = queries.source_schedule(spark, corpus)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_query_plan(schedule_df)
    )
    expected_sizes = [
        (doc_id, len(text or " "))
        for doc_id, text in read_document_texts(corpus).items()
    ]
    assert_rows_equal(schedule_df.groupBy("doc_id").sum("length"), expected_sizes)
    blocks = sorted(
        collect_rows(
            schedule_df.where("in_mix").select("slot", "source", "weight").distinct()
        )
    )
    weights = {source: weight for _, source, weight in blocks}
    block_counts = Counter()
    for i, (slot, source, _) in enumerate(blocks):
        block_counts[source] += 1
        assert slot == i and all(
            abs(block_counts[name] - weight * (slot + 1)) < 1
            for name, weight in weights.items()
        )
