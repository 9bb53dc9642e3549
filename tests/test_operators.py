"""Tests for operator options and invariants not covered by the built-in queries."""

import random

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from netloft.functions.addresses import long_to_ip
from netloft.operators import areas
from netloft.operators.bloom import BloomFilter
from netloft.operators.emitters import emit_metrics, python_emitter
from netloft.operators.graphs import list_triangles
from netloft.operators.intercept import Step, apply_steps, trace_steps
from netloft.operators.joins import prepare_lookup
from netloft.operators.json_records import conform_records
from netloft.operators.ordering import add_row_numbers, with_previous_row
from netloft.session import session_setting
from tests.support import assert_rows_equal, get_query_plan, collect_rows, table


def make_bodies_df(spark, *texts):
    return table(spark, "body binary", [(text.encode(),) for text in texts])


def test_add_row_numbers_handles_skewed_and_null_keys(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, NULL, 'hot') AS key", "id")
    numbered_df = add_row_numbers(df, ["id"], "number", within=["key"])
    assert (
        numbered_df.filter(
            "number = if(key IS NULL, id div 3, id - id div 3 - 1)"
        ).count()
        == 30_000
    )


def test_with_previous_row_crosses_block_boundaries(spark):
    df = spark.range(3000).selectExpr("if(id < 2000, 0, id % 10 + 1) AS key", "id")
    lagged_df = with_previous_row(df, ["key"], ["id"], ["id"], block_rows=7).select(
        "id", col("previous.id").alias("before")
    )
    assert_rows_equal(
        lagged_df,
        [
            (n, n - 1 if 0 < n < 2000 else n - 10 if n >= 2010 else None)
            for n in range(3000)
        ],
    )


def test_lookup_table_is_broadcast_only_below_threshold(spark):
    def get_join_plan(num_rows: int) -> str:
        return get_query_plan(
            spark.range(10**6).join(prepare_lookup(spark.range(num_rows)), "id", "left")
        )

    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        assert "BroadcastHashJoin" in get_join_plan(10)
        assert "Broadcast" not in get_join_plan(1000)


@pytest.mark.parametrize("strict", [False, True])
def test_geolocation_matches_brute_force_range_search(spark, strict):
    rng = random.Random(2)
    starts = [rng.randrange(2**25, 2**32) for _ in range(60)] + rng.choices(
        range(2**31, 2**31 + 200), k=150
    )
    ranges = {
        (start, start + rng.randrange(50)): f"{i}-0-0-0"
        for i, start in enumerate(starts)
    }
    addresses = [
        2**24,
        2**32 - 1,
        *(bound + offset for span in ranges for bound in span for offset in (-1, 0, 1)),
    ]

    def find_area_id(ip: int) -> str:
        best = max(
            (span for span in ranges if span[0] <= ip),
            key=lambda span: (span[0], -span[1]),
            default=None,
        )
        return (
            ranges[best]
            if best and (ip <= best[1] or not strict)
            else areas.DEFAULT_AREA_ID
        )

    lines = [
        f"{start} {end} a b c d {area_id.replace('-', ' ')}"
        for (start, end), area_id in ranges.items()
    ]
    parsed_df = areas.parse_range_lines(
        table(spark, "line_no int, line string", enumerate(lines))
    )
    addresses_df = table(spark, "n bigint", [(ip,) for ip in addresses])
    lookup_dfs = areas.build_range_table(parsed_df), areas.build_area_table(parsed_df)
    geolocated_df = areas.geolocate_addresses(
        addresses_df, long_to_ip(col("n")), *lookup_dfs, strict=strict
    )
    assert_rows_equal(
        geolocated_df.select("ip", "area_id"),
        [(ip, find_area_id(ip)) for ip in addresses],
    )


def test_full_bloom_filter_has_no_false_negatives_and_meets_false_positive_rate(spark):
    bloom = BloomFilter.build(spark.range(100_000), "id", capacity=1)
    probed_df = bloom.probe(spark.range(300_000), "id", "known")
    ((true_positives, false_positives),) = collect_rows(
        probed_df.selectExpr(
            "count_if(known AND id < 1e5)", "count_if(known AND id >= 1e5)"
        )
    )
    assert bloom.shape.capacity == true_positives == 100_000
    assert 0.004 < false_positives / 200_000 < 0.006


def test_list_triangles_handles_high_degree_vertex(spark):
    hub_edges_df = spark.range(50_000).selectExpr("'hub' AS src", "string(id) AS url")
    path_edges_df = spark.range(49_999).selectExpr(
        "string(id) AS src", "string(id + 1) AS url"
    )
    assert (
        list_triangles(hub_edges_df.union(path_edges_df))
        .filter("a < b AND c = 'hub'")
        .distinct()
        .count()
        == 49_999
    )


def test_apply_steps_keeps_rows_that_pass_trace_steps(spark):
    steps = [
        Step("small", keep=col("id") < 6),
        Step(
            "triple",
            change={"id": col("id") * 3, "seen": lit(True)},
            keep=col("id") % 2 == 0,
        ),
    ]
    assert_rows_equal(
        apply_steps(spark.range(9), steps), [(0, True), (6, True), (12, True)]
    )
    assert_rows_equal(
        trace_steps(spark.range(4, 7), steps),
        [(12, None, True), (15, "triple", True), (6, "small", None)],
    )


def test_python_emitter_exception_fails_only_affected_record(spark):
    def emit_shares(record):
        for name, divisor in record.items():
            yield name, 12 // divisor

    records_df = make_bodies_df(
        spark, '{"a":1,"b":2}', '{"a":3}', '{"a":1,"b":0}', "not json"
    )
    expected = [
        ("shares", False, "a", 2, 16),
        ("shares", False, "b", 1, 6),
        ("shares", True, None, 2, 0),
    ]
    assert_rows_equal(
        emit_metrics(records_df, {"shares": python_emitter(emit_shares)}), expected
    )


def test_nullable_struct_enforces_required_fields_only_when_populated(spark):
    schema = StructType.fromDDL(
        "waits array<int>, place struct<x: double not null, y: double>"
    )
    df = make_bodies_df(
        spark,
        '{"WAITS":[1,2]}',
        '{"waits":[1,"2"]}',
        '{"place.y":1}',
        '{"place.x":1,"place.y":2.5}',
    )
    expected = [
        (None, {"waits": [1, 2], "place": None}),
        ("wrong_type", None),
        ("missing", None),
        (None, {"waits": None, "place": {"x": 1.0, "y": 2.5}}),
    ]
    assert collect_rows(conform_records(df, schema).drop("body")) == expected
