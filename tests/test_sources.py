"""Tests for file formats and table layouts."""

import gzip
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from netloft.operators.unions import split_union
from netloft.plans.url_activity import summarize_url_activity
from netloft.sources.avro import read_avro, write_avro
from netloft.sources.inputs import Input
from netloft.sources.keyed import BucketedTable
from netloft.sources.partitioned import (
    PartitionColumn,
    read_partitioned,
    write_partitioned,
)
from netloft.sources.segments import Segments
from netloft.sources.sequence_files import read_pages_as_text, write_sequence_files
from netloft.sources.snapshots import SnapshotTable
from netloft.sources.tables import SCHEMAS, read_table
from netloft.sources.text import (
    compact_lines,
    count_lines,
    read_numbered_lines,
    write_delimited,
)
from tests.support import (
    assert_rows_equal,
    list_data_files,
    get_query_plan,
    collect_rows,
    table,
)


def test_avro_round_trips_all_columns_and_respects_deflate_level(
    spark, sample, tmp_path
):
    logs_df = read_table(spark, sample.folder, "service_logs")
    write_avro(logs_df, f"{tmp_path}/tight", key="log_id")
    write_avro(logs_df, f"{tmp_path}/loose", key="log_id", level=1)
    assert_rows_equal(
        read_avro(spark, f"{tmp_path}/tight").select("value.*"), collect_rows(logs_df)
    )
    level_1_bytes, default_bytes = (
        b"".join(file.read_bytes() for file in list_data_files(tmp_path / name))
        for name in ("loose", "tight")
    )
    assert b"deflate" in default_bytes and len(default_bytes) < len(level_1_bytes)


def test_sequence_files_are_hadoop_compatible(spark, tmp_path):
    write_sequence_files(
        table(spark, "stamp bigint, body binary", [(1, b"\xff\n")]), f"{tmp_path}/ours"
    )
    assert spark.sparkContext.sequenceFile(f"{tmp_path}/ours").collect() == [
        (1, b"\xff\n")
    ]
    assert b"LongWritable" in list_data_files(tmp_path / "ours")[0].read_bytes()

    # The invalid UTF-8 bytes are synthetic test data.
    pages = [("a", bytearray(b"x\r\ny\xff\xef\xbf\xbd\xe4z")), ("a", bytearray())]
    spark.sparkContext.parallelize(pages, 1).saveAsSequenceFile(f"{tmp_path}/theirs")
    assert_rows_equal(
        read_pages_as_text(spark, f"{tmp_path}/theirs"),
        [("a", "x\r y\N{REPLACEMENT CHARACTER}z"), ("a", "")],
    )


def test_compaction_ignores_hidden_files_and_preserves_all_lines(spark, tmp_path):
    files = {f"{n % 3}/{n}/lines.txt": " a\t\n\n" for n in range(30)} | {
        "_SUCCESS": "x",
        "0/.ready": "x",
        "_tmp/a": "x",
    }
    for name, content in files.items():
        (tmp_path / "tree" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / name).write_text(content)
    compact_lines(spark, f"{tmp_path}/tree", f"{tmp_path}/few")
    assert len(list_data_files(tmp_path / "few")) == 1
    assert_rows_equal(count_lines(spark, f"{tmp_path}/few"), [(" a\t", 30), ("", 30)])


def test_lines_are_numbered_consecutively_across_sorted_files(spark, tmp_path):
    (tmp_path / "b.txt").write_text("z\n" * 500 + "last\n")
    (tmp_path / "a.txt").write_text("first\n\n")
    numbered_df = read_numbered_lines(spark, str(tmp_path)).filter("line <> 'z'")
    assert_rows_equal(
        numbered_df, [(1, "a.txt", "first"), (2, "a.txt", ""), (503, "b.txt", "last")]
    )


def test_write_delimited_supports_custom_separator_and_defaults_to_gzip(
    spark, tmp_path
):
    pairs_df = table(
        spark, "k int, v string", [(1, "a"), (None, "b"), (2, None), (None, None)]
    ).coalesce(1)
    write_delimited(pairs_df, f"{tmp_path}/packed", "k", "v")
    write_delimited(
        pairs_df, f"{tmp_path}/plain", "k", "v", separator="::", compression="none"
    )
    assert (
        gzip.decompress(list_data_files(tmp_path / "packed")[0].read_bytes())
        == b"1\ta\nb\n2\n"
    )
    assert list_data_files(tmp_path / "plain")[0].read_text() == "1::a\nb\n2\n"


def test_write_and_compaction_preserve_leading_byte_order_mark(spark, tmp_path):
    lines_df = spark.range(6, numPartitions=3).select(
        lit("\N{BYTE ORDER MARK}k").alias("k"), lit("v").alias("v")
    )
    write_delimited(lines_df, f"{tmp_path}/written", "k", "v")
    compact_lines(spark, f"{tmp_path}/written", f"{tmp_path}/compacted")
    for folder in ("written", "compacted"):
        assert_rows_equal(
            count_lines(spark, f"{tmp_path}/{folder}"), [("\N{BYTE ORDER MARK}k\tv", 6)]
        )


def test_bucketed_lookup_evaluates_probe_side_once_with_no_extra_shuffle(
    spark, tmp_path
):
    source_df = spark.range(3000).selectExpr(
        "string(id % 1000) AS key", "id AS version"
    )
    bucketed_table = BucketedTable.write(
        source_df, f"{tmp_path}/it's here", ["key"], buckets=3
    )
    result_df = bucketed_table.lookup(
        spark.range(998, 1002).selectExpr("string(id) AS key"), ["version"], ["version"]
    )
    assert get_query_plan(result_df).count("Exchange") == get_query_plan(
        result_df
    ).count("Range") == 1 and "Bucketed: true" in get_query_plan(result_df)
    assert_rows_equal(
        result_df,
        [
            ("998", True, 2998),
            ("999", True, 2999),
            ("1000", False, None),
            ("1001", False, None),
        ],
    )
    assert not spark.catalog.listTables()


def test_skewed_key_is_split_across_files_and_stays_sorted(spark, tmp_path):
    skewed_df = spark.range(60_000).selectExpr("if(id % 3 = 0, 7, id) AS key", "id")
    BucketedTable.write(
        skewed_df, f"{tmp_path}/t", ["key"], buckets=2, then_by=[desc("id")]
    )
    bucketed_table = BucketedTable(spark, f"{tmp_path}/t")
    assert (bucketed_table.keys, bucketed_table.buckets) == (["key"], 2)
    assert bucketed_table.get(7).select("_metadata.file_name").distinct().count() > 1
    assert_rows_equal(bucketed_table.get(8).select("id"), [(8,)])
    rows_by_position = sorted(
        collect_rows(
            bucketed_table.read_with_positions().select(
                "bucket", "position", "key", -col("id")
            )
        )
    )
    assert rows_by_position == sorted(
        rows_by_position, key=lambda row: (row[0], *row[2:])
    )


@pytest.mark.parametrize(
    "level",
    [
        PartitionColumn("day", "date", "nowhere"),
        PartitionColumn("day", "week", "id"),
        PartitionColumn("id", "int", "twice"),
    ],
)
def test_invalid_partition_columns_are_rejected(spark, tmp_path, level):
    with pytest.raises(ValueError):
        write_partitioned(
            spark.range(1).selectExpr("id", "id * 2 AS twice"), f"{tmp_path}/t", [level]
        )


def test_read_partitioned_prunes_other_partitions(spark, tmp_path):
    df = table(
        spark,
        "at string, kind string",
        [("2024-02-01", "007"), ("2024-02-01", ""), ("2024-02-02", "007")],
    )
    write_partitioned(
        df,
        f"{tmp_path}/t",
        [
            PartitionColumn("day", "date", "at"),
            PartitionColumn("code", "string", "kind"),
        ],
    )
    for file in list_data_files(tmp_path / "t" / "day=2024-02-02" / "code=007"):
        file.write_bytes(b"damaged on purpose for the test")
    first_day = date(2024, 2, 1)
    assert_rows_equal(
        read_partitioned(spark, f"{tmp_path}/t", day=first_day).select("code"),
        [("007",), (None,)],
    )
    assert_rows_equal(
        read_partitioned(spark, f"{tmp_path}/t", day=first_day, code=None).select(
            "kind"
        ),
        [("",)],
    )


@pytest.mark.parametrize(("limit", "files"), [(4, 3), (0, 1), (-1, 1)])
def test_files_are_split_only_when_rows_per_file_is_positive(
    spark, tmp_path, limit, files
):
    df = spark.range(10, numPartitions=1).withColumn("part", lit("a"))
    write_partitioned(
        df, f"{tmp_path}/t", [PartitionColumn("part")], rows_per_file=limit
    )
    assert len(list_data_files(tmp_path / "t")) == files


def test_segments_are_discovered_from_folders(spark, tmp_path):
    for folder in (
        "one/content",
        "one/crawl_fetch",
        "two/content",
        "_unfinished/content",
    ):
        table(spark, "url string", [("a",), ("a",)]).write.parquet(
            f"{tmp_path}/{folder}"
        )
    (tmp_path / "two" / "content" / ".ready").write_text("not data")
    store = Segments(spark, str(tmp_path))
    assert (store.names("content"), store.names("crawl_fetch")) == (
        ["one", "two"],
        ["one"],
    )
    assert_rows_equal(
        store.record_counts(),
        [
            ("one", "content", 2, 1),
            ("one", "crawl_fetch", 2, 1),
            ("two", "content", 2, 1),
        ],
    )


def test_segment_names_of_any_length_round_trip(spark, tmp_path):
    names = ["", "short", "段" * 23, "段" * 300, "段" * 301]
    store = Segments(spark, str(tmp_path))
    store.write(
        "content",
        table(spark, "segment string, url string", [(name, "a") for name in names]),
    )
    assert sorted(store.names("content")) == names
    assert_rows_equal(
        store.record_counts(), [(name, "content", 1, 1) for name in names]
    )
    assert_rows_equal(store.read("content", names[-1:]), [(names[-1], "a")])


def test_merge_batch_is_idempotent(spark, tmp_path):
    for batch_name in ("monday", "tuesday", "monday"):
        totals = SnapshotTable(spark, str(tmp_path))
        totals.merge_batch(
            batch_name, spark.range(5), lambda df: df.select(F.sum("id").alias("id"))
        )
    assert_rows_equal(totals.read(), [(20,)])


def test_split_union_restores_inputs_of_tagged_union(spark, sample, tmp_path):
    formats = {"inject_lines": "json", "fetch_outcomes": "orc", "outlinks": "parquet"}
    input_dfs = {name: read_table(spark, sample.folder, name) for name in formats}
    for name, df in input_dfs.items():
        df.write.save(f"{tmp_path}/{name}", formats[name])
    sources = [
        Input(
            [f"{tmp_path}/{name}", f"{tmp_path}/absent"], SCHEMAS[name], formats[name]
        )
        for name in formats
    ]
    summary_df = summarize_url_activity(spark, *sources, f"{tmp_path}/tagged")
    assert_rows_equal(
        summary_df.groupBy().sum("injected", "fetched", "linked"),
        [tuple(df.count() for df in input_dfs.values())],
    )
    for df, restored_df in zip(
        input_dfs.values(),
        split_union(spark.read.parquet(f"{tmp_path}/tagged")).values(),
    ):
        assert_rows_equal(restored_df.select(*df.columns), collect_rows(df))
