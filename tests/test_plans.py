"""Physical plan tests for behavior that results on small data cannot reveal: shuffles, pushdown and skew handling."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id
from netloft.operators.crawl import update_entries
from netloft.operators.documents import (
    DocumentMapping,
    build_postings,
    join_postings,
    shard_id,
    build_typed_fields,
)
from netloft.operators.domains import PublicSuffixes
from netloft.operators.joins import (
    lookup_join,
    prepare_lookup,
    prefilter_by_keys,
    prepare_partitioned_lookup,
)
from netloft.operators.search import keyword_search
from netloft.operators.tokens import Lexicon
from netloft.plans.search_index import SearchIndex
from netloft.queries import lookups, pages, search, urls
from netloft.session import session_setting, settle, work_folder
from netloft.sources.partitioned import PartitionColumn, write_partitioned
from netloft.sources.tables import read_table
from tests.support import assert_rows_equal, list_data_files, get_query_plan, table


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange (?:hash|range|Single)", get_query_plan(df)))


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the last DataFrame written to each Parquet directory, keyed by directory name."""
    captured_dfs = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path):
        captured_dfs[path.rpartition("/")[2]] = writer._df
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured_dfs


def test_crawl_update_partially_aggregates_inputs_before_single_shuffle(spark, sample):
    inputs = (
        read_table(spark, sample.folder, name)
        for name in ("crawl_db", "fetch_outcomes", "outlinks")
    )
    merged_df = update_entries(*inputs, now=0)
    assert count_shuffles(merged_df) == 1 and "partial_max_by" in get_query_plan(
        merged_df
    )


@pytest.mark.parametrize(
    "query", [lookups.located_logs, lookups.encoded_logs, urls.link_domains]
)
def test_lookups_shuffle_only_to_deduplicate(spark, sample, query):
    assert count_shuffles(query(spark, sample.folder)) == 1


def test_suffix_lookup_joins_once_per_distinct_suffix_length(spark):
    suffixes = PublicSuffixes(
        table(spark, "entry string", [("test",), (".".join("x" * 30),)])
    )
    domains_df = suffixes.with_domain(
        table(spark, "url string", [("http://www.a.test/",)]), "url", "domain"
    )
    assert (
        get_query_plan(domains_df).count("Join") == 2
        and domains_df.first().domain == "a.test"
    )


def test_page_links_parses_pages_once_without_shuffle(spark, sample):
    links_df = pages.page_links(spark, sample.folder)
    assert (
        get_query_plan(links_df).count("MapInArrow") == 1
        and count_shuffles(links_df) == 0
    )


def test_build_postings_uses_single_shuffle_and_no_python_udfs(spark, sample):
    mapping = DocumentMapping("feed_no", "feed_no", texts={"text": "description"})
    lexicon = Lexicon.from_word_lists(read_table(spark, sample.folder, "word_lists"))
    postings_df = build_postings(
        mapping.versions(read_table(spark, sample.folder, "listings")), mapping, lexicon
    )
    assert count_shuffles(postings_df) == 1 and not re.search(
        "Python|Arrow", get_query_plan(postings_df)
    )


@pytest.mark.parametrize("shards, rebalanced", [(3, False), (20, True)])
def test_index_write_rebalances_only_for_high_shard_counts(
    spark, sample, tmp_path, written, shards, rebalanced
):
    records_df = spark.range(200).selectExpr("id", "concat('note ', id) AS note")
    index = SearchIndex(
        spark, str(tmp_path), DocumentMapping("id", "id", typed="fields"), shards
    )
    lexicon = Lexicon.from_word_lists(read_table(spark, sample.folder, "word_lists"))
    index.add(
        records_df.withColumn(
            "fields", build_typed_fields(records_df.schema, texts=["note"])
        ),
        lexicon,
    )
    # Postings need one additional shuffle, for the raw text.
    for name, base_shuffles in (("documents", 0), ("postings", 1)):
        assert (
            len(re.findall(r"\bExchange ", get_query_plan(written[name])))
            == base_shuffles + rebalanced
        )
        stored_df = spark.read.parquet(str(next(tmp_path.glob(f"change-*/{name}"))))
        assert stored_df.filter(col("shard") != shard_id("key", shards)).isEmpty()


def test_tokenization_tasks_per_shard_scale_with_input_partitions(spark, sample):
    mapping = DocumentMapping("id", "id", texts={"text": "id"})
    lexicon = Lexicon.from_word_lists(read_table(spark, sample.folder, "word_lists"))
    for partitions, expected_tasks in ((1, 3), (6, 12)):
        postings_df = build_postings(
            mapping.versions(spark.range(600, numPartitions=partitions)),
            mapping,
            lexicon,
            3,
        )
        partition_shards = (
            postings_df.select(spark_partition_id(), shard_id("key", 3))
            .distinct()
            .collect()
        )
        assert len(partition_shards) == len(dict(partition_shards)) == expected_tasks


def test_common_term_postings_are_not_shuffled_by_term(spark, sample):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        plan = get_query_plan(search.maintained_index(spark, sample.folder))
    joins = re.findall(
        r"(\w+Join) \[field#\d+, term#\d+\], \[.*?\], (Inner|LeftAnti)", plan
    )
    assert joins == [
        ("BroadcastHashJoin", "Inner"),
        ("SortMergeJoin", "Inner"),
        ("BroadcastHashJoin", "LeftAnti"),
    ]


@pytest.mark.parametrize("common_terms", [1, 4, 1000])
def test_join_postings_matches_plain_joins_for_common_rare_long_and_null_terms(
    spark, common_terms
):
    keys_by_term = {
        "often": "abcd",
        "seldom": "a",
        "x" * 200: "abcd",
        "": "b",
        None: "abc",
        "unlisted": "a",
    }
    rows = [
        ("text", term, key, change)
        for term, keys in keys_by_term.items()
        for key in (*keys, None)
        for change in (1, 2, 2)
    ]
    postings_df = table(
        spark, "field string, term string, key string, change int", rows
    )
    documents_df = table(
        spark,
        "key string, change int, revision int",
        [("a", 1, 7), ("b", 2, None), (None, 1, 0)],
    )
    doc_freqs = [
        ("text", term, len(keys))
        for term, keys in keys_by_term.items()
        if term != "unlisted"
    ]
    for term_rows in (doc_freqs, []):
        terms_df = table(spark, "field string, term string, doc_freq bigint", term_rows)
        expected_df = postings_df.join(terms_df, ["field", "term"]).join(
            documents_df, ["key", "change"]
        )
        assert_rows_equal(
            join_postings(postings_df, documents_df, terms_df, common_terms).select(
                expected_df.columns
            ),
            expected_df.collect(),
        )


@pytest.mark.parametrize(
    "threshold, screened", [("1m", False), ("8k", True), ("1k", False)]
)
def test_delete_too_large_to_broadcast_prefilters_postings_with_bitmap(
    spark, sample, tmp_path, written, threshold, screened
):
    index = SearchIndex(
        spark,
        str(tmp_path),
        DocumentMapping("id", "id", exact={"rest": "id % 2"}),
        shards=2,
    )
    index.add(
        spark.range(4000),
        Lexicon.from_word_lists(read_table(spark, sample.folder, "word_lists")),
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        index.delete("revision < 501")
        assert ("_bitmap" in get_query_plan(written["terms"])) == screened
    assert_rows_equal(
        index.terms(), [("rest", "0", 1749, 1749), ("rest", "1", 1750, 1750)]
    )


def test_boolean_search_shuffles_postings_before_clause_fan_out(spark, sample):
    plan = get_query_plan(search.boolean_matches(spark, sample.folder))
    assert re.findall(r"\bExchange hashpartitioning\((\w+)", plan) == ["key", "key"]
    assert len(re.findall(r"\bExchange .*\n.*BroadcastHashJoin .*LeftSemi", plan)) == 2


def test_ranked_search_applies_partial_top_k_before_shuffle(spark, sample):
    plan = get_query_plan(search.ranked_matches(spark, sample.folder))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert (
        re.search(r"FileScan parquet \[field#\d+,term", plan)
        and "positions" not in plan
    )


def test_hundreds_of_search_terms_are_pushed_down_to_index_scan(
    spark, sample, tmp_path
):
    lexicon = Lexicon.from_word_lists(read_table(spark, sample.folder, "word_lists"))
    index = SearchIndex(
        spark,
        str(tmp_path),
        DocumentMapping("id", "id", exact={"number": "id"}),
        shards=2,
    )
    index.add(spark.range(1000), lexicon)
    searches_df = spark.range(300).selectExpr(
        "id AS search_id", "'number' AS field", "string(id) AS text"
    )
    matches_df = keyword_search(searches_df, index.postings(), lexicon)
    assert (
        re.search(
            r"PushedFilters: .*In\(term, \[0,1,10,100,", get_query_plan(matches_df)
        )
        and matches_df.count() == 300
    )


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(spark):
    skewed_df = spark.range(300_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "md5(string(id)) AS load"
    )
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1m"
        ),
        session_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"),
    ):
        joined_df = skewed_df.join(
            prepare_lookup(skewed_df.groupBy("key").count()), "key", "left"
        ).select(F.max("load"), F.sum("count"))
        joined_df.collect()
    assert "SortMergeJoin(skew=true)" in get_query_plan(joined_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(200_000, numPartitions=16).selectExpr(
        "if(id < 10, 'cold', 'hot') AS part", "md5(string(id)) AS load"
    )
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m"
    ):
        write_partitioned(skewed_df, f"{tmp_path}/t", [PartitionColumn("part")])
    assert (
        len(list_data_files(tmp_path / "t/part=cold")) == 1
        and len(list_data_files(tmp_path / "t/part=hot")) > 4
    )


def test_prefilter_applies_only_when_keys_can_be_broadcast(spark):
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1k"):
        filtered_df, unfiltered_df = (
            prefilter_by_keys(spark.range(5000), spark.range(num_keys))
            for num_keys in (10, 1000)
        )
    assert (
        filtered_df.count(),
        unfiltered_df.count(),
        count_shuffles(filtered_df),
        count_shuffles(unfiltered_df),
    ) == (10, 5000, 0, 0)


def test_small_lookup_key_set_is_pushed_down_to_scan(spark, sample):
    keys_df = spark.range(2).selectExpr("concat('p', id) AS pid")
    assert "In(pid, [p0,p1])" in get_query_plan(
        lookup_join(read_table(spark, sample.folder, "listings"), keys_df, ["pid"])
    )


def test_partitioned_lookup_is_not_reshuffled(spark):
    lookup_df = prepare_partitioned_lookup(
        spark.range(1000, numPartitions=8).selectExpr(
            "string(id) AS key", "id AS value"
        ),
        "key",
    )
    joined_df = (
        spark.range(2000).selectExpr("string(id) AS key").join(lookup_df, "key", "left")
    )
    assert (
        count_shuffles(joined_df) == 1
        and joined_df.filter("key = value").count() == 1000
    )


def test_checkpoints_and_work_folders_use_shared_checkpoint_dir(spark):
    checkpointed_df = settle(spark.range(3))
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert "ReliableCheckpointRDD" in checkpointed_df.rdd.toDebugString().decode()
    assert (spark.conf.get("spark.checkpoint.dir", None) or "") in checkpoint_dir
    folders = {work_folder(spark, "test") for _ in range(2)}
    assert len(folders) == 2 and all(
        folder.startswith(checkpoint_dir) for folder in folders
    )


def test_work_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(sparkContext=context, conf={}), "test")
