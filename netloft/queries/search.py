"""Tokenization, indexing and search queries over business listings, logs and crawled pages."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, inline, lit, min_by, struct

from netloft.functions.periods import parse_datetime
from netloft.operators import search
from netloft.operators.crawl import get_latest_captures
from netloft.operators.dictionaries import get_list_lines
from netloft.operators.documents import (
    DocumentMapping,
    build_postings,
    join_postings,
    compute_term_statistics,
    build_typed_fields,
)
from netloft.operators.pages import fetched, is_noindex, read_pages
from netloft.operators.tokens import Lexicon, all_tokens, smart_tokens
from netloft.plans.search_index import SearchIndex, write_typed_documents
from netloft.session import settle, work_folder
from netloft.sources.tables import read_table, spread

log = logging.getLogger(__name__)

# "text" is the catch-all field.
LISTING_MAPPING = DocumentMapping(
    key="pid",
    revision="feed_no",
    texts={
        "text": "concat_ws(' ', description, category)",
        "businessname": "businessname",
        "city": "city",
    },
    exact={"state": "state", "zip": "zip"},
)
LISTING_RANKING = search.Ranking(
    {"text": 0.5, "businessname": 1.0, "city": 1.2, "state": 1.5},
    upper_case_fields=["state"],
)
LOG_RANKING = search.FieldRanking(
    text_field="rec_result_t",
    text_boost=100,
    exact={
        "sub_s": 99,
        "sid": 98,
        "caller_name_s": 94,
        "uid_s": 81,
        "appid_s": 72,
        "ts_date": 46,
        "ret_i": 38,
    },
)
DEFAULT_LOG_SEARCHES = ["dictate 7001", "keyvox01 u-demo"]


def _load_listings_and_lexicon(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, Lexicon]:
    return read_table(spark, sf_dir, "listings"), Lexicon.from_word_lists(
        read_table(spark, sf_dir, "word_lists")
    )


def _build_listing_index(
    spark: SparkSession, sf_dir: str
) -> tuple[SearchIndex, Lexicon]:
    """Write an eight-shard index of the listings and return it with the lexicon used for tokenization."""
    listings, lexicon = _load_listings_and_lexicon(spark, sf_dir)
    index = SearchIndex(spark, work_folder(spark, "index"), LISTING_MAPPING, shards=8)
    result = index.add(listings, lexicon)
    log.info(
        "indexed %d listings and skipped %d without a key", result.added, result.skipped
    )
    return index, lexicon


def _read_log_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "service_logs").select(
        *(
            "sid",
            "log_id",
            "uid",
            "appid",
            "sub",
            "ret",
            "wait_ms",
            "audio_bytes",
            "is_new",
            "rec_result",
        ),
        col("caller").dropFields("caller_pkg").alias("caller"),
        *("stat", "upload_waits", "ts", "stime"),
    )


def _read_keyword_searches(spark: SparkSession, sf_dir: str) -> DataFrame:
    clauses = read_table(spark, sf_dir, "search_clauses").filter("op = 'keyword'")
    return clauses.selectExpr("clause_id AS search_id", "field", "lo AS text")


def candidate_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all candidate tokens in each listing's description, including overlapping ones."""
    listings, lexicon = _load_listings_and_lexicon(spark, sf_dir)
    return all_tokens(listings, ["feed_no"], "description", lexicon)


def segmented_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment each listing's description into non-overlapping tokens, merging numbers with their units."""
    listings, lexicon = _load_listings_and_lexicon(spark, sf_dir)
    return smart_tokens(listings, ["feed_no"], "description", lexicon)


def custom_term_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count terms in the latest descriptions using a custom dictionary with added and disabled words."""
    lexicon = Lexicon.from_word_lists(
        read_table(spark, sf_dir, "word_lists"), ["main", "added"], ["disabled"]
    )
    mapping = DocumentMapping("pid", "feed_no", texts={"description": "description"})
    postings = build_postings(
        mapping.documents(read_table(spark, sf_dir, "listings")), mapping, lexicon
    )
    return compute_term_statistics(postings).selectExpr(
        "term", "total_freq AS occurrences", "doc_freq AS documents"
    )


def listing_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the listings in eight shards and return the stored postings with their document frequencies."""
    index, _ = _build_listing_index(spark, sf_dir)
    postings = index.postings().join(index.terms(), ["field", "term"])
    return postings.selectExpr(
        "field",
        "term",
        "key AS pid",
        "freq",
        "positions[0] AS first_pos",
        "doc_freq",
        "shard",
    )


def maintained_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index older listings, upsert newer ones, delete one state's listings and return the remaining postings."""
    listings, lexicon = _load_listings_and_lexicon(spark, sf_dir)
    is_update = coalesce(col("pubdate") >= parse_datetime("2024-02-20"), lit(False))
    index = SearchIndex(spark, work_folder(spark, "index"), LISTING_MAPPING)
    index.add(listings.filter(~is_update), lexicon)
    index.add(listings.filter(is_update), lexicon)
    index.delete("state = 'QB'")
    revisions = index.documents().select("key", "change", "revision")
    # Joining to the live documents filters out the postings of replaced and deleted documents.
    postings = join_postings(
        index.postings(with_removed=True), revisions, settle(index.terms())
    )
    return postings.selectExpr(
        "field", "term", "key AS pid", "revision AS feed_no", "freq", "doc_freq"
    )


def pruned_index_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete listings that match the saved name searches, compact the index and return its term statistics."""
    index, lexicon = _build_listing_index(spark, sf_dir)
    searches = _read_keyword_searches(spark, sf_dir).filter("field = 'businessname'")
    index.delete(
        search.keyword_search(searches, index.postings(), lexicon).filter("`full`")
    )
    index.compact()
    return index.terms()


def log_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each session's latest log record as a document with type-suffixed fields and return the field values."""
    records = _read_log_records(spark, sf_dir)
    path = work_folder(spark, "log-documents")
    documents, skipped_count = write_typed_documents(
        records, path, "sid", "log_id", texts=["rec_result"], dates=["stime"]
    )
    log.info("skipped %d log records without a session", skipped_count)
    return documents.select("sid", inline("fields"))


LOG_DOCUMENTS_SQL = r"""
WITH documents AS (
    SELECT DISTINCT ON (sid) * FROM service_logs WHERE sid IS NOT NULL ORDER BY log_id DESC
), pairs AS (
    SELECT sid, unnest([
        ['uid_s', uid], ['appid_s', appid], ['sub_s', sub], ['rec_result_t', rec_result],
        ['ret_i', nullif(ret, -2147483648)::VARCHAR], ['wait_ms_i', nullif(wait_ms, -2147483648)::VARCHAR],
        ['audio_bytes_l', nullif(audio_bytes, -9223372036854775808)::VARCHAR], ['is_new_b', is_new::VARCHAR],
        ['caller_name_s', caller.caller_name], ['caller_ver_i', nullif(caller.caller_ver, -2147483648)::VARCHAR],
        ['ts_date', strftime(make_timestamp(epoch_us(ts)), '%Y-%m-%dT%H:%M:%SZ')],
        ['stime_date', if(strftime(try_strptime(stime[:19], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = stime[:19],
                          replace(stime[:19], ' ', 'T') || 'Z', NULL)]
    ]) AS pair FROM documents
    UNION ALL
    SELECT sid, unnest([['stat_' || e.key || '_i', e.value::VARCHAR] FOR e IN map_entries(stat)]) FROM documents
    UNION ALL
    SELECT sid, unnest([['upload_waits_mi', item::VARCHAR] FOR item IN upload_waits]) FROM documents
)
SELECT sid, pair[1] AS field, pair[2] AS value FROM pairs WHERE value IS NOT NULL
"""


def ranked_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the typed log documents and return the top ten sessions for each saved or default search."""
    records = _read_log_records(spark, sf_dir)
    fields = build_typed_fields(
        records.drop("sid", "log_id").schema, texts=["rec_result"], dates=["stime"]
    )
    mapping = DocumentMapping("sid", "log_id", exact={"sid": "sid"}, typed="fields")
    lexicon = Lexicon.from_word_lists(read_table(spark, sf_dir, "word_lists"))
    index = SearchIndex(spark, work_folder(spark, "log-index"), mapping)
    index.add(spread(records).withColumn("fields", fields), lexicon)
    default_searches = spark.range(1).select(explode(lit(DEFAULT_LOG_SEARCHES)))
    search_texts = (
        _read_keyword_searches(spark, sf_dir)
        .select("text")
        .union(default_searches)
        .dropna()
        .distinct()
    )
    searches = search_texts.withColumn("search_id", col("text"))
    ranked = search.field_search(
        searches, index.postings(), index.terms(), index.size, lexicon, LOG_RANKING
    )
    return ranked.withColumnsRenamed({"search_id": "search", "key": "sid"})


def page_index_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index each URL's latest page unless it is marked noindex, and return each term's statistics and top URL."""
    responses = fetched(read_table(spark, sf_dir, "http_responses")).drop(
        "segment", "code", "attrs"
    )
    pages = (
        read_pages(get_latest_captures(responses), ["metas", "title", "text"])
        .filter(~is_noindex())
        .drop("metas")
    )
    mapping = DocumentMapping(
        "url", "response_id", texts={"title": "title", "text": "text"}
    )
    index = SearchIndex(spark, work_folder(spark, "page-index"), mapping)
    index.add(pages, Lexicon.from_word_lists(read_table(spark, sf_dir, "word_lists")))
    top_url = min_by("key", struct(-col("freq"), "key")).alias("top_url")
    return compute_term_statistics(index.postings(), top_url)


def keyword_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings that match each saved keyword search, in both full and quick mode."""
    index, lexicon = _build_listing_index(spark, sf_dir)
    matches = search.keyword_search(
        _read_keyword_searches(spark, sf_dir), index.postings(), lexicon
    )
    mode_expr = "explode(if(`full`, array('full', 'quick'), array('quick'))) AS mode"
    return matches.selectExpr("search_id AS clause_id", mode_expr, "key AS pid")


def boolean_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings that match each saved boolean query of term, keyword and range clauses."""
    index, lexicon = _build_listing_index(spark, sf_dir)
    clauses = read_table(spark, sf_dir, "search_clauses")
    return search.boolean_search(
        clauses, index.postings(), index.terms(), lexicon
    ).withColumnRenamed("key", "pid")


def ranked_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most relevant listings for each saved search on the catch-all field."""
    index, lexicon = _build_listing_index(spark, sf_dir)
    searches = _read_keyword_searches(spark, sf_dir).filter("field = 'text'")
    ranked = search.ranked_search(
        searches, index.postings(), index.terms(), index.size, lexicon, LISTING_RANKING
    )
    return ranked.withColumnsRenamed({"search_id": "clause_id", "key": "pid"})


def synonym_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the listings that match each saved search on the catch-all field, with synonym expansion."""
    synonym_groups = search.parse_synonym_groups(
        get_list_lines(read_table(spark, sf_dir, "word_lists"), "synonyms")
    )
    searches = _read_keyword_searches(spark, sf_dir).filter("field = 'text'")
    index, lexicon = _build_listing_index(spark, sf_dir)
    matches = search.synonym_search(searches, index.postings(), lexicon, synonym_groups)
    return matches.withColumnsRenamed({"search_id": "clause_id", "key": "pid"})
