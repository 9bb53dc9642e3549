"""Queries for individual crawl steps, an end-to-end crawl, and recrawl schedules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, md5

from netloft.functions.maps import format_map
from netloft.operators.crawl import Selection, get_latest_entries
from netloft.operators.pages import fetched
from netloft.operators.parsers import merge_attempts, parse_attempts
from netloft.operators.schedules import adaptive_schedule, fixed_schedule
from netloft.operators.unions import union_all
from netloft.plans import crawl
from netloft.queries.shared import NOW, latest_per_url_sql, trim_sql, url_parts_sql
from netloft.session import configure, work_folder
from netloft.sources.segments import CONTENT_DIR, LINKS_DIR, OUTCOMES_DIR, Segments
from netloft.sources.snapshots import SnapshotTable
from netloft.sources.tables import SCHEMAS, read_table, spread, table_path


def _load_crawl_table(spark: SparkSession, sf_dir: str) -> SnapshotTable:
    table = SnapshotTable(configure(spark), work_folder(spark, "crawl-table"))
    return table.adopt(table_path(sf_dir, "crawl_db"), SCHEMAS["crawl_db"])


def _create_segments(spark: SparkSession) -> Segments:
    return Segments(spark, work_folder(spark, "segments"))


def _build_fetch_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all URLs eligible for fetching as a single segment."""
    entries = get_latest_entries(read_table(spark, sf_dir, "crawl_db"))
    return entries.filter(Selection(NOW).admits()).withColumn(
        "segment", lit(crawl.segment_name(NOW))
    )


def _map_text_columns() -> list[Column]:
    return [
        col("attrs")["parse_class"].alias("parse_class"),
        format_map(col("metadata")).alias("metadata"),
    ]


def _map_text_sql(map_column: str) -> str:
    pairs = f"[entry.key || '=' || entry.value FOR entry IN list_sort(map_entries({map_column}))]"
    return f"coalesce(array_to_string({pairs}, ';'), '')"


def _normalized_sql(table: str, url_expr: str = "normalized") -> str:
    return f"(SELECT {table}.* REPLACE ({url_expr} AS url) FROM {table} JOIN parts ON url = raw)"


def injected_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl table after injecting the seed URLs. Entries with a null ID are newly injected."""
    table = _load_crawl_table(spark, sf_dir)
    crawl.inject(table, read_table(spark, sf_dir, "inject_lines"), NOW)
    is_injected = col("entry_id").isNull().alias("injected")
    state_columns = ["status", "fetch_time", "fetch_interval", "retries", "score"]
    return table.read().select("url", is_injected, *state_columns, *_map_text_columns())


INJECTED_TABLE_SQL = f"""
WITH seeds AS (SELECT line_no, string_split(line, chr(9)) AS fields, fields[1] AS url FROM inject_lines),
{url_parts_sql("SELECT url FROM seeds UNION SELECT url FROM crawl_db")},
kept AS ({latest_per_url_sql(_normalized_sql("crawl_db", trim_sql("normalized")), "entry_id")}),
added AS (
    SELECT url, arg_max(fields[2:], line_no) AS items FROM {_normalized_sql("seeds", trim_sql("normalized"))}
    WHERE url NOT IN (SELECT url FROM kept) GROUP BY url
), items AS (
    SELECT url, split_part(item, '=', 1) AS name, arg_max(item, place) AS pair
    FROM (SELECT url, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM added)
    WHERE contains(item, '=') GROUP BY ALL
)
SELECT url, false AS injected, status, fetch_time, fetch_interval, retries, score,
       attrs['parse_class'] AS parse_class, {_map_text_sql("metadata")} AS metadata
FROM kept
UNION ALL
SELECT url, true, 1, {NOW}, 2592000, 0, 1.0, max(pair[13:]) FILTER (name = 'parse_class'),
       coalesce(string_agg(pair, ';' ORDER BY name) FILTER (name <> 'parse_class'), '')
FROM added LEFT JOIN items USING (url) GROUP BY url
"""


def fetch_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate and return fetch lists for all eligible URLs, with 1000 URLs and four lists per segment."""
    segments = _create_segments(spark)
    crawl.generate(
        _load_crawl_table(spark, sf_dir),
        segments,
        Selection(NOW, segment_size=1000, lists=4),
    )
    return segments.lists.read().selectExpr(
        "url",
        "status",
        "selected_at",
        "segment_no AS segment",
        "fetch_list",
        "position",
    )


def capped_fetch_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate at most ten segments of news and shop URLs. Deferred candidates have a null segment."""
    table = _load_crawl_table(spark, sf_dir)
    segments = _create_segments(spark)
    selection = Selection(
        NOW, segment_size=1000, max_segments=10, types=("news", "shop")
    )
    crawl.generate(table, segments, selection)
    candidates = union_all(
        [segments.lists.read(), table.read().filter(selection.admits())]
    )
    return candidates.selectExpr(
        "url", "attrs['type'] AS type", "segment_no AS segment"
    )


def fetch_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch the listed URLs into a segment and return each outcome with the size and MD5 of its stored content."""
    segments = _create_segments(spark)
    crawl.fetch(
        segments,
        _build_fetch_list(spark, sf_dir),
        read_table(spark, sf_dir, "http_responses"),
        NOW,
    )
    content = coalesce("content", lit(b""))
    digests = segments.read(CONTENT_DIR).select(
        "url",
        length(content).cast("bigint").alias("content_bytes"),
        md5(content).alias("content_md5"),
    )
    outcomes = segments.read(OUTCOMES_DIR).selectExpr(
        "url",
        "status",
        "fetch_time",
        "retries",
        "attrs['parse_class'] AS parse_class",
        "response_id",
        "code",
    )
    return outcomes.join(digests, "url", "left")


FETCH_RESULTS_SQL = f"""
SELECT url, if(code = 200, 33, 34) AS status, {NOW} AS fetch_time, retries,
       entries.attrs['parse_class'] AS parse_class, response_id, code,
       if(code = 200, octet_length(coalesce(content, '')), NULL) AS content_bytes,
       if(code = 200, md5(coalesce(content, '')), NULL) AS content_md5
FROM ({latest_per_url_sql("crawl_db", "entry_id")}) entries
LEFT JOIN ({latest_per_url_sql("http_responses", "response_id")}) USING (url)
WHERE entries.status NOT IN (2, 3) AND coalesce(selected_at <= {NOW} - 604800000, true)
"""


def fetch_with_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch and parse the listed URLs, following frame links in the same run, and return each attempted URL."""
    segments = _create_segments(spark)
    crawl.fetch_and_parse(
        segments,
        _build_fetch_list(spark, sf_dir),
        read_table(spark, sf_dir, "http_responses"),
        NOW,
    )
    return segments.read(OUTCOMES_DIR).select("url", "hop", "status", "deferred_links")


def parsed_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each page with its configured parser and return the stored links, articles and errors."""
    segments = _create_segments(spark)
    crawl.parse(segments, fetched(spread(read_table(spark, sf_dir, "http_responses"))))
    parts = {"link": LINKS_DIR, "article": "article", "error": crawl.PARSE_ERRORS}
    parse_results = union_all(
        segments.read(part).withColumn("kind", lit(kind))
        for kind, part in parts.items()
    )
    return parse_results.selectExpr(
        "response_id",
        "kind",
        "url",
        "title",
        "attrs['urlType'] AS url_type",
        "attrs['web'] AS web",
    )


def updated_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the crawl table after merging in all fetch outcomes and discovered links."""
    table = _load_crawl_table(spark, sf_dir)
    crawl.update(
        table,
        read_table(spark, sf_dir, "fetch_outcomes"),
        read_table(spark, sf_dir, "outlinks"),
        NOW,
    )
    state_columns = [
        "status",
        "fetch_time",
        "modified_time",
        "fetch_interval",
        "retries",
        "score",
        "selected_at",
    ]
    return table.read().select("url", *state_columns, *_map_text_columns())


UPDATED_TABLE_SQL = f"""
WITH {url_parts_sql("SELECT url FROM crawl_db UNION SELECT url FROM fetch_outcomes UNION SELECT url FROM outlinks")},
kept AS ({latest_per_url_sql(_normalized_sql("crawl_db"), "entry_id")}),
got AS ({latest_per_url_sql(_normalized_sql("fetch_outcomes"), "outcome_id", "status BETWEEN 33 AND 38")}),
merged AS (
    SELECT url, status, fetch_time, modified_time, fetch_interval, retries, score, selected_at, attrs, metadata
    FROM kept ANTI JOIN got USING (url)
    UNION ALL
    SELECT url, [2, if(got.retries + 1 < 3, 1, 3), 4, 5, 3, 6][got.status - 32], got.fetch_time,
           if(got.modified_time = 0 AND kept.modified_time > 0, kept.modified_time, got.modified_time),
           got.fetch_interval, if(got.status = 34, got.retries + 1, coalesce(kept.retries, got.retries)),
           got.score, NULL, got.attrs,
           map_concat(kept.metadata, map_from_entries([e FOR e IN map_entries(got.metadata) IF e.value NOTNULL]))
    FROM got LEFT JOIN kept USING (url)
    UNION ALL
    SELECT url, 1, {NOW}, 0, fetch_interval, 0, 0, NULL, attrs, NULL
    FROM {_normalized_sql("outlinks")} ANTI JOIN kept USING (url) ANTI JOIN got USING (url)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY link_id DESC) = 1
)
SELECT * EXCLUDE (attrs, metadata), attrs['parse_class'] AS parse_class, {_map_text_sql("metadata")} AS metadata
FROM merged
"""


def segment_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run generate, fetch, parse and update as jobs that share only stored segments, and return the updated table."""
    table = _load_crawl_table(spark, sf_dir)
    segments = _create_segments(spark)
    crawl.generate(table, segments, Selection(NOW))
    crawl.fetch_segments(segments, read_table(spark, sf_dir, "http_responses"), NOW)
    crawl.parse_segments(segments)
    crawl.update_from_segments(table, segments, NOW)
    return table.read().select("url", "status", "fetch_time", "retries")


def whole_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Crawl from the seed URLs to completion and return the final table with each URL's crawl history."""
    table = SnapshotTable(spark, work_folder(spark, "crawl-table"))
    segments = _create_segments(spark)
    seeds = read_table(spark, sf_dir, "inject_lines")
    responses = read_table(spark, sf_dir, "http_responses")
    crawl.crawl_until_complete(table, segments, seeds, responses, NOW)
    # Use a sort-merge join: both sides have a row for every URL, so neither should be broadcast.
    return (
        table.read()
        .select("url", "status", "retries")
        .join(crawl.get_crawl_history(segments).hint("merge"), "url")
    )


def adaptive_recrawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule each fetched page's next fetch, shortening the interval if it changed and lengthening it if not."""
    return adaptive_schedule(
        read_table(spark, sf_dir, "fetch_outcomes"),
        read_table(spark, sf_dir, "crawl_db"),
        NOW,
    )


ADAPTIVE_RECRAWL_SQL = f"""
SELECT url, change, interval_ms, fetch_time - 200 * delta + interval_ms AS next_fetch_time,
       next_fetch_time <= {NOW} AS due
FROM (
    SELECT url, got.fetch_time,
           CASE WHEN got.status = 38 OR got.signature = kept.signature THEN 'notmodified'
                WHEN got.signature <> kept.signature THEN 'modified' ELSE 'unknown' END AS change,
           if(got.modified_time > 0, (got.fetch_time - got.modified_time) // 1000, 0) AS delta,
           got.fetch_interval * CASE change WHEN 'modified' THEN 800 WHEN 'unknown' THEN 1000 ELSE 1200 END AS scaled,
           least(greatest(scaled, delta * 1000, 60000), 31536000000) AS interval_ms
    FROM ({latest_per_url_sql("fetch_outcomes", "outcome_id", "status IN (33, 38)")}) got
    LEFT JOIN ({latest_per_url_sql("crawl_db", "entry_id")}) kept USING (url)
)
"""


def fixed_recrawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Schedule each attempted URL's next fetch at its fixed interval, with backoff for retries and gone pages."""
    return fixed_schedule(read_table(spark, sf_dir, "fetch_outcomes"), NOW)


FIXED_RECRAWL_SQL = f"""
SELECT url, if(refetch, 6998400000, grown) AS interval_ms, next_fetch_time,
       CASE WHEN status = 34 THEN retries + 1 WHEN status = 37 AND NOT refetch THEN retries ELSE 0 END AS retries,
       refetch, next_fetch_time <= {NOW} OR next_fetch_time > {NOW} + 7776000000 AS due
FROM (
    SELECT *, fetch_interval * if(status = 37, 1500, 1000) AS grown, status = 37 AND grown > 7776000000 AS refetch,
           fetch_time + if(status = 34, 86400000, grown // 1000 * 1000) AS next_fetch_time
    FROM ({latest_per_url_sql("fetch_outcomes", "outcome_id", "status BETWEEN 33 AND 38")})
)
"""


def attempts_per_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each URL's parse attempt count and first-seen attributes, merged incrementally in two batches."""
    responses = read_table(spark, sf_dir, "http_responses")
    table = SnapshotTable(spark, work_folder(spark, "parse-attempts"))
    is_early = col("fetch_time") < 1_709_400_000_000
    for batch_name, batch_filter in {"early": is_early, "late": ~is_early}.items():
        table.merge_batch(
            batch_name, parse_attempts(responses.filter(batch_filter)), merge_attempts
        )
    return table.read().select("url", "attempts", "first.*").drop("response_id")


ATTEMPTS_PER_URL_SQL = """
SELECT url, count(*) OVER (PARTITION BY url) AS attempts, fetch_time AS first_time,
       coalesce(attrs['web'], 'DEFAULT') AS web, coalesce(attrs['type'], 'DEFAULT') AS type,
       coalesce(attrs['urlType'], 'DEFAULT') AS url_type, attrs['parse_class'] AS parse_class
FROM http_responses WHERE code = 200
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_time, response_id) = 1
"""
