"""Queries for URL normalization, domain extraction and link graph analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_size, col, count, posexplode, when

from netloft.functions.urls import (
    URL_IN_TEXT_PATTERN,
    host_labels,
    normalize_url,
    url_host,
    url_without_query,
    extract_urls,
)
from netloft.operators.dictionaries import get_list_entries, get_list_lines
from netloft.operators.domains import (
    PublicSuffixes,
    choose_representatives,
    find_redirects,
    match_affixes,
)
from netloft.operators.graphs import build_domain_graph, list_triangles
from netloft.queries.shared import trim_sql, url_parts_sql
from netloft.session import work_folder
from netloft.sources.tables import read_table, store


def _load_public_suffixes(spark: SparkSession, sf_dir: str) -> PublicSuffixes:
    return PublicSuffixes(
        get_list_entries(read_table(spark, sf_dir, "word_lists"), "domain_suffixes")
    )


def normalized_targets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalize each distinct link target and write the results, with malformed URLs in a separate partition."""
    targets = (
        read_table(spark, sf_dir, "outlinks")
        .groupBy("url")
        .agg(count("*").alias("n_links"))
    )
    normalized = targets.select(
        "url", normalize_url(col("url")).alias("normalized"), "n_links"
    )
    classified = normalized.withColumn(
        "quality", when(col("normalized").isNull(), "malformed").otherwise("valid")
    )
    return store(classified, work_folder(spark, "targets"), "quality").drop("quality")


NORMALIZED_TARGETS_SQL = f"""
WITH {url_parts_sql("SELECT url FROM outlinks")}
SELECT url, normalized, count(*) AS n_links FROM outlinks LEFT JOIN parts ON url = raw GROUP BY ALL
"""


def hosts_and_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the host, host labels and URL without its query string for each crawl database entry."""
    entries = read_table(spark, sf_dir, "crawl_db").withColumn(
        "host", url_host(col("url"))
    )
    labels = host_labels(col("host"))
    return entries.select(
        "entry_id",
        "host",
        array_join(labels, " ").alias("labels"),
        array_size(labels).alias("n_labels"),
        url_without_query(col("url")).alias("page"),
    )


_NUMERIC_HOST_SQL = r"regexp_full_match(host, '\d{1,3}(\.\d{1,3}){3}')"

HOSTS_AND_PAGES_SQL = rf"""
WITH {url_parts_sql("SELECT url FROM crawl_db")}, labelled AS (
    SELECT *, CASE WHEN {_NUMERIC_HOST_SQL} THEN [host] WHEN rtrim(host, '.') = '' THEN []
                   ELSE string_split(rtrim(host, '.'), '.') END AS names
    FROM parts
)
SELECT entry_id, host, if(len(names) = 0, '', array_to_string(names, ' ')) AS labels, len(names)::INT AS n_labels,
       regexp_replace(lower(trimmed), '^([^?#]*)\?[^#]*', '\1') AS page
FROM crawl_db LEFT JOIN labelled ON url = raw
"""


def link_domains(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the registered source and target domains of each link, and whether they are the same."""
    suffixes = _load_public_suffixes(spark, sf_dir)
    links = suffixes.with_domain(
        read_table(spark, sf_dir, "outlinks"), "src", "src_domain"
    )
    links = suffixes.with_domain(links, "url", "domain", "suffix").select(
        "link_id", "src_domain", "domain", "suffix"
    )
    return links.distinct().withColumn(
        "same_domain", col("src_domain") == col("domain")
    )


_DOMAINS_SQL = rf"""suffixes AS (
    SELECT lower({trim_sql("line")}) AS entry FROM word_lists WHERE list_name = 'domain_suffixes' AND entry <> ''
), endings AS (
    SELECT raw, host, arg_max(entry, length(entry)) AS suffix
    FROM (SELECT raw, regexp_replace(host, '\.$', '') AS host FROM parts)
    LEFT JOIN suffixes ON ends_with(host, '.' || entry) AND NOT {_NUMERIC_HOST_SQL} GROUP BY ALL
), domains AS (
    SELECT raw, suffix,
           CASE WHEN {_NUMERIC_HOST_SQL} THEN host WHEN suffix IS NULL THEN split_part(host, '.', -1)
                ELSE split_part(left(host, -length(suffix) - 1), '.', -1) || '.' || suffix END AS domain
    FROM endings
)"""

LINK_DOMAINS_SQL = f"""
WITH {url_parts_sql("SELECT unnest([src, url]) FROM outlinks")}, {_DOMAINS_SQL}
SELECT DISTINCT link_id, origin.domain AS src_domain, target.domain, target.suffix,
       origin.domain = target.domain AS same_domain
FROM outlinks LEFT JOIN domains origin ON src = origin.raw LEFT JOIN domains target ON url = target.raw
"""


def domain_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate links by registered domain pair, counting the targets not yet in the crawl database."""
    links = (
        read_table(spark, sf_dir, "outlinks").select("link_id", "src", "url").distinct()
    )
    return build_domain_graph(
        links,
        read_table(spark, sf_dir, "crawl_db"),
        _load_public_suffixes(spark, sf_dir),
    )


DOMAIN_LINKS_SQL = f"""
WITH {url_parts_sql("SELECT unnest([src, url]) FROM outlinks UNION SELECT url FROM crawl_db")}, {_DOMAINS_SQL},
ends AS (
    SELECT raw, normalized, domain, normalized IN (SELECT normalized FROM crawl_db JOIN parts ON url = raw) AS known
    FROM parts JOIN domains USING (raw)
)
SELECT origin.domain AS src_domain, target.domain AS dst_domain, count(DISTINCT link_id) AS n_links,
       count(DISTINCT origin.normalized) AS src_pages, count(DISTINCT target.normalized) AS targets,
       count(DISTINCT target.normalized) FILTER (NOT target.known) AS new_targets
FROM outlinks JOIN ends origin ON src = origin.raw JOIN ends target ON url = target.raw GROUP BY ALL
"""


def affix_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the shortest and longest matching prefix and suffix from the word lists for each stored URL."""
    word_lists = read_table(spark, sf_dir, "word_lists")
    prefixes = get_list_lines(word_lists, "url_prefixes")
    suffixes = get_list_lines(word_lists, "url_suffixes")
    return match_affixes(
        read_table(spark, sf_dir, "crawl_db"), "url", prefixes, suffixes
    )


AFFIX_MATCHES_SQL = """
SELECT url, count(coalesce(head.line, tail.line)) > 0 AS matched,
       arg_min(head.line, length(head.line)) AS shortest_prefix,
       arg_max(head.line, length(head.line)) AS longest_prefix,
       arg_min(tail.line, length(tail.line)) AS shortest_suffix,
       arg_max(tail.line, length(tail.line)) AS longest_suffix
FROM (SELECT DISTINCT url FROM crawl_db)
LEFT JOIN (FROM word_lists WHERE list_name = 'url_prefixes' AND line <> '') head ON starts_with(url, head.line)
LEFT JOIN (FROM word_lists WHERE list_name = 'url_suffixes' AND line <> '') tail ON ends_with(url, tail.line)
GROUP BY url
"""


def redirect_representatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Choose the source or the target of each redirect as the page's canonical URL."""
    redirects = find_redirects(read_table(spark, sf_dir, "http_responses"))
    representatives = choose_representatives(
        redirects, _load_public_suffixes(spark, sf_dir)
    )
    return representatives.select("response_id", "url", "target", "permanent", "chosen")


def mentioned_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the normalized URLs, with their positions, from each log record's recognized text."""
    logs = read_table(spark, sf_dir, "service_logs")
    return logs.select(
        "log_id", posexplode(extract_urls(col("rec_result"))).alias("position", "url")
    ).distinct()


MENTIONED_URLS_SQL = f"""
WITH mentions AS (
    SELECT log_id, unnest(found) AS mention, generate_subscripts(found, 1) AS place
    FROM (SELECT DISTINCT log_id, regexp_extract_all(rec_result, '{URL_IN_TEXT_PATTERN}') AS found FROM service_logs)
), {url_parts_sql("SELECT mention FROM mentions")}
SELECT log_id, (row_number() OVER (PARTITION BY log_id ORDER BY place) - 1)::INT AS position, normalized AS url
FROM mentions JOIN parts ON mention = raw
"""


def triangles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return all triangles in the undirected link graph."""
    return store(
        list_triangles(read_table(spark, sf_dir, "outlinks")),
        work_folder(spark, "triangles"),
    )


TRIANGLES_SQL = """
WITH edges AS (SELECT DISTINCT least(src, url) AS low, greatest(src, url) AS high FROM outlinks WHERE src <> url)
SELECT ab.low AS a, ab.high AS b, bc.high AS c
FROM edges ab JOIN edges bc ON bc.low = ab.high JOIN edges ac ON ac.low = ab.low AND ac.high = bc.high
"""
