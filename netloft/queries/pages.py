"""Queries that extract statuses, headers, text, links and fields from captured HTTP responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_keys,
    md5,
    size,
    unix_millis,
    when,
)

from netloft.functions import http
from netloft.functions.times import parse_http_date
from netloft.operators.charsets import (
    CharsetModel,
    summarize_charset_agreement,
    extract_byte_features,
)
from netloft.operators.history import flag_changes
from netloft.operators.pages import (
    XPathField,
    extract_fields,
    extract_links,
    extract_meta,
    fetched,
    read_pages,
)
from netloft.plans.crawl import append_audit_logs
from netloft.session import settle, work_folder
from netloft.sources.tables import read_table, spread, store

log = logging.getLogger(__name__)


def _read_fetched_pages(
    spark: SparkSession, sf_dir: str, *extra_columns: str
) -> DataFrame:
    responses = spread(read_table(spark, sf_dir, "http_responses"))
    return fetched(responses).select(
        "response_id", *extra_columns, "headers", "content"
    )


def response_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each response's status code to a protocol outcome and flag transient (retryable) and permanent failures."""
    outcome = col("outcome")
    return (
        read_table(spark, sf_dir, "http_responses")
        .select(
            "response_id", "code", http.protocol_outcome(col("code")).alias("outcome")
        )
        .withColumn("is_transient", outcome.isin(*http.TRANSIENT_OUTCOMES))
        .withColumn("is_permanent", outcome.isin(*http.PERMANENT_OUTCOMES))
    )


RESPONSE_OUTCOMES_SQL = """
SELECT response_id, code,
       CASE WHEN code = 200 THEN 'success' WHEN code IN (400, 410) THEN 'gone' WHEN code = 404 THEN 'notfound'
            WHEN code = 401 THEN 'access_denied' WHEN code IN (302, 303, 307) THEN 'temp_moved'
            WHEN code = 304 THEN 'notmodified' WHEN code // 100 = 3 THEN 'moved' ELSE 'exception' END AS outcome,
       outcome IN ('access_denied', 'exception', 'temp_moved') AS is_transient,
       outcome IN ('gone', 'moved', 'notfound') AS is_permanent
FROM http_responses
"""


def header_names(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each response's headers with canonical names; return each raw header name and its canonical form."""
    responses = read_table(spark, sf_dir, "http_responses")
    normalized = responses.select(
        "response_id", http.canonical_headers(col("headers")).alias("headers")
    )
    normalized.write.parquet(work_folder(spark, "canonical-headers"))
    name_counts = (
        responses.select(explode(map_keys("headers")).alias("name"))
        .groupBy("name")
        .count()
    )
    return name_counts.withColumn(
        "standard", http.match_standard_header(col("name"))
    ).selectExpr(
        "name",
        "coalesce(standard.canonical, name) AS canonical",
        "standard.distance",
        "count AS responses",
    )


HEADER_NAMES_SQL = rf"""
WITH names AS (
    SELECT name, lower(regexp_replace(name, '\PL', '', 'g')) AS letters, count(*) AS responses
    FROM (SELECT unnest(map_keys(headers)) AS name FROM http_responses) GROUP BY name
), compared AS (
    SELECT name, length(letters) // 3 AS most, unnest({list(http.STANDARD_HEADERS)}) AS standard,
           levenshtein(regexp_replace(letters, '[^a-z]', '?', 'g'), regexp_replace(lower(standard), '\PL', '', 'g'))
               AS distance
    FROM names
)
SELECT DISTINCT ON (name) name, coalesce(standard, name) AS canonical, distance::INT AS distance, responses
FROM names LEFT JOIN (FROM compared WHERE distance < most) USING (name) ORDER BY distance, standard
"""


def decoded_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's decompressed size, charset, charset source and the MD5 hash of its decoded text."""
    pages = read_pages(
        _read_fetched_pages(spark, sf_dir), ["n_bytes", "encoding", "html"]
    )
    return pages.select(
        "response_id", "n_bytes", "encoding.*", md5("html").alias("text_md5")
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's title and plain text."""
    return read_pages(_read_fetched_pages(spark, sf_dir), ["title", "text"]).select(
        "response_id", "title", "text"
    )


def page_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's normalized outgoing links with their tags and anchor text."""
    return extract_links(_read_fetched_pages(spark, sf_dir, "url")).drop("src")


def page_directives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each page's ``<head>`` metadata; return its robots flags, description, base URL and refresh directive."""
    metadata = store(
        extract_meta(_read_fetched_pages(spark, sf_dir, "url")),
        work_folder(spark, "page-meta"),
    )
    return metadata.drop("url", "meta_names", "http_equiv")


def scraped_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's heading, story, price and pagination links using XPath."""
    fields = {
        "heading": XPathField("//h1/text()"),
        "story": XPathField("//div[@class='story']//text()"),
        "price": XPathField("//span[@class='price']/text()"),
        "pager_links": XPathField("//div[@class='pager']/a/@href", take="links"),
        "heading_markup": XPathField("//h1", take="markup"),
    }
    return extract_fields(_read_fetched_pages(spark, sf_dir, "url"), fields).drop("url")


def page_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hash each response's decompressed body and flag whether it changed since the previous fetch of the URL."""
    last_modified_ms = unix_millis(
        parse_http_date(http.header_value(col("headers"), "Last-Modified"))
    )
    pages = _read_fetched_pages(spark, sf_dir, "url", "fetch_time").withColumn(
        "modified_time", coalesce(last_modified_ms, lit(0))
    )
    flagged = flag_changes(
        read_pages(pages, ["signature"]),
        "url",
        ["fetch_time", "response_id"],
        "previous_id",
    )
    return flagged.select(
        "response_id", "url", "signature", "previous_id", "changed", "modified_time"
    )


def audit_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the four request and parsing audit logs and return their entries."""
    logs = append_audit_logs(
        spread(read_table(spark, sf_dir, "http_responses")), work_folder(spark, "audit")
    )
    return logs.select(
        "response_id", "kind", "url", "code", "web", "type", "url_type", "n_items"
    )


def guessed_charsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the charset of each non-ASCII page and log agreement with declared charsets on a 20% holdout set."""
    pages = read_pages(_read_fetched_pages(spark, sf_dir), ["body", "encoding"]).select(
        "response_id",
        when(col("encoding.origin") != "default", col("encoding.charset")).alias(
            "declared"
        ),
        (col("response_id") % 5 == 0).alias("held_out"),
        extract_byte_features(col("body")).alias("features"),
    )
    pages = settle(pages).filter(size("features") > 0)
    predictions = settle(
        CharsetModel.learn(pages.filter("declared IS NOT NULL AND NOT held_out")).guess(
            pages
        )
    )
    for charset, n_held_out, n_agreed in summarize_charset_agreement(
        predictions.filter("held_out")
    ).collect():  # One row per charset.
        log.info(
            "%s: the guess agrees on %d of %d held-out pages",
            charset,
            n_agreed,
            n_held_out,
        )
    return predictions
