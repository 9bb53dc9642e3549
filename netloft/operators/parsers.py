"""Site parsers, selected by each page's ``parse_class``, and audit logs for fetching and parsing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    inline,
    lit,
    size,
    struct,
    when,
)

from netloft.functions.evaluation import pushdown_barrier
from netloft.functions.maps import merge_maps, string_map
from netloft.operators.crawl import DEFAULT_INTERVAL_SECONDS, Status
from netloft.operators.pages import LINK_PROPERTIES, fetched, page_links, read_pages


@dataclass(frozen=True)
class Parser:
    """Defines what to extract from a type of page: its links, and an array of structs per record type.

    Records are SQL expressions over the page's columns and the properties in ``reads``; include ``xml`` to use
    ``xpath``. Since parsers are expressions, any number of them share a single pass over the pages.
    """

    follows_links: bool = False
    records: Mapping[str, str] = field(default_factory=dict)
    reads: Sequence[str] = ()


STANDARD_PARSERS = {
    "default": Parser(),
    "links": Parser(follows_links=True),
    "article": Parser(
        follows_links=True,
        records={"article": "array(struct(url, title))"},
        reads=["title"],
    ),
}


def get_record_types(parsers: Mapping[str, Parser]) -> list[str]:
    return sorted({name for parser in parsers.values() for name in parser.records})


def parse_pages(
    pages: DataFrame, parsers: Mapping[str, Parser] = STANDARD_PARSERS
) -> DataFrame:
    """Replace each page's content with its ``links``, an array column per record type, and an ``error``.

    The error is null unless the page's ``parse_class`` is missing or not registered.
    """
    parse_class = col("attrs")["parse_class"]
    link_parsers = [name for name, parser in parsers.items() if parser.follows_links]
    content_parsers = [
        name for name, parser in parsers.items() if parser.follows_links or parser.reads
    ]
    properties = [
        *LINK_PROPERTIES,
        *(prop for parser in parsers.values() for prop in parser.reads),
    ]

    def extract_records(record_type: str) -> Column:
        sql_by_parser = {
            name: parser.records[record_type]
            for name, parser in parsers.items()
            if record_type in parser.records
        }
        return coalesce(
            *(
                when(parse_class == name, expr(sql))
                for name, sql in sql_by_parser.items()
            ),
            array(),
        )

    error_message = coalesce(
        concat(lit("no parser is registered as "), parse_class),
        lit("no parse_class is set"),
    )
    pages_to_parse = pages.withColumn(
        "content", when(parse_class.isin(content_parsers), col("content"))
    )
    return (
        read_pages(pages_to_parse, properties)
        .withColumn(
            "links",
            pushdown_barrier(
                when(parse_class.isin(link_parsers), page_links()).otherwise(array())
            ),
        )
        .withColumns(
            {
                record_type: extract_records(record_type)
                for record_type in get_record_types(parsers)
            }
        )
        .withColumn(
            "error",
            when(parse_class.isin(list(parsers)), None).otherwise(error_message),
        )
        .drop(*properties)
    )


def explode_links(parsed_pages: DataFrame) -> DataFrame:
    """Explode ``links`` into rows for the crawl update. Each link inherits its page's attributes."""
    attrs = merge_maps(string_map(urlType="link", web="unknown"), col("attrs"))
    pages = parsed_pages.select(
        "segment", "response_id", col("url").alias("src"), attrs.alias("attrs"), "links"
    )
    return pages.selectExpr(
        "segment", "response_id", "src", "attrs", "inline(links)"
    ).selectExpr(
        "segment",
        "xxhash64(response_id, url) AS link_id",
        "response_id",
        "src",
        "url",
        "tag",
        "anchor",
        f"{Status.LINKED} AS status",
        f"{DEFAULT_INTERVAL_SECONDS}L AS fetch_interval",
        "attrs",
    )


def _site_tag_columns() -> list[Column]:
    column_names = {"web": "web", "type": "type", "urlType": "url_type"}
    return [
        coalesce(col("attrs")[key], lit("DEFAULT")).alias(name)
        for key, name in column_names.items()
    ]


def build_audit_entries(
    responses: DataFrame, parsers: Mapping[str, Parser] = STANDARD_PARSERS
) -> DataFrame:
    """Emit an ``http_error`` or ``http_response`` per request, and a ``parse_error`` or ``parse_response`` per page."""
    is_fetched = col("code") == 200
    projected = responses.select(
        "response_id", "url", "fetch_time", "code", "attrs", "headers", "content"
    )
    parsed_pages = parse_pages(
        projected.withColumn("content", when(is_fetched, col("content"))), parsers
    )

    def build_entry(
        kind: str, n_items: Column | None = None, error: Column | str | None = None
    ) -> Column:
        fields = {
            "kind": lit(kind),
            "n_items": lit(n_items).cast("bigint"),
            "error": lit(error).cast("string"),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    n_items = sum(size(name) for name in ["links", *get_record_types(parsers)])
    http_error = when(
        col("code").isNull(),
        build_entry("http_error", error="the request failed without a response"),
    )
    parse_error = when(
        col("error").isNotNull(), build_entry("parse_error", error=col("error"))
    )
    entries = array(
        http_error.otherwise(build_entry("http_response")),
        parse_error.otherwise(build_entry("parse_response", n_items)),
    )
    audit_entries = F.slice(entries, 1, when(is_fetched, 2).otherwise(1))
    return parsed_pages.select(
        "response_id",
        "url",
        "fetch_time",
        "code",
        *_site_tag_columns(),
        inline(audit_entries),
    )


def parse_attempts(responses: DataFrame) -> DataFrame:
    """Return one row per fetched page, with an attempt count of 1 and the attempt's metadata in ``first``."""
    first_attempt = struct(
        col("fetch_time").alias("first_time"),
        "response_id",
        *_site_tag_columns(),
        col("attrs")["parse_class"].alias("parse_class"),
    )
    return fetched(responses).select(
        "url", lit(1).cast("bigint").alias("attempts"), first_attempt.alias("first")
    )


def merge_attempts(attempts: DataFrame) -> DataFrame:
    """Aggregate by URL, summing the attempt counts and keeping the earliest attempt's metadata."""
    return attempts.groupBy("url").agg(
        F.sum("attempts").alias("attempts"), F.min("first").alias("first")
    )
