"""Extract text, meta directives, links and XPath fields from fetched pages. None of these steps shuffles."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    get,
    greatest,
    inline,
    instr,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
    xpath,
    xpath_string,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from netloft.functions.evaluation import bind, pushdown_barrier
from netloft.functions.http import header_value
from netloft.functions.maps import map_from_arrays_keep_last
from netloft.functions.text import substring_after, matches, trim
from netloft.functions.urls import normalize_url, resolve_url
from netloft.operators.page_reader import CODECS, HEX_DELIMITER, SPAN_ATTRIBUTE, Page

MAX_PAGE_BYTES = 2_097_152

# The properties that ``read_pages`` can extract and their Spark types, in dependency order.
PAGE_PROPERTIES = {
    "body": "binary",
    "n_bytes": "bigint",
    "signature": "string",
    "encoding": "struct<charset:string,origin:string>",
    "html": "string",
    "text": "string",
    "linking": (
        "struct<anchors:binary,"
        "tags:array<struct<tag:string,target:string,start:int,size:int,rel:string,method:string,hollow:boolean>>>"
    ),
    "xml": "string",
    "nodes": (
        "array<struct<place:int,end:int,children:array<int>,tag:string,attributes:map<string,string>,text:string,"
        "opening:string,closing:string>>"
    ),
    "title": "string",
    "metas": "array<struct<name:string,http_equiv:string,content:string>>",
    "base": "string",
}
LINK_PROPERTIES = ("metas", "base", "linking")

# Pages expand to many times their stored size, so limit how many results a task holds in memory at once.
_PAGE_BATCH_SIZE = 128

# Simple paths, like //div[@class='story']/a/@href, compile to array expressions, which avoids an XML round trip.
_XPATH_NAME = "[a-z][a-z0-9-]*"
_XPATH_STEP = re.compile(rf"(//?)({_XPATH_NAME})(?:\[@({_XPATH_NAME})='([^']*)'\])?")
_SIMPLE_XPATH = re.compile(
    rf"(?P<steps>(?:{_XPATH_STEP.pattern})+)(?P<values>(?P<text>//?)text\(\)|/@(?P<name>{_XPATH_NAME}))?"
)


def fetched(responses: DataFrame) -> DataFrame:
    return responses.where(col("code") == 200)


def read_pages(
    responses: DataFrame,
    properties: Sequence[str],
    max_bytes: int = MAX_PAGE_BYTES,
    default_charset: str = "utf-8",
) -> DataFrame:
    """Replace ``headers`` and ``content`` with the requested ``PAGE_PROPERTIES``, parsing each page once.

    Bodies are decompressed up to ``max_bytes`` and parsed leniently as HTML. The first supported charset from
    the header, the meta tag and the default is used. Corrupt data and malformed markup never fail the job.
    """
    if default_charset not in CODECS or max_bytes < 1:
        raise ValueError(
            f"the default charset must be one of {', '.join(CODECS)} and the size limit positive"
        )
    if unknown := set(properties) - set(PAGE_PROPERTIES):
        raise ValueError(f"a page has no finding named {', '.join(sorted(unknown))}")
    passthrough_schema = responses.drop("headers", "content").schema
    property_schema = StructType.fromDDL(
        ", ".join(
            f"{name} {dtype}"
            for name, dtype in PAGE_PROPERTIES.items()
            if name in properties
        )
    )
    passthrough_columns = passthrough_schema.names
    arrow_types = {
        field.name: to_arrow_type(field.dataType) for field in property_schema
    }

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAGE_BATCH_SIZE):
                chunk = batch.slice(start, _PAGE_BATCH_SIZE)
                page_args = zip(*(column.to_pylist() for column in chunk.columns[:3]))
                pages = (Page(*args, max_bytes, default_charset) for args in page_args)
                rows = [[getattr(page, name) for name in arrow_types] for page in pages]
                property_arrays = map(pa.array, zip(*rows), arrow_types.values())
                yield pa.record_batch(
                    [*chunk.columns[3:], *property_arrays],
                    [*passthrough_columns, *arrow_types],
                )

    headers = [
        header_value(col("headers"), name).alias(name)
        for name in ("Content-Encoding", "Content-Type")
    ]
    return responses.select("content", *headers, *passthrough_columns).mapInArrow(
        parse_batches, StructType([*passthrough_schema, *property_schema])
    )


def _has_meta_directive(attribute: str, key: str, directives: str) -> Column:
    return exists(
        "metas",
        lambda meta: lower(meta[attribute]).eqNullSafe(key)
        & meta.content.rlike(f"(?i){directives}"),
    )


def is_noindex() -> Column:
    """Return whether a page's ``metas`` exclude it from search indexes."""
    return _has_meta_directive("name", "robots", "noindex|none")


def is_nofollow() -> Column:
    """Return whether a page's ``metas`` forbid following its links."""
    return _has_meta_directive("name", "robots", "nofollow|none")


def extract_meta(responses: DataFrame) -> DataFrame:
    """Extract the robots flags, description, base URL and refresh directive from the tags before ``<body>``.

    ``meta_names`` and ``http_equiv`` hold all values under lowercase keys. For duplicate tags, the last is kept.
    """

    def build_meta_map(attribute: str) -> Column:
        return bind(
            F.filter("metas", lambda meta: meta[attribute].isNotNull()),
            lambda metas: map_from_arrays_keep_last(
                transform(metas[attribute], lower), metas.content
            ),
        )

    def is_refresh(meta: Column) -> Column:
        return (lower(meta.http_equiv) == "refresh") & meta.content.rlike(
            r"\A[0-9]{1,9}(?:;|\z)"
        )

    url, refresh = col("url"), col("_refresh")
    refresh_target = coalesce(
        get(split(refresh, "(?i)url=", 2), 1), substring_after(refresh, ";")
    )
    columns = {
        "noindex": is_noindex(),
        "nofollow": is_nofollow(),
        "nocache": _has_meta_directive("name", "robots", "noarchive")
        | _has_meta_directive("http_equiv", "pragma", "no-cache"),
        "description": build_meta_map("name")["description"],
        "base_url": resolve_url(url, col("base")),
        "refresh_seconds": substring_index(refresh, ";", 1).cast("int"),
        "refresh_url": when(
            refresh.isNotNull(), coalesce(resolve_url(url, refresh_target), url)
        ),
        "meta_names": build_meta_map("name"),
        "http_equiv": build_meta_map("http_equiv"),
    }
    return (
        read_pages(responses, ["metas", "base"])
        .withColumn(
            "_refresh",
            pushdown_barrier(
                try_element_at(F.filter("metas", is_refresh), lit(-1)).content
            ),
        )
        .withColumns(columns)
        .drop("metas", "base", "_refresh")
    )


def page_links(
    ignore_tags: Sequence[str] = (), pattern: str | None = None, repeats: bool = False
) -> Column:
    """Return a page's links as ``array<struct<url, place, tag, anchor>>``, from its ``url`` and ``LINK_PROPERTIES``.

    Targets are resolved against the base URL, inherit its ``;parameters`` and are normalized. Unless ``repeats``
    is set, links are deduplicated by URL, keeping the first. Excludes nofollow pages and links, POST forms,
    empty (``hollow``) anchors and forms, ``ignore_tags``, and URLs that don't fully match ``pattern``.
    """

    def should_follow(element: Column) -> Column:
        is_excluded = (lower(element.rel) == "nofollow") | (
            lower(element.method) == "post"
        )
        return ~(
            is_excluded
            | (element.hollow & element.tag.isin("a", "form"))
            | element.tag.isin(list(ignore_tags))
        )

    def resolve_links(base_url: Column) -> Column:
        def build_link(element: Column, index: Column) -> Column:
            target = bind(
                trim(element.target), lambda text: _inherit_path_params(base_url, text)
            )
            url = bind(
                bind(target, lambda text: resolve_url(base_url, text)), normalize_url
            )
            fields = {
                "url": url,
                "place": index,
                "tag": element.tag,
                "start": element.start,
                "size": element.size,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        links = transform(F.filter("linking.tags", should_follow), build_link)
        return F.filter(
            links,
            lambda link: (
                matches(link.url, pattern) if pattern else link.url.isNotNull()
            ),
        )

    def deduplicate_by_url(sorted_links: Column) -> Column:
        return F.filter(
            sorted_links,
            lambda link, index: ~get(sorted_links, index - 1).url.eqNullSafe(link.url),
        )

    def add_anchor(link: Column, anchor_buffer: Column) -> Column:
        anchor = substring(anchor_buffer, link.start + 1, link.size).cast("string")
        return link.withField("anchor", anchor).dropFields("start", "size")

    links = bind(
        coalesce(resolve_url(col("url"), col("base")), col("url")), resolve_links
    )
    selected_links = links if repeats else bind(sort_array(links), deduplicate_by_url)
    links_with_anchors = bind(
        col("linking.anchors"),
        lambda buffer: transform(selected_links, lambda link: add_anchor(link, buffer)),
    )
    return when(is_nofollow(), array()).otherwise(links_with_anchors)


def _inherit_path_params(base_url: Column, target: Column) -> Column:
    before_query = substring_index(target, "?", 1)
    query = substr(target, length(before_query) + 1)
    target_with_params = concat(
        before_query, substr(base_url, instr(base_url, ";")), query
    )
    return when(
        base_url.contains(";") & ~target.contains(";"), target_with_params
    ).otherwise(target)


def extract_links(
    responses: DataFrame,
    ignore_tags: Sequence[str] = (),
    pattern: str | None = None,
    repeats: bool = False,
) -> DataFrame:
    """Return one row per page and linked ``url``, with ``tag`` and ``anchor``. The page's own URL becomes ``src``."""
    passthrough_columns = responses.drop("url", "headers", "content").columns
    links = inline(page_links(ignore_tags, pattern, repeats))
    return (
        read_pages(responses, LINK_PROPERTIES)
        .select(*passthrough_columns, col("url").alias("src"), links)
        .drop("place")
    )


@dataclass(frozen=True)
class XPathField:
    """A field extracted from the nodes that match an XPath 1.0 ``path``.

    ``take`` sets the output: ``values`` joins the trimmed, non-empty text or attribute values with newlines;
    ``links`` does the same after converting them to normalized URLs; ``markup`` is the first element including
    its tags, or null.
    """

    path: str
    take: Literal["values", "links", "markup"] = "values"

    @property
    def is_plain(self) -> bool:
        """Whether the path is simple enough to be evaluated against a page's ``nodes`` array."""
        match = _SIMPLE_XPATH.fullmatch(self.path)
        return match is not None and bool(match["values"]) != (self.take == "markup")

    def nodes_in_array(self) -> Column:
        """Evaluate a simple path against ``nodes``, returning text, attribute values or the first element's markup."""
        match = _SIMPLE_XPATH.fullmatch(self.path)
        indices = array(lit(0))
        for axis, tag, attr_name, attr_value in _XPATH_STEP.findall(match["steps"]):
            indices = _filter_elements(
                _traverse_axis(indices, axis), tag, attr_name, attr_value
            )
        if match["text"]:
            return array_compact(
                transform(
                    _traverse_axis(indices, match["text"]),
                    lambda index: _get_node(index)["text"],
                )
            )
        if match["name"]:
            return array_compact(
                transform(
                    indices, lambda index: _get_node(index)["attributes"][match["name"]]
                )
            )
        return transform(F.slice(indices, 1, 1), _serialize_element)

    def nodes_in_xml(self) -> Column:
        """Evaluate the path against the ``xml`` column with Spark's XPath functions, which reparse the document."""
        if self.take != "markup":
            return transform(xpath("xml", lit(self.path)), from_xml_text)
        span = split(
            xpath_string("xml", lit(f"({self.path})[1]/@{SPAN_ATTRIBUTE}")), ","
        )
        markup = bind(
            span.try_cast("array<int>"),
            lambda extent: substr("xml", get(extent, 0) + 1, get(extent, 1)),
        )
        return array(regexp_replace(markup, f' {SPAN_ATTRIBUTE}="[0-9,]*"', ""))

    def value_of(self, nodes: Column) -> Column:
        if self.take == "markup":
            return from_xml_text(get(nodes, 0))
        values = array_remove(transform(nodes, trim), "")
        if self.take == "links":
            values = transform(
                values,
                lambda target: bind(resolve_url(col("url"), target), normalize_url),
            )
        return array_join(values, "\n")


def _get_node(index: Column) -> Column:
    return get("nodes", index)


def _filter_elements(
    indices: Column, tag: str, attr_name: str, attr_value: str
) -> Column:
    def matches_step(index: Column) -> Column:
        has_tag = _get_node(index)["tag"] == tag
        return (
            has_tag & (_get_node(index)["attributes"][attr_name] == attr_value)
            if attr_name
            else has_tag
        )

    return F.filter(indices, matches_step)


def _traverse_axis(indices: Column, axis: str) -> Column:
    """Return the sorted, distinct indices of the children (/) or descendants (//) of the elements at sorted ``indices``."""
    if axis == "/":
        return sort_array(
            flatten(transform(indices, lambda index: _get_node(index)["children"]))
        )

    def expand_ranges(starts: Column, ends: Column) -> Column:
        # Starts and ends are each sorted, so beginning at max(start + 1, previous end) avoids duplicate indices.
        def expand_range(start: Column, i: Column) -> Column:
            first = greatest(start + 1, get(ends, i - 1))
            end = get(ends, i)
            return when(first < end, sequence(first, end - 1)).otherwise(array())

        return flatten(transform(starts, expand_range))

    def get_descendants(starts: Column) -> Column:
        ends = sort_array(transform(starts, lambda index: _get_node(index)["end"]))
        return bind(ends, lambda bound_ends: expand_ranges(starts, bound_ends))

    return bind(indices, get_descendants)


def _serialize_element(element: Column) -> Column:
    def build_sortable_tags(index: Column) -> Column:
        # At each index, end tags sort before the node that starts there, innermost first.
        node = _get_node(index)
        parts = (index, index, node["opening"]), (node["end"], -index, node["closing"])
        return array(
            *(
                struct(pos.alias("at"), tiebreaker.alias("turn"), text.alias("text"))
                for pos, tiebreaker, text in parts
            )
        )

    indices = sequence(element, _get_node(element)["end"] - 1)
    return array_join(
        sort_array(flatten(transform(indices, build_sortable_tags)))["text"], ""
    )


def from_xml_text(text: Column) -> Column:
    """Restore the characters that were hex-escaped in the ``xml`` column because XML can't contain them."""

    def decode_part(part: Column, index: Column) -> Column:
        return when(index % 2 == 1, unhex(part).cast("string")).otherwise(part)

    return array_join(transform(split(text, HEX_DELIMITER), decode_part), "")


def extract_fields(responses: DataFrame, fields: Mapping[str, XPathField]) -> DataFrame:
    """Add a column for each named field. Element and attribute names in paths must be lowercase.

    All simple paths, whose steps are names with at most one predicate like ``[@class='story']``, share a single
    parse of the page.
    """
    properties = sorted(
        {"nodes" if field.is_plain else "xml" for field in fields.values()}
    )
    columns = {
        name: field.value_of(
            field.nodes_in_array() if field.is_plain else field.nodes_in_xml()
        )
        for name, field in fields.items()
    }
    return read_pages(responses, properties).withColumns(columns).drop(*properties)
