"""Tests for page operator options and adversarial HTML input. All content is synthetic."""

import gzip
import random
from xml.etree import ElementTree

import pytest
from pyspark.sql.functions import col, lit

from netloft.operators.charsets import CharsetModel, extract_byte_features
from netloft.operators.page_reader import Page, unpack
from netloft.operators.pages import (
    PAGE_PROPERTIES,
    XPathField,
    extract_fields,
    extract_links,
    extract_meta,
    read_pages,
)
from tests.support import assert_rows_equal, get_query_plan, collect_rows, table


def make_pages_df(spark, *contents):
    schema = "url string, headers map<string,array<string>>, content binary"
    return table(
        spark, schema, [("http://site.test/", None, content) for content in contents]
    )


def page(html: str) -> Page:
    return Page(html.encode(), None, None, 2**21, "utf-8")


def test_extract_links_filters_by_tag_and_pattern(spark):
    pages_df = make_pages_df(
        spark,
        b"<img src=/a.html><a href=/a.html>A</a><a href=/a.html?x>X</a><a href=/b.pdf>B</a>",
    )
    links_df = extract_links(pages_df, ignore_tags=["img"], pattern=r".*\.html")
    assert_rows_equal(
        links_df, [("http://site.test/", "http://site.test/a.html", "a", "A")]
    )
    assert_rows_equal(
        extract_links(pages_df, pattern=r".*\.html", repeats=True).select("tag"),
        [("img",), ("a",)],
    )


def test_extract_meta_returns_values_under_lowercase_keys(spark):
    html = b"<meta NAME=Author content=first><meta name=author content=Last><meta http-equiv=Expires content=0>"
    meta_df = extract_meta(make_pages_df(spark, html)).select(
        "meta_names", "http_equiv"
    )
    assert collect_rows(meta_df) == [({"author": "Last"}, {"expires": "0"})]


def test_extract_fields_supports_full_xpath_syntax(spark):
    html = b"<body><ul><li>one<li class='hot new'>two<li>three</ul><dl><dt>Size<dd>9 &lt; 10</dl>"
    fields = {
        "last": XPathField("/html/body/ul/li[last()]/text()"),
        "size": XPathField("//dt[. = 'Size']/following-sibling::dd[1]/text()"),
        "hot": XPathField("//li[contains(@class, 'hot')]", take="markup"),
    }
    assert_rows_equal(
        extract_fields(make_pages_df(spark, html), fields).drop("url"),
        [("three", "9 < 10", '<li class="hot new">two</li>')],
    )


def test_size_limit_and_default_charset_are_configurable(spark):
    pages_df = read_pages(
        make_pages_df(spark, b"caf\xe9 au lait"),
        ["html"],
        max_bytes=4,
        default_charset="windows-1252",
    )
    assert_rows_equal(pages_df.select("html"), [("café",)])


def test_decompression_stops_at_limit_and_keeps_data_before_corruption():
    compressed = gzip.compress(b"a" * 50_000_000)
    assert unpack(compressed, "gzip", 10) == b"a" * 10
    assert unpack(gzip.compress(b"whole")[:-8] + b"bad sums", "gzip", 10) == b"whole"
    assert (
        unpack(gzip.compress(b"one ") + gzip.compress(b"two") + b"junk", "gzip", 10)
        == b"one two"
    )


def test_query_parameters_are_not_decoded_as_html_entities():
    assert (
        page("<a href='?a=1&copy=2&amp;b&copyright'>x</a>").linking[1][0][1]
        == "?a=1&copy=2&b&copyright"
    )
    assert page("<meta name=a content='Tom &amp Jerry &copy 2024'>").metas == [
        ("a", None, "Tom & Jerry © 2024")
    ]


@pytest.mark.parametrize(
    "comment", ["<!-->", "<!--->", "<!---->", "<!-- x --!>", "<!-- > -->"]
)
def test_comment_termination_matches_browser_behavior(comment):
    assert page(f"<p>a{comment}b<p>c").text == "a b c"


def test_links_and_fields_are_extracted_from_deeply_nested_html(spark):
    content = "<a href=/next><b>Next</b></a><h1>Deep <i>down</i></h1><div class=story><p>Once<p>upon</div>"
    pages_df = make_pages_df(spark, f"{'<font>' * 5000}{content}".encode())
    assert_rows_equal(
        extract_links(pages_df).select("url", "anchor"),
        [("http://site.test/next", "Next")],
    )
    paths = {
        "//div[@class='story']//text()": "values",
        "//div[1]//text()": "values",
        "//h1": "markup",
    }
    fields_df = extract_fields(
        pages_df,
        {f"field{n}": XPathField(*field) for n, field in enumerate(paths.items())},
    )
    assert_rows_equal(
        fields_df.drop("url"),
        [("Once\nupon", "Once\nupon", "<h1>Deep <i>down</i></h1>")],
    )


def test_nested_anchors_keep_full_text(spark):
    words = [f"é{i}" for i in range(50)]
    pages_df = make_pages_df(
        spark,
        "".join(f"<a href=/{i}> {word}\n" for i, word in enumerate(words)).encode(),
    )
    expected = [(f"http://site.test/{i}", " ".join(words[i:])) for i in range(50)]
    assert_rows_equal(extract_links(pages_df).select("url", "anchor"), expected)


@pytest.mark.parametrize("heading", ["//h1", "//h1[1]"])
def test_extract_fields_handles_oversized_tags_and_invalid_xml_characters(
    spark, heading
):
    text = "a\x01\ufdd0\ufdd1\uffffz"
    oversized_tags = [
        f"<p {'n' * 1200}=1>",
        f"<{'n' * 1200}>",
        f"<p {' '.join(f'a{n}=1' for n in range(10_500))}>",
    ]
    pages_df = make_pages_df(
        spark, *(f"{tag}<h1>{text}</h1>".encode() for tag in oversized_tags)
    )
    fields_df = extract_fields(
        pages_df,
        {
            "text": XPathField(f"{heading}/text()"),
            "markup": XPathField(heading, "markup"),
        },
    )
    assert_rows_equal(fields_df.drop("url"), [(text, f"<h1>{text}</h1>")] * 3)
    assert ("xpath" in get_query_plan(fields_df).lower()) == ("[1]" in heading)


def test_simple_paths_match_full_xpath_evaluation(spark):
    rng = random.Random(4)
    tokens = [
        "<div>",
        "<div class=x>",
        "</div>",
        "<a href=1>",
        "<a href=2 class=x>",
        "</a>",
    ]
    tokens += ["</b>", "<!---->", "t ", "u"]
    pages_df = make_pages_df(
        spark, *("".join(rng.choices(tokens, k=30)).encode() for _ in range(200))
    )
    paths = [
        "//div/text()",
        "//div[@class='x']//text()",
        "/html/div//a[@class='x']/@href",
        "//div/a/div/text()",
    ]
    simple_fields = [*map(XPathField, paths), XPathField("//a//div", "markup")]
    full_xpath_fields = [
        XPathField(f"({field.path})", field.take) for field in simple_fields
    ]
    actual_df, expected_df = (
        extract_fields(pages_df, dict(zip("abcde", fields)))
        for fields in (simple_fields, full_xpath_fields)
    )
    assert_rows_equal(actual_df, collect_rows(expected_df))


def test_paths_can_be_evaluated_on_previously_parsed_nodes(spark):
    content = (
        b"<div><div><p>a</b>b</p></div><p>c<!-- -->d<a href=/x>e</a></p></div><p>f"
    )
    nodes_df = read_pages(make_pages_df(spark, content), ["nodes"])
    paths = "//div//text()", "//div/p/text()", "//p/a/@href", "//div/div"
    matches = nodes_df.select(
        *(XPathField(path).nodes_in_array() for path in paths)
    ).first()
    assert list(matches) == [
        ["ab", "c", "d", "e"],
        ["ab", "c", "d"],
        ["/x"],
        ["<div><p>ab</p></div>"],
    ]


def test_unclosed_title_ends_at_body_in_head_only_and_full_parse():
    head_only, full_page = (page("<title>Name <b>bold<body>content") for _ in range(2))
    assert (full_page.text, full_page.title, head_only.title) == (
        "Name bold content",
        "Name bold",
        "Name bold",
    )


def test_truncated_tag_is_treated_as_text():
    assert page("<p>if a <b then").text == "if a <b then"


@pytest.mark.parametrize(
    "piece",
    [
        "<a href=x>word",
        "<div>word",
        "<a href='word",
        "<",
        "<!--",
        "<script>",
        "</p>",
        "&#",
    ],
)
def test_unclosed_markup_output_size_is_linear_in_input_size(piece):
    malformed_page = page(piece * 30_000)
    assert malformed_page.text.count("word") == malformed_page.html.count("word")
    assert len(malformed_page.linking[0]) <= len(malformed_page.html)
    assert len(malformed_page.xml) < 10 * len(malformed_page.html)


def test_fuzzed_markup_parses_to_well_formed_xml():
    rng = random.Random(3)
    tokens = [
        "<",
        ">",
        "</",
        "/>",
        "a",
        "html",
        "script",
        "x:y",
        " ",
        "=",
        '"',
        "'",
        "<!--",
        "-->",
        "&#0;",
        "&",
        "\x00",
        "é",
    ]
    for _ in range(3000):
        fuzzed_page = page("".join(rng.choices(tokens, k=25)) + "&#" + "9" * 5000)
        assert all(
            getattr(fuzzed_page, name) is not None
            for name in PAGE_PROPERTIES
            if name != "base"
        )
        assert ElementTree.fromstring(fuzzed_page.xml).tag == "html"


def test_charset_model_defaults_to_utf8_without_training_data(spark):
    pages_df = make_pages_df(spark, b"\xb0\xa1").select(
        "url", extract_byte_features(col("content")).alias("features")
    )
    model = CharsetModel.learn(pages_df.limit(0).withColumn("declared", lit("gb18030")))
    assert_rows_equal(model.guess(pages_df).select("guess"), [("utf-8",)])
