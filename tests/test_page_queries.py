"""Compare the page queries with a reference implementation that parses pages using the standard library."""

from contextlib import suppress
from datetime import UTC, datetime
from hashlib import md5
from itertools import groupby
from xml.etree import ElementTree

from netloft.queries import pages, urls
from tests.models.pages import attributes, header
from tests.models.urls import (
    CONTROL_AND_SPACE_CHARS,
    normalize,
    choose_representative_url,
    resolve,
)
from tests.support import assert_rows_equal, collect_rows


def test_decoded_pages(spark, sample):
    expected = [
        (
            response_id,
            len(page.body),
            *page.charset,
            md5(page.source.encode()).hexdigest(),
        )
        for response_id, page in sample.pages.items()
    ]
    assert_rows_equal(pages.decoded_pages(spark, sample.folder), expected)


def test_page_texts(spark, sample):
    expected = [
        (response_id, page.title, page.root.text())
        for response_id, page in sample.pages.items()
    ]
    assert_rows_equal(pages.page_texts(spark, sample.folder), expected)


def test_page_links(spark, sample):
    expected = [
        (response_id, url, *link)
        for response_id, page in sample.pages.items()
        for url, link in page.links.items()
    ]
    assert_rows_equal(pages.page_links(spark, sample.folder), expected)


def test_page_directives(spark, sample):
    expected = [
        (
            response_id,
            page.robots("noindex", "none"),
            page.robots("nofollow", "none"),
            page.robots("noarchive")
            or any(
                "no-cache" in value.lower()
                for value in page.metas("http-equiv", "pragma")
            ),
            [None, *page.metas("name", "description")][-1],
            page.base_url,
            *page.refresh,
        )
        for response_id, page in sample.pages.items()
    ]
    assert_rows_equal(pages.page_directives(spark, sample.folder), expected)


def test_scraped_fields(spark, sample):
    def strip_and_drop_blanks(texts):
        return [
            text.strip(CONTROL_AND_SPACE_CHARS)
            for text in texts
            if text.strip(CONTROL_AND_SPACE_CHARS)
        ]

    def iter_texts(node, matches, recursive, in_match=False):
        in_match = (recursive and in_match) or any(node is match for match in matches)
        for is_text, children in groupby(
            node.children, lambda child: isinstance(child, str)
        ):
            if not is_text:
                yield from (
                    text
                    for child in children
                    for text in iter_texts(child, matches, recursive, in_match)
                )
            elif in_match:
                yield "".join(children)

    def get_expected_fields(page):
        pagers = page.find("div", **{"class": "pager"})
        anchors = [
            child
            for pager in pagers
            for child in pager.children
            if getattr(child, "tag", "") == "a"
        ]
        targets = strip_and_drop_blanks(
            anchor.attrs.get("href", "") for anchor in anchors
        )
        field_values = [
            strip_and_drop_blanks(
                iter_texts(page.root, page.find("h1"), recursive=False)
            ),
            strip_and_drop_blanks(
                iter_texts(
                    page.root, page.find("div", **{"class": "story"}), recursive=True
                )
            ),
            strip_and_drop_blanks(
                iter_texts(
                    page.root, page.find("span", **{"class": "price"}), recursive=False
                )
            ),
            filter(
                None,
                (
                    normalize(resolve(page.response["url"], target))
                    for target in targets
                ),
            ),
        ]
        return map("\n".join, field_values)

    rows = collect_rows(pages.scraped_fields(spark, sample.folder))
    assert_rows_equal(
        [row[:5] for row in rows],
        [
            (response_id, *get_expected_fields(page))
            for response_id, page in sample.pages.items()
        ],
    )
    control_char_table = dict.fromkeys(range(9))
    for response_id, *_, markup in rows:
        headings = sample.pages[response_id].find("h1")
        assert (markup is None) == (not headings)
        if headings:
            element = ElementTree.fromstring(markup.translate(control_char_table))
            assert (element.tag, element.attrib) == ("h1", headings[0].attrs)
            assert "".join(element.itertext()) == "".join(
                headings[0].strings()
            ).translate(control_char_table)


def test_page_changes(spark, sample):
    expected, latest_by_url = [], {}
    for response_id, page in sorted(
        sample.pages.items(), key=lambda item: (item[1].response["fetch_time"], item[0])
    ):
        url = page.response["url"]
        signature = md5(page.body).hexdigest()
        modified_ms = 0
        with suppress(TypeError, ValueError):
            last_modified = datetime.strptime(
                header(page.response, "last-modified")[3:], ", %d %b %Y %H:%M:%S GMT"
            )
            modified_ms = int(last_modified.replace(tzinfo=UTC).timestamp() * 1000)
        previous_id, previous_signature = latest_by_url.get(url, (None, None))
        expected.append(
            (
                response_id,
                url,
                signature,
                previous_id,
                signature != previous_signature,
                modified_ms,
            )
        )
        latest_by_url[url] = response_id, signature
    assert_rows_equal(pages.page_changes(spark, sample.folder), expected)


def test_audit_logs(spark, sample):
    expected = []
    for row in sample.rows("http_responses"):
        response_id, attrs = row["response_id"], attributes(row)
        common_fields = (
            row["url"],
            row["code"],
            *(attrs.get(key, "DEFAULT") for key in ("web", "type", "urlType")),
        )
        expected.append(
            (
                response_id,
                "http_error" if row["code"] is None else "http_response",
                *common_fields,
                None,
            )
        )
        if row["code"] == 200 and attrs.get("parse_class") in (
            "links",
            "article",
            "default",
        ):
            expected.append(
                (
                    response_id,
                    "parse_response",
                    *common_fields,
                    len(sample.pages[response_id].parsed()),
                )
            )
        elif row["code"] == 200:
            expected.append((response_id, "parse_error", *common_fields, None))
    assert_rows_equal(pages.audit_logs(spark, sample.folder), expected)


def test_guessed_charsets_match_held_out_declarations(spark, sample):
    rows = collect_rows(pages.guessed_charsets(spark, sample.folder))
    expected = [
        (
            response_id,
            None if page.charset[1] == "default" else page.charset[0],
            response_id % 5 == 0,
        )
        for response_id, page in sample.pages.items()
        if not page.body.isascii()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert all(0 <= confidence <= 1 for *_, confidence in rows)
    is_correct = [
        guess == declared
        for _, declared, held_out, guess, _ in rows
        if held_out and declared
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct)


def test_redirect_representatives(spark, sample):
    expected = []
    suffixes = sample.entries("domain_suffixes")
    for row in sample.rows("http_responses"):
        if (
            row["code"] in (301, 302, 303, 307, 308)
            and header(row, "location") is not None
        ):
            redirect = (
                row["url"],
                resolve(row["url"], header(row, "location")),
                row["code"] in (301, 308),
            )
            expected.append(
                (
                    row["response_id"],
                    *redirect,
                    choose_representative_url(*redirect, suffixes),
                )
            )
    assert_rows_equal(urls.redirect_representatives(spark, sample.folder), expected)
