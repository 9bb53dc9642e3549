"""Reference implementation of page parsing, built on the standard library's HTML parser."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from html.parser import HTMLParser
from itertools import takewhile

from tests.models.urls import CONTROL_AND_SPACE_CHARS, normalize, resolve

CHARSETS = {
    "utf-8": "utf-8",
    "windows-1252": "windows-1252",
    "iso-8859-1": "windows-1252",
    "gb18030": "gb18030",
    "gbk": "gb18030",
    "windows-949": "windows-949",
    "euc-kr": "windows-949",
}
LINK_ATTRIBUTES = dict.fromkeys(["a", "area", "link"], "href") | dict.fromkeys(
    ["frame", "iframe", "script", "img"], "src"
)
LINK_ATTRIBUTES["form"] = "action"
WHITESPACE = " \t\n\r\f\v"


@dataclass
class Node:
    tag: str
    attrs: dict[str, str] = field(default_factory=dict)
    children: list[Node | str] = field(default_factory=list)

    def walk(self) -> Iterator[Node]:
        yield self
        for child in self.children:
            if isinstance(child, Node):
                yield from child.walk()

    def strings(self, skip_tags: tuple[str, ...] = ()) -> Iterator[str]:
        for child in self.children if self.tag not in skip_tags else ():
            yield from child.strings(skip_tags) if isinstance(child, Node) else [child]

    def text(self) -> str:
        fragments = (
            re.sub(f"[{WHITESPACE}]+", " ", fragment).strip(" ")
            for fragment in self.strings(("script", "style"))
        )
        return " ".join(filter(None, fragments))


class TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__()
        self.root = Node("document")
        self.open = [self.root]
        self.feed(source)
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {name: value or "" for name, value in reversed(attrs)})
        self.open[-1].children.append(node)
        if tag not in (
            "area",
            "base",
            "br",
            "frame",
            "hr",
            "img",
            "input",
            "link",
            "meta",
        ):
            self.open.append(node)

    def handle_endtag(self, tag):
        depths = [depth for depth, node in enumerate(self.open) if node.tag == tag]
        if depths:
            del self.open[depths[-1] :]
        elif self.open[-1].children and isinstance(self.open[-1].children[-1], str):
            self.open[-1].children.append(
                ""
            )  # An unmatched end tag separates words but does not create a node.

    def handle_data(self, data):
        children = self.open[-1].children
        children.append(
            (children.pop() if children and isinstance(children[-1], str) else "")
            + data
        )

    def handle_comment(self, data):
        self.open[-1].children.append(Node("comment"))

    handle_decl = handle_pi = handle_comment


def header(response: dict, name: str) -> str | None:
    headers = sorted(
        (key, values)
        for key, values in (response["headers"] or {}).items()
        if values is not None
    )
    return next(
        (
            values[0] if values else None
            for key, values in headers
            if key.lower() == name
        ),
        None,
    )


def _parse_declared_charset(content_type: str | None) -> str | None:
    return CHARSETS.get(
        (content_type or "")
        .lower()
        .partition("charset=")[2]
        .partition(";")[0]
        .strip("\"' ")
    )


@dataclass
class Capture:
    response: dict

    @cached_property
    def body(self) -> bytes:
        content = self.response["content"] or b""
        wbits = {"gzip": 31, "x-gzip": 31, "deflate": -15}.get(
            header(self.response, "content-encoding")
        )
        if wbits:
            decompressor = zlib.decompressobj(wbits)
            chunks = []
            for byte in content:
                try:
                    chunks.append(decompressor.decompress(bytes([byte])))
                except zlib.error:
                    break
            content = b"".join(chunks)
        return content[: 2**21]

    @cached_property
    def charset(self) -> tuple[str, str]:
        metas = (
            node.attrs
            for node in TreeBuilder(self.body.decode("latin-1")).root.walk()
            if node.tag == "meta"
        )
        meta = next(
            (
                attrs
                for attrs in metas
                if attrs.get("http-equiv", "").lower() == "content-type"
            ),
            {},
        )
        declared = {
            "header": _parse_declared_charset(header(self.response, "content-type")),
            "meta": _parse_declared_charset(meta.get("content")),
        }
        return next(
            ((name, origin) for origin, name in declared.items() if name),
            ("utf-8", "default"),
        )

    @cached_property
    def source(self) -> str:
        text = self.body.decode(self.charset[0].replace("windows-", "cp"), "replace")
        return re.sub("\N{REPLACEMENT CHARACTER}+", "\N{REPLACEMENT CHARACTER}", text)

    @cached_property
    def root(self) -> Node:
        return TreeBuilder(self.source).root

    def find(self, tag: str, **attrs: str) -> list[Node]:
        return [
            node
            for node in self.root.walk()
            if node.tag == tag and attrs.items() <= node.attrs.items()
        ]

    def head(self, tag: str) -> list[Node]:
        return [
            node
            for node in takewhile(lambda node: node.tag != "body", self.root.walk())
            if node.tag == tag
        ]

    def metas(self, attribute: str, key: str) -> list[str]:
        metas = (node.attrs for node in self.head("meta") if "content" in node.attrs)
        return [
            attrs["content"]
            for attrs in metas
            if attrs.get(attribute, "").lower() == key
        ]

    def robots(self, *directives: str) -> bool:
        return any(
            directive in content.lower()
            for content in self.metas("name", "robots")
            for directive in directives
        )

    @property
    def title(self) -> str:
        return next((node.text() for node in self.head("title")), "")

    @property
    def base_url(self) -> str | None:
        hrefs = [
            node.attrs["href"] for node in self.head("base") if "href" in node.attrs
        ]
        return resolve(self.response["url"], hrefs[-1]) if hrefs else None

    @property
    def refresh(self) -> tuple[int | None, str | None]:
        for content in reversed(self.metas("http-equiv", "refresh")):
            seconds, separator, remainder = content.partition(";")
            if re.fullmatch("[0-9]{1,9}", seconds):
                target = re.split("(?i)url=", remainder, maxsplit=1)[-1]
                return int(seconds), (
                    resolve(self.response["url"], target)
                    if separator
                    else self.response["url"]
                )
        return None, None

    @cached_property
    def links(self) -> dict[str, tuple[str, str]]:
        """Map each outlink URL to its tag and anchor text."""
        base = self.base_url or self.response["url"]
        links = {}
        for node in self.root.walk() if not self.robots("nofollow", "none") else ():
            target = node.attrs.get(LINK_ATTRIBUTES.get(node.tag))
            is_excluded = (
                node.attrs.get("rel", "").lower() == "nofollow"
                or node.attrs.get("method", "").lower() == "post"
            )
            child_tags = [
                getattr(child, "tag", "")
                for child in node.children
                if isinstance(child, Node) or child.strip(WHITESPACE)
            ]
            if (
                target is None
                or is_excluded
                or node.tag in ("a", "form")
                and (not node.children or child_tags == [node.tag])
            ):
                continue
            target = target.strip(CONTROL_AND_SPACE_CHARS)
            if ";" in base and ";" not in target:
                path, separator, query = target.partition("?")
                target = path + base[base.index(";") :] + separator + query
            if url := normalize(resolve(base, target)):
                links.setdefault(url, (node.tag, node.text()))
        return links

    def parsed(self) -> list[tuple]:
        """Return the expected output of the standard parsers as (kind, URL, title, URL type, site) tuples."""
        attrs = {"urlType": "link", "web": "unknown"} | attributes(self.response)
        links = [
            ("link", url, None, attrs["urlType"], attrs["web"]) for url in self.links
        ]
        article = ("article", self.response["url"], self.title, None, None)
        error = ("error", self.response["url"], None, None, None)
        return {"default": [], "links": links, "article": [*links, article]}.get(
            attrs.get("parse_class"), [error]
        )


def attributes(row: dict) -> dict[str, str]:
    return {
        key: value for key, value in (row["attrs"] or {}).items() if value is not None
    }


def latest(rows: list[dict], id_column: str) -> dict[str, dict]:
    return {
        row["url"]: row
        for row in sorted(rows, key=lambda row: (row["fetch_time"], row[id_column]))
    }
