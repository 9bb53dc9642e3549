"""Decode and parse fetched HTML pages, the two steps that Spark has no built-in expression for.

This module only extracts raw page properties. The rules applied to them, such as link filtering and URL
resolution, are Spark expressions in ``pages``.
"""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from html.entities import html5
from itertools import accumulate, takewhile

# Supported charsets with their Python codecs, and aliases that map a charset to its superset.
CODECS = {
    "utf-8": "utf-8",
    "windows-1252": "cp1252",
    "gb18030": "gb18030",
    "windows-949": "cp949",
}
CHARSET_ALIASES = {
    "iso-8859-1": "windows-1252",
    "gbk": "gb18030",
    "euc-kr": "windows-949",
}

# Link elements, mapped to the attribute that holds the target URL.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "form": "action",
    "frame": "src",
    "iframe": "src",
    "script": "src",
    "img": "src",
}

# XML can't contain control characters, so they are escaped as hex-encoded UTF-8 delimited by this noncharacter.
HEX_DELIMITER = "\ufdd0"

# Spark's XPath functions can't return markup, so each start tag ends with its element's fixed-width offset and length.
SPAN_ATTRIBUTE = "_span"
_SPAN_TEMPLATE = f' {SPAN_ATTRIBUTE}="%09d,%09d">'

_DECOMPRESS_CHUNK_BYTES = 2048
_WINDOW_BITS = {"gzip": 31, "x-gzip": 31, "deflate": -15}
_VOID_TAGS = set(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)

# Start tags, mapped to the open elements that they implicitly close.
_IMPLIED_END_TAGS = {
    "p": {"p"},
    "li": {"li"},
    "option": {"option"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
}

# Java's XML parser fails on names of 1,000 characters and on elements with 10,000 attributes.
_MAX_XML_NAME_LENGTH = 900
_MAX_ATTRIBUTES_PER_TAG = 9000

_TAG_BODY = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?: (?P<tag>/?[a-z][^\s/>]*+) (?P<attributes>{_TAG_BODY})
            | !--(?:-?(?=>)|.*?(?:--!?(?=>)|\Z))
            | [!?/][^>]*+
          ) (?P<end>>?)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in ("script", "style")
}
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_CHAR_REFERENCE = re.compile(r"&(?:#\w+;?|([a-zA-Z0-9]++(?:;|(?!=))))")
_SELF_CLOSING = re.compile(r"""(?:\A|["'\s])/\Z""")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([^\s;"']*)""", re.IGNORECASE)
_SPACES = re.compile(r"\s+", re.ASCII)
_XML_SPECIAL = re.compile(f'([&<>"\t\n\r])|[\x00-\x1f{HEX_DELIMITER}\ufffe\uffff]')


def unpack(content: bytes, encoding: str | None, max_bytes: int) -> bytes:
    """Decompress a body up to ``max_bytes``. If it is corrupt, return the bytes recovered before the error."""
    window_bits = _WINDOW_BITS.get((encoding or "").strip().lower())
    if window_bits is None:
        return content[:max_bytes]
    chunks = [
        content[start : start + _DECOMPRESS_CHUNK_BYTES]
        for start in range(0, len(content), _DECOMPRESS_CHUNK_BYTES)
    ]
    body, corrupt_index = _inflate(chunks, window_bits, max_bytes)
    if (
        corrupt_index is not None
    ):  # A failed zlib call returns no output, so retry that chunk byte by byte.
        body, _ = _inflate(
            [
                *chunks[:corrupt_index],
                *(bytes([byte]) for byte in chunks[corrupt_index]),
            ],
            window_bits,
            max_bytes,
        )
    return bytes(body)


def _inflate(
    chunks: Sequence[bytes], window_bits: int, max_bytes: int
) -> tuple[bytearray, int | None]:
    """Return the decompressed bytes and the index of the first corrupt chunk, if any."""
    decompressor = zlib.decompressobj(window_bits)
    body = bytearray()
    for index, chunk in enumerate(chunks):
        while chunk and len(body) < max_bytes and not decompressor.eof:
            try:
                body += decompressor.decompress(chunk, max_bytes - len(body))
            except zlib.error:
                return body, index
            chunk = decompressor.unused_data
            if decompressor.eof and window_bits > 0:  # Another gzip member may follow.
                decompressor = zlib.decompressobj(window_bits)
    return body, None


def _unescape(text: str) -> str:
    try:
        return html.unescape(text)
    except (
        ValueError
    ):  # Raised for a numeric character reference with thousands of digits.
        return text


def _parse_attributes(text: str) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(text):
        value = double_quoted or single_quoted or unquoted
        if (
            "&" in value
        ):  # Skip entity names followed by alphanumerics or "=", so "?a=1&copy=2" is preserved.
            value = _CHAR_REFERENCE.sub(
                lambda m: html5.get(m[1], m[0]) if m[1] else _unescape(m[0]), value
            )
        attributes.setdefault(name.lower(), value)
    return attributes


def _escape_xml_text(text: str) -> str:
    return _XML_SPECIAL.sub(
        lambda m: (
            f"&#{ord(m[0])};" if m[1] else m[0].encode().hex().join(HEX_DELIMITER * 2)
        ),
        text,
    )


def _sanitize_xml_name(name: str) -> str:
    if len(name) > _MAX_XML_NAME_LENGTH:
        return f"_{hashlib.sha256(name.encode()).hexdigest()}"
    return (
        name
        if name.isascii() and name.isalpha()
        else re.sub(r"\A(?![a-z])|[^a-z0-9._-]", "x", name)
    )


@dataclass(slots=True)
class _Element:
    """An HTML element at node index ``place``. Its descendants follow it up to index ``end`` (exclusive)."""

    tag: str
    attribute_text: str
    place: int
    end: int

    def tags(self) -> tuple[str, str]:
        """Return the XML start and end tags. Attributes over the per-tag limit go into extra child elements."""
        tag = _sanitize_xml_name(self.tag)
        attributes = {
            _sanitize_xml_name(name): value
            for name, value in _parse_attributes(self.attribute_text).items()
        }
        serialized = [
            f' {name}="{_escape_xml_text(value)}"' for name, value in attributes.items()
        ]
        starts = range(0, len(serialized) + 1, _MAX_ATTRIBUTES_PER_TAG)
        first_chunk, *overflow = (
            "".join(serialized[start : start + _MAX_ATTRIBUTES_PER_TAG])
            for start in starts
        )
        return (
            f"<{tag}{first_chunk}>",
            "".join(f"<_attributes{chunk}/>" for chunk in overflow) + f"</{tag}>",
        )


def _tokenize_html(source: str) -> Iterator[tuple[str, str, str]]:
    """Yield each run of text with the name and raw attribute text of the tag that follows it.

    End tag names start with a slash, and the last is always ``/html``. Comments and declarations have an empty name.
    """
    position = 0
    while (match := _MARKUP.search(source, position)) and (
        match["end"] or match[0].startswith("<!--")
    ):
        tag = (match["tag"] or "").lower()
        attributes = match["attributes"]
        yield _unescape(source[position : match.start()]), tag, attributes
        position = match.end()
        if attributes and attributes[-1] == "/" and _SELF_CLOSING.search(attributes):
            yield "", f"/{tag}", ""
        elif tag in _RAW_TEXT_END:
            end_tag = _RAW_TEXT_END[tag].search(source, position)
            yield source[position : end_tag.start()], f"/{tag}", ""
            position = end_tag.end()
    yield _unescape(source[position:]), "/html", ""


class _Tree:
    """A parsed page as a list of nodes in document order: elements, text strings, and None for comments.

    Parsing stops at the ``until`` tag, if given. An unclosed element ends with its parent. The list is flat, so
    deep nesting adds no overhead.
    """

    def __init__(self, source: str, until: str | None = None):
        self.document = _Element("", "", 0, 2)
        self.root = _Element("html", "", 1, 2)
        self.nodes: list[_Element | str | None] = [self.document, self.root]
        self.parents, self.elements = [self.document] * 2, [self.root]
        stack = [self.root]
        open_counts = defaultdict(int, html=1)

        def add_node(node: _Element | str | None) -> None:
            self.nodes.append(node)
            self.parents.append(stack[-1])

        def close_element(tag: str) -> None:
            while len(stack) > 1:
                element = stack.pop()
                element.end = len(self.nodes)
                open_counts[element.tag] -= 1
                if element.tag == tag:
                    break

        for text, tag, attributes in _tokenize_html(source):
            if text:
                add_node(text)
            if tag == until:
                break
            if not tag:
                add_node(None)
            elif tag[0] == "/":
                if open_counts[tag[1:]]:
                    close_element(tag[1:])
            elif tag == "html":
                self.root.attribute_text = self.root.attribute_text or attributes
            else:
                tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
                while stack[-1].tag in tags_to_close or (
                    tag == "body" and open_counts["head"] + open_counts["title"]
                ):
                    close_element(stack[-1].tag)
                add_node(
                    element := _Element(
                        tag, attributes, len(self.nodes), len(self.nodes) + 1
                    )
                )
                self.elements.append(element)
                if tag not in _VOID_TAGS:
                    stack.append(element)
                    open_counts[tag] += 1
        close_element("html")
        self.document.end = self.root.end = len(self.nodes)

    def pieces(self, element: _Element) -> list[str]:
        """Return the visible text of each node in the element's subtree, with one space after each word."""
        subtree = slice(element.place, element.end)
        return [
            (
                _SPACES.sub(" ", f"{node} ").lstrip(" ")
                if type(node) is str and parent.tag not in _RAW_TEXT_END
                else ""
            )
            for node, parent in zip(self.nodes[subtree], self.parents[subtree])
        ]

    def text(self, element: _Element) -> str:
        return "".join(self.pieces(element))[:-1]

    def is_hollow(self, element: _Element) -> bool:
        """Return whether the element is empty or, ignoring whitespace, has only one child, with the same tag."""
        child_tags, index = [], element.place + 1
        while index < element.end:
            child = self.nodes[index]
            if type(child) is not str or not _SPACES.fullmatch(child):
                child_tags.append(getattr(child, "tag", None))
            index = getattr(child, "end", index + 1)
        return element.end == element.place + 1 or child_tags == [element.tag]

    def xml(self, element: _Element, spans: bool = False) -> str:
        """Serialize to well-formed XML. With ``spans``, store each element's offset and length in ``SPAN_ATTRIBUTE``."""
        parts, stack, part_ranges = [], [], []
        for next_index, node in enumerate(
            self.nodes[element.place : element.end], element.place + 1
        ):
            if isinstance(node, _Element):
                start_tag, end_tag = node.tags()
                stack.append((node.end, len(parts), start_tag[:-1], end_tag))
                parts.append(
                    start_tag[:-1] + _SPAN_TEMPLATE % (0, 0) if spans else start_tag
                )
            else:
                parts.append("<!---->" if node is None else _escape_xml_text(node))
            while stack and stack[-1][0] == next_index:
                _, start, tag_prefix, end_tag = stack.pop()
                parts.append(end_tag)
                part_ranges.append((tag_prefix, start, len(parts)))
        offsets = [0, *accumulate(map(len, parts))]
        for tag_prefix, start, end in part_ranges if spans else ():
            parts[start] = tag_prefix + _SPAN_TEMPLATE % (
                offsets[start],
                offsets[end] - offsets[start],
            )
        return "".join(parts)

    def rows(self) -> list[tuple]:
        """Return one row per node: index, end index, children, tag, attributes, text, and opening and closing markup.

        Text nodes separated only by an unmatched end tag are merged into the ``text`` of the first one.
        """
        children, rows = defaultdict(list), []
        for index, parent in enumerate(self.parents[1:], 1):
            children[parent.place].append(index)
        for index, node in enumerate(self.nodes):
            if type(node) is _Element:
                attributes = list(_parse_attributes(node.attribute_text).items())
                tags = node.tags() if index else ("", "")
                rows.append(
                    (
                        index,
                        node.end,
                        children[index],
                        node.tag,
                        attributes,
                        None,
                        *tags,
                    )
                )
            elif node is None:
                rows.append((index, index + 1, None, None, None, None, "<!---->", ""))
            else:
                adjacent_indices = takewhile(
                    self._continues_text, range(index + 1, len(self.nodes))
                )
                text = (
                    None
                    if self._continues_text(index)
                    else node + "".join(self.nodes[i] for i in adjacent_indices)
                )
                rows.append(
                    (
                        index,
                        index + 1,
                        None,
                        None,
                        None,
                        text,
                        _escape_xml_text(node),
                        "",
                    )
                )
        return rows

    def _continues_text(self, index: int) -> bool:
        both_are_text = type(self.nodes[index - 1]) is type(self.nodes[index]) is str
        return both_are_text and self.parents[index - 1] is self.parents[index]


def _resolve_charset(content_type: str | None) -> str | None:
    match = _CHARSET.search(content_type or "")
    charset = match and CHARSET_ALIASES.get(match[1].lower(), match[1].lower())
    return charset if charset in CODECS else None


@dataclass
class Page:
    """A fetched HTTP response whose properties are computed lazily."""

    content: bytes | None
    content_encoding: str | None
    content_type: str | None
    max_bytes: int
    default_charset: str

    @cached_property
    def body(self) -> bytes:
        return unpack(self.content or b"", self.content_encoding, self.max_bytes)

    @property
    def n_bytes(self) -> int:
        return len(self.body)

    @property
    def signature(self) -> str:
        return hashlib.md5(self.body, usedforsecurity=False).hexdigest()

    @cached_property
    def encoding(self) -> tuple[str, str]:
        """The charset and its origin: the header, a meta tag or the default."""
        if charset := _resolve_charset(self.content_type):
            return charset, "header"
        metas = (
            _parse_attributes(text)
            for _, tag, text in _tokenize_html(self.body.decode("latin-1"))
            if tag == "meta"
        )
        content_type_meta = next(
            (
                meta
                for meta in metas
                if meta.get("http-equiv", "").lower() == "content-type"
            ),
            {},
        )
        if charset := _resolve_charset(content_type_meta.get("content")):
            return charset, "meta"
        return self.default_charset, "default"

    @cached_property
    def html(self) -> str:
        return re.sub(
            "\ufffd\ufffd+",
            "\ufffd",
            self.body.decode(CODECS[self.encoding[0]], "replace"),
        )

    @cached_property
    def _all(self) -> _Tree:
        return _Tree(self.html)

    @cached_property
    def _head(self) -> _Tree:
        """The full tree if it is already cached, otherwise a tree parsed only up to ``<body>``."""
        return self._all if "_all" in vars(self) else _Tree(self.html, until="body")

    def _before_body(self, tag: str) -> list[_Element]:
        head_elements = takewhile(
            lambda element: element.tag != "body", self._head.elements
        )
        return [element for element in head_elements if element.tag == tag]

    @property
    def title(self) -> str:
        return next(
            (self._head.text(element) for element in self._before_body("title")), ""
        )

    @property
    def text(self) -> str:
        return self._all.text(self._all.root)

    @property
    def metas(self) -> list[tuple]:
        metas = (
            _parse_attributes(element.attribute_text)
            for element in self._before_body("meta")
        )
        return [
            (meta.get("name"), meta.get("http-equiv"), meta["content"])
            for meta in metas
            if "content" in meta
        ]

    @property
    def base(self) -> str | None:
        hrefs = (
            _parse_attributes(element.attribute_text).get("href")
            for element in reversed(self._before_body("base"))
        )
        return next((href for href in hrefs if href is not None), None)

    @property
    def linking(self) -> tuple[bytes, list[tuple]]:
        """A buffer of all anchor text, and the link elements, each with its text's byte offset and length.

        Nested anchors share their text in the buffer, so the result is no larger than the page.
        """
        tree = self._all
        anchor_buffer = bytearray()
        links = []
        outermost = None
        for element in tree.elements:
            if element.tag not in LINK_ATTRIBUTES:
                continue
            attributes = _parse_attributes(element.attribute_text)
            if (target := attributes.get(LINK_ATTRIBUTES[element.tag])) is None:
                continue
            if outermost is None or element.place >= outermost.end:
                outermost = element
                fragments = [fragment.encode() for fragment in tree.pieces(element)]
                offsets = list(
                    accumulate(map(len, fragments), initial=len(anchor_buffer))
                )
                anchor_buffer += b"".join(fragments)
            start = offsets[element.place - outermost.place]
            end = offsets[element.end - outermost.place]
            filter_fields = (
                attributes.get("rel", ""),
                attributes.get("method", ""),
                tree.is_hollow(element),
            )
            links.append(
                (element.tag, target, start, max(end - start - 1, 0), *filter_fields)
            )
        return bytes(anchor_buffer), links

    @property
    def xml(self) -> str:
        return self._all.xml(self._all.root, spans=True)

    @property
    def nodes(self) -> list[tuple]:
        return self._all.rows()
