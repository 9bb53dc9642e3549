"""Pure-Python reference implementations of URL parsing, normalization and resolution."""

import re
from typing import NamedTuple

CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(33)))


class Url(NamedTuple):
    scheme: str
    host: str
    port: str
    file: str


def parse(text: str) -> Url | None:
    scheme, separator, remainder = text.strip(CONTROL_AND_SPACE_CHARS).partition("://")
    authority = re.split("[/?#]", remainder)[0]
    host, _, port = authority.rpartition("@")[2].partition(":")
    if (
        not separator
        or scheme.lower() not in ("http", "https", "ftp")
        or not host
        or not re.fullmatch("[0-9]*", port)
    ):
        return None
    return Url(
        scheme.lower(),
        host.lower(),
        port,
        remainder[len(authority) :].partition("#")[0],
    )


def normalize(text: str) -> str | None:
    url = parse(text)
    if url is None:
        return None
    if url.scheme == "https":
        return "https" + text.strip(CONTROL_AND_SPACE_CHARS)[5:]
    is_default_port = (
        not url.port or int(url.port) == {"http": 80, "ftp": 21}[url.scheme]
    )
    file, previous = url.file or "/", None
    while file != previous:
        previous = file
        for pattern in (r"/[^/]*[^/.][^/]*/\.\./", r"^(/\.\./)+", "/{2,}"):
            file = re.sub(pattern, "/", file, count=1)
    return f"{url.scheme}://{url.host}{'' if is_default_port else ':' + url.port}{file}"


def resolve(base: str, target: str) -> str:
    if re.match("[A-Za-z][A-Za-z0-9+.-]*:", target):
        return target
    pattern = r"(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?"
    scheme, authority, path, query, _ = re.match(
        f"([^:/?#]+:)?{pattern}", base.strip(CONTROL_AND_SPACE_CHARS), re.S
    ).groups("")
    new_authority, new_path, new_query, fragment = re.match(
        pattern, target, re.S
    ).groups("")
    if not new_authority and not new_path:
        return scheme + authority + path + (new_query or query) + fragment
    if not new_authority and not new_path.startswith("/"):
        new_path = (
            path[: path.rfind("/") + 1] or ("/" if authority else "")
        ) + new_path
    resolved, (first_segment, *segments) = [], new_path.split("/")
    for segment in segments + [""] * (segments[-1:] in (["."], [".."])):
        if segment == "..":
            del resolved[-1:]
        elif segment != ".":
            resolved.append(segment)
    return (
        scheme
        + (new_authority or authority)
        + "/".join([first_segment, *resolved])
        + new_query
        + fragment
    )


def domain(host: str, suffixes: set[str]) -> str:
    labels = host.removesuffix(".").split(".")
    if len(labels) == 4 and all(re.fullmatch("[0-9]{1,3}", label) for label in labels):
        return ".".join(labels)
    starts = (
        start
        for start in range(len(labels) - 1)
        if ".".join(labels[start + 1 :]) in suffixes
    )
    return ".".join(labels[next(starts, -1) :])


def choose_representative_url(
    source: str, target: str, permanent: bool, suffixes: set[str]
) -> str:
    urls = parse(source), parse(target)
    if None in urls or domain(urls[0].host, suffixes) != domain(urls[1].host, suffixes):
        return target
    is_root = [url.file in ("", "/") for url in urls]
    if permanent or is_root[0] != is_root[1]:
        return source if is_root[0] else target
    if not is_root[0] and urls[0].host == urls[1].host:
        costs = [(len(url.file.rstrip("/").split("/")), len(url.file)) for url in urls]
    else:
        costs = [len([label for label in url.host.split(".") if label]) for url in urls]
    return target if costs[1] < costs[0] else source
