"""URL validation, parsing, normalization and resolution.

Spark's ``parse_url`` rejects spaces and unescaped percent signs, which are common in real links, so this module
parses URLs with regular expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    split,
    substr,
    transform,
    when,
)

from netloft.functions.evaluation import bind
from netloft.functions.text import matches, trim

DEFAULT_PORTS = {"http": 80, "https": 443, "ftp": 21}
FULLY_NORMALIZED_SCHEMES = ("http", "ftp")

# Matches a URL in free text: a scheme, a colon, URL characters and an optional fragment.
URL_IN_TEXT_PATTERN = (
    r"[A-Za-z][A-Za-z0-9+.-]{1,120}:[A-Za-z0-9/]([A-Za-z0-9$_.+!*,;/?:@&~=-]|%[A-Fa-f0-9]{2}){1,333}"
    r"(#[a-zA-Z0-9][a-zA-Z0-9$_.+!*,;/?:@&~=%-]{0,1000})?"
)

# Capture groups: scheme, host, port and file (path plus query).
_AUTHORITY_PATTERN = (
    r"\A((?i:https?|ftp))://(?:[^/?#@]*+@)*+([^/?#:@]++)(?::([0-9]*+))?(?![^/?#])"
)
_URL_PATTERN = f"{_AUTHORITY_PATTERN}([^#]*+)"
_SCHEME, _HOST, _PORT, _FILE = 1, 2, 3, 4

# Fast path: most URLs are already normalized and only need this single match.
_NORMALIZED_URL_PATTERN = (
    r"(?:https?|ftp)://[a-z0-9.-]++(?:/(?!/|\.\./)[^/#\x00-\x20]*+)++"
)

# Path sequences that collapse to a single slash: "/segment/../", ".." above the root, and repeated slashes.
_REDUNDANT_PATH_PATTERNS = (r"/\.*+[^/.][^/]*+/\.\./", r"\A(?:/\.\./)++", r"/{2,}+")


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        url, _URL_PATTERN if group == _FILE else _AUTHORITY_PATTERN, group
    )


def is_valid_url(url: Column) -> Column:
    """Check whether the trimmed URL matches ``scheme://[user@]host[:port][rest]`` with http, https or ftp."""
    return trim(url).rlike(_AUTHORITY_PATTERN)


def url_host(url: Column) -> Column:
    """Return the lowercased host, or null for an invalid URL."""
    return lower(nullif(_extract_url_part(trim(url), _HOST), lit("")))


def url_path_and_query(url: Column) -> Column:
    """Return the path and query of a valid URL."""
    return _extract_url_part(trim(url), _FILE)


def url_without_query(url: Column) -> Column:
    """Return the lowercased URL without its query string, or null for an invalid URL."""
    return when(
        is_valid_url(url), regexp_replace(lower(trim(url)), r"\A([^?#]*+)\?[^#]*", "$1")
    )


def is_numeric_host(host: Column) -> Column:
    return matches(host, r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}")


def host_labels(host: Column) -> Column:
    """Split a host into dot-separated labels, dropping trailing empty ones. An IPv4 address is a single label."""
    trimmed = rtrim(host, lit("."))
    return (
        when(is_numeric_host(host), array(host))
        .when(trimmed == "", array())
        .otherwise(split(trimmed, r"\."))
    )


def normalize_url(
    url: Column, schemes: Sequence[str] = FULLY_NORMALIZED_SCHEMES
) -> Column:
    """Return the canonical URL used as the crawl table key, or null for an invalid URL.

    Every URL is trimmed and its scheme lowercased. For ``schemes``, the host is also lowercased, an empty path
    becomes ``/``, and the user info, default port, fragment and redundant path segments are removed.
    """

    def normalize(trimmed_url: Column) -> Column:
        scheme = lower(_extract_url_part(trimmed_url, _SCHEME))
        port = concat(lit(":"), _extract_url_part(trimmed_url, _PORT))
        default_port_pattern = "|".join(
            f"{name}:(?:0*{number})?" for name, number in DEFAULT_PORTS.items()
        )
        normalized = concat(
            scheme,
            lit("://"),
            lower(_extract_url_part(trimmed_url, _HOST)),
            when(matches(concat(scheme, port), default_port_pattern), "").otherwise(
                port
            ),
            bind(_extract_url_part(trimmed_url, _FILE), _normalize_path),
        )
        after_scheme = substr(trimmed_url, length(scheme) + 1)
        return when(scheme.isin(list(schemes)), normalized).when(
            scheme != "", concat(scheme, after_scheme)
        )

    return when(matches(url, _NORMALIZED_URL_PATTERN), url).otherwise(
        bind(trim(url), normalize)
    )


def _normalize_path(file: Column) -> Column:
    def collapse_first_matches(acc: Column, _: Column) -> Column:
        for pattern in _REDUNDANT_PATH_PATTERNS:
            acc = regexp_replace(acc, f"(?s){pattern}(.*)", "/$1")
        return acc

    # Each pass that changes the path removes an empty or ".." segment, so one pass per such segment is enough.
    passes = sequence(lit(1), regexp_count(file, lit(r"/(?=/|\.\./)")))
    return when(
        file.contains("/../"), aggregate(passes, file, collapse_first_matches)
    ).otherwise(regexp_replace(file, r"/{2,}|\A\z", "/"))


def resolve_url(base: Column, target: Column) -> Column:
    """Resolve ``target`` against ``base`` per RFC 3986, without escaping. A target with a scheme is unchanged."""

    def resolve_against(base_url: Column) -> Column:
        base_pattern = r"\A([^:/?#]+:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?"
        scheme, authority, path, query = (
            regexp_extract(base_url, base_pattern, group) for group in (1, 2, 3, 4)
        )
        target_pattern = r"(?s)\A(//[^/?#]*)?([^?#]*)(.*)"
        target_authority, target_path, suffix = (
            regexp_extract(target, target_pattern, group) for group in (1, 2, 3)
        )
        base_dir = when((path == "") & (authority != ""), "/").otherwise(
            regexp_extract(path, r"(?s)\A.*/", 0)
        )
        merged_path = when(target.startswith("/"), target_path).otherwise(
            concat(base_dir, target_path)
        )
        resolved_authority = when(target.startswith("//"), target_authority).otherwise(
            authority
        )
        return (
            when(target.startswith("?"), concat(scheme, authority, path, target))
            .when(
                target.rlike(r"\A(?:#|\z)"),
                concat(scheme, authority, path, query, target),
            )
            .otherwise(
                concat(
                    scheme,
                    resolved_authority,
                    bind(merged_path, _remove_dot_segments),
                    suffix,
                )
            )
        )

    return when(target.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), target).otherwise(
        bind(trim(base), resolve_against)
    )


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = regexp_replace(acc, r"/[^/]*\z", "")
        return (
            when(segment == "/..", parent)
            .when(segment == "/.", acc)
            .otherwise(concat(acc, segment))
        )

    terminated_path = regexp_replace(path, r"(/\.\.?)\z", "$1/")
    segments = regexp_extract_all(terminated_path, lit("/[^/]*|[^/]+"), 0)
    return when(
        path.contains("/."), aggregate(segments, lit(""), apply_segment)
    ).otherwise(path)


def extract_urls(text: Column) -> Column:
    """Extract and normalize the valid URLs in a text, preserving order and duplicates."""
    candidates = regexp_extract_all(text, lit(URL_IN_TEXT_PATTERN), 0)
    valid_urls = array_compact(transform(candidates, lambda url: normalize_url(url)))
    return when(text.contains("://"), valid_urls).otherwise(array())
