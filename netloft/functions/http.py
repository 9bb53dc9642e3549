"""HTTP status codes and headers. Headers are maps from the raw header name to a list of values."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    coalesce,
    flatten,
    floor,
    get,
    least,
    length,
    levenshtein,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_arrays,
    regexp_replace,
    struct,
    transform,
    when,
)

from netloft.functions.evaluation import bind

# Canonical header names used to correct misspellings.
STANDARD_HEADERS = (
    "Content-Encoding",
    "Content-Language",
    "Content-Length",
    "Content-Location",
    "Content-Disposition",
    "Content-MD5",
    "Content-Type",
    "Last-Modified",
    "Location",
)

PERMANENT_REDIRECTS = (301, 308)
TEMPORARY_REDIRECTS = (302, 303, 307)

# Status codes by protocol outcome. Other 3xx codes map to "moved", and anything else to "exception".
OUTCOME_CODES = {
    "success": (200,),
    "temp_moved": TEMPORARY_REDIRECTS,
    "notmodified": (304,),
    "gone": (400, 410),
    "access_denied": (401,),
    "notfound": (404,),
}
TRANSIENT_OUTCOMES = ("access_denied", "exception", "temp_moved")
PERMANENT_OUTCOMES = ("gone", "moved", "notfound")


def protocol_outcome(status_code: Column) -> Column:
    cases = (
        when(status_code.isin(*codes), outcome)
        for outcome, codes in OUTCOME_CODES.items()
    )
    return coalesce(
        *cases, when(status_code.between(300, 399), "moved"), lit("exception")
    )


def header_value(headers: Column, name: str) -> Column:
    """Return a header's first value, ignoring name case. If several keys match, use the one that sorts first."""
    matching = map_filter(
        headers, lambda key, values: (lower(key) == name.lower()) & values.isNotNull()
    )
    return get(array_min(map_entries(matching))["value"], 0)


def match_standard_header(name: Column) -> Column:
    """Fuzzy-match a name to a standard header, returning ``struct<distance, canonical>`` or null if none matches.

    Only letters are compared. The edit distance must be less than a third of the name's letter count, rounded down.
    """

    def find_closest_match(letters: Column) -> Column:
        candidates = [
            struct(
                levenshtein(letters, lit(re.sub("[^a-z]", "", standard.lower()))).alias(
                    "distance"
                ),
                lit(standard).alias("canonical"),
            )
            for standard in STANDARD_HEADERS
        ]
        threshold = floor(length(letters) / 3)
        return bind(
            least(*candidates), lambda best: when(best.distance < threshold, best)
        )

    exact_match = struct(lit(0).alias("distance"), name.alias("canonical"))
    letters = lower(regexp_replace(name, r"\P{L}", ""))
    return when(name.isin(*STANDARD_HEADERS), exact_match).otherwise(
        bind(letters, find_closest_match)
    )


def canonical_headers(headers: Column) -> Column:
    """Normalize header names, concatenating the values of colliding names in their original order."""

    def normalize_key(entry: Column) -> Column:
        return entry.withField(
            "key", coalesce(match_standard_header(entry.key).canonical, entry.key)
        )

    def merge_duplicate_keys(entries: Column) -> Column:
        names = array_distinct(entries.key)
        values = transform(
            names,
            lambda name: flatten(
                F.filter(entries, lambda entry: entry.key == name).value
            ),
        )
        return map_from_arrays(names, values)

    non_null_entries = F.filter(
        map_entries(headers), lambda entry: entry.value.isNotNull()
    )
    return bind(transform(non_null_entries, normalize_key), merge_duplicate_keys)
