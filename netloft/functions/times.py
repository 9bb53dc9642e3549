"""Parsing, rounding and labelling times."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    format_string,
    from_utc_timestamp,
    lit,
    nullif,
    pmod,
    regexp_extract,
    timestamp_diff,
    timestamp_micros,
    timestamp_millis,
    to_utc_timestamp,
    try_to_timestamp,
    unix_micros,
    unix_millis,
    unix_seconds,
    when,
)

from netloft.functions.text import matches

# Percent tags of bucket templates and the date patterns that they stand for.
TEMPLATE_TAGS = {
    "a": "EEE",
    "A": "EEEE",
    "b": "MMM",
    "B": "MMMM",
    "c": "EEE MMM d HH:mm:ss yyyy",
    "d": "dd",
    "D": "MM/dd/yy",
    "H": "HH",
    "I": "hh",
    "j": "DDD",
    "k": "H",
    "l": "h",
    "m": "MM",
    "M": "mm",
    "p": "a",
    "S": "ss",
    "y": "yy",
    "Y": "yyyy",
}

# Units of rounding: their length in seconds, and how many make up the next larger unit.
ROUNDING_UNITS = {"second": (1, 60), "minute": (60, 60), "hour": (3600, 24)}

_TEMPLATE_TOKEN_PATTERN = re.compile(
    r"%(?P<tag>[\w%])|%\{(?P<header>[\w.-]+)\}|%?[^%]+|%", re.ASCII
)


def to_local_time(time: Column, zone: str) -> Column:
    """What the clocks of ``zone`` show at an instant."""
    return time if zone == "UTC" else from_utc_timestamp(time, zone)


def from_local_time(wall: Column, zone: str) -> Column:
    """The instant at which the clocks of ``zone`` show a time."""
    return wall if zone == "UTC" else to_utc_timestamp(wall, zone)


def event_time(headers: Column, arrived_at: Column) -> Column:
    """The ``timestamp`` header, in epoch milliseconds, or the arrival time if that header is unusable."""
    stamp = headers["timestamp"]
    return when(
        matches(stamp, "[0-9]{1,13}"), timestamp_millis(stamp.cast("bigint"))
    ).otherwise(arrived_at)


def parse_log_time(text: Column) -> Column:
    """A leading ``yyyy-MM-dd HH:mm:ss``, whatever follows it; null unless it is a real time."""
    head = regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", 0)
    return try_to_timestamp(nullif(head, lit("")), lit("yyyy-MM-dd HH:mm:ss"))


def parse_http_date(text: Column) -> Column:
    """A date like ``Thu, 01 Feb 2024 09:05:00 GMT``, without checking the weekday; else null."""
    moment = regexp_extract(
        text, r"\A[A-Za-z]{3}, (\d\d [A-Z][a-z]{2} \d{4} \d\d:\d\d:\d\d) GMT\z", 1
    )
    return try_to_timestamp(nullif(moment, lit("")), lit("dd MMM yyyy HH:mm:ss"))


def format_http_date(time: Column) -> Column:
    return date_format(time, "EEE, dd MMM yyyy HH:mm:ss 'GMT'")


def floor_timestamp(time: Column, unit: str, size: int, zone: str = "UTC") -> Column:
    """Lower the second, minute or hour to a multiple of ``size``; buckets restart with the next larger unit."""
    if unit not in ROUNDING_UNITS:
        raise ValueError(
            f"cannot round by {unit!r}; choose one of {', '.join(ROUNDING_UNITS)}"
        )
    seconds, most = ROUNDING_UNITS[unit]
    if not 1 <= size <= most:
        raise ValueError(f"a bucket must be 1 to {most} {unit}s long, not {size}")
    micros = seconds * 1_000_000
    wall = unix_micros(to_local_time(time, zone))
    excess = pmod(wall, lit(micros * most)) % (micros * size)
    if (
        seconds * size > 3600
    ):  # The clocks may have been changed since the bucket began.
        return from_local_time(timestamp_micros(wall - excess), zone)
    return timestamp_micros(unix_micros(time) - excess)


def expand_template(
    template: str, time: Column, zone: str = "UTC", headers: Column | None = None
) -> Column:
    """Fill in a template such as ``/%Y-%m-%d/%H/%{host}``.

    Besides ``TEMPLATE_TAGS`` there are ``%s`` and ``%t`` for epoch seconds and milliseconds, ``%z`` for the
    zone's offset, ``%%``, and ``%{name}`` for one of ``headers``. Anything unknown gives empty text.
    """
    wall = to_local_time(time, zone)

    def expand(piece: re.Match) -> Column:
        if piece["header"]:
            return (
                lit("")
                if headers is None
                else coalesce(headers[piece["header"]], lit(""))
            )
        match piece["tag"]:
            case None:
                return lit(piece[0])
            case "%":
                return lit("%")
            case "s":
                return unix_seconds(time).cast("string")
            case "t":
                return unix_millis(time).cast("string")
            case "z":
                minutes = timestamp_diff("MINUTE", time, wall)
                return format_string(
                    "%+05d", (minutes / 60).cast("int") * 100 + minutes % 60
                )
            case tag:
                return (
                    date_format(wall, TEMPLATE_TAGS[tag])
                    if tag in TEMPLATE_TAGS
                    else lit("")
                )

    return concat(*map(expand, _TEMPLATE_TOKEN_PATTERN.finditer(template)))
