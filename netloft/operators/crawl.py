"""Crawl table operations: inject, select, fetch and update.

Times are in epoch milliseconds and intervals in seconds. Rows for the same URL are reduced by partial
aggregation, so even a heavily linked or captured URL shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    map_filter,
    row_number,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
)

from netloft.functions.evaluation import bind
from netloft.functions.maps import map_from_arrays_keep_last, merge_maps, string_map
from netloft.functions.text import substring_after, trim
from netloft.functions.urls import FULLY_NORMALIZED_SCHEMES, is_valid_url, normalize_url
from netloft.operators.ordering import latest_per_key, add_row_numbers
from netloft.operators.unions import tag_union


class Status(IntEnum):
    """Status codes for stored entries (1-6), fetch outcomes (33-38) and discovered links (67)."""

    UNFETCHED = 1
    FETCHED = 2
    GONE = 3
    MOVED_TEMPORARILY = 4
    MOVED_PERMANENTLY = 5
    NOT_MODIFIED = 6
    FETCH_SUCCESS = 33
    FETCH_RETRY = 34
    FETCH_MOVED_TEMPORARILY = 35
    FETCH_MOVED_PERMANENTLY = 36
    FETCH_GONE = 37
    FETCH_NOT_MODIFIED = 38
    LINKED = 67


OUTCOME_TO_STATUS = {
    Status.FETCH_SUCCESS: Status.FETCHED,
    Status.FETCH_MOVED_TEMPORARILY: Status.MOVED_TEMPORARILY,
    Status.FETCH_MOVED_PERMANENTLY: Status.MOVED_PERMANENTLY,
    Status.FETCH_GONE: Status.GONE,
    Status.FETCH_NOT_MODIFIED: Status.NOT_MODIFIED,
}

STATE_COLUMNS = "url status fetch_time modified_time fetch_interval retries score signature selected_at attrs metadata".split()

DAY_MS = 86_400_000
DEFAULT_INTERVAL_SECONDS = 2_592_000
MAX_INTERVAL_MS = 90 * DAY_MS
RETRY_LIMIT = 3


def normalize_urls(
    rows: DataFrame,
    column: str = "url",
    schemes: Sequence[str] = FULLY_NORMALIZED_SCHEMES,
    stable: bool = False,
) -> DataFrame:
    """Drop rows with an invalid URL and normalize the remaining URLs.

    Removing a fragment can leave a trailing space. With ``stable``, that is trimmed too, which makes
    normalization idempotent.
    """
    url = col(column)
    normalized = (
        trim(normalize_url(url, schemes)) if stable else normalize_url(url, schemes)
    )
    # Make the column non-nullable so a later join doesn't add a null filter that normalizes each URL a second time.
    return rows.filter(is_valid_url(url)).withColumn(
        column, coalesce(normalized, lit(""))
    )


def get_latest_entries(table: DataFrame) -> DataFrame:
    """Return the latest entry for each URL by ``fetch_time``, breaking ties by ``entry_id``."""
    return latest_per_key(table, ["url"], ["fetch_time", "entry_id"])


def is_fetch_outcome(status: Column) -> Column:
    return status.between(Status.FETCH_SUCCESS, Status.FETCH_NOT_MODIFIED)


def is_due(
    next_fetch_time: Column, now: int, max_interval_ms: int = MAX_INTERVAL_MS
) -> Column:
    """Check whether a fetch is due. A time more than the maximum interval ahead is invalid and also counts as due."""
    return (next_fetch_time <= now) | (next_fetch_time > now + max_interval_ms)


def new_entry_columns(now: int, **overrides: Column) -> dict[str, Column]:
    """Return the default columns, except ``url``, for an entry created at ``now``, with ``overrides`` applied."""
    return {
        "entry_id": lit(None).cast("bigint"),
        "status": lit(Status.UNFETCHED),
        "fetch_time": lit(now).cast("bigint"),
        "modified_time": lit(0).cast("bigint"),
        "fetch_interval": lit(DEFAULT_INTERVAL_SECONDS).cast("bigint"),
        "retries": lit(0),
        "score": lit(0.0),
        "signature": lit(None).cast("string"),
        "selected_at": lit(None).cast("bigint"),
        "attrs": string_map(),
        "metadata": string_map(),
    } | overrides


def seed_url() -> Column:
    """Extract the raw URL from a seed file ``line``."""
    return substring_index("line", "\t", 1)


def parse_seeds(lines: DataFrame, now: int, stable: bool = True) -> DataFrame:
    """Parse seed lines (a URL and tab-separated ``key=value`` items) into entries, keeping ``line_no``.

    The ``parse_class`` item goes into ``attrs`` and all others into ``metadata``. Invalid URLs are dropped.
    """

    def to_map(items: Column) -> Column:
        keys = transform(items, lambda item: substring_index(item, "=", 1))
        return map_from_arrays_keep_last(
            keys, transform(items, lambda item: substring_after(item, "="))
        )

    items = F.filter(
        split("line", "\t"), lambda item, index: (index > 0) & item.contains("=")
    )
    seeds = lines.select(
        "line_no", seed_url().alias("url"), bind(items, to_map).alias("items")
    )
    entry_columns = new_entry_columns(
        now,
        score=lit(1.0),
        attrs=map_filter("items", lambda key, _: key == "parse_class"),
        metadata=map_filter("items", lambda key, _: key != "parse_class"),
    )
    return normalize_urls(seeds, stable=stable).withColumns(entry_columns).drop("items")


def inject_seeds(table: DataFrame, seeds: DataFrame, stable: bool = True) -> DataFrame:
    """Insert the last seed for each new URL. URLs already in the table keep their existing entry."""
    combined = normalize_urls(table, stable=stable).unionByName(
        seeds, allowMissingColumns=True
    )
    order_by = [col("line_no").isNull(), "fetch_time", "entry_id", "line_no"]
    return latest_per_key(combined, ["url"], order_by).drop("line_no")


@dataclass(frozen=True)
class Selection:
    """Settings for selecting the next URLs to fetch and splitting them into segments and fetch lists.

    Fetched and gone URLs are always excluded, as are those selected less than ``delay_ms`` ago. ``types`` filters
    on the ``type`` attribute, and ``due_only`` excludes URLs that are not yet due.
    """

    now: int
    segment_size: int = 5000
    lists: int = 1
    max_segments: int | None = None
    types: Collection[str] | None = None
    due_only: bool = False
    delay_ms: int = 7 * DAY_MS
    seed: int = 0

    def __post_init__(self) -> None:
        if self.segment_size < 1 or self.lists < 1:
            raise ValueError("segment size and list count must be positive")

    def admits(self) -> Column:
        """Return a predicate that is true for entries eligible for selection; never null."""
        predicate = ~col("status").isin(Status.FETCHED, Status.GONE)
        predicate &= col("selected_at").isNull() | (
            col("selected_at") <= self.now - self.delay_ms
        )
        if self.types is not None:
            predicate &= coalesce(
                col("attrs")["type"].isin(list(self.types)), lit(False)
            )
        if self.due_only:
            predicate &= is_due(col("fetch_time"), self.now)
        return predicate


def assign_segments(candidates: DataFrame, selection: Selection) -> DataFrame:
    """Add a 1-based ``segment_no`` in seeded random order; null for candidates beyond ``max_segments``.

    Selected candidates get ``selected_at`` and are assigned round-robin to a ``fetch_list`` in their segment. The
    random order spreads a large host across all segments, so no fetcher concentrates on one site.
    """
    shuffled = add_row_numbers(
        candidates, [xxhash64(lit(selection.seed), "url"), "url"], "_place"
    )
    segment_no = expr(f"int(_place div {selection.segment_size} + 1)")
    is_selected = (
        lit(True)
        if selection.max_segments is None
        else segment_no <= selection.max_segments
    )
    columns = {
        "segment_no": when(is_selected, segment_no),
        "fetch_list": when(
            is_selected,
            (col("_place") % selection.segment_size % selection.lists).cast("int"),
        ),
        "selected_at": when(is_selected, selection.now).otherwise(col("selected_at")),
    }
    return shuffled.withColumns(columns).drop("_place")


def with_list_positions(selected: DataFrame) -> DataFrame:
    """Sort rows by segment, fetch list and URL, and add each row's ``position`` in its list, whose size is bounded."""
    window = Window.partitionBy("segment_no", "fetch_list").orderBy("url")
    return selected.repartitionByRange("segment_no", "fetch_list").withColumn(
        "position", row_number().over(window)
    )


def get_latest_captures(responses: DataFrame) -> DataFrame:
    """Return the latest captured response for each URL, which is the one a fetch receives."""
    return latest_per_key(responses, ["url"], ["fetch_time", "response_id"])


def attempt_fetches(fetch_list: DataFrame, captures: DataFrame, now: int) -> DataFrame:
    """Left join the fetch list to its captures to produce outcomes: success for HTTP 200, otherwise retry.

    All outcomes share one fetch time, and retries get the minimum id. If two variants of the same URL are
    attempted, a success therefore takes precedence in the update.
    """
    responses = captures.drop(*(name for name in fetch_list.columns if name != "url"))
    columns = {
        "status": when(col("code") == 200, Status.FETCH_SUCCESS).otherwise(
            Status.FETCH_RETRY
        ),
        "fetch_time": lit(now).cast("bigint"),
        "outcome_id": when(col("code") == 200, col("response_id")).otherwise(-(2**63)),
    }
    return fetch_list.join(responses, "url", "left").withColumns(columns)


def update_entries(
    table: DataFrame,
    outcomes: DataFrame,
    links: DataFrame,
    now: int,
    retry_limit: int = RETRY_LIMIT,
    add_new: bool = True,
) -> DataFrame:
    """Upsert fetch outcomes and discovered links into the table, with a single shuffle by URL.

    The latest outcome overwrites an entry's values, except that metadata is merged and an unset modification time
    keeps the existing one. A retry leaves the URL unfetched until it reaches ``retry_limit`` and is marked gone.
    Links only insert new URLs. If ``add_new`` is false, URLs not already in the table are ignored.
    """
    inputs = {
        "old": table.select("entry_id", *STATE_COLUMNS),
        "fetch": outcomes.filter(is_fetch_outcome(col("status"))).select(
            "outcome_id", *STATE_COLUMNS
        ),
        "link": links.select("url", "link_id", "fetch_interval", "attrs"),
    }
    sort_keys = {
        "old": "old.fetch_time, old.entry_id",
        "fetch": "fetch.fetch_time, fetch.outcome_id, fetch.retries",
        "link": "link.link_id",
    }
    aggs = (
        f"max_by({kind}, if(kind = '{kind}', ({order}), NULL)) AS {kind}"
        for kind, order in sort_keys.items()
    )
    latest = tag_union(inputs, ["url"]).groupBy("url").agg(*map(expr, aggs))
    old = col("old")
    fetch = col("fetch")
    link = col("link")
    transitions = " ".join(
        f"WHEN {outcome} THEN {status}" for outcome, status in OUTCOME_TO_STATUS.items()
    )
    retry_status = (
        f"if(fetch.retries + 1 < {retry_limit}, {Status.UNFETCHED}, {Status.GONE})"
    )
    updates = {
        "entry_id": "old.entry_id",
        "status": f"CASE fetch.status {transitions} ELSE {retry_status} END",
        "fetch_time": "fetch.fetch_time",
        "modified_time": "if(fetch.modified_time = 0, greatest(old.modified_time, 0), fetch.modified_time)",
        "fetch_interval": "fetch.fetch_interval",
        "retries": f"if(fetch.status = {Status.FETCH_RETRY}, fetch.retries + 1, coalesce(old.retries, fetch.retries))",
        "score": "fetch.score",
        "signature": "fetch.signature",
        "selected_at": "bigint(NULL)",
        "attrs": "fetch.attrs",
    }
    fetched = {name: expr(sql) for name, sql in updates.items()} | {
        "metadata": merge_maps(old.metadata, fetch.metadata)
    }
    linked = new_entry_columns(
        now, fetch_interval=link.fetch_interval, attrs=link.attrs
    )
    entry = when(fetch.isNotNull(), _to_struct(fetched)).otherwise(
        coalesce(old, _to_struct(linked))
    )
    merged = latest if add_new else latest.filter(old.isNotNull())
    return merged.select("url", inline(array(entry))).select("entry_id", *STATE_COLUMNS)


def _to_struct(columns: dict[str, Column]) -> Column:
    return struct(*(value.alias(name) for name, value in columns.items()))
