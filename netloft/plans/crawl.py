"""Crawl steps and the crawl loop. Captured HTTP responses are used instead of network requests.

Every step that modifies the crawl table holds the table lock and commits a full new snapshot; ``force`` overrides
a stale lock left by a failed run. Timestamps are epoch milliseconds.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    size,
    when,
)

from netloft.functions.evaluation import pushdown_barrier
from netloft.functions.urls import is_valid_url
from netloft.operators import crawl
from netloft.operators.crawl import RETRY_LIMIT, STATE_COLUMNS, Selection, Status
from netloft.operators.joins import prefilter_by_keys, prepare_partitioned_lookup
from netloft.operators.ordering import latest_per_key
from netloft.operators.pages import LINK_PROPERTIES, fetched, page_links, read_pages
from netloft.operators.parsers import (
    STANDARD_PARSERS,
    Parser,
    build_audit_entries,
    explode_links,
    parse_pages,
    get_record_types,
)
from netloft.operators.unions import union_all
from netloft.session import run_in_parallel, settle, materialize_with_metrics
from netloft.sources.fetch_lists import ALL_SEGMENTS
from netloft.sources.segments import CONTENT_DIR, LINKS_DIR, OUTCOMES_DIR, Segments
from netloft.sources.snapshots import SnapshotTable
from netloft.sources.tables import CRAWL_STATE_SCHEMA, SCHEMAS, create_empty_df, spread

PARSE_ERRORS = "parse_errors"
IMMEDIATE_TAGS = ("frame", "iframe")

_LINK_SCHEMA = (
    "link_id bigint, url string, fetch_interval bigint, attrs map<string,string>"
)
_HOPS_PER_UNION = 16


def segment_name(now: int) -> str:
    return f"{datetime.fromtimestamp(now / 1000, UTC):%Y%m%d%H%M%S}"


def _entries(table: SnapshotTable) -> DataFrame:
    return (
        table.read()
        if table.exists
        else create_empty_df(table.spark, SCHEMAS["crawl_db"])
    )


def inject(
    table: SnapshotTable,
    seed_lines: DataFrame,
    now: int,
    force: bool = False,
    stable: bool = True,
) -> None:
    """Merge seed URLs into the table, creating it if needed. Invalid lines are appended to ``<table>/rejected_lines``.

    With ``stable``, URLs are normalized to a fixed point, which makes injection idempotent. Otherwise they are
    normalized once, like links.
    """
    rejected_writer = (
        seed_lines.filter(~is_valid_url(crawl.seed_url()))
        .select("line_no", "line")
        .write.mode("append")
    )
    with table.locked(force):
        merged = crawl.inject_seeds(
            _entries(table), crawl.parse_seeds(seed_lines, now, stable), stable
        )
        table.install(
            merged,
            together_with=[
                partial(rejected_writer.parquet, table.folder / "rejected_lines")
            ],
        )


def generate(
    table: SnapshotTable, segments: Segments, selection: Selection, force: bool = False
) -> None:
    """Write the selected URLs as fetch lists in new segments, and mark them as selected in the table.

    A selection is identified by its timestamp and the table version, so retrying an interrupted run completes
    the same selection.
    """
    with table.locked(force):
        entries = settle(crawl.get_latest_entries(table.read()))
        candidates = crawl.assign_segments(
            entries.filter(selection.admits()), selection
        )
        selected = crawl.with_list_positions(
            candidates.filter(col("segment_no").isNotNull())
        )
        write_lists = partial(
            segments.lists.add,
            f"{segment_name(selection.now)}-{table.version}",
            selected,
        )
        updated_entries = entries.filter(~selection.admits()).unionByName(
            candidates.select(*entries.columns)
        )
        table.install(updated_entries, together_with=[write_lists])


def _select_outcomes(attempts: DataFrame, *extra_columns: str) -> DataFrame:
    return attempts.select(
        "segment", "outcome_id", *STATE_COLUMNS, "response_id", "code", *extra_columns
    )


def _select_content(attempts: DataFrame) -> DataFrame:
    return fetched(attempts).select(
        "segment", "response_id", "url", "fetch_time", "headers", "content", "attrs"
    )


def _has_multiple_segments() -> Column:
    return ~F.min("segment").eqNullSafe(F.max("segment"))


def _write_parts(
    segments: Segments, parts: Mapping[str, DataFrame], several: bool
) -> None:
    run_in_parallel(
        segments.spark,
        [
            partial(segments.write, part, df, gather=several)
            for part, df in parts.items()
        ],
    )


def fetch(
    segments: Segments, fetch_list: DataFrame, responses: DataFrame, now: int
) -> None:
    """Write each listed URL's fetch outcome to its ``segment``, along with the content of successful fetches."""
    captures = crawl.get_latest_captures(
        prefilter_by_keys(responses.drop("segment", "attrs"), fetch_list.select("url"))
    )
    attempts, metrics = materialize_with_metrics(
        crawl.attempt_fetches(fetch_list, captures, now),
        several=_has_multiple_segments(),
    )
    _write_parts(
        segments,
        {
            OUTCOMES_DIR: _select_outcomes(attempts),
            CONTENT_DIR: _select_content(attempts),
        },
        metrics["several"],
    )


def parse(
    segments: Segments,
    pages: DataFrame,
    parsers: Mapping[str, Parser] = STANDARD_PARSERS,
) -> None:
    """Parse each page and write its links and records (by type), or its parse error, to its ``segment``."""
    parser_input = pages.select(
        "segment", "response_id", "url", "attrs", "headers", "content"
    )
    parsed, metrics = materialize_with_metrics(
        parse_pages(parser_input, parsers), several=_has_multiple_segments()
    )
    records = {
        record_type: parsed.select("segment", "response_id", inline(record_type))
        for record_type in get_record_types(parsers)
    }
    errors = parsed.filter(col("error").isNotNull()).select(
        "segment", "response_id", "url", "error"
    )
    _write_parts(
        segments,
        {LINKS_DIR: explode_links(parsed), PARSE_ERRORS: errors, **records},
        metrics["several"],
    )


def update(
    table: SnapshotTable,
    outcomes: DataFrame,
    links: DataFrame,
    now: int,
    add_new: bool = True,
    retry_limit: int = RETRY_LIMIT,
    force: bool = False,
) -> None:
    """Merge fetch outcomes and links into the table, keyed by normalized URL."""
    with table.locked(force):
        inputs = map(crawl.normalize_urls, (_entries(table), outcomes, links))
        table.install(crawl.update_entries(*inputs, now, retry_limit, add_new))


def fetch_segments(
    segments: Segments,
    responses: DataFrame,
    now: int,
    parse_at_once: bool = False,
    numbers: range = ALL_SEGMENTS,
) -> list[str]:
    """Fetch the pending segments, optionally restricted to the segment numbers in ``numbers``.

    Consecutive segments fetched together are written as one. Returns the names of the segments written.
    """
    with segments.lists.taking(numbers) as batches:
        if batches:
            fetch_list = union_all(
                df.withColumn("segment", lit(name)) for name, df in batches.items()
            )
            (fetch_and_parse if parse_at_once else fetch)(
                segments, fetch_list, responses, now
            )
    return list(batches)


def parse_segments(
    segments: Segments, parsers: Mapping[str, Parser] = STANDARD_PARSERS
) -> list[str]:
    """Parse the segments with pending content and return their names."""
    with segments.consuming(CONTENT_DIR) as segment_names:
        if segment_names:
            parse(segments, segments.read(CONTENT_DIR, segment_names), parsers)
    return segment_names


def update_from_segments(
    table: SnapshotTable,
    segments: Segments,
    now: int,
    segment_names: Collection[str] | None = None,
    **options: Any,
) -> list[str]:
    """Run ``update`` on ``segment_names`` (default: all pending segments) and return the names processed."""
    with segments.consuming(
        OUTCOMES_DIR, segment_names
    ) as outcome_segments, segments.consuming(
        LINKS_DIR, segment_names
    ) as link_segments:
        if outcome_segments or link_segments:
            outcomes = segments.read(
                OUTCOMES_DIR,
                outcome_segments,
                f"outcome_id bigint, {CRAWL_STATE_SCHEMA}",
            )
            update(
                table,
                outcomes,
                segments.read(LINKS_DIR, link_segments, _LINK_SCHEMA),
                now,
                **options,
            )
    return sorted({*outcome_segments, *link_segments})


def append_audit_logs(
    responses: DataFrame, path: str, parsers: Mapping[str, Parser] = STANDARD_PARSERS
) -> DataFrame:
    """Append audit entries to the ``<path>/kind=<kind>`` partitions and return the full log."""
    entries = build_audit_entries(responses, parsers)
    entries.hint("rebalance", "kind").write.mode("append").partitionBy("kind").parquet(
        path
    )
    return responses.sparkSession.read.schema(entries.schema).parquet(path)


def _prepare_capture_links(responses: DataFrame) -> DataFrame:
    """Return the latest response for each URL, with its content replaced by the extracted ``links``.

    Crawl loops join this narrow table repeatedly, so it is partitioned by URL and only each round's URLs need to
    be shuffled. Pages are parsed once, in the scan stage. Superseded captures are filtered out before parsing if
    the latest response IDs can be broadcast, and after parsing otherwise; deduplication never shuffles content.
    """
    latest_ids = crawl.get_latest_captures(
        responses.select("url", "response_id", "fetch_time")
    ).select("response_id")
    captures = spread(
        responses.select(
            "url", "response_id", "fetch_time", "code", "headers", "content"
        )
    )
    pages = prefilter_by_keys(captures, latest_ids).withColumn(
        "content", when(col("code") == 200, col("content"))
    )
    pages_with_links = (
        read_pages(pages, LINK_PROPERTIES)
        .withColumn("links", pushdown_barrier(page_links()))
        .drop(*LINK_PROPERTIES)
    )
    return prepare_partitioned_lookup(
        crawl.get_latest_captures(pages_with_links).drop("fetch_time"), "url"
    )


def fetch_and_parse(
    segments: Segments,
    fetch_list: DataFrame,
    responses: DataFrame,
    now: int,
    immediate_tags: Sequence[str] = IMMEDIATE_TAGS,
) -> None:
    """Fetch and parse in one run, following links with ``immediate_tags`` until no new URLs are found.

    Each URL is attempted once. Its outcome records ``hop``, the link depth from the fetch list, and
    ``deferred_links``, the number of links stored for the next update. Malformed pages yield any readable links.

    All captures are parsed once up front, so ``fetch`` followed by ``parse`` is cheaper when the fetch list is
    small relative to ``responses``.
    """
    captures = _prepare_capture_links(responses)
    frontier = fetch_list.select("segment", "entry_id", *STATE_COLUMNS)
    hop_dfs, several = [], False
    for hop in count():
        attempts, metrics = materialize_with_metrics(
            crawl.attempt_fetches(frontier, captures, now).withColumn("hop", lit(hop)),
            leading_on=count_if(arrays_overlap("links.tag", lit(list(immediate_tags)))),
            several=_has_multiple_segments(),
        )
        several |= metrics["several"]
        hop_dfs = (
            [*hop_dfs, attempts]
            if len(hop_dfs) < _HOPS_PER_UNION
            else [settle(union_all(hop_dfs)), attempts]
        )
        if not metrics["leading_on"]:
            break
        immediate_links = explode_links(attempts).filter(
            col("tag").isin(*immediate_tags)
        )
        targets = latest_per_key(
            immediate_links.select("url", "link_id", "segment", "attrs"),
            ["url"],
            ["link_id"],
        )
        unvisited = targets.join(union_all(hop_dfs).select("url"), "url", "left_anti")
        frontier = unvisited.withColumns(
            crawl.new_entry_columns(now, attrs=col("attrs"))
        ).drop("link_id")

    deferred_links = F.filter("links", lambda link: ~link.tag.isin(*immediate_tags))
    all_attempts = union_all(hop_dfs).withColumn(
        "links", coalesce(deferred_links, array())
    )
    pages = all_attempts.join(
        responses.select("response_id", "headers", "content"), "response_id"
    )
    outcomes = _select_outcomes(
        all_attempts.withColumn("deferred_links", size("links").cast("bigint")),
        "hop",
        "deferred_links",
    )
    _write_parts(
        segments,
        {
            OUTCOMES_DIR: outcomes,
            CONTENT_DIR: _select_content(pages),
            LINKS_DIR: explode_links(all_attempts),
        },
        several,
    )


def crawl_until_complete(
    table: SnapshotTable,
    segments: Segments,
    seed_lines: DataFrame,
    responses: DataFrame,
    now: int,
    stop_after: int | None = None,
    force: bool = False,
) -> int:
    """Inject seeds, then fetch URLs and add discovered links until no unfetched URLs remain.

    Each round writes one segment of outcomes and links, then commits the table with the round number. Calling
    this again after an interruption, or after ``stop_after`` rounds, resumes from the last committed round.
    Returns the total number of completed rounds.
    """
    if "round" not in table.notes:
        inject(table, seed_lines, now, force, stable=False)
    captures = _prepare_capture_links(responses)
    completed_rounds = table.notes.get("round", 0)
    while stop_after is None or completed_rounds < stop_after:
        with table.locked(force):
            if not _run_crawl_round(table, segments, captures, now):
                break
        completed_rounds = table.notes["round"]
    return completed_rounds


def _run_crawl_round(
    table: SnapshotTable, segments: Segments, captures: DataFrame, now: int
) -> bool:
    """Attempt every unfetched URL once. Return False if there are none."""
    (entries, previously_closed), round_number = (
        table.read_apart(),
        table.notes.get("round", 0) + 1,
    )
    round_columns = {
        "segment": lit(f"round-{round_number:06d}"),
        "round": lit(round_number),
    }
    is_closed = col("status") != Status.UNFETCHED
    frontier = entries.filter(~is_closed).withColumns(round_columns)
    closed = entries.filter(is_closed)
    attempts, metrics = materialize_with_metrics(
        crawl.attempt_fetches(frontier, captures, now).hint("rebalance"),
        tried=F.count("*"),
    )
    if not metrics["tried"]:
        return False
    outcomes = _select_outcomes(attempts, "round")
    links = explode_links(attempts)
    # Closed entries are immutable: they are written once, and later rounds read only their URLs. Spark underestimates
    # the size of one compressed column of a wide table and, without the hint, would broadcast them in every round.
    closed_urls = (
        previously_closed.select("url").union(closed.select("url")).hint("merge")
    )
    updated_entries = crawl.update_entries(frontier, outcomes, links, now).join(
        closed_urls, "url", "left_anti"
    )
    write_segment = partial(
        _write_parts,
        segments,
        {OUTCOMES_DIR: outcomes, LINKS_DIR: links},
        several=False,
    )
    table.advance(
        closed.unionByName(updated_entries),
        is_closed,
        together_with=[write_segment],
        round=round_number,
    )
    return True


def get_crawl_history(segments: Segments) -> DataFrame:
    """Return the discovery round (0 for seeds) and last attempt round of each URL ``crawl_until_complete`` tried."""
    attempts = segments.read(OUTCOMES_DIR, schema="url string, round int")
    return attempts.groupBy("url").agg(
        (F.min("round") - 1).alias("found_round"), F.max("round").alias("last_round")
    )
