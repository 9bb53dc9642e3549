"""Tests for the crawl steps on a small synthetic site: options, locking, interruption and resumption."""

from itertools import groupby

import pyarrow.parquet as pq
import pytest

from netloft.operators.crawl import Selection, Status
from netloft.operators.parsers import STANDARD_PARSERS, Parser
from netloft.plans import crawl
from netloft.queries.crawl import whole_crawl
from netloft.sources.folders import ConcurrentModificationError
from netloft.sources.segments import CONTENT_DIR, LINKS_DIR, OUTCOMES_DIR, Segments
from netloft.sources.snapshots import SnapshotTable
from netloft.sources.tables import SCHEMAS
from tests.odd_rows import NOW_MS
from tests.support import (
    assert_rows_equal,
    list_data_files,
    inject_failure,
    get_query_plan,
    collect_rows,
    table,
)

SITE_PAGES = {
    "": "<a href=a>A</a><a href=missing>M</a>",
    "a": "<h1>A</h1><a href=b>B</a><a href=/>home</a>",
    "b": "end",
}


@pytest.fixture
def responses(spark):
    rows = [
        {
            "response_id": response_id,
            "segment": "s",
            "url": f"http://site.test/{path}",
            "content": html.encode(),
        }
        | {
            "fetch_time": 1,
            "code": 200,
            "attrs": {"parse_class": "heading" if path else "unknown"},
        }
        for response_id, (path, html) in enumerate(SITE_PAGES.items())
    ]
    return table(spark, SCHEMAS["http_responses"], rows)


@pytest.fixture
def crawl_table(spark, tmp_path):
    return SnapshotTable(spark, f"{tmp_path}/table")


@pytest.fixture
def segments(spark, tmp_path):
    return Segments(spark, f"{tmp_path}/segments")


def seeds(spark, *lines):
    return table(spark, SCHEMAS["inject_lines"], enumerate(lines))


def make_outlinks_df(spark, *urls):
    rows = [
        {"link_id": link_id, "url": url, "fetch_interval": 60}
        for link_id, url in enumerate(urls)
    ]
    return table(spark, SCHEMAS["outlinks"], rows)


def read_fetch_list_urls(directory: str) -> list[list[str]]:
    rows = [
        row
        for file in list_data_files(directory)
        for row in pq.read_table(file).to_pylist()
    ]
    fetch_lists = groupby(rows, key=lambda row: (row["segment_no"], row["fetch_list"]))
    return [[row["url"] for row in list_rows] for _, list_rows in fetch_lists]


def read_closed_entry_history(crawl_table) -> list[str]:
    files = (
        file
        for file in list_data_files(crawl_table.folder.path)
        if "/snapshot-" in str(file)
    )
    rows = (row for file in files for row in pq.read_table(file).to_pylist())
    return sorted(
        row["url"].rpartition("/")[2]
        for row in rows
        if row["status"] != Status.UNFETCHED
    )


def empty_outcomes_df(spark):
    return table(spark, SCHEMAS["fetch_outcomes"], [])


def test_inject_creates_table_quarantines_invalid_lines_and_preserves_existing_entries(
    spark, crawl_table
):
    crawl.inject(
        crawl_table, seeds(spark, "HTTP://Site.test/ #top\tk=1", "not a url"), NOW_MS
    )
    initial_rows = collect_rows(crawl_table.read())
    crawl.inject(crawl_table, seeds(spark, "http://site.test/\tk=2"), NOW_MS + 1)
    assert collect_rows(crawl_table.read()) == initial_rows and len(initial_rows) == 1
    assert_rows_equal(
        spark.read.parquet(crawl_table.folder / "rejected_lines"), [(1, "not a url")]
    )


def test_generate_shuffles_deterministically_and_marks_only_selected_entries(
    spark, crawl_table, segments, tmp_path
):
    crawl.inject(
        crawl_table,
        seeds(spark, *(f"http://site.test/{i:03d}" for i in range(105))),
        NOW_MS,
    )
    repartitioned_table = SnapshotTable(spark, f"{tmp_path}/twin")
    repartitioned_table.install(crawl_table.read().repartition(7))
    selection = Selection(NOW_MS, segment_size=30, lists=4, max_segments=2)
    crawl.generate(crawl_table, segments, selection)
    crawl.generate(
        repartitioned_table, Segments(spark, f"{tmp_path}/twin-segments"), selection
    )

    fetch_lists = read_fetch_list_urls(segments.lists.folder.path)
    assert [len(urls) for urls in fetch_lists] == [8, 8, 7, 7] * 2 and all(
        urls == sorted(urls) for urls in fetch_lists
    )
    assert fetch_lists == read_fetch_list_urls(
        Segments(spark, f"{tmp_path}/twin-segments").lists.folder.path
    )
    assert max(max(urls) for urls in fetch_lists[:4]) > min(
        min(urls) for urls in fetch_lists[4:]
    )
    assert_rows_equal(
        crawl_table.read().filter(f"selected_at = {NOW_MS}").select("url"),
        [(url,) for urls in fetch_lists for url in urls],
    )

    for _ in range(2):
        crawl.generate(crawl_table, segments, selection)
    with segments.lists.taking() as runs:
        sizes = [
            size
            for df in runs.values()
            for _, size in collect_rows(df.groupBy("segment_no").count())
        ]
    assert sorted(sizes) == [15, 30, 30, 30] and crawl_table.read().count() == 105


def test_segments_share_files_and_can_be_fetched_individually(
    spark, crawl_table, segments, responses
):
    crawl.inject(
        crawl_table,
        seeds(spark, *(f"http://site.test/{i}" for i in range(3000))),
        NOW_MS,
    )
    crawl.generate(crawl_table, segments, Selection(NOW_MS, segment_size=6, lists=3))
    assert len(list_data_files(segments.lists.folder.path)) <= 8
    first_fetch_names = crawl.fetch_segments(
        segments, responses, NOW_MS, numbers=range(7, 8)
    )
    segment_urls_df = segments.lists.read().filter("segment_no = 7").select("url")
    assert_rows_equal(
        segments.read(OUTCOMES_DIR).select("url"), collect_rows(segment_urls_df)
    )
    names = [*first_fetch_names, *crawl.fetch_segments(segments, responses, NOW_MS)]
    assert [name.split("-", 2)[2] for name in names] == [
        "000007",
        "000001-000006",
        "000008-000500",
    ]
    assert segments.read(OUTCOMES_DIR).count() == 3000


def test_success_takes_precedence_over_retry_for_same_normalized_url(
    spark, crawl_table, segments
):
    codes = {"http://a.test/x": 200, "http://A.test/x": 500}
    state = {"status": 1, "fetch_time": 1, "modified_time": 0, "retries": 2}
    entries = [
        state | {"entry_id": entry_id, "url": url} for entry_id, url in enumerate(codes)
    ]
    response_rows = [
        {"response_id": n, "url": url, "fetch_time": 1, "code": codes[url]}
        for n, url in enumerate(codes)
    ]
    crawl_table.install(table(spark, SCHEMAS["crawl_db"], entries))
    crawl.generate(crawl_table, segments, Selection(NOW_MS))
    crawl.fetch_segments(
        segments, table(spark, SCHEMAS["http_responses"], response_rows), NOW_MS
    )
    crawl.update_from_segments(crawl_table, segments, NOW_MS)
    assert_rows_equal(
        crawl_table.read().select("url", "status"),
        [("http://a.test/x", Status.FETCHED)],
    )


def test_due_only_excludes_urls_not_yet_due(spark, crawl_table):
    crawl.inject(crawl_table, seeds(spark, "http://site.test/"), NOW_MS + 1)
    assert [
        crawl_table.read().filter(Selection(NOW_MS, due_only=due_only).admits()).count()
        for due_only in (False, True)
    ] == [1, 0]


def test_update_skips_new_urls_when_add_new_is_false(spark, crawl_table):
    crawl.inject(crawl_table, seeds(spark, "http://site.test/"), NOW_MS)
    crawl.update(
        crawl_table,
        empty_outcomes_df(spark),
        make_outlinks_df(spark, "http://new.test/"),
        NOW_MS,
        add_new=False,
    )
    assert_rows_equal(
        crawl_table.read().select("url", "score"), [("http://site.test/", 1.0)]
    )


def test_failed_update_preserves_table_and_releases_lock(spark, crawl_table):
    crawl.inject(crawl_table, seeds(spark, "http://site.test/"), NOW_MS)
    links_df = make_outlinks_df(spark, "http://new.test/")
    with pytest.raises(Exception, match="planned failure"):
        crawl.update(
            crawl_table,
            empty_outcomes_df(spark),
            inject_failure(links_df, "link_id = 0"),
            NOW_MS,
        )
    reopened_table = SnapshotTable(spark, crawl_table.folder.path)
    assert reopened_table.read().count() == 1
    crawl.update(reopened_table, empty_outcomes_df(spark), links_df, NOW_MS)
    assert reopened_table.read().count() == 2


def test_concurrent_update_requires_force_and_invalidates_first_writer(
    spark, crawl_table
):
    second_writer = SnapshotTable(spark, crawl_table.folder.path)
    inputs = (empty_outcomes_df(spark), make_outlinks_df(spark, "http://a.test/"))
    with crawl_table.locked():
        with pytest.raises(ConcurrentModificationError):
            crawl.update(second_writer, *inputs, NOW_MS)
        crawl.update(second_writer, *inputs, NOW_MS, force=True)
        with pytest.raises(ConcurrentModificationError):
            crawl_table.install(spark.range(1))


def test_registered_parser_writes_records_to_own_dataset(segments, responses):
    heading_parser = Parser(
        records={
            "heading": "transform(xpath(xml, '//h1/text()'), text -> struct(text AS text))"
        },
        reads=["xml"],
    )
    crawl.parse(segments, responses, STANDARD_PARSERS | {"heading": heading_parser})
    assert_rows_equal(segments.read("heading"), [("s", 1, "A")])
    assert_rows_equal(
        segments.read(crawl.PARSE_ERRORS).select("error"),
        [("no parser is registered as unknown",)],
    )
    assert segments.read(LINKS_DIR).isEmpty()


def test_fetch_with_parse_stores_content_and_deferred_links(
    spark, crawl_table, segments, responses
):
    crawl.inject(
        crawl_table, seeds(spark, "http://site.test/a\tparse_class=listed"), NOW_MS
    )
    crawl.generate(crawl_table, segments, Selection(NOW_MS))
    (segment_name,) = crawl.fetch_segments(
        segments, responses, NOW_MS, parse_at_once=True
    )
    content_df = segments.read(CONTENT_DIR).select(
        "segment", "content", "attrs.parse_class"
    )
    assert_rows_equal(content_df, [(segment_name, SITE_PAGES["a"].encode(), "listed")])
    assert_rows_equal(
        segments.read(LINKS_DIR).select("anchor", "status"),
        [("B", Status.LINKED), ("home", Status.LINKED)],
    )
    assert crawl.fetch_segments(segments, responses, NOW_MS) == []


def test_crawl_resumed_twice_matches_uninterrupted_crawl(
    spark, crawl_table, segments, responses, monkeypatch
):
    def resume_crawl(**options):
        reopened_table = SnapshotTable(spark, crawl_table.folder.path)
        return crawl.crawl_until_complete(
            reopened_table,
            segments,
            seeds(spark, "http://site.test"),
            responses,
            NOW_MS,
            **options,
        )

    assert resume_crawl(stop_after=1) == 1
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr("netloft.sources.folders.Manifest.commit")
        resume_crawl()
    assert segments.names(OUTCOMES_DIR) == ["round-000001", "round-000002"]
    assert resume_crawl() == 4

    crawl_table.refresh()
    final_df = (
        crawl_table.read()
        .select("url", "status", "retries")
        .join(crawl.get_crawl_history(segments), "url")
    )
    expected = {
        "": (2, 0, 0, 1),
        "a": (2, 0, 1, 2),
        "b": (2, 0, 2, 3),
        "missing": (3, 3, 1, 4),
    }
    assert_rows_equal(
        final_df,
        [(f"http://site.test/{path}", *state) for path, state in expected.items()],
    )
    # A closed entry is written only in the round that closes it. Page "a" appears twice because its round was rerun.
    assert read_closed_entry_history(crawl_table) == ["", "a", "a", "b", "missing"]


def test_crawl_table_is_never_broadcast(spark, responses, tmp_path, monkeypatch):
    plans = []
    original_advance = SnapshotTable.advance

    def capture_plan_and_advance(self, df, *args, **kwargs):
        plans.append(get_query_plan(df))
        original_advance(self, df, *args, **kwargs)

    monkeypatch.setattr(SnapshotTable, "advance", capture_plan_and_advance)
    seeds(spark, "http://site.test/b").write.parquet(
        str(tmp_path / "inject_lines.parquet")
    )
    responses.write.parquet(str(tmp_path / "http_responses.parquet"))
    final_df = whole_crawl(spark, str(tmp_path))
    assert_rows_equal(final_df, [("http://site.test/b", 2, 0, 0, 1)])
    assert ["Broadcast" in plan for plan in (*plans, get_query_plan(final_df))] == [
        False,
        False,
    ]


def test_audit_logs_are_appended_with_error_messages(spark, responses, tmp_path):
    crawl.append_audit_logs(responses, str(tmp_path))
    failed_fetch_df = table(
        spark,
        SCHEMAS["http_responses"],
        [{"response_id": 9, "url": "http://down.test/"}],
    )
    logs_df = crawl.append_audit_logs(failed_fetch_df, str(tmp_path))
    counts_df = (
        logs_df.selectExpr("kind", "error IS NOT NULL AS explained")
        .groupBy("kind", "explained")
        .count()
    )
    expected = [
        ("http_response", False, 3),
        ("parse_error", True, 3),
        ("http_error", True, 1),
    ]
    assert_rows_equal(counts_df, expected)
