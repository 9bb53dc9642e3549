"""Compare crawl queries that can't be expressed in SQL with a pure-Python reference implementation."""

from collections import Counter, defaultdict
from itertools import count

from netloft.queries import crawl
from tests.models.pages import attributes, latest
from tests.models.urls import normalize
from tests.odd_rows import NOW_MS
from tests.support import assert_rows_equal, collect_rows


def get_eligible_entries(sample) -> dict[str, dict]:
    return {
        url: row
        for url, row in latest(sample.rows("crawl_db"), "entry_id").items()
        if row["status"] not in (2, 3)
        and (row["selected_at"] is None or row["selected_at"] + 604_800_000 <= NOW_MS)
    }


def get_links_by_url(sample) -> dict[str, dict]:
    latest_responses = latest(sample.rows("http_responses"), "response_id")
    return {
        url: sample.pages[row["response_id"]].links
        for url, row in latest_responses.items()
        if row["code"] == 200
    }


def test_fetch_lists(spark, sample):
    rows = collect_rows(crawl.fetch_lists(spark, sample.folder))
    eligible = get_eligible_entries(sample)
    assert_rows_equal(
        [row[:3] for row in rows],
        [(url, row["status"], NOW_MS) for url, row in eligible.items()],
    )
    assert Counter(row[3] for row in rows) == Counter(
        i // 1000 + 1 for i in range(len(eligible))
    )
    positions_by_list = defaultdict(list)
    for _, _, _, segment, list_no, position in sorted(rows):
        positions_by_list[segment, list_no].append(position)
    assert all(
        positions == list(range(1, len(positions) + 1))
        for positions in positions_by_list.values()
    )
    for segment in {segment for segment, _ in positions_by_list}:
        sizes = [len(positions_by_list[segment, list_no]) for list_no in range(4)]
        assert max(sizes) - min(sizes) <= 1


def test_capped_fetch_lists(spark, sample):
    entry_types = [
        (url, attributes(row).get("type"))
        for url, row in get_eligible_entries(sample).items()
    ]
    expected = [
        (url, entry_type)
        for url, entry_type in entry_types
        if entry_type in ("news", "shop")
    ]
    rows = collect_rows(crawl.capped_fetch_lists(spark, sample.folder))
    assert_rows_equal([row[:2] for row in rows], expected)
    expected_segments = (
        i // 1000 + 1 if i < 10_000 else None for i in range(len(expected))
    )
    assert Counter(row[2] for row in rows) == Counter(expected_segments)


def test_fetch_with_parse(spark, sample):
    links_by_url = get_links_by_url(sample)
    expected = {}
    frontier = set(get_eligible_entries(sample))
    for hop in count():
        next_urls = set()
        for url in frontier:
            frames = {
                target
                for target, (tag, _) in links_by_url.get(url, {}).items()
                if tag in ("frame", "iframe")
            }
            expected[url] = (
                url,
                hop,
                33 if url in links_by_url else 34,
                len(links_by_url.get(url, {})) - len(frames),
            )
            next_urls |= frames
        if not (frontier := next_urls - set(expected)):
            break
    assert_rows_equal(crawl.fetch_with_parse(spark, sample.folder), expected.values())


def test_parsed_segments(spark, sample):
    expected = [
        (response_id, *row)
        for response_id, page in sample.pages.items()
        for row in page.parsed()
    ]
    assert_rows_equal(crawl.parsed_segments(spark, sample.folder), expected)


def test_segment_cycle(spark, sample):
    links_by_url = get_links_by_url(sample)
    existing = latest(
        [row | {"url": normalize(row["url"])} for row in sample.rows("crawl_db")],
        "entry_id",
    )
    crawl_db = {
        url: (row["status"], row["fetch_time"], row["retries"])
        for url, row in existing.items()
    }

    def precedence(row: dict) -> tuple:
        return row["url"] in links_by_url, row["retries"]

    for row in sorted(get_eligible_entries(sample).values(), key=precedence):
        url, retries = normalize(row["url"]), row["retries"] + 1
        fetched_state = 2, NOW_MS, existing[url]["retries"]
        crawl_db[url] = (
            fetched_state
            if row["url"] in links_by_url
            else (1 if retries < 3 else 3, NOW_MS, retries)
        )
        if attributes(row).get("parse_class") in ("links", "article"):
            for target in links_by_url.get(row["url"], ()):
                crawl_db.setdefault(normalize(target), (1, NOW_MS, 0))
    expected = [(url, *entry) for url, entry in crawl_db.items() if url is not None]
    assert_rows_equal(crawl.segment_cycle(spark, sample.folder), expected)


def test_whole_crawl(spark, sample):
    links_by_url = get_links_by_url(sample)
    seeds = {
        normalize(row["line"].split("\t")[0]) for row in sample.rows("inject_lines")
    } - {None}
    crawl_db = {
        url: {"status": 1, "retries": 0, "found": 0, "last": None} for url in seeds
    }
    for round_no in count(1):
        unfetched = [url for url, entry in crawl_db.items() if entry["status"] == 1]
        if not unfetched:
            break
        for url in unfetched:
            retries = crawl_db[url]["retries"] + (url not in links_by_url)
            crawl_db[url] |= {
                "status": 2 if url in links_by_url else 3 if retries == 3 else 1,
                "retries": retries,
                "last": round_no,
            }
            for target in links_by_url.get(url, ()):
                crawl_db.setdefault(
                    target, {"status": 1, "retries": 0, "found": round_no, "last": None}
                )
    assert_rows_equal(
        crawl.whole_crawl(spark, sample.folder),
        [(url, *entry.values()) for url, entry in crawl_db.items()],
    )
