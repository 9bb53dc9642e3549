"""Test field and dataset queries that have no SQL equivalent against Python reference implementations."""

import base64
import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_EVEN, Context, Decimal
from urllib.parse import quote_plus, unquote_plus

from netloft.queries import datasets, fields
from tests.models.urls import CONTROL_AND_SPACE_CHARS
from tests.support import assert_rows_equal, collect_rows, utc


def test_clean_request_fields(spark, sample):
    def parse_request_body(body: bytes) -> tuple:
        form = body.decode() if body.decode(errors="ignore").encode() == body else ""
        params = defaultdict(
            str,
            [pair.split("=", 1) for pair in reversed(form.split("&")) if "=" in pair],
        )
        query = re.sub(
            r"[\udc80-\udcff]+",
            "\N{REPLACEMENT CHARACTER}",
            unquote_plus(params["q"], errors="surrogateescape"),
        )
        query = "" if re.search("%(?![0-9A-Fa-f]{2})", params["q"]) else query
        is_blank = not query.strip(CONTROL_AND_SPACE_CHARS)
        encoded = "" if is_blank else quote_plus(query, safe="*").replace("~", "%7E")
        is_valid_page = (
            re.fullmatch("-?[0-9]+", params["page"])
            and -(2**31) <= int(params["page"]) < 2**31
        )
        prices = None, None
        if re.fullmatch(r"[0-9]+(\.[0-9]+)?", params["price"]):
            price = Decimal(params["price"]).quantize(
                Decimal("0.0001"), ROUND_HALF_EVEN, Context(prec=100)
            )
            prices = float(price), float(abs(price - 50))
        return (
            query,
            is_blank,
            encoded,
            int(params["page"]) if is_valid_page else 1,
            *prices,
        )

    requests = [
        row for row in sample.rows("log_events") if row["headers"].get("s.n") == "web"
    ]
    expected = [(row["event_id"], *parse_request_body(row["body"])) for row in requests]
    assert_rows_equal(fields.clean_request_fields(spark, sample.folder), expected)


def test_clean_text_fields(spark, sample):
    def build_name_variants(name: str | None) -> tuple:
        if name is None:
            return None, None, None
        minor_words = ("of", "for", "in", "at", "on", "as")
        words = [
            word if word in minor_words else word[0].upper() + word[1:]
            for word in name.lower().split(" ")
            if word
        ]
        entities = {
            "&": "&amp;",
            "<": "&lt;",
            ">": "&gt;",
            '"': "&quot;",
            "'": "&apos;",
        }
        stripped = re.sub(r"[/\\]", " ", re.sub("[.`\"']", "", name))
        return (
            " ".join(words) or name,
            stripped,
            name.translate(str.maketrans(entities)),
        )

    expected = [
        (
            row["feed_no"],
            *build_name_variants(row["businessname"]),
            None if row["zip"] is None else row["zip"].rjust(5),
            None if row["city"] is None else row["city"].encode().hex(),
        )
        for row in sample.rows("listings")
    ]
    assert_rows_equal(fields.clean_text_fields(spark, sample.folder), expected)


def test_listing_changes(spark, sample):
    listings = {
        row.pop("feed_no"): row
        for row in sample.rows("listings")
        if row["pid"] is not None
    }
    expected, last_feed_no_by_pid = [], {}
    for feed_no, row in sorted(listings.items()):
        previous = last_feed_no_by_pid.get(row["pid"])
        expected.append((feed_no, row["pid"], previous, row != listings.get(previous)))
        last_feed_no_by_pid[row["pid"]] = feed_no
    rows = collect_rows(fields.listing_changes(spark, sample.folder))
    assert_rows_equal(
        [
            (feed_no, pid, previous, changed)
            for feed_no, pid, _, previous, changed in rows
        ],
        expected,
    )
    pairs = {
        (signature, repr(listings[feed_no])) for feed_no, _, signature, _, _ in rows
    }
    assert (
        len(pairs)
        == len({signature for signature, _ in pairs})
        == len({content for _, content in pairs})
    )
    assert all(re.fullmatch("[0-9a-f]{32}", signature) for signature, _ in pairs)


def test_sorted_outcomes(spark, sample):
    rows = collect_rows(datasets.sorted_outcomes(spark, sample.folder))
    expected = [
        (row["outcome_id"], row["url"], row["fetch_time"])
        for row in sample.rows("fetch_outcomes")
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert len({(row[1], row[3]) for row in rows}) == len({row[1] for row in rows})
    sorted_rows = sorted(rows, key=lambda row: (row[1], -row[2], row[0]))
    for bucket in range(8):
        positions = [row[4] for row in sorted_rows if row[3] == bucket]
        assert positions and positions == list(range(1, len(positions) + 1))


def test_rolled_links(spark, sample):
    link_ids = defaultdict(list)
    for row in sample.rows("outlinks"):
        link_ids[row["segment"]].append(row["link_id"])
    rows = collect_rows(datasets.rolled_links(spark, sample.folder))
    assert_rows_equal(
        [row[:3] for row in rows],
        [(segment, len(ids), len(set(ids))) for segment, ids in link_ids.items()],
    )
    assert all(
        max_file_rows <= 1000 and num_files * max_file_rows >= count
        for _, count, _, num_files, max_file_rows in rows
    )


def test_json_export(spark, sample):
    def to_json(record: dict) -> str:
        non_null_fields = {
            name: value for name, value in record.items() if value is not None
        }
        return json.dumps(non_null_fields, separators=(",", ":"), ensure_ascii=False)

    expected = []
    for row in sample.rows("service_logs"):
        record = {name: row[name] for name in ("log_id", "uid", "ret")} | {
            "upload_waits": row["upload_waits"]
            and [wait for wait in row["upload_waits"] if wait is not None],
            "stat": row["stat"] and dict(sorted(row["stat"].items())),
            "caller": row["caller"] and json.loads(to_json(row["caller"])),
        }
        expected.append(("service_logs", row["log_id"], to_json(record)))
    for row in sample.rows("log_events"):
        headers = dict(sorted(row["headers"].items()))
        body = base64.b64encode(row["body"]).decode()
        expected.append(
            (
                "log_events",
                row["event_id"],
                to_json(
                    {"event_id": row["event_id"], "headers": headers, "body": body}
                ),
            )
        )
    assert_rows_equal(datasets.json_export(spark, sample.folder), expected)


def test_screened_links(spark, sample):
    known_urls = {row["url"] for row in sample.rows("crawl_db")}
    rows = collect_rows(datasets.screened_links(spark, sample.folder))
    assert_rows_equal(
        [row[:2] for row in rows],
        Counter(row["url"] for row in sample.rows("outlinks")).items(),
    )
    assert all(maybe_known is True for url, _, maybe_known in rows if url in known_urls)
    false_positive_flags = [
        maybe_known for url, _, maybe_known in rows if url not in known_urls
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5


def test_new_users(spark, sample):
    days_by_user = defaultdict(set)
    for row in sample.rows("service_logs"):
        if row["uid"] is not None and row["ts"] is not None:
            days_by_user[row["uid"]].add(row["ts"].date())
    active_counts = Counter(
        day
        for days in days_by_user.values()
        for day in days
        if day >= utc("2024-02-20").date()
    )
    exact_new_counts = Counter(min(days) for days in days_by_user.values())
    rows = collect_rows(datasets.new_users(spark, sample.folder))
    assert_rows_equal([row[:2] for row in rows], active_counts.items())
    assert all(
        0.98 * exact_new_counts[day] - 3 <= new_count <= exact_new_counts[day]
        for day, _, new_count in rows
    )
