"""Tests for streaming ingestion under failures, restarts, batch replays and out-of-order events."""

import gzip
from functools import partial

import pyarrow.parquet as pq
import pytest
from netloft.sources.tables import SCHEMAS
from netloft.streaming.buckets import BucketSpec
from netloft.streaming.ingest import EventStore, add_collector_headers
from netloft.streaming.ledgers import BucketCounts, HourLedger
from netloft.streaming.replay import run_until_caught_up
from netloft.streaming.sinks import SequenceFileSink, TableSink, fan_out
from tests.support import assert_rows_equal, list_data_files, table, utc

EVENTS_SCHEMA = SCHEMAS["log_events"]


def at(time_of_day: str):
    return utc(f"2024-03-01 {time_of_day}")


def make_event(number: int, event_time: str, arrived: str | None = None) -> tuple:
    headers = {"timestamp": str(int(at(event_time).timestamp() * 1000)), "s.n": "web"}
    return number, at(arrived or event_time), "c1", headers, b"body %d" % number


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends events to the input directory and returns a streaming DataFrame over it."""

    def append_events(*events):
        table(spark, EVENTS_SCHEMA, events).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/inbox"
        )
        return spark.readStream.schema(EVENTS_SCHEMA).parquet(f"{tmp_path}/inbox")

    return append_events


@pytest.mark.parametrize(
    ("file_format", "unpack"), [("text", bytes), ("text.gz", gzip.decompress)]
)
def test_text_files_roll_over_by_row_count_within_rounded_buckets(
    deliver, tmp_path, file_format, unpack
):
    store = EventStore(
        f"{tmp_path}/out",
        BucketSpec({"time": "%H%M"}, rounding=("minute", 10)),
        file_format,
        rows_per_file=2,
    )
    run_until_caught_up(
        deliver(
            make_event(1, "10:01"),
            make_event(2, "10:02"),
            make_event(3, "10:09"),
            make_event(4, "10:10"),
        ),
        store.start,
    )
    file_row_counts = [
        (file.parent.name, unpack(file.read_bytes()).count(b"body"))
        for file in list_data_files(tmp_path / "out/events")
    ]
    assert_rows_equal(
        file_row_counts, [("time=1000", 2), ("time=1000", 1), ("time=1010", 1)]
    )


def test_skewed_bucket_is_written_by_multiple_tasks(spark, tmp_path):
    columns = [
        "id AS event_id",
        "timestamp'2024-03-01' AS arrived_at",
        "binary(sha2(string(id), 512)) AS body",
    ]
    spark.range(50_000, numPartitions=8).selectExpr(*columns).write.parquet(
        f"{tmp_path}/inbox"
    )
    store = EventStore(f"{tmp_path}/out", bytes_per_file=1 << 20)
    run_until_caught_up(
        spark.readStream.schema(EVENTS_SCHEMA).parquet(f"{tmp_path}/inbox"), store.start
    )
    files = list_data_files(tmp_path / "out/events")
    assert len(files) > 1 and len({file.parent for file in files}) == 1


def test_replayed_batch_does_not_write_duplicates(spark, deliver, tmp_path):
    store = EventStore(f"{tmp_path}/out", format="avro")
    run_until_caught_up(deliver(make_event(1, "10:00")), store.start)
    for commit_file in (tmp_path / "out/checkpoint/commits").iterdir():
        commit_file.unlink()
    run_until_caught_up(deliver(make_event(2, "09:00", arrived="12:00")), store.start)
    assert_rows_equal(
        store.read(spark, "event_id bigint").select("event_id", "hour"),
        [(1, "10"), (2, "09")],
    )


def test_fan_out_recovers_from_failure_between_sink_writes(
    spark, deliver, tmp_path, monkeypatch
):
    archive_sink = TableSink(spark, f"{tmp_path}/archive", BucketSpec({"day": "%d"}))
    feed_sink = TableSink(spark, f"{tmp_path}/feed")
    start_fan_out = partial(
        fan_out, sinks=[archive_sink, feed_sink], checkpoint=f"{tmp_path}/checkpoint"
    )
    with monkeypatch.context() as patch, pytest.raises(Exception, match="not callable"):
        patch.setattr(feed_sink.folder, "reveal", None)
        run_until_caught_up(deliver(make_event(1, "10:00")), start_fan_out)
    assert archive_sink.read(EVENTS_SCHEMA).count() == 1 and not list_data_files(
        feed_sink.folder.path
    )
    run_until_caught_up(deliver(make_event(2, "11:00")), start_fan_out)
    for sink in (archive_sink, feed_sink):
        assert_rows_equal(sink.read(EVENTS_SCHEMA).select("event_id"), [(1,), (2,)])


def test_sequence_file_sink_splits_skewed_bucket_and_is_idempotent(spark, tmp_path):
    sink = SequenceFileSink(
        spark, str(tmp_path), BucketSpec({"host": "%{host}"}), bytes_per_file=1000
    )
    events_df = add_collector_headers(
        table(
            spark, EVENTS_SCHEMA, [make_event(number, "10:00") for number in range(100)]
        )
    )
    for _ in range(2):
        sink.add(events_df, batch=0)
    assert [file.name for file in list_data_files(tmp_path / "c1")] == [
        f"events-0-{part}.seq" for part in range(3)
    ]
    assert_rows_equal(
        sink.read().select("bucket", "body"),
        [("c1", b"body %d" % number) for number in range(100)],
    )


@pytest.mark.parametrize(
    ("codec", "written"), [(None, b"DefaultCodec"), ("bzip2", b"BZip2Codec")]
)
def test_sequence_files_are_block_compressed_and_preserve_source_names(
    spark, deliver, tmp_path, codec, written
):
    sources = ["", "a/b", "源" * 23, "源" * 300]
    store = EventStore(
        f"{tmp_path}/o u%t", BucketSpec({"source": "%{s.n}"}), "sequence", codec=codec
    )
    run_until_caught_up(
        deliver(
            *(
                (n, at("10:00"), "c1", {"s.n": source}, b"x")
                for n, source in enumerate(sources)
            )
        ),
        store.start,
    )
    assert_rows_equal(
        store.read(spark, EVENTS_SCHEMA),
        [(source, at("10:00"), b"x") for source in sources],
    )
    for file in list_data_files(f"{store.path}/events"):
        assert written in file.read_bytes().partition(b"Writable\1\1")[2]


def test_batch_writes_only_affected_buckets(spark, tmp_path):
    counts = BucketCounts(spark, str(tmp_path), {"hour": 1})
    counts.add(
        table(
            spark,
            EVENTS_SCHEMA,
            [make_event(hour, f"{hour}:00") for hour in range(10, 20)],
        ),
        batch=0,
    )
    files_before = set(list_data_files(tmp_path))
    for _ in range(2):
        counts.add(table(spark, EVENTS_SCHEMA, [make_event(99, "10:30")]), batch=1)
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in set(list_data_files(tmp_path)) - files_before
        )
        == 1
    )
    counts.totals.compact()
    assert_rows_equal(counts.totals.read().select("events"), [(2,), *[(1,)] * 9])


def test_hour_is_marked_ready_after_deadline_and_reopened_by_late_event(
    spark, deliver, tmp_path
):
    def process_events(*events):
        tracker = HourLedger(spark, f"{tmp_path}/ledger")
        run_until_caught_up(deliver(*events), tracker.start)
        reopened_df = tracker.reopened.read().join(
            tracker.totals.read(), list(tracker.KEYS)
        )
        return tracker.ready.read().select("hour_start", "marked_in_batch"), reopened_df

    ready_df, reopened_df = process_events(
        make_event(1, "10:05"), make_event(2, "23:00", arrived="11:10")
    )
    assert ready_df.isEmpty() and reopened_df.isEmpty()
    ready_df, reopened_df = process_events(make_event(3, "11:11"))
    assert_rows_equal(ready_df, [(at("10:00"), 1)])
    ready_df, reopened_df = process_events(
        make_event(4, "10:30", arrived="11:12"), make_event(5, "10:31")
    )
    assert_rows_equal(ready_df, [(at("10:00"), 1)])
    assert_rows_equal(
        reopened_df.select("hour_start", "events", "late_events"), [(at("10:00"), 3, 1)]
    )
