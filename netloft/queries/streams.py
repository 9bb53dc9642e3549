"""Queries that run the streaming jobs over a replay of the stored logs, with a mid-stream stop and restart."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, length, lit, md5, to_date
from pyspark.sql.streaming import StreamingQuery

from netloft.operators.metrics import Active, Avg, Count, Max, Report
from netloft.operators.unions import union_all
from netloft.queries.reports import CALLS, MEASURED_WAIT, active_users
from netloft.queries.shared import TIMED_LOGS_SQL
from netloft.session import work_folder
from netloft.sources.tables import read_table
from netloft.streaming.buckets import BucketSpec
from netloft.streaming.ingest import EventStore, add_collector_headers
from netloft.streaming.ledgers import BucketCounts, HourLedger
from netloft.streaming.ready_reports import ReadyHourReports
from netloft.streaming.replay import StreamJob, replay
from netloft.streaming.reports import StreamingReport
from netloft.streaming.sinks import SequenceFileSink, TableSink, fan_out


def _replay_events(spark: SparkSession, sf_dir: str, *jobs: StreamJob) -> None:
    replay(
        read_table(spark, sf_dir, "log_events"),
        "arrived_at",
        work_folder(spark, "replay"),
        jobs,
    )


def _body_digest_columns() -> list[Column]:
    return [
        length("body").cast("bigint").alias("body_bytes"),
        md5("body").alias("body_md5"),
    ]


_TIMED_EVENTS_SQL = """events AS (
    SELECT *, coalesce(headers['s.n'], '') AS source, make_timestamp(epoch_us(arrived_at)) AS arrival,
           if(regexp_full_match(headers['timestamp'], '[0-9]{1,13}'),
              make_timestamp(headers['timestamp']::BIGINT * 1000), arrival) AS time,
           date_trunc('hour', time) AS hour_start, hour_start + INTERVAL 70 MINUTE AS deadline,
           octet_length(body) AS size
    FROM log_events
)"""


def ingested_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest events partitioned by source, version, hour and host, and return each event with its bucket."""
    store = EventStore(work_folder(spark, "events"))
    _replay_events(spark, sf_dir, store.start)
    stored_events = store.read(
        spark, "event_id bigint, bucket string, event_time timestamp, body binary"
    )
    return stored_events.select(
        "event_id", "bucket", "event_time", *_body_digest_columns()
    )


INGESTED_EVENTS_SQL = f"""
WITH {_TIMED_EVENTS_SQL}
SELECT event_id, concat(source, '/', headers['s.v'], strftime(time, '/%Y-%m-%d/%H/'), headers['host']) AS bucket,
       time AS event_time, size AS body_bytes, md5(body) AS body_md5
FROM events
"""


def stamped_sequence_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add collector timestamp and host headers, write the events as SequenceFiles and return the stored records."""
    base_dir = work_folder(spark, "sequence-files")
    bucket_spec = BucketSpec(
        {"source": "%{s.n}", "day": "%Y-%m-%d", "hour": "%H", "host": "%{host}"}
    )
    sink = SequenceFileSink(spark, f"{base_dir}/events", bucket_spec)

    def start_query(events: DataFrame, **trigger: Any) -> StreamingQuery:
        return fan_out(
            add_collector_headers(events, defaults={"s.n": "raw"}),
            [sink],
            f"{base_dir}/checkpoint",
            **trigger,
        )

    _replay_events(spark, sf_dir, start_query)
    return sink.read().select("bucket", "stamp", *_body_digest_columns())


STAMPED_SEQUENCE_FILES_SQL = f"""
WITH {_TIMED_EVENTS_SQL}
SELECT coalesce(headers['s.n'], 'raw') || strftime(arrival, '/%Y-%m-%d/%H/') || collector AS bucket,
       epoch_us(arrival) // 1000 AS stamp, size AS body_bytes, md5(body) AS body_md5
FROM events
"""


def fanned_out_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fan out one stream to a day-partitioned archive and a feed, and return daily totals for each sink."""
    base_dir = work_folder(spark, "fan-out")
    daily_spec = BucketSpec({"day": "%Y-%m-%d"})
    archive = TableSink(spark, f"{base_dir}/archive", daily_spec)
    feed = TableSink(spark, f"{base_dir}/feed")
    _replay_events(
        spark,
        sf_dir,
        partial(fan_out, sinks=[archive, feed], checkpoint=f"{base_dir}/checkpoint"),
    )
    schema = (
        "event_id bigint, arrived_at timestamp, headers map<string,string>, body binary"
    )
    events_by_sink = {
        "archive": archive.read(schema),
        "feed": feed.read(schema).withColumns(daily_spec.values()),
    }
    return (
        union_all(
            events.withColumn("sink", lit(name))
            for name, events in events_by_sink.items()
        )
        .groupBy("sink", to_date("day").alias("day"))
        .agg(
            count("*").alias("events"),
            count_distinct("event_id").alias("distinct_events"),
            F.sum(length("body")).alias("body_bytes"),
        )
    )


FANNED_OUT_EVENTS_SQL = f"""
WITH {_TIMED_EVENTS_SQL}
SELECT unnest(['archive', 'feed']) AS sink, time::DATE AS day, count(*) AS events,
       count(DISTINCT event_id) AS distinct_events, sum(size)::BIGINT AS body_bytes
FROM events GROUP BY day
"""


def time_buckets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return running event counts in 45-second, 7-minute and 5-hour buckets."""
    counts = BucketCounts(
        spark, work_folder(spark, "buckets"), {"second": 45, "minute": 7, "hour": 5}
    )
    _replay_events(spark, sf_dir, counts.start)
    return counts.totals.read()


TIME_BUCKETS_SQL = f"""
WITH {_TIMED_EVENTS_SQL}, placed AS (
    SELECT size, unnest(['second', 'minute', 'hour']) AS unit,
           unnest([date_trunc('minute', time) + to_seconds(second(time) // 45 * 45),
                   hour_start + to_minutes(minute(time) // 7 * 7),
                   time::DATE + to_hours(hour(time) // 5 * 5)]) AS bucket_start
    FROM events
)
SELECT unit, bucket_start, count(*) AS events, sum(size)::BIGINT AS body_bytes FROM placed GROUP BY ALL
"""


def ready_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hours marked ready for each source, with their on-time event counts."""
    tracker = HourLedger(spark, work_folder(spark, "hours"))
    _replay_events(spark, sf_dir, tracker.start)
    ready_df = tracker.ready.read().join(tracker.totals.read(), list(tracker.KEYS))
    return ready_df.selectExpr(*tracker.KEYS, "events - late_events AS on_time_events")


READY_HOURS_SQL = f"""
WITH {_TIMED_EVENTS_SQL}
SELECT source, hour_start, deadline, count(*) FILTER (arrival <= deadline) AS on_time_events
FROM events WHERE deadline < (SELECT max(arrival) FROM events) GROUP BY ALL
"""


def reopened_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition events by event-time hour and return the hours reopened by late events, with updated totals."""
    store = EventStore(
        work_folder(spark, "events"), BucketSpec({"hour": "%Y-%m-%dT%H"})
    )
    tracker = HourLedger(spark, work_folder(spark, "hours"))
    _replay_events(spark, sf_dir, store.start, tracker.start)
    reopened_df = tracker.reopened.read().join(
        tracker.totals.read(), list(tracker.KEYS)
    )
    return reopened_df.select(
        "source", "hour_start", "late_events", "last_arrival", "events", "body_bytes"
    )


REOPENED_HOURS_SQL = f"""
WITH {_TIMED_EVENTS_SQL}
SELECT source, hour_start, count(*) FILTER (arrival > deadline) AS late_events,
       max(arrival) FILTER (arrival > deadline) AS last_arrival, count(*) AS events, sum(size)::BIGINT AS body_bytes
FROM events GROUP BY ALL HAVING late_events > 0
"""


def ready_hour_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each source's published hourly, daily and monthly reports over ready hours, including all late events."""
    volume_metrics = [
        Count("events"),
        Avg("avg_bytes", "length(body)"),
        Active("active", "host", "events", (0, 10)),
    ]
    reopen_metrics = [
        Count("redone", where="reopened"),
        Active("reopened_hours", "hour_start", "redone"),
    ]
    traffic_report = Report("traffic", ["source"], volume_metrics + reopen_metrics)
    reports = ReadyHourReports(spark, work_folder(spark, "reports"), [traffic_report])
    _replay_events(spark, sf_dir, reports.start)
    published = {
        frequency: reports.job.published("traffic", frequency).read()
        for frequency in reports.frequencies
    }
    labelled_dfs = (
        df.select(lit(frequency.value).alias("frequency"), "*")
        for frequency, df in published.items()
    )
    return union_all(labelled_dfs).drop("redone")


READY_HOUR_REPORTS_SQL = f"""
WITH {_TIMED_EVENTS_SQL}, counted AS (
    SELECT source, hour_start, size, nullif(headers['host'], '') AS host, arrival > deadline AS late,
           unnest(['Hourly', 'Daily', 'Monthly']) AS frequency,
           unnest([hour_start, date_trunc('day', time), date_trunc('month', time)]) AS period_start
    FROM events WHERE deadline < (SELECT max(arrival) FROM events)
)
SELECT frequency, period_start, source, count(*) AS events, avg(size) AS avg_bytes, count(DISTINCT host) AS active,
       count(DISTINCT host) FILTER (sent > 10) AS active10, count(DISTINCT hour_start) FILTER (late) AS reopened_hours
FROM (SELECT *, count(*) OVER (PARTITION BY frequency, period_start, source, host) AS sent FROM counted) GROUP BY ALL
"""


def live_hourly_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate hourly calls, errors, wait times and exact active users per service over three micro-batches."""
    wait_metrics = [Max("max_wait", MEASURED_WAIT), Avg("avg_wait", MEASURED_WAIT)]
    report = Report(
        "services",
        ["sub"],
        [CALLS, Count("errors", where="ret <> 0"), *wait_metrics, active_users(1)],
    )
    streaming_report = StreamingReport(spark, work_folder(spark, "reports"), report)
    logs = read_table(spark, sf_dir, "service_logs").select(
        "received_at", "ts", "sub", "uid", "ret", "wait_ms"
    )
    replay(
        logs,
        "received_at",
        work_folder(spark, "replay"),
        [streaming_report.start],
        deliveries=3,
    )
    return streaming_report.published.read()


LIVE_HOURLY_REPORT_SQL = f"""
WITH {TIMED_LOGS_SQL}
SELECT hour AS period_start, sub, count(*) AS calls, count(*) FILTER (ret <> 0) AS errors,
       coalesce(max(wait), 0)::DOUBLE AS max_wait, coalesce(avg(wait), 0) AS avg_wait,
       count(DISTINCT uid) AS active, count(DISTINCT uid) FILTER (uses > 1) AS active1
FROM (SELECT *, count(*) OVER (PARTITION BY hour, sub, uid) AS uses FROM timed) GROUP BY hour, sub
"""
