"""Streaming aggregates of log events by time bucket, and tracking of ready and reopened hours.

No watermark is used: it would drop late events, and a skewed clock could advance it. Without a watermark a state
store could never evict anything, so no state store is used either. Instead, each batch writes partial aggregates
for the buckets it affects, and these are summed on read.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    length,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from netloft.functions.times import event_time, floor_timestamp
from netloft.session import run_in_parallel
from netloft.sources.batch_log import BatchLog
from netloft.streaming.sinks import fan_out

READY_DELAY = timedelta(minutes=10)

_VOLUME_SCHEMA = "events bigint, body_bytes bigint"
_HOUR_SCHEMA = "source string, hour_start timestamp, deadline timestamp"


def _volume_columns() -> list[Column]:
    return [lit(1).alias("events"), length("body").alias("body_bytes")]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


class BucketCounts:
    """Aggregates event counts and body bytes by ``unit`` and ``bucket_start``, with one bucket size per time unit."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_sizes: Mapping[str, int],
        time_zone: str = "UTC",
    ):
        self.path = path
        self.totals = BatchLog(
            spark,
            f"{path}/totals",
            f"unit string, bucket_start timestamp, {_VOLUME_SCHEMA}",
            self._summed,
        )
        self._buckets = [
            struct(
                lit(unit).alias("unit"),
                floor_timestamp(col("time"), unit, size, time_zone).alias(
                    "bucket_start"
                ),
            )
            for unit, size in bucket_sizes.items()
        ]

    def start(self, events: DataFrame, **trigger: Any) -> StreamingQuery:
        return fan_out(events, [self], f"{self.path}/checkpoint", **trigger)

    def add(self, events: DataFrame, batch: int) -> None:
        timestamped_df = events.withColumn(
            "time", event_time(col("headers"), col("arrived_at"))
        )
        self.totals.add(
            self._summed(
                timestamped_df.select(*_volume_columns(), inline(array(*self._buckets)))
            ),
            batch,
        )

    @staticmethod
    def _summed(df: DataFrame) -> DataFrame:
        return df.groupBy("unit", "bucket_start").agg(
            *_sum_columns("events", "body_bytes")
        )


class HourLedger:
    """Tracks each source's hours in three tables: ``totals``, ``ready`` markers and ``reopened`` markers.

    An hour's deadline is its end plus ``delay``. The hour is marked ready exactly once, when the latest arrival
    time across all sources passes the deadline. A late event is still counted and reopens its hour so that reports
    can be recomputed. Only arrival times are compared, so results do not depend on batch boundaries.
    """

    KEYS = ("source", "hour_start", "deadline")

    def __init__(self, spark: SparkSession, path: str, delay: timedelta = READY_DELAY):
        self.path = path
        self.delay = delay
        totals_schema = f"{_HOUR_SCHEMA}, {_VOLUME_SCHEMA}, late_events bigint, last_arrival timestamp"
        self.totals = BatchLog(spark, f"{path}/totals", totals_schema, self._summed)
        self.ready = BatchLog(
            spark, f"{path}/ready", f"{_HOUR_SCHEMA}, marked_in_batch bigint"
        )
        self.reopened = BatchLog(
            spark, f"{path}/reopened", _HOUR_SCHEMA, lambda df: df.distinct()
        )

    def start(self, events: DataFrame, **trigger: Any) -> StreamingQuery:
        return fan_out(events, [self], f"{self.path}/checkpoint", **trigger)

    def add(self, events: DataFrame, batch: int) -> None:
        headers = col("headers")
        arrival_time = col("arrived_at")
        deadline = col("deadline")
        bucketed_df = events.select(
            coalesce(headers["s.n"], lit("")).alias("source"),
            floor_timestamp(event_time(headers, arrival_time), "hour", 1).alias(
                "hour_start"
            ),
            arrival_time.alias("last_arrival"),
            *_volume_columns(),
        ).withColumn(
            "deadline", col("hour_start") + lit(timedelta(hours=1) + self.delay)
        )
        flagged_df = bucketed_df.withColumn(
            "late_events", (col("last_arrival") > deadline).cast("int")
        )
        self.totals.add(
            self._summed(flagged_df), batch, clock=unix_micros("last_arrival")
        )

        previous_clock, current_clock = (
            timestamp_micros(lit(micros).cast("bigint"))
            for micros in self.totals.maximum("clock")
        )
        updated_df = self.totals.latest()
        pending_df = self.totals.read().filter(deadline >= previous_clock)
        past_deadline_df = (
            updated_df.unionByName(pending_df)
            .filter(deadline < current_clock)
            .select(*self.KEYS)
            .distinct()
        )
        newly_ready_df = past_deadline_df.join(
            self.ready.read(), list(self.KEYS), "left_anti"
        )
        appends_by_log = {
            self.ready: newly_ready_df.withColumn(
                "marked_in_batch", lit(batch).cast("bigint")
            ),
            self.reopened: updated_df.filter("late_events > 0").select(*self.KEYS),
        }
        run_in_parallel(
            events.sparkSession,
            [partial(log.add, df, batch) for log, df in appends_by_log.items()],
        )

    def due(self) -> DataFrame:
        """Return the hours to report: those the latest batch marked ready, and ready hours it added events to."""
        updated_ready_df = self.totals.latest().join(
            self.ready.read(), list(self.KEYS), "left_semi"
        )
        return (
            updated_ready_df.select(*self.KEYS)
            .union(self.ready.latest().select(*self.KEYS))
            .distinct()
        )

    @classmethod
    def _summed(cls, df: DataFrame) -> DataFrame:
        last_arrival = F.max("last_arrival").alias("last_arrival")
        return df.groupBy(*cls.KEYS).agg(
            *_sum_columns("events", "body_bytes", "late_events"), last_arrival
        )
