"""Streaming pipeline that lands events and publishes reports, recomputing them when late events arrive."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, lit, nullif, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from netloft.functions.periods import Frequency
from netloft.operators.joins import prepare_lookup
from netloft.operators.metrics import Report
from netloft.plans.reports import ReportJob
from netloft.streaming.buckets import BucketSpec
from netloft.streaming.ingest import EventStore
from netloft.streaming.ledgers import HourLedger
from netloft.streaming.sinks import fan_out

_HOUR_FORMAT = "%Y-%m-%dT%H"
_LANDING_BUCKETS = BucketSpec(
    {"source": "%{s.n}", "hour": _HOUR_FORMAT, "host": "%{host}"}
)


class ReadyHourReports:
    """Lands events, publishes reports for a source's hour once it is ready, and recomputes them on late events.

    Hourly reports are computed from the landed files, days are rolled up from stored hours and months from stored
    days, so all three stay consistent. Reports can use each event's ``source``, ``host`` (null if empty),
    ``hour_start`` and ``body``, plus a ``reopened`` flag for its hour. Every step is idempotent, so a restart
    completes an interrupted batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        reports: Sequence[Report],
        frequencies: Sequence[Frequency] = (
            Frequency.HOURLY,
            Frequency.DAILY,
            Frequency.MONTHLY,
        ),
        format: str = "sequence",
        codec: str | None = None,
    ):
        self.root = root
        self.frequencies = frequencies
        self.landed = EventStore(root, _LANDING_BUCKETS, format, codec=codec).sink(
            spark
        )
        self.ledger = HourLedger(spark, f"{root}/hours")
        self.job = ReportJob(
            spark, f"{root}/reports", reports, time_column="hour_start"
        )

    def start(self, events: DataFrame, **trigger: Any) -> StreamingQuery:
        return fan_out(
            events,
            [self.landed, self.ledger, self],
            f"{self.root}/checkpoint",
            **trigger,
        )

    def add(self, events: DataFrame, batch: int) -> None:
        """Recompute the periods affected by a batch, which must already be landed and recorded by the tracker."""
        due_hours = {
            start
            for (start,) in self.ledger.due()
            .select(unix_seconds("hour_start"))
            .distinct()
            .collect()
        }
        hour_labels = [
            datetime.fromtimestamp(start, UTC).strftime(_HOUR_FORMAT)
            for start in sorted(due_hours)
        ]
        reopened_df = self.ledger.reopened.read().withColumn("reopened", lit(True))
        ready_df = (
            self.ledger.ready.read()
            .join(reopened_df, list(HourLedger.KEYS), "left")
            .fillna({"reopened": False})
        )
        ready_lookup_df = prepare_lookup(
            ready_df.withColumn("hour", date_format("hour_start", "yyyy-MM-dd'T'HH"))
        )
        ready_events_df = self.landed.read_bodies(hour=hour_labels).join(
            ready_lookup_df, ["source", "hour"]
        )
        self.job.redo(
            ready_events_df.withColumn("host", nullif("host", lit(""))),
            due_hours,
            self.frequencies,
        )
