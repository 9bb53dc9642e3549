"""Reports with exact active counts, updated incrementally from a log stream."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from netloft.functions.periods import UTC_CALENDAR, Calendar, Frequency
from netloft.operators.metrics import Report
from netloft.operators.reports import finish, merge_state, report_state, with_period
from netloft.session import materialize_with_metrics
from netloft.sources.periods import PeriodTable


class StreamingReport:
    """Merges each micro-batch into the stored hourly state and republishes the affected hours.

    Per-user state is kept in files rather than in the state store, so no watermark is needed to bound it and late
    rows are always counted. The cost of a batch scales with the state size of the affected hours, so use a trigger
    interval of several minutes rather than seconds. The state layout matches that of a ``ReportJob`` with the same
    root, which can roll it up to longer periods.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        report: Report,
        time_column: str = "ts",
        calendar: Calendar = UTC_CALENDAR,
    ):
        self.root = root
        self.report = report
        self.time_column = time_column
        self.calendar = calendar
        self.state = PeriodTable(
            spark, f"{root}/state/{Frequency.HOURLY}/{report.name}", daily_folders=True
        )
        self._days = PeriodTable(spark, f"{root}/state/{Frequency.DAILY}/{report.name}")
        self.published = PeriodTable(
            spark, f"{root}/live/{report.name}", daily_folders=True
        )

    def start(self, logs: DataFrame, **trigger: Any) -> StreamingQuery:
        checkpoint = f"{self.root}/checkpoints/{self.report.name}"
        return (
            logs.writeStream.foreachBatch(self.add_batch)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )

    def add_batch(self, logs: DataFrame, batch_id: int) -> None:
        """Process a micro-batch. The state records the batch ID, so a replayed batch is not double-counted."""
        bucketed_df = with_period(
            logs, self.time_column, Frequency.HOURLY, self.calendar
        )
        period_starts = collect_set(unix_seconds("period_start"))
        state_df, metrics = materialize_with_metrics(
            report_state(bucketed_df, self.report), touched=period_starts
        )
        affected_hours = set(metrics["touched"])
        if batch_id > self.state.last_batch():
            if self.state.exists:
                state_df = merge_state(
                    state_df.unionByName(self.state.read(only=affected_hours)),
                    self.report,
                )
            self._days.withdraw(self.calendar.holding(affected_hours, Frequency.DAILY))
            self.state.write(state_df, replace=True, batch=batch_id)
        self.published.write(
            finish(self.state.read(only=affected_hours), self.report), replace=True
        )
