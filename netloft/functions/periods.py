"""Report frequencies, time ranges and bucketing of timestamps into reporting periods."""

from __future__ import annotations

import calendar
from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from enum import StrEnum
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)

from netloft.functions.times import from_local_time, floor_timestamp, to_local_time

_EPOCH = date(1970, 1, 1)
_DAY_MICROS = 86_400_000_000


class Frequency(StrEnum):
    HOURLY = "Hourly"
    DAILY = "Daily"
    WEEKLY = "Weekly"
    MONTHLY = "Monthly"
    THIRTY_DAYS = "Thirtydays"

    @property
    def child(self) -> Frequency | None:
        """The finer frequency that rolls up into this one."""
        return {Frequency.HOURLY: None, Frequency.DAILY: Frequency.HOURLY}.get(
            self, Frequency.DAILY
        )


_DAYS_PER_PERIOD = {Frequency.DAILY: 1, Frequency.WEEKLY: 7, Frequency.THIRTY_DAYS: 30}


def parse_datetime(text: str, zone: str = "UTC") -> datetime:
    """Parse an ISO date or timestamp into a UTC datetime. Input without an offset is interpreted in ``zone``."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed if parsed.tzinfo else parsed.replace(tzinfo=ZoneInfo(zone))
    ).astimezone(UTC)


@dataclass(frozen=True)
class Span:
    """The half-open interval ``[start, end)``. A missing bound leaves that side unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def of(
        cls, start: str | None = None, end: str | None = None, zone: str = "UTC"
    ) -> Span:
        return cls(
            parse_datetime(start, zone) if start else None,
            parse_datetime(end, zone) if end else None,
        )

    def holds(self, timestamp: Column) -> Column:
        """Check whether a timestamp is in the range; false for null. The predicate is pushed down to file scans."""
        predicate = timestamp.isNotNull()
        if self.start:
            predicate &= timestamp >= self.start
        if self.end:
            predicate &= timestamp < self.end
        return predicate

    def __contains__(self, epoch_seconds: int) -> bool:
        at_or_after_start = (
            self.start is None or epoch_seconds >= self.start.timestamp()
        )
        return at_or_after_start and (
            self.end is None or epoch_seconds < self.end.timestamp()
        )


ALL_TIME = Span()
_SUPPORTED_TIME_RANGE = Span.of("0002-01-01", "9999-01-01")


@dataclass(frozen=True)
class Calendar:
    """Contiguous periods aligned to midnight on ``anchor`` in ``zone``, extending both before and after it."""

    anchor: date = _EPOCH
    zone: str = "UTC"

    def start_of(self, timestamp: Column, frequency: Frequency) -> Column:
        """Return the start of the period containing each timestamp."""
        if frequency is Frequency.HOURLY:
            return floor_timestamp(timestamp, "hour", 1, self.zone)
        local_time = to_local_time(timestamp, self.zone)
        if frequency is Frequency.MONTHLY:
            months = self._months_from_anchor(local_time)
            has_started = self._month_start(months) <= local_time
            return from_local_time(
                self._month_start(when(has_started, months).otherwise(months - 1)),
                self.zone,
            )
        micros = unix_micros(local_time)
        micros_since_anchor = micros - (self.anchor - _EPOCH).days * _DAY_MICROS
        offset_in_period = pmod(
            micros_since_anchor, lit(_DAYS_PER_PERIOD[frequency] * _DAY_MICROS)
        )
        return from_local_time(timestamp_micros(micros - offset_in_period), self.zone)

    def end_of(self, start: Column, frequency: Frequency) -> Column:
        """Return the exclusive end of the period that begins at each ``start``."""
        if frequency is Frequency.HOURLY:
            return timestamp_add("HOUR", lit(1), start)
        local_time = to_local_time(start, self.zone)
        if frequency is Frequency.MONTHLY:
            return from_local_time(
                self._month_start(self._months_from_anchor(local_time) + 1), self.zone
            )
        return from_local_time(
            date_add(local_time, _DAYS_PER_PERIOD[frequency]).cast("timestamp"),
            self.zone,
        )

    def period_at(self, timestamp: datetime, frequency: Frequency) -> Span:
        """Return the period containing a timestamp."""
        local_time = timestamp.astimezone(ZoneInfo(self.zone))
        if frequency is Frequency.HOURLY:
            start = local_time.replace(minute=0, second=0, microsecond=0).astimezone(
                UTC
            )
            return Span(start, start + timedelta(hours=1))
        if frequency is Frequency.MONTHLY:
            months = (
                (local_time.year - self.anchor.year) * 12
                + local_time.month
                - self.anchor.month
            )
            if _add_months(self.anchor, months) > local_time.date():
                months -= 1
            start_date = _add_months(self.anchor, months)
            end_date = _add_months(self.anchor, months + 1)
        else:
            start_date = local_time.date() - timedelta(
                (local_time.date() - self.anchor).days % _DAYS_PER_PERIOD[frequency]
            )
            end_date = start_date + timedelta(_DAYS_PER_PERIOD[frequency])
        return Span.of(start_date.isoformat(), end_date.isoformat(), self.zone)

    def widen(self, time_range: Span, frequency: Frequency) -> Span:
        """Expand a time range to the nearest enclosing period boundaries."""
        start = time_range.start and self.period_at(time_range.start, frequency).start
        end = (
            time_range.end
            and self.period_at(time_range.end - timedelta.resolution, frequency).end
        )
        return Span(start, end)

    def holding(self, timestamps: Collection[int], frequency: Frequency) -> set[int]:
        """Map timestamps to their period starts, both in epoch seconds, skipping any outside the supported range."""
        datetimes = (
            datetime.fromtimestamp(ts, UTC)
            for ts in timestamps
            if ts in _SUPPORTED_TIME_RANGE
        )
        return {
            int(self.period_at(dt, frequency).start.timestamp()) for dt in datetimes
        }

    def stretches(self, starts: Collection[int], frequency: Frequency) -> list[Span]:
        """Merge adjacent periods beginning at ``starts`` (epoch seconds) into contiguous ranges, longest first.

        Skips multi-day periods aligned to a different anchor, which may overlap this calendar's periods, and
        periods outside Python's datetime range, which come from extreme clock skew.
        """
        merged: list[Span] = []
        for start in sorted(
            start for start in starts if start in _SUPPORTED_TIME_RANGE
        ):
            period = self.period_at(datetime.fromtimestamp(start, UTC), frequency)
            if period.start.timestamp() == start:
                is_adjacent = merged and merged[-1].end == period.start
                merged.append(
                    Span(merged.pop().start, period.end) if is_adjacent else period
                )
            elif frequency.child is not Frequency.DAILY:
                raise ValueError(
                    f"a stored {frequency} period doesn't fit the zone {self.zone}"
                )
        return sorted(merged, key=lambda time_range: time_range.start - time_range.end)

    def _months_from_anchor(self, local_time: Column) -> Column:
        return (
            (F.year(local_time) - self.anchor.year) * 12
            + F.month(local_time)
            - self.anchor.month
        )

    def _month_start(self, months: Column) -> Column:
        return add_months(lit(self.anchor), months).cast("timestamp")


UTC_CALENDAR = Calendar()


def _add_months(base_date: date, months: int) -> date:
    year, month = divmod(base_date.year * 12 + base_date.month - 1 + months, 12)
    return date(
        year, month + 1, min(base_date.day, calendar.monthrange(year, month + 1)[1])
    )
