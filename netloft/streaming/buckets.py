"""Partition directory layout for stored log events."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col

from netloft.functions.text import folder_label
from netloft.functions.times import event_time, expand_template, floor_timestamp


@dataclass(frozen=True)
class BucketSpec:
    """Partition columns defined by templates over event headers and event time, such as ``%{host}`` or ``%Y-%m-%d``.

    If ``rounding`` is set, for example to ``("minute", 10)``, the event time is first rounded down to that interval.
    """

    levels: Mapping[str, str]
    zone: str = "UTC"
    rounding: tuple[str, int] | None = None

    def values(self) -> dict[str, Column]:
        headers = col("headers")
        time = event_time(headers, col("arrived_at"))
        if self.rounding:
            time = floor_timestamp(time, *self.rounding, self.zone)
        return {
            name: expand_template(template, time, self.zone, headers)
            for name, template in self.levels.items()
        }

    def folders(self) -> dict[str, Column]:
        return {name: folder_label(value) for name, value in self.values().items()}
