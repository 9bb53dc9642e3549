"""User-defined reports that emit any number of key-value pairs for each nested record."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from netloft.operators.json_records import parse_json_object

# Maps a JSON record to an array of ``make_emission`` structs, or to null if the record fails for this report.
Emitter = Callable[[Column], Column]

_EMISSIONS_SCHEMA = "array<struct<dimension:string,value:bigint>>"


def make_emission(dimension: Column, value: Column) -> Column:
    return struct(
        dimension.cast("string").alias("dimension"), value.cast("bigint").alias("value")
    )


def python_emitter(
    emit_fn: Callable[[dict[str, Any]], Iterable[tuple[str | None, int]]],
) -> Emitter:
    """Wrap a Python function as an emitter, for logic that column expressions can't express.

    An exception fails only that record, not the job.
    """
    arrow_type = pa.list_(
        pa.struct([("dimension", pa.string()), ("value", pa.int64())])
    )

    def try_emit(json_str: str | None) -> pa.Scalar | None:
        try:
            return pa.scalar(list(emit_fn(json.loads(json_str))), arrow_type)
        except Exception:
            return None

    def emit_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(try_emit, batch.to_pylist()), arrow_type)

    return lambda record: arrow_udf(emit_batch, _EMISSIONS_SCHEMA)(to_json(record))


def emit_rows(events: DataFrame, emitters: Mapping[str, Emitter]) -> DataFrame:
    """Run all emitters in a single scan of the events' JSON bodies.

    Each emission becomes a row with ``report``, ``dimension``, ``value`` and the event's other columns, from which
    a ``Report`` can compute any metric. A record that fails produces a single row flagged ``failed`` instead.
    """
    failure_marker = array(lit(None)).cast(_EMISSIONS_SCHEMA)
    record = col("record")
    outputs = [
        struct(
            lit(name).alias("report"),
            coalesce(when(record.isNotNull(), emitter(record)), failure_marker).alias(
                "emissions"
            ),
        )
        for name, emitter in emitters.items()
    ]
    passthrough_cols = events.drop("body").columns
    return (
        parse_json_object(events)
        .select(*passthrough_cols, inline(array(*outputs)))
        .select(*passthrough_cols, "report", explode("emissions").alias("emitted"))
        .select(
            *passthrough_cols,
            "report",
            col("emitted").isNull().alias("failed"),
            "emitted.*",
        )
    )


def emit_metrics(events: DataFrame, emitters: Mapping[str, Emitter]) -> DataFrame:
    """Aggregate emissions into a count ``n`` and a sum ``total`` per ``report`` and ``dimension``.

    Failed records are counted in each report's ``failed`` row, which is present even when the count is 0.
    """
    emissions = emit_rows(events, emitters).withColumn("n", lit(1))
    default_failure_rows = events.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(emitters))).alias("report"),
        lit(True).alias("failed"),
        lit(0).alias("n"),
    )
    return (
        emissions.unionByName(default_failure_rows, allowMissingColumns=True)
        .groupBy("report", "failed", "dimension")
        .agg(F.sum("n").alias("n"), coalesce(F.sum("value"), lit(0)).alias("total"))
    )
