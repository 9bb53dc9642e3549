"""Parsing and aggregation of server logs, whose JSON body holds one of five record kinds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    lit,
    lower,
    map_entries,
    size,
    try_variant_get,
    when,
)

from netloft.functions.evaluation import pushdown_barrier
from netloft.functions.json import (
    is_json_null,
    json_field,
    json_int,
    json_members,
    json_string,
)
from netloft.operators.json_records import parse_json_object

# Fields for each record kind.
KIND_FIELDS = {
    "text": ("text",),
    "attrs": ("attrs",),
    "perf": ("key", "srvaddr", "proc", "opt", "perf"),
    "proc": ("key", "srvaddr", "proc", "opt", "error", "content"),
    "request": ("key", "srvaddr", "proc", "opt", "cliaddr", "error", "perf"),
}
REJECTED = "rejected"

# Defaults for missing fields. A type mismatch in any of these fields rejects the event.
_REQUIRED_FIELD_DEFAULTS = {"proc": "", "perf": 0, "error": 0}


def parse_server_logs(events: DataFrame) -> DataFrame:
    """Add ``kind``, ``comp``, ``layer`` and the fields of every kind; fields outside a row's kind are null.

    An event that fails validation gets the kind ``rejected`` and null in all other added columns.
    """
    branches = map_entries(json_members(json_field(col("record"), "log")))
    branch = when(size("_branches") == 1, get("_branches", 0))
    kind = branch["key"]
    payload = branch["value"]
    members = col("_members")

    def kind_has_field(field: str) -> Column:
        return kind.isin(
            [name for name, fields in KIND_FIELDS.items() if field in fields]
        )

    field_values = {
        "text": json_string(payload),
        "attrs": try_variant_get(payload, "$", "map<string,string>"),
        "opt": try_variant_get(members["opt"], "$", "map<string,string>"),
        **{
            name: json_string(members[name])
            for name in ("key", "srvaddr", "cliaddr", "proc", "content")
        },
        **{name: json_int(members[name]) for name in ("perf", "error")},
    }
    is_valid = when(kind == "text", field_values["text"].isNotNull()).otherwise(
        kind.isin(*KIND_FIELDS) & members.isNotNull()
    )
    for name, default in _REQUIRED_FIELD_DEFAULTS.items():
        field_values[name] = when(is_json_null(members[name]), default).otherwise(
            field_values[name]
        )
        is_valid &= ~kind_has_field(name) | field_values[name].isNotNull()
    is_accepted = col("kind") != REJECTED
    log_info = {
        name: json_string(json_field(col("record"), f"logInfo.{name}"))
        for name in ("comp", "layer")
    }
    return (
        parse_json_object(events)
        .withColumn("_branches", pushdown_barrier(branches))
        .withColumn("_members", pushdown_barrier(json_members(payload)))
        .withColumn("kind", pushdown_barrier(when(is_valid, kind).otherwise(REJECTED)))
        .select(
            *events.columns,
            "kind",
            *(when(is_accepted, value).alias(name) for name, value in log_info.items()),
            *(
                when(is_accepted & kind_has_field(name), value).alias(name)
                for name, value in field_values.items()
            ),
        )
    )


def aggregate_component_timings(
    server_logs: DataFrame, allowlists: DataFrame, list_names: Sequence[str]
) -> DataFrame:
    """Aggregate timings per named allowlist and component, split by whether component and layer are both listed.

    Events are pre-aggregated to one row per component and layer before the allowlists are joined.
    """
    timed_logs = server_logs.filter(col("kind").isin("perf", "request"))
    timings = (
        timed_logs.groupBy(lower("comp").alias("comp"), lower("layer").alias("layer"))
        .agg(
            count("*").alias("calls"),
            F.sum("perf").alias("total"),
            F.max("perf").alias("max_perf"),
        )
        .withColumn("filter_name", explode(lit(list(list_names))))
    )
    for kind in ("comp", "layer"):
        entries = allowlists.filter(col("kind") == kind).select(
            "filter_name", col("entry").alias(kind), lit(True).alias(f"{kind}_listed")
        )
        timings = timings.join(entries, ["filter_name", kind], "left")
    is_listed = col("comp_listed").isNotNull() & col("layer_listed").isNotNull()
    return timings.groupBy("filter_name", is_listed.alias("listed"), "comp").agg(
        F.sum("calls").alias("calls"),
        (F.sum("total") / F.sum("calls")).alias("avg_perf"),
        F.max("max_perf").alias("max_perf"),
    )
