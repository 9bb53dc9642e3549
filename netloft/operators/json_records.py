"""Strict parsing, profiling and schema enforcement for loosely typed JSON records."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    from_json,
    get,
    lit,
    lower,
    map_entries,
    posexplode_outer,
    reverse,
    schema_of_variant,
    size,
    struct,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, StructField, StructType

from netloft.functions.evaluation import pushdown_barrier
from netloft.functions.json import is_json_null, json_as, json_members
from netloft.functions.text import matches, decode_utf8_strict
from netloft.operators.joins import prepare_lookup
from netloft.session import settle

# Metadata that marks a struct field as a union type: only the first member with data is kept.
UNION = {"union": True}


def parse_json_object(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``record``, the body parsed as a variant, or null unless it is exactly one JSON object in valid UTF-8.

    Spark's parser ignores trailing content after the first value. To detect it, the body is wrapped in an array
    with its own hash as a sentinel, which is parsed as the second element only if there is no trailing content.
    """
    text = decode_utf8_strict(col(body_col))
    sentinel = xxhash64(body_col)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )
    is_object = col(body_col).cast("string").rlike(r"\A\s*\{")
    is_single_value = try_variant_get("record", "$[1]", "bigint") == sentinel
    record = when(
        is_single_value & is_object, try_variant_get("record", "$[0]", "variant")
    )
    return df.withColumn("record", pushdown_barrier(wrapped)).withColumn(
        "record", pushdown_barrier(record)
    )


def profile_fields(
    df: DataFrame, partition_cols: Sequence[str], body_col: str = "body"
) -> DataFrame:
    """Count records (``n``) per partition, top-level ``field`` and ``value_type``, with the partition ``total``."""
    records = parse_json_object(df, body_col).filter(col("record").isNotNull())
    members = records.select(
        struct(*partition_cols).alias("partition"),
        body_col,
        posexplode_outer(json_members(col("record"))).alias("place", "field", "value"),
    ).withColumn("parsed_as", schema_of_variant("value"))
    counts = settle(
        members.groupBy(
            "partition", "field", _value_type(col(body_col)).alias("value_type")
        ).agg(
            count("*").alias("n"),
            count_if(coalesce("place", lit(0)) == 0).alias("records"),
        )
    )
    totals = prepare_lookup(
        counts.groupBy("partition").agg(F.sum("records").alias("total"))
    )
    field_counts = counts.filter(col("field").isNotNull())
    return field_counts.join(totals, "partition").select(
        "partition.*", "field", "value_type", "n", "total"
    )


def _value_type(body: Column) -> Column:
    variant_type = col("parsed_as")
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "BIGINT": "integer",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    # The parsed type doesn't distinguish 1.0 from a very large integer, so classify other numbers by their raw text.
    raw_entries = map_entries(from_json(body.cast("string"), "map<string,string>"))
    raw_value = try_element_at(
        F.filter(raw_entries, lambda entry: entry.key == col("field")), lit(-1)
    ).value
    return coalesce(
        *(
            when(variant_type.startswith(prefix), name)
            for prefix, name in type_names.items()
        ),
        when(variant_type.rlike(r"DECIMAL\(\d+,[1-9]"), "decimal"),
        when(matches(raw_value, "-?[0-9]+"), "integer").otherwise("decimal"),
    )


def conform_records(
    df: DataFrame, schema: StructType, body_col: str = "body"
) -> DataFrame:
    """Build a nested ``record`` from a JSON body whose keys are case-insensitive dotted paths.

    For duplicate paths the last value is used. Values are never coerced, and non-nullable fields are required.
    Invalid rows get a ``reason`` instead: the first of ``malformed``, ``unknown_path``, ``wrong_type`` and
    ``missing`` that applies.
    """
    leaf_types = dict(_iter_leaf_fields(schema))
    entries = reverse(
        map_entries(from_json(col(body_col).cast("string"), "map<string,variant>"))
    )
    parsed = (
        parse_json_object(df, body_col)
        .withColumn(
            "_entries", pushdown_barrier(when(col("record").isNotNull(), entries))
        )
        .withColumn("_paths", pushdown_barrier(transform("_entries.key", lower)))
    )

    def get_raw(path: str) -> Column:
        return get("_entries", (array_position("_paths", path) - 1).cast("int"))[
            "value"
        ]

    typed = struct(
        *(
            json_as(get_raw(path), data_type).alias(path)
            for path, data_type in leaf_types.items()
        )
    )
    values = {path: col("_values")[path] for path in leaf_types}
    result = _build_struct(schema, values, "")
    reason = (
        when(col("_entries").isNull(), "malformed")
        .when(size(array_except("_paths", lit(list(leaf_types)))) > 0, "unknown_path")
        .when(
            reduce(
                or_,
                (
                    values[path].isNull() & ~is_json_null(get_raw(path))
                    for path in leaf_types
                ),
            ),
            "wrong_type",
        )
        .when(result.incomplete, "missing")
    )
    validated = parsed.withColumn("_values", pushdown_barrier(typed)).withColumn(
        "reason", pushdown_barrier(reason)
    )
    return validated.select(
        *df.columns,
        "reason",
        when(col("reason").isNull(), result.value).alias("record"),
    )


def _iter_leaf_fields(
    schema: StructType, prefix: str = ""
) -> Iterator[tuple[str, DataType]]:
    for field in schema:
        path = prefix + field.name.lower()
        if isinstance(field.dataType, StructType):
            yield from _iter_leaf_fields(field.dataType, f"{path}.")
        else:
            yield path, field.dataType


class _FieldResult(NamedTuple):
    value: Column
    has_data: Column
    incomplete: Column


def _build_struct(
    schema: StructType,
    values: Mapping[str, Column],
    prefix: str,
    is_union: bool = False,
) -> _FieldResult:
    members = []
    has_data = lit(False)
    incomplete = lit(False)
    for field in schema:
        member = _build_field(field, values, prefix + field.name.lower())
        is_included = (
            member.has_data & ~has_data
            if is_union
            else member.has_data | lit(not field.nullable)
        )
        members.append(when(is_included, member.value).alias(field.name))
        incomplete |= is_included & member.incomplete
        has_data |= member.has_data
    return _FieldResult(
        struct(*members), has_data, incomplete | ~has_data if is_union else incomplete
    )


def _build_field(
    field: StructField, values: Mapping[str, Column], path: str
) -> _FieldResult:
    if isinstance(field.dataType, StructType):
        return _build_struct(
            field.dataType, values, f"{path}.", field.metadata.get("union", False)
        )
    return _FieldResult(values[path], values[path].isNotNull(), values[path].isNull())
