"""Strictly typed access to parsed JSON, and JSON serialization of records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    base64,
    forall,
    is_variant_null,
    isnotnull,
    lit,
    map_from_arrays,
    map_keys,
    replace,
    schema_of_variant,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    MapType,
    StringType,
    StructType,
)

from netloft.functions.evaluation import bind

# For each target type, the variant type names that can be read without coercion.
_ACCEPTED_JSON_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "float": "BIGINT|DECIMAL|DOUBLE",
    "double": "BIGINT|DECIMAL|DOUBLE",
}

_TIMESTAMP_MICROS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def json_field(value: Column, path: str) -> Column:
    """Return the JSON value at a dotted path, or null if it is missing."""
    return try_variant_get(value, f"$.{path}", "variant")


def json_members(value: Column) -> Column:
    """Return the members of a JSON object as a map, or null if the value is not an object."""
    return try_variant_get(value, "$", "map<string,variant>")


def is_json_null(value: Column) -> Column:
    """Check whether a value is SQL null or JSON null."""
    return value.isNull() | is_variant_null(value)


def json_as(value: Column, data_type: DataType) -> Column:
    """Read a JSON value as a scalar or an array of scalars without coercion. Return null on a type mismatch."""
    if isinstance(data_type, ArrayType):
        items = try_variant_get(value, "$", "array<variant>")
        typed_items = transform(
            items, lambda item: json_as(item, data_type.elementType)
        )
        return bind(
            typed_items, lambda elements: when(forall(elements, isnotnull), elements)
        )
    type_name = data_type.simpleString()
    if type_name not in _ACCEPTED_JSON_TYPES:
        raise ValueError(f"JSON has no values of type {type_name}")
    return when(
        schema_of_variant(value).rlike(f"^(?:{_ACCEPTED_JSON_TYPES[type_name]})"),
        try_variant_get(value, "$", type_name),
    )


def json_string(value: Column) -> Column:
    return json_as(value, StringType())


def json_int(value: Column) -> Column:
    return json_as(value, IntegerType())


def to_canonical_json(
    record: Column, schema: StructType, keep_nulls: bool = False
) -> Column:
    """Serialize a record as compact JSON, producing identical output for equal records.

    Map keys are sorted and binary values are base64-encoded. Null fields and array elements are omitted unless
    ``keep_nulls`` is set; null map values are always kept.
    """

    def normalize(value: Column, data_type: DataType) -> Column:
        match data_type:
            case BinaryType():
                return replace(base64(value), lit("\r\n"))
            case ArrayType(elementType=item_type):
                items = value if keep_nulls else array_compact(value)
                return transform(items, lambda item: normalize(item, item_type))
            case MapType(valueType=value_type):
                keys = sort_array(map_keys(value))
                return map_from_arrays(
                    keys, transform(keys, lambda key: normalize(value[key], value_type))
                )
            case StructType(fields=fields):
                members = (
                    normalize(value[field.name], field.dataType).alias(field.name)
                    for field in fields
                )
                return when(value.isNotNull(), struct(*members))
        return value

    options = {
        "ignoreNullFields": str(not keep_nulls).lower(),
        "timestampFormat": f"{_TIMESTAMP_MICROS_FORMAT}XXX",
        "timestampNTZFormat": _TIMESTAMP_MICROS_FORMAT,
    }
    return to_json(normalize(record, schema), options)
