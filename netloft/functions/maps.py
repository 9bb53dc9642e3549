"""Helpers for string maps. A null map is treated as empty, and a null value as a missing key."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    concat_ws,
    create_map,
    element_at,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_zip_with,
    reverse,
    sort_array,
    struct,
    transform,
)

from netloft.functions.evaluation import bind


def string_map(**entries: str) -> Column:
    literals = (lit(part) for entry in entries.items() for part in entry)
    return create_map(*literals).cast("map<string,string>")


def drop_null_values(mapping: Column) -> Column:
    """Remove entries whose value is null."""
    return coalesce(
        map_filter(mapping, lambda _, value: value.isNotNull()), create_map()
    )


def merge_maps(base: Column, overrides: Column) -> Column:
    """Merge two maps, with ``overrides`` taking precedence on duplicate keys."""
    return map_zip_with(
        drop_null_values(base),
        drop_null_values(overrides),
        lambda _, old, new: coalesce(new, old),
    )


def map_from_arrays_keep_last(keys: Column, values: Column) -> Column:
    """Build a map from parallel arrays, keeping the last value for duplicate keys."""

    def build_map(reversed_arrays: Column) -> Column:
        distinct_keys = array_distinct(reversed_arrays["keys"])
        last_values = transform(
            distinct_keys,
            lambda key: element_at(
                reversed_arrays["values"],
                array_position(reversed_arrays["keys"], key).cast("int"),
            ),
        )
        return map_from_arrays(distinct_keys, last_values)

    return bind(
        struct(reverse(keys).alias("keys"), reverse(values).alias("values")), build_map
    )


def format_map(mapping: Column) -> Column:
    """Format a map as semicolon-separated ``key=value`` pairs, sorted by key."""
    entries = sort_array(map_entries(drop_null_values(mapping)))
    return array_join(
        transform(entries, lambda entry: concat_ws("=", entry.key, entry.value)), ";"
    )
