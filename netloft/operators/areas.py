"""Build the IP range and area tables from the range file, and use them to geolocate addresses."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    from_json,
    get,
    greatest,
    lead,
    least,
    lit,
    max_by,
    sequence,
    shiftright,
    split,
    when,
)

from netloft.functions.addresses import area_hierarchy, canonical_area_id, ip_to_long
from netloft.functions.evaluation import pushdown_barrier
from netloft.operators.joins import prepare_resource
from netloft.operators.metrics import Report
from netloft.operators.ordering import latest_per_key
from netloft.operators.reports import merge_state
from netloft.session import settle

AREA_NAMES = ("country", "province", "city", "isp")

# Fallback area for addresses that can't be geolocated, and the name used at all four levels.
DEFAULT_AREA_ID = "8690-0-0-0"
DEFAULT_AREA_NAME = "UNKNOW"

_VALID_LINE_PATTERN = (
    r"\A(?:[0-9]{1,10} ){2}(?:[^ ]* ){4}[0-9]{1,4}(?: [0-9]{1,4}){3}(?: |\z)"
)
_ADDRESS_SPACE_SIZE = 1 << 32


def parse_range_lines(lines: DataFrame) -> DataFrame:
    """Parse the valid lines: two numeric addresses, four names and four codes, separated by single spaces."""
    fields = split("line", " ")
    return lines.filter(col("line").rlike(_VALID_LINE_PATTERN)).select(
        "line_no",
        *(
            get(fields, index).try_cast("bigint").alias(name)
            for index, name in enumerate(("start_ip", "end_ip"))
        ),
        canonical_area_id(array_join(F.slice(fields, 7, 4), "-")).alias("area_id"),
        *(
            get(fields, index).alias(name)
            for index, name in enumerate(AREA_NAMES, start=2)
        ),
    )


def rejected_range_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~col("line").rlike(_VALID_LINE_PATTERN))


def build_range_table(parsed: DataFrame) -> DataFrame:
    """Map each IP range to its area, keeping the last line for duplicate ranges."""
    ranges = parsed.select("start_ip", "end_ip", "area_id", "line_no")
    return latest_per_key(ranges, ["start_ip", "end_ip"], ["line_no"]).drop("line_no")


def build_area_table(parsed: DataFrame) -> DataFrame:
    """Map each area to its names, keeping the last line for duplicate areas."""
    return latest_per_key(
        parsed.select("area_id", *AREA_NAMES, "line_no"), ["area_id"], ["line_no"]
    ).drop("line_no")


def find_name_conflicts(parsed: DataFrame) -> DataFrame:
    """Return all name variants of areas with conflicting names; ``wins`` flags the one that takes precedence."""
    variants = parsed.groupBy("area_id", *AREA_NAMES).agg(
        F.count("*").alias("n_lines"), F.max("line_no").alias("last_line_no")
    )
    areas = variants.groupBy("area_id").agg(
        F.count("*").alias("spellings"), F.max("last_line_no").alias("winner")
    )
    return variants.join(
        prepare_resource(areas.filter("spellings > 1")), "area_id"
    ).select(*variants.columns, (col("last_line_no") == col("winner")).alias("wins"))


def with_area_names(df: DataFrame, areas: DataFrame) -> DataFrame:
    """Add the four name columns for each row's ``area_id``; null for an unknown area other than the default."""
    fallback = when(col("area_id") == DEFAULT_AREA_ID, DEFAULT_AREA_NAME)
    joined = df.join(prepare_resource(areas), "area_id", "left")
    return joined.select(
        *df.columns, *(coalesce(name, fallback).alias(name) for name in AREA_NAMES)
    )


def with_area_id_by_names(df: DataFrame, parsed: DataFrame, column: str) -> DataFrame:
    """Add ``column`` with the area id from the last range file line that matches each row's four names."""
    area_ids = parsed.groupBy(*AREA_NAMES).agg(
        max_by("area_id", "line_no").alias(column)
    )
    is_default = array(*AREA_NAMES) == array_repeat(
        lit(DEFAULT_AREA_NAME), len(AREA_NAMES)
    )
    joined = df.join(prepare_resource(area_ids), list(AREA_NAMES), "left")
    return joined.select(
        *df.columns, coalesce(column, when(is_default, DEFAULT_AREA_ID)).alias(column)
    )


def geolocate_addresses(
    df: DataFrame,
    address: Column,
    ranges: DataFrame,
    areas: DataFrame,
    strict: bool = False,
) -> DataFrame:
    """Add ``ip``, ``area_id``, the area names and ``in_range`` for a dotted-decimal address.

    An address matches the range with the greatest start at or below it, with ties going to the narrowest range.
    It may lie past that range's end, unless ``strict`` is set. Unmatched addresses get the default area.

    Ranges are converted to disjoint intervals and exploded into about as many bins as there are ranges. This turns
    the range join into an equi-join on the bin against at most two rows per range, without shuffling the logs.
    """
    valid_ranges = ranges.filter(col("start_ip") < _ADDRESS_SPACE_SIZE).join(
        areas, "area_id", "left"
    )
    range_starts = settle(latest_per_key(valid_ranges, ["start_ip"], [-col("end_ip")]))
    blocks = _build_block_index(range_starts)

    def get_bin(ip: Column) -> Column:
        """Estimate the number of ranges that start below ``ip``; monotonically non-decreasing in ``ip``."""
        block = blocks[_ip_block(ip)]
        offset = greatest(least(ip, block["last"]), block["first"]) - block["first"]
        return block["earlier"] + floor(offset * block["density"])

    start = col("start_ip")
    block_window = Window.partitionBy(_ip_block(start)).orderBy(start)
    next_start = coalesce(
        lead(start).over(block_window), blocks[_ip_block(start)]["following"]
    )
    bins = explode(sequence(get_bin(start), get_bin(col("next_start") - 1)))
    intervals = prepare_resource(
        range_starts.withColumn("next_start", next_start).withColumn("bin", bins)
    )

    ip = col("ip")
    in_interval = (
        (get_bin(ip) == col("bin")) & (ip >= col("start_ip")) & (ip < col("next_start"))
    )
    in_range = ip <= col("end_ip")
    with_ip = df.withColumn("ip", pushdown_barrier(ip_to_long(address)))
    return with_ip.join(
        intervals, in_interval & in_range if strict else in_interval, "left"
    ).select(
        *with_ip.columns,
        coalesce("area_id", lit(DEFAULT_AREA_ID)).alias("area_id"),
        *(coalesce(name, lit(DEFAULT_AREA_NAME)).alias(name) for name in AREA_NAMES),
        coalesce(in_range, lit(False)).alias("in_range"),
    )


def _ip_block(ip: Column) -> Column:
    return shiftright(ip, 24)


def _build_block_index(range_starts: DataFrame) -> Column:
    """Build a literal array describing the distribution of range starts in and around each of the 256 /8 blocks."""
    start = col("start_ip")
    extents = (
        range_starts.groupBy(_ip_block(start))
        .agg(F.min(start), F.max(start), F.count("*"))
        .collect()
    )
    by_block = {block_id: extent for block_id, *extent in extents}
    blocks, earlier = [], 0
    for block_id in range(256):
        first, last, count = by_block.get(block_id, (0, 0, 0))
        following = min(
            (extent[0] for other, extent in by_block.items() if other > block_id),
            default=_ADDRESS_SPACE_SIZE,
        )
        density = count / (last - first + 1)
        blocks.append(
            {
                "first": first,
                "last": last,
                "density": density,
                "earlier": earlier,
                "following": following,
            }
        )
        earlier += count
    schema = "array<struct<first:bigint,last:bigint,density:double,earlier:bigint,following:bigint>>"
    return from_json(lit(json.dumps(blocks)), schema)


def roll_up_areas(state: DataFrame, report: Report) -> DataFrame:
    """Roll up report state keyed by ``area_id`` so each area also counts toward its province and country."""
    return merge_state(
        state.withColumn("area_id", explode(area_hierarchy(col("area_id")))), report
    )
