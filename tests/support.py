"""Test helpers for comparing results and inspecting query plans and output files."""

from __future__ import annotations

import contextlib
import io
import math
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def table(spark: SparkSession, schema: str, rows: Iterable[tuple | dict]) -> DataFrame:
    """Create a small DataFrame from tuples or dicts. Columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def collect_rows(df: DataFrame) -> list[tuple]:
    columns = [
        column.to_pylist(maps_as_pydicts="strict") for column in df.toArrow().columns
    ]
    return list(zip(*columns))


def evaluate_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each input value and return the results."""
    input_df = table(spark, f"value {data_type}", [(value,) for value in inputs])
    return [
        result
        for (result,) in collect_rows(input_df.select(function(input_df["value"])))
    ]


def inject_failure(df: DataFrame, condition: str) -> DataFrame:
    """Return a DataFrame with the same rows that raises an error when evaluating a row matching ``condition``."""
    return df.repartition(4).where(
        f"assert_true(NOT ({condition}) OR rand() > 1, 'planned failure') IS NULL"
    )


def _normalize_rows(rows: Iterable[tuple]) -> list[tuple]:
    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(row: tuple) -> tuple:
        return repr(
            [value for value in row if not isinstance(value, float | dict)]
        ), repr(row)

    return sorted((tuple(map(strip_timezone, row)) for row in rows), key=sort_key)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match, including duplicates, ignoring order and floating-point rounding error."""

    def values_match(left: object, right: object) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return math.isclose(left, right, rel_tol=1e-9) if both_floats else left == right

    actual_rows = _normalize_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected_rows = _normalize_rows(expected)
    if len(actual_rows) == len(expected_rows) and all(
        len(a) == len(b) and all(map(values_match, a, b))
        for a, b in zip(actual_rows, expected_rows)
    ):
        return
    diff = Counter(repr(row)[:400] for row in actual_rows)
    diff.subtract(repr(row)[:400] for row in expected_rows)
    raise AssertionError(
        f"{len(actual_rows)} rows instead of {len(expected_rows)}\nunexpected: {list(+diff)[:4]}\nmissing: {list(-diff)[:4]}"
    )


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def list_data_files(directory: Path | str) -> list[Path]:
    """List files recursively, skipping hidden files and directories (names starting with ``.`` or ``_``)."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return sorted(
        path
        for path in files
        if not any(part[0] in "._" for part in path.relative_to(directory).parts)
    )
