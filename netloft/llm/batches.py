"""Handing rows to Python in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20

Columns = Mapping[str, Any]


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of at most ``size`` bytes of ``text`` plus one row. No text is cut."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(run_bounds((np.cumsum(lengths) - lengths) // size)):
            yield batch.slice(start, end - start)


def map_batches(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a step that yields columns by name. Columns that it leaves out are null."""
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in step(batches):
            if count := len(next(iter(columns.values()), ())):
                arrays = [
                    pa.array(columns.get(field.name, pa.nulls(count)), field.type)
                    for field in fields
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=fields)

    return rows.mapInArrow(typed, declared)


def map_text_batches(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``step`` to each of the ``text_slices``."""
    return map_batches(
        rows, lambda batches: map(step, slice_text_batches(batches)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    step: Callable[[pa.RecordBatch, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``step(batch, bounds)`` to sorted batches of whole groups; group ``i`` is ``bounds[i]:bounds[i + 1]``.

    Unlike ``applyInArrow``, many small groups share a call. The keys are integers, and groups must be bounded.
    """

    def bounds_of(batch: pa.RecordBatch) -> np.ndarray:
        return run_bounds(*(batch[key].to_numpy() for key in keys))

    def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        unfinished = None
        for batch in slice_text_batches(batches) if has_text else batches:
            batch = (
                batch if unfinished is None else pa.concat_batches([unfinished, batch])
            )
            bounds = bounds_of(batch)[:-1]
            if len(bounds) > 1:
                yield step(batch.slice(0, bounds[-1]), bounds)
            unfinished = batch.slice(bounds[-1])
        if unfinished is not None:
            yield step(unfinished, bounds_of(unfinished))

    has_text = "text" in rows.columns
    return map_batches(
        rows.repartition(*keys).sortWithinPartitions(*keys, *order),
        whole_groups,
        schema,
    )


def rows_to_columns(schema: str, rows: Iterable[tuple]) -> Columns:
    """Tuples turned into the columns of a flat schema."""
    return dict(zip((field.split()[0] for field in schema.split(",")), zip(*rows)))


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys starts, and then the number of rows."""
    starts = np.ones(len(keys[0]) + 1, bool)
    starts[1:-1] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(starts)


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs of these sizes."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for each pair, concatenated."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Join ordered spans that are at most ``gap`` apart: the start and end of each stretch."""
    bounds = run_bounds(
        np.cumsum(starts - np.roll(np.maximum.accumulate(ends), 1) > gap)
    )
    return starts[bounds[:-1]], np.maximum.reduceat(ends, bounds[:-1])
