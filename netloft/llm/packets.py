"""Shuffle large numbers of small integer rows with bounded disk usage.

Spark stores a row of a few small integers in several times its raw size, so the rows a task sends to one bucket are
batched into a compressed packet. If the shuffle would still exceed the input size, the work is split into passes,
each releasing its shuffle files before the next starts. In Python, rows are int64 arrays of shape (columns, rows).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from netloft.llm.batches import Columns, bounds_from_sizes, map_batches, run_bounds
from netloft.llm.words import mix64
from netloft.session import session_setting, settle

PACKET_SCHEMA = "bucket int, size int, data binary"

Buckets = Iterator[tuple[int, np.ndarray]]

_MAX_ROWS_IN_MEMORY = 1 << 19
_SMALLEST_PASS = 4 << 20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Return a bucket count high enough to keep all cores busy and fit each bucket in a task's memory."""
    return max(
        rows // _MAX_ROWS_IN_MEMORY + 1, 8 * spark.sparkContext.defaultParallelism
    )


def assign_buckets(keys: np.ndarray, count: int) -> np.ndarray:
    return (mix64(keys.astype(np.uint64)) % np.uint64(count)).astype(np.int64)


def pass_count(total: int, at_once: int) -> int:
    """Return the number of passes needed for ``total`` rows or words. A few million aren't worth splitting."""
    return max(-(-total // max(at_once, _SMALLEST_PASS)), 1)


def materialize_and_clean_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and have Spark delete their shuffle files immediately rather than on garbage collection."""
    with session_setting(rows.sparkSession, _SHUFFLE_CLEANUP, "true"):
        # The setting is captured when a DataFrame is created, so create a new one.
        return settle(rows.select("*"))


def run_in_passes(count: int, part: Callable[[int], DataFrame]) -> DataFrame:
    """Compute each part sequentially and union the results, so only one part's shuffle files are on disk at a time."""
    return reduce(
        lambda acc, df: acc.union(df),
        (materialize_and_clean_shuffle(part(index)) for index in range(count)),
    )


def coalesce_arrays(arrays: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays into larger ones, so that each packet holds more rows."""
    buffer, buffered_rows = [], 0
    for rows in arrays:
        buffer.append(rows)
        buffered_rows += rows.shape[1]
        if buffered_rows >= _MAX_ROWS_IN_MEMORY:
            rows = np.hstack(buffer)
            buffer = []
            buffered_rows = 0
            yield rows
    if buffered_rows:
        yield np.hstack(buffer)


def encode_packets(rows: np.ndarray, buckets: np.ndarray | int) -> Columns:
    """Encode ``rows`` as one packet per non-empty bucket.

    The packet data starts with a header holding the column count and a bitmask of which of each column's eight bytes
    are used. The compressed byte planes follow, each holding one used byte position for all rows.
    """
    if not rows.shape[1]:
        return {}
    buckets = np.broadcast_to(buckets, rows.shape[1])
    order = np.argsort(buckets.astype(np.min_scalar_type(buckets.max())), kind="stable")
    bounds = run_bounds(buckets[order])
    used_bytes = _as_byte_matrix(np.bitwise_or.reduce(rows, axis=1)) > 0
    planes = np.vstack(
        [
            _as_byte_matrix(column[order]).T[mask]
            for column, mask in zip(rows, used_bytes)
        ]
    )
    header = bytes([len(rows), *np.packbits(used_bytes)])
    compress = zstandard.ZstdCompressor(1).compress
    data = [
        header + compress(planes[:, start:end].tobytes())
        for start, end in pairwise(bounds.tolist())
    ]
    return {
        "bucket": buckets[order[bounds[:-1]]],
        "size": np.diff(bounds),
        "data": data,
    }


def unpack(batches: Iterable[pa.RecordBatch]) -> Buckets:
    """Decode packets and yield each bucket's id and rows. Packets for the same bucket must be consecutive."""
    column_names = ("bucket", "size", "data")
    packets = (
        packet
        for batch in batches
        for packet in zip(*(batch[name].to_pylist() for name in column_names))
    )
    for bucket, group in groupby(packets, itemgetter(0)):
        _, sizes, payloads = zip(*group)
        yield bucket, _decode_packets(
            payloads, bounds_from_sizes(np.array(sizes)).tolist()
        )


def compress_columns(columns: Columns) -> bytes:
    """Serialize columns of any type to one compressed blob, for rows that are stored together rather than bucketed."""
    batch = pa.record_batch(dict(columns))
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return zstandard.compress(sink.getvalue().to_pybytes())


def decompress_columns(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(zstandard.decompress(data)).read_next_batch()


def map_buckets(
    packets: DataFrame,
    func: Callable[[Buckets], Iterable[Columns]],
    schema: str = PACKET_SCHEMA,
) -> DataFrame:
    """Shuffle packets by bucket, and apply ``func`` to the complete buckets in each partition."""
    shuffled = packets.repartition("bucket").sortWithinPartitions("bucket")
    return map_batches(shuffled, lambda batches: func(unpack(batches)), schema)


def _as_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, 8)


def _decode_packets(payloads: tuple[bytes, ...], bounds: list[int]) -> np.ndarray:
    num_columns = payloads[0][0]
    decompress = zstandard.ZstdDecompressor().decompress
    masks = {data[1 : 1 + num_columns] for data in payloads}
    used_planes = {
        mask: np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8)))
        for mask in masks
    }
    planes = np.zeros((8 * num_columns, bounds[-1]), np.uint8)
    for data, (start, end) in zip(payloads, pairwise(bounds)):
        decompressed = np.frombuffer(decompress(data[1 + num_columns :]), np.uint8)
        planes[used_planes[data[1 : 1 + num_columns]], start:end] = (
            decompressed.reshape(-1, end - start)
        )
    rows = np.zeros((num_columns, bounds[-1]), np.int64)
    for plane in set().union(*used_planes.values()):
        _as_byte_matrix(rows[plane // 8])[:, plane % 8] = planes[plane]
    return rows
