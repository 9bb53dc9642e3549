"""Pack documents into training sequences using Karmarkar-Karp multiway differencing.

Each task tokenizes and packs its documents in pools of a few megabytes. There is no shuffle, so documents that
were adjacent in a data mixture stay close together. Every piece starts as a partial partition with one non-empty
window (bin). The two most imbalanced partitions are merged repeatedly, pairing the fullest windows of one with the
emptiest of the other, which yields near-equal loads. If a window exceeds the capacity, the pool is repacked into
more windows.
"""

from __future__ import annotations

import heapq
import itertools
import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from netloft.llm.batches import (
    Columns,
    rows_to_columns,
    map_batches,
    slice_text_batches,
)
from netloft.llm.encoding import CachingEncoder
from netloft.llm.tables import select_texts

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
_SEQUENCES_PER_PARTITION = 1 << 32

Window = tuple[int, tuple[int, ...]]
Piece = tuple[int, int, int]


def partition_by_differencing(sizes: Sequence[int], num_windows: int) -> list[Window]:
    """Partition items into at most ``num_windows`` balanced windows of (load, item indices), sorted by load."""
    partitions = [
        (-size, index, [(size, (index,))]) for index, size in enumerate(sizes)
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, index, left), (_, _, right) = heapq.heappop(partitions), heapq.heappop(
            partitions
        )
        # Empty windows are implicit and pair with the other side's fullest, so only the lightest need combining.
        num_pairs = max(len(left) + len(right) - num_windows, 0)
        combined = [
            (a[0] + b[0], a[1] + b[1])
            for a, b in zip(left[:num_pairs], reversed(right[:num_pairs]))
        ]
        merged = sorted(
            left[num_pairs:] + right[num_pairs:] + combined, key=itemgetter(0)
        )
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(partitions, (min_load - merged[-1][0], index, merged))
    return partitions[0][2] if partitions else []


def fit_windows(
    sizes: Sequence[int], capacity: int, max_windows: float = math.inf
) -> list[Window] | None:
    """Pack items, adding windows until none overflows. Return None if that takes more than ``max_windows``."""
    num_windows = math.ceil(sum(sizes) / capacity)
    while num_windows <= max_windows:
        windows = partition_by_differencing(sizes, num_windows)
        overflow = sum(max(load - capacity, 0) for load, _ in windows)
        if not overflow:
            return windows
        num_windows += math.ceil(overflow / capacity) + num_windows // 400
    return None


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of at most ``capacity`` tokens, with ``end_id`` appended to each document.

    A long document fills whole sequences, and its remainder is halved repeatedly down to ``small_piece`` tokens,
    because differencing needs small items to balance the loads. Documents that fit in one sequence are not split,
    unless the pool would then exceed its minimum sequence count by more than the fraction ``tolerance``. In that
    case shorter documents are split too, and into smaller pieces.
    """

    end_id: int
    capacity: int = 2048
    small_piece: int = 64
    tolerance: float = 0.01
    pool_bytes: int = 4 << 20

    def sequences(self, lengths: Sequence[int]) -> list[list[Piece]]:
        """Pack documents of the given lengths and return each sequence's pieces as (document index, start, length)."""
        full_sequences = [
            [(doc_index, start, self.capacity)]
            for doc_index, length in enumerate(lengths)
            for start in range(0, length - self.capacity + 1, self.capacity)
        ]
        window_budget = math.ceil(
            sum(lengths) * (1 + self.tolerance) / self.capacity
        ) - len(full_sequences)
        split_threshold = self.capacity
        while True:
            pieces = [
                piece
                for document in enumerate(lengths)
                for piece in self._rest(*document, split_threshold)
            ]
            max_windows = window_budget if split_threshold > 8 else math.inf
            if (
                windows := fit_windows(
                    [length for _, _, length in pieces], self.capacity, max_windows
                )
            ) is not None:
                return full_sequences + [
                    [pieces[index] for index in sorted(indices)]
                    for _, indices in windows
                ]
            split_threshold //= 2

    def _rest(self, number: int, length: int, split_threshold: int) -> Iterator[Piece]:
        remaining = length % self.capacity
        small_piece_size = max(min(self.small_piece, split_threshold // 8), 1)
        while remaining:
            size = (
                remaining - remaining // 2
                if length > split_threshold and remaining > small_piece_size
                else remaining
            )
            yield number, length - remaining, size
            remaining -= size


def pack_documents(
    docs: DataFrame, tokenizer_file: str | Path, config: PackingConfig
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece. Every token belongs to exactly one piece.

    Each row has ``doc_id``, the piece's ``start`` and ``length`` within the document's ``doc_tokens`` tokens, its
    token ``ids`` as little-endian unsigned 32-bit integers, and its ``offset`` in sequence ``sequence_id``. Sequences
    have no gaps, and their ids are unique but not consecutive. The tokenizer file is read on the driver.

    A null or empty text produces only the end token. Texts are never truncated, and duplicate rows are packed
    separately. Ties between pieces of equal length are broken by row order. Empty input returns no rows.
    """
    # A broadcast value lives as long as its Python worker, so the encoder's cache is reused across tasks.
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        counter = itertools.count()
        for pool in slice_text_batches(batches, config.pool_bytes):
            token_ids, bounds = tokenizer_bc.value["encoder"].encode(pool["text"])
            token_ids = np.insert(token_ids, bounds[1:], config.end_id).astype(
                "<u4", copy=False
            )
            doc_offsets = (bounds + np.arange(len(bounds))).tolist()
            doc_ids = pool["doc_id"].to_pylist()
            lengths = np.diff(doc_offsets).tolist()
            rows = []
            for pieces in config.sequences(lengths):
                sequence_id = pool["partition"][
                    0
                ].as_py() * _SEQUENCES_PER_PARTITION + next(counter)
                offset = 0
                for doc_index, start, length in pieces:
                    token_bytes = token_ids[doc_offsets[doc_index] + start :][
                        :length
                    ].tobytes()
                    rows.append(
                        (
                            doc_ids[doc_index],
                            start,
                            length,
                            token_bytes,
                            lengths[doc_index],
                            sequence_id,
                            offset,
                        )
                    )
                    offset += length
            yield rows_to_columns(_PIECES_SCHEMA, rows)

    # Every pool wastes part of a sequence, so coalesce partitions that Spark estimates to be far smaller than a pool.
    estimated_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    texts = select_texts(docs).coalesce(
        min(8 * estimated_bytes // config.pool_bytes + 1, 2**31 - 1)
    )
    return map_batches(
        texts.withColumn("partition", spark_partition_id()),
        pack_partition,
        _PIECES_SCHEMA,
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``ids`` and the pieces' start ``offsets``.

    A sequence is padded to ``capacity``, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    token_ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(capacity)
        .cast("int")
    )
    padded = rpad(token_ids, padded_length * 4, lit(pad_id.to_bytes(4, "little")))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        padded.alias("ids"),
        col("parts.offset").alias("offsets"),
    )
