"""Disambiguation of overlapping tokens. This is the only sequential tokenization step, so it runs in Python."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import pyarrow as pa

Span = tuple[int, int]


class _SegmentationStats(NamedTuple):
    """Statistics for scoring a token sequence. ``lateness`` is the sum of each token's ordinal times its length."""

    tokens: int = 0
    covered: int = 0
    product: int = 1
    lateness: int = 0

    @classmethod
    def of(cls, start: int, end: int) -> _SegmentationStats:
        return cls(1, end - start, end - start, end - start)

    def then(self, suffix: _SegmentationStats) -> _SegmentationStats:
        lateness = self.lateness + suffix.lateness + self.tokens * suffix.covered
        return _SegmentationStats(
            self.tokens + suffix.tokens,
            self.covered + suffix.covered,
            self.product * suffix.product,
            lateness,
        )

    def without_last(self, start: int, end: int) -> _SegmentationStats:
        size = end - start
        return _SegmentationStats(
            self.tokens - 1,
            self.covered - size,
            self.product // size,
            self.lateness - self.tokens * size,
        )


def find_best_segmentation(spans: Sequence[Span]) -> list[Span]:
    """Select the best non-overlapping subset of ``(start, end)`` spans, given sorted by start, then longest first.

    The candidates are the greedy left-to-right segmentation, plus one for each span it skips, in reverse order.
    Each retains as much of the previous candidate as possible. The best covers the most characters with the fewest
    tokens; further ties are broken by widest extent, latest end, most even token lengths, then long tokens last.

    Every candidate is a head of retained spans and a greedy tail. Both track running statistics, so a candidate is
    scored without traversing it. This avoids quadratic time on the thousands of spans in a long hex string.
    """
    starts = [start for start, _ in spans]
    next_indices = [bisect_left(starts, end) for _, end in spans]
    tails = {len(spans): (_SegmentationStats(), 0)}
    for index in reversed(range(len(spans))):
        suffix_stats, last_end = tails[next_indices[index]]
        tails[index] = _SegmentationStats.of(*spans[index]).then(suffix_stats), max(
            last_end, spans[index][1]
        )

    def iter_greedy_indices(index: int) -> Iterator[int]:
        while index < len(spans):
            yield index
            index = next_indices[index]

    def iter_candidates() -> Iterator[tuple[deque[Span], _SegmentationStats, int]]:
        *head_indices, tail_index = iter_greedy_indices(0)
        head = deque(spans[index] for index in head_indices)
        head_stats = tails[0][0].without_last(*spans[tail_index])
        yield head, head_stats, tail_index
        for index in sorted(
            set(range(len(spans))) - {*head_indices, tail_index}, reverse=True
        ):
            start, end = spans[index]
            if end <= (head[0] if head else spans[tail_index])[0]:
                head.appendleft((start, end))
                head_stats = _SegmentationStats.of(start, end).then(head_stats)
            else:
                while head and head[-1][1] > start:
                    head_stats = head_stats.without_last(*head.pop())
                tail_index = index
            yield head, head_stats, tail_index

    def score_candidate(
        head: deque[Span], head_stats: _SegmentationStats, tail_index: int
    ) -> tuple[int, ...]:
        stats = head_stats.then(tails[tail_index][0])
        end = tails[tail_index][1]
        start = (head[0] if head else spans[tail_index])[0]
        return (
            stats.covered,
            -stats.tokens,
            end - start,
            end,
            stats.product,
            stats.lateness,
        )

    best_index, _ = max(
        enumerate(iter_candidates()), key=lambda item: score_candidate(*item[1])
    )
    head, _, tail_index = next(islice(iter_candidates(), best_index, None))
    return [*head, *(spans[index] for index in iter_greedy_indices(tail_index))]


def choose_in_clusters(shapes: pa.Array) -> pa.Array:
    """Return, for each cluster, the indices of its selected tokens and of the characters they leave uncovered.

    A shape is a JSON list of each span's start, end and whether it is a standalone character. Shapes have low
    cardinality, so each distinct shape is resolved only once.
    """

    def select_indices(shape: str) -> list[int]:
        spans = json.loads(shape)
        selected_spans = set(
            find_best_segmentation(
                [(start, end) for start, end, is_character in spans if not is_character]
            )
        )
        covered_offsets = {offset for span in selected_spans for offset in range(*span)}
        # Deduplicate by start offset, since a character appears once for each word that starts with it.
        index_by_start = {
            start: index
            for index, (start, end, is_character) in enumerate(spans)
            if (
                start not in covered_offsets
                if is_character
                else (start, end) in selected_spans
            )
        }
        return list(index_by_start.values())

    encoded = shapes.dictionary_encode()
    return pa.array(
        map(select_indices, encoded.dictionary.to_pylist()), pa.list_(pa.int32())
    ).take(encoded.indices)
