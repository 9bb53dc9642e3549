"""Collinear chaining of seed matches between two texts, and word-level alignment along a chain."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

_EDIT_COST = 3
_X_DROP_THRESHOLD = 12
# Just low enough that an edit followed by a single matching word improves the score.
_RELAXED_EDIT_COST = 1.9


class Anchor(NamedTuple):
    """A match of ``length`` words, starting at word ``x`` of the left text and word ``y`` of the right."""

    x: int
    y: int
    length: int


class Alignment(NamedTuple):
    """An alignment of words ``x:x_end`` of the left text to ``y:y_end`` of the right, with its edit count."""

    x: int
    y: int
    x_end: int
    y_end: int
    edits: int

    @property
    def identity(self) -> float:
        return 1 - self.edits / max(self.x_end - self.x, self.y_end - self.y, 1)


class _MaxFenwickTree:
    """A Fenwick tree for prefix-maximum queries over (score, anchor index) entries."""

    def __init__(self, size: int):
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        node = position + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], entry)
            node += node & -node

    def before(self, position: int) -> tuple[float, int]:
        best = self._tree[0]
        while position:
            best = max(best, self._tree[position])
            position &= position - 1
        return best


def find_collinear_chains(
    anchors: Sequence[Anchor], gap_cost: float
) -> Iterator[list[Anchor]]:
    """Partition anchors into chains that advance in both texts, yielding the highest-scoring first.

    A chain's score is its total anchor length minus ``gap_cost`` per word between anchors in either text. The gap
    cost separates into one term per endpoint, so the best predecessor is a prefix maximum: O(n log n) overall.
    """
    sorted_anchors = sorted(
        anchors, key=lambda anchor: (anchor.x, -anchor.y, anchor.length)
    )
    y_values = sorted({anchor.y for anchor in sorted_anchors})
    tree = _MaxFenwickTree(len(y_values))
    scores = []
    predecessors = []
    for index, (x, y, length) in enumerate(sorted_anchors):
        y_rank = bisect_left(y_values, y)
        prefix_max, predecessor = tree.before(y_rank)
        gain = prefix_max - gap_cost * (x + y)
        scores.append(length + max(gain, 0))
        predecessors.append(predecessor if gain > 0 else -1)
        tree.offer(y_rank, (scores[-1] + gap_cost * (x + y + 2 * length), index))
    visited = {-1}
    for index in sorted(range(len(sorted_anchors)), key=lambda index: -scores[index]):
        chain = []
        while index not in visited:
            visited.add(index)
            chain.append(sorted_anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    left: Sequence[int],
    right: Sequence[int],
    chain: Sequence[Anchor],
    max_gap: int,
    min_identity: float,
) -> list[Alignment]:
    """Extend a chain's anchors in both directions, merging across short gaps while ``min_identity`` is met.

    Where ``left`` contains a repeat, an anchor can point back into an already aligned region of ``right``. This
    starts a new alignment that includes the whole anchor, even if the previous alignment covers part of it.
    """

    def extend_backward(forward: Alignment, max_x: int, max_y: int) -> Alignment:
        back_x, back_y, edits = _extend_alignment(
            left, right, forward.x - 1, forward.y - 1, -1, max_x, max_y, min_identity
        )
        return forward._replace(
            x=forward.x - back_x, y=forward.y - back_y, edits=forward.edits + edits
        )

    alignments: list[Alignment] = []
    for anchor in chain:
        prev = alignments[-1] if alignments else Alignment(0, 0, 0, 0, 0)
        overlap = max(prev.x_end - anchor.x, 0)
        x, y = anchor.x + overlap, anchor.y + overlap
        if overlap >= anchor.length or x >= len(left) or y >= len(right):
            continue
        is_collinear = y >= prev.y_end
        fwd_x, fwd_y, edits = _extend_alignment(
            left, right, x, y, 1, len(left) - x, len(right) - y, min_identity
        )
        forward = Alignment(x, y, x + fwd_x, y + fwd_y, edits)
        extended = extend_backward(
            forward, x - prev.x_end, y - is_collinear * prev.y_end
        )
        gap = max(extended.x - prev.x_end, extended.y - prev.y_end)
        merged = Alignment(
            prev.x,
            prev.y,
            extended.x_end,
            extended.y_end,
            prev.edits + gap + extended.edits,
        )
        if (
            alignments
            and is_collinear
            and gap <= max_gap
            and merged.identity >= min_identity
        ):
            alignments[-1] = merged
        else:
            alignments.append(
                extend_backward(forward, overlap, y) if overlap else extended
            )
    return alignments


def lcs_length(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm with one integer per DP row."""
    match_masks: dict[int, int] = {}
    for position, word in enumerate(right):
        match_masks[word] = match_masks.get(word, 0) | 1 << position
    row = all_ones = (1 << len(right)) - 1
    for mask in filter(None, map(match_masks.get, left)):
        matched = row & mask
        row = (row + matched) | (row - matched)
    return len(right) - (row & all_ones).bit_count()


def expand_alignment(
    left: Sequence[int],
    right: Sequence[int],
    core: Alignment,
    min_words: int,
    min_identity: float,
) -> Alignment | None:
    """Return the best-scoring alignment around ``core`` that meets ``min_words`` and ``min_identity``, or None.

    Both extensions are scored jointly, so edits may cluster at one end as long as the overall identity is met. If
    the core alone is too short, a relaxed edit cost lets it absorb such an end in full.
    """
    x, y, x_end, y_end, edits = core
    edit_cost = _EDIT_COST if x_end - x >= min_words else _RELAXED_EDIT_COST
    x_drop = (edit_cost - 1) * (1 - min_identity) * min_words / min_identity
    backward_candidates = _extension_candidates(
        left, right, x - 1, y - 1, -1, edit_cost, x_drop
    )
    forward_candidates = _extension_candidates(
        left, right, x_end, y_end, 1, edit_cost, x_drop
    )
    best_score, best = -math.inf, None
    for back_score, back_x, back_y, back_edits in backward_candidates:
        for fwd_score, fwd_x, fwd_y, fwd_edits in forward_candidates:
            if back_score + fwd_score <= best_score:
                break
            expanded = Alignment(
                x - back_x,
                y - back_y,
                x_end + fwd_x,
                y_end + fwd_y,
                edits + back_edits + fwd_edits,
            )
            if (
                expanded.x_end - expanded.x >= min_words
                and expanded.identity >= min_identity
            ):
                best_score = back_score + fwd_score
                best = expanded
    return best


def _extension_candidates(
    left: Sequence[int],
    right: Sequence[int],
    x: int,
    y: int,
    direction: int,
    edit_cost: float,
    x_drop: float,
) -> list[tuple[float, int, int, int]]:
    """Return the furthest extension ending in a match for each edit count, sorted by descending score.

    Each candidate is (score, left words, right words, edits). Diagonals that fall more than ``x_drop`` below the
    best score are pruned.
    """
    max_x, max_y = (len(left) - x, len(right) - y) if direction > 0 else (x + 1, y + 1)
    best_score = 0.0
    candidates = {0: (0.0, 0, 0, 0)}
    wavefront = {0: 0}
    edits = 0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, start in wavefront.items():
            i, j = start, start - diagonal
            while (
                i < max_x
                and j < max_y
                and left[x + direction * i] == right[y + direction * j]
            ):
                i, j = i + 1, j + 1
            score = (i + j) / 2 - edit_cost * edits
            if i > start and (edits not in candidates or score > candidates[edits][0]):
                best_score, candidates[edits] = max(best_score, score), (
                    score,
                    i,
                    j,
                    edits,
                )
            if score >= best_score - x_drop:
                for next_i, next_j in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                    if (
                        next_i <= max_x
                        and next_j <= max_y
                        and next_wavefront.get(next_i - next_j, -1) < next_i
                    ):
                        next_wavefront[next_i - next_j] = next_i
        wavefront, edits = next_wavefront, edits + 1
    return sorted(candidates.values(), reverse=True)


def _extend_alignment(
    left: Sequence[int],
    right: Sequence[int],
    x: int,
    y: int,
    direction: int,
    max_x: int,
    max_y: int,
    min_identity: float,
) -> tuple[int, int, int]:
    """Return (left words, right words, edits) for the best extension from ``(x, y)`` that meets ``min_identity``.

    For each edit count, the wavefront holds the furthest offset reached on each diagonal. Diagonals that fall
    more than ``_X_DROP_THRESHOLD`` below the best score are pruned.
    """
    best_score = -1.0
    best = (0, 0, 0)
    wavefront = {0: 0}
    edits = 0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, i in wavefront.items():
            j = i - diagonal
            while (
                i < max_x
                and j < max_y
                and left[x + direction * i] == right[y + direction * j]
            ):
                i, j = i + 1, j + 1
            score = (i + j) / 2 - _EDIT_COST * edits
            if score > best_score and i - edits >= min_identity * i:
                best_score, best = score, (i, j, edits)
            if score >= best_score - _X_DROP_THRESHOLD:
                for next_i, next_j in ((i + 1, j + 1), (i + 1, j), (i, j + 1)):
                    if (
                        next_i <= max_x
                        and next_j <= max_y
                        and next_wavefront.get(next_i - next_j, -1) < next_i
                    ):
                        next_wavefront[next_i - next_j] = next_i
        wavefront, edits = next_wavefront, edits + 1
    return best
