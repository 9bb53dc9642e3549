"""Bitmap signature trees and dual-tree traversal for finding similar sets within a tile."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

_MAX_SETS_PER_LEAF = 16


@dataclass(frozen=True, eq=False)
class Node:
    """A tree node holding set indices, the bitwise OR of their bitmaps, and their minimum and maximum size."""

    members: np.ndarray
    bitmap: np.ndarray
    smallest: int
    largest: int
    children: tuple[Node, ...]


class BitmapSignatures:
    """Bitmap signatures for a collection of sets, built from their concatenated ``tokens``.

    Each token that occurs more than once gets its own bit. Other tokens can't contribute to an overlap and are
    dropped. The shared bit count is therefore the exact overlap for two sets, and an upper bound for two nodes.
    """

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        self.sizes = sizes
        _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        is_shared = counts > 1
        token_mask = is_shared[codes]
        bits = (np.cumsum(is_shared) - 1)[codes[token_mask]]
        set_indices = np.repeat(np.arange(len(sizes)), sizes)[token_mask]
        self._bitmaps = np.zeros(
            (len(sizes), np.count_nonzero(is_shared) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self._bitmaps,
            (set_indices, bits >> 6),
            np.uint64(1) << (bits & 63).astype(np.uint64),
        )

    def tree(self, members: np.ndarray, threshold: Fraction) -> Node:
        """Build a binary tree, splitting by size while size alone can prune pairs, then by overlap with a pivot set."""
        sizes = self.sizes[members]
        bitmaps = self._bitmaps[members]
        min_size = int(sizes.min())
        max_size = int(sizes.max())
        children = ()
        if len(members) > _MAX_SETS_PER_LEAF:
            split_key = (
                sizes
                if min_size < threshold * max_size
                else _popcount(bitmaps & bitmaps[0])
            )
            halves = np.array_split(members[np.argsort(split_key, kind="stable")], 2)
            children = tuple(self.tree(half, threshold) for half in halves)
        return Node(
            members, np.bitwise_or.reduce(bitmaps), min_size, max_size, children
        )

    def links(
        self, left: Node, right: Node, threshold: Fraction, groups: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield each pair of sets, one from each tree, that meets the Jaccard ``threshold``, with its overlap.

        Sets with the same label in ``groups`` are skipped. The caller may merge groups while iterating, so that
        thousands of similar sets cost about one comparison each. Pass the same tree twice for a self-join.
        """

        def meets_threshold(overlap, size, other_size):
            return (
                overlap * threshold.denominator
                >= (size + other_size - overlap) * threshold.numerator
            )

        stack = [(left, right)]
        while stack:
            node, other = stack.pop()
            max_overlap = min(
                int(_popcount(node.bitmap & other.bitmap)), node.largest, other.largest
            )
            if not meets_threshold(
                max_overlap,
                max(node.smallest, max_overlap),
                max(other.smallest, max_overlap),
            ):
                continue
            if (
                groups[np.concatenate([node.members, other.members])]
                == groups[node.members[0]]
            ).all():
                continue
            if len(other.members) > len(node.members):
                node, other = other, node
            if node is other and node.children:
                stack += [node.children, *((child, child) for child in node.children)]
            elif node.children:
                stack += [(child, other) for child in node.children]
            else:
                overlaps = _popcount(
                    self._bitmaps[node.members, None] & self._bitmaps[other.members]
                )
                is_similar = meets_threshold(
                    overlaps, self.sizes[node.members, None], self.sizes[other.members]
                )
                for row, column in np.argwhere(
                    np.triu(is_similar, 1) if node is other else is_similar
                ).tolist():
                    first = node.members[row]
                    second = other.members[column]
                    if groups[first] != groups[second]:
                        yield first, second, overlaps[row, column]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64)
