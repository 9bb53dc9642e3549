"""Document fingerprints from closed syncmers, in built-in expressions only.

A text is a sequence of symbols, by default its words in lower case. A k-mer is a closed syncmer when the least
of its inner s-mers, by hash, is the first or the last. That depends on the k-mer alone, so a passage has the
same anchors wherever it stands, and any ``k - s`` consecutive k-mers hold one. Texts are compared by where
their common anchors lie: a shared passage moves all of its anchors by the same distance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from netloft.functions.evaluation import bind
from netloft.llm.tables import select_texts

# Scripts without spaces count by the character, and other unbroken runs in pieces of 32.
WORD_PATTERN = r"[^\s\x{3040}-\x{9FFF}]{1,32}|\S"
CHARACTER_PATTERN = r"(?s)."

# An anchor is one long: a hash, a spare bit that tells two fingerprints apart in a merge, and a position.
_HASH_SHIFT = 32
_SIDE_FLAG = 1 << 31


@dataclass(frozen=True)
class SyncmerScheme:
    """K-mers of ``k`` symbols with inner s-mers of ``s``; the symbols are the matches of a pattern."""

    k: int = 5
    s: int = 2
    symbols: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("syncmers need 0 < s < k")

    def anchors(self, text: Column) -> Column:
        """Every closed syncmer of a text, in order of position.

        A text without any, which has fewer than ``2k - s - 1`` symbols, gets one anchor that stands for all of it.
        """
        symbols = regexp_extract_all(
            lower(coalesce(text, lit(""))), lit(self.symbols), 0
        )
        return bind(symbols, self._anchors_of_symbols)

    def fingerprint(self, text: Column) -> Column:
        """A text's distinct anchors, each at its first position, in order of hash."""

        def firsts(ordered: Column) -> Column:
            return F.filter(
                ordered,
                lambda anchor, i: ~anchor_hash(anchor).eqNullSafe(
                    anchor_hash(get(ordered, i - 1))
                ),
            )

        return bind(sort_array(self.anchors(text)), firsts)

    def _anchors_of_symbols(self, symbols: Column) -> Column:
        last = self.k - self.s

        def closed(smers: Column) -> Column:
            def anchor_at(start: Column) -> Column:
                inner = [smers[start + step] for step in range(last + 1)]
                kmer = xxhash64(*inner[: last : self.s], inner[last])
                return when(
                    least(inner[0], inner[last]) == least(*inner),
                    _encode_anchor(kmer, start),
                )

            return array_compact(
                transform(sequence(lit(0), size(symbols) - self.k), anchor_at)
            )

        starts = sequence(lit(0), size(symbols) - self.s)
        smers = transform(
            starts,
            lambda start: xxhash64(*(symbols[start + step] for step in range(self.s))),
        )
        found = when(size(symbols) >= self.k, bind(smers, closed))
        whole = array(_encode_anchor(xxhash64(symbols), lit(0)))
        return bind(
            found, lambda anchors: when(size(anchors) > 0, anchors).otherwise(whole)
        )


def _encode_anchor(hashed: Column, position: Column) -> Column:
    return shiftleft(hashed, _HASH_SHIFT) + position


def anchor_hash(anchor: Column) -> Column:
    return shiftrightunsigned(anchor, _HASH_SHIFT)


def position_of(anchor: Column) -> Column:
    """The number of symbols before an anchor."""
    return anchor.bitwiseAND(_SIDE_FLAG - 1)


def anchor_shifts(left: Column, right: Column) -> Column:
    """For each anchor that two fingerprints share, how many symbols later it comes in ``right``; sorted."""

    def of_neighbours(merged: Column) -> Column:
        def shift(anchor: Column, i: Column) -> Column:
            following = get(merged, i + 1)
            return when(
                anchor_hash(anchor) == anchor_hash(following),
                position_of(following) - position_of(anchor),
            )

        return sort_array(array_compact(transform(merged, shift)))

    return bind(
        sort_array(concat(left, transform(right, lambda anchor: anchor + _SIDE_FLAG))),
        of_neighbours,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Matched anchors as a share of all anchors of two fingerprints, from 0 to 1.

    A common anchor is matched if it has stayed in place or has moved together with another, so that phrases
    which two texts share by chance count for nothing.
    """

    def count_matched(moves: Column) -> Column:
        def supported(move: Column, i: Column) -> Column:
            return (
                (move == 0) | (move == get(moves, i - 1)) | (move == get(moves, i + 1))
            )

        return size(F.filter(moves, supported))

    matched = bind(anchor_shifts(left, right), count_matched)
    return bind(matched, lambda count: count / (size(left) + size(right) - count))


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as comma-separated ``hash:position`` items, the hash in hex."""
    items = transform(
        fingerprint,
        lambda anchor: concat_ws(":", F.hex(anchor_hash(anchor)), position_of(anchor)),
    )
    return array_join(items, ",")


def fingerprint_documents(
    docs: DataFrame, scheme: SyncmerScheme = SyncmerScheme()
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` for each row that has an id, repeated rows included. Nothing is shuffled.

    Texts of any length are read whole. Null, empty and blank texts share one fingerprint, and a tie for the
    least s-mer counts as lying at the edge.
    """
    return select_texts(docs).select(
        "doc_id", scheme.fingerprint(col("text")).alias("fingerprint")
    )
