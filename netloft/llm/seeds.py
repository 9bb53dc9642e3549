"""Seed matching for repeated passages, producing anchors between each document and earlier ones.

Each seed is joined to its first occurrence in the corpus, so a passage found in a million documents produces a
million matches rather than all pairs. The first stage uses all word k-mers as seeds. These may all match documents
that contain only part of a passage, so wherever a span has no unique k-mer, each full run (a window of the minimum
passage length) is also a seed, and its first occurrence contains the entire run. To detect edited copies, each ordered
pair of repeated k-mers about one passage length apart is a seed too, regardless of the words between them.

Seeds are several times larger than their text, so they are shuffled in packets and joined in multiple passes, one
hash partition at a time.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from netloft.llm.batches import (
    Columns,
    map_batches,
    ranges,
    run_bounds,
    merge_spans,
    slice_text_batches,
)
from netloft.llm.chaining import Anchor
from netloft.llm.packets import (
    PACKET_SCHEMA,
    Buckets,
    bucket_count,
    assign_buckets,
    run_in_passes,
    map_buckets,
    encode_packets,
    pass_count,
    coalesce_arrays,
    materialize_and_clean_shuffle,
    unpack,
)
from netloft.llm.tables import broadcast_decisions_if_small
from netloft.llm.words import WordSpans, mix64

# Seed columns: hash, doc id, position, length.
# Match columns: doc id, position, reference doc id, reference position, length, reference length, kind.

# A seed's role within its coalesced batch: unique, first of several duplicates (leader), or later duplicate (follower).
_ALONE, _LEADS, _FOLLOWS = range(3)
# Row kinds: a single k-mer, k-mers merged along a diagonal, a full run, a k-mer pair, or unresolved positions that
# need full-run seeds.
_KMER, _DIAGONAL, _WHOLE_RUN, _PAIR, _DOUBTFUL = range(5)
# The documents of a slice share one global offset space, with this many bits reserved for the position in each.
_POSITION_BITS = 32
_MATCHES_PER_SLICE = 10_000
# Approximate size of a shuffled seed, in words of plain text.
_WORDS_PER_SEED = 2
_EPSILON = 1e-9

_MERGED_MATCHES_SCHEMA = (
    f"{PACKET_SCHEMA}, kind byte, seeds long, doc_id long, place int"
)


@dataclass(frozen=True)
class PassageConfig:
    """Matching thresholds: a passage has at least ``min_words`` words, with a ``min_identity`` fraction unedited.

    An alignment may skip up to ``max_gap`` words.
    """

    min_words: int = 50
    min_identity: float = 0.8
    gap_cost: float = 0.1
    max_gap: int = 20

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0 < self.min_identity <= 1:
            raise ValueError(
                "a passage needs at least one word, and an identity above 0 and up to 1"
            )

    @property
    def seed_words(self) -> int:
        """The number of consecutive unedited words guaranteed in every passage, however its edits are distributed."""
        max_edits = (1 - self.min_identity) * self.min_words
        return max(
            math.ceil((self.min_words - max_edits) / (max_edits + 1) - _EPSILON), 1
        )


def find_seed_matches(
    texts: DataFrame, num_words: int, rule: PassageConfig
) -> DataFrame:
    """Return packets of matches with earlier documents, bucketed by document. ``num_words`` is the corpus size."""
    spark = texts.sparkSession
    seeds_per_pass = num_words // _WORDS_PER_SEED + 1
    match_seeds = partial(_match_first_occurrences, at_once=seeds_per_pass, rule=rule)
    kmer_matches = match_seeds(
        texts, _kmer_seeds, _KMER, num_words, bucket_count(spark, num_words)
    )
    merged = materialize_and_clean_shuffle(
        map_buckets(
            kmer_matches,
            partial(_merge_block_matches, rule=rule),
            _MERGED_MATCHES_SCHEMA,
        )
    )
    seed_counts = defaultdict(
        int, merged.groupBy("kind").sum("seeds").collect()
    )  # One row per kind.
    num_blocks = bucket_count(spark, sum(seed_counts.values()))
    kmers, diagonals, unresolved = (
        merged.filter(col("kind") == kind) for kind in (_KMER, _DIAGONAL, _DOUBTFUL)
    )
    unresolved_by_doc = unresolved.groupBy("doc_id").agg(
        collect_list(struct("place", "seeds")).alias("doubts")
    )
    full_run_matches = match_seeds(
        texts.join(broadcast_decisions_if_small(unresolved_by_doc), "doc_id"),
        _full_run_seeds,
        _WHOLE_RUN,
        seed_counts[_DOUBTFUL],
        num_blocks,
    )
    pair_matches = match_seeds(
        kmers, _pair_seeds, _PAIR, seed_counts[_KMER], num_blocks
    )
    diagonal_matches = map_batches(
        diagonals,
        lambda batches: _partition_by_document(
            (rows for _, rows in unpack(batches)), num_blocks
        ),
        PACKET_SCHEMA,
    )
    return diagonal_matches.union(full_run_matches).union(pair_matches)


def anchors_by_document(
    matches: np.ndarray, rule: PassageConfig
) -> Iterator[tuple[int, dict[int, list[Anchor]]]]:
    """Yield each document in a ``find_seed_matches`` bucket with its anchors, grouped by reference document."""
    for chunk in _slice_by_document(_expand_kmer_pairs(matches, rule.seed_words)):
        yield from _build_anchors(chunk, rule).items()


def _build_anchors(
    matches: np.ndarray, rule: PassageConfig
) -> dict[int, dict[int, list[Anchor]]]:
    """Build anchors, keeping only full runs that no long diagonal covers, and only enough to cover their words."""
    rows, offsets = matches[:5], _laid_out(matches)[1]
    is_full_run = matches[-1] == _WHOLE_RUN
    keep_mask = np.zeros(len(offsets), bool)
    keep_mask[_merge_diagonal_runs(rows, ~is_full_run)] = True
    is_long = keep_mask & (rows[-1] >= rule.min_words)
    ends = offsets + rows[-1]
    max_ends = np.maximum.accumulate(np.concatenate([[0], ends[is_long]]))
    uncovered = np.flatnonzero(
        is_full_run
        & (ends > max_ends[np.searchsorted(offsets[is_long], offsets, "right")])
    )
    consecutive_bounds = run_bounds(offsets[uncovered] - np.arange(len(uncovered)))
    for selection in (
        consecutive_bounds[:-1],
        consecutive_bounds[1:] - 1,
        rows[1, uncovered] % rule.min_words == 0,
    ):
        keep_mask[uncovered[selection]] = True
    anchors = defaultdict(lambda: defaultdict(list))
    for doc_id, x, ref_doc, y, length in rows[:, keep_mask].T.tolist():
        anchors[doc_id][ref_doc].append(Anchor(x, y, length))
    return anchors


def _kmer_seeds(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig
) -> Iterator[np.ndarray]:
    for batch in slice_text_batches(batches):
        words = WordSpans(batch["text"])
        is_eligible = (words.remaining() >= rule.seed_words) & (
            words.counts[words.owners] >= rule.min_words * rule.min_identity - _EPSILON
        )
        starts = np.flatnonzero(is_eligible)
        if not len(starts):
            continue
        hashes = words.gram_hashes(rule.seed_words).view(np.int64)
        # A run of one repeated word yields duplicate seeds. Emit one, plus a second if the run reaches passage length.
        repeat_bounds = run_bounds(words.owners[starts], hashes[starts])
        indices = starts[repeat_bounds[:-1]]
        lengths = np.diff(repeat_bounds) + rule.seed_words - 1
        is_long = lengths >= rule.min_words
        yield _build_seeds(batch, words, indices, hashes[indices], lengths)
        yield _build_seeds(
            batch,
            words,
            indices[is_long],
            hashes[indices[is_long]] ^ 1,
            lengths[is_long],
        )


def _full_run_seeds(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig
) -> Iterator[np.ndarray]:
    """Yield a full-run seed for each unresolved position in the ``doubts`` column."""
    for batch in slice_text_batches(batches):
        words = WordSpans(batch["text"])
        unresolved = batch["doubts"].flatten()
        rows = pc.list_parent_indices(batch["doubts"]).to_numpy()
        positions = unresolved.field("place").to_numpy()
        counts = np.clip(
            words.counts[rows] - rule.min_words + 1 - positions,
            0,
            unresolved.field("seeds").to_numpy(),
        )
        indices = ranges(words.bounds[rows] + positions, counts)
        hashes = words.gram_hashes_at(indices, rule.min_words).view(np.int64)
        yield _build_seeds(
            batch, words, indices, hashes, np.full(len(indices), rule.min_words)
        )


def _build_seeds(
    batch: pa.RecordBatch,
    words: WordSpans,
    indices: np.ndarray,
    hashes: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    return np.stack(
        [
            hashes,
            batch["doc_id"].to_numpy()[words.owners[indices]],
            words.places[indices],
            lengths,
        ]
    )


def _pair_seeds(
    batches: Iterator[pa.RecordBatch], rule: PassageConfig
) -> Iterator[np.ndarray]:
    """Yield a seed for each pair of the k-mers retained by ``_merge_matches``."""
    for _, block in unpack(batches):
        for kmers in _slice_by_document(block):
            doc, x, ref_doc, y, _ = kmers
            left, right = _pairs(kmers, rule)
            # Identify each k-mer by its first occurrence.
            kmer_ids = mix64(mix64(ref_doc.astype(np.uint64)) + y.astype(np.uint64))
            hashes = (mix64(kmer_ids + np.uint64(1))[left] + kmer_ids[right]).view(
                np.int64
            )
            yield np.stack(
                [hashes, doc[left], x[left], x[right] - x[left] + rule.seed_words]
            )


def _match_first_occurrences(
    source: DataFrame,
    seeds_of: Callable[[Iterator[pa.RecordBatch], PassageConfig], Iterator[np.ndarray]],
    kind: int,
    count: int,
    blocks: int,
    at_once: int,
    rule: PassageConfig,
) -> DataFrame:
    """Join about ``count`` seeds to their first occurrences, returning packets for ``blocks`` document buckets.

    Only one occurrence per coalesced batch, the leader, is shuffled to the bucket for its hash. Its followers go to
    a bucket salted with the leader's location and receive the result there, so frequent seeds don't cause skew.
    """
    num_passes = pass_count(count, at_once)
    num_buckets = bucket_count(source.sparkSession, count // num_passes)

    def is_repeat(
        doc: np.ndarray,
        x: np.ndarray,
        length: np.ndarray,
        ref_doc: np.ndarray,
        y: np.ndarray,
    ) -> np.ndarray:
        # K-mers also match within a document. A seed longer than k is a collapsed run, so it repeats itself.
        return (
            (doc != ref_doc) | (x != y) | (length > rule.seed_words)
            if kind == _KMER
            else doc != ref_doc
        )

    def assign_salted_buckets(leaders: np.ndarray) -> np.ndarray:
        return assign_buckets(
            leaders[0]
            + mix64(leaders[1].astype(np.uint64)).view(np.int64)
            + leaders[2],
            num_buckets,
        )

    def partition_seeds(
        pass_index: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for seeds in coalesce_arrays(
            chunk.compress(chunk[0] % num_passes == pass_index, axis=1)
            for chunk in seeds_of(batches, rule)
        ):
            followers, leaders = _find_duplicate_seeds(seeds)
            roles = np.full(seeds.shape[1], _ALONE)
            targets = assign_buckets(seeds[0], num_buckets)
            roles[leaders], roles[followers], targets[followers] = (
                _LEADS,
                _FOLLOWS,
                assign_salted_buckets(seeds[:, leaders]),
            )
            yield encode_packets(np.vstack([seeds, roles]), targets)

    def resolve_bucket(bucket: int, rows: np.ndarray) -> np.ndarray:
        """Return seeds with their first occurrence, role and next bucket. ``_ALONE`` seeds no longer need a hash."""
        roles = rows[-1]
        first_occurrences = rows[1:4] * (rows[-1] != _FOLLOWS)
        non_followers = np.flatnonzero(roles != _FOLLOWS)
        duplicates, originals = _find_duplicate_seeds(
            rows[:4].take(non_followers, axis=1)
        )
        first_occurrences[:, non_followers[duplicates]] = rows[
            1:4, non_followers[originals]
        ]
        retained = np.flatnonzero(
            (roles != _ALONE) | is_repeat(*rows[1:4], *first_occurrences[:2])
        )
        seeds, roles = rows[:4, retained], roles[retained]
        targets = np.where(roles == _LEADS, assign_salted_buckets(seeds), bucket)
        return np.vstack(
            [
                seeds[0] * (roles != _ALONE),
                seeds[1:],
                first_occurrences[:, retained],
                roles,
                targets,
            ]
        )

    def resolve_buckets(buckets: Buckets) -> Iterator[Columns]:
        return (
            encode_packets(rows[:-1], rows[-1])
            for rows in coalesce_arrays(resolve_bucket(*bucket) for bucket in buckets)
        )

    def build_matches(rows: np.ndarray) -> np.ndarray:
        hashes, doc, x, length, ref_doc, y, ref_length, roles = rows
        leaders = np.flatnonzero(roles == _LEADS)
        followers = np.flatnonzero(roles == _FOLLOWS)
        leaders = leaders[np.argsort(hashes[leaders])]
        rows[4:7, followers] = rows[
            4:7, leaders[np.searchsorted(hashes[leaders], hashes[followers])]
        ]
        candidates = np.stack(
            [doc, x, ref_doc, y, length, ref_length, np.full(len(doc), kind)]
        )
        return candidates.compress(is_repeat(doc, x, length, ref_doc, y), axis=1)

    def run_pass(pass_index: int) -> DataFrame:
        resolved = map_buckets(
            map_batches(source, partial(partition_seeds, pass_index), PACKET_SCHEMA),
            resolve_buckets,
        )
        return map_buckets(
            resolved,
            lambda buckets: _partition_by_document(
                (build_matches(rows) for _, rows in buckets), blocks
            ),
        )

    return run_in_passes(num_passes, run_pass)


def _find_duplicate_seeds(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate seeds by hash, and of each one's first occurrence by doc, position and length."""
    # Sorting values is much faster than argsort, and leaves the input to the second sort almost in order.
    index_mask = (1 << seeds.shape[1].bit_length()) - 1
    order = np.sort(seeds[0] & ~index_mask | np.arange(seeds.shape[1])) & index_mask
    order = order[np.argsort(seeds[0][order], kind="stable")]
    sizes = np.diff(run_bounds(seeds[0][order]))
    order = order[np.repeat(sizes > 1, sizes)]
    sizes = sizes[sizes > 1]
    starts = np.cumsum(sizes) - sizes
    is_first = np.ones(len(order), bool)
    for values in (*seeds[1:].take(order, axis=1), order):
        group_min = np.minimum.reduceat(
            np.where(is_first, values, np.iinfo(np.int64).max), starts
        )
        is_first &= values == np.repeat(group_min, sizes)
    return order[~is_first], np.repeat(order[is_first], sizes - 1)


def _partition_by_document(
    matches: Iterable[np.ndarray], blocks: int
) -> Iterator[Columns]:
    """Encode matches as packets bucketed by document, sorting them first for better compression."""
    return (
        encode_packets(rows, assign_buckets(rows[0], blocks))
        for rows in map(_sort_matches, coalesce_arrays(matches))
    )


def _sort_matches(matches: np.ndarray) -> np.ndarray:
    """Group matches by document and sort them by position. Keys are split into 16-bit digits for a linear-time sort."""
    low_digit, *digits = (
        digit
        for key in (1, 0)
        for digit in matches[key].copy().view(np.uint16).reshape(-1, 4).T
    )
    return matches.take(np.lexsort([low_digit, *filter(np.any, digits)]), axis=1)


def _slice_by_document(matches: np.ndarray) -> Iterator[np.ndarray]:
    """Sort with ``_sort_matches`` and yield slices that never split a document."""
    matches = _sort_matches(matches)
    bounds = run_bounds(matches[0])
    for start, end in pairwise(bounds[run_bounds(bounds[:-1] // _MATCHES_PER_SLICE)]):
        yield matches[:, start:end]


def _expand_kmer_pairs(matches: np.ndarray, kmer_size: int) -> np.ndarray:
    """Replace each pair match with separate matches for its left and right k-mers."""
    right_kmers = matches[:, matches[-1] == _PAIR]
    _, x, _, y, length, ref_length, _ = right_kmers
    x += length - kmer_size
    y += ref_length - kmer_size
    expanded = np.hstack([matches, right_kmers])
    expanded[4:6, expanded[-1] == _PAIR] = kmer_size
    return expanded


def _merge_block_matches(blocks: Buckets, rule: PassageConfig) -> Iterator[Columns]:
    """Apply ``_merge_matches`` to each block. The ``seeds`` column holds the number of seeds a row represents."""
    for block, matches in blocks:
        *parts, pair_counts = zip(
            *(_merge_matches(chunk, rule) for chunk in _slice_by_document(matches))
        )
        diagonals, (doc_ids, positions, counts), kmers = map(np.hstack, parts)
        yield {
            "doc_id": doc_ids,
            "place": positions,
            "seeds": counts,
            "kind": np.full(len(doc_ids), _DOUBTFUL),
        }
        for kind, rows, num_seeds in (
            (_DIAGONAL, diagonals, diagonals.shape[1]),
            (_KMER, kmers, sum(pair_counts)),
        ):
            if num_seeds:
                yield encode_packets(rows, block) | {
                    "kind": [kind],
                    "seeds": [num_seeds],
                }


def _merge_matches(
    matches: np.ndarray, rule: PassageConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Merge consecutive k-mers on the same diagonal into a single match.

    Returns the merged matches, the unresolved positions, the k-mers that form pairs, and the number of pairs.
    """
    bounds, offsets = _laid_out(matches)
    rows = np.vstack([matches[:4], np.minimum(matches[4], matches[5])])
    starts, ends = merge_spans(offsets, offsets + matches[4], 1 - rule.seed_words)

    doc, x, ref_doc, y, _ = rows
    diagonals = _merge_diagonal_runs(rows, (ref_doc != doc) | (y != x))
    length = rows[-1]

    long_diagonals = diagonals[length[diagonals] >= rule.min_words]
    unresolved_offsets, counts = _find_unresolved_positions(
        starts, ends, offsets[long_diagonals], (offsets + length)[long_diagonals], rule
    )
    doc_indices, positions = np.divmod(unresolved_offsets, 1 << _POSITION_BITS)
    unresolved = np.stack([doc[bounds[doc_indices]], positions, counts])

    cross_doc = diagonals[ref_doc[diagonals] != doc[diagonals]]
    dense_offsets = _filter_dense_positions(
        ranges(starts, ends - starts - rule.seed_words + 1), rule
    )
    cross_doc = cross_doc[
        np.searchsorted(dense_offsets, offsets[cross_doc])
        < np.searchsorted(dense_offsets, (offsets + length)[cross_doc])
    ]

    exact_passages = long_diagonals[ref_doc[long_diagonals] != doc[long_diagonals]]
    max_ends = np.maximum.accumulate(
        np.concatenate([[0], (offsets + length)[exact_passages]])
    )
    is_covered = (
        offsets + rule.seed_words
        <= max_ends[np.searchsorted(offsets[exact_passages], offsets, "right")]
    )
    kmers = np.vstack([rows[:-1], is_covered]).compress(
        np.isin(offsets, dense_offsets), axis=1
    )
    (left, right), is_paired = _pairs(kmers, rule), np.zeros(kmers.shape[1], bool)
    is_paired[left] = is_paired[right] = True

    diagonal_matches = np.vstack(
        [rows[:, cross_doc], length[cross_doc], np.full(len(cross_doc), _DIAGONAL)]
    )
    return diagonal_matches, unresolved, kmers[:, is_paired], len(left)


def _pairs(kmers: np.ndarray, rule: PassageConfig) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of k-mer pairs that span a passage length, less at most the allowed number of edits.

    A pair is skipped as redundant if both k-mers match the same region of the same document, or if both are covered
    by exact passages, as flagged in their last column.
    """
    (_, x, ref_doc, y), is_covered, offsets = (
        kmers[:-1],
        kmers[-1] > 0,
        _laid_out(kmers)[1],
    )
    max_distance = rule.min_words - rule.seed_words
    max_edits = int((1 - rule.min_identity) * rule.min_words + _EPSILON)
    range_starts = np.searchsorted(offsets, offsets + max(max_distance - max_edits, 1))
    counts = np.searchsorted(offsets, offsets + max_distance, "right") - range_starts
    left = np.repeat(np.arange(len(offsets)), counts)
    right = ranges(range_starts, counts)
    same_region = (ref_doc[left] == ref_doc[right]) & (
        np.abs((y - x)[left] - (y - x)[right]) <= max_edits
    )
    is_informative = ~same_region & ~(is_covered[left] & is_covered[right])
    return left[is_informative], right[is_informative]


def _merge_diagonal_runs(rows: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Merge contiguous matches in ``mask`` by diagonal, extending each run's first in place. Return their indices."""
    doc, x, ref_doc, y, length = rows
    order = np.lexsort((length, x, y - x, ref_doc, doc))
    order = order[mask[order]]
    run_ids = np.cumsum(x[order] > np.roll((x + length)[order], 1))
    run_starts = run_bounds(run_ids, doc[order], ref_doc[order], (y - x)[order])[:-1]
    length[order[run_starts]] = (
        np.maximum.reduceat((x + length)[order], run_starts) - x[order[run_starts]]
    )
    return np.sort(order[run_starts])


def _filter_dense_positions(positions: np.ndarray, rule: PassageConfig) -> np.ndarray:
    """Filter the sorted ``positions`` of repeated k-mers to those in regions dense enough to be part of a passage.

    An edit breaks at most k k-mers, so a passage of n words retains at least ``density * n - k + 1`` of them,
    regardless of which documents they match. The filter has no false negatives.
    """
    kmer_size = rule.seed_words
    density = 1 - kmer_size * (1 - rule.min_identity)
    min_kmers = max(math.ceil(density * rule.min_words - kmer_size + 1 - _EPSILON), 1)
    if len(positions) < min_kmers:
        return positions[:0]
    surplus = np.arange(len(positions)) - density * positions
    prefix_min = np.minimum.accumulate(surplus)
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    gains = suffix_max[min_kmers - 1 :] - prefix_min[: len(positions) - min_kmers + 1]
    is_dense = gains >= (density - 1) * kmer_size - _EPSILON - 4 * np.spacing(
        float(positions[-1])
    )
    return positions[np.convolve(is_dense, np.ones(min_kmers)) > 0]


def _find_unresolved_positions(
    starts: np.ndarray,
    ends: np.ndarray,
    long_starts: np.ndarray,
    long_ends: np.ndarray,
    rule: PassageConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the start positions of full runs that lie within one of the spans but not within any long diagonal.

    Consecutive positions are run-length encoded as a first position and a count.
    """
    start_limits = np.maximum(ends - rule.min_words + 1, starts)
    edges = np.concatenate(
        [starts, long_ends - rule.min_words + 1, start_limits, long_starts]
    )
    order = np.argsort(edges, kind="stable")
    is_inside = np.cumsum(np.where(order < len(edges) // 2, 1, -1))[:-1] > 0
    counts = np.diff(edges[order])
    is_unresolved = is_inside & (counts > 0)
    return edges[order][:-1][is_unresolved], counts[is_unresolved]


def _laid_out(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the document boundaries in sorted ``matches`` and each match's global offset across those documents."""
    bounds = run_bounds(matches[0])
    return (
        bounds,
        np.repeat(np.arange(len(bounds) - 1) << _POSITION_BITS, np.diff(bounds))
        + matches[1],
    )
