"""Word shingle sets ordered by ascending frequency, and prefix-filter blocking that never misses a similar pair."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lag,
    lead,
    shiftright,
    struct,
    when,
)

from netloft.llm.batches import (
    Columns,
    map_batches,
    map_text_batches,
    ranges,
    run_bounds,
    slice_text_batches,
)
from netloft.llm.words import WordSpans
from netloft.operators.joins import prepare_lookup
from netloft.session import settle

# Each shingle is packed into a long so that rare ones sort first: 3 bits of frequency level, 7 of inverted word
# length, and 53 of hash. The ordering doesn't affect results, but a good one keeps the blocks small.
_FREQUENCY_SHIFT = 60
_SHORTNESS_SHIFT = 53
_NUM_COUNTERS = 1 << 19
_NUM_STRIPES = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity settings: the shingle size in ``words`` and the Jaccard ``threshold`` that similar texts reach."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie above 0 and at most at 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return how many shared shingles each set may ignore as coincidental: about 1% of its required overlap."""
        return (sizes * self.ratio.numerator // self.ratio.denominator + 80) // 90


def shingle_sets(
    texts: pa.Array, shingle_size: int, frequency_levels: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, concatenated, and their bounds. A short text yields one shingle."""
    words = WordSpans(texts)
    remaining = words.remaining()
    starts = np.flatnonzero((remaining >= shingle_size) | (words.places == 0))
    cumulative_lengths = np.concatenate([[0], np.cumsum(words.lengths)])
    lengths = (
        cumulative_lengths[starts + np.minimum(remaining[starts], shingle_size)]
        - cumulative_lengths[starts]
    )
    hashes = (
        words.gram_hashes(shingle_size)[starts] >> np.uint64(64 - _SHORTNESS_SHIFT)
    ).astype(np.int64)
    shingles = hashes | np.maximum(127 - lengths, 0) << _SHORTNESS_SHIFT
    if frequency_levels is not None:
        shingles |= (
            frequency_levels[hashes % _NUM_COUNTERS].astype(np.int64)
            << _FREQUENCY_SHIFT
        )
    doc_indices = words.owners[starts]
    for start, end in pairwise(run_bounds(doc_indices).tolist()):
        shingles[start:end].sort()
    distinct = run_bounds(doc_indices, shingles)[:-1]
    return shingles[distinct], np.searchsorted(
        doc_indices[distinct], np.arange(len(texts) + 1)
    )


def _compute_digests(shingles: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingles[start:end])
        for start, end in pairwise(bounds.tolist())
    ]


def compute_shingle_stats(
    texts: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, np.ndarray]:
    """Compute each document's set ``size`` and ``digest``, and the shingle frequency levels, in a single pass.

    Shingles are hashed into a fixed number of counters. A counter that rises above the collision noise gets a
    frequency level from 1 to 7.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(_NUM_COUNTERS, np.int64)
        for batch in slice_text_batches(batches):
            shingles, bounds = shingle_sets(batch["text"], rule.words)
            np.add.at(counters, shingles % _NUM_COUNTERS, 1)
            yield {
                "doc_id": batch["doc_id"],
                "size": np.diff(bounds),
                "digest": _compute_digests(shingles, bounds),
            }
        if counters.any():
            yield {
                "stripe": range(_NUM_STRIPES),
                "counters": list(counters.reshape(_NUM_STRIPES, -1)),
            }

    def sum_counters(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = defaultdict(int)
        for batch in batches:
            for stripe, counters in zip(batch["stripe"].to_pylist(), batch["counters"]):
                totals[stripe] += counters.values.to_numpy()
        yield {"stripe": list(totals), "counters": list(totals.values())}

    stripe_schema = "stripe int, counters array<long>"
    stats = settle(
        map_batches(
            texts,
            count_shingles,
            f"doc_id long, size long, digest binary, {stripe_schema}",
        )
    )
    partial_counts = (
        stats.filter(col("stripe").isNotNull())
        .select("stripe", "counters")
        .repartition("stripe")
    )
    counts = np.zeros((_NUM_STRIPES, _NUM_COUNTERS // _NUM_STRIPES))
    for stripe, counters in map_batches(
        partial_counts, sum_counters, stripe_schema
    ).collect():
        counts[stripe] = counters
    median_count = np.median(counts)
    excess = np.maximum(
        (counts.ravel() - median_count) / (10 * np.sqrt(median_count + 25)), 1
    )
    frequency_levels = np.minimum(np.ceil(np.log2(excess) / 3), 7).astype(np.uint8)
    return (
        stats.filter(col("stripe").isNull()).select("doc_id", "size", "digest"),
        frequency_levels,
    )


def assign_candidate_blocks(
    texts: DataFrame, rule: SimilarityConfig, frequency_levels: np.ndarray
) -> DataFrame:
    """Return ``block``, ``doc_id`` and ``size`` rows such that any two distinct but similar sets share a block.

    Similar sets share some of their rarest shingles, and prefixes are long enough that this overlap exceeds both
    sets' ``spare`` allowances combined. Each shingle gives the sets containing it a vote for the block of the smallest
    one. A set drops its least-voted blocks, up to its allowance of votes, which prunes coincidental candidates.
    Among identical sets, at least the one with the lowest id is included.
    """
    levels_broadcast = texts.sparkSession.sparkContext.broadcast(frequency_levels)
    schema = "shingle long, doc_id long, size int, reach int, spare int"
    postings = map_text_batches(
        texts,
        lambda batch: _prefix_postings(batch, rule, levels_broadcast.value),
        schema,
    )

    # Rare shingles have few postings, so a window handles them. Frequent ones are salted, then aggregated and joined.
    is_frequent = shiftright("shingle", _FREQUENCY_SHIFT) > 0
    size_window = Window.partitionBy("shingle", "spread").orderBy("size", "doc_id")
    doc_key = struct("size", "doc_id")
    previous_in_range = lag("size").over(size_window).cast(
        "long"
    ) * rule.ratio.denominator >= (col("size").cast("long") * rule.ratio.numerator)
    annotated = postings.withColumn(
        "spread", when(is_frequent, col("doc_id"))
    ).withColumns(
        {
            "smallest": first(doc_key).over(
                size_window.rowsBetween(Window.unboundedPreceding, 0)
            )
        }
        | {
            "partnered": previous_in_range
            | (lead("size").over(size_window) <= col("reach"))
        }
    )
    filtered = settle(
        annotated.filter(is_frequent | col("partnered")).drop("spread", "partnered")
    )
    frequent_postings = filtered.filter(is_frequent).drop("smallest")
    frequent_stats = frequent_postings.groupBy("shingle").agg(
        F.min(doc_key).alias("smallest"), count("*").alias("holders")
    )
    smallest_lookup = prepare_lookup(
        frequent_stats.filter("holders > 1").drop("holders")
    )
    candidates = (
        filtered.filter(~is_frequent)
        .unionByName(frequent_postings.join(smallest_lookup, "shingle"))
        .filter("smallest.size <= reach")
    )
    votes = candidates.select(
        col("smallest.doc_id").alias("block"), "doc_id", "size", "spare"
    ).repartition("doc_id")
    running_total = F.sum("count").over(
        Window.partitionBy("doc_id").orderBy("count", desc("block"))
    )
    assignments = (
        votes.groupBy(*votes.columns)
        .count()
        .withColumn("so_far", running_total)
        .filter("so_far > spare")
    )
    return assignments.select("block", "doc_id", "size")


def _prefix_postings(
    batch: pa.RecordBatch, rule: SimilarityConfig, frequency_levels: np.ndarray
) -> Columns:
    """Return postings for each set's prefix: the shingles that can be among the first few shared with a similar set.

    ``reach`` is the maximum size of that other set, given that it lacks all but those few of the preceding shingles.
    """
    shingles, bounds = shingle_sets(batch["text"], rule.words, frequency_levels)
    doc_ids = batch["doc_id"].to_numpy()
    digests = _compute_digests(shingles, bounds)
    min_id_row_by_digest = {
        digests[row]: row for row in np.argsort(doc_ids)[::-1].tolist()
    }
    rows = np.array(sorted(min_id_row_by_digest.values()))
    sizes = np.diff(bounds)[rows]
    numerator, denominator = rule.ratio.as_integer_ratio()
    slack = rule.spare(sizes) + rule.spare(sizes * denominator // numerator)
    prefix_lengths = np.minimum(
        sizes * (denominator - numerator) // denominator + 1 + slack, sizes
    )
    size = np.repeat(sizes, prefix_lengths)
    skipped = np.maximum(ranges(-slack, prefix_lengths), 0)
    return {
        "shingle": shingles[ranges(bounds[rows], prefix_lengths)],
        "doc_id": np.repeat(doc_ids[rows], prefix_lengths),
        "size": size,
        "spare": rule.spare(size),
        "reach": np.minimum(
            (size - skipped) * (denominator + numerator) // numerator - size, 2**31 - 1
        ),
    }
