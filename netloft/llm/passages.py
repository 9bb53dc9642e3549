"""Substring deduplication by collinear chaining: find exact and near-duplicate passages across documents.

Word k-mer seeds match each document against earlier ones. The matches are chained, and the words around each chain
are fetched from both documents and aligned. These excerpts overlap and can be larger in total than the texts. Each
text is therefore shuffled only once, and the spans that its excerpts cover are stored in compressed bundles. Excerpts
are then extracted from the bundles and aligned in multiple passes, each handling a subset of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, pmod, spark_partition_id, struct

from netloft.llm.batches import (
    SLICE_BYTES,
    Columns,
    bounds_from_sizes,
    map_batches,
    map_groups,
    map_text_batches,
    run_bounds,
    merge_spans,
)
from netloft.llm.chaining import (
    Alignment,
    Anchor,
    align_chain,
    find_collinear_chains,
    lcs_length,
    expand_alignment,
)
from netloft.llm.packets import (
    PACKET_SCHEMA,
    Buckets,
    assign_buckets,
    compress_columns,
    decompress_columns,
    run_in_passes,
    map_buckets,
    encode_packets,
    pass_count,
    materialize_and_clean_shuffle,
    unpack,
)
from netloft.llm.seeds import PassageConfig, anchors_by_document, find_seed_matches
from netloft.llm.spans import rewrite_documents
from netloft.llm.tables import select_texts
from netloft.llm.words import WordSpans

# Approximate size of the excerpts or texts in one pass, as a fraction of the corpus word count.
_EXCERPT_PASS_FRACTION = 0.75
# Taking ids modulo a prime spreads them over all passes, even if they have a regular stride.
_PRIME = 8191

_CHAINS_SCHEMA = f"{PACKET_SCHEMA}, words long"
_SIDES_SCHEMA = "doc_id long, chain int, side int, holder long, anchors array<array<int>>, start int, end int"
_EXCERPT_BUNDLES_SCHEMA = "cuts binary, text binary"
_EXCERPTS_SCHEMA = "doc_id long, chain int, side int, holder long, anchors array<array<int>>, origin long, text binary"
_PASSAGES_SCHEMA = (
    "doc_id long, start long, end long, first_doc_id long, first_start long, first_end long, n_words long, "
    "identity double"
)


def find_duplicate_passages(
    docs: DataFrame, rule: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return one row for each passage that also occurs in a document with a smaller id.

    A passage spans ``start`` to ``end`` in ``doc_id`` and ``first_start`` to ``first_end`` in ``first_doc_id``
    (code points, end-exclusive), and has ``n_words`` and ``identity``. Passages in a document may overlap, but none
    is contained in another. Matching ignores whitespace and ASCII case. Any run of ``min_words`` words shared with an
    earlier document is covered by passages. An edited passage always shares a seed with its source, but can be
    missed if every k-mer and k-mer pair that they share first occurs in a dissimilar text.

    Texts are never truncated. Null, empty and short texts yield no passages, nor does empty input. Repeats within
    one document are ignored, and therefore so are duplicate rows. If several earlier documents match, the first is
    reported.
    """
    texts = select_texts(docs)
    word_counts = map_text_batches(
        texts,
        lambda batch: {"words": [len(WordSpans(batch["text"]).starts)]},
        "words long",
    )
    corpus_words = _total_words(word_counts)
    chains = materialize_and_clean_shuffle(
        map_buckets(
            find_seed_matches(texts, corpus_words, rule),
            partial(_build_chain_packets, rule=rule),
            _CHAINS_SCHEMA,
        )
    )
    excerpt_words = _total_words(chains)
    words_per_pass = int(corpus_words * _EXCERPT_PASS_FRACTION)
    bundles = _fetch_excerpt_bundles(
        texts,
        chains,
        pass_count(max(corpus_words, excerpt_words), words_per_pass),
        rule,
    )
    return _align_excerpt_bundles(
        bundles, pass_count(excerpt_words, words_per_pass), rule
    )


def remove_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return all rows of ``docs`` with the passages removed from ``text``, keeping first occurrences and null texts."""
    return rewrite_documents(docs, passages, "")


def _total_words(df: DataFrame) -> int:
    return df.agg(F.sum("words")).first()[0] or 0


def _fetch_excerpt_bundles(
    texts: DataFrame, chains: DataFrame, passes: int, rule: PassageConfig
) -> DataFrame:
    """Fetch the text spans that the chains need. Each pass joins a subset of the texts with all requests for them."""

    def build_pass_requests(
        number: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for _, rows in unpack(batches):
            doc_ids, _, partner_ids, *_ = rows
            for side, holder_ids in enumerate((doc_ids, partner_ids)):
                yield _build_excerpt_requests(
                    rows.compress(holder_ids % _PRIME % passes == number, axis=1),
                    side,
                    rule,
                )

    def run_pass(number: int) -> DataFrame:
        in_pass = pmod("holder", _PRIME) % passes == number
        sides = map_batches(chains, partial(build_pass_requests, number), _SIDES_SCHEMA)
        # Limit skew: a heavily duplicated document is read once per requesting task, and each request list is
        # bounded by that task's output.
        request = struct("doc_id", "chain", "side", "anchors", "start", "end")
        grouped = sides.withColumn("task", spark_partition_id()).groupBy(
            "holder", "task"
        )
        requests = (
            grouped.agg(collect_list(request).alias("requests"))
            .drop("task")
            .hint("merge")
        )
        return map_text_batches(
            texts.toDF("holder", "text").filter(in_pass).join(requests, "holder"),
            _bundle_excerpts,
            _EXCERPT_BUNDLES_SCHEMA,
        )

    return run_in_passes(passes, run_pass)


def _align_excerpt_bundles(
    bundles: DataFrame, passes: int, rule: PassageConfig
) -> DataFrame:
    # Each pass extracts only a fraction of a partition's excerpts, so coalesce by a factor of the number of passes.
    coalesced = bundles.coalesce(max(bundles.rdd.getNumPartitions() // passes, 1))

    def run_pass(number: int) -> DataFrame:
        excerpts = map_batches(
            coalesced,
            partial(_unpack_excerpts, number=number, passes=passes),
            _EXCERPTS_SCHEMA,
        )
        return map_groups(
            excerpts,
            ["doc_id"],
            ["chain", "side"],
            lambda batch, _: _align_batch(batch, rule),
            _PASSAGES_SCHEMA,
        )

    return run_in_passes(passes, run_pass)


def _build_chain_packets(blocks: Buckets, rule: PassageConfig) -> Iterator[Columns]:
    """Yield a packet of chains for each block, with the total number of ``words`` in their excerpts."""
    for block, matches in blocks:
        chains = np.fromiter(_chain_anchors(matches, rule), (np.int64, 6)).T
        num_words = sum(
            (side["end"] - side["start"]).sum()
            for side in (
                _build_excerpt_requests(chains, 0, rule),
                _build_excerpt_requests(chains, 1, rule),
            )
        )
        yield encode_packets(chains, block) | {"words": [num_words]}


def _chain_anchors(
    matches: np.ndarray, rule: PassageConfig
) -> Iterator[tuple[int, ...]]:
    """Yield (doc_id, chain index, partner id, x, y, length) for each anchor of each chain.

    A chain already covered by exact passages is skipped, unless one of its anchors is itself a passage.
    """
    for doc_id, anchors_by_partner in anchors_by_document(matches, rule):
        chains = []
        for partner_id, anchors in anchors_by_partner.items():
            if len(anchors) == 1:
                chains.append((partner_id, anchors))
                continue
            for chain in find_collinear_chains(anchors, rule.gap_cost):
                gaps = (
                    max(b.x - a.x, b.y - a.y) - a.length for a, b in pairwise(chain)
                )
                split_points = [
                    0,
                    *(
                        index
                        for index, gap in enumerate(gaps, 1)
                        if gap >= rule.min_words
                    ),
                    len(chain),
                ]
                chains += [
                    (partner_id, chain[start:end])
                    for start, end in pairwise(split_points)
                ]
        chains.sort(
            key=lambda entry: (-sum(anchor.length for anchor in entry[1]), entry)
        )
        covered = np.zeros(
            max(anchor.x + anchor.length for _, chain in chains for anchor in chain),
            bool,
        )
        for chain_index, (partner_id, chain) in enumerate(chains):
            xs, _, lengths = zip(*chain)
            chain_coverage = covered[xs[0] : max(map(add, xs, lengths))]
            if max(lengths) >= rule.min_words or not chain_coverage.all():
                for x, y, length in chain:
                    covered[x : x + length] |= length >= rule.min_words
                    yield doc_id, chain_index, partner_id, x, y, length


def _build_excerpt_requests(
    chains: np.ndarray, side: int, rule: PassageConfig
) -> Columns:
    """Return each chain's word range in its document (side 0) or partner (side 1), with anchors relative to it."""
    doc_ids, chain_indices, partner_ids, xs, ys, lengths = chains
    holder_ids, positions = (partner_ids, ys) if side else (doc_ids, xs)
    bounds = run_bounds(doc_ids, chain_indices)
    first_rows = bounds[:-1]
    starts = np.maximum(positions[first_rows] - rule.min_words, 0)
    flat = (
        np.column_stack([positions - np.repeat(starts, np.diff(bounds)), lengths])
        .ravel()
        .astype(np.int32)
    )
    return {
        "doc_id": doc_ids[first_rows],
        "chain": chain_indices[first_rows],
        "side": np.full(len(first_rows), side),
        "holder": holder_ids[first_rows],
        "anchors": pa.ListArray.from_arrays(
            bounds, pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, 2), flat)
        ),
        "start": starts,
        "end": np.maximum.reduceat(positions + lengths, first_rows) + rule.min_words,
    }


def _bundle_excerpts(batch: pa.RecordBatch) -> Columns:
    """Build one compressed row: the requested spans concatenated in ``text``, and excerpt metadata in ``cuts``."""
    encoded_texts, requests = (
        batch["text"].dictionary_encode(),
        batch["requests"].flatten(),
    )
    words = WordSpans(encoded_texts.dictionary)
    rows = pc.list_parent_indices(batch["requests"]).to_numpy()
    text_indices = encoded_texts.indices.to_numpy()[rows]
    non_empty = np.flatnonzero(words.counts[text_indices])
    if not len(non_empty):
        return {}
    requests, rows, text_indices = (
        requests.take(non_empty),
        rows[non_empty],
        text_indices[non_empty],
    )
    first_words, last_words = (
        np.minimum(
            words.bounds[text_indices] + position, words.bounds[text_indices + 1] - 1
        )
        for position in (
            requests.field("start").to_numpy(),
            requests.field("end").to_numpy() - 1,
        )
    )
    starts = words.starts[first_words]
    ends = words.ends[last_words]
    order = np.argsort(first_words)
    merged_starts, merged_ends = merge_spans(starts[order], ends[order], 0)
    skipped_bytes = merged_starts - bounds_from_sizes(merged_ends - merged_starts)[:-1]
    metadata = {
        name: requests.field(name) for name in ("doc_id", "chain", "side", "anchors")
    } | {
        "holder": batch["holder"].take(rows),
        "origin": words.character_offsets(text_indices, starts),
        "start": starts
        - skipped_bytes[np.searchsorted(merged_starts, starts, "right") - 1],
        "size": ends - starts,
    }
    text = b"".join(
        words.data[start:end]
        for start, end in zip(merged_starts.tolist(), merged_ends.tolist())
    )
    return {"cuts": [compress_columns(metadata)], "text": [zstandard.compress(text)]}


def _unpack_excerpts(
    batches: Iterator[pa.RecordBatch], number: int, passes: int
) -> Iterator[Columns]:
    """Decompress the bundles and yield the excerpts for the documents in pass ``number``."""
    for bundle in (row for batch in batches for row in batch.to_pylist()):
        metadata, text = decompress_columns(bundle["cuts"]), zstandard.decompress(
            bundle["text"]
        )
        metadata = metadata.filter(
            assign_buckets(metadata["doc_id"].to_numpy(), passes) == number
        )
        for low, high in pairwise(
            run_bounds(np.cumsum(metadata["size"].to_numpy()) // SLICE_BYTES)
        ):
            columns = dict(zip(metadata.column_names, metadata[low:high].columns))
            spans = zip(
                columns["start"].to_numpy().tolist(),
                columns["size"].to_numpy().tolist(),
            )
            yield columns | {
                "text": [text[start : start + size] for start, size in spans]
            }


def _find_chain_passages(
    left: list[int], right: list[int], chain: list[Anchor], rule: PassageConfig
) -> Iterator[Alignment]:
    # Most short chains are spurious matches, which an LCS length check rejects faster than a full alignment.
    if len(left) < 4 * rule.min_words and lcs_length(left, right) < int(
        rule.min_words * rule.min_identity
    ):
        return
    previous = Alignment(0, 0, 0, 0, 0)
    for core in align_chain(left, right, chain, rule.max_gap, rule.min_identity):
        is_covered = previous.x <= core.x and core.x_end <= previous.x_end
        if not is_covered and (
            passage := expand_alignment(
                left, right, core, rule.min_words, rule.min_identity
            )
        ):
            yield (previous := passage)


def _shared_word_upper_bounds(
    words: WordSpans, hashes: np.ndarray, sides: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the words each side-0 excerpt shares with its side-1 excerpt, ignoring order."""
    is_partner = np.append(False, sides[:-1] < sides[1:])[words.owners]
    # Each key packs the side-0 row index, 31 bits of the word hash, and the side bit.
    keys = np.sort(
        (words.owners - is_partner) << 32
        | hashes.view(np.int64) & 0xFFFFFFFE
        | is_partner
    )
    bounds = run_bounds(keys)
    distinct_keys = keys[bounds[:-1]]
    counts = np.diff(bounds)
    shared = np.flatnonzero(distinct_keys[:-1] ^ distinct_keys[1:] == 1)
    return np.bincount(
        distinct_keys[shared] >> 32,
        np.minimum(counts[shared], counts[shared + 1]),
        len(sides),
    )


def _align_batch(batch: pa.RecordBatch, rule: PassageConfig) -> Columns:
    words = WordSpans(batch["text"])
    anchors = batch["anchors"].flatten().flatten().to_numpy().reshape(-1, 2)
    hashes = words.hashes()
    anchor_bounds = bounds_from_sizes(batch["anchors"].value_lengths().to_numpy())
    doc_ids, sides, holder_ids, origins = (
        batch[name].to_numpy() for name in ("doc_id", "side", "holder", "origin")
    )
    alignments, identities = [], []
    is_candidate = _shared_word_upper_bounds(words, hashes, sides)[:-1] >= int(
        rule.min_words * rule.min_identity
    )
    for row in np.flatnonzero(is_candidate & (sides[:-1] < sides[1:])).tolist():
        left, right = (
            hashes[words.bounds[side] : words.bounds[side + 1]].tolist()
            for side in (row, row + 1)
        )
        side_anchors = (
            anchors[anchor_bounds[side] : anchor_bounds[side + 1]].tolist()
            for side in (row, row + 1)
        )
        chain = [Anchor(x, y, length) for (x, length), (y, _) in zip(*side_anchors)]
        for alignment in _find_chain_passages(left, right, chain, rule):
            alignments.append((row, *alignment))
            identities.append(alignment.identity)
    if not alignments:
        return {}

    def to_char_span(
        rows: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> list[np.ndarray]:
        byte_offsets = (
            words.starts[words.bounds[rows] + start],
            words.ends[words.bounds[rows] + end - 1],
        )
        return [
            origins[rows] + words.character_offsets(rows, offsets)
            for offsets in byte_offsets
        ]

    rows, x, y, x_end, y_end, _ = np.transpose(alignments)
    (start, end), (first_start, first_end) = to_char_span(rows, x, x_end), to_char_span(
        rows + 1, y, y_end
    )
    passages = {
        "doc_id": doc_ids[rows],
        "start": start,
        "end": end,
        "n_words": x_end - x,
        "identity": np.array(identities),
    }
    passages |= {
        "first_doc_id": holder_ids[rows + 1],
        "first_start": first_start,
        "first_end": first_end,
    }
    max_end_by_doc, maximal_indices = {}, []
    for index in np.lexsort((holder_ids[rows + 1], -end, start)).tolist():
        if end[index] > max_end_by_doc.get(doc_ids[rows[index]], -1):
            max_end_by_doc[doc_ids[rows[index]]] = end[index]
            maximal_indices.append(index)
    return {name: values[sorted(maximal_indices)] for name, values in passages.items()}
