"""Exact Jaccard similarity self-join of documents on word shingles, using signature trees.

Text is split on ASCII whitespace and A-Z is lowercased. Documents are assigned to candidate blocks by their rarest
shingles, because a single tree over the whole corpus would have saturated bitmaps. Blocks are split into parts of
bounded weight. A tile is a pair of parts: a task builds a tree for each part and runs a dual-tree traversal.

For both operators, a text with fewer words than the shingle size yields one shingle, and a null or blank text has an
empty set and no matches. Texts are never truncated, the similarity threshold is inclusive, and empty input returns
no rows. Rows with the same id are assumed to be duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from netloft.llm.batches import Columns, rows_to_columns, map_groups
from netloft.llm.components import connected_components
from netloft.llm.shingles import (
    SimilarityConfig,
    assign_candidate_blocks,
    shingle_sets,
    compute_shingle_stats,
)
from netloft.llm.signature_tree import BitmapSignatures
from netloft.llm.tables import broadcast_decisions_if_small, select_texts
from netloft.operators.joins import prepare_lookup, prepare_lookup_with_stats
from netloft.session import settle

# A document's weight is 1, plus 1 per this many shingles, which bounds both the row count and byte size of a part.
_SHINGLES_PER_WEIGHT = 1024
_PAIRS_SCHEMA = "doc_id long, other_id long, n_shared long, jaccard double"
_STAR_EDGES_SCHEMA = "doc_id long, other_id long"


def similarity_components(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig(), part_weight: int = 512
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the minimum id in its connected component.

    Documents already known to be connected are not compared, so a large cluster of near-duplicates takes linear
    time. In a multi-part block, each document is first assigned to two parts, which connects such a cluster.
    Only documents outside the block's largest component are then compared with all others.
    """
    doc_sets, duplicates, members = _generate_candidates(docs, rule)
    oversized, stats = prepare_lookup_with_stats(
        _find_oversized_blocks(members, part_weight), count=count("*")
    )
    two_parts = array_distinct(
        array(*(_assign_part(coalesce("parts", lit(1)), seed) for seed in (1, 2)))
    )
    assigned = members.join(oversized, "block", "left").withColumn(
        "part", explode(two_parts)
    )
    tiles = assigned.withColumns({"facing": col("part"), "group": col("doc_id")})
    components = connected_components(
        _traverse_tiles(tiles, rule, _build_star_edges, _STAR_EDGES_SCHEMA).union(
            duplicates
        )
    )
    if stats["count"]:
        labeled = members.join(oversized.select("block"), "block").join(
            prepare_lookup(components), "doc_id", "left"
        )
        tiles = _build_cross_group_tiles(
            labeled.withColumn("group", coalesce("component_id", "doc_id")), part_weight
        )
        cross_edges = settle(
            _traverse_tiles(tiles, rule, _build_star_edges, _STAR_EDGES_SCHEMA)
        )
        if not cross_edges.isEmpty():
            components = connected_components(components.union(cross_edges))
    return doc_sets.join(components, "doc_id", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def find_similar_pairs(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig(), part_weight: int = 512
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the documents whose set duplicates another's.

    Pairs have ``doc_id``, a smaller ``other_id``, ``n_shared`` and ``jaccard``. Each set is represented by the
    minimum id among its documents. Duplicates have ``doc_id`` and that ``representative_id``.
    """
    _, duplicates, members = _generate_candidates(docs, rule)
    num_parts = coalesce("parts", lit(1))
    assigned = members.join(
        prepare_lookup(_find_oversized_blocks(members, part_weight)), "block", "left"
    )
    assigned = assigned.withColumns(
        {"part": _assign_part(num_parts), "group": col("doc_id")}
    )
    tiles = assigned.withColumn("facing", explode(sequence(lit(0), num_parts - 1)))
    return _traverse_tiles(tiles, rule, _pairs, _PAIRS_SCHEMA).distinct(), duplicates


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping the rows with the minimum id in each connected component."""
    duplicate_ids = (
        similarity_components(docs, rule)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(
        broadcast_decisions_if_small(duplicate_ids), "doc_id", "left_anti"
    ).select(docs["*"])


def _generate_candidates(
    docs: DataFrame, rule: SimilarityConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the shingle set sizes, the duplicate sets, and the candidate block members with their texts."""
    texts = select_texts(docs)
    doc_sets, frequencies = compute_shingle_stats(texts, rule)
    by_digest = doc_sets.filter("size > 0").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("doc_id").alias("representative_id"), count("*").alias("n")
    )
    duplicate_sets = doc_sets.join(
        prepare_lookup(digest_stats.filter("n > 1").drop("n")), "digest"
    ).filter("doc_id != representative_id")
    duplicates = settle(duplicate_sets.select("doc_id", "representative_id"))
    members = settle(
        assign_candidate_blocks(texts, rule, frequencies).join(
            duplicates, "doc_id", "left_anti"
        )
    )
    multi_doc_blocks = prepare_lookup(
        members.groupBy("block").count().filter("count > 1").select("block")
    )
    weight = expr(f"size div {_SHINGLES_PER_WEIGHT} + 1").alias("weight")
    candidates = prepare_lookup(
        members.join(multi_doc_blocks, "block").select("block", "doc_id", weight)
    )
    return doc_sets, duplicates, settle(texts.join(candidates, "doc_id"))


def _find_oversized_blocks(members: DataFrame, part_weight: int) -> DataFrame:
    return (
        members.groupBy("block")
        .agg(ceil(F.sum("weight") / part_weight).alias("parts"))
        .filter("parts > 1")
    )


def _assign_part(num_parts: Column, seed: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(seed)), num_parts)


def _build_cross_group_tiles(members: DataFrame, part_weight: int) -> DataFrame:
    """Build tiles covering every pair of members in a block, except pairs within its largest ``group``."""
    groups = members.groupBy("block", "group").agg(F.sum("weight").alias("weight"))
    blocks = groups.groupBy("block").agg(
        F.max(struct("weight", "group"))["group"].alias("core"),
        ceil((F.sum("weight") - F.max("weight")) / part_weight).alias("outer"),
        ceil(F.max("weight") / part_weight).alias("inner"),
    )
    in_core = col("group") == col("core")
    outer_parts = col("outer")
    inner_parts = col("inner")
    part = when(in_core, outer_parts + _assign_part(inner_parts)).otherwise(
        _assign_part(outer_parts)
    )
    paired_parts = sequence(
        lit(0), when(in_core, outer_parts).otherwise(outer_parts + inner_parts) - 1
    )
    multi_group_members = members.join(
        prepare_lookup(blocks.filter(outer_parts > 0)), "block"
    )
    return multi_group_members.withColumn("part", part).withColumn(
        "facing", explode(paired_parts)
    )


def _traverse_tiles(
    tiles: DataFrame, rule: SimilarityConfig, emit_rows: Callable, schema: str
) -> DataFrame:
    """Run the dual-tree traversal on each (``part``, ``facing``) tile and pass its matches to ``emit_rows``.

    A row's ``group`` is the minimum id it is known to be connected to, or its own id.
    """

    def process_batch(batch: pa.RecordBatch, tile_bounds: np.ndarray) -> Columns:
        shingles, bounds = shingle_sets(batch["text"], rule.words)
        parts = batch["part"].to_numpy()
        groups = batch["group"].to_numpy()
        ratio, rows = rule.ratio, []
        for start, end in pairwise(tile_bounds):
            signatures = BitmapSignatures(
                shingles[bounds[start] : bounds[end]], np.diff(bounds[start : end + 1])
            )
            tile_parts, tile_groups = parts[start:end], groups[start:end].copy()
            trees = [
                signatures.tree(np.flatnonzero(tile_parts == part), ratio)
                for part in {tile_parts[0], tile_parts[-1]}
            ]
            rows += emit_rows(
                signatures.links(trees[0], trees[-1], ratio, tile_groups),
                signatures.sizes,
                tile_groups,
            )
        return rows_to_columns(schema, rows)

    tile_key = least("part", "facing").alias("low"), greatest("part", "facing").alias(
        "high"
    )
    keyed = tiles.select("block", *tile_key, "part", "group", "text")
    return map_groups(
        keyed, ["block", "low", "high"], ["part", "group"], process_batch, schema
    )


def _pairs(
    links: Iterator[tuple], sizes: np.ndarray, groups: np.ndarray
) -> Iterator[tuple]:
    for left, right, overlap in links:
        jaccard = overlap / (sizes[left] + sizes[right] - overlap)
        yield max(groups[left], groups[right]), min(
            groups[left], groups[right]
        ), overlap, jaccard


def _build_star_edges(
    links: Iterator[tuple], sizes: np.ndarray, groups: np.ndarray
) -> set[tuple]:
    """Merge ``groups`` in place as links arrive, and return an edge from each merged group to its new minimum id."""
    original_groups = groups.tolist()
    for left, right, _ in links:
        groups[groups == max(groups[left], groups[right])] = min(
            groups[left], groups[right]
        )
    return {
        (old, new) for old, new in zip(original_groups, groups.tolist()) if old != new
    }
