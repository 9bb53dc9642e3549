"""Test the Jaccard similarity join against a brute-force all-pairs comparison. All texts built here are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from netloft.llm import queries
from netloft.llm.jaccard import (
    find_similar_pairs,
    similarity_components,
    drop_near_duplicates,
)
from netloft.llm.shingles import SimilarityConfig
from netloft.llm.signature_tree import BitmapSignatures
from tests.llm.texts import documents, generate_text, read_document_texts, words
from tests.support import assert_rows_equal

SIMILARITY_CONFIG = SimilarityConfig(words=4, threshold=0.85)


def shingles(text, size):
    tokens = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, min(len(tokens), 1)))
    }


def brute_force_similar_pairs(shingle_sets, threshold):
    ids_by_size = sorted(
        (doc_id for doc_id in shingle_sets if shingle_sets[doc_id]),
        key=lambda doc_id: len(shingle_sets[doc_id]),
    )
    numerator, denominator = threshold.as_integer_ratio()
    for left, right in combinations(ids_by_size, 2):
        if (
            len(shingle_sets[left]) * denominator
            >= len(shingle_sets[right]) * numerator
        ):
            overlap = len(shingle_sets[left] & shingle_sets[right])
            if overlap * denominator >= numerator * (
                union_size := len(shingle_sets[left])
                + len(shingle_sets[right])
                - overlap
            ):
                yield max(left, right), min(left, right), overlap, overlap / union_size


def brute_force_components(texts, rule):
    shingle_sets = {
        doc_id: shingles(text, rule.words) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right, _, _ in brute_force_similar_pairs(shingle_sets, rule.ratio):
        if right not in components[left]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    ]


@pytest.fixture(scope="module")
def awkward() -> dict:
    rng = random.Random(5)
    base_words = words(1, 120)
    texts = []
    for i in range(450):
        edited_words = base_words[: rng.choice([120, 120, 112, 100])]
        for position in rng.sample(range(100), rng.randint(0, 3)):
            edited_words[position] = f"edit{i % 40}"
        texts.append(" ".join(edited_words))
    sliding_window_words = words(2, 400)
    texts += [
        " ".join(sliding_window_words[start : start + 103])
        for start in range(0, 290, 8)
    ]
    texts += [" ".join(words(3, count)) for count in (103, 88)] + [
        " ".join(words(4, count)) for count in (103, 87)
    ]
    texts += [f"{generate_text(6, 60)} {generate_text(100 + i, 20)}" for i in range(30)]
    texts += [None, None, "", " \n\t", "One", "one ", "one two", "ONE\ttwo", "É", "é"]
    texts += ["a\xa0b", "a b", "x " * 9, "x " * 4]
    texts += [generate_text(7, 150_000), generate_text(7, 149_000)]
    return dict(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


@pytest.mark.parametrize("part_weight", [512, 12])
def test_components_match_brute_force(spark, awkward, part_weight):
    result_df = similarity_components(
        documents(spark, awkward).repartition(3), SIMILARITY_CONFIG, part_weight
    )
    assert_rows_equal(result_df, brute_force_components(awkward, SIMILARITY_CONFIG))


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, awkward):
    shingle_sets = {
        doc_id: frozenset(shingles(text, 5))
        for doc_id, text in sorted(awkward.items(), reverse=True)
    }
    min_id_by_set = {
        shingle_set: doc_id for doc_id, shingle_set in shingle_sets.items()
    }
    pairs_df, duplicates_df = find_similar_pairs(
        documents(spark, awkward), part_weight=60
    )
    assert_rows_equal(
        pairs_df,
        brute_force_similar_pairs(
            {doc_id: shingle_set for shingle_set, doc_id in min_id_by_set.items()},
            Fraction(4, 5),
        ),
    )
    assert_rows_equal(
        duplicates_df,
        [
            (doc_id, min_id_by_set[s])
            for doc_id, s in shingle_sets.items()
            if s and min_id_by_set[s] != doc_id
        ],
    )


def test_near_duplicate_cluster_yields_only_spanning_tree_edges():
    tokens = np.concatenate([[*range(100), 1000 + i] for i in range(600)])
    signatures = BitmapSignatures(tokens, np.full(600, 101))
    component_ids = np.arange(600)
    num_edges = 0
    tree = signatures.tree(np.arange(600), SIMILARITY_CONFIG.ratio)
    for num_edges, (left, right, overlap) in enumerate(
        signatures.links(tree, tree, SIMILARITY_CONFIG.ratio, component_ids), 1
    ):
        component_ids[component_ids == component_ids[left]] = component_ids[right]
        assert overlap == 100
    assert num_edges == 599


def test_deduplication_keeps_one_doc_id_per_cluster_and_all_columns(spark):
    rows = [
        (3, generate_text(1, 200)),
        (2, generate_text(1, 198)),
        (2, generate_text(1, 198)),
        (4, None),
        (5, None),
        (None, "no id"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), rows[1:])


def test_handles_empty_input(spark):
    assert similarity_components(documents(spark, [])).isEmpty()


def test_near_copy_groups_match_brute_force(spark, corpus):
    assert_rows_equal(
        queries.near_copy_groups(spark, corpus),
        brute_force_components(read_document_texts(corpus), SIMILARITY_CONFIG),
    )
