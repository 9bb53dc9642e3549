"""Tests for tokenizer edge cases, typed document fields and the stored index lifecycle."""

import random
from datetime import date

import pytest
from pyspark.sql.functions import inline

from netloft.operators.documents import DocumentMapping, build_typed_fields
from netloft.operators.joins import RESOURCE_BROADCAST_THRESHOLD_KEY
from netloft.operators.search import boolean_search, keyword_search
from netloft.operators.segmentation import find_best_segmentation
from netloft.operators.tokens import Lexicon, all_tokens, smart_tokens
from netloft.plans.search_index import IndexChange, SearchIndex
from netloft.session import session_setting
from netloft.sources.folders import ConcurrentModificationError
from tests.models.search import Token, Tokenizer, resolve_ambiguity
from tests.support import assert_rows_equal, get_query_plan, collect_rows, table

WORDS = {
    "研究",
    "研究生",
    "生命",
    "究生命",
    "究生命力量",
    "命",
    "a研",
    "一个",
    "个人",
    "万元",
    "1a",
    "é a",
}
UNITS = {"个", "元", "千克"}
LEXICON_SCHEMA = "entry string, is_word boolean, is_unit boolean, is_stop boolean"
NOTES_MAPPING = DocumentMapping("id", "n", texts={"text": "text"}, exact={"tag": "tag"})


def make_lexicon(spark) -> Lexicon:
    entries = [
        (entry, entry in WORDS, entry in UNITS, False)
        for entry in sorted(WORDS | UNITS)
    ]
    return Lexicon(table(spark, LEXICON_SCHEMA, entries))


def notes(spark, *rows):
    return table(spark, "id string, n int, text string, tag string", rows)


def test_smart_tokens_prefers_balanced_word_lengths_and_merges_quantities(spark):
    texts_df = table(spark, "id int, text string", [(1, "研究生命 Win-10 3万个")])
    tokens_df = smart_tokens(texts_df, ["id"], "text", make_lexicon(spark)).orderBy(
        "start_pos"
    )
    assert collect_rows(tokens_df.select("term", "type")) == [
        ("研究", "word"),
        ("生命", "word"),
        ("win-10", "mixed"),
        ("3万个", "quantity"),
    ]


def test_shared_first_character_of_discarded_candidates_is_emitted_once(spark):
    tokens_df = smart_tokens(
        table(spark, "id int, text string", [(1, "研究生命力量")]),
        ["id"],
        "text",
        make_lexicon(spark),
    )
    assert_rows_equal(
        tokens_df.select("term", "type"), [("研", "char"), ("究生命力量", "word")]
    )


def test_tokenizers_match_reference_on_random_small_alphabet_lexicon(spark):
    rng = random.Random(9)
    alphabet = "甲乙丙一千a1."
    words, units = (
        {"".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(n)}
        for n in (120, 12)
    )
    words -= {"甲", "乙", "一"}
    entries = [
        (entry, entry in words, entry in units, False)
        for entry in sorted(words | units)
    ]
    lexicon = Lexicon(table(spark, LEXICON_SCHEMA, entries))
    reference = Tokenizer(words, units)
    rows = [
        (doc_id, "".join(rng.choices(alphabet + " ", k=60))) for doc_id in range(500)
    ]
    for tokenize, reference_tokenize in (
        (all_tokens, reference.candidates),
        (smart_tokens, reference.smart),
    ):
        tokens_df = tokenize(
            table(spark, "id int, text string", rows), ["id"], "text", lexicon
        )
        assert_rows_equal(
            tokens_df,
            [
                (doc_id, *token)
                for doc_id, text in rows
                for token in reference_tokenize(text)
            ],
        )


@pytest.mark.parametrize("broadcast_limit", [2**20, 0])
def test_densely_overlapping_tokens_match_reference_with_broadcast_or_shuffled_lexicon(
    spark, broadcast_limit
):
    rng = random.Random(5)
    reference = Tokenizer(WORDS, UNITS)
    fragments = [*sorted(WORDS | UNITS), *"一千万1a.,-éÀ \n"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=4000 if doc_id < 2 else 15)))
        for doc_id in range(400)
    ]
    texts_df = table(spark, "id int, text string", rows)
    with session_setting(spark, RESOURCE_BROADCAST_THRESHOLD_KEY, broadcast_limit):
        lexicon = make_lexicon(spark)
    for tokenize, reference_tokenize in (
        (all_tokens, reference.candidates),
        (smart_tokens, reference.smart),
    ):
        tokens_df = tokenize(texts_df, ["id"], "text", lexicon)
        assert ("Broadcast" in get_query_plan(tokens_df)) == bool(broadcast_limit)
        assert_rows_equal(
            tokens_df,
            [
                (doc_id, *token)
                for doc_id, text in rows
                for token in reference_tokenize(text)
            ],
        )


def test_cluster_of_100k_spans_is_segmented_without_splitting(spark):
    texts_df = table(spark, "id int, text string", [(1, "b2" * 50_000)])
    tokens_df = smart_tokens(texts_df, ["id"], "text", make_lexicon(spark))
    assert_rows_equal(
        tokens_df.select("start_pos", "end_pos", "type"), [(0, 100_000, "mixed")]
    )
    assert (
        len(find_best_segmentation([(start, start + 2) for start in range(20_000)]))
        == 10_000
    )


def test_find_best_segmentation_matches_backtracking_reference():
    rng = random.Random(11)
    for _ in range(3000):
        spans = {
            (start, start + rng.randint(1, 6))
            for start in rng.choices(range(14), k=rng.randint(1, 14))
        }
        sorted_spans = sorted(spans, key=lambda span: (span[0], -span[1]))
        expected = resolve_ambiguity(
            [
                Token(start, end, "x" * (end - start), "word")
                for start, end in sorted_spans
            ]
        )
        assert find_best_segmentation(sorted_spans) == [token[:2] for token in expected]


def test_typed_field_names_are_derived_from_nested_schema(spark):
    nested_columns = "parts array<struct<size:bigint>>, marks map<string,array<float>>"
    schema = f"price double, day date, tags array<string>, {nested_columns}"
    df = table(
        spark,
        schema,
        [(5e-324, date(2024, 2, 1), ["a", None], [{"size": 1}, None], {"K": [1.5]})],
    )
    expected = [
        ("day_date", "2024-02-01T00:00:00Z"),
        ("tags_mt", "a"),
        ("size_ml", "1"),
        ("marks_K_mf", "1.5"),
    ]
    assert_rows_equal(
        df.select(inline(build_typed_fields(df.schema, texts=["tags"]))), expected
    )


def test_typed_postings_handle_null_empty_and_duplicate_records(spark, tmp_path):
    field_values = [
        ("n_mi", "1"),
        ("t_mt", "y x"),
        ("n_mi", "2"),
        ("t_mt", None),
        ("n_mi", "1"),
        ("t_mt", "x"),
    ]
    rows = [
        *[("a", 2, field_values)] * 2,
        ("a", 1, [("n_mi", "9")]),
        (
            "b",
            None,
            [
                None,
                (None, "v"),
                ("s_s", None),
                ("s_s", None),
                ("s_s", ""),
                ("t_t", ""),
                ("u_t", None),
            ],
        ),
        ("c", 1, None),
        ("", 1, []),
        ("long", 1, [("n_mi", str(i % 2)) for i in range(20_000)]),
        (None, 1, field_values),
    ]
    records_df = table(
        spark, "id string, n int, fields array<struct<field:string,value:string>>", rows
    )
    index = SearchIndex(
        spark,
        str(tmp_path),
        DocumentMapping("id", "n", exact={"id": "id"}, typed="fields"),
        shards=2,
    )
    assert index.add(records_df.limit(0), make_lexicon(spark)) == IndexChange()
    assert index.add(records_df, make_lexicon(spark)) == IndexChange(added=5, skipped=1)
    expected = [
        *(("id", key, key, 1, [0]) for key in ("a", "b", "c", "long")),
        ("n_mi", "1", "a", 2, [0, 0]),
        ("n_mi", "2", "a", 1, [0]),
        ("t_mt", "y", "a", 1, [0]),
        ("t_mt", "x", "a", 2, [2, 4]),
        ("s_s", None, "b", 2, [0, 0]),
        ("s_s", "", "b", 1, [0]),
        *(("n_mi", term, "long", 10_000, [0] * 10_000) for term in "01"),
    ]
    assert_rows_equal(index.postings().drop("change", "shard"), expected)


@pytest.mark.parametrize("threshold", ["10m", "600", "-1"])
def test_boolean_search_edge_cases_across_broadcast_thresholds(
    spark, tmp_path, threshold
):
    lexicon = make_lexicon(spark)
    index = SearchIndex(spark, str(tmp_path), NOTES_MAPPING, shards=2)
    duplicates = [("a", 1, "ant bee cat", "x")] * 2
    index.add(
        notes(
            spark,
            *duplicates,
            ("b", 1, "bee", None),
            ("c", 1, None, "x"),
            (None, 1, "bee", "x"),
        ),
        lexicon,
    )
    any_text = ("text", "range", None)
    has_bee = ("text", "keyword", "BEE")
    has_tag = ("tag", "term", "x")
    rows = [
        *[(1, 1, 0, False, *any_text), (2, 1, 0, False, *has_tag)],
        *[(3, 2, 0, False, *any_text), (4, 2, 0, False, "tag", "term", None)],
        *[
            (5, 3, 5, False, *has_bee),
            (6, 3, 6, False, *any_text),
            (7, 3, 0, True, *has_tag),
        ],
        *[(8, 4, 0, True, *has_tag), (9, 4, 1, False, "text", "keyword", None)],
        *[(10, 5, 0, None, *has_tag), (11, 5, 0, False, *has_bee)],
        *[(12, 6, 0, False, *has_tag)] * 2,
        (13, None, None, False, *has_tag),
        (None, 7, 0, False, *has_tag),
    ]
    schema = "clause_id int, query_id int, and_group int, negated boolean, field string, op string, lo string"
    range_columns = "hi string, lo_inclusive boolean, hi_inclusive boolean"
    clauses_df = table(
        spark, f"{schema}, {range_columns}", [(*row, None, None, None) for row in rows]
    )
    expected = [(1, "a"), (3, "b"), (5, "a"), (5, "b"), (None, "a"), (None, "c")]
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", threshold):
        for predicate, expected_matches in (
            ("true", expected),
            ("query_id IS NULL", expected[-2:]),
            ("query_id = 0", []),
        ):
            assert_rows_equal(
                boolean_search(
                    clauses_df.filter(predicate),
                    index.postings(),
                    index.terms(),
                    lexicon,
                ),
                expected_matches,
            )


def test_index_changes_are_atomic_and_snapshot_isolated(spark, tmp_path):
    lexicon, path = make_lexicon(spark), str(tmp_path)
    index = SearchIndex(spark, path, NOTES_MAPPING, shards=2)
    base_df = notes(
        spark,
        ("a", 5, "old old", None),
        ("b", 1, "old 研究", "x"),
        ("c", 1, "gone", "y"),
        (None, 1, "k", None),
    )
    assert index.add(base_df, lexicon) == IndexChange(added=3, skipped=1)
    stale_index = SearchIndex(spark, path)

    for _ in range(2):
        assert index.add(notes(spark, ("a", 1, "new", "x")), lexicon) == IndexChange(
            added=1, removed=1
        )
    searches_df = table(
        spark, "search_id int, field string, text string", [(1, "text", "GONE")]
    )
    assert index.delete(
        keyword_search(searches_df, index.postings(), lexicon)
    ) == IndexChange(removed=1)
    assert index.delete("tag = 'y'") == IndexChange()

    expected_terms = [
        ("text", "new", 1, 1),
        ("text", "old", 1, 1),
        ("text", "研究", 1, 1),
        ("tag", "x", 2, 2),
    ]
    expected_postings = collect_rows(index.postings())
    assert_rows_equal(index.terms(), expected_terms)
    index.compact()
    reopened_index = SearchIndex(spark, path)
    assert_rows_equal(reopened_index.terms(), expected_terms)
    assert_rows_equal(reopened_index.postings(), expected_postings)
    assert (reopened_index.size, reopened_index.shards) == (2, 2)

    assert_rows_equal(
        stale_index.postings().filter("key = 'a'").select("term", "positions"),
        [("old", [0, 4])],
    )
    with pytest.raises(ConcurrentModificationError):
        stale_index.delete("tag = 'x'")
