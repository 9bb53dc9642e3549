"""Batch search operators that join query terms to the postings of an inverted index.

A searches DataFrame has ``search_id``, ``field`` and ``text``. Matches are shuffled by document, never by search
alone, so a very common term or a search that matches every document is spread across all tasks without skew.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    dense_rank,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    lead,
    length,
    lit,
    log,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    upper,
    when,
)

from netloft.functions.evaluation import bind
from netloft.functions.text import lookup_form
from netloft.operators.joins import repartition_by_key, lookup_join, prepare_lookup
from netloft.operators.tokens import Lexicon, smart_tokens
from netloft.operators.unions import union_all

_TERM_KEYS = ["field", "term"]


def _tokenize_searches(searches: DataFrame, lexicon: Lexicon) -> DataFrame:
    return lexicon.without_stop_words(
        smart_tokens(searches, ["search_id", "field"], "text", lexicon)
    )


def _extract_search_terms(searches: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return one row per distinct search term (``sought``), with the search's distinct term count (``n_terms``)."""
    terms = (
        _tokenize_searches(searches, lexicon)
        .groupBy("search_id", "field")
        .agg(collect_set("term").alias("terms"))
    )
    return terms.selectExpr(
        "search_id", "field", "size(terms) AS n_terms", "explode(terms) AS sought"
    )


def keyword_search(
    searches: DataFrame, postings: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return quick-mode matches as ``search_id`` and ``key``, with a ``full`` flag for full matches.

    A full match contains every multi-character token, and each phrase (a run of adjacent single-character tokens)
    at consecutive offsets. Quick mode ignores phrases if multi-character tokens make up more than half of the
    characters.
    """
    search_window = Window.partitionBy("search_id")
    term_length = length("term")
    is_single_char = term_length == 1
    # A search's parts are its phrases (IDs from 0 up) and its multi-character tokens (IDs from -1 down).
    # Gaps and islands: offset minus running count is constant across adjacent characters, so it identifies a phrase.
    phrase_id = (
        col("start_pos")
        + 1
        - count_if(is_single_char).over(search_window.orderBy("start_pos"))
    )
    part_id = when(is_single_char, phrase_id).otherwise(-1 - col("start_pos"))
    tokens = _tokenize_searches(searches, lexicon).withColumn("part", part_id)
    is_mostly_multi_char = (
        F.sum(when(is_single_char, -1).otherwise(term_length)).over(search_window) > 0
    )
    required_counts = {
        "n_parts": size(collect_set("part").over(search_window)),
        "n_quick": when(
            is_mostly_multi_char, count_if(~is_single_char).over(search_window)
        ),
    }
    parts = tokens.withColumns(
        required_counts
        | {"part_size": count("*").over(Window.partitionBy("search_id", "part"))}
    )

    # A phrase matches when all its characters have the same offset between document position and search position.
    positions = when(col("part_size") > 1, col("positions")).otherwise(
        array("start_pos")
    )
    hits = lookup_join(
        postings, parts.drop("end_pos", "type"), _TERM_KEYS, deal_by="key"
    ).withColumn("positions", positions)
    matched_parts = (
        repartition_by_key(hits, "key")
        .withColumn("position", explode("positions"))
        .groupBy(
            "search_id",
            "key",
            *required_counts,
            "part",
            "part_size",
            col("position") - col("start_pos"),
        )
        .count()
        .filter("count = part_size")
    )
    is_full_match = size(collect_set("part")) == col("n_parts")
    is_quick_match = count_if(col("part") < 0) == col("n_quick")
    matches = matched_parts.groupBy("search_id", "key", *required_counts).agg(
        is_full_match.alias("full"), is_quick_match.alias("quick")
    )
    return matches.filter("`full` OR quick").select("search_id", "key", "full")


def parse_synonym_groups(lines: DataFrame) -> DataFrame:
    """Parse each comma-separated ``line`` into a ``members`` array of normalized synonyms."""
    members = array_remove(transform(split("line", ","), lookup_form), "")
    return lines.select(members.alias("members"))


def synonym_search(
    searches: DataFrame,
    postings: DataFrame,
    lexicon: Lexicon,
    synonym_groups: DataFrame,
) -> DataFrame:
    """Return documents containing each term or one of its synonyms; ``by_synonym`` flags matches that need one."""
    synonyms = synonym_groups.select(explode("members").alias("sought"), "members")
    terms = explode(array_append(coalesce("members", array()), col("sought")))
    expanded = (
        _extract_search_terms(searches, lexicon)
        .join(synonyms, "sought", "left")
        .withColumn("term", terms)
    )
    hits = lookup_join(postings, expanded.drop("members").distinct(), _TERM_KEYS)
    match_counts = hits.groupBy("search_id", "key", "n_terms").agg(
        size(collect_set("sought")).alias("met"),
        count_if(col("term") == col("sought")).alias("own"),
    )
    return match_counts.filter("met = n_terms").selectExpr(
        "search_id", "key", "own < n_terms AS by_synonym"
    )


def boolean_search(
    clauses: DataFrame, postings: DataFrame, terms: DataFrame, lexicon: Lexicon
) -> DataFrame:
    """Return the documents matching each boolean query, as ``query_id`` and ``key``.

    Clauses of type ``term``, ``keyword`` or ``range`` that share ``and_group`` and ``negated`` are combined with AND.
    A document must match at least one non-negated group and no negated group.
    """
    group_keys = ["query_id", "negated", "and_group"]
    exact_terms = clauses.filter("op = 'term'").selectExpr(
        "clause_id", "field", "lo AS term"
    )
    clause_terms = exact_terms.unionByName(
        _expand_range_clauses(clauses.filter("op = 'range'"), terms)
    )
    keywords = clauses.filter("op = 'keyword'").selectExpr(
        "clause_id AS search_id", "field", "lo AS text"
    )
    matches = union_all(
        [
            lookup_join(postings, clause_terms, _TERM_KEYS, deal_by="key").select(
                "clause_id", "key"
            ),
            keyword_search(keywords, postings, lexicon)
            .filter("`full`")
            .selectExpr("search_id AS clause_id", "key"),
        ]
    )
    clause_counts = clauses.select(
        "clause_id",
        *group_keys,
        count("*").over(Window.partitionBy(*group_keys)).alias("n_clauses"),
    )
    # Both windows share one sort. The dense rank counts the distinct clauses a document matches in each group.
    matched_clause_count = dense_rank().over(
        Window.partitionBy("key", *group_keys).orderBy("clause_id")
    )
    matched_groups = (
        repartition_by_key(
            matches.join(prepare_lookup(clause_counts), "clause_id"), "key"
        )
        .withColumn("holding", matched_clause_count)
        .filter("holding = n_clauses")
    )
    # Negated groups sort last, so a document's last matched group determines whether it is included.
    is_last = (
        lead("holding")
        .over(Window.partitionBy("key", "query_id").orderBy("negated"))
        .isNull()
    )
    return (
        matched_groups.withColumn("decides", is_last)
        .filter("decides AND NOT negated")
        .select("query_id", "key")
    )


def _expand_range_clauses(ranges: DataFrame, terms: DataFrame) -> DataFrame:
    """Expand each range clause into the indexed terms within its bounds.

    Terms are bucketed by first character (``shelf``), and a range is compared only with the buckets it overlaps.
    """
    bucketed_terms = terms.select(
        "field", "term", substring("term", 1, 1).alias("shelf")
    )
    field_buckets = bucketed_terms.groupBy("field").agg(
        collect_set("shelf").alias("shelves")
    )  # Bounded by alphabet size.
    overlapping_buckets = "filter(shelves, shelf -> (lo IS NULL OR shelf >= left(lo, 1)) AND (hi IS NULL OR shelf <= hi))"
    bucketed_ranges = (
        ranges.join(field_buckets, "field")
        .withColumn("shelf", explode(expr(overlapping_buckets)))
        .drop("shelves")
    )
    return (
        bucketed_terms.join(prepare_lookup(bucketed_ranges), ["field", "shelf"])
        .filter("lo IS NULL OR term > lo OR (lo_inclusive AND term = lo)")
        .filter("hi IS NULL OR term < hi OR (hi_inclusive AND term = hi)")
        .select("clause_id", "field", "term")
    )


@dataclass(frozen=True)
class Ranking:
    """Scoring configuration for ``ranked_search``; ``boosts`` maps each searched field to its boost.

    A term's score is its best field score plus ``tie`` times the sum of its other field scores (DisMax).
    Terms are uppercased for lookup in ``upper_case_fields``, which suits exact-match fields that hold codes.
    """

    boosts: Mapping[str, float]
    tie: float = 0.01
    top: int = 10
    upper_case_fields: Collection[str] = ()


def ranked_search(
    searches: DataFrame,
    postings: DataFrame,
    terms: DataFrame,
    num_docs: int,
    lexicon: Lexicon,
    ranking: Ranking,
) -> DataFrame:
    """Return the top documents for each search by TF-IDF, as ``search_id``, ``rank``, ``key`` and ``score``."""
    is_upper_case_field = col("field").isin(list(ranking.upper_case_fields))
    search_terms = (
        _extract_search_terms(searches, lexicon)
        .select("search_id", "n_terms", "sought", _explode_field_boosts(ranking.boosts))
        .withColumn(
            "term", when(is_upper_case_field, upper("sought")).otherwise(col("sought"))
        )
    )
    weighted_terms = _with_idf(search_terms, terms, num_docs)
    score = col("boost") * col("rarity") * sqrt("freq")
    scored = (
        lookup_join(postings, weighted_terms, _TERM_KEYS)
        .repartition("search_id", "key")
        .groupBy("search_id", "key", "n_terms", "sought")
        .agg(
            (F.max(score) + ranking.tie * (F.sum(score) - F.max(score))).alias("score")
        )
        .groupBy("search_id", "key", "n_terms")
        .agg(F.sum("score").alias("score"), count("*").alias("met"))
        .filter(col("met") >= _min_should_match(col("n_terms")))
    )
    return _best(scored, ranking.top)


@dataclass(frozen=True)
class FieldRanking:
    """Boosts for one tokenized text field, phrase matches in that field, and any number of ``exact`` fields."""

    text_field: str
    text_boost: float
    exact: Mapping[str, float]
    phrase_boost: float = 1.0
    top: int = 10


def field_search(
    searches: DataFrame,
    postings: DataFrame,
    terms: DataFrame,
    num_docs: int,
    lexicon: Lexicon,
    ranking: FieldRanking,
) -> DataFrame:
    """Return the top documents that match every space-separated word, with the same schema as ``ranked_search``.

    A word matches an exact field that equals it, or the text field if that contains all its tokens, and takes its
    best field score. A phrase bonus is added if the text contains all tokens in order, with gaps of at most one
    character.
    """
    word_keys = ["search_id", "n_words", "word_no"]
    word_arrays = searches.select(
        "search_id", array_remove(split("text", " "), "").alias("words")
    )
    words = word_arrays.selectExpr(
        "search_id", "size(words) AS n_words", "posexplode(words) AS (word_no, term)"
    )
    search_window = Window.partitionBy("search_id")
    tokens = lexicon.without_stop_words(
        smart_tokens(words, word_keys, "term", lexicon)
    ).select(
        *word_keys,
        "term",
        count("*").over(Window.partitionBy("search_id", "word_no")).alias("word_terms"),
        count("*").over(search_window).alias("n_tokens"),
        row_number()
        .over(search_window.orderBy("word_no", "start_pos"))
        .alias("token_no"),
    )
    search_terms = union_all(
        [
            tokens.select(
                "*", _explode_field_boosts({ranking.text_field: ranking.text_boost})
            ),
            words.select(
                "*", lit(1).alias("word_terms"), _explode_field_boosts(ranking.exact)
            ),
        ]
    )
    score = (col("rarity") * sqrt("freq")).alias("score")
    token = when(
        col("n_tokens") > 1, struct("token_no", "n_tokens", "term", "positions", score)
    )
    matched = (
        lookup_join(postings, _with_idf(search_terms, terms, num_docs), _TERM_KEYS)
        .repartition("search_id", "key")
        .groupBy(*word_keys, "key", "field", "boost", "word_terms")
        .agg(
            F.sum(score).alias("score"),
            count("*").alias("met"),
            collect_list(token).alias("tokens"),
        )
        .filter("met = word_terms")
        .groupBy(*word_keys, "key")
        .agg(
            F.max(col("boost") * col("score")).alias("score"),
            flatten(collect_list("tokens")).alias("tokens"),
        )
        .groupBy("search_id", "key", "n_words")
        .agg(
            F.sum("score").alias("score"),
            count("*").alias("met"),
            collect_list("tokens").alias("tokens"),
        )
        .filter("met = n_words")
    )
    phrase_bonus = ranking.phrase_boost * bind(
        sort_array(flatten("tokens")), _phrase_score
    )
    return _best(matched.withColumn("score", col("score") + phrase_bonus), ranking.top)


def _phrase_score(tokens: Column) -> Column:
    """Return the sum of the token scores if all search tokens match as a phrase, otherwise 0."""

    def extend_phrase(end_offsets: Column, token: Column) -> Column:
        adjacent_starts = array_intersect(
            token.positions,
            concat(end_offsets, transform(end_offsets, lambda end: end + 1)),
        )
        start_offsets = when(token.token_no == 1, token.positions).otherwise(
            adjacent_starts
        )
        return transform(start_offsets, lambda start: start + length(token.term))

    end_offsets = aggregate(tokens, array().cast("array<int>"), extend_phrase)
    is_phrase = (size(tokens) == get(tokens, 0).n_tokens) & (size(end_offsets) > 0)
    return when(
        is_phrase, aggregate(tokens.score, lit(0.0), lambda total, score: total + score)
    ).otherwise(0.0)


def _explode_field_boosts(boosts: Mapping[str, float]) -> Column:
    fields = array(*(struct(lit(name), lit(boost)) for name, boost in boosts.items()))
    return inline(fields.cast("array<struct<field:string,boost:double>>"))


def _with_idf(search_terms: DataFrame, terms: DataFrame, num_docs: int) -> DataFrame:
    """Keep the search terms present in the index and add their inverse document frequency as ``rarity``."""
    idf = 1 + log(num_docs / (col("doc_freq") + 1))
    return lookup_join(terms, search_terms, _TERM_KEYS).select(
        *search_terms.columns, idf.alias("rarity")
    )


def _best(scored: DataFrame, top_k: int) -> DataFrame:
    # Spark applies the limit within each task before this window's shuffle.
    rank_window = Window.partitionBy("search_id").orderBy(
        F.round("score", 6).desc(), "key"
    )
    ranked = scored.select(
        "search_id", row_number().over(rank_window).alias("rank"), "key", "score"
    )
    return ranked.filter(col("rank") <= top_k)


def _min_should_match(n_terms: Column) -> Column:
    """Return how many terms must match: all for 1-2, all but one for 3-5, four for 6, else 90% rounded down."""
    return (
        when(n_terms <= 2, n_terms)
        .when(n_terms <= 5, n_terms - 1)
        .when(n_terms == 6, 4)
        .otherwise(floor(n_terms * 9 / 10))
    )
