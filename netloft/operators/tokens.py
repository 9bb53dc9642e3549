"""Tokenization of mixed Chinese and Latin text.

Regexes find runs of letters and digits, a dictionary join finds the words that start at each character, and a
window over the resulting spans deduplicates them and detects overlaps. Candidate generation shuffles only the
raw text, once, by its first key. Everything after that, including a caller's grouping by that key, stays within
the partition as long as the dictionary is small enough to broadcast.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    expr,
    lag,
    lead,
    left,
    length,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    when,
)

from netloft.functions.evaluation import bind, pushdown_barrier
from netloft.functions.text import lookup_form, matches
from netloft.operators.joins import prepare_resource_with_stats
from netloft.operators.segmentation import choose_in_clusters

# Chinese numerals, in their plain, financial and traditional forms.
NUMERALS = "一二两三四五六七八九十零壹贰叁肆伍陆柒捌玖拾百千万亿佰仟萬億兆卅廿"

# Hangul, kana, Han and half-width forms. These become single-character tokens if no other token covers them.
CJK_BLOCKS = (
    (0x1100, 0x11FF),
    (0x3040, 0x30FF),
    (0x3130, 0x318F),
    (0x31F0, 0x31FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7AF),
    (0xF900, 0xFAFF),
    (0xFF00, 0xFFEF),
)
_CJK = "".join(f"{chr(low)}-{chr(high)}" for low, high in CJK_BLOCKS)

# Alphabetic and alphanumeric runs, as (class of the first character, regex for the remainder).
_RUN_PATTERNS = {"english": ("a-z", "[a-z]*"), "mixed": ("a-z0-9", "[a-z0-9#&+.@_-]*")}
_NUMBER = f"(?:[0-9](?:[0-9,.]*[0-9])?|[{NUMERALS}]+)"

# Token types in precedence order: a span gets the first type that matches.
TOKEN_TYPES = ("english", "arabic", "mixed", "unit", "word", "numeral", "char")
_ENGLISH, _ARABIC, _MIXED, _UNIT, _WORD, _NUMERAL, _CHAR = range(len(TOKEN_TYPES))
_REGEX_TOKEN_RANKS = (_ENGLISH, _ARABIC, _MIXED, _WORD)

# These characters never occur in a token, so it is safe to split a text before any of them.
_CHUNK_DELIMITERS = " \t\n!?;:()、。"
_CHUNK_LENGTH = 2000
_STRIDE = 12


class Lexicon:
    """Dictionary words, units and stop words, from distinct rows of ``entry``, ``is_word``, ``is_unit``, ``is_stop``.

    Words and units with characters other than a-z, 0-9 and those of ``CJK_BLOCKS`` never match.
    """

    def __init__(self, entries: DataFrame):
        can_match = matches(col("entry"), f"[{_CJK}a-z0-9]+")
        validated_entries = entries.withColumns(
            {flag: col(flag) & can_match for flag in ("is_word", "is_unit")}
        )
        max_length = coalesce(
            F.max(when(col("is_word") | col("is_unit"), length("entry"))), lit(1)
        )
        latin_initial = when(
            col("is_word") & (F.ascii("entry") < 128), substring("entry", 1, 1)
        )
        self.entries, stats = prepare_resource_with_stats(
            validated_entries, longest=max_length, initials=collect_set(latin_initial)
        )
        self.longest: int = stats["longest"]
        self.latin_initials = "".join(sorted(stats["initials"]))

    @classmethod
    def from_word_lists(
        cls,
        word_lists: DataFrame,
        enabled: Sequence[str] = ("main",),
        disabled: Sequence[str] = (),
    ) -> Lexicon:
        """Build a lexicon from words in ``enabled`` but not ``disabled`` lists, plus ``units`` and ``stopwords``."""

        def in_any_list(*list_names: str) -> Column:
            return bool_or(col("list_name").isin(list(list_names)))

        flags = {
            "is_word": in_any_list(*enabled) & ~in_any_list(*disabled),
            "is_unit": in_any_list("units"),
            "is_stop": in_any_list("stopwords"),
        }
        grouped = word_lists.groupBy(lookup_form(col("line")).alias("entry"))
        entries = grouped.agg(*(flag.alias(name) for name, flag in flags.items()))
        return cls(entries.filter("entry <> '' AND (is_word OR is_unit OR is_stop)"))

    def without_stop_words(self, tokens: DataFrame) -> DataFrame:
        return tokens.join(
            self.entries.filter("is_stop"), col("term") == col("entry"), "left_anti"
        )


def fold(text: Column) -> Column:
    """Convert full-width forms to ASCII and lowercase A-Z, preserving character offsets."""
    full_width = "".join(map(chr, range(0xFF01, 0xFF5F)))
    half_width = "".join(map(chr, range(0x21, 0x7F)))
    return translate(
        text,
        full_width + string.ascii_uppercase,
        half_width.lower() + string.ascii_lowercase,
    )


def all_tokens(
    texts: DataFrame,
    keys: Sequence[str],
    column: str,
    lexicon: Lexicon,
    dealt: bool = False,
) -> DataFrame:
    """Return all candidate tokens, including overlaps, as ``keys``, ``start_pos``, ``end_pos``, ``term`` and ``type``.

    ``keys`` must uniquely identify a text. Offsets are zero-based code point positions and the end is exclusive.
    Set ``dealt`` to skip the repartition when ``texts`` is already partitioned by one of the keys.
    """
    spans = _find_candidate_spans(
        texts if dealt else _repartition_by_first_key(texts, keys, column),
        keys,
        column,
        lexicon,
        every_character=False,
    )
    spans = spans.filter(f"if(rank = {_CHAR}, NOT overlaps, NOT repeated)")
    return spans.select(
        *keys,
        "start_pos",
        "end_pos",
        "term",
        lit(list(TOKEN_TYPES))[col("rank")].alias("type"),
    )


def smart_tokens(
    texts: DataFrame, keys: Sequence[str], column: str, lexicon: Lexicon
) -> DataFrame:
    """Segment each text into non-overlapping tokens, merging numbers with their units.

    Overlapping spans form a cluster. Only the shapes (relative span offsets) of ambiguous clusters are sent to
    the Python UDF for resolution.
    """
    cluster_start = F.max(when(~col("overlaps"), col("start_pos"))).over(
        _token_order_window(keys)
    )
    token = struct(
        "start_pos", (-col("end_pos")).alias("longest_first"), "rank", "end_pos", "term"
    )
    clusters = (
        _find_candidate_spans(
            _repartition_by_first_key(texts, keys, column),
            keys,
            column,
            lexicon,
            every_character=True,
        )
        .filter(f"rank = {_CHAR} OR NOT repeated")
        .withColumn("cluster", cluster_start)
        .withColumn("token", pushdown_barrier(token))
        .groupBy(*keys, "chunk", "cluster")
        .agg(
            sort_array(collect_list("token")).alias("tokens"),
            count_if(col("rank") != _CHAR).alias("rivals"),
        )
    )
    shape_sql = f"transform(tokens, t -> array(t.start_pos - cluster, t.end_pos - cluster, int(t.rank = {_CHAR})))"
    ambiguous_shape = expr(f"if(rivals > 1, string({shape_sql}), NULL)")
    resolved_clusters = clusters.withColumn(
        "chosen", arrow_udf(choose_in_clusters, "array<int>")(ambiguous_shape)
    )
    selected_tokens = resolved_clusters.withColumn(
        "place", explode(coalesce("chosen", array(lit(0))))
    ).selectExpr(
        *keys,
        "chunk",
        *(
            f"tokens[place].{name} AS {name}"
            for name in ("start_pos", "end_pos", "term", "rank")
        ),
    )
    return _merge_quantities(selected_tokens, keys)


def _repartition_by_first_key(
    texts: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    return texts.select(*keys, column).repartition(keys[0])


def _token_order_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, "chunk").orderBy(
        "start_pos", desc("end_pos"), "rank"
    )


def _split_into_chunks(texts: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Normalize each text and split it at token boundaries into ``characters``, starting at offset ``chunk``.

    Downstream arrays and windows then scale with the longest run without a delimiter, not with the text length.
    """
    pattern = f"(?s).{{1,{_CHUNK_LENGTH}}}+[^{_CHUNK_DELIMITERS}]*"
    chunks = regexp_extract_all(fold(col(column)), lit(pattern), 0)
    offsets_sql = "aggregate(cuts, array(0), (starts, cut) -> starts || array(element_at(starts, -1) + length(cut)))"
    return (
        texts.select(*keys, pushdown_barrier(chunks).alias("cuts"))
        .selectExpr(
            *keys, f"inline(arrays_zip(cuts, {offsets_sql})) AS (characters, chunk)"
        )
        .filter("characters IS NOT NULL")
    )


def _find_token_starts(
    chunks: DataFrame, keys: Sequence[str], lexicon: Lexicon
) -> DataFrame:
    """Find candidate start positions for each ``rank``; ``lead`` is the full regex match or the text to look up.

    Spark's regex functions don't return match offsets. Each rank's regex therefore splits the chunk into contiguous
    segments that begin at a ``lead``, and a running sum of their lengths gives the offsets. Segments are then
    exploded into one row per ``step`` (offset within the segment): each position in a stride where a word can
    start, and the position after a number of length ``run``, where a unit can start.
    """
    segments = _regex_segments(lexicon)
    cumulative_window = (
        Window.partitionBy(*keys, "chunk")
        .orderBy("tiling", "place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Each regex's segments cover the chunk exactly once, so one running sum modulo the chunk size works for all.
    offset = (F.sum("size").over(cumulative_window) - col("size")) % col("chunk_size")
    can_start_word = (col("code") >= CJK_BLOCKS[0][0]) | col("code").isin(
        list(map(ord, lexicon.latin_initials))
    )
    number_length = length(regexp_extract("lead", rf"\A{_NUMBER}?", 0))
    steps_sql = f"CASE rank WHEN {_WORD} THEN sequence(0, least(size, {_STRIDE}) - 1) ELSE array(0, run) END"
    lookahead_sql = f"substring(lead, step + 1, {lexicon.longest})"
    return (
        chunks.select(
            *keys, "chunk", "characters", length("characters").alias("chunk_size")
        )
        .select(
            *keys, "chunk", "chunk_size", posexplode(segments).alias("tiling", "tiles")
        )
        .selectExpr(
            *keys,
            "chunk",
            "chunk_size",
            "tiling",
            "posexplode_outer(tiles) AS (place, tile)",
        )
        .selectExpr(
            *keys,
            "chunk",
            "chunk_size",
            "tiling",
            "place",
            "tile.lead",
            "length(tile.piece) AS size",
        )
        .filter("size > 0")
        .withColumn("offset", offset.cast("int"))
        .filter("lead <> ''")
        .withColumn(
            "rank",
            expr(
                f"if(tiling = {_ARABIC} AND lead > 'a', {_NUMERAL}, array{_REGEX_TOKEN_RANKS}[tiling])"
            ),
        )
        .withColumn(
            "run", pushdown_barrier(when(col("tiling") == _ARABIC, number_length))
        )
        .withColumn("step", explode(expr(steps_sql)))
        .filter("step IS NOT NULL AND run IS DISTINCT FROM 0")
        .withColumn(
            "lead",
            pushdown_barrier(
                expr(
                    f"if(rank = {_WORD} OR step > 0, {lookahead_sql}, coalesce(left(lead, run), lead))"
                )
            ),
        )
        .withColumn("rank", expr(f"if(step = run, {_UNIT}, rank)"))
        .selectExpr(
            *keys, "chunk", "rank", "chunk + offset + step AS start_pos", "lead"
        )
        .withColumn("code", pushdown_barrier(F.ascii("lead")))
        .filter((col("rank") != _WORD) | can_start_word)
    )


def _regex_segments(lexicon: Lexicon) -> Column:
    """Split the chunk into an array of (``piece``, ``lead``) segments for each rank in ``_REGEX_TOKEN_RANKS``.

    Arabic and Chinese numbers share one array, and their ``lead`` extends far enough to include any unit. Word
    segments are fixed-length strides, each extended over any following text in which no word can start.
    """

    def extract_all(pattern: str, group: int = 0) -> Column:
        return regexp_extract_all("characters", lit(f"(?s){pattern}"), group)

    def extract_segments(pattern: str) -> Column:
        return arrays_zip(
            extract_all(pattern).alias("piece"), extract_all(pattern, 1).alias("lead")
        )

    def add_lookahead(pieces: Column) -> Column:
        def build_segment(piece: Column, index: Column) -> Column:
            lookahead = left(
                array_join(F.slice(pieces, index + 2, lexicon.longest), ""),
                lit(lexicon.longest),
            )
            return struct(piece.alias("piece"), concat(piece, lookahead).alias("lead"))

        return transform(pieces, build_segment)

    english, mixed = (
        extract_segments("([{0}]{1})?[^{0}]*".format(*_RUN_PATTERNS[name]))
        for name in ("english", "mixed")
    )
    numbers = bind(extract_all(f"{_NUMBER}?[^0-9{NUMERALS}]*"), add_lookahead)
    initials = (
        f"{chr(CJK_BLOCKS[0][0])}-{chr(CJK_BLOCKS[-1][1])}{lexicon.latin_initials}"
    )
    strides = extract_segments(
        f"(?=(.{{1,{_STRIDE + lexicon.longest}}})).{{1,{_STRIDE}}}+[^{initials}]*"
    )
    return array(english, numbers, mixed, strides)


def _find_candidate_spans(
    texts: DataFrame,
    keys: Sequence[str],
    column: str,
    lexicon: Lexicon,
    every_character: bool,
) -> DataFrame:
    """Return all candidate spans with the ``rank`` of their token type.

    Standalone CJK characters are included only where no word starts, unless ``every_character`` is set. In token
    order, ``overlaps`` flags spans that overlap an earlier one and ``repeated`` flags duplicates of the previous one.
    """
    ranks_sql = (
        f"array_compact(array(if(is_unit, {_UNIT}, NULL), if(is_word, {_WORD}, NULL)))"
    )
    entries = lexicon.entries.selectExpr("entry", f"explode({ranks_sql})")
    single_char_entries = entries.filter("length(entry) = 1").toDF(
        "short", "short_rank"
    )
    multi_char_entries = entries.filter("length(entry) > 1").toDF("long", "long_rank")
    is_cjk_sql = " OR ".join(
        f"code >= {low} AND code <= {high}" for low, high in CJK_BLOCKS
    )
    is_standalone_sql = (
        f"({is_cjk_sql}) AND ({every_character} OR short IS NULL AND long IS NULL)"
    )
    non_dictionary_term_sql = f"CASE rank WHEN {_WORD} THEN if({is_standalone_sql}, left(lead, 1), NULL) WHEN {_UNIT} THEN NULL ELSE lead END"
    spans = (
        _find_token_starts(_split_into_chunks(texts, keys, column), keys, lexicon)
        .join(
            single_char_entries,
            expr("rank = short_rank AND code = ascii(short)"),
            "left",
        )
        .join(
            multi_char_entries,
            expr(
                "rank = long_rank AND left(lead, 2) = left(long, 2) AND startswith(lead, long)"
            ),
            "left",
        )
        .selectExpr(
            "*",
            f"posexplode(array({non_dictionary_term_sql}, short, long)) AS (source, term)",
        )
        .filter("term IS NOT NULL")
        .withColumn("rank", expr(f"if(rank = {_WORD} AND source = 0, {_CHAR}, rank)"))
        .selectExpr(
            *keys,
            "chunk",
            "start_pos",
            "start_pos + length(term) AS end_pos",
            "term",
            "rank",
        )
    )
    window = _token_order_window(keys)
    max_previous_end = coalesce(
        F.max("end_pos").over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    same_start, same_end = (
        lag(name).over(window).eqNullSafe(col(name))
        for name in ("start_pos", "end_pos")
    )
    return spans.withColumns(
        {
            "overlaps": max_previous_end > col("start_pos"),
            "repeated": same_start & same_end,
        }
    )


def _merge_quantities(tokens: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge digits with an immediately following Chinese numeral, and either with an immediately following unit."""
    window = Window.partitionBy(*keys, "chunk").orderBy("start_pos")
    # Spark re-evaluates a window expression at every use, so project each one as a column first.
    column_names = ("rank", "start_pos", "end_pos", "term")
    offsets = (-1, 1, 2)
    with_neighbours = tokens.withColumns(
        {
            f"{name}{offset}": lead(name, offset).over(window)
            for name in column_names
            for offset in offsets
        }
    )

    def neighbour_col(name: str, offset: int) -> Column:
        return col(f"{name}{offset or ''}")

    def merges_with_previous(offset: int) -> Column:
        previous_rank = neighbour_col("rank", offset - 1)
        rank = neighbour_col("rank", offset)
        is_compatible = ((previous_rank == _ARABIC) & (rank == _NUMERAL)) | (
            previous_rank.isin(_ARABIC, _NUMERAL) & (rank == _UNIT)
        )
        return coalesce(
            is_compatible
            & (
                neighbour_col("end_pos", offset - 1)
                == neighbour_col("start_pos", offset)
            ),
            lit(False),
        )

    merges_next = merges_with_previous(1)
    merges_next_two = merges_with_previous(1) & merges_with_previous(2)
    term = concat_ws(
        "",
        "term",
        when(merges_next, neighbour_col("term", 1)),
        when(merges_next_two, neighbour_col("term", 2)),
    )
    has_unit = merges_next_two | (merges_next & (neighbour_col("rank", 1) == _UNIT))
    token_type = (
        when(has_unit, "quantity")
        .when(merges_next, "numeral")
        .otherwise(lit(list(TOKEN_TYPES))[col("rank")])
    )
    merged = with_neighbours.withColumns(
        {"term": term, "type": token_type, "taken": merges_with_previous(0)}
    ).filter("NOT taken")
    return merged.selectExpr(
        *keys, "start_pos", "start_pos + length(term) AS end_pos", "term", "type"
    )
