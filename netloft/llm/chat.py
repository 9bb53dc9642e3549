"""Chat formatting by perspective rotation, in built-in expressions only.

A dialogue among several speakers becomes one training example per participant. That speaker's turns are
rendered as the assistant's and are the only ones under the loss mask; everybody else appears as a named user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    explode,
    expr,
    format_string,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from netloft.functions.evaluation import bind
from netloft.operators.joins import prepare_lookup, prepare_lookup_with_stats
from netloft.operators.ordering import add_row_numbers


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``opening``, a header line, the text, ``closing`` and a line break.

    ``system`` is the speaker who only gives instructions, and ``unnamed`` stands in for a null or blank one.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    assistant_header: str = "assistant"
    user_header: str = "user name=%s"
    system: str = "system"
    unnamed: str = "unknown"

    def message(self, turn: Column, perspective: Column) -> Column:
        """A turn as ``perspective`` sees it: its ``head``, its ``body`` and whether that is ``learned``."""
        own = turn["speaker"] == perspective
        name = regexp_replace(self._defused(turn["speaker"]), r"[\r\n]", " ")
        header = (
            when(own, self.assistant_header)
            .when(turn["speaker"] == self.system, self.system)
            .otherwise(format_string(self.user_header, name))
        )
        return struct(
            concat(lit(self.opening), header, lit("\n")).alias("head"),
            concat(self._defused(turn["text"]), lit(self.closing)).alias("body"),
            own.alias("learned"),
        )

    def _defused(self, text: Column) -> Column:
        """A space after the first character of each marker, so that no text can open or close a turn."""
        for marker in filter(None, (self.opening, self.closing)):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text


def render_per_speaker(
    turns: DataFrame,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 256,
) -> DataFrame:
    """Render each conversation of ``conv_id``, ``turn``, ``speaker`` and ``text`` once for every participant.

    The result has ``conv_id``, ``perspective``, ``part``, ``n_turns``, ``text`` and ``mask``: the spans of
    ``text`` to learn, in code points, each a turn's text with its closing marker. A conversation of more than
    ``part_turns`` turns comes in several parts, numbered from 0, whose texts add up to the whole dialogue; so no
    row or task has to hold a huge one.

    Turns are ordered by number, null last, and ties by speaker and text. Repeated rows are rendered again, null
    text is empty, and no text is shortened. Rows without ``conv_id`` form one conversation. A conversation with
    only system turns has no participant and gives no rows, like an empty table. Other columns are ignored.
    """
    name = when(col(speaker).rlike(r"\S"), col(speaker).cast("string")).otherwise(
        template.unnamed
    )
    said = turns.select(
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        name.alias("speaker"),
        coalesce("text", lit("")).alias("text"),
    )
    views = _chunk_turns_by_speaker(said, part_turns).filter(
        col("perspective") != template.system
    )
    messages = transform(
        "turns", lambda turn: template.message(turn, col("perspective"))
    )
    lines = transform(
        "messages", lambda message: concat(message["head"], message["body"], lit("\n"))
    )
    return views.withColumn("messages", messages).select(
        "conversation.conv_id",
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        array_join(lines, "").alias("text"),
        _build_loss_mask(col("messages")).alias("mask"),
    )


def _chunk_turns_by_speaker(said: DataFrame, part_turns: int) -> DataFrame:
    """The ordered ``turns`` of each ``part``, once for every speaker of its conversation as ``perspective``."""
    order = ["unnumbered", "turn", "speaker", "text"]
    in_order = sort_array(collect_list(struct(*order))).alias("turns")
    oversized = (
        said.groupBy("conversation")
        .count()
        .filter(col("count") > part_turns)
        .select("conversation")
    )
    oversized, measured = prepare_lookup_with_stats(oversized, count=count("*"))

    def whole(short: DataFrame) -> DataFrame:
        grouped = short.groupBy("conversation").agg(
            lit(0).cast("long").alias("part"), in_order
        )
        return grouped.withColumn(
            "perspective", explode(array_distinct("turns.speaker"))
        )

    if not measured["count"]:
        return whole(said)
    numbered = add_row_numbers(
        said.join(oversized, "conversation", "left_semi"),
        order,
        "place",
        ["conversation"],
    )
    parts = numbered.groupBy(
        "conversation", expr(f"place div {part_turns}").alias("part")
    ).agg(in_order)
    speakers = prepare_lookup(
        numbered.select("conversation", col("speaker").alias("perspective")).distinct()
    )
    return whole(said.join(oversized, "conversation", "left_anti")).unionByName(
        parts.join(speakers, "conversation")
    )


def _build_loss_mask(messages: Column) -> Column:
    def with_next_start(starts: Column, message: Column) -> Column:
        size = length(message["head"]) + length(message["body"]) + 1
        return array_append(starts, element_at(starts, -1) + size)

    def learned_spans(starts: Column) -> Column:
        def span(message: Column, i: Column) -> Column:
            start = starts[i] + length(message["head"])
            end = starts[i + 1] - 1
            return when(
                message["learned"], struct(start.alias("start"), end.alias("end"))
            )

        return array_compact(transform(messages, span))

    return bind(aggregate(messages, array(lit(0)), with_next_start), learned_spans)
