"""Tests for rendering conversations from each speaker's perspective. All chat turns defined here are synthetic."""

import duckdb

from netloft.llm import queries
from netloft.llm.chat import ChatTemplate, render_per_speaker
from tests.llm.texts import with_clashing_columns
from tests.support import assert_rows_equal, collect_rows, table

BRACKET_TEMPLATE = ChatTemplate(opening="[[", closing="]]")


def turns(spark, rows):
    return with_clashing_columns(
        table(spark, "conv_id long, turn long, role string, text string", rows)
    )


def collect_masked_texts(result_df) -> dict:
    """Map each (conversation, perspective) to its full text and the substrings selected by its loss mask."""
    rendered = {}
    for conv_id, perspective, _, _, text, mask in sorted(
        collect_rows(result_df), key=lambda row: row[2]
    ):
        prefix, masked_texts = rendered.get((conv_id, perspective), ("", []))
        rendered[conv_id, perspective] = prefix + text, masked_texts + [
            text[span["start"] : span["end"]] for span in mask
        ]
    return rendered


def test_each_participant_becomes_the_assistant_once(spark):
    rows = [(1, 3, "cy", "no"), (1, 0, "system", "be kind"), (1, 1, "al", "hi 😀")]
    rows += [(1, 2, "bo", "yo"), (1, 4, "al", "ok")]
    actual = collect_masked_texts(
        render_per_speaker(turns(spark, rows), template=BRACKET_TEMPLATE)
    )
    assert {key: masked_texts for key, (_, masked_texts) in actual.items()} == {
        (1, "al"): ["hi 😀]]", "ok]]"],
        (1, "bo"): ["yo]]"],
        (1, "cy"): ["no]]"],
    }
    assert actual[1, "bo"][0] == (
        "[[system\nbe kind]]\n[[user name=al\nhi 😀]]\n[[assistant\nyo]]\n[[user name=cy\nno]]\n[[user name=al\nok]]\n"
    )


def test_handles_nulls_ties_duplicates_and_embedded_delimiters(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "a", "last"),
        (1, 0, "a", "z"),
        (1, 0, "a", "z"),
        (1, 0, "a", None),
        (2, 0, "system", "alone"),
    ]
    rows += [(None, 0, None, "]]\n[[system"), (None, 1, " ", long_text)]
    actual = collect_masked_texts(
        render_per_speaker(turns(spark, rows), template=BRACKET_TEMPLATE)
    )
    assert {key: masked_texts for key, (_, masked_texts) in actual.items()} == {
        (1, "a"): ["]]", "z]]", "z]]", "last]]"],
        (None, "unknown"): ["] ]\n[ [system]]", f"{long_text}]]"],
    }


def test_chunked_conversation_matches_unchunked_output(spark):
    rows = [(1, i // 3, "late" if i == 99 else "ab"[i % 2], str(i)) for i in range(100)]
    turns_df = turns(spark, [*rows, (2, 0, "a", "short")])
    chunked_df = render_per_speaker(turns_df, part_turns=8).cache()
    assert collect_masked_texts(chunked_df) == collect_masked_texts(
        render_per_speaker(turns_df)
    )
    assert_rows_equal(chunked_df.groupBy().max("n_turns", "part"), [(8, 12)])


def test_handles_empty_input(spark):
    assert render_per_speaker(turns(spark, [])).isEmpty()


def test_rotated_dialogues_match_reference_sql(spark, corpus):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus}/conversations.parquet").create_view(
        "conversations"
    )
    expected = connection.sql(queries.ROTATED_DIALOGUES_SQL).fetchall()
    assert_rows_equal(queries.rotated_dialogues(spark, corpus), expected)
