"""Tests for duplicate passage detection: injected duplicates in synthetic texts, and all exact ones in the corpus."""

import random
import re
import time
from collections import defaultdict
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from netloft.llm import packets, queries
from netloft.llm.chaining import Anchor, align_chain, find_collinear_chains
from netloft.llm.passages import remove_passages, find_duplicate_passages
from tests.llm.texts import documents, generate_text, read_document_texts, words
from tests.support import assert_rows_equal, collect_rows


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (left_item != right_item),
                )
            )
    return row[-1]


def make_unique_text(label: str, count: int) -> str:
    return " ".join(f"{label}語{number}" for number in range(count))


def find_missed_repeats(texts, passages):
    """Find by brute force the repeated 50-word n-grams not covered by passages, ignoring 11 words at each end."""
    spans = defaultdict(list)
    first_doc_by_hash = {}
    missed = []
    for doc_id, start, end, *_ in passages:
        spans[doc_id].append(range(start, end))
    for doc_id, text in sorted(texts.items()):
        matches = list(re.finditer(r"\S+", text or ""))
        tokens = [match[0] for match in matches]
        covered = [
            any(match.start() in span for span in spans[doc_id]) for match in matches
        ]
        for pos in range(len(matches) - 49):
            repeated = (
                first_doc_by_hash.setdefault(
                    hash(tuple(tokens[pos : pos + 50])), doc_id
                )
                != doc_id
            )
            if repeated and not all(covered[pos + 11 : pos + 39]):
                missed.append((doc_id, pos))
    return missed


def get_shuffle_file_sizes(spark):
    """Return the size of each of the session's shuffle files on disk, keyed by path."""
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_score_matches_brute_force(seed):
    def gap_penalty(a, b):
        return 0.3 * (b.x - a.x + b.y - a.y - 2 * a.length)

    rng = random.Random(seed)
    anchors = {
        Anchor(rng.randrange(200), rng.randrange(200), rng.randint(4, 9))
        for _ in range(60)
    }
    scores = {}
    for b in sorted(anchors):
        scores[b] = b.length + max(
            [
                0,
                *(
                    scores[a] - gap_penalty(a, b)
                    for a in scores
                    if a.x < b.x and a.y < b.y
                ),
            ]
        )
    best, *others = find_collinear_chains(list(anchors), 0.3)
    assert sum(anchor.length for anchor in best) - sum(
        map(gap_penalty, best, best[1:])
    ) == pytest.approx(max(scores.values()))
    assert sorted(sum(others, best)) == sorted(anchors)


def test_alignment_bridges_gap_with_minimum_edit_distance():
    left = list(range(100))
    right = [
        -1,
        *range(20),
        -2,
        *range(21, 40),
        *range(42, 60),
        *range(-20, -10),
        *range(60, 100),
    ]
    (alignment,) = align_chain(
        left, right, [Anchor(5, 6, 8), Anchor(70, 79, 8)], max_gap=20, min_identity=0.8
    )
    assert alignment == (0, 1, 100, len(right), edit_distance(left, right[1:]))


def test_alignment_keeps_exact_match_next_to_low_identity_region():
    left = list(range(600))
    right = [-1 if word >= 50 and word % 7 in (1, 4) else word for word in left]
    (alignment,) = align_chain(
        left, right, [Anchor(0, 0, 50)], max_gap=20, min_identity=0.8
    )
    assert alignment.x == 0 and alignment.x_end >= 50 and alignment.identity >= 0.8


def test_finds_only_injected_passages_with_exact_offsets(spark):
    passage = " ".join(words(1, 60))
    fuzzy = words(2, 90)
    edited = " ".join(
        [*fuzzy[:25], "changed", *fuzzy[26:50], "added", *fuzzy[50:70], *fuzzy[71:]]
    )
    injected = {
        2: [passage],
        3: [passage, passage],
        4: [edited],
        5: [passage.replace(" ", " \n")],
        6: [passage],
    }
    texts = {
        1: f"{make_unique_text('a', 30)} {passage} {make_unique_text('b', 80)} {' '.join(fuzzy)}"
    }
    for doc_id, copies in injected.items():
        padding = 200_000 if doc_id == 6 else 70
        texts[doc_id] = " ".join(
            f"{make_unique_text(f'{doc_id}-{n}', padding)} {copy}"
            for n, copy in enumerate(copies)
        )
    texts |= {
        7: f"{make_unique_text('c', 9)} {' '.join(words(1, 49))} {make_unique_text('d', 9)}",
        8: f"{generate_text(3, 77)} {generate_text(3, 77)}",
    }
    texts |= {9: None, 10: "", 11: "short", 12: "short"}
    docs_df = documents(
        spark, [*texts.items(), (2, texts[2]), (8, texts[8]), (None, passage)]
    ).repartition(3)
    passages_df = find_duplicate_passages(docs_df).cache()
    passages = collect_rows(passages_df)
    assert_rows_equal(
        [
            (
                row[0],
                texts[row[0]][row[1] : row[2]],
                row[3],
                texts[row[3]][row[4] : row[5]],
            )
            for row in passages
        ],
        [
            (doc_id, copy, 1, " ".join(fuzzy) if doc_id == 4 else passage)
            for doc_id in injected
            for copy in injected[doc_id]
        ],
    )
    assert {row[7] for row in passages} == {1.0, 1 - 3 / 90}
    cleaned_df = remove_passages(docs_df, passages_df)
    assert cleaned_df.columns == docs_df.columns
    expected = (
        texts
        | {
            doc_id: texts[doc_id].replace(injected[doc_id][0], "")
            for doc_id in injected
        }
        | {None: passage}
    )
    assert dict(collect_rows(cleaned_df.select("doc_id", "text"))) == expected


def test_finds_passages_with_closely_spaced_edits(spark):
    # The passages and their word substitutions are synthetic.
    edit_patterns = [
        range(4, 56, 5),
        range(4, 60, 8),
        range(5, 60, 10),
        range(3, 48, 4),
        range(1, 17, 2),
    ] * 4
    texts = {}
    for doc_id, edit_positions in enumerate(edit_patterns):
        passage = words(doc_id, 60)
        edited = " ".join(
            "changed" if pos in edit_positions else word
            for pos, word in enumerate(passage)
        )
        texts[doc_id] = (
            f"{make_unique_text(f'a{doc_id}', 30)} {' '.join(passage)} {make_unique_text(f'b{doc_id}', 30)}"
        )
        texts[100 + doc_id] = (
            f"{make_unique_text(f'c{doc_id}', 30)} {edited} {make_unique_text(f'd{doc_id}', 30)}"
        )
    passages_df = find_duplicate_passages(documents(spark, texts)).select(
        "doc_id", "first_doc_id", "n_words"
    )
    assert_rows_equal(
        passages_df,
        [(100 + doc_id, doc_id, 60) for doc_id in range(len(edit_patterns))],
    )


def test_fully_removes_duplicate_with_repeated_section(spark):
    opening = generate_text(1, 66)
    middle = generate_text(2, 330)
    ending = generate_text(3, 66)
    docs_df = documents(
        spark,
        {
            1: f"{opening} {middle} {ending}",
            2: " ".join([opening, *[middle] * 4, ending]),
        },
    )
    assert (
        not remove_passages(docs_df, find_duplicate_passages(docs_df))
        .filter("doc_id = 2")
        .first()
        .text.strip()
    )


def test_finds_passage_when_earlier_documents_contain_all_its_fragments(spark):
    passage = words(1, 60)
    texts = {start: " ".join(passage[start : start + 49]) for start in range(12)}
    texts |= {
        n: f"{make_unique_text(f'a{n}', 30)} {' '.join(passage)} {make_unique_text(f'b{n}', 30)}"
        for n in (20, 21)
    }
    passages_df = find_duplicate_passages(documents(spark, texts).repartition(3))
    assert_rows_equal(
        passages_df.select("doc_id", "first_doc_id", "n_words"), [(21, 20, 60)]
    )


def test_finds_edited_passage_when_earlier_documents_contain_all_its_fragments(spark):
    # The passages and their edits are synthetic.
    texts, expected = {}, []
    for seed, replacement in enumerate([["changed"], [], ["three", "new", "words"]]):
        passage, base_id = words(seed, 60), 10 * seed
        edited = [*passage[:30], *replacement, *passage[31:]]
        texts |= dict(
            enumerate(
                map(" ".join, [passage[:40], passage[20:], passage, edited]), base_id
            )
        )
        expected.append((base_id + 3, base_id + 2, len(edited)))
    passages_df = find_duplicate_passages(documents(spark, texts).repartition(3))
    assert_rows_equal(passages_df.select("doc_id", "first_doc_id", "n_words"), expected)


def test_finds_all_repeats_in_texts_built_from_shared_fragments(spark):
    rng = random.Random(5)
    repetitive_sources = [
        words(3, 7) * 30,
        words(4, 23) * 9,
        rng.choices("abc", k=300),
        ["o"] * 200,
    ]
    sources = [words(1, 400), words(2, 150), *repetitive_sources]

    def sample_fragment() -> str:
        source = rng.choice(sources)
        start = rng.randrange(len(source) - 20)
        return " ".join(
            source[start : start + rng.choice([20, 35, 45, 49, 50, 52, 65, 130])]
        )

    texts = {
        doc_id: " ".join(
            f"{sample_fragment()} {make_unique_text(f'{doc_id}-{n}', rng.choice([0, 1, 30]))}"
            for n in range(4)
        )
        for doc_id in range(150)
    }
    passages = collect_rows(
        find_duplicate_passages(documents(spark, texts).repartition(7))
    )
    assert find_missed_repeats(texts, passages) == []
    assert_rows_equal(
        find_duplicate_passages(documents(spark, texts).coalesce(1)), passages
    )


def test_passage_in_thousands_of_documents_yields_one_row_per_duplicate(spark):
    texts = {
        doc_id: f"{make_unique_text(str(doc_id), 5)} {generate_text(1, 55)}"
        for doc_id in range(3000)
    }
    passages_df = find_duplicate_passages(documents(spark, texts).repartition(5))
    assert_rows_equal(
        passages_df.select("doc_id", "first_doc_id", "n_words"),
        [(doc_id, 0, 55) for doc_id in range(1, 3000)],
    )


def test_packets_round_trip_int64_and_encode_small_values_compactly():
    small_values = np.stack([np.arange(1000), np.arange(1000) % 7])
    extreme_values = np.array([[-1, -(2**63), 2**63 - 1, 0], [0, 2**40, 1, 0]])
    encoded = [
        packets.encode_packets(small_values, 5),
        packets.encode_packets(extreme_values, np.array([5, 70_000, 5, 70_001])),
    ]
    decoded = {
        bucket: rows.T.tolist()
        for bucket, rows in packets.unpack(map(pa.record_batch, encoded))
    }
    assert decoded == {
        5: [*small_values.T.tolist(), [-1, 0], [2**63 - 1, 1]],
        70_000: [[-(2**63), 2**40]],
        70_001: [[0, 0]],
    }
    assert len(encoded[0]["data"][0]) < 3 * 1000


def test_leftover_shuffle_files_are_much_smaller_than_input(spark):
    texts = {doc_id: generate_text(doc_id % 190, 500) for doc_id in range(200)}
    existing_files = get_shuffle_file_sizes(spark)
    passages_df = find_duplicate_passages(documents(spark, texts))
    assert_rows_equal(
        passages_df.select("doc_id", "first_doc_id", "n_words"),
        [(190 + n, n, 500) for n in range(10)],
    )

    def get_leftover_bytes():
        return sum(
            size
            for path, size in get_shuffle_file_sizes(spark).items()
            if path not in existing_files
        )

    # Spark removes shuffle files asynchronously.
    deadline = time.monotonic() + 3
    while get_leftover_bytes() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert get_leftover_bytes() < sum(map(len, texts.values())) / 10


def test_multi_pass_matches_single_pass(spark, monkeypatch):
    # The texts and their edits are synthetic, with IDs drawn from the full int64 range.
    rng = random.Random(2)
    lines = [words(seed, 25) for seed in range(8)]
    texts = {
        rng.randrange(-(2**63), 2**63): " ".join(
            word if rng.random() < 0.98 else "changed"
            for line in rng.choices(lines, k=5)
            for word in line
        )
        for _ in range(25)
    }
    single_pass_rows = collect_rows(
        find_duplicate_passages(documents(spark, texts).coalesce(1))
    )
    assert single_pass_rows and find_missed_repeats(texts, single_pass_rows) == []
    monkeypatch.setattr(packets, "_SMALLEST_PASS", 2500)
    assert_rows_equal(
        find_duplicate_passages(documents(spark, texts).repartition(3)),
        single_pass_rows,
    )


def test_texts_are_shuffled_once_across_alignment_passes(spark, monkeypatch):
    # Each synthetic text ends in a long random token that compresses poorly and dominates the shuffle size.
    rng = random.Random(3)
    existing_files = get_shuffle_file_sizes(spark)
    written_sizes = {}
    original_settle = packets.settle
    texts = {
        n: f"{generate_text(n % 2, 300)} {make_unique_text(str(n), 60)} {rng.randbytes(50_000).hex()}"
        for n in range(30)
    }

    def settle_and_measure(df):
        result_df = original_settle(df)
        written_sizes.update(
            {
                path: size
                for path, size in get_shuffle_file_sizes(spark).items()
                if path not in existing_files
            }
        )
        return result_df

    monkeypatch.setattr(packets, "_SMALLEST_PASS", 2500)
    # Disable shuffle cleanup so the files stay on disk until they are measured.
    monkeypatch.setattr(packets, "_SHUFFLE_CLEANUP", "spark.netloft.unused")
    monkeypatch.setattr(packets, "settle", settle_and_measure)
    passages_df = find_duplicate_passages(documents(spark, texts))
    assert_rows_equal(
        passages_df.select("doc_id", "first_doc_id", "n_words"),
        [(n, n % 2, 300) for n in range(2, 30)],
    )
    assert 0 < sum(written_sizes.values()) < 1.5 * sum(map(len, texts.values()))


@pytest.mark.parametrize(
    "texts",
    [
        {},
        {1: None, 2: ""},
        {n: f"{generate_text(n, 60)} {generate_text(99, 13)}" for n in range(20)},
    ],
)
def test_returns_empty_result_without_duplicate_passages(spark, texts):
    assert find_duplicate_passages(documents(spark, texts)).isEmpty()


def test_copied_passages_match_their_source_and_cover_all_fifty_word_repeats(
    spark, corpus
):
    texts = read_document_texts(corpus)
    passages = collect_rows(queries.copied_passages(spark, corpus))
    for (
        doc_id,
        start,
        end,
        first_doc_id,
        first_start,
        first_end,
        n_words,
        _,
    ) in passages:
        duplicate = texts[doc_id][start:end].lower().split()
        original = texts[first_doc_id][first_start:first_end].lower().split()
        assert first_doc_id < doc_id and len(duplicate) == n_words >= 50
        assert n_words > 150 or edit_distance(duplicate, original) <= 0.2 * max(
            len(duplicate), len(original)
        )
    assert find_missed_repeats(texts, passages) == []
