"""Test the toxicity classifier's accuracy on held-out data. The insults in the synthetic texts are invented words."""

import random
import zlib
from collections import Counter
from pathlib import Path

import pytest

from netloft.llm import queries
from netloft.llm.learning import SampleLimit
from netloft.llm.toxicity import classify_toxicity
from tests.llm.texts import documents, read_rows, words
from tests.support import collect_rows, table

INSULTS = ["grobwick", "snivhog", "blychump", "fuzgwart"]


def text(seed: int, toxic: bool, count: int = 100) -> str:
    rng = random.Random(seed)
    tokens = words(seed, count)
    for pos in rng.sample(range(count), count // 40 * toxic):
        tokens[pos] = rng.choice(INSULTS) + rng.choice(["", "!", ","])
    return " ".join(tokens)


def make_labels_df(spark, rows):
    return table(spark, "doc_id long, toxic int", rows)


def test_scores_unlabelled_and_edge_case_texts_by_content_only(spark):
    texts = {doc_id: text(doc_id, doc_id % 5 == 0) for doc_id in range(600)}
    texts |= {
        1000: text(1, True, 120_000),
        1001: text(2, False, 120_000),
        1002: None,
        1003: "",
        1004: "?! ...",
    }
    texts |= {1005: texts[0].upper(), 1010: texts[0]}
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)] + [
        (0, 0),
        (401, None),
        (None, 1),
        (9999, 1),
    ]
    docs_df = documents(spark, [*texts.items(), (1, texts[1]), (None, "no id")])
    scored_df, model = classify_toxicity(
        docs_df, make_labels_df(spark, labels), SampleLimit(documents=250)
    )
    scores = dict(collect_rows(scored_df.select("doc_id", "score")))
    assert {doc_id: score >= 0.3 for doc_id, score in scores.items()} == {
        doc_id: doc_id % 5 == 0 for doc_id in texts
    }
    assert (
        scores[1002] == scores[1003] == scores[1004] == 0
        and scored_df.count() == len(texts) + 1
    )
    assert (
        scores[0]
        == scores[1010]
        == model.score(documents(spark, {7: texts[0]})).first().score
    )


@pytest.mark.parametrize(
    ("size", "labels"), [(0, []), (20, []), (20, [(1, 0), (2, 0)])]
)
def test_scores_are_low_without_positive_labels(spark, size, labels):
    scored_df, _ = classify_toxicity(
        documents(spark, {n: text(n, True) for n in range(size)}),
        make_labels_df(spark, labels),
    )
    assert scored_df.filter("score BETWEEN 0 AND 0.2").count() == size


def test_toxicity_scores_precision_and_recall_on_held_out_labels(spark, corpus):
    data_dir = str(Path(corpus).with_name("sf0.1"))
    rows = collect_rows(queries.toxicity_scores(spark, data_dir))
    for doc_id, is_held_out, score, prediction in rows:
        assert is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2) and prediction == (
            score >= 0.3
        )
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    confusion_matrix = Counter(
        (labels.get(doc_id), prediction)
        for doc_id, is_held_out, _, prediction in rows
        if is_held_out
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )
