"""Test the weakly supervised classifier against known accuracies and held-out labels. Low-quality texts are synthetic."""

import numpy as np
import pytest

from netloft.llm import queries
from netloft.llm.learning import SampleLimit
from netloft.llm.quality import LabelModel, classify_quality, fit_quality_model
from netloft.llm.tables import select_texts
from tests.llm.texts import documents, generate_text, read_rows, words
from tests.support import assert_rows_equal, collect_rows


def fit_and_classify(docs_df):
    return classify_quality(docs_df, fit_quality_model(docs_df)).select(
        "doc_id", "keep"
    )


def test_label_model_recovers_accuracies_from_votes_alone():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    true_labels = rng.choice([1, -1], (50_000, 1), p=[0.7, 0.3])
    votes = np.where(
        rng.random((50_000, 5)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 5)) < 0.8)
    model = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert model.on_good == pytest.approx(
        accuracies, abs=0.02
    ) and model.on_bad == pytest.approx(accuracies, abs=0.02)
    assert model.posterior(np.zeros((1, 5))) == pytest.approx([0.7], abs=0.02)


def test_rejects_low_quality_and_blank_texts_and_keeps_prose_of_any_length(spark):
    high_quality = [
        (doc_id, generate_text(doc_id, 2 + doc_id * 2)) for doc_id in range(150)
    ] + [(150, generate_text(0, 200_000))]
    corruptions = [
        " | ".join,
        "### ".join,
        lambda tokens: "!! ".join(tokens[:20] * 5).upper(),
        lambda tokens: f"{tokens[0]} " * 90,
    ]
    low_quality = [
        (1000 + seed, corruptions[seed % 4](words(seed, 90))) for seed in range(40)
    ]
    rows = [*high_quality, high_quality[5], *low_quality, (2000, None), (2001, " ")]
    assert_rows_equal(
        fit_and_classify(documents(spark, [*rows, (None, "no id")])),
        [(doc_id, doc_id < 1000) for doc_id, _ in rows],
    )


@pytest.mark.parametrize(
    "texts",
    [[], [None, ""], ["Fine."], [generate_text(seed, 40 + seed) for seed in range(50)]],
)
def test_rejects_only_blank_texts_in_clean_corpus(spark, texts):
    assert_rows_equal(
        fit_and_classify(documents(spark, enumerate(texts))),
        enumerate(map(bool, texts)),
    )


def test_sample_respects_document_count_and_text_size_limits(spark):
    texts_df = select_texts(
        documents(
            spark, {doc_id: "x" * (10 if doc_id else 9000) for doc_id in range(200)}
        )
    )
    sample_sizes = [
        limit.draw(texts_df, texts_df.select("doc_id")).count()
        for limit in (SampleLimit(30), SampleLimit(500, 505))
    ]
    assert sample_sizes == [30, 50]


def test_quality_scores_agree_with_labels(spark, corpus):
    predictions = dict(
        collect_rows(queries.quality_scores(spark, corpus).select("doc_id", "keep"))
    )
    assert len(predictions) == len(read_rows(corpus, "documents"))
    for quality, min_recall in ((1, 0.99), (0, 0.95)):
        is_correct = [
            predictions[row["doc_id"]] == quality
            for row in read_rows(corpus, "labels")
            if row["quality"] == quality
        ]
        assert np.mean(is_correct) >= min_recall
