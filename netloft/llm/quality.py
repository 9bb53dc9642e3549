"""Weakly supervised document quality classifier that needs no manual labels.

Heuristic labelling functions vote on every document. Expectation-maximisation estimates each function's accuracy
from their agreement, and assigns every vote pattern a posterior probability of being good. These soft labels train a
linear model on hashed words and word shapes, which then scores texts without the labelling functions.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod

from netloft.llm.batches import map_text_batches, slice_text_batches
from netloft.llm.learning import SampleLimit, log_odds, sigmoid
from netloft.llm.tables import select_texts
from netloft.llm.words import WordSpans, mix64

_UPPERCASE_LETTERS = string.ascii_uppercase.encode()
_OTHER_LETTERS = string.ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_SYMBOLS = rb"#$%&*+<=>@[\]^_`{|}~"
_SENTENCE_ENDS = list(b".!?")
_DOCUMENTS_PER_SHARD = 1000


@dataclass(frozen=True)
class LabellingFunction:
    """A heuristic that votes good (1) if ``measure`` is in the ``usual`` range and bad (-1) if outside ``tolerable``.

    It abstains (0) between the two ranges, and on texts of fewer than ``min_words`` words.
    """

    measure: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 30

    def votes(self, measures: dict[str, np.ndarray]) -> np.ndarray:
        values = measures[self.measure]
        is_usual, is_tolerable = (
            (low <= values) & (values <= high)
            for low, high in (self.usual, self.tolerable)
        )
        return (is_usual.astype(np.int8) - ~is_tolerable) * (
            measures["words"] >= self.min_words
        )


STANDARD_LABELLING_FUNCTIONS = (
    LabellingFunction("symbol_words", (0, 0.05), (0, 0.25), min_words=5),
    LabellingFunction("letters", (0.9, 1), (0.75, 1), min_words=10),
    LabellingFunction("capitals", (0, 0.15), (0, 0.5), min_words=10),
    LabellingFunction("short_words", (0.15, 0.7), (0.03, 0.9)),
    LabellingFunction("sentence_ends", (0.02, 0.3), (0.002, 0.5), min_words=60),
    LabellingFunction("repeated_phrases", (0, 0.2), (0, 0.6)),
    LabellingFunction("vocabulary", (0.85, math.inf), (0.7, math.inf)),
    LabellingFunction("stutter", (0, 0.05), (0, 0.3), min_words=10),
)


class _TextProfile:
    """Per-word character counts and repetition flags for a batch of texts."""

    def __init__(self, texts: pa.Array):
        self.words = words = WordSpans(texts)
        self.hashes = words.hashes()
        self.capitals, self.others, self.digits, self.symbols = (
            np.add.reduceat(words.marks(char_class), words.starts, dtype=np.int32)
            for char_class in (
                _UPPERCASE_LETTERS,
                _OTHER_LETTERS,
                string.digits.encode(),
                _SYMBOLS,
            )
        )
        self.marks = (
            words.lengths - self.capitals - self.others - self.digits - self.symbols
        )
        last_bytes = np.frombuffer(words.data, np.uint8)[words.ends - 1]
        self.ends_sentence = np.isin(last_bytes, _SENTENCE_ENDS) & (self.marks == 1)
        self.stutters = self.hashes == self._previous(self.hashes)
        trigram_hashes = self.hashes + self._previous(
            mix64(self.hashes + self._previous(mix64(self.hashes)))
        )
        self.ends_known_phrase = self._seen_before(trigram_hashes)

    def measures(self) -> dict[str, np.ndarray]:
        word_counts = self.words.counts
        letter_counts = self._total(self.capitals + self.others)
        word_flags = {
            "symbol_words": self.symbols > 0,
            "short_words": (self.words.lengths <= 3)
            & (self.others == self.words.lengths),
            "sentence_ends": self.ends_sentence,
            "repeated_phrases": self.ends_known_phrase,
            "stutter": self.stutters,
        }
        return {
            name: self._total(flags) / np.maximum(word_counts, 1)
            for name, flags in word_flags.items()
        } | {
            "words": word_counts,
            "letters": letter_counts / np.maximum(self._total(self.words.lengths), 1),
            "capitals": self._total(self.capitals) / np.maximum(letter_counts, 1),
            "vocabulary": np.log(self._total(~self._seen_before(self.hashes)) + 2)
            / np.log(word_counts + 2),
        }

    def features(self, num_features: int) -> np.ndarray:
        """Return four hashed feature indices per word: unigram, word shape, shape bigram and repetition type."""
        traits = (
            self.capitals,
            self.others > 0,
            self.digits > 0,
            self.symbols,
            self.marks,
            self.ends_sentence,
        )
        shapes = np.minimum(self.words.lengths // 4, 4) + 1
        for trait in traits:
            shapes = shapes * 3 + np.minimum(trait, 2)
        repetition_codes = -1 - self.stutters - 2 * self.ends_known_phrase
        codes = np.stack(
            [shapes, (self._previous(shapes) + 1) << 16 | shapes, repetition_codes]
        ).astype(np.uint64)
        return (
            np.vstack([self.hashes, mix64(codes)]) % np.uint64(num_features)
        ).astype(np.int64)

    def feature_value(self) -> np.ndarray:
        """Return the value of one feature occurrence per text, smoothed so that short texts stay near the prior."""
        return 1 / (self.words.counts + 10)

    def _total(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.words.owners, values, len(self.words.counts))

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * (self.words.places > 0)

    def _seen_before(self, hashes: np.ndarray) -> np.ndarray:
        keys = hashes + self.words.owners.astype(np.uint64)
        codes = pa.array(keys).dictionary_encode().indices.to_numpy()
        return codes <= np.maximum.accumulate(np.concatenate([[-1], codes]))[:-1]


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The prior log odds of a good document, and each labelling function's accuracy by class.

    ``on_good`` and ``on_bad`` are the accuracies on good and bad documents, excluding abstentions.
    """

    prior: float
    on_good: np.ndarray
    on_bad: np.ndarray

    @classmethod
    def estimate(
        cls, patterns: np.ndarray, counts: np.ndarray, num_iterations: int = 100
    ) -> LabelModel:
        """Fit by expectation-maximisation over distinct vote patterns, initially treating two negative votes as bad."""

        def estimate_accuracy(weights: np.ndarray, true_label: int) -> np.ndarray:
            return (weights @ (patterns == true_label) + 2) / (
                weights @ (patterns != 0) + 3
            )

        p_good = np.maximum(1 - (patterns < 0).sum(axis=1) / 2, 0)
        for _ in range(num_iterations):
            prior = log_odds(p_good @ counts, counts.sum())
            model = cls(
                prior,
                estimate_accuracy(counts * p_good, 1),
                estimate_accuracy(counts * (1 - p_good), -1),
            )
            p_good = model.posterior(patterns)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        pos_weights = np.log(self.on_good / (1 - self.on_bad))
        neg_weights = np.log((1 - self.on_good) / self.on_bad)
        return sigmoid(
            self.prior + (votes > 0) @ pos_weights + (votes < 0) @ neg_weights
        )


@dataclass(frozen=True, eq=False)
class QualityModel:
    """The hashed feature weights, and the label model that produced their training labels."""

    labels: LabelModel
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that the full, untruncated text is good, or 0 if it is null or has no words."""
        weights = self.weights.astype(np.float32)
        prior = self.labels.prior

        def score_batch(batch: pa.RecordBatch) -> np.ndarray:
            profile = _TextProfile(batch["text"])
            weight_sums = np.bincount(
                profile.words.owners,
                weights[profile.features(len(weights))].sum(0),
                len(batch),
            )
            return sigmoid(prior + weight_sums * profile.feature_value()) * (
                profile.words.counts > 0
            )

        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *map(
                            score_batch,
                            slice_text_batches([pa.record_batch({"text": texts})]),
                        ),
                    ]
                )
            )

        return arrow_udf(scores, "double")(coalesce(text, lit("")))


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Sequence[LabellingFunction] = STANDARD_LABELLING_FUNCTIONS,
    sample_limit: SampleLimit = SampleLimit(),
    num_features: int = 1 << 17,
) -> QualityModel:
    """Fit the label model on all documents, then train the scorer on a sample capped by ``sample_limit``.

    Votes are collected to the driver only as pattern counts, at most ``3 ** len(labelling_functions)`` rows. Tasks
    train on shards of the sample, and their weights are averaged.
    """

    def compute_votes(batch: pa.RecordBatch) -> np.ndarray:
        measures = _TextProfile(batch["text"]).measures()
        return np.stack([lf.votes(measures) for lf in labelling_functions])

    texts = select_texts(docs)
    vote_cols = [f"vote_{index}" for index in range(len(labelling_functions))]
    votes = map_text_batches(
        texts,
        lambda batch: dict(zip(vote_cols, compute_votes(batch))),
        ", ".join(f"{name} byte" for name in vote_cols),
    )
    pattern_counts = np.array(
        sorted(votes.groupBy(*vote_cols).count().collect()), np.int64
    ).reshape(-1, len(vote_cols) + 1)
    label_model = LabelModel.estimate(pattern_counts[:, :-1], pattern_counts[:, -1])

    def fit_shard(shard: pa.Table) -> pa.Table:
        batches = slice_text_batches(shard.sort_by("doc_id").to_batches())
        weights = _train_scorer(
            (
                (batch, label_model.posterior(compute_votes(batch).T))
                for batch in batches
            ),
            label_model.prior,
            num_features,
        )
        return pa.table({"weights": [weights.tobytes()]})

    sample = sample_limit.draw(texts, texts.select("doc_id"))
    shards = sample.groupBy(
        pmod(F.hash("doc_id"), lit(max(sample.count() // _DOCUMENTS_PER_SHARD, 1)))
    )
    shard_weights = [
        np.frombuffer(row.weights)
        for row in sorted(shards.applyInArrow(fit_shard, "weights binary").collect())
    ]
    return QualityModel(
        label_model, np.mean(shard_weights or [np.zeros(num_features)], axis=0)
    )


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``keep`` for each row with a non-null id, including duplicate rows.

    The ``threshold`` is inclusive. Null and blank texts are rejected. Empty input returns no rows.
    """
    scored = select_texts(docs).select(
        "doc_id", model.score(col("text")).alias("score")
    )
    return scored.withColumn("keep", col("score") >= threshold)


def _train_scorer(
    examples: Iterable[tuple[pa.RecordBatch, np.ndarray]],
    prior: float,
    num_features: int,
    num_steps: int = 120,
) -> np.ndarray:
    """Fit logistic regression to soft labels by gradient descent with momentum. The intercept is fixed at the prior."""
    rows = [np.zeros(0, int)]
    columns = [np.zeros(0, int)]
    values = [[]]
    targets = []
    for batch, posterior in examples:
        profile = _TextProfile(batch["text"])
        flat_indices, counts = np.unique(
            profile.words.owners * num_features + profile.features(num_features),
            return_counts=True,
        )
        doc_indices, feature_indices = np.divmod(flat_indices, num_features)
        rows.append(doc_indices + len(targets))
        columns.append(feature_indices)
        values.append(counts * profile.feature_value()[doc_indices])
        targets += posterior.tolist()
    rows, columns, values, targets = *map(
        np.concatenate, (rows, columns, values)
    ), np.array(targets)
    weights = np.zeros(num_features)
    velocity = np.zeros(num_features)
    for _ in range(num_steps):
        errors = (
            sigmoid(prior + np.bincount(rows, weights[columns] * values, len(targets)))
            - targets
        )
        gradient = np.bincount(columns, errors[rows] * values, num_features) / max(
            len(targets), 1
        )
        velocity = 0.9 * velocity - 8 * (gradient + 1e-5 * weights)
        weights += velocity
    return weights
