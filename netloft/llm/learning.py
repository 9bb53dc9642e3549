"""Shared classifier utilities: bounded training samples and logistic regression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, octet_length, pmod, xxhash64

from netloft.session import settle

_SAMPLE_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class SampleLimit:
    """Maximum ``documents`` and text ``bytes`` in a training sample. Whole documents are sampled by id hash."""

    documents: int = 8000
    bytes: int = 24 << 20

    def draw(self, texts: DataFrame, eligible: DataFrame) -> DataFrame:
        """Sample rows from ``eligible`` and attach their ``text``, without shuffling unsampled text."""
        sample_hash = pmod(xxhash64("doc_id"), lit(_SAMPLE_HASH_RANGE))
        # Prefilter so that only rows likely to have the lowest hashes are sorted.
        candidates = eligible.filter(
            sample_hash
            < _SAMPLE_HASH_RANGE * (2 * self.documents + 100) / max(eligible.count(), 1)
        )
        sampled = (
            candidates.orderBy(sample_hash, *eligible.columns)
            .limit(self.documents)
            .distinct()
        )
        sampled_texts = settle(texts.join(broadcast(sampled), "doc_id").distinct())
        sizes = (
            sampled_texts.groupBy("doc_id")
            .agg(F.sum(octet_length("text")))
            .select(sample_hash, "*")
        )
        remaining_bytes, excluded_ids = self.bytes, []
        for _, doc_id, size in sorted(sizes.collect()):
            if size <= remaining_bytes:
                remaining_bytes -= size
            else:
                excluded_ids.append(str(doc_id))
        return (
            sampled_texts.filter(f"doc_id NOT IN ({', '.join(excluded_ids)})")
            if excluded_ids
            else sampled_texts
        )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def log_odds(positive: float, total: float) -> float:
    """Return the log odds of the positive class, with add-one (Laplace) smoothing."""
    return float(np.log((positive + 1) / (total - positive + 1)))


def fit_logistic(
    features: np.ndarray, positives: np.ndarray, totals: np.ndarray, ridge: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with Newton's method, and return the weights and log loss.

    Intended for a small number of dense features. ``totals`` is the number of examples each row represents.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (probs * totals - positives) + ridge * weights
        hessian = (
            features.T * (totals * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(np.abs(step).max(), 1)
    margins = features @ weights
    return weights, float(totals @ np.logaddexp(0, margins) - positives @ margins)
