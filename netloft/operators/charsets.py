"""Charset detection from page bytes, using a naive Bayes model trained on pages that declare a charset."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    decode,
    element_at,
    exp,
    explode_outer,
    is_valid_utf8,
    lit,
    log,
    posexplode,
    regexp_extract_all,
    right,
    shiftright,
    transform,
    when,
)

from netloft.operators.page_reader import CODECS
from netloft.session import materialize_with_metrics

_CHARSETS = list(CODECS)
_SMOOTHING = 0.5


def extract_byte_features(body: Column) -> Column:
    """Extract one feature per distinct byte pair whose lead byte is above 127.

    A feature is a small integer encoding the lead byte, the high nibble of the next byte, and whether the whole
    body is valid UTF-8. ASCII yields no features, so a charset declaration in the page can't leak the label.
    """
    characters = decode(concat(body, lit(b" ")), "ISO-8859-1")
    pairs = array_distinct(regexp_extract_all(characters, lit(r"(?s)[\x80-\xff]."), 0))
    codes = transform(
        pairs,
        lambda pair: F.ascii(pair) * 16 + shiftright(F.ascii(right(pair, lit(1))), 4),
    )
    return when(
        is_valid_utf8(body.cast("string")), transform(codes, lambda code: -code)
    ).otherwise(codes)


@dataclass(frozen=True)
class CharsetModel:
    """Naive Bayes model: the log-likelihood of each ``feature`` per charset seen in training, and the log priors."""

    weights: DataFrame
    log_priors: dict[str, float]

    @classmethod
    def learn(cls, pages: DataFrame) -> CharsetModel:
        """Train a model on pages with ``features`` and a ``declared`` charset."""
        occurrences = pages.select(
            "declared", posexplode("features").alias("place", "feature")
        )
        counts = {}
        for charset in _CHARSETS:
            is_declared = col("declared") == charset
            counts[charset] = count_if(is_declared)
            counts[f"pages {charset}"] = count_if(is_declared & (col("place") == 0))
        by_feature = occurrences.groupBy("feature").agg(
            *(count.alias(name) for name, count in counts.items())
        )
        table, totals = materialize_with_metrics(
            by_feature, features=F.count("*"), **{name: F.sum(name) for name in counts}
        )
        observed_charsets = [charset for charset in _CHARSETS if totals[charset]]
        weights = (
            log(
                (col(charset) + _SMOOTHING)
                / (totals[charset] + _SMOOTHING * totals["features"])
            ).alias(charset)
            for charset in observed_charsets
        )
        log_priors = {
            charset: math.log(totals[f"pages {charset}"])
            for charset in observed_charsets
        }
        return cls(table.select("feature", *weights), log_priors)

    def guess(self, pages: DataFrame) -> DataFrame:
        """Replace ``features`` with a ``guess`` and ``confidence``. The other columns must uniquely identify a page."""
        keys = pages.drop("features").columns
        if not self.log_priors:
            return pages.select(
                *keys, lit("utf-8").alias("guess"), lit(0.0).alias("confidence")
            )
        # Safe to broadcast: there are at most 2 * 128 * 16 features, regardless of the training data.
        weighted = pages.select(*keys, explode_outer("features").alias("feature")).join(
            broadcast(self.weights), "feature", "left"
        )
        # Decimal sums are order-independent, which keeps results deterministic.
        scores = [
            coalesce(F.sum(col(charset).cast("decimal(8,5)")).cast("double"), lit(0.0))
            + log_prior
            for charset, log_prior in self.log_priors.items()
        ]
        max_score = array_max("scores")
        normalizer = aggregate(
            "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        prediction = element_at(
            lit(list(self.log_priors)), array_position("scores", max_score).cast("int")
        )
        scored = weighted.groupBy(*keys).agg(array(*scores).alias("scores"))
        return scored.select(
            *keys, prediction.alias("guess"), (1 / normalizer).alias("confidence")
        )


def summarize_charset_agreement(predictions: DataFrame) -> DataFrame:
    """Count the pages for each ``declared`` charset, and how many of them have a matching ``guess``."""
    by_charset = predictions.filter(col("declared").isNotNull()).groupBy("declared")
    return by_charset.agg(
        F.count("*").alias("pages"),
        count_if(col("guess") == col("declared")).alias("agreed"),
    )
