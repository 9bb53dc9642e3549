"""Toxicity classification by compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a document is
compressed with both, and its margin is the number of bytes that the toxic dictionary saves. Calibration selects
the margin threshold: a window at the threshold counts as one hit, and above it as two. It then maps the hit density,
over the whole text and in its worst segment, to a probability.

Most of the text in a toxic document is non-toxic, so windows are short, and the toxic dictionary is trained only on
windows from toxic documents whose stems (prefixes) are rare in non-toxic ones.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    col,
    count_if,
    exp,
    expm1,
    lit,
    log1p,
    posexplode,
    when,
)

from netloft.llm.batches import (
    Columns,
    bounds_from_sizes,
    map_batches,
    slice_text_batches,
)
from netloft.llm.learning import SampleLimit, fit_logistic
from netloft.llm.tables import select_texts
from netloft.llm.words import WHITE_SPACE, WordSpans
from netloft.session import settle

MARGINS = (2, 3, 4, 5, 6)

_EVIDENCE_SCHEMA = "doc_id long, n_windows long, hits array<long>, peaks array<long>"
_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_STEM_BYTES = (4, 5, 6, 7, 8)
# Zstandard stores very short input uncompressed and doesn't search the last bytes for matches, so windows are padded.
_PADDING = bytes(24)
_SLICE_BYTES = 4 << 20
_WINDOWS_PER_SEGMENT = 256
_NUM_FOLDS = 4


def _extract_windows(
    texts: pa.Array, window_words: int
) -> tuple[WordSpans, list[bytes], np.ndarray]:
    """Return the word spans, the distinct lowercased windows, and the index of the window starting at each word."""
    words = WordSpans(texts, _SEPARATORS)
    encoded = pa.array(words.gram_hashes(window_words)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    representatives = np.zeros(len(encoded.dictionary), np.int64)
    representatives[codes] = np.arange(len(codes))
    ends = words.ends[
        representatives
        + np.minimum(words.remaining()[representatives], window_words)
        - 1
    ]
    normalized = words.data.lower().translate(
        bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
    )
    spans = zip(words.starts[representatives].tolist(), ends.tolist())
    return (
        words,
        [b" ".join(normalized[start:end].split()) for start, end in spans],
        codes,
    )


@dataclass(frozen=True)
class CompressionDictionaries:
    """The toxic and non-toxic compression dictionaries, and the window size in words."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def measure(self, batch: pa.RecordBatch) -> Columns:
        words, windows, codes = _extract_windows(batch["text"], self.window_words)
        padded = [b" %b %b" % (window, _PADDING) for window in windows]
        margins = (
            _compressed_lengths(padded, self.ordinary)
            - _compressed_lengths(padded, self.toxic)
        )[codes]
        segment_bounds = bounds_from_sizes(words.counts // _WINDOWS_PER_SEGMENT + 1)
        segment_ids = (
            segment_bounds[words.owners] + words.places // _WINDOWS_PER_SEGMENT
        )
        hit_segment_ids = (
            np.concatenate(
                [segment_ids[margins >= threshold], segment_ids[margins > threshold]]
            )
            for threshold in MARGINS
        )
        hits = np.transpose(
            [np.bincount(ids, minlength=segment_bounds[-1]) for ids in hit_segment_ids]
        )
        return {
            "doc_id": batch["doc_id"].to_pylist(),
            "n_windows": words.counts.tolist(),
            "hits": np.add.reduceat(hits, segment_bounds[:-1]).tolist(),
            "peaks": np.maximum.reduceat(hits, segment_bounds[:-1]).tolist(),
        }

    def evidence(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_windows`` and, for each of ``MARGINS``, total ``hits`` and per-segment ``peaks``."""
        return map_batches(
            select_texts(docs),
            lambda batches: map(
                self.measure, slice_text_batches(batches, _SLICE_BYTES)
            ),
            _EVIDENCE_SCHEMA,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the dictionaries, the minimum ``margin`` for a hit, and the logistic regression ``weights``."""

    dictionaries: CompressionDictionaries
    margin: int
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents in the same way as ``classify_toxicity``."""
        return self.judge(self.dictionaries.evidence(docs))

    def judge(self, evidence: DataFrame) -> DataFrame:
        margin_index = MARGINS.index(self.margin)
        hit_counts = evidence.withColumns(
            {name: col(name)[margin_index] for name in ("hits", "peaks")}
        )
        inverse_odds = exp(
            -sum(
                weight * feature
                for weight, feature in zip(self.weights, _feature_columns())
            )
        )
        score = when(col("n_windows") > 0, 1 / (1 + inverse_odds)).otherwise(0.0)
        return hit_counts.select("doc_id", score.alias("score"), "n_windows", "hits")


def classify_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    window_words: int = 1,
    dictionary_bytes: int = 110 << 10,
) -> tuple[DataFrame, ToxicityModel]:
    """Train on ``labels`` (``doc_id``, ``toxic`` 0 or 1) and assign each row of ``docs`` a ``score`` from 0 to 1.

    The dictionaries are trained on a sample of labelled documents capped by ``sample_limit``. Calibration uses all
    labelled documents; sampled ones are measured out of fold, with a toxic dictionary that wasn't trained on them.

    Scores depend only on the text, so identical texts and duplicate rows score the same. Texts are never truncated,
    and a null text or one without words scores 0. Null labels are ignored, and conflicting labels resolve to toxic.
    Without toxic examples, all scores are low. An empty table returns no rows.
    """
    valid_labels = labels.select(
        col("doc_id").cast("long"), (col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = (
        sample_limit.draw(select_texts(docs), doc_labels).toArrow().sort_by("doc_id")
    )
    dictionaries, out_of_fold_rows = _cross_fit(sample, window_words, dictionary_bytes)
    evidence = settle(dictionaries.evidence(docs))
    out_of_fold_df = docs.sparkSession.createDataFrame(
        out_of_fold_rows, _EVIDENCE_SCHEMA
    )
    calibration_df = evidence.join(
        broadcast(out_of_fold_df.select("doc_id")), "doc_id", "left_anti"
    ).unionByName(out_of_fold_df)
    model = ToxicityModel(
        dictionaries, *_calibrate(calibration_df.join(doc_labels, "doc_id"))
    )
    return model.judge(evidence), model


def _feature_columns() -> list[Column]:
    """Return the intercept, scaled up so that regularization doesn't constrain it, and the two hit densities."""
    return [
        lit(4.0),
        log1p("peaks"),
        log1p(200 * col("hits") / (col("n_windows") + 30)),
    ]


def _calibrate(labelled: DataFrame) -> tuple[int, tuple[float, ...]]:
    """Return the margin and weights that best fit a histogram of the evidence. Log-scale bins bound its size."""
    per_margin = labelled.select(
        "toxic", "n_windows", posexplode(arrays_zip("hits", "peaks"))
    )
    count_cols = {"n_windows": "n_windows", "hits": "col.hits", "peaks": "col.peaks"}
    bins = (
        expm1(F.round(log1p(count_col) * 3) / 3).alias(name)
        for name, count_col in count_cols.items()
    )
    histogram = per_margin.groupBy("pos", *bins).agg(
        count_if("toxic").alias("toxic"), F.count("*").alias("total")
    )
    rows = sorted(
        histogram.select("pos", "toxic", "total", *_feature_columns()).collect()
    )
    fits = []
    for margin_index, margin in enumerate(MARGINS):
        # A pseudocount of ten non-toxic texts without hits keeps scores low when training data is scarce.
        cells = np.array(
            [(0, 10, 4.0, 0, 0), *(row[1:] for row in rows if row[0] == margin_index)]
        )
        weights, loss = fit_logistic(cells[:, 2:], cells[:, 0], cells[:, 1])
        fits.append((loss, margin, tuple(weights.tolist())))
    return min(fits)[1:]


def _cross_fit(
    sample: pa.Table, window_words: int, dictionary_bytes: int
) -> tuple[CompressionDictionaries, list[tuple]]:
    """Return dictionaries trained on the full sample, and evidence measured with out-of-fold toxic dictionaries."""
    toxic_docs = []
    non_toxic_docs = []
    seen_signatures = set()
    for batch in slice_text_batches(sample.to_batches()):
        words, windows, codes = _extract_windows(batch["text"], window_words)
        shingle_hashes = words.gram_hashes(5)
        for row, (start, end) in zip(
            batch.select(["doc_id", "toxic"]).to_pylist(), pairwise(words.bounds)
        ):
            # Deduplicate by MinHash. Counting near-duplicates separately would make any word look discriminative.
            if (
                start < end
                and (signature := (row["toxic"], shingle_hashes[start:end].min()))
                not in seen_signatures
            ):
                seen_signatures.add(signature)
                text = b"\n".join(
                    windows[code] for code in dict.fromkeys(codes[start:end].tolist())
                )
                (toxic_docs if row["toxic"] else non_toxic_docs).append(
                    (row["doc_id"] % _NUM_FOLDS, text)
                )

    stem_counts = _StemCounts(toxic_docs, non_toxic_docs)
    non_toxic_dictionary = _train_dictionary(
        [text for _, text in non_toxic_docs], dictionary_bytes
    )

    def fit_dictionaries(held_out_fold: int | None) -> CompressionDictionaries:
        toxic_stems = stem_counts.telling(held_out_fold)
        texts = [
            text.split(b"\n") for fold, text in toxic_docs if fold != held_out_fold
        ]
        examples = [
            b" ".join(
                window for window in text if not toxic_stems.isdisjoint(_stems(window))
            )
            for text in texts
        ]
        return CompressionDictionaries(
            _train_dictionary(examples, dictionary_bytes),
            non_toxic_dictionary,
            window_words,
        )

    out_of_fold_rows = []
    for fold in range(_NUM_FOLDS):
        fold_batches = sample.filter(
            sample["doc_id"].to_numpy() % _NUM_FOLDS == fold
        ).to_batches()
        for evidence in map(
            fit_dictionaries(fold).measure, slice_text_batches(fold_batches)
        ):
            out_of_fold_rows += zip(*evidence.values())
    return fit_dictionaries(None), out_of_fold_rows


def _stems(windows: bytes) -> Counter[bytes]:
    """Count the stems of newline-separated windows: each whole window and its fixed-length prefixes."""
    lines = windows.split(b"\n")
    return Counter(
        lines
        + [
            window[:size]
            for size in _STEM_BYTES
            for window in lines
            if len(window) > size
        ]
    )


class _StemCounts:
    """Counts of distinct windows by label, fold and stem, for stems that occur in more than one toxic document."""

    def __init__(
        self,
        toxic_docs: Sequence[tuple[int, bytes]],
        non_toxic_docs: Sequence[tuple[int, bytes]],
    ):
        doc_frequencies = Counter(
            stem for _, text in toxic_docs for stem in _stems(text)
        )
        self._stems = {
            stem: index
            for index, stem in enumerate(
                stem for stem, count in doc_frequencies.items() if count > 1
            )
        }
        self._counts = np.zeros((2, _NUM_FOLDS, len(self._stems)))
        self._volumes = np.ones((2, _NUM_FOLDS))
        for label, documents in enumerate((non_toxic_docs, toxic_docs)):
            for fold, text in documents:
                stems = _stems(text)
                known_stems = [stem for stem in stems if stem in self._stems]
                self._counts[
                    label, fold, [self._stems[stem] for stem in known_stems]
                ] += [stems[stem] for stem in known_stems]
                self._volumes[label, fold] += stems.total()

    def telling(self, held_out_fold: int | None) -> set[bytes]:
        """Return stems over ten times as frequent in toxic text, with a significant log-likelihood ratio."""
        fold_mask = np.arange(_NUM_FOLDS) != held_out_fold
        counts = self._counts[:, fold_mask].sum(axis=1)
        totals = self._volumes[:, fold_mask].sum(axis=1, keepdims=True)
        expected = counts.sum(axis=0) * totals / totals.sum()
        log_likelihood_ratio = (
            counts * np.log(np.maximum(counts, 1) / np.maximum(expected, 1e-9))
        ).sum(axis=0)
        non_toxic_rate, toxic_rate = counts / totals
        is_discriminative = (toxic_rate > 10 * non_toxic_rate) & (
            log_likelihood_ratio > math.log(len(self._stems) + 1)
        )
        return {stem for stem, index in self._stems.items() if is_discriminative[index]}


def _train_dictionary(texts: Sequence[bytes], dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little to train on."""
    samples = [b" %b " % text.replace(b"\n", b" ") for text in texts if text]
    if len(samples) < 10 or sum(map(len, samples)) < dictionary_bytes // 8:
        return b"".join(samples)[-dictionary_bytes:] + b" " * 8
    return zstandard.train_dictionary(
        dictionary_bytes, samples, k=64, d=6, split_point=1.0
    ).as_bytes()


def _compressed_lengths(windows: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    """Return each window's compressed length.

    Only the dictionary's raw content is used, not its entropy tables, so that lengths differ by matches alone.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=4,
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=5,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    ).compress
    return np.fromiter(map(len, map(compress, windows)), np.int64, len(windows))
