"""Batch encoding of texts to token ids using a tokenizer file."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

_PROBE_TEXT = (
    " It's a  probe:\n\n\tcaf\N{LATIN SMALL LETTER E WITH ACUTE}, 12 34 ...\v\f\r end "
)
_MAX_CACHED_WORDS = 2_000_000
_MAX_CACHE_BYTES = 96 << 20
_ENCODE_BATCH_SIZE = 2000

# A plain word consists of Latin-1 letters with optional trailing punctuation.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, [*range(0x41, 0x7B), *range(0xC0, 0x100)]))
)
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD_PATTERN = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


class CachingEncoder:
    """A tokenizer wrapper with special tokens, truncation and padding disabled.

    If a probe shows that the tokenizer discards whitespace, a text's ids are the concatenated ids of its words.
    Each distinct word is then encoded once and stored in a bounded cache, which is several times faster. If probing
    also shows that plain words are split only before their punctuation, they are passed directly to the model.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._full_ids(_PROBE_TEXT) == [
            id_ for word in _PROBE_TEXT.split() for id_ in self._full_ids(word)
        ]
        self._model = self._tokenizer.model
        self._spelling = self._plain_spelling() if self._by_word else {}
        if any(
            self._ids_of(word) != self._full_ids(word)
            for word in ("a", "An.", _LETTERS + _PUNCTUATION)
        ):
            self._spelling = {}
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            id_lists = self._encode(texts)
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        id_lists = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            id_lists.flatten().to_numpy(),
            id_lists.offsets.to_numpy()[words.offsets.to_numpy()],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        cache_misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(cache_misses)
        )
        self._words = pa.concat_arrays([self._words, cache_misses])
        self._ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        id_lists = self._ids.take(cache_indices)
        if (
            len(self._words) > _MAX_CACHED_WORDS
            or self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES
        ):
            self._words, self._ids = words, id_lists
        return id_lists

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        def encode_batch(start: int) -> pa.ListArray:
            batch = (
                texts.slice(start, _ENCODE_BATCH_SIZE)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            return pa.array(
                [self._ids_of(text.decode(errors="replace")) for text in batch],
                pa.list_(pa.uint32()),
            )

        return pa.concat_arrays(
            [
                encode_batch(start)
                for start in range(0, len(texts) + 1, _ENCODE_BATCH_SIZE)
            ]
        )

    def _ids_of(self, text: str) -> list[int]:
        if not (plain_match := self._spelling and _PLAIN_WORD_PATTERN.fullmatch(text)):
            return self._full_ids(text)
        parts = [
            part.translate(self._spelling) for part in plain_match.groups() if part
        ]
        return [token.id for part in parts for token in self._model.tokenize(part)]

    def _full_ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _plain_spelling(self) -> dict[int, str]:
        """Build a translation table from each plain-word character to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if (
            normalizer is None
            or pre_tokenizer is None
            or not all(token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens)
        ):
            return {}
        splits = {
            ord(char): pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char))
            for char in _LETTERS + _PUNCTUATION
        }
        return {
            code_point: "".join(piece for piece, _ in pieces)
            for code_point, pieces in splits.items()
        }
