"""Brute-force reference implementations of tokenization, indexing and search."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from typing import NamedTuple

NUMERAL_PATTERN = (
    "[一二两三四五六七八九十零壹贰叁肆伍陆柒捌玖拾百千万亿佰仟萬億兆卅廿]+"
)
CHARACTER_RANGES = [
    (0x1100, 0x11FF),
    (0x3040, 0x30FF),
    (0x3130, 0x318F),
    (0x31F0, 0x31FF),
    (0x3400, 0x4DBF),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7AF),
    (0xF900, 0xFAFF),
    (0xFF00, 0xFFEF),
]


class Token(NamedTuple):
    start: int
    end: int
    term: str
    type: str


def _normalize_text(text: str | None) -> str:
    half_width = "".join(
        chr(ord(char) - 0xFEE0) if 0xFF01 <= ord(char) <= 0xFF5E else char
        for char in text or ""
    )
    return re.sub("[A-Z]", lambda match: match[0].lower(), half_width)


def _add_character_tokens(text: str, tokens: list[Token]) -> list[Token]:
    covered = {offset for token in tokens for offset in range(token.start, token.end)}
    char_tokens = [
        Token(offset, offset + 1, char, "char")
        for offset, char in enumerate(text)
        if ord(char) > 127
        and offset not in covered
        and any(low <= ord(char) <= high for low, high in CHARACTER_RANGES)
    ]
    return sorted(tokens + char_tokens)


def resolve_ambiguity(cluster: list[Token]) -> list[Token]:
    selected: list[Token] = []

    def can_add(token: Token) -> bool:
        return (
            not selected
            or token.start >= selected[-1].end
            or token.end <= selected[0].start
        )

    def extend_greedily(tokens: list[Token]) -> list[Token]:
        for token in tokens:
            if can_add(token):
                selected.append(token)
                selected.sort()
        return list(selected)

    def ranking_key(segmentation: list[Token]) -> tuple:
        lengths = [len(token.term) for token in segmentation]
        position_weight = sum((i + 1) * length for i, length in enumerate(lengths))
        start = segmentation[0].start
        end = segmentation[-1].end
        return (
            sum(lengths),
            -len(segmentation),
            end - start,
            end,
            math.prod(lengths),
            position_weight,
        )

    segmentations = [extend_greedily(cluster)]
    for token in [
        token for token in reversed(cluster) if token not in segmentations[0]
    ]:
        while not can_add(token):
            selected.pop()
        segmentations.append(extend_greedily(cluster[cluster.index(token) :]))
    return max(segmentations, key=ranking_key)


class Tokenizer:
    def __init__(
        self,
        words: set[str],
        units: set[str] = frozenset(),
        stop_words: set[str] = frozenset(),
    ):
        allowed = re.compile(
            f"[a-z0-9{''.join(f'{chr(low)}-{chr(high)}' for low, high in CHARACTER_RANGES)}]+"
        )
        self.words, self.units = (
            set(filter(allowed.fullmatch, entries)) for entries in (words, units)
        )
        self.stop_words = stop_words
        self.lengths = {len(entry) for entry in words | units}

    def candidates(self, text: str | None) -> list[Token]:
        text = _normalize_text(text)

        def find_regex_spans(pattern: str) -> list[tuple[int, int]]:
            return [match.span() for match in re.finditer(pattern, text)]

        def find_dictionary_spans(
            dictionary: set[str], starts: list[int]
        ) -> list[tuple[int, int]]:
            spans = (
                (start, start + length) for start in starts for length in self.lengths
            )
            return [
                (start, end)
                for start, end in spans
                if end <= len(text) and text[start:end] in dictionary
            ]

        arabic = find_regex_spans("[0-9]([0-9,.]*[0-9])?")
        numerals = find_regex_spans(NUMERAL_PATTERN)
        spans_by_type = {
            "english": find_regex_spans("[a-z]+"),
            "arabic": arabic,
            "mixed": find_regex_spans("[a-z0-9][a-z0-9#&+.@_-]*"),
            "unit": find_dictionary_spans(
                self.units, [end for _, end in arabic + numerals]
            ),
            "word": find_dictionary_spans(
                self.words, [start for start, _ in find_regex_spans(r"\S")]
            ),
            "numeral": numerals,
        }
        span_types = {
            span: kind
            for kind, spans in reversed(spans_by_type.items())
            for span in spans
        }
        return _add_character_tokens(
            text,
            [
                Token(*span, text[slice(*span)], kind)
                for span, kind in span_types.items()
            ],
        )

    def smart(self, text: str | None) -> list[Token]:
        clusters: list[list[Token]] = []
        for token in sorted(
            self.candidates(text), key=lambda token: (token.start, -token.end)
        ):
            if token.type == "char":
                continue
            if not clusters or token.start >= max(other.end for other in clusters[-1]):
                clusters.append([])
            clusters[-1].append(token)
        tokens = _add_character_tokens(
            _normalize_text(text),
            [token for cluster in clusters for token in resolve_ambiguity(cluster)],
        )
        for left_types, right_type, merged_type in (
            (["arabic"], "numeral", "numeral"),
            (["arabic", "numeral"], "unit", "quantity"),
        ):
            merged: list[Token] = []
            for token in tokens:
                if (
                    merged
                    and merged[-1].end == token.start
                    and merged[-1].type in left_types
                    and token.type == right_type
                ):
                    previous = merged.pop()
                    token = Token(
                        previous.start,
                        token.end,
                        previous.term + token.term,
                        merged_type,
                    )
                merged.append(token)
            tokens = merged
        return tokens

    def search_tokens(self, text: str | None) -> list[Token]:
        return [
            token for token in self.smart(text) if token.term not in self.stop_words
        ]

    def positions(self, text: str | None) -> dict[str, list[int]]:
        positions_by_term = defaultdict(list)
        for token in self.candidates(text):
            if token.term not in self.stop_words:
                positions_by_term[token.term].append(token.start)
        return dict(positions_by_term)


def get_latest_listings(listings: list[dict]) -> dict[str, dict]:
    return {
        row["pid"]: row
        for row in sorted(listings, key=lambda row: row["feed_no"])
        if row["pid"] is not None
    }


class Index:
    """In-memory positional index in which ``documents[pid][field][term]`` is a list of positions."""

    def __init__(self, listings: dict[str, dict], tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.documents = {}
        for pid, row in listings.items():
            text = " ".join(
                part
                for part in [row["description"], *(row["category"] or [])]
                if part is not None
            )
            text_fields = {
                "text": text,
                "businessname": row["businessname"],
                "city": row["city"],
            }
            fields = {
                name: tokenizer.positions(value) for name, value in text_fields.items()
            }
            self.documents[pid] = fields | {
                name: {row[name]: [0]} for name in ("state", "zip") if row[name]
            }
        self.postings = [
            (field, term, pid, positions)
            for pid, fields in self.documents.items()
            for field, terms in fields.items()
            for term, positions in terms.items()
        ]
        self.doc_freq = Counter((field, term) for field, term, _, _ in self.postings)

    def having(self, field: str, predicate) -> set[str]:
        return {
            pid
            for pid, fields in self.documents.items()
            if predicate(fields.get(field, {}))
        }

    def keyword(self, field: str, text: str | None, quick: bool = False) -> set[str]:
        tokens = self.tokenizer.search_tokens(text)
        multi_char_terms = [token.term for token in tokens if len(token.term) > 1]
        phrases: list[list[Token]] = []
        for token in (token for token in tokens if len(token.term) == 1):
            if not phrases or phrases[-1][-1].end != token.start:
                phrases.append([])
            phrases[-1].append(token)
        if quick and 2 * sum(map(len, multi_char_terms)) > sum(
            len(token.term) for token in tokens
        ):
            phrases = []

        def has_phrase(terms: dict, phrase: list[Token]) -> bool:
            starts = [
                {pos - offset for pos in terms.get(token.term, [])}
                for offset, token in enumerate(phrase)
            ]
            return bool(set.intersection(*starts))

        def matches_all(terms: dict) -> bool:
            return all(term in terms for term in multi_char_terms) and all(
                has_phrase(terms, phrase) for phrase in phrases
            )

        return self.having(field, matches_all) if tokens else set()

    def clause(self, clause: dict) -> set[str]:
        low, high = clause["lo"], clause["hi"]

        def in_range(term: str) -> bool:
            meets_lower_bound = (
                low is None or term > low or (term == low and clause["lo_inclusive"])
            )
            return meets_lower_bound and (
                high is None or term < high or (term == high and clause["hi_inclusive"])
            )

        if clause["op"] == "keyword":
            return self.keyword(clause["field"], low)
        predicates = {
            "term": lambda terms: low in terms,
            "range": lambda terms: any(map(in_range, terms)),
        }
        return self.having(
            clause["field"], predicates.get(clause["op"], lambda terms: False)
        )

    def ranked(self, text: str | None) -> list[tuple[str, float]]:
        terms = {token.term for token in self.tokenizer.search_tokens(text)}
        min_should_match = {0: 1, 1: 1, 2: 2, 3: 2, 4: 3, 5: 4, 6: 4}.get(
            len(terms), math.floor(0.9 * len(terms))
        )
        results = []
        for pid, fields in self.documents.items():
            term_scores = [
                scores for term in terms if (scores := self._field_scores(fields, term))
            ]
            if len(term_scores) >= min_should_match:
                results.append(
                    (
                        pid,
                        sum(
                            scores[-1] + 0.01 * sum(scores[:-1])
                            for scores in term_scores
                        ),
                    )
                )
        return sorted(results, key=lambda result: (-round(result[1], 6), result[0]))[
            :10
        ]

    def _field_scores(self, fields: dict, query_term: str) -> list[float]:
        scores = []
        for field, boost in {
            "text": 0.5,
            "businessname": 1.0,
            "city": 1.2,
            "state": 1.5,
        }.items():
            term = query_term.upper() if field == "state" else query_term
            if positions := fields.get(field, {}).get(term):
                idf = 1 + math.log(
                    len(self.documents) / (self.doc_freq[field, term] + 1)
                )
                scores.append(boost * math.sqrt(len(positions)) * idf)
        return sorted(scores)


def rank_sessions(
    field_values: list[tuple], tokenizer: Tokenizer, queries: set[str]
) -> list[tuple]:
    """Return the top ten sessions for each query, given (session ID, field, value) rows."""
    boosts = {
        "sub_s": 99,
        "sid": 98,
        "caller_name_s": 94,
        "uid_s": 81,
        "appid_s": 72,
        "ts_date": 46,
        "ret_i": 38,
    }
    sessions = {sid for sid, _, _ in field_values}
    postings = defaultdict(dict)
    for sid, field, value in field_values:
        for term, positions in (
            tokenizer.positions(value) if field == "rec_result_t" else {value: [0]}
        ).items():
            postings[field, term][sid] = positions

    def score_terms(field: str, terms: list[str]) -> dict[str, float]:
        posting_lists = [postings[field, term] for term in terms]
        return {
            sid: sum(
                math.sqrt(len(docs[sid]))
                * (1 + math.log(len(sessions) / (len(docs) + 1)))
                for docs in posting_lists
            )
            for sid in (sessions.intersection(*posting_lists) if terms else ())
        }

    def has_phrase(sid: str, terms: list[str], previous_end: int | None = None) -> bool:
        starts = postings["rec_result_t", terms[0]][sid]
        valid_starts = (
            start
            for start in starts
            if previous_end is None or start - previous_end in (0, 1)
        )
        return any(
            len(terms) == 1 or has_phrase(sid, terms[1:], start + len(terms[0]))
            for start in valid_starts
        )

    results = []
    for query in queries:
        words = [
            (word, [token.term for token in tokenizer.search_tokens(word)])
            for word in query.split(" ")
            if word
        ]
        word_scores, phrase = [], [term for _, terms in words for term in terms]
        for word, terms in words:
            hits = [
                (100 * score, sid)
                for sid, score in score_terms("rec_result_t", terms).items()
            ]
            hits += [
                (boosts[name] * score, sid)
                for name in boosts
                for sid, score in score_terms(name, [word]).items()
            ]
            word_scores.append({sid: score for score, sid in sorted(hits)})
        totals = {
            sid: sum(scores[sid] for scores in word_scores)
            for sid in sessions.intersection(*word_scores)
            if words
        }
        for sid, score in score_terms("rec_result_t", phrase).items():
            if sid in totals and len(phrase) > 1 and has_phrase(sid, phrase):
                totals[sid] += score
        top_sessions = sorted(totals, key=lambda sid: (-round(totals[sid], 6), sid))[
            :10
        ]
        results += [
            (query, rank, sid, totals[sid]) for rank, sid in enumerate(top_sessions, 1)
        ]
    return results
