"""Test token, index and search queries against brute-force reference implementations."""

from collections import Counter, defaultdict

from netloft.queries import search
from tests.models.pages import latest
from tests.models.search import Index, Tokenizer, rank_sessions, get_latest_listings
from tests.models.urls import CONTROL_AND_SPACE_CHARS
from tests.support import assert_rows_equal, collect_rows, utc


def get_keyword_clauses(sample, field=None):
    return [
        row
        for row in sample.rows("search_clauses")
        if row["op"] == "keyword" and field in (None, row["field"])
    ]


def test_candidate_tokens(spark, sample):
    tokenize = sample.tokenizer.candidates
    expected = [
        (row["feed_no"], *token)
        for row in sample.rows("listings")
        for token in tokenize(row["description"])
    ]
    assert_rows_equal(search.candidate_tokens(spark, sample.folder), expected)


def test_segmented_tokens(spark, sample):
    tokenize = sample.tokenizer.smart
    expected = [
        (row["feed_no"], *token)
        for row in sample.rows("listings")
        for token in tokenize(row["description"])
    ]
    assert_rows_equal(search.segmented_tokens(spark, sample.folder), expected)


def test_custom_term_counts(spark, sample):
    words = sample.entries("main", "added") - sample.entries("disabled")
    tokenizer = Tokenizer(words, sample.entries("units"), sample.entries("stopwords"))
    term_freqs = defaultdict(list)
    for row in get_latest_listings(sample.rows("listings")).values():
        for term, positions in tokenizer.positions(row["description"]).items():
            term_freqs[term].append(len(positions))
    expected = [(term, sum(freqs), len(freqs)) for term, freqs in term_freqs.items()]
    assert_rows_equal(search.custom_term_counts(spark, sample.folder), expected)


def test_listing_index(spark, sample):
    rows = collect_rows(search.listing_index(spark, sample.folder))
    expected = [
        (
            field,
            term,
            pid,
            len(positions),
            positions[0],
            sample.index.doc_freq[field, term],
        )
        for field, term, pid, positions in sample.index.postings
    ]
    assert_rows_equal([row[:6] for row in rows], expected)
    shard_assignments = {(row[2], row[6]) for row in rows}
    assert len(shard_assignments) == len({pid for pid, _ in shard_assignments})
    shard_sizes = Counter(shard for _, shard in shard_assignments)
    assert (
        set(shard_sizes) == set(range(8))
        and max(shard_sizes.values()) < len(shard_assignments) / 3
    )


def test_maintained_index(spark, sample):
    base_rows, update_rows = [], []
    for row in sample.rows("listings"):
        (
            update_rows
            if row["pubdate"] and row["pubdate"] >= utc("2024-02-20")
            else base_rows
        ).append(row)
    remaining = {
        pid: row
        for pid, row in (
            get_latest_listings(base_rows) | get_latest_listings(update_rows)
        ).items()
        if row["state"] != "QB"
    }
    index = Index(remaining, sample.tokenizer)
    expected = [
        (
            field,
            term,
            pid,
            remaining[pid]["feed_no"],
            len(positions),
            index.doc_freq[field, term],
        )
        for field, term, pid, positions in index.postings
    ]
    assert_rows_equal(search.maintained_index(spark, sample.folder), expected)


def test_pruned_index_terms(spark, sample):
    clauses = get_keyword_clauses(sample, "businessname")
    deleted_pids = set().union(
        *(sample.index.keyword("businessname", clause["lo"]) for clause in clauses)
    )
    term_freqs = defaultdict(list)
    for field, term, pid, positions in sample.index.postings:
        if pid not in deleted_pids:
            term_freqs[field, term].append(len(positions))
    expected = [(*key, len(freqs), sum(freqs)) for key, freqs in term_freqs.items()]
    assert_rows_equal(search.pruned_index_terms(spark, sample.folder), expected)


def test_page_index_terms(spark, sample):
    term_freqs = defaultdict(dict)
    for url, row in sorted(
        latest([page.response for page in sample.pages.values()], "response_id").items()
    ):
        page = sample.pages[row["response_id"]]
        texts = (
            {}
            if page.robots("noindex", "none")
            else {"title": page.title, "text": page.root.text()}
        )
        for field, text in texts.items():
            for term, positions in sample.tokenizer.positions(text).items():
                term_freqs[field, term][url] = len(positions)
    expected = [
        (
            *key,
            len(url_freqs),
            sum(url_freqs.values()),
            max(url_freqs, key=url_freqs.get),
        )
        for key, url_freqs in term_freqs.items()
    ]
    assert_rows_equal(search.page_index_terms(spark, sample.folder), expected)


def test_keyword_matches(spark, sample):
    expected = [
        (clause["clause_id"], mode, pid)
        for clause in get_keyword_clauses(sample)
        for mode in ("full", "quick")
        for pid in sample.index.keyword(
            clause["field"], clause["lo"], quick=mode == "quick"
        )
    ]
    assert_rows_equal(search.keyword_matches(spark, sample.folder), expected)


def test_boolean_matches(spark, sample):
    and_groups = defaultdict(list)
    matches_by_negated = {False: set(), True: set()}
    for clause in sample.rows("search_clauses"):
        and_groups[clause["query_id"], clause["and_group"], clause["negated"]].append(
            sample.index.clause(clause)
        )
    for (query_id, _, negated), matches in and_groups.items():
        matches_by_negated[negated] |= {
            (query_id, pid) for pid in set.intersection(*matches)
        }
    assert_rows_equal(
        search.boolean_matches(spark, sample.folder),
        matches_by_negated[False] - matches_by_negated[True],
    )


def test_ranked_matches(spark, sample):
    expected = [
        (clause["clause_id"], rank, *result)
        for clause in get_keyword_clauses(sample, "text")
        for rank, result in enumerate(sample.index.ranked(clause["lo"]), 1)
    ]
    assert_rows_equal(search.ranked_matches(spark, sample.folder), expected)


def test_ranked_sessions(spark, sample):
    field_values = sample.sql(
        f"{search.LOG_DOCUMENTS_SQL} UNION SELECT sid, 'sid', sid FROM documents"
    )
    searches = {clause["lo"] for clause in get_keyword_clauses(sample)} - {None} | set(
        search.DEFAULT_LOG_SEARCHES
    )
    assert_rows_equal(
        search.ranked_sessions(spark, sample.folder),
        rank_sessions(field_values, sample.tokenizer, searches),
    )


def test_synonym_matches(spark, sample):
    synonym_groups = [
        {synonym.strip(CONTROL_AND_SPACE_CHARS) for synonym in line.split(",")}
        for line in sample.entries("synonyms")
    ]
    expected = []
    for clause in get_keyword_clauses(sample, "text"):
        query_terms = {
            token.term for token in sample.tokenizer.search_tokens(clause["lo"])
        }
        expansions = [
            {term}.union(*(group for group in synonym_groups if term in group))
            for term in query_terms
        ]
        for pid, fields in sample.index.documents.items():
            if query_terms and all(
                expansion & fields["text"].keys() for expansion in expansions
            ):
                expected.append(
                    (clause["clause_id"], pid, not query_terms <= fields["text"].keys())
                )
    assert_rows_equal(search.synonym_matches(spark, sample.folder), expected)
