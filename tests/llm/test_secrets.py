"""Tests for secret scanning, the scan cache and redaction. All credentials here are fake."""

import hashlib
import re
from dataclasses import replace

import pytest

from netloft.llm import queries
from netloft.llm.secrets import BASE_RULES, ScanCache, redact_documents
from tests.llm.texts import documents, read_document_texts
from tests.support import assert_rows_equal, collect_rows, table

ACCESS = "AKIA" + "TEST" * 4
HEX = "0123456789abcdef" * 2
EDGE_CASE_TEXTS = [
    None,
    "",
    f'😀 é PassWord\' : "{HEX}" and {ACCESS}',
    "token: token: abcdefgh, secret=short, apikey=abcdef",
    f"{ACCESS[:-1]} {HEX[:23]} {HEX.upper()} to\N{KELVIN SIGN}en=abcdefgh token\t=abcdefgh",
    f"{'filler ' * 300_000}api_key={ACCESS}{ACCESS}",
]


def expected_findings(doc_id: int, text: str | None) -> tuple:
    rules = {
        "assign": (
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        "access": ("AKIA[A-Z0-9]+", 0, 20),
        "hex": ("[0-9a-f]+", 0, 24),
    }
    findings = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized = ",".join(span for _, _, span in findings)
    return (
        doc_id,
        *(serialized.count(kind) for kind in rules),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


@pytest.fixture
def ledger(spark, tmp_path):
    return ScanCache(spark, f"{tmp_path}/ledger")


def test_secret_findings_match_reference_scan(spark, corpus, tmp_path):
    rows = [
        *read_document_texts(corpus).items(),
        *enumerate(EDGE_CASE_TEXTS * 2, 10**9),
        (-1, HEX),
        (-1, HEX),
        (None, ACCESS),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.secret_findings(spark, str(tmp_path)).drop("blob"),
        [expected_findings(*row) for row in rows],
    )


def test_scans_only_uncached_blob_and_rule_version_pairs(spark, ledger):
    def scan(revisions, rules):
        files_df = table(spark, "path string, revision int, text string", revisions)
        findings_df = ledger.scan(files_df, rules, ["path", "revision"])
        scanned_pair_count = sum(
            len(versions)
            for (versions,) in collect_rows(ledger.scans().select("rules"))
        )
        return (
            sorted(
                collect_rows(findings_df.select("path", "revision", "findings.kind"))
            ),
            scanned_pair_count,
        )

    history = [("a", 1, ACCESS), ("a", 2, "clean"), ("copy", 1, ACCESS)]
    expected = [("a", 1, ["access"]), ("a", 2, []), ("copy", 1, ["access"])]
    assert scan(history, BASE_RULES) == scan(history, BASE_RULES) == (expected, 6)
    history += [("moved", 1, ACCESS), ("new", 1, HEX)]
    expected += [("moved", 1, ["access"])]
    assert scan(history, BASE_RULES) == ([*expected, ("new", 1, ["hex"])], 9)
    assert scan(history, [*BASE_RULES[:2], replace(BASE_RULES[2], min_length=40)]) == (
        [*expected, ("new", 1, [])],
        12,
    )


def test_redacts_secret_values_for_all_standard_rules(spark, ledger):
    private_key = (
        "-----BEGIN RSA PRIVATE KEY-----\nTk9UQUtFWQ==\n-----END RSA PRIVATE KEY-----"
    )
    cases = {
        f'é token = "{HEX}" end': 'é token = "<SECRET>" end',
        f"{private_key} ghp_{'X' * 36} eyJ{'X' * 9}.eyJ{'Y' * 9}.{'Z' * 9}": "<SECRET> <SECRET> <SECRET>",
        "db://user:madeup@host.test:1/": "db://user:<SECRET>@host.test:1/",
        "nothing here": "nothing here",
        None: None,
    }
    docs_df = documents(spark, enumerate(cases))
    redacted_df = redact_documents(docs_df, ledger.scan(docs_df))
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(redacted_df.select("doc_id", "text"), enumerate(cases.values()))


def test_scan_handles_empty_input(spark, ledger):
    assert ledger.scan(documents(spark, [])).isEmpty() and ledger.scans().isEmpty()
