"""Tests for query side outputs: rejected rows and quarantined event bodies."""

import pytest

from netloft.operators.server_logs import REJECTED
from netloft.queries import logs
from tests.support import assert_rows_equal, collect_rows


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """Redirect log query side outputs to `tmp_path` and return a function that reads one by name."""
    monkeypatch.setattr(logs, "work_folder", lambda *_: str(tmp_path))
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


@pytest.fixture
def bodies(sample) -> dict[int, bytes]:
    return {event["event_id"]: event["body"] for event in sample.rows("log_events")}


def test_malformed_server_records_are_quarantined_byte_for_byte(
    spark, sample, written, bodies
):
    rejected_rows = collect_rows(
        logs.split_server_logs(spark, sample.folder)
        .filter(f"kind = '{REJECTED}'")
        .select("event_id")
    )
    assert rejected_rows
    assert_rows_equal(
        written(REJECTED),
        [(event_id, bodies[event_id]) for (event_id,) in rejected_rows],
    )


def test_invalid_client_records_are_quarantined_with_reason(
    spark, sample, written, bodies
):
    rejected_rows = collect_rows(
        logs.conformed_client_records(spark, sample.folder)
        .select("event_id", "reason")
        .dropna()
    )
    assert rejected_rows
    assert_rows_equal(
        written("rejected"),
        [(event_id, reason, bodies[event_id]) for event_id, reason in rejected_rows],
    )
