"""Compute each page's next fetch time. Output times and intervals are in whole milliseconds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least, lit, when

from netloft.operators.crawl import (
    DAY_MS,
    MAX_INTERVAL_MS,
    Status,
    get_latest_entries,
    is_due,
    is_fetch_outcome,
)
from netloft.operators.ordering import latest_per_key


def _get_latest_outcomes(outcomes: DataFrame, *extra_columns: str) -> DataFrame:
    projected = outcomes.select(
        "url", "outcome_id", "status", "fetch_time", "fetch_interval", *extra_columns
    )
    return latest_per_key(projected, ["url"], ["fetch_time", "outcome_id"])


def fixed_schedule(
    outcomes: DataFrame, now: int, max_interval_ms: int = MAX_INTERVAL_MS
) -> DataFrame:
    """Schedule each URL's next fetch one interval after its latest outcome, or one day after it for a retry.

    For ``FETCH_GONE``, the interval backs off by 50%. Once that exceeds the maximum, the page is marked for
    ``refetch`` and its interval is reset to 90% of the maximum.
    """
    is_retry = col("status") == Status.FETCH_RETRY
    is_gone = col("status") == Status.FETCH_GONE
    interval_ms = col("fetch_interval") * when(is_gone, 1500).otherwise(1000)
    needs_refetch = is_gone & (interval_ms > max_interval_ms)
    next_fetch_time = col("fetch_time") + when(is_retry, DAY_MS).otherwise(
        interval_ms - interval_ms % 1000
    )
    retries = (
        when(is_retry, col("retries") + 1)
        .when(is_gone & ~needs_refetch, col("retries"))
        .otherwise(0)
    )
    return _get_latest_outcomes(
        outcomes.filter(is_fetch_outcome(col("status"))), "retries"
    ).select(
        "url",
        when(needs_refetch, max_interval_ms * 9 // 10)
        .otherwise(interval_ms)
        .alias("interval_ms"),
        next_fetch_time.alias("next_fetch_time"),
        retries.alias("retries"),
        needs_refetch.alias("refetch"),
        is_due(next_fetch_time, now, max_interval_ms).alias("due"),
    )


@dataclass(frozen=True)
class AdaptivePolicy:
    """Rates and bounds for the fetch interval, which shrinks when a page has changed and grows when it hasn't.

    ``sync_rate`` is the fraction of the time since the page's last modification by which the next fetch is
    brought forward.
    """

    shrink_rate: float = 0.2
    growth_rate: float = 0.2
    sync_rate: float = 0.2
    min_interval_ms: int = 60_000
    max_interval_ms: int = 365 * DAY_MS


def adaptive_schedule(
    outcomes: DataFrame,
    crawl_table: DataFrame,
    now: int,
    policy: AdaptivePolicy = AdaptivePolicy(),
) -> DataFrame:
    """Schedule changed pages sooner and unchanged pages later, by comparing the stored and new signatures."""
    successful_outcomes = outcomes.filter(
        col("status").isin(Status.FETCH_SUCCESS, Status.FETCH_NOT_MODIFIED)
    )
    stored_entries = get_latest_entries(
        crawl_table.select("url", "fetch_time", "entry_id", "signature")
    )
    joined = _get_latest_outcomes(
        successful_outcomes, "modified_time", "signature"
    ).join(
        stored_entries.select("url", col("signature").alias("stored_signature")),
        "url",
        "left",
    )
    is_unchanged = (col("status") == Status.FETCH_NOT_MODIFIED) | (
        col("signature") == col("stored_signature")
    )
    scaled_ms_per_second = (
        when(is_unchanged, round(1000 * (1 + policy.growth_rate)))
        .when(~is_unchanged, round(1000 * (1 - policy.shrink_rate)))
        .otherwise(1000)
    )
    age_seconds = expr(
        "if(modified_time > 0, (fetch_time - modified_time) div 1000, 0)"
    )
    uncapped_interval_ms = greatest(
        col("fetch_interval") * scaled_ms_per_second,
        age_seconds * 1000,
        lit(policy.min_interval_ms),
    )
    interval_ms = least(uncapped_interval_ms, lit(policy.max_interval_ms))
    next_fetch_time = (
        col("fetch_time") - age_seconds * round(1000 * policy.sync_rate) + interval_ms
    )
    return joined.select(
        "url",
        when(is_unchanged, "notmodified")
        .when(~is_unchanged, "modified")
        .otherwise("unknown")
        .alias("change"),
        interval_ms.alias("interval_ms"),
        next_fetch_time.alias("next_fetch_time"),
        (next_fetch_time <= now).alias("due"),
    )
