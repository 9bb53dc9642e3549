"""Spark session configuration, shared working directories and checkpointing."""

from __future__ import annotations

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_REQUIRED_SETTINGS = {
    # Dates, hours and directory names use UTC unless a job specifies another time zone.
    "spark.sql.session.timeZone": "UTC",
    # JSON log bodies may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings required for correct results, plus defaults for any unset tuning options."""
    defaults = {
        # Split skewed join partitions at lower thresholds, even if that requires an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
        # Limit coalescing: small shuffles often feed expensive work, such as tokenizing or writing many directories.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
        # List time partitions with one task per core rather than one per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
    }
    for key, value in _REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    name: str = "netloft",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, it is left to spark-submit."""
    startup_settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Multi-step jobs reuse more plans than fit in Spark's default codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Observed metrics are delivered as listener events, which are dropped if the queue is full.
        "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
    }
    builder = SparkSession.builder.appName(name).config(
        map={**startup_settings, **(settings or {})}
    )
    return configure((builder.master(master) if master else builder).getOrCreate())


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def _get_shared_dir(spark: SparkSession) -> str:
    """This application's part of the folder that the cluster names in ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not posixpath.dirname(current_dir or "").endswith(
            posixpath.normpath(urlsplit(configured_dir).path)
        ):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="netloft-"))
    return sc.getCheckpointDir()


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path on shared storage."""
    return f"{_get_shared_dir(spark)}/{unique_name(prefix)}"


def settle(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    _get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` with ``settle`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = settle(
        rows.observe(
            observation, *(value.alias(name) for name, value in metrics.items())
        )
    )
    return checkpointed_df, observation.get


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
