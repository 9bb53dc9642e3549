"""Replay a stored table through streaming jobs, for example for a backfill or a test run."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from netloft.sources.folders import Folder


class StreamJob(Protocol):
    def __call__(self, stream: DataFrame, /, **trigger: Any) -> StreamingQuery: ...


def run_until_caught_up(stream: DataFrame, *jobs: StreamJob) -> None:
    """Run the jobs concurrently until they have processed all available data, then stop them."""
    with ExitStack() as stack:
        queries = []
        for job in jobs:
            queries.append(job(stream, availableNow=True))
            stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


def replay(
    df: DataFrame,
    arrival_column: str,
    path: str,
    jobs: Sequence[StreamJob],
    deliveries: int = 2,
) -> None:
    """Stream ``df`` to the jobs in arrival order, in ``deliveries`` chunks of similar size staged under ``path``.

    The jobs are stopped after each chunk and restarted from their checkpoints for the next.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    arrival_micros = unix_micros(arrival_column)
    quantiles = [i / deliveries for i in range(1, deliveries + 1)]
    boundaries = (
        df.select(percentile_approx(arrival_micros, quantiles, 100)).first()[0] or []
    )
    delivery_index = sum(
        (
            when(arrival_micros > boundary, 1).otherwise(0)
            for boundary in boundaries[:-1]
        ),
        lit(0),
    )
    df.withColumn("delivery", delivery_index).write.partitionBy("delivery").parquet(
        folder / "waiting"
    )

    df.limit(0).write.parquet(folder / "inbox")
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(folder / "inbox")
    )
    pending_renames = [
        {partition_dir: f"inbox/{i}"}
        for i, partition_dir in enumerate(folder.find("waiting/delivery=*"))
    ]
    for renames in pending_renames or [{}]:
        folder.reveal(renames)
        run_until_caught_up(stream, *jobs)
