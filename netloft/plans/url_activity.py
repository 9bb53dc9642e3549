"""Per-URL activity summary, aggregated from inputs in different formats."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if

from netloft.operators.crawl import seed_url
from netloft.sources.inputs import Input, read_tagged_inputs
from netloft.sources.tables import store


def summarize_url_activity(
    spark: SparkSession, seeds: Input, outcomes: Input, links: Input, path: str
) -> DataFrame:
    """Write the three inputs to ``path`` as one dataset tagged by source, and return its per-URL aggregates."""
    inputs = {
        "injected": replace(seeds, mapping=lambda df: df.withColumn("url", seed_url())),
        "fetched": outcomes,
        "linked": links,
    }
    tagged_df = store(read_tagged_inputs(spark, inputs, shared=["url"]), path)
    return tagged_df.groupBy("url").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in inputs),
        F.max("fetched.fetch_time").alias("last_fetch_time"),
        count_distinct("linked.anchor").alias("anchors"),
    )
