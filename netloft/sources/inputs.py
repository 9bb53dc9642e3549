"""Job inputs, each with its own format, schema and transformation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from netloft.operators.unions import tag_union
from netloft.sources.avro import resolve_format_name
from netloft.sources.folders import Folder
from netloft.sources.tables import create_empty_df


@dataclass(frozen=True)
class Input:
    """Files that share a format and schema, with an optional ``mapping`` transformation applied on read."""

    paths: Sequence[str]
    schema: str
    format: str = "parquet"
    mapping: Callable[[DataFrame], DataFrame] | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files and apply ``mapping``. Missing paths, such as hours with no traffic, are skipped."""
        paths = [path for path in self.paths if Folder(spark, path).exists()]
        df = (
            spark.read.load(paths, resolve_format_name(self.format), self.schema)
            if paths
            else create_empty_df(spark, self.schema)
        )
        return self.mapping(df) if self.mapping else df


def read_tagged_inputs(
    spark: SparkSession, inputs: Mapping[str, Input], shared: Sequence[str] = ()
) -> DataFrame:
    """Union all inputs, tagging each row with its input's name in the ``kind`` column."""
    return tag_union(
        {kind: source.read(spark) for kind, source in inputs.items()}, shared
    )
