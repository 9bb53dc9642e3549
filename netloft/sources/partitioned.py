"""Datasets partitioned by declared columns, or routed into one dataset per record type."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when
from pyspark.sql.types import StructType

from netloft.functions.text import folder_label
from netloft.session import run_in_parallel, work_folder
from netloft.sources.folders import Folder
from netloft.sources.tables import store

PARTITION_COLUMN_TYPES = (
    "string",
    "boolean",
    "tinyint",
    "smallint",
    "int",
    "bigint",
    "float",
    "double",
    "date",
)

_METADATA_FILE = "_levels.json"


@dataclass(frozen=True)
class PartitionColumn:
    """A partition column derived by casting the ``source`` column, which defaults to ``name``, to ``type``."""

    name: str
    type: str = "string"
    source: str | None = None

    def folder_of(self, value: Column) -> Column:
        return (
            when(value != "", folder_label(value)) if self.type == "string" else value
        )

    @property
    def exact_column(self) -> str:
        """The data column that stores a string partition's full value, which may be too long for a directory name."""
        return f"{self.name}__exact"


def write_partitioned(
    df: DataFrame, path: str, specs: Sequence[PartitionColumn], rows_per_file: int = 0
) -> None:
    """Write Parquet partitioned by ``specs``, in order. Null, empty and uncastable values share one partition.

    Files hold at most ``rows_per_file`` rows; 0 or less means no limit. Rows are rebalanced first,
    so a small partition produces one file and a skewed one is split across tasks.
    """
    _validate_partition_columns(specs, df.columns)
    partition_names = [spec.name for spec in specs]
    derived_columns = {}
    for spec in specs:
        value = col(spec.source or spec.name).try_cast(spec.type)
        derived_columns[spec.name] = spec.folder_of(value)
        if spec.type == "string":
            derived_columns[spec.exact_column] = nullif(value, lit(""))
    output_df = df.withColumns(derived_columns)
    writer = output_df.hint("rebalance", *partition_names).write.option(
        "maxRecordsPerFile", max(rows_per_file, 0)
    )
    writer.partitionBy(partition_names).parquet(path)
    metadata = {
        "levels": [asdict(spec) for spec in specs],
        "schema": output_df.schema.jsonValue(),
    }
    Folder(df.sparkSession, path).write_json(_METADATA_FILE, metadata)


def _validate_partition_columns(
    specs: Sequence[PartitionColumn], columns: Sequence[str]
) -> None:
    if len({spec.name for spec in specs}) < len(specs):
        raise ValueError("partition levels must have distinct names")
    for spec in specs:
        source = spec.source or spec.name
        if source not in columns:
            raise ValueError(
                f"level {spec.name!r} has the unknown source column {source!r}"
            )
        if spec.type not in PARTITION_COLUMN_TYPES:
            raise ValueError(f"level {spec.name!r} has the unknown type {spec.type!r}")
        if spec.name != source and spec.name in columns:
            raise ValueError(
                f"level {spec.name!r} would replace the column of that name"
            )


def read_partitioned(
    spark: SparkSession, path: str, **partition_filters: object
) -> DataFrame:
    """Read a partitioned dataset with its declared types, optionally pruned to the given partition values."""
    metadata = Folder(spark, path).read_json(_METADATA_FILE)
    specs = [PartitionColumn(**spec) for spec in metadata["levels"]]
    if unknown_columns := set(partition_filters) - {spec.name for spec in specs}:
        raise ValueError(f"{path} has no level {', '.join(sorted(unknown_columns))}")
    df = spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(path)
    for spec in specs:
        if spec.name in partition_filters:
            filter_value = lit(partition_filters[spec.name]).cast(spec.type)
            df = df.filter(col(spec.name).eqNullSafe(spec.folder_of(filter_value)))
        if spec.type == "string":
            df = df.withColumn(spec.name, col(spec.exact_column)).drop(
                spec.exact_column
            )
    return df


def write_routed(
    df: DataFrame, path: str, by: str, routes: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Write each route's columns to ``<path>/<name>``, for the rows whose ``by`` column equals the route name.

    The input is computed once and staged partitioned by route, so each write reads only its own partition.
    Returns the written datasets, keyed by route name.
    """
    spark = df.sparkSession
    staged_df = store(df, work_folder(spark, "routed"), by)
    writes = [
        partial(
            store, staged_df.filter(col(by) == name).select(*columns), f"{path}/{name}"
        )
        for name, columns in routes.items()
    ]
    return dict(zip(routes, run_in_parallel(spark, writes)))
