"""Load report jobs from TOML configuration files."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from pathlib import Path
from string import Template
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from netloft.functions.periods import Calendar, Frequency
from netloft.operators.allow_lists import allow_list, fold_to_other, parse_allow_lists
from netloft.operators.metrics import (
    Active,
    Avg,
    Count,
    Histogram,
    Max,
    Metric,
    Min,
    Report,
    Sum,
)
from netloft.plans.reports import ReportJob
from netloft.session import configure
from netloft.sources.inputs import Input
from netloft.sources.tables import SCHEMAS

_METRIC_KINDS = {
    metric_cls.__name__.lower(): metric_cls
    for metric_cls in (Count, Sum, Min, Max, Avg, Histogram, Active)
}


class ConfiguredJob(NamedTuple):
    logs: Input
    job: ReportJob


def load_report_job(
    spark: SparkSession,
    config_path: str | Path,
    variables: Mapping[str, str] | None = None,
) -> ConfiguredJob:
    """Build a job from the ``[input]``, ``[output]``, ``[calendar]``, ``[metrics]`` and ``[reports.<name>]`` tables.

    ``${name}`` placeholders in paths are substituted from ``variables``. The optional ``[input.columns]`` derives
    columns from SQL expressions, and the optional ``[input.allow_lists]`` replaces unlisted values with ``other``.
    """
    config = tomllib.loads(Path(config_path).read_text(encoding="utf-8"))
    input_config = config["input"]
    output_config = dict(config["output"])

    def resolve_path(path: str) -> str:
        return Template(path).substitute(variables or {})

    def preprocess(df: DataFrame) -> DataFrame:
        df = df.withColumns(
            {name: expr(sql) for name, sql in input_config.get("columns", {}).items()}
        )
        if allow_list_config := input_config.get("allow_lists"):
            allow_lists = parse_allow_lists(
                spark.read.schema(SCHEMAS["report_filters"]).parquet(
                    resolve_path(allow_list_config["path"])
                )
            )
            for column, selector in allow_list_config["fold"].items():
                df = fold_to_other(df, column, allow_list(allow_lists, **selector))
        return df

    logs = Input(
        [*map(resolve_path, input_config["paths"])],
        input_config["schema"],
        input_config.get("format", "parquet"),
        preprocess,
    )
    metrics = {
        name: _build_metric(name, **settings)
        for name, settings in config["metrics"].items()
    }
    job = ReportJob(
        configure(spark),
        root=resolve_path(output_config.pop("path")),
        reports=[
            _build_report(name, settings, metrics)
            for name, settings in config["reports"].items()
        ],
        base=Frequency(output_config.pop("base", Frequency.HOURLY)),
        calendar=Calendar(**config.get("calendar", {})),
        time_column=input_config.get("time_column", "ts"),
        **output_config,
    )
    return ConfiguredJob(logs, job)


def _build_metric(name: str, kind: str, **settings: Any) -> Metric:
    if kind not in _METRIC_KINDS:
        raise ValueError(
            f"metric {name!r} has the unknown kind {kind!r}; choose from {', '.join(_METRIC_KINDS)}"
        )
    return _METRIC_KINDS[kind](name, **settings)


def _build_report(
    name: str, settings: Mapping[str, Any], metrics: Mapping[str, Metric]
) -> Report:
    if undeclared := [
        metric for metric in settings["metrics"] if metric not in metrics
    ]:
        raise ValueError(
            f"report {name!r} uses the undeclared metric {undeclared[0]!r}"
        )
    return Report(
        name,
        settings.get("dimensions", []),
        [metrics[metric] for metric in settings["metrics"]],
    )
