"""Check that the README examples work as written."""

import re
import shlex
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from netloft.cli import build_parser
from netloft.sources.tables import read_table

README = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
EXAMPLES = re.findall(r"```python\n(.*?)```", README, re.DOTALL)


@pytest.mark.parametrize(
    "example", EXAMPLES, ids=lambda example: example.splitlines()[-1].split()[0]
)
def test_python_example_produces_non_empty_dataframe(spark, sample, tmp_path, example):
    tables = {
        "logs": "service_logs",
        "pages": "http_responses",
        "listings": "listings",
        "word_lists": "word_lists",
    }
    namespace = {
        name: read_table(spark, sample.folder, table) for name, table in tables.items()
    }
    clauses_df = read_table(spark, sample.folder, "search_clauses")
    namespace |= {
        "spark": spark,
        "root": tmp_path,
        "pages": namespace["pages"]
        .drop("attrs")
        .selectExpr("*", "map('parse_class', 'shop') AS attrs"),
        "searches": clauses_df.selectExpr(
            "clause_id AS search_id", "field", "lo AS text"
        ),
    }
    exec(example, namespace)
    result = namespace[example.splitlines()[-1].split()[0]]
    assert isinstance(result, DataFrame) and not result.isEmpty()


def test_cli_examples_parse():
    commands = re.findall(r"^python -m netloft ([a-z].*)", README, re.MULTILINE)
    assert commands and all(
        build_parser().parse_args(shlex.split(command, comments=True))
        for command in commands
    )
