"""Expose a directory of the standard tables as Python rows and DuckDB views."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.models.pages import Capture
from tests.models.search import Index, Tokenizer, get_latest_listings
from tests.models.urls import CONTROL_AND_SPACE_CHARS
from tests.odd_rows import ROWS_BY_TABLE
from tests.support import assert_rows_equal


class SampleData:
    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._database = duckdb.connect()
        for name in ROWS_BY_TABLE:
            self._database.read_parquet(f"{folder}/{name}.parquet").create_view(name)

    @classmethod
    def with_odd_rows(cls, source: Path, folder: Path) -> SampleData:
        for name, rows in ROWS_BY_TABLE.items():
            source_table = pq.read_table(source / f"{name}.parquet")
            numbered_rows = enumerate(rows, pc.max(source_table[0]).as_py() + 1)
            edge_cases = pa.Table.from_pylist(
                [row | {source_table.schema.names[0]: n} for n, row in numbered_rows],
                source_table.schema,
            )
            pq.write_table(
                pa.concat_tables([source_table, edge_cases]), folder / f"{name}.parquet"
            )
        return cls(folder)

    def rows(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist(
            maps_as_pydicts="strict"
        )

    def sql(self, statement: str) -> list[tuple]:
        return self._database.sql(statement).fetchall()

    def assert_matches_sql(self, df: DataFrame, sql: str) -> None:
        expected = self._database.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())

    def entries(self, *list_names: str) -> set[str]:
        lines = (
            row["line"]
            for row in self.rows("word_lists")
            if row["list_name"] in list_names
        )
        return {line.strip(CONTROL_AND_SPACE_CHARS).lower() for line in lines} - {""}

    @cached_property
    def pages(self) -> dict[int, Capture]:
        return {
            row["response_id"]: Capture(row)
            for row in self.rows("http_responses")
            if row["code"] == 200
        }

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer(
            self.entries("main"), self.entries("units"), self.entries("stopwords")
        )

    @cached_property
    def index(self) -> Index:
        return Index(get_latest_listings(self.rows("listings")), self.tokenizer)
