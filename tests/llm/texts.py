"""Synthetic text generators and DataFrame helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "blob block bucket count dims draw findings fingerprint first group hits ids keep lane length mask offset part "
    "perspective place rank row score seed shard size slot spans speaker start toxic turns vector weight"
).split()

_SYLLABLES = "ka lo mi ren tus va pe dor sil an bré qu ño zet".split()
_STOP_WORDS = "the of and to in is it".split()


def words(seed: int, count: int) -> list[str]:
    """Generate synthetic words, about a third of which are stop words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.33 else synthetic_word

    return [generate_word() for _ in range(count)]


def generate_text(seed: int, count: int) -> str:
    """Generate a text of `count` synthetic words, grouped into sentences."""
    tokens = words(seed, count)
    return " ".join(
        " ".join(tokens[start : start + 11]).capitalize() + "."
        for start in range(0, count, 11)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CLASHING_COLUMNS})


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a DataFrame of IDs and texts, plus columns whose names collide with the operators' internal columns."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return with_clashing_columns(table(spark, "doc_id long, text string", rows))


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_document_texts(data_dir: str) -> dict[int, str | None]:
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}
