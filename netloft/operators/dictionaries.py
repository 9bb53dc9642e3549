"""Word lists and dictionary encoding of categorical values as small integer codes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from netloft.functions.text import lookup_form
from netloft.operators.joins import prepare_resource
from netloft.operators.ordering import add_row_numbers


def get_list_lines(word_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return each raw ``line`` of the given lists."""
    return word_lists.filter(col("list_name").isin(*list_names)).select("line")


def get_list_entries(word_lists: DataFrame, *list_names: str) -> DataFrame:
    """Return the distinct non-empty ``entry`` values of the given lists, trimmed and lowercased."""
    entries = get_list_lines(word_lists, *list_names).select(
        lookup_form(col("line")).alias("entry")
    )
    return entries.filter(col("entry") != "").distinct()


def build_dictionaries(word_lists: DataFrame) -> DataFrame:
    """Assign a ``code`` per ``list_name`` and ``value``: the index of its last occurrence among non-empty lines."""
    numbered = add_row_numbers(
        word_lists.filter(col("line") != ""), ["line_no"], "code", within=["list_name"]
    )
    by_value = numbered.groupBy("list_name", lookup_form(col("line")).alias("value"))
    return by_value.agg(F.max("code").cast("int").alias("code"))


def encode_columns(
    df: DataFrame, dictionaries: DataFrame, column_to_list: Mapping[str, str]
) -> DataFrame:
    """Replace each column in ``column_to_list`` with its code from the mapped list; null if there is no match."""
    codes = prepare_resource(
        dictionaries.selectExpr(
            "list_name AS _list", "value AS _value", "code AS _code"
        )
    )
    for column, list_name in column_to_list.items():
        with_keys = df.withColumns(
            {"_list": lit(list_name), "_value": lookup_form(col(column))}
        )
        joined = with_keys.join(codes, ["_list", "_value"], "left")
        df = joined.withColumn(column, col("_code")).drop("_list", "_value", "_code")
    return df
