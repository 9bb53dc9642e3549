"""Records as search documents, and documents as postings."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    date_format,
    expr,
    flatten,
    lit,
    map_entries,
    octet_length,
    pmod,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from netloft.functions.times import parse_log_time
from netloft.operators.ordering import latest_per_key
from netloft.operators.tokens import Lexicon, all_tokens
from netloft.operators.unions import union_all

# The suffix that tells a field's type. List fields put an "m" before it, and text to be tokenized has "t".
TYPE_SUFFIXES = {
    "tinyint": "i",
    "smallint": "i",
    "int": "i",
    "bigint": "l",
    "float": "f",
    "double": "d",
    "boolean": "b",
    "string": "s",
    "date": "date",
    "timestamp": "date",
    "timestamp_ntz": "date",
}

# The value with which records mark a number of each type as unset: the type's MIN_VALUE on the JVM.
UNSET_SENTINELS = {
    "tinyint": -(2**7),
    "smallint": -(2**15),
    "int": -(2**31),
    "bigint": -(2**63),
    "float": 2.0**-149,
    "double": 2.0**-1074,
}

# The most terms whose statistics are broadcast, and the most bytes in the field name and text of one.
_MAX_COMMON_TERMS = 50_000
_BYTES_PER_COMMON_TERM = 100


def build_typed_fields(
    schema: StructType, texts: Collection[str] = (), dates: Collection[str] = ()
) -> Column:
    """The columns in ``schema`` as ``array<struct<field, value>>``, under names that end in their type.

    A struct's members appear under their own names, a map's entries as ``<name>_<key>``, and a list's items as
    repeats of one field. String columns in ``texts`` are marked for tokenizing and those in ``dates`` are
    parsed. Nulls, bad dates and, outside lists and maps, unset numbers are left out.
    """

    def fields_of(
        name: str,
        label: Column,
        value: Column,
        kind: DataType,
        many: bool,
        inside: bool,
    ) -> Column:
        match kind:
            case StructType():
                members = (
                    fields_of(
                        m.name, lit(m.name), value[m.name], m.dataType, many, False
                    )
                    for m in kind
                )
                return concat(*members)
            case ArrayType():
                items = transform(
                    value,
                    lambda item: fields_of(
                        name, label, item, kind.elementType, True, True
                    ),
                )
                return coalesce(flatten(items), array())
            case MapType():

                def entry_fields(entry: Column) -> Column:
                    return fields_of(
                        name,
                        concat_ws("_", label, entry.key),
                        entry.value,
                        kind.valueType,
                        many,
                        True,
                    )

                return coalesce(
                    flatten(transform(map_entries(value), entry_fields)), array()
                )
        type_name = kind.simpleString()
        if type_name not in TYPE_SUFFIXES:
            raise ValueError(
                f"field {name!r} has the type {type_name}, which can't be indexed"
            )
        suffix = "t" if name in texts else TYPE_SUFFIXES[type_name]
        if name in dates and type_name == "string":
            value, suffix = parse_log_time(value), "date"
        if type_name in UNSET_SENTINELS and not inside:
            value = when(value != UNSET_SENTINELS[type_name], value)
        text = (
            date_format(value, "yyyy-MM-dd'T'HH:mm:ss'Z'")
            if suffix == "date"
            else value.cast("string")
        )
        return array(
            struct(
                concat(label, lit(f"_{'m' * many}{suffix}")).alias("field"),
                text.alias("value"),
            )
        )

    found = fields_of("", lit(""), struct(*schema.names), schema, False, False)
    return F.filter(found, lambda each: each.value.isNotNull())


def shard_id(key: str, shards: int) -> Column:
    if shards < 1:
        raise ValueError("an index needs at least one shard")
    return pmod(xxhash64(key), lit(shards)).cast("int")


@dataclass(frozen=True)
class DocumentMapping:
    """How a record becomes a document, in SQL over its columns.

    Records with a null ``key`` are skipped, and of those with one key the greatest ``revision`` counts. ``texts``
    are the fields that are cut into tokens; each of ``exact`` is a single term. ``typed`` gives further fields as
    ``typed_fields`` makes them, of which those marked as text are cut into tokens.
    """

    key: str
    revision: str
    texts: Mapping[str, str] = field(default_factory=dict)
    exact: Mapping[str, str] = field(default_factory=dict)
    typed: str | None = None

    def versions(self, records: DataFrame) -> DataFrame:
        """Each record as ``key``, ``revision`` and a column per field."""
        fields = [
            f"string({value}) AS `{name}`"
            for name, value in {**self.texts, **self.exact}.items()
        ]
        fields += [f"{self.typed} AS typed"] if self.typed else []
        return records.selectExpr(
            f"string({self.key}) AS key", f"{self.revision} AS revision", *fields
        )

    def documents(self, records: DataFrame) -> DataFrame:
        return latest_per_key(
            self.versions(records).filter("key IS NOT NULL"), ["key"], ["revision"]
        )


def build_postings(
    documents: DataFrame,
    mapping: DocumentMapping,
    lexicon: Lexicon,
    shards: int | None = None,
) -> DataFrame:
    """One row per ``field``, ``term`` and document ``key``, with its ``freq`` and all its ``positions``.

    ``documents`` has one row per key. Typed fields that aren't text become postings without a shuffle. For settled
    documents and a number of ``shards``, the other fields are dealt out by shard, so that their postings can be
    written from where they are made.
    """

    def values(fields: Collection[str], name: str) -> DataFrame:
        return documents.unpivot("key", list(fields), "field", name).filter(
            col(name) != ""
        )

    postings = []
    texts = [values(mapping.texts, "content")] if mapping.texts else []
    if mapping.typed:
        pairs = documents.selectExpr("key", "posexplode(typed)")
        is_text = col("field").rlike(r"_m?t\z")
        texts.append(
            pairs.selectExpr("key", "pos", "col.field", "col.value AS content").filter(
                is_text
            )
        )
        postings.append(_build_typed_postings(documents).filter(~is_text))
    if texts:
        if shards:
            keys = ["key", "field", "part"]
            contents = _repartition_within_shards(union_all(texts), documents, shards)
        else:
            keys = ["key", "field"]
            contents = union_all(texts).repartition("key")
        if mapping.typed:
            items = sort_array(collect_list(struct("pos", "content")))["content"]
            contents = contents.groupBy(*keys).agg(
                array_join(items, " ").alias("content")
            )
        tokens = all_tokens(contents, keys, "content", lexicon, dealt=True)
        grouped = lexicon.without_stop_words(tokens).groupBy(*keys, "term")
        postings.append(
            grouped.agg(sort_array(collect_list("start_pos")).alias("positions"))
        )
    if mapping.exact:
        terms = values(mapping.exact, "term")
        if shards:
            terms = terms.withColumn("shard", shard_id("key", shards)).hint(
                "rebalance", "shard"
            )
        postings.append(terms.withColumn("positions", array(lit(0))))
    return union_all(postings).selectExpr(
        "field", "term", "key", "bigint(size(positions)) AS freq", "positions"
    )


def _repartition_within_shards(
    texts: DataFrame, documents: DataFrame, shards: int
) -> DataFrame:
    """A partition for each ``part`` of a shard. The parts are a multiple of the shards, so none spans two.

    A task both tokenizes a part and sorts its postings, so a part holds at most half a partition of documents.
    """
    parts = shards * max(math.ceil(2 * documents.rdd.getNumPartitions() / shards), 1)
    return texts.withColumn("part", shard_id("key", parts)).repartitionById(
        parts, "part"
    )


def _build_typed_postings(documents: DataFrame) -> DataFrame:
    """Each typed value as an exact term. Sorting a document's values puts the repeats of one into a run."""
    ends = "array_compact(transform(pairs, (pair, i) -> if(pair <=> get(pairs, i + 1), NULL, i)))"
    runs = "transform(ends, (last, i) -> struct(pairs[last] AS pair, last - coalesce(get(ends, i - 1), -1) AS freq))"
    return (
        documents.select("key", sort_array("typed").alias("pairs"))
        .withColumn("ends", expr(ends))
        .selectExpr("key", f"inline({runs})")
        .selectExpr(
            "key",
            "pair.field",
            "pair.value AS term",
            "array_repeat(0, freq) AS positions",
        )
    )


def compute_term_statistics(postings: DataFrame, *further: Column) -> DataFrame:
    """Per ``field`` and ``term``: its documents, its tokens in all of them, and any ``further`` aggregates."""
    counts = [count("*").alias("doc_freq"), F.sum("freq").alias("total_freq")]
    return postings.groupBy("field", "term").agg(*counts, *further)


def join_postings(
    postings: DataFrame,
    documents: DataFrame,
    terms: DataFrame,
    common_terms: int = _MAX_COMMON_TERMS,
) -> DataFrame:
    """Join stored postings to ``documents`` by ``key`` and ``change``, and to their settled ``terms``.

    A few terms hold most postings. However large the index, fewer than ``common_terms`` can each hold more than
    one posting in so many. Those terms are broadcast, and only the other terms' postings are shuffled by term.
    """
    term = ["field", "term"]
    version = ["key", "change"]
    total = terms.agg(F.sum("doc_freq")).first()[0] or 0
    is_common = (col("doc_freq") > total // common_terms) & (
        octet_length(concat(*term)) <= _BYTES_PER_COMMON_TERM
    )
    common = broadcast(terms.filter(is_common))
    rare = terms.filter(~is_common)
    of_common = (
        postings.join(common, term, "left_semi")
        .join(documents, version)
        .join(common, term)
    )
    of_rare = (
        postings.join(common, term, "left_anti")
        .join(rare, term)
        .join(documents, version)
    )
    return of_common.unionByName(of_rare)
