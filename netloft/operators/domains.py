"""Registered domain extraction, prefix and suffix matching, and canonical URL selection for redirects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    max_by,
    min_by,
    regexp_count,
    regexp_replace,
    rtrim,
    size,
    split,
    substring_index,
    when,
)

from netloft.functions.evaluation import pushdown_barrier
from netloft.functions.http import (
    PERMANENT_REDIRECTS,
    TEMPORARY_REDIRECTS,
    header_value,
)
from netloft.functions.urls import (
    is_numeric_host,
    resolve_url,
    url_path_and_query,
    url_host,
)
from netloft.operators.joins import prepare_resource_with_stats


class PublicSuffixes:
    """Public suffix lookup, built from a table of distinct lowercase ``entry`` values."""

    def __init__(self, entries: DataFrame):
        self._entries, stats = prepare_resource_with_stats(
            entries, labels=collect_set(size(split("entry", r"\.")))
        )
        self._lengths = sorted(stats["labels"] or [1], reverse=True)

    def with_domain(
        self,
        df: DataFrame,
        url_col: str,
        domain_col: str,
        suffix_col: str | None = None,
    ) -> DataFrame:
        """Add the URL's registered domain and, optionally, its public suffix. Both are null for an invalid URL.

        The domain is the longest matching suffix plus the preceding label. A numeric host is its own domain, and
        a host with no matching suffix falls back to its last label. Joining once per distinct suffix label count
        avoids row fan-out and the aggregation needed to undo it.
        """
        host = col("_host")
        joined = df.withColumn(
            "_host",
            pushdown_barrier(regexp_replace(url_host(col(url_col)), r"\.\z", "")),
        )
        label_counts = self._lengths
        for n in label_counts:
            tail = substring_index(host, ".", -n)
            joined = joined.join(
                self._entries.toDF(f"_{n}"),
                (tail == col(f"_{n}")) & (tail != host),
                "left",
            )
        domains = [
            when(col(f"_{n}").isNotNull(), substring_index(host, ".", -n - 1))
            for n in label_counts
        ]
        is_numeric = is_numeric_host(host)
        new_cols = [
            coalesce(
                when(is_numeric, host), *domains, substring_index(host, ".", -1)
            ).alias(domain_col)
        ]
        if suffix_col:
            new_cols.append(
                when(~is_numeric, coalesce(*(f"_{n}" for n in label_counts))).alias(
                    suffix_col
                )
            )
        return joined.select(*df.columns, *new_cols)


def match_affixes(
    df: DataFrame, column: str, prefixes: DataFrame, suffixes: DataFrame
) -> DataFrame:
    """Find the shortest and longest matching prefix and suffix for each distinct value of ``column``.

    ``prefixes`` and ``suffixes`` are single-column DataFrames. Substrings are taken only at the lengths that occur
    among the patterns, then equi-joined to the patterns.
    """
    affixes = prefixes.select(lit("prefix"), "*").union(
        suffixes.select(lit("suffix"), "*")
    )
    substr_fns = {"prefix": "left", "suffix": "right"}
    # There are few distinct lengths, since n of them require at least n * n / 2 characters of patterns.
    lengths = {
        side: collect_set(when(col("side") == side, F.length("affix")))
        for side in substr_fns
    }
    patterns, stats = prepare_resource_with_stats(
        affixes.toDF("side", "affix").filter("affix <> ''").distinct(), **lengths
    )
    slices = [(side, length) for side in substr_fns for length in stats[side] or [0]]
    substrings = ", ".join(
        f"struct('{side}' AS side, {substr_fns[side]}(`{column}`, {n}) AS affix)"
        for side, n in slices
    )
    joined = (
        df.select(column)
        .distinct()
        .selectExpr("*", f"posexplode(array({substrings})) AS (place, piece)")
        .select(column, "place", "piece.*")
        .join(patterns.withColumn("listed", lit(True)), ["side", "affix"], "left")
        .filter("listed OR place = 0")
    )
    match_aggs = [
        agg_fn(
            "affix", when(col("listed") & (col("side") == side), F.length("affix"))
        ).alias(f"{name}_{side}")
        for side in substr_fns
        for name, agg_fn in (("shortest", min_by), ("longest", max_by))
    ]
    return joined.groupBy(column).agg(
        (count("listed") > 0).alias("matched"), *match_aggs
    )


def find_redirects(responses: DataFrame) -> DataFrame:
    """Return the redirect responses with their absolute ``target`` URL and a ``permanent`` flag."""
    code = col("code")
    redirects = responses.filter(
        code.isin(*PERMANENT_REDIRECTS, *TEMPORARY_REDIRECTS)
    ).withColumn("target", pushdown_barrier(header_value(col("headers"), "Location")))
    return redirects.filter(col("target").isNotNull()).withColumns(
        {
            "target": resolve_url(col("url"), col("target")),
            "permanent": code.isin(*PERMANENT_REDIRECTS),
        }
    )


def choose_representatives(redirects: DataFrame, suffixes: PublicSuffixes) -> DataFrame:
    """Add ``chosen``, the canonical URL (``url`` or ``target``) to show in search results.

    Cross-domain redirects use the target, so a site can't claim another domain's page. Within a domain, root pages
    are preferred and other permanent redirects use the target. Other temporary redirects use the simpler URL,
    with ties going to the source.
    """
    source, target = col("url"), col("target")

    def is_root(url: Column) -> Column:
        return url_path_and_query(url).isin("", "/")

    def path_rank(url: Column) -> Column:
        path = url_path_and_query(url)
        trimmed = rtrim(path, lit("/"))
        return array(
            when(trimmed == "", 0).otherwise(size(split(trimmed, "/"))), F.length(path)
        )

    def count_host_labels(url: Column) -> Column:
        return regexp_count(url_host(url), lit("[^.]+"))

    source_preferred = (
        when(col("permanent") | (is_root(source) != is_root(target)), is_root(source))
        .when(
            ~is_root(source) & (url_host(source) == url_host(target)),
            path_rank(source) <= path_rank(target),
        )
        .otherwise(count_host_labels(source) <= count_host_labels(target))
    )
    use_source = (col("_from") == col("_to")) & source_preferred
    with_domains = suffixes.with_domain(
        suffixes.with_domain(redirects, "url", "_from"), "target", "_to"
    )
    return with_domains.select(
        *redirects.columns, when(use_source, source).otherwise(target).alias("chosen")
    )
