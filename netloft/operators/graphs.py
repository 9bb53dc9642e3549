"""Link graph operations: triangle enumeration and aggregation by registered domain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)

from netloft.operators.crawl import normalize_urls
from netloft.operators.domains import PublicSuffixes
from netloft.operators.joins import prepare_lookup
from netloft.session import settle


def list_triangles(
    links: DataFrame, src_col: str = "src", dst_col: str = "url"
) -> DataFrame:
    """List each triangle of the undirected graph once, as ``a < b < c``, ignoring self-loops and duplicate edges.

    Each edge is oriented towards its higher-degree endpoint, which bounds out-degree by sqrt(2 * edges) and leaves
    hubs with very few successors. An edge's triangles come from intersecting its endpoints' successor lists, so
    neighbour pairs are never enumerated. Vertices use numeric IDs until their names are joined back at the end.
    """
    endpoints = [
        least(src_col, dst_col).alias("u"),
        greatest(src_col, dst_col).alias("v"),
    ]
    edges = settle(
        links.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    degrees = (
        edges.select(explode(array("u", "v")).alias("name")).groupBy("name").count()
    )
    rank = struct("count", monotonically_increasing_id().alias("id"))
    # A vertex of degree 1 can't be part of a triangle.
    vertices = prepare_lookup(
        degrees.filter("count > 1").select("name", rank.alias("rank"))
    )

    ranked = edges.join(vertices.toDF("u", "u_rank"), "u").join(
        vertices.toDF("v", "v_rank"), "v"
    )
    directed_edges = settle(
        ranked.select(
            least("u_rank", "v_rank")["id"].alias("a"),
            greatest("u_rank", "v_rank")["id"].alias("b"),
        )
    )
    successors = prepare_lookup(
        directed_edges.groupBy("a").agg(collect_list("b").alias("successors"))
    )
    triangles = (
        directed_edges.join(successors.toDF("a", "after_a"), "a")
        .join(successors.toDF("b", "after_b"), "b")
        .select("a", "b", explode(array_intersect("after_a", "after_b")).alias("c"))
    )
    for vertex in "abc":
        triangles = triangles.join(
            vertices.select("rank.id", "name").toDF(vertex, f"{vertex}_name"), vertex
        )
    names = sort_array(array("a_name", "b_name", "c_name"))
    return triangles.select(*(names[i].alias(vertex) for i, vertex in enumerate("abc")))


def build_domain_graph(
    links: DataFrame, crawl_table: DataFrame, suffixes: PublicSuffixes
) -> DataFrame:
    """Count links, source pages, targets, and targets missing from the crawl table per ordered domain pair.

    Both link endpoints are counted in one pass. Pre-aggregating by page reduces skew from hot domain pairs.
    """
    valid_links = normalize_urls(normalize_urls(links.select("src", "url"), "src"))
    with_domains = suffixes.with_domain(
        suffixes.with_domain(valid_links, "src", "src_domain"), "url", "dst_domain"
    )
    domain_cols = ["src_domain", "dst_domain"]
    endpoints = with_domains.select(
        *domain_cols, posexplode(array("src", "url")).alias("end", "url")
    )
    known_urls = (
        normalize_urls(crawl_table.select("url"))
        .distinct()
        .withColumn("known", lit(True))
    )
    pages = (
        endpoints.groupBy(*domain_cols, "end", "url")
        .count()
        .join(prepare_lookup(known_urls), "url", "left")
    )
    is_target = col("end") == 1
    return pages.groupBy(*domain_cols).agg(
        F.sum(when(is_target, col("count"))).alias("n_links"),
        count_if(~is_target).alias("src_pages"),
        count_if(is_target).alias("targets"),
        count_if(is_target & col("known").isNull()).alias("new_targets"),
    )
