"""The standard input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from netloft.session import configure

CRAWL_STATE_SCHEMA = (
    "url string, status int, fetch_time bigint, modified_time bigint, fetch_interval bigint, retries int, "
    "score double, signature string, selected_at bigint, attrs map<string,string>, metadata map<string,string>"
)

SCHEMAS = {
    "service_logs": (
        "log_id bigint, sid string, uid string, appid string, sub string, ts timestamp, received_at timestamp, "
        "stime string, client_ip string, home_area string, os_sys string, aue string, ret int, wait_ms int, "
        "audio_bytes bigint, units int, is_new boolean, ret_list string, rec_result string, "
        "upload_waits array<int>, stat map<string,int>, "
        "caller struct<caller_name:string,caller_pkg:string,caller_ver:int>"
    ),
    "log_events": (
        "event_id bigint, arrived_at timestamp, collector string, headers map<string,string>, body binary"
    ),
    "inject_lines": "line_no bigint, line string",
    "crawl_db": f"entry_id bigint, {CRAWL_STATE_SCHEMA}",
    "fetch_outcomes": f"outcome_id bigint, segment string, {CRAWL_STATE_SCHEMA}",
    "outlinks": (
        "link_id bigint, segment string, src string, url string, anchor string, fetch_interval bigint, "
        "attrs map<string,string>"
    ),
    "http_responses": (
        "response_id bigint, segment string, url string, fetch_time bigint, code int, "
        "headers map<string,array<string>>, content binary, attrs map<string,string>"
    ),
    "listings": (
        "feed_no bigint, pid string, pubdate timestamp, businessname string, description string, "
        "category array<string>, city string, state string, zip string"
    ),
    "ip_lines": "line_no bigint, line string",
    "word_lists": "line_no bigint, list_name string, line string",
    "report_filters": "filter_id bigint, kind string, filter_name string, entries string",
    "search_clauses": (
        "clause_id bigint, query_id bigint, and_group int, negated boolean, field string, op string, "
        "lo string, hi string, lo_inclusive boolean, hi_inclusive boolean"
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has fewer partitions than cores, to parallelize expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def store(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write a new Parquet dataset and return a DataFrame that reads it back."""
    rows.write.partitionBy(list(partition_by)).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
