"""Queries that write datasets in various formats and layouts. Each result is computed from the written files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get_json_object,
    lit,
    to_date,
)

from netloft.functions.periods import parse_datetime
from netloft.operators.bloom import BloomFilter
from netloft.operators.ordering import take_ordered
from netloft.operators.unions import union_all
from netloft.queries.shared import latest_per_url_sql
from netloft.session import run_in_parallel, settle, work_folder
from netloft.sources.avro import read_avro, write_avro
from netloft.sources.bloom import read_bloom, write_bloom
from netloft.sources.keyed import BucketedTable
from netloft.sources.partitioned import (
    PartitionColumn,
    read_partitioned,
    write_partitioned,
)
from netloft.sources.tables import read_table, store
from netloft.sources.text import (
    count_lines,
    read_lines,
    write_delimited,
    write_json_lines,
)


def avro_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the logs as Avro, keyed by session ID if present, and read the keyed and unkeyed datasets together."""
    logs = read_table(spark, sf_dir, "service_logs")
    output_dir = work_folder(spark, "avro")
    write_avro(logs.filter("sid IS NOT NULL"), f"{output_dir}/keyed", key="sid")
    write_avro(logs.filter("sid IS NULL"), f"{output_dir}/plain")
    return read_avro(spark, f"{output_dir}/keyed", f"{output_dir}/plain").selectExpr(
        "key AS record_key",
        *(
            f"value.{name}"
            for name in ("log_id", "uid", "ts", "rec_result", "caller.caller_name")
        ),
        "array_size(value.upload_waits) AS n_waits",
        "array_size(map_keys(value.stat)) AS n_stats",
    )


AVRO_ROUND_TRIP_SQL = """
SELECT sid AS record_key, log_id, uid, make_timestamp(epoch_us(ts)) AS ts, rec_result, caller.caller_name,
       len(upload_waits)::INT AS n_waits, cardinality(stat)::INT AS n_stats
FROM service_logs
"""


def sorted_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write fetch outcomes to eight buckets by URL, newest first per URL; return each row's bucket and position."""
    outcomes = read_table(spark, sf_dir, "fetch_outcomes")
    newest_first = [desc("fetch_time"), "outcome_id"]
    table = BucketedTable.write(
        outcomes, work_folder(spark, "keyed"), ["url"], buckets=8, then_by=newest_first
    )
    return table.read_with_positions().select(
        "outcome_id", "url", "fetch_time", "bucket", "position"
    )


def link_target_entries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the crawl state bucketed by URL and look up the latest entry for each link target."""
    table = BucketedTable.write(
        read_table(spark, sf_dir, "crawl_db"),
        work_folder(spark, "keyed"),
        ["url"],
        buckets=8,
    )
    link_targets = (
        read_table(spark, sf_dir, "outlinks")
        .groupBy("url")
        .agg(count("*").alias("probes"))
    )
    return table.lookup(
        link_targets,
        ["entry_id", "status", "fetch_time"],
        newest_by=["fetch_time", "entry_id"],
    )


LINK_TARGET_ENTRIES_SQL = f"""
SELECT url, count(*) AS probes, entry_id IS NOT NULL AS found, entry_id, status, fetch_time
FROM outlinks LEFT JOIN ({latest_per_url_sql("crawl_db", "entry_id")}) USING (url) GROUP BY ALL
"""


def delimited_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export user IDs and recognized text as gzipped, tab-separated lines; count the occurrences of each line."""
    output_dir = work_folder(spark, "delimited")
    write_delimited(
        read_table(spark, sf_dir, "service_logs"),
        output_dir,
        key="uid",
        value="rec_result",
    )
    return count_lines(spark, output_dir)


DELIMITED_EXPORT_SQL = r"""
SELECT regexp_replace(concat_ws(chr(9), uid, rec_result), '[\r\n]', ' ', 'g') AS line, count(*) AS copies
FROM service_logs WHERE coalesce(uid, rec_result) IS NOT NULL GROUP BY line
"""


def rolled_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write links partitioned by segment, at most 1000 rows per file; return row and file statistics per segment."""
    output_dir = work_folder(spark, "rolled")
    write_partitioned(
        read_table(spark, sf_dir, "outlinks"),
        output_dir,
        [PartitionColumn("segment")],
        rows_per_file=1000,
    )
    # Segments are never null, so the default (null) partition holds the segment whose name is the empty string.
    links = (
        read_partitioned(spark, output_dir)
        .select("segment", "link_id", "_metadata.file_name")
        .fillna({"segment": ""})
    )
    distinct_links = count_distinct("link_id").alias("distinct_links")
    link_stats = links.groupBy("segment").agg(
        count("*").alias("n_rows"), distinct_links
    )
    file_row_counts = links.groupBy("segment", "file_name").count()
    file_stats = file_row_counts.groupBy("segment").agg(
        count("*").alias("n_files"), F.max("count").alias("max_file_rows")
    )
    return link_stats.join(file_stats, "segment")


def partitioned_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the logs partitioned by day and service; return each partition's row count and total audio bytes."""
    output_dir = work_folder(spark, "partitioned")
    partition_columns = [
        PartitionColumn("day", "date", source="ts"),
        PartitionColumn("service", "string", source="sub"),
    ]
    write_partitioned(
        read_table(spark, sf_dir, "service_logs"), output_dir, partition_columns
    )
    audio_bytes = coalesce(F.sum("audio_bytes"), lit(0)).alias("audio_bytes")
    return (
        read_partitioned(spark, output_dir)
        .groupBy("day", "service")
        .agg(count("*").alias("n_rows"), audio_bytes)
    )


PARTITIONED_LOGS_SQL = """
SELECT make_timestamp(epoch_us(ts))::DATE AS day, nullif(sub, '') AS service, count(*) AS n_rows,
       coalesce(sum(audio_bytes), 0)::BIGINT AS audio_bytes
FROM service_logs GROUP BY ALL
"""


def json_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export nested log records and binary events as JSON Lines, omitting nulls; return each line with its ID."""
    output_dir = work_folder(spark, "json")
    columns_by_table = {
        "service_logs": ["log_id", "uid", "ret", "upload_waits", "stat", "caller"],
        "log_events": ["event_id", "headers", "body"],
    }

    def export_table(table_name: str, columns: list[str]) -> DataFrame:
        write_json_lines(
            read_table(spark, sf_dir, table_name).select(*columns),
            f"{output_dir}/{table_name}",
        )
        record_id = get_json_object("line", f"$.{columns[0]}").cast("bigint")
        lines = read_lines(spark, f"{output_dir}/{table_name}")
        return lines.select(
            lit(table_name).alias("source"),
            record_id.alias("id"),
            col("line").alias("json"),
        )

    return union_all(
        run_in_parallel(
            spark, [partial(export_table, *args) for args in columns_by_table.items()]
        )
    )


def head_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the first ten log records by ``log_id`` as a sample dataset with the full schema."""
    sample = store(
        take_ordered(read_table(spark, sf_dir, "service_logs"), ["log_id"]),
        work_folder(spark, "sample"),
    )
    return sample.select("log_id", "sid", "uid", "appid", "ts", "ret")


HEAD_SAMPLE_SQL = """
SELECT log_id, sid, uid, appid, make_timestamp(epoch_us(ts)) AS ts, ret FROM service_logs ORDER BY log_id LIMIT 10
"""


def screened_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a Bloom filter of the crawl's URLs and test each link target for membership."""
    bloom_path = work_folder(spark, "bloom")
    write_bloom(
        BloomFilter.build(read_table(spark, sf_dir, "crawl_db"), "url"), bloom_path
    )
    link_targets = (
        read_table(spark, sf_dir, "outlinks")
        .groupBy("url")
        .agg(count("*").alias("n_links"))
    )
    return read_bloom(spark, bloom_path).probe(link_targets, "url", "maybe_known")


def new_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily active and new users from 2024-02-20, using only a stored Bloom filter to detect earlier users."""
    logs = read_table(spark, sf_dir, "service_logs").select("uid", "ts").dropna()
    bloom_path = work_folder(spark, "bloom")
    is_before_cutoff = col("ts") < parse_datetime("2024-02-20")
    write_bloom(BloomFilter.build(logs.filter(is_before_cutoff), "uid"), bloom_path)
    visits = settle(
        logs.filter(~is_before_cutoff)
        .select("uid", to_date("ts").alias("day"))
        .distinct()
    )
    first_visits = read_bloom(spark, bloom_path).probe(
        visits.groupBy("uid").agg(F.min("day").alias("day")), "uid", "known"
    )
    is_first_visit = col("known").isNotNull()
    return (
        union_all([visits, first_visits])
        .groupBy("day")
        .agg(
            count_if(~is_first_visit).alias("active"),
            count_if(~col("known")).alias("new_users"),
        )
    )
