"""Queries that enrich logs from lookup tables: IP ranges, areas and code dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from netloft.functions.addresses import area_level, canonical_area_id, ip_network
from netloft.functions.periods import Frequency
from netloft.operators import areas
from netloft.operators.dictionaries import build_dictionaries, encode_columns
from netloft.operators.metrics import Report
from netloft.operators.reports import finish, report_state, with_period
from netloft.plans.lookups import stored_dictionaries, stored_ip_tables
from netloft.queries.reports import CALLS, active_users, by_day
from netloft.queries.shared import TIMED_LOGS_SQL, ip_number_sql, trim_sql
from netloft.session import settle, work_folder
from netloft.sources.tables import read_table

_IP_TABLES_SQL = """good AS (
    SELECT line_no, f[1]::BIGINT AS start_ip, f[2]::BIGINT AS end_ip, f[3] AS country, f[4] AS province,
           f[5] AS city, f[6] AS isp, array_to_string(f[7:10]::INT[], '-') AS area_id
    FROM (SELECT line_no, string_split(line, ' ') AS f FROM ip_lines)
    WHERE len(f) >= 10 AND list_bool_and([regexp_full_match(x, '[0-9]{1,10}') FOR x IN f[1:2]])
        AND list_bool_and([regexp_full_match(x, '[0-9]{1,4}') FOR x IN f[7:10]])
), ranges AS (
    SELECT start_ip, end_ip, arg_max(area_id, line_no) AS area_id FROM good GROUP BY ALL
), areas AS (
    SELECT DISTINCT ON (area_id) area_id, country, province, city, isp FROM good ORDER BY line_no DESC
)"""


def _read_range_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return settle(areas.parse_range_lines(read_table(spark, sf_dir, "ip_lines")))


def _geolocate_logs(
    logs: DataFrame, range_lines: DataFrame, strict: bool = False
) -> DataFrame:
    return areas.geolocate_addresses(
        logs,
        col("client_ip"),
        areas.build_range_table(range_lines),
        areas.build_area_table(range_lines),
        strict,
    )


def ip_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the range and area tables built from the IP range file; return each range joined to its area names."""
    tables = stored_ip_tables(
        read_table(spark, sf_dir, "ip_lines"), work_folder(spark, "ip-tables")
    )
    return tables.ranges.join(tables.areas, "area_id").select(
        *tables.ranges.columns, *areas.AREA_NAMES
    )


IP_TABLES_SQL = f"WITH {_IP_TABLES_SQL} FROM ranges JOIN areas USING (area_id)"


def located_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Geolocate each log record by its client IP."""
    logs = (
        read_table(spark, sf_dir, "service_logs")
        .select("log_id", "client_ip")
        .distinct()
    )
    return _geolocate_logs(logs, _read_range_lines(spark, sf_dir)).drop("client_ip")


LOCATED_LOGS_SQL = f"""
WITH {_IP_TABLES_SQL}, narrowest AS (SELECT DISTINCT ON (start_ip) * FROM ranges ORDER BY end_ip),
logs AS (SELECT DISTINCT log_id, {ip_number_sql("client_ip")} AS ip FROM service_logs)
SELECT log_id, ip, coalesce(area_id, '8690-0-0-0') AS area_id, coalesce(country, 'UNKNOW') AS country,
       coalesce(province, 'UNKNOW') AS province, coalesce(city, 'UNKNOW') AS city,
       coalesce(isp, 'UNKNOW') AS isp, coalesce(ip <= end_ip, false) AS in_range
FROM logs ASOF LEFT JOIN narrowest ON coalesce(ip, -1) >= start_ip LEFT JOIN areas USING (area_id)
"""


def uncovered_networks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count calls and users per /24 network for IPs unmatched by a strict lookup, to find gaps in the range file."""
    logs = read_table(spark, sf_dir, "service_logs").select("client_ip", "uid")
    unmatched = _geolocate_logs(
        logs, _read_range_lines(spark, sf_dir), strict=True
    ).filter("ip IS NOT NULL AND NOT in_range")
    by_network = unmatched.groupBy(ip_network(col("ip")).alias("network"))
    return by_network.agg(
        count("*").alias("calls"), count_distinct("uid").alias("users")
    )


UNCOVERED_NETWORKS_SQL = f"""
SELECT regexp_replace(client_ip, '[0-9]+$', '0') AS network, count(*) AS calls, count(DISTINCT uid) AS users
FROM service_logs JOIN ({LOCATED_LOGS_SQL}) USING (log_id) WHERE ip IS NOT NULL AND NOT in_range GROUP BY network
"""


def area_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find area IDs with conflicting names in the range file and flag the variant that takes precedence."""
    return areas.find_name_conflicts(_read_range_lines(spark, sf_dir))


AREA_NAME_CONFLICTS_SQL = f"""
WITH {_IP_TABLES_SQL}
SELECT area_id, country, province, city, isp, count(*) AS n_lines, max(line_no) AS last_line_no,
       last_line_no = max(last_line_no) OVER (PARTITION BY area_id) AS wins
FROM good GROUP BY area_id, country, province, city, isp QUALIFY count(*) OVER (PARTITION BY area_id) > 1
"""


def home_areas(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each registered home area in the logs to its names, then look up an area ID by those names."""
    range_lines = _read_range_lines(spark, sf_dir)
    call_counts = (
        read_table(spark, sf_dir, "service_logs")
        .groupBy("home_area")
        .agg(count("*").alias("calls"))
        .dropna()
    )
    with_ids = call_counts.withColumn("area_id", canonical_area_id(col("home_area")))
    return areas.with_area_id_by_names(
        areas.with_area_names(with_ids, areas.build_area_table(range_lines)),
        range_lines,
        "id_by_names",
    )


HOME_AREAS_SQL = f"""
WITH {_IP_TABLES_SQL}, texts AS (
    SELECT home_area, count(*) AS calls,
           CASE WHEN regexp_full_match(home_area, '[0-9]{{1,4}}(-[0-9]{{1,4}}){{0,3}}')
                THEN array_to_string(string_split(home_area || '-0-0-0', '-')[:4]::INT[], '-') END AS area_id,
           if(area_id = '8690-0-0-0', 'UNKNOW', NULL) AS fallback
    FROM service_logs WHERE home_area IS NOT NULL GROUP BY home_area
), named AS (
    SELECT home_area, calls, area_id, coalesce(country, fallback) AS country,
           coalesce(province, fallback) AS province, coalesce(city, fallback) AS city, coalesce(isp, fallback) AS isp
    FROM texts LEFT JOIN areas USING (area_id)
), ids AS (SELECT country, province, city, isp, arg_max(area_id, line_no) AS id FROM good GROUP BY ALL)
SELECT named.*, coalesce(id, if(list_distinct([country, province, city, isp]) = ['UNKNOW'], '8690-0-0-0', NULL))
       AS id_by_names
FROM named LEFT JOIN ids USING (country, province, city, isp)
"""


def area_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up daily calls and exact active user counts per ISP at city, province and country level."""
    report = Report("areas", ["area_id"], [CALLS, active_users()])
    logs = _geolocate_logs(
        read_table(spark, sf_dir, "service_logs"), _read_range_lines(spark, sf_dir)
    )
    state = areas.roll_up_areas(
        report_state(with_period(logs, "ts", Frequency.DAILY), report), report
    )
    level = area_level(col("area_id")).alias("level")
    return by_day(finish(state, report)).select(
        "day", "area_id", level, "calls", "active"
    )


AREA_ROLLUP_SQL = f"""
WITH {TIMED_LOGS_SQL}, counted AS (
    SELECT day, uid, unnest(list_distinct([c, [c[1], c[2], '0', c[4]], [c[1], '0', '0', c[4]]])) AS codes
    FROM timed JOIN (SELECT log_id, string_split(area_id, '-') AS c FROM ({LOCATED_LOGS_SQL})) USING (log_id)
)
SELECT day, array_to_string(codes, '-') AS area_id,
       CASE WHEN codes[3] <> '0' THEN 'city' WHEN codes[2] <> '0' THEN 'province' ELSE 'country' END AS level,
       count(*) AS calls, count(DISTINCT uid) AS active
FROM counted GROUP BY ALL
"""


def _read_code_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "word_lists").filter(
        col("list_name").startswith("codes_")
    )


def code_dictionaries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write and return a value-to-code dictionary for each ``codes_`` list."""
    return stored_dictionaries(
        _read_code_lists(spark, sf_dir), work_folder(spark, "dictionaries")
    )


CODE_DICTIONARIES_SQL = f"""
SELECT list_name, lower({trim_sql("line")}) AS value, max(number)::INT AS code
FROM (SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY line_no) - 1 AS number
      FROM word_lists WHERE starts_with(list_name, 'codes_') AND line <> '')
GROUP BY ALL
"""


def encoded_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dictionary-encode each log record's audio encoding, operating system and service."""
    logs = read_table(spark, sf_dir, "service_logs").selectExpr(
        "log_id", "aue AS aue_code", "os_sys AS os_code", "sub AS sub_code"
    )
    dictionary_by_column = {
        "aue_code": "codes_aue",
        "os_code": "codes_os",
        "sub_code": "codes_sub",
    }
    return encode_columns(
        logs, build_dictionaries(_read_code_lists(spark, sf_dir)), dictionary_by_column
    ).distinct()


ENCODED_LOGS_SQL = f"""
WITH codes AS ({CODE_DICTIONARIES_SQL})
SELECT DISTINCT log_id,
    (SELECT code FROM codes WHERE list_name = 'codes_aue' AND value = lower({trim_sql("aue")})) AS aue_code,
    (SELECT code FROM codes WHERE list_name = 'codes_os' AND value = lower({trim_sql("os_sys")})) AS os_code,
    (SELECT code FROM codes WHERE list_name = 'codes_sub' AND value = lower({trim_sql("sub")})) AS sub_code
FROM service_logs
"""
