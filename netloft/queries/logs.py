"""Queries that split, filter, validate, conform and profile raw logs."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    col,
    flatten,
    forall,
    isnotnull,
    lit,
    lower,
    size,
    to_date,
    transform,
    trim,
    try_variant_get,
    when,
)
from pyspark.sql.types import StructType

from netloft.functions.evaluation import bind
from netloft.functions.json import is_json_null, json_field, json_string
from netloft.functions.periods import Span
from netloft.functions.text import truncate_to_bytes, matches
from netloft.operators.allow_lists import parse_allow_lists
from netloft.operators.emitters import make_emission, emit_metrics
from netloft.operators.history import logs_to_profiles, merge_profiles
from netloft.operators.intercept import Step, period_filter_step, trace_steps
from netloft.operators.json_records import UNION, conform_records, profile_fields
from netloft.operators.server_logs import (
    KIND_FIELDS,
    REJECTED,
    aggregate_component_timings,
    parse_server_logs,
)
from netloft.operators.unions import union_all
from netloft.operators.validation import (
    TargetColumn,
    accepted_rows,
    check_rows,
    rejected_rows,
)
from netloft.queries.shared import TIMED_LOGS_SQL
from netloft.session import run_in_parallel, work_folder
from netloft.sources.partitioned import write_routed
from netloft.sources.snapshots import SnapshotTable
from netloft.sources.tables import read_table


def read_source_events(spark: SparkSession, sf_dir: str, source: str) -> DataFrame:
    return read_table(spark, sf_dir, "log_events").filter(
        col("headers")["s.n"] == source
    )


# DuckDB's JSON parser also accepts NaN, Infinity and trailing commas, so the regex rejects them.
_JSON_EVENTS_SQL = r"""events AS (
    SELECT *, headers['s.n'] AS source,
           CASE WHEN try(json_type(text)) = 'OBJECT' AND NOT regexp_matches(
               regexp_replace(text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]') THEN text::JSON END AS doc
    FROM (SELECT *, try(decode(body)) AS text FROM log_events)
)"""


def _json_string_sql(value: str) -> str:
    return f"CASE WHEN json_type({value}) = 'VARCHAR' THEN ({value}) ->> '$' END"


def _json_int_sql(value: str) -> str:
    return f"CASE WHEN json_type({value}) LIKE '%BIGINT' THEN try_cast(({value}) ->> '$' AS INT) END"


def _json_is_null_sql(value: str) -> str:
    return f"coalesce(json_type({value}), 'NULL') = 'NULL'"


def split_server_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write one typed dataset per kind of server record and quarantine invalid records; return the written rows."""
    parsed = parse_server_logs(
        read_source_events(spark, sf_dir, "server").select("event_id", "body")
    )
    routes = {
        kind: ["event_id", "comp", "layer", *fields]
        for kind, fields in KIND_FIELDS.items()
    }
    datasets = write_routed(
        parsed.withColumn("body", when(col("kind") == REJECTED, col("body"))),
        work_folder(spark, "server-logs"),
        by="kind",
        routes=routes | {REJECTED: ["event_id", "body"]},
    )
    written = union_all(
        df.withColumn("kind", lit(kind)) for kind, df in datasets.items()
    )
    return written.select("event_id", "kind", "comp", "layer", "proc", "perf", "error")


SPLIT_SERVER_LOGS_SQL = f"""
WITH {_JSON_EVENTS_SQL}, branches AS (
    SELECT event_id, doc, json_keys(doc -> 'log') AS kinds, kinds[1] AS kind,
           json_extract(doc, '$.log.*')[1] AS item
    FROM events WHERE source = 'server'
), typed AS (
    SELECT *, kind IN ('perf', 'request') AS has_perf, kind IN ('proc', 'request') AS has_error,
           if({_json_is_null_sql("item -> 'proc'")}, '', {_json_string_sql("item -> 'proc'")}) AS proc,
           if({_json_is_null_sql("item -> 'perf'")}, 0, {_json_int_sql("item -> 'perf'")}) AS perf,
           if({_json_is_null_sql("item -> 'error'")}, 0, {_json_int_sql("item -> 'error'")}) AS error
    FROM branches WHERE len(kinds) = 1 AND json_type(item) = if(kind = 'text', 'VARCHAR', 'OBJECT')
), accepted AS (
    SELECT event_id, kind, {_json_string_sql("doc -> '$.logInfo.comp'")} AS comp,
           {_json_string_sql("doc -> '$.logInfo.layer'")} AS layer, if(has_perf OR has_error, proc, NULL) AS proc,
           if(has_perf, perf, NULL) AS perf, if(has_error, error, NULL) AS error
    FROM typed
    WHERE kind IN ('text', 'attrs') OR (has_perf OR has_error) AND typed.proc IS NOT NULL
        AND (NOT has_perf OR typed.perf IS NOT NULL) AND (NOT has_error OR typed.error IS NOT NULL)
)
SELECT event_id, coalesce(accepted.kind, 'rejected') AS kind, comp, layer, proc, perf, error
FROM branches LEFT JOIN accepted USING (event_id)
"""


def component_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate server timings per component, checked against the ``perf`` and ``err`` allow lists."""
    allow_lists = parse_allow_lists(read_table(spark, sf_dir, "report_filters"))
    return aggregate_component_timings(
        parse_server_logs(read_source_events(spark, sf_dir, "server")),
        allow_lists,
        ["perf", "err"],
    )


COMPONENT_PERFORMANCE_SQL = f"""
WITH lists AS (
    SELECT kind, filter_name AS name, unnest(string_split(lower(entries), ';')) AS entry FROM report_filters
), checked AS (
    SELECT unnest(['perf', 'err']) AS filter_name, lower(comp) AS comp, lower(layer) AS layer, perf
    FROM ({SPLIT_SERVER_LOGS_SQL}) WHERE kind IN ('perf', 'request')
), flagged AS (
    SELECT *, EXISTS (FROM lists WHERE kind = 'comp' AND name = filter_name AND entry = nullif(comp, ''))
          AND EXISTS (FROM lists WHERE kind = 'layer' AND name = filter_name AND entry = nullif(layer, ''))
          AS listed
    FROM checked
)
SELECT filter_name, listed, comp, count(*) AS calls, avg(perf) AS avg_perf, max(perf) AS max_perf
FROM flagged GROUP BY ALL
"""


def user_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each user's first and last access times into a snapshot table, processing the logs in three batches."""
    logs = read_table(spark, sf_dir, "service_logs")
    profiles = SnapshotTable(spark, work_folder(spark, "profiles"))
    for start, end in pairwise([None, "2024-02-10", "2024-02-25", None]):
        batch = logs_to_profiles(
            logs.filter(Span.of(start, end).holds(col("received_at"))), "uid", "ts"
        )
        profiles.merge_batch(
            f"{start} to {end}", batch, lambda df: merge_profiles(df, "uid")
        )
    return profiles.read()


USER_PROFILES_SQL = f"""
WITH {TIMED_LOGS_SQL}
SELECT uid, min(time) AS first_access, max(time) AS last_access FROM timed WHERE uid IS NOT NULL GROUP BY uid
"""


def _session_entries(record: Column) -> Column:
    """Return a session's ``logs`` array, or null unless every entry is an object with a ``callLogs`` object array."""

    def is_valid_entry(entry: Column) -> Column:
        return forall(entry["callLogs"], isnotnull)

    schema = "array<struct<callName:variant,callLogs:array<struct<loglevel:variant,extras:variant>>>>"
    return bind(
        try_variant_get(record, "$.logs", schema),
        lambda logs: when(forall(logs, is_valid_entry), logs),
    )


def _calls_by_name(record: Column) -> Column:
    def emit_calls(entry: Column) -> Column:
        return array_repeat(
            make_emission(json_string(entry["callName"]), lit(1)),
            size(entry["callLogs"]),
        )

    return flatten(transform(_session_entries(record), emit_calls))


def _cost_by_level(record: Column) -> Column:
    def parse_cost(cost: Column) -> Column:
        cost_text = json_string(cost)
        return when(is_json_null(cost), "0").when(
            matches(cost_text, "[0-9]{1,9}"), cost_text
        )

    def emit_cost(call_log: Column) -> Column:
        return make_emission(
            json_string(call_log["loglevel"]),
            bind(json_field(call_log["extras"], "cost"), parse_cost),
        )

    costs = transform(flatten(_session_entries(record)["callLogs"]), emit_cost)
    return bind(
        costs, lambda emissions: when(forall(emissions["value"], isnotnull), emissions)
    )


def session_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute two user-defined reports over nested session logs: calls by name and cost by log level."""
    return emit_metrics(
        read_source_events(spark, sf_dir, "session"),
        {"calls": _calls_by_name, "cost": _cost_by_level},
    )


SESSION_METRICS_SQL = f"""
WITH {_JSON_EVENTS_SQL}, sessions AS (FROM events WHERE source = 'session'),
entries AS (SELECT event_id, unnest(json_extract(doc, '$.logs[*]')) AS entry FROM sessions),
items AS (SELECT *, unnest(json_extract(entry, '$.callLogs[*]')) AS item FROM entries),
costs AS (
    SELECT *, if({_json_is_null_sql("item -> '$.extras.cost'")}, '0', {_json_string_sql("item -> '$.extras.cost'")}) AS cost
    FROM items
), broken AS (
    SELECT event_id FROM sessions WHERE json_type(doc -> 'logs') IS DISTINCT FROM 'ARRAY'
    UNION SELECT event_id FROM entries WHERE json_type(entry -> 'callLogs') IS DISTINCT FROM 'ARRAY'
    UNION SELECT event_id FROM items WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
), unpriced AS (
    FROM broken UNION SELECT event_id FROM costs WHERE regexp_full_match(cost, '[0-9]{{1,9}}') IS NOT TRUE
)
SELECT 'calls' AS report, false AS failed, {_json_string_sql("entry -> 'callName'")} AS dimension,
       count(*) AS n, count(*) AS total
FROM items WHERE event_id NOT IN (FROM broken) GROUP BY dimension
UNION ALL
SELECT 'cost', false, {_json_string_sql("item -> 'loglevel'")} AS level, count(*), sum(try_cast(cost AS INT))::BIGINT
FROM costs WHERE event_id NOT IN (FROM unpriced) GROUP BY level
UNION ALL SELECT 'calls', true, NULL, count(*), 0 FROM broken
UNION ALL SELECT 'cost', true, NULL, count(*), 0 FROM unpriced
"""


def intercepted_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trace each log row through a time range filter, ``appid`` normalization and a check for non-empty IDs."""
    steps = [
        period_filter_step("ts", Span.of("2024-02-01", "2024-03-01")),
        Step("tidy", change={"appid": lower(trim("appid"))}),
        Step("identified", keep=(col("uid") != "") & (col("appid") != "")),
    ]
    return trace_steps(
        read_table(spark, sf_dir, "service_logs").select(
            "log_id", "ts", "uid", "appid"
        ),
        steps,
    )


INTERCEPTED_LOGS_SQL = """
SELECT log_id, time AS ts, uid, if(in_period, tidied, appid) AS appid,
       CASE WHEN in_period IS NOT TRUE THEN 'period'
            WHEN (uid <> '' AND tidied <> '') IS NOT TRUE THEN 'identified' END AS dropped_by
FROM (SELECT *, make_timestamp(epoch_us(ts)) AS time, time >= '2024-02-01' AND time < '2024-03-01' AS in_period,
             lower(trim(appid, ' ')) AS tidied FROM service_logs)
"""


def validated_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate log rows against a target schema and return each row's validation result.

    Accepted and rejected rows are written separately, the latter with their rejection reasons.
    """
    target_columns = [
        TargetColumn("sid", nullable=False, max_bytes=32),
        TargetColumn("uid", nullable=False, max_bytes=32),
        TargetColumn("appid", max_bytes=16),
        TargetColumn("rec_result", max_bytes=200),
        TargetColumn("ret", nullable=False),
    ]
    logs = read_table(spark, sf_dir, "service_logs").select(
        "log_id", "ts", *(column.name for column in target_columns)
    )
    validated = check_rows(logs, target_columns)
    output_dir = work_folder(spark, "validated")
    period = to_date("ts")
    run_in_parallel(
        spark,
        [
            lambda: accepted_rows(validated, target_columns).write.parquet(
                f"{output_dir}/accepted"
            ),
            lambda: rejected_rows(validated, "service_logs", period).write.parquet(
                f"{output_dir}/rejected"
            ),
        ],
    )
    return validated.select(
        "log_id",
        period.alias("period"),
        col("fault").isNull().alias("accepted"),
        col("fault.column").alias("bad_column"),
        col("fault.type").alias("reason"),
        truncate_to_bytes(col("fault.value"), 20).alias("context"),
    )


VALIDATED_ROWS_SQL = """
SELECT log_id, make_timestamp(epoch_us(ts))::DATE AS period, fault IS NULL AS accepted, fault[1] AS bad_column,
       fault[2] AS reason,
       list_max([left(fault[3], n) FOR n IN range(21) IF strlen(left(fault[3], n)) <= 20]) AS context
FROM (
    SELECT *, CASE WHEN sid IS NULL THEN ['sid', 'null'] WHEN strlen(sid) > 32 THEN ['sid', 'too_long', sid]
                   WHEN uid IS NULL THEN ['uid', 'null'] WHEN strlen(uid) > 32 THEN ['uid', 'too_long', uid]
                   WHEN strlen(appid) > 16 THEN ['appid', 'too_long', appid]
                   WHEN strlen(rec_result) > 200 THEN ['rec_result', 'too_long', rec_result]
                   WHEN ret IS NULL THEN ['ret', 'null'] END AS fault
    FROM service_logs
)
"""

_NETWORK_LINK_SCHEMA = (
    StructType()
    .add("wifi", StructType().add("ssid", "string"))
    .add("cell", StructType().add("carrier", "string"))
)
CLIENT_RECORD_SCHEMA = (
    StructType()
    .add("uid", "string", nullable=False)
    .add("app", StructType().add("id", "string", nullable=False), nullable=False)
    .add(
        "net",
        StructType()
        .add("dns", "integer", nullable=False)
        .add("link", _NETWORK_LINK_SCHEMA, metadata=UNION),
        nullable=False,
    )
    .add("flag", "boolean")
)


def conformed_client_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform flat client records to the nested ``CLIENT_RECORD_SCHEMA`` and write them, quarantining invalid ones."""
    conformed = conform_records(
        read_source_events(spark, sf_dir, "client").select("event_id", "body"),
        CLIENT_RECORD_SCHEMA,
    )
    datasets = write_routed(
        conformed.withColumn(
            "decision", when(col("reason").isNull(), "accepted").otherwise("rejected")
        ),
        work_folder(spark, "client-records"),
        by="decision",
        routes={
            "accepted": ["event_id", "record.*"],
            "rejected": ["event_id", "reason", "body"],
        },
    )
    return union_all(datasets.values()).selectExpr(
        "event_id",
        "reason",
        "uid",
        "app.id AS app_id",
        "net.dns",
        "flag",
        "CASE WHEN net.link.wifi IS NOT NULL THEN 'wifi' WHEN net.link.cell IS NOT NULL THEN 'cell' END AS link_kind",
        "coalesce(net.link.wifi.ssid, net.link.cell.carrier) AS link_name",
    )


CONFORMED_CLIENT_RECORDS_SQL = f"""
WITH {_JSON_EVENTS_SQL}, clients AS (FROM events WHERE source = 'client'), members AS (
    SELECT event_id, lower(member.key) AS path, arg_max(member.value, member.id) AS value
    FROM clients, json_each(doc) member GROUP BY ALL
), typed AS (
    SELECT *, CASE path WHEN 'net.dns' THEN ({_json_int_sql("value")})::VARCHAR
                        WHEN 'flag' THEN if(json_type(value) = 'BOOLEAN', value ->> '$', NULL)
                        ELSE {_json_string_sql("value")} END AS text
    FROM members
), gathered AS (
    SELECT event_id, map(list(path), list(text)) AS sent, bool_or(text IS NULL AND NOT {_json_is_null_sql("value")}) AS wrong,
           bool_or(path NOT IN ('uid', 'app.id', 'net.dns', 'flag', 'net.link.wifi.ssid', 'net.link.cell.carrier'))
               AS stray
    FROM typed GROUP BY event_id
), checked AS (
    SELECT event_id,
           CASE WHEN doc IS NULL THEN 'malformed' WHEN stray THEN 'unknown_path' WHEN wrong THEN 'wrong_type'
                WHEN sent['uid'] || sent['app.id'] || sent['net.dns'] IS NULL THEN 'missing' END AS reason,
           if(reason IS NULL, sent, NULL) AS kept
    FROM clients LEFT JOIN gathered USING (event_id)
)
SELECT event_id, reason, kept['uid'] AS uid, kept['app.id'] AS app_id, kept['net.dns']::INT AS dns,
       kept['flag']::BOOLEAN AS flag,
       CASE WHEN kept['net.link.wifi.ssid'] IS NOT NULL THEN 'wifi'
            WHEN kept['net.link.cell.carrier'] IS NOT NULL THEN 'cell' END AS link_kind,
       coalesce(kept['net.link.wifi.ssid'], kept['net.link.cell.carrier']) AS link_name
FROM checked
"""


def field_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the value types of each top-level field in the JSON bodies, per source and arrival date."""
    events = read_table(spark, sf_dir, "log_events").select(
        col("headers")["s.n"].alias("source"),
        to_date("arrived_at").alias("day"),
        "body",
    )
    return profile_fields(events, ["source", "day"])


FIELD_TYPES_SQL = f"""
WITH {_JSON_EVENTS_SQL}, records AS (
    SELECT event_id, source, make_timestamp(epoch_us(arrived_at))::DATE AS day, doc,
           count(*) OVER (PARTITION BY source, day) AS total
    FROM events WHERE doc IS NOT NULL
), members AS (
    SELECT event_id, source, day, total, member.key AS field, arg_max(member.value, member.id) AS value
    FROM records, json_each(doc) member GROUP BY ALL
)
SELECT source, day, field,
       CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN 'integer' WHEN json_type(value) = 'DOUBLE' THEN 'decimal'
            WHEN json_type(value) = 'VARCHAR' THEN 'string' ELSE lower(json_type(value)) END AS value_type,
       count(*) AS n, total
FROM members GROUP BY ALL
"""
