"""Queries that clean and derive individual fields of logs and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    posexplode,
    reverse,
    transform,
    when,
)

from netloft.functions import text
from netloft.functions.addresses import client_ip_header, ip_network, ip_to_long
from netloft.functions.evaluation import pushdown_barrier
from netloft.functions.times import expand_template
from netloft.operators.history import flag_changes, add_record_signature
from netloft.queries.logs import read_source_events
from netloft.queries.shared import ip_number_sql, trim_sql
from netloft.sources.tables import read_table


def client_addresses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each web request's client IP behind proxies, with its integer value and /24 network."""
    ip_header = client_ip_header(col("headers"))
    requests = read_source_events(spark, sf_dir, "web").select(
        "event_id",
        col("headers")[ip_header].alias("client_ip"),
        ip_header.alias("origin"),
    )
    ip = col("ip")
    return requests.withColumn("ip", ip_to_long(col("client_ip"))).select(
        *requests.columns,
        ip.isNotNull().alias("valid"),
        ip,
        ip_network(ip).alias("network"),
    )


CLIENT_ADDRESSES_SQL = f"""
SELECT event_id, client_ip, origin, ip IS NOT NULL AS valid, ip,
       if(valid, regexp_replace(client_ip, '[0-9]+$', '0'), NULL) AS network
FROM (
    SELECT event_id, coalesce(
               [name FOR name IN ['x-forwarded-for', 'Proxy-Client-IP', 'WL-Proxy-Client-IP']
                IF lower(headers[name]) NOT IN ('', 'unknown')][1],
               if(headers['peer'] IS NULL, NULL, 'peer')) AS origin,
           headers[origin] AS client_ip, {ip_number_sql("client_ip")} AS ip
    FROM log_events WHERE headers['s.n'] = 'web'
)
"""


def bucket_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Format each event's arrival time with three strftime-style templates that together cover every specifier."""
    templates = {
        "path": "/%Y-%m-%d/%H/%{host}%Q",
        "label": "%a %A %b %B|%c|%D|%I %l %p",
        "stamp": "%y%j %k:%M:%S %z %s %t%%",
    }
    labels = (
        expand_template(template, col("arrived_at")).alias(name)
        for name, template in templates.items()
    )
    return read_table(spark, sf_dir, "log_events").select("event_id", *labels)


BUCKET_LABELS_SQL = """
SELECT event_id, strftime(time, '/%Y-%m-%d/%H/') AS path,
       strftime(time, '%a %A %b %B|%a %b %-d %H:%M:%S %Y|%m/%d/%y|%I %-I %p') AS label,
       concat(strftime(time, '%y%j %-H:%M:%S +0000 '), floor(micros / 1e6)::BIGINT, ' ',
              floor(micros / 1e3)::BIGINT, '%') AS stamp
FROM (SELECT event_id, epoch_us(arrived_at) AS micros, make_timestamp(micros) AS time FROM log_events)
"""


def clean_request_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each web request's form: decode the search query, default the page number to 1 and round the price."""
    form_body = text.decode_utf8_strict(col("body"))
    requests = read_source_events(spark, sf_dir, "web").select(
        "event_id",
        *(
            text.form_value(form_body, name).alias(name)
            for name in ("q", "page", "price")
        ),
    )
    query = col("query")
    price = text.to_decimal(col("price"), 4)
    # A price that overflows the decimal type needs no rounding: a double that large has no fractional part.
    fallback_price = when(
        text.is_unsigned_number(col("price")), col("price").cast("double")
    )
    return requests.withColumn("query", text.form_decode(col("q"))).select(
        "event_id",
        query,
        text.is_blank(query).alias("blank"),
        text.form_encode(query).alias("encoded"),
        coalesce(text.to_int(col("page"), signs="-"), lit(1)).alias("page"),
        coalesce(price.cast("double"), fallback_price).alias("price"),
        coalesce(F.abs(price - 50).cast("double"), fallback_price).alias("price_gap"),
    )


def clean_text_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each listing's title-cased, punctuation-free and XML-escaped names, padded zip and hex-encoded city."""
    business_name = col("businessname")
    return read_table(spark, sf_dir, "listings").select(
        "feed_no",
        text.title_case(business_name).alias("title"),
        text.strip_punctuation(business_name).alias("stripped"),
        text.escape_xml(business_name).alias("escaped"),
        text.pad_left(col("zip"), 5).alias("zip_padded"),
        text.to_hex(col("city")).alias("city_hex"),
    )


def result_list_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each log's comma-separated results into one row per item.

    Each row includes the item's position and integer code, the list's first three items and the reversed list.
    """
    logs = (
        read_table(spark, sf_dir, "service_logs")
        .select("log_id", "ret_list")
        .dropna()
        .distinct()
    )
    items = transform("pieces", text.trim)
    result_lists = logs.withColumn(
        "pieces", pushdown_barrier(text.split_items(col("ret_list")))
    ).withColumns(
        {
            "first_three": array_join(F.slice(items, 1, 3), ","),
            "reversed": array_join(reverse(items), ", "),
        }
    )
    item = text.trim(col("piece")).alias("item")
    code = text.to_int(col("piece")).alias("code")
    return result_lists.select(
        "*", posexplode("pieces").alias("position", "piece")
    ).select("log_id", "position", item, code, "first_three", "reversed")


RESULT_LIST_ITEMS_SQL = f"""
WITH lists AS (
    SELECT log_id, [piece FOR piece IN string_split(ret_list, ',') IF {trim_sql("piece")} <> ''] AS pieces,
           [{trim_sql("piece")} FOR piece IN pieces] AS items
    FROM (SELECT DISTINCT log_id, ret_list FROM service_logs)
)
SELECT log_id, (place - 1)::INT AS position, items[place] AS item,
       if(regexp_full_match(pieces[place], '[+-]?[0-9]+'), try_cast(pieces[place] AS INT), NULL) AS code,
       array_to_string(items[:3], ',') AS first_three, array_to_string(list_reverse(items), ', ') AS reversed
FROM (SELECT *, generate_subscripts(items, 1) AS place FROM lists)
"""


def listing_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a signature for each listing version and flag whether it differs from the previous version."""
    listings = read_table(spark, sf_dir, "listings").filter(col("pid").isNotNull())
    with_signatures = add_record_signature(
        listings, "Listing", listings.drop("feed_no").columns
    )
    return flag_changes(
        with_signatures.select("feed_no", "pid", "signature"),
        "pid",
        ["feed_no"],
        "previous_feed_no",
    )
