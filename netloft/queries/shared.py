"""Reference timestamp and SQL fragments shared by the query modules."""

# Fixed current time for the crawl queries: 2024-03-06 00:00 UTC, in epoch milliseconds.
NOW = 1_709_683_200_000

TIMED_LOGS_SQL = """timed AS (
    SELECT *, make_timestamp(epoch_us(ts)) AS time, date_trunc('hour', time) AS hour, time::DATE AS day,
           make_timestamp(epoch_us(received_at)) AS received, CASE WHEN wait_ms >= 0 THEN wait_ms END AS wait
    FROM service_logs WHERE ts IS NOT NULL
)"""


def trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def latest_per_url_sql(table: str, id_column: str, where: str = "true") -> str:
    """Build SQL that selects the latest row per URL by fetch time, breaking ties by highest ID."""
    order_by = f"fetch_time DESC, {id_column} DESC"
    return f"SELECT * FROM {table} WHERE {where} QUALIFY row_number() OVER (PARTITION BY url ORDER BY {order_by}) = 1"


def url_parts_sql(urls_query: str) -> str:
    """Build the ``parts`` CTE: each distinct valid URL as ``raw``, with its components and ``normalized`` form."""
    return rf"""cut AS (
    SELECT raw, {trim_sql("raw")} AS trimmed, unnest(regexp_extract(
        trimmed, '(?is)^(https?|ftp)://(?:[^/?#]*@)?([^/?#:@]+)(?::([0-9]*))?([/?#].*)?$',
        ['scheme', 'host', 'port', 'rest']))
    FROM (SELECT DISTINCT * FROM ({urls_query})) given(raw)
), parts AS (
    SELECT raw, trimmed, lower(host) AS host, split_part(rest, '#', 1) AS file,
           CASE WHEN lower(scheme) = 'https' THEN 'https' || trimmed[6:]
           ELSE lower(scheme) || '://' || lower(host)
               || if(port = '' OR ltrim(port, '0') = if(lower(scheme) = 'ftp', '21', '80'), '', ':' || port)
               || if(file = '', '/', list_reduce([file] || string_split(file, '/'), lambda text, step:
                   text.regexp_replace('/[^/]*[^/.][^/]*/\.\./', '/').regexp_replace('^(/\.\./)+', '/')
                       .regexp_replace('//+', '/')))
           END AS normalized
    FROM cut WHERE scheme <> ''
)"""


def ip_number_sql(address: str) -> str:
    return rf"""CASE WHEN regexp_full_match({address}, '[1-9]\d{{0,2}}(\.(0|[1-9]\d{{0,2}})){{3}}')
             AND list_max(try_cast(string_split({address}, '.') AS BIGINT[])) <= 255
        THEN list_reduce(try_cast(string_split({address}, '.') AS BIGINT[]), lambda high, low: high * 256 + low) END"""
