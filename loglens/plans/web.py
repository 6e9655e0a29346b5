"""Web request jobs: URL hits and hosts, per-host rankings, visitor trails, geolocation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import iplookup, web
from loglens.operators.ordering import top_k
from loglens.session import scratch_path
from loglens.sources.tables import read_table, stored
from loglens.sources.text import write_by_key


def _log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "access_log")


def _ranges(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "ip_ranges").select("lo", "hi", "province")


def url_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Request rows with the host of their URL."""
    return web.add_url_host(_log(spark, base).select("ts", "visitor", "url"))


def url_hits(spark: SparkSession, base: str) -> DataFrame:
    """Hits per exact URL with its host."""
    return web.url_hits(_log(spark, base).select("url"))


def top_urls_per_host(spark: SparkSession, base: str, n: int = 3) -> DataFrame:
    """The ``n`` most requested URLs of each host."""
    return web.top_urls_per_host(_log(spark, base).select("url"), n)


def url_hits_by_host_folders(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Per-URL hits with a known host; written as one folder per host."""
    hits = web.url_hits(_log(spark, base).select("url")).filter(F.col("host").isNotNull())
    out = stored(hits.select("host", "url", "hits"), "url-hits")
    output = output or scratch_path(spark, "url-hits-by-host-folders")
    write_by_key(out, "host", output, fmt="parquet")
    return out


def visitor_url_trail(spark: SparkSession, base: str) -> DataFrame:
    """Each visitor's URLs concatenated in request order."""
    log = _log(spark, base).select("visitor", "ts", "url")
    return web.concat_by_key(log, "visitor", "url", ["ts", "url"])


def visitor_sessions(spark: SparkSession, base: str, output: str | None = None, pause: int = 1800) -> DataFrame:
    """Each visitor's visits, split at pauses of ``pause`` seconds or more; written as Parquet."""
    log = _log(spark, base).select("visitor", "ts", "url", "bytes")
    return stored(web.visits(log, pause), "visitor-sessions", output)


def distinct_hosts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct hosts of request URLs."""
    return web.distinct_hosts(_log(spark, base).select("url"))


def host_distinct_visitors_approx(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct visitors per host."""
    return web.host_distinct_visitors(_log(spark, base).select("url", "visitor"))


def ip_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Requests with the numeric form of their client address."""
    return iplookup.add_ip_number(_log(spark, base).select("ts", "client_ip"))


def _located(spark: SparkSession, base: str, cols: list[str]) -> DataFrame:
    requests = iplookup.add_ip_number(_log(spark, base).select(*cols))
    return iplookup.range_lookup(requests, "ip_num", _ranges(spark, base))


def ip_province_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Requests geolocated to the province of each range holding their address."""
    located = _located(spark, base, ["ts", "client_ip"])
    return located.select("ts", "client_ip", "ip_num", "province")


def top_provinces(spark: SparkSession, base: str, k: int = 2) -> DataFrame:
    """The ``k`` provinces sending the most requests."""
    located = _located(spark, base, ["client_ip"])
    counts = located.groupBy("province").agg(F.count(F.lit(1)).alias("requests"))
    top = top_k(counts, [F.col("requests").desc(), F.col("province").asc()], k)
    return top.select("pos", "province", "requests")


def province_request_stats(spark: SparkSession, base: str) -> DataFrame:
    """Requests, bytes and distinct visitors per province."""
    located = _located(spark, base, ["client_ip", "bytes", "visitor"])
    return located.groupBy("province").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").alias("bytes"),
        F.count_distinct("visitor").alias("visitors"),
    )


def host_hits_by_province(spark: SparkSession, base: str) -> DataFrame:
    """Requests per host within each province."""
    located = _located(spark, base, ["client_ip", "url"])
    hosts = web.add_url_host(located).filter(F.col("host").isNotNull())
    return hosts.groupBy("province", "host").agg(F.count(F.lit(1)).alias("hits"))


def unlocated_requests(spark: SparkSession, base: str) -> DataFrame:
    """Requests that cannot be geolocated: ``invalid`` address or ``no_range`` containing it.

    One scan and one anti join: a request with no valid address has no bucket, so it never
    matches and is kept like a request outside every range.
    """
    requests = iplookup.add_ip_number(_log(spark, base).select("ts", "client_ip", "visitor"))
    missing = iplookup.range_lookup(requests, "ip_num", _ranges(spark, base), how="left_anti")
    reason = F.when(F.col("ip_num").isNull(), F.lit("invalid")).otherwise(F.lit("no_range"))
    return missing.select("ts", "client_ip", "visitor", reason.alias("reason"))


# Host of a URL: after the first '://' up to '/', ':', '?' or '#'.
URL_HOST_SQL_EXPR = "CASE WHEN strpos(url, '://') > 0 THEN regexp_extract(substr(url, strpos(url, '://') + 3), '^[^/:?#]*') END"

# Big-endian number of a strictly dotted IPv4 address, else NULL.
IP_NUM_SQL_EXPR = """CASE WHEN regexp_full_match(client_ip, '[0-9]+\\.[0-9]+\\.[0-9]+\\.[0-9]+')
  AND TRY_CAST(string_split(client_ip, '.')[1] AS BIGINT) BETWEEN 0 AND 255
  AND TRY_CAST(string_split(client_ip, '.')[2] AS BIGINT) BETWEEN 0 AND 255
  AND TRY_CAST(string_split(client_ip, '.')[3] AS BIGINT) BETWEEN 0 AND 255
  AND TRY_CAST(string_split(client_ip, '.')[4] AS BIGINT) BETWEEN 0 AND 255
  THEN TRY_CAST(string_split(client_ip, '.')[1] AS BIGINT) * 16777216 + TRY_CAST(string_split(client_ip, '.')[2] AS BIGINT) * 65536
     + TRY_CAST(string_split(client_ip, '.')[3] AS BIGINT) * 256 + TRY_CAST(string_split(client_ip, '.')[4] AS BIGINT) END"""

URL_HOSTS_SQL = f"SELECT ts AT TIME ZONE 'UTC' AS ts, visitor, url, {URL_HOST_SQL_EXPR} AS host FROM access_log"

URL_HITS_SQL = f"""
SELECT url, {URL_HOST_SQL_EXPR} AS host, count(*) AS hits FROM access_log WHERE url IS NOT NULL GROUP BY url
"""

TOP_URLS_PER_HOST_SQL = f"""
WITH h AS (SELECT url, {URL_HOST_SQL_EXPR} AS host, count(*) AS hits FROM access_log WHERE url IS NOT NULL GROUP BY url),
r AS (SELECT host, CAST(row_number() OVER (PARTITION BY host ORDER BY hits DESC, url) AS INTEGER) AS rank, url, hits
      FROM h WHERE host IS NOT NULL)
SELECT host, rank, url, hits FROM r WHERE rank <= 3
"""

URL_HITS_BY_HOST_SQL = f"""
WITH h AS (SELECT url, {URL_HOST_SQL_EXPR} AS host, count(*) AS hits FROM access_log WHERE url IS NOT NULL GROUP BY url)
SELECT host, url, hits FROM h WHERE host IS NOT NULL
"""

VISITOR_URL_TRAIL_SQL = """
SELECT visitor, string_agg(url, '' ORDER BY ts, url) AS trail FROM access_log WHERE url IS NOT NULL GROUP BY visitor
"""

DISTINCT_HOSTS_SQL = f"""
SELECT DISTINCT {URL_HOST_SQL_EXPR} AS host FROM access_log WHERE {URL_HOST_SQL_EXPR} IS NOT NULL
"""

IP_NUMBERS_SQL = f"SELECT ts AT TIME ZONE 'UTC' AS ts, client_ip, {IP_NUM_SQL_EXPR} AS ip_num FROM access_log"

LOCATED_SQL = f"""
WITH req AS (SELECT *, {IP_NUM_SQL_EXPR} AS ip_num FROM access_log),
located AS (SELECT req.*, r.province FROM req JOIN ip_ranges r ON req.ip_num BETWEEN r.lo AND r.hi)
"""

IP_PROVINCE_LOOKUP_SQL = LOCATED_SQL + "SELECT ts AT TIME ZONE 'UTC' AS ts, client_ip, ip_num, province FROM located"

TOP_PROVINCES_SQL = LOCATED_SQL + """
, c AS (SELECT province, count(*) AS requests FROM located GROUP BY province)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, province) AS INTEGER) AS pos, province, requests
FROM c ORDER BY requests DESC, province LIMIT 2
"""

PROVINCE_REQUEST_STATS_SQL = LOCATED_SQL + """
SELECT province, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes, count(DISTINCT visitor) AS visitors
FROM located GROUP BY province
"""

HOST_HITS_BY_PROVINCE_SQL = LOCATED_SQL + f"""
SELECT province, {URL_HOST_SQL_EXPR} AS host, count(*) AS hits FROM located
WHERE {URL_HOST_SQL_EXPR} IS NOT NULL GROUP BY 1, 2
"""

UNLOCATED_REQUESTS_SQL = f"""
WITH req AS (SELECT *, {IP_NUM_SQL_EXPR} AS ip_num FROM access_log)
SELECT ts AT TIME ZONE 'UTC' AS ts, client_ip, visitor, 'invalid' AS reason FROM req WHERE ip_num IS NULL
UNION ALL
SELECT ts AT TIME ZONE 'UTC' AS ts, client_ip, visitor, 'no_range' AS reason FROM req
WHERE ip_num IS NOT NULL AND NOT EXISTS (SELECT 1 FROM ip_ranges r WHERE req.ip_num BETWEEN r.lo AND r.hi)
"""

VISITOR_SESSIONS_SQL = """
WITH l AS (SELECT *, lag(ts) OVER (PARTITION BY visitor ORDER BY ts) AS before FROM access_log),
s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR ts >= before + INTERVAL 30 MINUTE)
                 OVER (PARTITION BY visitor ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM l)
SELECT visitor, min(ts) AS started, max(ts) AS ended, count(*) AS requests, count(DISTINCT url) AS pages, CAST(sum(bytes) AS BIGINT) AS bytes
FROM s GROUP BY visitor, visit
"""
