"""Station dwell jobs and the per-subscriber profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import dwell as ops
from loglens.operators import usage as usage_ops
from loglens.sources.tables import read_table, stored
from loglens.plans.usage import PARSED_USAGE_SQL


def _visits(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "station_visits").select("phone", "time", "lac", "event")


def _stations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "stations").select("lac", "lon", "lat")


def station_dwell_totals(spark: SparkSession, base: str) -> DataFrame:
    """Raw-unit dwell per phone and station."""
    return ops.dwell_time(_visits(spark, base), "raw")


def station_dwell_seconds(spark: SparkSession, base: str) -> DataFrame:
    """Dwell in seconds per phone and station."""
    return ops.dwell_time(_visits(spark, base), "seconds", out="dwell_s")


def top_station_per_phone(spark: SparkSession, base: str) -> DataFrame:
    """Each phone's longest-stay station by raw dwell."""
    return ops.top_station(ops.dwell_time(_visits(spark, base))).select("phone", "lac", "dwell")


def top_station_seconds_per_phone(spark: SparkSession, base: str) -> DataFrame:
    """The station where each phone stayed longest in real seconds (ties to the smallest lac).

    Raw time arithmetic treats ``yyyyMMddHHmmss`` as one number, which overweights stays
    across hour and day boundaries; ranking by seconds can pick another station.
    """
    dwell = ops.dwell_time(_visits(spark, base), "seconds", out="dwell")
    return ops.top_station(dwell).select("phone", "lac", F.col("dwell").alias("dwell_s"))


def locate_dwell(spark: SparkSession, base: str) -> DataFrame:
    """Dwell per phone and station with the station's coordinates."""
    return ops.locate_dwell(ops.dwell_time(_visits(spark, base)), _stations(spark, base))


def top_located_station_per_phone(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Longest-stay located station per phone; stored as a Parquet file."""
    best = ops.top_located_station(ops.dwell_time(_visits(spark, base)), _stations(spark, base))
    return stored(best.select("phone", "lac", "dwell", "lon", "lat"), "top-located-station-per-phone", output)


def subscriber_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per phone with traffic: totals, province label and longest-stay station (or null).

    Both sides are aggregated by phone before the join, so the join meets one row per
    phone on each side.
    """
    lines = read_table(spark, base, "usage_lines").select("source_file", "line_no", "line")
    totals = usage_ops.tag_province(usage_ops.flow_totals(usage_ops.parse_flow_log(lines)))
    top = ops.top_station(ops.dwell_time(_visits(spark, base))).select("phone", F.col("lac").alias("top_lac"))
    return totals.join(top, "phone", "left").select("phone", "up", "down", "total", "province", "top_lac")


def station_traffic(spark: SparkSession, base: str, output: str | None = None) -> DataFrame:
    """Lines, phones and bytes carried by each station, from where every phone was at the time; written as Parquet."""
    lines = read_table(spark, base, "usage_lines").select("line")
    usage = usage_ops.usage_fields(lines, keep=()).filter(F.col("reason").isNull()).select("phone", "time", "up", "down")
    return stored(ops.station_traffic(usage, _visits(spark, base)), "station-traffic", output)


DWELL_RAW_SQL = """
WITH d AS (SELECT phone, lac, CAST(sum(CASE WHEN event = '1' THEN -TRY_CAST(time AS BIGINT) ELSE TRY_CAST(time AS BIGINT) END) AS BIGINT) AS dwell
           FROM station_visits GROUP BY phone, lac)
"""

STATION_DWELL_TOTALS_SQL = DWELL_RAW_SQL + "SELECT phone, lac, dwell FROM d"

STATION_DWELL_SECONDS_SQL = """
SELECT phone, lac, CAST(sum(CASE WHEN event = '1' THEN -1 ELSE 1 END
       * epoch(strptime(time, '%Y%m%d%H%M%S'))) AS BIGINT) AS dwell_s
FROM station_visits GROUP BY phone, lac
"""

TOP_STATION_SQL = DWELL_RAW_SQL + """
SELECT phone, lac, dwell FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, lac) AS r FROM d) WHERE r = 1
"""

TOP_STATION_SECONDS_SQL = """
WITH d AS (SELECT phone, lac, CAST(sum(CASE WHEN event = '1' THEN -1 ELSE 1 END
                  * epoch(strptime(time, '%Y%m%d%H%M%S'))) AS BIGINT) AS dwell_s
           FROM station_visits GROUP BY phone, lac)
SELECT phone, lac, dwell_s FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY dwell_s DESC, lac) AS r FROM d) WHERE r = 1
"""

LOCATE_DWELL_SQL = DWELL_RAW_SQL + "SELECT d.phone, d.lac, d.dwell, s.lon, s.lat FROM d JOIN stations s ON d.lac = s.lac"

TOP_LOCATED_STATION_SQL = DWELL_RAW_SQL + """
SELECT phone, lac, dwell, lon, lat FROM (
  SELECT d.phone, d.lac, d.dwell, s.lon, s.lat,
         row_number() OVER (PARTITION BY d.phone ORDER BY d.dwell DESC, d.lac, s.lon, s.lat) AS r
  FROM d JOIN stations s ON d.lac = s.lac) WHERE r = 1
"""

# Per-phone usage totals as a subquery: the parsed-lines CTEs followed by the aggregate.
USAGE_TOTALS_SQL_BODY = PARSED_USAGE_SQL + """
SELECT phone, CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down,
       CAST(sum(up) + sum(down) AS BIGINT) AS total FROM parsed GROUP BY phone
"""

SUBSCRIBER_PROFILE_SQL = """
WITH d AS (SELECT phone, lac, sum(CASE WHEN event = '1' THEN -TRY_CAST(time AS BIGINT) ELSE TRY_CAST(time AS BIGINT) END) AS dwell
           FROM station_visits GROUP BY phone, lac),
top AS (SELECT phone, lac AS top_lac FROM (
  SELECT *, row_number() OVER (PARTITION BY phone ORDER BY dwell DESC, lac) AS r FROM d) WHERE r = 1),
usage AS (""" + USAGE_TOTALS_SQL_BODY + """)
SELECT u.phone, u.up, u.down, u.total,
       CASE WHEN left(u.phone, 3) = '134' THEN 'shanghai' WHEN left(u.phone, 3) = '137' THEN 'shanxi'
            WHEN left(u.phone, 3) = '186' THEN 'gansu' ELSE 'other' END AS province, t.top_lac
FROM usage u LEFT JOIN top t ON u.phone = t.phone
"""

STATION_TRAFFIC_SQL = PARSED_USAGE_SQL + """
, timed AS (
  SELECT phone, up, down, rtrim(string_split(ltrim(line, chr(65279)), chr(9))[1], ' ') AS t FROM fields
  WHERE nf >= 5 AND up IS NOT NULL AND down IS NOT NULL
), u AS (SELECT phone, up, down, CASE WHEN regexp_full_match(t, '[0-9]+') THEN TRY_CAST(t AS BIGINT) END AS at FROM timed),
v AS (SELECT phone, CAST(epoch_ms(try_strptime(time, '%Y%m%d%H%M%S')) AS BIGINT) AS at, min(lac) AS lac, true AS known
      FROM station_visits WHERE event = '1' GROUP BY 1, 2)
SELECT CASE WHEN v.known THEN v.lac ELSE '' END AS lac, count(*) AS lines, count(DISTINCT u.phone) AS phones,
       CAST(sum(up) AS BIGINT) AS up, CAST(sum(down) AS BIGINT) AS down, CAST(sum(up) + sum(down) AS BIGINT) AS total
FROM u ASOF LEFT JOIN v ON u.phone = v.phone AND u.at >= v.at GROUP BY 1
"""
