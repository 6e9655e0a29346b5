"""Dwell time per phone and cell station from enter/leave records.

Each record adds ``-t`` when its event is ``'1'`` (enter) and ``+t`` otherwise, so an
enter/leave pair sums to the time between them. ``unit='raw'`` reads the 14-digit
``yyyyMMddHHmmss`` text as one plain integer, as the original job did; ``unit='seconds'``
uses real seconds since the epoch (UTC). Records are never paired with ``lag``: visits of
one phone may overlap, and a signed sum stays correct for any interleaving.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.timefmt import utc_epoch_seconds
from loglens.operators.ordering import first_by, with_latest


def dwell_time(visits: DataFrame, unit: str = "raw", out: str = "dwell") -> DataFrame:
    """``(phone, lac, out)``: the signed time sum per phone and station."""
    if unit == "raw":
        t = F.col("time").try_cast("bigint")
    elif unit == "seconds":
        t = utc_epoch_seconds(F.col("time"), "yyyyMMddHHmmss")
    else:
        raise ValueError("unit must be 'raw' or 'seconds'")
    signed = F.when(F.col("event") == "1", -t).otherwise(t)
    return visits.groupBy("phone", "lac").agg(F.sum(signed).alias(out))


def top_station(dwell: DataFrame) -> DataFrame:
    """Per phone, the station with the greatest dwell; ties go to the smallest ``lac``.

    A hash aggregate over a (−dwell, lac) struct: no window sort, and partial aggregation
    keeps a phone with many stations from landing whole in one task.
    """
    return first_by(dwell, ["phone"], [-F.col("dwell"), F.col("lac")], ["lac", "dwell"])


def locate_dwell(dwell: DataFrame, stations: DataFrame) -> DataFrame:
    """Joins dwell values to station coordinates; unknown stations drop out, duplicates multiply."""
    return dwell.join(stations.select("lac", "lon", "lat"), "lac", "inner").select(
        "phone", "lac", "dwell", "lon", "lat"
    )


def top_located_station(dwell: DataFrame, stations: DataFrame) -> DataFrame:
    """Per phone, the best station among those with coordinates (joined before ranking).

    Ties are broken by lac, then lon, then lat.
    """
    located = locate_dwell(dwell, stations)
    best = [-F.col("dwell"), F.col("lac"), F.col("lon"), F.col("lat")]
    return first_by(located, ["phone"], best, ["lac", "dwell", "lon", "lat"])


def station_traffic(usage: DataFrame, visits: DataFrame) -> DataFrame:
    """``(lac, lines, phones, up, down, total)``: usage lines totalled by the station their phone entered last.

    ``usage`` holds ``(phone, time, up, down)`` with the time in epoch milliseconds. Of stations entered at the
    same time the smallest ``lac`` counts. Lines from before a phone's first entry, or without a time, have an
    empty ``lac``.

    Lines and entries are first reduced to one row per phone and time, then each row takes the newest entry so
    far: no phone's history is joined with its lines.
    """
    lines = usage.groupBy("phone", "time").agg(F.count(F.lit(1)).alias("lines"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    entered = visits.filter(F.col("event") == "1").select(
        "phone", (utc_epoch_seconds(F.col("time"), "yyyyMMddHHmmss") * 1000).alias("time"), F.struct(F.col("lac").isNull().alias("unknown"), "lac").alias("entry"))
    entries = entered.filter(F.col("phone").isNotNull() & F.col("time").isNotNull()).groupBy("phone", "time").agg(F.min("entry").alias("entry"))
    moments = lines.unionByName(entries, allowMissingColumns=True).groupBy("phone", "time").agg(
        F.max("entry").alias("entry"), *[F.max(c).alias(c) for c in ("lines", "up", "down")])
    placed = with_latest(moments, "phone", "time", "entry", "at").filter(F.col("lines").isNotNull())
    lac = F.when(F.col("at").isNull(), "").otherwise(F.col("at.lac")).alias("lac")
    # One row per phone first: a station with a large share of the lines then has no large group left.
    per_phone = placed.groupBy(lac, "phone").agg(*[F.sum(c).alias(c) for c in ("lines", "up", "down")])
    sums = per_phone.groupBy("lac").agg(
        F.sum("lines").alias("lines"), F.count("phone").alias("phones"), F.sum("up").alias("up"), F.sum("down").alias("down"))
    return sums.withColumn("total", F.col("up") + F.col("down"))
