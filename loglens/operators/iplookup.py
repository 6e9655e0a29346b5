"""Geolocation of IPv4 addresses by closed address ranges.

A plain ``lo <= ip <= hi`` condition plans as a nested-loop join. Instead each range is
exploded into the fixed-width address buckets it touches (``ip >> bits``), and requests are
equi-joined on their bucket with the range test as a residual condition. With the default
16-bit buckets a range spans at most 65,536 buckets, and a bucket's candidates are only the
ranges overlapping it. The join strategy (broadcast or shuffled hash) is left to Catalyst
and adaptive execution, which broadcast the ranges only when their measured size is under
the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.net import ipv4_number


def add_ip_number(df: DataFrame, ip: str = "client_ip", out: str = "ip_num") -> DataFrame:
    """Adds the big-endian number of the dotted IPv4 address (null if malformed)."""
    return df.withColumn(out, ipv4_number(F.col(ip)))


def bucket_ranges(ranges: DataFrame, lo: str = "lo", hi: str = "hi", bits: int = 16) -> DataFrame:
    """Each range once per address bucket it overlaps, in column ``_bucket``."""
    span = F.sequence(F.shiftright(F.col(lo), bits), F.shiftright(F.col(hi), bits))
    return ranges.filter(F.col(lo) <= F.col(hi)).withColumn("_bucket", F.explode(span))


def range_lookup(
    df: DataFrame,
    point: str,
    ranges: DataFrame,
    lo: str = "lo",
    hi: str = "hi",
    how: str = "inner",
    bits: int = 16,
) -> DataFrame:
    """Joins every row to each range with ``lo <= point <= hi``.

    ``how='inner'`` drops rows in no range (and rows with a null point); ``how='left'``
    keeps them with null range columns; ``how='left_anti'`` returns only the rows in no
    range. Overlapping ranges give one row each.
    """
    buckets = bucket_ranges(ranges, lo, hi, bits).withColumnRenamed(lo, "_lo").withColumnRenamed(hi, "_hi")
    keyed = df.withColumn("_bucket", F.shiftright(F.col(point), bits))
    cond = (keyed["_bucket"] == buckets["_bucket"]) & F.col(point).between(buckets["_lo"], buckets["_hi"])
    joined = keyed.join(buckets, cond, how)
    if how == "left_anti":
        return joined.drop("_bucket")
    return joined.drop(keyed["_bucket"]).drop(buckets["_bucket"]).withColumnRenamed("_lo", lo).withColumnRenamed("_hi", hi)
