"""Login-line filtering against a blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import second_token


def blocked_names(blocklist: DataFrame) -> DataFrame:
    """Distinct names that have at least one entry flagged ``true`` (false/null never block)."""
    return blocklist.filter(F.col("blocked") == F.lit(True)).select("name").distinct()


def add_login_name(lines: DataFrame, col: str = "line", out: str = "name") -> DataFrame:
    """The user name of an ``id name`` line: its second space-separated token, or null."""
    return lines.withColumn(out, second_token(F.col(col)))


def drop_blocked(df: DataFrame, key: str, blocklist: DataFrame) -> DataFrame:
    """Rows whose ``key`` is not a blocked name, unchanged; works on batch and streams.

    An anti join against the distinct blocked names, so a name listed twice never
    multiplies or drops extra rows; rows with a null key pass.
    """
    names = blocked_names(blocklist).withColumnRenamed("name", "_blocked")
    return df.join(names, df[key] == names["_blocked"], "left_anti")


def blocked_counts(df: DataFrame, key: str, blocklist: DataFrame) -> DataFrame:
    """``(name, lines)``: how many rows each blocked name stopped."""
    names = blocked_names(blocklist)
    hits = df.join(names, df[key] == names["name"], "inner").select(names["name"])
    return hits.groupBy("name").agg(F.count(F.lit(1)).alias("lines"))
