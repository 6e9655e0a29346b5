"""Web request log operators: URL hosts, hit counts, per-host rankings and visitor trails."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.net import url_host
from loglens.operators.ordering import ordered_concat, top_n_per_group
from loglens.sources.tables import stored


def add_url_host(df: DataFrame, url: str = "url", out: str = "host") -> DataFrame:
    """Adds the URL host column (null without a scheme)."""
    return df.withColumn(out, url_host(F.col(url)))


def url_hits(log: DataFrame, url: str = "url") -> DataFrame:
    """``(url, host, hits)`` per exact non-null URL.

    The count runs before the host is parsed, so the parse runs once per distinct URL.
    """
    hits = log.filter(F.col(url).isNotNull()).groupBy(url).agg(F.count(F.lit(1)).alias("hits"))
    return add_url_host(hits, url).select(url, "host", "hits")


def top_urls_per_host(log: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most requested URLs of each host, ties by URL; ``rank`` is 1..n."""
    hits = url_hits(log).filter(F.col("host").isNotNull())
    top = top_n_per_group(hits, ["host"], [F.col("hits").desc(), F.col("url").asc()], n, "rank")
    return top.select("host", "rank", "url", "hits")


def concat_by_key(df: DataFrame, key: str, value: str, order: list[str], out: str = "trail") -> DataFrame:
    """Concatenates the non-null ``value``s of each ``key`` with no separator, in ``order``.

    The ordering work is split over range partitions (see ``ordered_concat``), so a visitor
    with a large share of the requests is not sorted in one task.
    """
    return ordered_concat(df, key, value, order, out)


def distinct_hosts(log: DataFrame, url: str = "url") -> DataFrame:
    """Distinct non-null URL hosts; case matters."""
    hosts = log.select(url_host(F.col(url)).alias("host"))
    return hosts.filter(F.col("host").isNotNull()).distinct()


def host_distinct_visitors(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct visitors per host (``rsd`` standard error)."""
    hosts = add_url_host(log).filter(F.col("host").isNotNull())
    est = F.approx_count_distinct("visitor", rsd).cast("double").alias("visitors_est")
    return hosts.groupBy("host").agg(est)


def visits(log: DataFrame, pause: int = 1800) -> DataFrame:
    """``(visitor, started, ended, requests, pages, bytes)``: requests of a visitor up to a pause of ``pause`` seconds.

    ``pages`` counts distinct non-null URLs. Repeated rows and those without a URL count as requests.

    Requests in one time slot of the length of a pause always belong together, so each slot is first reduced to one row
    inside the tasks that read it. Only slots are then put in order, and even the busiest
    visitor has no more of them than the log has half hours.
    """
    slot = F.floor(F.unix_micros("ts") / (pause * 1_000_000))
    pages = log.groupBy("visitor", slot.alias("slot"), "url").agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("bytes"))
    pages = stored(pages, "visit-pages")
    slots = pages.groupBy("visitor", "slot").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    in_order = Window.partitionBy("visitor").orderBy("slot")
    idle = F.unix_micros("first") - F.lag(F.unix_micros("last")).over(in_order)
    starts = slots.withColumn("start", F.when(idle.isNull() | (idle >= pause * 1_000_000), F.col("first")))
    placed = stored(starts.withColumn("started", F.last("start", ignorenulls=True).over(in_order)).drop("start"), "visit-slots")
    totals = placed.groupBy("visitor", "started").agg(
        F.max("last").alias("ended"), F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))
    of_slot = placed.select(F.col("visitor").alias("_visitor"), F.col("slot").alias("_slot"), "started")
    opened = pages.filter(F.col("url").isNotNull()).join(of_slot, F.col("visitor").eqNullSafe(F.col("_visitor")) & (F.col("slot") == F.col("_slot")))
    opened = opened.select("visitor", "started", "url").distinct().groupBy("visitor", "started").agg(F.count(F.lit(1)).alias("pages"))
    found = totals.alias("t").join(opened.alias("p"), F.col("t.visitor").eqNullSafe(F.col("p.visitor")) & (F.col("t.started") == F.col("p.started")), "left")
    return found.select("t.visitor", "t.started", "ended", "requests", F.coalesce("pages", F.lit(0)).alias("pages"), "bytes")
