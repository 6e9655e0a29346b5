"""URL hosts, IPv4 numbers and the bucketed range join."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.net import ipv4_number, url_host
from loglens.operators import iplookup, web


def test_url_host_rules(spark):
    urls = [
        ("http://Example.COM/a b?q=1", "Example.COM"),
        ("https://my_host.test:8080/x", "my_host.test"),
        ("ftp://h#frag", "h"),
        ("no-scheme.example/x", None),
        (None, None),
        ("http://h?x://y", "h"),
    ]
    df = spark.createDataFrame([(u,) for u, _ in urls], "url string")
    got = [r.h for r in df.select(url_host(F.col("url")).alias("h")).collect()]
    assert got == [h for _, h in urls]


def test_ipv4_number_rules(spark):
    cases = [
        ("1.2.3.4", 16909060), ("0.0.0.0", 0), ("255.255.255.255", 4294967295),
        ("256.1.2.3", None), ("10.0.0", None), (" 1.2.3.4", None), ("-", None), (None, None),
        ("1.2.3.4.5", None), ("01.2.3.4", 16909060), ("99999999999999999999.1.1.1", None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "ip string")
    got = [r.n for r in df.select(ipv4_number(F.col("ip")).alias("n")).collect()]
    assert got == [n for _, n in cases]


def test_top_urls_per_host_ranks_and_ties(spark):
    log = spark.createDataFrame(
        [(u,) for u in ["http://a/1"] * 3 + ["http://a/2"] * 2 + ["http://a/3"] * 2 + ["http://a/4", "http://B/1", None, "x"]],
        "url string",
    )
    top = [(r.host, r.rank, r.url, r.hits) for r in web.top_urls_per_host(log, 3).orderBy("host", "rank").collect()]
    assert top == [("B", 1, "http://B/1", 1), ("a", 1, "http://a/1", 3), ("a", 2, "http://a/2", 2), ("a", 3, "http://a/3", 2)]


def test_top_urls_plan_limits_groups_before_shuffle(spark):
    log = spark.createDataFrame([("http://a/1",)], "url string")
    plan = web.top_urls_per_host(log, 3)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


@settings(max_examples=15, deadline=None)
@given(
    ranges=st.lists(st.tuples(st.integers(0, 2**32 - 1), st.integers(0, 300000)), min_size=1, max_size=8),
    points=st.lists(st.one_of(st.none(), st.integers(0, 2**32 - 1)), min_size=1, max_size=30),
)
def test_range_lookup_equals_between_join(spark, ranges, points):
    rows = [(lo, min(lo + w, 2**32 - 1), f"p{i}") for i, (lo, w) in enumerate(ranges)]
    rng = random.Random(len(points))
    pts = [p if p is None or rng.random() < 0.5 else rows[rng.randrange(len(rows))][0] + 1 for p in points]
    r = spark.createDataFrame(rows, "lo long, hi long, province string")
    d = spark.createDataFrame([(i, p) for i, p in enumerate(pts)], "id long, ip long")
    got = sorted((x.id, x.province) for x in iplookup.range_lookup(d, "ip", r).collect())
    expected = sorted((i, prov) for i, p in enumerate(pts) if p is not None for lo, hi, prov in rows if lo <= p <= hi)
    assert got == expected
    anti = sorted(x.id for x in iplookup.range_lookup(d, "ip", r, how="left_anti").collect())
    assert anti == sorted(i for i, p in enumerate(pts) if not any(p is not None and lo <= p <= hi for lo, hi, _ in rows))


def test_range_lookup_plans_no_nested_loop(spark):
    r = spark.createDataFrame([(0, 10, "a")], "lo long, hi long, province string")
    d = spark.createDataFrame([(1, 5)], "id long, ip long")
    plan = iplookup.range_lookup(d, "ip", r)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
