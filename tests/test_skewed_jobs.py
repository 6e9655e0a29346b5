"""Jobs on small made-up tables in which one key holds a large share of the rows."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from loglens.operators import graph
from loglens.operators.dwell import station_traffic
from loglens.operators.graph import common_friends, friend_suggestions
from loglens.operators.web import visits


def test_common_friends_with_a_hub(spark):
    """A hub whom everyone lists and who lists half of all, repeated and self edges, people without a list."""
    rng = random.Random(4)
    people = [f"p{i}" for i in range(120)]
    edges = [(p, "hub") for p in people] + [("hub", p) for p in people[::2]] + [("hub", "hub")]
    edges += [(p, rng.choice([*people, "ghost"])) for p in people for _ in range(rng.randrange(8))]
    lists = {}
    for p, f in edges:
        lists.setdefault(p, set()).add(f)
    expected = {(p, f): sorted((lists[p] & lists.get(f, set())) - {p, f}) for p in lists for f in lists[p] if f != p}
    got = common_friends(spark.createDataFrame(edges, "person string, friend string")).collect()
    assert {(r.person, r.friend): r.common for r in got} == {k: v for k, v in expected.items() if v}
    assert all(r.n == len(r.common) for r in got)


def test_common_friends_leave_out_lists_of_one_early(spark, monkeypatch):
    """Mutual and repeated edges, lists of one friend, missing names and an empty graph."""
    kept, write = {}, graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: kept.setdefault(name, write(df, name)))
    edges = [("a", "b"), ("b", "a"), ("a", "c"), ("b", "c"), ("a", "b"), ("c", "a"), ("d", "a"), ("a", "d"), ("e", "b"), ("e", "c"), ("e", "e")]
    edges += [("x", "a"), (None, "a"), ("a", None), (None, None)]
    links = spark.createDataFrame(edges, "person string, friend string")
    got = {(r.person, r.friend): (r.common, r.n) for r in common_friends(links).collect()}
    assert got == {("a", "b"): (["c"], 1), ("b", "a"): (["c"], 1), ("b", "c"): (["a"], 1), ("e", "b"): (["c"], 1)}
    assert kept["friend-pairs"].filter("short = 'x' OR long = 'x'").count() == 0
    kept.clear()
    assert common_friends(links.limit(0)).count() == 0


def test_visits_of_a_busy_visitor(spark):
    """Pauses just below, at and above the limit, across midnight, among repeated and empty requests."""
    rng = random.Random(6)
    rows = []
    for visitor, n in (("busy", 600), ("calm", 20), (None, 10)):
        at = dt.datetime(2026, 3, 1, 22)
        for _ in range(n):
            at += dt.timedelta(microseconds=rng.choice([0, 1, 10**6, 1799_999_999, 1800_000_000, 1800_000_001, 7 * 10**9]))
            rows.append((visitor, at, rng.choice(["/a", "/b", None]), 10))
    expected, last = {}, {}
    for visitor, at, url, size in rows:
        if visitor not in last or at - last[visitor][1] >= dt.timedelta(minutes=30):
            last[visitor] = [at, at]
        last[visitor][1] = at
        visit = expected.setdefault((visitor, last[visitor][0]), [at, 0, set(), 0])
        visit[0], visit[1], visit[3] = at, visit[1] + 1, visit[3] + size
        visit[2] |= {url} - {None}
    log = spark.createDataFrame(rows, "visitor string, ts timestamp_ntz, url string, bytes long").withColumn("ts", F.col("ts").cast("timestamp"))
    got = visits(log).withColumn("started", F.col("started").cast("string")).withColumn("ended", F.col("ended").cast("string")).collect()
    text = lambda t: t.isoformat(" ").rstrip("0").rstrip(".") if t.microsecond else t.isoformat(" ")
    assert {(r.visitor, r.started): (r.ended, r.requests, r.pages, r.bytes) for r in got} == {
        (v, text(s)): (text(e), n, len(pages), size) for (v, s), (e, n, pages, size) in expected.items()}


def test_traffic_of_a_busy_phone(spark):
    """One phone with most lines and entries, which span all partitions; phones without entries, lines without a time."""
    rng = random.Random(8)
    start = int(dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc).timestamp())
    phone = lambda: rng.choice(["busy"] * 8 + ["calm", "rare", "still"])
    stamp = lambda s: dt.datetime.fromtimestamp(s, dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    entered = [(p, start + rng.randrange(3000), rng.choice("abcd"), rng.choice("1110")) for p in (phone() for _ in range(150)) if p != "still"]
    used = [(phone(), rng.choice([None, 1000 * (start + rng.randrange(-100, 3100)) + rng.choice([0, 999])]), rng.randrange(9), 1) for _ in range(900)]
    expected = {}
    for p, at, up, down in used:
        known = [(-s, lac) for q, s, lac, event in entered if q == p and event == "1" and at is not None and 1000 * s <= at]
        total = expected.setdefault(min(known)[1] if known else "", [0, set(), 0, 0])
        total[0], total[2], total[3] = total[0] + 1, total[2] + up, total[3] + down
        total[1].add(p)
    visits_table = spark.createDataFrame([(p, stamp(s), lac, e) for p, s, lac, e in entered], "phone string, time string, lac string, event string")
    got = station_traffic(spark.createDataFrame(used, "phone string, time long, up long, down long"), visits_table).collect()
    assert {r.lac: (r.lines, r.phones, r.up, r.down, r.total) for r in got} == {
        lac: (n, len(phones), up, down, up + down) for lac, (n, phones, up, down) in expected.items()}


def test_suggestions_through_a_hub(spark):
    """A hub whom everyone lists, self and repeated edges, and more than enough names with equal counts."""
    rng = random.Random(9)
    people = [f"p{i}" for i in range(60)]
    edges = [(p, "hub") for p in people] + [("hub", p) for p in people[::3]] + [("hub", "hub"), ("p1", "p1")]
    edges += [(p, rng.choice([*people, "ghost"])) for p in people for _ in range(rng.randrange(6))]
    lists = {}
    for p, f in edges:
        lists.setdefault(p, set()).add(f)
    expected = []
    for p in lists:
        counts = {}
        for c in (c for f in lists[p] for c in lists.get(f, ()) if c != p and c not in lists[p]):
            counts[c] = counts.get(c, 0) + 1
        best = sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:10]
        expected += [(p, i + 1, c, n) for i, (c, n) in enumerate(best)]
    got = friend_suggestions(spark.createDataFrame(edges, "person string, friend string")).collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_names_are_counted_where_their_person_is(spark):
    """One person lists most names; missing names, repeated edges and an empty graph give nothing more."""
    crowd = [f"c{i:03d}" for i in range(300)]
    edges = [("busy", c) for c in crowd] + [(c, f"{c[:3]}x") for c in crowd] + [("fan", "busy")] * 2
    edges += [(None, "busy"), ("busy", None), ("fan", None)]
    links = spark.createDataFrame(edges, "person string, friend string")
    got = friend_suggestions(links)
    # Of all ways of two links only the best names of a person are moved again.
    assert "hashpartitioning(person, suggestion" not in re.sub(r"#\d+", "", got._jdf.queryExecution().executedPlan().toString())
    found = {(r.person, r.rank): (r.suggestion, r.common) for r in got.collect()}
    assert found == {("busy", i + 1): (f"c{i:02d}x", 10) for i in range(10)} | {("fan", i + 1): (c, 1) for i, c in enumerate(crowd[:10])}
    assert friend_suggestions(links.limit(0)).count() == 0
