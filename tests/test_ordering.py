"""Distributed global positions and per-group rankings."""

import random

import pytest
from pyspark.sql import functions as F

from loglens.operators.ordering import first_by, top_k, top_n_per_group, with_position


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_with_position_matches_sorted_order(spark, parts):
    rng = random.Random(parts)
    rows = [(i, rng.randrange(20), rng.choice(["a", "b", "é", "Z"])) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, x long, s string")
    got = [(r.pos, r.id) for r in with_position(df, [F.col("x").desc(), "s", "id"], num_partitions=parts).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[2].encode(), r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_top_k_and_groups(spark):
    df = spark.createDataFrame([(g, v) for g in "ab" for v in range(5)], "g string, v long")
    assert [r.v for r in top_k(df, [F.col("v").desc(), "g"], 3).orderBy("pos").collect()] == [4, 4, 3]
    top = top_n_per_group(df, ["g"], [F.col("v").desc()], 2, "rank").collect()
    assert sorted((r.g, r.rank, r.v) for r in top) == [("a", 1, 4), ("a", 2, 3), ("b", 1, 4), ("b", 2, 3)]
    best = first_by(df, ["g"], [-F.col("v")], ["v"]).collect()
    assert sorted((r.g, r.v) for r in best) == [("a", 4), ("b", 4)]


def test_group_positions_match_python(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b"]), i, rng.randrange(50)) for i in range(400)]
    df = spark.createDataFrame(rows, "g string, id long, x long")
    from loglens.operators.ordering import with_group_position
    got = {(r.g, r.id): r.pos for r in with_group_position(df, ["g"], ["x", "id"], "pos").collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))):
            expected[(g, r[1])] = i
    assert got == expected


def test_positions_are_exact_when_range_bounds_are_sampled(spark, workdir):
    key = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(key, "1")
    try:
        df = spark.range(120_000).select(F.xxhash64("id").alias("k"), F.concat(F.lit("row "), "id").alias("payload"))
        with_position(df, ["k"]).write.parquet(f"{workdir}/out")
    finally:
        spark.conf.unset(key)
    rows = spark.read.parquet(f"{workdir}/out").orderBy("k").select("pos", "k").collect()
    assert [r.pos for r in rows] == list(range(1, 120_001))


@pytest.mark.parametrize("parts", [1, 4])
def test_two_level_concat_and_collect(spark, parts):
    from loglens.operators.ordering import ordered_concat, sorted_collect
    rng = random.Random(parts)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b"]), rng.randrange(30), rng.choice(["x", "y", "zz", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, t long, v string")
    got = {r.k: r.s for r in ordered_concat(df, "k", "v", ["t", "v"], "s", parts).collect()}
    expected = {}
    for k in {r[0] for r in rows}:
        vals = sorted((t, v) for kk, t, v in rows if kk == k and v is not None)
        if vals:
            expected[k] = "".join(v for _, v in vals)
    assert got == expected
    coll = {r.k: (list(r.vs), r.n) for r in sorted_collect(df.filter("v IS NOT NULL"), "k", "v", "vs", "n", parts).collect()}
    assert coll == {k: (sorted(v for kk, _, v in rows if kk == k and v is not None),
                        sum(1 for kk, _, v in rows if kk == k and v is not None)) for k in expected}
