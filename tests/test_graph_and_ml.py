"""PageRank and logistic regression against direct Python computations."""

import math

import numpy as np
from pyspark.sql import functions as F

from loglens.operators import graph, ml


def test_parse_and_invert(spark):
    lines = spark.createDataFrame([("A:B,C,B",), ("B:",), ("C:A",), ("nocolon",), ("A:,D",)], "line string")
    edges = sorted((r.person, r.friend) for r in graph.parse_adjacency(lines).collect())
    assert edges == [("A", "B"), ("A", "B"), ("A", "C"), ("A", "D"), ("C", "A")]
    inv = {r.friend: (list(r.persons), r.n) for r in graph.invert_friends(graph.parse_adjacency(lines)).collect()}
    assert inv["B"] == (["A", "A"], 2) and inv["A"] == (["C"], 1)


def _pagerank_model(edges, rounds):
    links = sorted(set(edges))
    out = {}
    for s, _ in links:
        out[s] = out.get(s, 0) + 1
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        recv = {}
        for s, d in links:
            if s in ranks:
                recv[d] = recv.get(d, 0.0) + ranks[s] / out[s]
        ranks = {d: 0.15 + 0.85 * v for d, v in recv.items()}
    return ranks


def test_pagerank_matches_model(spark):
    edges = [("1", "2"), ("1", "3"), ("2", "1"), ("3", "1"), ("3", "4"), ("4", "5"), ("5", "1"), ("1", "2"), ("6", "1")]
    df = spark.createDataFrame(edges, "person string, friend string")
    got = {r.node: r.rank for r in graph.pagerank(df, iterations=12, checkpoint_every=5).collect()}
    expected = _pagerank_model(edges, 12)
    assert set(got) == set(expected)
    assert all(math.isclose(got[k], expected[k], rel_tol=1e-12) for k in expected)


def _train_model(samples, dim, rounds, step):
    w = np.zeros(dim)
    for t in range(1, rounds + 1):
        grad = np.zeros(dim)
        for y, idx in samples:
            p = 1.0 / (1.0 + math.exp(-sum(w[i] for i in idx)))
            for i in idx:
                grad[i] += p - y
        w = w - step / math.sqrt(t) * grad / len(samples)
    return w


def test_logistic_matches_gradient_descent(spark):
    # Made-up training lines: labels, repeated names, names without values, an empty list
    # and lines with labels the trainer must drop.
    lines = ["1\ta:1;b:0.5;a:3", "-1\tb;c:2", "1\t", "-1\tc:1;d", "0\ta:1", "yes\tz:1", "1\td:9;e"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    samples = ml.parse_samples(df)
    dictionary = ml.feature_dictionary(samples)
    assert [(r.feature, r.idx) for r in dictionary.orderBy("idx").collect()] == [
        ("a", 0), ("b", 1), ("c", 2), ("d", 3), ("e", 4), ("z", 5)]
    encoded = ml.encode_samples(samples, dictionary)
    enc = sorted((r.label, tuple(r.indices)) for r in encoded.collect())
    assert enc == sorted([(1.0, (0, 1)), (0.0, (1, 2)), (1.0, ()), (0.0, (2, 3)), (1.0, (3, 4))])
    weights = {r.idx: r.weight for r in ml.train_logistic(encoded, dictionary, iterations=10, step=0.1).collect()}
    expected = _train_model([(y, list(i)) for y, i in enc], 6, 10, 0.1)
    assert set(weights) == set(range(6))
    assert all(math.isclose(weights[i], expected[i], rel_tol=1e-9, abs_tol=1e-12) for i in range(6))
    named = {r.feature: r.weight for r in ml.feature_weights(ml.train_logistic(encoded, dictionary), dictionary).collect()}
    assert named["z"] == 0.0


def test_sampled_training_is_repeatable(spark):
    lines = [f"{1 if i % 3 else -1}\tf{i % 7};g{i % 5}" for i in range(300)]
    samples = ml.parse_samples(spark.createDataFrame([(x,) for x in lines], "line string"))
    dictionary = ml.feature_dictionary(samples)
    encoded = ml.encode_samples(samples, dictionary).checkpoint(eager=True)
    a = {r.idx: r.weight for r in ml.train_logistic(encoded, dictionary, fraction=0.1, seed=3).collect()}
    b = {r.idx: r.weight for r in ml.train_logistic(encoded, dictionary, fraction=0.1, seed=3).collect()}
    c = {r.idx: r.weight for r in ml.train_logistic(encoded, dictionary, fraction=0.1, seed=4).collect()}
    assert a == b and a != c
    assert encoded.select(F.count("*")).first()[0] == 300


def test_sampled_round_without_samples_keeps_weights(spark):
    lines = ["1\ta", "-1\tb"]
    samples = ml.parse_samples(spark.createDataFrame([(x,) for x in lines], "line string"))
    dictionary = ml.feature_dictionary(samples)
    encoded = ml.encode_samples(samples, dictionary)
    weights = ml.train_logistic(encoded, dictionary, iterations=3, fraction=0.000001, seed=1).collect()
    assert sorted((r.idx, r.weight) for r in weights) == [(0, 0.0), (1, 0.0)]


def test_trained_weights_predict_held_out_samples(spark):
    import random
    rng = random.Random(11)

    def line(i):
        # Generated samples: 'good' or 'bad' decides the label, noise features do not.
        y = i % 2
        names = ["good" if y else "bad"] + [f"noise{rng.randrange(20)}" for _ in range(3)]
        return f"{1 if y else -1}\t" + ";".join(f"{n}:1" for n in names)

    train = [line(i) for i in range(400)]
    held = [line(i) for i in range(400, 600)]
    samples = ml.parse_samples(spark.createDataFrame([(x,) for x in train + held], "line string"))
    dictionary = ml.feature_dictionary(samples).checkpoint(eager=True)
    train_enc = ml.encode_samples(ml.parse_samples(spark.createDataFrame([(x,) for x in train], "line string")), dictionary)
    for fraction in (1.0, 0.1):
        w = {r.idx: r.weight for r in ml.train_logistic(train_enc, dictionary, fraction=fraction, seed=5).collect()}
        names = {r.feature: r.idx for r in dictionary.collect()}
        correct = 0
        for x in held:
            label, feats = x.split("\t")
            margin = sum(w[names[f.split(":")[0]]] for f in feats.split(";"))
            correct += (margin > 0) == (label == "1")
        assert correct / len(held) > 0.95
