"""The scoring and evaluation jobs against a plain Python model over the same lines."""

import math
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from loglens.operators import ml
from loglens.plans import training
from tests import oracle


def parsed(line):
    label, _, features = line.partition("\t")
    return {"-1": 0.0, "1": 1.0}.get(label), {f.split(":", 1)[0] for f in features.split(";")} - {""}


def sigmoid(names, weights):
    return 1 / (1 + math.exp(-sum(weights.get(n, 0.0) for n in names)))


def trained(samples):
    weights = {}
    for t in range(1, 11):
        slope = Counter()
        for y, names in samples:
            error = sigmoid(names, weights) - y
            for n in names:
                slope[n] += error
        weights = {n: weights.get(n, 0.0) - 0.1 / math.sqrt(t) * slope[n] / len(samples) for n in {*weights, *slope}}
    return weights


@pytest.fixture(params=["sf0.001", "odd"])
def base(request):
    return oracle.data_dir(request.param)


def lines_of(base):
    return pq.read_table(os.path.join(base, "train_samples.parquet")).column("line").to_pylist()


def test_every_line_is_scored(spark, base, workdir):
    lines = lines_of(base)
    weights = trained([s for s in map(parsed, lines) if s[0] is not None])
    got = training.score_samples(spark, base, output=workdir + "/scored").collect()
    assert Counter(r.line for r in got) == Counter(lines)
    for r in got:
        label, names = parsed(r.line)
        assert r.label == label and math.isclose(r.score, sigmoid(names, weights), abs_tol=1e-9)
    back = spark.read.parquet(workdir + "/scored")
    assert Counter(r.line for r in back.collect()) == Counter(lines)


def test_evaluation_never_sees_held_out_samples(spark, base):
    samples = [x for x in lines_of(base) if parsed(x)[0] is not None]
    held = [x for x in samples if zlib.crc32(x.encode()) % 5 == 0]
    rest = [x for x in samples if zlib.crc32(x.encode()) % 5]
    weights = trained([parsed(x) for x in rest])
    scores = {y: [round(sigmoid(parsed(x)[1], weights), 9) for x in held if parsed(x)[0] == y] for y in (0.0, 1.0)}
    won = sum((a > b) + (a == b) / 2 for a in scores[1.0] for b in scores[0.0])
    (got,) = training.click_model_evaluation(spark, base).collect()
    assert (got.trained, got.held_out) == (len(rest), len(held))
    assert got.auc == pytest.approx(won / (len(scores[1.0]) * len(scores[0.0])), abs=1e-6)


def test_quality_of_one_label_is_unknown(spark):
    df = spark.createDataFrame([(1.0, 0.5), (1.0, 0.7)], "label double, score double")
    assert ml.ranking_quality(df).first().auc is None
    assert ml.ranking_quality(df.limit(0)).first().auc is None
