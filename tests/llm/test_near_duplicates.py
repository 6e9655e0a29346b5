"""Groups of similar texts against comparing all pairs. All texts are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loglens.llm import near_duplicates as module
from loglens.llm.components import components
from loglens.llm.near_duplicates import least_matches, near_duplicates, one_of_each_group


def _shingles(text, size):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_all_pairs(spark, size):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [None, "", " ", "one", "One", "two words", "x" * 5000]
    for _ in range(6):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(60, 200))]
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(8 if size == 2 else 3)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    sets = [_shingles(t, size) for t in texts]
    root = list(range(len(texts)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int").repartition(3)
    got = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates(df, size=size).collect()}
    assert got == {i: (len(sets[i]), find(i)) for i in range(len(texts))}


def test_odd_ids(spark):
    df = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, None), (4, "d e f"), (9, "d E f")], "doc_id long, text string")
    got = sorted((str(r.id), r.n_shingles, r.component_id) for r in near_duplicates(df, size=2).collect())
    assert got == [("4", 0, 4), ("4", 2, 4), ("4", 2, 4), ("9", 2, 4), ("None", 2, 4)]
    assert near_duplicates(df.limit(0)).count() == 0
    rows = df.union(df.limit(3))
    assert sorted(map(str, one_of_each_group(rows, size=2).collect())) == [
        "Row(doc_id=4, text='a b c')", "Row(doc_id=4, text='d e f')", "Row(doc_id=4, text=None)", "Row(doc_id=4, text=None)"]


def test_texts_are_gathered_once_and_bands_counted_without_nodes(spark, monkeypatch):
    """Made-up near copies that need every step, beside null, empty and repeated texts."""
    rng = random.Random(3)
    base = [f"w{rng.randrange(300)}" for _ in range(120)]
    texts = [None, "", "alone", "alone"]
    for changes in [0, 0, 2, 5, 7, 8, 9, 10] * 4:
        copy = list(base)
        for _ in range(changes):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(300)}"
        texts.append(" ".join(copy))
    kept, write = [], module.stored
    monkeypatch.setattr(module, "stored", lambda df, name: kept.append(df.columns) or write(df, name))
    df = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    groups = near_duplicates(df, size=2)
    assert groups.count() == len(texts)
    assert groups.filter("n_shingles = 0 AND root IS NULL").count() == 2
    assert sum("text" in columns for columns in kept) == 1
    assert next(columns for columns in kept if "band" in columns) == ["band", "nodes"]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 200), (7, 7)]
    df = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.root for r in components(df).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_pruning_bound():
    assert least_matches(50, 80) < 40 < least_matches(350, 80) < 280


def test_large_group_with_texts_just_under_the_threshold(spark):
    """Two thousand made-up near copies, many of them close to the threshold, against all pairs."""
    rng = random.Random(11)
    vocabulary = [f"w{i}" for i in range(300)]
    base = [rng.choice(vocabulary) for _ in range(120)]
    texts = []
    for _ in range(2000):
        copy = list(base)
        for _ in range(rng.choice([0, 1, 3, 6, 7, 8, 9, 10])):
            at = rng.randrange(len(copy))
            copy[at : at + 1] = rng.choice([[], [rng.choice(vocabulary)], [copy[at], rng.choice(vocabulary)]])
        texts.append(" ".join(copy))
    sets = [_shingles(t, 2) for t in texts]
    column = {s: i for i, s in enumerate(sorted(set().union(*sets)))}
    has = np.zeros((len(sets), len(column)), np.float32)
    for i, s in enumerate(sets):
        has[i, [column[x] for x in s]] = 1
    common, sizes = has @ has.T, has.sum(axis=1)
    linked = 100 * common >= 80 * (sizes[:, None] + sizes - common)
    lowest = np.arange(len(sets))
    while True:
        lower = np.where(linked, lowest, len(sets)).min(axis=1)
        if (lower == lowest).all():
            break
        lowest = lower
    assert 100 < len(set(lowest)) < 1900
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    assert {r.id: r.component_id for r in near_duplicates(df, size=2).collect()} == dict(enumerate(lowest.tolist()))
