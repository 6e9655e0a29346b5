"""Repeated passages against comparing every window with every other. All texts are made up."""

import hashlib
import random
import re

import pytest

from loglens.llm.substrings import drop_repeated_passages
from loglens.llm.suffixes import drop_repeated_bytes

WORD = re.compile("[^\x20\x09-\x0d]+")


def _texts(seed, count=60):
    rng = random.Random(seed)
    words = [rng.choice("abcdeéß") * rng.randrange(1, 4) + str(i) for i in range(300)]
    passages = [[rng.choice(words) for _ in range(rng.randrange(5, 40))] for _ in range(4)]
    texts = [None, "", " \n ", "ha " * 200, "ha " * 90 + "end", "ab" * 150, "x" * 400, "x" * 99, "a b " * 40]
    for _ in range(count):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            parts += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randrange(30))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts))
    return texts + texts[-3:]


def _expected_words(rows, width):
    count, parsed = {}, [WORD.findall(t or "") for _, t in rows]
    for w in parsed:
        for p in range(len(w) - width + 1):
            key = tuple(w[p : p + width])
            count[key] = count.get(key, 0) + 1
    for (i, _), w in zip(rows, parsed):
        gone = {q for p in range(len(w) - width + 1) if count[tuple(w[p : p + width])] > 1 for q in range(p, p + width)}
        yield i, " ".join(x for q, x in enumerate(w) if q not in gone), len(w), len(gone)


def _expected_bytes(rows, width):
    seen = set()
    for i, t in sorted(rows, key=lambda r: r[0]):
        data, gone = (t or "").encode(), set()
        for p in range(len(data) - width + 1):
            piece = data[p : p + width]
            gone.update(range(p, p + width)) if piece in seen else seen.add(piece)
        yield i, bytes(b for q, b in enumerate(data) if q not in gone), len(data), len(gone), sum(q - 1 not in gone for q in gone)


@pytest.mark.parametrize("width", [3, 8, 20, 35])
def test_passages(spark, width):
    rows = list(enumerate(_texts(width)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.row.doc_id, r.kept_text, r.n_words, r.n_removed) for r in drop_repeated_passages(df, width=width).collect())
    assert got == sorted(_expected_words(rows, width))


@pytest.mark.parametrize("width", [5, 16, 100])
def test_bytes(spark, width):
    rows = list(enumerate(_texts(width)))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((r.row.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in drop_repeated_bytes(df, width=width).collect())
    assert got == sorted(_expected_bytes(rows, width))


def test_odd_tables(spark):
    text = " ".join(hashlib.sha1(str(i).encode()).hexdigest() for i in range(60))
    rows = [(None, text, 1, "a"), (None, text, 1, "a"), (7, text, 2, None), (7, None, None, None), (8, "short text", 3, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string, row long, spans string")
    words = drop_repeated_passages(df, width=20)
    assert sorted((str(r.row.doc_id), r.n_words, r.n_removed) for r in words.collect()) == [
        ("7", 0, 0), ("7", 60, 60), ("8", 2, 0), ("None", 60, 60), ("None", 60, 60)]
    kept = drop_repeated_bytes(df)
    assert sorted((str(r.row.doc_id), r.n_bytes, r.n_removed) for r in kept.collect()) == [
        ("7", 0, 0), ("7", len(text), len(text)), ("8", 10, 0), ("None", len(text), 0), ("None", len(text), 0)]
    assert drop_repeated_passages(df.limit(0)).count() == drop_repeated_bytes(df.limit(0)).count() == 0
