"""Periodic runs against a search of every period and place. All texts are made up."""

import random
import time
from fractions import Fraction

from pyspark.sql import functions as F

from loglens.llm.periodic import _text_runs, periodic_runs, strongest_run


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                stretch = words[start:i]
                smaller = any(all(stretch[k] == stretch[k - p] for k in range(p, len(stretch))) for p in range(1, q))
                if len(stretch) >= max(6, 4 * q) and not smaller:
                    found.append((start, len(stretch), q))
                start = i - q + 1
    return sorted(found)


def plain_collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, n, q in runs))


def texts(rng):
    for n in range(400):
        words = [rng.choice("ab" if n % 2 else "abcdefgh") for _ in range(rng.randrange(40))]
        for _ in range(rng.randrange(3)):
            at, part = rng.randrange(len(words) + 1), [rng.choice("abcé") for _ in range(rng.randrange(1, 6))]
            words[at:at] = (part * 9)[: rng.randrange(len(part) * 8)]
        yield " ".join(words)
    # Rotated and nested repeats, where several periods meet in one place.
    yield " ".join("aab" * 9 + "aaaaaaa" + "aab" * 5)
    yield " ".join("abababac" * 5)
    first, second = "a", "ab"
    for _ in range(9):
        first, second = second, second + first
    yield " ".join(second)


def test_runs_match_a_plain_search(spark):
    rows = list(enumerate(texts(random.Random(5))))
    rows += [(1000, None), (1001, ""), (1002, " \t\n"), (1003, "a\ta\na  a a a"), (1003, "a\ta\na  a a a"), (None, "x " * 3000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit(1))
    got = periodic_runs(df, keep=("doc_id", "text", "runs")).withColumn("best", strongest_run()).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (r.row.text or "").split()
        runs = [tuple(x) for x in r.runs]
        expected = plain_runs(words) if len(words) < 3000 else [(0, 3000, 1)]
        assert runs == expected, r.row.text
        assert r.collapsed == plain_collapsed(words, runs)
        if runs:
            assert tuple(r.best) == max(runs, key=lambda x: (Fraction(x[1], x[2]), -x[0], -x[2]))
        else:
            assert r.best is None
    assert periodic_runs(df.limit(0)).count() == 0


def seconds(text):
    start = time.perf_counter()
    _text_runs([text])
    return time.perf_counter() - start


def test_time_grows_in_step_with_very_long_texts():
    """Equal words, many equal stretches, and random words of two kinds."""
    rng = random.Random(1)
    for make in (lambda n: b"a " * n, lambda n: (b"a " * 200 + b"b ") * (n // 200), lambda n: b" ".join(rng.choices([b"a", b"b"], k=n))):
        small, large = seconds(make(30_000)), seconds(make(240_000))
        assert large < 24 * small + 1
