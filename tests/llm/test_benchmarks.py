"""Leaked benchmark items against comparing every window with every item. All texts are made up."""

import random
import re
from collections import Counter

from loglens.llm.benchmarks import Items, benchmark_leaks, leaks
from loglens.llm.hashing import Words


def _words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").lower())


def _shingles(words):
    return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def _expected(texts, items):
    for d, text in texts:
        words = _words(text)
        for i, item in items:
            want = _shingles(_words(item))
            size, best = len(_words(item)), 0
            for p in range(len(words) - size + 1) if want else []:
                have = _shingles(words[p : p + size])
                best = max(best, (have & want).total() / (have | want).total())
            if best >= 0.8:
                yield d, i, round(best, 9)


def test_leaks_match_all_windows(spark):
    rng = random.Random(6)
    vocabulary = [f"w{i}" for i in range(200)]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(12, 50)))) for i in range(20)]
    items += [(50, None), (51, "too short"), (52, items[0][1])]
    texts = [(0, None), (1, ""), (2, "x" * 5000), (3, items[3][1].upper().replace(" ", ", "))]
    for d in range(4, 90):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(80))]
        if rng.random() < 0.7:
            leak = rng.choice(items[:20])[1].split()
            for _ in range(rng.randrange(3)):
                leak[rng.choice([0, 1, -1, rng.randrange(len(leak))])] = "changed"
            at = rng.randrange(len(words) + 1)
            words[at:at] = leak
        texts.append((d, " ".join(words)))
    df = spark.createDataFrame([(*t, 0) for t in texts], "doc_id long, text string, item_id int").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = [(r.id, r.item_id, round(r.similarity, 9)) for r in benchmark_leaks(df, benchmark).collect()]
    assert sorted(got) == sorted(_expected(texts, items)) and len(got) > 40
    assert benchmark_leaks(df.limit(0), benchmark).count() == benchmark_leaks(df, benchmark.limit(0)).count() == 0


def test_leaks_with_distant_fingerprints():
    """Similarity is exactly 0.8 in each pair, but more than 19 bits of the fingerprints differ."""
    pairs = []
    for start in (1324, 2465):
        item = [f"w{start + i}" for i in range(49)]
        pairs.append((item, [*item[:24], "changed", *item[25:]]))
    shared = [f"w{45 + i}" for i in range(100)]
    pairs.append((shared + ["again"] * 12, shared + ["other"] * 12))
    for item, text in pairs:
        found = list(leaks(Words([" ".join(text).encode()]).ids, Items([1], [" ".join(item).encode()]), 80))
        assert found == [(0, 0, 0.8)]
