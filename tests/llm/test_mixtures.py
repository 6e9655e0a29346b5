"""Mixtures of sources on small made-up tables."""

import pytest

from loglens.llm.mixtures import mixture_copies, source_targets, taken_rows


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Shares by weight; what exceeds a source's limit is shared again, until none is above."""
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, target, capped = sum(sizes.values()), {}, set()
    while True:
        free = [s for s in order if s not in capped]
        rest = total - sum(most * sizes[s] for s in capped)
        target = {s: most * sizes[s] if s in capped else rest * weight[s] / sum(weight[f] for f in free) for s in order}
        above = {s for s in free if target[s] > most * sizes[s]}
        if not above:
            return target
        capped |= above


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 4000, "Z": 300, None: 700, "é": 0},
    {"a": 1, "b": 2, "c": 3, "d": 1000, "e": 5},
    {"only": 7}, {None: 0}, {"a": 5, "b": 5},
])
def test_targets_share_all_words(spark, sizes):
    df = spark.createDataFrame([(s, n) for s, n in sizes.items()] + [(next(iter(sizes)), None)], "source string, size long")
    got = {r.source: r.target for r in source_targets(df).collect()}
    assert got == pytest.approx(plain_targets(sizes))


def test_documents_are_taken_near_the_target_and_alike_in_reruns(spark):
    rows = [(i, "hot" if i % 3 == 0 else "abcdefgh"[i % 8], 1 + i % 50, "x") for i in range(6000)] + [(None, None, 40, None), (7001, "a", None, "")]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, copies string")
    got = mixture_copies(df).collect()
    assert sorted(map(str, (tuple(r.row) for r in got))) == sorted(map(str, rows))
    assert max(r.copies for r in got) <= 3
    by_source = {}
    for r in got:
        part = by_source.setdefault(r.row.source, [r.target, 0, 0])
        part[1] += r.copies * (r.row["size"] or 0)
        part[2] += r.row["size"] or 0
    for source, (target, taken, size) in by_source.items():
        assert abs(taken - target) <= 0.1 * size + 50, source
    again = mixture_copies(df.repartition(7)).collect()
    assert {str(r.row): r.copies for r in again} == {str(r.row): r.copies for r in got}
    mixed = taken_rows(mixture_copies(df))
    assert mixed.columns == df.columns
    assert mixed.count() == sum(r.copies for r in got)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixture_copies(df).count() == 0


def test_every_document_is_listed_with_what_the_mixture_takes(spark):
    import os
    from loglens.llm.mixtures import mixed_documents
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r for r in spark.read.parquet(base + "/documents.parquet").collect()}
    got = mixed_documents(spark, base).collect()
    words = {i: len((r.text or "").encode().split()) for i, r in texts.items()}
    assert {r.doc_id: r["size"] for r in got} == words
    targets = plain_targets({s: sum(words[i] for i, r in texts.items() if r.source == s) for s in {r.source for r in texts.values()}})
    assert all(r.target == pytest.approx(targets[r.source]) and r.taken % max(r["size"], 1) == 0 and r.taken <= 3 * r["size"] for r in got)
