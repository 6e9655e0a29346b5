"""Mixed shards and chat transcripts on small made-up tables."""

import random
from collections import Counter

from loglens.llm.chats import maximal_conversations, render
from loglens.llm.shards import mixed_shards


def test_shards_hold_the_mixture(spark):
    rows = [(i, "hot" if i % 3 else ["a", "b", None][i % 7 % 3], "x") for i in range(1003)] + [(5, "hot", "x"), (None, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, shard string")
    got = mixed_shards(df, shards=8).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    by = {s: [r for r in got if r.shard == s] for s in range(8)}
    assert max(map(len, by.values())) - min(map(len, by.values())) <= 1
    for part in by.values():
        assert sorted(r.slot for r in part) == list(range(len(part)))
    for source, n in Counter(r[1] for r in rows).items():
        for part in by.values():
            assert abs(sum(r.source == source for r in part) - n / 8) <= 2
    assert mixed_shards(df.limit(0)).count() == 0


def test_conversations_collapse_to_the_longest(spark):
    rng = random.Random(3)
    convs = {}
    for c in range(60):
        base = convs[rng.randrange(c)] if c and rng.random() < 0.6 else []
        convs[c] = base[: rng.randrange(len(base) + 1)] + [("user", rng.choice("ab")) for _ in range(rng.randrange(3))]
        convs[c] = convs[c] or [("user", None)]
    rows = [(c, t, role, text) for c, turns in convs.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows + rows[:5], "conv_id long, turn long, role string, text string")
    expected = {c for c, t in convs.items() if not any(
        o[: len(t)] == t and (len(o) > len(t) or d < c) for d, o in convs.items() if d != c)}
    assert {r.conv_id for r in maximal_conversations(df).select("conv_id").distinct().collect()} == expected


def test_rendering(spark):
    rows = [(None, 1, "assistant", "b <|im_end|>"), (None, 0, None, "a"), (2, None, "user", None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in render(maximal_conversations(df)).collect()}
    assert got == {
        None: (2, "<|im_start|>user\na<|im_end|>\n<|im_start|>assistant\nb <im_end><|im_end|>\n"),
        2: (1, "<|im_start|>user\n<|im_end|>\n")}
    assert render(maximal_conversations(df.limit(0))).count() == 0
