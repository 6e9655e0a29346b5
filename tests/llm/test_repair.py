"""Repaired conversations against a trial of all edits. All turns are made up for the test."""

import re
import random
from functools import cache

from loglens.llm.repair import repaired_conversations


def plain_repair(turns):
    """(cost, letters, repaired turns) of the best edits, by trying each of them for every turn."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].strip()
        faults.append(2 if not text or turn in seen else int(text[-1] not in ".!?"))
        seen.add(turn)

    ways = []

    def go(i, cost, letters, done, inserts):
        if not "sua".startswith("".join(r[0] for r, _ in done)[:3]) and not re.fullmatch("(s?(ua)*u?)", "".join(r[0] for r, _ in done)):
            return
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in done)):
            ways.append((cost, letters, done))
        if inserts < 2:
            for role in ("user", "assistant"):
                go(i, cost + 2, letters + "I", [*done, (role, "")], inserts + 1)
        if i < len(turns):
            go(i + 1, cost + 3, letters + "D", done, 0)
            if faults[i] < 2:
                if turns[i][0][:1] in ("s", "u", "a"):
                    go(i + 1, cost + faults[i], letters + "K", [*done, turns[i]], 0)
                for role in ("user", "assistant"):
                    go(i + 1, cost + 2 + faults[i], letters + "R", [*done, (role, turns[i][1])], 0)

    go(0, 0, "", [], 0)
    return min(ways, key=lambda w: w[:2])


def test_repairs_match_a_trial_of_all_edits(spark):
    rng = random.Random(2)
    convs = {}
    for c in range(150):
        convs[c] = [(rng.choice([None, 0, 1, 2, 5, 9]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None, ""]),
                     rng.choice(["Yes.", "No!", "a b", " \t", "", None, "ok? ", "x."])) for _ in range(rng.randrange(1, 6))]
    rows = [(c, *turn, "other") for c, turns in convs.items() for turn in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: r for r in repaired_conversations(df).collect()}
    assert set(got) == set(convs)
    for c, turns in convs.items():
        clean = sorted(((-1 if n is None else n), role if role is not None else " ", text if text is not None else " ") for n, role, text in turns)
        cost, letters, done = plain_repair([t[1:] for t in clean])
        r = got[c]
        assert (r.cost, r.audit, [tuple(t) for t in r.repaired]) == (cost, letters, done), clean
        numbers = {n for n, _, _ in clean if n >= 0}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(clean, clean[1:])]
        assert r.illegal == sum(p not in ("su", "ua", "au") for p in pairs)
        assert r.blank == sum(not t.strip() for _, _, t in clean)


def test_long_and_missing_conversations(spark):
    turns = [(None, i, ["user", "assistant"][i % 2], f"Turn {i}.") for i in range(3000) if i != 1501]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    (r,) = repaired_conversations(df).collect()
    assert (r.gaps, r.illegal, r.cost, r.audit.count("I"), len(r.repaired)) == (1, 1, 2, 1, 3000)
    assert repaired_conversations(df.limit(0)).count() == 0
