"""Tokenising and line-parsing rules on small made-up lines."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loglens.functions.text import BOM, second_token, space_tokens, split_fields
from loglens.operators import words


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_space_tokens_follow_java_split(spark):
    cases = {
        "": [""],
        "   ": [],
        "a b": ["a", "b"],
        "a  b  ": ["a", "", "b"],
        "  lead": ["", "", "lead"],
        "tab\tinside word": ["tab\tinside", "word"],
        "Data data DATA": ["Data", "data", "DATA"],
    }
    for line, expected in cases.items():
        assert _one(spark, space_tokens, line) == expected, line


def test_split_fields_drops_only_trailing_empties(spark):
    assert _one(spark, lambda c: split_fields(c, "\t"), "a\t\tb\t\t") == ["a", "", "b"]
    assert _one(spark, lambda c: split_fields(c, "|"), "x|y||") == ["x", "y"]
    assert _one(spark, lambda c: split_fields(c, "::"), "x::y::") == ["x", "y"]


def test_second_token(spark):
    assert _one(spark, second_token, "17 alice") == "alice"
    assert _one(spark, second_token, "17") is None
    assert _one(spark, second_token, "17 bob extra  ") == "bob"


def test_word_count_and_positions(spark):
    df = spark.createDataFrame([(1, "b a  b"), (2, ""), (3, "   ")], "line_id long, line string")
    exploded = sorted((r.line_id, r.pos, r.word) for r in words.explode_words(df).collect())
    assert exploded == [(1, 0, "b"), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, "")]
    counts = {r.word: r.n for r in words.word_count(df).collect()}
    assert counts == {"b": 2, "a": 1, "": 2}
    ranked = [(r.pos, r.word, r.n) for r in words.words_by_frequency(df).orderBy("pos").collect()]
    assert ranked == [(1, "", 2), (2, "b", 2), (3, "a", 1)]


def _tokens_model(line):
    if line == "":
        return [""]
    stripped = line.rstrip(" ")
    return [] if stripped == "" else stripped.split(" ")


def _usage_model(line):
    if line.startswith(BOM):
        line = line[1:]
    fields = line.split("\t")
    while fields and fields[-1] == "":
        fields.pop()
    if line == "":
        fields = [""]
    if len(fields) < 5:
        return None
    up, down = fields[-3], fields[-2]
    ok = all(x and all(c in "0123456789" for c in x) and int(x) < 2**63 for x in (up, down))
    return (fields[1], int(up), int(down)) if ok else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=[" ", "a", "\t", "é", "1"], max_size=12), min_size=1, max_size=20))
def test_tokens_match_python_model(spark, lines):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "line_id long, line string")
    got = {}
    for r in words.explode_words(df).collect():
        got.setdefault(r.line_id, {})[r.pos] = r.word
    got_lists = {k: [v[i] for i in range(len(v))] for k, v in got.items()}
    expected = {i: _tokens_model(x) for i, x in enumerate(lines) if _tokens_model(x)}
    assert got_lists == expected
