"""Token ids against the tiktoken library, quality measures against counting windows. All texts are made up."""

import base64
import random
import re

import numpy as np
import tiktoken

from loglens.llm.quality import quality_measures
from loglens.llm.tokens import PATTERN, decode_ids, encode_texts, read_ranks

TEXTS = [None, "", " ", "  \n\n  x", "don't we'll  stop\t\tnow\r\n", "Größe  12345 ½ ² №5 一二", "a b  c\x1cd\x85e", "<|endoftext|>!!! ...",
         "x" * 3000, " " * 500 + "end", "naïve 👩‍👩‍👧 é", "thereuponwhereas" * 5, "'s 'S 'll"]


def test_tokens_match_the_library(spark):
    rng = random.Random(1)
    # Words of many parts: repeated at odd distances, without any order, or both.
    long = ["abc" * 3000, "ha" * 30_001, "=-" * 777 + "=" * 1001, "".join(rng.choice("aab") for _ in range(5000)), " " * 5000 + "end"]
    long += ["xyz" * 999 + "".join(rng.choice(["the", "upon", "naïve", "一二", "q"]) for _ in range(2000)) + "xyz" * 999]
    texts = TEXTS + long + ["".join(rng.choice("ab é\n '.19ßthe ") for _ in range(rng.randrange(200))) for _ in range(100)]
    ranks = read_ranks()
    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=vocabulary, special_tokens={})
    df = spark.createDataFrame(list(enumerate(texts)), "ids long, text string")
    encoded = encode_texts(df, ranks)
    for r in encoded.collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.row.text or ""), r.row.text
    assert all(bytes(r.decoded).decode() == (r.row.row.text or "") for r in decode_ids(encoded, ranks).collect())
    assert decode_ids(encode_texts(df.limit(0), ranks), ranks).count() == 0


def _expected(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    again = {q for i, w in enumerate(windows) if windows.count(w) > 1 for q in range(i, i + 5)}
    longest = max((n for n in range(1, len(words)) if len({tuple(words[i : i + n]) for i in range(len(words) - n + 1)}) < len(words) - n + 1), default=0)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again), longest)


def test_quality_measures(spark):
    rng = random.Random(2)
    texts = TEXTS + ["ha " * 30, "one line here\n" * 4] + [
        " ".join(rng.choice("abcdefgh") * rng.randrange(1, 3) for _ in range(rng.randrange(80))) + rng.choice(["\n", "#"]) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(2)
    got = {r.row.doc_id: r for r in quality_measures(df, max_repeat=6).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        r, want = got[i], _expected(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.longest_repeat) == want, t
        failed = want[0] < 10 or 100 * want[4] > 20 * want[0]
        assert (r.base_failed, r.kept) == (failed, not failed and want[5] <= 6)
    assert quality_measures(df.limit(0)).count() == 0
