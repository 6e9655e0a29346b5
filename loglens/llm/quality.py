"""Quality rules for documents, with repetition measured on a suffix array of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm.hashing import Words, code_points, join_ids, slices
from loglens.sources.tables import read_table

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, longest_repeat long"
SYMBOLS = b"#*$%&|<>"


def suffix_order(ids: np.ndarray, text: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes of all texts, ordered within each text, and the ranks after each doubling.

    Two suffixes share a rank of level ``k`` if and only if they belong to one text and agree in
    their first ``2 ** k`` words. Only suffixes that are not yet alone in their rank are sorted on.
    """
    key = join_ids(text.astype(np.uint64), ids)
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.empty(len(ids), np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))
    levels, step = [rank], 1
    while True:
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order, levels
        at = order[tied]
        later = np.where(at + step < end[at], rank[np.minimum(at + step, len(ids) - 1)], -1)
        by = np.lexsort((later, rank[at]))
        at, later = at[by], later[by]
        order[tied] = at
        split = np.append(True, (rank[at][1:] != rank[at][:-1]) | (later[1:] != later[:-1]))
        rank = rank.copy()
        rank[at] = tied[np.maximum.accumulate(np.where(split, np.arange(len(at)), 0))]
        new[tied] = split
        levels.append(rank)
        step *= 2


def repeat_lengths(ids: np.ndarray, text: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For every word, the longest run of words starting there that starts elsewhere in its text too."""
    longest = np.zeros(len(ids), np.int64)
    if not len(ids):
        return longest
    order, levels = suffix_order(ids, text, end)
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]])
    a, b = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) + common < end[a]
        x, y = (np.minimum(p + common, len(ids) - 1) for p in (a, b))
        common += (inside & (levels[k][x] == levels[k][y])).astype(np.int64) << k
    np.maximum.at(longest, a, common)
    np.maximum.at(longest, b, common)
    return longest


def _measure(min_repeat: int):
    blank, symbol = b" \t\n\x0b\x0c\r", np.isin(np.arange(256), list(SYMBOLS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch, "_text"):
                words = Words(texts)
                raw = np.frombuffer(words.data, np.uint8)
                first, counts = words.first, np.diff(words.first)
                text = np.repeat(np.arange(len(texts)), counts)
                lengths = repeat_lengths(words.ids, text, np.repeat(first[1:], counts))
                change = np.zeros(len(text) + 1, np.int64)
                at = np.flatnonzero(lengths >= min_repeat)
                np.add.at(change, at, 1)
                np.add.at(change, at + lengths[at], -1)
                repeated = np.bincount(text, np.cumsum(change[:-1]) > 0, len(texts))
                longest = np.zeros(len(texts), np.int64)
                np.maximum.at(longest, text, lengths)
                space = (raw == 32) | ((raw >= 9) & (raw <= 13))
                total = lambda marks: np.add.reduceat(marks, words.text_start[:-1], dtype=np.int64)
                lines = [[x for x in t.split(b"\n") if x.strip(blank)] for t in texts]
                columns = [counts, total(code_points(raw) & ~space), total(symbol[raw]),
                           np.array([len(x) - len(set(x)) for x in lines]), repeated, longest]
                keep = [c for c in part.schema.names if c != "_text"]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in keep], *[pa.array(c.astype(np.int64)) for c in columns]],
                    names=[*keep, *[m.split()[0] for m in MEASURES.split(", ")]])

    return run


def quality_measures(df: DataFrame, text_col: str = "text", max_repeated: int = 20, max_repeat: int = 100) -> DataFrame:
    """``(row, <measures>, base_failed, kept)`` for every row; ``row`` is a struct of all its columns.

    Words are runs of characters other than ASCII white space. A text fails with fewer than ten
    words, or when more than ``max_repeated`` percent of its words lie in passages of five or more words
    that occur twice in it. Of the rest, a text is dropped when a single repeat is longer than
    ``max_repeat`` words.

    Null and empty texts have no words and fail. Repeated rows are judged alike. An empty table
    gives an empty result. No column name clashes with the measures, since the input row stays
    packed in ``row``.
    """
    packed = df.select(F.struct("*").alias("row"), F.col(text_col).alias("_text"))
    schema = StructType([packed.schema["row"], *StructType.fromDDL(MEASURES)])
    measured = packed.mapInArrow(_measure(5), schema)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("longest_repeat") <= max_repeat))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size, symbol, line and repetition measures of every document, and whether it is kept."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return quality_measures(docs).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat")
