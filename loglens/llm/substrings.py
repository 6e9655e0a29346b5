"""Removal of word passages that occur more than once, found by recompression."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm.hashing import Words, join_ids, least_positions, mix, refine, slices, window_ids
from loglens.llm.repeats import Units, covered, with_spans
from loglens.sources.tables import read_table

ROUNDS = 2
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def recompress(ids: np.ndarray, rounds: int) -> tuple[np.ndarray, ...]:
    """Replaces runs and pairs by new symbols, ``rounds`` times.

    In each round a run of one symbol becomes a symbol, and so does a symbol of the left half
    followed by one of the right half; a digest of the symbol says which half it is in. New symbols
    are named by a digest of what they replace, so all tasks give equal pieces equal names.

    Returns each symbol's name, first word, and the range of words that decided it: any other place
    that holds the same range of words has the same symbol there.
    """
    name, start = ids, np.arange(len(ids))
    low, high = start, start + 1
    for r in range(rounds):
        if not len(name):
            break
        run = np.flatnonzero(np.append(True, name[1:] != name[:-1]))
        length = np.diff(np.append(run, len(name)))
        left = (mix(name[run] ^ np.uint64(r + 1)) & np.uint64(1)).astype(bool)
        named = np.where(length > 1, join_ids(name[run], length.astype(np.uint64)), name[run])
        lead = np.flatnonzero(np.append(True, ~(left[:-1] & ~left[1:])))
        paired = lead[np.diff(np.append(lead, len(run))) == 2]
        named[paired] = join_ids(named[paired], named[np.minimum(paired + 1, len(run) - 1)])
        begin = run[lead]
        after = np.append(begin[1:], len(name))
        low = np.append(-1, low)[begin]
        high = np.append(high, len(ids) + 1)[after]
        name, start = named[lead], start[begin]
    return name, start, low, high


def word_pieces(texts: list[bytes], width: int) -> Units:
    """Words of the texts; a window's piece is its least-named run of three neighbouring symbols."""
    words = Words(texts)
    ids, size = words.ids, len(words.ids)
    covered_words = min(8, 1 << (width.bit_length() - 1))
    wide = refine(ids, 1, covered_words)
    piece = name = np.zeros(0, np.int64)
    if size >= width:
        symbol, start, low, high = recompress(ids, ROUNDS)
        before, after = width // 4, width // 3
        values = np.full(size, _NONE)
        three = join_ids(join_ids(symbol[:-2], symbol[1:-1]), symbol[2:])
        sure = (start[1:-1] - low[:-2] <= before) & (high[2:] - start[1:-1] <= after)
        values[start[1:-1][sure]] = three[sure] >> np.uint64(1)
        piece = least_positions(values[before : size - after + 1], width - before - after + 1) + before
        name = values[piece]
        # A window without such symbols, as inside a long run, stands for itself.
        alone = np.flatnonzero(name == _NONE)
        piece[alone] = alone
        name[alone] = window_ids(wide, covered_words, width, alone)
    return Units(wide, covered_words, words.first[:-1], words.first[1:], piece, name)


def _keep_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fills ``kept_text``, ``n_words`` and ``n_removed`` from the texts and their spans."""
    for batch in batches:
        for part, texts in slices(batch):
            words = Words(texts)
            kept, total, removed = [], [], []
            for i, spans in enumerate(part.column("spans").to_pylist()):
                a, b = words.first[i], words.first[i + 1]
                gone = covered(spans, b - a)
                stay = np.flatnonzero(~gone) + a
                kept.append(b" ".join([words.data[s:e] for s, e in zip(words.start[stay], words.end[stay])]).decode())
                total.append(b - a)
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["row", "kept_text", "n_words", "n_removed"])


def drop_repeated_passages(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 50) -> DataFrame:
    """``(row, kept_text, n_words, n_removed)`` for every row: texts without their repeated passages.

    Words are runs of characters other than ASCII white space. Each word of a window of ``width``
    words that occurs anywhere else, in the same text or another, is removed from every place; the
    remaining words are joined by single spaces. ``row`` is a struct of all columns of the input row.

    Null, empty and blank texts give an empty text and no words. Texts shorter than the window stay.
    Repeated rows repeat each other's passages. An empty table gives an empty result. The input row
    stays packed, so its column names cannot clash.
    """
    found = with_spans(df, id_col, text_col, width, word_pieces, keep_first=False)
    schema = StructType([found.schema["row"], *StructType.fromDDL("kept_text string, n_words long, n_removed long")])
    return found.mapInArrow(_keep_words, schema)


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: words, words removed as parts of repeated 35-word windows, digest of the rest."""
    kept = drop_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"), width=35)
    return kept.select("row.doc_id", "n_words", "n_removed", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
