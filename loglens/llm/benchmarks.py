"""Benchmark items that leaked into documents, found by SimHash windows of each item's size."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.hashing import Words, join_ids, letters, slices, window_ids
from loglens.llm.repeats import row_key
from loglens.sources.tables import read_table

SHINGLE = 5
#: Largest Hamming distance of a candidate. Windows of similarity 0.8 differ in
#: about 10 of 64 bits, and in more than 24 once in 360,000 times.
RADIUS = 24
#: Benchmark text sent to the tasks at once; a larger benchmark is compared in several passes.
BLOCK_BYTES = 8 << 20
#: Words of a long text that are fingerprinted at once.
REGION = 8192

_BITS = np.arange(64, dtype=np.uint64)


def fingerprints(shingles: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """SimHash of each run of ``size`` shingles from ``start`` on: the majority of every bit."""
    votes = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(((shingles[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1, axis=0, out=votes[1:])
    return (((votes[start + size] - votes[start]) > 0) << _BITS).sum(axis=1, dtype=np.uint64)


def counted_fingerprints(shingles: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """SimHash of runs that repeat shingles: the second, third, ... of its kind in a run is a token of its own.

    So a repeated shingle has no more weight than others. Runs without repeats have the same fingerprint as before.
    """
    prints = np.zeros(len(start), np.uint64)
    for n in np.unique(size):
        own = np.flatnonzero(size == n)
        for part in np.array_split(own, len(own) * n // (1 << 18) + 1):
            tokens = np.sort(shingles[start[part][:, None] + np.arange(n)], axis=1)
            places = np.broadcast_to(np.arange(n), tokens.shape)
            new = np.diff(tokens, axis=1, prepend=~tokens[:, :1]) != 0
            earlier = (places - np.maximum.accumulate(np.where(new, places, 0), axis=1)).astype(np.uint64)
            tokens = np.where(earlier > 0, join_ids(tokens, earlier), tokens)
            for bit in _BITS:
                prints[part] |= (2 * ((tokens >> bit) & np.uint64(1)).sum(axis=1) > n).astype(np.uint64) << bit
    return prints


def first_repeats(shingles: np.ndarray) -> np.ndarray:
    """For each place, where a shingle from there on first occurs again: a window that ends before has no repeats."""
    order = np.argsort(shingles, kind="stable")
    again = shingles[order[1:]] == shingles[order[:-1]]
    places = np.full(len(shingles), np.iinfo(np.int64).max)
    places[order[:-1][again]] = order[1:][again]
    return np.minimum.accumulate(places[::-1])[::-1]


class Items:
    """Benchmark items by size, with their fingerprints."""

    def __init__(self, ids: list, texts: list[bytes]):
        words = Words([letters(t) for t in texts])
        long = np.flatnonzero(np.diff(words.first) >= SHINGLE)
        self.ids = [ids[i] for i in long]
        self.sizes = np.diff(words.first)[long] - SHINGLE + 1
        shingles = window_ids(words.ids, 1, SHINGLE, np.arange(max(0, len(words.ids) - SHINGLE + 1)))
        self.shingles = [shingles[a : a + n] for a, n in zip(words.first[long], self.sizes)]
        self.known = np.unique(np.concatenate([*self.shingles, np.zeros(0, np.uint64)]))
        self.prints = counted_fingerprints(shingles, words.first[long], self.sizes)
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.known & np.uint64(len(self.seen) - 1)] = True
        self.order = np.argsort(self.sizes, kind="stable")

    def near(self, prints: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs (window, item) of one size whose fingerprints lie within RADIUS."""
        low, high = (np.searchsorted(self.sizes[self.order], sizes, side) for side in ("left", "right"))
        window = np.repeat(np.arange(len(prints)), high - low)
        item = self.order[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(window))]
        close = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[close], item[close]


def _similarity(x: np.ndarray, y: np.ndarray) -> float:
    """Jaccard similarity of shingles weighted by how often each occurs."""
    a, b = Counter(x.tolist()), Counter(y.tolist())
    common = (a & b).total()
    return common / (len(x) + len(y) - common)


def leaks(words: np.ndarray, items: Items, percent: int) -> Iterator[tuple[int, int, float]]:
    """``(item, first word, similarity)`` of windows in one text that are similar enough to an item of their size."""
    if len(words) < SHINGLE or not len(items.ids):
        return
    shingles = window_ids(words, 1, SHINGLE, np.arange(len(words) - SHINGLE + 1))
    hits = np.flatnonzero(items.seen[shingles & np.uint64(len(items.seen) - 1)])
    place = np.minimum(np.searchsorted(items.known, shingles[hits]), len(items.known) - 1)
    hits = hits[items.known[place] == shingles[hits]]
    sizes = np.unique(items.sizes)
    for chunk in np.unique(hits // REGION):
        own = hits[hits // REGION == chunk]
        low, high = max(0, own[0] - sizes[-1]), own[-1] + sizes[-1]
        part = shingles[low:high]
        known = np.zeros(len(part) + 1, np.int64)
        near = hits[(hits >= low) & (hits < high)] - low
        known[near + 1] = 1
        known = np.cumsum(known)
        # A similar window shares most shingles with its item; others cannot reach the threshold.
        start, size = [], []
        for n in sizes[sizes <= len(part)]:
            least = ceil(2 * n * percent / (100 + percent))
            at = np.flatnonzero(known[n:] - known[:-n] >= least)
            start.append(at)
            size.append(np.full(len(at), n))
        start, size = np.concatenate([*start, np.zeros(0, int)]), np.concatenate([*size, np.zeros(0, int)])
        if len(start):
            prints = fingerprints(part, start, size)
            repeats = first_repeats(part)[start] < start + size
            prints[repeats] = counted_fingerprints(part, start[repeats], size[repeats])
            for w, i in zip(*items.near(prints, size)):
                alike = _similarity(part[start[w] : start[w] + size[w]], items.shingles[i])
                if 100 * alike >= percent:
                    yield int(i), int(low + start[w]), alike


def _search(items: Items, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = Words([letters(t) for t in texts])
                found = []
                for t in range(len(texts)):
                    best: dict[int, tuple[float, int]] = {}
                    for item, first, alike in leaks(words.ids[words.first[t] : words.first[t + 1]], items, percent):
                        best[item] = min(best.get(item, (0.0, 0)), (-alike, first))
                    found += [(t, items.ids[i], first, int(items.sizes[i]) + SHINGLE - 1, -s) for i, (s, first) in best.items()]
                owner = pa.array([f[0] for f in found], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("row").take(owner), part.column("id").take(owner), pa.array([f[1] for f in found], pa.int64()),
                     *[pa.array([f[k] for f in found], kind) for k, kind in ((2, pa.int64()), (3, pa.int64()), (4, pa.float64()))]],
                    names=["row", "id", "item_id", "first_word", "n_words", "similarity"])

    return run


def benchmark_leaks(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``(row, id, item_id, first_word, n_words, similarity)``: benchmark items found in texts.

    Words are lower-cased runs of ASCII letters and digits and of all characters beyond ASCII. An item is
    found where a window of as many words has a similarity of ``percent`` or more on shingles of five
    words; its best place in the text is given.

    Items with fewer than five words, null ones included, are no evidence of a leak and are never found.
    Null and empty texts hold no item. Repeated rows and items are each reported. Empty tables give an
    empty result; other columns of either table are ignored, whatever their names.
    """
    docs = df.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // BLOCK_BYTES + 1
    schema = f"row long, id {df.schema[id_col].dataType.simpleString()}, item_id long, first_word long, n_words long, similarity double"
    results = []
    for k in range(passes):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        index = Items([r.item_id for r in block], [(r.text or "").encode() for r in block])
        results.append(docs.mapInArrow(_search(index, percent), schema))
    return reduce(DataFrame.union, results)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it holds, with the place and the similarity."""
    found = benchmark_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "first_word", "n_words", "similarity")
