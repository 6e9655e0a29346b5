"""Words that a text repeats over and over: periodic runs, found and collapsed."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.hashing import Words, join_ids, mix, refine, slices, window_ids

#: The two places that a run's period lies apart share at least this many words: a run has 6 words or
#: more, and 4 periods or more.
LEAST_SHARED = 5


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes, sorted. Each round doubles the number of words that the sort regards.

    ``words`` must end in a value that occurs once, which tells all suffixes apart.
    """
    values, rank, counts = np.unique(words, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - counts)[rank]
    todo = np.flatnonzero(np.repeat(counts, counts)[rank] > 1)
    seen = 1
    while len(todo):
        key = rank[todo] * len(words) + rank[todo + seen]
        order = np.argsort(key)
        todo, key = todo[order], key[order]
        group, places = rank[todo], np.arange(len(todo))
        new_group = np.diff(group, prepend=-1) != 0
        new_key = np.diff(key, prepend=-1) != 0
        first_of = [np.maximum.accumulate(np.where(new, places, 0)) for new in (new_key, new_group)]
        rank[todo] = group + first_of[0] - first_of[1]
        todo = todo[~(new_key & np.append(new_key[1:], True))]
        seen *= 2
    order = np.empty(len(words), np.int64)
    order[rank] = np.arange(len(words))
    return order


def _shared_words(words: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many words each pair of suffixes has in common, compared in steps of doubling size."""
    shared = np.zeros(len(left), np.int64)
    live, step = np.arange(len(left)), 8
    while len(live):
        still = []
        for part in np.array_split(live, len(live) * step // (1 << 20) + 1):
            at = [(start[part] + shared[part])[:, None] + np.arange(step) for start in (left, right)]
            same = words.take(at[0], mode="clip") == words.take(at[1], mode="clip")
            whole = same.all(1)
            shared[part] += np.where(whole, step, same.argmin(1))
            still.append(part[whole])
        live, step = np.concatenate(still), min(step * 2, 1 << 20)
    return shared


def _neighbour_prefixes(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix but the first of ``order``, how many words it shares with the one before.

    If both follow equal words, the number is one less than that of the suffixes one word earlier. So
    only the other pairs are compared.
    """
    before = np.full(len(words), -1)
    before[order[1:]] = order[:-1]
    place = np.arange(len(words))
    inherits = (before > 0) & (place > 0)
    inherits &= words[place - 1] == words[before - 1]
    inherits[1:] &= before[:-1] == before[1:] - 1
    own = np.flatnonzero(~inherits & (before >= 0))
    shared = np.zeros(len(words), np.int64)
    shared[own] = _shared_words(words, own, before[own])
    last = np.maximum.accumulate(np.where(inherits, 0, place))
    return (shared[last] - (place - last))[order[1:]]


class _Places:
    """An ordered set of positions, kept in blocks so that adding one stays cheap among millions."""

    __slots__ = ("blocks", "heads", "size")

    def __init__(self, place: int):
        self.blocks, self.heads, self.size = [[place]], [place], 1

    def add(self, place: int) -> tuple[int, int]:
        """Adds a position; returns the ones before and after it (-1: none)."""
        k = max(0, bisect_right(self.heads, place) - 1)
        block = self.blocks[k]
        at = bisect_right(block, place)
        before = block[at - 1] if at else -1
        after = block[at] if at < len(block) else self.heads[k + 1] if k + 1 < len(self.heads) else -1
        block.insert(at, place)
        self.heads[k] = block[0]
        self.size += 1
        if len(block) > 1024:
            self.blocks[k : k + 1] = [block[:512], block[512:]]
            self.heads.insert(k + 1, block[512])
        return before, after


def _runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run, found by uniting suffixes in order of falling shared length.

    A class holds the positions whose suffixes share at least the current length. Where two classes
    unite, positions become neighbours that share exactly that length. Neighbours that lie a third of it
    apart or less start a run, unless an equal word before them shows that it started earlier. Its period
    is their distance: a smaller one would have placed a further member between them.
    """
    order = _suffix_order(words)
    shared = _neighbour_prefixes(words, order)
    pairs = np.flatnonzero(shared >= LEAST_SHARED)
    pairs = pairs[np.argsort(-shared[pairs], kind="stable")]
    parent: dict[int, int] = {}
    classes: dict[int, _Places] = {}
    found = []

    def root(place: int) -> int:
        if place not in parent:
            parent[place], classes[place] = place, _Places(place)
        while parent[place] != place:
            parent[place] = place = parent[parent[place]]
        return place

    for length, one, other in zip(shared[pairs].tolist(), order[pairs].tolist(), order[pairs + 1].tolist()):
        large, small = root(one), root(other)
        if classes[large].size < classes[small].size:
            large, small = small, large
        parent[small] = large
        into, joining = classes[large], [p for block in classes.pop(small).blocks for p in block]
        for i, place in enumerate(joining):
            before, after = into.add(place)
            if before >= 0 and not (i and before == joining[i - 1]):
                found.append((before, place, length))
            if after >= 0 and not (i + 1 < len(joining) and joining[i + 1] < after):
                found.append((place, after, length))
    if not found:
        return []
    start, other, length = np.array(found, np.int64).T
    period = other - start
    new = (length >= 3 * period) & (length + period >= 6) & ((start == 0) | (words[start - 1] != words[other - 1]))
    return sorted(zip(start[new].tolist(), (length + period)[new].tolist(), period[new].tolist()))


def _repeating_texts(words: Words) -> np.ndarray:
    """The texts with a passage of ``LEAST_SHARED`` words that occurs in them twice. Others have no run."""
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    whole = np.flatnonzero(np.arange(len(owner)) + LEAST_SHARED <= words.first[1:][owner])
    passages = join_ids(window_ids(refine(words.ids, 1, 4), 4, LEAST_SHARED, whole), mix(owner[whole].astype(np.uint64)))
    order = np.argsort(passages)
    return np.unique(owner[whole][order[1:][passages[order[1:]] == passages[order[:-1]]]])


def _text_runs(texts: list[bytes]) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text that has any, places counted in words from the text's start."""
    words = Words(texts)
    if len(words.ids) < LEAST_SHARED:
        return {}
    runs: dict[int, list[tuple[int, int, int]]] = {}
    chosen = _repeating_texts(words)
    if not len(chosen):
        return runs
    # One sequence for all texts: words of different texts never equal each other, and a value of its own ends each.
    pieces = []
    for text in chosen.tolist():
        name = mix(np.array([text + 1], np.uint64))
        pieces += [join_ids(words.ids[words.first[text] : words.first[text + 1]], name), mix(name)]
    starts = np.cumsum([0, *map(len, pieces)])[:-1:2]
    for start, length, period in _runs(np.concatenate(pieces)):
        at = int(np.searchsorted(starts, start, "right")) - 1
        runs.setdefault(int(chosen[at]), []).append((start - int(starts[at]), length, period))
    return runs


def _collapsed(text: bytes, runs: list[tuple[int, int, int]]) -> str:
    """The text's words joined by one space, without those that a run repeats after its first period."""
    words = text.split()
    if runs:
        edges = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            edges[start + period] += 1
            edges[start + length] -= 1
        words = compress(words, (np.cumsum(edges[:-1]) == 0).tolist())
    return b" ".join(words).decode()


_RUN = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            runs = _text_runs(texts)
            each = [runs.get(i, []) for i in range(len(texts))]
            listed = pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in each], _RUN)
            collapsed = pa.array([_collapsed(t, found) for t, found in zip(texts, each)], pa.string())
            yield pa.RecordBatch.from_arrays([part.column("row"), listed, collapsed], ["row", "runs", "collapsed"])


def periodic_runs(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``(row, runs, collapsed)``: where each text repeats itself without a pause, and the text without that.

    A run is a stretch of words in which every word equals the one ``period`` words before, as far as it
    extends to both sides. It has at least 6 words and 4 periods, and no smaller period. Words are stretches without ASCII
    white space. ``runs`` lists start (in words), length and period, by start, then period. ``collapsed``
    joins the words by one space and leaves out those that a run holds after its first period.

    ``row`` packs the columns named by ``keep``. Null and empty texts give no runs and an empty string.
    Equal texts give equal results, an empty table an empty one. Each text is searched whole, so the
    longest one bounds a task's memory.
    """
    rows = df.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    shape = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(_find, f"row {shape}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")


def strongest_run(runs: str = "runs"):
    """The run of most periods (a column): greatest length over period, then least start, then least period."""
    # Products of whole numbers compare the ratios exactly. The list is in order, so the first of equals stays.
    return F.expr(f"""aggregate({runs}, try_element_at({runs}, 1),
        (best, run) -> if(run.length * best.period > best.length * run.period, run, best))""").alias("strongest")
