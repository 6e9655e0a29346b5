"""Windows of a fixed length that occur more than once among all texts.

Every window is represented by one of the pieces inside it, chosen by content alone, so equal
windows always choose equal pieces. Neighbouring windows that share a piece travel as one
packet, about a tenth of the rows that single windows would need:

1. Names of pieces are counted; only packets whose piece occurs again go on.
2. Packets with equal text are counted. One of each distinct text stands for its copies, so a
   passage copied a million times is compared once.
3. Where one piece has several distinct packets, those are cut into blocks of neighbouring windows,
   aligned at the piece and named by the text that all windows of a block share. Only blocks that
   agree in it and differ around it are compared window by window.

All counting is by hash aggregation, which combines inside each task first, and all look-ups are
joins that adaptive execution can split, so a passage found in a third of all texts needs no task
of its own. Texts themselves are only joined by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.hashing import join_ids, slices, window_ids
from loglens.llm.storage import stored


@dataclass
class Units:
    """The units (words or bytes) of several texts and the piece that represents each window.

    Text ``i`` owns units ``first[i]`` up to ``last[i]``. ``ids[p]`` identifies the ``covered`` units
    from ``p`` on. ``piece[p]`` is the position of the piece
    that represents the window starting at ``p``, and ``name[p]`` is that piece's name.
    """

    ids: np.ndarray
    covered: int
    first: np.ndarray
    last: np.ndarray
    piece: np.ndarray
    name: np.ndarray


Sketch = Callable[[list[bytes], int], Units]


def _ids(units: Units, width: int, at: np.ndarray) -> np.ndarray:
    return window_ids(units.ids, units.covered, width, at)


def _packets(units: Units, width: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows and name of every packet."""
    long = np.flatnonzero(units.last - units.first >= width)
    counts = units.last[long] - units.first[long] - width + 1
    if not len(long):
        return (np.zeros(0, np.int64),) * 4
    at = np.repeat(units.first[long] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    text = np.repeat(long, counts)
    new = np.flatnonzero(np.diff(units.piece[at], prepend=-1) | np.diff(text, prepend=-1))
    return text[new], at[new], np.diff(np.append(new, len(at))), units.name[at[new]]


def _digest(units: Units, width: int, at: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Identifies the text under ``n`` neighbouring windows from ``at`` on."""
    return _ids(units, width, at) * np.uint64(3) + _ids(units, width, at + n - 1) + n.astype(np.uint64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _emit(sketch: Sketch, width: int, whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                units = sketch(texts, width)
                text, at, n, name = _packets(units, width)
                if not len(text):
                    continue
                columns = {"name": _signed(name.astype(np.uint64))}
                if whole:
                    owner = pa.array(text)
                    columns |= {
                        "packet": _signed(_digest(units, width, at, n)),
                        "row": part.column("row").take(owner),
                        "id": part.column("id").take(owner),
                        "first": pa.array((at - units.first[text]).astype(np.int32)),
                        "n": pa.array(n.astype(np.int32)),
                    }
                yield pa.RecordBatch.from_pydict(columns)

    return run


def _open(sketch: Sketch, width: int, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts the packets listed in ``heads``, next to their texts, into blocks of at most ``size`` windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                units = sketch(texts, width)
                lists = part.column("heads")
                heads = lists.flatten()
                text = np.repeat(np.arange(len(part)), np.diff(lists.offsets.to_numpy()))
                first, n = heads.field("first").to_numpy(), heads.field("n").to_numpy()
                each = np.repeat(np.arange(len(text)), n)
                at = units.first[text[each]] + first[each] + np.arange(len(each)) - np.repeat(np.cumsum(n) - n, n)
                place = (at - units.piece[at]) % size
                new = np.flatnonzero((place == 0) | (np.diff(each, prepend=-1) != 0))
                n = np.diff(np.append(new, len(at)))
                head, at, place = each[new], at[new], place[new]
                name = heads.field("name").to_numpy()[head].view(np.uint64)
                name = join_ids(name, _ids(units, width - size + 1, at - place + size - 1))
                owner = pa.array(text[head])
                yield pa.RecordBatch.from_pydict({
                    "name": _signed(name), "packet": _signed(_digest(units, width, at, n)),
                    "row": part.column("row").take(owner), "id": part.column("id").take(owner),
                    "first": pa.array((at - units.first[text[head]]).astype(np.int32)), "n": pa.array(n.astype(np.int32)),
                    "copies": heads.field("copies").take(pa.array(head))})

    return run


def _again(packets: DataFrame) -> DataFrame:
    """The names that more than one packet has."""
    names = packets.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("name")
    return stored(names, "names")


def _compare(packets: DataFrame, width: int, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """The spans of packets that repeat others in full, and one of each distinct packet with its copies."""
    place = F.struct("id", "first", "row")
    distinct = stored(packets.groupBy("name", "packet").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("members"),
        F.min(F.struct("id", "first", "row", "n")).alias("head")), "distinct")
    copied = distinct.filter("members > 1").select("name", "packet", F.struct("head.id", "head.first", "head.row").alias("earliest"))
    whole = packets.join(copied, ["name", "packet"]).filter(place > F.col("earliest") if keep_first else F.col("copies") == 1)
    return whole.select("row", "first", (F.col("first") + F.col("n") + (width - 1)).alias("last")), distinct


def repeated_spans(df: DataFrame, id_col: str, text_col: str, width: int, sketch: Sketch, keep_first: bool) -> DataFrame:
    """``(row, spans)``: the unit ranges of each text that lie in repeated windows.

    ``row`` is ``row_key(id_col, text_col)``. With ``keep_first``, the earliest occurrence of a
    window (by id, then place) is not listed. Ids may be null (the lowest) or repeated: texts
    under one id are ordered by their row key, and rows that agree in id and text never count as
    earlier than each other.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    docs = df.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    names = docs.mapInArrow(_emit(sketch, width, False), "name long")
    again = _again(names)
    schema = f"name long, packet long, row long, id {id_type}, first int, n int"
    packets = docs.mapInArrow(_emit(sketch, width, True), schema).join(again, "name", "left_semi")
    packets = stored(packets, "packets").withColumn("copies", F.lit(1).cast("long"))
    spans, distinct = _compare(packets, width, keep_first)

    texts = docs.dropDuplicates(["row"])
    for size in sorted({max(1, width // 12), 1}, reverse=True):
        heads = distinct.join(_again(distinct), "name", "left_semi").groupBy(F.col("head.row").alias("row")).agg(
            F.collect_list(F.struct("name", "head.first", "head.n", "copies")).alias("heads"))
        opened = texts.join(heads, "row").select("row", "id", "text", "heads")
        blocks = stored(opened.mapInArrow(_open(sketch, width, size), f"{schema}, copies long"), "blocks")
        blocks = stored(blocks.join(_again(blocks), "name", "left_semi"), "packets")
        more, distinct = _compare(blocks, width, keep_first)
        spans = spans.union(more)
    return spans.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def with_spans(df: DataFrame, id_col: str, text_col: str, width: int, sketch: Sketch, keep_first: bool) -> DataFrame:
    """``(row, text, spans)``: every input row as a struct, its text, and the repeated spans in it (null: none)."""
    spans = repeated_spans(df, id_col, text_col, width, sketch, keep_first)
    rows = df.select(row_key(id_col, text_col).alias("_key"), F.struct("*").alias("row"))
    joined = rows.join(spans.withColumnRenamed("row", "_key"), "_key", "left")
    return joined.select("row", F.col("row").getField(text_col).alias("text"), "spans")


def row_key(id_col: str, text_col: str) -> Column:
    """A digest of a row's id and text, which finds the row again after a shuffle."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def covered(spans: list[dict] | None, size: int) -> np.ndarray:
    """Marks the units that lie in any of the spans."""
    change = np.zeros(size + 1, np.int64)
    if spans is not None and len(spans):
        np.add.at(change, [s["first"] for s in spans], 1)
        np.add.at(change, [s["last"] for s in spans], -1)
    return np.cumsum(change[:-1]) > 0
