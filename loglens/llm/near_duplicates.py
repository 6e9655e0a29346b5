"""Groups of nearly equal documents: banded MinHash candidates, Bayesian pruning, exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import components
from loglens.llm.hashing import Words, mix, slices, window_ids
from loglens.llm.repeats import row_key
from loglens.llm.storage import stored
from loglens.sources.tables import read_table

#: A pair of similarity 0.8 shares none of 50 bands of 7 values once in 130,000 times. Long bands keep
#: texts that merely share a passage out of each other's buckets.
BANDS, ROWS = 50, 7
#: Signature values compared between two looks at the posterior.
STEP = 50
#: Chance of pruning a pair that is similar enough.
MISS = 1e-6

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _OFFSETS = _SEEDS[::2] | np.uint32(1), _SEEDS[1::2]


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Digests of the distinct runs of ``size`` words; of a shorter text, the whole as one."""
    if not len(words):
        return words
    size = min(size, len(words))
    return np.unique(window_ids(words, 1, size, np.arange(len(words) - size + 1)))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least value of the set under each of the hash functions, cut to 16 bits."""
    least = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 1024):
        values = short[i : i + 1024, None] * _FACTORS
        values ^= _OFFSETS
        values *= np.uint32(0x85EBCA6B)
        np.minimum(least, values.min(axis=0), out=least)
    return (least >> np.uint32(8)).astype("<u2")


def _profile(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in slices(batch):
                words = Words([t.lower() for t in texts])
                sets = [shingle_set(words.ids[a:b], size) for a, b in zip(words.first[:-1], words.first[1:])]
                digests = [np.array([mix(s).sum(), mix(s ^ np.uint64(size)).sum()], np.uint64).tobytes() if len(s) else None for s in sets]
                yield pa.RecordBatch.from_pydict({
                    "row": part.column("row"), "id": part.column("id"),
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "node": pa.array(digests, pa.binary()),
                    "signature": pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary())})

    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), "<u2").reshape(-1, BANDS, ROWS)
        keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2])
        for r in range(ROWS):
            keys = mix(keys ^ (values[:, :, r].astype(np.uint64) << np.uint64(16)) ^ np.uint64(r))
        node = batch.column("node").take(pa.array(np.repeat(np.arange(len(batch)), BANDS)))
        yield pa.RecordBatch.from_pydict({"band": pa.array(keys.ravel().view(np.int64)), "node": node})


def least_matches(values: int, percent: int, miss: float = MISS) -> int:
    """How many of ``values`` signature values must agree for a pair to stay.

    With a flat prior, the similarity given m matches of n has a Beta(m + 1, n - m + 1) posterior. Fewer
    matches leave less than ``miss`` of it at or above the threshold.
    """
    t, below = percent / 100, 0.0
    for m in range(values + 1):
        below += comb(values + 1, m) * t**m * (1 - t) ** (values + 1 - m)
        if below >= miss:
            return m
    return values


def _prune(percent: int):
    looks = [(n, least_matches(n, percent)) for n in range(STEP, BANDS * ROWS + 1, STEP)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, BANDS * ROWS) for c in ("x", "y"))
            alive, same = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for n, least in looks:
                same = same + (x[alive, n - STEP : n] == y[alive, n - STEP : n]).sum(axis=1)
                alive, same = alive[same >= least], same[same >= least]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    return run


def _set_pairs(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[np.ndarray, np.ndarray]]]]:
    """Row ranges of a batch with the shingle sets of their texts ``x`` and ``y``."""
    for part, left in slices(batch, "x"):
        words = Words([t.lower() for t in left + [y.as_py().encode() for y in part.column("y")]])
        sets = [shingle_set(words.ids[a:b], size) for a, b in zip(words.first[:-1], words.first[1:])]
        yield part, list(zip(sets[: len(left)], sets[len(left) :]))


def _confirm(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, pairs in _set_pairs(batch, size):
                common = [len(np.intersect1d(x, y, assume_unique=True)) for x, y in pairs]
                linked = [100 * n >= percent * (len(x) + len(y) - n) for n, (x, y) in zip(common, pairs)]
                yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _differ(size: int, percent: int):
    """What ``y`` lacks of ``x`` or adds to it; above an ``excess`` of 0 the two are not similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, pairs in _set_pairs(batch, size):
                differences = [np.setxor1d(x, y, assume_unique=True) for x, y in pairs]
                added = np.array([(len(d) + len(y) - len(x)) // 2 for d, (x, y) in zip(differences, pairs)], np.int64)
                ends = np.cumsum([0, *map(len, differences)])
                weight = 100 * (np.diff(ends) - added) + percent * added
                excess = weight - (100 - percent) * np.array([len(x) for x, _ in pairs], np.int64)
                values = pa.array(np.concatenate(differences).view(np.int64))
                yield pa.RecordBatch.from_pydict({
                    "a": part.column("a"), "b": part.column("b"), "root": part.column("root"), "weight": pa.array(weight),
                    "excess": pa.array(excess), "differences": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)})

    return run


def _side(key: str, of: DataFrame, value: str) -> DataFrame:
    return of.select(F.col("node").alias(key), F.col(value).alias("x" if key == "a" else "y"))


def _with_both(pairs: DataFrame, of: DataFrame, value: str) -> DataFrame:
    """``pairs`` with the ``value`` of ``a`` as ``x`` and that of ``b`` as ``y``."""
    return pairs.join(_side("a", of, value), "a").join(_side("b", of, value), "b")


def _likely(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose signatures leave a chance that they are similar enough."""
    compared = _with_both(pairs, classes, "signature").select("a", "b", "x", "y")
    return stored(compared.mapInArrow(_prune(percent), "a binary, b binary"), "likely")


def _links(likely: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs that are similar enough, decided on their full shingle sets."""
    full = _with_both(likely, texts, "text").select("a", "b", "x", "y")
    return stored(full.mapInArrow(_confirm(size, percent), "a binary, b binary"), "links")


def _pairs_by_difference(rest: DataFrame, texts: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links to the hubs of the buckets ``rest`` (band, node, nodes, root), and the other pairs that may be similar.

    A bucket's hub is the node that shares most bands with others, so that texts differ little from it. Let
    y differ from the hub by a weight w, 100 for each shingle it lacks and ``percent`` for each it adds,
    and let x be too far from the hub to be linked, by an excess e over the weight allowed. By the
    definition of the similarity, x and y are linked only if they share (e + w) / (100 + percent)
    differences. Two sets that share n values also share one among all but the n - 1 most common values
    of each, so only pairs that share a rare difference are formed, and no link is lost.
    """
    reach = stored(rest.groupBy("node").agg(F.sum("nodes").alias("reach")), "reach")
    hubs = rest.join(reach, "node").groupBy("band").agg(F.max(F.struct("reach", "node")).alias("hub"))
    of_hub = rest.join(stored(hubs.select("band", F.col("hub.node").alias("a")), "hubs"), "band")
    of_hub = stored(of_hub.filter("a <> node").select("a", F.col("node").alias("b"), "root").distinct(), "pairs")
    differ = _with_both(of_hub, texts, "text").select("a", "b", "root", "x", "y")
    differ = stored(differ.mapInArrow(_differ(size, percent), "a binary, b binary, root binary, weight long, excess long, differences array<long>"), "differences")

    each = differ.select("a", "b", "root", "weight", "excess", F.explode("differences").alias("difference"))
    common = stored(each.groupBy("a", "difference").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1"), "common")
    ordered = each.join(common, ["a", "difference"]).groupBy("a", "b", "root", "weight", "excess").agg(
        F.sort_array(F.collect_list(F.struct("texts", "difference"))).alias("ordered"))
    ranked = ordered.select("*", F.posexplode("ordered")).withColumn("left", F.size("ordered") - F.col("pos"))
    ranked = stored(ranked.select("a", "b", "root", "weight", "excess", "left", F.col("col.difference").alias("difference")), "ranked")
    # Here "left" counts a text's differences from this one on: all that it can still share.
    far = ranked.filter("excess > 0 AND excess <= 100 * left").select(
        "a", "difference", F.col("b").alias("x"), F.col("root").alias("x_root"), F.col("excess").alias("x_excess"), F.col("left").alias("x_left"))
    near = ranked.filter(F.col("weight") < (100 + percent) * F.col("left"))
    shared = F.least("left", "x_left") * (100 + percent)
    pairs = far.join(near, ["a", "difference"]).filter((F.col("root") != F.col("x_root")) & (F.col("x_excess") + F.col("weight") <= shared))
    pairs = pairs.select(F.least("x", "b").alias("a"), F.greatest("x", "b").alias("b")).distinct()
    return differ.filter("excess <= 0").select("a", "b"), pairs


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``(row, id, n_shingles, component_id, root)`` per row: groups linked by similar texts.

    Words are lower-cased (A-Z) runs of characters other than ASCII white space. Texts are linked when
    their sets of ``size``-word shingles have a Jaccard similarity of ``percent`` or more;
    ``component_id`` is the lowest id among all texts reachable by links, the row's own included.
    ``row`` is ``repeats.row_key`` of the input row, and ``root`` names the group (null: no words).

    Texts with equal sets are one class from the start. Within a bucket of equal bands, each class is
    first compared with one other, so a group of n near copies needs n comparisons. Where this leaves a
    bucket in several components, classes of different ones are compared if they share enough of their
    differences from a central text.

    Null, empty and blank texts have no shingles and are linked with nothing. Rows with equal ids
    stay separate texts; a null id never becomes a ``component_id`` if another id is reachable. An
    empty table gives an empty result; other columns of ``df`` are ignored, whatever their names.
    """
    docs = df.select(row_key(id_col, text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = df.schema[id_col].dataType.simpleString()
    profile = stored(docs.mapInArrow(_profile(size), f"row long, id {id_type}, n_shingles long, node binary, signature binary"), "profiles")
    classes = stored(profile.filter("node IS NOT NULL").select("node", "row", "signature").dropDuplicates(["node"]), "classes")

    banded = classes.select("node", "signature").mapInArrow(_bands, "band long, node binary")
    # Few bands are shared, so the rows of all bands are counted without their nodes first.
    sizes = stored(banded.groupBy("band").agg(F.count(F.lit(1)).alias("nodes")).filter("nodes > 1"), "sizes")
    buckets = stored(banded.join(sizes, "band"), "buckets")
    hubs = stored(buckets.groupBy("band").agg(F.min("node").alias("hub")), "hubs")
    near = buckets.join(hubs, "band").filter("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    near = stored(near, "pairs")
    likely = _likely(near, classes, percent)

    # All texts that any later step compares: a bucket of two has no other pair than the one just judged.
    large = buckets.filter("nodes > 2")
    compared = likely.select(F.explode(F.array("a", "b")).alias("node")).union(large.select("node")).distinct()
    chosen = classes.join(compared, "node", "left_semi").select("node", "row")
    texts = stored(docs.join(chosen, "row").select("node", "text").dropDuplicates(["node"]), "texts")
    links = _links(likely, texts, size, percent)

    joined = large.join(components(links), "node", "left").select("band", "node", "nodes", F.coalesce("root", "node").alias("root"))
    joined = stored(joined, "joined")
    split = joined.groupBy("band").agg(F.min("root").alias("main"), F.max("root").alias("_last"))
    rest = stored(joined.join(split.filter("main <> _last").select("band"), "band"), "rest")
    to_hubs, apart = _pairs_by_difference(rest, texts, size, percent)
    apart = stored(apart.join(near, ["a", "b"], "left_anti"), "pairs")
    links = links.union(to_hubs).union(_links(_likely(apart, classes, percent), texts, size, percent))

    rows = profile.select("row", "id", "n_shingles", "node").join(components(links), "node", "left")
    rows = rows.withColumn("root", F.coalesce("root", "node"))
    lowest = stored(rows.filter("root IS NOT NULL").groupBy("root").agg(F.min("id").alias("lowest")), "lowest")
    return rows.join(lowest, "root", "left").select(
        "row", "id", "n_shingles", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("lowest")).alias("component_id"), "root")


def one_of_each_group(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df`` without near duplicates: of each group, the row with the lowest id stays.

    Null ids come last, and of rows repeated in full one stays. Rows without words belong to no group and
    all stay. See ``near_duplicates`` for what links texts.
    """
    groups = near_duplicates(df, id_col, text_col, size, percent)
    lowest = F.min(F.struct(F.col("id").isNull().alias("last"), "id", "row"))
    kept = groups.filter("root IS NOT NULL").groupBy("root").agg(lowest.alias("low")).select(F.col("low.row").alias("_key"))
    rows = df.select(F.struct("*").alias("_row"), row_key(id_col, text_col).alias("_key"))
    grouped = rows.join(stored(kept, "kept"), "_key", "left_semi").dropDuplicates(["_key"]).select("_row.*")
    blank = ~F.coalesce(F.col("_row").getField(text_col), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return grouped.union(rows.filter(blank).select("_row.*"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: two-word shingles, the lowest id of its near-duplicate group, and whether it is that one."""
    groups = near_duplicates(read_table(spark, sf_dir, "documents"), size=2)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
