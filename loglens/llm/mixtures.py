"""Mixing sources to target weights by repeating or thinning their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.storage import stored
from loglens.operators.ordering import with_position
from loglens.sources.tables import read_table


def source_targets(df: DataFrame, size: str = "size", source: str = "source", weights: Sequence[float] = (5, 2, 1),
                   most: float = 3.0) -> DataFrame:
    """``(source, source_size, target)``: how much of the mixture each source shall fill.

    The sources, in code-point order with null last, take the ``weights`` in turn and share the summed
    sizes of ``df`` by them. No source may be repeated more than ``most`` times: what its share exceeds
    that by is shared again among the others, until no source is above. Null sizes count as 0.

    Only one row per source is left after the first aggregate. Each round of sharing reads two sums.
    """
    sizes = df.groupBy(F.col(source).alias("source")).agg(F.coalesce(F.sum(size), F.lit(0)).alias("source_size"))
    placed = with_position(sizes, [F.col("source").isNull(), F.col("source")], "place")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    ranked = stored(placed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(most)).alias("limit")), "source-weights")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    unit, full = 0.0, -1
    while True:
        above = F.col("limit") < F.col("weight") * unit
        found = ranked.agg(F.count_if(above), F.sum(F.when(above, F.col("limit"))), F.sum(F.when(~above, F.col("weight")))).first()
        if found[0] == full or not found[2]:
            break
        full, unit = found[0], (total - (found[1] or 0.0)) / found[2]
    return ranked.select("source", "source_size", F.least(F.col("limit"), F.col("weight") * unit).alias("target"))


def mixture_copies(df: DataFrame, key: str = "doc_id", size: str = "size", source: str = "source",
                   weights: Sequence[float] = (5, 2, 1), most: float = 3.0, seed: int = 0) -> DataFrame:
    """``(row, source_size, target, copies)``: how often the mixture takes each row of ``df``.

    A source's repetition rate is its target (see ``source_targets``) over its size. Each of its rows is
    taken the whole part of the rate times, and once more with the fraction's probability, drawn by a
    seeded hash of its key. So reruns agree, and no row is taken more than ``most`` times, rounded up.

    Rows come packed in the struct ``row``, so their column names clash with none. Null keys are keys
    like any other; rows with equal keys are drawn alike. Sources of size 0 are not taken, an empty table stays
    empty. ``df`` is read twice: pass sizes that are cheap to read again.
    """
    targets = stored(source_targets(df, size, source, weights, most), "source-targets")
    rows = df.select(F.struct("*").alias("row"))
    joined = rows.join(targets, F.col(f"row.{source}").eqNullSafe(F.col("source")))
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    drawn = F.pmod(F.xxhash64(F.lit(seed), f"row.{key}"), F.lit(1 << 53)) / float(1 << 53)
    copies = F.floor(rate) + (drawn < rate - F.floor(rate)).cast("bigint")
    return joined.select("row", "source_size", "target", copies.alias("copies"))


def taken_rows(copies: DataFrame) -> DataFrame:
    """The rows of the mixture itself: each ``row`` of ``mixture_copies`` as often as it is taken."""
    return copies.filter("copies > 0").select("row", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).select("row.*")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mixture takes, next to its source's size and target."""
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    sizes = stored(read_table(spark, sf_dir, "documents").select("doc_id", "source", words.alias("size")), "document-sizes")
    copies = mixture_copies(sizes)
    return copies.select("row.doc_id", "row.size", "source_size", "target", (F.col("row.size") * F.col("copies")).alias("taken"),
                         "copies", "row.source")
