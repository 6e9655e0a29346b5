"""Training shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.ordering import with_position
from loglens.sources.tables import read_table


def mixed_shards(df: DataFrame, key: str = "doc_id", source: str = "source", shards: int = 16, seed: int = 0) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0) to every row.

    Rows are shuffled by a seeded hash within their source. A row's fractional rank, its place
    divided by the source's size, spreads each source evenly over the whole order; equal cuts of
    that order then hold every source in proportion, and their row counts differ by one at most.

    Both orders are numbered over range partitions, so a source with a third of all rows is spread
    over many tasks. A null source is a source of its own. Rows with equal keys, repeated rows
    included, each get a slot of their own. An empty table stays empty. Columns of ``df`` named
    ``shard`` or ``slot`` are replaced.
    """
    rows = df.drop("shard", "slot").select(F.struct("*").alias("_all"))
    rows = rows.select("_all", F.col(f"_all.{source}").alias("_source"), F.xxhash64(F.lit(seed), f"_all.{key}").alias("_shuffle"),
                       F.col(f"_all.{key}").alias("_key"))
    placed = with_position(rows, ["_source", "_shuffle", "_key"], "_place")
    sizes = placed.groupBy("_source").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_size"))
    ranked = placed.alias("p").join(sizes.alias("s"), F.col("p._source").eqNullSafe(F.col("s._source")))
    share = (F.col("_place") - F.col("_first") + 0.5) / F.col("_size")
    ranked = ranked.select("_all", share.alias("_share"), "_shuffle", "_key")
    order = with_position(ranked, ["_share", "_shuffle", "_key"], "_at")
    total = order.groupBy().agg(F.count(F.lit(1)).alias("_total"))
    cut = order.crossJoin(F.broadcast(total)).withColumn("shard", F.expr(f"int(((_at - 1) * {shards}) div _total)"))
    # Shard s begins at the first place p with p * shards >= s * total.
    begin = F.expr(f"(shard * _total + {shards - 1}) div {shards}")
    return cut.select("_all.*", "shard", (F.col("_at") - 1 - begin).alias("slot"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents over 16 shards of equal row counts and equal source mixture, with size and checksum."""
    docs = read_table(spark, sf_dir, "documents")
    narrow = docs.select(
        "doc_id", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.encode("text", "UTF-8")).alias("text_crc32"))
    placed = mixed_shards(narrow)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")
