"""Chat transcripts for training, rendered once per conversation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.sources.tables import read_table


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of conversations that no longer conversation begins with.

    Chat logs often store a conversation again after every turn. Each turn gets a digest of all
    turns up to it; a conversation whose last digest is an earlier digest of another one is a
    snapshot of it and is dropped. Of equal conversations, the one with the lowest id stays.

    Expects ``conv_id, turn, role, text``; other columns are dropped. Rows repeated in full count
    once. Turns are ordered by number, then role, then text, nulls first. A null conversation id is
    an id like any other.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("at", F.row_number().over(order))
    # Xor joins digests that each include the turn's place, so order counts and nothing overflows.
    nulls = [F.col(c).isNull() for c in ("role", "text")]
    parts = [F.xxhash64(F.lit(seed), "at", "role", "text", *nulls) for seed in (1, 2)]
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    prefix = F.struct(*[F.bit_xor(p).over(so_far).alias(f"h{i}") for i, p in enumerate(parts)], F.col("at").alias("n"))
    size = F.count(F.lit(1)).over(Window.partitionBy("conv_id"))
    rows = rows.withColumn("prefix", prefix).withColumn("turns", size)
    longest = rows.filter("at = turns").groupBy("prefix").agg(F.min("conv_id").alias("kept_id"))
    kept = longest.join(rows.filter("at < turns").select("prefix").distinct(), "prefix", "left_anti")
    return rows.join(kept.select("kept_id"), F.col("conv_id").eqNullSafe(F.col("kept_id")), "left_semi").drop("prefix", "turns")


def render(turns: DataFrame, start: str = "<|im_start|>", end: str = "<|im_end|>") -> DataFrame:
    """``(conv_id, n_turns, text)``: each conversation as one string, a marked block per turn.

    Markers that occur inside a turn lose their bars, so a turn cannot open or close another. A
    null role is written as ``user``, a null text as an empty block.
    """
    safe = F.coalesce("text", F.lit(""))
    for marker in (start, end):
        safe = F.replace(safe, F.lit(marker), F.lit(marker.replace("|", "")))
    block = F.concat(F.lit(start), F.coalesce("role", F.lit("user")), F.lit("\n"), safe, F.lit(end + "\n"))
    ordered = F.sort_array(F.collect_list(F.struct("at", block.alias("block"))))
    joined = F.array_join(F.transform(ordered, lambda t: t["block"]), "")
    return turns.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n_turns"), joined.alias("text"))


def chat_transcripts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every maximal conversation of the log as one training string."""
    return render(maximal_conversations(read_table(spark, sf_dir, "conversations")))
