"""Word tokens and counts over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import space_tokens
from loglens.operators.ordering import with_position


def explode_words(df: DataFrame, col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token with its 0-based position ``pos`` in the line and the ``word``."""
    return df.select(*keep, F.posexplode(space_tokens(F.col(col))).alias("pos", "word"))


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every token; partial counts are combined map-side."""
    words = df.select(F.explode(space_tokens(F.col(col))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def words_by_frequency(df: DataFrame, col: str = "line") -> DataFrame:
    """All word counts numbered by ``n`` descending, then word."""
    counts = word_count(df, col)
    return with_position(counts, [F.col("n").desc(), F.col("word").asc()]).select("pos", "word", "n")


def frequent_words(df: DataFrame, col: str = "line", share: float = 0.01) -> DataFrame:
    """Words making up at least ``share`` of all tokens, with their counts.

    Counts are exact (a combinable aggregate that scales like any word count); the token
    total is a scalar subquery, so no row leaves the executors.
    """
    counts = word_count(df, col)
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= F.lit(share) * total).select("word", F.col("n").alias("n_est"))
