"""From raw documents to token ids: quality rules, duplicates, repeated passages, benchmark leaks, tokens.

``run(spark, folder)`` applies the stages of ``STAGES`` in order to ``<folder>/documents.parquet``. Each
stage is stored before the next one starts, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.benchmarks import benchmark_leaks
from loglens.llm.near_duplicates import one_of_each_group
from loglens.llm.quality import quality_measures
from loglens.llm.repeats import row_key
from loglens.llm.storage import stored
from loglens.llm.substrings import drop_repeated_passages
from loglens.llm.tokens import encode_and_decode, read_ranks
from loglens.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; null, empty and very short texts do not."""
    return quality_measures(docs).filter("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by a similarity of 0.8 on five-word shingles."""
    return one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 or more words that several places share.

    Texts without such passages stay as they are; in others the remaining words are joined by single
    spaces, and ``n_chars`` follows.
    """
    cut = drop_repeated_passages(docs, width=50)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("row.text"))
    changed = cut.select("row", text.alias("_text"), "n_removed")
    new = {"text": F.col("_text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("_text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)}
    return changed.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    leaks = stored(benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(F.col("row").alias("_key")).distinct(), "leaks")
    return docs.withColumn("_key", row_key("doc_id", "text")).join(leaks, "_key", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian unsigned 32-bit), and whether they decode to its text."""
    done = encode_and_decode(docs.select("doc_id", "lang", "source", "text"), read_ranks())
    same = F.col("decoded") == F.encode(F.coalesce("row.text", F.lit("")), "UTF-8")
    return done.select("row.doc_id", "row.lang", "row.source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       "ids", same.alias("round_trip"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the documents that are left after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
