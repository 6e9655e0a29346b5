"""Named Parquet tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loglens.session import scratch_path


def table_path(base: str, name: str) -> str:
    """Path of the named table in ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads ``<base>/<name>.parquet``; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(table_path(base, name))


def stored(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """``df`` computed once: written as Parquet and read back.

    It is written to ``path``, replacing earlier output there, or to a fresh folder for ``name`` below the
    shared checkpoint folder. What reads the result needs no earlier step again, even if executors are
    lost, and Spark knows its size, so it can broadcast a small one and split a large one.
    """
    path = path or scratch_path(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
