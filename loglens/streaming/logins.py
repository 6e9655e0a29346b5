"""Streaming filter of login lines against a static blocklist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators.logins import add_login_name, drop_blocked
from loglens.session import scratch_path
from loglens.sources.tables import read_table
from loglens.streaming import sinks
from loglens.streaming.sources import table_stream


def blocklist_login_stream(spark: SparkSession, base: str, checkpoint: str | None = None, output: str | None = None,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None,
                           received: DataFrame | None = None) -> DataFrame:
    """Surviving login lines ``(line_id, line)``, appended exactly once to a Parquet sink.

    The blocklist is a static table joined to every micro-batch (stream-static anti join);
    the file sink's commit log makes a restarted query skip batches already written. Lines of another
    stream (``received``) have no id.
    """
    if received is None:
        lines = table_stream(spark, base, "text_lines", max_files_per_trigger).filter(F.col("channel") == "logins")
    else:
        lines = received.select(F.lit(None).cast("bigint").alias("line_id"), F.col("value").alias("line"))
    logins = add_login_name(lines.select("line_id", "line"))
    blocklist = read_table(spark, base, "blocklist").select("name", "blocked")
    passed = drop_blocked(logins, "name", blocklist).select("line_id", "line")
    checkpoint = checkpoint or scratch_path(spark, "logins-checkpoint")
    output = output or scratch_path(spark, "logins-output")
    sinks.run(sinks.start(passed, checkpoint, "append", path=output, trigger=trigger))
    return spark.read.schema(passed.schema).parquet(output)
