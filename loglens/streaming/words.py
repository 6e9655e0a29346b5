"""Word counts on streams of text lines: per interval, sliding windows and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from loglens.functions.text import space_tokens
from loglens.session import scratch_path
from loglens.streaming import sinks
from loglens.streaming.sources import read_event_bodies, table_stream


def word_stream(lines: DataFrame, col: str = "line", time_col: str | None = "arrived") -> DataFrame:
    """One row per token of every line, with the line's time column when given."""
    keep = [time_col] if time_col else []
    return lines.select(*keep, F.explode(space_tokens(F.col(col))).alias("word"))


def running_counts(words: DataFrame) -> DataFrame:
    """Count per word since the stream started; the state lives in the checkpoint."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def windowed_counts(words: DataFrame, time_col: str, size: str, slide: str | None = None, watermark: str | None = None) -> DataFrame:
    """``(window_start, window_end, word, n)`` over epoch-aligned windows of ``time_col``.

    Without ``watermark`` no row is ever discarded as late and window state is kept; with
    it, state older than the watermark is dropped along with later-arriving rows.
    """
    if watermark:
        words = words.withWatermark(time_col, watermark)
    win = F.window(F.col(time_col), size, slide or size)
    counts = words.groupBy(win.alias("w"), "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "word", "n")


def _words_channel(spark: SparkSession, base: str | None, max_files_per_trigger: int | None, received: DataFrame | None) -> DataFrame:
    if received is not None:
        return received.select(F.col("ts").alias("arrived"), F.col("value").alias("line"))
    lines = table_stream(spark, base, "text_lines", max_files_per_trigger)
    return lines.filter(F.col("channel") == "words").select("arrived", "line")


def _run_upsert(spark: SparkSession, counts: DataFrame, keys: list[str], name: str,
                checkpoint: str | None, output: str | None, trigger: dict | None,
                state_store: str | None = None, mode: str = "update") -> DataFrame:
    """Runs an updating aggregation into per-batch folders and returns the latest counts.

    ``state_store='rocksdb'`` keeps the aggregation state in RocksDB, so a large vocabulary
    or many open windows spill to local disk instead of filling executor memory; by
    default the session's state store setting applies.
    """
    checkpoint = checkpoint or scratch_path(spark, f"{name}-checkpoint")
    output = output or scratch_path(spark, f"{name}-output")
    query = sinks.start(counts, checkpoint, mode, sinks.batch_folder_writer(output, keys=keys), trigger=trigger,
                        state_store=state_store)
    sinks.run(query)
    return sinks.latest_per_key(sinks.read_batches(spark, output, counts.schema), keys)


def running_word_count(spark: SparkSession, base: str | None = None, checkpoint: str | None = None, output: str | None = None,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       state_store: str | None = None, received: DataFrame | None = None) -> DataFrame:
    """``(word, n)`` over every line read so far; resumable from ``checkpoint``.

    Each batch emits the words whose counts changed (update mode) into ``output``; the
    current counts are the newest emitted value of every word.
    """
    words = word_stream(_words_channel(spark, base, max_files_per_trigger, received), time_col=None)
    return _run_upsert(spark, running_counts(words), ["word"], "running-words", checkpoint, output, trigger, state_store)


def sliding_word_count(spark: SparkSession, base: str | None = None, checkpoint: str | None = None, output: str | None = None,
                       size: str = "30 seconds", slide: str = "10 seconds", watermark: str | None = None,
                       trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       state_store: str | None = None, received: DataFrame | None = None) -> DataFrame:
    """``(window_start, window_end, word, n)`` over 30 s windows every 10 s of arrival time."""
    words = word_stream(_words_channel(spark, base, max_files_per_trigger, received))
    counts = windowed_counts(words, "arrived", size, slide, watermark)
    out = _run_upsert(spark, counts, ["window_start", "word"], "sliding-words", checkpoint, output, trigger, state_store)
    return out.select("window_start", "window_end", "word", "n")


def micro_batch_word_count(spark: SparkSession, base: str | None = None, checkpoint: str | None = None, output: str | None = None,
                           interval: str = "3 seconds", watermark: str | None = None,
                           trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       state_store: str | None = None, received: DataFrame | None = None) -> DataFrame:
    """``(window_start, word, n)`` within each epoch-aligned interval of arrival time.

    With a ``watermark`` each interval's counts are emitted once, when no more of its lines can count;
    intervals still open when the stream ends are not emitted. Without one every line counts, however late, and newer counts replace
    earlier ones.
    """
    words = word_stream(_words_channel(spark, base, max_files_per_trigger, received))
    counts = windowed_counts(words, "arrived", interval, None, watermark)
    out = _run_upsert(spark, counts, ["window_start", "word"], "interval-words", checkpoint, output, trigger, state_store,
                      mode="append" if watermark else "update")
    return out.select("window_start", "word", "n")


def collector_word_count(spark: SparkSession, events_dir: str, checkpoint: str | None = None, output: str | None = None,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None,
                       state_store: str | None = None) -> DataFrame:
    """``(word, n)`` over log-collector events landing in ``events_dir`` as Parquet files;
    bodies are bytes, decoded as UTF-8 before tokenising."""
    lines = read_event_bodies(spark, events_dir, max_files_per_trigger)
    words = word_stream(lines, "value", time_col=None)
    return _run_upsert(spark, running_counts(words), ["word"], "collector-words", checkpoint, output, trigger, state_store)


def batch_word_count(spark: SparkSession, base: str | None = None, checkpoint: str | None = None, output: str | None = None,
                     trigger: dict | None = None,
                     max_files_per_trigger: int | None = None, received: DataFrame | None = None) -> DataFrame:
    """``(batch_id, word, n)``: counts within each micro-batch, with no state across batches.

    This is the per-interval count of a processing-time stream: each micro-batch (one every three seconds
    with ``trigger={"processingTime": "3 seconds"}``; by default the stream runs over the available
    input and stops) is counted on its own. Replayed batches
    overwrite their own output folder.
    """
    lines = _words_channel(spark, base, max_files_per_trigger, received)
    checkpoint = checkpoint or scratch_path(spark, "batch-words-checkpoint")
    output = output or scratch_path(spark, "batch-words-output")
    counts = sinks.batch_folder_writer(output, lambda batch: running_counts(word_stream(batch, time_col=None)))
    sinks.run(sinks.start(lines, checkpoint, "append", counts, trigger=trigger))
    schema = StructType([StructField("word", StringType()), StructField("n", LongType(), False)])
    return sinks.read_batches(spark, output, schema).select("batch_id", "word", "n")
