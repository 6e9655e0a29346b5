"""Idempotent streaming sinks and the readers that resolve them."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB (on local disk, snapshotted to the checkpoint), so
    large key spaces do not have to fit in executor memory. Applies to new queries only."""
    spark.conf.set(STATE_PROVIDER, ROCKSDB)


def start(
    df: DataFrame,
    checkpoint: str,
    output_mode: str,
    batch_writer: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
    trigger: dict | None = None,
    name: str | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Starts a query with a checkpoint; either ``foreachBatch(batch_writer)`` or a Parquet
    file sink at ``path`` (exactly-once through the sink's commit log).

    ``state_store='rocksdb'`` keeps this query's state in RocksDB. The query takes its
    settings when it starts (and a restarted query takes the provider recorded in its
    checkpoint), so the session setting is restored right after the start.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if batch_writer is not None:
        writer = writer.foreachBatch(batch_writer)
    else:
        writer = writer.format("parquet").option("path", path)
    spark = df.sparkSession
    previous = spark.conf.get(STATE_PROVIDER, None)
    if state_store == "rocksdb":
        spark.conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        if state_store == "rocksdb":
            if previous is None:
                spark.conf.unset(STATE_PROVIDER)
            else:
                spark.conf.set(STATE_PROVIDER, previous)


def run(query: StreamingQuery) -> None:
    """Waits for a query to finish (``availableNow`` stops once input is consumed)."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def batch_folder_writer(output: str, transform: Callable[[DataFrame], DataFrame] | None = None,
                        keys: Sequence[str] = (), order: Sequence[str] = ("batch_id",), compact_every: int = 100):
    """A ``foreachBatch`` function writing each micro-batch to ``output/batch_id=N``.

    A replayed batch overwrites its own folder, so retries and restarts are idempotent.

    With ``keys``, every ``compact_every``-th batch first takes a snapshot of the newest row of each key in all
    batches before it, so that readers of a stream that runs for long need few folders (see ``compact``). Those
    batches are complete by then and never written again, so a restart in the middle changes nothing.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        if keys and batch_id and batch_id % compact_every == 0:
            compact(batch.sparkSession, output, rows.schema, keys, order, before=batch_id)
        rows.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch_id={batch_id}")

    return write


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is anything at ``path``."""
    fs, hpath, _ = _hadoop_fs(spark, path)
    return fs.exists(hpath)


def _numbered_folders(spark: SparkSession, folder: str, prefix: str, committed: bool) -> list[int]:
    """Numbers N of the ``<prefix>N`` subfolders of ``folder`` (only committed writes when
    ``committed``); folder names only, no file contents."""
    fs, path, jvm = _hadoop_fs(spark, folder)
    if not fs.exists(path):
        return []
    numbers = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if committed and not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                continue
            numbers.append(int(name[len(prefix):]))
    return sorted(numbers)


def _with_batch_id(schema: StructType) -> StructType:
    return StructType([f for f in schema.fields if f.name != "batch_id"] + [StructField("batch_id", LongType())])


def read_batches(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Rows written by ``batch_folder_writer``, with their ``batch_id``.

    When ``compact`` has written a snapshot, the newest snapshot stands for every batch up
    to its number, and only later batch folders are listed and read.
    """
    full = _with_batch_id(schema)
    output = output.rstrip("/")
    snapshots = _numbered_folders(spark, f"{output}/_snapshot", "upto=", committed=True)
    upto = snapshots[-1] if snapshots else -1
    later = [f"{output}/batch_id={n}" for n in _numbered_folders(spark, output, "batch_id=", committed=False) if n > upto]
    if not later and not snapshots:
        return spark.createDataFrame([], full)
    batches = spark.read.schema(full).option("basePath", output).parquet(*later) if later else None
    if not snapshots:
        return batches
    snapshot = spark.read.schema(full).parquet(f"{output}/_snapshot/upto={upto}")
    return snapshot.unionByName(batches) if later else snapshot


def newest_rows(batches: DataFrame, keys: Sequence[str], order: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per key, with all its columns: the version with the greatest ``order`` tuple."""
    values = [c for c in batches.columns if c not in keys]
    best = F.max(F.struct(*[F.col(c).alias(f"_o_{c}") for c in order], *[F.col(c).alias(f"_v_{c}") for c in values]))
    picked = batches.groupBy(*keys).agg(best.alias("_b"))
    return picked.select(*keys, *[F.col(f"_b._v_{c}").alias(c) for c in values])


def latest_per_key(batches: DataFrame, keys: Sequence[str], order: Sequence[str] = ("batch_id",)) -> DataFrame:
    """One row per key: the version with the greatest ``order`` tuple (newest batch)."""
    return newest_rows(batches, keys, order).drop("batch_id")


def compact(spark: SparkSession, output: str, schema: StructType, keys: Sequence[str],
            order: Sequence[str] = ("batch_id",), before: int | None = None) -> int | None:
    """Writes the newest version of every key, as of the newest committed batch N (below ``before``, if given), to
    ``output/_snapshot/upto=N``; later reads start from it. Returns N (None if no batch).

    Batch folders are left in place; a batch being written while this runs is not included
    and is read after the snapshot.
    """
    done = [n for n in _numbered_folders(spark, output, "batch_id=", committed=True) if before is None or n < before]
    if not done:
        return None
    upto = done[-1]
    target = f"{output.rstrip('/')}/_snapshot/upto={upto}"
    fs, path, _ = _hadoop_fs(spark, f"{target}/_SUCCESS")
    if fs.exists(path):
        return upto
    rows = read_batches(spark, output, schema).filter(F.col("batch_id") <= upto)
    newest_rows(rows, keys, order).write.mode("overwrite").parquet(target)
    return upto
