"""Folders of files as tables: listing, bulk ingest into cells and bulk export of cells.

Listing is distributed: a tree is listed level by level, and the folders of each level are dealt to
all tasks, which list them through pyarrow's filesystem layer (local, HDFS, S3, GCS and others). So a tree
with millions of files is never enumerated in one place, even if it lies below a single top folder. File contents are read by
Spark's ``binaryFile`` source, split per file across tasks; that source skips empty files,
which the listing adds back with an empty value.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from urllib.parse import urlparse

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import scratch_path
from loglens.sources.tables import stored

# The listing and writing functions below run in Python tasks. Shipping this module's code
# with them (rather than a reference to it) means executors need only pandas and pyarrow,
# not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INVENTORY_SCHEMA = "path string, name string, length bigint, modified timestamp"


def _fs_and_path(uri: str):
    """A pyarrow filesystem and the path inside it for a URI or a plain local path."""
    from pyarrow import fs

    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return fs.LocalFileSystem(), parsed.path if parsed.scheme else uri
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem, path


def _qualify(uri_root: str, path: str) -> str:
    parsed = urlparse(uri_root)
    if parsed.scheme in ("", "file"):
        return "file:" + path
    return f"{parsed.scheme}://{parsed.netloc}/{path.lstrip('/')}"


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    from pyarrow import fs

    for batch in batches:
        for root, folder in zip(batch["root"], batch["folder"]):
            filesystem, _ = _fs_and_path(root)
            rows = [
                (root, i.path, _qualify(root, i.path), i.base_name, int(i.size or 0), i.mtime, i.type == fs.FileType.Directory)
                for i in filesystem.get_file_info(fs.FileSelector(folder, recursive=False))
            ]
            frame = pd.DataFrame(rows, columns=["root", "folder", "path", "name", "length", "modified", "is_folder"])
            frame["modified"] = pd.to_datetime(frame["modified"], utc=True)
            yield frame


def file_inventory(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """``(path, name, length, modified)`` for every regular file below ``root``.

    Empty files are included; folders are not. Each level of the tree is listed by one Spark job over the
    folders that the level above has shown; the driver sees none of their names.
    """
    _, base = _fs_and_path(root)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    level, files = spark.createDataFrame([(root, base)], "root string, folder string"), None
    while True:
        listed = stored(level.mapInPandas(_list_folders, f"root string, folder string, {INVENTORY_SCHEMA}, is_folder boolean"), "listing")
        found = listed.filter(~F.col("is_folder")).select("path", "name", "length", "modified")
        files = found if files is None else files.unionByName(found)
        folders = listed.filter("is_folder").select("root", "folder")
        if not recursive or folders.isEmpty():
            return files
        level = folders.repartition(tasks)


def folder_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``(folder, files, bytes)`` for every folder below ``root`` that holds a file at any depth.

    Folders are named by their path from the root. Files are summed per folder first, and then added to
    each folder above, so the work above the files grows with the number of folders only.
    """
    start = len(_qualify(root, _fs_and_path(root)[1]).rstrip("/")) + 2
    parts = F.split(F.substring("path", start, 1 << 30), "/")
    direct = file_inventory(spark, root).groupBy(F.slice(parts, 1, F.size(parts) - 1).alias("parts")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    above = F.transform(F.sequence(F.lit(1), F.size("parts")), lambda n: F.array_join(F.slice("parts", F.lit(1), n), "/"))
    spread = direct.filter(F.size("parts") > 0).select(F.explode(above).alias("folder"), "files", "bytes")
    return spread.groupBy("folder").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))


def ingest_files(spark: SparkSession, root: str, family: str = "file", qualifier: str = "content") -> DataFrame:
    """One cell per file below ``root``: ``row_key`` is the file name, ``value`` its exact bytes
    (empty files give an empty value), ``ts`` its modification time in epoch milliseconds."""
    contents = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
        .select(
            # File names come URI-escaped ('%20' for a space; '+' is left as it is).
            F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("row_key"),
            F.col("content").alias("value"),
            F.unix_millis(F.col("modificationTime")).alias("ts"),
        )
    )
    empty = file_inventory(spark, root).filter(F.col("length") == 0).select(
        F.col("name").alias("row_key"), F.lit(b"").cast("binary").alias("value"), F.unix_millis("modified").alias("ts")
    )
    cells = contents.unionByName(empty)
    return cells.select("row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"), "value", "ts")


def safe_key(col) -> F.Column:
    """True for keys that stay inside the target folder: no slash, backslash or '..'."""
    return (
        col.isNotNull() & (col != "") & ~col.contains("/") & ~col.contains("\\") & ~col.contains("..")
    )


def _writer(target: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, base = _fs_and_path(target)
        filesystem.create_dir(base, recursive=True)
        for batch in batches:
            names, sizes = [], []
            for key, value in zip(batch["row_key"], batch["value"]):
                data = bytes(value)
                with filesystem.open_output_stream(f"{base.rstrip('/')}/{key}") as out:
                    out.write(data)
                names.append(key)
                sizes.append(len(data))
            yield pd.DataFrame({"name": names, "length": sizes})

    return write


def export_files(cells: DataFrame, target: str, family: str = "file", qualifier: str = "content") -> DataFrame:
    """Writes every cell at ``family:qualifier`` to ``<target>/<row_key>`` and returns
    ``(name, length)`` of the files written.

    Keys that would leave ``target`` are rejected. Each task writes its own rows, so a
    retried task rewrites the same files with the same bytes. The written list is stored
    once next to the job's scratch data, so the files are written by exactly one action.
    """
    chosen = cells.filter(
        (F.col("family") == family) & (F.col("qualifier") == qualifier) & F.col("value").isNotNull()
    ).filter(safe_key(F.col("row_key")))
    written = chosen.select("row_key", "value").mapInPandas(_writer(target), "name string, length bigint")
    manifest = scratch_path(cells.sparkSession, "export-manifest")
    written.write.parquet(manifest)
    return cells.sparkSession.read.parquet(manifest)
