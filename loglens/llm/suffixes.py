"""Removal of byte strings that already occur earlier, found through buckets of suffixes.

Suffixes begin in buckets of equal first bytes. A bucket is refined by the buckets that its
suffixes have at a later offset, which doubles the compared length each time, up to 32 bytes or a third
of the searched length. The least bucket that lies in a window stands for it, and windows that share
it are compared by digests of their whole text. Buckets are named by content instead of by rank, so
tasks agree on them without a global sort.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loglens.llm.hashing import least_positions, refine, slices
from loglens.llm.repeats import Units, covered, with_spans
from loglens.sources.tables import read_table


def byte_buckets(texts: list[bytes], width: int) -> Units:
    """Bytes of the texts; a window's piece is the lowest refined bucket that begins and ends in it."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    last = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)))
    first = np.append(0, last[:-1])
    held = min(32, 1 << (max(1, width // 3).bit_length() - 1))
    # Buckets of up to 8 bytes are the bytes themselves.
    ids, size = data, 1
    for kind in (np.uint16, np.uint32, np.uint64):
        if size * 2 <= held and len(ids) > size:
            ids = (ids[:-size].astype(kind) << kind(8 * size)) | ids[size:]
            size *= 2
    ids = refine(ids.astype(np.uint64), size, held)
    piece = name = np.zeros(0, np.int64)
    if len(data) >= width:
        piece = least_positions(ids * np.uint64(0x9E3779B97F4A7C15), width - held + 1)
        name = ids[piece]
    return Units(ids, held, first, last, piece, name)


def _keep_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, texts in slices(batch):
            kept, removed, runs = [], [], []
            for text, spans in zip(texts, part.column("spans").to_pylist()):
                gone = covered(spans, len(text))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                removed.append(int(gone.sum()))
                runs.append(int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)))
            yield pa.RecordBatch.from_pydict({
                "row": part.column("row"), "kept": pa.array(kept, pa.binary()),
                "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(runs, pa.int64())})


def drop_repeated_bytes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 100) -> DataFrame:
    """``(row, kept, n_bytes, n_removed, n_spans)`` for every row: UTF-8 texts without their repeated strings.

    Removes each byte that lies in a string of ``width`` bytes which also starts earlier: in a text
    with a smaller id, or before it in the same text. Strings never cross texts. ``kept`` is binary,
    since a cut may fall inside a character; ``n_spans`` counts the removed runs.
    ``row`` is a struct of all columns of the input row.

    Null and empty texts give empty bytes. A null id comes first. Different texts under one id are
    ordered by a digest; rows that repeat both id and text count as one text and stay alike. An empty
    table gives an empty result. The input row stays packed, so its column names cannot clash.
    """
    found = with_spans(df, id_col, text_col, width, byte_buckets, keep_first=True)
    schema = StructType([found.schema["row"], *StructType.fromDDL("kept binary, n_bytes long, n_removed long, n_spans long")])
    return found.mapInArrow(_keep_bytes, schema)


def repeated_byte_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed as parts of 100-byte strings that start earlier, digest of the rest."""
    kept = drop_repeated_bytes(read_table(spark, sf_dir, "documents").select("doc_id", "text"), width=100)
    return kept.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
