"""Streaming jobs: several micro-batches, restarts from the checkpoint, equality with batch."""

import os

import pyarrow.parquet as pq
import pytest
from loglens.streaming import words as word_streams
from tests import oracle


@pytest.fixture(scope="module")
def pieces(tmp_path_factory):
    """The text and camera tables cut into four time-ordered pieces each."""
    base = oracle.data_dir("sf0.01")
    out = {}
    for name, order in (("text_lines", "arrived"), ("camera_messages", "ts")):
        table = pq.read_table(os.path.join(base, f"{name}.parquet")).sort_by(order)
        n = table.num_rows
        out[name] = [table.slice(i * n // 4, (i + 1) * n // 4 - i * n // 4) for i in range(4)]
    out["blocklist"] = [pq.read_table(os.path.join(base, "blocklist.parquet"))]
    return out


def _land(pieces, folder, upto):
    """Writes the first ``upto`` pieces of each stream table (and the whole static tables)."""
    for name, parts in pieces.items():
        if name == "blocklist":
            if not os.path.exists(os.path.join(folder, "blocklist.parquet")):
                pq.write_table(parts[0], os.path.join(folder, "blocklist.parquet"))
            continue
        os.makedirs(os.path.join(folder, f"{name}.parquet"), exist_ok=True)
        for i in range(upto):
            path = os.path.join(folder, f"{name}.parquet", f"part-{i}.parquet")
            if not os.path.exists(path):
                pq.write_table(parts[i], path)


def _rows(df):
    return sorted(oracle.spark_rows(df), key=repr)


def test_windowed_counts_equal_sql(spark, pieces, workdir):
    from loglens.plans import words
    data = os.path.join(workdir, "in")
    _land(pieces, data, 4)
    con = oracle.duck(oracle.data_dir("sf0.01"))
    got = word_streams.sliding_word_count(spark, data, max_files_per_trigger=1)
    oracle.assert_same(got, con, words.SLIDING_WORD_COUNT_SQL)
