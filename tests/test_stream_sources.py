"""Streams from any source, played back in order, with state that is forgotten and stores that are compacted."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F
from loglens.sources.tables import read_table
from loglens.streaming import sinks
from loglens.streaming import words as word_streams

START = dt.datetime(2026, 3, 1)


def message(camera, at, speed="50"):
    """A made-up camera message."""
    return json.dumps({"camera_id": camera, "car_id": "c", "event_time": at.strftime("%Y-%m-%d %H:%M:%S"), "speed": speed, "road_id": "r"})


@pytest.fixture
def text_folder(workdir):
    def land(lines, name):
        os.makedirs(workdir + "/in", exist_ok=True)
        with open(f"{workdir}/in/{name}", "w") as out:
            out.write("".join(line + "\n" for line in lines))
        return workdir + "/in"
    return land


def test_intervals_are_emitted_once_with_a_lateness_limit(spark, workdir):
    rows = [(START + dt.timedelta(seconds=i), f"w{i % 2} x") for i in range(60)]
    base = workdir + "/base"
    os.makedirs(base)
    lines = spark.createDataFrame(rows, "arrived timestamp, line string").withColumn("channel", F.lit("words"))
    for i in range(4):
        lines.filter((F.second("arrived") >= i * 15) & (F.second("arrived") < i * 15 + 15)).coalesce(1).write.mode("append").parquet(base + "/text_lines.parquet")
    word_streams.micro_batch_word_count(spark, base, output=workdir + "/out", watermark="6 seconds", max_files_per_trigger=1)
    emitted = spark.read.parquet(workdir + "/out").groupBy("window_start", "word").agg(F.count("*").alias("times"), F.sum("n").alias("n")).collect()
    assert {r.times for r in emitted} == {1}
    assert len({r.window_start for r in emitted}) == 17 and {r.n for r in emitted if r.word == "x"} == {3}


def test_running_jobs_compact_their_store(spark, workdir):
    """A snapshot every second batch; one that was cut off before its end is ignored and written again."""
    out = workdir + "/out"
    write = sinks.batch_folder_writer(out, keys=["k"], compact_every=2)
    frames = [spark.createDataFrame([(f"k{i % 3}", i), ("all", i)], "k string, v int") for i in range(7)]
    expected = {"k0": 6, "k1": 4, "k2": 5, "all": 6}
    for i, frame in enumerate(frames[:6]):
        write(frame, i)
    os.remove(out + "/_snapshot/upto=3/_SUCCESS")
    write(frames[4], 4)
    for i in (5, 6):
        write(frames[i], i)
    assert sorted(os.listdir(out + "/_snapshot")) == ["upto=1", "upto=3", "upto=5"]
    batches = sinks.read_batches(spark, out, frames[0].schema)
    assert {r.k: r.v for r in sinks.latest_per_key(batches, ["k"]).collect()} == expected
    assert not any("batch_id=2" in f for f in batches.inputFiles())
