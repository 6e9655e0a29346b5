"""Readers and writers, each checked by reading the output back from a fresh folder."""

import glob
import os
from loglens.plans import web as web_plans
from loglens.sources import files
from tests import oracle


def _lines(folder):
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return out


def test_host_folders_hold_their_rows(spark, workdir):
    out = os.path.join(workdir, "hosts")
    rows = web_plans.url_hits_by_host_folders(spark, oracle.data_dir("sf0.01"), out)
    back = spark.read.parquet(out)
    assert sorted(oracle.spark_rows(back.select("host", "url", "hits"))) == sorted(oracle.spark_rows(rows))


def test_files_inventory_ingest_export(spark, workdir):
    root = os.path.join(workdir, "tree")
    os.makedirs(os.path.join(root, "a", "b"))
    contents = {"top.txt": b"top", "a/one two+%.html": "ü".encode(), "a/b/empty.html": b"", "a/b/two.bin": bytes(range(256))}
    for rel, data in contents.items():
        with open(os.path.join(root, rel), "wb") as fh:
            fh.write(data)
    inv = {r.name: r.length for r in files.file_inventory(spark, root).collect()}
    assert inv == {os.path.basename(k): len(v) for k, v in contents.items()}
    cells = files.ingest_files(spark, root, "file", "content")
    got = {r.row_key: bytes(r.value) for r in cells.collect()}
    assert got == {os.path.basename(k): v for k, v in contents.items()}
    unsafe = spark.createDataFrame([("../x", "file", "content", bytearray(b"no"), 1), ("a/b", "file", "content", bytearray(b"no"), 1)],
                                   "row_key string, family string, qualifier string, value binary, ts long")
    target = os.path.join(workdir, "export")
    written = files.export_files(cells.unionByName(unsafe), target, "file", "content")
    assert {r.name: r.length for r in written.collect()} == {os.path.basename(k): len(v) for k, v in contents.items()}
    for rel, data in contents.items():
        with open(os.path.join(target, os.path.basename(rel)), "rb") as fh:
            assert fh.read() == data
    assert not os.path.exists(os.path.join(workdir, "x"))


def test_python_tasks_run_without_the_package_on_executors(tmp_path):
    import subprocess
    import sys
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    tree = tmp_path / "tree"
    (tree / "a").mkdir(parents=True)
    (tree / "a" / "x.html").write_bytes(b"abc")
    (tree / "empty.txt").write_bytes(b"")
    script = (
        f"import sys; sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.showConsoleProgress', 'false').getOrCreate()\n"
        "from loglens.sources import files\n"
        f"print(sorted((r.name, r.length) for r in files.file_inventory(spark, {str(tree)!r}).collect()))\n"
        f"print(files.export_files(files.ingest_files(spark, {str(tree)!r}), {str(tmp_path / 'out')!r}).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert done.stdout.split("\n")[-3:-1] == ["[('empty.txt', 0), ('x.html', 3)]", "2"]


def test_deep_trees_are_listed_level_by_level(spark, workdir):
    """One top folder holds everything: its subfolders still go to several tasks, and sizes add up at each level."""
    import os
    from loglens.sources import files
    sizes = {}
    for i in range(40):
        folder = os.path.join(workdir, "top", f"part {i % 7}", "x" * (i % 3 + 1))
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, f"{i}.bin"), "wb") as out:
            out.write(b"." * i)
        parts = os.path.relpath(folder, workdir).split("/")
        for n in range(len(parts)):
            total = sizes.setdefault("/".join(parts[: n + 1]), [0, 0])
            total[0], total[1] = total[0] + 1, total[1] + i
    os.makedirs(os.path.join(workdir, "empty"))
    assert sorted((r.name, r.length) for r in files.file_inventory(spark, workdir).collect()) == sorted((f"{i}.bin", i) for i in range(40))
    assert {r.folder: [r.files, r.bytes] for r in files.folder_sizes(spark, workdir).collect()} == sizes
    assert files.file_inventory(spark, workdir, recursive=False).count() == 0
    assert files.folder_sizes(spark, workdir + "/empty").count() == 0
