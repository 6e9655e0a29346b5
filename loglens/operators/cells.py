"""Wide-column store operations on long-form cells ``(row_key, family, qualifier, value, ts)``.

The store is a DataFrame, and so are the keys, coordinates and changes applied to it. Every
operation returns a new cell table; none writes over its input. A cell's current value is
its newest put: greatest ``ts``, and at equal ``ts`` the greatest value (byte order).
Comparisons of names and values are exact and case-sensitive; Spark compares strings by
their UTF-8 bytes, which is the store's key order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.text import ascii_integer
from loglens.operators.ordering import with_position

CELL = ["row_key", "family", "qualifier"]
COLUMNS = ["row_key", "family", "qualifier", "value", "ts"]


def current_cells(puts: DataFrame) -> DataFrame:
    """Folds puts into the store: one row per cell with its newest value and ``ts``."""
    newest = F.max(F.struct(F.col("ts"), F.col("value"))).alias("_w")
    folded = puts.groupBy(*CELL).agg(newest)
    return folded.select(*CELL, F.col("_w.value").alias("value"), F.col("_w.ts").alias("ts"))


def upsert_cells(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Merges a batch of puts into stored cells; insert and update are the same put.

    A batch put wins over the stored cell when its ``ts`` is newer or equal; within the
    batch the newest put wins (equal ``ts``: greater value). Untouched cells keep their state.
    """
    tagged = cells.select(*COLUMNS, F.lit(0).alias("_src")).unionByName(
        puts.select(*COLUMNS, F.lit(1).alias("_src"))
    )
    newest = F.max(F.struct(F.col("ts"), F.col("_src"), F.col("value"))).alias("_w")
    merged = tagged.groupBy(*CELL).agg(newest)
    return merged.select(*CELL, F.col("_w.value").alias("value"), F.col("_w.ts").alias("ts"))


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Removes every cell of the rows named in ``keys.row_key``."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def delete_cells(cells: DataFrame, coords: DataFrame) -> DataFrame:
    """Removes the cells at exactly the given ``(row_key, family, qualifier)`` coordinates."""
    return cells.join(coords.select(*CELL).distinct(), CELL, "left_anti")


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells, with timestamps, of the rows named in ``keys.row_key``."""
    return cells.join(keys.select("row_key"), "row_key", "left_semi")


def get_cells(cells: DataFrame, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """One column (family and qualifier) of the given rows."""
    column = cells.filter((F.col("family") == family) & (F.col("qualifier") == qualifier))
    return get_rows(column, keys)


def scan_cells(cells: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Cells with ``start <= row_key < stop`` numbered in key order (row, family, qualifier)."""
    scanned = cells
    if start is not None:
        scanned = scanned.filter(F.col("row_key") >= start)
    if stop is not None:
        scanned = scanned.filter(F.col("row_key") < stop)
    return with_position(scanned, CELL).select(*COLUMNS, "pos")


def _compare(op: str, value: Column, text: str) -> Column:
    if op == "=":
        return value == text
    if op == "!=":
        return value != text
    if op == ">":
        return value > text
    if op == ">=":
        return value >= text
    if op == "<":
        return value < text
    if op == "<=":
        return value <= text
    if op == "contains":
        return F.lower(value).contains(text.lower())
    raise ValueError(f"unknown comparison {op!r}")


def passing_rows(
    cells: DataFrame,
    conditions: Sequence[tuple[str, str, str, str]],
    combine: str = "any",
    keep_missing: bool = True,
) -> DataFrame:
    """Row keys whose cells satisfy ``conditions`` of ``(family, qualifier, op, text)``.

    A row lacking the tested cell passes that condition when ``keep_missing`` is set.
    ``combine`` is ``any`` or ``all``. One aggregate per row, with no per-condition join.
    """
    aggs = []
    for i, (family, qualifier, op, text) in enumerate(conditions):
        at = (F.col("family") == family) & (F.col("qualifier") == qualifier)
        aggs.append(F.max(at.cast("int")).alias(f"_p{i}"))
        aggs.append(F.max((at & _compare(op, F.col("value"), text)).cast("int")).alias(f"_m{i}"))
    per_row = cells.groupBy("row_key").agg(*aggs)
    verdicts = []
    for i in range(len(conditions)):
        ok = F.col(f"_m{i}") == 1
        if keep_missing:
            ok = ok | (F.col(f"_p{i}") == 0)
        verdicts.append(ok)
    passed = verdicts[0]
    for v in verdicts[1:]:
        passed = (passed | v) if combine == "any" else (passed & v)
    return per_row.filter(passed).select("row_key")


def select_rows(
    cells: DataFrame,
    conditions: Sequence[tuple[str, str, str, str]],
    combine: str = "any",
    keep_missing: bool = True,
) -> DataFrame:
    """Whole rows (all their cells) passing ``conditions`` (see ``passing_rows``)."""
    return cells.join(passing_rows(cells, conditions, combine, keep_missing), "row_key", "left_semi")


def select_rows_any(cells: DataFrame, equals: Sequence[tuple[str, str, str]], keep_missing: bool = True) -> DataFrame:
    """Whole rows where any ``(family, qualifier) == value`` holds."""
    return select_rows(cells, [(f, q, "=", v) for f, q, v in equals], "any", keep_missing)


def select_qualifiers(cells: DataFrame, prefixes: Sequence[str] = (), exact: Sequence[str] = ()) -> DataFrame:
    """Cells whose qualifier starts with one of ``prefixes`` or equals one of ``exact``."""
    hit = F.lit(False)
    for p in prefixes:
        hit = hit | F.col("qualifier").startswith(p)
    for q in exact:
        hit = hit | (F.col("qualifier") == q)
    return cells.filter(hit)


def select_row_keys(cells: DataFrame, pattern: str) -> DataFrame:
    """All cells of rows whose key matches the regular expression (searched anywhere)."""
    return cells.filter(F.col("row_key").rlike(pattern))


def cells_as_table(puts: DataFrame, columns: Mapping[str, tuple[str, str, str]]) -> DataFrame:
    """One typed row per row key: ``columns`` maps a column's name to its family, qualifier and type.

    A column holds the cell's newest put. The type ``string`` gives its value as stored, ``bigint`` the
    number it spells in ASCII digits, or null if it spells none; older puts never stand in for it.
    Missing cells are null, and rows without any of the columns are kept.

    One aggregate over the puts folds and turns them at once, combined inside every task, so a row key
    with a large share of the puts is no burden.
    """
    newest = [
        F.max(F.when((F.col("family") == family) & (F.col("qualifier") == qualifier), F.struct("ts", "value"))).alias(f"_{i}")
        for i, (family, qualifier, _) in enumerate(columns.values())
    ]
    wide = puts.groupBy("row_key").agg(*newest)
    typed = []
    for i, (name, (_, _, kind)) in enumerate(columns.items()):
        value = F.col(f"_{i}.value")
        if kind not in ("string", "bigint"):
            raise ValueError(f"unknown column type {kind!r}")
        typed.append((ascii_integer(value) if kind == "bigint" else value).alias(name))
    return wide.select("row_key", *typed)
