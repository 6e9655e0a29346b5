"""Ordering, positions and rankings that stay distributed.

``with_position`` numbers rows in a global order without moving all rows into one task:
rows are range-partitioned, sorted and stored once, each stored partition is counted, and
the per-partition offsets (one row per partition, so a bounded broadcast) are added to the
row index inside its partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import checkpoint_root

ColumnLike = Column | str


def _cols(order: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def with_position(
    df: DataFrame,
    order: Sequence[ColumnLike],
    name: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds a 1-based ``name`` column giving each row's place in the global ``order``.

    Every row is kept; ties are numbered in an arbitrary but consistent way, so ``order``
    should end with a unique key when positions must be repeatable.

    The partitioned rows are stored in the shared checkpoint folder before they are counted.
    Range bounds come from a sample, so partitioning the same rows a second time could place
    them differently, and offsets counted there would not fit the rows numbered here.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    ranged = df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols).checkpoint()
    tagged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    # One row per partition: the broadcast is bounded by the partition count.
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(
        name, (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    ).drop("_part", "_row", "_first", "_offset")


def with_running_total(
    df: DataFrame,
    order: Sequence[ColumnLike],
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``name``, the sum of ``value`` over all rows that come earlier in the global ``order``.

    As for positions, rows are range-partitioned and stored, each partition is summed on its own, and the totals of
    earlier partitions (one row each) are added. Rows equal in ``order`` follow each other in any order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = _cols(order)
    ranged = df.repartitionByRange(parts, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(F.broadcast(offsets), "_part").withColumn(name, F.col("_offset") + F.col("_inside")).drop("_part", "_offset", "_inside")


def with_latest(
    df: DataFrame, key: str, order: str, value: str, name: str, num_partitions: int | None = None
) -> DataFrame:
    """Adds ``name``, the newest non-null ``value`` of the row's ``key`` at or before the row's ``order``.

    ``(key, order)`` is unique; rows without an ``order`` come before all others. Rows are range-partitioned and
    stored, so a key with a large share of them spans several tasks. Only the key that a partition begins with can
    reach back beyond it: one row per partition carries the newest value over.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, key, order).withColumn("_part", F.spark_partition_id()).checkpoint()
    newest = F.max(F.when(F.col(value).isNotNull(), F.struct(key, order, F.col(value).alias("_value")))).alias("_newest")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("_part").agg(newest).select("_part", F.last("_newest", ignorenulls=True).over(before).alias("_carried"))
    inside = Window.partitionBy("_part", key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = ranged.withColumn("_inside", F.last(value, ignorenulls=True).over(inside)).join(F.broadcast(carried), "_part")
    earlier = F.when(F.col(f"_carried.{key}") == F.col(key), F.col("_carried._value"))
    return filled.withColumn(name, F.coalesce("_inside", earlier)).drop("_part", "_inside", "_carried")


def top_n_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered 1..n in ``rank_col``.

    Filtering directly on ``row_number`` lets Spark plan a ``WindowGroupLimit`` that keeps
    only ``n`` rows per group on the map side before the shuffle, so a hot group is cut
    down before it reaches one task.
    """
    window = Window.partitionBy(*group).orderBy(*_cols(order))
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    return ranked.filter(F.col(rank_col) <= n)


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int, pos_col: str = "pos") -> DataFrame:
    """The first ``k`` rows in ``order`` with 1-based positions (a take-ordered plan)."""
    order_cols = _cols(order)
    head = df.orderBy(*order_cols).limit(k)
    return head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order_cols)))


def first_by(df: DataFrame, group: Sequence[str], best: Sequence[Column], keep: Sequence[str]) -> DataFrame:
    """One row per group: the row whose ``best`` tuple is smallest (a hash aggregate).

    ``best`` is compared as a struct, so ties fall through to later fields. ``keep`` names the
    columns to return from the winning row.
    """
    fields = [c.alias(f"_k{i}") for i, c in enumerate(best)] + [F.col(c).alias(c) for c in keep]
    winner = F.min(F.struct(*fields)).alias("_w")
    return df.groupBy(*group).agg(winner).select(*group, *[F.col("_w")[c].alias(c) for c in keep])


def with_group_position(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnLike],
    name: str = "pos",
    start: int = 0,
    size: str | None = None,
) -> DataFrame:
    """Numbers rows within each group in ``order``, starting at ``start``. ``size``, if given, names a
    further column for the group's number of rows.

    Unlike a window partitioned by the group, no group has to fit in one task: rows are
    numbered globally in ``(group, order)`` order, where range partitioning spreads a large
    group over several tasks, and each row subtracts its group's first number. The group
    starts are one row per group, aggregated map-side before they are joined back.
    """
    numbered = with_position(df, [*[F.col(g) for g in group], *_cols(order)], "_gpos")
    sizes = [F.count(F.lit(1)).alias(size)] if size else []
    starts = numbered.groupBy(*group).agg(F.min("_gpos").alias("_start"), *sizes)
    joined = numbered.join(starts, list(group))
    return joined.withColumn(name, (F.col("_gpos") - F.col("_start") + start)).drop("_gpos", "_start")


def _spread(df: DataFrame, key: str, order: Sequence[ColumnLike], num_partitions: int | None) -> DataFrame:
    """Rows range-partitioned on ``(key, *order)`` and tagged with their partition number.

    Every row of partition p precedes every row of partition p + 1 in that order, so a
    large key spans several consecutive partitions.
    """
    parts = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, F.col(key), *_cols(order))
    return ranged.withColumn("_part", F.spark_partition_id())


def ordered_concat(
    df: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """``(key, out)``: the non-null ``value``s of each key concatenated in ``order``.

    Two levels, so no key's rows are sorted in one task: each range partition concatenates
    its share of a key in order, then the (at most one per partition) pieces of a key are
    joined in partition order.
    """
    order_sql = ", ".join(f"`{c}`" for c in order)
    spread = _spread(df.filter(F.col(value).isNotNull()), key, [F.col(c) for c in order], num_partitions)
    pieces = spread.groupBy(key, "_part").agg(
        F.expr(f"listagg(`{value}`, '') WITHIN GROUP (ORDER BY {order_sql})").alias("_piece")
    )
    whole = F.expr("listagg(_piece, '') WITHIN GROUP (ORDER BY _part)")
    return pieces.groupBy(key).agg(whole.alias(out))


def sorted_collect(
    df: DataFrame,
    key: str,
    value: str,
    out: str,
    count: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """``(key, out[, count])``: every value of each key in ascending order, repeats kept.

    The sort runs per range partition of ``(key, value)``; the sorted pieces are then
    joined in partition order.
    """
    spread = _spread(df, key, [F.col(value)], num_partitions)
    pieces = spread.groupBy(key, "_part").agg(F.sort_array(F.collect_list(value)).alias("_piece"))
    ordered = F.sort_array(F.collect_list(F.struct(F.col("_part"), F.col("_piece"))))
    merged = pieces.groupBy(key).agg(ordered.alias("_pieces"))
    result = merged.select(key, F.flatten(F.transform("_pieces", lambda p: p["_piece"])).alias(out))
    if count:
        result = result.withColumn(count, F.size(out).cast("bigint"))
    return result
