"""Ranking within groups: top n, newest per key, first row by an order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    rank_col: str = "RANK") -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (ties must be broken in it).

    The literal bound lets Spark insert a group limit before the shuffle, so
    each task keeps at most n rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """The single first row of each key under ``order``."""
    return top_n_per_group(df, keys, order, 1, "_rank").drop("_rank")


def sortable(c: Column, descending: bool = False, nulls_last: bool = True) -> list[Column]:
    """Fields that make ``min`` of a struct follow one ordering key.

    ``min`` over structs compares fields left to right with nulls first; a
    leading null flag moves nulls to the end, negation reverses numbers.
    """
    flag = c.isNull() if nulls_last else c.isNotNull()
    value = -c if descending else c
    return [flag, value]


def first_by(values: list[Column], order: list[list[Column]]) -> Column:
    """Aggregate: the ``values`` struct of the group's first row under ``order``.

    ``order`` is a list of field groups from ``sortable``.  Being an ordinary
    aggregate, it gets map-side partial aggregation, unlike a window.
    """
    key = F.struct(*[f.alias(f"k{i}") for i, f in enumerate(
        [f for group in order for f in group])])
    return F.min_by(F.struct(*values), key)


def global_row_number(df: DataFrame, order: list[Column], name: str = "ROW_NUMBER") -> DataFrame:
    """Exact 1-based row number over the whole frame under ``order``.

    A window without partitions would move every row into one task.  Instead
    the rows are range-partitioned by ``order`` and numbered inside each
    partition; a tiny table of partition sizes turns that into a global
    number.  The sorted rows are checkpointed first so both passes see the
    same partitions.
    """
    from airtime.session import checkpoint_root
    checkpoint_root(df.sparkSession)
    pid, local = "__pid", "__mid"
    spark = df.sparkSession
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key, "true")
    sorted_rows = (df.orderBy(*order).withColumn(pid, F.spark_partition_id())
                   .withColumn(local, F.monotonically_increasing_id()))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    sizes = sorted_rows.groupBy(pid).agg(F.count(F.lit(1)).alias("__n"), F.min(local).alias("__first"))
    before_me = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(pid, "__first", F.coalesce(F.sum("__n").over(before_me), F.lit(0)).alias("__off"))
    spark.conf.set(key, before)
    out = sorted_rows.join(F.broadcast(offsets), pid)
    return out.withColumn(name, (F.col("__off") + F.col(local) - F.col("__first") + 1).cast("bigint")).drop(
        pid, local, "__off", "__first")
