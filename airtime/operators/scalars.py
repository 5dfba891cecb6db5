"""Attaching one-row aggregates (totals, global statistics) to every row.

The one-row frame becomes a scalar subquery: Spark computes it once, in its
own small job, and inlines the value into the projection of the large side,
so no join (and no Cartesian product) is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with every column of the one-row frame ``one_row`` added."""
    packed = one_row.select(F.struct(*[F.col(f"`{c}`") for c in one_row.columns]).alias("_v")).scalar()
    return df.withColumn("__scalars", packed).select(
        *[F.col(f"`{c}`") for c in df.columns],
        *[F.col("__scalars")[c].alias(c) for c in one_row.columns])
