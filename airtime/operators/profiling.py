"""Table profiling: value counts, column profiles, duplicate keys, histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def value_counts(df: DataFrame, cols: list[str], count_col: str = "ROWS") -> DataFrame:
    """Rows per value combination; nulls form their own group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def duplicate_keys(df: DataFrame, keys: list[str], count_col: str = "OCCURRENCES") -> DataFrame:
    """Keys seen on more than one row, with their row counts."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) > 1))


def profile_table(df: DataFrame, null_token: str | None = "NULL") -> DataFrame:
    """One row per column: rows, non-null, null-token and distinct counts.

    All columns are measured in a single aggregation pass; the result is then
    unpivoted to one row per column name.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for name in df.columns:
        c = F.col(f"`{name}`")
        aggs.append(F.count(c).alias(f"nn__{name}"))
        if null_token is not None:
            aggs.append(F.count_if(c == F.lit(null_token)).alias(f"nt__{name}"))
            kept = F.when(c != F.lit(null_token), c)
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"nt__{name}"))
            kept = c
        aggs.append(F.count_distinct(kept).alias(f"dv__{name}"))
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(name).alias("COLUMN_NAME"),
                 F.col("__rows").alias("ROWS"),
                 F.col(f"`nn__{name}`").alias("NON_NULL"),
                 F.col(f"`nt__{name}`").cast("bigint").alias("NULL_TEXT"),
                 F.col(f"`dv__{name}`").alias("DISTINCT_VALUES"))
        for name in df.columns])
    return wide.select(F.inline(rows))


def histogram(df: DataFrame, measures: list[str], bins: int = 10) -> DataFrame:
    """Equal-width histograms with density and a fitted normal curve.

    Per measure over its non-null values: lo, hi and width (hi - lo) / bins; a
    value falls in bin min(bins, 1 + floor((v - lo) / width)), or bin 1 when
    the width is 0.  Statistics come from one small global aggregate that is
    broadcast back to the rows.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("v"))
        for m in measures])).alias("x")).select("x.*").where(F.col("v").isNotNull())
    stats = long.groupBy("measure").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("n"),
        F.avg("v").alias("mu"), F.stddev_pop("v").alias("sd"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    binned = (long.join(F.broadcast(stats), "measure")
              .withColumn("bin", F.when(F.col("w") == 0, F.lit(1)).otherwise(
                  F.least(F.lit(bins), 1 + F.floor((F.col("v") - F.col("lo")) / F.col("w")))
              ).cast("int"))
              .groupBy("measure", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("*", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    lower = F.col("lo") + (F.col("bin") - 1) * F.col("w")
    upper = F.col("lo") + F.col("bin") * F.col("w")
    centre = (lower + upper) / 2
    out = (grid.join(binned, ["measure", "bin"], "left")
           .withColumn("count", F.coalesce(F.col("count"), F.lit(0)).cast("bigint")))
    normal = (F.exp(-0.5 * F.pow((centre - F.col("mu")) / F.col("sd"), 2))
              / (F.col("sd") * F.sqrt(F.lit(2 * 3.141592653589793))))
    return out.select(
        "measure", F.col("bin").cast("int").alias("bin"),
        lower.alias("lower"), upper.alias("upper"), "count",
        F.when(F.col("w") != 0, F.col("count") / (F.col("n") * F.col("w"))).alias("density"),
        F.when(F.col("sd") != 0, normal).alias("normal"))
