"""Writers for derived tables and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  single_file: bool = False) -> None:
    """Write Parquet; ``mode`` is overwrite, append or errorifexists.

    ``single_file`` funnels the rows through one task and is meant for small
    result tables that a person or a plotting tool reads, never for facts.
    """
    if single_file:
        df = df.coalesce(1)
    df.write.mode(mode).parquet(path)


def write_csv(df: DataFrame, path: str, header: bool = True, quote: bool = True,
              single_file: bool = True, mode: str = "overwrite") -> None:
    """Export as CSV with a header; quoting can be switched off."""
    if single_file:
        df = df.coalesce(1)
    writer = (df.write.mode(mode).option("header", str(header).lower())
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false"))
    if not quote:
        writer = writer.option("quote", "").option("escape", "")
    writer.csv(path)


def write_partitioned(df: DataFrame, path: str, by: list[str],
                      dynamic: bool = True) -> None:
    """Lay a fact table out in ``by`` folders.

    Rows are first rebalanced on the folder keys so each folder gets few
    files, while adaptive execution splits a hot folder's rows over several
    tasks instead of one.  With ``dynamic`` the overwrite replaces only the folders
    present in ``df``; every other folder stays as it was.  Spark writes each
    task's files to a staging area and moves them at job commit, so a failed
    or stopped run leaves no partial folder behind.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic" if dynamic else "static")
    try:
        (df.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by)
         .parquet(path))
    finally:
        spark.conf.set(key, before)
