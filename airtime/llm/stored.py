"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from airtime.session import scratch_path


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs no more than
    its own tasks, and steps that read the table more than once agree.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
