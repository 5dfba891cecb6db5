"""Encyclopaedia dumps and the stored page tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("revision", T.StructType([
        T.StructField("text", T.StructType([T.StructField("_VALUE", T.StringType())]))])),
])


def read_article_dump(spark: SparkSession, path: str) -> DataFrame:
    """A MediaWiki XML dump (plain or bz2) as (page_id, title, text), one row per page.

    Spark's XML reader splits the file on ``<page>`` elements, so the dump
    is parsed in parallel without a single-process SAX pass.
    """
    pages = spark.read.format("xml").option("rowTag", "page").schema(PAGE_SCHEMA).load(path)
    return pages.select(F.col("id").alias("page_id"), "title",
                        F.col("revision.text._VALUE").alias("text"))
