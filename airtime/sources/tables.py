"""Access to the input tables of one data set, stored as Parquet by name."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_parquet(spark: SparkSession, *paths: str) -> DataFrame:
    """Scan Parquet files, folders or globs (local, HDFS or object store)."""
    return spark.read.parquet(*paths)


class Tables:
    """The named tables of a data set folder, ``<root>/<name>.parquet``.

    Raw tables are read lazily; derived, typed views that many jobs share
    (the typed catalogue) are built once per instance.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name))

    @property
    def tuning_events(self) -> DataFrame:
        return self.raw("tuning_events")

    @property
    def set_top_boxes(self) -> DataFrame:
        return self.raw("set_top_boxes")

    @property
    def ad_impressions(self) -> DataFrame:
        return self.raw("ad_impressions")

    @property
    def ad_campaigns(self) -> DataFrame:
        return self.raw("ad_campaigns")

    @property
    def channel_sources(self) -> DataFrame:
        return self.raw("channel_sources")

    @property
    def head_counts(self) -> DataFrame:
        return self.raw("head_counts")

    @property
    def articles(self) -> DataFrame:
        return self.raw("articles")

    @property
    def pages(self) -> DataFrame:
        return self.raw("pages")

    @property
    def raw_catalogue(self) -> DataFrame:
        """The catalogue exactly as dumped: thirty text columns."""
        return self.raw("program_catalog")

    @cached_property
    def catalogue_rows(self) -> DataFrame:
        """Every catalogue row, typed but not deduplicated."""
        from airtime.sources.catalogue import type_catalogue
        return type_catalogue(self.raw_catalogue)

    @cached_property
    def catalogue(self) -> DataFrame:
        """The typed catalogue with identical rows kept once."""
        return self.catalogue_rows.distinct()

    @cached_property
    def title_basics(self) -> DataFrame:
        from airtime.sources.titles import type_title_basics
        return type_title_basics(self.raw("title_basics"))

    @cached_property
    def title_ratings(self) -> DataFrame:
        from airtime.sources.titles import type_title_ratings
        return type_title_ratings(self.raw("title_ratings"))

    @cached_property
    def title_principals(self) -> DataFrame:
        from airtime.sources.titles import type_title_principals
        return type_title_principals(self.raw("title_principals"))

    @cached_property
    def person_names(self) -> DataFrame:
        from airtime.sources.titles import type_person_names
        return type_person_names(self.raw("person_names"))


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], query: str) -> DataFrame:
    """Register each frame as a temporary view under its name and run ``query``."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)
