"""Title and person dumps: tab-separated text with ``\\N`` for missing values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airtime.sources.catalogue import parse_integer

MISSING = "\\N"

TITLE_BASICS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in [
    "tconst", "titleType", "primaryTitle", "originalTitle", "isAdult",
    "startYear", "endYear", "runtimeMinutes", "genres"]])
TITLE_RATINGS_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.StringType()),
    T.StructField("numVotes", T.StringType())])
TITLE_PRINCIPALS_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in [
    "tconst", "ordering", "nconst", "category", "job", "characters"]])
PERSON_NAMES_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in [
    "nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
    "knownForTitles"]])


def read_tsv(spark: SparkSession, path: str, schema: T.StructType,
             header: bool = True) -> DataFrame:
    """Read a dump with a declared schema, tab separator, no quoting, ``\\N`` null."""
    return (spark.read.schema(schema).option("sep", "\t").option("quote", "")
            .option("header", str(header).lower()).option("nullValue", MISSING)
            .csv(path))


def _missing(c: Column) -> Column:
    return F.when(c == F.lit(MISSING), F.lit(None)).otherwise(c)


def _text(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if dict(df.dtypes)[name] != "string":
        c = c.cast("string")
    return _missing(c)


def _number(df: DataFrame, name: str, to: str) -> Column:
    kind = dict(df.dtypes)[name]
    if kind == "string":
        c = _missing(F.col(name))
        if to in ("int", "bigint"):
            return parse_integer(c, to)
        return c.try_cast(to)
    return F.col(name).try_cast(to)


def type_title_basics(df: DataFrame) -> DataFrame:
    """Typed title records: years and runtime as int, genres as a list."""
    genres = _text(df, "genres")
    return df.select(
        _text(df, "tconst").alias("tconst"),
        _text(df, "titleType").alias("titleType"),
        _text(df, "primaryTitle").alias("primaryTitle"),
        _text(df, "originalTitle").alias("originalTitle"),
        _number(df, "isAdult", "int").alias("isAdult"),
        _number(df, "startYear", "int").alias("startYear"),
        _number(df, "endYear", "int").alias("endYear"),
        _number(df, "runtimeMinutes", "int").alias("runtimeMinutes"),
        F.when(genres.isNotNull(), F.split(genres, ",", -1)).alias("genres"),
    )


def type_title_ratings(df: DataFrame) -> DataFrame:
    return df.select(
        _text(df, "tconst").alias("tconst"),
        _number(df, "averageRating", "double").alias("averageRating"),
        _number(df, "numVotes", "bigint").alias("numVotes"),
    )


def type_title_principals(df: DataFrame) -> DataFrame:
    return df.select(
        _text(df, "tconst").alias("tconst"),
        _number(df, "ordering", "int").alias("ordering"),
        _text(df, "nconst").alias("nconst"),
        _text(df, "category").alias("category"),
        _text(df, "job").alias("job"),
        _text(df, "characters").alias("characters"),
    )


def type_person_names(df: DataFrame) -> DataFrame:
    return df.select(
        _text(df, "nconst").alias("nconst"),
        _text(df, "primaryName").alias("primaryName"),
        _number(df, "birthYear", "int").alias("birthYear"),
        _number(df, "deathYear", "int").alias("deathYear"),
        _text(df, "primaryProfession").alias("primaryProfession"),
        _text(df, "knownForTitles").alias("knownForTitles"),
    )
