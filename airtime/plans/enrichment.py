"""Series enrichment from title and person records.

Series titles from the catalogue are matched to television-series title
records on a normalised key (lower case, blanks trimmed), the newest record
wins, and genres, rating and a JSON cast list are attached.  Title dumps can
be large; the series key list is the small side and is broadcast after a
size check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.joins import broadcast_if_small, lookup_join
from airtime.operators.ranking import latest_per_key
from airtime.operators.scalars import attach_scalars
from airtime.plans.preference import episode_features, series_features
from airtime.sources.tables import Tables

MISSING_RATING = -9999.0
MISSING_VOTES = -999999


def title_key(c: Column) -> Column:
    """Normalised title: lower case, surrounding blanks removed."""
    return F.lower(F.trim(c))


def series_keys(series: DataFrame) -> DataFrame:
    return series.select(title_key(F.col("MASTER_TITLE")).alias("MASTER_KEY")).distinct()


def match_series_records(keys: DataFrame, basics: DataFrame, latest_year: int = 2018) -> DataFrame:
    """Newest tvSeries record (started by ``latest_year``) per series key.

    A record matches on its primary or original title; ties on start year go
    to the smaller id.
    """
    records = basics.where((F.col("titleType") == "tvSeries") & (F.col("startYear") <= latest_year))
    by_title = records.select(title_key(F.col("primaryTitle")).alias("MASTER_KEY"), "tconst", "startYear")
    by_original = records.select(title_key(F.col("originalTitle")).alias("MASTER_KEY"), "tconst",
                                 "startYear")
    candidates = by_title.unionByName(by_original).distinct()
    matched = candidates.join(broadcast_if_small(keys), "MASTER_KEY")
    return latest_per_key(matched, ["MASTER_KEY"], [F.col("startYear").desc(), F.col("tconst").asc()])


def credit_rows(tconsts: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Credits (category, characters, person name, known-for) of the given records."""
    mine = principals.join(broadcast_if_small(tconsts.select("tconst").distinct()), "tconst", "left_semi")
    return mine.join(names.select("nconst", "primaryName", "knownForTitles"), "nconst").select(
        "tconst", "category", "characters", "primaryName", "knownForTitles")


def cast_json(credits: DataFrame) -> DataFrame:
    """Per record, ``{"casts":[{"cast":{...}}, ...]}`` over distinct, sorted credits.

    Double quotes in characters become spaces; missing fields are JSON null.
    """
    entries = credits.select(
        "tconst",
        F.struct(F.col("category").alias("category"), F.col("primaryName").alias("PrimaryName"),
                 F.col("knownForTitles").alias("knownForTitles"),
                 F.regexp_replace(F.col("characters"), '"', " ").alias("characters")).alias("c")
    ).distinct()
    grouped = entries.groupBy("tconst").agg(F.sort_array(F.collect_list("c")).alias("cs"))
    doc = F.struct(F.transform("cs", lambda c: F.struct(c.alias("cast"))).alias("casts"))
    return grouped.select("tconst", F.to_json(doc, {"ignoreNullFields": "false"}).alias("imdb_cast_details"))


def enrich_series(series: DataFrame, basics: DataFrame, ratings: DataFrame,
                  principals: DataFrame, names: DataFrame) -> DataFrame:
    """Newest matching tvSeries record per series key, with genres, type, rating, votes and a JSON cast list."""
    best = match_series_records(series_keys(series), basics)
    rec = best.join(basics.select("tconst", "titleType", "genres"), "tconst")
    rec = rec.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
    casts = cast_json(credit_rows(best, principals, names))
    rec = rec.join(casts, "tconst", "left")
    return rec.select(
        "MASTER_KEY", F.col("tconst").alias("imdb_program_id"),
        F.coalesce(F.array_join("genres", ","), F.lit("")).alias("imdb_genres"),
        F.col("titleType").alias("imdb_titleType"),
        F.coalesce(F.col("averageRating"), F.lit(MISSING_RATING)).alias("imdb_averageRating"),
        F.coalesce(F.col("numVotes"), F.lit(MISSING_VOTES).cast("bigint")).alias("imdb_numVotes"),
        "imdb_cast_details")


def series_credits(enriched: DataFrame, principals: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct credits (role, characters, person, known-for titles) of each matched series record."""
    ids = enriched.select(F.col("imdb_program_id").alias("tconst"))
    return credit_rows(ids, principals, names).select(
        F.col("tconst").alias("imdb_program_id"), "category", "characters", "primaryName",
        "knownForTitles").distinct()


def most_common_series_word(basics: DataFrame) -> DataFrame:
    """One-row frame: first word (lower case) of the most common tvSeries title."""
    series = basics.where(F.col("titleType") == "tvSeries")
    counts = series.groupBy("primaryTitle").agg(F.count(F.lit(1)).alias("_n"))
    word = F.lower(F.element_at(F.split(F.trim(F.col("primaryTitle")), r"\s+"), 1))
    return (counts.select("_n", word.alias("_needle"))
            .orderBy(F.col("_n").desc(), F.col("_needle").asc()).limit(1).select("_needle"))


def search_titles(basics: DataFrame, needle: str | None = None,
                  title_type: str = "tvSeries") -> DataFrame:
    """Records of a type whose primary title contains the needle, case-blind, literally."""
    rows = basics.where(F.col("titleType") == title_type)
    if needle is None:
        rows = attach_scalars(rows, most_common_series_word(basics))
    else:
        rows = rows.withColumn("_needle", F.lit(needle))
    return (rows.where(F.lower(F.col("primaryTitle")).contains(F.lower(F.col("_needle"))))
            .select("tconst", "primaryTitle", F.col("startYear").cast("string").alias("startYear"),
                    F.array_join("genres", ",").alias("genres")))


def search_titles_raw(raw_basics: DataFrame, typed_basics: DataFrame, needle: str | None = None,
                      title_type: str = "tvSeries") -> DataFrame:
    """``search_titles`` returning the start year and genres exactly as in the dump."""
    hits = search_titles(typed_basics, needle, title_type).select("tconst")
    return raw_basics.join(hits, "tconst", "left_semi").select(
        "tconst", "primaryTitle", "startYear", "genres")


def preference_features(preference: DataFrame, enriched: DataFrame, corpus: DataFrame) -> DataFrame:
    """Each preference row with its series' enrichment and article document."""
    keyed = preference.withColumn("_key", title_key(F.col("MASTER_TITLE")))
    e = enriched.withColumnRenamed("MASTER_KEY", "_key")
    docs = corpus.select(F.col("MASTER_KEY").alias("_key"), F.col("DOC").alias("wiki_summaries"))
    out = lookup_join(keyed, e, "_key", "left")
    # Article texts are long, so whether they are shipped whole is left to Spark's measured sizes.
    out = out.join(docs, "_key", "left")
    return out.select(*preference.columns, "imdb_program_id", "imdb_genres", "imdb_titleType",
                      "imdb_averageRating", "imdb_numVotes", "imdb_cast_details", "wiki_summaries")


# ---------------------------------------------------------------------------
# Runners.

def _series(t: Tables) -> DataFrame:
    return series_features(episode_features(t.catalogue))


def enrich_from_tables(t: Tables) -> DataFrame:
    return enrich_series(_series(t), t.title_basics, t.title_ratings, t.title_principals,
                         t.person_names)


def run_typed_title_records(spark: SparkSession, root: str) -> DataFrame:
    """Title records typed: missing-value token to null, numbers to int, genres to a list."""
    return Tables(spark, root).title_basics


def run_enrich_series(spark: SparkSession, root: str) -> DataFrame:
    return enrich_from_tables(Tables(spark, root))


def run_series_credits(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return series_credits(enrich_from_tables(t), t.title_principals, t.person_names)


def run_search_titles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return search_titles_raw(t.raw("title_basics"), t.title_basics)


def run_preference_features(spark: SparkSession, root: str) -> DataFrame:
    from airtime.plans.articles import corpus_from_tables
    from airtime.plans.preference import preference_from_tables
    t = Tables(spark, root)
    return preference_features(preference_from_tables(t), enrich_from_tables(t), corpus_from_tables(t))


# ---------------------------------------------------------------------------
# The same results written as DuckDB SQL, for the tests.

_BASICS = """tb AS (SELECT tconst, titleType, primaryTitle, originalTitle,
  CASE WHEN regexp_full_match(startYear, '-?[0-9]+') THEN TRY_CAST(startYear AS INTEGER) END AS startYear,
  CASE WHEN genres = '\\N' THEN NULL ELSE genres END AS genres FROM title_basics)"""


def _enrich_ctes() -> str:
    from airtime.plans.preference import _episodes_sql
    return f"""{_episodes_sql()}, {_BASICS},
k AS (SELECT DISTINCT lower(trim(MASTER_TITLE)) AS MASTER_KEY FROM ep),
c AS (SELECT lower(trim(primaryTitle)) AS MASTER_KEY, tconst, startYear FROM tb
    WHERE titleType = 'tvSeries' AND startYear <= 2018
  UNION SELECT lower(trim(originalTitle)), tconst, startYear FROM tb
    WHERE titleType = 'tvSeries' AND startYear <= 2018),
best AS (SELECT MASTER_KEY, tconst FROM (SELECT c.*, row_number() OVER (PARTITION BY c.MASTER_KEY
  ORDER BY startYear DESC, tconst) AS rn FROM c JOIN k ON c.MASTER_KEY = k.MASTER_KEY) WHERE rn = 1),
pr AS (SELECT tconst, nconst, CASE WHEN category = '\\N' THEN NULL ELSE category END AS category,
  CASE WHEN characters = '\\N' THEN NULL ELSE characters END AS characters FROM title_principals),
nm AS (SELECT nconst, CASE WHEN primaryName = '\\N' THEN NULL ELSE primaryName END AS primaryName,
  CASE WHEN knownForTitles = '\\N' THEN NULL ELSE knownForTitles END AS knownForTitles FROM person_names)"""


# Newest matching series record per key, without the cast list.
ENRICH_SERIES_SQL = f"""WITH {_enrich_ctes()}
SELECT best.MASTER_KEY, best.tconst AS imdb_program_id, coalesce(tb.genres, '') AS imdb_genres,
  tb.titleType AS imdb_titleType, coalesce(r.averageRating, -9999.0) AS imdb_averageRating,
  coalesce(r.numVotes, -999999) AS imdb_numVotes
FROM best JOIN tb ON best.tconst = tb.tconst LEFT JOIN title_ratings r ON best.tconst = r.tconst"""

# Distinct credits of each matched series.
SERIES_CREDITS_SQL = f"""WITH {_enrich_ctes()}
SELECT DISTINCT best.tconst AS imdb_program_id, pr.category, pr.characters, nm.primaryName, nm.knownForTitles
FROM best JOIN pr ON best.tconst = pr.tconst JOIN nm ON pr.nconst = nm.nconst"""
