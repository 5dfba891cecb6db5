"""Missing genres of catalogue programmes: from their series, else from their viewers and catalogue columns.

Each viewer of a programme, and each value in its catalogue columns, is a hint
at its genre.  A hint h that occurs with n programmes of genre g speaks for g by

    log(1 + n / (PRIOR_WEIGHT * share of g among all programmes))

which is, up to a term equal for all genres, the logarithm of how likely g is
given h under a prior of PRIOR_WEIGHT programmes.  Genres never seen with a
hint add nothing, so only pairs that occur are ever built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.operators.joins import lookup_join
from airtime.plans.catalogue import episode_sequence
from airtime.session import cut_lineage, scratch_path
from airtime.sources.sinks import write_csv
from airtime.sources.tables import Tables

PRIOR_WEIGHT = 1.0
HINT_COLUMNS = ["CATEGORY_ID", "PROGRAM_SOURCE_ID", "PROGRAM_AIRING_TYPE_ID", "RUNTIME", "RATING_ID_TV_US", "RATING_ID_MOVIE_US",
                "SERIES_YN", "MASTER_TITLE"]


def genre_hints(catalogue: DataFrame, events: DataFrame) -> DataFrame:
    """(PROGRAM_ID, HINT): the distinct viewers of each catalogue programme and the values of its columns."""
    values = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in HINT_COLUMNS]))
    columns = catalogue.where("PROGRAM_ID IS NOT NULL").select("PROGRAM_ID", F.explode(values).alias("HINT"))
    known = catalogue.select("PROGRAM_ID").distinct()
    viewers = lookup_join(events.select("PROGRAM_ID", F.concat(F.lit("viewer="), "SK_DEVICE_ID").alias("HINT")), known, "PROGRAM_ID", "left_semi")
    return columns.unionByName(viewers).distinct()


def genre_imputation(catalogue: DataFrame, events: DataFrame) -> DataFrame:
    """(PROGRAM_ID, GENRE, SOURCE) of every programme: GIVEN, else the most common one of its SERIES, else by the MODEL."""
    ids = cut_lineage(catalogue.where("PROGRAM_ID IS NOT NULL").groupBy("PROGRAM_ID").agg(F.min("SUBCATEGORY_ID").alias("GENRE")))
    given = ids.where("GENRE IS NOT NULL")
    parents = episode_sequence(catalogue).select("PROGRAM_ID", "PARENT_PROGRAM_ID")
    votes = given.join(parents, "PROGRAM_ID").groupBy("PARENT_PROGRAM_ID", "GENRE").agg(F.count(F.lit(1)).alias("n"))
    series = votes.groupBy("PARENT_PROGRAM_ID").agg(F.max_by("GENRE", F.struct("n", -F.col("GENRE"))).alias("SERIES_GENRE"))
    known = cut_lineage(ids.join(parents, "PROGRAM_ID", "left").join(series, "PARENT_PROGRAM_ID", "left").select(
        "PROGRAM_ID", F.coalesce("GENRE", "SERIES_GENRE").alias("GENRE"),
        F.when(F.col("GENRE").isNotNull(), "GIVEN").when(F.col("SERIES_GENRE").isNotNull(), "SERIES").otherwise("MODEL").alias("SOURCE")))
    open_ids = known.where("SOURCE = 'MODEL'").select("PROGRAM_ID")
    total = given.count()
    shares = given.groupBy("GENRE").agg((F.count(F.lit(1)) / F.lit(max(total, 1))).alias("SHARE"))
    hints = cut_lineage(genre_hints(catalogue, events))
    seen = lookup_join(hints, given, "PROGRAM_ID").groupBy("HINT", "GENRE").agg(F.count(F.lit(1)).alias("n"))
    weights = lookup_join(seen, shares, "GENRE").select("HINT", "GENRE", F.log1p(F.col("n") / (PRIOR_WEIGHT * F.col("SHARE"))).alias("W"))
    scores = lookup_join(hints, open_ids, "PROGRAM_ID", "left_semi").join(weights, "HINT").groupBy("PROGRAM_ID", "GENRE").agg(F.sum("W").alias("W"))
    # Without any hint the most common genre is the likeliest one.
    common = shares.agg(F.max_by("GENRE", F.struct("SHARE", -F.col("GENRE")))).first()[0]
    every = scores.unionByName(open_ids.select("PROGRAM_ID", F.lit(common).cast("bigint").alias("GENRE"), F.lit(0.0).alias("W"))).where("GENRE IS NOT NULL")
    best = lookup_join(every, shares, "GENRE").groupBy("PROGRAM_ID").agg(F.max_by(
        "GENRE", F.struct(F.round(F.col("W") + F.log("SHARE"), 9), -F.col("GENRE"))).alias("LIKELIEST"))
    return known.join(best, "PROGRAM_ID", "left").select("PROGRAM_ID", F.coalesce("GENRE", "LIKELIEST").alias("GENRE"), "SOURCE")


def fill_genres(catalogue: DataFrame, genres: DataFrame) -> DataFrame:
    """The catalogue with the missing SUBCATEGORY_ID of each row filled from ``genres``."""
    filled = lookup_join(catalogue, genres.select("PROGRAM_ID", "GENRE"), "PROGRAM_ID", "left")
    return filled.withColumn("SUBCATEGORY_ID", F.coalesce("SUBCATEGORY_ID", "GENRE")).select(catalogue.columns)


# ---------------------------------------------------------------------------
# Runners.

def run_genre_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Genres of all programmes; the catalogue filled with them is written as CSV on the way."""
    t = Tables(spark, root)
    genres = cut_lineage(genre_imputation(t.catalogue, t.tuning_events))
    write_csv(fill_genres(t.catalogue, genres), scratch_path(spark, "catalogue"), single_file=False)
    return genres
