"""Genres of programmes that have none, on planted viewers and on rows with gaps."""
import random

from pyspark.sql import functions as F

from airtime.plans.imputation import fill_genres, genre_imputation, run_genre_imputation
from airtime.sources.tables import Tables


def catalogue(spark, odd, rows):
    """Catalogue rows (id, genre, parent) that are alike in all other columns (made up for the test)."""
    blank = Tables(spark, odd).catalogue.schema
    values = [{"PROGRAM_ID": i, "SUBCATEGORY_ID": g, "PARENT_PROGRAM_ID": p, "CATEGORY_ID": 3} for i, g, p in rows]
    return spark.createDataFrame([tuple(v.get(name) for name in blank.names) for v in values], blank)


def events(spark, rows):
    return spark.createDataFrame(rows, "SK_DEVICE_ID bigint, PROGRAM_ID bigint")


def test_series_and_given_genres_come_first(spark, odd):
    rows = [(1, 20, 9), (2, 20, 9), (3, 30, 9), (4, None, 9), (5, 12, None), (5, 11, None), (5, None, None), (6, None, None), (7, None, 8), (None, 4, None),
            (10, 40, 12), (11, 30, 12), (13, None, 12)]
    got = {r.PROGRAM_ID: (r.GENRE, r.SOURCE) for r in genre_imputation(catalogue(spark, odd, rows), events(spark, [])).collect()}
    assert got[4] == (20, "SERIES") and got[5] == (11, "GIVEN") and got[13] == (30, "SERIES") and len(got) == 10
    assert got[6][1] == got[7][1] == "MODEL" and {got[6][0], got[7][0]} <= {11, 20, 30, 40}
    none = genre_imputation(catalogue(spark, odd, [(1, None, None)]), events(spark, [(1, 1)])).collect()
    assert [tuple(r) for r in none] == [(1, None, "MODEL")]


def test_viewers_give_lost_genres_back(spark, odd):
    rng = random.Random(2)
    genre = {i: 11 + min(int(rng.expovariate(0.5)), 5) for i in range(1, 201)}
    lost = {i for i in genre if i % 5 == 0}
    log = [(100 * (g if rng.random() < 0.8 else 11 + rng.randrange(6)) + rng.randrange(40), i) for i, g in genre.items() for _ in range(25)]
    programmes = catalogue(spark, odd, [(i, None if i in lost else g, None) for i, g in genre.items()])
    once = {r.PROGRAM_ID: r.GENRE for r in genre_imputation(programmes, events(spark, log)).collect()}
    assert sum(once[i] == genre[i] for i in lost) >= 0.9 * len(lost)
    again = {r.PROGRAM_ID: r.GENRE for r in genre_imputation(programmes.union(programmes), events(spark, log * 2)).collect()}
    assert once == again


def test_every_programme_gets_a_genre(spark, odd):
    programmes, genres = Tables(spark, odd).catalogue, run_genre_imputation(spark, odd)
    assert genres.count() == programmes.select("PROGRAM_ID").dropna().distinct().count() and not genres.where("GENRE IS NULL").count()
    filled = fill_genres(programmes, genres)
    assert filled.columns == programmes.columns and filled.count() == programmes.count()
    assert not filled.where(F.col("SUBCATEGORY_ID").isNull() & F.col("PROGRAM_ID").isNotNull()).count()
