import os

from pyspark.sql import functions as F

from airtime import apps
from airtime.sources.catalogue import CATALOGUE_COLUMNS, ingest_catalogue, read_catalogue_csv, type_catalogue
from airtime.sources.tables import Tables, sql_over_views
from airtime.sources.titles import TITLE_BASICS_SCHEMA, read_tsv, type_title_basics


def test_catalogue_csv_round_trip(spark, odd, tmp_dir):
    raw = Tables(spark, odd).raw_catalogue
    (raw.write.option("header", "false").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(f"{tmp_dir}/dump"))
    back = read_catalogue_csv(spark, f"{tmp_dir}/dump")
    assert back.columns == CATALOGUE_COLUMNS
    typed = type_catalogue(back).distinct()
    want = type_catalogue(raw).distinct()
    assert typed.exceptAll(want).count() == 0 and want.exceptAll(typed).count() == 0
    assert ingest_catalogue(spark, back, f"{tmp_dir}/typed")["rows"] == want.count()


def test_typing_rules(spark):
    rows = [("12", "-3", "x1", "NULL", " 7", "2018-01-01 10:00:00", "2018-01-01 10:00:00.250",
             "2018-02-30 00:00:00", "2018-01-01")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, t1 string, "
                                     "t2 string, t3 string, t4 string")
    from airtime.sources.catalogue import null_token, parse_air_time, parse_integer
    r = df.select(*[parse_integer(null_token(F.col(c))).alias(c) for c in "abcde"],
                  *[parse_air_time(F.col(c)).alias(c) for c in ("t1", "t2", "t3", "t4")]).first()
    assert (r.a, r.b, r.c, r.d, r.e) == (12, -3, None, None, None)
    assert str(r.t1) == "2018-01-01 10:00:00" and r.t2.microsecond == 250000
    assert r.t3 is None and r.t4 is None


def test_title_dump_reader(spark, tmp_dir):
    path = f"{tmp_dir}/basics.tsv"
    with open(path, "w") as f:
        f.write("\t".join(f.name for f in TITLE_BASICS_SCHEMA.fields) + "\n")
        f.write('tt1\ttvSeries\tA "quoted" Title\tA\t0\t2010\t\\N\t30\tDrama,Comedy\n')
        f.write("tt2\tmovie\tB\tB\t0\t\\N\t\\N\t\\N\t\\N\n")
    rows = {r.tconst: r for r in type_title_basics(read_tsv(spark, path, TITLE_BASICS_SCHEMA)).collect()}
    assert rows["tt1"].primaryTitle == 'A "quoted" Title'
    assert rows["tt1"].genres == ["Drama", "Comedy"] and rows["tt1"].startYear == 2010
    assert rows["tt2"].startYear is None and rows["tt2"].genres is None


def test_article_dump_reader(spark, tmp_dir):
    from airtime.sources.articles import read_article_dump
    path = f"{tmp_dir}/dump.xml"
    # A made-up two-page dump in the MediaWiki export layout.
    with open(path, "w") as f:
        f.write("<mediawiki><page><title>Alpha</title><id>1</id><revision><text>Alpha text</text>"
                "</revision></page><page><title>Beta</title><id>2</id><revision><text>[[Alpha]]</text>"
                "</revision></page></mediawiki>")
    rows = sorted(tuple(r) for r in read_article_dump(spark, path).collect())
    assert rows == [(1, "Alpha", "Alpha text"), (2, "Beta", "[[Alpha]]")]


def test_sql_over_views(spark, sf001):
    t = Tables(spark, sf001)
    n = sql_over_views(spark, {"boxes": t.set_top_boxes}, "SELECT count(DISTINCT SK_DEVICE_ID) AS n FROM boxes").first().n
    assert n == t.set_top_boxes.select("SK_DEVICE_ID").distinct().count()


def test_applications_write_outputs(spark, sf001, tmp_dir):
    apps.JOBS["previous_episode_audience"](spark, sf001, f"{tmp_dir}/prev")
    files = [f for f in os.listdir(f"{tmp_dir}/prev") if f.endswith(".parquet")]
    assert len(files) == 1
    apps.JOBS["catalogue_trend"](spark, sf001, f"{tmp_dir}/trend")
    year = spark.read.option("header", "true").csv(f"{tmp_dir}/trend/year")
    assert year.columns == ["CATEGORY", "Year", "MONTH", "PROGRAM_COUNT"]
    apps.JOBS["program_ad_features"](spark, sf001, f"{tmp_dir}/ads")
    assert spark.read.parquet(f"{tmp_dir}/ads/program_ad_features").count() > 0
    apps.JOBS["preference_tables"](spark, sf001, f"{tmp_dir}/pref")
    assert spark.read.parquet(f"{tmp_dir}/pref/preference").count() > 0
