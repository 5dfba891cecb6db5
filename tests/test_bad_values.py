"""Single bad values cost their own field or row, never the job."""
import datetime as dt

from pyspark.sql import functions as F

from airtime.functions.calendar import end_time
from airtime.plans.articles import article_links, page_links
from airtime.sources.catalogue import parse_air_time, parse_integer


def test_trailing_line_end_is_no_number(spark):
    df = spark.createDataFrame([("12\n",), ("12",), ("-7",)], "v string").select(parse_integer(F.col("v")).alias("n"))
    assert [r.n for r in df.collect()] == [None, 12, -7]
    df = spark.createDataFrame([("2018-01-02 03:04:05\n",), ("2018-01-02 03:04:05",)], "v string")
    assert [r[0] for r in df.select(parse_air_time(F.col("v"))).collect()] == [None, dt.datetime(2018, 1, 2, 3, 4, 5)]


def test_absurd_runtime_gives_no_end(spark):
    df = spark.createDataFrame([(9_000_000_000_000_000,), (60,)], "s bigint")
    start = F.lit("2018-01-01 00:00:00").cast("timestamp_ntz")
    assert [r[0] for r in df.select(end_time(start, F.col("s"))).collect()] == [None, dt.datetime(2018, 1, 1, 0, 1)]


def test_links_with_quotes_and_brackets(spark):
    pages = spark.createDataFrame([(1, """<a href=/it's>x</a><a title="a > b" href="/x">y</a>""")], "page_id bigint, html string")
    assert [r.HREF for r in page_links(pages).orderBy("POSITION").collect()] == ["/it's", "/x"]
    articles = spark.createDataFrame([(1, "t", "[http://a.b/c see [1] here]")], "page_id bigint, title string, text string")
    assert [(r.KIND, r.TARGET) for r in article_links(articles).collect()] == [("EXTERNAL", "http://a.b/c")]
