"""Implicit viewer preference for series, from the tuning log and catalogue.

The central computation: 2018 episodes of kids, news, lifestyle and food
programmes (episode features), each series' latest episode and episode count
(series features), seconds per device and episode from completed tuning
events (viewer-episode time), and finally per viewer and series

    watch ratio = sum of watched seconds capped at runtime / sum of runtime
    frequency   = distinct episodes watched / episodes of the series
    preference  = watch ratio x frequency

All joins with the catalogue-sized tables broadcast them after a row-count
check, so a hot programme never concentrates in one shuffle task; the tuning
log is aggregated per (device, programme) before it meets the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.calendar import calendar_columns
from airtime.functions.codes import EPISODE_CATEGORIES, cap, non_negative
from airtime.operators.joins import broadcast_if_small, dealt, semi_filter
from airtime.operators.profiling import histogram
from airtime.operators.ranking import top_n_per_group
from airtime.sources.tables import Tables

EVENT_KEY = ["SK_DEVICE_ID", "PROGRAM_ID", "EVENT_DATE", "EVENT_TIME", "DURATION",
             "SURFTIME", "EVENT_TYPE", "SK_DAYPART_ID"]
EPISODE_KEY = ["PROGRAM_ID", "MASTER_TITLE", "EVENT_DATE", "CATEGORY_ID",
               "SUBCATEGORY_ID", "RUNTIME"]
PREFERENCE_COLUMNS = ["USER", "MASTER_TITLE", "PROGRAM_WATCH_RATIO", "EPISODES_WATCHED",
                      "EPISODE_COUNT", "USER_WATCH_FREQUENCY",
                      "USER_PROGRAM_PREFERANCE_METRIC"]
EPISODE_CALENDAR = ["day", "week_text", "week_encoded", "month", "vwp_days", "weekend",
                    "daypart", "weekOfTheYear", "EVENT_END_DATE", "airStartDate",
                    "airStartTime", "airEndDate", "airEndTime", "AirYear"]


def ts_literal(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def year_bounds(year: int) -> tuple[Column, Column]:
    return ts_literal(f"{year}-01-01 00:00:00"), ts_literal(f"{year + 1}-01-01 00:00:00")


def with_calendar(df: DataFrame, ts: str, runtime: str, names: list[str]) -> DataFrame:
    cal = calendar_columns(F.col(ts), F.col(runtime))
    return df.select(*df.columns, *[cal[n].alias(n) for n in names])


def episode_features(catalogue: DataFrame, year: int = 2018,
                     categories=EPISODE_CATEGORIES) -> DataFrame:
    """Distinct titled, dated episodes of the chosen categories aired in ``year``."""
    start, end = year_bounds(year)
    rows = (catalogue
            .where(F.col("MASTER_TITLE").isNotNull() & F.col("EVENT_DATE").isNotNull()
                   & F.col("CATEGORY_ID").isin(*categories)
                   & (F.col("EVENT_DATE") >= start) & (F.col("EVENT_DATE") < end))
            .select(*EPISODE_KEY).distinct())
    return with_calendar(rows, "EVENT_DATE", "RUNTIME", EPISODE_CALENDAR)


def series_features(episodes: DataFrame) -> DataFrame:
    """Per title: attributes of the latest episode and the number of episode rows.

    The latest row is picked by one aggregate (latest air time, then smallest
    programme id, category, genre and runtime, nulls last), which Spark
    pre-aggregates on the map side.
    """
    def smallest(c):
        return [F.col(c).isNotNull(), -F.col(c)]
    order = F.struct(F.col("EVENT_DATE").alias("t"), (-F.col("PROGRAM_ID")).alias("p"),
                     *[x.alias(f"{c}{i}") for c in ("CATEGORY_ID", "SUBCATEGORY_ID", "RUNTIME")
                       for i, x in enumerate(smallest(c))])
    latest = F.max_by(F.struct("EVENT_DATE", "CATEGORY_ID", "SUBCATEGORY_ID", "RUNTIME"), order)
    rows = (episodes.groupBy("MASTER_TITLE")
            .agg(latest.alias("x"), F.count(F.lit(1)).alias("EPISODE_COUNT"))
            .select("MASTER_TITLE", "x.EVENT_DATE", "x.CATEGORY_ID", "x.SUBCATEGORY_ID",
                    "x.RUNTIME", "EPISODE_COUNT"))
    return with_calendar(rows, "EVENT_DATE", "RUNTIME", EPISODE_CALENDAR)


def completed_events(events: DataFrame, rows: int) -> DataFrame:
    """Completed tuning events of a log of ``rows`` rows, each event once even when a load re-sent it."""
    completed = events.where(F.col("EVENT_TYPE") == "C").select(*EVENT_KEY)
    return dealt(completed, rows, "SK_DEVICE_ID", "PROGRAM_ID").distinct()


def viewer_episode_time(events: DataFrame, episodes: DataFrame) -> DataFrame:
    """Seconds per device and episode row from completed events.

    Events are first cut to the episodes' programme ids (broadcast semi
    join), dealt out, deduplicated and summed per (device, programme); only then is the
    small result joined with the episode rows, each re-airing row getting the
    id's full total.
    """
    ids = episodes.select("PROGRAM_ID").distinct()
    counted = completed_events(semi_filter(events, ids, "PROGRAM_ID"), events.count())
    per_id = (counted.groupBy("SK_DEVICE_ID", "PROGRAM_ID")
              .agg(F.sum(non_negative(F.col("DURATION"))).alias("WATCH_SECONDS")))
    rows = episodes.select(*EPISODE_KEY)
    out = per_id.join(broadcast_if_small(rows), "PROGRAM_ID")
    return out.select("SK_DEVICE_ID", *EPISODE_KEY, F.col("WATCH_SECONDS").cast("bigint"))


def preference_score(viewer_episode: DataFrame, series: DataFrame) -> DataFrame:
    """Watch ratio x watch frequency per viewer and series title."""
    positive = F.col("RUNTIME") > 0
    pairs = (viewer_episode.groupBy("SK_DEVICE_ID", "MASTER_TITLE").agg(
        F.sum(F.when(positive, cap(F.col("WATCH_SECONDS"), F.col("RUNTIME")))).alias("_capped"),
        F.sum(F.when(positive, F.col("RUNTIME"))).alias("_runtime"),
        F.count_distinct("PROGRAM_ID").alias("EPISODES_WATCHED")))
    counts = series.select("MASTER_TITLE", "EPISODE_COUNT")
    joined = pairs.join(broadcast_if_small(counts), "MASTER_TITLE")
    ratio = F.try_divide(F.col("_capped").cast("double"), F.col("_runtime").cast("double"))
    freq = F.col("EPISODES_WATCHED").cast("double") / F.col("EPISODE_COUNT").cast("double")
    return joined.select(
        F.col("SK_DEVICE_ID").alias("USER"), "MASTER_TITLE",
        ratio.alias("PROGRAM_WATCH_RATIO"), "EPISODES_WATCHED", "EPISODE_COUNT",
        freq.alias("USER_WATCH_FREQUENCY"),
        (ratio * freq).alias("USER_PROGRAM_PREFERANCE_METRIC"))


def top_series_per_viewer(preference: DataFrame, n: int = 10) -> DataFrame:
    """Each viewer's n most preferred series (null scores left out)."""
    scored = preference.where(F.col("USER_PROGRAM_PREFERANCE_METRIC").isNotNull())
    ranked = top_n_per_group(scored, ["USER"], [
        F.col("USER_PROGRAM_PREFERANCE_METRIC").desc(), F.col("MASTER_TITLE").asc()], n, "rank")
    return ranked.select("USER", F.col("rank").cast("int"), "MASTER_TITLE",
                         "USER_PROGRAM_PREFERANCE_METRIC")


def series_popularity(preference: DataFrame) -> DataFrame:
    """Mean preference measures per series, most viewed first."""
    return (preference.groupBy("MASTER_TITLE").agg(
        F.count(F.lit(1)).alias("VIEWERS"),
        F.avg("PROGRAM_WATCH_RATIO").alias("AVG_WATCH_RATIO"),
        F.avg("USER_WATCH_FREQUENCY").alias("AVG_FREQUENCY"),
        F.avg("USER_PROGRAM_PREFERANCE_METRIC").alias("AVG_SCORE"),
        F.avg("EPISODES_WATCHED").alias("AVG_EPISODES_WATCHED"))
        .orderBy(F.col("VIEWERS").desc(), F.col("MASTER_TITLE").asc()))


def activity_distribution(preference: DataFrame) -> DataFrame:
    """Viewers per number of series watched, with the running cumulative share.

    The running sum runs over the per-count aggregate, whose size is bounded
    by the number of series, never over viewers.
    """
    from pyspark.sql import Window
    per_user = preference.groupBy("USER").agg(F.count(F.lit(1)).alias("n"))
    per_n = per_user.groupBy(F.col("n").alias("SERIES_WATCHED")).agg(
        F.count(F.lit(1)).alias("VIEWERS"))
    running = Window.orderBy("SERIES_WATCHED").rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(1))
    return per_n.select(
        F.col("SERIES_WATCHED").cast("bigint"), "VIEWERS",
        F.sum("VIEWERS").over(running).cast("bigint").alias("CUM_VIEWERS"),
        (F.sum("VIEWERS").over(running) / F.sum("VIEWERS").over(everything)).alias("CUM_SHARE"))


PREFERENCE_MEASURES = ["PROGRAM_WATCH_RATIO", "USER_WATCH_FREQUENCY",
                       "USER_PROGRAM_PREFERANCE_METRIC"]


def preference_histogram(preference: DataFrame, bins: int = 10) -> DataFrame:
    """Ten-bin histograms of the three preference measures with density and a fitted normal."""
    return histogram(preference, PREFERENCE_MEASURES, bins)


def most_watched_titles(preference: DataFrame, n: int) -> DataFrame:
    """The n titles with the most preference rows, ties by title: (MASTER_TITLE, k)."""
    from pyspark.sql import Window
    counts = preference.groupBy("MASTER_TITLE").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy(F.col("_rows").desc(), F.col("MASTER_TITLE").asc())
    return (counts.withColumn("k", F.row_number().over(w)).where(F.col("k") <= n)
            .select("MASTER_TITLE", F.col("k").cast("int")))


def rating_matrix(preference: DataFrame, n_titles: int = 20) -> DataFrame:
    """Viewer x series matrix of preference scores for the most watched titles.

    Columns S1..Sn follow title popularity; gaps are 0.  The pivot values are
    the literal ranks 1..n, so nothing is collected to the driver.
    """
    titles = most_watched_titles(preference, n_titles)
    cells = preference.join(F.broadcast(titles), "MASTER_TITLE").select(
        "USER", "k", F.coalesce(F.col("USER_PROGRAM_PREFERANCE_METRIC"), F.lit(0.0)).alias("v"))
    wide = cells.groupBy("USER").pivot("k", list(range(1, n_titles + 1))).agg(F.first("v"))
    return wide.select("USER", *[F.coalesce(F.col(str(k)), F.lit(0.0)).cast("double")
                                 .alias(f"S{k}") for k in range(1, n_titles + 1)])


def matrix_to_triples(matrix: DataFrame, titles: DataFrame) -> DataFrame:
    """Positive cells of a rating matrix back to (USER, MASTER_TITLE, score) rows."""
    cols = [c for c in matrix.columns if c != "USER"]
    long = matrix.unpivot("USER", cols, "cell", "score").where(F.col("score") > 0)
    long = long.withColumn("k", F.expr("cast(substring(cell, 2) as int)"))
    return long.join(F.broadcast(titles), "k").select("USER", "MASTER_TITLE", "score")


def confidence_weights(preference: DataFrame, a: float = 1.0, b: float = 0.01) -> DataFrame:
    """Weight a for positive preference cells, b otherwise; the target stays real."""
    r = F.coalesce(F.col("USER_PROGRAM_PREFERANCE_METRIC"), F.lit(0.0))
    return preference.select("USER", "MASTER_TITLE", r.alias("R"),
                             F.when(r > 0, F.lit(a)).otherwise(F.lit(b)).alias("C"))


def hold_out_items(preference: DataFrame, held_out: DataFrame | None = None) -> DataFrame:
    """Mark held-out titles as not in training; by default the most watched one."""
    if held_out is None:
        held_out = most_watched_titles(preference, 1).select("MASTER_TITLE")
    flags = held_out.select("MASTER_TITLE").distinct().withColumn("_held", F.lit(True))
    out = preference.join(F.broadcast(flags), "MASTER_TITLE", "left")
    return out.select("USER", "MASTER_TITLE",
                      F.coalesce(F.col("USER_PROGRAM_PREFERANCE_METRIC"), F.lit(0.0)).alias("SCORE"),
                      F.col("_held").isNull().alias("IN_TRAINING"))


# ---------------------------------------------------------------------------
# Runners over a data set folder.

def _episodes(t: Tables) -> DataFrame:
    return episode_features(t.catalogue)


def run_episode_features(spark: SparkSession, root: str) -> DataFrame:
    return _episodes(Tables(spark, root))


def run_series_features(spark: SparkSession, root: str) -> DataFrame:
    return series_features(_episodes(Tables(spark, root)))


def run_viewer_episode_time(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return viewer_episode_time(t.tuning_events, _episodes(t))


def preference_from_tables(t: Tables) -> DataFrame:
    episodes = _episodes(t)
    return preference_score(viewer_episode_time(t.tuning_events, episodes),
                            series_features(episodes))


def run_preference_score(spark: SparkSession, root: str) -> DataFrame:
    return preference_from_tables(Tables(spark, root))


def run_top_series_per_viewer(spark: SparkSession, root: str) -> DataFrame:
    return top_series_per_viewer(run_preference_score(spark, root))


def run_series_popularity(spark: SparkSession, root: str) -> DataFrame:
    return series_popularity(run_preference_score(spark, root))


def run_activity_distribution(spark: SparkSession, root: str) -> DataFrame:
    return activity_distribution(run_preference_score(spark, root))


def run_preference_histogram(spark: SparkSession, root: str) -> DataFrame:
    return preference_histogram(run_preference_score(spark, root))


def run_rating_matrix(spark: SparkSession, root: str) -> DataFrame:
    return rating_matrix(run_preference_score(spark, root))


def run_confidence_weights(spark: SparkSession, root: str) -> DataFrame:
    return confidence_weights(run_preference_score(spark, root))


def run_hold_out_items(spark: SparkSession, root: str) -> DataFrame:
    return hold_out_items(run_preference_score(spark, root))


def build_preference_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the episode, series, viewer-episode and preference tables under
    ``out`` and return the preference table read back, as the model jobs use it."""
    t = Tables(spark, root)
    episodes = _episodes(t)
    episodes.write.mode("overwrite").parquet(f"{out}/episode_features")
    episodes = spark.read.parquet(f"{out}/episode_features")
    series = series_features(episodes)
    series.write.mode("overwrite").parquet(f"{out}/series_features")
    ve = viewer_episode_time(t.tuning_events, episodes)
    ve.write.mode("overwrite").parquet(f"{out}/viewer_episode")
    pref = preference_score(spark.read.parquet(f"{out}/viewer_episode"),
                            spark.read.parquet(f"{out}/series_features"))
    pref.write.mode("overwrite").parquet(f"{out}/preference")
    return spark.read.parquet(f"{out}/preference")


# ---------------------------------------------------------------------------
# The same results written as DuckDB SQL over the raw tables, for the tests.

def _sql_calendar(ts: str, rt: str) -> str:
    end = f"({ts} + to_seconds({rt}))"
    def hol(t):
        return f"""CASE
      WHEN {t} IS NULL THEN NULL
      WHEN month({t}) = 1 AND day({t}) = 1 THEN 'NEW YEAR'
      WHEN month({t}) = 7 AND day({t}) = 4 THEN '4th JULY'
      WHEN month({t}) = 11 AND day({t}) = 11 THEN 'VETERANS DAY'
      WHEN month({t}) = 12 AND day({t}) = 24 THEN 'CHRISTMAS EVE'
      WHEN month({t}) = 12 AND day({t}) = 25 THEN 'CHRISTMAS'
      WHEN month({t}) = 12 AND day({t}) = 31 THEN 'NEW YEAR EVE'
      WHEN month({t}) = 1 AND isodow({t}) = 1 AND ceil(day({t}) / 7) = 3 THEN 'MLK DAY'
      WHEN month({t}) = 2 AND isodow({t}) = 1 AND ceil(day({t}) / 7) = 3 THEN 'PRESIDENTS DAY'
      WHEN month({t}) = 5 AND isodow({t}) = 1 AND day({t}) + 7 > 31 THEN 'MEMORIAL DAY'
      WHEN month({t}) = 9 AND isodow({t}) = 1 AND day({t}) <= 7 THEN 'LABOUR DAY'
      WHEN month({t}) = 10 AND isodow({t}) = 4 AND ceil(day({t}) / 7) = 4 THEN 'HALLOWEEN'
      WHEN month({t}) = 11 AND isodow({t}) = 4 AND ceil(day({t}) / 7) = 4 THEN 'THANKSGIVING'
      ELSE 'NONE' END"""
    return {
        "hour": f"CAST(hour({ts}) AS INTEGER)",
        "day": f"CAST(day({ts}) AS INTEGER)",
        "week_text": f"dayname({ts})",
        "week_encoded": f"CAST(isodow({ts}) AS INTEGER)",
        "month": f"CAST(month({ts}) AS INTEGER)",
        "vwp_days": hol(ts),
        "weekend": f"CASE WHEN isodow({ts}) >= 6 THEN 1 ELSE 0 END",
        "daypart": f"""CASE WHEN hour({ts}) BETWEEN 1 AND 5 THEN 'OVERNIGHT'
      WHEN hour({ts}) BETWEEN 6 AND 10 THEN 'MORNING' WHEN hour({ts}) BETWEEN 11 AND 15 THEN 'DAY'
      WHEN hour({ts}) BETWEEN 16 AND 18 THEN 'FRINGE' WHEN hour({ts}) BETWEEN 19 AND 22 THEN 'PRIME'
      WHEN {ts} IS NOT NULL THEN 'LATE' END""",
        "weekOfTheYear": f"CAST(week({ts}) AS INTEGER)",
        "EVENT_END_DATE": end,
        "airStartDate": f"CAST({ts} AS DATE)",
        "airStartTime": f"strftime({ts}, '%H:%M')",
        "airEndDate": f"CAST({end} AS DATE)",
        "airEndTime": f"strftime({end}, '%H:%M')",
        "AirYear": f"CAST(year({ts}) AS INTEGER)",
    }


def sql_calendar_select(ts: str, rt: str, names: list[str]) -> str:
    cal = _sql_calendar(ts, rt)
    return ", ".join(f"{cal[n]} AS \"{n}\"" for n in names)


def _episodes_sql() -> str:
    from airtime.sources.catalogue import CATALOGUE_INGEST_SQL
    return f"""cat AS ({CATALOGUE_INGEST_SQL}),
ep AS (SELECT DISTINCT PROGRAM_ID, MASTER_TITLE, EVENT_DATE, CATEGORY_ID, SUBCATEGORY_ID, RUNTIME
  FROM cat WHERE MASTER_TITLE IS NOT NULL AND EVENT_DATE IS NOT NULL
  AND CATEGORY_ID IN (3, 4, 5, 8)
  AND EVENT_DATE >= TIMESTAMP '2018-01-01 00:00:00' AND EVENT_DATE < TIMESTAMP '2019-01-01 00:00:00')"""


def _preference_ctes() -> str:
    return f"""{_episodes_sql()},
series AS (SELECT MASTER_TITLE, count(*) AS EPISODE_COUNT FROM ep GROUP BY MASTER_TITLE),
ev AS (SELECT DISTINCT SK_DEVICE_ID, PROGRAM_ID, EVENT_DATE, EVENT_TIME, DURATION, SURFTIME,
  EVENT_TYPE, SK_DAYPART_ID FROM tuning_events WHERE EVENT_TYPE = 'C'),
per AS (SELECT SK_DEVICE_ID, PROGRAM_ID,
  CAST(sum(CASE WHEN DURATION > 0 THEN DURATION ELSE 0 END) AS BIGINT) AS WATCH_SECONDS
  FROM ev WHERE PROGRAM_ID IN (SELECT PROGRAM_ID FROM ep) GROUP BY SK_DEVICE_ID, PROGRAM_ID),
ve AS (SELECT per.SK_DEVICE_ID, ep.PROGRAM_ID, ep.MASTER_TITLE, ep.EVENT_DATE, ep.CATEGORY_ID,
  ep.SUBCATEGORY_ID, ep.RUNTIME, per.WATCH_SECONDS FROM per JOIN ep ON per.PROGRAM_ID = ep.PROGRAM_ID),
pairs AS (SELECT SK_DEVICE_ID, MASTER_TITLE,
  sum(CASE WHEN RUNTIME > 0 THEN CASE WHEN WATCH_SECONDS > RUNTIME THEN RUNTIME ELSE WATCH_SECONDS END END) AS capped,
  sum(CASE WHEN RUNTIME > 0 THEN RUNTIME END) AS rt,
  count(DISTINCT PROGRAM_ID) AS EPISODES_WATCHED FROM ve GROUP BY SK_DEVICE_ID, MASTER_TITLE),
pref AS (SELECT SK_DEVICE_ID AS "USER", pairs.MASTER_TITLE,
  CAST(capped AS DOUBLE) / rt AS PROGRAM_WATCH_RATIO, EPISODES_WATCHED, EPISODE_COUNT,
  CAST(EPISODES_WATCHED AS DOUBLE) / EPISODE_COUNT AS USER_WATCH_FREQUENCY,
  (CAST(capped AS DOUBLE) / rt) * (CAST(EPISODES_WATCHED AS DOUBLE) / EPISODE_COUNT)
    AS USER_PROGRAM_PREFERANCE_METRIC
  FROM pairs JOIN series ON pairs.MASTER_TITLE = series.MASTER_TITLE)"""


# Episode feature rows with their calendar columns.
EPISODE_FEATURES_SQL = f"""WITH {_episodes_sql()}
SELECT *, {sql_calendar_select('EVENT_DATE', 'RUNTIME', EPISODE_CALENDAR)} FROM ep"""

# Series feature rows: latest episode's attributes and episode count per title.
SERIES_FEATURES_SQL = f"""WITH {_episodes_sql()},
s AS (SELECT MASTER_TITLE,
  arg_max(struct_pack(EVENT_DATE := EVENT_DATE, CATEGORY_ID := CATEGORY_ID,
    SUBCATEGORY_ID := SUBCATEGORY_ID, RUNTIME := RUNTIME),
    struct_pack(t := EVENT_DATE, p := -PROGRAM_ID,
      c1 := CATEGORY_ID IS NOT NULL, c2 := -CATEGORY_ID,
      s1 := SUBCATEGORY_ID IS NOT NULL, s2 := -SUBCATEGORY_ID,
      r1 := RUNTIME IS NOT NULL, r2 := -RUNTIME)) AS x,
  count(*) AS EPISODE_COUNT FROM ep GROUP BY MASTER_TITLE),
f AS (SELECT MASTER_TITLE, x.EVENT_DATE AS EVENT_DATE, x.CATEGORY_ID AS CATEGORY_ID,
  x.SUBCATEGORY_ID AS SUBCATEGORY_ID, x.RUNTIME AS RUNTIME, EPISODE_COUNT FROM s)
SELECT *, {sql_calendar_select('EVENT_DATE', 'RUNTIME', EPISODE_CALENDAR)} FROM f"""

# Seconds per device and episode row from completed, deduplicated events.
VIEWER_EPISODE_TIME_SQL = f"WITH {_preference_ctes()}\nSELECT * FROM ve"

# Preference score per viewer and series title.
PREFERENCE_SCORE_SQL = f"WITH {_preference_ctes()}\nSELECT * FROM pref"

# Each viewer's ten most preferred series.
TOP_SERIES_PER_VIEWER_SQL = f"""WITH {_preference_ctes()},
r AS (SELECT "USER", MASTER_TITLE, USER_PROGRAM_PREFERANCE_METRIC,
  row_number() OVER (PARTITION BY "USER" ORDER BY USER_PROGRAM_PREFERANCE_METRIC DESC,
    MASTER_TITLE ASC) AS rank FROM pref WHERE USER_PROGRAM_PREFERANCE_METRIC IS NOT NULL)
SELECT "USER", CAST(rank AS INTEGER) AS rank, MASTER_TITLE, USER_PROGRAM_PREFERANCE_METRIC
FROM r WHERE rank <= 10"""

# Mean preference measures per series.
SERIES_POPULARITY_SQL = f"""WITH {_preference_ctes()}
SELECT MASTER_TITLE, count(*) AS VIEWERS, avg(PROGRAM_WATCH_RATIO) AS AVG_WATCH_RATIO,
  avg(USER_WATCH_FREQUENCY) AS AVG_FREQUENCY, avg(USER_PROGRAM_PREFERANCE_METRIC) AS AVG_SCORE,
  avg(EPISODES_WATCHED) AS AVG_EPISODES_WATCHED FROM pref GROUP BY MASTER_TITLE
ORDER BY VIEWERS DESC, MASTER_TITLE"""

# Viewers per number of series watched with the cumulative share.
ACTIVITY_DISTRIBUTION_SQL = f"""WITH {_preference_ctes()},
u AS (SELECT "USER", count(*) AS n FROM pref GROUP BY "USER"),
c AS (SELECT n AS SERIES_WATCHED, count(*) AS VIEWERS FROM u GROUP BY n)
SELECT CAST(SERIES_WATCHED AS BIGINT) AS SERIES_WATCHED, VIEWERS,
  CAST(sum(VIEWERS) OVER (ORDER BY SERIES_WATCHED) AS BIGINT) AS CUM_VIEWERS,
  sum(VIEWERS) OVER (ORDER BY SERIES_WATCHED) / sum(VIEWERS) OVER () AS CUM_SHARE FROM c"""

# Confidence weight of each preference cell.
CONFIDENCE_WEIGHTS_SQL = f"""WITH {_preference_ctes()}
SELECT "USER", MASTER_TITLE, coalesce(USER_PROGRAM_PREFERANCE_METRIC, 0.0) AS R,
  CAST(CASE WHEN coalesce(USER_PROGRAM_PREFERANCE_METRIC, 0.0) > 0 THEN 1.0 ELSE 0.01 END AS DOUBLE) AS C FROM pref"""

# Training flags with the most watched title held out.
HOLD_OUT_ITEMS_SQL = f"""WITH {_preference_ctes()},
h AS (SELECT MASTER_TITLE FROM pref GROUP BY MASTER_TITLE ORDER BY count(*) DESC, MASTER_TITLE LIMIT 1)
SELECT "USER", MASTER_TITLE, coalesce(USER_PROGRAM_PREFERANCE_METRIC, 0.0) AS SCORE,
  MASTER_TITLE NOT IN (SELECT MASTER_TITLE FROM h) AS IN_TRAINING FROM pref"""

# Ten-bin histograms of the three preference measures.
PREFERENCE_HISTOGRAM_SQL = f"""WITH {_preference_ctes()},
l AS (SELECT 'PROGRAM_WATCH_RATIO' AS measure, PROGRAM_WATCH_RATIO AS v FROM pref
  UNION ALL SELECT 'USER_WATCH_FREQUENCY', USER_WATCH_FREQUENCY FROM pref
  UNION ALL SELECT 'USER_PROGRAM_PREFERANCE_METRIC', USER_PROGRAM_PREFERANCE_METRIC FROM pref),
nn AS (SELECT * FROM l WHERE v IS NOT NULL),
st AS (SELECT measure, min(v) AS lo, max(v) AS hi, count(*) AS n, avg(v) AS mu,
  stddev_pop(v) AS sd, (max(v) - min(v)) / 10 AS w FROM nn GROUP BY measure),
b AS (SELECT nn.measure, CASE WHEN w = 0 THEN 1 ELSE least(10, 1 + floor((v - lo) / w)) END AS bin
  FROM nn JOIN st USING (measure)),
bc AS (SELECT measure, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT st.*, range AS bin FROM st, range(1, 11))
SELECT g.measure, CAST(g.bin AS INTEGER) AS bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper,
  CAST(coalesce(cnt, 0) AS BIGINT) AS count,
  CASE WHEN w <> 0 THEN coalesce(cnt, 0) / (n * w) END AS density,
  CASE WHEN sd <> 0 THEN exp(-0.5 * pow(((lo + (g.bin - 0.5) * w) - mu) / sd, 2)) / (sd * sqrt(2 * pi())) END AS normal
FROM g LEFT JOIN bc ON g.measure = bc.measure AND g.bin = bc.bin"""
