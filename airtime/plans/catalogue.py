"""Catalogue jobs: typing, calendar features, episode order, trends and quality.

The catalogue is a lookup whose size follows the number of programmes, not
the viewing volume; these jobs aggregate it directly.  Periods are typed,
half-open timestamp ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.functions.calendar import CALENDAR_COLUMNS, calendar_columns, month_label
from airtime.functions.codes import PROFILE_CATEGORIES, category_name
from airtime.operators.joins import broadcast_if_small
from airtime.operators.profiling import duplicate_keys as _dups
from airtime.operators.profiling import profile_table as _profile
from airtime.operators.scalars import attach_scalars
from airtime.plans.preference import ts_literal
from airtime.sources.catalogue import CATALOGUE_INGEST_SQL, CATALOGUE_ROWS_SQL
from airtime.sources.tables import Tables


def in_period(c, start: str, end: str):
    """``start`` <= c < ``end`` on zoneless timestamps given as text."""
    return (c >= ts_literal(start)) & (c < ts_literal(end))


# The 2018 reporting window of the span jobs; it admits 2017-12-31.
SPAN_START, SPAN_END = "2017-12-31 00:00:00", "2019-01-01 00:00:00"


def calendar_features(catalogue: DataFrame) -> DataFrame:
    """Calendar features of each distinct dated airing (programme, air time, runtime)."""
    rows = (catalogue.where(F.col("EVENT_DATE").isNotNull())
            .select("PROGRAM_ID", "EVENT_DATE", "RUNTIME").distinct())
    cal = calendar_columns(F.col("EVENT_DATE"), F.col("RUNTIME"))
    return rows.select("*", *[cal[n].alias(n) for n in CALENDAR_COLUMNS])


def program_start():
    """Start of a programme: original air time, else air time, else null."""
    return F.coalesce(F.col("ORIGINAL_ADT"), F.col("EVENT_DATE"))


def episode_sequence(catalogue: DataFrame) -> DataFrame:
    """Rank of each episode within its parent series and the previous episode."""
    has_parent = F.col("PARENT_PROGRAM_ID").isNotNull() & (
        F.col("PARENT_PROGRAM_ID") != F.col("PROGRAM_ID"))
    ids = catalogue.groupBy("PROGRAM_ID").agg(
        F.min(F.when(has_parent, F.col("PARENT_PROGRAM_ID"))).alias("PARENT_PROGRAM_ID"),
        F.min(program_start()).alias("START_TIME")).where(F.col("PARENT_PROGRAM_ID").isNotNull())
    dated = F.col("START_TIME").isNotNull()
    w = Window.partitionBy("PARENT_PROGRAM_ID", dated).orderBy("START_TIME", "PROGRAM_ID")
    return ids.select(
        "PROGRAM_ID", "PARENT_PROGRAM_ID", "START_TIME",
        F.when(dated, F.row_number().over(w)).cast("int").alias("PROGRAM_EPISODE_RANK"),
        F.when(dated, F.lag("PROGRAM_ID").over(w)).alias("PREV_PROGRAM_ID"))


def catalogue_trend(catalogue: DataFrame) -> DataFrame:
    """Categorised programmes per original-air year, category-year and month."""
    year = F.year("ORIGINAL_ADT")
    kept = catalogue.where(F.col("CATEGORY_ID").isNotNull() & year.between(2008, 2019)).select(
        category_name(F.col("CATEGORY_ID")).alias("CATEGORY"), year.alias("Year"),
        month_label(F.col("ORIGINAL_ADT")).alias("MONTH"))
    n = F.count(F.lit(1)).alias("PROGRAM_COUNT")
    null_s = F.lit(None).cast("string")
    by_year = kept.groupBy("Year").agg(n).select(
        F.lit("YEAR").alias("GRAIN"), null_s.alias("CATEGORY"), "Year", null_s.alias("MONTH"),
        "PROGRAM_COUNT")
    by_cat = kept.groupBy("CATEGORY", "Year").agg(n).select(
        F.lit("CATEGORY_YEAR").alias("GRAIN"), "CATEGORY", "Year", null_s.alias("MONTH"),
        "PROGRAM_COUNT")
    by_month = kept.where(F.col("Year").between(2015, 2018)).groupBy("Year", "MONTH").agg(n).select(
        F.lit("MONTH").alias("GRAIN"), null_s.alias("CATEGORY"), "Year", "MONTH", "PROGRAM_COUNT")
    return by_year.unionByName(by_cat).unionByName(by_month).select(
        "GRAIN", "CATEGORY", F.col("Year").cast("int"), "MONTH", "PROGRAM_COUNT")


def promoted_ids(campaigns: DataFrame) -> DataFrame:
    """Distinct non-null programme ids named by any campaign placement."""
    return campaigns.where(F.col("PROGRAM_ID").isNotNull()).select("PROGRAM_ID").distinct()


def flag_promoted(catalogue: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Add IS_PROMOTED (1/0); repeated campaign rows never multiply rows."""
    ids = promoted_ids(campaigns).withColumn("_p", F.lit(1))
    return (catalogue.join(broadcast_if_small(ids), "PROGRAM_ID", "left")
            .withColumn("IS_PROMOTED", F.coalesce(F.col("_p"), F.lit(0)).cast("int")).drop("_p"))


def promotion_trend(catalogue: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Promoted against not promoted catalogue rows: overall, since 2018, and per category and year."""
    flagged = flag_promoted(catalogue, campaigns).select(
        "IS_PROMOTED", category_name(F.col("CATEGORY_ID")).alias("CATEGORY"),
        F.year("ORIGINAL_ADT").alias("Year"))
    n = F.count(F.lit(1)).alias("PROGRAM_COUNT")
    null_s, null_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    everything = flagged.groupBy("IS_PROMOTED").agg(n).select(
        F.lit("ALL").alias("GRAIN"), "IS_PROMOTED", null_s.alias("CATEGORY"), null_i.alias("Year"),
        "PROGRAM_COUNT")
    since = flagged.where(F.col("Year") >= 2018).groupBy("IS_PROMOTED").agg(n).select(
        F.lit("SINCE_2018").alias("GRAIN"), "IS_PROMOTED", null_s.alias("CATEGORY"),
        null_i.alias("Year"), "PROGRAM_COUNT")
    per_cat = (flagged.where((F.col("IS_PROMOTED") == 1) & F.col("Year").between(2008, 2018))
               .groupBy("IS_PROMOTED", "CATEGORY", "Year").agg(n).select(
                   F.lit("CATEGORY_YEAR").alias("GRAIN"), "IS_PROMOTED", "CATEGORY", "Year",
                   "PROGRAM_COUNT"))
    return everything.unionByName(since).unionByName(per_cat).select(
        "GRAIN", "IS_PROMOTED", "CATEGORY", F.col("Year").cast("int"), "PROGRAM_COUNT")


def long_running_series(catalogue: DataFrame) -> DataFrame:
    """Child rows per titled parent programme, largest first."""
    children = catalogue.where(F.col("PARENT_PROGRAM_ID").isNotNull()).select("PARENT_PROGRAM_ID")
    parents = catalogue.where(F.col("MASTER_TITLE").isNotNull()).select(
        F.col("PROGRAM_ID").alias("PARENT_PROGRAM_ID"), "MASTER_TITLE",
        category_name(F.col("CATEGORY_ID")).alias("CATEGORY"))
    pairs = children.join(broadcast_if_small(parents), "PARENT_PROGRAM_ID")
    return (pairs.groupBy("MASTER_TITLE", "CATEGORY", "PARENT_PROGRAM_ID")
            .agg(F.count(F.lit(1)).alias("PROGRAM_COUNT"))
            .orderBy(F.col("PROGRAM_COUNT").desc(), F.col("PARENT_PROGRAM_ID").asc(),
                     "MASTER_TITLE", "CATEGORY"))


def span_rows(catalogue: DataFrame) -> DataFrame:
    return catalogue.where(in_period(F.col("EVENT_DATE"), SPAN_START, SPAN_END))


def series_span(catalogue: DataFrame) -> DataFrame:
    """Distinct episodes and first and last airing per parent, title and category."""
    return (span_rows(catalogue).groupBy("PARENT_PROGRAM_ID", "MASTER_TITLE", "CATEGORY_ID")
            .agg(F.count_distinct("PROGRAM_ID").alias("EPISODES"),
                 F.min("EVENT_DATE").alias("MIN_DATE"), F.max("EVENT_DATE").alias("MAX_DATE")))


def parent_title_conflicts(span: DataFrame) -> DataFrame:
    """Parents whose 2018 episodes carry more than one title or category variant."""
    return (span.where(F.col("PARENT_PROGRAM_ID").isNotNull()).groupBy("PARENT_PROGRAM_ID")
            .agg(F.count(F.lit(1)).alias("VARIANTS"),
                 F.sort_array(F.collect_set("MASTER_TITLE")).alias("TITLES"),
                 F.sum("EPISODES").cast("bigint").alias("EPISODES"))
            .where(F.col("VARIANTS") > 1))


def parent_coverage(catalogue: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Episode totals by source (all or promoted), category and known parent."""
    promoted = catalogue.join(broadcast_if_small(promoted_ids(campaigns)), "PROGRAM_ID", "left_semi")
    out = None
    for label, rows in (("Program", catalogue), ("Campaign Program", promoted)):
        part = (series_span(rows)
                .withColumn("TYPE", F.when(F.col("PARENT_PROGRAM_ID").isNotNull(), "NOT_NULL")
                            .otherwise("NULL"))
                .groupBy("CATEGORY_ID", "TYPE").agg(F.sum("EPISODES").cast("bigint").alias("COUNT"))
                .select(F.lit(label).alias("SOURCE"), "CATEGORY_ID", "TYPE", "COUNT"))
        out = part if out is None else out.unionByName(part)
    return out


def series_share(catalogue: DataFrame) -> DataFrame:
    """Each parent's distinct episodes as a percentage of the period's catalogue rows."""
    rows = span_rows(catalogue)
    total = rows.agg(F.count(F.lit(1)).alias("TOTAL"))
    ct = rows.groupBy("PARENT_PROGRAM_ID").agg(F.count_distinct("PROGRAM_ID").alias("CT"))
    return (attach_scalars(ct, total)
            .select("PARENT_PROGRAM_ID", "CT", "TOTAL",
                    (F.lit(100.0) * F.col("CT") / F.col("TOTAL")).alias("PCT"))
            .orderBy(F.col("CT").desc(), F.col("PARENT_PROGRAM_ID").asc_nulls_last()))


def self_parented(catalogue: DataFrame) -> DataFrame:
    """Catalogue rows that name themselves as their own parent."""
    return catalogue.where(F.col("PARENT_PROGRAM_ID") == F.col("PROGRAM_ID")).select(
        "PROGRAM_ID", "MASTER_TITLE", "SERIES_MASTER_YN", "CATEGORY_ID", "EVENT_DATE")


def imputation_candidates(catalogue: DataFrame, year: int = 2018,
                          categories=PROFILE_CATEGORIES) -> DataFrame:
    """Titled episodes of the year and categories that lack an air time."""
    def present(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")
    return (catalogue.where(F.col("EVENT_DATE").isNull() & (F.col("RELEASE_YEAR") == year)
                            & F.col("CATEGORY_ID").isin(*categories)
                            & present("MASTER_TITLE") & present("EPISODE_TITLE"))
            .select("PROGRAM_ID", "MASTER_TITLE", "EPISODE_TITLE", "PARENT_PROGRAM_ID",
                    "CATEGORY_ID", "SUBCATEGORY_ID", "RUNTIME", "ORIGINAL_ADT").distinct())


def catalogue_quality(catalogue: DataFrame) -> DataFrame:
    """Completeness counts of the catalogue: uncategorised, undated, categorised, dated rows and repeated ids."""
    uncat = F.col("CATEGORY_ID").isNull() & (
        F.col("MASTER_TITLE").isNull() | (F.col("MASTER_TITLE") != "INVALID"))
    cat = F.col("CATEGORY_ID").isNotNull()
    dated = (F.col("EVENT_DATE").isNotNull() | F.col("ORIGINAL_ADT").isNotNull()
             | F.col("RELEASE_YEAR").isNotNull())
    counts = catalogue.agg(
        F.count_if(uncat).alias("UNCATEGORISED"),
        F.count_if(uncat & F.col("EVENT_DATE").isNull()).alias("UNCATEGORISED_NO_AIR"),
        F.count_if(cat).alias("CATEGORISED"),
        F.count_if(cat & dated).alias("CATEGORISED_DATED"))
    dup = (_dups(catalogue.where(F.col("ORIGINAL_ADT").isNotNull()), ["PROGRAM_ID"])
           .agg(F.count(F.lit(1)).alias("DUPLICATED_IDS")))
    return attach_scalars(counts, dup)


def airings_per_day(catalogue: DataFrame, since: str = "2018-01-01 00:00:00") -> DataFrame:
    """Catalogue airings per air date from a given time on."""
    return (catalogue.where(F.col("EVENT_DATE") >= ts_literal(since))
            .groupBy(F.to_date("EVENT_DATE").alias("airStartDate"))
            .agg(F.count(F.lit(1)).alias("AIRINGS")))


def duplicate_keys(catalogue_rows: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Catalogue ids with several original-air rows, and repeated series titles."""
    ids = _dups(catalogue_rows.where(F.col("ORIGINAL_ADT").isNotNull()), ["PROGRAM_ID"]).select(
        F.lit("CATALOGUE").alias("SOURCE"), F.col("PROGRAM_ID").cast("string").alias("KEY_VALUE"),
        "OCCURRENCES")
    key = F.lower(F.trim(F.col("primaryTitle"))).alias("KEY_VALUE")
    titles = _dups(title_basics.where(F.col("titleType") == "tvSeries").select(key),
                   ["KEY_VALUE"]).select(F.lit("TITLE").alias("SOURCE"), "KEY_VALUE", "OCCURRENCES")
    return ids.unionByName(titles).orderBy(F.col("OCCURRENCES").desc(), F.col("KEY_VALUE").asc())


def profile_table(raw_catalogue: DataFrame) -> DataFrame:
    """Row, non-null, NULL-token and distinct counts of every raw catalogue column."""
    return _profile(raw_catalogue, "NULL")


VALUE_COUNT_FIELDS = ["CATEGORY_ID", "PROGRAM_AIRING_TYPE_ID", "CAPTION_ID",
                      "PROGRAM_COLOR_TYPE_ID", "RELEASE_YEAR", "RATING_ID_TV_US", "RUNTIME"]


def catalogue_value_counts(catalogue: DataFrame) -> DataFrame:
    """Rows per category/genre pair and per value of each code column.

    One pass: every row is exploded to one (FIELD, VALUE) cell per counted
    field, then a single aggregation counts all of them.
    """
    genre = F.coalesce(F.col("SUBCATEGORY_ID").cast("string"), F.lit("null"))
    cells = [F.when(F.col("CATEGORY_ID").isNotNull(), F.struct(
        F.lit("CATEGORY_GENRE").alias("FIELD"),
        F.concat(F.col("CATEGORY_ID").cast("string"), F.lit("/"), genre).alias("VALUE")))]
    cells += [F.struct(F.lit(f).alias("FIELD"), F.col(f).cast("string").alias("VALUE"))
              for f in VALUE_COUNT_FIELDS]
    exploded = catalogue.select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull()))
                                .alias("x")).select("x.*")
    return exploded.groupBy("FIELD", "VALUE").agg(F.count(F.lit(1)).alias("ROWS"))


def catalogue_batch_overlap(catalogue_rows: DataFrame) -> DataFrame:
    """Total, distinct-row and distinct-id counts of the two 2018 half-year batches, alone and appended."""
    h1 = catalogue_rows.where(in_period(F.col("EVENT_DATE"), "2018-01-01 00:00:00",
                                        "2018-07-01 00:00:00"))
    h2 = catalogue_rows.where(in_period(F.col("EVENT_DATE"), "2018-07-01 00:00:00",
                                        "2019-01-01 00:00:00"))
    both = h1.unionByName(h2)

    def measure(label, df):
        rows = df.agg(F.count(F.lit(1)).alias("ROWS"),
                      F.count_distinct("PROGRAM_ID").alias("DISTINCT_IDS"))
        distinct_rows = df.distinct().agg(F.count(F.lit(1)).alias("DISTINCT_ROWS"))
        return attach_scalars(rows, distinct_rows).select(
            F.lit(label).alias("BATCH"), "ROWS", "DISTINCT_ROWS", "DISTINCT_IDS")
    return measure("H1", h1).unionByName(measure("H2", h2)).unionByName(measure("BOTH", both))


# ---------------------------------------------------------------------------
# Runners.

def run_catalogue_ingest(spark: SparkSession, root: str) -> DataFrame:
    """The typed catalogue: every distinct row of the raw dump after typing."""
    return Tables(spark, root).catalogue


def run_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    return calendar_features(Tables(spark, root).catalogue)


def run_episode_sequence(spark: SparkSession, root: str) -> DataFrame:
    return episode_sequence(Tables(spark, root).catalogue)


def run_catalogue_trend(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_trend(Tables(spark, root).catalogue)


def run_promotion_trend(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return promotion_trend(t.catalogue, t.ad_campaigns)


def run_long_running_series(spark: SparkSession, root: str) -> DataFrame:
    return long_running_series(Tables(spark, root).catalogue)


def run_series_span(spark: SparkSession, root: str) -> DataFrame:
    return series_span(Tables(spark, root).catalogue)


def run_parent_title_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return parent_title_conflicts(series_span(Tables(spark, root).catalogue))


def run_parent_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return parent_coverage(t.catalogue, t.ad_campaigns)


def run_series_share(spark: SparkSession, root: str) -> DataFrame:
    return series_share(Tables(spark, root).catalogue)


def run_self_parented(spark: SparkSession, root: str) -> DataFrame:
    return self_parented(Tables(spark, root).catalogue)


def run_imputation_candidates(spark: SparkSession, root: str) -> DataFrame:
    return imputation_candidates(Tables(spark, root).catalogue)


def run_catalogue_quality(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_quality(Tables(spark, root).catalogue)


def run_airings_per_day(spark: SparkSession, root: str) -> DataFrame:
    return airings_per_day(Tables(spark, root).catalogue)


def run_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return duplicate_keys(t.catalogue_rows, t.title_basics)


def run_profile_table(spark: SparkSession, root: str) -> DataFrame:
    return profile_table(Tables(spark, root).raw_catalogue)


def run_catalogue_value_counts(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_value_counts(Tables(spark, root).catalogue)


def run_catalogue_batch_overlap(spark: SparkSession, root: str) -> DataFrame:
    return catalogue_batch_overlap(Tables(spark, root).catalogue_rows)


# ---------------------------------------------------------------------------
# The same results written as DuckDB SQL, for the tests.

def _cat(extra: str = "") -> str:
    return f"WITH cat AS ({CATALOGUE_INGEST_SQL}){extra}\n"


def _cat_name(c: str) -> str:
    return (f"CASE {c} WHEN 1 THEN 'MOVIES' WHEN 2 THEN 'SPORTS' WHEN 3 THEN 'KIDS' "
            f"WHEN 4 THEN 'NEWS' WHEN 5 THEN 'LIFESTYLE' WHEN 8 THEN 'FOOD' "
            f"WHEN 9 THEN 'MUSIC' ELSE 'UNKNOWN' END")


def _cal_sql():
    from airtime.plans.preference import sql_calendar_select
    return sql_calendar_select("EVENT_DATE", "RUNTIME", CALENDAR_COLUMNS)


# The typed, distinct catalogue.
CATALOGUE_INGEST_TABLE_SQL = CATALOGUE_INGEST_SQL

# Calendar features of each distinct dated airing.
CALENDAR_FEATURES_SQL = _cat() + f"""SELECT *, {_cal_sql()} FROM
  (SELECT DISTINCT PROGRAM_ID, EVENT_DATE, RUNTIME FROM cat WHERE EVENT_DATE IS NOT NULL)"""

# Episode rank and previous episode within each parent.
EPISODE_SEQUENCE_SQL = _cat() + """, ids AS (SELECT PROGRAM_ID,
  min(CASE WHEN PARENT_PROGRAM_ID IS NOT NULL AND PARENT_PROGRAM_ID <> PROGRAM_ID
      THEN PARENT_PROGRAM_ID END) AS PARENT_PROGRAM_ID,
  min(coalesce(ORIGINAL_ADT, EVENT_DATE)) AS START_TIME FROM cat GROUP BY PROGRAM_ID)
SELECT PROGRAM_ID, PARENT_PROGRAM_ID, START_TIME,
  CASE WHEN START_TIME IS NOT NULL THEN CAST(row_number() OVER w AS INTEGER) END AS PROGRAM_EPISODE_RANK,
  CASE WHEN START_TIME IS NOT NULL THEN lag(PROGRAM_ID) OVER w END AS PREV_PROGRAM_ID
FROM ids WHERE PARENT_PROGRAM_ID IS NOT NULL
WINDOW w AS (PARTITION BY PARENT_PROGRAM_ID, START_TIME IS NOT NULL ORDER BY START_TIME, PROGRAM_ID)"""

_KEPT = f"""SELECT {_cat_name('CATEGORY_ID')} AS CATEGORY, CAST(year(ORIGINAL_ADT) AS INTEGER) AS Year,
  strftime(ORIGINAL_ADT, '%m-%Y') AS MONTH FROM cat
  WHERE CATEGORY_ID IS NOT NULL AND year(ORIGINAL_ADT) BETWEEN 2008 AND 2019"""

# Categorised programmes per year, category-year and month.
CATALOGUE_TREND_SQL = _cat(f", k AS ({_KEPT})") + """
SELECT 'YEAR' AS GRAIN, CAST(NULL AS VARCHAR) AS CATEGORY, Year, CAST(NULL AS VARCHAR) AS MONTH,
  count(*) AS PROGRAM_COUNT FROM k GROUP BY Year
UNION ALL SELECT 'CATEGORY_YEAR', CATEGORY, Year, NULL, count(*) FROM k GROUP BY CATEGORY, Year
UNION ALL SELECT 'MONTH', NULL, Year, MONTH, count(*) FROM k WHERE Year BETWEEN 2015 AND 2018
  GROUP BY Year, MONTH"""

_FLAGGED = f""", f AS (SELECT CASE WHEN PROGRAM_ID IN (SELECT PROGRAM_ID FROM ad_campaigns
  WHERE PROGRAM_ID IS NOT NULL) THEN 1 ELSE 0 END AS IS_PROMOTED,
  {_cat_name('CATEGORY_ID')} AS CATEGORY, CAST(year(ORIGINAL_ADT) AS INTEGER) AS Year FROM cat)"""

# Promoted against not promoted catalogue rows.
PROMOTION_TREND_SQL = _cat(_FLAGGED) + """
SELECT 'ALL' AS GRAIN, IS_PROMOTED, CAST(NULL AS VARCHAR) AS CATEGORY, CAST(NULL AS INTEGER) AS Year,
  count(*) AS PROGRAM_COUNT FROM f GROUP BY IS_PROMOTED
UNION ALL SELECT 'SINCE_2018', IS_PROMOTED, NULL, NULL, count(*) FROM f WHERE Year >= 2018
  GROUP BY IS_PROMOTED
UNION ALL SELECT 'CATEGORY_YEAR', IS_PROMOTED, CATEGORY, Year, count(*) FROM f
  WHERE IS_PROMOTED = 1 AND Year BETWEEN 2008 AND 2018 GROUP BY IS_PROMOTED, CATEGORY, Year"""

# Child rows per titled parent.
LONG_RUNNING_SERIES_SQL = _cat() + f"""SELECT p.MASTER_TITLE, {_cat_name('p.CATEGORY_ID')} AS CATEGORY,
  c.PARENT_PROGRAM_ID, count(*) AS PROGRAM_COUNT
FROM cat c JOIN cat p ON c.PARENT_PROGRAM_ID = p.PROGRAM_ID
WHERE c.PARENT_PROGRAM_ID IS NOT NULL AND p.MASTER_TITLE IS NOT NULL
GROUP BY 1, 2, 3 ORDER BY PROGRAM_COUNT DESC, PARENT_PROGRAM_ID, 1, 2"""

_SPAN = """SELECT PARENT_PROGRAM_ID, MASTER_TITLE, CATEGORY_ID, count(DISTINCT PROGRAM_ID) AS EPISODES,
  min(EVENT_DATE) AS MIN_DATE, max(EVENT_DATE) AS MAX_DATE FROM {src}
  WHERE EVENT_DATE >= TIMESTAMP '2017-12-31 00:00:00' AND EVENT_DATE < TIMESTAMP '2019-01-01 00:00:00'
  GROUP BY PARENT_PROGRAM_ID, MASTER_TITLE, CATEGORY_ID"""

# Distinct episodes and first and last airing per parent, title and category.
SERIES_SPAN_SQL = _cat() + _SPAN.format(src="cat")

# Parents with several title or category variants.
PARENT_TITLE_CONFLICTS_SQL = _cat(f", s AS ({_SPAN.format(src='cat')})") + """
SELECT PARENT_PROGRAM_ID, count(*) AS VARIANTS,
  list_sort(list_distinct(list(MASTER_TITLE) FILTER (WHERE MASTER_TITLE IS NOT NULL))) AS TITLES,
  CAST(sum(EPISODES) AS BIGINT) AS EPISODES
FROM s WHERE PARENT_PROGRAM_ID IS NOT NULL GROUP BY PARENT_PROGRAM_ID HAVING count(*) > 1"""

# Episode totals by source, category and known parent.
PARENT_COVERAGE_SQL = _cat(
    ", camp AS (SELECT * FROM cat WHERE PROGRAM_ID IN (SELECT PROGRAM_ID FROM ad_campaigns "
    "WHERE PROGRAM_ID IS NOT NULL))"
    f", s1 AS ({_SPAN.format(src='cat')}), s2 AS ({_SPAN.format(src='camp')})") + """
SELECT 'Program' AS SOURCE, CATEGORY_ID, CASE WHEN PARENT_PROGRAM_ID IS NOT NULL THEN 'NOT_NULL'
  ELSE 'NULL' END AS TYPE, CAST(sum(EPISODES) AS BIGINT) AS COUNT FROM s1 GROUP BY 1, 2, 3
UNION ALL SELECT 'Campaign Program', CATEGORY_ID, CASE WHEN PARENT_PROGRAM_ID IS NOT NULL
  THEN 'NOT_NULL' ELSE 'NULL' END, CAST(sum(EPISODES) AS BIGINT) FROM s2 GROUP BY 1, 2, 3"""

# Each parent's share of the period's catalogue rows.
SERIES_SHARE_SQL = _cat(""", r AS (SELECT * FROM cat WHERE EVENT_DATE >= TIMESTAMP '2017-12-31 00:00:00'
  AND EVENT_DATE < TIMESTAMP '2019-01-01 00:00:00')""") + """
SELECT PARENT_PROGRAM_ID, count(DISTINCT PROGRAM_ID) AS CT, (SELECT count(*) FROM r) AS TOTAL,
  100.0 * count(DISTINCT PROGRAM_ID) / (SELECT count(*) FROM r) AS PCT
FROM r GROUP BY PARENT_PROGRAM_ID ORDER BY CT DESC, PARENT_PROGRAM_ID ASC NULLS LAST"""

# Rows that are their own parent.
SELF_PARENTED_SQL = _cat() + """SELECT PROGRAM_ID, MASTER_TITLE, SERIES_MASTER_YN, CATEGORY_ID, EVENT_DATE
FROM cat WHERE PARENT_PROGRAM_ID = PROGRAM_ID"""

# Undated 2018 kids, lifestyle and food episodes with titles.
IMPUTATION_CANDIDATES_SQL = _cat() + """SELECT DISTINCT PROGRAM_ID, MASTER_TITLE, EPISODE_TITLE,
  PARENT_PROGRAM_ID, CATEGORY_ID, SUBCATEGORY_ID, RUNTIME, ORIGINAL_ADT FROM cat
WHERE EVENT_DATE IS NULL AND RELEASE_YEAR = 2018 AND CATEGORY_ID IN (3, 5, 8)
  AND MASTER_TITLE IS NOT NULL AND trim(MASTER_TITLE) <> ''
  AND EPISODE_TITLE IS NOT NULL AND trim(EPISODE_TITLE) <> ''"""

# Catalogue completeness counts.
CATALOGUE_QUALITY_SQL = _cat() + """SELECT
  count(*) FILTER (WHERE CATEGORY_ID IS NULL AND (MASTER_TITLE IS NULL OR MASTER_TITLE <> 'INVALID')) AS UNCATEGORISED,
  count(*) FILTER (WHERE CATEGORY_ID IS NULL AND (MASTER_TITLE IS NULL OR MASTER_TITLE <> 'INVALID')
    AND EVENT_DATE IS NULL) AS UNCATEGORISED_NO_AIR,
  count(*) FILTER (WHERE CATEGORY_ID IS NOT NULL) AS CATEGORISED,
  count(*) FILTER (WHERE CATEGORY_ID IS NOT NULL AND (EVENT_DATE IS NOT NULL OR ORIGINAL_ADT IS NOT NULL
    OR RELEASE_YEAR IS NOT NULL)) AS CATEGORISED_DATED,
  (SELECT count(*) FROM (SELECT PROGRAM_ID FROM cat WHERE ORIGINAL_ADT IS NOT NULL GROUP BY PROGRAM_ID
    HAVING count(*) > 1)) AS DUPLICATED_IDS
FROM cat"""

# Airings per air date from 2018 on.
AIRINGS_PER_DAY_SQL = _cat() + """SELECT CAST(EVENT_DATE AS DATE) AS airStartDate, count(*) AS AIRINGS
FROM cat WHERE EVENT_DATE >= TIMESTAMP '2018-01-01 00:00:00' GROUP BY 1"""

# Repeated catalogue ids and series titles.
DUPLICATE_KEYS_SQL = f"""WITH rows AS ({CATALOGUE_ROWS_SQL})
SELECT * FROM (
SELECT 'CATALOGUE' AS SOURCE, CAST(PROGRAM_ID AS VARCHAR) AS KEY_VALUE, count(*) AS OCCURRENCES
FROM rows WHERE ORIGINAL_ADT IS NOT NULL GROUP BY PROGRAM_ID HAVING count(*) > 1
UNION ALL
SELECT 'TITLE', lower(trim(primaryTitle)), count(*) FROM title_basics WHERE titleType = 'tvSeries'
GROUP BY lower(trim(primaryTitle)) HAVING count(*) > 1)
ORDER BY OCCURRENCES DESC, KEY_VALUE"""


def _profile_sql() -> str:
    from airtime.sources.catalogue import CATALOGUE_COLUMNS
    parts = [f"""SELECT '{c}' AS COLUMN_NAME, count(*) AS ROWS, count("{c}") AS NON_NULL,
  count(*) FILTER (WHERE "{c}" = 'NULL') AS NULL_TEXT,
  count(DISTINCT CASE WHEN "{c}" <> 'NULL' THEN "{c}" END) AS DISTINCT_VALUES FROM program_catalog"""
             for c in CATALOGUE_COLUMNS]
    return "\nUNION ALL ".join(parts)


# Column profile of the raw catalogue.
PROFILE_TABLE_SQL = _profile_sql()


def _value_counts_sql() -> str:
    parts = ["""SELECT 'CATEGORY_GENRE' AS FIELD, CAST(CATEGORY_ID AS VARCHAR) || '/' ||
  coalesce(CAST(SUBCATEGORY_ID AS VARCHAR), 'null') AS VALUE, count(*) AS ROWS FROM cat
  WHERE CATEGORY_ID IS NOT NULL GROUP BY 2"""]
    parts += [f"SELECT '{f}', CAST({f} AS VARCHAR), count(*) FROM cat GROUP BY 2"
              for f in VALUE_COUNT_FIELDS]
    return _cat() + "\nUNION ALL ".join(parts)


# Rows per category-genre pair and per code value.
CATALOGUE_VALUE_COUNTS_SQL = _value_counts_sql()

# First- and second-half 2018 batches, alone and appended.
CATALOGUE_BATCH_OVERLAP_SQL = f"""WITH rows AS ({CATALOGUE_ROWS_SQL}),
h1 AS (SELECT * FROM rows WHERE EVENT_DATE >= TIMESTAMP '2018-01-01' AND EVENT_DATE < TIMESTAMP '2018-07-01'),
h2 AS (SELECT * FROM rows WHERE EVENT_DATE >= TIMESTAMP '2018-07-01' AND EVENT_DATE < TIMESTAMP '2019-01-01'),
b AS (SELECT * FROM h1 UNION ALL SELECT * FROM h2)
SELECT 'H1' AS BATCH, (SELECT count(*) FROM h1) AS ROWS, (SELECT count(*) FROM (SELECT DISTINCT * FROM h1)) AS DISTINCT_ROWS,
  (SELECT count(DISTINCT PROGRAM_ID) FROM h1) AS DISTINCT_IDS
UNION ALL SELECT 'H2', (SELECT count(*) FROM h2), (SELECT count(*) FROM (SELECT DISTINCT * FROM h2)),
  (SELECT count(DISTINCT PROGRAM_ID) FROM h2)
UNION ALL SELECT 'BOTH', (SELECT count(*) FROM b), (SELECT count(*) FROM (SELECT DISTINCT * FROM b)),
  (SELECT count(DISTINCT PROGRAM_ID) FROM b)"""
