"""Ad campaign and head-count jobs: slot timing, reach, exposures, lead times.

Impressions grow with the audience; campaigns, the catalogue and channels
are lookups.  The lookups are joined among themselves first and broadcast
after a size check, so the impression log is scanned once and never
shuffled by a (possibly hot) campaign id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.calendar import calendar_columns, date_from_int, end_time, to_hours
from airtime.operators.joins import broadcast_if_small, lookup_join
from airtime.plans.catalogue import flag_promoted
from airtime.plans.preference import ts_literal
from airtime.sources.catalogue import CATALOGUE_INGEST_SQL as _CAT
from airtime.sources.tables import Tables

SLOT_COLUMNS = ["TOTAL_AD_SLOTS", "RR_SLOTS", "WN_SLOTS", "VOD_SLOTS"]


def ad_slot_counts(campaigns: DataFrame, catalogue: DataFrame, zone: str = "ET") -> DataFrame:
    """Per promoted programme: placements taking effect before (RR), during (WN)
    or after (VOD) its airing, over distinct (programme, effective, start, runtime)."""
    placed = (campaigns.where((F.col("TIME_ZONE") == zone) & F.col("PROGRAM_ID").isNotNull())
              .select("PROGRAM_ID", "EFFECTIVE_DATE"))
    airings = catalogue.where(F.col("EVENT_DATE").isNotNull()).select(
        "PROGRAM_ID", "EVENT_DATE", "RUNTIME")
    slots = placed.join(broadcast_if_small(airings), "PROGRAM_ID").distinct()
    eff, start = F.col("EFFECTIVE_DATE"), F.col("EVENT_DATE")
    end = end_time(start, F.col("RUNTIME"))
    cls = F.when(eff < start, "RR").when(eff > end, "VOD").otherwise("WN")
    return (slots.withColumn("_slot", cls).groupBy("PROGRAM_ID").agg(
        F.count(F.lit(1)).alias("TOTAL_AD_SLOTS"),
        F.count_if(F.col("_slot") == "RR").alias("RR_SLOTS"),
        F.count_if(F.col("_slot") == "WN").alias("WN_SLOTS"),
        F.count_if(F.col("_slot") == "VOD").alias("VOD_SLOTS")))


def program_ad_features(catalogue: DataFrame, campaigns: DataFrame,
                        since: str = "2018-01-01 00:00:00") -> DataFrame:
    """Aired programmes with calendar columns, a promoted flag and slot counts."""
    kept = catalogue.where(F.col("EVENT_DATE") >= ts_literal(since)).select(
        "PROGRAM_ID", "MASTER_TITLE", "CATEGORY_ID", "RUNTIME", "EVENT_DATE")
    cal = calendar_columns(F.col("EVENT_DATE"), F.col("RUNTIME"))
    kept = kept.select("*", *[cal[n].alias(n) for n in
                              ("hour", "daypart", "vwp_days", "weekend", "airStartDate")])
    flagged = flag_promoted(kept, campaigns)
    slots = ad_slot_counts(campaigns, catalogue)
    out = flagged.join(broadcast_if_small(slots), "PROGRAM_ID", "left")
    return out.select("PROGRAM_ID", "MASTER_TITLE", "CATEGORY_ID", "RUNTIME", "EVENT_DATE", "hour",
                      "daypart", "vwp_days", "weekend", "airStartDate", "IS_PROMOTED",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in SLOT_COLUMNS])


def campaign_reach(impressions: DataFrame, campaigns: DataFrame, catalogue: DataFrame,
                   channels: DataFrame) -> DataFrame:
    """Distinct devices per campaign, promoted title and network.

    Only distinct (campaign, device) pairs matter, so impressions are reduced
    to those before the small campaign-title-network map is joined on.
    """
    titles = (campaigns.select("CAMPAIGN_ID", "PROGRAM_ID")
              .join(catalogue.select("PROGRAM_ID", "MASTER_TITLE", "PROGRAM_SOURCE_ID").distinct(), "PROGRAM_ID")
              .join(channels.select(F.col("SOURCE_ID").alias("PROGRAM_SOURCE_ID"), "NETWORK"),
                    "PROGRAM_SOURCE_ID")
              .select(F.col("CAMPAIGN_ID").alias("AD_ID"), "MASTER_TITLE", "NETWORK").distinct())
    pairs = impressions.select("AD_ID", "SK_DEVICE_ID").distinct()
    joined = lookup_join(pairs, titles, "AD_ID")
    return (joined.groupBy(F.col("AD_ID").alias("CAMPAIGN_ID"), "MASTER_TITLE", "NETWORK")
            .agg(F.count_distinct("SK_DEVICE_ID").alias("DEVICES"))
            .orderBy(F.col("DEVICES").desc(), "CAMPAIGN_ID", "MASTER_TITLE", "NETWORK"))


def ad_exposures(impressions: DataFrame, campaigns: DataFrame, catalogue: DataFrame,
                 program_id: int | None = None) -> DataFrame:
    """Each impression with its campaign placement and promoted programme."""
    programmes = catalogue.select("PROGRAM_ID", "MASTER_TITLE", "RELEASE_YEAR").distinct()
    placed = campaigns.select(F.col("CAMPAIGN_ID").alias("AD_ID"), "CAMPAIGN", "PROGRAM_ID",
                              "EFFECTIVE_DATE", "EXPIRED_DATE", "TIME_ZONE").join(programmes, "PROGRAM_ID")
    if program_id is not None:
        placed = placed.where(F.col("PROGRAM_ID") == program_id)
    joined = lookup_join(impressions.select("AD_ID", "SK_DEVICE_ID", "EVENT_DATE", "EVENT_TIME"),
                         placed, "AD_ID")
    return joined.select("AD_ID", "SK_DEVICE_ID", "EVENT_DATE",
                         to_hours(F.col("EVENT_TIME")).alias("HOURS"), "CAMPAIGN", "PROGRAM_ID",
                         "EFFECTIVE_DATE", "EXPIRED_DATE", "TIME_ZONE", "MASTER_TITLE", "RELEASE_YEAR")


def campaign_lead_time(campaigns: DataFrame, recent_after: str = "2017-10-31") -> DataFrame:
    """Days from order start to effective date per placement, recent orders with a programme flagged."""
    eff, order = F.to_date("EFFECTIVE_DATE"), F.to_date("ORDER_START_DATE")
    recent = (order > F.lit(recent_after).cast("date")) & F.col("PROGRAM_ID").isNotNull()
    return campaigns.select(
        "CAMPAIGN_ID", "CAMPAIGN", "PROGRAM_ID", eff.alias("EFFECTIVE_DAY"),
        order.alias("ORDER_START_DAY"), F.datediff(eff, order).cast("int").alias("LEAD_DAYS"),
        F.coalesce(recent, F.lit(False)).alias("RECENT_WITH_PROGRAM"))


def campaign_counts(campaigns: DataFrame) -> DataFrame:
    """Non-null campaign and programme ids per deal, effective day, order day, programme."""
    grains = [
        ("DEAL", F.col("MASTER_DEAL_NUMBER")),
        ("EFFECTIVE_DAY", F.date_format(F.to_date("EFFECTIVE_DATE"), "yyyy-MM-dd")),
        ("ORDER_DAY", F.date_format(F.to_date("ORDER_START_DATE"), "yyyy-MM-dd")),
        ("PROGRAM", F.col("PROGRAM_ID").cast("string")),
    ]
    cells = campaigns.select("CAMPAIGN_ID", "PROGRAM_ID", F.explode(F.array(*[
        F.struct(F.lit(g).alias("BY"), v.alias("GROUP_VALUE")) for g, v in grains])).alias("g"))
    return cells.groupBy("g.BY", "g.GROUP_VALUE").agg(
        F.count("CAMPAIGN_ID").alias("CAMPAIGN_IDS"), F.count("PROGRAM_ID").alias("PROGRAM_IDS"))


def population_series(head_counts: DataFrame, since: str = "2017-01-01") -> DataFrame:
    """Platform (null system) and per-system head counts by period start."""
    rows = head_counts.distinct().select(
        "SK_SYSTEM_ID", "SYSTEM", date_from_int(F.col("S_DATE")).alias("START_DATE"),
        date_from_int(F.col("E_DATE")).alias("END_DATE"), "POPULATION")
    return (rows.where(F.col("START_DATE") >= F.lit(since).cast("date"))
            .groupBy("SK_SYSTEM_ID", "START_DATE")
            .agg(F.max("SYSTEM").alias("SYSTEM"), F.max("END_DATE").alias("END_DATE"),
                 F.max("POPULATION").alias("POPULATION"))
            .select("SK_SYSTEM_ID", "SYSTEM", "START_DATE", "END_DATE", "POPULATION")
            .orderBy(F.col("SK_SYSTEM_ID").asc_nulls_first(), "START_DATE"))


def ad_to_tune_conversion(impressions: DataFrame, campaigns: DataFrame, events: DataFrame,
                          window_seconds: int = 86400) -> DataFrame:
    """Per campaign: devices shown one of its ads, and those that tuned to a
    programme it promotes within ``window_seconds`` after such an impression.

    The time condition is an interval join; it is planned as an equi-join on
    (device, programme, day bucket), each impression being placed in the
    buckets its window touches, followed by the exact time filter.
    """
    from airtime.functions.calendar import date_from_int
    days = window_seconds // 86400 + 1
    placed = (campaigns.where(F.col("PROGRAM_ID").isNotNull())
              .select(F.col("CAMPAIGN_ID").alias("AD_ID"), "PROGRAM_ID").distinct())

    def stamp(df):
        day = date_from_int(F.col("EVENT_DATE"))
        return df.withColumn("_ts", F.timestamp_add("SECOND", F.col("EVENT_TIME"), day.cast("timestamp_ntz"))) \
                 .where(F.col("_ts").isNotNull())
    imps = stamp(impressions.select("SK_DEVICE_ID", "AD_ID", "EVENT_DATE", "EVENT_TIME").distinct())
    shown = lookup_join(imps, placed, "AD_ID").select("SK_DEVICE_ID", "AD_ID", "PROGRAM_ID", "_ts")
    reach = shown.groupBy("AD_ID").agg(F.count_distinct("SK_DEVICE_ID").alias("SHOWN_DEVICES"))
    buckets = shown.select("*", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("_k")).withColumn(
        "_day", F.date_add(F.to_date("_ts"), F.col("_k")))
    promoted = placed.select("PROGRAM_ID").distinct()
    tunes = stamp(events.select("SK_DEVICE_ID", "PROGRAM_ID", "EVENT_DATE", "EVENT_TIME").join(
        broadcast_if_small(promoted), "PROGRAM_ID", "left_semi").distinct()).select(
        "SK_DEVICE_ID", "PROGRAM_ID", F.col("_ts").alias("_tune"), F.to_date("_ts").alias("_day"))
    hits = (buckets.join(tunes, ["SK_DEVICE_ID", "PROGRAM_ID", "_day"])
            .where((F.col("_tune") >= F.col("_ts"))
                   & (F.col("_tune") <= F.timestamp_add("SECOND", F.lit(window_seconds), F.col("_ts"))))
            .select("AD_ID", "SK_DEVICE_ID").distinct())
    converted = hits.groupBy("AD_ID").agg(F.count(F.lit(1)).alias("CONVERTED_DEVICES"))
    out = reach.join(converted, "AD_ID", "left")
    conv = F.coalesce(F.col("CONVERTED_DEVICES"), F.lit(0)).cast("bigint")
    return out.select(F.col("AD_ID").alias("CAMPAIGN_ID"), "SHOWN_DEVICES", conv.alias("CONVERTED_DEVICES"),
                      (conv / F.col("SHOWN_DEVICES")).alias("CONVERSION_RATE"))


def run_ad_to_tune_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ad_to_tune_conversion(t.ad_impressions, t.ad_campaigns, t.tuning_events)


# ---------------------------------------------------------------------------
# Runners.

def run_ad_slot_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ad_slot_counts(t.ad_campaigns, t.catalogue)


def run_program_ad_features(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return program_ad_features(t.catalogue, t.ad_campaigns)


def run_campaign_reach(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return campaign_reach(t.ad_impressions, t.ad_campaigns, t.catalogue, t.channel_sources)


def run_ad_exposures(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ad_exposures(t.ad_impressions, t.ad_campaigns, t.catalogue)


def run_campaign_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return campaign_lead_time(Tables(spark, root).ad_campaigns)


def run_campaign_counts(spark: SparkSession, root: str) -> DataFrame:
    return campaign_counts(Tables(spark, root).ad_campaigns)


def run_population_series(spark: SparkSession, root: str) -> DataFrame:
    return population_series(Tables(spark, root).head_counts)


# ---------------------------------------------------------------------------
# The same results written as DuckDB SQL, for the tests.

_SLOTS = """s AS (SELECT DISTINCT c.PROGRAM_ID, c.EFFECTIVE_DATE, p.EVENT_DATE, p.RUNTIME
  FROM ad_campaigns c JOIN cat p ON c.PROGRAM_ID = p.PROGRAM_ID
  WHERE c.TIME_ZONE = 'ET' AND c.PROGRAM_ID IS NOT NULL AND p.EVENT_DATE IS NOT NULL),
k AS (SELECT PROGRAM_ID, CASE WHEN EFFECTIVE_DATE < EVENT_DATE THEN 'RR'
  WHEN EFFECTIVE_DATE > EVENT_DATE + to_seconds(RUNTIME) THEN 'VOD' ELSE 'WN' END AS slot FROM s),
slots AS (SELECT PROGRAM_ID, count(*) AS TOTAL_AD_SLOTS, count(*) FILTER (WHERE slot = 'RR') AS RR_SLOTS,
  count(*) FILTER (WHERE slot = 'WN') AS WN_SLOTS, count(*) FILTER (WHERE slot = 'VOD') AS VOD_SLOTS
  FROM k GROUP BY PROGRAM_ID)"""

# Ad slot classes per promoted programme.
AD_SLOT_COUNTS_SQL = f"WITH cat AS ({_CAT}), {_SLOTS}\nSELECT * FROM slots"


def _program_ad_features_sql() -> str:
    from airtime.plans.preference import sql_calendar_select
    cal = sql_calendar_select("EVENT_DATE", "RUNTIME", ["hour", "daypart", "vwp_days", "weekend",
                                                        "airStartDate"])
    return f"""WITH cat AS ({_CAT}), {_SLOTS}
SELECT p.PROGRAM_ID, MASTER_TITLE, CATEGORY_ID, RUNTIME, EVENT_DATE, {cal},
  CASE WHEN p.PROGRAM_ID IN (SELECT PROGRAM_ID FROM ad_campaigns WHERE PROGRAM_ID IS NOT NULL) THEN 1 ELSE 0 END
    AS IS_PROMOTED,
  CAST(coalesce(TOTAL_AD_SLOTS, 0) AS BIGINT) AS TOTAL_AD_SLOTS, CAST(coalesce(RR_SLOTS, 0) AS BIGINT) AS RR_SLOTS,
  CAST(coalesce(WN_SLOTS, 0) AS BIGINT) AS WN_SLOTS, CAST(coalesce(VOD_SLOTS, 0) AS BIGINT) AS VOD_SLOTS
FROM cat p LEFT JOIN slots ON p.PROGRAM_ID = slots.PROGRAM_ID
WHERE EVENT_DATE >= TIMESTAMP '2018-01-01 00:00:00'"""


# Dated programmes with calendar columns, promoted flag and slot counts.
PROGRAM_AD_FEATURES_SQL = _program_ad_features_sql()

# Distinct devices per campaign, title and network.
CAMPAIGN_REACH_SQL = f"""WITH cat AS ({_CAT})
SELECT c.CAMPAIGN_ID, p.MASTER_TITLE, ch.NETWORK, count(DISTINCT i.SK_DEVICE_ID) AS DEVICES
FROM ad_impressions i JOIN ad_campaigns c ON i.AD_ID = c.CAMPAIGN_ID
JOIN cat p ON c.PROGRAM_ID = p.PROGRAM_ID JOIN channel_sources ch ON p.PROGRAM_SOURCE_ID = ch.SOURCE_ID
GROUP BY ALL ORDER BY DEVICES DESC, CAMPAIGN_ID, MASTER_TITLE NULLS FIRST, NETWORK NULLS FIRST"""

# Impressions with campaign placement and promoted programme.
AD_EXPOSURES_SQL = f"""WITH cat AS ({_CAT}),
p AS (SELECT DISTINCT PROGRAM_ID, MASTER_TITLE, RELEASE_YEAR FROM cat)
SELECT i.AD_ID, i.SK_DEVICE_ID, i.EVENT_DATE, i.EVENT_TIME / 3600.0 AS HOURS, c.CAMPAIGN, c.PROGRAM_ID,
  c.EFFECTIVE_DATE, c.EXPIRED_DATE, c.TIME_ZONE, p.MASTER_TITLE, p.RELEASE_YEAR
FROM ad_impressions i JOIN ad_campaigns c ON i.AD_ID = c.CAMPAIGN_ID JOIN p ON c.PROGRAM_ID = p.PROGRAM_ID"""

# Days from order start to effective date per placement.
CAMPAIGN_LEAD_TIME_SQL = """SELECT CAMPAIGN_ID, CAMPAIGN, PROGRAM_ID, CAST(EFFECTIVE_DATE AS DATE) AS EFFECTIVE_DAY,
  CAST(ORDER_START_DATE AS DATE) AS ORDER_START_DAY,
  CAST(CAST(EFFECTIVE_DATE AS DATE) - CAST(ORDER_START_DATE AS DATE) AS INTEGER) AS LEAD_DAYS,
  coalesce(CAST(ORDER_START_DATE AS DATE) > DATE '2017-10-31' AND PROGRAM_ID IS NOT NULL, false)
    AS RECENT_WITH_PROGRAM FROM ad_campaigns"""

# Non-null id counts per deal, effective day, order day and programme.
CAMPAIGN_COUNTS_SQL = """SELECT 'DEAL' AS "BY", MASTER_DEAL_NUMBER AS GROUP_VALUE, count(CAMPAIGN_ID) AS CAMPAIGN_IDS,
  count(PROGRAM_ID) AS PROGRAM_IDS FROM ad_campaigns GROUP BY 2
UNION ALL SELECT 'EFFECTIVE_DAY', strftime(EFFECTIVE_DATE, '%Y-%m-%d'), count(CAMPAIGN_ID), count(PROGRAM_ID)
  FROM ad_campaigns GROUP BY 2
UNION ALL SELECT 'ORDER_DAY', strftime(ORDER_START_DATE, '%Y-%m-%d'), count(CAMPAIGN_ID), count(PROGRAM_ID)
  FROM ad_campaigns GROUP BY 2
UNION ALL SELECT 'PROGRAM', CAST(PROGRAM_ID AS VARCHAR), count(CAMPAIGN_ID), count(PROGRAM_ID)
  FROM ad_campaigns GROUP BY 2"""

# Head counts by period start per system and for the platform.
POPULATION_SERIES_SQL = """WITH r AS (SELECT DISTINCT * FROM head_counts),
d AS (SELECT SK_SYSTEM_ID, SYSTEM, try_strptime(CAST(S_DATE AS VARCHAR), '%Y%m%d')::DATE AS START_DATE,
  try_strptime(CAST(E_DATE AS VARCHAR), '%Y%m%d')::DATE AS END_DATE, POPULATION FROM r)
SELECT SK_SYSTEM_ID, max(SYSTEM) AS SYSTEM, START_DATE, max(END_DATE) AS END_DATE, max(POPULATION) AS POPULATION
FROM d WHERE START_DATE >= DATE '2017-01-01' GROUP BY SK_SYSTEM_ID, START_DATE
ORDER BY SK_SYSTEM_ID NULLS FIRST, START_DATE"""

# Devices shown a campaign's ad, and those tuning to its programme within a day after.
AD_TO_TUNE_CONVERSION_SQL = """WITH p AS (SELECT DISTINCT CAMPAIGN_ID AS AD_ID, PROGRAM_ID FROM ad_campaigns
  WHERE PROGRAM_ID IS NOT NULL),
i AS (SELECT DISTINCT SK_DEVICE_ID, AD_ID, CAST(try_strptime(CAST(EVENT_DATE AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
  + to_seconds(EVENT_TIME) AS ts FROM ad_impressions),
s AS (SELECT i.SK_DEVICE_ID, i.AD_ID, p.PROGRAM_ID, i.ts FROM i JOIN p ON i.AD_ID = p.AD_ID WHERE i.ts IS NOT NULL),
e AS (SELECT DISTINCT SK_DEVICE_ID, PROGRAM_ID, CAST(try_strptime(CAST(EVENT_DATE AS VARCHAR), '%Y%m%d') AS TIMESTAMP)
  + to_seconds(EVENT_TIME) AS te FROM tuning_events),
h AS (SELECT DISTINCT s.AD_ID, s.SK_DEVICE_ID FROM s JOIN e ON s.SK_DEVICE_ID = e.SK_DEVICE_ID
  AND s.PROGRAM_ID = e.PROGRAM_ID AND e.te >= s.ts AND e.te <= s.ts + INTERVAL 86400 SECOND),
r AS (SELECT AD_ID, count(DISTINCT SK_DEVICE_ID) AS SHOWN_DEVICES FROM s GROUP BY AD_ID),
c AS (SELECT AD_ID, count(*) AS n FROM h GROUP BY AD_ID)
SELECT r.AD_ID AS CAMPAIGN_ID, SHOWN_DEVICES, CAST(coalesce(n, 0) AS BIGINT) AS CONVERTED_DEVICES,
  CAST(coalesce(n, 0) AS DOUBLE) / SHOWN_DEVICES AS CONVERSION_RATE FROM r LEFT JOIN c ON r.AD_ID = c.AD_ID"""
