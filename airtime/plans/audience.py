"""Audience jobs over the tuning log.

The tuning log is the one table that grows with the audience; one programme
(a sports final) may hold a large share of it.  Every job here therefore
reduces the log first (partial aggregation per programme or per device and
programme, which Spark combines on the map side) and only then meets the
catalogue, which is broadcast after a row-count check.  No job windows over
the raw log by programme.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.functions.calendar import calendar_columns, date_from_int, to_hours
from airtime.functions.codes import (PROFILE_CATEGORIES, PROFILE_GENRES, full_show_flag,
                                     non_negative, surf_flag)
from airtime.operators.joins import broadcast_if_small, dealt, lookup_join, semi_filter
from airtime.operators.scalars import attach_scalars
from airtime.plans.catalogue import episode_sequence
from airtime.plans.preference import ts_literal
from airtime.sources.catalogue import CATALOGUE_INGEST_SQL as _CAT
from airtime.sources.catalogue import CATALOGUE_ROWS_SQL as _ROWS
from airtime.sources.tables import Tables

TUNING_COLUMNS = ["SK_DEVICE_ID", "PROGRAM_ID", "EVENT_DATE", "EVENT_TIME", "DURATION",
                  "SURFTIME", "EVENT_TYPE", "SK_DAYPART_ID", "SK_LOAD_ID", "LOAD_TS"]


def _ids(rows: DataFrame) -> DataFrame:
    return rows.select("PROGRAM_ID").distinct()


def episode_audience(catalogue: DataFrame, events: DataFrame,
                     first_day: str = "2017-12-31", last_day: str = "2019-01-01") -> DataFrame:
    """Same-day audience of each programme airing in the period.

    Events match a programme row on id and event date = air date; the
    event-date bounds are pushed into the log scan.
    """
    key = ["PROGRAM_ID", "PARENT_PROGRAM_ID", "MASTER_TITLE", "CATEGORY_ID",
           "SUBCATEGORY_ID", "RUNTIME", "EVENT_DATE"]
    air_day = F.to_date("EVENT_DATE")
    rows = (catalogue.where(air_day.between(F.lit(first_day).cast("date"),
                                            F.lit(last_day).cast("date")))
            .select(*key).distinct().withColumn("_day", F.to_date("EVENT_DATE")))
    lo, hi = int(first_day.replace("-", "")), int(last_day.replace("-", ""))
    ev = (events.where(F.col("EVENT_DATE").between(lo, hi))
          .select("PROGRAM_ID", date_from_int(F.col("EVENT_DATE")).alias("_day"),
                  "SK_DEVICE_ID", "SURFTIME", "DURATION"))
    joined = ev.join(broadcast_if_small(rows.withColumnRenamed("EVENT_DATE", "AIR")),
                     ["PROGRAM_ID", "_day"])
    return (joined.groupBy("PROGRAM_ID", "PARENT_PROGRAM_ID", "MASTER_TITLE", "CATEGORY_ID",
                           "SUBCATEGORY_ID", "RUNTIME", F.col("AIR").alias("EVENT_DATE"))
            .agg(F.sum(surf_flag(F.col("SURFTIME"))).cast("bigint").alias("SURF_EVENTS"),
                 F.sum(full_show_flag(F.col("DURATION"), F.col("RUNTIME"))).cast("bigint")
                 .alias("FULL_SHOW_EVENTS"),
                 F.count_distinct("SK_DEVICE_ID").alias("VIEWERS"),
                 F.avg("SURFTIME").alias("AVG_SURF_TIME"),
                 F.min("_day").alias("MIN_EVENT_DATE"), F.max("_day").alias("MAX_EVENT_DATE"),
                 F.avg(to_hours(F.col("DURATION"))).alias("AVG_DURATION_HRS")))


def previous_episode_audience(catalogue: DataFrame, events: DataFrame,
                              since: str = "2018-01-01 00:00:00",
                              first_day: int = 20180101, last_day: int = 20181231) -> DataFrame:
    """For each episode starting in the period, the audience of its previous episode."""
    seq = episode_sequence(catalogue).where(F.col("START_TIME") >= ts_literal(since))
    prev_ids = seq.where(F.col("PREV_PROGRAM_ID").isNotNull()).select(
        F.col("PREV_PROGRAM_ID").alias("PROGRAM_ID")).distinct()
    ev = semi_filter(events.where(F.col("EVENT_DATE").between(first_day, last_day)),
                     prev_ids, "PROGRAM_ID")
    audience = ev.groupBy(F.col("PROGRAM_ID").alias("PREV_PROGRAM_ID")).agg(
        F.sum(surf_flag(F.col("SURFTIME"))).cast("bigint").alias("PREV_SURF_EVENTS"),
        F.count_distinct("SK_DEVICE_ID").alias("PREV_WATCHERS"),
        F.avg("SURFTIME").alias("PREV_AVG_SURF_TIME"),
        F.avg(to_hours(F.col("DURATION"))).alias("PREV_AVG_DURATION_HRS"))
    out = seq.join(broadcast_if_small(audience), "PREV_PROGRAM_ID", "left")
    return out.select("PROGRAM_ID", "PARENT_PROGRAM_ID", "PROGRAM_EPISODE_RANK", "PREV_PROGRAM_ID",
                      "PREV_SURF_EVENTS",
                      F.coalesce(F.col("PREV_WATCHERS"), F.lit(0)).cast("bigint").alias("PREV_WATCHERS"),
                      "PREV_AVG_SURF_TIME", "PREV_AVG_DURATION_HRS")


def _device_program_seconds(events: DataFrame, ids: DataFrame) -> DataFrame:
    """Per (device, programme): summed duration (nulls add 0) and event count."""
    rows = semi_filter(events, ids, "PROGRAM_ID").select("SK_DEVICE_ID", "PROGRAM_ID", "DURATION")
    return (dealt(rows, events.count(), "SK_DEVICE_ID", "PROGRAM_ID").groupBy("SK_DEVICE_ID", "PROGRAM_ID")
            .agg(F.coalesce(F.sum("DURATION"), F.lit(0)).cast("bigint").alias("_seconds"),
                 F.count(F.lit(1)).alias("_events")))


def genre_profile(events: DataFrame, catalogue: DataFrame, genres=PROFILE_GENRES,
                  categories=PROFILE_CATEGORIES) -> DataFrame:
    """Seconds per device in each chosen genre and in all other known genres."""
    rows = (catalogue.where(F.col("CATEGORY_ID").isin(*categories))
            .select("PROGRAM_ID", "CATEGORY_ID", "SUBCATEGORY_ID").distinct())
    per = _device_program_seconds(events, _ids(rows))
    joined = lookup_join(per, rows, "PROGRAM_ID")
    g = F.col("SUBCATEGORY_ID")
    aggs = [F.coalesce(F.sum(F.when(g == x, F.col("_seconds"))), F.lit(0)).cast("bigint")
            .alias(f"{x}_DURATION") for x in genres]
    aggs.append(F.coalesce(F.sum(F.when(g.isNotNull() & ~g.isin(*genres), F.col("_seconds"))),
                           F.lit(0)).cast("bigint").alias("ALL_ELSE_DURATION"))
    return joined.groupBy("SK_DEVICE_ID").agg(*aggs)


def top_parents_by_viewers(events: DataFrame, catalogue: DataFrame, n: int = 6,
                           categories=PROFILE_CATEGORIES) -> DataFrame:
    """The n parents with the most distinct devices, ties by smaller id: (PARENT_PROGRAM_ID, k)."""
    rows = (catalogue.where(F.col("CATEGORY_ID").isin(*categories))
            .select("PROGRAM_ID", "PARENT_PROGRAM_ID").distinct()
            .where(F.col("PARENT_PROGRAM_ID").isNotNull()))
    pairs = (semi_filter(events, _ids(rows), "PROGRAM_ID").select("SK_DEVICE_ID", "PROGRAM_ID")
             .distinct())
    counts = (lookup_join(pairs, rows, "PROGRAM_ID").groupBy("PARENT_PROGRAM_ID")
              .agg(F.count_distinct("SK_DEVICE_ID").alias("_devices")))
    w = Window.orderBy(F.col("_devices").desc(), F.col("PARENT_PROGRAM_ID").asc())
    return (counts.orderBy(F.col("_devices").desc(), F.col("PARENT_PROGRAM_ID").asc()).limit(n)
            .withColumn("k", F.row_number().over(w)).select("PARENT_PROGRAM_ID", "k"))


def series_ratio_profile(events: DataFrame, catalogue: DataFrame,
                         series: DataFrame | None = None,
                         categories=PROFILE_CATEGORIES) -> DataFrame:
    """Per device, Σ duration ÷ Σ runtime over its events of each chosen series.

    ``series`` holds (PARENT_PROGRAM_ID, k) for k = 1..6; by default the six
    most widely watched parents.  Ratios are not capped.
    """
    if series is None:
        series = top_parents_by_viewers(events, catalogue, 6, categories)
    rows = (catalogue.where(F.col("CATEGORY_ID").isin(*categories))
            .select("PROGRAM_ID", "PARENT_PROGRAM_ID", "CATEGORY_ID", "RUNTIME").distinct())
    per = _device_program_seconds(events, _ids(rows))
    joined = lookup_join(per, rows, "PROGRAM_ID").join(
        F.broadcast(series), "PARENT_PROGRAM_ID", "left")
    runtime = F.col("_events") * F.coalesce(F.col("RUNTIME"), F.lit(0))
    wide = (joined.groupBy("SK_DEVICE_ID").pivot("k", [1, 2, 3, 4, 5, 6])
            .agg(F.sum("_seconds").alias("num"), F.sum(runtime).alias("den")))
    return wide.select("SK_DEVICE_ID", *[
        F.when(F.col(f"{k}_den") != 0, F.col(f"{k}_num").cast("double") / F.col(f"{k}_den"))
        .alias(f"RATIO_{k}") for k in range(1, 7)])


def series_viewership(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Watched seconds and distinct viewers per title, airing, category, genre, runtime."""
    key = ["MASTER_TITLE", "EVENT_DATE", "CATEGORY_ID", "SUBCATEGORY_ID", "RUNTIME"]
    rows = catalogue.select("PROGRAM_ID", *key).distinct()
    per = _device_program_seconds(events, _ids(rows))
    joined = lookup_join(per, rows, "PROGRAM_ID")
    agg = joined.groupBy(*key).agg(F.sum("_seconds").cast("bigint").alias("TOTAL_SECONDS"),
                                   F.count_distinct("SK_DEVICE_ID").alias("VIEWERS"))
    cal = calendar_columns(F.col("EVENT_DATE"), F.col("RUNTIME"))
    return agg.select(*key, "TOTAL_SECONDS", "VIEWERS",
                      *[cal[n].alias(n) for n in ("hour", "daypart", "vwp_days", "weekend")])


def viewer_activity(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Per device, how many distinct programme-daypart viewings have a known genre and daypart."""
    viewings = events.select("SK_DEVICE_ID", "PROGRAM_ID", "SK_DAYPART_ID").distinct()
    genres = catalogue.select("PROGRAM_ID", "SUBCATEGORY_ID").distinct()
    joined = lookup_join(viewings, genres, "PROGRAM_ID")
    return joined.groupBy("SK_DEVICE_ID").agg(
        F.count("SUBCATEGORY_ID").alias("GENRE_COUNT"),
        F.count("SK_DAYPART_ID").alias("DAYPART_COUNT"))


def programs_per_viewer(events: DataFrame) -> DataFrame:
    """Distinct non-zero programmes each device tuned to."""
    return (events.where(F.col("PROGRAM_ID") != 0).groupBy("SK_DEVICE_ID")
            .agg(F.count_distinct("PROGRAM_ID").alias("PROGRAMS")))


def daily_mean_duration(events: DataFrame) -> DataFrame:
    """Mean tuning duration and event count per valid event day."""
    day = date_from_int(F.col("EVENT_DATE"))
    return (events.select(day.alias("EVENT_DAY"), "DURATION").where(F.col("EVENT_DAY").isNotNull())
            .groupBy("EVENT_DAY").agg(F.avg("DURATION").alias("AVG_DURATION"),
                                      F.count(F.lit(1)).alias("EVENTS")))


def surf_count_window(events: DataFrame) -> DataFrame:
    """Every event with its programme's total surf events.

    The per-programme total is an aggregate joined back by id, not a window
    over the log partitioned by programme, so a hot programme is summed in
    parallel and never gathered into one task.
    """
    flagged = events.select(*TUNING_COLUMNS, surf_flag(F.col("SURFTIME")).alias("SURF_FLAG"))
    totals = flagged.groupBy("PROGRAM_ID").agg(
        F.sum("SURF_FLAG").cast("bigint").alias("PROGRAM_SURF_EVENTS"))
    return lookup_join(flagged, totals, "PROGRAM_ID").select(
        *TUNING_COLUMNS, "SURF_FLAG", "PROGRAM_SURF_EVENTS")


def partition_tuning_log(events: DataFrame, boxes: DataFrame) -> DataFrame:
    """Each event with its box's time zone and system, and its event day."""
    box = boxes.select("SK_DEVICE_ID", "TIME_ZONE", "SK_SYSTEM_ID").distinct()
    return lookup_join(events, box, "SK_DEVICE_ID", "left").select(
        *TUNING_COLUMNS, "TIME_ZONE", "SK_SYSTEM_ID",
        date_from_int(F.col("EVENT_DATE")).alias("EVENT_DAY"))


def write_partitioned_log(log: DataFrame, path: str) -> None:
    """Lay the enriched log out by system and event day (dynamic overwrite)."""
    from airtime.sources.sinks import write_partitioned
    write_partitioned(log, path, ["SK_SYSTEM_ID", "EVENT_DAY"], dynamic=True)


HISTORY_KEY = ["PROGRAM_ID", "PARENT_PROGRAM_ID", "MASTER_TITLE", "EVENT_DATE", "RUNTIME"]


def viewer_history(events: DataFrame, catalogue: DataFrame,
                   device: DataFrame | None = None, parent: DataFrame | None = None) -> DataFrame:
    """One viewer's events on the episodes of one series.

    ``device`` and ``parent`` are one-row frames of SK_DEVICE_ID and
    PARENT_PROGRAM_ID; by default the busiest device and the parent its
    events join most often (smallest id on ties).
    """
    rows = catalogue.select(*HISTORY_KEY).distinct().withColumnRenamed("EVENT_DATE", "AIR_TIME")
    if device is None:
        device = (events.groupBy("SK_DEVICE_ID").agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.col("_n").desc(), F.col("SK_DEVICE_ID").asc()).limit(1)
                  .select("SK_DEVICE_ID"))
    mine = events.join(F.broadcast(device), "SK_DEVICE_ID", "left_semi")
    joined = lookup_join(mine, rows, "PROGRAM_ID")
    if parent is None:
        parent = (joined.where(F.col("PARENT_PROGRAM_ID").isNotNull())
                  .groupBy("PARENT_PROGRAM_ID").agg(F.count(F.lit(1)).alias("_n"))
                  .orderBy(F.col("_n").desc(), F.col("PARENT_PROGRAM_ID").asc()).limit(1)
                  .select("PARENT_PROGRAM_ID"))
    return joined.join(F.broadcast(parent), "PARENT_PROGRAM_ID", "left_semi").select(
        "SK_DEVICE_ID", "PROGRAM_ID", "PARENT_PROGRAM_ID", "MASTER_TITLE", "AIR_TIME", "RUNTIME",
        "EVENT_DATE", "EVENT_TIME", "DURATION", "SURFTIME", "EVENT_TYPE")


def orphan_programs(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Tuned programme ids missing from the catalogue, with their event counts."""
    per = events.groupBy("PROGRAM_ID").agg(F.count(F.lit(1)).alias("EVENTS"))
    known = catalogue.where(F.col("PROGRAM_ID").isNotNull()).select("PROGRAM_ID").distinct()
    return semi_filter(per, known, "PROGRAM_ID", negate=True)


def stage_counts(catalogue_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Row and distinct-programme counts before and after the 2018 period filter."""
    air = F.to_date("EVENT_DATE")
    p18 = catalogue_rows.where(air.between(F.lit("2017-12-31").cast("date"),
                                           F.lit("2019-01-01").cast("date")))
    w18 = events.where(F.col("EVENT_DATE").between(20171231, 20190101))

    def measure(label, df):
        return df.agg(F.count(F.lit(1)).alias("ROWS"),
                      F.count_distinct("PROGRAM_ID").alias("PROGRAM_COUNT")).select(
            F.lit(label).alias("STAGE"), "ROWS", "PROGRAM_COUNT")
    return (measure("PROGRAM_ALL", catalogue_rows).unionByName(measure("PROGRAM_2018", p18))
            .unionByName(measure("WATCH_ALL", events)).unionByName(measure("WATCH_2018", w18)))


def reconcile_devices(boxes: DataFrame, events: DataFrame) -> DataFrame:
    """Sizes of the box list and the devices seen in the log, and their overlap."""
    box_ids = boxes.select("SK_DEVICE_ID").distinct()
    watch_ids = events.select("SK_DEVICE_ID").distinct()
    box_n = box_ids.agg(F.count(F.lit(1)).alias("BOX_DEVICES"))
    watch_n = watch_ids.agg(F.count(F.lit(1)).alias("WATCH_DEVICES"))
    common = watch_ids.join(box_ids, "SK_DEVICE_ID", "left_semi").agg(
        F.count(F.lit(1)).alias("COMMON_DEVICES"))
    out = attach_scalars(attach_scalars(box_n, watch_n), common)
    return out.select("BOX_DEVICES", "WATCH_DEVICES", "COMMON_DEVICES",
                      (F.col("WATCH_DEVICES") - F.col("COMMON_DEVICES")).alias("WATCH_ONLY"))


def approx_distinct_viewers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct devices per programme and per event day."""
    per_program = events.groupBy("PROGRAM_ID").agg(
        F.approx_count_distinct("SK_DEVICE_ID", rsd).alias("VIEWERS")).select(
        F.lit("PROGRAM").alias("GRAIN"), F.col("PROGRAM_ID").cast("string").alias("KEY_VALUE"),
        "VIEWERS")
    per_day = events.groupBy("EVENT_DATE").agg(
        F.approx_count_distinct("SK_DEVICE_ID", rsd).alias("VIEWERS")).select(
        F.lit("DAY").alias("GRAIN"), F.col("EVENT_DATE").cast("string").alias("KEY_VALUE"),
        "VIEWERS")
    return per_program.unionByName(per_day)


def approx_duration_quantiles(events: DataFrame, catalogue: DataFrame,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of watched seconds per category."""
    cats = (catalogue.where(F.col("CATEGORY_ID").isNotNull()).groupBy("PROGRAM_ID")
            .agg(F.min("CATEGORY_ID").alias("CATEGORY_ID")))
    ev = events.where(F.col("DURATION") >= 0).select("PROGRAM_ID", "DURATION")
    joined = lookup_join(ev, cats, "PROGRAM_ID", "left")
    q = F.percentile_approx("DURATION", [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("CATEGORY_ID").agg(F.count(F.lit(1)).alias("EVENTS"), q.alias("_q"))
            .select("CATEGORY_ID", "EVENTS", F.col("_q")[0].cast("bigint").alias("P50"),
                    F.col("_q")[1].cast("bigint").alias("P90"),
                    F.col("_q")[2].cast("bigint").alias("P99")))


def top_programmes(events: DataFrame, catalogue: DataFrame, n: int = 50) -> DataFrame:
    """Most watched ids, longest programmes and most aired titles without a parent."""
    def ranked(df, label, item_order):
        top = df.orderBy(F.col("VALUE").desc(), *item_order).limit(n)
        w = Window.orderBy(F.col("VALUE").desc(), *item_order)
        return top.select(F.lit(label).alias("LIST"), F.row_number().over(w).cast("int").alias("RANK"),
                          F.col("ITEM").cast("string").alias("ITEM"),
                          F.col("VALUE").cast("bigint").alias("VALUE"))
    watched = (events.where((F.col("PROGRAM_ID") != 0) & F.col("DURATION").isNotNull())
               .groupBy(F.col("PROGRAM_ID").alias("ITEM")).agg(F.sum("DURATION").alias("VALUE")))
    longest = (catalogue.where(F.col("RUNTIME").isNotNull())
               .select(F.col("PROGRAM_ID").alias("ITEM"), F.col("RUNTIME").alias("VALUE")).distinct())
    no_parent = (catalogue.where(F.col("PARENT_PROGRAM_ID").isNull() & F.col("MASTER_TITLE").isNotNull())
                 .groupBy(F.col("MASTER_TITLE").alias("ITEM"))
                 .agg(F.count_distinct("PROGRAM_ID").alias("VALUE")))
    return (ranked(watched, "MOST_WATCHED", [F.col("ITEM").asc()])
            .unionByName(ranked(longest, "LONGEST", [F.col("ITEM").asc()]))
            .unionByName(ranked(no_parent, "NO_PARENT", [F.col("ITEM").asc()])))


def daypart_audience(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Viewers, events and watched hours per event day, daypart of the tune
    (from its time of day) and programme category name.

    Re-sent copies of an event count once; events on invalid dates or outside
    the seconds of a day are left out; a programme takes its smallest known category, UNKNOWN without one.
    """
    from airtime.functions.calendar import DAYPART_BY_HOUR
    from airtime.functions.codes import category_name
    from airtime.plans.preference import EVENT_KEY
    labels = F.array(*[F.lit(x) for x in DAYPART_BY_HOUR])
    in_day = F.coalesce(F.col("EVENT_TIME").between(0, 86399), F.lit(True))
    ev = events.select(*EVENT_KEY).where(in_day).distinct().select(
        "SK_DEVICE_ID", "PROGRAM_ID", date_from_int(F.col("EVENT_DATE")).alias("EVENT_DAY"),
        F.element_at(labels, (F.col("EVENT_TIME") / 3600).cast("int") % 24 + 1).alias("DAYPART"),
        non_negative(F.col("DURATION")).alias("_d")).where(F.col("EVENT_DAY").isNotNull())
    cats = (catalogue.where(F.col("CATEGORY_ID").isNotNull()).groupBy("PROGRAM_ID")
            .agg(F.min("CATEGORY_ID").alias("_c")))
    joined = lookup_join(ev, cats, "PROGRAM_ID", "left")
    return (joined.groupBy("EVENT_DAY", "DAYPART", category_name(F.col("_c")).alias("CATEGORY"))
            .agg(F.count_distinct("SK_DEVICE_ID").alias("VIEWERS"), F.count(F.lit(1)).alias("EVENTS"),
                 (F.sum("_d") / 3600.0).alias("WATCH_HOURS")))


def run_daypart_audience(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return daypart_audience(t.tuning_events, t.catalogue)


def series_retention(catalogue: DataFrame, events: DataFrame) -> DataFrame:
    """For each episode with a previous episode: how many devices that tuned to
    the previous episode also tuned to this one, and that share.

    Both sides are distinct (device, programme) pairs, joined on both keys, so
    a hit episode's viewers spread over many tasks.
    """
    seq = episode_sequence(catalogue).where(F.col("PREV_PROGRAM_ID").isNotNull()).select(
        "PARENT_PROGRAM_ID", "PROGRAM_ID", "PROGRAM_EPISODE_RANK", "PREV_PROGRAM_ID")
    ids = seq.select("PROGRAM_ID").unionByName(seq.select(F.col("PREV_PROGRAM_ID").alias("PROGRAM_ID"))).distinct()
    viewers = semi_filter(events.select("SK_DEVICE_ID", "PROGRAM_ID"), ids, "PROGRAM_ID").distinct()
    prev = viewers.withColumnRenamed("PROGRAM_ID", "PREV_PROGRAM_ID").join(
        broadcast_if_small(seq.select("PROGRAM_ID", "PREV_PROGRAM_ID")), "PREV_PROGRAM_ID")
    kept = prev.join(viewers.withColumn("_seen", F.lit(True)), ["SK_DEVICE_ID", "PROGRAM_ID"], "left")
    counts = kept.groupBy("PROGRAM_ID").agg(F.count(F.lit(1)).alias("PREV_VIEWERS"),
                                            F.count("_seen").alias("RETAINED"))
    out = seq.join(broadcast_if_small(counts), "PROGRAM_ID", "left")
    prev_n = F.coalesce(F.col("PREV_VIEWERS"), F.lit(0)).cast("bigint")
    kept_n = F.coalesce(F.col("RETAINED"), F.lit(0)).cast("bigint")
    return out.select("PARENT_PROGRAM_ID", "PROGRAM_ID", "PROGRAM_EPISODE_RANK", "PREV_PROGRAM_ID",
                      prev_n.alias("PREV_VIEWERS"), kept_n.alias("RETAINED"),
                      F.when(prev_n > 0, kept_n / prev_n).alias("RETENTION"))


def channel_network_audience(events: DataFrame, catalogue: DataFrame, channels: DataFrame) -> DataFrame:
    """Viewers, events and watched hours per event day and network.

    Re-sent copies of an event count once; a programme airs on its smallest
    known source; events without a known network form the null network.
    """
    from airtime.plans.preference import EVENT_KEY
    sources = (catalogue.where(F.col("PROGRAM_SOURCE_ID").isNotNull()).groupBy("PROGRAM_ID")
               .agg(F.min("PROGRAM_SOURCE_ID").alias("SOURCE_ID")))
    networks = channels.select("SOURCE_ID", "NETWORK").dropDuplicates(["SOURCE_ID"])
    prog_net = sources.join(broadcast_if_small(networks), "SOURCE_ID").select("PROGRAM_ID", "NETWORK")
    in_day = F.coalesce(F.col("EVENT_TIME").between(0, 86399), F.lit(True))
    ev = events.select(*EVENT_KEY).where(in_day).distinct().select(
        "SK_DEVICE_ID", "PROGRAM_ID", date_from_int(F.col("EVENT_DATE")).alias("EVENT_DAY"),
        non_negative(F.col("DURATION")).alias("_d")).where(F.col("EVENT_DAY").isNotNull())
    joined = lookup_join(ev, prog_net, "PROGRAM_ID", "left")
    return joined.groupBy("EVENT_DAY", "NETWORK").agg(
        F.count_distinct("SK_DEVICE_ID").alias("VIEWERS"), F.count(F.lit(1)).alias("EVENTS"),
        (F.sum("_d") / 3600.0).alias("WATCH_HOURS"))


def run_series_retention(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return series_retention(t.catalogue, t.tuning_events)


def run_channel_network_audience(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return channel_network_audience(t.tuning_events, t.catalogue, t.channel_sources)


# ---------------------------------------------------------------------------
# Runners.

def run_episode_audience(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return episode_audience(t.catalogue, t.tuning_events)


def run_previous_episode_audience(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return previous_episode_audience(t.catalogue, t.tuning_events)


def run_genre_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return genre_profile(t.tuning_events, t.catalogue)


def run_series_ratio_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return series_ratio_profile(t.tuning_events, t.catalogue)


def run_series_viewership(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return series_viewership(t.tuning_events, t.catalogue)


def run_viewer_activity(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return viewer_activity(t.tuning_events, t.catalogue)


def run_programs_per_viewer(spark: SparkSession, root: str) -> DataFrame:
    return programs_per_viewer(Tables(spark, root).tuning_events)


def run_daily_mean_duration(spark: SparkSession, root: str) -> DataFrame:
    return daily_mean_duration(Tables(spark, root).tuning_events)


def run_surf_count_window(spark: SparkSession, root: str) -> DataFrame:
    return surf_count_window(Tables(spark, root).tuning_events)


def run_partition_tuning_log(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return partition_tuning_log(t.tuning_events, t.set_top_boxes)


def run_viewer_history(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return viewer_history(t.tuning_events, t.catalogue)


def run_orphan_programs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return orphan_programs(t.tuning_events, t.catalogue)


def run_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stage_counts(t.catalogue_rows, t.tuning_events)


def run_reconcile_devices(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reconcile_devices(t.set_top_boxes, t.tuning_events)


def run_approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_viewers(Tables(spark, root).tuning_events)


def run_approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return approx_duration_quantiles(t.tuning_events, t.catalogue)


def run_top_programmes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_programmes(t.tuning_events, t.catalogue)


# ---------------------------------------------------------------------------
# The same results written as DuckDB SQL, for the tests.

_DAY = "try_strptime(CAST(EVENT_DATE AS VARCHAR), '%Y%m%d')::DATE"

# Same-day audience of each 2018-era airing.
EPISODE_AUDIENCE_SQL = f"""WITH cat AS ({_CAT}),
r AS (SELECT DISTINCT PROGRAM_ID, PARENT_PROGRAM_ID, MASTER_TITLE, CATEGORY_ID, SUBCATEGORY_ID,
  RUNTIME, EVENT_DATE FROM cat WHERE CAST(EVENT_DATE AS DATE) BETWEEN DATE '2017-12-31' AND DATE '2019-01-01'),
e AS (SELECT *, {_DAY} AS d FROM tuning_events)
SELECT r.PROGRAM_ID, r.PARENT_PROGRAM_ID, r.MASTER_TITLE, r.CATEGORY_ID, r.SUBCATEGORY_ID, r.RUNTIME,
  r.EVENT_DATE, CAST(sum(CASE WHEN e.SURFTIME <= 300 THEN 1 ELSE 0 END) AS BIGINT) AS SURF_EVENTS,
  CAST(sum(CASE WHEN e.DURATION > 0.7 * r.RUNTIME THEN 1 ELSE 0 END) AS BIGINT) AS FULL_SHOW_EVENTS,
  count(DISTINCT e.SK_DEVICE_ID) AS VIEWERS, avg(e.SURFTIME) AS AVG_SURF_TIME,
  min(e.d) AS MIN_EVENT_DATE, max(e.d) AS MAX_EVENT_DATE, avg(e.DURATION / 3600.0) AS AVG_DURATION_HRS
FROM r JOIN e ON r.PROGRAM_ID = e.PROGRAM_ID AND CAST(r.EVENT_DATE AS DATE) = e.d
GROUP BY ALL"""

_SEQ = """ids AS (SELECT PROGRAM_ID,
  min(CASE WHEN PARENT_PROGRAM_ID IS NOT NULL AND PARENT_PROGRAM_ID <> PROGRAM_ID
      THEN PARENT_PROGRAM_ID END) AS PARENT_PROGRAM_ID,
  min(coalesce(ORIGINAL_ADT, EVENT_DATE)) AS START_TIME FROM cat GROUP BY PROGRAM_ID),
seq AS (SELECT PROGRAM_ID, PARENT_PROGRAM_ID, START_TIME,
  CASE WHEN START_TIME IS NOT NULL THEN CAST(row_number() OVER w AS INTEGER) END AS PROGRAM_EPISODE_RANK,
  CASE WHEN START_TIME IS NOT NULL THEN lag(PROGRAM_ID) OVER w END AS PREV_PROGRAM_ID
  FROM ids WHERE PARENT_PROGRAM_ID IS NOT NULL
  WINDOW w AS (PARTITION BY PARENT_PROGRAM_ID, START_TIME IS NOT NULL ORDER BY START_TIME, PROGRAM_ID))"""

# Audience of each 2018 episode's previous episode.
PREVIOUS_EPISODE_AUDIENCE_SQL = f"""WITH cat AS ({_CAT}), {_SEQ},
a AS (SELECT PROGRAM_ID, CAST(sum(CASE WHEN SURFTIME <= 300 THEN 1 ELSE 0 END) AS BIGINT) AS s,
  count(DISTINCT SK_DEVICE_ID) AS w, avg(SURFTIME) AS st, avg(DURATION / 3600.0) AS h
  FROM tuning_events WHERE EVENT_DATE BETWEEN 20180101 AND 20181231 GROUP BY PROGRAM_ID)
SELECT seq.PROGRAM_ID, PARENT_PROGRAM_ID, PROGRAM_EPISODE_RANK, PREV_PROGRAM_ID,
  a.s AS PREV_SURF_EVENTS, CAST(coalesce(a.w, 0) AS BIGINT) AS PREV_WATCHERS,
  a.st AS PREV_AVG_SURF_TIME, a.h AS PREV_AVG_DURATION_HRS
FROM seq LEFT JOIN a ON a.PROGRAM_ID = seq.PREV_PROGRAM_ID
WHERE START_TIME >= TIMESTAMP '2018-01-01 00:00:00'"""


def _genre_sql() -> str:
    cols = ",\n  ".join(
        f"CAST(coalesce(sum(CASE WHEN SUBCATEGORY_ID = {g} THEN DURATION END), 0) AS BIGINT) "
        f"AS \"{g}_DURATION\"" for g in PROFILE_GENRES)
    genre_list = ", ".join(str(g) for g in PROFILE_GENRES)
    return f"""WITH cat AS ({_CAT}),
r AS (SELECT DISTINCT PROGRAM_ID, CATEGORY_ID, SUBCATEGORY_ID FROM cat WHERE CATEGORY_ID IN (3, 5, 8))
SELECT e.SK_DEVICE_ID, {cols},
  CAST(coalesce(sum(CASE WHEN SUBCATEGORY_ID IS NOT NULL AND SUBCATEGORY_ID NOT IN ({genre_list})
    THEN DURATION END), 0) AS BIGINT) AS ALL_ELSE_DURATION
FROM tuning_events e JOIN r ON e.PROGRAM_ID = r.PROGRAM_ID GROUP BY e.SK_DEVICE_ID"""


# Seconds per device in each profile genre.
GENRE_PROFILE_SQL = _genre_sql()


def _ratio_sql() -> str:
    cols = ",\n  ".join(
        f"CASE WHEN sum(CASE WHEN k = {k} THEN coalesce(RUNTIME, 0) END) <> 0 THEN "
        f"CAST(sum(CASE WHEN k = {k} THEN coalesce(DURATION, 0) END) AS DOUBLE) / "
        f"sum(CASE WHEN k = {k} THEN coalesce(RUNTIME, 0) END) END AS RATIO_{k}" for k in range(1, 7))
    return f"""WITH cat AS ({_CAT}),
r AS (SELECT DISTINCT PROGRAM_ID, PARENT_PROGRAM_ID, CATEGORY_ID, RUNTIME FROM cat WHERE CATEGORY_ID IN (3, 5, 8)),
j AS (SELECT e.SK_DEVICE_ID, e.DURATION, r.PARENT_PROGRAM_ID, r.RUNTIME FROM tuning_events e
  JOIN r ON e.PROGRAM_ID = r.PROGRAM_ID),
top AS (SELECT PARENT_PROGRAM_ID, row_number() OVER (ORDER BY count(DISTINCT SK_DEVICE_ID) DESC,
  PARENT_PROGRAM_ID) AS k FROM j WHERE PARENT_PROGRAM_ID IS NOT NULL GROUP BY PARENT_PROGRAM_ID
  ORDER BY k LIMIT 6)
SELECT SK_DEVICE_ID, {cols}
FROM j LEFT JOIN top USING (PARENT_PROGRAM_ID) GROUP BY SK_DEVICE_ID"""


# Uncapped watch ratio per device for the six most watched parents.
SERIES_RATIO_PROFILE_SQL = _ratio_sql()

# Watched seconds and viewers per title, airing, category, genre and runtime.
SERIES_VIEWERSHIP_SQL = f"""WITH cat AS ({_CAT}),
r AS (SELECT DISTINCT PROGRAM_ID, MASTER_TITLE, EVENT_DATE, CATEGORY_ID, SUBCATEGORY_ID, RUNTIME FROM cat),
a AS (SELECT MASTER_TITLE, r.EVENT_DATE, CATEGORY_ID, SUBCATEGORY_ID, RUNTIME,
  CAST(coalesce(sum(DURATION), 0) AS BIGINT) AS TOTAL_SECONDS, count(DISTINCT SK_DEVICE_ID) AS VIEWERS
  FROM tuning_events e JOIN r ON e.PROGRAM_ID = r.PROGRAM_ID GROUP BY ALL)
SELECT *, CAST(hour(EVENT_DATE) AS INTEGER) AS hour,
  CASE WHEN hour(EVENT_DATE) BETWEEN 1 AND 5 THEN 'OVERNIGHT' WHEN hour(EVENT_DATE) BETWEEN 6 AND 10 THEN 'MORNING'
    WHEN hour(EVENT_DATE) BETWEEN 11 AND 15 THEN 'DAY' WHEN hour(EVENT_DATE) BETWEEN 16 AND 18 THEN 'FRINGE'
    WHEN hour(EVENT_DATE) BETWEEN 19 AND 22 THEN 'PRIME' WHEN EVENT_DATE IS NOT NULL THEN 'LATE' END AS daypart,
  CASE WHEN EVENT_DATE IS NULL THEN NULL
    WHEN month(EVENT_DATE) = 1 AND day(EVENT_DATE) = 1 THEN 'NEW YEAR'
    WHEN month(EVENT_DATE) = 7 AND day(EVENT_DATE) = 4 THEN '4th JULY'
    WHEN month(EVENT_DATE) = 11 AND day(EVENT_DATE) = 11 THEN 'VETERANS DAY'
    WHEN month(EVENT_DATE) = 12 AND day(EVENT_DATE) = 24 THEN 'CHRISTMAS EVE'
    WHEN month(EVENT_DATE) = 12 AND day(EVENT_DATE) = 25 THEN 'CHRISTMAS'
    WHEN month(EVENT_DATE) = 12 AND day(EVENT_DATE) = 31 THEN 'NEW YEAR EVE'
    WHEN month(EVENT_DATE) = 1 AND isodow(EVENT_DATE) = 1 AND ceil(day(EVENT_DATE) / 7) = 3 THEN 'MLK DAY'
    WHEN month(EVENT_DATE) = 2 AND isodow(EVENT_DATE) = 1 AND ceil(day(EVENT_DATE) / 7) = 3 THEN 'PRESIDENTS DAY'
    WHEN month(EVENT_DATE) = 5 AND isodow(EVENT_DATE) = 1 AND day(EVENT_DATE) + 7 > 31 THEN 'MEMORIAL DAY'
    WHEN month(EVENT_DATE) = 9 AND isodow(EVENT_DATE) = 1 AND day(EVENT_DATE) <= 7 THEN 'LABOUR DAY'
    WHEN month(EVENT_DATE) = 10 AND isodow(EVENT_DATE) = 4 AND ceil(day(EVENT_DATE) / 7) = 4 THEN 'HALLOWEEN'
    WHEN month(EVENT_DATE) = 11 AND isodow(EVENT_DATE) = 4 AND ceil(day(EVENT_DATE) / 7) = 4 THEN 'THANKSGIVING'
    ELSE 'NONE' END AS vwp_days,
  CASE WHEN EVENT_DATE IS NULL THEN NULL WHEN isodow(EVENT_DATE) >= 6 THEN 1 ELSE 0 END AS weekend
FROM a"""

# Genre and daypart counts over distinct programme-daypart viewings.
VIEWER_ACTIVITY_SQL = f"""WITH cat AS ({_CAT}),
v AS (SELECT DISTINCT SK_DEVICE_ID, PROGRAM_ID, SK_DAYPART_ID FROM tuning_events),
g AS (SELECT DISTINCT PROGRAM_ID, SUBCATEGORY_ID FROM cat)
SELECT SK_DEVICE_ID, count(SUBCATEGORY_ID) AS GENRE_COUNT, count(SK_DAYPART_ID) AS DAYPART_COUNT
FROM v JOIN g ON v.PROGRAM_ID = g.PROGRAM_ID GROUP BY SK_DEVICE_ID"""

# Distinct non-zero programmes per device.
PROGRAMS_PER_VIEWER_SQL = """SELECT SK_DEVICE_ID, count(DISTINCT PROGRAM_ID) AS PROGRAMS
FROM tuning_events WHERE PROGRAM_ID <> 0 GROUP BY SK_DEVICE_ID"""

# Mean duration and event count per valid event day.
DAILY_MEAN_DURATION_SQL = f"""SELECT {_DAY} AS EVENT_DAY, avg(DURATION) AS AVG_DURATION, count(*) AS EVENTS
FROM tuning_events WHERE {_DAY} IS NOT NULL GROUP BY 1"""

# Every event with its programme's surf total.
SURF_COUNT_WINDOW_SQL = """SELECT *, CASE WHEN SURFTIME <= 300 THEN 1 ELSE 0 END AS SURF_FLAG,
  CAST(sum(CASE WHEN SURFTIME <= 300 THEN 1 ELSE 0 END) OVER (PARTITION BY PROGRAM_ID) AS BIGINT)
  AS PROGRAM_SURF_EVENTS FROM tuning_events"""

# Events with box time zone, system and event day.
PARTITION_TUNING_LOG_SQL = f"""WITH b AS (SELECT DISTINCT SK_DEVICE_ID, TIME_ZONE, SK_SYSTEM_ID FROM set_top_boxes)
SELECT e.*, b.TIME_ZONE, b.SK_SYSTEM_ID, try_strptime(CAST(e.EVENT_DATE AS VARCHAR), '%Y%m%d')::DATE AS EVENT_DAY
FROM tuning_events e LEFT JOIN b ON e.SK_DEVICE_ID = b.SK_DEVICE_ID"""

# The busiest device's events on its most joined series.
VIEWER_HISTORY_SQL = f"""WITH cat AS ({_CAT}),
r AS (SELECT DISTINCT PROGRAM_ID, PARENT_PROGRAM_ID, MASTER_TITLE, EVENT_DATE AS AIR_TIME, RUNTIME FROM cat),
d AS (SELECT SK_DEVICE_ID FROM tuning_events GROUP BY SK_DEVICE_ID ORDER BY count(*) DESC, SK_DEVICE_ID LIMIT 1),
j AS (SELECT e.*, r.PARENT_PROGRAM_ID, r.MASTER_TITLE, r.AIR_TIME, r.RUNTIME FROM tuning_events e
  JOIN r ON e.PROGRAM_ID = r.PROGRAM_ID WHERE e.SK_DEVICE_ID IN (SELECT SK_DEVICE_ID FROM d)),
p AS (SELECT PARENT_PROGRAM_ID FROM j WHERE PARENT_PROGRAM_ID IS NOT NULL GROUP BY PARENT_PROGRAM_ID
  ORDER BY count(*) DESC, PARENT_PROGRAM_ID LIMIT 1)
SELECT SK_DEVICE_ID, PROGRAM_ID, PARENT_PROGRAM_ID, MASTER_TITLE, AIR_TIME, RUNTIME, EVENT_DATE,
  EVENT_TIME, DURATION, SURFTIME, EVENT_TYPE FROM j WHERE PARENT_PROGRAM_ID IN (SELECT PARENT_PROGRAM_ID FROM p)"""

# Tuned programme ids missing from the catalogue.
ORPHAN_PROGRAMS_SQL = f"""WITH cat AS ({_CAT})
SELECT PROGRAM_ID, count(*) AS EVENTS FROM tuning_events
WHERE PROGRAM_ID NOT IN (SELECT PROGRAM_ID FROM cat WHERE PROGRAM_ID IS NOT NULL) GROUP BY PROGRAM_ID"""

# Counts before and after the 2018 period filters.
STAGE_COUNTS_SQL = f"""WITH rows AS ({_ROWS})
SELECT 'PROGRAM_ALL' AS STAGE, count(*) AS ROWS, count(DISTINCT PROGRAM_ID) AS PROGRAM_COUNT FROM rows
UNION ALL SELECT 'PROGRAM_2018', count(*), count(DISTINCT PROGRAM_ID) FROM rows
  WHERE CAST(EVENT_DATE AS DATE) BETWEEN DATE '2017-12-31' AND DATE '2019-01-01'
UNION ALL SELECT 'WATCH_ALL', count(*), count(DISTINCT PROGRAM_ID) FROM tuning_events
UNION ALL SELECT 'WATCH_2018', count(*), count(DISTINCT PROGRAM_ID) FROM tuning_events
  WHERE EVENT_DATE BETWEEN 20171231 AND 20190101"""

# Box list against devices seen in the log.
RECONCILE_DEVICES_SQL = """WITH b AS (SELECT DISTINCT SK_DEVICE_ID FROM set_top_boxes),
w AS (SELECT DISTINCT SK_DEVICE_ID FROM tuning_events)
SELECT (SELECT count(*) FROM b) AS BOX_DEVICES, (SELECT count(*) FROM w) AS WATCH_DEVICES,
  (SELECT count(*) FROM w WHERE SK_DEVICE_ID IN (SELECT SK_DEVICE_ID FROM b)) AS COMMON_DEVICES,
  (SELECT count(*) FROM w) - (SELECT count(*) FROM w WHERE SK_DEVICE_ID IN (SELECT SK_DEVICE_ID FROM b)) AS WATCH_ONLY"""

# Three top-50 lists.
TOP_PROGRAMMES_SQL = f"""WITH cat AS ({_CAT}),
a AS (SELECT PROGRAM_ID AS item, sum(DURATION) AS v FROM tuning_events WHERE PROGRAM_ID <> 0
  AND DURATION IS NOT NULL GROUP BY PROGRAM_ID),
b AS (SELECT DISTINCT PROGRAM_ID AS item, RUNTIME AS v FROM cat WHERE RUNTIME IS NOT NULL),
c AS (SELECT MASTER_TITLE AS item, count(DISTINCT PROGRAM_ID) AS v FROM cat
  WHERE PARENT_PROGRAM_ID IS NULL AND MASTER_TITLE IS NOT NULL GROUP BY MASTER_TITLE)
SELECT * FROM (
SELECT 'MOST_WATCHED' AS LIST, CAST(row_number() OVER (ORDER BY v DESC, item) AS INTEGER) AS RANK,
  CAST(item AS VARCHAR) AS ITEM, CAST(v AS BIGINT) AS VALUE FROM a
UNION ALL SELECT 'LONGEST', CAST(row_number() OVER (ORDER BY v DESC, item) AS INTEGER), CAST(item AS VARCHAR),
  CAST(v AS BIGINT) FROM b
UNION ALL SELECT 'NO_PARENT', CAST(row_number() OVER (ORDER BY v DESC, item) AS INTEGER), item,
  CAST(v AS BIGINT) FROM c) WHERE RANK <= 50"""

# Viewers, events and hours per event day, daypart and category.
DAYPART_AUDIENCE_SQL = f"""WITH cat AS ({_CAT}),
c AS (SELECT PROGRAM_ID, min(CATEGORY_ID) AS c FROM cat WHERE CATEGORY_ID IS NOT NULL GROUP BY PROGRAM_ID),
e AS (SELECT DISTINCT SK_DEVICE_ID, PROGRAM_ID, EVENT_DATE, EVENT_TIME, DURATION, SURFTIME, EVENT_TYPE,
  SK_DAYPART_ID FROM tuning_events),
d AS (SELECT e.SK_DEVICE_ID, {_DAY} AS EVENT_DAY, CAST(floor(EVENT_TIME / 3600) AS INTEGER) % 24 AS h,
  CASE WHEN DURATION > 0 THEN DURATION ELSE 0 END AS dur, c.c FROM e LEFT JOIN c ON e.PROGRAM_ID = c.PROGRAM_ID)
SELECT EVENT_DAY, CASE WHEN h BETWEEN 1 AND 5 THEN 'OVERNIGHT' WHEN h BETWEEN 6 AND 10 THEN 'MORNING'
    WHEN h BETWEEN 11 AND 15 THEN 'DAY' WHEN h BETWEEN 16 AND 18 THEN 'FRINGE' WHEN h BETWEEN 19 AND 22 THEN 'PRIME'
    ELSE 'LATE' END AS DAYPART,
  CASE c WHEN 1 THEN 'MOVIES' WHEN 2 THEN 'SPORTS' WHEN 3 THEN 'KIDS' WHEN 4 THEN 'NEWS' WHEN 5 THEN 'LIFESTYLE'
    WHEN 8 THEN 'FOOD' WHEN 9 THEN 'MUSIC' ELSE 'UNKNOWN' END AS CATEGORY,
  count(DISTINCT SK_DEVICE_ID) AS VIEWERS, count(*) AS EVENTS, sum(dur) / 3600.0 AS WATCH_HOURS
FROM d WHERE EVENT_DAY IS NOT NULL GROUP BY ALL"""

# Viewers of each episode's previous episode who also watched it.
SERIES_RETENTION_SQL = f"""WITH cat AS ({_CAT}), {_SEQ},
s AS (SELECT PARENT_PROGRAM_ID, PROGRAM_ID, PROGRAM_EPISODE_RANK, PREV_PROGRAM_ID FROM seq
  WHERE PREV_PROGRAM_ID IS NOT NULL),
v AS (SELECT DISTINCT SK_DEVICE_ID, PROGRAM_ID FROM tuning_events),
c AS (SELECT s.PROGRAM_ID, count(*) AS pv, count(w.SK_DEVICE_ID) AS kept FROM s
  JOIN v p ON p.PROGRAM_ID = s.PREV_PROGRAM_ID
  LEFT JOIN v w ON w.PROGRAM_ID = s.PROGRAM_ID AND w.SK_DEVICE_ID = p.SK_DEVICE_ID GROUP BY s.PROGRAM_ID)
SELECT s.*, CAST(coalesce(pv, 0) AS BIGINT) AS PREV_VIEWERS, CAST(coalesce(kept, 0) AS BIGINT) AS RETAINED,
  CASE WHEN coalesce(pv, 0) > 0 THEN CAST(kept AS DOUBLE) / pv END AS RETENTION
FROM s LEFT JOIN c ON s.PROGRAM_ID = c.PROGRAM_ID"""

# Viewers, events and hours per event day and network.
CHANNEL_NETWORK_AUDIENCE_SQL = f"""WITH cat AS ({_CAT}),
src AS (SELECT PROGRAM_ID, min(PROGRAM_SOURCE_ID) AS SOURCE_ID FROM cat WHERE PROGRAM_SOURCE_ID IS NOT NULL
  GROUP BY PROGRAM_ID),
net AS (SELECT SOURCE_ID, min(NETWORK) AS NETWORK FROM channel_sources GROUP BY SOURCE_ID),
pn AS (SELECT src.PROGRAM_ID, net.NETWORK FROM src JOIN net ON src.SOURCE_ID = net.SOURCE_ID),
e AS (SELECT DISTINCT SK_DEVICE_ID, PROGRAM_ID, EVENT_DATE, EVENT_TIME, DURATION, SURFTIME, EVENT_TYPE,
  SK_DAYPART_ID FROM tuning_events)
SELECT {_DAY} AS EVENT_DAY, pn.NETWORK, count(DISTINCT SK_DEVICE_ID) AS VIEWERS, count(*) AS EVENTS,
  CAST(sum(CASE WHEN DURATION > 0 THEN DURATION ELSE 0 END) AS DOUBLE) / 3600.0 AS WATCH_HOURS
FROM e LEFT JOIN pn ON e.PROGRAM_ID = pn.PROGRAM_ID WHERE {_DAY} IS NOT NULL GROUP BY ALL"""
