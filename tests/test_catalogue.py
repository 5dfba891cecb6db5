import pytest

from airtime.plans import catalogue as c
from tests.compare import assert_same_rows, duck

CASES = [
    ("catalogue_ingest", c.run_catalogue_ingest, c.CATALOGUE_INGEST_TABLE_SQL),
    ("calendar_features", c.run_calendar_features, c.CALENDAR_FEATURES_SQL),
    ("episode_sequence", c.run_episode_sequence, c.EPISODE_SEQUENCE_SQL),
    ("catalogue_trend", c.run_catalogue_trend, c.CATALOGUE_TREND_SQL),
    ("promotion_trend", c.run_promotion_trend, c.PROMOTION_TREND_SQL),
    ("long_running_series", c.run_long_running_series, c.LONG_RUNNING_SERIES_SQL),
    ("series_span", c.run_series_span, c.SERIES_SPAN_SQL),
    ("parent_title_conflicts", c.run_parent_title_conflicts, c.PARENT_TITLE_CONFLICTS_SQL),
    ("parent_coverage", c.run_parent_coverage, c.PARENT_COVERAGE_SQL),
    ("series_share", c.run_series_share, c.SERIES_SHARE_SQL),
    ("self_parented", c.run_self_parented, c.SELF_PARENTED_SQL),
    ("imputation_candidates", c.run_imputation_candidates, c.IMPUTATION_CANDIDATES_SQL),
    ("catalogue_quality", c.run_catalogue_quality, c.CATALOGUE_QUALITY_SQL),
    ("airings_per_day", c.run_airings_per_day, c.AIRINGS_PER_DAY_SQL),
    ("duplicate_keys", c.run_duplicate_keys, c.DUPLICATE_KEYS_SQL),
    ("profile_table", c.run_profile_table, c.PROFILE_TABLE_SQL),
    ("catalogue_value_counts", c.run_catalogue_value_counts, c.CATALOGUE_VALUE_COUNTS_SQL),
    ("catalogue_batch_overlap", c.run_catalogue_batch_overlap, c.CATALOGUE_BATCH_OVERLAP_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, odd, name, run, sql):
    assert_same_rows(run(spark, odd), duck(odd), sql)


def test_calendar_worked_examples(spark):
    from pyspark.sql import functions as F
    from airtime.functions.calendar import calendar_columns, holiday, daypart
    df = spark.createDataFrame([("2018-01-01 23:30:00.000", 3600)], "t string, rt bigint")
    df = df.select(F.col("t").try_cast("timestamp_ntz").alias("t"), "rt")
    cal = calendar_columns(F.col("t"), F.col("rt"))
    r = df.select(*[v.alias(k) for k, v in cal.items()]).collect()[0]
    assert (r.hour, r.day, r.week_text, r.week_encoded, r.month) == (23, 1, "Monday", 1, 1)
    assert (r.vwp_days, r.weekend, r.daypart, r.weekOfTheYear, r.AirYear) == (
        "NEW YEAR", 0, "LATE", 1, 2018)
    assert r.airStartTime == "23:30" and str(r.EVENT_END_DATE) == "2018-01-02 00:30:00"
    days = ["2018-12-31", "2018-01-15", "2018-02-19", "2018-05-28", "2018-09-03",
            "2018-10-25", "2018-10-31", "2018-11-22"]
    want = ["NEW YEAR EVE", "MLK DAY", "PRESIDENTS DAY", "MEMORIAL DAY", "LABOUR DAY",
            "HALLOWEEN", "NONE", "THANKSGIVING"]
    got = [x[0] for x in spark.createDataFrame([(d,) for d in days], "d string")
           .select(holiday(F.col("d").cast("timestamp_ntz"))).collect()]
    assert got == want
    hours = [0, 1, 6, 11, 16, 19, 23]
    parts = [x[0] for x in spark.createDataFrame([(f"2018-03-03 {h:02d}:00:00",) for h in hours], "d string")
             .select(daypart(F.col("d").cast("timestamp_ntz"))).collect()]
    assert parts == ["LATE", "OVERNIGHT", "MORNING", "DAY", "FRINGE", "PRIME", "LATE"]


def test_episode_sequence_laws(spark, odd):
    rows = c.run_episode_sequence(spark, odd).collect()
    by_parent = {}
    for r in rows:
        if r.PROGRAM_EPISODE_RANK is not None:
            by_parent.setdefault(r.PARENT_PROGRAM_ID, []).append(r.PROGRAM_EPISODE_RANK)
    for ranks in by_parent.values():
        assert sorted(ranks) == list(range(1, len(ranks) + 1))
