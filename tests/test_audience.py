import pytest

from airtime.plans import audience as a
from tests.compare import assert_same_rows, duck

CASES = [
    ("episode_audience", a.run_episode_audience, a.EPISODE_AUDIENCE_SQL),
    ("previous_episode_audience", a.run_previous_episode_audience, a.PREVIOUS_EPISODE_AUDIENCE_SQL),
    ("genre_profile", a.run_genre_profile, a.GENRE_PROFILE_SQL),
    ("series_ratio_profile", a.run_series_ratio_profile, a.SERIES_RATIO_PROFILE_SQL),
    ("series_viewership", a.run_series_viewership, a.SERIES_VIEWERSHIP_SQL),
    ("viewer_activity", a.run_viewer_activity, a.VIEWER_ACTIVITY_SQL),
    ("programs_per_viewer", a.run_programs_per_viewer, a.PROGRAMS_PER_VIEWER_SQL),
    ("daily_mean_duration", a.run_daily_mean_duration, a.DAILY_MEAN_DURATION_SQL),
    ("surf_count_window", a.run_surf_count_window, a.SURF_COUNT_WINDOW_SQL),
    ("partition_tuning_log", a.run_partition_tuning_log, a.PARTITION_TUNING_LOG_SQL),
    ("viewer_history", a.run_viewer_history, a.VIEWER_HISTORY_SQL),
    ("orphan_programs", a.run_orphan_programs, a.ORPHAN_PROGRAMS_SQL),
    ("stage_counts", a.run_stage_counts, a.STAGE_COUNTS_SQL),
    ("reconcile_devices", a.run_reconcile_devices, a.RECONCILE_DEVICES_SQL),
    ("top_programmes", a.run_top_programmes, a.TOP_PROGRAMMES_SQL),
    ("daypart_audience", a.run_daypart_audience, a.DAYPART_AUDIENCE_SQL),
    ("series_retention", a.run_series_retention, a.SERIES_RETENTION_SQL),
    ("channel_network_audience", a.run_channel_network_audience, a.CHANNEL_NETWORK_AUDIENCE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, odd, name, run, sql):
    assert_same_rows(run(spark, odd), duck(odd), sql)


def test_approx_distinct_viewers_within_error(spark, odd):
    got = {(r.GRAIN, r.KEY_VALUE): r.VIEWERS for r in a.run_approx_distinct_viewers(spark, odd).collect()}
    con = duck(odd)
    exact = {}
    for k, v in con.sql("SELECT CAST(PROGRAM_ID AS VARCHAR), count(DISTINCT SK_DEVICE_ID) FROM tuning_events GROUP BY 1").fetchall():
        exact[("PROGRAM", k)] = v
    for k, v in con.sql("SELECT CAST(EVENT_DATE AS VARCHAR), count(DISTINCT SK_DEVICE_ID) FROM tuning_events GROUP BY 1").fetchall():
        exact[("DAY", k)] = v
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_quantiles_rank_error(spark, odd):
    import bisect
    rows = a.run_approx_duration_quantiles(spark, odd).collect()
    con = duck(odd)
    from airtime.sources.catalogue import CATALOGUE_INGEST_SQL
    data = con.sql(f"""WITH cat AS ({CATALOGUE_INGEST_SQL}),
      c AS (SELECT PROGRAM_ID, min(CATEGORY_ID) AS CATEGORY_ID FROM cat WHERE CATEGORY_ID IS NOT NULL GROUP BY 1)
      SELECT c.CATEGORY_ID, list(DURATION ORDER BY DURATION) FROM tuning_events e LEFT JOIN c USING (PROGRAM_ID)
      WHERE DURATION >= 0 GROUP BY 1""").fetchall()
    values = {k: v for k, v in data}
    assert {r.CATEGORY_ID for r in rows} == set(values)
    for r in rows:
        vals = values[r.CATEGORY_ID]
        assert r.EVENTS == len(vals)
        for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            assert got in set(vals)
            lo, hi = bisect.bisect_left(vals, got), bisect.bisect_right(vals, got)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_surf_window_keeps_every_row(spark, odd):
    from airtime.sources.tables import Tables
    n = Tables(spark, odd).tuning_events.count()
    assert a.run_surf_count_window(spark, odd).count() == n


def test_partitioned_layout_round_trip(spark, odd, tmp_dir):
    log = a.run_partition_tuning_log(spark, odd)
    out = f"{tmp_dir}/log"
    a.write_partitioned_log(log, out)
    a.write_partitioned_log(log, out)
    back = spark.read.parquet(out)
    assert back.count() == log.count()
