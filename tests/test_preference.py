import pytest

from airtime.plans import preference as p
from tests.compare import assert_same_rows, duck

CASES = [
    ("episode_features", p.run_episode_features, p.EPISODE_FEATURES_SQL),
    ("series_features", p.run_series_features, p.SERIES_FEATURES_SQL),
    ("viewer_episode_time", p.run_viewer_episode_time, p.VIEWER_EPISODE_TIME_SQL),
    ("preference_score", p.run_preference_score, p.PREFERENCE_SCORE_SQL),
    ("top_series_per_viewer", p.run_top_series_per_viewer, p.TOP_SERIES_PER_VIEWER_SQL),
    ("series_popularity", p.run_series_popularity, p.SERIES_POPULARITY_SQL),
    ("activity_distribution", p.run_activity_distribution, p.ACTIVITY_DISTRIBUTION_SQL),
    ("confidence_weights", p.run_confidence_weights, p.CONFIDENCE_WEIGHTS_SQL),
    ("hold_out_items", p.run_hold_out_items, p.HOLD_OUT_ITEMS_SQL),
    ("preference_histogram", p.run_preference_histogram, p.PREFERENCE_HISTOGRAM_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, odd, name, run, sql):
    assert_same_rows(run(spark, odd), duck(odd), sql)


def test_preference_laws(spark, sf001):
    pref = p.run_preference_score(spark, sf001)
    rows = pref.collect()
    assert rows
    for r in rows:
        for v in (r.PROGRAM_WATCH_RATIO, r.USER_WATCH_FREQUENCY, r.USER_PROGRAM_PREFERANCE_METRIC):
            assert v is None or 0.0 <= v <= 1.0 + 1e-12


def test_worked_example(spark):
    # Four 1800-second episodes; one watched 2400 s and another 900 s.
    ve = spark.createDataFrame(
        [(1, 10, "S", None, 3, 1, 1800, 2400), (1, 11, "S", None, 3, 1, 1800, 900)],
        "SK_DEVICE_ID bigint, PROGRAM_ID bigint, MASTER_TITLE string, EVENT_DATE timestamp_ntz,"
        " CATEGORY_ID bigint, SUBCATEGORY_ID bigint, RUNTIME bigint, WATCH_SECONDS bigint")
    series = spark.createDataFrame([("S", 4)], "MASTER_TITLE string, EPISODE_COUNT bigint")
    r = p.preference_score(ve, series).collect()[0]
    assert r.PROGRAM_WATCH_RATIO == pytest.approx(0.75)
    assert r.USER_WATCH_FREQUENCY == pytest.approx(0.5)
    assert r.USER_PROGRAM_PREFERANCE_METRIC == pytest.approx(0.375)


def test_rating_matrix_round_trip(spark, sf001):
    pref = p.run_preference_score(spark, sf001)
    matrix = p.rating_matrix(pref)
    titles = p.most_watched_titles(pref, 20)
    back = p.matrix_to_triples(matrix, titles)
    want = (pref.join(titles, "MASTER_TITLE")
            .where("USER_PROGRAM_PREFERANCE_METRIC > 0")
            .selectExpr("USER", "MASTER_TITLE", "USER_PROGRAM_PREFERANCE_METRIC as score"))
    assert sorted(back.collect()) == sorted(want.collect())
