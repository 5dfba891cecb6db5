import pytest

from airtime.plans import campaigns as c
from tests.compare import assert_same_rows, duck

CASES = [
    ("ad_slot_counts", c.run_ad_slot_counts, c.AD_SLOT_COUNTS_SQL, False),
    ("program_ad_features", c.run_program_ad_features, c.PROGRAM_AD_FEATURES_SQL, False),
    ("campaign_reach", c.run_campaign_reach, c.CAMPAIGN_REACH_SQL, True),
    ("ad_exposures", c.run_ad_exposures, c.AD_EXPOSURES_SQL, False),
    ("campaign_lead_time", c.run_campaign_lead_time, c.CAMPAIGN_LEAD_TIME_SQL, False),
    ("campaign_counts", c.run_campaign_counts, c.CAMPAIGN_COUNTS_SQL, False),
    ("population_series", c.run_population_series, c.POPULATION_SERIES_SQL, True),
    ("ad_to_tune_conversion", c.run_ad_to_tune_conversion, c.AD_TO_TUNE_CONVERSION_SQL, False),
]


@pytest.mark.parametrize("name,run,sql,ordered", CASES, ids=[x[0] for x in CASES])
def test_matches_reference_sql(spark, odd, name, run, sql, ordered):
    assert_same_rows(run(spark, odd), duck(odd), sql, ordered=ordered)


def test_slot_worked_example(spark):
    # An airing from 20:00 to 21:00 and five placements around it.
    cat = spark.createDataFrame([(1, "2018-03-01 20:00:00", 3600)],
                                "PROGRAM_ID bigint, t string, RUNTIME bigint").selectExpr(
        "PROGRAM_ID", "cast(t as timestamp_ntz) as EVENT_DATE", "RUNTIME")
    times = ["2018-03-01 19:59:00", "2018-03-01 20:00:00", "2018-03-01 21:00:00",
             "2018-03-01 21:01:00", None]
    camp = spark.createDataFrame([(1, t, "ET") for t in times],
                                 "PROGRAM_ID bigint, e string, TIME_ZONE string").selectExpr(
        "PROGRAM_ID", "cast(e as timestamp_ntz) as EFFECTIVE_DATE", "TIME_ZONE")
    r = c.ad_slot_counts(camp, cat).collect()[0]
    assert (r.TOTAL_AD_SLOTS, r.RR_SLOTS, r.WN_SLOTS, r.VOD_SLOTS) == (5, 1, 3, 1)
