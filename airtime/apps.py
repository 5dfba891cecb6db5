"""Command-line entry point for the jobs that run as submitted applications.

    spark-submit -m airtime.apps <job> --input <data set folder> --output <path>

Each job reads the named tables from the input folder and writes its result
(and any side tables) below the output path.
"""

from __future__ import annotations

import argparse

from airtime.session import get_session


def _write(df, path, single_file=False):
    from airtime.sources.sinks import write_parquet
    write_parquet(df, path, "overwrite", single_file=single_file)


def job_episode_features(spark, src, out):
    from airtime.plans import preference
    _write(preference.run_episode_features(spark, src), out)


def job_series_features(spark, src, out):
    from airtime.plans import preference
    _write(preference.run_series_features(spark, src), out)


def job_viewer_episode_time(spark, src, out):
    from airtime.plans import preference
    _write(preference.run_viewer_episode_time(spark, src), out)


def job_preference_tables(spark, src, out):
    from airtime.plans import preference
    pref = preference.build_preference_tables(spark, src, out)
    print(f"preference rows: {pref.count()}")


def job_episode_audience(spark, src, out):
    from airtime.plans import audience
    audience.run_stage_counts(spark, src).show(truncate=False)
    _write(audience.run_episode_audience(spark, src), out)


def job_previous_episode_audience(spark, src, out):
    from airtime.plans import audience, catalogue
    from airtime.sources.tables import Tables
    t = Tables(spark, src)
    print(f"typed catalogue rows: {t.catalogue.count()}")
    print(f"episode sequence rows: {catalogue.episode_sequence(t.catalogue).count()}")
    result = audience.previous_episode_audience(t.catalogue, t.tuning_events)
    _write(result, out, single_file=True)
    print(f"previous-episode audience rows: {spark.read.parquet(out).count()}")


def job_genre_profile(spark, src, out):
    from airtime.plans import audience
    _write(audience.run_genre_profile(spark, src), out)


def job_series_ratio_profile(spark, src, out):
    from airtime.plans import audience
    _write(audience.run_series_ratio_profile(spark, src), out)


def job_program_ad_features(spark, src, out):
    from airtime.plans import campaigns, catalogue
    _write(campaigns.run_program_ad_features(spark, src), f"{out}/program_ad_features", single_file=True)
    _write(catalogue.run_imputation_candidates(spark, src), f"{out}/imputation_candidates", single_file=True)


def job_partition_tuning_log(spark, src, out):
    from airtime.plans import audience
    audience.write_partitioned_log(audience.run_partition_tuning_log(spark, src), out)


def job_viewer_history(spark, src, out):
    from airtime.plans import audience
    _write(audience.run_viewer_history(spark, src), out)


def job_catalogue_ingest(spark, src, out):
    from airtime.sources.catalogue import ingest_catalogue
    from airtime.sources.tables import Tables
    print(ingest_catalogue(spark, Tables(spark, src).raw_catalogue, out))


def job_catalogue_trend(spark, src, out):
    from pyspark.sql import functions as F
    from airtime.plans import catalogue
    from airtime.sources.sinks import write_csv
    trend = catalogue.run_catalogue_trend(spark, src)
    for grain in ("YEAR", "CATEGORY_YEAR", "MONTH"):
        write_csv(trend.where(F.col("GRAIN") == grain).drop("GRAIN"), f"{out}/{grain.lower()}")


def job_promotion_trend(spark, src, out):
    from pyspark.sql import functions as F
    from airtime.plans import catalogue
    from airtime.sources.sinks import write_csv
    trend = catalogue.run_promotion_trend(spark, src)
    write_csv(trend.where(F.col("GRAIN") == "CATEGORY_YEAR").select("CATEGORY", "Year", "PROGRAM_COUNT"), out)


def job_long_running_series(spark, src, out):
    from airtime.plans import catalogue
    from airtime.sources.sinks import write_csv
    write_csv(catalogue.run_long_running_series(spark, src), out)


def job_enrich_series(spark, src, out):
    from airtime.plans import enrichment
    from airtime.sources.sinks import write_csv
    enriched = enrichment.run_enrich_series(spark, src)
    _write(enriched, f"{out}/table")
    write_csv(spark.read.parquet(f"{out}/table"), f"{out}/csv")


def job_series_corpus(spark, src, out):
    from airtime.plans import articles
    _write(articles.run_series_corpus(spark, src), out)
    resolved = articles.run_resolve_articles(spark, src)
    _write(resolved.where("MATCH_TYPE = 'MISS'").select("MASTER_KEY"), f"{out}__misses", single_file=True)


def job_segments(spark, src, out):
    from airtime.plans import segments
    z = segments.run_standardize_profiles(spark, src)
    labels, centres = segments.assign_segments(z, segments.fit_kmeans(z, 8))
    _write(labels, f"{out}/segments")
    segments.save_segment_centres(centres, f"{out}/centres")


def job_biased_mf(spark, src, out):
    from airtime.plans import factors
    from airtime.plans.preference import run_preference_score
    pref = run_preference_score(spark, src)
    model = factors.fit_biased_mf(pref)
    model.save(out)
    _write(model.predict(factors.ratings(pref).where("R > 0")), f"{out}/predictions")


def job_topics(spark, src, out):
    from airtime.plans import topics
    from airtime.plans.text import frequency_vocabulary, tokens_from_tables
    from airtime.sources.tables import Tables
    tokens = tokens_from_tables(Tables(spark, src))
    model = topics.fit_topics(tokens, frequency_vocabulary(tokens))
    model.save(f"{out}/model")
    _write(topics.topic_weights(model), f"{out}/weights")


def job_preference_features(spark, src, out):
    from airtime.plans import enrichment
    _write(enrichment.run_preference_features(spark, src), out)


JOBS = {name[4:]: fn for name, fn in list(globals().items()) if name.startswith("job_")}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--input", required=True, help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", required=True, help="output path")
    args = parser.parse_args(argv)
    spark = get_session(f"airtime-{args.job}")
    JOBS[args.job](spark, args.input.rstrip("/"), args.output.rstrip("/"))


if __name__ == "__main__":
    main()
