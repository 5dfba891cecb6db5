"""airtime: television audience analytics and recommendation on Spark.

The package turns set-top-box tuning logs, programme catalogues, ad campaigns,
title records and encyclopaedia articles into calendar features, audience and
campaign metrics, viewer preference scores, viewer segments, topic models and
recommenders, plus the ranking metrics that compare them.  Every job is a
DataFrame (or MLlib) plan, so Spark partitions, shuffles and optimises it.

Layout:
    sources    readers and writers for the raw dumps and the derived tables
    functions  Column -> Column helpers (calendar, codes, text cleaning)
    operators  reusable DataFrame -> DataFrame building blocks
    plans      the analytical jobs, one module per subject area
    streaming  Structured Streaming ingest and incremental table maintenance
"""

__all__ = ["session"]
