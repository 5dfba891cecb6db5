"""Preparation of text corpora for language-model training: filtering, deduplication,
search, packing, archiving and tokenisation of document tables with Spark."""
