"""Structured Streaming ingest and incremental maintenance of derived tables.

State lives in Parquet tables below a caller-given folder (on a cluster: the
shared ``spark.checkpoint.dir``), next to the stream's own checkpoint, so a
stop, a restart or a replayed micro-batch leaves the same final tables.
"""
