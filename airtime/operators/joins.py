"""Joins of a large fact table with a lookup table.

A lookup (catalogue, boxes, campaigns, series list) is broadcast only after
its row count has been measured against a limit; beyond it the join is a
regular shuffle join, where adaptive execution splits a hot key's partition.
Broadcasting also keeps a hot key (one programme holding a large share of the
tuning log) from landing in a single shuffle task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest lookup shipped whole to every executor: at most this many rows and
# about this many bytes, by the estimated row width of its schema.
BROADCAST_ROW_LIMIT = 1_000_000
BROADCAST_BYTE_LIMIT = 128 * 1024 * 1024

# Rows that make another task worth its start, and most rows of a task.
LEAST_ROWS = 100_000
MOST_ROWS = 2_500_000
# Up to so many tasks a shuffle writes rows straight to files, without holding them to sort.
DIRECT_TASKS = 200

# Estimated in-memory bytes of one value of each type (strings and nested
# values by a typical size; very long texts are not expected in lookups).
_WIDTHS = {T.BooleanType: 1, T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.DateType: 4,
           T.FloatType: 4, T.LongType: 8, T.DoubleType: 8, T.TimestampType: 8,
           T.TimestampNTZType: 8, T.StringType: 48}


def row_width(schema: T.StructType) -> int:
    """Estimated bytes per row: fixed widths, 48 per string, 128 per nested value."""
    return 16 + sum(_WIDTHS.get(type(f.dataType), 128) for f in schema.fields)


def row_limit(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> int:
    return max(1, min(max_rows, BROADCAST_BYTE_LIMIT // row_width(df.schema)))


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when a count proves it is within the row limit
    (``max_rows``, lowered so that rows x estimated width stay under the byte
    budget).

    The lookup is persisted while it is counted, so the join that follows
    reads the cached rows instead of computing the lookup a second time.
    """
    from pyspark import StorageLevel
    limit = row_limit(df, max_rows)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = cached.limit(limit + 1).count()
    if n <= limit:
        return F.broadcast(cached)
    cached.unpersist()
    return df


def dealt(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Deal ``df`` out by ``keys`` to as many tasks as ``rows`` rows need.

    Aggregates over these keys, and over more columns, then run without another shuffle,
    and no task holds more groups for a larger table.  Compressed logs put many millions
    of rows in one file split, so summing up before the shuffle would hold most of them at once.
    """
    return df.repartition(max(1, min(DIRECT_TASKS, rows // LEAST_ROWS), rows // MOST_ROWS), *keys)


def lookup_join(fact: DataFrame, lookup: DataFrame, on, how: str = "inner",
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Join a fact table with a lookup, broadcasting the lookup when small."""
    return fact.join(broadcast_if_small(lookup, max_rows), on, how)


def semi_filter(fact: DataFrame, keys: DataFrame, on, negate: bool = False,
                max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Keep (or drop, with ``negate``) fact rows whose key occurs in ``keys``."""
    how = "left_anti" if negate else "left_semi"
    return fact.join(broadcast_if_small(keys, max_rows), on, how)
