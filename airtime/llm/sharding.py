"""Shards of near equal bytes, cut as a k-d tree over the documents' metadata.

Every node of the tree is split at the byte-weighted median of the dimension
in which its documents differ most, so documents of like shape share a shard.
All nodes of a level are split together: the median's digits are found one
after the other from sums per node and digit, which stay small however many
documents there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.stored import stored
from airtime.operators.ranking import global_row_number

VALUE_BITS, TIE_BITS, DIGIT_BITS = 24, 32, 14
#: Rows that tie in all dimensions stay together while that moves a cut by no more than this share of a shard.
SLACK = 0.05


def crossing(rows: DataFrame, digit: Column, weight: str, targets: list[float]) -> dict[int, tuple[int, int, int]]:
    """For each node the digit at which its summed weight reaches the node's target, with the weight before it and its own."""
    to_here = Window.partitionBy("_node").orderBy("_digit")
    sums = (rows.groupBy("_node", digit.alias("_digit")).agg(F.sum(weight).alias("_weight"))
            .withColumn("_until", F.sum("_weight").over(to_here)))
    target = F.get(F.lit(targets), F.col("_node"))
    at = sums.where((F.col("_until") >= target) & (F.col("_until") - F.col("_weight") < target))
    return {r["_node"]: (r["_digit"], r["_until"] - r["_weight"], r["_weight"]) for r in at.collect()}


def kd_shards(df: DataFrame, dimensions: list[str], size: str, tie: str, row: str, shards: int) -> DataFrame:
    """``df`` with a shard from 0 to ``shards`` - 1, the leaves of the tree.

    ``dimensions`` are whole numbers from 0 on (values from 2^24 on count as
    one), ``size`` the positive weight to even out, ``tie`` an unsigned 32-bit
    number that orders equal values, and ``row`` the column whose hash splits
    rows that tie in everything, if they are too heavy to stay together.  ``df``
    is read several times for each level and should be a stored table.
    """
    top = (1 << VALUE_BITS) - 1
    keys = F.array(*[F.shiftleft(F.least(F.col(d), F.lit(top)).cast("bigint"), TIE_BITS) + F.col(tie) for d in dimensions])
    salts = 1 << DIGIT_BITS
    spread = df.agg(*[F.stddev_pop(d).alias(d) for d in dimensions]).first()
    nodes = df.withColumn("_node", F.lit(0)).withColumn("_salt", F.pmod(F.xxhash64(row), F.lit(salts)))
    leaves = [shards]
    while max(leaves) > 1:
        shape = {r["_node"]: r for r in nodes.groupBy("_node").agg(
            F.sum(size).alias("_total"), *[F.stddev_pop(d).alias(d) for d in dimensions]).collect()}
        widest, targets, shares = [], [], []
        for node, count in enumerate(leaves):
            of = shape.get(node)
            widths = [(of[d] or 0) / spread[d] if of and spread[d] else 0.0 for d in dimensions]
            widest.append(widths.index(max(widths)))
            shares.append((of["_total"] if of else 0) / count)
            targets.append(max(shares[-1] * (count // 2), 1e-9))
        level = nodes.withColumn("_key", F.get(keys, F.get(F.lit(widest), F.col("_node"))))
        found, before, own = [0] * len(leaves), [0] * len(leaves), [0] * len(leaves)
        for shift in range(VALUE_BITS + TIE_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
            same = F.shiftright("_key", shift + DIGIT_BITS) == F.get(F.lit(found), F.col("_node"))
            digit = F.shiftright("_key", shift).bitwiseAND(F.lit(salts - 1))
            hits = crossing(level.where(same), digit, size, [t - b for t, b in zip(targets, before)])
            for node in range(len(leaves)):
                digit_at, lighter, own[node] = hits.get(node, (0, 0, 0))
                found[node] = (found[node] << DIGIT_BITS) + digit_at
                before[node] += lighter
        # Ties go to the nearer side as a whole, or are split by their hash.
        cuts = [salts if before[n] + own[n] - targets[n] <= targets[n] - before[n] else 0 for n in range(len(leaves))]
        torn = [n for n in range(len(leaves)) if leaves[n] > 1 and
                min(before[n] + own[n] - targets[n], targets[n] - before[n]) > SLACK * shares[n]]
        if torn:
            ties = level.where((F.col("_key") == F.get(F.lit(found), F.col("_node"))) & F.col("_node").isin(torn))
            hits = crossing(ties, F.col("_salt"), size, [t - b for t, b in zip(targets, before)])
            for node in torn:
                cuts[node] = hits[node][0] + 1 if node in hits else cuts[node]
        at = F.get(F.lit(found), F.col("_node"))
        right = (F.col("_key") > at) | ((F.col("_key") == at) & (F.col("_salt") >= F.get(F.lit(cuts), F.col("_node"))))
        # Children are numbered in order; a leaf keeps a single child.
        first, below = [], []
        for count in leaves:
            first.append(len(below))
            below += [count // 2, count - count // 2] if count > 1 else [1]
        splits = F.get(F.lit([int(c > 1) for c in leaves]), F.col("_node"))
        nodes = level.withColumn("_node", F.get(F.lit(first), F.col("_node")) + splits * right.cast("int")).drop("_key")
        leaves = below
    return nodes.withColumn("shard", F.col("_node").cast("int")).drop("_node", "_salt")


def shard_documents(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's shard and its slot there, with shards of near equal bytes.

    A document weighs the UTF-8 bytes of its text (none if null) and one more.
    The dimensions are the text's bytes, lines and blanks, so equal texts share
    a shard unless one text alone would unbalance it.  Slots count from 0
    without gaps.  Repeated rows each get a slot.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    size = F.octet_length(whole).cast("bigint")
    shape = stored(docs.select(
        F.col(key), (size + 1).alias("size"), F.crc32(whole.cast("binary")).alias("text_crc32"),
        (size - F.octet_length(F.translate(whole, "\n", ""))).alias("lines"),
        (size - F.octet_length(F.translate(whole, " ", ""))).alias("blanks")), "shape")
    placed = kd_shards(shape, ["size", "lines", "blanks"], "size", "text_crc32", key, shards)
    numbered = global_row_number(placed.select(key, "size", "text_crc32", "shard"), [F.col("shard"), F.col(key)], "_number")
    counts = {r["shard"]: r["count"] for r in numbered.groupBy("shard").count().collect()}
    before = [sum(counts.get(s, 0) for s in range(shard)) for shard in range(shards)]
    return numbered.withColumn("slot", F.col("_number") - 1 - F.get(F.lit(before).cast("array<bigint>"), F.col("shard"))).drop("_number")


def run_shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return shard_documents(spark.read.parquet(f"{folder}/documents.parquet"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
