"""Approximate nearest neighbours by an adaptive scan of dimensions inside the lists of an inverted index.

Vectors are dealt to the nearest of some centres.  A query visits the lists
of its nearest centres, where candidates are compared in rotated coordinates,
a block of columns at a time.  After each block a test of the hypothesis "this
candidate is among the nearest" drops those whose partial distance is already
too long to be so by chance.  What is left gets its exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airtime.llm.stored import stored

#: The index is fitted on this many vectors at most; all vectors are indexed.
SAMPLE = 20_000
SEED = 29
COLUMNS = 16
#: Share of true neighbours that the visited lists should hold.
RECALL = 0.96
#: Strictness of the test: larger values keep more candidates.
EPSILON = 2.1
#: Vectors of one list that a task scans together.
LIST_BLOCK = 50_000


def centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """``count`` centres of the sample by k-means."""
    rng = np.random.default_rng(SEED)
    found = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ found.T - (found ** 2).sum(1) / 2).argmax(1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(found))
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def probes_needed(sample: np.ndarray, index: np.ndarray, neighbours: int, recall: float) -> int:
    """Lists to visit so that this share of the true neighbours within the sample lies in them."""
    asked = np.arange(0, len(sample), max(1, len(sample) // 300))
    lengths = (sample ** 2).sum(1)
    far = lengths - 2 * sample[asked] @ sample.T
    far[np.arange(len(asked)), asked] = np.inf
    near = np.argsort(far, 1)[:, :min(neighbours, len(sample) - 1)]
    home = ((index ** 2).sum(1) / 2 - sample @ index.T).argmin(1)
    order = ((index ** 2).sum(1) / 2 - sample[asked] @ index.T).argsort(1)
    place = np.empty_like(order)
    np.put_along_axis(place, order, np.arange(len(index))[None].repeat(len(asked), 0), 1)
    places = np.sort(np.take_along_axis(place, home[near], 1).ravel())
    return int(places[min(int(recall * len(places)), len(places) - 1)]) + 1 if len(places) else 1


def scan(rotated: np.ndarray, query: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the candidates that may be among the ``wanted`` nearest to ``query``; both are rotated alike."""
    alive, width = np.arange(len(rotated)), rotated.shape[1]
    if len(alive) <= wanted:
        return alive
    first = ((rotated[:4 * wanted] - query) ** 2).sum(1)
    limit = np.partition(first, wanted - 1)[wanted - 1] if len(first) >= wanted else np.inf
    partial = np.zeros(len(alive), rotated.dtype)
    for start in range(0, width, COLUMNS):
        seen = min(start + COLUMNS, width)
        partial = partial + ((rotated[alive, start:seen] - query[start:seen]) ** 2).sum(1)
        slack = (1 + EPSILON / np.sqrt(seen)) ** 2 if seen < width else 1.0001
        near = partial * (width / seen) <= limit * slack
        alive, partial = alive[near], partial[near]
    return alive


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """The rows that can be compared: id and vector as doubles, not null, finite, not zero, and as long as most."""
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("vector", lambda x: x != 0))
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return rows.where(F.size("vector") == (width["width"] if width else 0))


def nearest_neighbours(vectors: DataFrame, is_query, neighbours: int = 10, lists: int | None = None, probes: int | None = None,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The nearest rows of each query row: query_id, rank from 1, vec_id and score, the Euclidean distance.

    ``is_query`` is a condition on the column id.  A row is no neighbour of
    rows with its own id.  Ties go to the smaller id.  Equal vectors are
    searched once, with as many of their smallest ids as can ever be in a
    result.  By default there are as many lists as the root of the number of
    vectors, and queries visit as many as the sample needs to find ``RECALL``
    of its own neighbours: few if the vectors form clusters, many if not.  A
    query whose lists hold too few rows for a full result visits further ones.
    """
    rows = stored(usable(vectors, key, vector).distinct(), "vectors")
    wanted = neighbours + 1  # the query's own row may be among them
    by_id = Window.partitionBy("vector").orderBy("id")
    distinct = stored(rows.withColumn("_at", F.row_number().over(by_id)).where(F.col("_at") <= wanted)
                      .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids")), "distinct-vectors")
    asked = rows.where(is_query)
    leads = asked.groupBy("vector").agg(F.min("id").alias("lead"))
    asked = asked.join(leads, "vector").select(F.col("id").alias("query_id"), F.xxhash64("lead", "vector").alias("query"))
    queries = leads.select(F.xxhash64("lead", "vector").alias("query"), "vector")

    count = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vector")).select("vector").limit(SAMPLE).toPandas()["vector"]
    if not count:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score"))
    sample = np.stack(sample.to_list())
    lists = lists or max(1, round(count ** 0.5))
    index = centres(sample, lists)
    probes = min(len(index), probes or probes_needed(sample, index, neighbours, RECALL))
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(sample.shape[1],) * 2))[0]
    fitted = distinct.sparkSession.sparkContext.broadcast((index, rotation))

    def assign(visits: int, held: np.ndarray | None = None):
        """Deals vectors to their nearest ``visits`` lists, and to more until these have ``wanted`` of the ids ``held``."""
        def run(batches):
            found, _ = fitted.value
            for batch in batches:
                matrix = batch.column(1).flatten().to_numpy().reshape(len(batch), found.shape[1])
                near = np.argsort((found ** 2).sum(1) / 2 - matrix @ found.T, 1, kind="stable")
                visited = np.tile(np.arange(len(found)) < visits, (len(batch), 1))
                if held is not None:
                    before = np.cumsum(held[near], 1) - held[near]
                    visited |= before < wanted
                rows = batch.take(pa.array(np.nonzero(visited)[0]))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(near[visited], pa.int32())], [*batch.schema.names, "list"])
        return run

    placed = distinct.select("ids", "vector").mapInArrow(assign(1), "ids array<bigint>, vector array<double>, list int")
    placed = stored(placed, "lists")
    held = np.zeros(len(index), np.int64)
    for row in placed.groupBy("list").agg(F.sum(F.size("ids")).alias("ids")).collect():  # one row per list
        held[row["list"]] = row["ids"]
    blocks = placed.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / LIST_BLOCK).cast("int").alias("blocks"))
    placed = placed.join(blocks, "list").withColumn("block", F.pmod(F.xxhash64("vector"), F.col("blocks")).cast("int")).drop("blocks")
    visits = (queries.mapInArrow(assign(probes, held), "query bigint, vector array<double>, list int").join(blocks, "list")
              .select("query", "vector", "list", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        _, turn = fitted.value
        found_query, found_id, found_score = [], [], []
        if len(candidates) and len(queries):
            matrix = np.stack(candidates["vector"].to_numpy())
            rotated, ids = matrix @ turn, candidates["ids"].to_pylist()
            for query, vector in zip(queries["query"].to_pylist(), queries["vector"].to_numpy()):
                near = scan(rotated, vector @ turn, wanted)
                score = np.sqrt(((matrix[near] - vector) ** 2).sum(1))
                best = sorted((s, i) for s, at in zip(score.tolist(), near.tolist()) for i in ids[at])[:wanted]
                found_query += [query] * len(best)
                found_score += [s for s, _ in best]
                found_id += [i for _, i in best]
        return pa.table({"query": pa.array(found_query, pa.int64()), "vec_id": pa.array(found_id, pa.int64()),
                         "score": pa.array(found_score, pa.float64())})

    hits = (placed.groupBy("list", "block").cogroup(visits.groupBy("list", "block"))
            .applyInArrow(search, "query bigint, vec_id bigint, score double"))
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    hits = hits.withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= wanted).drop("_rank")
    final = Window.partitionBy("query_id", "query").orderBy("score", "vec_id")
    return (asked.join(hits, "query").where(F.col("vec_id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def run_nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding, among all others."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("id") % 100 == 0)
