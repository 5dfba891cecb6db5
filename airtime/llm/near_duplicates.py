"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Documents with equal shingle sets form one class.  In each of several
independent trees, classes are branched by the smallest value of a random hash
over their shingles: two sets choose the same branch with the probability of
their similarity.  Branches that hold too many classes are branched again by
further hashes; small ones are compared exhaustively, and those that stay
large block by block.  Signatures pick the pairs worth a look, and links are
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.components import connected_components
from airtime.llm.hashing import BASE, LOWER, mix, powers, span_hashes
from airtime.llm.stored import stored
from airtime.llm.texts import WHITESPACE, row_groups, utf8_rows, whole_groups

#: Independent trees: a pair of similarity 0.8 misses the first branch of all of them once in 10^8 times.
TREES = 12
DEPTH = 4
HASHES = 64
#: Classes in a node that are compared with each other.
NODE = 256
#: Classes of a larger node in one block; each task group compares two blocks.
BLOCK = 512
#: A signature estimates the similarity with a deviation of 0.05 at 0.8; pairs six deviations lower are still confirmed,
#: so that one in 10^7 pairs of similarity 0.8 is overlooked.
DOUBT = 0.3
SLICE_BYTES = 8_000_000

FACTORS = np.random.default_rng(43).integers(0, 2 ** 31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted 64-bit hashes of its different runs of ``words`` words; shorter texts are one run.

    Words are separated by ASCII white space and compared with A-Z in lower case.
    """
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    inside = ~WHITESPACE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    first[starts] = inside[starts]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = bounds[1:][np.diff(bounds) > 0] - 1
    last[ends] = inside[ends]
    first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
    word = span_hashes(LOWER[data], first, last)
    runs = word.copy()
    for i in range(1, words):
        runs[:-i or None] = runs[:-i or None] * np.uint64(BASE) + word[i:]
    runs = mix(runs)
    at = np.searchsorted(first, bounds)
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= words:
            yield np.unique(runs[a:b - words + 1])
        elif b > a:
            short = word[a:b]
            yield mix((short * powers(BASE, len(short))).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield word[:0]


def signature(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty(HASHES, np.uint32)
    for i in range(HASHES):
        value = low * FACTORS[i]
        value ^= value >> np.uint32(15)
        out[i] = (value * np.uint32(0x2C1B3C6D)).min()
    return out


def describe_sets(docs: DataFrame, words: int, key: str, text: str) -> DataFrame:
    """Per document: number of shingles, class (a hash of the set, null if it is empty) and signature."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_rows(batch.column(1))
            for first, end in row_groups(bounds, SLICE_BYTES):
                sizes, classes, signatures = [], [], []
                for found in shingle_sets(data, bounds[first:end + 1], words):
                    sizes.append(len(found))
                    classes.append(int(set_class(found)) if len(found) else None)
                    signatures.append(signature(found).tobytes() if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
                     pa.array(signatures, pa.binary())], ["id", "n_shingles", "class", "signature"])

    return docs.select(F.col(key).cast("bigint").alias("id"), text).mapInArrow(
        describe, "id bigint, n_shingles bigint, class bigint, signature binary")


def set_class(hashes: np.ndarray) -> np.int64:
    return mix(mix(hashes).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(hashes))).view(np.int64)[0]


def likely_pairs(node: np.ndarray, group: np.ndarray, signatures: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one node but different groups whose signatures agree well enough."""
    left, right = [], []
    at, step = np.arange(len(node)), 1
    while True:
        at = at[at < len(node) - step]
        at = at[node[at] == node[at + step]]
        if not len(at):
            break
        apart = at[group[at] != group[at + step]]
        near = apart[(signatures[apart] == signatures[apart + step]).mean(1) >= least] if len(apart) else apart
        left.append(near)
        right.append(near + step)
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (at, at)


def tree_nodes(classes: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """The nodes (tree, node) in which each class is compared, of at most about ``NODE`` classes each, and larger ones.

    A node that is still too large after ``DEPTH`` branchings holds near copies
    of one text: it is dealt to blocks that have some of its classes in common,
    which connects most of them cheaply.  Such nodes are also returned whole,
    for ``meeting_blocks`` to compare what that left apart.
    """
    part = lambda i: F.substring("signature", 4 * i + 1, 4)
    path = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(t.alias("tree"), F.xxhash64(
        t, F.substring(F.col("signature"), 4 * t + 1, F.lit(4))).alias("node")))
    rows = classes.select("class", "signature", F.inline(path))
    found = None
    for depth in range(1, DEPTH + 1):
        sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size"), *[
            F.min_by("class", F.xxhash64("class", F.lit(i))).alias(f"pivot{i}") for i in range(4 * (depth == DEPTH))])
        sized = stored(rows.join(sizes.where("size > 1"), "node"), "nodes")
        small = sized.where(F.col("size") <= NODE).select("tree", "node", "class", "signature")
        found = small if found is None else found.union(small)
        large = sized.where(F.col("size") > NODE)
        if large.isEmpty():
            return found, None
        position = (F.col("tree") + depth * 16) * 4 + 1
        rows = large.select("class", "signature", "tree", F.xxhash64("node", F.substring(F.col("signature"), position, F.lit(4))).alias("node"))
    blocks = F.ceil(F.col("size") / NODE).cast("int")
    shared = F.array(*[F.col(f"pivot{i}") for i in range(4)])
    block = F.when(F.array_contains(shared, F.col("class")), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("class", "tree"), blocks).cast("int")))
    dealt = large.select("tree", "node", "class", "signature", F.explode(block).alias("block"))
    return (found.union(dealt.select("tree", F.xxhash64("node", "block").alias("node"), "class", "signature")),
            large.select("node", "class", "signature"))


def meeting_blocks(rows: DataFrame) -> DataFrame:
    """``rows`` (node, class, root, signature) dealt to smaller nodes in which any two of one node but different roots meet.

    The classes under a node's most frequent root need no comparison with each
    other, so their blocks only meet those of the other classes.
    """
    roots = rows.groupBy("node", "root").agg(F.count(F.lit(1)).alias("n"))
    sizes = roots.groupBy("node").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("alike"),
                                      F.sum("n").alias("size")).where("alike < size")
    blocks = sizes.select("node", "main", F.ceil(F.col("alike") / BLOCK).cast("int").alias("mains"),
                          F.ceil((F.col("size") - F.col("alike")) / BLOCK).cast("int").alias("others"))
    turn = F.xxhash64("class", F.lit("block"))
    own = F.when(F.col("root") == F.col("main"), F.pmod(turn, F.col("mains"))).otherwise(
        F.col("mains") + F.pmod(turn, F.col("others"))).cast("int")
    placed = rows.join(blocks, "node").withColumn("own", own)
    met = F.filter(F.sequence(F.lit(0), F.col("mains") + F.col("others") - 1), lambda other: (other != F.col("own")) & (
        F.greatest(other, F.col("own")) >= F.col("mains")))
    pairs = placed.select("node", "class", "root", "signature", "own", F.explode(met).alias("other"))
    return pairs.select(F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "class", "root", "signature")


def sorted_nodes(rows: DataFrame) -> DataFrame:
    return rows.repartition("node").sortWithinPartitions("node", "class")


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: n_shingles, component_id (smallest id that links lead to) and kept (whether it has that id).

    Links join documents whose sets of ``words``-word shingles have at least
    this Jaccard similarity.  Null texts and texts without words have an empty
    set and no link.  Rows that share an id share its fate; a null id is never
    kept apart from its group's smallest.
    """
    described = stored(describe_sets(docs, words, key, text), "shingles")
    classes = described.where("class is not null").groupBy("class").agg(
        F.min("id").alias("id"), F.first("signature").alias("signature"))
    nodes, large = tree_nodes(classes)
    nodes = stored(nodes, "tree-nodes")
    least = similarity - DOUBT

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            node, group, signatures = columns(table)
            pairs = likely_pairs(node, group, signatures, least)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(group[np.concatenate(pairs)]))], ["class"])

    candidates = sorted_nodes(nodes.select("node", "class", "signature")).mapInArrow(look, "class bigint")
    candidates = (candidates.union(large.select("class")) if large else candidates).distinct()
    wanted = stored(candidates.join(classes, "class").select("class", "id", "signature"), "candidates")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_rows(batch.column(1))
            for first, end in row_groups(bounds, SLICE_BYTES):
                sets = list(shingle_sets(data, bounds[first:end + 1], words))
                own = [bool(len(s)) and int(set_class(s)) == c for s, c in zip(sets, batch.column(0)[first:end].to_pylist())]
                rows = batch.select([0]).slice(first, end - first).filter(pa.array(own, pa.bool_()))
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([s.tobytes() for s, o in zip(sets, own) if o], pa.binary())], ["class", "hashes"])

    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    sets = stored(texts.join(wanted.select("id", "class"), "id").select("class", "text")
                  .mapInArrow(full_sets, "class bigint, hashes binary").dropDuplicates(["class"]), "sets")

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            node, group, signatures = columns(table, "root")
            names, hashes = table["class"].to_pylist(), table["hashes"]
            left, right = likely_pairs(node, group, signatures, least)
            agree = (signatures[left] == signatures[right]).sum(1)
            order = np.argsort(-agree, kind="stable")
            above: dict[tuple[int, int], tuple[int, int]] = {}
            sets: dict[int, np.ndarray] = {}

            def top(member):
                while member in above:
                    member = above[member]
                return member

            links = []
            for i, j in zip(left[order].tolist(), right[order].tolist()):
                a, b = top((node[i], group[i])), top((node[j], group[j]))
                if a == b:
                    continue
                for k in (i, j):
                    if k not in sets:
                        sets[k] = np.frombuffer(hashes[k].as_py(), np.uint64)
                shared = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * shared >= 100 * similarity * (len(sets[i]) + len(sets[j]) - shared):
                    above[max(a, b)] = min(a, b)
                    links.append((names[i], names[j]))
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in links], pa.int64()), pa.array([x for _, x in links], pa.int64())],
                                             ["a", "b"])

    # The first tree connects most near copies; the others only compare what it left apart.
    def links(rows: DataFrame) -> DataFrame:
        full = rows.join(sets, "class").select("node", "class", "root", "signature", "hashes")
        return sorted_nodes(full).mapInArrow(confirm, "a bigint, b bigint")

    roots = wanted.select("class", F.col("class").alias("root"))
    near = nodes.join(roots, "class")
    first = stored(links(near.where("tree = 0").drop("tree")), "first-links")
    known = connected_components(first)
    near = (nodes.where("tree > 0").join(wanted.select("class"), "class").join(known.withColumnRenamed("node", "class"), "class", "left")
            .withColumn("root", F.coalesce("root", "class")))
    open_nodes = near.groupBy("node").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").select("node")
    near = stored(near.join(open_nodes, "node", "left_semi").select("node", "class", "root", "signature"), "open-nodes")

    def undecided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            node, group, signatures = columns(table, "root")
            rows = np.unique(np.concatenate(likely_pairs(node, group, signatures, least)))
            yield from table.take(pa.array(rows)).combine_chunks().to_batches()

    def open_links(rows: DataFrame) -> DataFrame:
        return links(sorted_nodes(rows).mapInArrow(undecided, "node bigint, class bigint, root bigint, signature binary"))

    components = connected_components(first.union(open_links(near)))
    if large:
        rooted = large.join(components.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class"))
        components = connected_components(components.toDF("a", "b").union(open_links(meeting_blocks(rooted))))
    rooted = described.select("id", "n_shingles", "class").join(
        components.select(F.col("node").alias("class"), "root"), "class", "left").withColumn("root", F.coalesce("root", "class"))
    smallest = rooted.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    return rooted.join(smallest, "root", "left").select(
        F.col("id").alias(key), "n_shingles", F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.coalesce("component_id", "id") == F.col("id"), F.col("component_id").isNull()).alias("kept"))


def columns(table: pa.Table, group: str = "class") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, groups and signatures of the rows as arrays."""
    joined = utf8_rows(table["signature"].combine_chunks())[0]
    return table["node"].to_numpy(), table[group].to_numpy(), joined.view(np.uint32).reshape(-1, HASHES)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of all documents that share four fifths of their four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), words=4)
