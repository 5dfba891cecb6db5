"""Toxicity of texts, by a linear classifier over the letter groups they hold.

Features are the distinct groups of some letters in a row.  Each is scaled by
its naive Bayes log-count ratio, which tells how much more often toxic texts
hold it than others, and a logistic regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.hashing import LOWER, gram_hashes
from airtime.llm.stored import stored
from airtime.llm.texts import LETTER, row_groups, utf8_rows
from airtime.operators.joins import lookup_join

#: Bytes per feature.
SIZES = 4, 5, 6
#: Features are told apart by hashes of so many values, a power of two, whatever the size of the corpus.
BUCKETS = 1 << 20
#: Features count if their link with the labels is beyond chance (chi-square, one degree of freedom) and explains this
#: share of the labels' variance.  The second bound keeps a large corpus from adding ever weaker features.
MIN_CHI_SQUARE = 20.0
MIN_EXPLAINED = 0.01
REGULARISATION = 1e-4
MIN_SCORE = 0.7
#: Bytes of text handled at once; more would leave the processor's cache.
SLICE_BYTES = 250_000
#: Each byte with A-Z in lower case and a space for any other ASCII sign.
FOLDED = np.where(LETTER | (np.arange(256) > 127), LOWER, np.uint8(32))


@dataclass
class Classifier:
    """Weight per bucket, 0 for most, and the score of a text with none, both in log odds."""
    weights: np.ndarray
    intercept: float


def text_buckets(column: pa.Array, wanted: np.ndarray | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, row, bucket) of slices of a text column: the distinct buckets of each row, sorted by row.

    With ``wanted``, a truth value per bucket, others are left out.
    """
    data, bounds = utf8_rows(column)
    for first, end in row_groups(bounds, SLICE_BYTES):
        part = FOLDED[data[bounds[first]:bounds[end]]]
        edges = bounds[first:end + 1] - bounds[first]
        found = []
        for size in SIZES:
            if len(part) < size:
                continue
            bucket = (gram_hashes(part, size) & np.uint64(BUCKETS - 1)).view(np.int64)
            at = np.arange(len(bucket)) if wanted is None else np.flatnonzero(wanted[bucket])
            row = np.searchsorted(edges, at, "right") - 1
            whole = at + size <= edges[row + 1]
            found.append(row[whole] * BUCKETS + bucket[at[whole]])
        both = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
        both = both[np.flatnonzero(np.diff(both, prepend=-1))]
        yield first, end, both // BUCKETS + first, both % BUCKETS


def bucket_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Other and toxic texts (text, toxic) in all, and those with each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holding = np.zeros(2, np.int64), np.zeros(2 * BUCKETS, np.int64)
        for batch in batches:
            toxic = batch.column(1).to_numpy().astype(np.int64)
            total += np.bincount(toxic, minlength=2)
            for _, _, row, bucket in text_buckets(batch.column(0)):
                np.add.at(holding, toxic[row] * BUCKETS + bucket, 1)
        seen = np.flatnonzero(holding[:BUCKETS] + holding[BUCKETS:])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[-1, seen]), pa.array(np.r_[total[0], holding[seen]]), pa.array(np.r_[total[1], holding[seen + BUCKETS]])],
            ["bucket", "other", "toxic"])

    sums = texts.mapInArrow(count, "bucket bigint, other bigint, toxic bigint").groupBy("bucket").agg(
        F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).toArrow()  # one row per bucket
    bucket = sums["bucket"].to_numpy()
    by_class = np.stack([sums["other"].to_numpy(), sums["toxic"].to_numpy()])
    holding = np.zeros((2, BUCKETS))
    holding[:, bucket[bucket >= 0]] = by_class[:, bucket >= 0]
    return by_class[:, bucket < 0].sum(1).astype(float), holding


def fit_classifier(texts: DataFrame) -> Classifier:
    """The classifier of all labelled rows (text string, toxic 0 or 1); null texts count as empty.

    If no feature tells the labels apart, every text gets the share of toxic ones.
    """
    texts = texts.select("text", F.col("toxic").cast("int").alias("toxic"))
    total, holding = bucket_counts(texts)
    share = np.log((total[1] + 1) / (total[0] + 1))
    lacking = total[:, None] - holding
    spread = total.prod() * holding.sum(0) * lacking.sum(0)
    chi_square = total.sum() * (holding[1] * lacking[0] - holding[0] * lacking[1]) ** 2 / np.maximum(spread, 1)
    chosen = np.flatnonzero(chi_square >= max(MIN_CHI_SQUARE, MIN_EXPLAINED * total.sum()))
    weights = np.zeros(BUCKETS)
    if not len(chosen):
        return Classifier(weights, float(share))
    counts = holding[:, chosen] + 1
    ratios = np.log(counts[1] / counts[1].sum() * counts[0].sum() / counts[0])

    wanted = np.zeros(BUCKETS, bool)
    wanted[chosen] = True
    known = texts.sparkSession.sparkContext.broadcast(wanted)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, row, bucket in text_buckets(batch.column(0), known.value):
                bounds = np.searchsorted(row, np.arange(first, end + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array(bounds), pa.array(bucket)), batch.column(1).slice(first, end - first)],
                    ["buckets", "toxic"])

    rows = stored(texts.mapInArrow(held, "buckets array<bigint>, toxic int"), "features")
    present = CountVectorizerModel.from_vocabulary(
        [str(b) for b in chosen], inputCol="buckets", outputCol="present", minTF=0.0, binary=True)
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(ratios), inputCol="present", outputCol="scaled")
    data = scaled.transform(present.transform(rows.withColumn("buckets", F.col("buckets").cast("array<string>"))))
    # Standardising would undo the scaling.
    model = LogisticRegression(featuresCol="scaled", labelCol="toxic", regParam=REGULARISATION, standardization=False).fit(data)
    weights[chosen] = model.coefficients.toArray() * ratios
    return Classifier(weights, float(model.intercept))


def score_toxicity(docs: DataFrame, classifier: Classifier, text: str = "text") -> DataFrame:
    """``docs`` with score, from 0 to 1 and higher for texts that are likelier toxic.

    Null and empty texts get the score of a text without any telling feature.  An
    existing column named score is replaced.
    """
    known = docs.sparkSession.sparkContext.broadcast(classifier)
    kept = [c for c in docs.columns if c != "score"]
    at = kept.index(text)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = known.value.weights, known.value.intercept
        wanted = weights != 0
        for batch in batches:
            for first, end, row, bucket in text_buckets(batch.column(at), wanted):
                odds = intercept + np.bincount(row - first, weights[bucket], end - first)
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, end - first).columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))], [*kept, "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*[f"`{c}`" for c in kept]).schema)
    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(score, f"{schema}, score double")


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic of the documents with a label. A document that is labelled more than once is toxic if any label says so."""
    known = labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return lookup_join(docs.select("doc_id", "text"), known, "doc_id").select("text", "toxic")


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from learning: a third of all keys, by their checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def run_score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    found = score_toxicity(docs, fit_classifier(labelled_texts(docs.where(~held_out()), labels)))
    return found.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
