"""Language identification with hyperdimensional profiles.

Each letter has a random vector of signs.  Three letters in a row are bound
into one vector by permuting (rolling) each by its place and multiplying; a
text is the sum of its bound vectors, and a language the sum of its texts.  A
text gets the language whose profile has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.texts import row_groups, spans_of, utf8_rows

DIMENSIONS = 1024
SEED = 17
SLICE_BYTES = 2_000_000
#: Columns of n-gram counts that are bundled at once.
BLOCK = 8192
UNKNOWN = "und"


class Bundler:
    """Sums of the bound vectors of three letters, for groups of texts."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
        self.vectors: dict[int, np.ndarray] = {}

    def letter(self, code: int) -> np.ndarray:
        """The signs of one letter; 0 stands for the gap between words."""
        if code not in self.vectors:
            self.vectors[code] = np.random.default_rng([SEED, code]).choice(
                np.array([-1, 1], np.float32), self.dimensions)
        return self.vectors[code]

    def __call__(self, texts: pa.Array, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
        """One bundle per group, and the number of letters in it. ``group`` has the group of each text."""
        texts = pc.utf8_lower(texts)
        codes = np.frombuffer(utf8_rows(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32)
        row = np.repeat(group, pc.utf8_length(texts).to_numpy(zero_copy_only=False))
        text = np.repeat(np.arange(len(texts)), pc.utf8_length(texts).to_numpy(zero_copy_only=False))
        letters = self.is_letter[codes]
        count = np.bincount(row[letters], minlength=groups)
        kept = letters.copy()  # and the first sign after a word
        kept[1:] |= letters[:-1]
        symbols, row, text = np.where(letters, codes, 0)[kept], row[kept], text[kept]
        bundles = np.zeros((groups, self.dimensions), np.float32)
        if len(symbols) < 3:
            return bundles, count
        present = np.flatnonzero(np.bincount(symbols))
        small = np.zeros(present[-1] + 1, np.int64)
        small[present] = np.arange(len(present))
        symbols, k = small[symbols], len(present)
        whole = text[:-2] == text[2:]
        grams = ((symbols[:-2] * k + symbols[1:-1]) * k + symbols[2:])[whole]
        row = row[:-2][whole]
        if k ** 3 <= 1 << 24:
            distinct = np.flatnonzero(np.bincount(grams, minlength=k ** 3))
            place = np.zeros(k ** 3, np.int64)
            place[distinct] = np.arange(len(distinct))
            column = place[grams]
        else:
            distinct, column = np.unique(grams, return_inverse=True)
        signs = np.stack([self.letter(int(c)) for c in present])
        for first in range(0, len(distinct), BLOCK):
            block = distinct[first:first + BLOCK]
            bound = (np.roll(signs, 2, 1)[block // (k * k)] * np.roll(signs, 1, 1)[block // k % k] * signs[block % k])
            inside = slice(None) if len(distinct) <= BLOCK else (column >= first) & (column < first + BLOCK)
            counts = np.bincount(row[inside] * len(block) + column[inside] - first, minlength=groups * len(block))
            bundles += counts.reshape(groups, len(block)).astype(np.float32) @ bound
        return bundles, count


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[int, int, pa.Array]]:
    """Row ranges of a batch with their texts, null as empty."""
    data, bounds = utf8_rows(batch.column(column))
    for first, end in row_groups(bounds, SLICE_BYTES):
        yield first, end, spans_of(data, bounds[first:end + 1]).cast(pa.large_string())


def language_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector per language, from all rows with a language. Rows without letters add nothing."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler, sums = Bundler(), {}
        for batch in batches:
            names = batch.column(0).dictionary_encode()
            group = names.indices.to_numpy()
            for first, end, texts in text_slices(batch, 1):
                bundles, _ = bundler(texts, group[first:end], len(names.dictionary))
                for name, bundle in zip(names.dictionary.to_pylist(), bundles.astype(np.float64)):
                    sums[name] = sums.get(name, 0) + bundle
        yield pa.RecordBatch.from_arrays([pa.array([*sums], pa.string()), pa.array([*sums.values()], pa.list_(pa.float64()))],
                                         ["language", "bundle"])

    parts = (docs.where(F.col(language).isNotNull()).select(F.col(language).alias("language"), text)
             .mapInArrow(learn, "language string, bundle array<double>"))
    sums = (parts.select("language", F.posexplode("bundle").alias("at", "value"))
            .groupBy("language", "at").agg(F.sum("value").alias("value")))
    profiles: dict[str, np.ndarray] = {}
    for r in sums.collect():  # languages times dimensions
        profiles.setdefault(r["language"], np.zeros(DIMENSIONS))[r["at"]] = r["value"]
    return {name: v / np.linalg.norm(v) for name, v in sorted(profiles.items()) if v.any()}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score, the cosine with that language (from 0 to 1).

    Texts that are null or have no letters get "und" and 0, and so does every
    text if there are no profiles.  Ties go to the first language by name.
    Existing columns of these names are replaced.
    """
    names = sorted(profiles)
    known = docs.sparkSession.sparkContext.broadcast(
        np.stack([profiles[n] for n in names]).astype(np.float32) if names else np.zeros((1, DIMENSIONS), np.float32))
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    at = kept.index(text)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundler = Bundler()
        labels = np.array([*names, UNKNOWN], object)
        for batch in batches:
            for first, end, texts in text_slices(batch, at):
                bundles, letters = bundler(texts, np.arange(end - first), end - first)
                norms = np.maximum(np.linalg.norm(bundles, axis=1), 1e-9)
                cosines = bundles @ known.value.T / norms[:, None]
                best = cosines.argmax(1)
                unknown = (letters == 0) | (not names)
                score = np.where(unknown, 0.0, np.clip(cosines.max(1).astype(float), 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(first, end - first).columns, pa.array(labels[np.where(unknown, len(names), best)], pa.string()),
                     pa.array(score)], [*kept, "lang_pred", "score"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*kept).schema)
    return docs.select(*kept).mapInArrow(predict, f"{schema}, lang_pred string, score double")


def held_out(key: str = "doc_id") -> Column:
    """Whether a row is kept from learning: a quarter of all keys, by their checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def run_predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    profiles = language_profiles(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    found = predict_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
