"""How far the sources of each language differ in the words they use.

Every source of a language is compared with every other, and with the language
as a whole, by the triangular divergence of their smoothed term shares in parts
per billion.  The shares depend on counts alone, so two sources are compared
count by count: the terms that a source uses n times form a bitmap, and the
bits that two bitmaps share are the terms with this pair of counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.stored import stored
from airtime.llm.words import lower_ascii, matches
from airtime.operators.ranking import global_row_number, top_n_per_group

#: Runs of ASCII letters and of all characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
MIN_DOCUMENTS = 10
TOP_TERMS = 10
#: Terms per bitmap.
WORD = 64
#: Pairs of bitmaps compared by one NumPy call.
CELLS = 4_000_000


def source_terms(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """lang, term, total and uses, a list of (source, n), of each term in at least ``min_documents`` documents of a language."""
    words = docs.select("lang", "source", F.sort_array(matches(lower_ascii(F.col("text")), TERM)).alias("_words"))
    # Equal words stand side by side; the first of them counts the document.
    marked = words.select("lang", "source", F.inline(F.transform("_words", lambda word, i: F.struct(
        word.alias("term"), (~F.get("_words", i - 1).eqNullSafe(word)).cast("int").alias("first")))))
    counts = marked.groupBy("lang", "source", "term").agg(F.count(F.lit(1)).alias("n"), F.sum("first").alias("documents"))
    return counts.groupBy("lang", "term").agg(
        F.sum("n").alias("total"), F.sum("documents").alias("documents"),
        F.collect_list(F.struct("source", "n")).alias("uses")).where(F.col("documents") >= min_documents).drop("documents")


def share(n: Column, of: Column, terms: Column) -> Column:
    """Smoothed share of a term with ``n`` of ``of`` uses, in parts per billion, at least 1."""
    scaled = (n.cast("decimal(20,0)") + F.lit(2)) * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.lit(1) + F.call_function("div", scaled, of.cast("decimal(20,0)") + F.lit(2) * terms.cast("decimal(16,0)"))


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def pair_sums(block: pa.Table) -> pa.Table:
    """Divergence of each pair of sources over the terms of one block of bitmaps.

    Rows are (lang, block, source, n, p, bits).  Each source has one row with n = 0 and no
    bits yet: its terms are those that none of its other rows has.
    """
    names = block["source"].combine_chunks().dictionary_encode()
    order = np.argsort(names.indices.to_numpy(), kind="stable")
    source = names.indices.to_numpy()[order].astype(np.int64)
    n, p = (block[c].to_numpy()[order] for c in ("n", "p"))
    bits = block["bits"].to_numpy()[order].view(np.uint64)
    used = np.bitwise_or.reduceat(bits, np.flatnonzero(np.r_[True, source[1:] != source[:-1]]))
    bits = np.where(n == 0, np.bitwise_or.reduce(bits) & ~used[source], bits)
    pairs, sums = [], []
    step = max(1, CELLS // len(bits))
    for first in range(0, len(bits), step):
        joint = np.bitwise_count(bits[first:first + step, None] & bits[None, :])
        a, b = np.nonzero(joint)
        terms = joint[a, b].astype(np.int64)
        a += first
        once = source[a] < source[b]
        a, b, terms = a[once], b[once], terms[once]
        value = (p[a] - p[b]) ** 2 // (p[a] + p[b]) * terms
        pair, place = np.unique(source[a] * len(names.dictionary) + source[b], return_inverse=True)
        total = np.zeros(len(pair), np.int64)
        np.add.at(total, place, value)
        pairs.append(pair)
        sums.append(total)
    pair = np.concatenate(pairs)
    return pa.table({
        "lang": pa.array([block["lang"][0].as_py()] * len(pair), pa.string()),
        "a": names.dictionary.take(pa.array(pair // len(names.dictionary))),
        "b": names.dictionary.take(pa.array(pair % len(names.dictionary))), "value": pa.array(np.concatenate(sums))})


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source of a language apart.

    Part "pair" has a row for every other source of the language with the divergence
    from it over all kept terms; part "term" the terms that the source uses more than
    the language does, the ``top_terms`` most telling ones.  Terms are kept if they
    occur in ``min_documents`` documents of the language.  Null texts, languages and
    sources count as empty strings; a language without kept terms has only zeros.
    Equal values are ranked by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    terms = global_row_number(source_terms(docs, min_documents), [F.col("lang"), F.col("total").desc(), F.col("term")], "id")
    languages = terms.groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum("total").alias("lang_uses"), F.min("id").alias("first_id"))
    uses = terms.select("lang", "term", "total", "id", F.inline("uses"))
    groups = stored(
        docs.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("uses")), ["lang", "source"], "left")
        .join(languages, "lang", "left").fillna(0, ["uses", "terms", "lang_uses"]), "groups")

    known = uses.join(groups, ["lang", "source"])
    place = F.col("id") - F.col("first_id")
    levels = known.groupBy("lang", F.floor(place / WORD).alias("block"), "source", "n", "uses", "terms").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), (place % WORD).cast("int"))).alias("bits"))
    unused = groups.where("terms > 0").select(
        "lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("terms") - 1) / WORD))).alias("block"), "source",
        F.lit(0).cast("bigint").alias("n"), "uses", "terms", F.lit(0).cast("bigint").alias("bits"))
    sums = levels.unionByName(unused).select(
        "lang", "block", "source", "n", share(F.col("n"), F.col("uses"), F.col("terms")).alias("p"), "bits").groupBy(
        "lang", "block").applyInArrow(pair_sums, "lang string, a string, b string, value bigint").groupBy(
        "lang", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("value").alias("value"))
    both = sums.select("lang", F.inline(F.array(
        F.struct(F.col("a").alias("source"), F.col("b").alias("item"), "value"),
        F.struct(F.col("b").alias("source"), F.col("a").alias("item"), "value"))))
    names = groups.select("lang", "source")
    pairs = (names.join(names.withColumnRenamed("source", "item"), "lang").where("source != item")
             .join(both, ["lang", "source", "item"], "left").fillna(0, ["value"]))

    p, q = share(F.col("n"), F.col("uses"), F.col("terms")), share(F.col("total"), F.col("lang_uses"), F.col("terms"))
    telling = known.select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q").select(
        "lang", "source", "item", divergence(F.col("p"), F.col("q")).alias("value"))
    order = [F.col("value").desc(), F.col("item")]
    ranked = (top_n_per_group(pairs.withColumn("part", F.lit("pair")), ["lang", "source"], order, 2 ** 31 - 1, "rank")
              .unionByName(top_n_per_group(telling.withColumn("part", F.lit("term")), ["lang", "source"], order, top_terms, "rank")))
    return ranked.select("lang", "source", "part", "item", "value", "rank")


def run_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of all sources of the documents table, per language."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents),
words AS (
  SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS total FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 10),
languages AS (SELECT lang, count(*) AS v, sum(total) AS n FROM kept GROUP BY lang),
names AS (SELECT DISTINCT lang, source FROM docs),
uses AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
cells AS (
  SELECT lang, source, term, coalesce(uses.n, 0) AS n, kept.total, languages.v, languages.n AS of,
         sum(coalesce(uses.n, 0)) OVER (PARTITION BY lang, source) AS own
  FROM names JOIN kept USING (lang) JOIN languages USING (lang) LEFT JOIN uses USING (lang, source, term)),
shares AS (
  SELECT lang, source, term, n, (1 + 1000000000 * (n + 2) // (own + 2 * v))::HUGEINT AS p,
         (1 + 1000000000 * (total + 2) // (of + 2 * v))::HUGEINT AS q FROM cells),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
parts AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM names a JOIN names b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN pairs ON pairs.lang = a.lang AND pairs.source = a.source AND pairs.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 10
"""
