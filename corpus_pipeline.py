"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, data folder) and returns what it keeps,
with the columns of the documents table; the last returns the packed pieces.
Further columns pass through unchanged, whatever their names.
Stages are written as Parquet between each other, so each works on exactly
what its predecessor kept and none is repeated when a later one fails.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm import language, near_duplicates, packing, quality, repeats
from airtime.llm.bpe import tokenizer_file
from airtime.llm.stored import stored

#: Texts whose cosine with every language is below this are no prose in any of them.
MIN_LANGUAGE_SCORE = 0.25


#: Columns that stages read or write.
DOCUMENT_COLUMNS = "doc_id", "text", "lang", "source", "n_chars"

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeping_columns(stage: Stage) -> Stage:
    """``stage`` with all other columns under neutral names, so that none meets one of its own."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        names = [(c, c if c in DOCUMENT_COLUMNS else f"_other_{i}") for i, c in enumerate(docs.columns)]
        kept = stage(spark, docs.select([F.col(f"`{c}`").alias(inner) for c, inner in names]), sf_dir)
        return kept.select([F.col(inner).alias(c) for c, inner in names])

    return run_stage


@keeping_columns
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the text rules and whose source does."""
    counted = stored(quality.text_counts(docs.withColumn("_whole", F.col("text"))), "quality")
    kept = quality.judge(counted, quality.RULES, quality.MORE_RULES).where("kept")
    return kept.withColumnRenamed("_whole", "text").select(docs.columns)


@keeping_columns
def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents written in one of the languages that the labelled ones teach."""
    found = language.predict_language(docs, language.language_profiles(docs))
    return found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


@keeping_columns
def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    found = stored(near_duplicates.near_duplicates(docs).groupBy(F.col("doc_id").alias("_id")).agg(
        F.count_if("kept").alias("_kept")), "kept")
    # Most documents stay, so the join takes the few that go.
    gone = found.where("_kept = 0")
    kept = docs.join(gone, docs["doc_id"].eqNullSafe(gone["_id"]), "left_anti").select(docs.columns)
    # Rows that share both id and text are one document.
    return kept if found.where("_kept > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


@keeping_columns
def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages they share."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their token ids and their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("language id", language_id),
    ("near dedup", near_dedup),
    ("suffix dedup", suffix_dedup),
    ("packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
