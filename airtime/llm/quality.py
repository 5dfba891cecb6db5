"""Quality rules for documents, with verdicts on whole hosts.

Each text gets counts and rule failures of its own.  A host whose documents
mostly fail a rule is rejected as a whole: its failure rate is shrunk towards
the rate of all hosts with a beta prior that is fitted to them, so a host with
few documents needs more than one bad page to be condemned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.stored import stored

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A host goes when this share of its documents fails a rule, after shrinking.
MAX_HOST_FAILURE = 0.5
RULES = {
    "too_short": f"n_words < {MIN_WORDS}",
    "repetitive": f"100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words",
}
#: Further rules that count for hosts and for what is kept, but not for base_failed.
MAX_SYMBOL_PERCENT = 10
MAX_DUP_LINE_PERCENT = 30
WORD_LENGTHS = 3, 10
MORE_RULES = {
    "symbols": f"100 * n_symbols > {MAX_SYMBOL_PERCENT} * n_words",
    "repeated_lines": f"100 * n_dup_lines > {MAX_DUP_LINE_PERCENT} * n_lines",
    "word_length": f"word_chars < {WORD_LENGTHS[0]} * n_words OR word_chars > {WORD_LENGTHS[1]} * n_words",
}


def text_counts(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` without its text, with counts of words, symbols, lines, repeated lines and repeated words.

    Words are runs of anything but ASCII white space.  word_chars counts the
    characters in words, n_lines the lines with a word, n_dup_lines those that
    equal an earlier line, n_repeat_words the words inside three-word windows that
    occur more than once.  A null text counts as empty.
    """
    others = [c for c in df.columns if c != text]
    whole = F.coalesce(F.col(text), F.lit(""))
    bare = F.btrim(whole, F.lit(BLANKS))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    words = df.select(
        *others, (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).alias("_symbols"), lines.alias("_lines"),
        F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+")).alias("_words"))
    # The windows of three words, equal ones side by side.
    windows = F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)).alias("of"), i.alias("at")))
    sorted_windows = words.select(
        *others, F.size("_words").cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.col("_symbols").cast("bigint").alias("n_symbols"), F.size("_lines").cast("bigint").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.sort_array(windows).alias("_windows"))
    repeated = F.filter("_windows", lambda w, i: F.coalesce(
        (F.get("_windows", i - 1)["of"] == w["of"]) | (F.get("_windows", i + 1)["of"] == w["of"]),
        F.get("_windows", i - 1)["of"] == w["of"], F.get("_windows", i + 1)["of"] == w["of"], F.lit(False)))
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    return sorted_windows.select(
        *others, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_repeat_words"))


def host_verdicts(documents: DataFrame, rules: list[str], host: str) -> DataFrame:
    """One row per host: documents, shrunk failure rate of each rule, and host_failed.

    The beta prior of a rule has the mean of all documents and the spread of the
    hosts' true rates: their observed spread less what chance adds to hosts with
    few documents.  Without spread beyond chance every host gets the common rate.
    """
    hosts = documents.groupBy(host).agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col(r).cast("bigint")).alias(r) for r in rules])
    moments = hosts.agg(F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.sum(F.col("n").cast("double") * F.col("n")).alias("square"),
                        *[F.sum(r).alias(r) for r in rules],
                        *[F.sum(F.col(r).cast("double") * F.col(r) / F.col("n")).alias(f"{r}_square") for r in rules]).first()
    n, chance = max(moments["n"] or 0, 1), max(moments["hosts"] - 1, 0)
    weight = n - (moments["square"] or 0) / n - chance
    rates = []
    for rule in rules:
        mean = (moments[rule] or 0) / n
        observed = (moments[f"{rule}_square"] or 0) - n * mean * mean
        spread = (observed - chance * mean * (1 - mean)) / weight if weight > 0 else 0.0
        strength = max(mean * (1 - mean) / spread - 1, 1.0) if spread > 1e-12 else 1e12
        rates.append(((F.col(rule) + mean * strength) / (F.col("n") + strength)).alias(f"{rule}_rate"))
    return hosts.select(host, "n", *rates).withColumn(
        "host_failed", F.greatest(F.lit(0.0), *[F.col(f"{r}_rate") for r in rules]) > MAX_HOST_FAILURE)


def judge(counted: DataFrame, rules: dict[str, str], more: dict[str, str], host: str = "source") -> DataFrame:
    """``counted`` with base_failed, host_failed and kept; rules are SQL conditions under which a document fails.

    A document stays if it passes every rule and its host does; base_failed
    tells of ``rules`` alone, not of ``more``.  Documents
    without a host form one host of their own.  ``counted`` is read twice, so
    it should be a stored table.
    """
    known = F.coalesce(F.col(host), F.lit("")).alias("_host")
    failed = counted.select("*", known, *[F.coalesce(F.expr(test), F.lit(False)).alias(f"_{name}") for name, test in (rules | more).items()])
    names = [f"_{name}" for name in rules | more]
    hosts = host_verdicts(failed, names, "_host").select("_host", "host_failed")
    fails = lambda of: F.greatest(F.lit(False), F.lit(False), *[F.col(f"_{name}") for name in of])
    return (failed.withColumn("base_failed", fails(rules)).join(hosts, "_host", "left")
            .withColumn("kept", ~fails(rules | more) & ~F.col("host_failed")).drop("_host", *names))


def document_verdicts(docs: DataFrame, key: str = "doc_id", text: str = "text", host: str = "source") -> DataFrame:
    """Counts and verdict of each document: one row per row of ``docs``."""
    counted = stored(text_counts(docs.select(key, host, text), text), "quality")
    return judge(counted, RULES, MORE_RULES, host)


def run_document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of all documents, by their own text and their source."""
    return document_verdicts(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_failed")
