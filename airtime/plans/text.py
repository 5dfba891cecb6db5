"""Text features of the series documents: cleaning, tokens, vocabularies,
bag of words, TF-IDF, top terms and corpus stop words.

Documents are rows; every per-term statistic is a grouped aggregate over
exploded tokens, so the work spreads over the terms and documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.text import clean_text as _clean
from airtime.functions.text import tokenize
from airtime.operators.joins import broadcast_if_small, lookup_join
from airtime.operators.ranking import global_row_number, top_n_per_group
from airtime.operators.scalars import attach_scalars
from airtime.sources.tables import Tables

# Fixed extra stop words of the corpus stop list.
EXTRA_STOP_WORDS = ["season", "episode", "series", "network"]


def clean_text(corpus: DataFrame) -> DataFrame:
    """Each series document lower-cased and stripped of brackets, punctuation, digit words, curly quotes and newlines."""
    return corpus.select("MASTER_KEY", _clean(F.col("DOC")).alias("CLEAN"))


def tokenize_terms(cleaned: DataFrame, stop_words=None) -> DataFrame:
    """Letter tokens of four to fifteen characters, stop words removed, in text order."""
    return cleaned.select("MASTER_KEY", tokenize(F.col("CLEAN"), stop_words).alias("TOKENS"))


def _occurrences(tokens: DataFrame) -> DataFrame:
    return tokens.select("MASTER_KEY", F.explode("TOKENS").alias("TERM"))


def frequency_vocabulary(tokens: DataFrame, max_size: int | None = None,
                         drop_top: int = 5) -> DataFrame:
    """Terms by corpus count (ties by term), cut to ``max_size``, first ``drop_top`` dropped.

    TERM_ID is a dense, exact rank computed without funnelling the vocabulary
    through one task.
    """
    counts = (_occurrences(tokens).where(F.length("TERM") > 2).groupBy("TERM")
              .agg(F.count(F.lit(1)).alias("COUNT")))
    ranked = global_row_number(counts, [F.col("COUNT").desc(), F.col("TERM").asc()], "_rank")
    kept = ranked.where(F.col("_rank") > drop_top)
    if max_size is not None:
        kept = kept.where(F.col("_rank") <= max_size)
    return kept.select((F.col("_rank") - drop_top - 1).cast("int").alias("TERM_ID"), "TERM", "COUNT")


def prune_vocabulary(tokens: DataFrame, min_df: int = 2, max_df: float = 0.5,
                     keep_n: int = 100000) -> DataFrame:
    """Terms within document-frequency limits, capped to the most frequent."""
    n_docs = tokens.agg(F.count(F.lit(1)).alias("_n"))
    df = (tokens.select("MASTER_KEY", F.explode(F.array_distinct("TOKENS")).alias("TERM"))
          .groupBy("TERM").agg(F.count(F.lit(1)).alias("DF")))
    kept = attach_scalars(df, n_docs).where((F.col("DF") >= min_df) & (F.col("DF") / F.col("_n") <= max_df))
    return kept.orderBy(F.col("DF").desc(), F.col("TERM").asc()).limit(keep_n).select("TERM", "DF")


def doc_term_counts(tokens: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Occurrences of each vocabulary term in each document."""
    occ = _occurrences(tokens)
    joined = lookup_join(occ, vocabulary.select("TERM", "TERM_ID"), "TERM")
    return (joined.groupBy("MASTER_KEY", "TERM_ID", "TERM").agg(F.count(F.lit(1)).alias("COUNT"))
            .select("MASTER_KEY", F.col("TERM_ID").cast("int"), "TERM", "COUNT"))


def tfidf(counts: DataFrame) -> DataFrame:
    """count x log2(N / DF), scaled to unit length per document."""
    n_docs = counts.agg(F.count_distinct("MASTER_KEY").alias("_n"))
    df = counts.groupBy("TERM_ID").agg(F.count_distinct("MASTER_KEY").alias("_df"))
    raw = attach_scalars(lookup_join(counts, df, "TERM_ID"), n_docs).select(
        "MASTER_KEY", "TERM_ID",
        (F.col("COUNT") * F.log2(F.col("_n") / F.col("_df"))).alias("_w")).where(F.col("_w") != 0)
    norms = raw.groupBy("MASTER_KEY").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("_norm"))
    return raw.join(norms, "MASTER_KEY").select(
        "MASTER_KEY", "TERM_ID", (F.col("_w") / F.col("_norm")).alias("WEIGHT"))


def top_terms(counts: DataFrame, n: int = 30) -> DataFrame:
    """The n most frequent terms of each document."""
    ranked = top_n_per_group(counts, ["MASTER_KEY"], [F.col("COUNT").desc(), F.col("TERM").asc()], n)
    return ranked.select("MASTER_KEY", F.col("RANK").cast("int"), "TERM", "COUNT")


def corpus_stopwords(top: DataFrame, counts: DataFrame, threshold: int = 6,
                     extra=EXTRA_STOP_WORDS) -> DataFrame:
    """Corpus stop words (terms on the top lists of many documents, plus fixed words) and the counts without them."""
    listed = top.groupBy("TERM").agg(F.count_distinct("MASTER_KEY").alias("COUNT"))
    frequent = listed.where(F.col("COUNT") > threshold)
    spark = top.sparkSession
    extras = spark.createDataFrame([(w,) for w in extra], "TERM string")
    extras = extras.join(listed, "TERM", "left").select(
        "TERM", F.coalesce(F.col("COUNT"), F.lit(0)).cast("bigint").alias("COUNT"))
    stops = frequent.unionByName(extras).dropDuplicates(["TERM"])
    stop_rows = stops.select(F.lit("STOP").alias("KIND"), F.lit(None).cast("string").alias("MASTER_KEY"),
                             "TERM", "COUNT")
    kept = counts.join(broadcast_if_small(stops.select("TERM")), "TERM", "left_anti").select(
        F.lit("COUNT").alias("KIND"), "MASTER_KEY", "TERM", "COUNT")
    return stop_rows.unionByName(kept)


def mask_terms(counts: DataFrame, rate: float = 0.3, seed: int = 0) -> DataFrame:
    """Zero about ``rate`` of the cells; the choice depends only on (doc, term, seed)."""
    u = F.pmod(F.xxhash64(F.col("MASTER_KEY"), F.col("TERM_ID"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return counts.select("MASTER_KEY", "TERM_ID", "COUNT",
                         F.when(u < rate, F.lit(0)).otherwise(F.col("COUNT")).cast("bigint")
                         .alias("MASKED_COUNT"))


# Inflection suffix rules, tried in order on lemmas, or on terms without one:
# (suffix, replacement, shortest stem kept).
SUFFIX_RULES = [("sses", "ss", 2), ("xes", "x", 2), ("ches", "ch", 2), ("shes", "sh", 2), ("ss", "ss", 0), ("ies", "y", 2), ("ingly", "", 3), ("edly", "", 3),
                ("ing", "", 3), ("ed", "", 3), ("ly", "", 3), ("ness", "", 3), ("ment", "", 3),
                ("s", "", 3)]


# Past forms and participles of common irregular English verbs, and the base form.
IRREGULAR_VERBS = {
    "was": "be", "were": "be", "been": "be", "began": "begin", "begun": "begin", "broke": "break", "broken": "break",
    "brought": "bring", "built": "build", "bought": "buy", "caught": "catch", "chose": "choose", "chosen": "choose",
    "came": "come", "did": "do", "done": "do", "drew": "draw", "drawn": "draw", "drove": "drive", "driven": "drive",
    "fell": "fall", "fallen": "fall", "felt": "feel", "fought": "fight", "found": "find", "gave": "give", "given": "give",
    "went": "go", "gone": "go", "grew": "grow", "grown": "grow", "had": "have", "has": "have", "heard": "hear", "held": "hold",
    "kept": "keep", "knew": "know", "known": "know", "led": "lead", "left": "leave", "lost": "lose", "made": "make",
    "met": "meet", "paid": "pay", "ran": "run", "said": "say", "saw": "see", "seen": "see", "sold": "sell", "sent": "send",
    "shot": "shoot", "spoke": "speak", "spoken": "speak", "spent": "spend", "stood": "stand", "took": "take", "taken": "take",
    "taught": "teach", "told": "tell", "thought": "think", "won": "win", "wrote": "write", "written": "write"}


def verb_lemmas(tokens: DataFrame) -> DataFrame:
    """(TERM, LEMMA): verb forms of the corpus and their base forms, learnt from its word families.

    A form in -ing or -ed leads to a base (making: make, stopped: stop, carried: carry)
    when that base is a term of the corpus too; of several, the most frequent one
    counts.  A form in -s leads only to bases that have such a form.
    """
    counts = tokens.select(F.explode("TOKENS").alias("TERM")).groupBy("TERM").agg(F.count(F.lit(1)).alias("N"))
    base = lambda pattern, instead="$1": F.when(F.col("TERM").rlike(pattern), F.regexp_replace("TERM", pattern, instead))
    bases = counts.withColumnsRenamed({"TERM": "LEMMA"}).where(F.col("LEMMA").rlike("[aeiouy]") & (F.length("LEMMA") > 2))

    def known(*candidates) -> DataFrame:
        proposed = counts.select("TERM", F.explode(F.array_compact(F.array(*candidates))).alias("LEMMA"))
        return proposed.join(bases, "LEMMA")

    ending = "(?:ing|ed)$"
    families = known(base(f"^(.+){ending}"), base(f"^(.+){ending}", "$1e"), base(f"^(.*([b-df-hj-np-tv-z]))\\2{ending}"),
                     base("^(.+)ied$", "$1y"))
    thirds = known(base("^(.+)s$"), base("^(.+)es$"), base("^(.+)ies$", "$1y")).join(families.select("LEMMA").distinct(), "LEMMA", "left_semi")
    learnt = families.unionByName(thirds).groupBy("TERM").agg(F.max_by("LEMMA", F.struct("N", "LEMMA")).alias("LEMMA"))
    fixed = F.create_map(*[F.lit(x) for pair in IRREGULAR_VERBS.items() for x in pair])
    irregular = counts.select("TERM", fixed[F.col("TERM")].alias("LEMMA")).where("LEMMA IS NOT NULL")
    return irregular.unionByName(learnt.where(~F.col("TERM").isin(*IRREGULAR_VERBS)))


def normalize_terms(tokens: DataFrame, lemmas: DataFrame | None = None,
                    rules=SUFFIX_RULES) -> DataFrame:
    """Fold tokens to a base form: lemma-table lookup, then suffix rules on what it gives.

    The rules run once per distinct term; the mapping is joined back to the
    token positions, so each document keeps its order.
    """
    occ = tokens.select("MASTER_KEY", F.posexplode("TOKENS").alias("pos", "TERM"))
    terms = occ.select("TERM").distinct()
    if lemmas is not None:
        terms = lookup_join(terms, lemmas.select("TERM", F.col("LEMMA")), "TERM", "left")
    else:
        terms = terms.withColumn("LEMMA", F.lit(None).cast("string"))
    terms = terms.select("TERM", F.coalesce("LEMMA", "TERM").alias("WORD"))
    stem = F.col("WORD")
    expr = None
    for suffix, repl, keep in rules:
        cond = stem.endswith(suffix) & (F.length(stem) - len(suffix) >= keep)
        value = F.concat(F.expr(f"substring(WORD, 1, length(WORD) - {len(suffix)})"), F.lit(repl))
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    mapping = terms.select("TERM", expr.otherwise(stem).alias("BASE"))
    out = occ.join(mapping, "TERM").groupBy("MASTER_KEY").agg(
        F.sort_array(F.collect_list(F.struct("pos", "BASE"))).alias("_p"))
    docs = tokens.select("MASTER_KEY").join(out, "MASTER_KEY", "left")
    return docs.select("MASTER_KEY", F.coalesce(F.transform("_p", lambda p: p["BASE"]),
                                                F.array().cast("array<string>")).alias("TOKENS"))


DETERMINERS = ["the", "a", "an", "this", "that", "these", "those", "his", "her", "its", "their",
               "my", "our", "your"]


def word_class_lexicon(docs: DataFrame) -> DataFrame:
    """A (TERM, TAG) lexicon read off the raw text with Spark.

    A word right after a determiner is tagged NOUN when it is also seen
    directly before a verb-like word or punctuation, else ADJ when another
    word follows it before the phrase ends.  It is a coarse stand-in for a
    trained tagger, built from the same documents.
    """
    det = "|".join(DETERMINERS)
    phrase = rf"(?i)\b(?:{det})\s+(\p{{L}}+)(?:\s+(\p{{L}}+))?"
    hits = docs.select(F.explode(F.regexp_extract_all(F.lower(F.col("DOC")), F.lit(phrase), 0)).alias("m"))
    words = hits.select(F.split(F.col("m"), r"\s+").alias("w"))
    first = words.select(F.element_at("w", 2).alias("TERM"), (F.size("w") >= 3).alias("_two"))
    second = words.where(F.size("w") >= 3).select(F.element_at("w", 3).alias("TERM"), F.lit(False).alias("_two"))
    both = first.unionByName(second)
    tags = both.groupBy("TERM").agg(F.avg(F.col("_two").cast("double")).alias("_mod"))
    return tags.select("TERM", F.when(F.col("_mod") > 0.5, "ADJ").otherwise("NOUN").alias("TAG"))


def filter_word_class(tokens: DataFrame, lexicon: DataFrame, tags=("NOUN",)) -> DataFrame:
    """Keep only tokens whose term carries one of ``tags``, in order."""
    keep = lexicon.where(F.col("TAG").isin(*tags)).select("TERM").distinct()
    occ = tokens.select("MASTER_KEY", F.posexplode("TOKENS").alias("pos", "TERM"))
    kept = occ.join(broadcast_if_small(keep), "TERM", "left_semi").groupBy("MASTER_KEY").agg(
        F.sort_array(F.collect_list(F.struct("pos", "TERM"))).alias("_p"))
    docs = tokens.select("MASTER_KEY").join(kept, "MASTER_KEY", "left")
    return docs.select("MASTER_KEY", F.coalesce(F.transform("_p", lambda p: p["TERM"]),
                                                F.array().cast("array<string>")).alias("TOKENS"))


# ---------------------------------------------------------------------------
# Runners.

def tokens_from_tables(t: Tables) -> DataFrame:
    from airtime.plans.articles import corpus_from_tables
    return tokenize_terms(clean_text(corpus_from_tables(t)))


def counts_from_tables(t: Tables) -> DataFrame:
    tokens = tokens_from_tables(t)
    return doc_term_counts(tokens, frequency_vocabulary(tokens))


def run_clean_text(spark: SparkSession, root: str) -> DataFrame:
    from airtime.plans.articles import corpus_from_tables
    return clean_text(corpus_from_tables(Tables(spark, root)))


def run_tokenize_terms(spark: SparkSession, root: str) -> DataFrame:
    return tokens_from_tables(Tables(spark, root))


def run_frequency_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return frequency_vocabulary(tokens_from_tables(Tables(spark, root)))


def run_prune_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    return prune_vocabulary(tokens_from_tables(Tables(spark, root)))


def run_doc_term_counts(spark: SparkSession, root: str) -> DataFrame:
    return counts_from_tables(Tables(spark, root))


def run_tfidf(spark: SparkSession, root: str) -> DataFrame:
    return tfidf(counts_from_tables(Tables(spark, root)))


def run_top_terms(spark: SparkSession, root: str) -> DataFrame:
    return top_terms(counts_from_tables(Tables(spark, root)))


def run_corpus_stopwords(spark: SparkSession, root: str) -> DataFrame:
    counts = counts_from_tables(Tables(spark, root))
    return corpus_stopwords(top_terms(counts), counts)


def run_mask_terms(spark: SparkSession, root: str) -> DataFrame:
    return mask_terms(counts_from_tables(Tables(spark, root)))


def run_normalize_terms(spark: SparkSession, root: str) -> DataFrame:
    from airtime.session import cut_lineage
    tokens = cut_lineage(tokens_from_tables(Tables(spark, root)))
    return normalize_terms(tokens, verb_lemmas(tokens))


def run_filter_word_class(spark: SparkSession, root: str) -> DataFrame:
    from airtime.plans.articles import corpus_from_tables
    t = Tables(spark, root)
    corpus = corpus_from_tables(t)
    return filter_word_class(tokenize_terms(clean_text(corpus)), word_class_lexicon(corpus))
