"""Encyclopaedia articles: link tables, infoboxes, plain text, and one text
document per series (matched page plus linked pages).

Pages are deduplicated once (repeated rows are copies).  Matching a series
to its page is an equi-join on the lower-cased title; the fallback candidate
search joins title words with series-key words and keeps the five best
pages per series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.functions.wikitext import drop_templates_udf, infobox_udf
from airtime.operators.joins import broadcast_if_small
from airtime.operators.ranking import top_n_per_group
from airtime.plans.enrichment import series_keys
from airtime.plans.preference import episode_features, series_features
from airtime.sources.tables import Tables

# Link targets that name picture and sound formats, never content (as listed).
FORMAT_TARGETS = ["Dolby Digital 5.1", "HDTV", "1080i", "480i", "16:9", "5.1 Surround Sound"]
SCHEDULE_MARK = "united states network television schedule"
DISAMBIGUATION_MARK = "(disambiguation)"

INTERNAL_LINK = r"\[\[([^\[\]|]*)(\|[^\[\]]*)?\]\]"
EXTERNAL_LINK = r"\[(https?://[^\s\[\]]+)(\s(?:[^\[\]]|\[[^\[\]]*\])*)?\]"
WORD = r"[\p{L}\p{N}]+"


def unique_pages(articles: DataFrame) -> DataFrame:
    """Articles with repeated rows kept once, and a disambiguation flag."""
    text = F.lower(F.col("text"))
    return articles.distinct().withColumn(
        "is_disambiguation", text.contains("{{disambiguation") | text.contains("may refer to:"))


def article_links(articles: DataFrame) -> DataFrame:
    """Internal and external links of each page in text order."""
    pages = articles.distinct()
    pattern = f"{INTERNAL_LINK}|{EXTERNAL_LINK}"
    links = pages.select("page_id", F.posexplode(F.regexp_extract_all("text", F.lit(pattern), 0))
                         .alias("pos", "m"))
    internal = F.col("m").startswith("[[")
    target = F.when(internal, F.trim(F.regexp_extract("m", INTERNAL_LINK, 1))).otherwise(
        F.regexp_extract("m", EXTERNAL_LINK, 1))
    return links.select("page_id", (F.col("pos") + 1).cast("int").alias("POSITION"),
                        F.when(internal, "INTERNAL").otherwise("EXTERNAL").alias("KIND"),
                        target.alias("TARGET"))


def article_infobox(articles: DataFrame) -> DataFrame:
    """Properties of the first television infobox of each page that has one."""
    pages = articles.distinct().where(F.col("text").rlike(r"(?i)\{\{\s*infobox television"))
    return pages.select("page_id", "title", infobox_udf("text").alias("PROPS"))


def article_plain_text(articles: DataFrame) -> DataFrame:
    """Article text without wiki markup: references, templates, links (their
    labels kept), emphasis, marks and tags."""
    t = F.col("text")
    t = F.regexp_replace(t, r"(?is)<ref[^>]*/>", "")
    t = F.regexp_replace(t, r"(?is)<ref[^>]*>.*?</ref>", "")
    t = drop_templates_udf(t)
    t = F.regexp_replace(t, r"\[\[(?i:category):[^\]]*\]\]", "")
    t = F.regexp_replace(t, r"\[\[[^\[\]|]*\|([^\[\]]*)\]\]", "$1")
    t = F.regexp_replace(t, r"\[\[([^\[\]]*)\]\]", "$1")
    t = F.regexp_replace(t, r"\[https?://[^\s\]]+\s([^\]]*)\]", "$1")
    t = F.regexp_replace(t, r"\[https?://[^\s\]]+\]", "")
    t = F.regexp_replace(t, r"'{2,}", "")
    t = F.regexp_replace(t, r"\[[0-9]+\]", "")
    t = F.regexp_replace(t, r"<[^>]+>", "")
    t = F.regexp_replace(t, r"[ \t]+", " ")
    t = F.regexp_replace(t, r"\n{3,}", "\n\n")
    return articles.distinct().select("page_id", "title", F.trim(t).alias("PLAIN_TEXT"))


# A quote only opens a value right behind an equals sign; a quoted value may hold ">".
ANCHOR = r"""(?i)<a\s(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+>"""
HREF_DOUBLE = r"""(?i)\shref\s*=\s*"([^"]*)\""""
HREF_SINGLE = r"""(?i)\shref\s*=\s*'([^']*)'"""
HREF_BARE = r"""(?i)\shref\s*=\s*([^\s>"'][^\s>]*)"""


def page_links(pages: DataFrame) -> DataFrame:
    """One row per anchor start tag with an href, in document order."""
    def href(tag):
        return (F.when(tag.rlike(HREF_DOUBLE), F.regexp_extract(tag, HREF_DOUBLE, 1))
                .when(tag.rlike(HREF_SINGLE), F.regexp_extract(tag, HREF_SINGLE, 1))
                .when(tag.rlike(HREF_BARE), F.regexp_extract(tag, HREF_BARE, 1)))
    tags = F.regexp_extract_all(F.col("html"), F.lit(ANCHOR), 0)
    hrefs = F.filter(F.transform(tags, href), lambda h: h.isNotNull())
    return pages.select("page_id", F.posexplode(hrefs).alias("pos", "HREF")).select(
        "page_id", (F.col("pos") + 1).cast("int").alias("POSITION"), "HREF")


def shared_words(keys: DataFrame, pages: DataFrame, n: int, common: int) -> DataFrame:
    """(MASTER_KEY, page_id, title, _shared): pages that share words with a key, the n best ones among them.

    Words in more than ``common`` titles never meet all their pages.  Of the pages
    that hold the same such words only the first n by title and id can be among a
    key's n best, unless they share a rarer word too, and those are found by it.
    """
    words = lambda c: F.array_distinct(F.regexp_extract_all(c, F.lit(WORD), 0))
    wanted = keys.select("MASTER_KEY", words("MASTER_KEY").alias("_k")).select("MASTER_KEY", "_k", F.explode("_k").alias("w"))
    listed = pages.select("page_id", "title", words("_lt").alias("_p")).select("page_id", "title", "_p", F.explode("_p").alias("w"))
    frequent = listed.groupBy("w").agg((F.count(F.lit(1)) > common).alias("_common"))
    marked = listed.join(frequent, "w")
    alike = marked.where("_common").groupBy("page_id", "title").agg(F.sort_array(F.collect_list("w")).alias("_p"))
    first = top_n_per_group(alike, ["_p"], [F.col("title").asc(), F.col("page_id").asc()], n, "_i").select(
        "page_id", "title", "_p", F.explode("_p").alias("w"))
    met = wanted.join(marked.where("NOT _common").select(first.columns).unionByName(first), "w")
    return met.groupBy("MASTER_KEY", "page_id", "title").agg(F.max(F.size(F.array_intersect("_k", "_p"))).alias("_shared"))


def resolve_articles(keys: DataFrame, articles: DataFrame, candidates: int = 5, common: int = 1000) -> DataFrame:
    """Page for each series key: EXACT, TV_SERIES, up to five CANDIDATEs, or MISS.

    ``common`` is the number of page titles beyond which a word counts as common; it changes no result.
    """
    pages = unique_pages(articles).where(~F.col("is_disambiguation")).select(
        "page_id", "title", F.lower(F.col("title")).alias("_lt"))
    first = [F.col("title").asc(), F.col("page_id").asc()]
    exact = top_n_per_group(
        keys.join(pages, keys.MASTER_KEY == pages._lt), ["MASTER_KEY"], first, 1, "RANK").select(
        "MASTER_KEY", F.lit("EXACT").alias("MATCH_TYPE"), "RANK", "page_id", "title")
    rest = keys.join(exact, "MASTER_KEY", "left_anti")
    tv = top_n_per_group(
        rest.join(pages, F.concat(rest.MASTER_KEY, F.lit(" (tv series)")) == pages._lt),
        ["MASTER_KEY"], first, 1, "RANK").select(
        "MASTER_KEY", F.lit("TV_SERIES").alias("MATCH_TYPE"), "RANK", "page_id", "title")
    rest = rest.join(tv, "MASTER_KEY", "left_anti")
    shared = shared_words(rest, pages, candidates, common)
    cand = top_n_per_group(shared, ["MASTER_KEY"], [F.col("_shared").desc(), *first], candidates,
                           "RANK").select("MASTER_KEY", F.lit("CANDIDATE").alias("MATCH_TYPE"),
                                          "RANK", "page_id", "title")
    miss = rest.join(cand, "MASTER_KEY", "left_anti").select(
        "MASTER_KEY", F.lit("MISS").alias("MATCH_TYPE"), F.lit(1).alias("RANK"),
        F.lit(None).cast("bigint").alias("page_id"), F.lit(None).cast("string").alias("title"))
    return (exact.unionByName(tv).unionByName(cand).unionByName(miss)
            .withColumn("RANK", F.col("RANK").cast("int")))


def expand_articles(resolved: DataFrame, links: DataFrame, articles: DataFrame, n: int = 10) -> DataFrame:
    """First n acceptable internal links of each exactly matched series page."""
    matched = resolved.where(F.col("MATCH_TYPE").isin("EXACT", "TV_SERIES")).select(
        "MASTER_KEY", F.col("page_id").alias("source"))
    internal = links.where(F.col("KIND") == "INTERNAL").select(
        F.col("page_id").alias("source"), "POSITION", "TARGET")
    first_seen = internal.groupBy("source", "TARGET").agg(F.min("POSITION").alias("_pos"))
    lt = F.lower(F.col("TARGET"))
    allowed = first_seen.where(~F.col("TARGET").isin(*FORMAT_TARGETS) & ~lt.contains(SCHEDULE_MARK)
                               & ~lt.contains(DISAMBIGUATION_MARK))
    pages = unique_pages(articles)
    by_title = (pages.groupBy(F.col("title").alias("TARGET"))
                .agg(F.min_by(F.struct("page_id", "is_disambiguation"), F.col("page_id")).alias("p"))
                .where(~F.col("p.is_disambiguation"))
                .select("TARGET", F.col("p.page_id").alias("page_id")))
    targets = allowed.join(broadcast_if_small(by_title), "TARGET")
    joined = matched.join(targets, "source")
    ranked = top_n_per_group(joined, ["MASTER_KEY"], [F.col("_pos").asc()], n, "POSITION")
    return ranked.select("MASTER_KEY", F.col("POSITION").cast("int"), "page_id",
                         F.col("TARGET").alias("title"))


def series_corpus(keys: DataFrame, resolved: DataFrame, expanded: DataFrame,
                  articles: DataFrame) -> DataFrame:
    """One document per series key: its pages' texts joined with ", "."""
    main = resolved.where(F.col("page_id").isNotNull()).select(
        "MASTER_KEY", "page_id",
        F.when(F.col("MATCH_TYPE") == "CANDIDATE", F.col("RANK")).otherwise(F.lit(0)).alias("_o1"),
        F.lit(0).alias("_o2"))
    linked = expanded.select("MASTER_KEY", "page_id", F.lit(0).alias("_o1"),
                             F.col("POSITION").alias("_o2"))
    used = (main.unionByName(linked).groupBy("MASTER_KEY", "page_id")
            .agg(F.min(F.struct("_o1", "_o2")).alias("_order")))
    texts = articles.select("page_id", "text").dropDuplicates(["page_id"])
    docs = (used.join(texts, "page_id").groupBy("MASTER_KEY")
            .agg(F.sort_array(F.collect_list(F.struct("_order", "text"))).alias("_parts")))
    docs = docs.select("MASTER_KEY", F.array_join(F.transform("_parts", lambda p: p["text"]), ", ")
                       .alias("DOC"), F.size("_parts").cast("int").alias("PAGES"))
    out = keys.join(docs, "MASTER_KEY", "left")
    doc = F.coalesce(F.col("DOC"), F.lit(""))
    return out.select("MASTER_KEY", doc.alias("DOC"),
                      F.coalesce(F.col("PAGES"), F.lit(0)).cast("int").alias("PAGES"),
                      (doc == "").alias("IS_EMPTY"))


# ---------------------------------------------------------------------------
# Runners.

def _keys(t: Tables) -> DataFrame:
    return series_keys(series_features(episode_features(t.catalogue)))


def resolve_from_tables(t: Tables) -> DataFrame:
    return resolve_articles(_keys(t), t.articles)


def corpus_from_tables(t: Tables, n: int = 0) -> DataFrame:
    """The series corpus, materialised once: it is small and every text job reads it."""
    from airtime.session import cut_lineage
    resolved = resolve_from_tables(t)
    expanded = expand_articles(resolved, article_links(t.articles), t.articles, n)
    return cut_lineage(series_corpus(_keys(t), resolved, expanded, t.articles))


def run_resolve_articles(spark: SparkSession, root: str) -> DataFrame:
    return resolve_from_tables(Tables(spark, root))


def run_expand_articles(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return expand_articles(resolve_from_tables(t), article_links(t.articles), t.articles)


def run_series_corpus(spark: SparkSession, root: str) -> DataFrame:
    return corpus_from_tables(Tables(spark, root))


def run_article_infobox(spark: SparkSession, root: str) -> DataFrame:
    return article_infobox(Tables(spark, root).articles)


def run_article_links(spark: SparkSession, root: str) -> DataFrame:
    return article_links(Tables(spark, root).articles)


def run_article_plain_text(spark: SparkSession, root: str) -> DataFrame:
    return article_plain_text(Tables(spark, root).articles)


def run_page_links(spark: SparkSession, root: str) -> DataFrame:
    return page_links(Tables(spark, root).pages)
