import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airtime.plans import articles as ar
from airtime.plans import enrichment as en
from airtime.plans import text as tx
from tests.compare import assert_same_rows, duck

# Made-up article markup for the tests.
PAGES = [
    (1, "Blue Harbour", "{{Infobox television\n| name = Blue Harbour\n| genre = [[Drama|Sea drama]]\n"
     "| network = [[North TV]]\n| empty = \n| note = {{Start date|2010}}\n| genre = [[Mystery]]\n}}\n"
     "'''Blue Harbour''' is a series.<ref>[http://example.org/a Source]</ref> See [[North TV]], [[HDTV]], "
     "[[Lost Page]], [[Red Fields (disambiguation)]] and [[Green Valley]] again [[North TV]].[1]\n"
     "[[Category:Dramas]]"),
    (2, "North TV", "North TV is a network. [https://north.example]"),
    (3, "Green Valley", "{{disambiguation}} Green Valley may refer to: places."),
    (4, "Red Fields (TV series)", "Red Fields is a show."),
    (5, "Harbour Lights", "Harbour Lights text."),
    (6, "Blue Moon", "Blue Moon text."),
    (1, "Blue Harbour", None),
]


@pytest.fixture()
def pages(spark):
    rows = [p for p in PAGES if p[2] is not None]
    rows.append(PAGES[0])  # a repeated row
    return spark.createDataFrame(rows, "page_id bigint, title string, text string")


def test_article_links(spark, pages):
    rows = [(r.POSITION, r.KIND, r.TARGET) for r in
            ar.article_links(pages).where("page_id = 1").orderBy("POSITION").collect()]
    assert rows[:3] == [(1, "INTERNAL", "Drama"), (2, "INTERNAL", "North TV"), (3, "INTERNAL", "Mystery")]
    assert (4, "EXTERNAL", "http://example.org/a") in rows
    assert rows[-1] == (len(rows), "INTERNAL", "Category:Dramas")
    assert ar.article_links(pages).where("page_id = 2").collect()[0].TARGET == "https://north.example"


def test_article_infobox(spark, pages):
    rows = ar.article_infobox(pages).collect()
    assert len(rows) == 1
    props = rows[0].PROPS
    assert props["genre"] == "Mystery" and props["network"] == "North TV"
    assert "empty" not in props and props["name"] == "Blue Harbour"


def test_resolve_expand_and_corpus(spark, pages):
    keys = spark.createDataFrame([("blue harbour",), ("red fields",), ("harbour",), ("nothing here",),
                                  ("green valley",)], "MASTER_KEY string")
    resolved = ar.resolve_articles(keys, pages)
    got = {(r.MASTER_KEY, r.RANK): (r.MATCH_TYPE, r.page_id) for r in resolved.collect()}
    assert got[("blue harbour", 1)] == ("EXACT", 1)
    assert got[("red fields", 1)] == ("TV_SERIES", 4)
    assert got[("harbour", 1)] == ("CANDIDATE", 1) and got[("harbour", 2)] == ("CANDIDATE", 5)
    assert got[("nothing here", 1)] == ("MISS", None)
    assert got[("green valley", 1)] == ("MISS", None)
    expanded = ar.expand_articles(resolved, ar.article_links(pages), pages, n=10)
    assert [(r.POSITION, r.title) for r in expanded.orderBy("POSITION").collect()] == [(1, "North TV")]
    corpus = {r.MASTER_KEY: r for r in ar.series_corpus(keys, resolved, expanded, pages).collect()}
    assert corpus["blue harbour"].PAGES == 2 and corpus["blue harbour"].DOC.endswith(", North TV is a network. [https://north.example]")
    assert corpus["nothing here"].IS_EMPTY and corpus["nothing here"].DOC == ""
    assert corpus["harbour"].PAGES == 2


def test_page_links(spark):
    # Made-up HTML.
    html = ('<html><A class="x" HREF="/one">1</A><a href=\'/two\'>2</a><a name="n">no</a>'
            '<a id=z href=/three>3</a><abbr href="/not">x</abbr><a data-href="/no" href="">e</a></html>')
    df = spark.createDataFrame([(7, "http://site", html)], "page_id bigint, url string, html string")
    assert [(r.POSITION, r.HREF) for r in ar.page_links(df).orderBy("POSITION").collect()] == [
        (1, "/one"), (2, "/two"), (3, "/three"), (4, "")]


def test_clean_and_tokenize(spark):
    df = spark.createDataFrame([("k", "It's [1] 4K-TV\nNow"), ("e", "")], "MASTER_KEY string, DOC string")
    clean = {r.MASTER_KEY: r.CLEAN for r in tx.clean_text(df).collect()}
    assert clean == {"k": "its  now", "e": ""}
    docs = spark.createDataFrame([("a", "The series shows fantastic river river boats, ok! überlange wörter")],
                                 "MASTER_KEY string, CLEAN string")
    toks = tx.tokenize_terms(docs).first().TOKENS
    assert toks == ["fantastic", "river", "river", "boats", "überlange", "wörter"]


def _tokens(spark):
    rows = [("a", ["river", "boat", "river", "stone"]), ("b", ["river", "cloud"]), ("c", []),
            ("d", ["stone", "stone", "cloud", "river"])]
    return spark.createDataFrame(rows, "MASTER_KEY string, TOKENS array<string>")


def test_vocabularies_and_counts(spark):
    tokens = _tokens(spark)
    vocab = tx.frequency_vocabulary(tokens, drop_top=1)
    assert [(r.TERM_ID, r.TERM, r.COUNT) for r in vocab.orderBy("TERM_ID").collect()] == [
        (0, "stone", 3), (1, "cloud", 2), (2, "boat", 1)]
    pruned = {r.TERM: r.DF for r in tx.prune_vocabulary(tokens, min_df=2, max_df=0.5).collect()}
    assert pruned == {"stone": 2, "cloud": 2}
    counts = tx.doc_term_counts(tokens, vocab)
    got = {(r.MASTER_KEY, r.TERM): r.COUNT for r in counts.collect()}
    assert got == {("a", "boat"): 1, ("a", "stone"): 1, ("b", "cloud"): 1, ("d", "stone"): 2, ("d", "cloud"): 1}
    w = tx.tfidf(counts).collect()
    norms = Counter()
    for r in w:
        norms[r.MASTER_KEY] += r.WEIGHT ** 2
    assert all(abs(v - 1) < 1e-9 for v in norms.values())
    d = {(r.MASTER_KEY, r.TERM_ID): r.WEIGHT for r in w}
    raw_stone, raw_cloud = 2 * math.log2(3 / 2), 1 * math.log2(3 / 2)
    assert d[("d", 0)] == pytest.approx(raw_stone / math.hypot(raw_stone, raw_cloud))


def test_top_terms_and_stopwords(spark):
    counts = spark.createDataFrame(
        [(f"d{i}", 0, "common", 5) for i in range(8)] + [("d0", 1, "rare", 9), ("d1", 2, "season", 1)],
        "MASTER_KEY string, TERM_ID int, TERM string, COUNT bigint")
    top = tx.top_terms(counts, n=1)
    assert {r.MASTER_KEY: r.TERM for r in top.collect()}["d0"] == "rare"
    out = tx.corpus_stopwords(tx.top_terms(counts, n=30), counts, threshold=6)
    stops = {r.TERM: r.COUNT for r in out.where("KIND = 'STOP'").collect()}
    assert stops == {"common": 8, "season": 1, "episode": 0, "series": 0, "network": 0}
    kept = {(r.MASTER_KEY, r.TERM) for r in out.where("KIND = 'COUNT'").collect()}
    assert kept == {("d0", "rare")}


def test_mask_terms_rate_and_determinism(spark):
    cells = spark.range(20000).select(F.concat(F.lit("k"), (F.col("id") % 97).cast("string")).alias("MASTER_KEY"),
                                      F.col("id").cast("int").alias("TERM_ID"), F.lit(3).cast("bigint").alias("COUNT"))
    a = tx.mask_terms(cells, 0.3, seed=1)
    share = a.where("MASKED_COUNT = 0").count() / 20000
    assert abs(share - 0.3) <= 0.02
    b = tx.mask_terms(cells.repartition(7), 0.3, seed=1)
    c = tx.mask_terms(cells, 0.3, seed=2)
    key = lambda df: {(r.MASTER_KEY, r.TERM_ID) for r in df.where("MASKED_COUNT = 0").collect()}
    assert key(a) == key(b) and key(a) != key(c)


def test_normalize_and_word_class(spark):
    tokens = spark.createDataFrame([("a", ["boxes", "running", "stories", "went", "class"])], "MASTER_KEY string, TOKENS array<string>")
    lemmas = spark.createDataFrame([("running", "run"), ("went", "goings")], "TERM string, LEMMA string")
    assert tx.normalize_terms(tokens, lemmas).first().TOKENS == ["box", "run", "story", "going", "class"]
    lex = spark.createDataFrame([("boxes", "NOUN"), ("stories", "ADJ")], "TERM string, TAG string")
    assert tx.filter_word_class(tokens, lex, ("NOUN",)).first().TOKENS == ["boxes"]
    assert tx.filter_word_class(tokens, lex, ("NOUN", "ADJ")).first().TOKENS == ["boxes", "stories"]


def test_enrich_series_matches_reference(spark, odd):
    got = en.run_enrich_series(spark, odd)
    assert_same_rows(got.drop("imdb_cast_details"), duck(odd), en.ENRICH_SERIES_SQL)
    for r in got.where("imdb_cast_details IS NOT NULL").collect():
        casts = json.loads(r.imdb_cast_details)["casts"]
        keys = [tuple(c["cast"].get(k) or "" for k in ("category", "PrimaryName", "knownForTitles", "characters"))
                for c in casts]
        assert keys == sorted(keys) and len(keys) == len(set(keys))
        assert all('"' not in (c["cast"]["characters"] or "") for c in casts)


def test_series_credits_matches_reference(spark, odd):
    assert_same_rows(en.run_series_credits(spark, odd), duck(odd), en.SERIES_CREDITS_SQL)


def test_preference_features_keeps_rows(spark, sf001):
    from airtime.plans.preference import run_preference_score
    out = en.run_preference_features(spark, sf001)
    assert out.count() == run_preference_score(spark, sf001).count()


def test_templates_are_removed_at_any_depth(spark):
    deep = "{{a|" * 30 + "x" + "}}" * 30
    texts = [f"'''Start''' {deep}end", "one {{open [[Page|label]]", "two }} left", "{{a {b} c}}kept<ref name=x>r</ref>", None, ""]
    rows = spark.createDataFrame([(i, "t", t) for i, t in enumerate(texts)], "page_id bigint, title string, text string")
    got = {r.page_id: r.PLAIN_TEXT for r in ar.article_plain_text(rows).collect()}
    assert got == {0: "Start end", 1: "one {{open label", 2: "two }} left", 3: "kept", 4: None, 5: ""}


def test_common_words_give_the_same_candidates(spark):
    rng = random.Random(5)
    word = lambda: f"w{min(int(rng.expovariate(0.4)), 12)}"
    titles = [" ".join(word() for _ in range(rng.randrange(1, 6))) + f" p{i % 90}" for i in range(150)]
    pages = spark.createDataFrame([(i, t, "made up for the test") for i, t in enumerate(titles)], "page_id bigint, title string, text string")
    keys = sorted({" ".join(word() for _ in range(4)) for _ in range(30)} | {"absent"})
    want = set()
    for key in keys:
        shared = sorted((-len(set(key.split()) & set(t.split())), t, i) for i, t in enumerate(titles))
        best = [x for x in shared[:5] if x[0]]
        want |= {(key, "CANDIDATE", rank + 1, x[2]) for rank, x in enumerate(best)} or {(key, "MISS", 1, None)}
    for common in (0, 3, 40, 1000):
        got = ar.resolve_articles(spark.createDataFrame([(k,) for k in keys], "MASTER_KEY string"), pages, common=common)
        assert {(r.MASTER_KEY, r.MATCH_TYPE, r.RANK, r.page_id) for r in got.collect()} == want


def test_verb_forms_fold_to_their_base(spark):
    words = "make making makes stop stopped carry carried carries took news new string evening solve solves solved walks walk thing".split()
    tokens = spark.createDataFrame([("a", words), ("b", [])], "MASTER_KEY string, TOKENS array<string>")
    lemmas = {r.TERM: r.LEMMA for r in tx.verb_lemmas(tokens).collect()}
    assert lemmas == {"making": "make", "makes": "make", "stopped": "stop", "carried": "carry", "carries": "carry", "took": "take",
                      "solves": "solve", "solved": "solve"}
    got = {r.MASTER_KEY: r.TOKENS for r in tx.normalize_terms(tokens, tx.verb_lemmas(tokens)).collect()}
    assert got["b"] == [] and got["a"][:5] == ["make", "make", "make", "stop", "stop"] and len(got["a"]) == len(words)
