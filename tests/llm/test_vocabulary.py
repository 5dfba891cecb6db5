"""Divergence, spelling variants and toxicity against SQL, brute force and held-out labels."""
import random
from collections import Counter

from pyspark.sql import functions as F

from airtime.llm import divergence, spelling, toxicity
from tests.compare import assert_same_rows, duck


def test_divergence_equals_sql(spark, odd):
    assert_same_rows(divergence.run_source_divergence(spark, odd), duck(odd), divergence.SOURCE_DIVERGENCE_SQL)


def test_divergence_of_small_and_empty_languages(spark):
    rows = [("xx", "a", "One two"), ("xx", None, None), ("xx", "b", "one"), (None, "c", "one")] + [("yy", "a", "été 1 Été! one")] * 10 + [("yy", "b", "one")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").selectExpr("*", "1 AS n", "2 AS id", "3 AS uses")
    got = {(r.lang, r.source, r.part, r.item): r.value for r in divergence.source_divergence(docs).collect()}
    assert {k[1:]: v for k, v in got.items() if k[0] == "xx"} == {
        (a, "pair", b): 0 for a in ("a", "b", "") for b in ("a", "b", "") if a != b}
    assert not [k for k in got if k[0] == ""]  # a single source has no other
    # yy keeps one (11 uses), été and Été (10 each; É is not A-Z).
    shares = {s: [1 + 10 ** 9 * (n + 2) // (sum(uses) + 6) for n in uses] for s, uses in {"a": (10, 10, 10), "b": (1, 0, 0), "": (11, 10, 10)}.items()}
    f = lambda p, q: (p - q) ** 2 // (p + q)
    assert got[("yy", "a", "pair", "b")] == got[("yy", "b", "pair", "a")] == sum(map(f, shares["a"], shares["b"]))
    assert got[("yy", "b", "term", "one")] == f(shares["b"][0], shares[""][0]) and ("yy", "b", "term", "été") not in got
    assert got[("yy", "a", "term", "été")] == got[("yy", "a", "term", "Été")] == f(shares["a"][1], shares[""][1])
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_equal_all_pairs(spark):
    rng = random.Random(5)
    counts = {}
    for _ in range(40):
        word = "".join(rng.choice("aabé") for _ in range(rng.randrange(5, 9)))
        for _ in range(12):
            counts[word] = rng.choice([1, 4, 5, 5, 6, 25, 30, 150, 800])
            i = rng.randrange(len(word) or 1)
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("aabé") + word[i:], word[:i] + "b" + word[i + 1:]])
    counts |= {"x" * 3000: 5, "x" * 3001: 25, "x" * 3002: 125}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 9
    got = {r[0]: tuple(r[1:]) for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string").repartition(7)).collect()}
    words = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    partners = {w: sorted((v for v in words if near(v, w)), key=lambda v: (-words[v], v)) for w in words}
    form = {w: p[0] for w, p in partners.items() if p and words[p[0]] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n, len(partners[w]), words.get(form.get(w))) for w, n in words.items()}
    assert sum(form[w] in form for w in form) > 3  # some roots are more than one step away


def test_no_words_have_no_variants(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Ab1Été-Straßen!×× seven")], "doc_id bigint, text string")
    assert [tuple(r) for r in spelling.runs_of_letters(docs).collect()] == [(3, "straßen")]
    assert spelling.spelling_variants(spelling.runs_of_letters(docs)).count() == 0


# Insults made up for the test.
RUDE = ["grobnak", "zulpfer", "wimbtrog"]


def test_toxic_texts_are_found_among_unseen_ones(spark):
    rng = random.Random(9)

    def text(toxic):
        words = ["".join(rng.choice(["an", "er", "on", "th", "in"]) for _ in range(rng.randrange(1, 5))) for _ in range(rng.randrange(20, 90))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["", "x"]) + rng.choice(RUDE).upper())
        return rng.choice([" ", "\n"]).join(words)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(600)]
    learn = spark.createDataFrame(rows[:400] + [(-1, None, 0), (-2, "", 0)], "doc_id bigint, text string, toxic int")
    fitted = toxicity.fit_classifier(learn)
    docs = spark.createDataFrame([(i, t, "mine") for i, t, _ in rows[400:]] + [(-1, None, "mine"), (-2, "", "mine"), (-3, "an er " * 900_000, "mine")],
                                 "doc_id bigint, text string, `score` string").withColumn("predicted", F.lit("kept"))
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, fitted).collect()}
    assert len(got) == 203 and all(0 <= r.score <= 1 and r.predicted == "kept" for r in got.values())
    right = Counter((got[i].score >= toxicity.MIN_SCORE) == bool(toxic) for i, _, toxic in rows[400:])
    assert right[True] >= 196
    assert got[-1].score == got[-2].score < 0.5 and got[-3].score < 0.5
    assert toxicity.score_toxicity(docs.limit(0), fitted).count() == 0


def test_labels_that_no_text_explains_give_one_score(spark):
    same = spark.createDataFrame([("an er on", i % 2) for i in range(20)], "text string, toxic int")
    for learn, want in ((same, 0.5), (same.where("toxic = 0"), 1 / 12), (same.limit(0), 0.5)):
        fitted = toxicity.fit_classifier(learn)
        assert all(abs(r.score - want) < 1e-9 for r in toxicity.score_toxicity(same, fitted).collect())


def test_a_document_with_two_labels_is_learned_once(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (3, 0), (None, 1)], "doc_id bigint, toxic int")
    assert sorted(map(tuple, toxicity.labelled_texts(docs, labels).collect()), key=str) == [("a", 1), (None, 0)]
