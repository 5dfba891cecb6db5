"""Filters, joins, archives and shards of documents against brute force."""
import base64
import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np

import corpus_pipeline
from airtime.llm import archive, near_duplicates, neighbours, quality, repeats, sharding
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def prose(rng, words):
    return " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 7))) for _ in range(words))


def test_quality_counts_and_host_verdicts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, 80), "good") for i in range(40)] + [(100 + i, "too short", "bad") for i in range(40)]
    rows += [(200, prose(rng, 80), "bad"), (201, None, None), (202, "a b c a b c\n\na b\n#|$\na b \na b", ""), (202, "", "good"), (203, "\x0b \n", "x")]
    got = quality.document_verdicts(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    want = Counter()
    for i, text, _ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        want[(i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))] += 1
    assert want == Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == set(range(40))  # 200 is fine itself, but its host is not
    assert quality.document_verdicts(documents(spark, rows).limit(0)).count() == 0


def test_symbols_repeated_lines_and_word_lengths_are_judged(spark):
    rng = random.Random(7)
    line = prose(rng, 12)
    rows = [(i, prose(rng, 80), "good") for i in range(40)]
    rows += [(50, prose(rng, 80) + " #" * 12, "good"), (51, "\n".join([prose(rng, 60), prose(rng, 60), line, line, line]), "good"),
             (52, " ".join(rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("abcdefghijk") for _ in range(80)), "good")]
    rows += [(100 + i, prose(rng, 80) + " $%" * 10, "bad") for i in range(40)] + [(200, prose(rng, 80), "bad")]
    got = quality.document_verdicts(documents(spark, rows)).collect()
    assert {r.doc_id for r in got if r.kept} == set(range(40)) and not any(r.base_failed for r in got)
    assert {r.source for r in got if r.host_failed} == {"bad"}


def test_hosts_that_differ_by_chance_are_not_rejected(spark):
    rng = random.Random(11)
    rows = [(i // 3, rng.random() < 0.3) for i in range(6000)]
    even = quality.host_verdicts(spark.createDataFrame(rows, "host int, bad boolean"), ["bad"], "host").collect()
    assert len(even) == 2000 and not any(r.host_failed for r in even)
    rows += [(5000 + i // 30, rng.random() < 0.95) for i in range(3000)]
    mixed = quality.host_verdicts(spark.createDataFrame(rows, "host int, bad boolean"), ["bad"], "host").collect()
    assert all(r.host_failed for r in mixed if r.host >= 5000) and len(mixed) == 2100
    assert quality.host_verdicts(spark.createDataFrame([], "host int, bad boolean"), ["bad"], "host").count() == 0


def test_pipeline_stages_keep_columns_of_any_name(spark):
    rng = random.Random(12)
    names = ["n_words", "kept", "score", "n_bytes", "_row", "lang_pred", "_whole", "_id", "a.b"]
    rows = [(i, prose(rng, 90), "en", "s", 0, *[f"{n}{i}" for n in names]) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, " + ", ".join(f"`{n}` string" for n in names))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, "")
        assert got.columns == docs.columns, name
        found = {r[0]: r[5:] for r in got.collect()}
        assert found == {i: tuple(f"{n}{i}" for n in names) for i in range(12)}, name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() == 12


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        base = prose(rng, 60).split()
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(60)] = "new"
            texts.append(" ".join(copy))
    crowd = prose(rng, 200).split()
    for i in range(600):  # more near copies than a node takes
        texts.append(" ".join(crowd[:i % 190] + [f"w{i}"] + crowd[i % 190 + 1:]))
    texts += [None, "", "One two", "one TWO", "one  two\n", "É a b c", "é a b c", texts[0].upper(), texts[0]]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    sets = {}
    for i, t, _ in rows:
        w = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(w[j:j + 4]) for j in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} if w else set()
    top = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and top[a] != top[b]:
            low, high = sorted((top[a], top[b]))
            top = {k: low if v == high else v for k, v in top.items()}
    got = near_duplicates.near_duplicates(documents(spark, rows), words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), top[i], top[i] == i) for i in sets}
    assert near_duplicates.near_duplicates(documents(spark, rows).limit(0)).count() == 0


def test_pairs_with_unlucky_signatures_are_still_confirmed():
    signatures = np.zeros((2, near_duplicates.HASHES), np.uint32)
    signatures[1, 36:] = 1  # 36 of 64 places agree: rare, but possible at a similarity of 0.8
    left, right = near_duplicates.likely_pairs(np.zeros(2), np.arange(2), signatures, 0.8 - near_duplicates.DOUBT)
    assert (left.tolist(), right.tolist()) == ([0], [1])


def test_copies_unlike_each_other_stay_with_their_original(spark):
    rng = random.Random(6)
    original = [f"{word}{i}" for i, word in enumerate(prose(rng, 200).split())]
    texts = [original]
    for i in range(1000):  # 0.85 like the original, 0.72 like most other copies
        copy = list(original)
        for part in range(4):
            copy[50 * part + rng.randrange(4, 46)] = f"new{i}"
        texts.append(copy)
    rng.shuffle(texts)
    got = near_duplicates.near_duplicates(documents(spark, [(i, " ".join(t), None) for i, t in enumerate(texts)]), words=4).collect()
    assert len(got) == 1001 and {r.component_id for r in got} == {0}


def test_repeats_equal_counted_windows(spark, monkeypatch):
    rng = random.Random(3)
    base = prose(rng, 200)
    rows = [(1, "ab" * 300), (2, base), (3, base[:450] + "XX" + base[450:]), (4, None), (5, "zz" + base[100:300] + "q"), (6, base[101:300]),
            (6, "é" * 250), (7, "q" * 199), (8, "w" * 200), (9, "w" * 201), (None, base), (None, base), (12, "n" * 150 + base[500:701])]
    seen = Counter(b[i:i + 200] for _, t in rows for b in [(t or "").encode()] for i in range(len(b) - 199))
    want = []
    for i, text in rows:
        letters, gone = (text or "").encode(), set()
        for j in range(len(letters) - 199):
            if seen[letters[j:j + 200]] > 1:
                gone.update(range(j, j + 200))
        want.append((i, len(letters), len(gone), sum(j - 1 not in gone for j in gone),
                     hashlib.sha256(bytes(b for j, b in enumerate(letters) if j not in gone)).hexdigest()))
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    for crowd in (20_000, 1):  # merged transforms, then single windows
        monkeypatch.setattr(repeats, "CROWD", crowd)
        got = repeats.remove_repeats(df).collect()
        assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == Counter(want)
    assert repeats.remove_repeats(df.limit(0)).count() == 0


def test_archive_gives_back_exact_records(spark, tmp_dir):
    rows = [(5, "http://a/", "<p>é</p>"), (3, "http://b/\r\nX: y", "<p>é</p>"), (3, None, "<p>é</p>"), (4, "u", None), (9, "u", ""), (None, "n", "z")]
    archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string"), f"{tmp_dir}/a", min_revisit_bytes=1)
    got = archive.read_archive(spark, f"{tmp_dir}/a").collect()
    digest = base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in got if r.payload_digest == digest) == sorted(
        [(3, "response", None), (3, "revisit", 3), (5, "revisit", 3)], key=str)
    assert {(r.page_id, r.record_type) for r in got if not r.payload_bytes} == {(4, "response"), (9, "response")}
    for r in got:
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(block) - 4 and r.stated_digest == r.payload_digest
        assert block.endswith((bytes(r.payload) if r.record_type == "response" else b"") + b"\r\n\r\n")


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, rng.randrange(1, 60)), None) for i in range(1500)]
    rows += [(2000 + i, rows[i % 50][1], None) for i in range(300)] + [(None, None, None), (1, "", None), (1, "", None)]
    got = sharding.shard_documents(documents(spark, rows), 6).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == len(rows) and len(sizes) == 6 and sizes.max() < 1.05 * sizes.min()
    assert (got.groupby(["size", "text_crc32"]).shard.nunique() == 1).all()
    assert all(sorted(g.slot) == list(range(len(g))) for _, g in got.groupby("shard"))
    same = sharding.shard_documents(documents(spark, [(i, "one text", None) for i in range(4000)]), 2).toPandas()
    assert same.groupby("shard").size().min() > 1900
    assert sharding.shard_documents(documents(spark, rows).limit(0), 8).count() == 0


def test_neighbours_are_found(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 24)).astype(np.float32)
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1100, [0.0] * 24), (1200, [float("nan")] * 24), (1300, [1.0]), (None, [1.0] * 24), (1400, [None] * 24)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>"), F.col("id") % 100 == 0).toPandas()
    hits = 0
    for query in range(0, 900, 100):
        score = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(1))
        want = [i for i in np.lexsort((np.arange(900), score)) if i != query][:10]
        found = got[got.query_id == query].sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 11)) and np.allclose(found.score, score[found.vec_id], rtol=1e-12)
        hits += len({*want} & {*found.vec_id})
    assert hits >= 81 and set(got.query_id) == set(range(0, 900, 100))
    # One visited list may hold fewer rows than a full result.
    one = neighbours.nearest_neighbours(spark.createDataFrame(rows[160:400], "vec_id bigint, embedding array<float>"),
                                        F.col("id") % 10 == 0, lists=80, probes=1).groupBy("query_id").count().collect()
    assert len(one) == 24 and {r["count"] for r in one} == {10}
    few = spark.createDataFrame(rows[:3], "vec_id bigint, embedding array<float>")
    assert neighbours.nearest_neighbours(few, F.col("id") == 0).count() == 2
    assert neighbours.nearest_neighbours(few.limit(0), F.col("id") == 0).count() == 0
