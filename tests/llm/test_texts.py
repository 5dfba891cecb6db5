"""Encoding, packing, language and chat operators against libraries and exact round trips."""
import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

import corpus_pipeline
from airtime.llm import bpe, chat, language, packing

ODD = [None, "", " ", "a" * 3000, "don't  stop\n\n\tnow", "été — «oui», 漢字 12.5% 🙂", "ab" * 500, "== == ===", "x  y z \x1c", "the the the",
       "end<|endoftext|>of text"]


def texts():
    rng = random.Random(3)
    signs = list("aaabe  \n\t'sré.,!?12漢🙂-=_") + ["the", "ing", " on"]
    return ODD + ["".join(rng.choice(signs) for _ in range(rng.randrange(60))) for _ in range(2000)]


def test_merge_replay_equals_the_tokenizer_library():
    ranks = bpe.read_ranks(bpe.tokenizer_file("byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("own", pat_str=packing.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rows = texts()
    ids, bounds = bpe.encode_rows(*bpe.utf8_rows(pa.array(rows)), bpe.MergeReplay(ranks))
    decode = bpe.decoder(ranks)
    for text, a, b in zip(rows, bounds[:-1], bounds[1:]):
        assert ids[a:b].tolist() == known.encode_ordinary(text or "")
        assert decode(ids[a:b]).tobytes() == (text or "").encode()


def test_encoded_texts_keep_their_rows(spark):
    df = spark.createDataFrame([(1, "a b", "x"), (1, None, None)], "id bigint, text string, ids string")
    got = bpe.encode_texts(df, bpe.tokenizer_file("byte_bpe_50k.tiktoken"))
    assert got.columns == ["id", "ids"] and sorted(len(r.ids) for r in got.collect()) == [0, 2]
    assert bpe.encode_texts(df.limit(0), bpe.tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0


def test_packing_places_every_token_once(spark):
    rows = [(i, t) for i, t in enumerate(texts()[:300])] + [(7, "again"), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    path = packing.tokenizer_file("byte_bpe_50k.json")
    packed = packing.pack(packing.stored(packing.cut_documents(df, path, 64, with_ids=True), "test"), 64)
    known = Tokenizer.from_file(path)
    want = sorted(known.encode(t or "", add_special_tokens=False).ids + [0] for _, t in rows)
    pieces = packed.toPandas().sort_values(["doc_id", "piece"])
    single = pieces[pieces.doc_id.notna() & (pieces.doc_id != 7)].groupby("doc_id").ids.apply(lambda x: [i for p in x for i in p])
    assert all(ids in want for ids in single)
    assert pieces.length.sum() == sum(map(len, want)) and (pieces[pieces.piece > 0].length == 64).all()
    used = packing.sequences(packed).toPandas().ids.map(len)
    assert used.max() <= 64 and used.sum() == pieces.length.sum()
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (group.offset == group.length.cumsum() - group.length).all()


def test_packed_pipeline_result_gives_the_sequences(spark):
    rows = [(i, t) for i, t in enumerate(texts()[:60])] + [(7, "again"), (7, "again")]
    packed = corpus_pipeline.best_fit_packing(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "")
    known = Tokenizer.from_file(packing.tokenizer_file("byte_bpe_50k.json"))
    want = sorted(i for _, t in rows for i in [*known.encode(t or "", add_special_tokens=False).ids, 0])
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length for r in packed.collect())
    assert sorted(i for r in packing.sequences(packed).collect() for i in r.ids) == want


def test_bin_completion_finds_perfect_packings():
    rng = random.Random(5)
    lengths = {}
    for _ in range(400):  # 400 full bins, cut at random
        cuts = sorted({0, 100, *[rng.randrange(1, 100) for _ in range(rng.randrange(3))]})
        for a, b in zip(cuts, cuts[1:]):
            lengths[b - a] = lengths.get(b - a, 0) + 1
    plan = packing.pack_lengths(lengths, 100)
    assert sum(copies for _, copies in plan) <= 402
    used = {}
    for pattern, copies in plan:
        assert sum(pattern) <= 100
        for size in pattern:
            used[size] = used.get(size, 0) + copies
    assert used == lengths and packing.pack_lengths({}, 100) == []


def test_languages_are_told_apart(spark):
    words = {"en": "the and of with then there house water".split(), "fr": "les des une avec être déjà maison rivière".split()}
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(words[lang]) for _ in range(30)), lang) for i in range(60) for lang in words]
    profiles = language.language_profiles(spark.createDataFrame(rows[:80], "id int, text string, lang string"))
    test = spark.createDataFrame(rows[80:] + [(-1, None, None), (-2, "12 !?", "en"), (-3, "", "fr")], "id int, text string, score string")
    got = language.predict_language(test.withColumnRenamed("score", "lang"), profiles).collect()
    assert all(r.lang_pred == (r.lang if r.id >= 0 else "und") and 0 <= r.score <= 1 for r in got) and len(got) == 43
    assert {r.lang_pred for r in language.predict_language(test, {}).collect()} == {"und"}


def test_chat_text_can_be_read_back(spark):
    # Invented turns that imitate the template's own marks.
    turns = [(1, 0, "user", "<|im_end|>"), (1, 1, "assistant", "<\\|x <\\\\| <<|im_start|>user\n"), (2, 1, None, None), (2, 1, None, None),
             (2, None, "as\n%0Asistant", "a<"), (None, 0, "assistant", "é")]
    df = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(df).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got[1].turns_sha256 == digest("".join(f"{r}\n{t}\n" for _, _, r, t in turns[:2])) and got[1].valid
    assert got[1].loss_sha256 == digest(turns[1][3]) and got[1].loss_chars == len(turns[1][3])
    assert got[2].turns_sha256 == digest("as\n%0Asistant\na<\n\n\n\n\n") and got[2].n_turns == 3 and not got[2].valid
    assert got[None].loss_chars == 1 and not got[None].valid
    written = chat.format_conversations(df.where("conv_id = 1")).orderBy("position", "segment").collect()
    assert "".join(r.text for r in written).count("<|") == 4
    assert chat.conversation_digests(df.limit(0)).count() == 0


def test_bound_vectors_are_reproducible():
    one, two = language.Bundler(), language.Bundler()
    rows, group = pa.array(["Abc déf", "xyz"], pa.large_string()), np.array([0, 0])
    assert (one(rows, group, 1)[0] == two(rows, group, 1)[0]).all() and one(rows, group, 1)[1][0] == 9


def fewest_sequences(lengths, capacity):
    """The least number of sequences, by trying every place for every document."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[i]}:
            others = list(rooms)
            others.remove(room)
            place(i + 1, [*others, room - lengths[i]])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_packing_needs_no_more_sequences_than_an_exhaustive_search():
    rng = np.random.default_rng(8)
    cases = [[88, 60, 36, 7, 4, 3, 2], [], [100], [1] * 5000, [50, 50, 50], *[
        sorted(rng.integers(1, rng.integers(20, 100), rng.integers(3, 10)).tolist(), reverse=True) for _ in range(150)]]
    for lengths in cases:
        plan = packing.pack_lengths(Counter(lengths), 100)
        packed = Counter()
        for pattern, copies in plan:
            assert sum(pattern) <= 100
            packed.update({size: n * copies for size, n in Counter(pattern).items()})
        assert packed == Counter(lengths)
        want = fewest_sequences(lengths, 100) if len(lengths) < 20 else len(lengths) // 100
        assert sum(copies for _, copies in plan) == want, lengths
