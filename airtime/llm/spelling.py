"""Groups of words that are spelling variants of each other.

Words are near if one inserted, deleted or replaced character turns one into
the other.  All words form a trie, and all reversed words another; each node
stands for one beginning or one ending.  A word that skips its i-th character
is then a pair of numbers: the node before it and the node behind it.  Two
words with the same pair differ in that character alone, and a word whose own
halves meet in the pair is the other one without it.  The pairs find exactly
the near words, without comparing strings.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.llm.stored import stored
from airtime.llm.words import lower_ascii, matches
from airtime.session import checkpoint_root

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A word is a variant of a near word that occurs this many times as often.
MIN_RATIO = 5
#: Node numbers of one partition of a sorted dictionary.
PARTITION_NODES = 1 << 40


def common(a: str, b: str) -> int:
    """Length of the common beginning."""
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


class SortedTrie:
    """Numbers the nodes of a trie whose words come in order.

    Calling it with a word returns the numbers of the nodes for its 0, 1, 2, ... first
    characters.  ``known`` has those of the first word that others have numbered already.
    """

    def __init__(self, number: int = 0, known: list[int] | None = None):
        self.number, self.known, self.before, self.path = number, known or [], None, []

    def __call__(self, word: str) -> list[int]:
        if self.before is None:  # uses up the same numbers whatever is known
            self.path = self.known + list(range(self.number + len(self.known), self.number + len(word) + 1))
            self.number += len(word) + 1
        else:
            shared = common(self.before, word)
            self.path = self.path[:shared + 1] + list(range(self.number, self.number + len(word) - shared))
            self.number += len(word) - shared
        self.before = word
        return self.path


def number_nodes(words: DataFrame, column: str, nodes: str) -> DataFrame:
    """The words of ``column``, which are distinct and not null, with their trie paths.

    The words are sorted over the cluster and every partition numbers its own nodes.
    Only nodes on the way to its first word can belong to earlier partitions too,
    so these are passed on by way of one row per partition.
    """
    checkpoint_root(words.sparkSession)
    in_order = words.select(column).orderBy(column).withColumn("_part", F.spark_partition_id()).checkpoint()

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, first, part = SortedTrie(), None, None
        for batch in batches:
            for word in batch.column(0).to_pylist():
                trie(word)
                first = word if first is None else first
            part = batch.column(1)[0].as_py() if len(batch) else part
        if first is not None:
            yield pa.RecordBatch.from_pylist([{"part": part, "first": first, "last": trie.before, "path": trie.path}])

    known, path, before = {}, [], ""
    for row in sorted(in_order.mapInArrow(ends, "part bigint, first string, last string, path array<bigint>").collect()):
        known[row.part] = path[:common(before, row.first) + 1]
        kept = min(len(known[row.part]), common(row.first, row.last) + 1)
        path = known[row.part][:kept] + [row.part * PARTITION_NODES + node for node in row.path[kept:]]
        before = row.last

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        for batch in batches:
            if len(batch):
                part = batch.column(1)[0].as_py()
                trie = trie or SortedTrie(part * PARTITION_NODES, known[part])
                paths = pa.array([trie(word) for word in batch.column(0).to_pylist()], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([batch.column(0), paths], [column, nodes])

    return in_order.mapInArrow(number, f"{column} string, {nodes} array<bigint>")


def near_words(words: DataFrame) -> DataFrame:
    """id, n_near, best_n and best_id: how many near words each word (id, n, word, ahead, behind) has, and its most frequent.

    ``ahead`` and ``behind`` are the trie paths of the word and of its reverse.  Ties go
    to the smaller id.  Words without a near word are left out.  Words that skip the
    same place with the same pair differ in one letter only, so a pair has at most
    as many words as the alphabet has letters.
    """
    size = F.length("word")
    halves = lambda i, skipped: F.struct(
        F.get("ahead", i).alias("before"), F.get("behind", size - i - skipped).alias("after"),
        F.lit(bool(skipped)).alias("skips"),
        # A run of one letter gives the same shorter word wherever it skips: only its first place counts.
        (F.lit(bool(skipped)) & ((i == 0) | (F.substr("word", i, F.lit(1)) != F.substr("word", i + 1, F.lit(1))))).alias("shortens"))
    places = words.select("id", "n", F.inline(F.concat(
        F.transform(F.sequence(F.lit(0), size - 1), lambda i: halves(i, 1)),
        F.transform(F.sequence(F.lit(0), size), lambda i: halves(i, 0)))))
    met = places.groupBy("before", "after").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "id")).alias("best"), F.count_if("skips").alias("skipping"),
        F.count_if("shortens").alias("shortened"), F.collect_list(F.struct("id", "skips", "shortens")).alias("members")).where(
        (F.col("skipping") > 1) | (F.size("members") > F.col("skipping")) & (F.col("skipping") > 0))
    whole = F.size("members") - F.col("skipping")  # 1 if there is a word made of just this pair
    seen = met.select("best", "skipping", "shortened", whole.alias("whole"), F.inline("members"))
    near = F.when(F.col("skips"), F.col("skipping") - 1 + F.when(F.col("shortens"), F.col("whole")).otherwise(0)).otherwise(F.col("shortened"))
    # A word that is itself the most frequent of a pair has no variant to follow there.
    best = F.when(F.col("best.id") != F.col("id"), F.col("best"))
    found = seen.groupBy("id").agg(F.sum(near).alias("n_near"), F.min(best).alias("best"))
    return found.where("n_near > 0").select("id", "n_near", (-F.col("best.n")).alias("best_n"), F.col("best.id").alias("best_id"))


def follow(forms: DataFrame) -> DataFrame:
    """``forms`` (id, form) with the last id that is reached from each, as root.

    Every round doubles the steps taken.  Forms must not run in circles.
    """
    roots = stored(forms.select("id", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        if roots.join(ahead, "root", "left_semi").isEmpty():
            return roots
        roots = stored(roots.join(ahead, "root", "left").select("id", F.coalesce("next", "root").alias("root")), "roots")


def runs_of_letters(docs: DataFrame, key: str = "doc_id", text: str = "text", min_length: int = MIN_LENGTH) -> DataFrame:
    """key and word: every run of at least ``min_length`` Latin letters in the texts, A-Z in lower case."""
    return docs.select(key, F.explode(matches(lower_ascii(F.col(text)), f"{LETTERS}{{{min_length},}}")).alias("word"))


def spelling_variants(occurrences: DataFrame, word: str = "word", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      min_ratio: int = MIN_RATIO) -> DataFrame:
    """word, form, root, n, n_near, form_n of each distinct word that is long and frequent enough.

    ``occurrences`` has one row per occurrence; nulls are no words.  n counts them and
    n_near the near words.  form is the most frequent near word (ties: the first in
    code-point order) with its count form_n, if it occurs at least ``min_ratio`` times as
    often, else null.  root is where following the forms ends, for many the word itself.
    """
    words = stored(occurrences.select(F.col(word).alias("word")).where(F.length("word") >= min_length).groupBy("word").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count), "words")
    ahead = number_nodes(words, "word", "ahead")
    behind = number_nodes(words.select(F.reverse("word").alias("drow")), "drow", "behind")
    # A word's last node is its own number; in a sorted trie they follow the order of the words.
    words = stored(words.join(ahead, "word").join(behind.withColumn("word", F.reverse("drow")), "word").select(
        F.element_at("ahead", -1).alias("id"), "word", "n", "ahead", "behind"), "tries")
    near = stored(near_words(words), "near")
    forms = near.join(words.select("id", "n"), "id").where(F.col("best_n") >= min_ratio * F.col("n")).select(
        "id", F.col("best_id").alias("form"), F.col("best_n").alias("form_n"))
    forms = stored(forms, "forms")
    names = words.select("id", "word")
    named = (forms.join(follow(forms), "id")
             .join(names.toDF("form", "form_word"), "form").join(names.toDF("root", "root_word"), "root"))
    return (words.select("id", "word", "n").join(near.select("id", "n_near"), "id", "left").join(named, "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), "form_n"))
