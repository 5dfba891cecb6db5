"""Packing of tokenised documents into training sequences of one length, by bin completion.

Documents of equal length are interchangeable, so the search works on the
number of documents of each length: a table no longer than a sequence, whatever
the corpus.  It returns patterns (lengths that share a sequence) and how often
each is used; Spark then numbers the documents by length and deals them to the
patterns' places.
"""

from __future__ import annotations

import json
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.bpe import encoded_batches, tokenizer_file
from airtime.llm.stored import stored
from airtime.llm.texts import utf8_rows
from airtime.operators.ranking import global_row_number

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
#: Choices made in search of further fillings around one document, and fillings tried by the whole search.
#: They bound the effort spent on a shorter packing; every document is placed either way.
CHOICES = 2_000
STEPS = 6_000

Plan = list[tuple[tuple[int, ...], int]]

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class WordEncoder:
    """Encodes different words with the vocabulary of a tokenizer's JSON file.

    The file writes each byte as a printable character: those of Latin-1 that
    are printable as themselves, the others from code point 256 upwards.
    """

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i
                 for token, i in content["model"]["vocab"].items() if token not in self.special}
        self.encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        self.whole = tuple(s.encode() for s in self.special)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, _ = utf8_rows(words)
        if any(s in data.tobytes() for s in self.whole):
            ids = [self.encoding.encode(w.decode(), allowed_special="all") for w in words.to_pylist()]
        else:
            encode = self.encoding.encode_ordinary
            ids = [encode(w.decode()) for w in words.to_pylist()]
        flat = pa.array(ids, pa.large_list(pa.int32()))
        return flat.values.to_numpy(), flat.offsets.to_numpy()


def cut_documents(df: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id",
                  text: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of the tokenised documents, each of at most ``capacity`` tokens.

    A document is its text's ids and an end mark; a null or empty text is the
    mark alone.  Longer documents are cut so that all pieces but the first are
    full.  Returns ``key``, piece, start, length, ids_crc32 (of little-endian
    unsigned 32-bit ids) and, with ``with_ids``, the ids.  Repeated rows give
    repeated pieces.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = df.sparkSession.sparkContext.broadcast(file.read())
    names = [key, "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer.value)
        for rows, ids, bounds in encoded_batches(batches, text, encode, encode.whole):
            ids = np.insert(ids, bounds[1:], END_OF_DOCUMENT).astype("<u4")
            sizes = np.diff(bounds) + 1
            begin = np.cumsum(sizes) - sizes
            pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            end = sizes[row] - (pieces[row] - 1 - piece) * capacity
            start = np.maximum(end - capacity, 0)
            a, b = begin[row] + start, begin[row] + end
            sums = [zlib.crc32(ids[i:j]) for i, j in zip(a.tolist(), b.tolist())]
            columns = [rows.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                       pa.array(end - start), pa.array(sums, pa.int64())]
            if with_ids:  # pieces follow each other without a gap
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(a, len(ids)), pa.int32()),
                                                        pa.array(ids.view(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(
        cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
        + ", ids array<int>" * with_ids)


def smeared(bits: int, by: int) -> int:
    """``bits`` with each set bit spread over the next ``by`` places too."""
    done = 0
    while done < by:
        step = min(done + 1, by - done)
        bits |= bits << step
        done += step
    return bits


def fillings(free: int, largest: int, left: np.ndarray) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Undominated sets of documents for the ``free`` tokens beside ``largest``, least waste first.

    A set is dominated if an unused document fits into its waste, or in place of
    one shorter or several other ones: what those give up is at least as easy to
    place elsewhere.  Sets of bits hold lengths and sums of lengths.  Only sums
    that the remaining lengths can reach are followed, longest documents first,
    so the first set is found without a detour.
    """
    count = left[:free + 1].copy()
    if largest <= free:
        count[largest] -= 1
    if not free or count[free]:
        yield 0, (free,) * bool(free)
        return
    sizes = np.flatnonzero(count).tolist()
    reach, everything = [1], (1 << free + 1) - 1
    for size in sizes:
        sums, more, step = reach[-1], min(int(count[size]), free // size), 1
        while more:
            step = min(step, more)
            sums |= sums << size * step & everything
            more, step = more - step, step * 2
        reach.append(sums)
    tries = None
    for lost in range(free + 1):
        if not reach[-1] >> free - lost & 1:
            continue
        # Lengths open to choice, tokens to fill, the set so far, its lengths, its sums of several lengths, unused lengths.
        states = [(len(sizes), free - lost, (), 0, 0, sum(1 << size for size in sizes))]
        while states:
            if tries is not None:
                tries -= 1
                if tries < 0:
                    return
            i, rest, chosen, ones, sums, unused = states.pop()
            if (smeared(sums, lost) | smeared(ones, lost) & ~ones) & unused:
                continue
            if not rest:
                if not unused & (1 << lost + 1) - 1:
                    yield lost, chosen
                    tries = CHOICES if tries is None else tries
                continue
            i = min(i, bisect_right(sizes, rest))
            size = sizes[i - 1]
            for n in range(min(int(count[size]), rest // size) + 1):
                if n:
                    sums |= (sums | ones) << size
                    ones |= 1 << size
                if reach[i - 1] >> rest - n * size & 1:
                    states.append((i - 1, rest - n * size, chosen + (size,) * n, ones, sums,
                                   unused & ~(1 << size) if n == count[size] else unused))


def pack_lengths(lengths: dict[int, int], capacity: int, steps: int = STEPS) -> Plan:
    """Patterns of lengths that share a sequence, and how many sequences use each.

    ``lengths`` gives the number of documents of each length.  The search
    always fills around the largest document left, best fillings first, and
    repeats a filling while the documents last.  Branches that already waste
    more than a packing better than the best known one may are cut.  The first
    descent is a best-fit packing; ``steps`` bounds the effort to improve it.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(lengths)] = list(lengths.values())
    total = int((left * np.arange(capacity + 1)).sum())
    least = max(-(-total // capacity), int(left[capacity // 2 + 1:].sum()))
    best, best_plan = None, None

    def node(left: np.ndarray, used: int, waste: int, plan) -> tuple:
        largest = int(np.flatnonzero(left)[-1])
        return left, used, waste, plan, largest, fillings(capacity - largest, largest, left)

    open_nodes = [node(left, 0, 0, None)] if total else []
    while open_nodes and (best is None or (best > least and steps > 0)):
        left, used, waste, plan, largest, options = open_nodes[-1]
        lost, chosen = next(options, (None, ()))
        allowed = np.inf if best is None else (best - 1) * capacity - total
        if lost is None or waste + lost > allowed:
            open_nodes.pop()
            continue
        steps -= 1
        pattern = (largest, *chosen)
        times = Counter(pattern)
        copies = min(int(left[s]) // n for s, n in times.items())
        rest = left.copy()
        rest[list(times)] -= np.array(list(times.values())) * copies
        if waste + lost * copies > allowed:
            continue
        if rest.any():
            open_nodes.append(node(rest, used + copies, waste + lost * copies, (pattern, copies, plan)))
        else:
            best, best_plan = used + copies, (pattern, copies, plan)
    found = []
    while best_plan:
        pattern, copies, best_plan = best_plan
        found.append((pattern, copies))
    return found


def places(plan: Plan) -> dict[str, np.ndarray]:
    """The plan as runs of documents, longest first: documents ``first`` and on, in order of length, go
    ``each`` to a sequence from ``sequence`` on, at ``offset`` and behind each other."""
    runs, sequence = [], 0
    for pattern, copies in plan:
        offset = 0
        for size, each in sorted(Counter(pattern).items(), reverse=True):
            runs.append((-size, sequence, each, offset, each * copies))
            offset += size * each
        sequence += copies
    runs.sort()
    columns = np.array(runs, np.int64).reshape(-1, 5).T
    return {"first": np.cumsum(columns[4]) - columns[4], "sequence": columns[1], "each": columns[2], "offset": columns[3]}


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, key: str = "doc_id") -> DataFrame:
    """``pieces`` with the sequence_id each is packed into and its offset there.

    ``pieces`` needs ``key``, piece and a length from 1 to ``capacity``; other
    columns stay.  Sequences have no gaps between their pieces.  ``pieces`` is
    read twice, so it should be a stored table.
    """
    lengths = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = pieces.sparkSession.sparkContext.broadcast(places(pack_lengths(lengths, capacity)))
    numbered = global_row_number(pieces, [F.desc("length"), F.col(key), F.col("piece")], "_number")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = plan.value
        for rows in batches:
            number = rows.column(rows.schema.get_field_index("_number")).to_numpy() - 1
            length = rows.column(rows.schema.get_field_index("length")).to_numpy()
            run = np.searchsorted(runs["first"], number, "right") - 1
            turn, within = np.divmod(number - runs["first"][run], runs["each"][run])
            yield pa.RecordBatch.from_arrays(
                [*rows.columns[:-1], pa.array(runs["sequence"][run] + turn), pa.array(runs["offset"][run] + within * length)],
                [*rows.schema.names[:-1], "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of each sequence, from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in as few sequences as the search finds.

    With ``with_ids`` the pieces carry their token ids, from which ``sequences``
    builds the training data.
    """
    pieces = cut_documents(docs, tokenizer_path, capacity, with_ids=with_ids)
    if not with_ids:
        return pack(stored(pieces, "pieces"), capacity)
    # The ids stay out of the sort by length and join the placed pieces afterwards.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    return pack(pieces.drop("ids"), capacity).join(pieces.select("_row", "ids"), "_row").drop("_row")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_file("byte_bpe_50k.json"))
