"""Byte-level BPE: encoding by replaying merges over a whole vocabulary of words at once.

A slice of the corpus is cut into words, and each different word is kept once.
An inverted index leads from the token that a pair would form to all positions
of that pair in these words.  Merges are then applied in rank order, each to
all its positions together, and only the neighbours of a merged pair get new
index entries.  The texts' ids are finally gathered from the words' ids.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.texts import LETTER, PUNCTUATION, WHITESPACE, ragged, row_groups, spans_of, utf8_rows

# Words of the tokenizer: contractions, letters, digits or other signs with at most one blank before them, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SLICE_BYTES = 24_000_000
NONE = np.iinfo(np.int32).max


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def cut_words(data: np.ndarray, bounds: np.ndarray, whole: tuple[bytes, ...] = ()) -> np.ndarray:
    """Positions where the texts can be cut without changing their tokens.

    A cut lies before white space that follows another character, and before
    punctuation that follows an ASCII letter; the split pattern always ends a
    word there.  No cut falls inside the strings of ``whole``.
    """
    before = np.empty_like(data)
    before[:1], before[1:] = 32, data[:-1]
    cut = (WHITESPACE[data] & ~WHITESPACE[before]) | (PUNCTUATION[data] & LETTER[before])
    # White space beyond ASCII ends with these byte pairs, as do some other signs: no cut after them.
    wide = np.flatnonzero(cut & (before >= 0x80))
    last, other = data[wide - 1], data[wide - 2]
    cut[wide[(other == 0x80) | ((other == 0xC2) & ((last == 0x85) | (last == 0xA0)))
             | ((other == 0x9A) & (last == 0x80)) | ((other == 0x81) & (last == 0x9F))]] = False
    text = data.tobytes() if whole else b""
    for word in whole:
        at = text.find(word)
        while at >= 0:
            cut[at + 1:at + len(word)] = False
            at = text.find(word, at + len(word))
    starts = bounds[:-1]
    cut[starts[np.diff(bounds) > 0]] = True
    return np.append(np.flatnonzero(cut), len(data))


def encode_rows(data: np.ndarray, bounds: np.ndarray, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
                whole: tuple[bytes, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all rows in one array, and the bounds of each row in it.

    ``encode`` maps an Arrow array of different words to their ids and bounds.
    """
    data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
    cuts = cut_words(data, bounds, whole)
    words = spans_of(data, cuts).dictionary_encode()
    ids, word_bounds = encode(words.dictionary)
    index = words.indices.to_numpy()
    sizes = np.diff(word_bounds)[index]
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return ids[ragged(word_bounds[index], sizes)], ends[np.searchsorted(cuts, bounds)]


class MergeReplay:
    """Encodes sets of words by applying every merge of a vocabulary in rank order."""

    def __init__(self, ranks: dict[bytes, int]):
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [(ranks[token[:i]] * self.size + ranks[token[i:]], rank)
                 for token, rank in ranks.items() if len(token) > 1
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        pairs.sort()
        self.keys = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.formed = np.array([r for _, r in pairs] + [NONE], np.int32)
        # Tokens that can at once form a token of a lower rank: these merge one by one in each word.
        left, right = self.keys[:-1] // self.size, self.keys[:-1] % self.size
        made = self.formed[:-1]
        self.early = set(left[made < left].tolist()) | set(right[made < right].tolist())
        self.split = regex.compile(SPLIT).findall

    def form(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each pair merges into, or NONE."""
        key = left.astype(np.int64) * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.formed[at], NONE)

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = utf8_rows(words)
        token = self.byte_ids[data]
        n = len(token)
        last = np.zeros(n, bool)
        last[bounds[1:] - 1] = True
        for start, word in zip(bounds.tolist(), words.to_pylist()):
            parts = self.split(word.decode())
            for part in parts[:-1]:
                start += len(part.encode())
                last[start - 1] = True
        after = np.arange(1, n + 1, dtype=np.int32)
        after[last] = -1
        ahead = np.arange(-1, n - 1, dtype=np.int32)
        ahead[np.flatnonzero(last)[:-1] + 1] = -1
        ahead[:1] = -1
        firsts = np.flatnonzero(ahead < 0)

        wanted = np.full(n, NONE, np.int32)
        inner = np.flatnonzero(~last)
        wanted[inner] = self.form(token[inner], token[inner + 1])
        index: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        ranks: list[int] = []

        def enter(positions: np.ndarray, formed: np.ndarray) -> None:
            known = formed != NONE
            positions, formed = positions[known], formed[known]
            order = np.argsort(formed, kind="stable")
            positions, formed = positions[order], formed[order]
            starts = np.flatnonzero(np.diff(formed, prepend=-1))
            ends = [*starts[1:].tolist(), len(formed)]
            for rank, a, b in zip(formed[starts].tolist(), starts.tolist(), ends):
                if rank not in index:
                    heapq.heappush(ranks, rank)
                index[rank].append(positions[a:b])

        enter(inner, wanted[inner])
        while ranks:
            rank = heapq.heappop(ranks)
            found = index.pop(rank)
            at = found[0] if len(found) == 1 else np.concatenate(found)
            at = at[wanted[at] == rank]
            if not len(at):
                continue
            if len(found) > 1:
                at.sort()
            if rank in self.early:
                first = np.diff(np.searchsorted(firsts, at, "right"), prepend=-1) > 0
                if not first.all():
                    enter(at[~first], wanted[at[~first]])
                    at = at[first]
            elif len(at) > 1:
                chained = after[at[:-1]] == at[1:]
                if chained.any():  # of overlapping pairs, every second one merges
                    place = np.arange(len(at))
                    begin = np.maximum.accumulate(np.where(np.concatenate([[True], ~chained]), place, 0))
                    at = at[(place - begin) % 2 == 0]
            gone = after[at]
            token[at] = rank
            token[gone] = -1
            wanted[gone] = NONE
            behind = after[gone]
            after[at] = behind
            more = behind >= 0
            ahead[behind[more]] = at[more]
            wanted[at] = -1
            left = ahead[at]
            left = left[left >= 0]
            touched = np.concatenate([at[more], left[wanted[left] >= 0]])
            wanted[at] = NONE
            formed = self.form(token[touched], token[after[touched]])
            wanted[touched] = formed
            enter(touched, formed)
        kept = token >= 0
        return token[kept], np.concatenate([[0], np.cumsum(kept)])[bounds]


def encoded_batches(batches: Iterator[pa.RecordBatch], text: str, encode, whole: tuple[bytes, ...] = ()
                    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches with the ids of their texts and the rows' bounds in them."""
    for batch in batches:
        data, bounds = utf8_rows(batch.column(batch.schema.get_field_index(text)))
        for first, end in row_groups(bounds, SLICE_BYTES):
            yield (batch.slice(first, end - first), *encode_rows(data, bounds[first:end + 1], encode, whole))


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """The rows of ``df`` with the token ids of ``text``, an array of ints, in place of the text.

    A null or empty text has no ids.  Special tokens' strings count as text.
    Rows stay apart, so repeated rows stay repeated; an existing column named
    ``ids`` is replaced.
    """
    kept = [c for c in df.columns if c not in (text, ids)]
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches):
        replay = MergeReplay(ranks.value)
        for rows, tokens, bounds in encoded_batches(batches, text, replay):
            rows = rows.select(kept)
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens))], [*kept, ids])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*kept).schema)
    return df.select(*kept, text).mapInArrow(encode, f"{schema + ', ' if kept else ''}`{ids}` array<int>")


def decoder(ranks: dict[bytes, int]) -> Callable[[np.ndarray], np.ndarray]:
    """A function from an array of ids to the bytes they stand for."""
    tokens = sorted(ranks, key=ranks.get)
    known = np.array([ranks[t] for t in tokens])
    sizes = np.zeros(known[-1] + 1, np.int64)
    sizes[known] = [len(t) for t in tokens]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    joined = np.frombuffer(b"".join(tokens), np.uint8)
    return lambda ids: joined[ragged(starts[ids], sizes[ids])]


def token_digests(df: DataFrame, ranks_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: number of tokens, digest of the ids and digest of the bytes decoded from them.

    Ids are digested as little-endian unsigned 32-bit integers.
    """
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def digest(batches):
        replay, decode = MergeReplay(ranks.value), decoder(ranks.value)
        for rows, ids, bounds in encoded_batches(batches, text, replay):
            ids = ids.astype("<u4")
            of_ids, of_text = [], []
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                of_ids.append(hashlib.sha256(ids[a:b]).hexdigest())
                of_text.append(hashlib.sha256(decode(ids[a:b])).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(np.diff(bounds)), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                [key, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = df.schema[key].dataType.simpleString()
    return df.select(key, text).mapInArrow(
        digest, f"`{key}` {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def run_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and round-trip digests of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    return token_digests(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
