"""Removal of passages that occur more than once, by merging Burrows-Wheeler transforms of text shards.

Texts are first cut into runs of windows that share an anchor, the part of
the window with the smallest hash.  Equal windows have equal anchors, so only
runs whose anchor occurs again can hold a repeat, and all places of a repeat
meet under one anchor.  Runs that occur again as they are need no search.  The
others are gathered by anchor and indexed in shards: each shard's suffixes are
sorted and kept with the letters before them, its transform.  The transforms
are merged by refining how their rows interleave; rows that stay together for
the length of a window are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtime.llm.hashing import gram_hashes, span_hashes
from airtime.llm.stored import stored
from airtime.llm.texts import row_groups, utf8_rows, whole_groups

WINDOW = 200
ANCHOR = 64
#: Letters by which the order of suffixes is refined at once.
STEP = 25
SLICE_BYTES = 4_000_000
SHARD_BYTES = 500_000
#: Anchors with more different runs than this have their windows counted one by one, spread over all tasks.
CROWD = 20_000
PLACE_BITS = 24


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with one anchor: anchor hash, row, first window, number of windows."""
    keys = gram_hashes(data, ANCHOR) if len(data) >= WINDOW else np.zeros(0, np.uint64)
    if not len(keys):
        return keys, *[np.zeros(0, np.int64)] * 3
    low = np.uint64((1 << PLACE_BITS) - 1)
    least, width, anchors = (keys & ~low) | np.arange(len(keys), dtype=np.uint64), 1, WINDOW - ANCHOR + 1
    while 2 * width <= anchors:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:len(least) - (anchors - width)], least[anchors - width:])
    place = (least & low).astype(np.int64)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(place)]
    inside = np.arange(len(place)) + WINDOW <= bounds[row + 1]
    first = inside.copy()
    first[1:] &= (place[1:] != place[:-1]) | (row[1:] != row[:-1])
    first = np.flatnonzero(first)
    sizes = np.minimum(np.append(first[1:], len(place)), bounds[row[first] + 1] - WINDOW + 1) - first
    return keys[place[first]], row[first], first, sizes


def pieces(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Slices of the rows: bytes, bounds, first row and where in that row the slice starts. A long row gives
    several, which overlap so that no window is lost."""
    for first, end in row_groups(bounds, SLICE_BYTES):
        a, b = int(bounds[first]), int(bounds[end])
        if end - first > 1 or b - a <= 2 * SLICE_BYTES:
            yield data[a:b], bounds[first:end + 1] - a, first, 0
        else:
            for start in range(a, b - WINDOW + 1, SLICE_BYTES):
                stop = min(start + SLICE_BYTES + WINDOW - 1, b)
                yield data[start:stop], np.array([0, stop - start]), first, start - a


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for data, bounds, first_row, skipped in pieces(*utf8_rows(batch.column(1))):
            keys, row, first, sizes = anchored_runs(data, bounds)
            content = span_hashes(data, first, first + sizes + WINDOW - 1)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[first_row + row]),
                pa.array(((first - bounds[row] + skipped) << 8) + sizes)], ["anchor", "content", "row", "span"])


def judge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of runs sorted by anchor and content, those whose anchor occurs again.

    ``whole``: the same run occurs again; ``lead``: it is the first of its
    kind.  One row is held back until its successor is known, and one is kept
    for comparison, so an anchor may have any number of runs.
    """
    def judge(rows: pa.RecordBatch, first: int, last: int) -> pa.RecordBatch:
        anchor, content = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        same = np.concatenate([[False], anchor[1:] == anchor[:-1], [False]])
        alike = same & np.concatenate([[False], content[1:] == content[:-1], [False]])
        keep = np.flatnonzero((same[:-1] | same[1:])[first:last]) + first
        lead = ~alike[keep]
        return pa.RecordBatch.from_arrays(
            [pa.array(anchor[keep], mask=~lead), *[rows.column(i).take(pa.array(keep)) for i in (2, 3)],
             pa.array((alike[:-1] | alike[1:])[keep]), pa.array(lead)], ["anchor", "row", "span", "whole", "lead"])

    held, judged = None, 0
    for batch in batches:
        rows = batch if held is None else pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
        if len(rows):
            yield judge(rows, judged, len(rows) - 1)
            kept = max(len(rows) - 2, 0)
            held, judged = rows.slice(kept), len(rows) - 1 - kept
    if held is not None:
        yield judge(held, judged, len(held))


def order_of(codes: np.ndarray) -> np.ndarray:
    """Stable order of numbers below 2^32, sixteen bits at a time."""
    order = np.argsort(codes.astype(np.uint16), kind="stable")
    high = (codes >> 16).astype(np.uint16)
    return order[np.argsort(high[order], kind="stable")] if high.any() else order


def repeated_windows(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether the window from each byte on occurs again in these strings.

    Every suffix, the empty one included, has a place.  A transform holds, for
    the suffixes of a shard in order, the code of the ``STEP`` letters before
    each.  Sorting the rows by that code, order otherwise kept, gives the
    suffixes that begin with those letters; suffixes shorter than a step stand
    first.
    """
    rows = len(bounds) - 1
    edges = bounds + np.arange(rows + 1)  # one more place for each string's empty suffix
    string = np.repeat(np.arange(rows), np.diff(edges))
    places = np.arange(edges[-1])
    short = edges[string + 1] - places <= STEP
    codes = np.unique(gram_hashes(data, STEP), return_inverse=True)[1]
    before = np.full(len(places), -1, np.int64)
    reaches = np.flatnonzero(places - edges[string] >= STEP)
    before[reaches] = codes[reaches - STEP - string[reaches]]

    cuts = np.unique(np.append(np.searchsorted(edges, np.arange(0, edges[-1], SHARD_BYTES)), rows))
    orders, shorts = [], []
    for a, b in zip(edges[cuts[:-1]].tolist(), edges[cuts[1:]].tolist()):
        first, order = places[a:b][short[a:b]], places[a:b]
        for _ in range(WINDOW // STEP):
            order = order[before[order] >= 0]
            order = np.concatenate([first, order[order_of(before[order])] - STEP])
        orders.append(order)
        shorts.append(len(first))
    transforms = before[np.concatenate(orders)]

    shards = np.arange(len(orders), dtype=np.uint16)
    heads = np.repeat(shards, shorts)
    source = np.repeat(shards, [len(o) for o in orders])
    interval = np.zeros(len(places), np.int64)
    for _ in range(WINDOW // STEP):
        letters = np.empty(len(places), np.int64)
        letters[np.argsort(source, kind="stable")] = transforms
        order = np.flatnonzero(letters >= 0)
        order = order[order_of(letters[order])]
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(letters[order]) != 0) | (np.diff(interval[order]) != 0)
        interval = np.concatenate([np.arange(len(heads)), len(heads) + np.cumsum(new)])
        source = np.concatenate([heads, source[order]])
    again = np.concatenate([[False], interval[1:] == interval[:-1], [False]])
    again = again[:-1] | again[1:]
    found = np.zeros(len(places), bool)
    found[np.concatenate(orders)] = again[np.argsort(source, kind="stable")]
    return np.delete(found, edges[1:] - 1)


def merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans covered by repeated windows, from strings sorted by anchor."""
    for table in whole_groups(batches):
        data, bounds = utf8_rows(table["letters"].combine_chunks())
        data, bounds = data[bounds[0]:bounds[-1]], bounds - bounds[0]
        found = repeated_windows(data, bounds)
        change = np.diff(np.concatenate([[False], found, [False]]).astype(np.int8))
        first, last = np.flatnonzero(change > 0), np.flatnonzero(change < 0)
        row = np.searchsorted(bounds, first, "right") - 1
        start = table["start"].to_numpy()[row] + first - bounds[row]
        yield pa.RecordBatch.from_arrays([table["row"].combine_chunks().take(pa.array(row)), pa.array(start),
                                          pa.array(start + last - first + WINDOW - 1)], ["row", "start", "stop"])


def squeezed(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the text compressed, which halves what is shuffled, and a hash that stands for the row."""
    others = [c for c in docs.columns if c != text]

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = pa.Codec("zstd", 1)
        for batch in batches:
            texts = batch.column(len(others) + 1).cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([codec.compress(t.as_buffer(), asbytes=True) for t in texts], pa.binary()),
                 pa.array([len(t.as_buffer()) for t in texts], pa.int64())], [*batch.schema.names[:-1], "_packed", "_size"])

    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*others).schema)
    whole = F.coalesce(F.col(text), F.lit("")).alias("_text")
    return docs.select(*others, row_hash(docs, text).alias("_row"), whole).mapInArrow(
        squeeze, f"{kinds}_row bigint, _packed binary, _size bigint")


def row_hash(docs: DataFrame, text: str):
    """Equal for rows with equal simple columns and text; such rows repeat each other and lose the same bytes."""
    return F.xxhash64(*[F.col(f.name) for f in docs.schema if f.name != text and f.dataType.simpleString() in ("bigint", "int", "string")], F.col(text))


def repeated_spans(docs: DataFrame, text: str) -> DataFrame:
    """Spans of bytes (_row, start, stop) that repeated windows cover; they may overlap."""
    runs = docs.select(row_hash(docs, text).alias("row"), F.col(text).alias("text")).where(f"octet_length(text) >= {WINDOW}").mapInArrow(
        find_runs, "anchor bigint, content bigint, row bigint, span bigint")
    judged = stored(runs.repartition("anchor").sortWithinPartitions("anchor", "content").mapInArrow(
        judge_runs, "anchor bigint, row bigint, span bigint, whole boolean, lead boolean"), "runs")
    start, stop = F.shiftright("span", 8), F.shiftright("span", 8) + F.col("span").bitwiseAND(F.lit(255)) + WINDOW - 1
    whole = judged.where("whole").select("row", start.alias("start"), stop.alias("stop"))

    leads = judged.where("lead").select("anchor", "row", start.alias("start"), stop.alias("stop"))
    kinds = leads.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = leads.join(kinds, "anchor").groupBy("row").agg(
        F.collect_set(F.struct("anchor", "start", "stop", (F.col("kinds") > CROWD).alias("crowd"))).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, packed, size, runs in zip(*[batch.column(i) for i in range(4)]):
                letters = pa.decompress(packed.as_buffer(), size.as_py(), "zstd", asbytes=True)
                runs = runs.as_py()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["anchor"] for r in runs], pa.int64()), pa.array([row.as_py()] * len(runs), pa.int64()),
                     pa.array([r["start"] for r in runs], pa.int64()),
                     pa.array([letters[r["start"]:r["stop"]] for r in runs], pa.binary()),
                     pa.array([r["crowd"] for r in runs], pa.bool_())], ["anchor", "row", "start", "letters", "crowd"])

    texts = squeezed(docs.select(*[c for c in docs.columns]), text).select("_row", "_packed", "_size").dropDuplicates(["_row"])
    strings = stored(texts.join(wanted, texts["_row"] == wanted["row"]).select("_row", "_packed", "_size", "runs").mapInArrow(
        cut, "anchor bigint, row bigint, start bigint, letters binary, crowd boolean"), "strings")
    merged = (strings.where("not crowd").select("anchor", "row", "start", "letters").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(merge_shards, "row bigint, start bigint, stop bigint"))
    # Windows of crowded anchors are counted by their own digest, so no task has to hold all of them.
    windows = strings.where("crowd").select("row", "start", "letters", F.explode(F.sequence(
        F.lit(0), F.octet_length("letters") - WINDOW)).alias("at")).select(
        "row", (F.col("start") + F.col("at")).alias("start"), F.md5(F.substring(F.col("letters"), F.col("at") + 1, F.lit(WINDOW))).alias("window"))
    again = windows.groupBy("window").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    crowded = windows.join(again, "window").select("row", "start", (F.col("start") + WINDOW).alias("stop"))
    return whole.union(merged).union(crowded)


def remove_repeats(docs: DataFrame, text: str = "text", with_text: bool = True) -> DataFrame:
    """``docs`` without the bytes that lie in a passage of ``WINDOW`` bytes that also starts elsewhere.

    Texts are UTF-8 bytes, null counts as empty, and passages never cross
    texts.  All copies go, the first included.  Adds n_bytes, n_removed,
    n_spans (separate removed runs) and kept_sha256.  The text left over drops
    letters of which only some bytes remain.  Every row of ``docs`` gives one.
    """
    spans = repeated_spans(docs, text).groupBy(F.col("row").alias("_of")).agg(
        F.collect_set(F.struct("start", "stop")).alias("_spans"))
    packed = squeezed(docs, text)
    others = [c for c in docs.columns if c != text]
    joined = packed.join(spans, packed["_row"] == spans["_of"], "left").select(*others, "_packed", "_size", "_spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for packed, size, spans in zip(*batch.columns[len(others):]):
                size = size.as_py()
                letters = pa.decompress(packed.as_buffer(), size, "zstd", asbytes=True) if size else b""
                kept, at, removed, count = [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if start > at or not count:
                        kept.append(letters[at:start])
                        count += 1
                        at = start
                    removed += max(stop - at, 0)
                    at = max(at, stop)
                kept = b"".join([*kept, letters[at:]])
                out.append((size, removed, count, hashlib.sha256(kept).hexdigest(), *[kept.decode(errors="ignore")] * with_text))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(others)], *[
                pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * len(names), kinds)]], [*others, *names])

    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", *[text] * with_text]
    kinds = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*others).schema)
    return joined.mapInArrow(remove, f"{kinds}n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
                             + f", `{text}` string" * with_text)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs, with_text=False)
