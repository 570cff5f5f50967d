"""Finds and removes passages that occur more than once, by longest-previous-factor arrays.

A suffix array orders all places of a text by what follows. For every place, the nearest
smaller places before and after it in that order give the longest match that starts
earlier: the longest previous factor. Where it is long enough, the passage is a later copy.

One suffix array of all documents would not fit anywhere, so the work is divided by
content. Every string of ``length`` bytes has an anchor: the short string in it whose hash is
least. Equal strings have equal anchors, so it is enough to order the strings of one anchor
at a time. Neighbouring strings with the same anchor form a segment. Anchors that occur once
are dropped; segments that occur as a whole more than once are settled by counting; suffix
arrays are built for the rest. An anchor with very many different segments is not gathered
in one task: its strings are compared by a 128-bit hash each, with the same result.

Defined results: a null or empty text has no bytes; matches never cross documents; equal
documents are copies of each other, also under different ids; ids must be unique and rows
with a null id are left out; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import blocks, bytes_of, stored

ANCHOR = 32
_PLACE_BITS = 24
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Settings:
    """``length``: bytes of a repeated passage at least. ``piece`` bytes of a document are
    handled at a time. Anchors with more than ``most_segments`` segments are compared by hash."""

    length: int = 200
    piece: int = 4 << 20
    most_segments: int = 2_000


def _short_hashes(data: np.ndarray) -> np.ndarray:
    """The hash of the ``ANCHOR`` bytes at each place, built by doubling."""
    value, factor, size = data.astype(np.uint64) + np.uint64(1), _MULTIPLIER, 1
    while size < ANCHOR:
        value = value[:-size] * factor + value[size:]
        factor, size = factor * factor, 2 * size
    value = (value ^ (value >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return value ^ (value >> np.uint64(29))


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    least, size = values, 1
    while 2 * size <= width:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    rest = width - size
    return np.minimum(least[:len(least) - rest], least[rest:]) if rest else least


def segments_of(data: np.ndarray, ends: np.ndarray, length: int):
    """Start, number of strings and anchor hash of each segment of joined texts.

    ``ends`` are the ends of the texts. A segment is a run of places whose strings of
    ``length`` bytes have the same anchor.
    """
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    with np.errstate(over="ignore"):
        hashes = _short_hashes(data)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    places = np.arange(len(hashes), dtype=np.uint64)
    anchor = (_least_in_windows((hashes & ~mask) | places, length - ANCHOR + 1) & mask).astype(np.int64)
    inside = np.ones(len(anchor), bool)
    for end in ends.tolist():  # strings that would cross into the next text
        inside[max(0, end - length + 1):end] = False
    starts = np.flatnonzero(inside)
    if not len(starts):
        return none, none, none
    new = np.flatnonzero((np.diff(anchor[starts]) != 0) | (np.diff(starts) != 1)) + 1
    first = np.concatenate([[0], new])
    count = np.diff(np.concatenate([first, [len(starts)]]))
    return starts[first], count, hashes[anchor[starts[first]]].view(np.int64)


def _pieces(batches, settings: Settings) -> Iterator[tuple[list, list[int], list[bytes]]]:
    """Ids, offsets and bytes of documents, in joint blocks; long ones in overlapping pieces."""
    for batch in blocks(batches, "text", 512 << 10):
        ids, offsets, texts = [], [], []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), bytes_of(batch, "text")):
            if len(text) <= settings.piece:
                ids.append(doc_id)
                offsets.append(0)
                texts.append(text)
                continue
            for start in range(0, len(text) - settings.length + 1, settings.piece):
                yield [doc_id], [start], [text[start:start + settings.piece + settings.length - 1]]
        if ids:
            yield ids, offsets, texts


_SEGMENT = "doc_id long, start long, strings int, anchor long, content long"


def _segments(docs: DataFrame, settings: Settings) -> DataFrame:
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, offsets, texts in _pieces(batches, settings):
            joined = b"".join(texts)
            ends = np.cumsum([len(t) for t in texts])
            start, count, anchor = segments_of(np.frombuffer(joined, np.uint8), ends, settings.length)
            owner = np.searchsorted(ends, start, side="right")
            view, digest = memoryview(joined), xxhash.xxh3_64_intdigest
            content = np.fromiter((digest(view[s:e]) for s, e in zip(
                start.tolist(), (start + count + settings.length - 1).tolist())), np.uint64, len(start))
            base = ends - np.array([len(t) for t in texts]) - np.array(offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.array(ids, np.int64)[owner]), pa.array(start - base[owner]),
                 pa.array(count.astype(np.int32)), pa.array(anchor), pa.array(content.view(np.int64))],
                names=["doc_id", "start", "strings", "anchor", "content"])

    return docs.mapInArrow(cut, _SEGMENT)


def _match_lengths(a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Common prefix lengths of places ``a`` and ``b``, from ranks by prefixes of 1, 2, 4 ..."""
    n, length = len(levels[0]), np.zeros(len(a), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        for _ in range(2 if level == len(levels) - 1 else 1):
            x, y = a + length, b + length
            inside = (x < n) & (y < n)
            same = inside & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
            length += same.astype(np.int64) << level
    return length


def _nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each element, the index of the last smaller one before it, or -1."""
    nearest = np.arange(-1, len(values) - 1)
    open_ = np.arange(1, len(values))
    while len(open_ := open_[(nearest[open_] >= 0) & (values[nearest[open_]] > values[open_])]):
        nearest[open_] = nearest[nearest[open_]]
    return nearest


def _doubled(rank: np.ndarray, size: int) -> np.ndarray:
    """Keys that order places by twice as many symbols as ``rank``, which orders them by ``size``."""
    second = np.zeros_like(rank)
    second[:-size] = rank[size:] + 1
    return rank * (second.max(initial=0) + 1) + second


def previous_factors(data: np.ndarray, length: int):
    """``(before, n_before, after, n_after)`` for each place of ``data``.

    ``before`` and ``after`` are the nearest smaller places on either side in suffix order
    (-1: none), with the lengths of their matches, exact up to ``length`` at least. The
    longer match is the place's longest previous factor.
    """
    levels, size = [data.astype(np.int64)], 1
    while 2 * size <= length:
        key = _doubled(levels[-1], size)
        # Small keys serve as ranks themselves, which saves sorting them.
        levels.append(key if key.max(initial=0) < 1 << 30 else np.unique(key, return_inverse=True)[1])
        size *= 2
    order = np.argsort(_doubled(levels[-1], size))
    found = []
    for places in (order, order[::-1]):
        nearest = _nearest_smaller(places)
        source = np.full(len(places), -1)
        source[places] = np.where(nearest >= 0, places[nearest], -1)
        matched = np.where(source >= 0, _match_lengths(np.arange(len(source)), np.maximum(source, 0), levels), 0)
        found += [source, matched]
    return tuple(found)


def repeated_places(parts: list[bytes], length: int, keep_first: bool) -> list[np.ndarray]:
    """For each part, which of its places start a string of ``length`` bytes that starts
    elsewhere too; with ``keep_first``, at an earlier place."""
    sizes = [len(p) for p in parts]
    # Each part ends in a symbol of its own, so that no match runs on into the next.
    data = np.concatenate([x for i, p in enumerate(parts)
                           for x in (np.frombuffer(p, np.uint8).astype(np.int64), [256 + i])])
    marked = np.zeros(len(data), bool)
    before, n_before, after, n_after = previous_factors(data, length)
    for source, matched in ((before, n_before), (after, n_after)):
        hit = matched >= length
        marked[hit] = True
        if not keep_first:
            marked[source[hit]] = True
    starts = np.cumsum([0, *(n + 1 for n in sizes)])
    return [marked[s:s + max(0, n - length + 1)] for s, n in zip(starts.tolist(), sizes)]


def _runs(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    edge = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    return np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)


_SPAN = "doc_id long, first long, last long"


def _with_bytes(docs: DataFrame, segments: DataFrame, settings: Settings) -> DataFrame:
    """The segments with the bytes of their strings."""
    wanted = segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "strings", "anchor", "many")).alias("segments"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text", 1 << 20):
            rows = []
            for doc_id, text, found in zip(batch.column("doc_id").to_pylist(), bytes_of(batch, "text"),
                                           batch.column("segments").to_pylist()):
                rows += [{"doc_id": doc_id, "start": s["start"], "anchor": s["anchor"], "many": s["many"],
                          "bytes": text[s["start"]:s["start"] + s["strings"] + settings.length - 1]} for s in found]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("start", pa.int64()), ("anchor", pa.int64()), ("many", pa.bool_()),
                ("bytes", pa.binary())]))

    return docs.join(wanted, "doc_id").select("doc_id", "text", "segments").mapInArrow(
        cut, "doc_id long, start long, anchor long, many boolean, bytes binary")


def _by_suffix_order(segments: DataFrame, settings: Settings, keep_first: bool) -> DataFrame:
    """Repeated spans of segments, from one suffix array for some anchors at a time."""
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(group: list[dict]) -> pa.RecordBatch:
            out = {"doc_id": [], "first": [], "last": []}
            for row, marked in zip(group, repeated_places([r["bytes"] for r in group], settings.length, keep_first)):
                for first, last in zip(*(x.tolist() for x in _runs(marked))):
                    out["doc_id"].append(row["doc_id"])
                    out["first"].append(row["start"] + first)
                    out["last"].append(row["start"] + last + settings.length - 1)
            return pa.RecordBatch.from_pydict(out, pa.schema([(n, pa.int64()) for n in out]))

        group, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > 256 << 10 and row["anchor"] != group[-1]["anchor"]:
                    yield result(group)
                    group, size = [], 0
                group.append(row)
                size += len(row["bytes"])
        if group:
            yield result(group)

    return (segments.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
            .select("doc_id", "start", "anchor", "bytes").mapInArrow(compare, _SPAN))


def _by_hash(segments: DataFrame, settings: Settings, keep_first: bool) -> DataFrame:
    """Repeated spans of segments, from a hash of every string."""
    def strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "bytes", 64 << 10):
            ids, places, digests = [], [], []
            for row in batch.to_pylist():
                view, n = memoryview(row["bytes"]), len(row["bytes"]) - settings.length + 1
                digests += [xxhash.xxh3_128_digest(view[i:i + settings.length]) for i in range(n)]
                places += range(row["start"], row["start"] + n)
                ids += [row["doc_id"]] * n
            yield pa.RecordBatch.from_pydict({"doc_id": ids, "place": places, "string": digests}, pa.schema([
                ("doc_id", pa.int64()), ("place", pa.int64()), ("string", pa.binary())]))

    each = segments.select("doc_id", "start", "bytes").mapInArrow(strings, "doc_id long, place long, string binary")
    each = stored(each, "repeated-strings")
    several = (each.groupBy("string").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "place")).alias("least"))
               .where("n > 1").select("string", "least"))
    hit = each.join(several, "string")
    if keep_first:
        hit = hit.where(F.struct("doc_id", "place") != F.col("least"))
    return hit.select("doc_id", F.col("place").alias("first"), (F.col("place") + settings.length).alias("last"))


def repeated_spans(docs: DataFrame, settings: Settings = Settings(), keep_first: bool = True) -> DataFrame:
    """``(doc_id, first, last)``: byte spans (end exclusive, may overlap) of ``docs (doc_id,
    text)`` that are covered by repeated passages.

    With ``keep_first``, the copy in the document of the smallest id stays out of the spans.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    segments = stored(_segments(docs, settings), "repeat-segments")
    # Stored, so that the join below can split the segments of a hot anchor.
    anchors = stored(segments.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"),
                     "repeat-anchors")
    again = stored(segments.join(anchors, "anchor"), "repeat-candidates")
    contents = stored(
        again.groupBy("anchor", "content")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "strings")).alias("least")), "repeat-contents")
    span = [F.col("start").alias("first"), (F.col("start") + F.col("strings") + settings.length - 1).alias("last")]
    copies = again.join(contents.where("n > 1"), ["anchor", "content"])
    if keep_first:
        copies = copies.where("doc_id != least.doc_id or start != least.start")
    different = (contents.groupBy("anchor").agg(F.count("*").alias("contents")).where("contents > 1")
                 .select("anchor", (F.col("contents") > settings.most_segments).alias("many")))
    # Whole copies are settled, but strings of others can be copies of theirs.
    unsettled = stored(_with_bytes(docs, contents.join(different, "anchor").select("least.*", "anchor", "many"),
                                   settings), "repeat-unsettled")
    return (copies.select("doc_id", *span)
            .unionByName(_by_suffix_order(unsettled.where("not many"), settings, keep_first))
            .unionByName(_by_hash(unsettled.where("many"), settings, keep_first)))


def without_spans(text: bytes, firsts: list[int], lasts: list[int]) -> tuple[bytes, int]:
    """The text without the spans, and how many separate runs were taken out."""
    kept, done, runs = [], 0, 0
    for first, last in sorted(zip(firsts, lasts)):
        if first > done or not runs:
            kept.append(text[done:first])
            runs += 1
        done = max(done, last)
    return b"".join([*kept, text[done:]]), runs


def remove_repeats(docs: DataFrame, settings: Settings = Settings(), keep_first: bool = True) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_spans)`` for each document: its bytes without repeated
    passages, its former size and the number of separate runs removed."""
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = (repeated_spans(docs, settings, keep_first).groupBy("doc_id")
             .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = bytes_of(batch, "text")
            kept = [without_spans(t, f or [], l or []) for t, f, l in zip(
                texts, batch.column("firsts").to_pylist(), batch.column("lasts").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([k for k, _ in kept], pa.binary()),
                 pa.array([len(t) for t in texts], pa.int64()), pa.array([n for _, n in kept], pa.int64())],
                names=["doc_id", "kept", "n_bytes", "n_spans"])

    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "firsts", "lasts").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_spans long")
