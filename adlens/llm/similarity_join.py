"""Groups texts whose sets of word shingles have a high Jaccard similarity, without misses.

The join partitions the universe of shingles. Two sets that are similar enough differ in at
most a known number of shingles, which depends on the larger set's size band. If shingles
are hashed to more segments than that, some segment holds the same subset in both sets; so
each set is indexed by the hash of its subset in every segment. A segment may instead be
indexed with all its one-deletion neighbours as well. It then also survives one difference
and counts twice, so fewer and larger segments suffice; a cost estimate picks the mix.
Empty subsets match far too often and are left out. Every set checks that the segments it
has left still guarantee a match, and otherwise hashes its shingles anew; that keeps the
guarantee for pairs, because both partners then do so or one of them has enough.

Sets that share a subset are compared exactly, after a cheap test that never rejects a
similar pair: how often shingles fall into each of 512 cells can differ by no more than the
sets do. Equal sets are one class from the start. In
a bucket, each class is first compared with the one before it and with the first; of what
remains, only classes that are not connected yet are compared with each other. A subset that
many unconnected classes share, such as a piece of boilerplate, is treated like an empty one:
only classes that cannot do without it are compared there. That join itself tests whether
the cells hold odd or even numbers of shingles: each difference between two sets changes one
cell, so of a crowd of texts that are alike but not similar enough, few pairs leave the join.
Such texts share many subsets. Each class carries its first few, and a pair that has one of them
in common leaves the join only at the first of these.

Defined results: a null or empty text has no shingles and links to nothing; rows that repeat
an id are judged by their own text; a null id takes no part and has no component; other
columns are ignored; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import blocks, bytes_of, lists_of, stored
from adlens.operators.components import connected_components
from adlens.llm.shingles import WordHashes, shingle_set

BAND_RATIO = 1.5
# Times that a set may be hashed anew before empty subsets are indexed too.
SEEDS = 4
COMMON = 0.002
CELLS = 512
# Unconnected classes in a bucket from which on it is crowded.
CROWD = 8
# Entries kept with each class to see where a pair meets first.
LEAST = 8
# An entry with its kind moved to the low byte, so that the order does not depend on the kind.
BY_HASH = "shiftleft(entry, 8) | shiftrightunsigned(entry, 56)"
# Pairs whose cells a task compares at once.
PAIRS_AT_ONCE = 1_000
# Sets sent to every task when they are picked out of the documents; more are joined by shuffle.
MOST_SENT = 1_000_000


@dataclass(frozen=True)
class Band:
    """Sizes of a band's larger partner, and how sets are indexed for it: the first
    ``exact`` segments by their subset, ``deletion`` more also by its one-deletion neighbours."""

    number: int
    low: int
    high: int
    differences: int
    exact: int
    deletion: int


def most_differences(sizes: int, percent: int) -> int:
    """Shingles in one set only, at most, of two similar sets whose sizes add up to ``sizes``."""
    return (100 - percent) * sizes // (100 + percent)


def allocation(low: int, high: int, percent: int, sets: int) -> tuple[int, int]:
    """Exact and deletion segments of least estimated cost.

    The cost is the number of index entries of a set and the number of unrelated sets that
    it meets by chance: those whose subset is, like its own, made of common shingles only.
    COMMON is the share of such shingles that is assumed; it affects the cost alone. A set meets
    no more than CROWD others at a subset, since it does without crowded ones. So the index of
    a set stops growing with the number of sets.
    """
    need, size = most_differences(2 * high, percent) + 1, (low + high) / 2
    if need == 1:
        return 1, 0
    best = None
    for deletion in range(0, need // 2 + 1, max(1, need // 64)):
        # Room for the empty subsets that the smallest partner is likely to have, and one crowded one.
        wanted = segments = need - deletion
        while segments < 3 * wanted:
            empty = segments * math.exp(-low * percent / 100 / segments)
            if segments - empty - 1.5 * math.sqrt(empty) >= wanted + 1:
                break
            segments += max(1, wanted // 50)
        load = size / segments
        common = math.exp(-(1 - COMMON) * load)
        cost = segments + deletion * load + segments * common * min(CROWD, COMMON * sets * common)
        if best is None or cost < best[0]:
            best = cost, segments - deletion, deletion
    return best[1], best[2]


@cache
def bands(percent: int, sets: int, largest: int) -> tuple[Band, ...]:
    """The size bands up to ``largest``."""
    found, low = [], 1
    while low <= largest:
        high = max(low, int(low * BAND_RATIO))
        found.append(Band(len(found), low, high, most_differences(2 * high, percent),
                          *allocation(low, high, percent, sets)))
        low = high + 1
    return tuple(found)


def _mix(values: np.ndarray, salt: int) -> np.ndarray:
    values = (values ^ np.uint64(salt)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(29))


def band_entries(shingles: np.ndarray, band: Band) -> tuple[np.ndarray, np.ndarray]:
    """The index entries of a set for one band, and for each how many entries of its kind
    the set can do without; -1 if it needs all. The top byte of an entry is its kind."""
    segments, entries, spare = band.exact + band.deletion, [], []
    for seed in range(SEEDS + 1):
        mixed = _mix(shingles, 2 * seed + 1)
        segment = ((mixed >> np.uint64(32)) % np.uint64(segments)).astype(np.int64)
        value = _mix(mixed, 77)
        size = np.bincount(segment, minlength=segments)
        # Sums of 32-bit halves are exact in doubles.
        low = np.bincount(segment, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), segments)
        high = np.bincount(segment, (value >> np.uint64(32)).astype(np.float64), segments)
        subset = low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))
        place = np.arange(segments, dtype=np.uint64) + np.uint64((band.number * 8 + seed) << 40)
        whole, last = _mix(place, 5), seed == SEEDS
        found = [_mix(subset + whole, 9)[(size > 0) | last]]
        if band.deletion:
            fewer = (segment >= band.exact) & ((size[segment] > 1) | last)
            found.append(_mix(subset[segment[fewer]] - value[fewer] + whole[segment[fewer]], 9))
        # In the last round empty subsets are indexed, too, and count in full.
        strength = (np.minimum(size[:band.exact], 1).sum() + np.minimum(size[band.exact:], 2).sum()
                    if not last else band.exact + 2 * band.deletion)
        kind = np.uint64((band.number * 8 + seed) % 256 << 56)
        entries.append(np.unique(np.concatenate(found) >> np.uint64(8) | kind))
        left = max(-1, int(strength) - band.differences - 1)
        spare.append(np.full(len(entries[-1]), left // 2 if band.deletion else left, np.int32))
        if left >= 0:
            break
    return np.concatenate(entries), np.concatenate(spare)


def index_entries(shingles: np.ndarray, percent: int, all_bands: tuple[Band, ...]) -> tuple[np.ndarray, np.ndarray]:
    """The entries of a set in its own band and in those of possible larger partners."""
    n = len(shingles)
    found = [band_entries(shingles, band) for band in all_bands
             if band.high >= n and band.low * percent <= 100 * n]
    return np.concatenate([e for e, _ in found]), np.concatenate([s for _, s in found])


def _digests(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_id, cells, odd)``: equal sets have equal ids; ``cells`` says how
    many shingles, 255 at most, fall into each cell, ``odd`` has a bit for each cell with an odd number."""
    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in blocks(batches, "text", 1 << 20):
            sets = [shingle_set(t, hashes, width) for t in bytes_of(batch, "text")]
            odd = [odd_cells(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                 pa.array([cells_of(s) for s in sets], pa.binary()),
                 lists_of(np.concatenate(odd), map(len, odd), pa.int64())],
                names=["doc_id", "n_shingles", "set_id", "cells", "odd"])

    return docs.mapInArrow(digest, "doc_id long, n_shingles long, set_id binary, cells binary, odd array<long>")


def _cell_counts(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)


def cells_of(shingles: np.ndarray) -> bytes:
    return np.minimum(_cell_counts(shingles), 255).astype(np.uint8).tobytes()


def odd_cells(shingles: np.ndarray) -> np.ndarray:
    """The cells with an odd number of shingles, as bits of 64-bit words."""
    return np.packbits((_cell_counts(shingles) & 1).astype(np.uint8)).view(np.int64)


def _possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs whose cells do not show that the sets differ too much."""
    def test(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, PAIRS_AT_ONCE) for b in batches for k in range(0, b.num_rows, PAIRS_AT_ONCE)):
            cells = [np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, CELLS).astype(np.int16)
                     for c in ("cells_a", "cells_b")]
            sizes = batch.column("n").to_numpy() + batch.column("m").to_numpy()
            close = np.abs(cells[0] - cells[1]).sum(axis=1) <= most_differences(sizes, percent)
            yield batch.select(["a", "b"]).filter(pa.array(close))

    a = classes.select(F.col("class").alias("a"), "n", F.col("cells").alias("cells_a"))
    b = classes.select(F.col("class").alias("b"), F.col("n").alias("m"), F.col("cells").alias("cells_b"))
    return (pairs.join(a, "a").join(b, "b").select("a", "b", "n", "m", "cells_a", "cells_b")
            .mapInArrow(test, "a long, b long"))


def _entries(docs: DataFrame, width: int, percent: int, all_bands: tuple[Band, ...]) -> DataFrame:
    """``(entry, doc_id, spare)``. Of equal sets, a task indexes only the first that it meets, so a
    hot group of copies has as many entries as there are tasks at most."""
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, seen = WordHashes(), set()
        for batch in blocks(batches, "text", 1 << 20):
            ids, found = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), bytes_of(batch, "text")):
                shingles = shingle_set(text, hashes, width)
                key = xxhash.xxh3_128_digest(shingles.tobytes())
                if doc_id is None or not len(shingles) or key in seen:
                    continue
                if len(seen) > 100_000:
                    seen.clear()
                seen.add(key)
                found.append(index_entries(shingles, percent, all_bands))
                ids.append(np.full(len(found[-1][0]), doc_id, np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([e for e, _ in found]).view(np.int64)), pa.array(np.concatenate(ids)),
                     pa.array(np.concatenate([s for _, s in found]))], names=["entry", "doc_id", "spare"])

    return docs.mapInArrow(index, "entry long, doc_id long, spare int")


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, shingles)``."""
    def make(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in blocks(batches, "text", 1 << 20):
            sets = [shingle_set(t, hashes, width) for t in bytes_of(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 lists_of(np.concatenate(sets).view(np.int64), map(len, sets), pa.int64())],
                names=["doc_id", "shingles"])

    return docs.mapInArrow(make, "doc_id long, shingles array<long>")


def _similar(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of documents whose sets are similar enough, by exact comparison."""
    needed = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "shingle-compared")
    needed = F.broadcast(needed) if needed.count() <= MOST_SENT else needed
    sets = stored(_sets(docs.join(needed, "doc_id", "left_semi"), width).dropDuplicates(["doc_id"]), "shingle-sets")
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    found = (pairs.join(a, "a").join(b, "b")
             .select("a", "b", F.size("of_a").alias("n"), F.size("of_b").alias("m"), shared.alias("both"))
             .where(F.expr(f"100L * both >= {percent}L * (n + m - both)")).select("a", "b"))
    return stored(found, "shingle-links")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``: the least id that links lead to.

    Two documents link when their sets of ``width``-word shingles have at least ``percent``
    hundredths of their union in common.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = stored(_digests(docs, width), "shingle-digests")
    classes = stored(
        digests.where("n_shingles > 0 and doc_id is not null").groupBy("set_id")
        .agg(F.min("doc_id").alias("class"), F.first("n_shingles").alias("n"), F.first("cells").alias("cells"),
             F.first("odd").alias("odd")),
        "shingle-classes")
    sets, largest = classes.agg(F.count("*"), F.max("n")).first()
    if not sets:
        return digests.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    in_order = "partition by entry order by doc_id"
    shared = (
        _entries(docs, width, percent, bands(percent, 1 << sets.bit_length(), 2 * largest))
        .select("entry", "doc_id", "spare", F.expr(f"lag(doc_id) over ({in_order})").alias("before"),
                F.expr(f"lead(doc_id) over ({in_order})").alias("after"))
        .where("before is not null or after is not null").select("entry", "doc_id", "spare")
    )
    class_of = (digests.where("n_shingles > 0 and doc_id is not null").select("doc_id", "set_id")
                .join(classes.select("set_id", "class", "n"), "set_id").select("doc_id", "class", "n"))
    members = stored(shared.join(class_of, "doc_id").select("entry", "class", "n", "spare").distinct(),
                     "shingle-buckets")
    in_order = "partition by entry order by class"
    near = (
        members.select(F.col("class").alias("b"), "n",
                       F.expr(f"lag(struct(class as a, n as m)) over ({in_order})").alias("before"),
                       F.expr(f"first(struct(class as a, n as m)) over ({in_order})").alias("first"))
        .select("b", "n", F.explode(F.array("before", "first")).alias("partner"))
        .select("partner.a", "b", "n", "partner.m").where("a < b")
    )
    fits = f"100L * least(n, m) >= {percent}L * greatest(n, m)"
    first_pairs = stored(near.where(fits).select("a", "b").distinct(), "shingle-pairs")
    links = _similar(stored(_possible(first_pairs, classes, percent), "shingle-possible"), docs, width, percent)
    groups = connected_components(links)
    labelled = (members.join(groups, F.col("class") == F.col("node"), "left")
                .select("entry", "class", "n", "spare", F.coalesce("component", "class").alias("component")))
    mixed = (labelled.select("entry", "component").distinct().groupBy("entry").count().where("count > 1")
             .select("entry", (F.col("count") > CROWD).alias("crowded")))
    open_members = stored(labelled.join(mixed, "entry").withColumn("kind", F.shiftrightunsigned("entry", 56)),
                          "shingle-open")
    needy = (open_members.where("crowded").groupBy("class", "kind").agg(F.count("*").alias("n"), F.max("spare").alias("spare"))
             .where("n > spare").select("class", "kind"))
    compared = open_members.where("not crowded").unionByName(
        open_members.where("crowded").join(needy, ["class", "kind"], "left_semi"), allowMissingColumns=True)
    compared = stored(compared.withColumn("entry", F.expr(BY_HASH)), "shingle-open")
    least = compared.groupBy("class").agg(F.slice(F.sort_array(F.collect_set("entry")), 1, LEAST).alias("least"))
    compared = stored(compared.join(classes.select("class", "odd"), "class").join(least, "class"), "shingle-open")
    a = compared.select("entry", F.col("class").alias("a"), "n", F.col("component").alias("x"), F.col("odd").alias("p"),
                        F.col("least").alias("u"))
    b = compared.select("entry", F.col("class").alias("b"), F.col("n").alias("m"), F.col("component").alias("y"),
                        F.col("odd").alias("q"), F.col("least").alias("v"))
    changed = " + ".join(f"bit_count(p[{i}] ^ q[{i}])" for i in range(CELLS // 64))
    rest = (a.join(b, "entry")
            .where(f"x < y and {fits} and {100 + percent}L * ({changed}) <= {100 - percent}L * (n + m) "
                   "and coalesce(array_min(array_intersect(u, v)) = entry, true)")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
            .join(first_pairs, ["a", "b"], "left_anti"))
    rest = stored(_possible(rest, classes, percent), "shingle-possible")
    more = None if rest.isEmpty() else _similar(rest, docs, width, percent)
    if more is not None and not more.isEmpty():
        groups = connected_components(
            more.unionByName(groups.select(F.col("component").alias("a"), F.col("node").alias("b"))))
    found = (classes.join(groups, F.col("class") == F.col("node"), "left")
             .select("set_id", F.coalesce("component", "class").alias("component")))
    return (digests.join(found, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def one_of_each_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without those that link to one of smaller id, with all their columns.
    Rows that repeat the id of a document that stays do so too, as do null ids."""
    later = similar_groups(docs, width, percent).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(docs.columns)
