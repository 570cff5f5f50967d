"""Finds texts that hold benchmark questions, also with other numbers, names or units.

Words become templates: numbers, capitalised words and units turn into typed placeholders.
Runs of template words are joined by hash with those of the benchmark. So that copies in any
letter case are found, every run is also looked up with its capitalised words spelled out in
one letter case, and with its numbers and units, too, if few other words are in it. (Where a
text is all in capitals or has none, names cannot be told from other words, so only numbers
and units may differ there.)

Runs of one document that match an item at the same distance are then taken together, and
count if the slots agree: each name, number or unit of the item must stand for one and the
same value throughout. Where they do not agree, the runs that equal the item's word for word
still count. A document leaks an item when the counted runs make up enough of it, or when it
quotes a long stretch of the item word for word, however long the item is.

Defined results: null and empty texts match nothing; items with fewer words than a run are
looked for as a whole; repeated documents of one id count as one; rows with a null id are
left out of the pairs, and kept by :func:`without_leaks`; other columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.common import blocks, texts_of

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"
UNITS = frozenset("""
    mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons
    pound pounds ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours
    day days week weeks month months year years dollar dollars cent cents euro euros percent degrees mph kmh
""".split())
NUMBER_WORDS = frozenset("""
    two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen
    nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split())
_EDGES = re.compile(r"^\W+|\W+$")


@dataclass(frozen=True)
class Settings:
    """``window`` words a run; placeholders stand only in runs with ``least_words`` other words; a leak
    covers ``least_share`` of an item's runs or quotes ``quote`` of its words in a row. ``block`` bounds
    how many runs are sent to each task."""

    window: int = 6
    least_words: int = 2
    least_share: float = 0.5
    quote: int = 13
    block: int = 2_000_000


PLAIN, NAMED, COUNTED = 1, 2, 3
_KINDS = {"": 0, NAME: NAMED, NUMBER: COUNTED, UNIT: COUNTED}


def template_word(bare: str, lower: str) -> str:
    """A word's placeholder, or the word in one letter case; ``bare`` has no outer punctuation."""
    if not bare.isalpha() and any(c.isdigit() for c in bare) or lower in NUMBER_WORDS:
        return NUMBER
    if lower in UNITS:
        return UNIT
    if bare[:1].isupper():
        return NAME
    return lower


class _Words(dict):
    """Numbers the words that occur in texts.

    By number, it has the words without outer punctuation in one letter case (``bare``), their
    ``kinds`` (0 for no word), and three hashes of each: of its template word, of the same with
    names spelled out, and of the bare word.
    """

    def __init__(self):
        super().__init__()
        self.bare, self.kinds, self.hashes = [], array("B"), array("Q")

    def __missing__(self, word: str) -> int:
        bare = word if word.isalpha() else _EDGES.sub("", word)
        lower = bare.casefold()
        template = template_word(bare, lower)
        kind = _KINDS.get(template, PLAIN)
        self.bare.append(lower)
        self.kinds.append(kind)
        own = xxhash.xxh3_64_intdigest(lower)
        general = own if kind == PLAIN else xxhash.xxh3_64_intdigest(template)
        self.hashes.extend((general, general if kind == COUNTED else own, own))
        number = self[word] = len(self.bare) - 1
        return number

    def read(self, text: str) -> np.ndarray:
        """The numbers of the words of a text that have letters or digits."""
        words = text.split()
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return numbers[np.frombuffer(self.kinds, np.uint8)[numbers] > 0] if words else numbers

    def runs(self, numbers: np.ndarray, width: int, least_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of the runs of ``width`` words: each with its names spelled out, and
        those with names and enough plain words also as templates."""
        n = len(numbers) - width + 1
        if n <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = np.ascontiguousarray(np.frombuffer(self.hashes, np.uint64).reshape(-1, 3)[numbers].T)
        code = np.full((3, n), width, np.uint64)
        for k in range(width):
            code = (code ^ (code >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[:, k:k + n]
        kinds = np.frombuffer(self.kinds, np.uint8)[numbers]
        plain, named = (np.concatenate([[0], np.cumsum(kinds == kind)]) for kind in (PLAIN, NAMED))
        plain, named = plain[width:] - plain[:n], named[width:] - named[:n]
        least = min(least_words, width)
        templates = np.flatnonzero((named > 0) & (plain >= least))
        spelled = np.where(plain + named >= least, code[1], code[2])
        return (np.concatenate([np.arange(n), templates]),
                np.concatenate([spelled, code[0][templates]]).view(np.int64))


_RUN = "run long, width int, start int, words array<string>"


def _runs(texts: DataFrame, id_column: str, settings: Settings, widths: list[int] = (), wanted=None) -> DataFrame:
    """``(id, run, width, start, words)`` of the runs of documents whose hash is among ``wanted``.

    Without ``wanted``, all runs of benchmark items, with null for words that are no slots; an
    item shorter than a run is one run of its own width.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, known = _Words(), None if wanted is None else wanted.value
        for batch in blocks(batches, "text", 2 << 20):
            out = {id_column: [], "run": [], "width": [], "start": [], "words": []}
            for row, text in zip(batch.column(id_column).to_pylist(), texts_of(batch, "text")):
                if len(table) > 300_000:
                    table = _Words()
                numbers = table.read(text)
                for width in widths if known is not None else {min(settings.window, len(numbers))} - {0}:
                    starts, runs = table.runs(numbers, width, settings.least_words)
                    if known is not None and len(runs):
                        place = np.minimum(np.searchsorted(known, runs), len(known) - 1)
                        hit = known[place] == runs
                        starts, runs = starts[hit], runs[hit]
                    for start, run in zip(starts.tolist(), runs.tolist()):
                        out[id_column].append(row)
                        out["run"].append(run)
                        out["width"].append(width)
                        out["start"].append(start)
                        out["words"].append([None if known is None and table.kinds[w] == PLAIN else table.bare[w]
                                             for w in numbers[start:start + width].tolist()])
            yield pa.RecordBatch.from_pydict(out, pa.schema([
                (id_column, pa.int64()), ("run", pa.int64()), ("width", pa.int32()), ("start", pa.int32()),
                ("words", pa.list_(pa.string()))]))

    return texts.select(F.col(id_column).cast("long"), "text").mapInArrow(cut, f"{id_column} long, {_RUN}")


def leaks(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``(doc_id, item_id, share, changed)``: the items that a document holds, how much of each,
    and how many of its slots have another value there.

    ``docs (doc_id, text)``, ``benchmark (item_id, text)``. Runs of documents that no item
    has are dropped where they are made; for that each task gets the hashes of the items'
    runs, at most ``settings.block`` at a time, with a pass over the documents for each block.
    """
    spark = docs.sparkSession
    items = _runs(benchmark.where("item_id is not null"), "item_id", settings).persist()
    total, widths = items.agg(F.count_distinct("run"), F.collect_set("width")).first()
    found = None
    for block in range(-(-total // settings.block)):
        part = items.where(F.pmod("run", F.lit(-(-total // settings.block))) == block)
        hashes = np.sort(np.array([r[0] for r in part.select("run").distinct().collect()], np.int64))
        runs = _runs(docs.where("doc_id is not null"), "doc_id", settings, sorted(widths),
                     spark.sparkContext.broadcast(hashes))
        found = runs if found is None else found.unionByName(runs)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, share double, changed int")
    item = items.select("item_id", "run", "width", F.col("start").alias("item_start"), F.col("words").alias("item_words"))
    pairs = F.filter(F.zip_with("item_words", "words", lambda a, b: F.struct(a.alias("theirs"), b.alias("ours"))),
                     lambda s: s["theirs"].isNotNull())
    equal = F.forall("pairs", lambda s: s["theirs"] == s["ours"])
    # A quote is a row of equal runs, each one word after the last.
    more = max(settings.quote - settings.window, 0)
    quoted = F.size(F.filter("equal", lambda start, i: F.get("equal", i + more) == start + more)) > 0
    agree = F.size("slots") == F.size(F.array_distinct("slots.theirs"))
    aligned = (
        found.distinct().join(item, ["run", "width"]).withColumn("pairs", pairs)
        .groupBy("doc_id", "item_id", (F.col("start") - F.col("item_start")).alias("distance"))
        .agg(F.collect_set("item_start").alias("all"),
             F.array_sort(F.collect_set(F.when(equal, F.col("item_start")))).alias("equal"),
             F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("slots"))
        .select("doc_id", "item_id", quoted.alias("quoted"), F.when(agree, F.col("all")).otherwise(F.col("equal")).alias("starts"),
                F.when(agree, F.size(F.filter("slots", lambda s: s["theirs"] != s["ours"]))).otherwise(0).alias("changed"))
    )
    # Runs with few plain words match only if their names are the same, so the share is also
    # taken of the other runs alone.
    free = F.size(F.filter("words", F.isnull)) >= F.least(F.lit(settings.least_words), F.col("width"))
    sizes = items.groupBy("item_id").agg(F.count_distinct("start").alias("runs"),
                                         F.collect_set(F.when(free, F.col("start"))).alias("free"))
    share = F.greatest(F.size("starts") / F.col("runs"),
                       F.try_divide(F.size(F.array_intersect("starts", "free")), F.size("free")))
    return (aligned.groupBy("doc_id", "item_id")
            .agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"),
                 F.max("changed").alias("changed"), F.max("quoted").alias("quoted"))
            .join(sizes, "item_id").withColumn("share", share)
            .where((F.col("share") >= settings.least_share) | F.col("quoted"))
            .select("doc_id", "item_id", "share", "changed"))


def without_leaks(docs: DataFrame, benchmark: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return docs.join(leaks(docs, benchmark, settings).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
