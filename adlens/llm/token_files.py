"""Token ids of documents in ORC files, ordered by document id.

Documents are dealt out by ranges of their id, sorted, encoded and written, so every file holds
one range. ORC stores the ids with integer run-length encoding and keeps, for the document ids,
ranges and Bloom filters in row indexes: a query for some documents skips the other files,
stripes and row groups, and one for all reads stripes side by side.

Defined results: a null or empty text has the end id only; a null document id comes first;
rows with the same id are neighbours, ordered by text; an empty table gives no rows; other
columns are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adlens.llm.common import blocks, lists_of

# A digit or mark that follows a letter is encoded apart from it anyway. Cut there, words with
# different marks are one word to learn. (The lower case of İ ends in a mark that is no letter.)
LETTER_AND_MARK = r"([A-Za-zÀ-ÖØ-öø-įı-ɏ])([!-@\[-`{-~])"


class Encoder:
    """Encodes texts word by word with a vocabulary that drops white space and marks word ends.

    Words are looked up in a table, which keeps only the words at hand when full. Only words that it lacks go
    through the tokenizer: those of letters only in one text, which the word ends cut up again.
    """

    def __init__(self, description: str, most: int = 300_000):
        self.tokenizer, self.most = Tokenizer.from_str(description), most
        suffix = json.loads(description)["model"]["end_of_word_suffix"]
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.places, self.ids, self.starts = {}, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _ids_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words at these places of the table, in a row, and where each word starts."""
        starts = np.concatenate([[0], np.cumsum(np.diff(self.starts)[places])])
        return self.ids[np.repeat(self.starts[places] - starts[:-1], np.diff(starts)) + np.arange(starts[-1])], starts

    def _keep(self, words: list[str]) -> None:
        """Drops all other words from the table."""
        self.ids, self.starts = self._ids_of(np.fromiter(map(self.places.__getitem__, words), np.int64, len(words)))
        self.places = dict(zip(words, range(len(words))))

    def _learn(self, words: list[str]) -> None:
        """Adds words to the table."""
        plain = [w for w in words if w.isalpha()]
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(plain)], add_special_tokens=False)[0].ids, np.int32)
        sizes = np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1)
        if len(sizes) != len(plain):
            plain, ids, sizes = [], ids[:0], sizes[:0]
        known = set(plain)
        other = [w for w in words if w not in known]
        found = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(other, add_special_tokens=False)]
        self.places.update(zip(plain + other, range(len(self.places), len(self.places) + len(words))))
        self.ids = np.concatenate([self.ids, ids, *found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([*sizes, *map(len, found)], dtype=np.int64)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each text followed by ``end_id``, and their numbers."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        spaced = pc.replace_substring_regex(spaced, LETTER_AND_MARK, r"\1 \2")
        # The vocabulary is in lower case. Some accents only join a small letter, so their texts wait for the tokenizer.
        if not pc.any(pc.match_substring_regex(spaced, r"[A-Z]\pM")).as_py():
            spaced = pc.ascii_lower(spaced)
        lists = pc.split_pattern(spaced, " ")
        found = lists.flatten().dictionary_encode()
        distinct = found.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.places]
        if len(self.places) + len(new) > self.most:
            self._keep([w for w in distinct if w in self.places])
        self._learn(new)
        place = np.fromiter(map(self.places.__getitem__, distinct), np.int64, len(distinct))[found.indices.to_numpy()]
        ids, after = self._ids_of(place)
        ends = lists.value_lengths().to_numpy().cumsum()
        return np.insert(ids, after[ends], end_id), np.diff(after[ends], prepend=0) + 1


@lru_cache(maxsize=1)
def _encoder(description: str) -> Encoder:
    """One for each Python worker, which runs many tasks."""
    return Encoder(description)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 1,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encodes the texts with a tokenizer, given as the text of its file, and writes
    ``(id, part, part_start, n_tokens, ids)`` to ``folder``. ``part`` numbers the files by document
    id, and ``part_start`` counts the ids that stand before a document in its file."""
    # One vocabulary, whatever the size of the input.
    description = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in blocks(batches, text_column, 3 << 20):
            ids, sizes = _encoder(description.value).encode(batch.column(text_column), end_id)
            starts = start + np.cumsum(sizes) - sizes
            start += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(len(sizes), part, np.int32)), pa.array(starts), pa.array(sizes),
                 lists_of(ids, sizes, pa.int32())],
                names=[id_column, "part", "part_start", "n_tokens", "ids"])

    ordered = docs.select(id_column, text_column)
    id_type = ordered.schema[0].dataType.simpleString()
    (ordered.repartitionByRange(id_column).sortWithinPartitions(id_column, text_column)
     .mapInArrow(run, f"`{id_column}` {id_type}, part int, part_start long, n_tokens long, ids array<int>")
     .write.option("orc.create.index", "true").option("orc.bloom.filter.columns", id_column).orc(folder))


def read_token_files(spark: SparkSession, folder: str, id_type: str = "bigint", id_column: str = "doc_id") -> DataFrame:
    """``(id, start, n_tokens, ids)``; ``start`` counts the ids of all documents before this one."""
    rows = spark.read.schema(
        f"`{id_column}` {id_type}, part int, part_start long, n_tokens long, ids array<int>").orc(folder)
    # One row for each file.
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size")).select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(F.broadcast(parts), "part").select(
        id_column, (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")
