"""Byte-level BPE encoding and decoding with a given table of merge ranks.

A text is cut by the vocabulary's split pattern. Within a piece, a segment tree over the
byte positions holds the rank of the pair that starts there; its root is the leftmost pair
of least rank. A merge changes three positions, so a piece of n bytes takes O(n log n) even
when it is one long run of white space. Frequent pieces are kept in a bounded table.

Defined results: a null or empty text has no ids and decodes to nothing; each row is
handled by itself, so repeated rows and null ids are kept; other columns are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from adlens.llm.common import blocks, lists_of, texts_of

# Split pattern published with the 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NO_PAIR = 1 << 62
# Children of a node of the segment tree.
FAN_OUT = 32


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file, one ``<base64> <rank>`` a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> tuple[int, ...]:
    """The ids of one piece: the adjacent pair of least rank merges first, the leftmost on ties."""
    if piece in ranks:
        return (ranks[piece],)
    n, rank_of = len(piece), ranks.get
    # keys[i]: rank and place of the pair whose first token starts at i.
    keys = [_NO_PAIR if (rank := rank_of(piece[i:i + 2])) is None else rank * n + i for i in range(n - 1)]
    tree = [keys]
    while len(tree[-1]) > FAN_OUT:
        tree.append([min(tree[-1][i:i + FAN_OUT]) for i in range(0, len(tree[-1]), FAN_OUT)])
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    while (least := min(tree[-1])) != _NO_PAIR:
        left = least % n
        right = end[left]
        stop = end[left] = end[right]
        keys[left] = _NO_PAIR
        if stop < n:
            before[stop] = left
            keys[right] = _NO_PAIR
            if (rank := rank_of(piece[left:end[stop]])) is not None:
                keys[left] = rank * n + left
        elif right < n - 1:
            keys[right] = _NO_PAIR
        changed = (left, right)
        if left:
            first = before[left]
            rank = rank_of(piece[first:stop])
            keys[first] = _NO_PAIR if rank is None else rank * n + first
            changed = (first, left, right)
        if len(tree) > 1:
            for place in changed:
                for below, above in zip(tree, tree[1:]):
                    place //= FAN_OUT
                    if place < len(above):
                        above[place] = min(below[place * FAN_OUT:(place + 1) * FAN_OUT])
    ids, i = [], 0
    while i < n:
        ids.append(ranks[piece[i:end[i]]])
        i = end[i]
    return tuple(ids)


class PieceTable(dict):
    """Pieces and their ids; a missing piece is encoded, and a full table starts anew."""

    def __init__(self, ranks: dict[bytes, int], most: int = 300_000):
        super().__init__()
        self.ranks, self.most = ranks, most

    def __missing__(self, piece: str) -> tuple[int, ...]:
        if len(self) >= self.most:
            self.clear()
        ids = merge_piece(piece.encode(), self.ranks)
        if len(piece) <= 64:
            self[piece] = ids
        return ids


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN,
           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row ``(id, ids)`` per input row, with the token ids of the whole text."""
    # The table has a fixed size (one vocabulary), whatever the size of the input.
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces_of, table = regex.compile(pattern).findall, PieceTable(shared.value)
        for batch in blocks(batches, text_column, 2 << 20):
            rows = [np.fromiter(chain.from_iterable(map(table.__getitem__, pieces_of(t))), np.int32)
                    for t in texts_of(batch, text_column)]
            ids = lists_of(np.concatenate(rows), map(len, rows), pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], names=[id_column, "ids"])

    columns = docs.select(id_column, text_column)
    id_type = columns.schema[0].dataType.simpleString()
    return columns.mapInArrow(run, f"`{id_column}` {id_type}, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids_column: str = "ids") -> DataFrame:
    """The same rows with a column ``decoded``: the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in batches:
            column = batch.column(ids_column)
            # Without nulls, whose places in the joined values are undefined.
            ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0))]).tolist()
            values = column.flatten().to_numpy()
            texts = [b"".join(map(token, values[a:b].tolist())) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    columns = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema)
    return columns.mapInArrow(run, f"{schema}, decoded binary")
