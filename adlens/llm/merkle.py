"""Merkle trees over the rows of a table: one per group, and one over the groups' roots.

Nodes carry the interval of leaf ranks that they cover. Levels are handled in buckets of six:
a block is a node with all that it covers six levels down, at most 729 nodes, whatever the size
of the tree. Going up, each block gives one node to the next bucket. Going down, a node finds
its ancestors with a join on the block whose interval contains it, and its siblings are what
is left of their parent's interval without its own. The siblings on the way to the root are
the proof that a row belongs to the tree.

Defined results: a null is hashed as ``-``; a null group comes first and is not the group '';
rows of a group are ordered by id, nulls first, then by their digest, so repeated rows are
leaves of their own; an empty table has no proofs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.common import stored

FAN_OUT = 3
BUCKET_LEVELS = 6
BLOCK = FAN_OUT ** BUCKET_LEVELS
_STEP = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of the values, each with its length in bytes."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and the siblings on its way lead to."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def _levels(digests: list[str], height: int) -> list[list[str]]:
    """The nodes of a block, level by level, up to its top."""
    levels = [digests]
    for _ in range(height):
        nodes = levels[-1]
        levels.append([hashlib.sha256("".join(nodes[i:i + FAN_OUT]).encode()).hexdigest()
                       for i in range(0, len(nodes), FAN_OUT)])
    return levels


def _height(nodes: int) -> int:
    """Levels that a block has above its nodes, for a tree with so many nodes on their level."""
    height = 0
    while height < BUCKET_LEVELS and FAN_OUT ** height < nodes:
        height += 1
    return height


def _siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """The siblings of a node and of its ancestors in the block, on its left and on its right."""
    path = []
    for nodes in levels[:-1]:
        first = place - place % FAN_OUT
        path.append(("".join(nodes[first:place]), "".join(nodes[place + 1:first + FAN_OUT])))
        place //= FAN_OUT
    return path


def _ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``low``, a node's place in its tree, and ``nodes``, the number of nodes in the tree.

    Rows are dealt out by ranges, so a tree that holds most rows is spread over many tasks; the
    join that adds up the tasks' counts has one key for each tree and task.
    """
    placed = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("at", F.monotonically_increasing_id()), "merkle-order")
    placed = placed.withColumn("part", F.shiftright("at", 33))
    tree = Window.partitionBy("tree")
    earlier = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = (placed.groupBy("part", "tree").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
            .select("part", "tree", (F.coalesce(earlier, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("nodes")))
    return placed.join(runs, ["part", "tree"]).withColumn("low", F.col("at") + F.col("shift"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """``(tree, block, nodes, members)``: the nodes of a level, by block."""
    members = F.sort_array(F.collect_list(F.struct("low", "digest", "row"))).alias("members")
    return stored(nodes.groupBy("tree", F.floor(F.col("low") / BLOCK).alias("block"))
                  .agg(F.first("nodes").alias("nodes"), members), "merkle-blocks")


def _tops(blocks: DataFrame) -> DataFrame:
    """The top of each block, as a node of the next bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tops = [_levels(digests, _height(n))[-1][0]
                    for digests, n in zip(batch.column("digests").to_pylist(), batch.column("nodes").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(tops, pa.string())], ["tree", "low", "nodes", "digest"])

    return (blocks.select("tree", F.col("block").alias("low"), "nodes", F.col("members.digest").alias("digests"))
            .mapInArrow(run, "tree string, low long, nodes long, digest string")
            .withColumn("nodes", F.ceil(F.col("nodes") / BLOCK)).withColumn("row", F.lit(None).cast("int")))


def _spread(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``(tree, low, digest, row, subroot, path)`` of the members of each block, given what stands
    above it."""
    row_type = blocks.schema["members"].dataType.elementType["row"].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(whole.num_rows):
                block = whole.slice(k, 1)
                members = block.column("members").flatten()
                low, digest, row = members.flatten()
                levels = _levels(digest.to_pylist(), _height(block.column("nodes")[0].as_py()))
                upper = [(s["before"], s["after"]) for s in block.column("path")[0].as_py()]
                paths = [_siblings(levels, place) + upper for place in range(len(members))]
                same = pa.array(np.zeros(len(members), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [block.column("tree").take(same), low, digest, row, block.column("subroot").take(same),
                     pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))],
                    ["tree", "low", "digest", "row", "subroot", "path"])

    own = above.select("tree", F.col("low").alias("block"), "subroot", "path")
    return blocks.join(own, ["tree", "block"]).select("tree", "nodes", "members", "subroot", "path").mapInArrow(
        run, f"tree string, low long, digest string, row {row_type.simpleString()}, subroot string, path {_STEP}")


def _climb(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every bucket, and the root ``(tree, digest)`` of each tree."""
    buckets, nodes = [], leaves
    while True:
        buckets.append(_blocks(nodes))
        nodes = stored(_tops(buckets[-1]), "merkle-nodes")
        if nodes.where("nodes > 1").isEmpty():
            return buckets, nodes.select("tree", "digest")


def _descend(buckets: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with their paths, given ``(tree, subroot, path)`` above the roots."""
    nodes = above.withColumn("low", F.lit(0).cast("long"))
    for blocks in reversed(buckets):
        nodes = _spread(blocks, nodes)
    return nodes


def prove(docs: DataFrame, content: list[str], group: str = "source", id_column: str = "doc_id",
          also: dict[str, Column] | None = None) -> DataFrame:
    """``(id, leaf, subroot, root, path)`` for every row: its digest over the ``content`` columns, the
    roots of its group and of the table, and the siblings on the way, as :func:`fold` takes them.
    ``also`` names further columns to compute from each row and return with its proof."""
    extra = also or {}
    key = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    row = F.struct(F.col(id_column).alias("id"), *[c.alias(f"also_{k}") for k, c in enumerate(extra.values())])
    leaves = docs.select(key.alias("tree"), row_digest(*map(F.col, content)).alias("digest"), row.alias("row"))
    buckets, subroots = _climb(_ranked(leaves, ["row.id", "digest"]))
    groups = subroots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("row"))
    tops, root = _climb(_ranked(groups, ["row"]))
    found = root.first()
    origin = root.select("tree", F.lit("").alias("subroot"), F.array().cast(_STEP).alias("path"))
    above = stored(_descend(tops, origin).select(F.col("row").alias("tree"), F.col("digest").alias("subroot"), "path"), "merkle-groups")
    return _descend(buckets, above).select(
        F.col("row.id").alias(id_column), F.col("digest").alias("leaf"), "subroot",
        F.lit(found.digest if found else None).cast("string").alias("root"), "path",
        *[F.col(f"row.also_{k}").alias(name) for k, name in enumerate(extra)])
