"""Connected components of a graph too large for one machine, by randomised contraction.

In every round each node moves to one node of its neighbourhood (itself included), and edges are
redrawn between the nodes moved to. In every other round that is the least node, which folds up
stars at once; in between it is the one of least hash, salted by the round, which shrinks a
graph of any shape by a constant share. So a long chain takes a logarithmic number of rounds. Nodes with very many neighbours are safe: no step gathers a
neighbourhood, minima are partly taken before each shuffle, and joins on such a node read
stored tables, whose skewed partitions adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.working import materialize


def _moves(edges: DataFrame, number: int) -> DataFrame:
    """``(node, into)``: where each node of the graph moves in a round."""
    def ranked(node: str):
        rank = F.xxhash64(F.lit(number), node) if number % 2 else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(node).alias("node"))

    both = edges.select("a", ranked("b").alias("to")).unionByName(edges.select(F.col("b").alias("a"), ranked("a").alias("to")))
    nearest = both.groupBy("a").agg(F.min("to").alias("to"))
    return nearest.select(F.col("a").alias("node"), F.least("to", ranked("a"))["node"].alias("into"))


def _redraw(edges: DataFrame, moves: DataFrame) -> DataFrame:
    """The edges between the nodes moved to, without loops and repeats."""
    ends = (edges.join(moves.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(moves.select(F.col("node").alias("b"), F.col("into").alias("y")), "b"))
    return ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the edges ``(a, b)``: the least node that can be
    reached from it. Loops and repeated edges change nothing; ends must not be NULL."""
    rounds = []
    edges = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    if edges.isEmpty():
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    while not edges.isEmpty():
        rounds.append(materialize(_moves(edges, len(rounds)), "moves"))
        edges = materialize(_redraw(edges, rounds[-1]), "edges")
    # Follow the moves from the last round back to the first.
    reached = rounds.pop()
    while rounds:
        onward = reached.select(F.col("node").alias("into"), F.col("into").alias("last"))
        reached = rounds.pop().join(onward, "into", "left").select("node", F.coalesce("last", "into").alias("into"))
    reached = materialize(reached, "reached")
    least = materialize(reached.groupBy("into").agg(F.min("node").alias("component")), "components")
    return reached.join(least, "into").select("node", "component")
