"""Lookup joins against side tables whose size is checked before broadcasting.

A side table is shipped to every task only when its input files add up to at most
``max_bytes``. Every lookup side in this library is built from its inputs by
projections, filters, de-duplicating aggregations and unions or joins on unique keys,
so it never holds more rows than its inputs: the file size bounds it. Larger sides
are joined by shuffle, where adaptive execution splits skewed keys of the log side.
Sides with no input files (built in memory) are bounded by a short row count instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.sources.files import total_size

# Compressed input size up to which a side table is broadcast.
DEFAULT_BROADCAST_MAX_BYTES = 64 * 1024 * 1024
# Row bound for in-memory sides.
DEFAULT_BROADCAST_MAX_ROWS = 2_000_000


def fits_broadcast(side: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
                   max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> bool:
    """True when ``side`` is provably small enough to broadcast."""
    files = side.inputFiles()
    if files:
        return total_size(files, stop_above=max_bytes) <= max_bytes
    return side.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(side: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Marks ``side`` for broadcast only when :func:`fits_broadcast` proves it small."""
    return F.broadcast(side) if fits_broadcast(side, max_bytes) else side


# Salts of a streaming lookup whose side table is too large to broadcast.
STREAM_SALTS = 16


def lookup(
    big: DataFrame,
    side: DataFrame,
    on: str | list[str],
    how: str = "left",
    max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES,
    salts: int = STREAM_SALTS,
) -> DataFrame:
    """Equi-join of a large table to a keyed side table, broadcasting it when small.

    A batch join of a larger side is left to adaptive execution, which splits skewed
    keys. A streaming join has no adaptive execution, so there the side is replicated
    over ``salts`` salts and each row of ``big`` takes one by a hash of the whole row: a
    key holding a large share of the events is spread over ``salts`` tasks.
    """
    if fits_broadcast(side, max_bytes):
        return big.join(F.broadcast(side), on=on, how=how)
    if not big.isStreaming or salts <= 1:
        return big.join(side, on=on, how=how)
    keys = [on] if isinstance(on, str) else list(on)
    salted_big = big.withColumn("_salt", F.pmod(F.hash(*big.columns), F.lit(salts)))
    salted_side = side.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_big.join(salted_side, on=keys + ["_salt"], how=how).drop("_salt")
