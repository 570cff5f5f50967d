"""Geohash cells and the country box, as arithmetic on longs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adlens.functions.text import ident
from adlens.schema import GEOHASH_PRECISION, LAT_RANGE, LON_RANGE

# Base-32 alphabet of geohash text.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def in_country_box(lon: Column, lat: Column) -> Column:
    """Bounds included; NaN and NULL fail. Never NULL."""
    inside = (
        lon.between(*LON_RANGE) & lat.between(*LAT_RANGE) & ~F.isnan(lon) & ~F.isnan(lat)
    )
    return F.coalesce(inside, F.lit(False))


def cell_index(value: Column, low: float, span: float, bits: int) -> Column:
    """Index of the ``2**bits`` equal slices of ``[low, low + span]`` holding ``value``;
    the top edge falls in the top slice."""
    top = (1 << bits) - 1
    idx = F.floor((value - F.lit(low)) / F.lit(span) * F.lit(float(1 << bits)))
    return F.least(F.greatest(idx, F.lit(0)), F.lit(top)).cast("long")


def geohash_bits(precision: int = GEOHASH_PRECISION) -> tuple[int, int]:
    """Bits of longitude and latitude in a geohash of ``precision`` characters."""
    total = 5 * precision
    return (total + 1) // 2, total // 2


def geohash_from_indexes_sql(x: str, y: str, precision: int = GEOHASH_PRECISION) -> str:
    """Geohash text from longitude and latitude slice indexes (see :func:`cell_index`).

    Bit j of the interleaved code, counted from the top, is a longitude bit for even j
    and a latitude bit for odd j; every character spells five consecutive bits.
    """
    lon_bits, lat_bits = geohash_bits(precision)
    chars = []
    for k in range(precision):
        bits = []
        for i in range(5):
            j = 5 * k + i
            src, width = (x, lon_bits) if j % 2 == 0 else (y, lat_bits)
            bits.append(f"shiftleft(shiftright({src}, {width - 1 - j // 2}) & 1, {4 - i})")
        chars.append(f"substring('{GEOHASH_ALPHABET}', CAST(({' | '.join(bits)}) + 1 AS INT), 1)")
    return "concat(" + ", ".join(chars) + ")"


def geohash_from_indexes(x: str, y: str, precision: int = GEOHASH_PRECISION) -> Column:
    """Geohash text from two columns of slice indexes."""
    return F.expr(geohash_from_indexes_sql(ident(x), ident(y), precision))
