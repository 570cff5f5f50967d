"""Column expressions built only from Spark's own functions, so they stay inside
whole-stage code generation: blank tests, number parsing, geohash cells and JSON areas."""

from adlens.functions.geo import cell_index, geohash_from_indexes, in_country_box
from adlens.functions.json_areas import areas_from_response
from adlens.functions.numbers import (
    double_text_is_valid,
    int_text_is_valid,
    parse_double_text,
    parse_int_text,
)
from adlens.functions.text import is_blank, not_blank, strip_trailing, utf16_length

__all__ = [
    "areas_from_response",
    "cell_index",
    "double_text_is_valid",
    "geohash_from_indexes",
    "in_country_box",
    "int_text_is_valid",
    "is_blank",
    "not_blank",
    "parse_double_text",
    "parse_int_text",
    "strip_trailing",
    "utf16_length",
]
