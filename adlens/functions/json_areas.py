"""Business-area names from a reverse-geocoder JSON answer.

The answer looks like
``{"status": 1, "regeocode": {"addressComponent": {"businessAreas": [{"name": ...}]}}}``.
The result is the names of the area objects joined by commas, in order, with ``null``
for an object without a name. It is '' when the text is NULL or not JSON, when the
status is absent or reads as 0, or when a level is missing, of the wrong kind or empty.
Items that are not JSON objects are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _kind_is(value: Column, kind: str) -> Column:
    return F.coalesce(F.schema_of_variant(value).startswith(kind), F.lit(False))


def parsed_answer(response: Column) -> Column:
    """The answer as the only element of an array, NULL if the text is not JSON.

    The parser stops after the first value, whatever follows. So the text is parsed as the
    element of an array and as the value of an object: text that closes one of them early is
    invalid in the other.
    """
    in_object = F.try_parse_json(F.concat(F.lit('{"answer":'), response, F.lit("}")))
    return F.when(in_object.isNotNull(), F.try_parse_json(F.concat(F.lit("["), response, F.lit("]"))))


def _status_is_good(answer: Column) -> Column:
    status = F.try_variant_get(answer, "$[0].status", "string")
    return (F.try_variant_get(answer, "$[1]", "variant").isNull() & status.isNotNull()
            & ~status.rlike(r"\A\s*[+-]?0+\s*\z"))


def is_answered(response: Column) -> Column:
    """Whether the service answered, even if it names no area; never NULL."""
    return F.coalesce(_status_is_good(parsed_answer(response)), F.lit(False))


def areas_from_response(response: Column, missing_name: str = "null") -> Column:
    """Comma-joined area names of one answer; never NULL."""
    answer = parsed_answer(response)

    def part(path: str, kind: str = "variant") -> Column:
        return F.try_variant_get(answer, path, kind)

    levels = "$[0].regeocode", "$[0].regeocode.addressComponent"
    areas = f"{levels[1]}.businessAreas"
    usable = (
        _status_is_good(answer) & _kind_is(part(levels[0]), "OBJECT") & _kind_is(part(levels[1]), "OBJECT")
        & _kind_is(part(areas), "ARRAY")
    )
    objects = F.filter(part(areas, "array<variant>"), lambda item: _kind_is(item, "OBJECT"))
    names = F.transform(
        objects, lambda o: F.coalesce(F.try_variant_get(o, "$.name", "string"), F.lit(missing_name)))
    return F.when(usable, F.coalesce(F.array_join(names, ","), F.lit(""))).otherwise(F.lit(""))
