"""JSON handling on top of Spark's VARIANT type.

Records are parsed once into a variant; fields are then read by path, which
does not parse the text again. Unknown fields stay in the variant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT_START = r"^\s*\{"


def parse_object(text: Column) -> Column:
    """Variant of a JSON object; null for null text, invalid JSON or a non-object."""
    return F.when(text.rlike(_OBJECT_START), F.try_parse_json(text))


def get(v: Column, path: str, type_: str = "string") -> Column:
    """Field at a JSON path, cast to a Spark type; null when absent or not castable."""
    return F.try_variant_get(v, path, type_)


def present(v: Column, path: str) -> Column:
    """True when the path exists and its value is not JSON null."""
    x = F.try_variant_get(v, path, "variant")
    return F.coalesce(x.isNotNull() & ~F.is_variant_null(x), F.lit(False))


def as_map(v: Column) -> Column:
    """The top level of an object variant as map<string, variant>; null otherwise."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(as_map(v).isNotNull(), F.lit(False))


def variant_kind(v: Column) -> Column:
    """Upper-case type name of a variant value: BIGINT, DECIMAL(..), DOUBLE, STRING,
    BOOLEAN, VOID (JSON null), OBJECT<..>, ARRAY<..>."""
    return F.schema_of_variant(v)


def is_scalar(v: Column) -> Column:
    k = variant_kind(v)
    return ~(k.startswith("OBJECT") | k.startswith("ARRAY") | (k == "VOID"))


def to_json_text(v: Column) -> Column:
    """JSON text of a variant; SQL null for SQL null and for JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), F.to_json(v))


def put_text(obj: Column, key: str, text: Column) -> Column:
    """JSON text of an object variant with `key` set to `text` (a string), or with
    `key` removed when `text` is null. Other members keep their values."""
    kept = F.map_filter(as_map(obj), lambda k, _: k != F.lit(key))
    with_key = F.map_concat(kept, F.create_map(F.lit(key), text.cast("variant")))
    return F.to_json(F.when(text.isNull(), kept).otherwise(with_key))


def set_nested_text(obj: Column, outer: str, inner: str, text: Column) -> Column:
    """JSON text of `obj` with obj[outer][inner] replaced by the string `text`."""
    top = F.map_filter(as_map(obj), lambda k, _: k != F.lit(outer))
    inner_map = F.map_filter(
        F.try_variant_get(obj, f"$.{outer}", "map<string,variant>"),
        lambda k, _: k != F.lit(inner),
    )
    new_inner = F.to_variant_object(
        F.map_concat(inner_map, F.create_map(F.lit(inner), text.cast("variant")))
    )
    return F.to_json(F.map_concat(top, F.create_map(F.lit(outer), new_inner)))


def integer_text(text: Column) -> Column:
    """bigint from text that is an integer, else null."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))
