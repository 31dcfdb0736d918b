"""Compact JSON text built and read with Spark's JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_object(**fields: Column) -> Column:
    """Compact JSON object text with the keys in the given order.

    A NULL value keeps its key and is written as ``null``.
    """
    return F.to_json(
        F.struct(*[c.alias(k) for k, c in fields.items()]), {"ignoreNullFields": "false"}
    )


def json_string_field(doc: Column, key: str) -> Column:
    """String value of a top-level key of a JSON object, escapes decoded.

    NULL for a JSON null, a missing key, a non-string value, or text that is
    not a JSON object.
    """
    parsed = F.try_parse_json(doc)
    is_object = F.startswith(F.schema_of_variant(parsed), F.lit("OBJECT"))
    field = F.try_variant_get(parsed, f"$.{key}", "variant")
    is_string = F.schema_of_variant(field) == F.lit("STRING")
    return F.when(is_object & is_string, F.variant_get(field, "$", "string"))
