"""Strict validation of JSON bodies and type casting of their field values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, TimestampType

from pitwall.functions.clock import parse_iso_timestamp

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps each target column type to a regex of the variant types it accepts.
_ACCEPTED_VARIANT_TYPES = {
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
    "string": "STRING",
}


def is_array_of_objects(body: str) -> Column:
    """Check that the body is a well-formed JSON array of objects with no trailing content. Never returns null."""
    # Spark's parser stops after the first value. Wrapping the body in an array forces it to read through to a
    # trailing sentinel, which the body cannot spoof because it is the body's own hash.
    sentinel = F.xxhash64(body).cast("string")
    wrapped = F.concat(F.lit("["), body, F.lit(',[{"_":"'), sentinel, F.lit('"}]]'))
    parsed = F.from_json(
        wrapped, "array<array<struct<_: string>>>", _STRICT_JSON_OPTIONS
    )

    def is_well_formed(arrays: Column) -> Column:
        has_sentinel = F.get(F.get(arrays, 1), 0)["_"] == sentinel
        return has_sentinel & F.forall(
            F.get(arrays, 0), lambda record: record.isNotNull()
        )

    # Binding the result to a lambda variable parses the body once rather than once per reference.
    return F.coalesce(F.exists(F.array(parsed), is_well_formed), F.lit(False))


def cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a JSON type mismatch or an out-of-range value.

    Strings are never coerced to numbers, or numbers to strings.
    """
    if isinstance(data_type, TimestampType):
        return parse_iso_timestamp(_cast_scalar(value, "string"))
    if isinstance(data_type, ArrayType):
        items = F.try_variant_get(value, "$", "array<variant>")
        element_type = data_type.elementType
        all_castable = F.forall(
            items,
            lambda x: x.isNull()
            | F.is_variant_null(x)
            | cast_variant(x, element_type).isNotNull(),
        )
        return F.when(
            all_castable, F.transform(items, lambda x: cast_variant(x, element_type))
        )
    return _cast_scalar(value, data_type.simpleString())


def _cast_scalar(value: Column, type_name: str) -> Column:
    is_accepted_type = F.schema_of_variant(value).rlike(
        f"^(?:{_ACCEPTED_VARIANT_TYPES[type_name]})"
    )
    return F.when(is_accepted_type, F.try_variant_get(value, "$", type_name))
