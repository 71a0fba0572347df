"""Schema inference for JSON objects.

An inferred type describes the JSON seen so far. Unlike a final column type, it uses ``void`` for
values that have always been null, so that a later value can still determine the type.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from smeltery.functions.sql_text import make_unique_names
from smeltery.functions.strict_json import is_json_object

# Without this, variant parsing rejects the whole line if any object has duplicate keys.
SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_LONG_INTEGER = DecimalType(38, 0)
_TOKEN = re.compile(
    r"(?P<name>`(?:[^`]|``)*+`|\w+): |(?P<kind>[A-Z]+)(?:\(\d+,(?P<scale>\d+)\))?|>"
)
_SCALARS = {
    data_type.simpleString().upper(): data_type
    for data_type in (
        NullType(),
        BooleanType(),
        LongType(),
        DoubleType(),
        StringType(),
        VariantType(),
    )
}


def infer_json_schema(line: Column) -> Column:
    """Aggregate lines holding one JSON object into a schema string, or null if none do. Requires ``SETTINGS``."""
    # Variant parsing treats 2.0 as an integer, so insert a nonzero digit to keep it fractional.
    adjusted_line = F.regexp_replace(line, r"\.(?=0++\s*+[,}\]])", ".1")
    record = F.when(
        is_json_object(line),
        F.coalesce(F.try_parse_json(adjusted_line), F.parse_json(F.lit("{}"))),
    )
    return F.nullif(F.schema_of_variant_agg(record), F.lit("VOID"))


def parse_json_schema(schema_string: str) -> DataType:
    """Parse a result of ``infer_json_schema``, such as ``OBJECT<a: ARRAY<BIGINT>>``.

    Spark's own parser is not available on executors.
    """
    tokens = _TOKEN.finditer(schema_string)

    def parse_type() -> DataType:
        token = next(tokens)
        if token["kind"] == "OBJECT":
            struct_type = StructType()
            while name := next(tokens)["name"]:
                struct_type.add(
                    name[1:-1].replace("``", "`") if name.startswith("`") else name,
                    parse_type(),
                )
            return struct_type
        if token["kind"] == "ARRAY":
            element_type, _ = parse_type(), next(tokens)
            return ArrayType(element_type)
        return (
            DecimalType(38, int(token["scale"]))
            if token["scale"]
            else _SCALARS[token["kind"]]
        )

    return parse_type()


def widen(one: DataType, other: DataType) -> DataType:
    """Return a common type that can represent values of both inferred types."""
    if isinstance(one, NullType) or one == other:
        return other
    if isinstance(other, NullType):
        return one
    if isinstance(one, NumericType) and isinstance(other, NumericType):
        return (
            _LONG_INTEGER if _is_integral(one) and _is_integral(other) else DoubleType()
        )
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(widen(one.elementType, other.elementType))
    if isinstance(one, StructType) and isinstance(other, StructType):
        field_types: dict[str, DataType] = {}
        for field in (*one, *other):
            field_types[field.name] = widen(
                field_types.get(field.name, NullType()), field.dataType
            )
        return StructType(
            [StructField(name, field_types[name]) for name in sorted(field_types)]
        )
    return StringType()


def as_schema(inferred: StructType) -> StructType:
    """Convert an inferred struct to a table schema: fractions become doubles, mixed or all-null fields strings."""
    return StructType(
        [StructField(field.name, _column_type(field.dataType)) for field in inferred]
    )


def _column_type(inferred: DataType) -> DataType:
    if isinstance(inferred, StructType) and inferred.names != make_unique_names(
        inferred.names
    ):
        # Keep the object as a JSON string if its field names would be ambiguous in Spark.
        return StringType()
    if isinstance(inferred, StructType):
        # Parquet cannot store an empty struct, so an object that is always {} gets a null placeholder field.
        return as_schema(inferred) or StructType().add("_empty", "string")
    if isinstance(inferred, ArrayType):
        return ArrayType(_column_type(inferred.elementType))
    if isinstance(inferred, DecimalType):
        # As doubles, IDs beyond the bigint range would lose precision and be mistaken for duplicates.
        return _LONG_INTEGER if _is_integral(inferred) else DoubleType()
    return StringType() if isinstance(inferred, (NullType, VariantType)) else inferred


def _is_integral(data_type: NumericType) -> bool:
    return isinstance(data_type, IntegralType) or (
        isinstance(data_type, DecimalType) and data_type.scale == 0
    )
