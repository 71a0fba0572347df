"""Comparable representations of maps and variants, which Spark cannot sort or group."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from smeltery.functions.sql_text import quote


def is_comparable(data_type: DataType) -> bool:
    """Return whether Spark can sort, group and hash values of this type without conversion."""
    if isinstance(data_type, ArrayType):
        return is_comparable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_comparable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def comparable_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a sortable representation of ``expr`` that is independent of map entry order."""
    if is_comparable(data_type):
        return expr
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item -> {comparable_sql('item', data_type.elementType)})"
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return f"sort_array({comparable_sql(f'map_entries({expr})', ArrayType(entry_type))})"
    if isinstance(data_type, StructType):
        fields = (
            comparable_sql(f"{expr}.{quote(field.name)}", field.dataType)
            for field in data_type
        )
        return f"if({expr} IS NULL, NULL, struct({', '.join(fields)}))"
    return f"to_json({expr})"
