"""Map the fields of CSV files with headers to columns. Shared by file scans and catalog views."""

from __future__ import annotations

from pyspark.sql.types import StringType, StructField, StructType

from smeltery.functions.sql_text import make_unique_names, literal, quote
from smeltery.sources.layouts import Layout, header_names

# Expect a header row, quotes escaped by doubling, and LF as the only record separator.
READER_OPTIONS = {"header": "true", "escape": '"', "lineSep": "\n"}


def field_schema(layout: Layout) -> StructType:
    """Return a schema with one string field per column of the widest header."""
    max_columns = max(
        (len(header_names(header)) for header in layout.other_headers), default=0
    )
    names = make_unique_names(
        [*layout.schema.names, *[""] * (max_columns - len(layout.schema))]
    )
    return StructType([StructField(name, StringType()) for name in names])


def columns_sql(layout: Layout) -> list[str]:
    """Return SQL for each column, resolving fields by position, or by name if the file's ``_header`` differs."""
    fields = list(map(quote, field_schema(layout).names))
    field_exprs = list(map(_strip_carriage_return_sql, fields, [*fields[1:], "NULL"]))
    columns_by_header = {
        header: make_unique_names(header_names(header))
        for header in layout.other_headers
    }
    types = {field.name: field.dataType.simpleString() for field in layout.schema}

    def resolve_field(name: str, header_columns: list[str]) -> str:
        return (
            field_exprs[header_columns.index(name)]
            if name in header_columns
            else "NULL"
        )

    def resolve_column(name: str) -> str:
        cases = " ".join(
            f"WHEN {literal(header)} THEN {resolve_field(name, columns)}"
            for header, columns in columns_by_header.items()
        )
        default_expr = resolve_field(name, layout.schema.names)
        return (
            f"CASE _header {cases} ELSE {default_expr} END"
            if columns_by_header
            else default_expr
        )

    names = [*types, *layout.stray_columns]
    return [
        f"try_cast({resolve_column(name)} AS {types.get(name, 'string')}) AS {quote(alias)}"
        for name, alias in zip(names, make_unique_names(names))
    ]


def _strip_carriage_return_sql(field: str, following: str) -> str:
    """Return SQL that strips the carriage return the reader leaves on a record's last field in CRLF files."""
    stripped = f"nullif(left({field}, length({field}) - 1), '')"
    return rf"if(endswith({field}, '\r') AND {following} IS NULL, {stripped}, {field})"
