"""Key-based and full-row deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from smeltery.functions.ordering import comparable_sql, is_comparable
from smeltery.functions.sql_text import quote


def infer_key(columns: Iterable[str]) -> list[str]:
    """Infer key columns by name: ``id`` or ``*_id``, case-insensitive."""
    return [
        name for name in columns if name.lower() == "id" or name.lower().endswith("_id")
    ]


def dedupe_full_row(df: DataFrame) -> DataFrame:
    """Remove exact duplicate rows. Map comparison ignores entry order."""
    comparable_exprs = {
        f"_comparable_{position}": F.expr(
            comparable_sql(quote(field.name), field.dataType)
        )
        for position, field in enumerate(df.schema)
        if not is_comparable(field.dataType)
    }
    if not comparable_exprs:
        return df.distinct()
    comparable_cols = [
        field.name for field in df.schema if is_comparable(field.dataType)
    ]
    return (
        df.withColumns(comparable_exprs)
        .dropDuplicates([*comparable_cols, *comparable_exprs])
        .drop(*comparable_exprs)
    )


def dedupe_by_key(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    newest: str | None = None,
    prefer: Sequence[str] = (),
    columns: Sequence[str] | None = None,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate by key, keeping the same whole row regardless of input order or partitioning.

    ``keys`` defaults to the ``id`` and ``*_id`` columns; if there are none, full rows are compared. Null keys
    are treated as equal. Rows are ranked by ``newest`` descending, if given, then ascending by ``prefer``
    and the remaining columns in schema order. Nulls always sort last. ``prefer`` may reference struct
    fields, such as ``address.city``; names missing from the schema are ignored.

    ``columns`` selects the output columns, and tie-breakers that cannot affect them are pruned before the shuffle.
    ``aggregates`` computes the named columns over all rows for the key instead of using the selected row's values.

    The row is selected with a ``min`` over a struct, so each task shuffles one row per key even under skew.
    """
    keys = list(infer_key(df.columns) if keys is None else keys)
    columns = list(df.columns if columns is None else columns)
    aggregates = aggregates or {}
    if not keys:
        return dedupe_full_row(df).selectExpr(*map(quote, columns))

    value_cols = [
        name for name in columns if name not in keys and name not in aggregates
    ]
    tie_breakers = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    sort_exprs = _ranking_terms(df.schema, newest, [*prefer, *tie_breakers], value_cols)
    # A null flag before each value makes nulls sort last. The 'true' fallback below avoids an empty struct.
    rank_fields = ", ".join(
        f"{expr} IS NULL AS n{i}, {expr} AS v{i}" for i, expr in enumerate(sort_exprs)
    )

    agg_exprs = [
        F.min("__rank").alias("__rank"),
        *(value.alias(name) for name, value in aggregates.items()),
    ]
    output_exprs = {
        name: f"__rank.v{sort_exprs.index(quote(name))}"
        for name in value_cols
        if quote(name) in sort_exprs
    }
    if unsortable_cols := [name for name in value_cols if name not in output_exprs]:
        agg_exprs.append(
            F.expr(
                f"min_by(struct({', '.join(map(quote, unsortable_cols))}), __rank) AS _unsortable"
            )
        )
        output_exprs |= {name: f"_unsortable.{quote(name)}" for name in unsortable_cols}
    return (
        df.selectExpr("*", f"struct({rank_fields or 'true'}) AS __rank")
        .groupBy(*map(quote, keys))
        .agg(*agg_exprs)
        .selectExpr(
            *(
                f"{output_exprs.get(name, quote(name))} AS {quote(name)}"
                for name in columns
            )
        )
    )


def _ranking_terms(
    schema: StructType,
    newest: str | None,
    sort_cols: Sequence[str],
    value_cols: Sequence[str],
) -> list[str]:
    """Build ascending SQL sort expressions to rank a key's rows, stopping at the last one in ``value_cols``."""
    sort_exprs = {}
    for name in sort_cols:
        if resolved := _resolve_column(schema, name):
            sort_exprs.setdefault(name, comparable_sql(*resolved))
    num_required = max(
        (i for i, name in enumerate(sort_exprs, 1) if name in value_cols), default=0
    )
    return ([_descending_key_sql(schema[newest])] if newest else []) + list(
        sort_exprs.values()
    )[:num_required]


def _resolve_column(schema: StructType, name: str) -> tuple[str, DataType] | None:
    """Resolve ``name`` to a SQL reference and type, trying a top-level column first and then a nested field path."""
    if name in schema.names:
        return quote(name), schema[name].dataType
    parent, _, child_path = name.partition(".")
    if parent in schema.names and isinstance(schema[parent].dataType, StructType):
        if resolved := _resolve_column(schema[parent].dataType, child_path):
            return f"{quote(parent)}.{resolved[0]}", resolved[1]
    return None


def _descending_key_sql(field: StructField) -> str:
    """Build a SQL expression that reverses the sort order of a version number or timestamp."""
    value = quote(field.name)
    if isinstance(field.dataType, NumericType):
        return f"(-1 - {value})"
    if isinstance(field.dataType, TimestampType):
        return f"(-unix_micros({value}))"
    return f"(timestamp_ntz'1970-01-01' - try_cast({value} AS timestamp_ntz))"
