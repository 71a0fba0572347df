"""Bronze-to-silver cleaning transformations."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from smeltery.functions.sql_text import quote
from smeltery.operators.dedupe import dedupe_by_key

INGEST_DATE = "ingest_date"


@dataclass(frozen=True)
class TableProfile:
    """A table's row count and all-null columns."""

    rows: int
    null_columns: tuple[str, ...]


def take_census(df: DataFrame) -> TableProfile:
    """Count the rows and find the all-null columns. ``''`` and NaN count as non-null.

    Only columns that are null in the first row can be all-null, so the full table scan
    reads just those columns.
    """
    first_row_nulls = df.selectExpr(
        *(f"{quote(name)} IS NULL" for name in df.columns)
    ).first()
    if first_row_nulls is None:
        return TableProfile(0, tuple(df.columns))
    candidates = [name for name, is_null in zip(df.columns, first_row_nulls) if is_null]
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({quote(name)})" for name in candidates)
    ).first()
    return TableProfile(
        row_count,
        tuple(name for name, count in zip(candidates, non_null_counts) if count == 0),
    )


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are null in every row."""
    return df.drop(*take_census(df).null_columns)


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that are null in every column. Unlike ``dropna``, this treats NaN as non-null."""
    return df.filter(has_values_sql(df.columns))


def has_values_sql(columns: Sequence[str]) -> str:
    """Build a SQL predicate that is true if any of ``columns`` is non-null.

    The ORs form a balanced tree to limit expression depth on wide tables.
    """
    if len(columns) <= 1:
        return f"{quote(columns[0])} IS NOT NULL" if columns else "false"
    middle = len(columns) // 2
    return f"({has_values_sql(columns[:middle])} OR {has_values_sql(columns[middle:])})"


def trim_strings(df: DataFrame) -> DataFrame:
    """Trim spaces from top-level string columns. Tabs, non-breaking spaces and nested strings are unchanged."""
    return df.selectExpr(
        *(
            (
                f"trim({quote(field.name)}) AS {quote(field.name)}"
                if isinstance(field.dataType, StringType)
                else quote(field.name)
            )
            for field in df.schema
        )
    )


def drop_null_rows_and_trim(df: DataFrame) -> DataFrame:
    """Drop all-null rows and trim string columns. Supports streaming DataFrames."""
    return trim_strings(drop_null_rows(df))


def clean(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    *,
    prefer: Sequence[str] = (),
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Drop all-null rows, trim strings and deduplicate by key.

    Trimming runs first so that values differing only in padding count as duplicates.
    """
    return dedupe_by_key(
        drop_null_rows_and_trim(df), keys, prefer=prefer, columns=columns
    )


def add_ingest_date(df: DataFrame, ingest_date: date) -> DataFrame:
    """Add or replace the ingest date column, which identifies the run that wrote the row."""
    return df.withColumn(INGEST_DATE, F.lit(ingest_date))


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Cast a silver table to ``schema``, filling any columns dropped during cleaning with nulls."""
    existing_columns = {name.lower() for name in df.columns}
    return df.selectExpr(
        *(
            f"try_cast({quote(field.name) if field.name.lower() in existing_columns else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {quote(field.name)}"
            for field in StructType.fromDDL(schema)
        )
    )
