"""Format query results for the front end."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.sql_text import literal, quote

# Deduplication key for result rows shown in the front end.
RESULT_KEY = ("brand", "model", "profit")


def cell_sql(column: str) -> str:
    """Return a SQL expression that casts ``column`` to a display string, replacing null with ``''``."""
    return f"coalesce(try_cast({quote(column)} AS string), '')"


def row_json_sql(columns: Sequence[str], labels: Sequence[str]) -> str:
    """Return a SQL expression that serializes ``columns`` as a JSON object of strings keyed by ``labels``."""
    fields = ", ".join(
        f"{literal(label)}, {cell_sql(name)}" for label, name in zip(labels, columns)
    )
    return f"to_json(named_struct({fields}))"


def stringify_result(df: DataFrame) -> DataFrame:
    """Cast every column to string, replacing null with ``''``."""
    return df.selectExpr(*(f"{cell_sql(name)} AS {quote(name)}" for name in df.columns))


def result_to_json(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Serialize each row to ``row_json``, a JSON object of strings. The ``keep`` columns pass through instead."""
    json_columns = [name for name in df.columns if name not in keep]
    return df.selectExpr(
        *map(quote, keep), f"{row_json_sql(json_columns, json_columns)} AS row_json"
    )


def dedupe_keep_first(
    df: DataFrame, order_by: Sequence[Column | str], keys: Sequence[str] = RESULT_KEY
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Keys are compared as strings, with null equal to ``''``. Spark keeps only each task's first row per key
    before the shuffle, which limits skew from hot keys.
    """
    key_columns = {
        f"_key_{index}": F.expr(cell_sql(name)) for index, name in enumerate(keys)
    }
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return (
        df.withColumns(key_columns)
        .withColumn("_turn", row_number)
        .filter("_turn = 1")
        .drop("_turn", *key_columns)
    )
