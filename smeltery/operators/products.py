"""Schema and silver-to-gold transformations for the product table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.numbers import decimal_sql
from smeltery.functions.sql_text import quote
from smeltery.operators.cleaning import clean

# Gold table schema: column order and measure types.
MONEY = "decimal(18,2)"
PRODUCT_KEY = ("product_id",)
LABELS = ("brand", "model", "color", "memory", "storage")
MEASURE_TYPES = {
    "rating": "decimal(3,2)",
    "selling_price": MONEY,
    "original_price": MONEY,
}
OFFER_COLUMNS = (*LABELS, *MEASURE_TYPES)
GOLD_COLUMNS = (*PRODUCT_KEY, *OFFER_COLUMNS, "profit")


def with_gold_names(df: DataFrame) -> DataFrame:
    """Rename headers such as ``Selling Price`` to the matching snake_case gold column name."""
    normalized_to_header = {
        "_".join(re.findall(r"[^\W_]+", header.lower())): header
        for header in reversed(df.columns)
    }
    missing_columns = (name for name in GOLD_COLUMNS if name not in df.columns)
    return df.withColumnsRenamed(
        {
            normalized_to_header[name]: name
            for name in missing_columns
            if name in normalized_to_header
        }
    )


def conform_products(df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Rename and cast product columns to the gold schema, passing the ``carry`` columns through unchanged.

    Measures may be strings or numbers; unparseable values become null and the row is kept. Missing columns
    are filled with nulls.
    """
    renamed_df = with_gold_names(df)
    source_exprs = {
        name: name if name in renamed_df.columns else "NULL" for name in GOLD_COLUMNS
    }
    return renamed_df.selectExpr(
        f"try_cast({source_exprs['product_id']} AS bigint) AS product_id",
        *(f"cast({source_exprs[name]} AS string) AS {name}" for name in LABELS),
        *(
            f"{decimal_sql(source_exprs[name], data_type)} AS {name}"
            for name, data_type in MEASURE_TYPES.items()
        ),
        *map(quote, carry),
    )


def derive_profit(df: DataFrame) -> DataFrame:
    """Add ``profit`` as selling price minus list price. It is negative for a discount and null on overflow."""
    return df.withColumn(
        "profit", F.expr(f"try_cast(selling_price - original_price AS {MONEY})")
    )


def to_gold(silver_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Conform each silver row to the gold schema and derive its profit."""
    return derive_profit(conform_products(silver_df, carry)).selectExpr(
        *GOLD_COLUMNS, *map(quote, carry)
    )


def silver_products(feed_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Clean and deduplicate the raw feed to one row per product, leaving measures as strings.

    Columns after the last output column only determine whether an otherwise all-null row is kept. That matters
    only if no higher-ranked row has a null id, so two short-circuiting checks usually allow them to be pruned.
    """
    output_columns = [*PRODUCT_KEY, *OFFER_COLUMNS, *carry]
    pruned_df = feed_df.drop(
        *feed_df.columns[max(map(feed_df.columns.index, output_columns)) + 1 :]
    )
    null_id_df = pruned_df.filter("product_id IS NULL")
    can_prune = (
        not null_id_df.filter("brand IS NOT NULL").isEmpty() or null_id_df.isEmpty()
    )
    return clean(
        pruned_df if can_prune else feed_df, PRODUCT_KEY, columns=output_columns
    )


def gold_products(feed_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build gold directly from the raw feed in one shuffle, without materializing silver."""
    return to_gold(silver_products(feed_df, carry), carry)
