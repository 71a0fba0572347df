"""Data quality checks that report data lost or changed by cleaning, joins and casts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.numbers import decimal_sql
from smeltery.functions.sql_text import literal, quote
from smeltery.operators.cleaning import has_values_sql, drop_null_rows_and_trim
from smeltery.operators.products import MEASURE_TYPES, MONEY

RATING_SCALE = (1, 5)


def _concat_matching_names(conditions: dict[str, str]) -> Column:
    """Return a comma-separated string of the names whose SQL condition is true."""
    name_exprs = (
        f"if({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def dedupe_conflicts(
    bronze_df: DataFrame, keys: Sequence[str], compare_columns: Sequence[str]
) -> DataFrame:
    """Find keys with conflicting values in ``compare_columns``, where deduplication would lose data."""
    versions_df = (
        drop_null_rows_and_trim(bronze_df)
        .groupBy(*map(quote, keys), *map(quote, compare_columns))
        .agg(F.count("*").alias("_copies"))
    )
    conflict_conditions = {
        name: f"min({quote(name)}) != max({quote(name)}) OR count({quote(name)}) NOT IN (0, count(*))"
        for name in compare_columns
    }
    return (
        versions_df.groupBy(*map(quote, keys))
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("version_count"),
            _concat_matching_names(conflict_conditions).alias("differing_columns"),
        )
        .filter("version_count > 1")
    )


def join_match_report(
    left_df: DataFrame, right_df: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Report each join key's row count on both sides and the number of rows a left join would produce.

    Only counts are used, so keys that would cause a join explosion add no extra cost.
    """
    tagged_left_df = left_df.selectExpr(
        f"{quote(left_key)} AS join_key", "true AS is_left"
    )
    tagged_right_df = right_df.selectExpr(
        f"{quote(right_key)} AS join_key", "false AS is_left"
    )
    match_state_sql = """
        CASE WHEN join_key IS NULL THEN 'null_key' WHEN right_rows = 0 THEN 'left_only'
             WHEN left_rows = 0 THEN 'right_only' ELSE 'matched' END"""
    return (
        tagged_left_df.union(tagged_right_df)
        .groupBy("join_key")
        .agg(
            F.expr("count_if(is_left) AS left_rows"),
            F.expr("count_if(NOT is_left) AS right_rows"),
        )
        .selectExpr("*", f"{match_state_sql} AS match_state")
        .selectExpr(
            "*", "left_rows * if(match_state = 'matched', right_rows, 1) AS joined_rows"
        )
    )


def find_invalid_measures(silver_df: DataFrame) -> DataFrame:
    """Return one row per product rating or price that is missing, unparseable or outside the rating scale."""

    def build_check_sql(name: str) -> str:
        raw_sql = f"string({name})"
        parsed_sql = decimal_sql(name, MEASURE_TYPES[name])
        in_range_sql = f"BETWEEN {RATING_SCALE[0]} AND {RATING_SCALE[1]}"
        out_of_range_sql = (
            f"{parsed_sql} NOT {in_range_sql}" if name == "rating" else "false"
        )
        return f"""struct(
            '{name}' AS column_name,
            CASE WHEN coalesce({raw_sql}, '') = '' THEN 'missing' WHEN {parsed_sql} IS NULL THEN 'unreadable'
                 WHEN {out_of_range_sql} THEN 'off_scale' END AS problem,
            {raw_sql} AS raw_value)"""

    checks_sql = f"inline(array({', '.join(map(build_check_sql, MEASURE_TYPES))}))"
    return silver_df.selectExpr("product_id", checks_sql).filter("problem IS NOT NULL")


def layer_reconciliation(feed_df: DataFrame, gold_df: DataFrame) -> DataFrame:
    """Reconcile bronze with gold per brand: blank, duplicate and gold row counts, and revenue in each layer."""
    bronze_df = feed_df.selectExpr(
        "trim(brand) AS brand",
        f"if({has_values_sql(feed_df.columns)}, 'bronze', 'blank') AS layer",
        f"{decimal_sql('selling_price', MONEY)} AS price",
    )
    agg_exprs = (
        "count_if(layer != 'gold') AS bronze_rows",
        "count_if(layer = 'blank') AS blank_rows",
        "count_if(layer = 'bronze') - count_if(layer = 'gold') AS duplicate_rows",
        "count_if(layer = 'gold') AS gold_rows",
        "sum(if(layer != 'gold', price, NULL)) AS bronze_revenue",
        "sum(if(layer = 'gold', price, NULL)) AS gold_revenue",
    )
    combined_df = bronze_df.union(
        gold_df.selectExpr("brand", "'gold'", "selling_price")
    )
    return combined_df.groupBy("brand").agg(*map(F.expr, agg_exprs))


def snapshot_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return the keys added, changed or removed between two snapshots, each with one row per key.

    Comparisons are null-safe, including on keys. The ``old`` and ``new`` structs hold the ``compare_columns``.
    """

    def to_key_value_structs(df: DataFrame, value_col: str) -> DataFrame:
        return df.select(
            F.struct(*map(quote, keys)).alias("_key"),
            F.struct(*map(quote, compare_columns)).alias(value_col),
        )

    change_kind = F.expr(
        "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END"
    )
    changed_columns = _concat_matching_names(
        {
            name: f"NOT old.{quote(name)} <=> new.{quote(name)}"
            for name in compare_columns
        }
    )
    return (
        to_key_value_structs(old_df, "old")
        .join(to_key_value_structs(new_df, "new"), "_key", "full")
        .filter("NOT old <=> new")
        .select(
            "_key.*",
            change_kind.alias("change_kind"),
            F.when(change_kind == "changed", changed_columns)
            .otherwise("")
            .alias("changed_columns"),
            "old",
            "new",
        )
    )
