"""Column profiling for bronze tables, in a single pass per table."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from smeltery.functions.sql_text import literal, quote
from smeltery.operators.cleaning import trim_strings
from smeltery.operators.dedupe import infer_key

# 2^16 registers give a standard error of about 0.4%.
_HLL_LG_CONFIG_K = 16


def _aggregate_per_column(
    tables: Mapping[str, DataFrame], build_metrics_sql: Callable[[StructField], str]
) -> DataFrame:
    """Return one row per table and column with the aggregates defined by ``build_metrics_sql``."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        struct_exprs = (
            f"struct({literal(field.name)} AS column_name, {ordinal} AS ordinal, {build_metrics_sql(field)})"
            for ordinal, field in enumerate(df.schema, 1)
        )
        profiles_df = df.selectExpr(f"array({', '.join(struct_exprs)}) AS columns")
        return profiles_df.selectExpr(
            f"{literal(name)} AS table_name", "inline(columns)"
        )

    return reduce(DataFrame.union, map(profile_table, tables, tables.values()))


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count null, blank and padded values per column, and flag columns that cleaning drops or infers as the key."""

    def build_metrics_sql(field: StructField) -> str:
        column_sql = quote(field.name)
        string_sql = (
            column_sql if isinstance(field.dataType, StringType) else "string(NULL)"
        )
        return f"""
            count(*) AS row_count,
            count(*) - count({column_sql}) AS null_count,
            count_if(trim({string_sql}) = '') AS blank_count,
            count_if(startswith({string_sql}, ' ') OR endswith({string_sql}, ' ')) AS padded_count,
            count({column_sql}) = 0 AS is_dropped,
            count({column_sql}) > 0 AND {bool(infer_key([field.name]))} AS is_key"""

    return _aggregate_per_column(tables, build_metrics_sql)


def approx_column_cardinality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per scalar column, after trimming.

    The estimates use HyperLogLog sketches, so tasks shuffle a few kilobytes instead of the values.
    """

    def select_trimmed_scalars(df: DataFrame) -> DataFrame:
        nested_types = (ArrayType, MapType, StructType, VariantType)
        return trim_strings(
            df.drop(
                *(
                    field.name
                    for field in df.schema
                    if isinstance(field.dataType, nested_types)
                )
            )
        )

    def build_metrics_sql(field: StructField) -> str:
        column_sql = quote(field.name)
        sketch_sql = f"hll_sketch_agg(if({column_sql} IS NULL, NULL, xxhash64({column_sql})), {_HLL_LG_CONFIG_K})"
        return f"count({column_sql}) AS value_count, least(hll_sketch_estimate({sketch_sql}), count({column_sql})) AS approx_distinct"

    return _aggregate_per_column(
        {name: select_trimmed_scalars(df) for name, df in tables.items()},
        build_metrics_sql,
    ).drop("ordinal")
