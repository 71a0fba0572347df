"""Left joins between silver tables, configured by a join map."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.sql_text import make_unique_names, quote
from smeltery.operators.cleaning import INGEST_DATE
from smeltery.operators.grid import SALT_COLUMNS, salt_right_side, salt_left_side
from smeltery.workspace import fits_broadcast, materialize

HOT_KEY_ROWS = 20_000


@dataclass(frozen=True)
class JoinRule:
    """One entry of a join map."""

    left: str
    right: str
    left_key: str
    right_key: str

    @property
    def name(self) -> str:
        """The name of the joined table."""
        return f"{self.left}_{self.right}"


def parse_join_map(
    join_map: str | Mapping | None, table_names: Collection[str]
) -> list[JoinRule]:
    """Parse ``{table: {"join_with", "left_key", "right_key"}}`` from a JSON string or a mapping.

    An entry without ``join_with`` is skipped. An unknown table or a missing key raises ``ValueError``.
    """
    entries = json.loads(join_map) if isinstance(join_map, str) else join_map or {}
    if not isinstance(entries, Mapping) or not all(
        isinstance(entry, Mapping) for entry in entries.values()
    ):
        raise ValueError("A join map must be an object with one object per table.")
    rules = []
    for left, entry in entries.items():
        right = entry.get("join_with")
        if unknown_tables := [
            name for name in (left, right) if name and name not in table_names
        ]:
            raise ValueError(
                f"The join map names the unknown table {unknown_tables[0]!r}."
            )
        if right:
            if not (entry.get("left_key") and entry.get("right_key")):
                raise ValueError(
                    f"The join of {left!r} needs both left_key and right_key."
                )
            rules.append(JoinRule(left, right, entry["left_key"], entry["right_key"]))
    return rules


def join_by_map(
    tables: Mapping[str, DataFrame], join_map: str | Mapping
) -> dict[JoinRule, DataFrame]:
    """Apply each left join in the join map independently. Joins are not chained."""
    return {
        rule: left_join(
            tables[rule.left],
            tables[rule.right],
            rule.left_key,
            rule.right_key,
            rule.right,
        )
        for rule in parse_join_map(join_map, tables)
    }


def left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_key: str,
    right_key: str,
    right_name: str,
) -> DataFrame:
    """Left-join two DataFrames, resolving column name collisions. Null keys never match.

    Both join keys are kept. Colliding right columns are renamed to ``<right_name>_<column>``,
    and the right side's ingest date is dropped.
    """
    right_df = right_df.drop(INGEST_DATE)
    left_key = left_df.columns[_column_index(left_df, left_key)]
    left_columns = {name.lower() for name in left_df.columns}
    prefixed_columns = (
        f"{right_name}_{name}" if name.lower() in left_columns else name
        for name in right_df.columns
    )
    right_columns = make_unique_names(prefixed_columns, left_columns)
    return salted_left_join(
        left_df,
        right_df.toDF(*right_columns),
        left_key,
        right_columns[_column_index(right_df, right_key)],
    )


def _column_index(df: DataFrame, key: str) -> int:
    column_names = [name.lower() for name in df.columns]
    if key.lower() not in column_names:
        raise ValueError(
            f"The join key {key!r} is not one of the columns {df.columns}."
        )
    return column_names.index(key.lower())


def look_up(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Enrich ``df`` with the columns of ``lookup_df`` using a skew-tolerant left join on ``join_key``."""
    return salted_left_join(
        df, lookup_df.withColumnRenamed(join_key, "_found"), join_key, "_found"
    ).drop("_found")


def salted_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    left_key: str,
    right_key: str,
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Left equi-join with hot keys, including null, salted to avoid skew. Column names must not overlap.

    Unless the right side is small enough to broadcast, rows are first counted per key. Each hot key is
    then salted on both sides: left records are hashed to a row salt and right records to a column salt.
    Adaptive query execution (AQE) alone cannot split the right side of a left join.
    """
    left_key_col, right_key_col = _coerce_join_keys(
        left_df, right_df, left_key, right_key
    )
    join_condition = left_key_col == right_key_col
    if fits_broadcast(right_df):
        return left_df.join(right_df, join_condition, "left")
    salt_counts_df = _hot_key_salt_counts(
        left_df.select(left_key_col), right_df.select(right_key_col), hot_key_rows
    )
    if salt_counts_df.isEmpty():
        return left_df.join(right_df, join_condition, "left")

    def with_salt_counts(df: DataFrame, key: Column) -> DataFrame:
        with_counts_df = df.join(
            salt_counts_df, F.xxhash64(key) == F.col("_hot_key"), "left"
        )
        return with_counts_df.drop("_hot_key").withColumn(
            "_grid", F.coalesce("_grid", F.lit([1, 1]))
        )

    num_row_salts = F.col("_grid")[0]
    num_column_salts = F.col("_grid")[1]
    salt = F.struct(*SALT_COLUMNS)
    salted_left_df = salt_left_side(
        with_salt_counts(left_df, left_key_col), num_row_salts, num_column_salts
    )
    salted_right_df = salt_right_side(
        with_salt_counts(right_df, right_key_col), num_row_salts, num_column_salts
    )
    salted_right_df = salted_right_df.withColumn("_cell", salt).drop(
        "_grid", *SALT_COLUMNS
    )
    # A key with multiple column salts always has a match, so its unmatched left replicas must be dropped.
    should_keep = F.col("_cell").isNotNull() | (num_column_salts == 1)
    joined_df = salted_left_df.join(
        salted_right_df, join_condition & (salt == F.col("_cell")), "left"
    )
    return joined_df.filter(should_keep).drop("_cell", "_grid", *SALT_COLUMNS)


def _coerce_join_keys(
    left_df: DataFrame, right_df: DataFrame, left_key: str, right_key: str
) -> tuple[Column, Column]:
    """Cast both join keys to a common type. Values that fail the cast, such as non-numeric CSV keys, become null."""
    left_key_col = F.col(quote(left_key))
    right_key_col = F.col(quote(right_key))
    if left_df.schema[left_key].dataType == right_df.schema[right_key].dataType:
        return left_key_col, right_key_col
    common_type = (
        left_df.select(left_key_col)
        .union(right_df.select(right_key_col))
        .schema[0]
        .dataType
    )
    return left_key_col.try_cast(common_type), right_key_col.try_cast(common_type)


def _hot_key_salt_counts(
    left_keys_df: DataFrame, right_keys_df: DataFrame, hot_key_rows: int
) -> DataFrame:
    """Return each hot key's hash and the number of salts for its left and right sides.

    The result is materialized so Spark knows its size and can broadcast it if small, or split the join if large.
    """
    tagged_left_df = left_keys_df.toDF("key").selectExpr("key", "true AS is_left")
    tagged_right_df = (
        right_keys_df.toDF("key")
        .filter("key IS NOT NULL")
        .selectExpr("key", "false AS is_left")
    )
    # Size salt buckets at a quarter of the threshold, because several may hash to the same task.
    salt_count_exprs = (
        f"if({count_col} > {hot_key_rows}, ceil(4 * {count_col} / {hot_key_rows}), 1)"
        for count_col in ("lefts", "rights")
    )
    salt_counts_df = (
        tagged_left_df.union(tagged_right_df)
        .groupBy(F.xxhash64("key").alias("_hot_key"))
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .filter(F.greatest("lefts", "rights") > hot_key_rows)
        .selectExpr("_hot_key", f"array({', '.join(salt_count_exprs)}) AS _grid")
    )
    return materialize(salt_counts_df, "hot-keys")
