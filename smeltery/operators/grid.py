"""Two-sided salting, which distributes the Cartesian product of two large groups over a grid of tasks.

Left records are hashed to a grid row and replicated across its columns. Right records are hashed to a grid column
and replicated across its rows. Each pair shares exactly one cell, and no cell holds an entire group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.ordering import is_comparable
from smeltery.functions.sql_text import quote

SALT_COLUMNS = ("_grid_row", "_grid_column")


def salt_left_side(
    df: DataFrame, num_row_salts: Column, num_column_salts: Column
) -> DataFrame:
    """Add ``SALT_COLUMNS``, hashing each record to one row salt and replicating it for every column salt."""
    return df.select(
        "*",
        _hash_salt(df, num_row_salts).alias(SALT_COLUMNS[0]),
        _explode_salts(num_column_salts).alias(SALT_COLUMNS[1]),
    )


def salt_right_side(
    df: DataFrame, num_row_salts: Column, num_column_salts: Column
) -> DataFrame:
    """Add ``SALT_COLUMNS``, hashing each record to one column salt and replicating it for every row salt."""
    return df.select(
        "*",
        _explode_salts(num_row_salts).alias(SALT_COLUMNS[0]),
        _hash_salt(df, num_column_salts).alias(SALT_COLUMNS[1]),
    )


def _hash_salt(df: DataFrame, num_salts: Column) -> Column:
    # Unlike a random salt, this hash gives a record the same salt when its task is retried.
    # Including the partition id also distributes exact duplicates.
    hash_columns = (
        quote(field.name) for field in df.schema if is_comparable(field.dataType)
    )
    return F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), num_salts).cast(
        "int"
    )


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts.cast("int") - 1))
