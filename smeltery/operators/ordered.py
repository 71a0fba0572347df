"""Row numbers, lag/lead, running totals and medians that avoid moving a whole table or large group into one task.

These operators use a range-partitioned sort to distribute skewed groups, and materialize the result so row
positions stay stable after executor loss. ``apply_by_group_size`` avoids that overhead for small groups.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.sql_text import quote
from smeltery.workspace import materialize

CHUNK_ROWS = 65_536

# monotonically_increasing_id() stores the row offset within a partition in its lower 33 bits.
_PARTITION_SPAN = 1 << 33


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, int | None], DataFrame],
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Apply a per-group ``transform`` to small and large groups separately, and union the results.

    Groups of up to ``chunk_rows`` go to ``transform(rows, None)`` already partitioned by ``keys``, so all its
    aggregations and windows share one shuffle. Larger groups go to ``transform(rows, chunk_rows)``, which must
    distribute them across tasks. Null keys compare equal. ``df`` is scanned more than once.
    """
    key_columns = [F.col(quote(key)) for key in keys]
    group_key = F.struct(*key_columns)
    group_sizes_df = df.groupBy(*key_columns).agg(F.count("*").alias("_rows"))
    hot_keys_df = materialize(
        group_sizes_df.filter(F.col("_rows") > chunk_rows).select(
            group_key.alias("_large")
        ),
        "large-groups",
    )
    if hot_keys_df.isEmpty():
        return transform(df.repartition(*key_columns), None)
    small_groups_df, large_groups_df = (
        df.join(hot_keys_df, group_key == F.col("_large"), how)
        for how in ("anti", "semi")
    )
    return transform(small_groups_df.repartition(*key_columns), None).union(
        transform(large_groups_df, chunk_rows)
    )


def _with_sort_position(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    return materialize(
        df.orderBy(*order_by).withColumn("_position", F.monotonically_increasing_id()),
        "sorted",
    )


def _with_chunk_id(
    df: DataFrame, order_by: Sequence[Column | str], chunk_rows: int
) -> DataFrame:
    return _with_sort_position(df, order_by).withColumn(
        "_chunk", F.expr(f"_position DIV {chunk_rows}")
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Prepend ``output_col`` with consecutive, 1-based row numbers ordered by ``order_by``."""
    sorted_df = _with_sort_position(df, order_by)
    partition_id_sql = f"int(_position DIV {_PARTITION_SPAN})"
    partition_sizes = dict(
        sorted_df.groupBy(F.expr(partition_id_sql)).count().collect()
    )
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset_sql = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id_sql}]"
    )
    row_number = F.expr(f"{offset_sql} + _position % {_PARTITION_SPAN}")
    return sorted_df.select(row_number.alias(output_col), "*").drop("_position")


def with_lag_and_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value: Column,
    chunk_rows: int | None = CHUNK_ROWS,
) -> DataFrame:
    """Add a 1-based row number (``place``) and the lag (``previous``) and lead (``following``) of ``value`` per group.

    Groups are split into chunks of ``chunk_rows`` that exchange only row offsets and boundary values. At most two
    groups cross a chunk's boundaries, so this data stays small. If ``chunk_rows`` is None, as passed by
    ``apply_by_group_size`` for small groups, a plain window is used and nothing is materialized.
    """
    if chunk_rows is None:
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        window_exprs = {
            "place": F.row_number(),
            "previous": F.lag(value),
            "following": F.lead(value),
        }
        windowed_df = df.withColumns(
            {name: expr.over(group_window) for name, expr in window_exprs.items()}
        )
        return windowed_df.withColumn("place", F.col("place").cast("long"))

    chunked_df = _with_chunk_id(df, [*keys, *order_by], chunk_rows).withColumn(
        "_group", F.struct(*keys)
    )
    chunk_keys = ["_group", "_chunk"]
    cross_chunk_window = Window.partitionBy("_group").orderBy("_chunk")
    chunk_window = Window.partitionBy(*chunk_keys).orderBy("_position")
    first_last_aggs = F.min_by(value, "_position").alias("first"), F.max_by(
        value, "_position"
    ).alias("last")
    boundary_exprs = {
        "_earlier": F.sum("rows").over(cross_chunk_window) - F.col("rows"),
        "_before": F.lag("last").over(cross_chunk_window),
        "_after": F.lead("first").over(cross_chunk_window),
    }
    boundaries_df = (
        chunked_df.groupBy(*chunk_keys)
        .agg(F.count("*").alias("rows"), *first_last_aggs)
        .withColumns(boundary_exprs)
    )
    boundaries_df = materialize(
        boundaries_df.filter("_earlier > 0 OR _after IS NOT NULL").select(
            *chunk_keys, *boundary_exprs
        ),
        "borders",
    )

    def get_value_at_offset(offset: int, boundary_col: str) -> Column:
        is_outside_chunk = F.lead("_position", offset).over(chunk_window).isNull()
        return F.when(is_outside_chunk, F.col(boundary_col)).otherwise(
            F.lead(value, offset).over(chunk_window)
        )

    return chunked_df.join(boundaries_df, chunk_keys, "left").select(
        *df.columns,
        (F.coalesce("_earlier", F.lit(0)) + F.row_number().over(chunk_window)).alias(
            "place"
        ),
        get_value_at_offset(-1, "_before").alias("previous"),
        get_value_at_offset(1, "_after").alias("following"),
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Replace the ``sums`` and ``maxima`` columns with their cumulative sums and maxima within each group.

    Groups are split into chunks of ``chunk_rows``. Each chunk is processed independently, starting from
    a seed row that holds the aggregates of all preceding chunks.
    """
    agg_exprs = {name: F.sum(name) for name in sums} | {
        name: F.max(name) for name in maxima
    }
    chunked_df = _with_chunk_id(df, [*keys, *order_by], chunk_rows)

    preceding_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .withColumns(
            {
                name: expr.over(preceding_chunks_window)
                for name, expr in agg_exprs.items()
            }
        )
    )
    cumulative_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy(F.asc_nulls_first("_position"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        chunked_df.unionByName(seed_rows_df, allowMissingColumns=True)
        .withColumns(
            {name: expr.over(cumulative_window) for name, expr in agg_exprs.items()}
        )
        .filter("_position IS NOT NULL")
        .drop("_position", "_chunk")
    )


def grouped_median(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return one row per group with ``aggregates`` and the exact ``median`` of its non-null values.

    Spark's built-in ``median`` buffers a group's values in one task's memory. This instead numbers the
    sorted rows and joins each group to its two middle rows by row number.
    """
    tiebreaker = F.xxhash64(*df.columns)
    numbered_df = with_row_number(
        df, [*keys, F.asc_nulls_last(value_col), tiebreaker], "_number"
    )
    middle_row_numbers = F.expr(
        f"array(min(_number) + (count({value_col}) - 1) DIV 2, min(_number) + count({value_col}) DIV 2)"
    )
    groups_df = numbered_df.groupBy(*keys).agg(
        *aggregates, middle_row_numbers.alias("_number")
    )
    return (
        groups_df.withColumn("_number", F.explode("_number"))
        .join(
            numbered_df.select("_number", F.col(value_col).alias("_middle")), "_number"
        )
        .groupBy(*groups_df.columns[:-1])
        .agg(F.avg("_middle").alias("median"))
    )
