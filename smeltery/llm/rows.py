"""Helpers for appending operator results to a DataFrame with an arbitrary schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from smeltery.functions.sql_text import make_unique_names, quote
from smeltery.workspace import as_struct, materialize

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "4m"


def utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty.

    Note that Python's ``bytes`` methods only handle ASCII case and whitespace.
    """
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes, unless a limit is already configured.

    Text grows about tenfold in memory during processing, so Spark's default would use nearly a gigabyte per worker.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return df


def _find_columns(df: DataFrame, names: Iterable[str]) -> list[Column]:
    lowercase_names = {name.lower() for name in names}
    return [df[quote(name)] for name in df.columns if name.lower() in lowercase_names]


def append_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of ``struct`` as columns. It is evaluated once per row, even with a downstream filter."""
    expanded_df = df.select("*", F.inline(F.array(struct)))
    return expanded_df.drop(*_find_columns(df, expanded_df.columns[len(df.columns) :]))


def map_batches(
    df: DataFrame,
    function: Callable[..., pa.Array],
    schema: str,
    *columns: Column | str,
) -> DataFrame:
    """Apply ``function`` to Arrow batches of ``columns`` and append its output, a struct array matching ``schema``."""

    def apply(*batch: pa.Array) -> pa.Array:
        return function(*batch)

    return append_struct_fields(
        limit_arrow_batch_size(df), F.arrow_udf(apply, as_struct(schema))(*columns)
    )


def map_rows(
    df: DataFrame, function: Callable[..., tuple], schema: str, *columns: Column | str
) -> DataFrame:
    """Apply ``function`` to each row's ``columns`` and append its output, a tuple matching ``schema``."""
    struct_type = to_arrow_type(as_struct(schema))

    def apply(*batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(values.to_pylist() for values in batch))), struct_type
        )

    return map_batches(df, apply, schema, *columns)


def document_key(*content_columns: str) -> Column:
    """Build a key from ``doc_id`` and a content hash, to identify documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text", *content_columns).alias("content"),
    ).alias("key")


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    *content_columns: str,
    drop_repeated_rows: bool = False,
) -> DataFrame:
    """Left join ``results``, which has at most one row per document ``key``. Unmatched documents get nulls.

    The results are materialized first so that Spark can broadcast them when small and split skewed partitions.
    ``drop_repeated_rows`` deduplicates documents by key, with no shuffle beyond the join's.
    """
    (join_key,) = make_unique_names(["document_key"], [*docs.columns, *results.columns])
    keyed_df = docs.select("*", document_key(*content_columns).alias(join_key))
    keyed_df = keyed_df.drop(*_find_columns(docs, set(results.columns) - {"key"}))
    if drop_repeated_rows:
        keyed_df = keyed_df.dropDuplicates([join_key])
    return keyed_df.join(
        materialize(results, "findings").withColumnRenamed("key", join_key),
        join_key,
        "left",
    ).drop(join_key)
