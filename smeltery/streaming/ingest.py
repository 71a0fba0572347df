"""Exactly-once file ingestion into the bronze layer."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.sql_text import quote
from smeltery.plans.lake import Lake
from smeltery.sources.lines import (
    CORRUPT_RECORD,
    OBJECT_KEY,
    data_lines,
    parse_json_lines,
)
from smeltery.streaming.files import (
    FileFeed,
    append_batch,
    cached,
    for_each_batch,
    run_available_now,
    read_batches,
)
from smeltery.workspace import as_struct, read_parquet_or_empty, run_concurrently


@dataclass(frozen=True)
class JsonLoad:
    """Bronze and quarantine tables for a JSON source. Both record each row's source file in ``_object_key``."""

    loaded: DataFrame
    quarantined: DataFrame

    def by_file(self, id_column: str) -> DataFrame:
        """Count the loaded rows, quarantined rows and distinct loaded IDs for each source file."""
        loaded_df = self.loaded.selectExpr(
            f"{OBJECT_KEY} AS object_key",
            "true AS is_loaded",
            f"{quote(id_column)} AS id",
        )
        return (
            loaded_df.union(self.quarantined.selectExpr(OBJECT_KEY, "false", "NULL"))
            .groupBy("object_key")
            .agg(
                F.expr("count_if(is_loaded) AS loaded"),
                F.expr("count_if(NOT is_loaded) AS quarantined"),
                F.count_distinct("id").alias("distinct_ids"),
            )
        )


def ingest_incremental(
    spark: SparkSession, feeds: Mapping[str, FileFeed], lake: Lake
) -> dict[str, DataFrame]:
    """Append each feed's new files, unchanged, to its bronze table, and return those tables."""

    def ingest_feed(name: str) -> DataFrame:
        stream_df = feeds[name].stream(spark)
        writer = stream_df.writeStream.format("parquet").option(
            "path", lake.bronze(name)
        )
        run_available_now(spark, writer, lake.checkpoint(f"ingest-{name}"))
        return read_parquet_or_empty(spark, lake.bronze(name), stream_df.schema)

    return dict(zip(feeds, run_concurrently(spark, ingest_feed, feeds)))


def ingest_json_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    lake: Lake,
    name: str,
    *,
    root: str | None = None,
) -> JsonLoad:
    """Append new JSON Lines files under ``path`` to bronze, quarantining malformed lines in the rejects table.

    Each file's object key is its path relative to ``root``, which defaults to ``path``.
    """
    lines_df = data_lines(FileFeed(path, "value string", "text").stream(spark), path)
    parsed_df = parse_json_lines(lines_df, as_struct(schema), root or path)

    def select_valid_records(df: DataFrame) -> DataFrame:
        return df.filter(f"{CORRUPT_RECORD} IS NULL").drop(CORRUPT_RECORD)

    def select_corrupt_records(df: DataFrame) -> DataFrame:
        return df.filter(f"{CORRUPT_RECORD} IS NOT NULL").select(
            OBJECT_KEY, CORRUPT_RECORD
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            append_batch(select_valid_records(batch_df), lake.bronze(name), batch_id)
            append_batch(select_corrupt_records(batch_df), lake.rejects(name), batch_id)

    for_each_batch(parsed_df, lake.checkpoint(f"ingest-{name}"), write_batch)
    return JsonLoad(
        read_batches(spark, lake.bronze(name), select_valid_records(parsed_df).schema),
        read_batches(
            spark, lake.rejects(name), select_corrupt_records(parsed_df).schema
        ),
    )
