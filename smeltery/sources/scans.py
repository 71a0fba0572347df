"""Readers that recursively load a bronze source as one table.

The first column of every scan is ``_object_key``, the path of each row's file relative to ``root``.
The root defaults to the scanned folder.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery import filesystem
from smeltery.sources import csv_records
from smeltery.sources.compression import codec_options, find_plain_extension
from smeltery.sources.inventory import (
    partition_column_sql,
    is_visible_sql,
    object_key_sql,
)
from smeltery.sources.layouts import (
    PARQUET_OPTIONS,
    Layout,
    UnreadableSource,
    detect_layout,
    text_layout,
)
from smeltery.sources.lines import (
    OBJECT_KEY,
    header_rank_sql,
    parse_json_lines,
    read_text,
)
from smeltery.workspace import (
    as_struct,
    materialize,
    run_concurrently,
    create_local_df,
    union_all,
)

logger = logging.getLogger(__name__)

_SOURCE_REPORT_SCHEMA = "source_name string, file_format string, record_count bigint"


@dataclass(frozen=True)
class Scan:
    """A source's layout and rows. A skipped source has neither, and has an ``error`` if it is unreadable."""

    layout: Layout | None = None
    rows: DataFrame | None = None
    error: str | None = None


def scan_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    root: str | None = None,
) -> DataFrame:
    """Read Parquet files with schema merging and without partition discovery."""
    df = spark.read.load(
        filesystem.without_globs(path), "parquet", schema, **PARQUET_OPTIONS
    )
    if OBJECT_KEY in df.columns:
        # Rows that were ingested from text files keep their original object key.
        return df
    return df.selectExpr(f"{object_key_sql(spark, root or path)} AS {OBJECT_KEY}", "*")


def scan_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    folder_schema: StructType | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Read JSON Lines, keeping each malformed line in ``_corrupt_record``.

    Without ``schema``, the fields and the ``key=value`` partition columns are inferred from all files.
    """
    layout = _resolve_layout(spark, path, "json", schema, folder_schema)
    lines_df = read_text(spark, path, layout.plain_extension)
    return _add_partition_columns(
        parse_json_lines(lines_df, layout.schema, root or path), layout
    )


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    folder_schema: StructType | str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Read CSV files with headers, one record per line. Empty and missing fields are null; extra ones are ignored.

    A given ``schema`` is applied by position. Without one, columns are strings named by each file's header
    (its first non-blank line), followed by the ``key=value`` partition columns.
    """
    return _csv_records(
        spark,
        path,
        _resolve_layout(spark, path, "csv", schema, folder_schema),
        root or path,
    )


def _csv_records(
    spark: SparkSession, path: str, layout: Layout, root: str
) -> DataFrame:
    object_key = f"{object_key_sql(spark, root)} AS {OBJECT_KEY}"
    compression_options = codec_options(layout.plain_extension)
    reader = spark.read.options(
        recursiveFileLookup=True, **csv_records.READER_OPTIONS, **compression_options
    )
    raw_df = reader.csv(
        filesystem.without_globs(path), csv_records.field_schema(layout)
    )
    fields_df = raw_df.filter(is_visible_sql(spark, path)).selectExpr(object_key, "*")
    if layout.other_headers:
        lines_df = read_text(spark, path, layout.plain_extension)
        ranked_df = lines_df.selectExpr(
            object_key, "value", f"{header_rank_sql('value')} AS rank"
        )
        headers_df = ranked_df.groupBy(OBJECT_KEY).agg(
            F.expr("make_valid_utf8(min_by(value, rank)) AS _header")
        )
        fields_df = fields_df.join(materialize(headers_df, "headers"), OBJECT_KEY)
    return _add_partition_columns(
        fields_df.selectExpr(OBJECT_KEY, *csv_records.columns_sql(layout)), layout
    )


def scan_auto(
    spark: SparkSession,
    path: str,
    layout: Layout | None = None,
    *,
    memory: str | None = None,
    by_position: bool = False,
) -> Scan:
    """Read a source, detecting its format from the content unless ``layout`` is given.

    An empty or unreadable source is skipped with a warning. Detection skips files whose metadata is cached in
    the ``memory`` folder. With ``by_position``, all CSV files are read as if they had the most common header.
    """
    try:
        layout = layout or detect_layout(spark, path, memory)
    except UnreadableSource as error:
        logger.warning("Skipping the unreadable source at %s: %s", path, error)
        return Scan(error=str(error))
    if layout is None:
        logger.warning("Skipping the source at %s: no data files", path)
        return Scan()
    if layout.file_format == "parquet":
        return Scan(layout, scan_parquet(spark, path, layout.schema))
    if layout.file_format == "json":
        return Scan(
            layout,
            scan_json(spark, path, layout.schema, folder_schema=layout.folder_schema),
        )
    if by_position:
        layout = replace(layout, stray_columns=(), other_headers=())
    return Scan(layout, _csv_records(spark, path, layout, path))


def source_report(spark: SparkSession, sources: Mapping[str, str]) -> DataFrame:
    """Report the detected format and record count of each source, including malformed records."""

    def summarize_source(name: str) -> DataFrame:
        scan = scan_auto(spark, sources[name])
        if scan.rows is None:
            return create_local_df(spark, [(name, "skipped", 0)], _SOURCE_REPORT_SCHEMA)
        return scan.rows.select(
            F.lit(name), F.lit(scan.layout.file_format), F.count("*")
        )

    return union_all(
        spark, run_concurrently(spark, summarize_source, sources), _SOURCE_REPORT_SCHEMA
    )


def folder_report(scan_df: DataFrame, *aggregations: Column) -> DataFrame:
    """Report the row count, extra ``aggregations`` and table column count for each scanned folder with rows."""
    folder = F.regexp_extract(OBJECT_KEY, "^(.*)/", 1).alias("folder")
    column_count = F.lit(len(scan_df.drop(OBJECT_KEY).columns)).alias("column_count")
    return scan_df.groupBy(folder).agg(
        F.count("*").alias("row_count"), *aggregations, column_count
    )


def _resolve_layout(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: StructType | str | None,
    folder_schema: StructType | str | None,
) -> Layout:
    if schema is None:
        layout = text_layout(spark, path, file_format)
    else:
        layout = Layout(
            file_format,
            as_struct(schema),
            plain_extension=find_plain_extension(spark, path),
        )
    return (
        layout
        if folder_schema is None
        else replace(layout, folder_schema=as_struct(folder_schema))
    )


def _add_partition_columns(df: DataFrame, layout: Layout) -> DataFrame:
    return df.selectExpr(
        "*",
        *(partition_column_sql(OBJECT_KEY, field) for field in layout.folder_schema),
    )
