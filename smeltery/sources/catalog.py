"""Register directories in the Spark catalog.

Parquet is registered as an external table. JSON Lines and CSV are registered as a view over an external
table of raw lines or fields. The view applies the same strict parsing as direct file scans.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from smeltery import filesystem
from smeltery.functions.sql_text import make_unique_names, literal, quote
from smeltery.functions.strict_json import is_json_object_sql, parse_json_fields_sql
from smeltery.sources import csv_records
from smeltery.sources.compression import codec_options
from smeltery.sources.inventory import (
    file_inventory,
    partition_column_sql,
    is_visible_sql,
    object_key_sql,
)
from smeltery.sources.layouts import Layout
from smeltery.sources.lines import OBJECT_KEY, TEXT_OPTIONS, header_rank_sql
from smeltery.workspace import union_all

# Name suffixes of a view's backing tables.
_FILES, _HEADERS = "__files", "__headers"
_LINE_SCHEMA = StructType().add("_line", "string")
_PARTITIONS_PER_COMMAND = 500


def table_identifier(database: str, name: str) -> str:
    """Return ``database.name``, lowercasing the name and replacing unsupported characters with ``_``."""
    return f"{database}.{re.sub(r'[^a-z0-9_]', '_', name.lower())}"


def table_identifiers(database: str, names: Iterable[str]) -> list[str]:
    """Return the table identifier for each name. Raise ``ValueError`` if any identifiers collide."""
    tables = [table_identifier(database, name) for name in names]
    if duplicates := [table for table, count in Counter(tables).items() if count > 1]:
        raise ValueError(f"Several sources would become the table {duplicates[0]}.")
    return tables


def _quote_identifier(table: str) -> str:
    return ".".join(map(quote, table.split(".")))


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database if it does not exist."""
    location = literal(filesystem.qualified(spark, location))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database)} LOCATION {location}")


def register_table(spark: SparkSession, table: str, path: str, layout: Layout) -> None:
    """Create or update ``database.name`` over the files at ``path`` without modifying them."""
    if _needs_view(layout):
        _register_view(spark, table, path, layout)
    else:
        _register_files(spark, table, path, layout, {})


def _needs_view(layout: Layout) -> bool:
    # Catalog partitions need a uniform directory structure; otherwise a view parses the values from the paths.
    return layout.file_format != "parquet" or bool(
        layout.folder_schema and not layout.is_partitioned
    )


def _files_layout(layout: Layout) -> Layout:
    """Return the layout of a view's backing table."""
    partition_schema = layout.folder_schema if layout.is_partitioned else StructType()
    if layout.file_format == "json":
        return replace(
            layout,
            file_format="text",
            schema=_LINE_SCHEMA,
            folder_schema=partition_schema,
        )
    schema = (
        csv_records.field_schema(layout)
        if layout.file_format == "csv"
        else layout.schema
    )
    return replace(layout, schema=schema, folder_schema=partition_schema)


def _register_files(
    spark: SparkSession,
    table: str,
    path: str,
    layout: Layout,
    options: Mapping[str, str],
) -> None:
    """Create or update an external table over ``path``.

    If the definition is unchanged, the location is updated in place, so readers see either the old or new files.
    """
    location = filesystem.qualified(spark, path)
    schema = _table_schema(layout)
    description = _description(spark, path, layout)

    if (
        _stored_description(spark, table) == description
        and read_table(spark, table).schema == schema
    ):
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table)} SET LOCATION {literal(location)}"
        )
        if layout.is_partitioned:
            spark.sql(f"MSCK REPAIR TABLE {_quote_identifier(table)} DROP PARTITIONS")
    else:
        unregister_table(spark, table)
        options = {**options, "recursiveFileLookup": str(not layout.is_partitioned)}
        options |= codec_options(layout.plain_extension)
        option_list = ", ".join(
            f"{name} {literal(value)}" for name, value in options.items()
        )
        partitioning = (
            f"PARTITIONED BY ({', '.join(map(quote, layout.folder_schema.names))})"
        )
        spark.sql(f"""
            CREATE TABLE {_quote_identifier(table)} ({schema.toDDL()}) USING {layout.file_format} OPTIONS ({option_list})
            {partitioning if layout.is_partitioned else ""}
            COMMENT {literal(description)} LOCATION {literal(location)}""")
    if layout.is_partitioned:
        _add_partitions(spark, table, location, layout)


def unregister_table(spark: SparkSession, table: str) -> None:
    """Drop an external table or view. Raise for a managed table, since dropping it would delete its data."""
    if table_exists(spark, table):
        table_type = spark.catalog.getTable(_quote_identifier(table)).tableType
        if table_type not in ("EXTERNAL", "VIEW"):
            raise ValueError(
                f"{table} is a {table_type.lower()} table and is not replaced."
            )
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {_quote_identifier(table)}"
        )


def partition_files(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Return the ``_folder``, partition values and ``file_count`` of each partition that has data files."""
    partition_columns = (
        F.expr(partition_column_sql("object_key", field))
        for field in layout.folder_schema
    )
    folder = F.regexp_replace("object_key", "/[^/]*$", "").alias("_folder")
    return (
        file_inventory(spark, path)
        .groupBy(folder, *partition_columns)
        .agg(F.count("*").alias("file_count"))
    )


def registered_partitions(
    spark: SparkSession, table: str, path: str, layout: Layout
) -> DataFrame | None:
    """Return the partition values in the catalog, or ``None`` if ``table`` does not match this path and layout."""
    if _needs_view(layout):
        table, layout = table + _FILES, _files_layout(layout)
    if _stored_description(spark, table) != _description(spark, path, layout):
        return None
    partition_columns = (
        partition_column_sql("concat(partition, '/')", field)
        for field in layout.folder_schema
    )
    return spark.sql(f"SHOW PARTITIONS {_quote_identifier(table)}").selectExpr(
        *partition_columns
    )


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether ``database.name`` exists in the catalog."""
    return spark.catalog.tableExists(_quote_identifier(table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read ``database.name`` as a DataFrame."""
    return spark.table(_quote_identifier(table))


def table_sizes(spark: SparkSession, tables: Iterable[str]) -> DataFrame:
    """Return the row and column counts of each ``database.name``, read through the catalog."""

    def count_rows_and_columns(table: str) -> DataFrame:
        df = read_table(spark, table)
        return df.selectExpr(
            *map(literal, table.split(".")), "count(*)", str(len(df.columns))
        )

    schema = (
        "database_name string, table_name string, row_count bigint, column_count int"
    )
    return union_all(spark, map(count_rows_and_columns, tables), schema)


def _table_schema(layout: Layout) -> StructType:
    fields = [*layout.schema, *layout.folder_schema]
    names = make_unique_names(field.name for field in fields)
    return StructType(
        [StructField(name, field.dataType) for name, field in zip(names, fields)]
    ).toNullable()


def _description(spark: SparkSession, path: str, layout: Layout) -> str:
    """Build the table comment, which records all properties that cannot be altered in place, except the schema."""
    format_description = f"{layout.file_format} files" + (
        f" (plain {layout.plain_extension})" if layout.plain_extension else ""
    )
    if not layout.is_partitioned:
        return format_description
    partition_keys = "/".join(layout.folder_schema.names)
    return f"{format_description} by {partition_keys} in {filesystem.qualified(spark, path)}"


def _stored_description(spark: SparkSession, table: str) -> str | None:
    return (
        spark.catalog.getTable(_quote_identifier(table)).description
        if table_exists(spark, table)
        else None
    )


def _add_partitions(
    spark: SparkSession, table: str, location: str, layout: Layout
) -> None:
    """Register the partitions that contain data. Partition recovery would also add empty directories."""

    def to_sql_literal(value: object) -> str:
        return "NULL" if value is None else literal(str(value))

    def partition_clause_sql(partition: Row) -> str:
        partition_spec = ", ".join(
            f"{quote(name)} = {to_sql_literal(partition[name])}"
            for name in layout.folder_schema.names
        )
        return f"PARTITION ({partition_spec}) LOCATION {literal(location + '/' + partition['_folder'])}"

    for partitions in batched(
        partition_files(spark, location, layout).toLocalIterator(),
        _PARTITIONS_PER_COMMAND,
    ):
        spark.sql(
            f"ALTER TABLE {_quote_identifier(table)} ADD IF NOT EXISTS {' '.join(map(partition_clause_sql, partitions))}"
        )


def _register_view(spark: SparkSession, table: str, path: str, layout: Layout) -> None:
    options = {"csv": csv_records.READER_OPTIONS, "json": TEXT_OPTIONS}.get(
        layout.file_format, {}
    )
    _register_files(spark, table + _FILES, path, _files_layout(layout), options)
    object_key = f"{object_key_sql(spark, path)} AS {OBJECT_KEY}"
    source_sql = f"(SELECT *, {object_key} FROM {_quote_identifier(table + _FILES)} WHERE {is_visible_sql(spark, path)})"
    columns = list(
        map(quote, make_unique_names(layout.schema.names, taken=[OBJECT_KEY, "_line"]))
    )

    if layout.file_format == "json":
        json_fields_sql = f"inline(array({parse_json_fields_sql('_line', layout.schema.json())})) AS ({', '.join(columns)})"
        source_sql = f"(SELECT *, {json_fields_sql} FROM {source_sql} WHERE {is_json_object_sql('_line')})"
    elif layout.file_format == "csv":
        if layout.other_headers:
            text_layout = Layout(
                "text", _LINE_SCHEMA, plain_extension=layout.plain_extension
            )
            _register_files(spark, table + _HEADERS, path, text_layout, TEXT_OPTIONS)
            ranked_lines_sql = f"SELECT {object_key}, _line, {header_rank_sql('_line')} AS rank FROM {_quote_identifier(table + _HEADERS)}"
            headers_sql = f"SELECT {OBJECT_KEY}, make_valid_utf8(min_by(_line, rank)) AS _header FROM ({ranked_lines_sql}) GROUP BY 1"
            source_sql = f"{source_sql} JOIN ({headers_sql}) USING ({OBJECT_KEY})"
        columns = csv_records.columns_sql(layout)

    for field in layout.folder_schema:
        columns.append(
            quote(field.name)
            if layout.is_partitioned
            else partition_column_sql(OBJECT_KEY, field)
        )
    unregister_table(spark, table)
    spark.sql(
        f"CREATE VIEW {_quote_identifier(table)} AS SELECT {', '.join(columns)} FROM {source_sql}"
    )
