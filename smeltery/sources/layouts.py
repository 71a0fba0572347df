"""Format detection and schema inference based on the content of all of a source's files."""

from __future__ import annotations

import csv
import json
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field, replace
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from smeltery import filesystem
from smeltery.errors import SPARK_ERRORS, is_bad_file_error, error_message
from smeltery.functions.sql_text import make_unique_names
from smeltery.session import create_isolated_session
from smeltery.sources import json_shapes
from smeltery.sources.compression import codec_options, find_plain_extension
from smeltery.sources.inventory import (
    MODIFIED_AT,
    file_inventory,
    is_visible_sql,
    iso_date_sql,
    object_key_sql,
)
from smeltery.sources.lines import TEXT_OPTIONS, header_rank_sql
from smeltery.sources.versioned import VersionedTable
from smeltery.workspace import materialize

PARQUET_OPTIONS = {"recursiveFileLookup": "true", "mergeSchema": "true"}
_PARQUET_MAGIC = b"PAR1"
_FILE_VERSION = ["object_key", "size_bytes", "modified_at"]

# For each folder in a file's path: its partition key (null unless named key=value) and whether the value is a date.
FolderChain = tuple[tuple[str | None, bool], ...]


class UnreadableSource(ValueError):
    """Raised when a source's files are corrupt or have mixed formats."""


@dataclass(frozen=True)
class Layout:
    """The format, schema and partitioning needed to read a table's files."""

    file_format: str
    schema: StructType
    # Partition columns encoded in key=value folder names.
    folder_schema: StructType = field(default_factory=StructType)
    # Whether every file's path has exactly one folder level per partition column.
    is_partitioned: bool = False
    # CSV columns found only in headers that differ from the most common one.
    stray_columns: tuple[str, ...] = ()
    # The differing header lines. Columns in these files are matched by name.
    other_headers: tuple[str, ...] = ()
    # A compression extension, such as .gz, whose files are actually uncompressed.
    plain_extension: str | None = None


def detect_layout(
    spark: SparkSession, path: str, memory: str | None = None
) -> Layout | None:
    """Detect the layout of the source at ``path``, or return ``None`` if it has no data files.

    The format is Parquet if it reads as Parquet, else JSON Lines if any line is one JSON object, else CSV
    with a header. File names do not affect the format. Parquet schemas come from footers alone, and
    text files whose metadata is cached in the ``memory`` folder are not read again.
    """
    sample_file = filesystem.find_first_data_file(spark, path)
    if sample_file is None:
        return None
    try:
        if (
            filesystem.read_leading_bytes(spark, sample_file.path, len(_PARQUET_MAGIC))
            != _PARQUET_MAGIC
        ):
            return text_layout(spark, path, memory=memory)
        parquet_df = spark.read.options(**PARQUET_OPTIONS).parquet(
            filesystem.without_globs(path)
        )
    except (csv.Error, *SPARK_ERRORS) as error:
        if isinstance(error, csv.Error) or is_bad_file_error(error):
            raise UnreadableSource(error_message(error)) from error
        raise
    return Layout("parquet", parquet_df.schema)


def text_layout(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    memory: str | None = None,
) -> Layout:
    """Infer the layout of a text source in one distributed pass, detecting the format unless it is given."""
    json_schema = StructType()
    header_counts: Counter[str] = Counter()
    folder_chains: set[FolderChain] = set()
    plain_extension = find_plain_extension(spark, path)
    for summary in _summarize_file_layouts(
        describe_files(spark, path, memory, plain_extension)
    ).toLocalIterator():
        folder_chains.add(tuple(map(tuple, summary.folders)))
        if summary.shape is not None:
            file_format = file_format or "json"
            json_schema = json_shapes.widen(
                json_schema, StructType.fromJson(json.loads(summary.shape))
            )
        if summary.header is not None:
            header_counts[summary.header] += summary.files
    if any(header.startswith(_PARQUET_MAGIC.decode()) for header in header_counts):
        raise UnreadableSource("Parquet files lie among the text files.")
    layout = (
        Layout("json", json_shapes.as_schema(json_schema))
        if file_format == "json"
        else _csv_layout(header_counts)
    )
    return _with_partition_schema(
        replace(layout, plain_extension=plain_extension), folder_chains
    )


def with_partition_columns(spark: SparkSession, path: str, layout: Layout) -> Layout:
    """Add partition columns from folder names to a layout that was read from file footers."""
    if not any(
        entry.is_folder and not entry.is_hidden
        for entry in filesystem.children(spark, path)
    ):
        return layout
    folder_chains = (
        file_inventory(spark, path)
        .select(_folder_chain("object_key"))
        .distinct()
        .collect()
    )
    return _with_partition_schema(
        layout, {tuple(map(tuple, chain)) for (chain,) in folder_chains}
    )


def describe_files(
    spark: SparkSession,
    path: str,
    memory: str | None = None,
    plain_extension: str | None = None,
) -> DataFrame:
    """Return each text file's ``object_key``, size, modification time, JSON schema (``shape``) and ``first_line``.

    If a ``memory`` folder is given, the result is cached there once the source has records. Later calls
    skip files that are older than the earliest new or modified file.
    """
    spark = create_isolated_session(spark, json_shapes.SETTINGS)
    reader = spark.read.options(**TEXT_OPTIONS, **codec_options(plain_extension))
    lines_df = reader.text(filesystem.without_globs(path)).filter(
        is_visible_sql(spark, path)
    )
    if memory is None:
        return _describe_lines(lines_df, path)

    cache_table = VersionedTable(spark, memory)
    if cache_table.exists():
        inventory_df = file_inventory(spark, path)
        cached_df = cache_table.read()
        unchanged_df = cached_df.join(inventory_df, _FILE_VERSION, "semi")
        (cutoff,) = (
            inventory_df.join(cached_df, _FILE_VERSION, "anti")
            .selectExpr("string(min(modified_at))")
            .first()
        )
        if cutoff is None:
            return unchanged_df
        recent_df = _describe_lines(
            lines_df.filter(f"{MODIFIED_AT} >= timestamp_ntz'{cutoff}'"), path
        )
        return cache_table.replace(
            recent_df.unionByName(
                unchanged_df.filter(f"modified_at < timestamp_ntz'{cutoff}'")
            )
        )
    files_df = materialize(_describe_lines(lines_df, path), "files")
    return (
        files_df
        if files_df.filter("shape IS NOT NULL OR lines > 1").isEmpty()
        else cache_table.replace(files_df)
    )


def _describe_lines(df: DataFrame, path: str) -> DataFrame:
    version_columns = (
        "_metadata.file_path",
        "_metadata.file_size AS size_bytes",
        f"{MODIFIED_AT} AS modified_at",
    )
    return (
        df.selectExpr(*version_columns, "value", f"{header_rank_sql('value')} AS rank")
        .groupBy("file_path", "size_bytes", "modified_at")
        .agg(
            json_shapes.infer_json_schema(F.col("value")).alias("shape"),
            F.expr("make_valid_utf8(min_by(value, rank)) AS first_line"),
            F.count("rank").alias("lines"),
        )
        .selectExpr(
            f"{object_key_sql(df.sparkSession, path, 'file_path')} AS object_key",
            "* EXCEPT (file_path)",
        )
    )


def _summarize_file_layouts(files_df: DataFrame) -> DataFrame:
    """Count files by CSV header and folder chain, merging JSON schemas within each task."""

    def merge_schemas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = defaultdict(list)
            for row in batch.to_pylist():
                groups[row["header"], repr(row["folders"])].append(row)
            for first, *others in groups.values():
                if schemas := [
                    json_shapes.parse_json_schema(row["shape"])
                    for row in (first, *others)
                    if row["shape"]
                ]:
                    first["shape"] = reduce(json_shapes.widen, schemas).json()
                yield pa.RecordBatch.from_pylist([first], batch.schema)

    header = F.expr("if(shape IS NULL, first_line, NULL) AS header")
    folders = _folder_chain("object_key").alias("folders")
    counts_df = files_df.groupBy("shape", header, folders).agg(
        F.count("*").alias("files")
    )
    return counts_df.mapInArrow(merge_schemas, counts_df.schema)


def _folder_chain(object_key: str) -> Column:
    value_sql = "substring(folder, instr(folder, '=') + 1)"
    return F.expr(f"""
        transform(regexp_extract_all({object_key}, '([^/]+)/'), folder -> struct(
            nullif(regexp_extract(folder, '^([^=]+)='), '') AS key,
            {iso_date_sql(value_sql)} IS NOT NULL AS is_date))""")


def _with_partition_schema(
    layout: Layout, folder_chains: Collection[FolderChain]
) -> Layout:
    is_date_by_key: dict[str, bool] = {}
    for chain in sorted(folder_chains, key=repr):
        for key, is_date in chain:
            if key is not None:
                is_date_by_key[key] = is_date_by_key.get(key, True) and is_date
    used_names = {
        name.lower() for name in (*layout.schema.names, *layout.stray_columns)
    }
    partition_schema = StructType()
    for key, is_date in is_date_by_key.items():
        if key.lower() not in used_names:
            used_names.add(key.lower())
            partition_schema.add(key, DateType() if is_date else StringType())
    is_consistent = all(
        [key for key, _ in chain] == partition_schema.names for chain in folder_chains
    )
    return replace(
        layout,
        folder_schema=partition_schema,
        is_partitioned=bool(partition_schema) and is_consistent,
    )


def header_names(header: str) -> list[str]:
    """Parse the column names from a CSV header line."""
    return next(csv.reader([header.replace("\r", "")]))


def _csv_layout(header_counts: Counter[str]) -> Layout:
    """Build a CSV layout from the most common header, or the longest one that only appends columns to it."""
    ranked_headers = sorted(
        header_counts, key=lambda header: (-header_counts[header], header)
    )
    parsed_headers = list(map(header_names, ranked_headers)) or [[]]
    names = max(
        (
            header
            for header in parsed_headers
            if header[: len(parsed_headers[0])] == parsed_headers[0]
        ),
        key=len,
    )
    extra_columns = dict.fromkeys(
        name
        for header in parsed_headers
        for name in header
        if name and name not in names
    )
    other_headers = (
        header
        for header, fields in zip(ranked_headers, parsed_headers)
        if fields != names[: len(fields)]
    )
    schema = StructType(
        [StructField(name, StringType()) for name in make_unique_names(names)]
    )
    return Layout(
        "csv",
        schema,
        stray_columns=tuple(extra_columns),
        other_headers=tuple(other_headers),
    )
