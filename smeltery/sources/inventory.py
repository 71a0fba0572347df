"""List the data files in a directory, ignoring empty files and paths with a segment starting with ``_`` or ``.``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField

from smeltery import filesystem
from smeltery.functions.sql_text import literal, quote
from smeltery.workspace import create_local_df

MODIFIED_AT = "timestampadd(MICROSECOND, unix_micros(_metadata.file_modification_time), timestamp_ntz'1970-01-01')"

_INVENTORY_SCHEMA = "object_key string, source_name string, size_bytes bigint, modified_at timestamp_ntz"
_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def _unescaped_sql(text: str) -> str:
    return f"coalesce(if(contains({text}, '%'), try_url_decode(replace({text}, '+', '%2B')), NULL), {text})"


def object_key_sql(
    spark: SparkSession, root: str, file_path: str = "_metadata.file_path"
) -> str:
    """Return SQL for the path of a row's source file, relative to ``root``."""
    prefix_length = len(filesystem.qualified(spark, root).rstrip("/")) + 1
    return f"substring({_unescaped_sql(file_path)}, {prefix_length + 1})"


def is_visible_sql(spark: SparkSession, root: str) -> str:
    """Return a SQL predicate that excludes the hidden paths Spark's file listing misses, such as ``_tmp=1``."""
    root_hidden_segment_count = filesystem.qualified(spark, root).count("/_")
    return f"substring_index(_metadata.file_path, '/_', {root_hidden_segment_count + 1}) = _metadata.file_path"


def iso_date_sql(text: str) -> str:
    """Return SQL that parses ``text`` as a ``yyyy-mm-dd`` date, or null if it is invalid."""
    return f"try_cast(regexp_substr({text}, '^{_ISO_DATE}$') AS date)"


def partition_column_sql(object_key: str, field: StructField) -> str:
    """Return SQL that extracts a partition column from a ``key=value`` path segment, or null if missing or invalid."""
    is_date = isinstance(field.dataType, DateType)
    pattern = rf"(?:^|/)\Q{field.name}\E=(?!{_NULL_PARTITION_VALUE}/)({_ISO_DATE if is_date else '[^/]+'})/"
    value = f"regexp_extract({object_key}, {literal(pattern)})"
    if not is_date:
        value = f"nullif({_unescaped_sql(value)}, '')"
    return (
        f"try_cast({value} AS {field.dataType.simpleString()}) AS {quote(field.name)}"
    )


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether any data file exists at or under ``path``."""
    return filesystem.find_first_data_file(spark, path) is not None


def list_sources(spark: SparkSession, root: str) -> dict[str, str]:
    """Map a layer's source names to their paths. Each non-hidden entry in ``root`` is a source."""
    return dict(
        sorted(
            (entry.name, entry.path)
            for entry in filesystem.children(spark, root)
            if not entry.is_hidden
        )
    )


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """List data files recursively, one row per file, without opening them. A missing directory yields no rows."""
    if not has_data(spark, root):
        return create_local_df(spark, [], _INVENTORY_SCHEMA)
    object_key = object_key_sql(spark, root)
    return (
        spark.read.load(
            filesystem.without_globs(root), "binaryFile", recursiveFileLookup=True
        )
        .filter(f"length > 0 AND {is_visible_sql(spark, root)}")
        # Spark plans tasks by file size, but the cost of listing does not depend on size.
        .coalesce(spark.sparkContext.defaultParallelism)
        .selectExpr(
            f"{object_key} AS object_key",
            f"substring_index({object_key}, '/', 1) AS source_name",
            "length AS size_bytes",
            f"{MODIFIED_AT} AS modified_at",
        )
    )
