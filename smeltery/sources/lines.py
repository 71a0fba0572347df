"""Text line reading and JSON Lines parsing, shared by batch scans and streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType, VariantType

from smeltery import filesystem
from smeltery.functions.numbers import decimal_sql
from smeltery.functions.sql_text import make_unique_names, quote
from smeltery.functions.strict_json import prevent_inlining, parse_json_object
from smeltery.sources.compression import codec_options
from smeltery.sources.inventory import is_visible_sql, object_key_sql

OBJECT_KEY = "_object_key"
CORRUPT_RECORD = "_corrupt_record"
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}


def header_rank_sql(line: str) -> str:
    """Return SQL for a rank that is lowest at the first non-blank line of each file."""
    return f"if(_metadata.file_block_start = 0 AND {_is_not_blank_sql(line)}, monotonically_increasing_id(), NULL)"


def _is_not_blank_sql(line: str) -> str:
    # Comparing the first byte short-circuits the regex for most lines.
    return rf"({line} >= '!' OR {line} RLIKE '[^ \t\r]')"


def read_text(
    spark: SparkSession, path: str, plain_extension: str | None = None
) -> DataFrame:
    """Recursively read the non-blank lines of the data files under ``path`` into a ``value`` column."""
    reader = spark.read.options(**TEXT_OPTIONS, **codec_options(plain_extension))
    return data_lines(reader.text(filesystem.without_globs(path)), path)


def data_lines(text_df: DataFrame, path: str) -> DataFrame:
    """Filter blank lines and hidden files out of a text scan or stream of ``path``."""
    return text_df.filter(
        f"{_is_not_blank_sql('value')} AND {is_visible_sql(text_df.sparkSession, path)}"
    )


def parse_json_lines(lines_df: DataFrame, schema: StructType, root: str) -> DataFrame:
    """Parse each line into a record, with its file path relative to ``root`` in ``_object_key``.

    A line that is not exactly one JSON object gets null fields and its raw text in ``_corrupt_record``.
    Decimal fields accept numbers or numeric strings; Spark's own reader would parse ``"1,2"`` as 12.
    """
    decimal_flags = [isinstance(field.dataType, DecimalType) for field in schema]
    read_schema = StructType()
    for field, is_decimal in zip(schema, decimal_flags):
        read_schema.add(field.name, VariantType() if is_decimal else field.dataType)
    line = F.col("value")
    parsed_df = lines_df.select(
        F.expr(object_key_sql(lines_df.sparkSession, root)).alias(OBJECT_KEY),
        line,
        prevent_inlining(parse_json_object(line, read_schema)).alias("record"),
    )

    # Rename fields by position, because names that differ only in case are ambiguous in Spark.
    names = make_unique_names(
        parsed_df.schema["record"].dataType.names, taken=[OBJECT_KEY, CORRUPT_RECORD]
    )
    flattened_df = parsed_df.selectExpr(
        OBJECT_KEY, "if(record IS NULL, value, NULL)", "record.*"
    )
    columns = (
        (
            f"{decimal_sql(name, field.dataType.simpleString())} AS {name}"
            if is_decimal
            else name
        )
        for name, field, is_decimal in zip(map(quote, names), schema, decimal_flags)
    )
    return flattened_df.toDF(OBJECT_KEY, CORRUPT_RECORD, *names).selectExpr(
        OBJECT_KEY, *columns, CORRUPT_RECORD
    )
