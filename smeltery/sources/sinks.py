"""Writers for silver snapshots, joined tables and exports."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery import filesystem
from smeltery.operators.cleaning import INGEST_DATE, add_ingest_date
from smeltery.workspace import read_parquet_or_empty

_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}
# By default Spark's text writers trim whitespace, escape with backslashes, omit nulls and truncate timestamps.
_EXPORT_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "emptyValue": "",
        "lineSep": "\n",
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        **_TIMESTAMP_FORMAT_OPTIONS,
    },
    "json": {"ignoreNullFields": "false", **_TIMESTAMP_FORMAT_OPTIONS},
}


def replace_table(df: DataFrame, path: str, subfolder: str = "") -> DataFrame:
    """Replace the contents of ``path`` with ``df``, optionally in a ``subfolder``, and return the stored rows.

    The rows are staged first, so a failed write leaves the folder unchanged. The previous contents
    are moved under a sibling ``_superseded`` folder, for a retention job to remove.
    """
    spark = df.sparkSession
    target_path = filesystem.qualified(spark, path)
    staging_path = f"{target_path.rpartition('/')[0]}/_superseded/{uuid.uuid4().hex}"
    df.write.parquet(f"{staging_path}/new/{subfolder}")
    filesystem.swap_in(spark, f"{staging_path}/new", target_path, f"{staging_path}/old")
    return read_parquet_or_empty(spark, f"{target_path}/{subfolder}", df.schema)


def write_snapshot(
    df: DataFrame, path: str, ingest_date: date, keep_history: bool = False
) -> DataFrame:
    """Write ``df`` as the snapshot for ``ingest_date`` and return the stored rows for that date.

    The write is idempotent: it overwrites the whole table, or only that date's partition with ``keep_history``.
    """
    snapshot_df = df.drop(INGEST_DATE)
    partition = f"{INGEST_DATE}={ingest_date}"
    if keep_history:
        replace_table(snapshot_df, f"{path}/{partition}")
    else:
        replace_table(snapshot_df, path, partition)
    stored_df = read_snapshots(
        df.sparkSession, path, add_ingest_date(snapshot_df, ingest_date).schema
    )
    return stored_df.filter(F.col(INGEST_DATE) == ingest_date)


def read_snapshots(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read all snapshots of a silver table. Schemas may differ between snapshots."""
    return spark.read.load(
        filesystem.without_globs(path), "parquet", schema, mergeSchema=True
    )


def write_joined(
    df: DataFrame, silver_root: str, left: str, right: str, ingest_date: date
) -> DataFrame:
    """Replace the unpartitioned table ``joined/<left>_<right>`` and return the stored rows."""
    output_df = add_ingest_date(df.drop(INGEST_DATE), ingest_date)
    return replace_table(output_df, f"{silver_root}/joined/{left}_{right}")


def export_result(df: DataFrame, path: str, file_format: str = "csv") -> DataFrame:
    """Export ``df`` to a new folder in a form that other tools can read intact, and return the exported rows.

    CSV is UTF-8 with a header and doubled quotes. It stores both null and ``''`` as an empty field.
    """
    options = _EXPORT_OPTIONS.get(file_format, {})
    df.write.save(path, file_format, **options)
    return df.sparkSession.read.load(
        filesystem.without_globs(path), file_format, df.schema, **options
    )
