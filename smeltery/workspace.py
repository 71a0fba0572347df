"""Shared scratch storage and utilities for multi-step jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery import filesystem

CONCURRENT_JOBS = 8
SCRATCH_SETTING = "spark.checkpoint.dir"

Item = TypeVar("Item")
Result = TypeVar("Result")


def _scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get(SCRATCH_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = filesystem.qualified(
        spark, spark.conf.get("spark.sql.warehouse.dir")
    )
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise RuntimeError(
            f"Set {SCRATCH_SETTING} to a folder that every executor can reach."
        )
    spark.sparkContext.setCheckpointDir(
        filesystem.create_transient_folder(spark, warehouse_dir)
    )
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, or in the warehouse where that is unset."""
    return f"{_scratch_root(spark)}/{label}-{uuid.uuid4().hex}"


def as_struct(schema: StructType | str) -> StructType:
    """Return ``schema`` as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if the path does not exist."""
    if not filesystem.exists(spark, path):
        return create_local_df(spark, [], schema)
    return spark.read.load(filesystem.without_globs(path), "parquet", schema, **options)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and read the table back."""
    df.write.parquet(path, mode)
    return read_parquet_or_empty(df.sparkSession, path, df.schema)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to shared scratch storage, which survives executor loss."""
    return write_parquet(df, scratch_folder(df.sparkSession, label))


@contextmanager
def materialized_briefly(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. The result must not be read after the block."""
    with filesystem.working_folder(
        df.sparkSession, _scratch_root(df.sparkSession)
    ) as temp_dir:
        yield write_parquet(df, f"{temp_dir}/rows")


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few metadata records without triggering a Spark job."""
    struct_type = as_struct(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(spark: SparkSession, dfs: Iterable[DataFrame], schema: str) -> DataFrame:
    """Union zero or more DataFrames by position, using the column names and types of ``schema``."""
    return reduce(DataFrame.union, dfs, create_local_df(spark, [], schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df``, estimated from its files, is within the auto-broadcast join threshold."""
    size_bytes = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def run_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently to improve cluster utilization.

    Results preserve the order of ``items``. The first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
    return [future.result() for future in futures]
