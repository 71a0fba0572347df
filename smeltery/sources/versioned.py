"""Parquet tables with fault-tolerant overwrites and merges.

Every write goes to a new version folder, which is committed once Spark writes its success marker. A failed
write leaves the table unchanged, and the next write uses the next version number. Nothing is deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery import filesystem
from smeltery.functions.sql_text import quote
from smeltery.operators.lone_keys import split_by_key_uniqueness
from smeltery.session import default_setting
from smeltery.workspace import materialized_briefly, create_local_df, union_by_name

BUCKETS = 8

_VERSION = re.compile(r"v(\d{8})")
_BUCKET = re.compile(r"bucket_of_(\d+)=\d+")
_REPLACED = "_replaced"
_FILES_PER_TASK = 16
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class VersionedTable:
    """A table that is read from its latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.revision() is not None

    def revision(self) -> str | None:
        """Return the name of the latest committed version, or ``None``. It changes with every committed write."""
        committed = (
            name
            for name in self._versions()
            if filesystem.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
        )
        return next(committed, None)

    def location(self) -> str:
        """Return the path of the latest committed version."""
        if revision := self.revision():
            return f"{self.path}/{revision}"
        raise FileNotFoundError(f"No complete version of the table at {self.path}.")

    def read(self) -> DataFrame:
        """Read the current version. The DataFrame stays valid after later writes."""
        return self._read(self.location())

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current version, or return an empty DataFrame with ``schema`` if none is committed."""
        return self.read() if self.exists() else create_local_df(self.spark, [], schema)

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        return self._read(self.write(df))

    def write(self, df: DataFrame, partition_by: str | None = None) -> str:
        """Write ``df`` as the next version and return its path."""
        version_path = f"{self.path}/v{max((int(name[1:]) for name in self._versions()), default=0) + 1:08d}"
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
            version_path, partitionBy=partition_by
        )
        self._schemas[version_path] = df.schema
        return version_path

    def superseded(self) -> list[str]:
        """List older version paths, which a retention job may remove once no reader or catalog table uses them."""
        current_version = self.revision() or ""
        return sorted(
            f"{self.path}/{name}" for name in self._versions() if name < current_version
        )

    def _versions(self) -> list[str]:
        names = (entry.name for entry in filesystem.children(self.spark, self.path))
        return sorted(filter(_VERSION.fullmatch, names), reverse=True)

    def _read(self, version_path: str) -> DataFrame:
        df = self.spark.read.load(
            filesystem.without_globs(version_path),
            "parquet",
            self._schemas.get(version_path),
        )
        self._schemas[version_path] = df.schema
        return df


class MergedTable:
    """A plain Parquet table that supports upserts, with one folder for each hash bucket of its keys.

    ``resolve`` reduces the candidate rows for each key to the row or rows to keep. Its result must not
    depend on row order, batching or duplicates, which makes replayed and interrupted merges safe.

    A merge reads and rewrites only the affected buckets. It stages them as a version under ``_merges``
    and then swaps them in; an interrupted swap is completed the next time the table is used. The first
    merge fixes the number of ``buckets``, which should be large enough that a batch leaves most untouched.

    Set ``keeps_lone_rows`` if ``resolve`` returns rows with a unique key unchanged. Most such rows can then
    skip the shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        buckets: int = BUCKETS,
        *,
        keeps_lone_rows: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.resolve = resolve
        self.buckets = buckets
        self.keeps_lone_rows = keeps_lone_rows
        self.merges = VersionedTable(spark, f"{path}/_merges")
        self._schemas: dict[str | None, StructType] = {}

    def exists(self) -> bool:
        """Return whether any merge has been committed."""
        return self.merges.exists()

    def location(self) -> str:
        """Return the table's root path. All non-hidden files under it, at any depth, belong to the table."""
        return self.path

    def read(self) -> DataFrame:
        """Read the current rows. The DataFrame is stale after a merge and must be read again."""
        self._finish_swap()
        return self._read([self.path])

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current rows, or return an empty DataFrame with ``schema`` if no merge is committed."""
        return self.read() if self.exists() else create_local_df(self.spark, [], schema)

    def read_keys_of(self, df: DataFrame) -> DataFrame:
        """Return the stored rows whose keys occur in ``df``, reading only the matching buckets."""
        # Wrapping the keys in a struct makes the join null-safe.
        join_key = F.struct(*map(quote, self.keys))
        keys_df = df.select(join_key.alias("_wanted")).distinct()
        return self._read_buckets_of(df).join(
            keys_df, join_key == F.col("_wanted"), "semi"
        )

    def merge(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Upsert ``df`` using ``resolve`` and return the rows of the affected buckets before and after."""
        with materialized_briefly(df) as incoming_df:
            merged_df = self._resolved(
                union_by_name([self._read_buckets_of(incoming_df), incoming_df])
            )
            if not self.exists() and incoming_df.isEmpty():
                # An empty table has no buckets, but readers still need its schema.
                merged_df.write.parquet(f"{self.path}/columns", "append")
            staging_path = self._stage(merged_df)
        self._schemas = {self.merges.revision(): merged_df.schema}
        new_paths = [f"{self.path}/{name}" for name in self._buckets_in(staging_path)]
        self._finish_swap()
        old_paths = [
            f"{staging_path}/{_REPLACED}/{name}"
            for name in self._buckets_in(f"{staging_path}/{_REPLACED}")
        ]
        return self._read(old_paths), self._read(new_paths)

    def _resolved(self, candidates_df: DataFrame) -> DataFrame:
        if not self.keeps_lone_rows:
            return self.resolve(candidates_df)
        unique_df, remaining_df = split_by_key_uniqueness(candidates_df, self.keys)
        return self.resolve(remaining_df).unionByName(unique_df)

    def _stage(self, df: DataFrame) -> str:
        """Stage ``df`` with one file per task and bucket. Shuffle for larger files only if there are many buckets."""
        bucket_column = f"bucket_of_{self.buckets}"
        df = df.withColumn(bucket_column, self._bucket())
        if self.buckets > _FILES_PER_TASK:
            return self.merges.write(df.hint("rebalance", bucket_column), bucket_column)
        # Concurrent file writers let each task skip sorting by bucket, which would spill.
        with default_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_FILES_PER_TASK + 1),
        ):
            return self.merges.write(df, bucket_column)

    def _buckets_in(self, folder: str) -> set[str]:
        return set(
            filter(
                _BUCKET.fullmatch,
                (entry.name for entry in filesystem.children(self.spark, folder)),
            )
        )

    def _bucket(self) -> Column:
        # Hash keys as strings so that they stay in the same bucket if a later batch widens their type.
        return F.pmod(
            F.xxhash64(*(F.col(quote(key)).cast("string") for key in self.keys)),
            F.lit(self.buckets),
        )

    def _read_buckets_of(self, df: DataFrame) -> DataFrame:
        self._finish_swap()
        stored_buckets = self._buckets_in(self.path)
        if not stored_buckets:
            return self.read_or_empty(df.schema)
        self.buckets = int(_BUCKET.fullmatch(min(stored_buckets))[1])
        bucket_ids = df.select(self._bucket()).distinct().collect()
        affected_buckets = stored_buckets.intersection(
            f"bucket_of_{self.buckets}={bucket}" for (bucket,) in bucket_ids
        )
        return self._read([f"{self.path}/{name}" for name in affected_buckets])

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        revision = self.merges.revision()
        if revision not in self._schemas:
            self._schemas = {
                revision: reader.parquet(filesystem.without_globs(self.path)).schema
            }
        return reader.schema(self._schemas[revision]).parquet(
            *map(filesystem.without_globs, paths)
        )

    def _finish_swap(self) -> None:
        if self.exists():
            staging = self.merges.location()
            for name in self._buckets_in(staging):
                filesystem.swap_in(
                    self.spark,
                    f"{staging}/{name}",
                    f"{self.path}/{name}",
                    f"{staging}/{_REPLACED}",
                )


def open_table(spark: SparkSession, path: str) -> MergedTable | VersionedTable:
    """Open the table at ``path`` for reading, detecting whether it is merged or versioned."""
    merged_table = MergedTable(spark, path)
    return merged_table if merged_table.exists() else VersionedTable(spark, path)
