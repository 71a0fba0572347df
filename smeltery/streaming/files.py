"""Shared utilities for file-based streaming jobs.

Each job loads the files that have arrived since its checkpoint and then stops, so any scheduler can
run it, and a restart after a crash is just another run. No job uses a watermark, so late data is
never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from smeltery.functions.strict_json import STRICT_JSON_OPTIONS
from smeltery.sources.lines import TEXT_OPTIONS
from smeltery.workspace import read_parquet_or_empty

_FORMAT_OPTIONS = {
    "csv": {"header": "true", "escape": '"'},
    "json": STRICT_JSON_OPTIONS,
    "text": TEXT_OPTIONS,
}
# By default Spark ignores a file that is a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"
_NUM_SALTS = 64


@dataclass(frozen=True)
class FileFeed:
    """A landing folder whose files are read recursively with a declared schema."""

    path: str
    schema: StructType | str
    file_format: str = "parquet"
    # A backlog is processed in micro-batches of this size, so that a failure replays only the last one.
    batch_bytes: int = 1 << 40

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the feed as a streaming DataFrame."""
        options = self._options() | {
            "maxFileAge": _MAX_FILE_AGE,
            "maxBytesPerTrigger": str(self.batch_bytes),
        }
        return spark.readStream.load(
            self.path, self.file_format, self.schema, **options
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files that have landed so far as a batch DataFrame."""
        return spark.read.load(
            self.path, self.file_format, self.schema, **self._options()
        )

    def _options(self) -> dict[str, str]:
        return {
            "recursiveFileLookup": "true",
            **_FORMAT_OPTIONS.get(self.file_format, {}),
        }


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str
) -> None:
    """Process all available data, then stop the query."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each available micro-batch. It must be idempotent, as a crash can replay a batch."""
    run_available_now(
        stream.sparkSession,
        stream.writeStream.outputMode(output_mode).foreachBatch(handler),
        checkpoint,
    )


def for_each_new_key(
    stream: DataFrame,
    keys: Sequence[str],
    checkpoint: str,
    handler: Callable[[DataFrame, int], object],
) -> None:
    """Call ``handler`` with one row per key, in the micro-batch where the key first appears. Null keys are equal.

    The state store holds only keys. To limit skew, rows are first deduplicated by key and salt, so the task for
    a hot key receives one row per salt instead of every duplicate.
    """
    salted_df = stream.withColumn("_salt", F.spark_partition_id() % _NUM_SALTS)
    deduplicated_df = (
        salted_df.dropDuplicates([*keys, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(keys))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as cached_df:
            handler(cached_df, batch_id)

    for_each_batch(deduplicated_df, checkpoint, process_batch)


@contextmanager
def cached(batch_df: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for the enclosed block, so that multiple actions do not recompute it."""
    try:
        yield batch_df.persist()
    finally:
        batch_df.unpersist()


def append_batch(batch_df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch to a Parquet table. Each batch overwrites its own folder, so replays are idempotent."""
    batch_df.write.mode("overwrite").parquet(f"{path}/batch-{batch_id:08d}")


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all micro-batches appended so far."""
    return read_parquet_or_empty(spark, path, schema, recursiveFileLookup="true")
