"""The audit log of a lake: one JSON record when a load starts, and one when it ends."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery import filesystem
from smeltery.errors import error_message
from smeltery.operators.runs import FAILED, NOT_APPLICABLE, STARTED, SUCCEEDED
from smeltery.workspace import create_local_df, write_parquet

LOG_SCHEMA = """
    job_name string, job_run_id string, table_name string, status string, row_count bigint,
    logged_at timestamp_ntz, lake string, error string"""


@dataclass
class Run:
    """A load in progress. The job sets ``row_count``, or ``error`` for a non-fatal failure."""

    job_name: str
    job_run_id: str
    table_name: str
    row_count: int | None = None
    error: str | None = None


def new_run_id() -> str:
    """Generate a unique run ID."""
    return f"r{uuid.uuid4().hex}"


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


class RunLog:
    """An append-only folder of status records.

    Each record is a separate file, written without a Spark job. Concurrent loads cannot conflict, and
    a failure is recorded even when the cluster has no executors left.
    """

    def __init__(self, spark: SparkSession, path: str, lake: str = "default"):
        self.spark = spark
        self.path = path
        self.lake = lake

    @contextmanager
    def run(
        self, job_name: str, run_id: str, table_name: str | None = None
    ) -> Iterator[Run]:
        """Log STARTED, then SUCCEEDED or FAILED for the enclosed block. Exceptions are re-raised."""
        run = Run(job_name, run_id, table_name or NOT_APPLICABLE)
        started_at = _utc_now()
        self._append(run, STARTED, started_at)
        try:
            yield run
        except BaseException as error:
            run.row_count, run.error = None, error_message(error)
            raise
        finally:
            self._append(
                run,
                SUCCEEDED if run.error is None else FAILED,
                max(started_at, _utc_now()),
            )

    def read(self) -> DataFrame:
        """Read all log records."""
        if not filesystem.exists(self.spark, self.path):
            return create_local_df(self.spark, [], LOG_SCHEMA)
        return self.spark.read.json(filesystem.without_globs(self.path), LOG_SCHEMA)

    def _append(self, run: Run, status: str, logged_at: datetime) -> None:
        record = asdict(run) | {
            "status": status,
            "logged_at": logged_at.isoformat(),
            "lake": self.lake,
        }
        file_name = f"{logged_at:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}.json"
        filesystem.create_file(
            self.spark, self.path, file_name, json.dumps(record) + "\n"
        )


def audited_write(
    df: DataFrame,
    path: str,
    run_log: RunLog,
    job_name: str,
    run_id: str,
    table_name: str | None = None,
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write ``df`` as Parquet and log the load. The logged row count comes from the written files' footers."""
    with run_log.run(job_name, run_id, table_name) as run:
        stored_df = write_parquet(
            df, path, "overwrite" if overwrite else "errorifexists"
        )
        run.row_count = stored_df.count()
    return stored_df
