"""Streaming health metrics for the data lake."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.feeds import hourly_lateness
from smeltery.operators.runs import RUN_KEY, fold_runs, overdue_runs, extract_run_state
from smeltery.plans.lake import Lake
from smeltery.sources.versioned import MergedTable, VersionedTable
from smeltery.streaming.files import FileFeed, for_each_batch

_OVERDUE_RUN_SCHEMA = """
    lake string, job_name string, job_run_id string, table_name string, started_at timestamp_ntz, open_seconds double"""


def stream_hourly_feed_metrics(
    spark: SparkSession, feeds: Mapping[str, FileFeed], lake: Lake
) -> DataFrame:
    """Maintain each feed's volume and lateness metrics by event-time hour. State is one row per feed and hour."""
    table = VersionedTable(spark, lake.gold("hourly_landings"))
    metrics_df = hourly_lateness(
        {name: feed.stream(spark) for name, feed in feeds.items()}
    )
    for_each_batch(
        metrics_df,
        lake.checkpoint("hourly-landings"),
        lambda batch_df, _: table.replace(batch_df),
        "complete",
    )
    return table.read_or_empty(metrics_df.schema)


def stream_overdue_runs(
    spark: SparkSession,
    run_log: FileFeed,
    lake: Lake,
    timeout: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Maintain a table of unfinished runs that started more than ``timeout`` before the latest log record.

    Finished runs are retained in state, so an end event closes its run even if it arrives before the start event.
    Each micro-batch processes only its own runs and those that were previously open or most recently logged.
    """
    runs_table = MergedTable(
        spark, lake.silver("live_runs"), RUN_KEY, fold_runs, lake.buckets
    )
    open_runs_table = VersionedTable(spark, lake.silver("live_open_runs"))
    overdue_table = VersionedTable(spark, lake.gold("overdue_runs"))

    def update_run_state(batch_df: DataFrame, _: int) -> None:
        runs_table.merge(batch_df)
        current_df = fold_runs(
            runs_table.read_keys_of(batch_df).unionByName(
                open_runs_table.read_or_empty(batch_df.schema)
            )
        )
        is_latest = (
            F.col("last_logged_at")
            == current_df.select(F.max("last_logged_at")).scalar()
        )
        overdue_table.replace(
            overdue_runs(
                open_runs_table.replace(
                    current_df.filter(F.isnull("ended_at") | is_latest)
                ),
                timeout,
            )
        )

    for_each_batch(
        extract_run_state(run_log.stream(spark)),
        lake.checkpoint("overdue-runs"),
        update_run_state,
    )
    return overdue_table.read_or_empty(_OVERDUE_RUN_SCHEMA)
