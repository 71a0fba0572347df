"""Operational reports on the run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators import runs
from smeltery.tables import load_table


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, duration and row count of each run."""
    return runs.run_status(load_table(spark, data_dir, "run_log"))


def job_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failures, unfinished runs and durations per job and day, across all lakes."""
    return runs.job_health_daily(load_table(spark, data_dir, "run_log"))


def stale_gold_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gold runs that started while a silver run was still in progress."""
    return runs.stale_gold_runs(load_table(spark, data_dir, "run_log"))
