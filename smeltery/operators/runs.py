"""Derive run status, job health metrics and stale gold builds from the run log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.times import seconds_between
from smeltery.operators.ordered import grouped_median, running_totals

# Run log values: statuses, the placeholder for a missing run id or table, and each layer's table name.
STARTED = "STARTED"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
NOT_APPLICABLE = "NA"
SILVER_TABLE = "silver_table"
GOLD_TABLE = "gold_table"

RUN_KEY = ("lake", "job_name", "job_run_id", "table_name")


def extract_run_state(log: DataFrame) -> DataFrame:
    """Convert each log record to a partial run state for ``fold_runs`` to aggregate."""
    return log.selectExpr(
        *RUN_KEY,
        f"if(status = '{STARTED}', logged_at, NULL) AS started_at",
        f"if(status IN ('{SUCCEEDED}', '{FAILED}'), logged_at, NULL) AS ended_at",
        f"if(status = '{FAILED}', logged_at, NULL) AS failed_at",
        f"if(status = '{SUCCEEDED}', row_count, NULL) AS row_count",
        "logged_at AS last_logged_at",
    )


def fold_runs(run_states: DataFrame) -> DataFrame:
    """Aggregate to one row per run with its earliest start and latest end, regardless of duplicates or order."""
    max_columns = (
        F.max(name).alias(name)
        for name in ("ended_at", "failed_at", "row_count", "last_logged_at")
    )
    return run_states.groupBy(*RUN_KEY).agg(
        F.min("started_at").alias("started_at"), *max_columns
    )


def run_status(log: DataFrame) -> DataFrame:
    """Return each run's status, duration and row count. Catalog crawls have no run id and are excluded."""
    status = F.expr(f"""
        CASE WHEN ended_at IS NULL THEN '{STARTED}' WHEN ended_at = failed_at THEN '{FAILED}'
        ELSE '{SUCCEEDED}' END""")
    duration = seconds_between(F.col("started_at"), F.col("ended_at")).cast("double")
    return fold_runs(
        extract_run_state(log.filter(F.col("job_run_id") != NOT_APPLICABLE))
    ).select(
        *RUN_KEY,
        status.alias("status"),
        "started_at",
        "ended_at",
        duration.alias("duration_seconds"),
        "row_count",
    )


def job_health_daily(log: DataFrame) -> DataFrame:
    """Count runs by status per job and start date, with the median and maximum duration of successful runs."""
    runs = run_status(log).filter("started_at IS NOT NULL")
    dated_runs = runs.selectExpr(
        "job_name",
        "date(started_at) AS run_date",
        "status",
        f"if(status = '{SUCCEEDED}', duration_seconds, NULL) AS seconds",
        f"xxhash64({', '.join(RUN_KEY)}) AS run",
    )
    status_by_column = {"succeeded": SUCCEEDED, "failed": FAILED, "unfinished": STARTED}
    return grouped_median(
        dated_runs,
        ["job_name", "run_date"],
        "seconds",
        F.count("*").alias("runs"),
        *(
            F.expr(f"count_if(status = '{status}') AS {name}")
            for name, status in status_by_column.items()
        ),
        F.max("seconds").alias("max_seconds"),
    ).selectExpr(
        "job_name",
        "run_date",
        "runs",
        *status_by_column,
        "median AS median_seconds",
        "max_seconds",
    )


def stale_gold_runs(log: DataFrame) -> DataFrame:
    """Return gold runs that started while a silver run in the same lake was in progress.

    Uses a sweep line over each lake's events to avoid a range join. A silver start increments the active run
    count and a silver end decrements it. Each gold start takes the running count and the running maximum end time.
    """
    events_sql = f"""inline(CASE
        WHEN table_name = '{SILVER_TABLE}' AND started_at < ended_at THEN array(
            named_struct('at', started_at, 'silver_runs', 1L, 'silver_done_at', ended_at),
            named_struct('at', ended_at, 'silver_runs', -1L, 'silver_done_at', ended_at))
        WHEN table_name = '{GOLD_TABLE}' AND started_at IS NOT NULL THEN array(
            named_struct('at', started_at, 'silver_runs', 0L, 'silver_done_at', NULL))
        END)"""
    timeline = run_status(log).selectExpr(
        "lake",
        "job_name",
        "job_run_id",
        f"table_name = '{GOLD_TABLE}' AS is_gold",
        events_sql,
    )
    totals = running_totals(
        timeline,
        ["lake"],
        ["at", "is_gold", "job_run_id"],
        sums=["silver_runs"],
        maxima=["silver_done_at"],
    )
    return totals.filter("is_gold AND silver_runs > 0").selectExpr(
        "lake",
        "job_name",
        "job_run_id",
        "at AS started_at",
        "silver_runs",
        "silver_done_at",
    )


def overdue_runs(
    runs: DataFrame, timeout: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Filter ``fold_runs`` output to unfinished runs started more than ``timeout`` before the latest log record."""
    latest_logged_at = runs.select(F.max("last_logged_at")).scalar()
    open_seconds = seconds_between(F.col("started_at"), latest_logged_at).cast("double")
    return (
        runs.filter(f"job_run_id != '{NOT_APPLICABLE}' AND ended_at IS NULL")
        .select(*RUN_KEY, "started_at", open_seconds.alias("open_seconds"))
        .filter(F.col("open_seconds") > timeout.total_seconds())
    )
