"""The run-log reports in DuckDB SQL."""

RUN_STATUS = """
    SELECT lake, job_name, job_run_id, table_name,
           coalesce(first(status ORDER BY logged_at DESC, status) FILTER (status IN ('SUCCEEDED', 'FAILED')),
                    'STARTED') AS status,
           min(logged_at) FILTER (status = 'STARTED') AS started_at,
           max(logged_at) FILTER (status IN ('SUCCEEDED', 'FAILED')) AS ended_at,
           date_diff('microsecond', started_at, ended_at) / 1e6 AS duration_seconds,
           max(row_count) FILTER (status = 'SUCCEEDED') AS row_count
    FROM run_log WHERE job_run_id != 'NA' GROUP BY lake, job_name, job_run_id, table_name"""

JOB_HEALTH_DAILY = f"""
    SELECT job_name, started_at::DATE AS run_date, count(*) AS runs,
           count(*) FILTER (status = 'SUCCEEDED') AS succeeded,
           count(*) FILTER (status = 'FAILED') AS failed,
           count(*) FILTER (status = 'STARTED') AS unfinished,
           median(duration_seconds) FILTER (status = 'SUCCEEDED') AS median_seconds,
           max(duration_seconds) FILTER (status = 'SUCCEEDED') AS max_seconds
    FROM ({RUN_STATUS}) WHERE started_at IS NOT NULL GROUP BY ALL"""

STALE_GOLD_RUNS = f"""
    WITH runs AS ({RUN_STATUS})
    SELECT gold.lake, gold.job_name, gold.job_run_id, gold.started_at,
           count(*) AS silver_runs, max(silver.ended_at) AS silver_done_at
    FROM runs gold JOIN runs silver
         ON gold.lake = silver.lake AND silver.started_at <= gold.started_at AND gold.started_at < silver.ended_at
    WHERE gold.table_name = 'gold_table' AND silver.table_name = 'silver_table' GROUP BY ALL"""
