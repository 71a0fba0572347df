"""Handle the front end's ``etl`` requests."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.plans.lake import Lake
from smeltery.plans.refresh import NO_DATA_REPLY, Refresh, refresh_lake
from smeltery.plans.silver import Source
from smeltery.sources import catalog

# The front end expects this reply, even though the refresh runs synchronously here.
TRIGGERED_REPLY = "ETL triggered asynchronously."


def refresh_on_request(
    requests: DataFrame,
    sources: Mapping[str, Source | str],
    lake: Lake,
    ingest_date: date,
    gold_source: str,
    join_map: str | Mapping | None = None,
    *,
    keep_history: bool = False,
) -> DataFrame:
    """Refresh the lake once if the batch contains ``etl`` requests, and return a response for each of them.

    Each response includes the logged run ids and the post-refresh row counts from the catalog, for all silver
    tables combined and for gold. These are null if bronze is empty. The refresh is synchronous, so later batches
    cannot overlap with it or change its responses. Raises if a stage fails.
    """
    spark = requests.sparkSession
    etl_requests = requests.filter("action = 'etl'").select("request_id")
    result = Refresh(NO_DATA_REPLY)
    if not etl_requests.isEmpty():
        result = refresh_lake(
            spark,
            sources,
            lake,
            ingest_date,
            gold_source,
            join_map,
            keep_history=keep_history,
        )

    def count_rows(tables: list[str]) -> int | None:
        return (
            sum(size.row_count for size in catalog.table_sizes(spark, tables).collect())
            if result.run_ids
            else None
        )

    silver_tables = [
        table for table in result.tables if table.startswith(f"{lake.silver_database}.")
    ]
    return etl_requests.distinct().withColumns(
        {
            "status_code": F.lit(200),
            "reply": F.lit(TRIGGERED_REPLY if result.run_ids else result.reply),
            "silver_run_id": F.lit(result.run_ids.get("silver")).cast("string"),
            "gold_run_id": F.lit(result.run_ids.get("gold")).cast("string"),
            "silver_rows": F.lit(count_rows(silver_tables)).cast("long"),
            "gold_rows": F.lit(count_rows([f"{lake.gold_database}.gold"])).cast("long"),
        }
    )
