"""Run the full bronze, silver and gold refresh triggered by the front end's ``etl`` action."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import DateType, StructType

from smeltery.errors import SPARK_ERRORS
from smeltery.operators.cleaning import INGEST_DATE
from smeltery.operators.joins import parse_join_map
from smeltery.operators.runs import GOLD_TABLE, NOT_APPLICABLE
from smeltery.plans.gold import GoldCheck, silver_to_gold
from smeltery.plans.lake import BRONZE_PREFIX, Lake
from smeltery.plans.silver import LoadResult, Source, as_sources, bronze_to_silver
from smeltery.sources import catalog
from smeltery.sources.crawler import crawl_source
from smeltery.sources.layouts import Layout
from smeltery.sources.run_log import new_run_id
from smeltery.sources.scans import Scan
from smeltery.workspace import run_concurrently

# The reply that the front end expects when there is nothing to refresh.
NO_DATA_REPLY = "No Bronze data to process."


class RefreshFailed(RuntimeError):
    """Raised when a source fails to load, aborting the refresh before the gold stage."""


@dataclass(frozen=True)
class Refresh:
    """A refresh's reply message, its ``silver`` and ``gold`` run ids, and the lake's catalog tables."""

    reply: str
    run_ids: Mapping[str, str] = field(default_factory=dict)
    tables: Sequence[str] = ()


def refresh_lake(
    spark: SparkSession,
    sources: Mapping[str, Source | str],
    lake: Lake,
    ingest_date: date,
    gold_source: str,
    join_map: str | Mapping | None = None,
    *,
    keep_history: bool = False,
    check_gold: GoldCheck | None = None,
) -> Refresh:
    """Catalog bronze, build and catalog silver, then build and catalog gold from ``gold_source``.

    Stages run sequentially, and each load is recorded in the run log. A failure aborts the refresh and leaves
    gold unchanged, along with the silver table and joined tables of any unreadable source. Call this function
    again to retry.
    """
    sources = as_sources(sources)
    if gold_source not in sources:
        raise ValueError(
            f"The gold source {gold_source!r} is not one of {sorted(sources)}."
        )
    # Fail fast on an invalid join map.
    parse_join_map(join_map, sources)

    scans = run_concurrently(
        spark,
        lambda name: sources[name].scan(spark, lake.checkpoint(f"crawl/{name}")),
        sources,
    )
    if all(map(_is_empty, scans)):
        return Refresh(NO_DATA_REPLY)
    sources = {
        name: replace(sources[name], layout=scan.layout)
        for name, scan in zip(sources, scans)
    }

    log = lake.log(spark)
    run_ids = {"silver": new_run_id(), "gold": new_run_id()}
    with log.run("crawl-bronze", NOT_APPLICABLE):
        tables = _catalog_bronze(spark, sources, lake)
    loads = bronze_to_silver(
        spark,
        sources,
        lake,
        ingest_date,
        join_map,
        keep_history=keep_history,
        run_id=run_ids["silver"],
    )
    with log.run("crawl-silver", NOT_APPLICABLE):
        tables += _catalog_silver(spark, loads, lake)
    if failures := [
        f"{name}: {load.error}" for name, load in loads.items() if load.error
    ]:
        raise RefreshFailed(
            f"Gold is kept as it was, because bronze is unreadable. {' '.join(failures)}"
        )
    with log.run("to-gold", run_ids["gold"], GOLD_TABLE) as run:
        run.row_count = silver_to_gold(
            loads[gold_source].rows(spark), lake, check_gold
        ).products.count()
        tables += [f"{lake.gold_database}.gold", f"{lake.gold_database}.brand_summary"]
    return Refresh("The lake is up to date.", run_ids, tables)


def _is_empty(scan: Scan) -> bool:
    """Return whether a source is empty. Unreadable sources may have rows, so the load step reports their errors."""
    try:
        return scan.error is None and (scan.rows is None or scan.rows.isEmpty())
    except SPARK_ERRORS:
        return False


def _catalog_bronze(
    spark: SparkSession, sources: Mapping[str, Source], lake: Lake
) -> list[str]:
    tables = catalog.table_identifiers(
        lake.bronze_database, (BRONZE_PREFIX + name for name in sources)
    )
    catalog.create_database(spark, lake.bronze_database, lake.bronze_root)
    return [
        table
        for table, source in zip(tables, sources.values())
        if source.layout and crawl_source(spark, source.path, table, source.layout)
    ]


def _catalog_silver(
    spark: SparkSession, loads: Mapping[str, LoadResult], lake: Lake
) -> list[str]:
    """Register written tables and unregister those of empty sources. Unreadable sources keep their existing table."""
    load_by_table = dict(
        zip(catalog.table_identifiers(lake.silver_database, loads), loads.values())
    )

    def sync_catalog_entry(table: str) -> None:
        load = load_by_table[table]
        if load.stored is not None:
            catalog.register_table(
                spark, table, lake.silver(load.table_name), _silver_layout(load)
            )
        elif load.error is None:
            catalog.unregister_table(spark, table)

    catalog.create_database(spark, lake.silver_database, lake.silver_root)
    run_concurrently(spark, sync_catalog_entry, load_by_table)
    return [table for table, load in load_by_table.items() if load.stored is not None]


def _silver_layout(load: LoadResult) -> Layout:
    if load.table_name.startswith("joined/"):
        return Layout("parquet", load.stored.schema)
    partition_schema = StructType().add(INGEST_DATE, DateType())
    return Layout(
        "parquet",
        load.stored.drop(INGEST_DATE).schema,
        partition_schema,
        is_partitioned=True,
    )
