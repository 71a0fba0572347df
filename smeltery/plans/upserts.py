"""Incrementally upsert batches into tables without rereading earlier batches.

Merges are idempotent: rerunning a completed or interrupted merge produces the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators import analytics
from smeltery.operators.cleaning import conform_to_schema, drop_null_rows_and_trim
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.operators.products import (
    GOLD_COLUMNS,
    LABELS,
    MEASURE_TYPES,
    PRODUCT_KEY,
    to_gold,
)
from smeltery.plans.gold import register_gold
from smeltery.plans.lake import Lake
from smeltery.sources.versioned import MergedTable, VersionedTable
from smeltery.workspace import run_concurrently, write_parquet

_PRODUCTS = "live_products"
_SUMMARY = "live_brand_summary"
_MEASURE_TEXTS = {f"{name}_text": name for name in MEASURE_TYPES}
_PASSTHROUGH_COLUMNS = ("updated_at", *_MEASURE_TEXTS)


class LiveContacts:
    """A silver table with the latest version of each contact and the batch in which its ID first appeared."""

    def __init__(self, spark: SparkSession, lake: Lake, name: str = "live_contacts"):
        self._table = MergedTable(
            spark,
            lake.silver(name),
            ["id"],
            self._newest_versions,
            lake.buckets,
            keeps_lone_rows=True,
        )
        self._rejects = lake.rejects(name)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch of contacts. Non-empty rows with a null ID are written to the lake's rejects table."""
        cleaned_df = drop_null_rows_and_trim(batch_df)
        writes = (
            lambda: write_parquet(
                cleaned_df.filter("id IS NULL"),
                f"{self._rejects}/batch={batch_id}",
                "overwrite",
            ),
            lambda: self._table.merge(
                cleaned_df.filter("id IS NOT NULL").withColumn(
                    "first_batch", F.lit(batch_id)
                )
            ),
        )
        run_concurrently(batch_df.sparkSession, lambda write: write(), writes)

    def contacts(self) -> DataFrame:
        """Return the current contacts, one row per ID."""
        return self._table.read()

    @staticmethod
    def _newest_versions(df: DataFrame) -> DataFrame:
        return dedupe_by_key(
            df,
            ["id"],
            newest="updated_at",
            aggregates={"first_batch": F.min("first_batch")},
        )


class LiveGold:
    """A gold table with the latest version of each product, plus an incrementally maintained brand summary.

    The table also stores each measure's raw string to break ties between versions with the same timestamp. The
    summary also stores its exact totals and the table revision they were computed from.
    """

    def __init__(self, spark: SparkSession, lake: Lake):
        self._lake = lake
        self._products = MergedTable(
            spark,
            lake.gold(_PRODUCTS),
            PRODUCT_KEY,
            self._newest_versions,
            lake.buckets,
            keeps_lone_rows=True,
        )
        self._summary = VersionedTable(spark, lake.gold(_SUMMARY))

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert raw phone feed rows, update the summary from the affected buckets, and register both tables.

        The summary is fully recomputed only on the first merge, or if an earlier merge stopped before updating it.
        """
        text_exprs = (
            f"string({name}) AS {text_col}" for text_col, name in _MEASURE_TEXTS.items()
        )
        updates_df = to_gold(
            drop_null_rows_and_trim(batch_df).selectExpr("*", *text_exprs),
            carry=_PASSTHROUGH_COLUMNS,
        )
        is_in_sync = (
            self._summary.exists()
            and self._summarised_revision() == self._products.merges.revision()
        )
        before_df, after_df = self._products.merge(updates_df)
        register_gold(self._products.read(), self._lake, _PRODUCTS)

        if is_in_sync:
            totals_df = analytics.adjust_brand_totals(
                self._summary.read(), removed=before_df, added=after_df
            )
        else:
            totals_df = analytics.brand_totals(self._products.read())
        summary_df = analytics.add_metrics(totals_df).withColumn(
            "revision", F.lit(self._products.merges.revision())
        )
        register_gold(self._summary.replace(summary_df), self._lake, _SUMMARY)

    def products(self) -> DataFrame:
        """Return the latest version of each product, including its ``updated_at``."""
        return self._products.read().selectExpr(*GOLD_COLUMNS, "updated_at")

    def brand_summary(self) -> DataFrame:
        """Return metrics for each brand that currently has at least one product."""
        schema = analytics.BRAND_SUMMARY_SCHEMA
        return conform_to_schema(self._summary.read_or_empty(schema), schema)

    def _summarised_revision(self) -> str | None:
        return self._summary.read().agg(F.max("revision")).first()[0]

    @staticmethod
    def _newest_versions(df: DataFrame) -> DataFrame:
        """Keep the latest row per product. Typed measures are rebuilt from raw strings to avoid shuffling them."""
        raw_df = df.select(*PRODUCT_KEY, *LABELS, *_PASSTHROUGH_COLUMNS)
        latest_df = dedupe_by_key(
            raw_df, PRODUCT_KEY, newest="updated_at", prefer=[*LABELS, *_MEASURE_TEXTS]
        )
        return to_gold(
            latest_df.withColumns(
                {name: F.col(text_col) for text_col, name in _MEASURE_TEXTS.items()}
            ),
            _PASSTHROUGH_COLUMNS,
        )
