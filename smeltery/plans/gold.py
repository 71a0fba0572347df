"""Publish gold tables. Readers see the previous version until the new one is fully written."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from smeltery import filesystem
from smeltery.operators import analytics
from smeltery.operators.generation import LanguageModel, generate_responses
from smeltery.operators.products import to_gold
from smeltery.operators.prompts import build_insight_prompts
from smeltery.operators.quality import find_invalid_measures
from smeltery.plans.lake import Lake
from smeltery.sources import catalog
from smeltery.sources.layouts import Layout
from smeltery.sources.versioned import VersionedTable, open_table
from smeltery.workspace import scratch_folder, write_parquet

# Validation hook that takes and returns the gold rows. It may add rules, or assertions that fail the load.
GoldCheck = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Gold:
    """The stored rows of the two tables that every refresh publishes."""

    products: DataFrame
    brand_summary: DataFrame


def publish(df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Overwrite the table ``name`` in the gold database and return the stored rows."""
    stored_df = VersionedTable(df.sparkSession, lake.gold(name)).replace(df)
    register_gold(stored_df, lake, name)
    return stored_df


def silver_to_gold(
    silver_df: DataFrame, lake: Lake, check: GoldCheck | None = None
) -> Gold:
    """Overwrite the ``gold`` and ``brand_summary`` tables, updating the catalog only after both are written."""
    spark = silver_df.sparkSession
    gold_df = to_gold(silver_df)
    products = VersionedTable(spark, lake.gold("gold")).replace(
        check(gold_df) if check else gold_df
    )
    summary = VersionedTable(spark, lake.gold("brand_summary")).replace(
        analytics.brand_summary(products)
    )
    register_gold(products, lake, "gold")
    register_gold(summary, lake, "brand_summary")
    return Gold(products, summary)


def validate_measures(silver_df: DataFrame, lake: Lake) -> DataFrame:
    """Write invalid measures to a rejects table. The affected products remain in gold."""
    return write_parquet(
        find_invalid_measures(silver_df), lake.rejects("gold_findings"), "overwrite"
    )


def publish_brand_insights(
    brand_summary: DataFrame, model: LanguageModel, lake: Lake
) -> DataFrame:
    """Use ``model`` to generate insights from each brand's metrics, and publish both as ``brand_insights``."""
    output_path = scratch_folder(brand_summary.sparkSession, "insights")
    insights = generate_responses(
        build_insight_prompts(brand_summary), model, output_path
    )
    return publish(
        insights.withColumnRenamed("output_text", "insight"), lake, "brand_insights"
    )


def register_gold_tables(spark: SparkSession, lake: Lake) -> list[str]:
    """Register a lake's published and live tables in a session with no persistent metastore. Return their names."""
    tables = {
        entry.name: open_table(spark, entry.path)
        for entry in filesystem.children(spark, lake.gold_root)
    }
    published_names = sorted(name for name, table in tables.items() if table.exists())
    for name in published_names:
        register_gold(tables[name].read(), lake, name)
    return published_names


def register_gold(stored_df: DataFrame, lake: Lake, name: str) -> None:
    """Register the gold table ``name`` at its current location, with the schema of ``stored_df``."""
    spark = stored_df.sparkSession
    location = open_table(spark, lake.gold(name)).location()
    catalog.create_database(spark, lake.gold_database, lake.gold_root)
    catalog.register_table(
        spark,
        f"{lake.gold_database}.{name}",
        location,
        Layout("parquet", stored_df.schema),
    )
