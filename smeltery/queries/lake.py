"""Reports that build part of a lake from the input tables and return the stored output.

Each run writes to a new directory in the cluster's scratch space. Tables are registered under the default
database names, so do not run these reports against a metastore where an existing lake uses those names.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators import analytics, history, joins, products
from smeltery.operators.cleaning import (
    clean,
    conform_to_schema,
    drop_null_rows_and_trim,
)
from smeltery.plans import gold, refresh, silver
from smeltery.plans.lake import scratch_lake
from smeltery.sources import catalog, sinks
from smeltery.tables import BRONZE_TABLES, load_table, table_path
from smeltery.workspace import run_concurrently, scratch_folder

# A fixed date keeps these reports reproducible. The jobs themselves accept any date.
INGEST_DATE = date(2025, 4, 1)
JOIN_MAP = """{
    "crm_contacts": {"join_with": "db_accounts", "left_key": "crm_id", "right_key": "customer_id"},
    "db_accounts": {}
}"""

_CONTACT_PREFERENCE = (
    "name",
    "email",
    "phone",
    "stage",
    "updated_at",
    "landed_at",
    "address.city",
)


def _load_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "phone_products")


def _bronze_sources(data_dir: str, *extra_tables: str) -> dict[str, str]:
    return {
        name: table_path(data_dir, name) for name in (*BRONZE_TABLES, *extra_tables)
    }


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze sources, join contacts to accounts, and return the load report.

    The ``missing`` source has no files and is included to show how such sources are skipped.
    """
    sources = _bronze_sources(data_dir, "missing")
    loads = silver.bronze_to_silver(
        spark, sources, scratch_lake(spark), INGEST_DATE, JOIN_MAP
    )
    return silver.load_report(spark, loads.values())


def silver_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the silver contacts, deduplicated by the inferred key."""
    source = silver.Source(
        table_path(data_dir, "crm_contacts"), prefer=_CONTACT_PREFERENCE
    )
    load = silver.load_silver(
        spark, "crm_contacts", source, scratch_lake(spark), INGEST_DATE
    )
    contacts_df = conform_to_schema(
        load.rows(spark),
        """id bigint, crm_id bigint, name string, email string, phone string, stage string,
           updated_at timestamp_ntz, landed_at timestamp_ntz,
           address struct<city: string, postcode: string>, ingest_date date""",
    )
    return contacts_df.selectExpr(
        "* EXCEPT (address, ingest_date)", "address.city", "ingest_date"
    )


def join_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the join of silver contacts and accounts, and return its main columns."""
    contact_columns = ("id", "crm_id", "name", "email", "updated_at")
    account_columns = (
        "account_id",
        "customer_id",
        "db_accounts_name",
        "plan_code",
        "balance",
        "db_accounts_updated_at",
    )
    return write_joined(spark, data_dir).selectExpr(
        *contact_columns, *account_columns, "ingest_date"
    )


def write_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver contacts, silver accounts and their join, and return the join's scalar columns."""
    lake = scratch_lake(spark)
    cleaned_tables = {
        "crm_contacts": clean(load_table(spark, data_dir, "crm_contacts")),
        # Accounts come from a table with a primary key, so skip deduplication and avoid the shuffle.
        "db_accounts": drop_null_rows_and_trim(
            load_table(spark, data_dir, "db_accounts")
        ),
    }

    def write_table(name: str) -> tuple[str, DataFrame]:
        return name, sinks.write_snapshot(
            cleaned_tables[name], lake.silver(name), INGEST_DATE
        )

    silver_tables = dict(run_concurrently(spark, write_table, cleaned_tables))
    ((rule, joined_df),) = joins.join_by_map(silver_tables, JOIN_MAP).items()
    stored_df = sinks.write_joined(
        joined_df, lake.silver_root, rule.left, rule.right, INGEST_DATE
    )
    return stored_df.drop("address", "tags", "extras")


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the gold products from the stored silver table."""
    lake = scratch_lake(spark)
    source = silver.Source(table_path(data_dir, "phone_products"), products.PRODUCT_KEY)
    load = silver.load_silver(spark, "phone_products", source, lake, INGEST_DATE)
    return gold.silver_to_gold(load.rows(spark), lake).products


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold products, published as ``gold_db.gold`` straight from the feed without storing silver."""
    return gold.publish(
        products.gold_products(_load_product_feed(spark, data_dir)),
        scratch_lake(spark),
        "gold",
    )


def refresh_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three layers and return each table's row and column counts, read through the catalog."""
    result = refresh.refresh_lake(
        spark,
        _bronze_sources(data_dir),
        scratch_lake(spark),
        INGEST_DATE,
        "phone_products",
    )
    return catalog.table_sizes(spark, result.tables)


def spec_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a cube of metrics by brand, memory and storage, including subtotals."""
    cube_df = analytics.spec_cube(
        products.gold_products(_load_product_feed(spark, data_dir))
    )
    return gold.publish(cube_df, scratch_lake(spark), "spec_cube")


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SCD Type 2 history of each product's labels, rating and prices, with validity periods."""
    return gold.publish(
        history.product_history(_load_product_feed(spark, data_dir)),
        scratch_lake(spark),
        "product_history",
    )


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of ratings and prices that are missing, unparseable or out of range."""
    silver_df = products.silver_products(_load_product_feed(spark, data_dir))
    return gold.validate_measures(silver_df, scratch_lake(spark))


def export_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export products rated above 4.5 to CSV, including their remarks, and read the export back."""
    top_rated_df = analytics.filter_by_rating(
        products.gold_products(_load_product_feed(spark, data_dir), ["remarks"])
    )
    result_df = top_rated_df.selectExpr(
        "product_id", "brand", "model", "rating", "selling_price", "profit", "remarks"
    )
    return sinks.export_result(result_df, scratch_folder(spark, "export"), "csv")
