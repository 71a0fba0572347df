"""Data-quality reports on the bronze tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators import feeds, identity, profiling, quality
from smeltery.operators.cleaning import drop_null_rows
from smeltery.operators.products import gold_products
from smeltery.tables import BRONZE_TABLES, CONTACT_KEY, HOURLY_FEEDS, load_table


def _load_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: load_table(spark, data_dir, name) for name in names}


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column to show what cleaning will drop, trim or use as a key."""
    return profiling.column_profile(_load_tables(spark, data_dir, BRONZE_TABLES))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each bronze column to check whether the inferred keys are unique."""
    return profiling.approx_column_cardinality(
        _load_tables(spark, data_dir, BRONZE_TABLES)
    )


def dedupe_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts for which deduplication discards conflicting values, not just exact duplicates."""
    contacts = load_table(spark, data_dir, "crm_contacts")
    return quality.dedupe_conflicts(
        contacts, CONTACT_KEY, ["name", "email", "phone", "stage"]
    )


def join_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched keys, fan-out and hot keys in the join between contacts and accounts."""
    contacts = (
        drop_null_rows(load_table(spark, data_dir, "crm_contacts"))
        .select(*CONTACT_KEY)
        .distinct()
    )
    return quality.join_match_report(
        contacts, load_table(spark, data_dir, "db_accounts"), "crm_id", "customer_id"
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and revenue between bronze and gold for each brand."""
    bronze_df = load_table(spark, data_dir, "phone_products")
    return quality.layer_reconciliation(bronze_df, gold_products(bronze_df))


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which an hourly feed delivered no data."""
    return feeds.feed_gaps(_load_tables(spark, data_dir, HOURLY_FEEDS))


def contact_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each contact ID to an identity group, linking IDs that share an email or phone number."""
    return identity.contact_identity_groups(load_table(spark, data_dir, "crm_contacts"))
