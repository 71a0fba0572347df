"""Reports that run each step of the silver job in isolation to show its effect on a bronze table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators import cleaning, dedupe, joins
from smeltery.queries.lake import INGEST_DATE
from smeltery.tables import load_table


def drop_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null columns from the phone feed."""
    return cleaning.drop_null_columns(load_table(spark, data_dir, "phone_products"))


def drop_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop all-null rows from the phone feed."""
    return cleaning.drop_null_rows(load_table(spark, data_dir, "phone_products"))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the strings in the accounts table."""
    return cleaning.trim_strings(load_table(spark, data_dir, "db_accounts"))


def stamp_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the ingest date to the accounts table."""
    return cleaning.add_ingest_date(
        load_table(spark, data_dir, "db_accounts"), INGEST_DATE
    )


def dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the phone feed by its inferred key, without trimming strings."""
    return dedupe.dedupe_by_key(load_table(spark, data_dir, "phone_products"))


def dedupe_full_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicate rows from the phone feed."""
    return dedupe.dedupe_full_row(load_table(spark, data_dir, "phone_products"))


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join every raw contact version to its customer's accounts."""
    contacts_df = load_table(spark, data_dir, "crm_contacts").select(
        "id", "crm_id", "name"
    )
    accounts_df = load_table(spark, data_dir, "db_accounts").select(
        "account_id", "customer_id", "name"
    )
    return joins.left_join(
        contacts_df, accounts_df, "crm_id", "customer_id", "db_accounts"
    )
