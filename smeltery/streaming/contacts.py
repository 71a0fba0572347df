"""Stream-static join of incoming contacts to their accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.cleaning import drop_null_rows, trim_strings
from smeltery.operators.joins import salted_left_join
from smeltery.plans.lake import Lake
from smeltery.streaming.files import (
    FileFeed,
    append_batch,
    for_each_new_key,
    read_batches,
)
from smeltery.tables import CONTACT_KEY


def stream_contacts_join(
    spark: SparkSession, contacts_feed: FileFeed, accounts_df: DataFrame, lake: Lake
) -> DataFrame:
    """Left join each new ``(id, crm_id)`` key to that customer's accounts and append the result.

    Returns all rows appended so far. A key is never emitted again, however late its duplicates arrive.
    """
    path = lake.silver("joined/live_contacts_accounts")
    keys_df = drop_null_rows(contacts_feed.stream(spark)).select(*CONTACT_KEY)
    accounts_df = trim_strings(
        accounts_df.selectExpr(
            "customer_id",
            "account_id",
            "name AS db_accounts_name",
            "plan_code",
            "balance",
        )
    )

    def join_and_append(new_keys_df: DataFrame, batch_id: int) -> None:
        joined_df = salted_left_join(new_keys_df, accounts_df, "crm_id", "customer_id")
        append_batch(joined_df.drop("customer_id"), path, batch_id)

    for_each_new_key(
        keys_df, CONTACT_KEY, lake.checkpoint("contacts-join"), join_and_append
    )
    return read_batches(
        spark,
        path,
        f"{keys_df.schema.toDDL()}, {accounts_df.drop('customer_id').schema.toDDL()}",
    )
