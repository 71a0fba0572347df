"""Streaming upserts from the phone product feed into silver, gold and the brand summary."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.cleaning import drop_null_rows_and_trim
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.operators.products import PRODUCT_KEY
from smeltery.plans.lake import Lake
from smeltery.plans.upserts import LiveGold
from smeltery.sources.versioned import MergedTable
from smeltery.streaming.files import FileFeed, for_each_batch


def stream_silver_products(
    spark: SparkSession, feed: FileFeed, lake: Lake
) -> DataFrame:
    """Upsert new records into a silver table that always matches the batch job's output.

    The target table is the only state, so duplicates are detected however far apart they arrive.
    """
    deduplicate = partial(dedupe_by_key, keys=PRODUCT_KEY)
    table = MergedTable(
        spark,
        lake.silver("live_products"),
        PRODUCT_KEY,
        deduplicate,
        lake.buckets,
        keeps_lone_rows=True,
    )
    for_each_batch(
        drop_null_rows_and_trim(feed.stream(spark)),
        lake.checkpoint("silver-products"),
        lambda batch_df, _: table.merge(batch_df),
    )
    return table.read_or_empty(feed.schema)


def stream_brand_summary(spark: SparkSession, feed: FileFeed, lake: Lake) -> DataFrame:
    """Upsert new records into gold and return the stored brand summary, which excludes superseded versions."""
    gold = LiveGold(spark, lake)
    for_each_batch(
        feed.stream(spark),
        lake.checkpoint("brand-summary"),
        lambda batch_df, _: gold.merge(batch_df),
    )
    return gold.brand_summary()
