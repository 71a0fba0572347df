"""Volume, lateness and outage metrics for the hourly feeds."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.sql_text import literal, quote
from smeltery.functions.times import truncate_to_hour, seconds_between

SECONDS_PER_HOUR = 3600


def union_feeds(feeds: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    """Union batch or streaming feeds, tagging each row with its source name in a ``feed`` column."""
    tagged_dfs = (
        df.selectExpr(f"{literal(name)} AS feed", *columns)
        for name, df in feeds.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def daily_volume(
    feeds: Mapping[str, DataFrame], id_columns: Mapping[str, str]
) -> DataFrame:
    """Return the row count, distinct id count and latest update time per feed and landing date."""
    feeds_with_ids = {
        name: df.withColumn("_id", F.col(quote(id_columns[name])))
        for name, df in feeds.items()
    }
    return (
        union_feeds(
            feeds_with_ids, "date(landed_at) AS landed_date", "_id", "updated_at"
        )
        .groupBy("feed", "landed_date")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("_id").alias("distinct_ids"),
            F.max("updated_at").alias("newest_update"),
        )
    )


def hourly_lateness(
    feeds: Mapping[str, DataFrame], late_threshold_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Return the row count, late-arriving row count and maximum delay per feed and ``updated_at`` hour."""
    delay_seconds = seconds_between(F.col("updated_at"), F.col("landed_at"))
    return (
        union_feeds(feeds, "updated_at", "landed_at")
        .dropna()
        .groupBy("feed", truncate_to_hour(F.col("updated_at")).alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(delay_seconds > late_threshold_seconds).alias("late_rows"),
            F.max(delay_seconds.cast("double")).alias("max_delay_seconds"),
        )
    )


def feed_gaps(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Find ranges of hours in which a feed delivered no data, with the row count of the hour after each gap.

    Rows are pre-aggregated by hour, so each window partition holds at most one row per calendar hour.
    """
    hourly_counts_df = (
        union_feeds(feeds, "landed_at")
        .dropna()
        .groupBy("feed", truncate_to_hour(F.col("landed_at")).alias("gap_end"))
        .agg(F.count("*").alias("rows_after"))
    )
    previous_delivery_hour = F.lag("gap_end").over(
        Window.partitionBy("feed").orderBy("gap_end")
    )
    gap_hours = seconds_between(F.col("gap_start"), F.col("gap_end")) / SECONDS_PER_HOUR
    return (
        hourly_counts_df.withColumn(
            "gap_start", previous_delivery_hour + F.expr("INTERVAL 1 HOUR")
        )
        .filter("gap_start < gap_end")
        .select(
            "feed",
            "gap_start",
            "gap_end",
            gap_hours.cast("bigint").alias("missing_hours"),
            "rows_after",
        )
    )
