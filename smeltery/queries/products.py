"""Product reports computed directly from the raw phone feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators import analytics, products, results
from smeltery.operators.ordered import with_row_number
from smeltery.tables import load_table


def _load_product_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "phone_products")


def gold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product with typed measures and its profit."""
    return products.gold_products(_load_product_feed(spark, data_dir))


def conform_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product version in the feed, with measures parsed as decimals."""
    return products.conform_products(
        _load_product_feed(spark, data_dir), carry=["updated_at"]
    )


def filter_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products rated above 4.5."""
    return analytics.filter_by_rating(gold_products(spark, data_dir))


def filter_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with 8 GB of memory and 256 GB of storage."""
    return analytics.filter_by_spec(
        gold_products(spark, data_dir), memory="8 GB", storage="256 GB"
    )


def brand_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product count, revenue, average profit and average rating per brand."""
    return analytics.brand_summary(gold_products(spark, data_dir))


def revenue_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue per brand."""
    return analytics.revenue_by_brand(gold_products(spark, data_dir))


def avg_profit_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average profit per brand."""
    return analytics.avg_profit_by_brand(gold_products(spark, data_dir))


def avg_rating_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average rating per brand."""
    return analytics.avg_rating_by_brand(gold_products(spark, data_dir))


def top_by_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by profit."""
    return analytics.top_by_profit(gold_products(spark, data_dir))


def top_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by selling price."""
    return analytics.top_by_price(gold_products(spark, data_dir))


def top_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-rated products."""
    return analytics.top_by_rating(gold_products(spark, data_dir))


def top_by_profit_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top five products by profit, deduplicating colour variants."""
    return analytics.top_by_profit_per_brand(gold_products(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate selling price quantiles per brand."""
    return analytics.price_quantiles(gold_products(spark, data_dir))


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the highest-rated product per brand, model and profit, and number the rows by descending rating."""
    sort_order = [F.desc_nulls_last("rating"), F.asc_nulls_last("product_id")]
    products_df = gold_products(spark, data_dir).select(
        "product_id", "brand", "model", "color", "rating", "profit"
    )
    return with_row_number(
        results.dedupe_keep_first(products_df, sort_order), sort_order, "result_no"
    )


def stringify_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each product's values as strings for display in the front end."""
    return results.stringify_result(gold_products(spark, data_dir))


def result_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each product as a JSON object for the front end."""
    return results.result_to_json(gold_products(spark, data_dir), keep=["product_id"])
