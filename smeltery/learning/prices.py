"""Selling price model for imputing unparseable prices and detecting data entry errors.

The prediction is the list price times a markdown: an overall factor, adjusted for brand and then for
memory and storage. Each factor is the median residual of the preceding factors, which makes the fit
robust to order-of-magnitude typos and placeholder prices in the training data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.workspace import read_parquet_or_empty, write_parquet

FACTORS = {"overall": (), "brand": ("brand",), "specification": ("memory", "storage")}
# Factor levels are hashed into this many buckets to keep each model table small enough to broadcast.
_HASH_BUCKETS = 1 << 20
_MIN_PRODUCTS = 3
_EFFECTS_SCHEMA = "slot int, effect double"


def fit_price_model(gold_df: DataFrame, path: str) -> None:
    """Fit the model on products with positive selling and list prices, and write one table per factor to ``path``."""
    residuals_df = gold_df.filter(
        "selling_price > 0 AND original_price > 0"
    ).withColumn("_log_ratio", F.expr("ln(selling_price) - ln(original_price)"))
    # Quantizing ratios to 0.1% bounds the size of each level's histogram regardless of its product count,
    # and the median is independent of partitioning.
    median = F.expr("median(floor(_log_ratio * 1000 + 0.5)) / 1000 AS effect")
    for name, columns in FACTORS.items():
        medians_df = (
            residuals_df.groupBy(_hash_level(columns))
            .agg(median, F.count("*").alias("products"))
            .filter(F.col("products") >= _MIN_PRODUCTS)
        )
        effects_df = write_parquet(medians_df.drop("products"), f"{path}/{name}")
        residuals_df = _apply_effects(residuals_df, effects_df, columns, sign=-1)


def predict_prices(gold_df: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_price`` to the products with a positive list price, using the model at ``path``."""
    products_df = gold_df.filter("original_price > 0").withColumn(
        "_log_ratio", F.lit(0.0)
    )
    for name, columns in FACTORS.items():
        products_df = _apply_effects(
            products_df,
            read_parquet_or_empty(
                gold_df.sparkSession, f"{path}/{name}", _EFFECTS_SCHEMA
            ),
            columns,
            sign=1,
        )
    return products_df.withColumn(
        "predicted_price", F.expr("original_price * exp(_log_ratio)")
    ).drop("_log_ratio")


def find_price_anomalies(predictions_df: DataFrame, factor: float = 3.0) -> DataFrame:
    """Return products whose selling price is missing or over ``factor`` times higher or lower than predicted."""
    anomaly_type = F.expr(f"""
        CASE WHEN selling_price IS NULL THEN 'missing' WHEN selling_price > predicted_price * {factor} THEN 'too_high'
             WHEN selling_price * {factor} < predicted_price THEN 'too_low' END""")
    return predictions_df.withColumn("suspicion", anomaly_type).filter(
        "suspicion IS NOT NULL"
    )


def _hash_level(columns: tuple[str, ...]) -> Column:
    """Return the hash bucket of a row's factor level, ignoring case and whitespace."""
    levels = (
        rf"lower(translate(coalesce({name}, ''), ' \t\u00a0', ''))" for name in columns
    )
    return F.expr(f"pmod(hash({', '.join(['0', *levels])}), {_HASH_BUCKETS}) AS slot")


def _apply_effects(
    df: DataFrame, effects_df: DataFrame, columns: tuple[str, ...], sign: int
) -> DataFrame:
    """Add or subtract each row's effect. Levels that were rare or unseen in training have zero effect."""
    return (
        df.select("*", _hash_level(columns))
        .join(F.broadcast(effects_df), "slot", "left")
        .withColumn("_log_ratio", F.expr(f"_log_ratio + {sign} * coalesce(effect, 0)"))
        .drop("slot", "effect")
    )
