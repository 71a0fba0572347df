"""Filters, rankings and aggregations over the gold products table."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.dedupe import dedupe_by_key
from smeltery.operators.products import MONEY

BRAND_SUMMARY_SCHEMA = "brand string, products bigint, revenue decimal(28,2), avg_profit double, avg_rating double"
SPEC_DIMENSIONS = ("brand", "memory", "storage")
PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# Exact additive totals that can be re-aggregated, and the metrics derived from them.
_TOTAL_EXPRS = {
    "products": "count(*)",
    "price_sum": "sum(selling_price)",
    "price_count": "count(selling_price)",
    "profit_sum": "sum(profit)",
    "profit_count": "count(profit)",
    "rating_sum": "sum(rating)",
    "rating_count": "count(rating)",
}
_METRIC_EXPRS = {
    "products": "products",
    "revenue": "if(price_count > 0, cast(price_sum AS decimal(28,2)), NULL)",
    "avg_profit": "try_divide(double(profit_sum), profit_count)",
    "avg_rating": "try_divide(double(rating_sum), rating_count)",
}


def filter_by_rating(gold_df: DataFrame, threshold: float | Decimal = 4.5) -> DataFrame:
    """Return products rated strictly above ``threshold``. Comparing as decimals lets Parquet skip row groups."""
    return gold_df.filter(F.col("rating") > Decimal(str(threshold)))


def filter_by_spec(
    gold_df: DataFrame, memory: str | None = None, storage: str | None = None
) -> DataFrame:
    """Return products that exactly match ``memory`` and ``storage``. An omitted filter matches everything."""
    for name, size in (("memory", memory), ("storage", storage)):
        if size is not None:
            gold_df = gold_df.filter(F.col(name) == size)
    return gold_df


def _aggregate_totals(gold_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return gold_df.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in _TOTAL_EXPRS.items())
    )


def _rollup_exprs() -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in _TOTAL_EXPRS]


def brand_totals(gold_df: DataFrame) -> DataFrame:
    """Compute the exact sums and counts used to derive each brand's metrics."""
    return _aggregate_totals(gold_df, ["brand"])


def adjust_brand_totals(
    totals: DataFrame, removed: DataFrame, added: DataFrame
) -> DataFrame:
    """Incrementally update totals for removed and added products, dropping brands with no products left."""
    negative_deltas = brand_totals(removed).selectExpr(
        "brand", *(f"-{name} AS {name}" for name in _TOTAL_EXPRS)
    )
    positive_deltas = brand_totals(added)
    combined_df = (
        totals.select(positive_deltas.columns)
        .union(negative_deltas)
        .union(positive_deltas)
    )
    return combined_df.groupBy("brand").agg(*_rollup_exprs()).filter("products > 0")


def add_metrics(totals: DataFrame) -> DataFrame:
    """Add the derived metric columns to a table of totals."""
    return totals.withColumns(
        {name: F.expr(expr) for name, expr in _METRIC_EXPRS.items()}
    )


def brand_summary(gold_df: DataFrame) -> DataFrame:
    """Compute product count, revenue, mean profit and mean rating per brand. Sums and means ignore nulls."""
    return add_metrics(brand_totals(gold_df)).selectExpr("brand", *_METRIC_EXPRS)


def revenue_by_brand(gold_df: DataFrame) -> DataFrame:
    """Sum selling prices per brand."""
    return brand_summary(gold_df).select("brand", "revenue")


def avg_profit_by_brand(gold_df: DataFrame) -> DataFrame:
    """Compute mean profit per brand, excluding products that are missing either price."""
    return brand_summary(gold_df).select("brand", "avg_profit")


def avg_rating_by_brand(gold_df: DataFrame) -> DataFrame:
    """Compute mean rating per brand, excluding unrated products."""
    return brand_summary(gold_df).select("brand", "avg_rating")


def spec_cube(
    gold_df: DataFrame, dimensions: Sequence[str] = SPEC_DIMENSIONS
) -> DataFrame:
    """Compute summary metrics for every grouping set of ``dimensions``, identified by ``grouped_by``.

    Subtotals are rolled up from the finest-grained groups to avoid expanding product rows per grouping set.
    """
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    subtotals = (
        _aggregate_totals(gold_df, dimensions)
        .cube(*dimensions)
        .agg(grouping_set.alias("grouped_by"), *_rollup_exprs())
    )
    return add_metrics(subtotals).selectExpr("grouped_by", *dimensions, *_METRIC_EXPRS)


def _ranking_order(measure: str) -> list[Column]:
    return [F.desc_nulls_last(measure), F.asc_nulls_last("product_id")]


def top_products(gold_df: DataFrame, measure: str, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by ``measure``, with their rank in ``place``. Ties go to the lower id.

    Each task keeps its local top ``n``, and only the final ``n`` rows are ranked.
    """
    order = _ranking_order(measure)
    rank = F.row_number().over(Window.orderBy(*order))
    return gold_df.orderBy(*order).limit(n).select(rank.alias("place"), "*")


def top_by_profit(gold_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by profit."""
    return top_products(gold_df, "profit", n)


def top_by_price(gold_df: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by selling price."""
    return top_products(gold_df, "selling_price", n)


def top_by_rating(gold_df: DataFrame, n: int = 5) -> DataFrame:
    """The best-rated products."""
    return top_products(gold_df, "rating", n)


def top_by_profit_per_brand(gold_df: DataFrame, n: int = 5) -> DataFrame:
    """Return each brand's top ``n`` products by profit, deduplicating color variants.

    For ``n`` up to 1,000, Spark applies the limit in every task before shuffling by brand, so even a
    skewed brand shuffles at most ``n`` rows per task.
    """
    deduped_df = dedupe_by_key(
        gold_df.filter("profit IS NOT NULL").select(
            "brand", "product_id", "model", "color", "profit"
        ),
        ["brand", "model", "profit"],
    )
    rank = F.row_number().over(
        Window.partitionBy("brand").orderBy(*_ranking_order("profit"))
    )
    ranked_df = deduped_df.select(
        "brand", rank.alias("place"), "product_id", "model", "color", "profit"
    )
    return ranked_df.filter(F.col("place") <= n)


def price_quantiles(gold_df: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Compute the approximate quartiles and 95th percentile of each brand's selling prices.

    Tasks build mergeable KLL sketches over integer cents, so every quantile is an observed price. The
    default sketch size keeps the rank error near 0.1%.
    """
    sketch = F.kll_sketch_agg_bigint(F.expr("bigint(selling_price * 100)"), sketch_size)
    cents = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(PRICE_QUANTILES.values()))
    )
    price_exprs = (
        f"cast(cents[{i}] * 0.01 AS {MONEY}) AS {name}"
        for i, name in enumerate(PRICE_QUANTILES)
    )
    return (
        gold_df.filter("selling_price IS NOT NULL")
        .groupBy("brand")
        .agg(F.count("*").alias("priced"), cents.alias("cents"))
        .selectExpr("brand", "priced", *price_exprs)
    )
