"""SCD Type 2 product history, preserving the versions that deduplication would discard."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.cleaning import trim_strings
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.operators.ordered import (
    CHUNK_ROWS,
    apply_by_group_size,
    with_lag_and_lead,
)
from smeltery.operators.products import OFFER_COLUMNS, PRODUCT_KEY, to_gold

_VERSION_KEY = (*PRODUCT_KEY, "updated_at")


def product_history(feed_df: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Return one row per period in which a product's labels, rating and prices were unchanged.

    Versions are numbered from 1 and span ``valid_from`` to ``valid_to``, which is null for the current version.
    Measures are compared after casting, so ``100`` equals ``100.0``. Reverting to earlier values starts a new
    version. Rows missing an id or ``updated_at`` are dropped, and duplicates on both keep the row that sorts first.
    Out-of-order and repeated deliveries do not affect the result. Products with many updates are processed in
    chunks of ``chunk_rows``; all other rows are shuffled once.
    """
    updates_df = trim_strings(
        feed_df.select(*_VERSION_KEY, *OFFER_COLUMNS).dropna(subset=_VERSION_KEY)
    )
    return apply_by_group_size(updates_df, PRODUCT_KEY, _versions, chunk_rows)


def _versions(updates_df: DataFrame, chunk_rows: int | None) -> DataFrame:
    deduped_df = to_gold(dedupe_by_key(updates_df, _VERSION_KEY), carry=["updated_at"])
    offer = F.struct(*OFFER_COLUMNS)
    lagged_df = with_lag_and_lead(
        deduped_df, PRODUCT_KEY, ["updated_at"], offer, chunk_rows
    )
    changes_df = lagged_df.filter(~offer.eqNullSafe(F.col("previous"))).select(
        *deduped_df.columns
    )
    return with_lag_and_lead(
        changes_df, PRODUCT_KEY, ["updated_at"], F.col("updated_at"), chunk_rows
    ).selectExpr(
        *(*PRODUCT_KEY, "place AS version_no"),
        *("updated_at AS valid_from", "following AS valid_to"),
        *(*OFFER_COLUMNS, "profit"),
    )
