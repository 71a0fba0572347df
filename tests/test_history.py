"""Tests for product history (SCD Type 2), using synthetic offers."""

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators.history import product_history
from smeltery.operators.ordered import with_lag_and_lead
from smeltery.queries.lake_sql import PRODUCT_HISTORY
from smeltery.tables import SCHEMAS, load_table
from tests.awkward import march_datetime, write_tables
from tests.comparing import assert_matches_sql, to_multiset


def _make_offer_row(product_id, updated_at, price, color=None):
    return (
        product_id,
        "ACME",
        "X",
        color,
        None,
        None,
        None,
        price,
        "120",
        updated_at,
        None,
        None,
        None,
    )


def test_creates_new_version_only_when_typed_values_change(frame):
    prices = [
        (1, "100"),
        (2, " 100.0"),
        (3, "90"),
        (3, "95"),
        (4, "100"),
        (5, "N/A"),
        (6, None),
    ]
    rows = [_make_offer_row(1, march_datetime(day), price) for day, price in prices]
    rows += [
        _make_offer_row(1, march_datetime(7), None, " "),
        _make_offer_row(1, None, "1"),
        _make_offer_row(None, march_datetime(1), "1"),
    ]
    history = product_history(frame(SCHEMAS["phone_products"], *rows[::-1], *rows))
    assert sorted(
        history.select(
            "version_no", "valid_from", "valid_to", "color", "profit"
        ).collect()
    ) == [
        (1, march_datetime(1), march_datetime(3), None, Decimal(-20)),
        (2, march_datetime(3), march_datetime(4), None, Decimal(-30)),
        (3, march_datetime(4), march_datetime(5), None, Decimal(-20)),
        (4, march_datetime(5), march_datetime(7), None, None),
        (5, march_datetime(7), None, "", None),
    ]


def test_chunked_hot_key_history_matches_reference_sql(shuffling_spark, tmp_path):
    rng = random.Random(1)
    prices = rng.choices(["100", "90", None], [12, 1, 1], k=600)
    rows = [
        _make_offer_row(
            rng.choice([1, 1, 2, 3]), march_datetime(9, 2, 0, rng.randrange(900)), price
        )
        for price in prices
    ]
    data_dir = write_tables(tmp_path, {"phone_products": rows})
    history = product_history(
        load_table(shuffling_spark, data_dir, "phone_products"), chunk_rows=3
    )
    assert_matches_sql(history, PRODUCT_HISTORY, data_dir)


def test_lag_and_lead_match_single_window_with_nulls(shuffling_spark):
    df = shuffling_spark.range(200).selectExpr(
        "id", "nullif(id % 3, 0) AS key", "nullif(id % 7, 0) AS value"
    )
    window = Window.partitionBy("key").orderBy("id")
    expected = df.select(
        "*",
        *(
            expr.over(window)
            for expr in (F.row_number(), F.lag("value"), F.lead("value"))
        )
    )
    assert to_multiset(
        with_lag_and_lead(df, ["key"], ["id"], F.col("value"), chunk_rows=4)
    ) == to_multiset(expected)


def test_history_without_hot_keys_uses_one_shuffle(spark, awkward_tables, capsys):
    product_history(load_table(spark, awkward_tables, "phone_products")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "_position" not in plan


def test_history_with_hot_and_regular_keys_matches_reference_sql(spark, tmp_path):
    rng = random.Random(2)
    ids = [1] * 60 + [rng.randrange(2, 40) for _ in range(140)]
    rows = [
        _make_offer_row(
            product_id,
            march_datetime(rng.randint(1, 28)),
            rng.choice(["100", "90", None]),
        )
        for product_id in ids
    ]
    data_dir = write_tables(tmp_path, {"phone_products": rows})
    history = product_history(
        load_table(spark, data_dir, "phone_products"), chunk_rows=5
    )
    assert_matches_sql(history, PRODUCT_HISTORY, data_dir)
