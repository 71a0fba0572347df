from bisect import bisect_left, bisect_right
from decimal import Decimal

from smeltery.operators import analytics, results
from smeltery.operators.products import GOLD_COLUMNS, to_gold
from smeltery.queries import products, quality
from smeltery.queries.products_sql import GOLD_PRODUCTS
from tests.comparing import connect_duckdb

_PRICE_CASES = {
    "14999": "14999.00",
    "14999.125": "14999.13",
    "-0.505": "-0.51",
    "+.5": "0.50",
    "5.": "5.00",
    "\t1.5e3\n": "1500.00",
    "1e-999999999": "0.00",
    "0e50": "0.00",
    "9999999999999999.994": "9999999999999999.99",
    **dict.fromkeys(
        [
            "9999999999999999.995",
            "1e999",
            "",
            "N/A",
            "NaN",
            "Infinity",
            "1,299",
            "1_000",
            "5d",
            "0x10",
            "٤",
            ".",
        ]
    ),
}


def test_prices_round_half_up_and_invalid_values_become_null(frame):
    feed = frame(
        "model string, selling_price string", *((text, text) for text in _PRICE_CASES)
    )
    parsed_prices = dict(
        to_gold(feed).selectExpr("model", "string(selling_price)").collect()
    )
    assert parsed_prices == _PRICE_CASES


def test_headers_are_mapped_and_missing_columns_are_null(frame):
    gold = to_gold(
        frame(
            "Brand string, `Selling Price` double, `original.price` int, RATING float",
            ("A", 9.995, 12, 4.495),
        )
    )
    assert tuple(gold.columns) == GOLD_COLUMNS
    assert gold.first() == (
        None,
        "A",
        None,
        None,
        None,
        None,
        *map(Decimal, ["4.50", "10.00", "12.00", "-2.00"]),
    )


def test_filter_by_spec_ignores_omitted_criteria(frame):
    gold = frame("memory string, storage string", ("8 GB", None), ("4 GB", "1 TB"))
    assert analytics.filter_by_spec(gold, memory="8 GB").count() == 1
    assert analytics.filter_by_spec(gold).count() == 2


def test_result_to_json_escapes_only_required_characters(frame):
    result = frame(
        "`it's` string, b decimal(18,2), c int",
        ('é"\\\t/\U0001f4f1', Decimal("-0.5"), None),
    )
    assert (
        results.result_to_json(result).first().row_json
        == '{"it\'s":"é\\"\\\\\\t/\U0001f4f1","b":"-0.50","c":""}'
    )


def test_approx_quantiles_are_actual_prices_within_rank_tolerance(
    spark, medium_tables, awkward_tables
):
    sorted_prices_sql = f"""
        SELECT brand, list_sort(list(selling_price)) FROM ({GOLD_PRODUCTS})
        WHERE selling_price IS NOT NULL GROUP BY brand"""
    for data_dir in (medium_tables, awkward_tables):
        prices = dict(connect_duckdb(data_dir).sql(sorted_prices_sql).fetchall())
        rows = products.approx_price_quantiles(spark, data_dir).collect()
        assert {row.brand: row.priced for row in rows} == {
            brand: len(values) for brand, values in prices.items()
        }
        for row in rows:
            for name, quantile in analytics.PRICE_QUANTILES.items():
                min_rank = bisect_left(prices[row.brand], row[name]) + 1
                max_rank = bisect_right(prices[row.brand], row[name])
                tolerance = 0.01 * row.priced + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= quantile * row.priced
                    <= max_rank + tolerance
                )


def test_cardinality_estimates_are_within_tolerance(
    spark, medium_tables, awkward_tables, empty_tables
):
    for data_dir in (medium_tables, awkward_tables, empty_tables):
        connection = connect_duckdb(data_dir)
        rows = quality.approx_column_cardinality(spark, data_dir).collect()
        assert len(rows) == 32
        for table, column, value_count, estimate in rows:
            exact_sql = f"""SELECT count("{column}"), count(DISTINCT trim("{column}"::VARCHAR, ' ')) FROM {table}"""
            ((non_null_count, distinct_count),) = connection.sql(exact_sql).fetchall()
            assert value_count == non_null_count >= estimate
            assert abs(estimate - distinct_count) <= 0.02 * distinct_count
