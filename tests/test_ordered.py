import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from smeltery.operators.ordered import grouped_median, with_row_number, running_totals
from tests.comparing import assert_same_rows, to_multiset


@pytest.fixture
def rows(shuffling_spark):
    """Return a skewed DataFrame with a hot key, a null key, small groups, and duplicate and null values."""
    return shuffling_spark.range(500).selectExpr(
        "id",
        "CASE WHEN id < 350 THEN 0 WHEN id < 400 THEN NULL ELSE id DIV 3 END AS team",
        "if(id % 7 = 0 OR id > 494, NULL, pmod(hash(id), 40) - 20) AS amount",
    )


def test_row_numbers_are_consecutive_across_partitions(rows):
    order = [F.desc("amount"), "id"]
    assert to_multiset(with_row_number(rows, order, "n")) == to_multiset(
        rows.select(F.row_number().over(Window.orderBy(*order)), "*")
    )


def test_running_totals_carry_across_chunks(rows):
    rows = rows.withColumn("peak", F.col("amount"))
    window = Window.partitionBy("team").orderBy("id")
    expected = rows.withColumns(
        {"amount": F.sum("amount").over(window), "peak": F.max("peak").over(window)}
    )
    assert to_multiset(
        running_totals(
            rows, ["team"], ["id"], sums=["amount"], maxima=["peak"], chunk_rows=16
        )
    ) == to_multiset(expected)


def test_medians_are_exact(rows):
    expected = rows.groupBy("team").agg(F.count("*"), F.median("amount")).collect()
    assert_same_rows(
        grouped_median(rows, ["team"], "amount", F.count("*").alias("n")), expected
    )
