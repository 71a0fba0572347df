from datetime import date

import pytest
from pyspark.sql import functions as F

from smeltery.operators.joins import (
    JoinRule,
    salted_left_join,
    join_by_map,
    left_join,
    parse_join_map,
)
from tests.comparing import to_multiset


def test_left_join_keeps_both_keys_and_prefixes_conflicting_columns(frame):
    left = frame(
        "id int, Name string, accounts_name string",
        (1, "l", "x"),
        (None, "n", "y"),
        (3, "m", "z"),
    )
    right = frame(
        "id int, name string, ingest_date date",
        (1, "a", date.min),
        (1, "b", None),
        (None, "c", None),
    )
    joined = left_join(left, right, "ID", "id", "accounts")
    assert joined.columns == [
        "id",
        "Name",
        "accounts_name",
        "accounts_id",
        "accounts_name_1",
    ]
    assert to_multiset(joined) == to_multiset(
        [
            (1, "l", "x", 1, "a"),
            (1, "l", "x", 1, "b"),
            (None, "n", "y", None, None),
            (3, "m", "z", None, None),
        ]
    )


def test_string_keys_match_numeric_keys_only_when_castable(frame):
    joined = left_join(
        frame("a string", ("7",), ("N/A",)), frame("b bigint", (7,)), "a", "b", "right"
    )
    assert to_multiset(joined) == to_multiset([("7", 7), ("N/A", None)])


def test_joins_are_independent_and_support_self_joins(frame):
    tables = {
        "a": frame("id int, boss int", (1, 2), (2, None)),
        "b": frame("id int", (1,)),
    }
    join_map = {
        "a": {"join_with": "a", "left_key": "boss", "right_key": "id"},
        "b": {"join_with": "a", "left_key": "id", "right_key": "id"},
    }
    joined = {
        rule.name: to_multiset(df) for rule, df in join_by_map(tables, join_map).items()
    }
    assert joined == {
        "a_a": to_multiset([(1, 2, 2, None), (2, None, None, None)]),
        "b_a": to_multiset([(1, 1, 2)]),
    }


def test_join_map_entry_without_right_table_is_skipped():
    join_map_json = (
        '{"a": {"join_with": "b", "left_key": "x", "right_key": "y"}, "b": {}}'
    )
    assert parse_join_map(join_map_json, ["a", "b"]) == [JoinRule("a", "b", "x", "y")]


@pytest.mark.parametrize(
    "join_map",
    [
        "not json",
        "[]",
        '{"a": 1}',
        '{"unknown": {"join_with": "a", "left_key": "id", "right_key": "id"}}',
        '{"a": {"join_with": "unknown", "left_key": "id", "right_key": "id"}}',
        '{"a": {"join_with": "a", "left_key": "id"}}',
        '{"a": {"join_with": "a", "left_key": "id", "right_key": "unknown"}}',
    ],
)
def test_invalid_join_map_raises(frame, join_map):
    with pytest.raises(ValueError):
        join_by_map({"a": frame("id int")}, join_map)


def test_salted_join_matches_unsalted_join(shuffling_spark):
    spark = shuffling_spark
    # Key 0 is hot on the left, 1 on the right, 2 on both sides; 3 and null are hot and match nothing.
    left = spark.range(400).selectExpr(
        "id AS l", "if(id < 200, array(0, 2, 3, NULL)[int(id % 4)], id - 199) AS a"
    )
    right = spark.range(200).selectExpr(
        "id AS r", "if(id < 150, array(1, 2, NULL)[int(id % 3)], (id - 150) * 4) AS b"
    )
    salted = salted_left_join(left, right, "a", "b", hot_key_rows=3)
    assert to_multiset(salted) == to_multiset(left.join(right, F.expr("a = b"), "left"))


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_distributed_across_partitions(shuffling_spark, hot_side):
    skewed_df = shuffling_spark.range(9000).selectExpr("id", "0L")
    single_row_df = shuffling_spark.range(1).selectExpr("id", "id")
    left, right = (
        (skewed_df, single_row_df) if hot_side == "left" else (single_row_df, skewed_df)
    )
    joined = salted_left_join(
        left.toDF("l", "a"), right.toDF("r", "b"), "a", "b", hot_key_rows=100
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 9000 / 4


def test_salting_handles_many_hot_keys(shuffling_spark):
    left = shuffling_spark.range(150).toDF("a")
    right = shuffling_spark.range(15_000).selectExpr("id AS r", "id % 150 AS b")
    joined = salted_left_join(left, right, "a", "b", hot_key_rows=20).withColumn(
        "task", F.spark_partition_id()
    )
    key_stats = joined.groupBy("a").agg(
        F.count("*").alias("rows"), F.count_distinct("task").alias("tasks")
    )
    assert key_stats.filter("rows = 100 AND tasks > 2").count() == 150
