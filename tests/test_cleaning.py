from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from smeltery.operators.cleaning import (
    TableProfile,
    clean,
    drop_null_columns,
    drop_null_rows,
    conform_to_schema,
    add_ingest_date,
    take_census,
    trim_strings,
)
from smeltery.operators.dedupe import dedupe_by_key, dedupe_full_row, infer_key
from smeltery.queries import cleaning as reports
from smeltery.tables import load_table
from tests.awkward import NAN, march_datetime
from tests.comparing import to_multiset


def test_only_id_columns_are_inferred_as_keys():
    assert infer_key(["ID", "Customer_ID", "_id", "agentId", "paid", "id_card"]) == [
        "ID",
        "Customer_ID",
        "_id",
    ]


def test_drop_null_columns_keeps_empty_string_and_nan_columns(frame):
    df = frame(
        "`a.b` string, `c d` double, late int, never string",
        ("", NAN, None, None),
        (None, None, 1, None),
    )
    assert take_census(df) == TableProfile(2, ("never",))
    assert drop_null_columns(df).columns == ["a.b", "c d", "late"]


def test_drops_all_null_column_from_phone_feed(spark, awkward_tables):
    feed = load_table(spark, awkward_tables, "phone_products")
    assert to_multiset(reports.drop_null_columns(spark, awkward_tables)) == to_multiset(
        feed.drop("legacy_code")
    )


def test_drops_every_column_of_empty_table(frame):
    assert drop_null_columns(frame("a int")).columns == []


def test_drop_null_rows_keeps_rows_with_nan(frame):
    assert (
        drop_null_rows(frame("a string, b double", (None, NAN), (None, None))).count()
        == 1
    )


def test_drop_null_rows_handles_wide_tables(spark):
    wide_df = spark.range(2).selectExpr(
        *(f"nullif(id, 0) AS c{i}" for i in range(1500))
    )
    assert drop_null_rows(wide_df).count() == 1


def test_dedupe_breaks_ties_on_last_column_of_wide_table(spark):
    wide_df = spark.range(2).selectExpr(
        "1 AS id", *(f"'x' AS c{i}" for i in range(300)), "-id AS last"
    )
    assert dedupe_by_key(wide_df).select("last").collect() == [(-1,)]


def test_trims_only_spaces_from_top_level_strings(frame):
    df = frame(
        "`a``b` string, list array<string>",
        ("  x ", [" y"]),
        ("\tx\xa0", None),
        ("  ", []),
        (None, None),
    )
    assert trim_strings(df).collect() == [
        ("x", [" y"]),
        ("\tx\xa0", None),
        ("", []),
        (None, None),
    ]


def test_add_ingest_date_overwrites_existing_column(frame):
    result = add_ingest_date(
        frame("ingest_date string, a int", ("old", 1)), date(2025, 4, 1)
    )
    assert result.collect() == [(date(2025, 4, 1), 1)]


def test_conform_to_schema_fills_missing_columns_with_null(frame):
    assert conform_to_schema(
        frame("ID string", ("7",)), "id bigint, name string"
    ).collect() == [(7, None)]


def test_clean_dedupes_after_trimming_and_treats_null_keys_as_equal(frame):
    contacts = frame(
        "id int, crm_id int, name string",
        *[
            (1, 10, " Ada "),
            (1, 10, "Ada"),
            (1, 11, "Ada"),
            (None, None, "Di"),
            (None, None, "Cy"),
            (None, None, None),
        ],
    )
    assert to_multiset(clean(contacts)) == to_multiset(
        [(1, 10, "Ada"), (1, 11, "Ada"), (None, None, "Cy")]
    )


def test_clean_falls_back_to_full_row_dedupe_without_key(frame):
    assert to_multiset(
        clean(frame("a string, b string", ("x ", None), ("x", None), ("X", None)))
    ) == to_multiset([("x", None), ("X", None)])


def test_dedupe_handles_table_with_only_key_columns(frame):
    assert dedupe_by_key(frame("id int", (1,), (1,))).collect() == [(1,)]


def test_dedupe_orders_by_preferred_columns_and_struct_fields_first(frame):
    df = frame(
        "id int, a int, s struct<b: int>",
        (1, 1, {"b": 2}),
        (1, 2, {"b": 1}),
        (1, 0, None),
    )
    assert dedupe_by_key(df, prefer=["absent", "s.absent", "s.b"]).first().a == 2


@pytest.mark.parametrize("kind", ["timestamp_ntz", "timestamp", "date", "string"])
def test_dedupe_keeps_latest_version_and_treats_null_as_oldest(frame, kind):
    df = frame(
        "id int, a int, at timestamp_ntz",
        (1, 1, None),
        (1, 2, march_datetime(1)),
        (1, 4, march_datetime(2)),
        (1, 3, march_datetime(2)),
    )
    assert (
        dedupe_by_key(df.withColumn("at", F.col("at").cast(kind)), newest="at")
        .first()
        .a
        == 3
    )


def test_dedupe_supports_full_bigint_version_range(frame):
    df = frame("id int, version bigint", (1, -(2**63)), (1, 2**63 - 1))
    assert dedupe_by_key(df, newest="version").first().version == 2**63 - 1


def test_dedupe_ignores_map_entry_order(frame):
    original = {"a": 1, "b": None}
    reordered = {"b": None, "a": 1}
    different = {"a": 2}
    df = frame(
        "m map<string, int>, nested array<struct<m: map<string, int>>>",
        *[(value, [{"m": value}, None]) for value in (original, reordered, different)],
    )
    assert dedupe_full_row(df).count() == 2


def test_dedupe_preserves_map_of_retained_row(frame):
    df = frame(
        "id int, a int, m map<string, int>", (1, 2, {"a": 1}), (1, 1, {"z": 9, "b": 2})
    )
    deduped_df = dedupe_by_key(df).select("a", F.map_keys("m"))
    assert deduped_df.collect() == [(1, ["z", "b"])]


_TEXTS = st.sampled_from([None, "", "a", "B", "é", "\uffff", "\U0001f4f1"])


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.tuples(st.sampled_from([None, 1, 2]), _TEXTS, _TEXTS), max_size=15),
    st.integers(1, 4),
)
def test_dedupe_keeps_minimum_row_regardless_of_partitioning(
    frame, rows, num_partitions
):
    def nulls_last(row):
        return [(value is None, value or "") for value in row[1:]]

    expected = [
        min((row for row in rows if row[0] == key), key=nulls_last)
        for key in {row[0] for row in rows}
    ]
    df = frame("id int, a string, b string", *rows, *rows).repartition(num_partitions)
    assert to_multiset(dedupe_by_key(dedupe_by_key(df))) == to_multiset(expected)
