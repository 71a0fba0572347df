import pytest

from smeltery.errors import SPARK_ERRORS
from smeltery.operators.analytics import brand_summary
from smeltery.operators.lone_keys import split_by_key_uniqueness
from smeltery.plans.gold import register_gold_tables
from smeltery.plans.upserts import LiveContacts, LiveGold
from smeltery.queries.products_sql import NEWEST_PRODUCTS
from smeltery.sources.versioned import VersionedTable
from smeltery.tables import load_table
from tests.awkward import march_datetime
from tests.comparing import assert_matches_sql, assert_same_rows, to_multiset


def test_contact_upsert_keeps_latest_record_and_first_batch_id(spark, frame, lake):
    schema = "id int, name string, updated_at timestamp_ntz, extras map<string, string>"
    batches = {
        1: frame(
            schema,
            (1, " old ", march_datetime(2), {"v": "1"}),
            (None, "no id", None, None),
            (None, None, None, None),
        ),
        2: frame(
            schema,
            (1, None, march_datetime(3), {"v": "2"}),
            (2, "b", None, None),
            (None, "no id either", None, None),
        ),
        3: frame(
            schema,
            (1, "late and older", march_datetime(1), {"v": "0"}),
            (2, "a", None, {}),
        ),
    }
    for batch_id in (1, 2, 3, 2):
        LiveContacts(spark, lake).merge(batches[batch_id], batch_id)
    contacts = LiveContacts(spark, lake).contacts().orderBy("id").collect()
    assert contacts == [
        (1, None, march_datetime(3), {"v": "2"}, 1),
        (2, "a", None, {}, 2),
    ]
    assert to_multiset(
        spark.read.parquet(lake.rejects("live_contacts")).select("name", "batch")
    ) == to_multiset([("no id", 1), ("no id either", 2)])


def test_gold_and_summary_stay_consistent_after_failed_merge(
    spark, awkward_tables, lake
):
    source_df = load_table(spark, awkward_tables, "phone_products")
    early_df = source_df.filter("day(landed_at) < 20")
    late_df = source_df.filter("(day(landed_at) < 20) IS NOT TRUE")
    gold = LiveGold(spark, lake)

    def assert_catalog_is_current():
        products_df = gold.products()
        assert to_multiset(
            spark.table(f"{lake.gold_database}.live_products").select(
                products_df.columns
            )
        ) == to_multiset(products_df)

    gold.merge(early_df)
    assert_catalog_is_current()
    with pytest.raises(SPARK_ERRORS):
        gold.merge(late_df.filter("assert_true(product_id != 8) IS NULL"))
    spark.sql(f"DROP TABLE {lake.gold_database}.live_products")
    assert register_gold_tables(spark, lake) == ["live_brand_summary", "live_products"]
    assert_catalog_is_current()
    for batch_df in (late_df, early_df):
        gold.merge(batch_df)
        assert_catalog_is_current()
        assert_matches_sql(gold.products(), NEWEST_PRODUCTS, awkward_tables)
        assert_same_rows(gold.brand_summary(), brand_summary(gold.products()).collect())


@pytest.mark.parametrize("stops_after_writing_gold", [False, True])
def test_summary_is_incrementally_updated_or_rebuilt(
    spark, awkward_tables, lake, monkeypatch, stops_after_writing_gold
):
    def failing_replace(*_):
        raise OSError("made to fail")

    source_df = load_table(spark, awkward_tables, "phone_products")
    early_df = source_df.filter("day(landed_at) < 10")
    late_df = source_df.filter("(day(landed_at) < 10) IS NOT TRUE")
    gold = LiveGold(spark, lake)
    gold.merge(early_df)
    if stops_after_writing_gold:
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(VersionedTable, "replace", failing_replace)
            gold.merge(late_df)
    for batch_df in (late_df, early_df):
        gold.merge(batch_df)
    assert_matches_sql(gold.products(), NEWEST_PRODUCTS, awkward_tables)
    assert_same_rows(gold.brand_summary(), brand_summary(gold.products()).collect())


def test_brand_revenue_is_null_when_all_prices_become_null(spark, frame, lake):
    schema = "product_id int, brand string, updated_at timestamp_ntz, rating int, selling_price int, original_price int"
    gold = LiveGold(spark, lake)
    gold.merge(
        frame(
            schema,
            (1, "A", march_datetime(1), 5, 10, 10),
            (2, "B", march_datetime(1), 5, 10, 10),
        )
    )
    gold.merge(
        frame(
            schema,
            (1, "A", march_datetime(2), None, None, None),
            (2, "A", march_datetime(2), None, None, None),
        )
    )
    assert gold.brand_summary().collect() == [("A", 2, None, None, None)]


def test_merge_skips_shuffle_for_most_unique_keys(spark, lake, monkeypatch):
    shuffled_row_counts = []
    original_newest_versions = LiveGold._newest_versions

    def newest_versions_spy(df):
        shuffled_row_counts.append(df.count())
        return original_newest_versions(df)

    def make_batch(start_id, end_id, day):
        return spark.range(start_id, end_id).selectExpr(
            *(
                "id AS product_id",
                "'A' AS brand",
                f"timestamp_ntz'2025-03-0{day}' AS updated_at",
            ),
            *("4 AS rating", f"{day} AS selling_price", "5 AS original_price"),
        )

    monkeypatch.setattr(LiveGold, "_newest_versions", staticmethod(newest_versions_spy))
    gold = LiveGold(spark, lake)
    gold.merge(make_batch(0, 1000, 1))
    gold.merge(make_batch(980, 1500, 2))
    assert to_multiset(gold.products().select("product_id", "profit")) == to_multiset(
        spark.range(1500).selectExpr("id", "if(id < 980, -4, -3)::decimal(18,2)")
    )
    assert 40 <= sum(shuffled_row_counts) < 250


@pytest.mark.parametrize("most_words", [1, 1000])
def test_duplicate_keys_are_never_marked_unique_regardless_of_filter_saturation(
    spark, most_words
):
    df = spark.range(500).selectExpr("nullif(id % 400, 0) AS word", "id AS bits")
    unique_rows, remaining_rows = (
        split_df.collect()
        for split_df in split_by_key_uniqueness(df, ["word"], most_words)
    )
    assert to_multiset(unique_rows + remaining_rows) == to_multiset(df)
    assert unique_rows and all(100 <= row.bits < 400 for row in unique_rows)
