"""Streaming jobs are restarted between file deliveries and must produce the same results as batch jobs."""

import os
from pathlib import Path

import pytest

from smeltery.operators.feeds import daily_volume, hourly_lateness
from smeltery.queries.lake_sql import JOIN_BY_MAP
from smeltery.queries.products_sql import FIGURES, NEWEST_PRODUCTS, SILVER_PRODUCTS
from smeltery.streaming.contacts import stream_contacts_join
from smeltery.streaming.files import (
    FileFeed,
    append_batch,
    for_each_new_key,
    read_batches,
)
from smeltery.streaming.ingest import ingest_incremental, ingest_json_files
from smeltery.streaming.monitoring import (
    stream_hourly_feed_metrics,
    stream_overdue_runs,
)
from smeltery.streaming.products import stream_brand_summary, stream_silver_products
from smeltery.streaming.requests import stream_example_retrieval, stream_request_outputs
from smeltery.tables import HOURLY_FEEDS, SCHEMAS, load_table
from tests.awkward import EDGE_CASE_ROWS, march_datetime, write_table
from tests.comparing import assert_matches_sql, assert_same_rows, to_multiset


@pytest.fixture
def deliveries(tmp_path):
    """Return a generator function that writes the named feeds in two interleaved batches.

    It yields the feeds after each batch, then once more with no new data.
    The second batch's files have modification times years earlier than the first's.
    """

    def deliver(*names):
        feeds = [FileFeed(str(tmp_path / name), SCHEMAS[name]) for name in names]
        for part in (1, 0):
            for name, feed in zip(names, feeds):
                file = Path(feed.path, f"hour-{part}", "rows")
                write_table(file, feed.schema, EDGE_CASE_ROWS[name][part::2])
                os.utime(file, (0, 1e9 + part * 1e8))
            yield feeds
        yield feeds

    return deliver


def test_ingestion_loads_each_file_once(spark, deliveries, lake, awkward_tables):
    for (feed,) in deliveries("phone_products"):
        bronze_tables = ingest_incremental(spark, {"phones": feed}, lake)
    assert to_multiset(bronze_tables["phones"]) == to_multiset(
        load_table(spark, awkward_tables, "phone_products")
    )
    march_9_volume = (
        daily_volume(bronze_tables, {"phones": "product_id"})
        .filter("day(landed_date) = 9")
        .first()
    )
    assert march_9_volume[2:] == (3, 2, march_datetime(9, 2, 15))


def test_malformed_json_lines_are_quarantined(spark, write_files, lake):
    # Synthetic JSON lines, some intentionally malformed.
    for files in (
        {"01/a": '{"id":1}\n{"id":1}\n{"id":"x"}\n\n{"id":\n'},
        {"01/late": "{}\n", "02/b": "prose\n"},
        {},
    ):
        result = ingest_json_files(
            spark, write_files(files), "id bigint", lake, "tickets"
        )
    assert to_multiset(result.quarantined) == to_multiset(
        [("01/a", '{"id":'), ("02/b", "prose")]
    )
    assert to_multiset(result.by_file("id")) == to_multiset(
        [("01/a", 3, 1, 1), ("01/late", 1, 0, 0), ("02/b", 0, 1, 0)]
    )


def test_batch_retry_after_post_write_failure_is_idempotent(spark, tmp_path, lake):
    feed = FileFeed(str(tmp_path / "feed"), "id int")
    path = lake.silver("ids")

    def write_then_fail(batch_df, batch_id):
        append_batch(batch_df, path, batch_id)
        raise OSError("made to fail")

    def run_stream(batch_handler):
        for_each_new_key(
            feed.stream(spark), ["id"], lake.checkpoint("ids"), batch_handler
        )

    write_table(tmp_path / "feed" / "a", feed.schema, [(1,), (1,), (None,)])
    with pytest.raises(Exception, match="made to fail"):
        run_stream(write_then_fail)
    write_table(tmp_path / "feed" / "b", feed.schema, [(1,), (2,), (None,)])
    run_stream(lambda batch_df, batch_id: append_batch(batch_df, path, batch_id))
    assert to_multiset(read_batches(spark, path, feed.schema)) == to_multiset(
        [(1,), (2,), (None,)]
    )


def test_deduplication_state_stores_only_key_columns(spark, tmp_path, lake):
    feed = FileFeed(str(tmp_path / "feed"), "id int, message string")
    write_table(tmp_path / "feed" / "a", feed.schema, [(1, "payload")])
    for_each_new_key(
        feed.stream(spark),
        ["id"],
        lake.checkpoint("ids"),
        lambda batch_df, _: batch_df.count(),
    )
    for operator_dir in Path(lake.checkpoint("ids")).glob("state/*"):
        (state,) = spark.read.load(
            lake.checkpoint("ids"), "statestore", operatorId=operator_dir.name
        ).collect()
        assert state.key.id == 1 and "payload" not in str(state)


def test_silver_products_match_batch_result(spark, deliveries, lake, awkward_tables):
    for (feed,) in deliveries("phone_products"):
        silver_df = stream_silver_products(spark, feed, lake)
    assert_matches_sql(silver_df, SILVER_PRODUCTS, awkward_tables)


def test_brand_summary_excludes_superseded_versions(
    spark, deliveries, lake, awkward_tables
):
    for (feed,) in deliveries("phone_products"):
        summary_df = stream_brand_summary(spark, feed, lake)
    assert_matches_sql(
        summary_df,
        f"SELECT brand, {FIGURES} FROM ({NEWEST_PRODUCTS}) GROUP BY brand",
        awkward_tables,
    )


def test_each_contact_key_is_joined_once(spark, deliveries, lake, awkward_tables):
    for (feed,) in deliveries("crm_contacts"):
        joined_df = stream_contacts_join(
            spark, feed, load_table(spark, awkward_tables, "db_accounts"), lake
        )
    assert_matches_sql(
        joined_df,
        f"SELECT {', '.join(joined_df.columns)} FROM ({JOIN_BY_MAP})",
        awkward_tables,
    )


def test_late_rows_are_counted_in_their_event_hour(
    spark, deliveries, lake, awkward_tables
):
    for feeds in deliveries(*HOURLY_FEEDS):
        metrics_df = stream_hourly_feed_metrics(
            spark, dict(zip(HOURLY_FEEDS, feeds)), lake
        )
    assert to_multiset(metrics_df) == to_multiset(
        hourly_lateness(
            {name: load_table(spark, awkward_tables, name) for name in HOURLY_FEEDS}
        )
    )
    assert ("phone_products", march_datetime(9, 1), 2, 2, 3600.000001) in to_multiset(
        metrics_df
    )
    assert ("phone_products", march_datetime(25), 1, 0, 3600.0) in to_multiset(
        metrics_df
    )


def test_requests_join_outputs_regardless_of_arrival_order(spark, deliveries, lake):
    for request_feed, output_feed in deliveries("chat_requests", "model_outputs"):
        joined_df = stream_request_outputs(spark, request_feed, output_feed, lake)
    on_time_rows = [
        (1, 2, "returned"),
        (3, 4, "returned"),
        (4, 5, "error"),
        (5, 6, "returned"),
        (7, 8, "returned"),
        (14, 10, "returned"),
    ]
    assert to_multiset(
        joined_df.select("request_id", "call_id", "status")
    ) == to_multiset(
        on_time_rows + [(request_id, None, "timed_out") for request_id in (2, 6, 8)]
    )


def test_examples_are_retrieved_once_per_request(
    spark, deliveries, lake, awkward_tables
):
    for (feed,) in deliveries("chat_requests"):
        result = stream_example_retrieval(
            spark, feed, load_table(spark, awkward_tables, "prompt_examples"), lake
        )
    matches = [
        (1, 3, 4, 1.0),
        (2, 2, 3, 0.0),
        (3, 6, 3, 4 / 13),
        (5, 2, 6, 0.0),
        (7, 2, 3, 0.0),
        (14, 3, 4, 0.5**0.5),
    ]
    assert_same_rows(
        result.matches,
        matches + [(no_vector_id, None, None, None) for no_vector_id in (4, 6, 8)],
    )
    assert sorted(row.request_id for row in result.invalid.collect()) == [
        10,
        11,
        12,
        13,
    ]


def test_only_unfinished_runs_remain_overdue(spark, deliveries, lake):
    for (feed,) in deliveries("run_log"):
        overdue_df = stream_overdue_runs(spark, feed, lake)
    start_times = {
        ("a", "s4"): march_datetime(9),
        ("a", "g2"): march_datetime(9, 2, 10),
        ("A", "g2"): march_datetime(9, 2, 10),
    }
    expected = [
        (*run, (march_datetime(31, 0, 15) - start).total_seconds())
        for run, start in start_times.items()
    ]
    assert to_multiset(
        overdue_df.select("lake", "job_run_id", "open_seconds")
    ) == to_multiset(expected)


def test_jobs_handle_empty_source_directory(spark, tmp_path, lake, awkward_tables):
    (tmp_path / "nothing").mkdir()
    feeds = {
        name: FileFeed(str(tmp_path / "nothing"), schema)
        for name, schema in SCHEMAS.items()
    }
    results = [
        ingest_incremental(spark, {"phones": feeds["phone_products"]}, lake)["phones"],
        stream_silver_products(spark, feeds["phone_products"], lake),
        stream_brand_summary(spark, feeds["phone_products"], lake),
        stream_contacts_join(
            spark,
            feeds["crm_contacts"],
            load_table(spark, awkward_tables, "db_accounts"),
            lake,
        ),
        stream_hourly_feed_metrics(spark, {"phones": feeds["phone_products"]}, lake),
        stream_request_outputs(
            spark, feeds["chat_requests"], feeds["model_outputs"], lake
        ),
        stream_overdue_runs(spark, feeds["run_log"], lake),
    ]
    assert all(df.columns and df.isEmpty() for df in results)
