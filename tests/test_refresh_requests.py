"""Tests for lake refreshes triggered by front-end requests."""

from datetime import date
from pathlib import Path

from smeltery.plans.refresh import NO_DATA_REPLY
from smeltery.plans.refresh_requests import TRIGGERED_REPLY, refresh_on_request
from tests.awkward import write_table


def test_refresh_runs_once_per_batch_only_if_requested_and_bronze_has_rows(
    spark, frame, lake, tmp_path
):
    def write_bronze(name, *ids):
        write_table(tmp_path / "phones" / name, "product_id bigint", list(zip(ids)))

    def process_batch(*actions):
        requests = frame(
            "request_id bigint, action string", *enumerate(actions), *enumerate(actions)
        )
        return refresh_on_request(
            requests,
            {"phones": str(tmp_path / "phones")},
            lake,
            date(2025, 4, 1),
            "phones",
        )

    write_bronze("empty")
    assert process_batch("etl").collect() == [
        (0, 200, NO_DATA_REPLY, None, None, None, None)
    ]
    write_bronze("first", 1, 1, 2)
    assert process_batch("query", "ETL", "etl ", None).isEmpty()
    assert not Path(lake.root).exists()

    earlier_replies = process_batch("etl", "query", "etl")
    write_bronze("second", 3)
    (later_reply,) = process_batch("etl").collect()
    first_reply, second_reply = sorted(earlier_replies.collect())
    assert (first_reply.request_id, second_reply.request_id, first_reply[1:]) == (
        0,
        2,
        second_reply[1:],
    )
    assert [
        (row.reply, row.silver_rows, row.gold_rows)
        for row in (first_reply, later_reply)
    ] == [
        (TRIGGERED_REPLY, 2, 2),
        (TRIGGERED_REPLY, 3, 3),
    ]
    loads = (
        lake.log(spark)
        .read()
        .filter("status = 'SUCCEEDED' AND job_run_id != 'NA'")
        .collect()
    )
    run_ids = [
        run_id
        for row in (first_reply, later_reply)
        for run_id in (row.silver_run_id, row.gold_run_id)
    ]
    assert sorted(load.job_run_id for load in loads) == sorted(run_ids)
