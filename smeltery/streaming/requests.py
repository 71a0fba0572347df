"""Stream processing for front-end requests and model outputs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.functions.times import seconds_between
from smeltery.operators.joins import look_up
from smeltery.operators.requests import IS_QUESTION, ROUTE
from smeltery.operators.retrieval import nearest_examples
from smeltery.plans.lake import Lake
from smeltery.sources.versioned import MergedTable
from smeltery.streaming.files import (
    FileFeed,
    append_batch,
    for_each_batch,
    for_each_new_key,
    read_batches,
)

_MATCH_SCHEMA = "request_id bigint, first_example_id bigint, second_example_id bigint, best_score double"
_CALL_SCHEMA = "request_id bigint, call_id bigint, received_at timestamp_ntz, returned_at timestamp_ntz, status string"
_INVALID_REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, action string, user_message string"
)


@dataclass(frozen=True)
class Retrievals:
    """Cumulative retrieval results: each question's nearest examples, and the invalid requests."""

    matches: DataFrame
    invalid: DataFrame


def stream_example_retrieval(
    spark: SparkSession, requests: FileFeed, examples_df: DataFrame, lake: Lake
) -> Retrievals:
    """Retrieve the two nearest examples for each new question and quarantine invalid requests.

    Redelivered requests are deduplicated by ``request_id``.
    """
    matches_path = lake.silver("live_example_matches")
    invalid_path = lake.rejects("invalid_requests")
    routed_df = (
        requests.stream(spark)
        .selectExpr("*", ROUTE)
        .filter("route != 'etl'")
        .selectExpr(
            "request_id",
            "if(route = 'query', embedding, NULL) AS embedding",
            "if(route = 'invalid', struct(received_at, action, user_message), NULL) AS invalid",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(
            batch_df.filter("invalid IS NOT NULL").select("request_id", "invalid.*"),
            invalid_path,
            batch_id,
        )
        questions_df = batch_df.filter("invalid IS NULL").drop("invalid")
        matches_df = nearest_examples(
            questions_df, examples_df.select("example_id", "embedding")
        ).selectExpr(
            "request_id",
            "get(matches, 0).example_id AS first_example_id",
            "get(matches, 1).example_id AS second_example_id",
            "get(matches, 0).score AS best_score",
        )
        append_batch(matches_df, matches_path, batch_id)

    for_each_new_key(
        routed_df, ["request_id"], lake.checkpoint("example-retrieval"), process_batch
    )
    return Retrievals(
        read_batches(spark, matches_path, _MATCH_SCHEMA),
        read_batches(spark, invalid_path, _INVALID_REQUEST_SCHEMA),
    )


def stream_request_outputs(
    spark: SparkSession,
    requests: FileFeed,
    outputs: FileFeed,
    lake: Lake,
    timeout: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Join each question to the model calls that returned within ``timeout``, or mark it ``timed_out``.

    Either side may arrive first. Unmatched calls are buffered in the target table until their question arrives.
    A ``timed_out`` row is retracted if late-arriving data shows that a call returned within the timeout.
    """
    questions_df = (
        requests.stream(spark).filter(IS_QUESTION).select("request_id", "received_at")
    )
    calls_df = outputs.stream(spark).selectExpr(
        "request_id",
        "call_id",
        "returned_at",
        "if(error_text IS NULL, 'returned', 'error') AS status",
    )
    merge_fn = partial(_match_calls, timeout)
    table = MergedTable(
        spark,
        lake.silver("live_request_outputs"),
        ["request_id"],
        merge_fn,
        lake.buckets,
    )
    events_df = questions_df.unionByName(calls_df, allowMissingColumns=True)
    for_each_batch(
        events_df,
        lake.checkpoint("request-outputs"),
        lambda batch_df, _: table.merge(batch_df),
    )
    return table.read_or_empty(_CALL_SCHEMA).filter("received_at IS NOT NULL")


def _match_calls(timeout: timedelta, rows: DataFrame) -> DataFrame:
    """Reconcile questions, calls and previous matches into matched calls, timeouts and unmatched calls."""
    questions_df = (
        rows.filter("received_at IS NOT NULL")
        .select("request_id", "received_at")
        .distinct()
    )
    calls_df = rows.filter("call_id IS NOT NULL").drop("received_at").distinct()
    is_within_timeout = seconds_between(
        F.col("received_at"), F.col("returned_at")
    ).between(0, timeout.total_seconds())
    valid_calls_df = look_up(calls_df, questions_df, "request_id").filter(
        F.col("received_at").isNull() | is_within_timeout
    )
    timed_out_df = questions_df.join(
        valid_calls_df.select("request_id").distinct(), "request_id", "anti"
    )
    return valid_calls_df.unionByName(
        timed_out_df.withColumn("status", F.lit("timed_out")), allowMissingColumns=True
    ).select("request_id", "call_id", "received_at", "returned_at", "status")
