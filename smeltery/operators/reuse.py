"""Match repeated questions to earlier model outputs for the same message text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import look_up
from smeltery.operators.ordered import (
    CHUNK_ROWS,
    apply_by_group_size,
    running_totals,
    with_lag_and_lead,
)
from smeltery.operators.responses import extract_responses

# Columns that identify a call, in the sort order used to select the latest one.
_CALL_COLUMNS = ("returned_at", "call_id", "source_request_id")


def reusable_outputs(questions: DataFrame, outputs: DataFrame) -> DataFrame:
    """Return calls for ``questions`` that produced a well-formed query or chat, with their ``user_message``."""
    extracted = extract_responses(outputs.withColumn("_verbatim", F.col("output_text")))
    return (
        extracted.filter("kind IN ('sql', 'chat') AND action IN ('query', 'chat')")
        .join(questions.select("request_id", "user_message"), "request_id")
        .withColumnsRenamed(
            {"request_id": "source_request_id", "_verbatim": "output_text"}
        )
        .select("user_message", *_CALL_COLUMNS, "output_text")
    )


def latest_outputs(candidates: DataFrame) -> DataFrame:
    """Return the latest reusable call per message, breaking ties by the highest call id."""
    latest = F.max(F.struct(*_CALL_COLUMNS, "output_text")).alias("latest")
    return (
        candidates.groupBy("user_message")
        .agg(latest)
        .select("user_message", "latest.*")
    )


def match_earlier_outputs(
    questions: DataFrame, candidates: DataFrame, chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """As-of join each question to the latest output of another request with exactly the same message.

    Only outputs returned before the question was received qualify. Unmatched questions get nulls and have
    ``needs_model`` set. ``candidates`` must have one row per call and is scanned more than once.

    To avoid a many-to-many join, questions and calls are unioned into one timeline per message and processed
    in chunks of ``chunk_rows``. The work stays linear even if one message makes up a third of all questions.
    """

    def add_adjacent_calls(df: DataFrame, chunk_rows: int | None) -> DataFrame:
        return with_lag_and_lead(
            df, ["message"], ["latest"], F.col("latest"), chunk_rows
        )

    message_hash = F.unhex(F.sha2("user_message", 256)).alias("message")
    calls = candidates.select(message_hash, F.struct(*_CALL_COLUMNS).alias("latest"))
    calls = apply_by_group_size(
        calls, ["message"], add_adjacent_calls, chunk_rows
    ).selectExpr(
        *(
            "message",
            "latest.returned_at AS time",
            "true AS is_call",
            "latest.call_id AS id",
            "latest",
        ),
        # If the latest calls belong to the question's own request, fall back to the call just before them.
        "if(previous.source_request_id != latest.source_request_id, previous, NULL) AS fallback",
    )
    question_events = questions.select(
        message_hash,
        F.col("received_at").alias("time"),
        F.lit(False).alias("is_call"),
        F.col("request_id").alias("id"),
    )
    timeline = running_totals(
        calls.unionByName(question_events, allowMissingColumns=True),
        ["message"],
        ["time", "is_call", "id"],
        maxima=["latest", "fallback"],
        chunk_rows=chunk_rows,
    )
    matches = (
        timeline.filter("NOT is_call")
        .withColumn(
            "winner", F.expr("if(latest.source_request_id != id, latest, fallback)")
        )
        .selectExpr(
            "id AS request_id",
            "winner IS NULL AS needs_model",
            "winner.call_id",
            "winner.source_request_id",
        )
    )
    return look_up(matches, candidates.select("call_id", "output_text"), "call_id")
