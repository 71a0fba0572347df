"""LLM response parsing and outcome metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VariantType

from smeltery.functions.strict_json import (
    prevent_inlining,
    parse_json_object,
    extract_string_field,
)
from smeltery.functions.times import seconds_between
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.operators.requests import ROUTE

# The reply prefix that the front end expects for a failed model call.
ERROR_PREFIX = "Error calling LLM: "

_RESPONSE_SCHEMA = StructType(
    [StructField(name, VariantType()) for name in ("action", "sql", "reply")]
)


def error_reply() -> Column:
    """Return ``error_text`` prefixed with ``ERROR_PREFIX``, or null if the call succeeded."""
    return F.concat(F.lit(ERROR_PREFIX), "error_text")


def extract_responses(outputs_df: DataFrame) -> DataFrame:
    """Replace ``output_text`` and ``error_text`` with the parsed ``action``, ``sql_text``, ``reply`` and ``runs_sql``.

    The output must be exactly one strictly valid JSON object. Errors and any other output fall back to a chat
    reply, so their SQL is never executed. ``kind`` is one of ``sql``, ``chat``, ``unparsed`` or ``model_error``.
    """
    output_text = F.col("output_text")
    parsed_json = F.when(
        F.col("error_text").isNull(), parse_json_object(output_text, _RESPONSE_SCHEMA)
    )

    def get_field(name: str, fallback: Column) -> Column:
        return F.when(F.col("_members").isNull(), fallback).otherwise(
            extract_string_field(F.col(f"_members.{name}"))
        )

    kind_sql = """
        CASE WHEN error_text IS NOT NULL THEN 'model_error' WHEN _members IS NULL THEN 'unparsed'
             WHEN runs_sql THEN 'sql' ELSE 'chat' END"""
    return (
        outputs_df.withColumn("_members", prevent_inlining(parsed_json))
        .withColumns(
            {
                "action": get_field("action", F.lit("chat")),
                "sql_text": get_field("sql", F.lit("")),
                "reply": F.coalesce(
                    get_field("reply", F.coalesce(error_reply(), output_text)),
                    F.lit(""),
                ),
            }
        )
        .withColumn("runs_sql", F.expr("(action = 'query' AND sql_text != '') IS TRUE"))
        .withColumn("kind", F.expr(kind_sql))
        .drop("output_text", "error_text", "_members")
    )


def latest_calls(calls_df: DataFrame) -> DataFrame:
    """Return the latest call (highest ``call_id``) for each request."""
    return dedupe_by_key(calls_df, ["request_id"], newest="call_id")


def answer_outcomes_daily(requests_df: DataFrame, outputs_df: DataFrame) -> DataFrame:
    """Return the request count and mean latency per day and outcome, using each request's latest call."""
    latest_calls_df = latest_calls(
        extract_responses(outputs_df).select(
            "request_id", "call_id", "returned_at", "kind"
        )
    )
    outcome = F.expr(
        "if(route = 'query', coalesce(kind, 'unanswered'), route) AS outcome"
    )
    latency_seconds = seconds_between(F.col("received_at"), F.col("returned_at"))
    mean_seconds = F.try_divide(
        F.sum(latency_seconds).cast("double"), F.count("returned_at")
    )
    return (
        requests_df.selectExpr("request_id", "received_at", ROUTE)
        .distinct()
        .join(latest_calls_df, "request_id", "left")
        .groupBy(F.expr("date(received_at) AS request_date"), outcome)
        .agg(F.count("*").alias("requests"), mean_seconds.alias("mean_seconds"))
    )
