"""Front-end request routing. Rows with the same ``request_id`` are duplicate deliveries of one request."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The reply that the front end expects for a rejected request.
INVALID_REPLY = "Invalid action or missing user_message"

IS_QUESTION = "action = 'query' AND user_message != ''"
ROUTE = f"CASE WHEN action = 'etl' THEN 'etl' WHEN {IS_QUESTION} THEN 'query' ELSE 'invalid' END AS route"


def classify_requests(requests: DataFrame) -> DataFrame:
    """Route each request to a refresh (``etl``), a question (``query``) or a rejection (``invalid``).

    Actions must match exactly. A whitespace-only message counts as non-empty.
    """
    return (
        requests.selectExpr("request_id", ROUTE)
        .distinct()
        .withColumn("status_code", F.expr("if(route = 'invalid', 400, 200)"))
        .withColumn("reply", F.when(F.col("route") == "invalid", INVALID_REPLY))
    )


def questions(requests: DataFrame, *columns: str) -> DataFrame:
    """Select ``request_id`` and the given columns or SQL expressions from valid questions, deduplicated by id."""
    return (
        requests.filter(IS_QUESTION)
        .selectExpr("request_id", *columns)
        .dropDuplicates(["request_id"])
    )


def frequent_questions(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the trimmed, lowercased messages that account for at least ``min_share`` of all questions.

    Requests must be deduplicated anyway, and frequent messages are combined by map-side aggregation, so exact
    counts cost little more than a sketch would.
    """
    normalized_df = requests.filter(IS_QUESTION).selectExpr(
        "request_id", "lower(trim(user_message)) AS wording"
    )
    counts_df = (
        normalized_df.distinct()
        .groupBy("wording")
        .agg(F.count("*").alias("approx_count"))
    )
    total_questions = questions(requests).select(F.count("*")).scalar()
    is_frequent = F.col("approx_count") >= F.col("total_questions") * Decimal(
        str(min_share)
    )
    return counts_df.withColumn("total_questions", total_questions).filter(is_frequent)
