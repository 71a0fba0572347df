"""Classify messages as SQL queries or small talk, so that small talk can skip the model.

The router is a naive Bayes classifier over a message's distinct words, trained in one pass over the history.
A word's weight is the log ratio of its document frequencies in the two classes, each normalized by class
size. The minority class therefore has recall comparable to the majority class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.text import words
from smeltery.operators.requests import questions
from smeltery.operators.responses import extract_responses, latest_calls
from smeltery.workspace import read_parquet_or_empty, write_parquet

# Words are hashed into this many buckets to keep the model small enough to broadcast.
_HASH_BUCKETS = 1 << 20
# Bias feature present in every message. Its weight is 0 unless the history contains only one label.
_BIAS_INDEX = -1
_WEIGHTS_SCHEMA = "slot int, weight double"


def label_questions(requests_df: DataFrame, outputs_df: DataFrame) -> DataFrame:
    """Set each question's ``label`` to its latest call's action if that is ``query`` or ``chat``, else null."""
    label_expr = "if(kind IN ('sql', 'chat') AND action IN ('query', 'chat'), action, NULL) AS label"
    labels_df = latest_calls(
        extract_responses(outputs_df).selectExpr("request_id", "call_id", label_expr)
    )
    return questions(requests_df, "received_at", "user_message").join(
        labels_df.drop("call_id"), "request_id", "left"
    )


def fit_router(history_df: DataFrame, path: str) -> None:
    """Train on the questions that have a ``label``, and write the word weights to ``path``."""
    n_queries, n_chats = history_df.selectExpr(
        "count_if(label = 'query')", "count_if(label = 'chat')"
    ).first()
    smoothing = 0.5 / max(n_queries + n_chats, 1)

    def likelihood(label: str, n_messages: int) -> Column:
        return F.count_if(F.col("label") == label) / max(n_messages, 1) + smoothing

    features_df = history_df.filter("label IS NOT NULL").select(
        "label", _explode_feature_indices()
    )
    write_parquet(
        features_df.groupBy("slot").agg(
            F.ln(likelihood("query", n_queries) / likelihood("chat", n_chats)).alias(
                "weight"
            )
        ),
        path,
    )


def route_questions(questions_df: DataFrame, path: str) -> DataFrame:
    """Replace ``user_message`` with the ``predicted`` label from the model at ``path``, defaulting to ``query``."""
    weights_df = read_parquet_or_empty(questions_df.sparkSession, path, _WEIGHTS_SCHEMA)
    group_columns = questions_df.drop("user_message").columns
    return (
        questions_df.select(*group_columns, _explode_feature_indices())
        .join(F.broadcast(weights_df), "slot", "left")
        .groupBy(*group_columns)
        .agg(F.expr("if(sum(weight) < 0, 'chat', 'query') AS predicted"))
    )


def _explode_feature_indices() -> Column:
    indices = F.transform(
        words("user_message"), lambda word: F.pmod(F.hash(word), _HASH_BUCKETS)
    )
    return F.explode(F.array_union(indices, F.lit([_BIAS_INDEX]))).alias("slot")
