"""Cache model outputs across batches to avoid model calls for repeated questions."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators.joins import look_up
from smeltery.operators.requests import questions
from smeltery.operators.reuse import (
    latest_outputs,
    match_earlier_outputs,
    reusable_outputs,
)
from smeltery.plans.answers import Responder
from smeltery.plans.lake import Lake
from smeltery.sources.versioned import MergedTable
from smeltery.workspace import materialize, union_by_name


class ModelOutputCache:
    """A silver table that caches the latest reusable model output per exact ``user_message``."""

    def __init__(self, spark: SparkSession, lake: Lake, name: str = "reusable_outputs"):
        self._table = MergedTable(
            spark, lake.silver(name), ["user_message"], latest_outputs, lake.buckets
        )

    def serve(self, requests: DataFrame, outputs: DataFrame) -> DataFrame:
        """Match a batch's questions to earlier outputs, and upsert the batch's latest ``outputs`` into the cache.

        Each question is matched against the calls in its batch and the single cached call for its message, so
        batches must be processed in arrival order. Reprocessing a batch leaves the cache unchanged.
        """
        questions_df = questions(requests, "user_message", "received_at")
        candidates = reusable_outputs(questions_df, outputs)
        if self._table.exists():
            candidates = candidates.unionByName(
                self._table.read_keys_of(questions_df)
            ).dropDuplicates(["call_id"])
        candidates = materialize(candidates, "reusable-outputs")
        self._table.merge(candidates)
        return match_earlier_outputs(questions_df, candidates)

    def in_front_of(self, model: Responder, requests: DataFrame) -> Responder:
        """Wrap ``model`` in a read-through cache, so it receives only the cache misses among ``requests``.

        Well-formed outputs are cached with the request id as the call id. Errors and unparseable outputs are not
        cached, so the next batch calls the model again. Cached SQL still runs against the current tables.
        """

        def respond(prompts: DataFrame, path: str) -> DataFrame:
            questions_df = questions(requests, "user_message").join(
                prompts, "request_id", "semi"
            )
            questions_df = materialize(
                self._with_remembered_output(questions_df), "remembered-outputs"
            )
            new_outputs = model(
                prompts.join(
                    questions_df.filter("output_text IS NULL"), "request_id", "semi"
                ),
                path,
            )
            new_outputs = new_outputs.select("request_id", "output_text", "error_text")
            now = datetime.now(UTC).replace(tzinfo=None)
            calls = new_outputs.selectExpr(
                "*", "request_id AS call_id", f"timestamp_ntz'{now}' AS returned_at"
            )
            self._table.merge(reusable_outputs(questions_df, calls))
            return union_by_name(
                [
                    new_outputs,
                    questions_df.filter("output_text IS NOT NULL").drop("user_message"),
                ]
            )

        return respond

    def outputs(self) -> DataFrame:
        """Return one row per cached message."""
        return self._table.read()

    def _with_remembered_output(self, questions_df: DataFrame) -> DataFrame:
        if not self._table.exists():
            return questions_df.selectExpr("*", "string(NULL) AS output_text")
        cached_outputs = self._table.read_keys_of(questions_df).select(
            "user_message", "output_text"
        )
        return look_up(
            questions_df, materialize(cached_outputs, "known-outputs"), "user_message"
        )
