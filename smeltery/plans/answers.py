"""Answer a batch of front-end requests by generating SQL from their text and executing it."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.embedding import Embedder, embed_text
from smeltery.operators.generation import LanguageModel, generate_responses
from smeltery.operators.joins import look_up
from smeltery.operators.prompts import build_prompts
from smeltery.operators.requests import classify_requests, questions
from smeltery.operators.responses import extract_responses, latest_calls
from smeltery.operators.results import RESULT_KEY, dedupe_keep_first, row_json_sql
from smeltery.plans.lake import GOLD_DATABASE
from smeltery.plans.preparation import prepare_questions
from smeltery.plans.refresh import Refresh
from smeltery.plans.statements import run_statements
from smeltery.workspace import create_local_df, write_parquet

# Takes the prompts and an output path, and returns output_text and error_text for each request.
Responder = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class Answers:
    """The stored results of a batch of requests.

    ``replies`` has one row per request. Requests that produced the same query share one copy of its
    ``result_rows``, keyed by ``statement_id`` and ordered by ``position``.
    """

    replies: DataFrame
    result_rows: DataFrame
    prompts: DataFrame

    def data_of(self, request_id: int) -> DataFrame:
        """Return a request's result rows as JSON objects, in result order."""
        statement_id = (
            self.replies.filter(F.col("request_id") == request_id)
            .select("statement_id")
            .scalar()
        )
        return (
            self.result_rows.filter(F.col("statement_id") == statement_id)
            .orderBy("position")
            .select("row_json")
        )

    def with_rows(self) -> DataFrame:
        """Left join replies to their result rows, ordered by request and position.

        A reply with no result rows appears once with a null ``row_json``.
        """
        joined = look_up(self.replies, self.result_rows, "statement_id")
        return joined.orderBy("request_id", "position").drop("statement_id", "position")

    def with_refresh(self, refresh: Callable[[], Refresh]) -> Answers:
        """Call ``refresh`` once if there are ``etl`` requests, and attach its reply and run ids to them."""
        is_etl = F.col("outcome") == "etl"
        result = Refresh("") if self.replies.filter(is_etl).isEmpty() else refresh()
        columns = {"reply": F.when(is_etl, result.reply).otherwise(F.col("reply"))}
        for layer in ("silver", "gold"):
            columns[f"{layer}_run_id"] = F.when(
                is_etl, F.lit(result.run_ids.get(layer))
            ).cast("string")
        return replace(self, replies=self.replies.withColumns(columns))


def live_model(model: LanguageModel) -> Responder:
    """Return a responder that sends prompts to ``model``."""
    return lambda prompts, path: generate_responses(prompts, model, path)


def recorded_model(outputs: DataFrame) -> Responder:
    """Return a responder that replays the latest call recorded in ``outputs`` for each request."""
    return lambda prompts, _: latest_calls(outputs.drop("returned_at")).join(
        prompts, "request_id", "semi"
    )


def embed_examples(
    examples: DataFrame, path: str, embedder: Embedder | None = None
) -> DataFrame:
    """Embed the example questions and write the result to ``path`` for reuse."""
    return write_parquet(embed_text(examples, "example_input_question", embedder), path)


def answer_questions(
    requests: DataFrame,
    examples: DataFrame,
    model: Responder,
    folder: str,
    *,
    embedder: Embedder | None = None,
    database: str = GOLD_DATABASE,
    time_limit: timedelta | None = None,
) -> Answers:
    """Route the requests, prompt ``model`` with each question, run the generated SQL, and build the replies.

    Questions and examples are matched on their ``embedding`` columns. Embeddings are computed from the text
    if an ``embedder`` is given or either column is missing. ``etl`` and invalid requests are never sent to the model.
    A statement that fails or exceeds ``time_limit`` fails only its own requests. Embedding errors are isolated
    in the same way and return status 500. Each step's output is written under ``folder``, which must be new.
    """
    is_embedded = (
        embedder is None
        and "embedding" in requests.columns
        and "embedding" in examples.columns
    )
    embedded_examples = (
        examples
        if is_embedded
        else embed_examples(examples, f"{folder}/examples", embedder)
    )
    if embedder is None:
        questions_df = questions(
            requests, "user_message", *(["embedding"] if is_embedded else [])
        )
        questions_df = (
            questions_df if is_embedded else embed_text(questions_df, "user_message")
        )
        prompts = write_parquet(
            build_prompts(questions_df, embedded_examples), f"{folder}/prompts"
        )
        embed_errors = create_local_df(
            requests.sparkSession, [], "request_id bigint, embedding_error string"
        )
    else:
        prepared = prepare_questions(requests, embedded_examples, embedder, folder)
        prompts = prepared.prompts
        embed_errors = prepared.refusals

    extracted = extract_responses(
        model(prompts.select("request_id", "prompt"), f"{folder}/outputs")
    )
    responses = write_parquet(
        extracted.selectExpr(
            "request_id",
            "reply AS model_reply",
            "if(runs_sql, sql_text, NULL) AS sql_text",
        ),
        f"{folder}/responses",
    )
    results = run_statements(
        responses, _as_answer_rows, f"{folder}/results", database, time_limit
    )
    replies = write_parquet(
        _build_replies(requests, responses, embed_errors, results.statements),
        f"{folder}/replies",
    )
    return Answers(replies, results.rows, prompts)


def _build_replies(
    requests: DataFrame,
    responses: DataFrame,
    embed_errors: DataFrame,
    statements: DataFrame,
) -> DataFrame:
    responses = responses.unionByName(embed_errors, allowMissingColumns=True)
    routed = classify_requests(requests).join(responses, "request_id", "left")
    outcome_sql = """
        CASE WHEN route != 'query' THEN route WHEN embedding_error IS NOT NULL THEN 'failed'
             WHEN model_reply IS NULL THEN 'unanswered'
             WHEN statement_id IS NULL THEN 'chat' WHEN error IS NULL THEN 'answered' ELSE 'failed' END"""
    return look_up(routed, statements, "sql_text").selectExpr(
        "request_id",
        "if(embedding_error IS NULL, status_code, 500) AS status_code",
        f"{outcome_sql} AS outcome",
        "coalesce(reply, model_reply) AS reply",
        "coalesce(row_count, 0) AS data_rows",
        "statement_id",
        "sql_text",
        "coalesce(embedding_error, error) AS error",
    )


def _as_answer_rows(result: DataFrame) -> DataFrame:
    """Serialize a result to ordered JSON rows, deduplicating on brand, model and profit if all three are present."""
    labels = result.columns
    aliases = [f"c{index}" for index in range(len(labels))]
    df = result.toDF(*aliases).withColumn("position", F.monotonically_increasing_id())
    alias_by_label = {label.lower(): alias for label, alias in zip(labels, aliases)}
    if all(label in alias_by_label for label in RESULT_KEY):
        df = dedupe_keep_first(
            df, ["position"], [alias_by_label[label] for label in RESULT_KEY]
        )
    return df.selectExpr("position", f"{row_json_sql(aliases, labels)} AS row_json")
