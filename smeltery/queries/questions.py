"""Reports on the question-answering front end, from request routing to responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.operators import embedding, prompts, requests, responses, retrieval
from smeltery.plans import answers, statements
from smeltery.plans.lake import scratch_lake
from smeltery.plans.outbox import Outbox
from smeltery.plans.output_memory import ModelOutputCache
from smeltery.queries.lake import publish_gold
from smeltery.tables import load_table
from smeltery.workspace import materialize, scratch_folder


def _load_questions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return requests.questions(load_table(spark, data_dir, "chat_requests"), *columns)


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "prompt_examples")


def classify_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's route and status code, plus an error reply if it is rejected."""
    return requests.classify_requests(load_table(spark, data_dir, "chat_requests"))


def approx_frequent_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent questions, whose answers are worth caching."""
    return requests.frequent_questions(load_table(spark, data_dir, "chat_requests"))


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a hashed term-frequency vector for each question and return its non-zero entries."""
    vectors = embedding.embed_text(
        _load_questions(spark, data_dir, "user_message"), "user_message"
    )
    return embedding.to_sparse_embeddings(
        materialize(vectors.drop("user_message"), "question-vectors"), "request_id"
    )


def cosine_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of every question-example pair."""
    return retrieval.score_examples(
        _load_questions(spark, data_dir, "embedding"), _load_examples(spark, data_dir)
    )


def top_k_similar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two most similar examples for each question."""
    return retrieval.top_k_similar(
        _load_questions(spark, data_dir, "embedding"), _load_examples(spark, data_dir)
    )


def retrieve_examples_by_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two examples per question by lexical similarity, ignoring the stored embeddings."""
    example_vectors = answers.embed_examples(
        _load_examples(spark, data_dir), scratch_folder(spark, "examples")
    )
    question_vectors = embedding.embed_text(
        _load_questions(spark, data_dir, "user_message"), "user_message"
    )
    return retrieval.top_k_similar(question_vectors, example_vectors)


def example_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report retrieval counts and mean similarity per example to identify unused and overused ones."""
    return retrieval.example_usage(
        top_k_similar(spark, data_dir), _load_examples(spark, data_dir)
    )


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt for each question, including its few-shot examples."""
    return prompts.build_prompts(
        _load_questions(spark, data_dir, "user_message", "embedding"),
        _load_examples(spark, data_dir),
    )


def extract_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the action, SQL and reply from each model output."""
    extracted = responses.extract_responses(
        load_table(spark, data_dir, "model_outputs")
    )
    return extracted.drop("returned_at", "kind")


def answer_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize request outcomes and model latency by day."""
    return responses.answer_outcomes_daily(
        load_table(spark, data_dir, "chat_requests"),
        load_table(spark, data_dir, "model_outputs"),
    )


def run_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each distinct model-generated SQL statement and return its result rows or failure status."""
    publish_gold(spark, data_dir)
    sql_responses = extract_responses(spark, data_dir).filter("runs_sql")
    results = statements.run_statements(
        sql_responses, statements.as_cells, scratch_folder(spark, "results")
    )
    return results.listing().select("sql_text", "status", "cells")


def _recorded_answers(
    spark: SparkSession, data_dir: str, examples: DataFrame
) -> answers.Answers:
    publish_gold(spark, data_dir)
    return answers.answer_questions(
        load_table(spark, data_dir, "chat_requests"),
        examples,
        answers.recorded_model(load_table(spark, data_dir, "model_outputs")),
        scratch_folder(spark, "answers"),
    )


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reply to each request, replaying the recorded model outputs."""
    result = _recorded_answers(spark, data_dir, _load_examples(spark, data_dir))
    return result.replies.drop("statement_id", "sql_text", "error")


def answers_with_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct response with its ordered result rows and request count."""
    outbox = Outbox(spark, scratch_folder(spark, "outbox"))
    outbox.fill(_recorded_answers(spark, data_dir, prompts.starter_examples(spark)))
    return outbox.responses()


def reuse_model_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up a cached model output for each question, flagging cache misses as needing a model call."""
    return ModelOutputCache(spark, scratch_lake(spark)).serve(
        load_table(spark, data_dir, "chat_requests"),
        load_table(spark, data_dir, "model_outputs"),
    )
