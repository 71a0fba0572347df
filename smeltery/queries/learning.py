"""Reports based on ML models and indexes fitted to the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smeltery.learning import neighbours, prices, router, topics
from smeltery.operators.products import gold_products
from smeltery.operators.requests import questions
from smeltery.tables import load_table
from smeltery.workspace import materialize, scratch_folder

# Train/test cutoff: models train on rows before this timestamp and score rows at or after it.
TRAINING_END = "timestamp_ntz'2025-03-24'"


def approx_similar_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each question's approximate nearest neighbour with different wording, searching the full history."""
    questions_df = questions(
        load_table(spark, data_dir, "chat_requests"), "user_message", "embedding"
    )
    return neighbours.find_similar_questions(questions_df)


def question_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each question a topic and pick one representative per topic for the example bank to cover."""
    questions_df = questions(load_table(spark, data_dir, "chat_requests"), "embedding")
    return topics.assign_question_topics(
        questions_df, scratch_folder(spark, "topic-centres")
    )


def learned_action_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier questions and predict whether each recent one needs SQL, alongside the LLM's decision."""
    labelled_df = router.label_questions(
        load_table(spark, data_dir, "chat_requests"),
        load_table(spark, data_dir, "model_outputs"),
    )
    labelled_df = materialize(labelled_df, "labelled")
    model_path = scratch_folder(spark, "router")
    router.fit_router(labelled_df.filter(f"received_at < {TRAINING_END}"), model_path)
    predictions_df = router.route_questions(
        labelled_df.filter(f"received_at >= {TRAINING_END}"), model_path
    )
    return predictions_df.drop("received_at")


def learned_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier products and predict the selling price of each recently updated one."""
    gold_df = _materialize_gold(spark, data_dir)
    model_path = scratch_folder(spark, "price-model")
    prices.fit_price_model(gold_df.filter(f"updated_at < {TRAINING_END}"), model_path)
    predictions_df = prices.predict_prices(
        gold_df.filter(f"updated_at >= {TRAINING_END}"), model_path
    )
    return predictions_df.select("product_id", "selling_price", "predicted_price")


def suspect_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products whose selling price is missing or an outlier among similar products, with the predicted price."""
    gold_df = _materialize_gold(spark, data_dir)
    model_path = scratch_folder(spark, "price-model")
    prices.fit_price_model(gold_df, model_path)
    anomalies_df = prices.find_price_anomalies(
        prices.predict_prices(gold_df, model_path)
    )
    return anomalies_df.select(
        "product_id",
        "brand",
        "selling_price",
        "original_price",
        "predicted_price",
        "suspicion",
    )


def _materialize_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    gold_df = gold_products(
        load_table(spark, data_dir, "phone_products"), ["updated_at"]
    )
    return materialize(gold_df.drop("model", "color", "rating", "profit"), "gold")
