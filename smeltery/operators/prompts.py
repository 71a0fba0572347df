"""LLM prompt templates and builders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.operators.products import OFFER_COLUMNS
from smeltery.operators.retrieval import nearest_examples
from smeltery.workspace import create_local_df

# Labels that mark the model's input in a prompt, and the fields included in each few-shot example.
QUESTION_LABEL = "User question: "
FIGURES_LABEL = "Figures: "
EXAMPLE_FIELDS = ("example_input_question", "brand", "model", "profit")
GOLD_DESCRIPTION = f"Table gold has the columns {', '.join(OFFER_COLUMNS)}, profit."

_INSTRUCTIONS = "You help a retail team explore its phone catalogue. Answer in JSON, with one object and no other text."
_OUTPUT_FORMAT = (
    'Output format: {"action": "query" or "chat", "sql": "one Spark SQL query, or empty", '
    '"reply": "a short sentence for the user"}'
)
_INSIGHT_INSTRUCTIONS = (
    "In at most two sentences, tell a retail manager what stands out in this phone brand's revenue, profit "
    "and rating. Profit is selling price minus list price, so a discount is negative. Use only these figures."
)
_STARTER_EXAMPLES = {
    "Which phones are rated above 4.5?": "SELECT brand, model, rating FROM gold WHERE rating > 4.5",
    "Show the five dearest phones": "SELECT brand, model, selling_price FROM gold ORDER BY selling_price DESC LIMIT 5",
    "Which phones earn us the most?": "SELECT brand, model, profit FROM gold ORDER BY profit DESC LIMIT 5",
    "How much revenue does each brand bring?": "SELECT brand, sum(selling_price) AS revenue FROM gold GROUP BY brand",
    "What do we sell with 8 GB of memory?": "SELECT brand, model, storage FROM gold WHERE memory = '8 GB'",
}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def starter_examples(spark: SparkSession) -> DataFrame:
    """Return default few-shot examples, with their SQL, for a data lake that has none of its own yet."""
    rows = (
        (example_id, question, None, None, None, sql)
        for example_id, (question, sql) in enumerate(_STARTER_EXAMPLES.items())
    )
    return create_local_df(
        spark,
        rows,
        f"example_id bigint, {' string, '.join(EXAMPLE_FIELDS)} string, sql string",
    )


def build_prompts(
    questions_df: DataFrame,
    examples_df: DataFrame,
    table_description: str = GOLD_DESCRIPTION,
    k: int = 2,
    *,
    with_example_ids: bool = False,
) -> DataFrame:
    """Build a few-shot ``prompt`` for each question.

    Prompts contain the instructions, table description, ``k`` nearest examples, question and output format.
    Examples include their ``sql`` column if present. ``with_example_ids`` adds ``example_ids``, best match first.
    """
    example_columns = [
        *EXAMPLE_FIELDS,
        *(["sql"] if "sql" in examples_df.columns else []),
    ]
    serialized_examples_df = examples_df.select(
        "example_id",
        "embedding",
        F.to_json(F.struct(*example_columns), _KEEP_NULLS_OPTIONS).alias("json"),
    )
    prompt = F.concat(
        F.lit(f"{_INSTRUCTIONS}\n\n{table_description}\n\nSimilar earlier requests:\n"),
        "examples_json",
        F.lit(f"\n\n{QUESTION_LABEL}"),
        "user_message",
        F.lit(f"\n\n{_OUTPUT_FORMAT}"),
    )
    id_columns = (
        [F.col("matches.example_id").alias("example_ids")] if with_example_ids else []
    )
    return (
        nearest_examples(
            questions_df.select("request_id", "user_message", "embedding"),
            serialized_examples_df,
            k,
        )
        .withColumn(
            "examples_json", F.expr("'[' || array_join(matches.json, ',') || ']'")
        )
        .select("request_id", "examples_json", prompt.alias("prompt"), *id_columns)
    )


def build_question_only_prompts(questions_df: DataFrame) -> DataFrame:
    """Build a ``prompt`` containing only the question, for models preconfigured with their own context."""
    return questions_df.select(
        "request_id", F.concat(F.lit(QUESTION_LABEL), "user_message").alias("prompt")
    )


def build_insight_prompts(brand_summary_df: DataFrame) -> DataFrame:
    """Add a ``prompt`` that compares each brand's metrics with the average across brands."""
    metric_names = ("revenue", "avg_profit", "avg_rating")
    average_metrics = brand_summary_df.select(
        F.struct(*(F.round(F.avg(name), 2).alias(name) for name in metric_names))
    ).scalar()
    brand_metrics = (F.round(name, 2).alias(name) for name in metric_names)
    metrics_json = F.to_json(
        F.struct(
            "brand", "products", *brand_metrics, average_metrics.alias("average_brand")
        ),
        _KEEP_NULLS_OPTIONS,
    )
    return brand_summary_df.withColumn(
        "prompt",
        F.concat(F.lit(f"{_INSIGHT_INSTRUCTIONS}\n\n{FIGURES_LABEL}"), metrics_json),
    )
