"""Batch LLM inference over the rows of a DataFrame."""

from __future__ import annotations

import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import look_up
from smeltery.workspace import materialize, write_parquet

# Applied to every call, for reproducible responses of bounded length.
TEMPERATURE = 0
MAX_TOKENS = 512
PROMPTS_PER_TASK = 1000


class LanguageModel(Protocol):
    """A picklable callable that completes a prompt.

    Each task gets its own copy, which may initialize a client lazily and is called from multiple threads.
    """

    def __call__(self, prompt: str, *, temperature: float, max_tokens: int) -> str:
        """Return the completion text, or raise on failure."""


def generate_responses(
    prompts_df: DataFrame,
    model: LanguageModel,
    path: str,
    *,
    prompts_per_task: int = PROMPTS_PER_TASK,
    concurrency_per_task: int = 4,
) -> DataFrame:
    """Replace each row's ``prompt`` with the model's ``output_text``, or ``error_text`` if the call raised.

    Prompts are deduplicated before inference. Each task handles about ``prompts_per_task`` prompts, which limits
    the work repeated on a retry, and makes up to ``concurrency_per_task`` calls at once. Results are written to
    ``path`` and read back, so downstream actions never call the model again.
    """

    def call_model(prompt: str) -> tuple[bytes | None, bytes | None]:
        try:
            return (
                model(prompt, temperature=TEMPERATURE, max_tokens=MAX_TOKENS).encode(
                    errors="replace"
                ),
                None,
            )
        except Exception as error:
            return None, str(error).encode(errors="replace")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(concurrency_per_task) as pool:
            for batch in batches:
                results = list(pool.map(call_model, batch["prompt"].to_pylist()))
                yield (
                    batch.append_column(
                        "output_text",
                        pa.array([text for text, _ in results], pa.string()),
                    )
                    .append_column(
                        "error_text",
                        pa.array([error for _, error in results], pa.string()),
                    )
                    .drop_columns("prompt")
                )

    hashed_df = prompts_df.withColumn(
        "_digest", F.unhex(F.coalesce(F.sha2("prompt", 256), F.lit("")))
    )
    distinct_df = materialize(
        hashed_df.select("_digest", "prompt").distinct(), "prompts"
    )
    repartitioned_df = distinct_df.repartition(
        math.ceil(distinct_df.count() / prompts_per_task) or 1, "_digest"
    )
    outputs_df = repartitioned_df.mapInArrow(
        process_batches, "_digest binary, output_text string, error_text string"
    )
    return write_parquet(
        look_up(
            hashed_df.drop("prompt"), materialize(outputs_df, "outputs"), "_digest"
        ).drop("_digest"),
        path,
    )
