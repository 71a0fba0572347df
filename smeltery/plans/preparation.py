"""Embed questions and build model prompts, isolating embedding errors per question."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.embedding import Embedder, embed_text
from smeltery.operators.prompts import build_prompts
from smeltery.operators.requests import questions
from smeltery.workspace import write_parquet, union_by_name

# The error message the front end expects when a question's text is null or empty.
MISSING_MESSAGE = "Missing 'user_message'"


@dataclass(frozen=True)
class PreparedQuestions:
    """A batch's ``requests``, the stored ``prompts`` for its questions, and any embedding errors (``refusals``)."""

    requests: DataFrame
    prompts: DataFrame
    refusals: DataFrame

    def statuses(self) -> DataFrame:
        """Return one status row per ``query`` request.

        The status is 200 with the two example ids, 400 if the message is missing, or 500 with the embedding error.
        """
        empty_queries = self.requests.filter(
            "action = 'query' AND coalesce(user_message, '') = ''"
        ).select("request_id")
        status_dfs = [
            self.prompts.selectExpr("request_id", "200 AS status_code", "example_ids"),
            empty_queries.distinct().withColumns(
                {"status_code": F.lit(400), "message": F.lit(MISSING_MESSAGE)}
            ),
            self.refusals.selectExpr(
                "request_id", "500 AS status_code", "embedding_error AS message"
            ),
        ]
        return union_by_name(status_dfs).selectExpr(
            *(
                "request_id",
                "status_code",
                "if(status_code = 200, 'success', 'error') AS status",
                "message",
            ),
            *(
                "get(example_ids, 0) AS first_example_id",
                "get(example_ids, 1) AS second_example_id",
            ),
        )


def prepare_questions(
    requests: DataFrame, examples: DataFrame, embedder: Embedder, folder: str
) -> PreparedQuestions:
    """Embed the full text of each question and build prompts for those embedded successfully.

    ``examples`` must already have embeddings. The prompts and each question's embedding or error are written
    under ``folder``. A question fails only if its own text is rejected, regardless of other texts in the same call.
    """
    embedded = write_parquet(
        embed_text(questions(requests, "user_message"), "user_message", embedder),
        f"{folder}/questions",
    )
    prompts = build_prompts(
        embedded.filter("embedding_error IS NULL"), examples, with_example_ids=True
    )
    embed_errors = embedded.filter("embedding_error IS NOT NULL").select(
        "request_id", "embedding_error"
    )
    return PreparedQuestions(
        requests, write_parquet(prompts, f"{folder}/prompts"), embed_errors
    )
