"""Store replies and their result rows for the front end to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import filesystem
from smeltery.operators.joins import look_up
from smeltery.operators.ordered import running_totals
from smeltery.plans.answers import Answers
from smeltery.sources.sinks import export_result
from smeltery.workspace import materialize

_RESPONSE_KEY = ("outcome", "reply", "sql_text")


class Outbox:
    """A folder containing the responses to one batch of requests.

    Responses are deduplicated on outcome, reply and statement, with each group's lowest request id used as the
    response id. The result rows of a repeated question are therefore stored once rather than once per request.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def fill(self, answers: Answers) -> None:
        """Write the responses and the request-to-response mapping, skipping unanswered and ``etl`` requests."""
        replies = answers.replies.filter("outcome NOT IN ('etl', 'unanswered')")
        replies = replies.withColumn(
            "digest", F.unhex(F.sha2(F.to_json(F.struct(*_RESPONSE_KEY)), 256))
        )
        deduped = replies.groupBy("digest", *_RESPONSE_KEY, "statement_id").agg(
            F.min("request_id").alias("response_id"), F.count("*").alias("requests")
        )
        deduped = materialize(deduped, "responses")
        recipients = look_up(
            replies.select("request_id", "digest"),
            deduped.select("digest", "response_id"),
            "digest",
        )
        recipients.drop("digest").write.parquet(f"{self.folder}/recipients")

        results = answers.result_rows.withColumn("row_no", F.lit(1))
        rows = look_up(
            deduped,
            running_totals(results, ["statement_id"], ["position"], sums=["row_no"]),
            "statement_id",
        )
        rows.select(
            "response_id", "requests", *_RESPONSE_KEY, "row_no", "row_json"
        ).write.parquet(f"{self.folder}/rows")

    def responses(self) -> DataFrame:
        """Return each response once per result row, numbered by ``row_no``, or once with nulls if it has no rows."""
        return self._read("rows")

    def recipients(self) -> DataFrame:
        """Return the mapping from ``request_id`` to ``response_id``."""
        return self._read("recipients")

    def response_to(self, request_id: int) -> DataFrame:
        """Return a request's reply and ordered result rows, or an empty DataFrame if it has no response."""
        response_id = (
            self.recipients()
            .filter(F.col("request_id") == request_id)
            .select("response_id")
            .scalar()
        )
        return (
            self.responses()
            .filter(F.col("response_id") == response_id)
            .orderBy("row_no")
        )

    def export(self, request_id: int, path: str, file_format: str = "csv") -> DataFrame:
        """Write a request's reply and result rows to a new folder, then read them back and return them."""
        return export_result(self.response_to(request_id), path, file_format)

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(
            filesystem.without_globs(f"{self.folder}/{name}")
        )
