"""Exact cosine similarity search of questions against an example bank.

Questions have ``request_id`` and ``embedding``; examples have ``example_id`` and ``embedding``. The bank's
size is estimated first. If it fits in ``broadcast_bytes``, it is broadcast and each task scores its questions
by matrix multiplication, avoiding a shuffle. A larger bank is split into tiles and scored in a salted cogroup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from smeltery.functions.vectors import (
    cosine_similarity,
    max_vector_length,
    split_into_chunks,
    normalize_vectors,
)
from smeltery.operators.grid import SALT_COLUMNS, salt_right_side, salt_left_side
from smeltery.workspace import materialize

BANK_BROADCAST_BYTES = 64 << 20
# Round scores to this many decimals when ranking, so floating-point noise does not break ties.
SCORE_DECIMALS = 9
_MAX_QUESTIONS_PER_TILE = 20_000
_MAX_MATCHES_PER_TILE = 5_000_000


def cosine_scores(pairs: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Add ``score``, the row-wise cosine similarity of two vector columns."""
    return pairs.withColumn(
        "score", cosine_similarity(F.col(left_column), F.col(right_column))
    )


def score_examples(
    questions: DataFrame,
    examples: DataFrame,
    broadcast_bytes: int = BANK_BROADCAST_BYTES,
) -> DataFrame:
    """Return the ``score`` of every question-example pair, or null if either vector is null."""
    questions = questions.select("request_id", "embedding")
    examples = examples.select("example_id", "embedding")
    num_tiles, examples_per_tile = _estimate_tiling(examples, broadcast_bytes)
    if num_tiles == 1:
        matched = _match_broadcast(questions, examples, None)
    else:
        matched = _match_tiles(
            questions,
            examples,
            None,
            num_tiles,
            _MAX_MATCHES_PER_TILE // examples_per_tile,
        )
    return matched.select("request_id", F.inline("matches"))


def nearest_examples(
    questions: DataFrame,
    examples: DataFrame,
    k: int = 2,
    broadcast_bytes: int = BANK_BROADCAST_BYTES,
) -> DataFrame:
    """Replace each question's embedding with ``matches``, its top ``k`` examples by descending score.

    Each match is a struct of the example's non-embedding columns and its ``score``. No similarity threshold
    is applied, and ties go to the lowest example id. Null vectors never match.
    """
    num_tiles, _ = _estimate_tiling(examples, broadcast_bytes)
    if num_tiles == 1:
        return _match_broadcast(questions, examples, k)
    return _merge_tile_matches(
        _match_tiles(questions, examples, k, num_tiles, _MAX_MATCHES_PER_TILE // k), k
    )


def top_k_similar(
    questions: DataFrame,
    examples: DataFrame,
    k: int = 2,
    broadcast_bytes: int = BANK_BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per question and rank (``place``, from 1 to ``k``), with the example id and score."""
    matched = nearest_examples(
        questions.select("request_id", "embedding"),
        examples.select("example_id", "embedding"),
        k,
        broadcast_bytes,
    )
    ranked = matched.select(
        "request_id", F.posexplode("matches").alias("index", "match")
    )
    return ranked.selectExpr("request_id", "index + 1 AS place", "match.*")


def example_usage(ranked_matches: DataFrame, examples: DataFrame) -> DataFrame:
    """Return retrieval counts and the mean score per example, including examples that were never retrieved."""
    return (
        ranked_matches.unionByName(
            examples.select("example_id"), allowMissingColumns=True
        )
        .groupBy("example_id")
        .agg(
            F.count("place").alias("times_picked"),
            F.expr("count_if(place = 1) AS times_first"),
            F.avg("score").alias("mean_score"),
        )
    )


def _estimate_tiling(examples: DataFrame, tile_bytes: int) -> tuple[int, int]:
    """Estimate the tile count and examples per tile of ``tile_bytes``, sizing embeddings as a padded matrix."""
    num_rows, dimension, payload_bytes = examples.selectExpr(
        "count(*)",
        "coalesce(max(array_size(embedding)), 0)",
        "coalesce(sum(octet_length(to_json(struct(* EXCEPT (embedding))))), 0)",
    ).first()
    num_tiles = (num_rows * dimension * 8 + payload_bytes) // tile_bytes + 1
    return num_tiles, num_rows // num_tiles + 1


def _matched_schema(questions: DataFrame, examples: DataFrame) -> StructType:
    match_schema = examples.drop("embedding").schema.toNullable().add("score", "double")
    return (
        questions.drop("embedding")
        .schema.toNullable()
        .add("matches", ArrayType(match_schema))
    )


def _match_broadcast(
    questions: DataFrame, examples: DataFrame, k: int | None
) -> DataFrame:
    broadcast_examples = questions.sparkSession.sparkContext.broadcast(
        examples.toArrow()
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _with_matches(batches, broadcast_examples.value, k)

    return questions.mapInArrow(match_batches, _matched_schema(questions, examples))


def _match_tiles(
    questions: DataFrame,
    examples: DataFrame,
    k: int | None,
    num_tiles: int,
    questions_per_tile: int,
) -> DataFrame:
    """Return one row per question and example tile, with the question's matches in that tile."""

    def match_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        batches = list(
            _with_matches(
                left.drop_columns(SALT_COLUMNS).to_batches(),
                right.drop_columns(SALT_COLUMNS),
                k,
            )
        )
        return pa.Table.from_batches(batches) if batches else pa.table({})

    questions = materialize(questions, "questions")
    grid = F.lit(
        questions.count() // min(questions_per_tile + 1, _MAX_QUESTIONS_PER_TILE) + 1
    ), F.lit(num_tiles)
    return (
        salt_left_side(questions, *grid)
        .groupBy(*SALT_COLUMNS)
        .cogroup(salt_right_side(examples, *grid).groupBy(*SALT_COLUMNS))
        .applyInArrow(match_tile, _matched_schema(questions, examples))
    )


def _merge_tile_matches(tile_matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("request_id").orderBy(
        F.round("match.score", SCORE_DECIMALS).desc(), "match.example_id"
    )
    passthrough_columns = [
        F.first(name).alias(name)
        for name in tile_matches.drop("request_id", "matches").columns
    ]
    matches_sql = "array_compact(array_sort(collect_list(struct(place, match)), (a, b) -> a.place - b.place).match)"
    return (
        tile_matches.withColumn("match", F.explode_outer("matches"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= k)
        .groupBy("request_id")
        .agg(*passthrough_columns, F.expr(matches_sql).alias("matches"))
    )


def _with_matches(
    batches: Iterator[pa.RecordBatch], examples: pa.Table, k: int | None
) -> Iterator[pa.RecordBatch]:
    """Attach the top ``k`` examples to each question, or all examples if ``k`` is None."""
    examples = examples.sort_by("example_id")
    dimension = max_vector_length(examples["embedding"])
    example_matrix, is_valid_example = normalize_vectors(
        examples["embedding"], dimension
    )
    payload = {
        name: examples[name].combine_chunks()
        for name in examples.column_names
        if name != "embedding"
    }

    for batch in batches:
        for chunk in split_into_chunks(batch, max(dimension, len(examples))):
            question_matrix, is_valid_question = normalize_vectors(
                chunk["embedding"], dimension
            )
            scores = question_matrix @ example_matrix.T
            is_valid = np.outer(is_valid_question, is_valid_example)
            rows, columns = (
                np.indices(scores.shape).reshape(2, -1)
                if k is None
                else _top_k_indices(scores, is_valid, k)
            )
            fields = [values.take(columns) for values in payload.values()]
            fields.append(
                pa.array(scores[rows, columns], mask=~is_valid[rows, columns])
            )
            offsets = np.searchsorted(rows, np.arange(len(chunk) + 1)).astype(np.int32)
            matches = pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(fields, [*payload, "score"])
            )
            yield chunk.drop_columns("embedding").append_column("matches", matches)


def _top_k_indices(
    scores: np.ndarray, is_valid: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores in rank order. Ties go to the lowest column."""
    remaining = np.where(is_valid, scores.round(SCORE_DECIMALS), -np.inf)
    row_indices = np.arange(len(scores))
    top_columns = np.empty((len(scores), min(k, scores.shape[1])), np.int64)
    for rank in range(top_columns.shape[1]):
        best_columns = remaining.argmax(axis=1)
        top_columns[:, rank] = np.where(
            remaining[row_indices, best_columns] > -np.inf, best_columns, -1
        )
        remaining[row_indices, best_columns] = -np.inf
    return np.nonzero(top_columns >= 0)[0], top_columns[top_columns >= 0]
