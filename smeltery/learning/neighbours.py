"""Approximate nearest neighbour search that matches each question to a similar one with different text.

Distinct vectors are partitioned into cells around randomly sampled centroids, as in an inverted file (IVF)
index. Each vector is compared only with the members of its nearest cells, avoiding an all-pairs comparison.
An exhaustive search on a sample determines the minimum number of cells to probe for the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smeltery.functions.vectors import (
    is_valid_vector,
    split_into_chunks,
    normalize_embeddings,
)
from smeltery.operators.grid import SALT_COLUMNS, salt_right_side, salt_left_side
from smeltery.operators.joins import look_up
from smeltery.workspace import materialize


def find_similar_questions(
    questions: DataFrame,
    *,
    dimensions: int = 32,
    recall: float = 0.97,
    tolerance: float = 0.01,
    num_probes: int | None = None,
    sample_size: int = 500,
    tile_vectors: int = 20_000,
) -> DataFrame:
    """For each question with a valid embedding, return a neighbour with different text and their cosine similarity.

    The n distinct vectors are indexed into sqrt(n) cells, and each searches its ``num_probes`` nearest cells.
    If ``num_probes`` is omitted, ``sample_size`` questions are searched exhaustively to find the smallest
    value at which a fraction ``recall`` of them score within ``tolerance`` of their best match. Each task
    compares about ``tile_vectors`` queries with the same number of candidates, regardless of cell skew.
    """
    valid_questions = questions.filter(is_valid_vector(F.col("embedding"), dimensions))
    hashed_questions = materialize(
        valid_questions.selectExpr(
            "request_id",
            "embedding",
            "xxhash64(user_message) AS wording",
            "struct(xxhash64(embedding) AS high, xxhash64(1, embedding) AS low) AS vector_key",
        ),
        "asked",
    )
    vectors = materialize(_deduplicate_vectors(hashed_questions), "vectors")
    centroids = _sample_centroids(vectors)
    if num_probes is None:
        sample = (
            hashed_questions.orderBy(F.xxhash64("request_id"))
            .limit(sample_size)
            .toArrow()
        )
        num_probes = (
            _estimate_num_probes(vectors, centroids, sample, recall, tolerance)
            if len(sample)
            else 1
        )
    neighbours = _search_cells(
        _assign_cells(
            vectors.drop("vector_key"), centroids, min(num_probes, len(centroids.value))
        ),
        tile_vectors,
    )

    # Questions with different text but the same embedding match each other with a score of 1.
    matches = vectors.join(neighbours, "vector_id", "left").selectExpr(
        "vector_key",
        "wording AS own_wording",
        "coalesce(other_id, similar_request_id) AS match_for_own",
        "vector_id AS match_for_others",
        "if(other_id IS NULL, score, 1.0D) AS score",
    )
    return look_up(
        hashed_questions.drop("embedding"),
        materialize(matches, "neighbours"),
        "vector_key",
    ).selectExpr(
        "request_id",
        "if(wording = own_wording, match_for_own, match_for_others) AS similar_request_id",
        "score",
    )


def _deduplicate_vectors(questions: DataFrame) -> DataFrame:
    """Deduplicate by vector, keeping one question's id and text hash, and the id of one with different text, if any."""
    question = F.struct("wording", "request_id")
    return (
        questions.groupBy("vector_key")
        .agg(
            F.min(question).alias("one"),
            F.max(question).alias("other"),
            F.first("embedding").alias("embedding"),
        )
        .selectExpr(
            "vector_key",
            "one.request_id AS vector_id",
            "one.wording AS wording",
            "if(one.wording = other.wording, NULL, other.request_id) AS other_id",
            "embedding",
        )
    )


def _sample_centroids(vectors: DataFrame) -> Broadcast:
    """Sample and broadcast sqrt(n) of the n vectors as centroids. Dense regions get more, balancing cell sizes.

    The sample is small enough to broadcast for any table: 26 MB for ten billion 32-dimensional vectors.
    """
    num_cells = math.isqrt(vectors.count())
    sample = (
        vectors.orderBy("vector_key").select("embedding").limit(num_cells).toArrow()
    )
    return vectors.sparkSession.sparkContext.broadcast(normalize_embeddings(sample))


def _scores(queries: pa.Table, candidates: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Compute pairwise cosine similarities, using -inf where a candidate's only text is the same as the query's."""
    scores = normalize_embeddings(queries) @ normalize_embeddings(candidates).T
    is_same_text = np.asarray(queries["wording"])[:, None] == np.asarray(
        candidates["wording"]
    )
    scores[is_same_text & np.asarray(candidates["other_id"].is_null())] = -np.inf
    return scores


def _estimate_num_probes(
    vectors: DataFrame,
    centroids: Broadcast,
    sample: pa.Table,
    recall: float,
    tolerance: float,
) -> int:
    """Estimate how many of the nearest cells must be probed to reach the target ``recall`` on ``sample``."""

    def find_score_improvements(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """For each sampled question, yield the probe counts at which its best score in this partition improves."""
        best_in_cell = np.full((len(centroids.value), len(sample)), -np.inf, np.float32)
        for batch in batches:
            for chunk in split_into_chunks(batch, max(best_in_cell.shape)):
                assigned_cells = (
                    normalize_embeddings(chunk) @ centroids.value.T
                ).argmax(axis=1)
                for cell, scores in zip(assigned_cells, _scores(sample, chunk).T):
                    np.maximum(best_in_cell[cell], scores, out=best_in_cell[cell])
        for i, vector in enumerate(normalize_embeddings(sample)):
            running_max = np.maximum.accumulate(
                best_in_cell[np.argsort(-centroids.value @ vector), i]
            )
            improved_at = np.flatnonzero(
                running_max > np.append(-np.inf, running_max[:-1])
            )
            yield pa.record_batch(
                {
                    "seeker": np.full_like(improved_at, i),
                    "visits": improved_at + 1,
                    "score": running_max[improved_at],
                }
            )

    is_within_tolerance = (
        F.col("score") >= F.max("score").over(Window.partitionBy("seeker")) - tolerance
    )
    (num_probes,) = (
        vectors.mapInArrow(
            find_score_improvements, "seeker bigint, visits bigint, score float"
        )
        .select("seeker", F.when(is_within_tolerance, F.col("visits")).alias("visits"))
        .groupBy("seeker")
        .agg(F.min("visits").alias("visits"))
        .select(F.percentile_approx("visits", recall))
        .first()
    )
    return num_probes or 1


def _assign_cells(
    vectors: DataFrame, centroids: Broadcast, num_probes: int
) -> DataFrame:
    """Add each vector's assigned cell (``home``) and the nearest cells to probe (``to_visit``)."""

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_into_chunks(batch, len(centroids.value)):
                similarities = normalize_embeddings(chunk) @ centroids.value.T
                nearest = np.argpartition(-similarities, num_probes - 1, axis=1)[
                    :, :num_probes
                ]
                probe_cells = pa.FixedSizeListArray.from_arrays(
                    nearest.ravel(), num_probes
                ).cast(pa.list_(pa.int64()))
                assigned_cells = pa.array(similarities.argmax(axis=1))
                yield chunk.append_column("home", assigned_cells).append_column(
                    "to_visit", probe_cells
                )

    schema = f"{vectors.schema.toDDL()}, home bigint, to_visit array<bigint>"
    return materialize(vectors.mapInArrow(add_cell_columns, schema), "cells")


def _search_cells(indexed_vectors: DataFrame, tile_vectors: int) -> DataFrame:
    """Find the best match in the probed cells for each vector that has only one distinct question text."""
    members = indexed_vectors.drop("to_visit").withColumnRenamed("home", "cell")
    queries = indexed_vectors.filter("other_id IS NULL").selectExpr(
        "vector_id", "wording", "embedding", "explode(to_visit) AS cell"
    )
    grid_sizes = (
        queries.selectExpr("cell", "true AS is_visitor")
        .union(members.selectExpr("cell", "false"))
        .groupBy("cell")
        .agg(
            F.expr(f"count_if(is_visitor) DIV {tile_vectors} + 1 AS grid_rows"),
            F.expr(f"count_if(NOT is_visitor) DIV {tile_vectors} + 1 AS grid_columns"),
        )
    )
    # There is one salt grid per centroid, so the grid sizes are small enough to broadcast.
    grid_shape = F.col("grid_rows"), F.col("grid_columns")
    queries = salt_left_side(queries.join(F.broadcast(grid_sizes), "cell"), *grid_shape)
    members = salt_right_side(
        members.join(F.broadcast(grid_sizes), "cell"), *grid_shape
    )
    # Both sides derive from the same DataFrame. Re-alias one side to avoid ambiguous column references.
    members = members.toDF(*members.columns)
    return (
        queries.groupBy("cell", *SALT_COLUMNS)
        .cogroup(members.groupBy("cell", *SALT_COLUMNS))
        .applyInArrow(
            _find_best_matches_in_tile,
            "vector_id bigint, similar_request_id bigint, score double",
        )
        .groupBy("vector_id")
        .agg(F.expr("max(struct(score, similar_request_id)) AS best"))
        .select("vector_id", "best.*")
    )


def _find_best_matches_in_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
    if not len(queries) or not len(members):
        return pa.table({})
    results = []
    for chunk in split_into_chunks(queries, len(members)):
        scores = _scores(chunk, members)
        best_members = members.take(scores.argmax(axis=1))
        best_scores = scores.max(axis=1)
        is_same_text = np.asarray(chunk["wording"]) == np.asarray(
            best_members["wording"]
        )
        match_ids = np.where(
            is_same_text,
            best_members["other_id"].fill_null(0),
            best_members["vector_id"],
        )
        matches = pa.table(
            {
                "vector_id": chunk["vector_id"],
                "similar_request_id": match_ids,
                "score": best_scores,
            }
        )
        results.append(matches.filter(best_scores > -np.inf))
    return pa.concat_tables(results)
