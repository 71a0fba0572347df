"""Cluster questions into topics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.vectors import is_valid_vector, normalize_embeddings
from smeltery.workspace import materialize, create_local_df, write_parquet

_CENTROIDS_SCHEMA = "topic int, centre array<double>, mean array<double>"
_TOPICS_SCHEMA = "request_id bigint, topic int, is_typical boolean"


def assign_question_topics(
    questions_df: DataFrame,
    centroids_path: str,
    *,
    dimensions: int = 32,
    n_topics: int = 16,
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign a ``topic`` to each question with a valid embedding, and flag one representative per topic.

    Runs k-means on unit vectors, seeded with the earliest distinct embeddings so that results are deterministic
    and independent of partitioning. Converges when the fraction of questions reassigned in an iteration is at
    most ``tolerance``. The centroids and their cluster means are written to ``centroids_path``.
    """
    spark = questions_df.sparkSession
    valid_df = questions_df.filter(
        is_valid_vector(F.col("embedding"), dimensions)
    ).select("request_id", "embedding")
    points_df = materialize(valid_df, "topic-points")
    seeds_df = (
        points_df.groupBy("embedding")
        .agg(F.min("request_id").alias("first"))
        .orderBy("first")
        .limit(n_topics)
    )
    centroids, means = _fit_kmeans(
        points_df, normalize_embeddings(seeds_df.toArrow()), tolerance
    )
    centroid_rows = zip(range(len(centroids)), centroids.tolist(), means.tolist())
    write_parquet(
        create_local_df(spark, centroid_rows, _CENTROIDS_SCHEMA).coalesce(1),
        centroids_path,
    )
    if not len(centroids):
        return create_local_df(spark, [], _TOPICS_SCHEMA)

    def assign_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            embeddings = normalize_embeddings(batch)
            topic_ids = _find_nearest_centroids(embeddings, centroids)
            distances = np.linalg.norm(embeddings - means[topic_ids], axis=1).round(12)
            yield pa.record_batch(
                {
                    "request_id": batch["request_id"],
                    "topic": topic_ids,
                    "distance": distances,
                }
            )

    assigned_df = points_df.mapInArrow(
        assign_topics, "request_id bigint, topic int, distance double"
    )
    representatives_df = assigned_df.groupBy("topic").agg(
        F.expr("min(struct(distance, request_id)).request_id AS typical_id")
    )
    # Safe to broadcast: there is one row per topic, and few topics.
    joined_df = assigned_df.join(F.broadcast(representatives_df), "topic")
    return joined_df.selectExpr(
        "request_id", "topic", "request_id = typical_id AS is_typical"
    )


def _find_nearest_centroids(
    embeddings: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    scores = embeddings @ centroids.T - 0.5 * (centroids * centroids).sum(axis=1)
    return scores.round(12).argmax(axis=1).astype(np.int32)


def _fit_kmeans(
    points_df: DataFrame, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm until assignments converge within ``tolerance``. Return centroids and cluster means."""
    if not len(centroids):
        return centroids, centroids
    means, _ = _run_lloyd_step(points_df, centroids, centroids)
    while True:
        next_means, reassigned_fraction = _run_lloyd_step(points_df, means, centroids)
        if reassigned_fraction <= tolerance:
            return centroids, means
        centroids, means = means, next_means


def _run_lloyd_step(
    points_df: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cluster means and the fraction of points reassigned relative to ``prev_centroids``."""
    n_topics, dimensions = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((n_topics, dimensions + 2))
        for batch in batches:
            embeddings = normalize_embeddings(batch)
            topic_ids = _find_nearest_centroids(embeddings, centroids)
            is_reassigned = topic_ids != _find_nearest_centroids(
                embeddings, prev_centroids
            )
            totals += np.eye(n_topics)[topic_ids].T @ np.column_stack(
                [embeddings, np.ones(len(embeddings)), is_reassigned]
            )
        yield pa.record_batch({"slot": np.arange(totals.size), "total": totals.ravel()})

    totals_df = (
        points_df.select("embedding")
        .mapInArrow(aggregate_partition, "slot bigint, total double")
        .groupBy("slot")
        .sum("total")
    )
    totals = np.array([total for _, total in sorted(totals_df.collect())]).reshape(
        n_topics, -1
    )
    sums = totals[:, :-2]
    sizes = totals[:, -2:-1]
    reassigned_counts = totals[:, -1]
    return (
        np.divide(sums, sizes, out=centroids.copy(), where=sizes > 0),
        reassigned_counts.sum() / sizes.sum(),
    )
