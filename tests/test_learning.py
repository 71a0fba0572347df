"""Validate models and indexes against brute-force results or by their accuracy on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.learning import prices, router
from smeltery.learning.neighbours import find_similar_questions
from smeltery.learning.topics import assign_question_topics
from smeltery.operators.products import to_gold
from smeltery.queries import learning
from smeltery.queries.products_sql import SILVER_PRODUCTS, typed_products_sql
from smeltery.queries.questions_sql import QUESTIONS
from tests.awkward import INFINITY, NAN
from tests.comparing import assert_same_rows, to_multiset, connect_duckdb

_QUESTION_SCHEMA = "request_id bigint, user_message string, embedding array<float>"
_INVALID_EMBEDDING_ROWS = [
    (90 + n, "odd", vector)
    for n, vector in enumerate(
        [None, [], [0, 0], [1, None], [NAN, 1], [1, -INFINITY], [1, 1, 1]]
    )
]


def _load_valid_questions(data_dir):
    query = f"SELECT request_id, user_message, embedding FROM ({QUESTIONS}) ORDER BY request_id"
    rows = connect_duckdb(data_dir).sql(query).fetchall()
    return [
        row
        for row in rows
        if len(row[2] or ()) == 32
        and None not in row[2]
        and np.isfinite(row[2]).all()
        and any(row[2])
    ]


def _normalize_embeddings(rows):
    vectors = np.array([row[2] for row in rows], np.float32).astype(float)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assert_neighbour_recall(rows, neighbours):
    vectors = _normalize_embeddings(rows)
    texts = np.array([row[1] for row in rows], object)
    scores = np.where(texts[:, None] == texts, -np.inf, vectors @ vectors.T)
    index_by_id = {row[0]: i for i, row in enumerate(rows)}
    assert sorted(row.request_id for row in neighbours) == sorted(index_by_id)
    hits = 0
    for request_id, similar_id, score in neighbours:
        if similar_id is not None:
            assert score == pytest.approx(
                scores[index_by_id[request_id], index_by_id[similar_id]], abs=1e-9
            )
            hits += score >= scores[index_by_id[request_id]].max() - 0.01
    assert hits >= 0.93 * len(rows)


def test_approximate_neighbours_meet_recall_target(spark, medium_tables):
    _assert_neighbour_recall(
        _load_valid_questions(medium_tables),
        learning.approx_similar_questions(spark, medium_tables).collect(),
    )


def test_search_expands_for_unclustered_vectors(frame):
    vectors = np.random.default_rng(7).normal(size=(1500, 32)).tolist()
    rows = [(i, f"text {i // 2}", vector) for i, vector in enumerate(vectors)]
    _assert_neighbour_recall(
        rows,
        find_similar_questions(
            frame(_QUESTION_SCHEMA, *rows), tile_vectors=30
        ).collect(),
    )


def test_recall_is_weighted_by_question_frequency(frame):
    # The popular question's nearest neighbour is in a distant cell; all others have a near-duplicate in their own cell.
    rng = np.random.default_rng(7)
    vectors = (
        np.repeat(rng.normal(size=(200, 32)), 2, axis=0)
        + rng.normal(size=(400, 32)) / 1000
    )
    rows = [(i, f"text {i}", vector) for i, vector in enumerate(vectors.tolist())]
    popular_vector = rng.normal(size=32).tolist()
    rows += [(i, "popular", popular_vector) for i in range(400, 600)]
    _assert_neighbour_recall(
        rows, find_similar_questions(frame(_QUESTION_SCHEMA, *rows)).collect()
    )


def test_neighbours_exclude_identical_text(frame):
    rows = [(1, "a", [1, 0]), (2, "b", [1, 0]), (3, "a", [4, 3]), (4, "b", [4, -3])]
    neighbours = find_similar_questions(
        frame(_QUESTION_SCHEMA, *rows, *_INVALID_EMBEDDING_ROWS), dimensions=2
    )
    assert_same_rows(neighbours, [(1, 2, 1.0), (2, 1, 1.0), (3, 2, 0.8), (4, 1, 0.8)])


@pytest.mark.parametrize("rows", [[], [(1, "a", [1, 0]), (2, "a", [0, 1])]])
def test_questions_without_candidates_have_null_neighbour(frame, rows):
    assert to_multiset(
        find_similar_questions(frame(_QUESTION_SCHEMA, *rows), dimensions=2)
    ) == to_multiset([(row[0], None, None) for row in rows])


def test_topics_converge_and_improve_on_initial_centroids(spark, medium_tables):
    rows = _load_valid_questions(medium_tables)
    assignments = (
        learning.question_topics(spark, medium_tables).orderBy("request_id").collect()
    )
    assert [row.request_id for row in assignments] == [row[0] for row in rows]
    vectors = _normalize_embeddings(rows)

    def compute_centroid_distances(labels):
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
        return distances[
            np.arange(len(vectors)), np.unique(labels, return_inverse=True)[1]
        ], distances.min(axis=1)

    topics = np.array([row.topic for row in assignments])
    is_typical = np.array([row.is_typical for row in assignments])
    assigned_dist, nearest_dist = compute_centroid_distances(topics)
    initial_centroids = np.array(list(dict.fromkeys(map(tuple, vectors)))[:16])
    assert (
        set(topics) <= set(range(16)) and np.mean(assigned_dist == nearest_dist) >= 0.97
    )
    assert (assigned_dist**2).sum() <= (
        compute_centroid_distances((vectors @ initial_centroids.T).argmax(axis=1))[0]
        ** 2
    ).sum()
    for topic in set(topics):
        assert assigned_dist[is_typical & (topics == topic)].tolist() == [
            pytest.approx(assigned_dist[topics == topic].min())
        ]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        (
            [(1, "a", [1, 0]), (2, "b", [0, 1]), (3, "c", [2, 0])],
            [(1, 0, True), (2, 1, True), (3, 0, False)],
        ),
    ],
)
def test_small_inputs_produce_fewer_topics(spark, frame, new_folder, rows, expected):
    assert to_multiset(
        assign_question_topics(
            frame(_QUESTION_SCHEMA, *rows, *_INVALID_EMBEDDING_ROWS),
            new_folder,
            dimensions=2,
        )
    ) == to_multiset(expected)
    assert spark.read.parquet(new_folder).count() == len(rows)


def test_router_meets_per_label_recall_on_held_out_questions(spark, medium_tables):
    routed = learning.learned_action_router(spark, medium_tables)
    recalls = dict(
        routed.groupBy("label").agg(F.expr("avg(int(label = predicted))")).collect()
    )
    assert (
        set(recalls) == {"query", "chat", None}
        and min(recalls["query"], recalls["chat"]) >= 0.88
    )
    assert routed.filter("predicted IS NULL").isEmpty()


@pytest.mark.parametrize(
    ("labels", "expected"), [([], "query"), ([None], "query"), (["chat"], "chat")]
)
def test_router_handles_minimal_training_data(frame, new_folder, labels, expected):
    # The messages are synthetic.
    router.fit_router(
        frame(
            "user_message string, label string", *(("hello", label) for label in labels)
        ),
        new_folder,
    )
    routed = router.route_questions(
        frame(
            "request_id int, user_message string", *enumerate(["hello", " ", "unseen"])
        ),
        new_folder,
    )
    assert [row.predicted for row in routed.collect()] == [expected] * 3


def test_price_model_outperforms_uniform_discount_baseline(spark, medium_tables):
    gold_sql = f"({typed_products_sql(SILVER_PRODUCTS)}) WHERE original_price > 0"
    train_sql = f"{gold_sql} AND updated_at < '2025-03-24'"
    holdout_sql = f"{gold_sql} AND updated_at >= '2025-03-24'"
    sql = connect_duckdb(medium_tables).sql
    median_ratio = np.median(
        sql(
            f"SELECT selling_price / original_price FROM {train_sql} AND selling_price > 0"
        ).fetchall()
    )
    list_prices = dict(
        sql(f"SELECT product_id, original_price::DOUBLE FROM {holdout_sql}").fetchall()
    )
    rows = learning.learned_selling_price(spark, medium_tables).collect()
    assert to_multiset([(row.product_id,) for row in rows]) == to_multiset(
        list(zip(list_prices))
    )
    priced_rows = [row for row in rows if (row.selling_price or 0) > 0]
    model_error = np.median(
        [abs(row.predicted_price / float(row.selling_price) - 1) for row in priced_rows]
    )
    assert model_error <= 0.4 * np.median(
        [
            abs(
                list_prices[row.product_id] * median_ratio / float(row.selling_price)
                - 1
            )
            for row in priced_rows
        ]
    )


def test_price_anomalies_are_detected_without_biasing_model(frame, new_folder):
    rows = [("A", price, 100) for price in (80, 80, 80, 80, 80, 800, 8, None)] + [
        (" a", 80, 100),
        ("A", 80, 0),
    ]
    gold = to_gold(
        frame(
            "brand string, selling_price int, original_price int",
            *rows,
            *[("B", 50, 100)] * 20,
        )
    )
    prices.fit_price_model(gold, new_folder)
    anomalies = prices.find_price_anomalies(prices.predict_prices(gold, new_folder))
    expected_price = pytest.approx(80, rel=0.001)
    assert dict(
        anomalies.select("suspicion", "predicted_price").collect()
    ) == dict.fromkeys(["too_high", "too_low", "missing"], expected_price)
    assert anomalies.count() == 3


def test_price_model_does_not_depend_on_partitioning(spark, new_folder):
    offers = spark.range(30_000).selectExpr(
        "string(id % 3) AS brand", "1000 AS original_price", "id AS selling_price"
    )
    effects = []
    for num_partitions in (1, 7):
        prices.fit_price_model(
            to_gold(offers.repartition(num_partitions)),
            f"{new_folder}/{num_partitions}",
        )
        effects.append(
            to_multiset(
                spark.read.parquet(
                    f"{new_folder}/{num_partitions}", recursiveFileLookup=True
                )
            )
        )
    assert effects[0] == effects[1]


def test_prediction_falls_back_to_list_price_without_training_rows(frame, new_folder):
    gold = to_gold(frame("original_price double", (12.5,)))
    prices.fit_price_model(gold, new_folder)
    assert prices.predict_prices(gold, new_folder).first().predicted_price == 12.5


@pytest.mark.parametrize(
    ("report", "rows"),
    [
        (learning.approx_similar_questions, 0),
        (learning.question_topics, 0),
        (learning.learned_action_router, 3),
        (learning.learned_selling_price, 1),
    ],
)
def test_reports_handle_edge_case_tables(spark, awkward_tables, report, rows):
    assert len(report(spark, awkward_tables).collect()) == rows


def test_flags_one_percent_of_list_price_and_negative_price_as_too_low(
    spark, awkward_tables
):
    anomalies = learning.suspect_prices(spark, awkward_tables)
    assert to_multiset(anomalies.select("product_id", "suspicion")) == to_multiset(
        [(2, "too_low"), (5, "too_low")]
    )
