"""Tests for embedding, retrieval and prompt building. All questions and examples are synthetic."""

import hashlib
import json

import pytest

from smeltery.operators.embedding import embed_text
from smeltery.operators.prompts import GOLD_DESCRIPTION, build_prompts
from smeltery.operators.requests import questions
from smeltery.operators.retrieval import (
    cosine_scores,
    nearest_examples,
    score_examples,
    top_k_similar,
)
from smeltery.queries import questions as reports
from smeltery.queries.questions_sql import COSINE_SCORES, TOP_K_SIMILAR
from smeltery.tables import load_table
from tests.awkward import INFINITY, NAN
from tests.comparing import assert_matches_sql, assert_same_rows, to_multiset

_COSINE_CASES = [
    ([1, 0], [2, 0], 1.0),
    ([1, 0], [0, 1], 0.0),
    ([1, 0], [-1, 0], -1.0),
    ([0, 0], [1, 2], 0.0),
    ([], [1, 2], 0.0),
    ([3, 4], [1], 0.6),
    ([None, 1], [1, 1], 0.5**0.5),
    ([3e38, 3e38], [3e38, 3e38], 1.0),
    (None, [1, 2], None),
    ([NAN], [], None),
    ([1], [1, INFINITY], None),
]


@pytest.fixture
def asked(spark, awkward_tables):
    return questions(
        load_table(spark, awkward_tables, "chat_requests"), "user_message", "embedding"
    )


@pytest.fixture
def examples(spark, awkward_tables):
    return load_table(spark, awkward_tables, "prompt_examples")


def test_cosine_similarity_of_two_columns(frame):
    pairs = frame(
        "n int, a array<float>, b array<float>",
        *((n, a, b) for n, (a, b, _) in enumerate(_COSINE_CASES)),
    )
    assert_same_rows(
        cosine_scores(pairs, "a", "b").select("n", "score"),
        [(n, case[2]) for n, case in enumerate(_COSINE_CASES)],
    )


def test_results_match_sql_when_examples_exceed_broadcast_limit(
    asked, examples, awkward_tables
):
    assert_matches_sql(
        score_examples(asked, examples, broadcast_bytes=30),
        COSINE_SCORES,
        awkward_tables,
    )
    assert_matches_sql(
        top_k_similar(asked, examples, broadcast_bytes=30),
        TOP_K_SIMILAR,
        awkward_tables,
    )


def test_tiled_search_preserves_unmatched_questions_and_extra_columns(asked, examples):
    def collect_matches(**options):
        matched = nearest_examples(asked, examples, k=3, **options)
        return to_multiset(
            matched.selectExpr(
                "request_id",
                "user_message",
                "string(matches.example_id)",
                "string(matches.brand)",
            )
        )

    assert collect_matches(broadcast_bytes=200) == collect_matches()


def test_returns_fewer_than_k_matches_when_examples_are_insufficient(asked, examples):
    assert {
        row.place
        for row in top_k_similar(
            asked, examples.filter("example_id IN (1, 3)")
        ).collect()
    } == {1}
    assert {
        row.examples_json
        for row in build_prompts(asked, examples.filter("false")).collect()
    } == {"[]"}


def test_prompt_sections_are_in_order(spark, awkward_tables, asked):
    prompts = {
        row.request_id: row
        for row in reports.build_prompts(spark, awkward_tables).collect()
    }
    expected_examples = [
        {
            "example_input_question": "top sellers",
            "brand": "Zén",
            "model": None,
            "profit": None,
        },
        {
            "example_input_question": "short",
            "brand": None,
            "model": None,
            "profit": None,
        },
    ]
    assert prompts[1].examples_json == json.dumps(
        expected_examples, separators=(",", ":"), ensure_ascii=False
    )
    assert prompts[4].examples_json == prompts[6].examples_json == "[]"
    assert len(prompts) == asked.count()
    for question in asked.collect():
        _, examples_json, prompt = prompts[question.request_id]
        parts = [
            "JSON",
            GOLD_DESCRIPTION,
            examples_json,
            f"User question: {question.user_message}",
            "action",
            "sql",
            "reply",
        ]
        assert [prompt.index(part) for part in parts] == sorted(
            prompt.index(part) for part in parts
        )


def test_default_embedder_counts_hashed_tokens(frame):
    expected = [0.0] * 256
    for token in ("café", "café", "5g"):
        expected[int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % 256] += 1
    embedded = embed_text(
        frame("text string", ("CAFÉ, café_5G!",), ("?!",), (None,)), "text"
    )
    assert [row.embedding for row in embedded.collect()] == [
        expected,
        [0.0] * 256,
        None,
    ]


def test_custom_embedder_receives_deduplicated_batches(frame):
    def embedder(texts):
        assert len(set(texts)) == len(texts) <= 2
        return [[len(text), 0.1] for text in texts]

    df = frame("text string", ("a",), ("bb",), ("a",), (None,), ("ccc",)).coalesce(1)
    vectors = [
        row.embedding
        for row in embed_text(df, "text", embedder, batch_size=2).collect()
    ]
    assert [vector and vector[0] for vector in vectors] == [1, 2, 1, None, 3]
    assert (
        embed_text(df.filter("text IS NULL"), "text", embedder).first().embedding
        is None
    )
