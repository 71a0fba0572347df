"""Tests for model output caching. All questions and outputs are synthetic."""

import random

from smeltery.operators.requests import questions
from smeltery.operators.reuse import match_earlier_outputs, reusable_outputs
from smeltery.plans.answers import live_model
from smeltery.plans.output_memory import ModelOutputCache
from smeltery.queries.questions_sql import REUSE_MODEL_OUTPUTS
from smeltery.tables import SCHEMAS, load_table
from tests.awkward import march_datetime, query_output, write_tables
from tests.comparing import assert_matches_sql, to_multiset


def test_reuse_matches_sql_with_ties_and_outputs_predating_their_request(
    shuffling_spark, tmp_path
):
    rng = random.Random(2)
    messages = ["top", "top", "top", "Top", "top ", ""]
    texts = [
        query_output("SELECT 1"),
        '{"action":"chat"}',
        '{"action":"chat"} ',
        '{"action":"Chat"}',
        "prose",
        None,
    ]
    requests = [
        (
            request_id,
            march_datetime(1, rng.randrange(24)),
            "query",
            rng.choice(messages),
        )
        for request_id in range(90)
    ]
    outputs = []
    for call_id in range(400):
        request_id, received_at, *_ = rng.choice(requests)
        returned_at = march_datetime(
            1,
            (received_at.hour + rng.choice([-1, -1, 0, 1])) % 24,
            rng.choice([0, 0, 30]),
        )
        outputs.append(
            (
                call_id,
                request_id,
                returned_at,
                rng.choice(texts),
                rng.choice([None] * 9 + ["down"]),
            )
        )
    data_dir = write_tables(
        tmp_path, {"chat_requests": requests * 2, "model_outputs": outputs}
    )

    questions_df = questions(
        load_table(shuffling_spark, data_dir, "chat_requests"),
        "user_message",
        "received_at",
    )
    reusable_df = reusable_outputs(
        questions_df, load_table(shuffling_spark, data_dir, "model_outputs")
    )
    assert_matches_sql(
        match_earlier_outputs(questions_df, reusable_df, chunk_rows=5),
        REUSE_MODEL_OUTPUTS,
        data_dir,
    )


def test_later_batch_is_served_from_cache(spark, frame, lake):
    cache = ModelOutputCache(spark, lake)
    old = query_output("SELECT 1")
    new = query_output("SELECT 2")

    def serve(question_rows, outputs):
        requests = [
            (request_id, march_datetime(request_id), "query", message, None)
            for request_id, message in question_rows
        ]
        return to_multiset(
            cache.serve(
                frame(SCHEMAS["chat_requests"], *requests),
                frame(SCHEMAS["model_outputs"], *outputs),
            )
        )

    assert serve([], []) == to_multiset([])
    calls = [
        (11, 1, march_datetime(1, 1), old, None),
        (10, 1, march_datetime(1, 2), new, None),
    ]
    assert serve([(1, "top")], calls) == to_multiset([(1, True, None, None, None)])
    assert serve([(2, "top"), (3, "TOP")], []) == to_multiset(
        [(2, False, 10, 1, new), (3, True, None, None, None)]
    )
    assert to_multiset(cache.outputs()) == to_multiset(
        [("top", march_datetime(1, 2), 10, 1, new)]
    )


def test_live_model_is_called_only_for_messages_without_reusable_output(
    spark, frame, lake, tmp_path
):
    old = query_output("SELECT 1")
    new = query_output("SELECT 2")

    def process_batch(batch_id, model, *messages):
        rows = [
            (10 * batch_id + index, "query", message)
            for index, message in enumerate(messages)
        ]
        requests = frame(
            "request_id long, action string, user_message string", *rows * 2
        )
        respond = ModelOutputCache(spark, lake).in_front_of(live_model(model), requests)
        prompts = requests.selectExpr("request_id", "user_message AS prompt").distinct()
        return to_multiset(
            respond(prompts, f"{tmp_path}/{batch_id}").select(
                "request_id", "output_text"
            )
        )

    first = process_batch(
        1,
        lambda prompt, **settings: {"top": old, "odd": "prose"}[prompt],
        "top",
        "odd",
        "down",
    )
    assert first == to_multiset([(10, old), (11, "prose"), (12, None)])
    second = process_batch(
        2, lambda prompt, **settings: new, "top", "odd", "down", "top"
    )
    assert second == to_multiset([(20, old), (21, new), (22, new), (23, old)])
