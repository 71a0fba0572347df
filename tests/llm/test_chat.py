"""Tests for chat formatting and training example expansion. All chat turns are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from smeltery.llm.chat import (
    expand_by_length,
    expand_replies,
    extract_loss_text,
    parse_turns,
)
from smeltery.llm.queries import chat_digests
from tests.comparing import to_multiset
from tests.llm.corpus import (
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)

_TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def _sha256(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.mark.parametrize("marker", ["", "<|im_end|>"])
def test_loss_span_covers_only_the_target_reply(frame, marker):
    messages = [
        ("system", "Be brief."),
        ("user", "\U0001f4f1?"),
        ("assistant", "Yes."),
        ("assistant", "é"),
        ("user", "Ok"),
    ]
    turns_df = frame(
        _TURN_SCHEMA,
        *[(1, turn, *message) for turn, message in enumerate(messages)][::-1],
    )
    examples = sorted(expand_replies(turns_df, train_end_marker=bool(marker)).collect())
    rendered = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in messages]
    assert [row.text for row in examples] == [
        "".join(rendered[:count]) for count in (3, 4, 5)
    ]
    assert [
        (row.text[row.loss_start : row.loss_end], row.trainable, row.is_last)
        for row in examples
    ] == [
        (f"Yes.{marker}", True, False),
        (f"é{marker}", True, False),
        ("", False, True),
    ]


def test_special_tokens_in_text_and_role_are_escaped_and_round_trip(frame):
    rng = random.Random(9)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "<\\|",
        "\n",
        "assistant",
        "$1",
        "%",
        "+",
        " ",
        "é",
    ]
    conversations = [
        tuple("".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(3))
        for _ in range(300)
    ]
    rows = [
        (conv_id, 0, f"u{role}", prompt)
        for conv_id, (role, prompt, _) in enumerate(conversations)
    ]
    rows += [
        (conv_id, 1, "assistant", reply)
        for conv_id, (_, _, reply) in enumerate(conversations)
    ]
    text_col = F.col("text")
    parsed_df = expand_replies(frame(_TURN_SCHEMA, *rows)).select(
        "conv_id",
        text_col,
        parse_turns(text_col),
        extract_loss_text(text_col, F.col("loss_start"), F.col("loss_end")),
    )
    for (_, formatted, turns, loss_text), (role, prompt, reply) in zip(
        sorted(parsed_df.collect()), conversations, strict=True
    ):
        assert formatted.count("<|") == 4
        assert (turns, loss_text) == (
            [(f"u{role}", prompt), ("assistant", reply)],
            reply,
        )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(frame):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
    ]
    rows += [(1, 2, "assistant", "twice")] * 2 + [
        (None, 0, None, None),
        (2, 0, "assistant", long_text),
    ]
    digests_df = chat_digests(with_conflicting_columns(frame(_TURN_SCHEMA, *rows)))
    assert_no_python_udfs(digests_df)
    transcript = "user\na\nuser\nb\nassistant\n\nassistant\ntwice\nassistant\ntwice\nassistant\nlast\n"
    assert to_multiset(digests_df.drop("formatted_chars")) == to_multiset(
        [
            (1, 6, _sha256(transcript), 14, _sha256("twicetwicelast"), 4),
            (None, 1, _sha256("\n\n"), 0, _sha256(""), 0),
            (
                2,
                1,
                _sha256(f"assistant\n{long_text}\n"),
                len(long_text),
                _sha256(long_text),
                1,
            ),
        ]
    )
    assert chat_digests(frame(_TURN_SCHEMA)).collect() == []


def test_long_conversation_is_expanded_across_partitions(shuffling_spark):
    turns_df = shuffling_spark.range(600).selectExpr(
        "0 AS conv_id",
        "id AS turn",
        "if(id % 2 = 1, 'assistant', 'user') AS role",
        "string(id) AS text",
    )
    loss_text_col = extract_loss_text(
        F.col("text"), F.col("loss_start"), F.col("loss_end")
    )
    examples = (
        expand_replies(turns_df, examples_per_chunk=8)
        .select("n_turns", loss_text_col, F.spark_partition_id())
        .collect()
    )
    assert to_multiset([row[:2] for row in examples]) == to_multiset(
        [(turn + 1, str(turn)) for turn in range(1, 600, 2)]
    )
    assert max(to_multiset([row[2:] for row in examples]).values()) < len(examples) / 3


def test_digests_include_all_turns_at_chunk_size_boundaries(frame):
    replies_by_length = {
        length: [f"reply {turn}" for turn in range(length)]
        for length in (1, 31, 32, 33, 64, 65)
    }
    rows = [
        (length, turn, "assistant", text)
        for length, texts in replies_by_length.items()
        for turn, text in enumerate(texts)
    ]
    digests_df = chat_digests(frame(_TURN_SCHEMA, *rows)).select(
        "conv_id", "n_turns", "n_examples", "loss_sha256"
    )
    assert to_multiset(digests_df) == to_multiset(
        [
            (length, length, length, _sha256(texts))
            for length, texts in replies_by_length.items()
        ]
    )


def test_short_conversations_are_regrouped_without_extra_shuffle(frame):
    short_df, _ = expand_by_length(
        frame(_TURN_SCHEMA, (1, 0, "assistant", "Yes."), (2, 0, "assistant", "No."))
    )
    plan = (
        short_df.groupBy("conv_id")
        .agg(F.max("text"))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
