"""Expand conversations into one training example per assistant reply, using only built-in Spark functions.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Within the text, every ``<|`` is escaped by
inserting a backslash between the two characters, including pairs already separated by backslashes. This
prevents marker injection and leaves all other text unchanged. Roles are percent-encoded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
ASSISTANT = "assistant"
EXAMPLES_PER_CHUNK = 32


def escape(text: Column) -> Column:
    """Escape every control sequence in ``text``."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.url_encode(turn["role"]),
        F.lit("\n"),
        escape(turn["text"]),
        F.lit(f"{TURN_END}\n"),
    )


def expand_replies(
    turns_df: DataFrame,
    train_end_marker: bool = False,
    examples_per_chunk: int = EXAMPLES_PER_CHUNK,
) -> DataFrame:
    """Return one example per assistant row of ``turns_df (conv_id, turn, role, text)``, ignoring other columns.

    An example's ``text`` is the first ``n_turns`` turns of its conversation, ending with that reply. The loss
    applies only to code points from ``loss_start`` to ``loss_end``: the reply, plus its end marker if
    ``train_end_marker`` is set. The ``is_last`` example contains the full conversation. If that ends with a
    non-assistant turn, it is still emitted to preserve every turn, with ``trainable`` false and an empty loss span.

    Turns are ordered by ``turn`` with nulls last, then by role and text; duplicates are retained. A null role or
    text is treated as empty, and rows with a null ``conv_id`` form one conversation. Nothing is truncated, so a
    conversation must fit in a row. Output size is quadratic in conversation length, so conversations with more than
    ``examples_per_chunk`` examples are split across tasks in chunks of that size. Empty input yields no examples.
    """
    short_df, long_df = expand_by_length(turns_df, train_end_marker, examples_per_chunk)
    return short_df.union(long_df)


def expand_by_length(
    turns_df: DataFrame,
    train_end_marker: bool = False,
    examples_per_chunk: int = EXAMPLES_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``expand_replies`` examples separately for single-chunk and multi-chunk conversations.

    The first DataFrame is still partitioned by ``conv_id``, so grouping it by conversation needs no extra shuffle.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct(F.isnull("turn").alias("lacks_turn"), "turn", role, text)
        )
    )
    total_turns = F.size("turns")
    conversations_df = turns_df.groupBy("conv_id").agg(sorted_turns.alias("turns"))
    targets = F.transform(
        "turns",
        lambda turn, i: F.struct(
            (i + 1).alias("n_turns"), (turn["role"] == ASSISTANT).alias("trainable")
        ),
    )
    conversations_df = conversations_df.select(
        "conv_id",
        total_turns.alias("total"),
        F.transform("turns", _render_turn).alias("rendered"),
        F.filter(
            targets,
            lambda target: target["trainable"] | (target["n_turns"] == total_turns),
        ).alias("targets"),
    )

    is_long = F.size("targets") > examples_per_chunk
    chunks_df = (
        conversations_df.filter(is_long)
        .withColumn(
            "first",
            F.explode(
                F.sequence(F.lit(1), F.size("targets"), F.lit(examples_per_chunk))
            ),
        )
        .withColumn("targets", F.slice("targets", "first", examples_per_chunk))
        .withColumn(
            "rendered", F.slice("rendered", 1, F.element_at("targets", -1)["n_turns"])
        )
        .repartition("conv_id", "first")
    )
    return _explode_examples(
        conversations_df.filter(~is_long), train_end_marker
    ), _explode_examples(chunks_df, train_end_marker)


def _explode_examples(chunks_df: DataFrame, train_end_marker: bool) -> DataFrame:
    """Explode ``targets`` into one example each, containing the ``rendered`` turns up to and including the target."""
    examples_df = (
        chunks_df.select("conv_id", "total", "rendered", F.inline("targets"))
        .withColumn("text", F.array_join(F.slice("rendered", 1, "n_turns"), ""))
        .withColumn("reply", F.element_at("rendered", F.col("n_turns")))
    )
    reply_start = F.length("text") - F.length("reply") + F.instr("reply", "\n")
    reply_end = F.length("text") - len("\n" if train_end_marker else f"{TURN_END}\n")
    return examples_df.select(
        "conv_id",
        F.col("n_turns").cast("long"),
        "text",
        reply_start.cast("long").alias("loss_start"),
        F.when(F.col("trainable"), reply_end)
        .otherwise(reply_start)
        .cast("long")
        .alias("loss_end"),
        "trainable",
        (F.col("n_turns") == F.col("total")).alias("is_last"),
    )


def parse_turns(text: Column) -> Column:
    """Parse an example's text into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        body = F.substr(turn, F.instr(turn, "\n") + 1)
        content = F.left(body, F.length(body) - len(f"{TURN_END}\n"))
        return F.struct(
            F.url_decode(role).alias("role"), unescape(content).alias("text")
        )

    return F.transform(
        F.filter(F.split(text, re.escape(TURN_START)), lambda turn: turn != ""),
        parse_turn,
    )


def extract_loss_text(text: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text within an example's loss span."""
    return unescape(
        F.substr(
            text, (loss_start + 1).cast("int"), (loss_end - loss_start).cast("int")
        )
    )
