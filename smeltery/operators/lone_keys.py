"""Separate rows with unique keys from possible duplicates without shuffling full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.functions.sql_text import make_unique_names, quote
from smeltery.workspace import materialize

MAX_FILTER_WORDS = 1 << 20

_KEYS_PER_WORD = 4


def split_by_key_uniqueness(
    df: DataFrame, keys: Sequence[str], max_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a definitely unique key and possible duplicates. Null keys compare equal.

    Only the keys are shuffled. ``df`` is scanned more than once and must be deterministic.
    """
    (count_col,) = make_unique_names(["rows"], keys)
    key_counts_df = df.groupBy(*map(quote, keys)).agg(F.count("*").alias(count_col))
    return split_by_bloom_filter(
        df,
        materialize(
            key_counts_df.filter(F.col(count_col) > 1).drop(count_col), "repeated-keys"
        ),
        max_words,
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key is definitely absent from ``keys_df`` and rows whose key may be present.

    ``keys_df`` must be materialized and contain only the key columns. Each key sets one bit in a broadcast Bloom
    filter of at most ``max_words`` 64-bit words. False positives go to the second DataFrame, so a saturated
    filter is less selective but still correct.
    """
    word_col, bits_col = make_unique_names(["word", "bits"], df.columns)
    key_hash = F.xxhash64(*map(quote, keys_df.columns))
    num_words = min(keys_df.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(num_words))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter_df = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined_df = df.join(
        F.broadcast(bloom_filter_df), word_index == F.col(word_col), "left"
    )
    is_absent = F.coalesce(bits_col, F.lit(0)).bitwiseAND(bit_mask) == 0
    return joined_df.filter(is_absent).drop(word_col, bits_col), joined_df.filter(
        ~is_absent
    ).drop(word_col, bits_col)
