"""Detect benchmark contamination in documents with an Aho-Corasick automaton."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import repeat

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.sql_text import make_unique_names
from smeltery.llm.rows import map_rows, utf8
from smeltery.llm.words import tokenize_words, word_offsets
from smeltery.operators.joins import look_up
from smeltery.workspace import materialize

WINDOW_WORDS = 10
AUTOMATON_BYTES = 2 << 20

_SPANS_TYPE = "array<struct<start: long, end: long, first_word: long, last_word: long>>"
_UNKNOWN_WORD = "\x01\x01"


def find_contamination(
    docs_df: DataFrame,
    items_df: DataFrame,
    text_columns: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Append the spans where each ``text`` shares ``window`` consecutive words with a benchmark item.

    ``items_df`` has an ``item_id`` and the ``text_columns``, such as a question and an answer. Matching ignores
    ASCII case and punctuation. An item text shorter than ``window`` is matched whole, and one with no words
    never matches. The output columns are ``n_words``; ``n_hit``, the number of matched words; ``hit_spans``, the
    runs of matched words with their offsets in the original text; ``item_ids``, distinct and sorted as strings;
    and ``contaminated``. Items with a null id can match but are not listed. A null text has no words.
    Duplicate items count once, and duplicate documents are retained. An empty ``items_df`` yields no matches,
    an empty ``docs_df`` yields no rows, and input columns with the same names as output columns are replaced.

    The benchmark size is computed first. Up to ``automaton_bytes`` of items are compiled into one broadcast
    automaton, which uses about 200 times that memory per worker and scans each full text once, without a shuffle.
    Larger benchmarks take one pass per shard of that size, with the same result; only hits are materialized.
    """
    texts_df = items_df.select(
        F.col("item_id").cast("string"),
        F.explode(F.array(*map(utf8, text_columns))).alias("text"),
    )
    total_bytes = (
        texts_df.selectExpr("sum(length(text) + coalesce(length(item_id), 1))").first()[
            0
        ]
        or 1
    )
    n_shards = math.ceil(total_bytes / automaton_bytes)

    def scan_shard(shard_id: int, df: DataFrame, prev_hits: Column) -> DataFrame:
        shard_items = (
            texts_df.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard_id
            )
            .distinct()
            .collect()
        )
        return _scan_documents(df, _build_automaton(shard_items, window), prev_hits)

    null_hits = F.lit(None).cast(
        f"struct<hit_spans: {_SPANS_TYPE}, item_ids: array<string>>"
    )
    if n_shards == 1:
        return scan_shard(0, docs_df, null_hits)
    hits_df = _merge_scan_hits(
        scan_shard(shard_id, docs_df.select("text"), null_hits)
        for shard_id in range(1, n_shards)
    )
    digest_column, hits_column = make_unique_names(
        ["digest", "earlier_hits"], docs_df.columns
    )
    joined_df = look_up(
        docs_df.withColumn(digest_column, _text_digest()),
        hits_df.toDF(digest_column, hits_column),
        digest_column,
    )
    return scan_shard(0, joined_df, F.col(hits_column)).drop(digest_column, hits_column)


def _text_digest() -> Column:
    return F.unhex(F.sha2(utf8("text"), 256))


def _merge_scan_hits(scan_dfs: Iterable[DataFrame]) -> DataFrame:
    """Merge the hits from all scans by text digest. Each scan is deduplicated before the merge."""
    hit_columns = "hit_spans", "item_ids"
    # Each scan finishes before the next automaton is built, so a worker holds only one at a time.
    materialized_dfs = (
        materialize(
            scan_df.filter("contaminated")
            .select(_text_digest().alias("digest"), *hit_columns)
            .distinct(),
            "hits",
        )
        for scan_df in scan_dfs
    )
    merged_hits = F.struct(
        *(F.flatten(F.collect_list(name)).alias(name) for name in hit_columns)
    )
    return materialize(
        reduce(DataFrame.union, materialized_dfs)
        .groupBy("digest")
        .agg(merged_hits.alias("hits")),
        "merged-hits",
    )


def _build_automaton(items: Iterable[tuple[str | None, bytes]], window: int) -> tuple:
    """Return the word encodings, the automaton over all encoded windows, and each window's length and item ids.

    Each word is encoded as two characters from disjoint alphabets. This needs a third as many states as raw
    text, prevents matches from starting mid-word, and makes the word index half the character offset.
    """
    tokenized_items = [
        (item_id, tokenize_words(bytes(text))) for item_id, text in items
    ]
    vocabulary = dict.fromkeys(word for _, words in tokenized_items for word in words)
    base = math.isqrt(len(vocabulary)) + 1
    encodings = {
        word: chr(2 + code // base) + chr(2 + base + code % base)
        for code, word in enumerate(vocabulary)
    }

    item_ids_by_pattern = defaultdict(set)
    for item_id, words in tokenized_items:
        encoded = "".join(map(encodings.get, words))
        for start in range(max(len(words) - window, 0) + 1 if words else 0):
            item_ids_by_pattern[encoded[2 * start : 2 * (start + window)]].add(item_id)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for pattern_id, pattern in enumerate(item_ids_by_pattern):
        automaton.add_word(pattern, pattern_id)
    automaton.make_automaton()
    return (
        encodings,
        automaton,
        [
            (len(pattern) // 2, tuple(ids - {None}))
            for pattern, ids in item_ids_by_pattern.items()
        ],
    )


def _scan_documents(docs_df: DataFrame, matcher: tuple, prev_hits: Column) -> DataFrame:
    """Scan documents with one automaton, and merge its hits with the spans and item ids in ``prev_hits``."""
    broadcast_matcher = docs_df.sparkSession.sparkContext.broadcast(matcher)

    def scan_text(
        text: bytes, prev_spans: list[dict] | None, prev_item_ids: list[str] | None
    ) -> tuple:
        encodings, automaton, windows = broadcast_matcher.value
        words = tokenize_words(text)
        encoded = "".join(map(encodings.get, words, repeat(_UNKNOWN_WORD)))
        hits = list(automaton.iter(encoded)) if windows else []
        if not (hits or prev_spans):
            return len(words), 0, [], [], False

        is_hit = np.zeros(len(words), bool)
        for span in prev_spans or ():
            is_hit[span["first_word"] : span["last_word"] + 1] = True
        for end, pattern_id in hits:
            is_hit[end // 2 + 1 - windows[pattern_id][0] : end // 2 + 1] = True
        runs = (
            np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        starts, ends = word_offsets(text)
        spans = [
            (starts[start], ends[stop - 1], start, stop - 1) for start, stop in runs
        ]
        item_ids = set(prev_item_ids or ()).union(
            *(
                windows[pattern_id][1]
                for pattern_id in {pattern_id for _, pattern_id in hits}
            )
        )
        return len(words), int(is_hit.sum()), spans, sorted(item_ids), True

    schema = f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>, contaminated boolean"
    return map_rows(
        docs_df,
        scan_text,
        schema,
        utf8("text"),
        prev_hits["hit_spans"],
        prev_hits["item_ids"],
    )
