"""Per-language modified Kneser-Ney models, trained with Spark and stored as sorted hash arrays.

Smoothing follows Chen and Goodman, "An empirical study of smoothing techniques for language
modeling" (1998). The symbols are UTF-8 bytes, so there are no out-of-vocabulary words,
and each context has at most 256 continuations, which limits task skew.

An n-gram is packed into an integer with its first symbol in the lowest byte. A bit mask gives its
context, and a right shift gives the lower-order n-gram to back off to.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.rows import (
    join_document_results,
    document_key,
    limit_arrow_batch_size,
    map_batches,
    utf8,
)
from smeltery.workspace import as_struct, materialize

ORDER = 5
MIN_COUNT = 2
SHARD_ENTRIES = 1 << 16
MAX_BROADCAST_ENTRIES = 1 << 23
BLOCK_BYTES = 64 << 20

_SLICE_BYTES = 4 << 20
_PASSAGE_BYTES = 64
_SCORES_SCHEMA = "bits double, bits_error double"
# Start padding and end-of-text marker. Neither byte occurs in valid UTF-8.
_BEGIN, _END = 0xFE, 0xFF
_ALPHABET_SIZE = 256
# The top byte of an entry holds the n-gram's length, plus this flag if the entry is a context's backoff weight.
_BACKOFF_TAG_OFFSET = 8
# XXH64 primes and the seed used by Spark.
_PRIME_1 = 0x9E3779B185EBCA87
_PRIME_2 = 0xC2B2AE3D27D4EB4F
_PRIME_3 = 0x165667B19E3779F9
_PRIME_4 = 0x85EBCA77C2B2AE63
_PRIME_5 = 0x27D4EB2F165667C5
_SEED = 42

SortedArrays = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored as ``shards``, each holding a sorted range of ``hashes`` and their log2 ``weights``."""

    shards: DataFrame
    order: int


def train_model(
    docs_df: DataFrame, order: int = ORDER, min_count: int = MIN_COUNT
) -> NgramModel:
    """Train one model per ``lang`` on all n-grams in ``text``. A null ``lang`` is treated as its own language.

    N-grams seen fewer than ``min_count`` times contribute to discounts and totals, but all their probability
    mass goes to lower orders. Otherwise gibberish would score well when the model scores its own training corpus.
    """
    if not 2 <= order <= 7:
        raise ValueError("The order must be between 2 and 7.")
    counts_df = materialize(
        _adjusted_counts(_count_ngrams(docs_df, order), order), "ngram-counts"
    )
    entries_df = _interpolate(
        materialize(_discount(counts_df, min_count), "ngram-shares"), order
    )
    shard_bits = max((counts_df.count() // SHARD_ENTRIES).bit_length(), 1)
    shards_df = (
        entries_df.groupBy(F.shiftright("hash", 64 - shard_bits).alias("shard"))
        .agg(F.sort_array(F.collect_list(F.struct("hash", "weight"))).alias("entries"))
        .selectExpr("shard", "entries.hash AS hashes", "entries.weight AS weights")
    )
    return NgramModel(materialize(shards_df, "ngram-model"), order)


def _language_and_text_columns() -> tuple[Column, Column]:
    return F.xxhash64(F.col("lang").cast("string")).alias("language"), utf8(
        "text"
    ).alias("text")


def _iter_ngrams_by_language(
    languages: pa.Array, texts: pa.Array, order: int
) -> Iterator[tuple]:
    """Yield each language in a batch with its row indices, concatenated n-grams and per-row start offsets."""
    rows_by_language, texts = defaultdict(list), texts.to_pylist()
    for row, language in enumerate(languages.to_pylist()):
        rows_by_language[language].append(row)
    begin, end = bytes([_BEGIN]), bytes([_END])
    for language, rows in rows_by_language.items():
        padded = [begin * (order - 1) + texts[row] + end for row in rows]
        offsets = np.cumsum([0, *map(len, padded)])
        windows = np.ndarray(
            offsets[-1], "<i8", b"".join([*padded, begin * 8]), strides=(1,)
        )
        yield language, rows, windows & (1 << 8 * order) - 1, offsets[:-1]


def _is_valid_ngram(ngrams: np.ndarray, order: int) -> np.ndarray:
    """Return a mask that excludes windows crossing from one text into the padding of the next."""
    return ngrams >> 8 * (order - 1) != _BEGIN


def _count_ngrams(docs_df: DataFrame, order: int) -> DataFrame:
    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, _, ngrams, _ in _iter_ngrams_by_language(
                *batch.columns, order
            ):
                ngrams, counts = np.unique(ngrams, return_counts=True)
                counts_batch = pa.record_batch(
                    {
                        "language": np.full(len(ngrams), language),
                        "gram": ngrams,
                        "count": counts,
                    }
                )
                yield counts_batch.filter(_is_valid_ngram(ngrams, order))

    partial_counts_df = (
        limit_arrow_batch_size(docs_df)
        .select(*_language_and_text_columns())
        .mapInArrow(count_per_batch, "language long, gram long, count long")
    )
    return materialize(
        partial_counts_df.groupBy("language", "gram").agg(
            F.sum("count").alias("count")
        ),
        "ngrams",
    )


def _adjusted_counts(raw_counts_df: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding symbols) for the rest."""
    continuations_df = (
        raw_counts_df.withColumn("n", F.expr(f"explode(sequence(2, {order}))"))
        .groupBy(
            "language", "n", F.expr(f"shiftright(gram, 8 * ({order} - n)) AS gram")
        )
        .agg(F.sum("count").alias("occurrences"))
        .groupBy(
            "language", F.expr("n - 1 AS n"), F.expr("shiftright(gram, 8) AS gram")
        )
        .agg(F.count("*").alias("count"), F.sum("occurrences").alias("occurrences"))
    )
    return continuations_df.unionByName(
        raw_counts_df.selectExpr("*", f"{order} AS n", "count AS occurrences")
    )


def _discount(counts_df: DataFrame, min_count: int) -> DataFrame:
    """Compute each n-gram's discounted conditional probability (``share``) and its context's ``backoff`` weight."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in (1, 2, 3, 4)}
    ratio = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * ratio * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        # Fall back to k / 2 when the corpus is too small for a valid estimate.
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    discounts_df = counts_df.groupBy("language", "n").agg(
        F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )
    discounted_df = counts_df.join(
        materialize(discounts_df, "ngram-discounts"), ["language", "n"]
    ).selectExpr(
        "* EXCEPT (discounts)",
        "gram & (shiftleft(1L, 8 * (n - 1)) - 1) AS context",
        f"if(occurrences < {min_count}, count, discounts[int(least(count, 3)) - 1]) AS discount",
    )
    context_window = Window.partitionBy("language", "n", "context")
    context_total = F.sum("count").over(context_window)
    return discounted_df.select(
        *("language", "n", "gram", "context"),
        ((F.col("count") - F.col("discount")) / context_total).alias("share"),
        (F.sum("discount").over(context_window) / context_total).alias("backoff"),
        (F.col("gram") == F.min("gram").over(context_window)).alias("leads_context"),
    )


def _interpolate(discounted_df: DataFrame, order: int) -> DataFrame:
    """Build the model entries: n-gram probabilities interpolated with lower orders, and context backoff weights."""
    # N-grams with zero discounted probability need no entry, since backing off gives the same result.
    ngrams_df = discounted_df.filter("share > 0")
    order_dfs = [
        ngrams_df.filter("n = 1").selectExpr(
            "language", "n", "gram", f"share + backoff / {_ALPHABET_SIZE} AS value"
        )
    ]
    for n in range(2, order + 1):
        lower_order_df = order_dfs[-1].selectExpr(
            "language", "gram AS suffix", "value AS shorter"
        )
        current_order_df = ngrams_df.filter(F.col("n") == n).withColumn(
            "suffix", F.shiftright("gram", 8)
        )
        joined_df = current_order_df.join(lower_order_df, ["language", "suffix"])
        order_dfs.append(
            joined_df.selectExpr(
                "language", "n", "gram", "share + backoff * shorter AS value"
            )
        )
    contexts_df = discounted_df.filter("leads_context AND backoff < 1")
    backoffs_df = contexts_df.selectExpr(
        "language", f"n - 1 + {_BACKOFF_TAG_OFFSET}", "context", "backoff"
    )
    return reduce(DataFrame.union, [*order_dfs, backoffs_df]).selectExpr(
        "xxhash64(language, gram | shiftleft(bigint(n), 56)) AS hash",
        "float(log2(value)) AS weight",
    )


def _xxhash64(values: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Compute a vectorized equivalent of Spark's ``xxhash64`` for bigint values."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> 64 - shift

    state = (seed + _PRIME_5 + 8) ^ rotate_left(
        values.view(np.uint64) * _PRIME_2, 31
    ) * _PRIME_1
    state = rotate_left(state, 27) * _PRIME_1 + _PRIME_4
    state = (state ^ state >> 33) * _PRIME_2
    state = (state ^ state >> 29) * _PRIME_3
    return state ^ state >> 32


def _entry_hashes(language: int, tag: int, ngrams: np.ndarray) -> np.ndarray:
    seed = _xxhash64(np.array([language], np.int64), np.array([_SEED], np.uint64))
    return _xxhash64(ngrams | tag << 56, seed).view(np.int64)


def _context_hashes(language: int, n: int, ngrams: np.ndarray) -> np.ndarray:
    return _entry_hashes(
        language, n - 1 + _BACKOFF_TAG_OFFSET, ngrams & (1 << 8 * (n - 1)) - 1
    )


def _lookup_weights(
    arrays: SortedArrays, query_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the hashes found in the model, and their weights (0 if missing)."""
    hashes, weights = arrays
    if not hashes.size:
        return np.zeros(len(query_hashes), bool), np.zeros(len(query_hashes))
    # Search in ascending order for CPU cache locality.
    sort_order = np.argsort(query_hashes)
    indices = np.empty(len(query_hashes), np.intp)
    indices[sort_order] = np.searchsorted(hashes[:-1], query_hashes[sort_order])
    found = hashes[indices] == query_hashes
    return found, np.where(found, weights[indices], 0.0)


def _log_probabilities(
    arrays: SortedArrays, language: int, ngrams: np.ndarray, order: int
) -> np.ndarray:
    log_probs = np.zeros(len(ngrams))
    pending = np.flatnonzero(_is_valid_ngram(ngrams, order))
    for n in range(order, 0, -1):
        suffixes = ngrams[pending] >> 8 * (order - n)
        found, weights = _lookup_weights(arrays, _entry_hashes(language, n, suffixes))
        log_probs[pending] += weights
        pending = pending[~found]
        log_probs[pending] += _lookup_weights(
            arrays, _context_hashes(language, n, suffixes[~found])
        )[1]
    log_probs[pending] -= math.log2(_ALPHABET_SIZE)
    return log_probs


def _scores(
    arrays: SortedArrays, languages: pa.Array, texts: pa.Array, order: int
) -> pa.Array:
    bits, errors = np.zeros((2, len(texts)))
    for language, rows, ngrams, starts in _iter_ngrams_by_language(
        languages, texts, order
    ):
        codes, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        log_losses = -_log_probabilities(arrays, language, unique_ngrams, order)
        bits[rows], errors[rows] = _sums_and_errors(log_losses[codes], starts)
    return pa.StructArray.from_arrays([bits, errors], ["bits", "bits_error"])


def _sums_and_errors(
    log_losses: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's total log loss and its standard error, estimated from the variance across passages."""
    sums = np.add.reduceat(log_losses, starts)
    ends = np.append(starts[1:], len(log_losses))
    passage_starts = np.concatenate(
        [np.arange(start, end, _PASSAGE_BYTES) for start, end in zip(starts, ends)]
    )
    text_indices = np.searchsorted(starts, passage_starts, "right") - 1
    expected = (
        np.diff(passage_starts, append=len(log_losses))
        * (sums / (ends - starts))[text_indices]
    )
    return sums, np.sqrt(
        np.bincount(
            text_indices, (np.add.reduceat(log_losses, passage_starts) - expected) ** 2
        )
    )


def score_texts(
    docs_df: DataFrame,
    model: NgramModel,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Append ``bits``, the negative log2 probability of each full ``text``, and its standard error ``bits_error``.

    Null text is treated as empty, and unknown languages score eight bits per byte. Models with at most
    ``broadcast_entries`` entries (12 bytes each) are broadcast. Larger models stay distributed, and each block
    of about ``block_bytes`` of text is joined to the entries it needs. Both strategies give the same scores.
    """
    order = model.order
    if (
        model.shards.selectExpr("coalesce(sum(size(hashes)), 0)").first()[0]
        > broadcast_entries
    ):
        return join_document_results(
            docs_df, _score_in_blocks(docs_df, model, block_bytes), "lang"
        )

    broadcast_model = docs_df.sparkSession.sparkContext.broadcast(
        _concat_shards(model.shards.toArrow())
    )

    def score_batch(languages: pa.Array, texts: pa.Array) -> pa.Array:
        return _scores(broadcast_model.value, languages, texts, order)

    return map_batches(
        docs_df, score_batch, _SCORES_SCHEMA, *_language_and_text_columns()
    )


def _concat_shards(shards: pa.Table) -> SortedArrays:
    sort_order = np.argsort(shards["shard"].to_numpy())
    return tuple(
        np.concatenate(
            [shards[name][row].values.to_numpy() for row in sort_order] or [[]]
        )
        for name in ("hashes", "weights")
    )


def _score_in_blocks(
    docs_df: DataFrame, model: NgramModel, block_bytes: int
) -> DataFrame:
    order = model.order

    def iter_slices(block: pa.Table) -> Iterator[tuple[pa.Array, pa.Array]]:
        for batch in block.to_batches(len(block) * _SLICE_BYTES // block.nbytes + 1):
            yield batch["language"], batch["text"]

    def get_required_hashes(block: pa.Table) -> pa.Table:
        hashes = np.empty(0, np.int64)
        for columns in iter_slices(block):
            hash_arrays = [hashes]
            for language, _, ngrams, _ in _iter_ngrams_by_language(*columns, order):
                for n in range(order, 0, -1):
                    ngrams = pd.unique(ngrams)
                    hash_arrays += [
                        _entry_hashes(language, n, ngrams),
                        _context_hashes(language, n, ngrams),
                    ]
                    ngrams = ngrams >> 8
            hashes = pd.unique(np.concatenate(hash_arrays))
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(hashes)), "hash": hashes}
        )

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("hash")
        arrays = entries["hash"].to_numpy(), entries["weight"].to_numpy()
        scores = pa.concat_arrays(
            [_scores(arrays, *columns, order) for columns in iter_slices(block)]
        )
        return pa.Table.from_struct_array(scores).append_column("key", block["key"])

    total_bytes = docs_df.select(F.sum(F.length(utf8("text")) + order)).first()[0] or 0
    texts_df = docs_df.select(
        document_key("lang"), *_language_and_text_columns()
    ).dropDuplicates(["key"])
    texts_df = materialize(
        texts_df.withColumn(
            "block", F.pmod(F.xxhash64("key"), F.lit(total_bytes // block_bytes + 1))
        ),
        "blocks",
    )
    required_hashes_df = materialize(
        texts_df.groupBy("block").applyInArrow(
            get_required_hashes, "block long, hash long"
        ),
        "needed-ngrams",
    )
    entries_df = model.shards.selectExpr("inline(arrays_zip(hashes, weights))").toDF(
        "hash", "weight"
    )
    schema = as_struct(_SCORES_SCHEMA).add(texts_df.schema["key"])
    return (
        texts_df.groupBy("block")
        .cogroup(required_hashes_df.join(entries_df, "hash").groupBy("block"))
        .applyInArrow(score_block, schema)
    )
