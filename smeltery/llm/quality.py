"""Quality filtering of documents that are too short, too repetitive, or outside their language's perplexity band."""

from __future__ import annotations

import heapq
import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.kneser_ney import NgramModel, score_texts, train_model
from smeltery.llm.rows import join_document_results, document_key, map_rows, utf8
from smeltery.workspace import materialize

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
REPEAT_WINDOW = 5

_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_MAX_FINGERPRINTS = 32
_TEXT_STATS_SCHEMA = (
    ", ".join(f"{name} long" for name in (*QUALITY_METRICS, "n_terms"))
    + ", fingerprints array<long>"
)
# Whitespace and UTF-8 continuation bytes. Any other byte starts a word character.
_NOT_WORD_CHARACTERS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
# Converts median absolute deviation (MAD) to standard deviation, assuming a normal distribution.
_MAD_SCALE = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    The perplexity band extends ``deviations`` robust standard deviations to either side of the language's median
    bits per word, and at least ``min_width`` times that median. A mean over fewer than ``steady_words`` words
    is noisier, so the band is scaled by ``sqrt(steady_words / n_words)`` for such documents. It also extends at
    least ``deviations`` times the document's standard error, so that a single foreign-language quotation or key
    does not cause a rejection.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    deviations: float = 4.0
    min_width: float = 0.1
    steady_words: int = 200


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Append quality metrics for each ``text``, its per-word ``perplexity`` within its ``lang``, and a ``kept`` flag.

    Words are split on ASCII whitespace. The metrics count words (``n_words``), their code points (``word_chars``),
    characters in ``#*$%&|<>`` (``n_symbols``), non-blank lines that duplicate an earlier line (``n_dup_lines``),
    and words inside any repeated five-word window (``n_repeat_words``). ``base_failed`` flags documents with
    too few words or too many repeated words. Any other document is kept if its perplexity is between
    ``min_perplexity`` and ``max_perplexity``, inclusive. Standalone punctuation adds bits but does not count as a
    word for perplexity, so menus score above the band along with gibberish; highly predictable text scores below it.

    If no ``model`` is given, one is trained on all of ``docs`` and memorizes heavily duplicated passages. To avoid
    penalizing them, the lower bound applies only to the unique fraction of a document, and near duplicates
    count once towards a band. A null language has its own band. A null or empty text has all-zero metrics and null
    perplexity, and is not kept. Texts are scored without truncation. Every row gets a result, including duplicates
    and rows with a null id. Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    scored = score_texts(
        docs.select("doc_id", "text", "lang"), model or train_model(docs)
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = map_rows(
        scored, _compute_text_stats, _TEXT_STATS_SCHEMA, utf8("text")
    ).select(
        document_key("lang"),
        F.xxhash64("lang").alias("language"),
        *QUALITY_METRICS,
        "fingerprints",
        ((F.col("n_words") < rules.min_words) | is_repetitive).alias("base_failed"),
        F.try_divide("bits", "n_terms").alias("rate"),
        F.try_divide("bits_error", "n_terms").alias("rate_error"),
        F.sqrt(
            F.greatest(F.try_divide(F.lit(rules.steady_words), "n_words"), F.lit(1.0))
        ).alias("noise"),
    )
    first_values = (F.first(name).alias(name) for name in metrics.columns[1:])
    metrics = materialize(
        metrics.groupBy("key").agg(F.count("*").alias("rows"), *first_values),
        "quality-scores",
    )

    half_width = F.greatest(
        rules.deviations * _MAD_SCALE * F.col("spread"),
        rules.min_width * F.col("centre"),
    )
    half_width = F.greatest(
        half_width * F.col("noise"), rules.deviations * F.col("rate_error")
    )
    lower_bound = F.col("centre") - half_width
    upper_bound = F.col("centre") + half_width
    with_bands = metrics.join(
        _compute_perplexity_bands(metrics.filter("NOT base_failed")), "language", "left"
    )
    duplicate_fractions = _estimate_duplicate_fractions(
        with_bands.filter(F.col("rate") < lower_bound)
    )
    lower_bound *= 1 - F.coalesce("copied", F.lit(0.0))
    results = with_bands.join(duplicate_fractions, "key", "left").select(
        "key",
        *QUALITY_METRICS,
        "base_failed",
        (~F.col("base_failed") & F.col("rate").between(lower_bound, upper_bound))
        .eqNullSafe(True)
        .alias("kept"),
        F.pow(2.0, "rate").alias("perplexity"),
        F.pow(2.0, lower_bound).alias("min_perplexity"),
        F.pow(2.0, upper_bound).alias("max_perplexity"),
    )
    return join_document_results(docs, results, "lang")


def _compute_perplexity_bands(scores: DataFrame) -> DataFrame:
    """Compute each language's median bits per word (``centre``) and median absolute deviation (``spread``)."""

    def rounded_median(bits: Column) -> Column:
        # Spark keeps one count per distinct value, so rounding bounds aggregation state even for the largest language.
        return F.median(F.round(bits, 2))

    near_duplicates = scores.groupBy(
        "language", F.get("fingerprints", 0).alias("family")
    )
    scores = near_duplicates.agg(
        F.max("rate").alias("rate"), F.max("noise").alias("noise")
    )
    medians = materialize(
        scores.groupBy("language").agg(rounded_median(F.col("rate")).alias("centre")),
        "centres",
    )
    mad = rounded_median(F.abs(F.col("rate") - F.col("centre")) / F.col("noise")).alias(
        "spread"
    )
    return materialize(
        scores.join(medians, "language").groupBy("language", "centre").agg(mad), "bands"
    )


def _estimate_duplicate_fractions(docs: DataFrame) -> DataFrame:
    """Estimate the fraction of each document duplicated in other input rows (``copied``) from its fingerprints.

    Fingerprints are only a sample of a document's windows, so the estimate is increased by two standard errors.
    """
    fingerprints = docs.selectExpr(
        "key", "rows", "size(fingerprints) AS size", "explode(fingerprints) AS window"
    )
    shared_windows = (
        fingerprints.groupBy("window")
        .agg(F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .drop("rows")
    )
    duplicates = fingerprints.join(
        materialize(shared_windows, "shared-windows"), "window"
    )
    return duplicates.groupBy("key").agg(
        F.expr("least((count(*) + 2 * sqrt(count(*))) / max(size), 1.0D) AS copied")
    )


def _compute_text_stats(text: bytes) -> tuple:
    """Return a text's ``QUALITY_METRICS``, its count of non-punctuation words, and its smallest window hashes."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    shifted_words = [words[offset:] for offset in range(REPEAT_WINDOW)]
    # Spark sets the same PYTHONHASHSEED on all workers, so the built-in hash is consistent across them.
    hashes = set(map(hash, zip(*shifted_words)))
    return (
        len(words),
        len(text.translate(None, _NOT_WORD_CHARACTERS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        (
            _count_repeated_words(shifted_words)
            if len(hashes) < len(shifted_words[-1])
            else 0
        ),
        len(text.translate(None, _PUNCTUATION).split()),
        heapq.nsmallest(_MAX_FINGERPRINTS, hashes),
    )


def _count_repeated_words(shifted_words: list[list[bytes]]) -> int:
    window_counts = Counter(zip(*shifted_words))
    is_repeated = np.fromiter(map(window_counts.get, zip(*shifted_words)), np.int64) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(REPEAT_WINDOW))))
