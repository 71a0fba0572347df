"""Tests for quality scoring and filtering. All documents are synthetic, and some are intentionally low quality."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import pytest

from smeltery.llm.kneser_ney import MIN_COUNT, score_texts, train_model
from smeltery.llm.quality import QUALITY_METRICS, evaluate_quality
from smeltery.llm.queries import quality_verdicts, read_table
from tests.comparing import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

_NGRAM_ORDER = 3


def _extract_ngrams(text):
    padded = b"\xfe" * (_NGRAM_ORDER - 1) + (text or "").encode() + b"\xff"
    return [
        padded[start : start + _NGRAM_ORDER]
        for start in range(len(padded) - _NGRAM_ORDER + 1)
    ]


def _build_reference_model(texts):
    """Return a function computing the textbook interpolated modified Kneser-Ney probability of an n-gram's last byte."""
    counts_by_level = [
        Counter(ngram for text in texts for ngram in _extract_ngrams(text))
    ]
    raw_counts = Counter(
        ngram[start:]
        for ngram in counts_by_level[0].elements()
        for start in range(_NGRAM_ORDER)
    )
    for _ in range(_NGRAM_ORDER - 1):
        counts_by_level.append(Counter(ngram[1:] for ngram in counts_by_level[-1]))
    counts_by_context = defaultdict(Counter)
    discounts = {}
    for n, counts in zip(range(_NGRAM_ORDER, 0, -1), counts_by_level):
        count_freqs = Counter(counts.values())
        for k in (1, 2, 3):
            can_estimate = count_freqs[k] and count_freqs[1] + count_freqs[2]
            estimate = (
                k
                - (k + 1)
                * count_freqs[1]
                / (count_freqs[1] + 2 * count_freqs[2])
                * count_freqs[k + 1]
                / count_freqs[k]
                if can_estimate
                else 0
            )
            discounts[n, k] = estimate if 0 < estimate < k else k / 2
        for ngram, count in counts.items():
            counts_by_context[ngram[:-1]][ngram] = count

    def get_discount(ngram, count):
        return (
            count
            if raw_counts[ngram] < MIN_COUNT
            else discounts[len(ngram), min(count, 3)]
        )

    def compute_probability(ngram):
        if not ngram:
            return 1 / 256
        if not (counts := counts_by_context[ngram[:-1]]):
            return compute_probability(ngram[1:])
        backoff_mass = sum(get_discount(*entry) for entry in counts.items())
        discounted_count = counts[ngram] - get_discount(ngram, counts[ngram])
        return (
            discounted_count + backoff_mass * compute_probability(ngram[1:])
        ) / counts.total()

    return compute_probability


def _compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    starts_by_ngram = defaultdict(list)
    for start in range(len(words) - 4):
        starts_by_ngram[tuple(words[start : start + 5])].append(start)
    repeated_positions = {
        start + offset
        for starts in starts_by_ngram.values()
        if len(starts) > 1
        for start in starts
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_scores_match_reference_with_broadcast_or_joined_model(frame):
    train_rows = [(seed, generate_text(seed, 40), "en") for seed in range(12)] + [
        (20, "déjà vu", None),
        (21, None, "en"),
    ]
    held_out_rows = [
        (30, generate_text(30, 25), "en"),
        (30, "QX \U0001f4f1 the", "en"),
        (None, "déjà lu", None),
        (31, "abc", "xx"),
    ]
    reference_models = {
        lang: _build_reference_model([row[1] for row in train_rows if row[2] == lang])
        for lang in ("en", "xx", None)
    }
    assert sum(
        reference_models["en"](b"ka" + bytes([last_byte])) for last_byte in range(256)
    ) == pytest.approx(1)

    model = train_model(frame(DOCUMENT_SCHEMA, *train_rows), _NGRAM_ORDER)
    rows = train_rows + held_out_rows * 2
    for options in ({}, {"broadcast_entries": 0, "block_bytes": 500}):
        scored_rows = score_texts(
            frame(DOCUMENT_SCHEMA, *rows), model, **options
        ).collect()
        assert len(scored_rows) == len(rows)
        for row in scored_rows:
            expected = -sum(
                math.log2(reference_models[row.lang](ngram))
                for ngram in _extract_ngrams(row.text)
            )
            assert row.bits == pytest.approx(expected, rel=1e-5)


def test_rejects_low_quality_text_and_keeps_clean_text_regardless_of_duplication(frame):
    rng = random.Random(4)
    duplicated_text = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(150)
    )
    clean_texts = [generate_text(seed, rng.randint(12, 400)) for seed in range(150)]
    clean_texts += [duplicated_text] * 100 + [
        replace_words(duplicated_text, seed, 1) for seed in range(100)
    ]
    low_quality_texts = [
        " ".join("".join(rng.choices(string.ascii_letters, k=7)) for _ in range(100)),
        " | ".join(word for word in generate_text(200, 300).split() if len(word) > 3),
        " ".join(rng.choices("the of and to in a".split(), k=150)),
        f"{generate_text(201, 30)}\n" * 3,
        generate_text(202, 9),
    ]
    borderline_texts = [
        f"a b c d e {generate_text(203, length)} a b c d e" for length in (39, 40)
    ]
    borderline_texts += ["#*$%&|<> " * 3, "a\n\na \na\n\n"]
    rows = [
        (doc_id, text, "en")
        for doc_id, text in enumerate(
            clean_texts + low_quality_texts + borderline_texts
        )
    ] + EDGE_CASE_DOCUMENTS
    evaluated_df = evaluate_quality(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows))
    )
    assert_extra_columns_preserved(evaluated_df)

    results = evaluated_df.select(
        "text", "kept", "perplexity", "doc_id", *QUALITY_METRICS, "base_failed"
    ).collect()
    assert to_multiset([row[3:] for row in results]) == to_multiset(
        [(row[0], *_compute_reference_metrics(row[1])) for row in rows]
    )
    kept_texts = {row.text for row in results if row.kept}
    assert kept_texts >= set(clean_texts) and not kept_texts & set(low_quality_texts)
    assert all(row.kept is False for row in results if row.base_failed)
    assert all(row.perplexity is None for row in results if not row.n_words)
    assert not any(
        _compute_reference_metrics(text)[-1] for text in low_quality_texts[:3]
    )


def test_empty_input_returns_no_rows(frame):
    assert evaluate_quality(frame(DOCUMENT_SCHEMA)).collect() == []


def test_quality_predictions_agree_with_held_out_labels(spark, medium_tables):
    labeled_df = quality_verdicts(spark, medium_tables).join(
        read_table(spark, medium_tables, "labels"), "doc_id"
    )
    counts = to_multiset(labeled_df.filter("NOT base_failed").select("quality", "kept"))
    assert counts[1, True] >= 0.99 * (counts[1, True] + counts[1, False])
    assert counts[0, False] >= 0.8 * (counts[0, True] + counts[0, False]) > 0
