"""Tests for line and passage deduplication. All documents are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations, count

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm import line_dedup
from smeltery.llm.line_dedup import (
    BEYOND_CHANCE,
    RunThresholds,
    remove_repeated_runs,
    winnow,
)
from smeltery.llm.queries import read_table, deduplicated_texts
from smeltery.workspace import materialize
from tests.comparing import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

_HASHES = st.lists(st.integers(0, 9), max_size=8)


def _split_lines(text):
    return tuple(filter(None, map(str.strip, text.split("\n"))))


def _dedup_passages_brute_force(texts, window_size):
    """Yield each text's lines with previously seen word windows removed, checking every sliding window."""
    seen = set()
    for text in texts:
        words, removed, word_indices = text.split(), set(), count()
        for start in range(len(words) - window_size + 1) if window_size else ():
            if (passage := tuple(words[start : start + window_size])) in seen:
                removed.update(range(start, start + window_size))
            seen.add(passage)
        tokenized_lines = (re.findall(r"\S+\s*", line) for line in _split_lines(text))
        yield [
            "".join(word for word in line if next(word_indices) not in removed).strip()
            for line in tokenized_lines
        ]


def _dedup_lines_brute_force(texts, thresholds):
    """Yield each text's lines without previously seen runs that meet the thresholds, checking every run length."""
    seen = set()
    doc_counts = Counter(line for text in texts for line in set(_split_lines(text)))
    for lines, passage_deduped_lines in zip(
        map(_split_lines, texts),
        _dedup_passages_brute_force(texts, thresholds.passage_words),
    ):
        removed, word_counts = set(), [len(line.split()) for line in lines]
        for start, end in combinations(range(len(lines) + 1), 2):
            is_long = (
                end - start >= thresholds.lines
                or sum(word_counts[start:end]) >= thresholds.words
            )
            is_common = (
                thresholds.documents
                and end - start == 1
                and doc_counts[lines[start]] >= thresholds.documents
            )
            if is_long or is_common or end - start == len(lines):
                if lines[start:end] in seen:
                    removed.update(range(start, end))
                seen.add(lines[start:end])
        yield tuple(
            line
            for i, line in enumerate(passage_deduped_lines)
            if line and i not in removed
        )


@given(_HASHES, st.lists(st.integers(0, 9), min_size=4, max_size=4), _HASHES)
def test_run_fingerprint_is_independent_of_context(prefix, run, suffix):
    (fingerprint_index,) = winnow(run, [1] * 4, RunThresholds(lines=4))
    hashes = prefix + run + suffix
    assert len(prefix) + fingerprint_index in winnow(
        hashes, [1] * len(hashes), RunThresholds(lines=4)
    )


@pytest.mark.parametrize("length", [RunThresholds(3, 50), RunThresholds(5, 12)])
def test_run_dedup_matches_brute_force(shuffling_spark, length):
    rng = random.Random(6)
    line_pool = [
        "",
        " ",
        *(
            generate_text(seed, n_words)
            for seed, n_words in enumerate([1, 1, 2, 2, 3, 4, 6, 8, 9, 30, 45, 60])
        ),
    ]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(0, 25))) for _ in range(80)]
    docs_df = shuffling_spark.createDataFrame(
        list(enumerate(texts))[::-1], "doc_id long, text string"
    )
    results = sorted(remove_repeated_runs(docs_df, length).collect())
    assert [_split_lines(row.text) for row in results] == list(
        _dedup_lines_brute_force(texts, length)
    )
    assert [row.n_lines for row in results] == [
        len(_split_lines(text)) for text in texts
    ]
    assert all(
        row.n_lines - row.n_removed_lines == len(_split_lines(row.text))
        for row in results
    )


def test_records_source_of_removed_runs_and_preserves_edge_case_rows(frame):
    passage = generate_text(1, 55)
    cases = [
        (1, f"a\nb\nc\nd\n{passage}", f"a\nb\nc\nd\n{passage}", []),
        (2, "x\n\n a\r\n\nb\nc\nd\n\ny", "x\n\n\ny", [(2, 6, 1)]),
        (3, f"a\nb\nother\n{passage}\nend", "a\nb\nother\nend", [(3, 3, 1)]),
        (4, "again\n" * 20_000, "again\n", [(1, 19_999, 4)]),
        (None, "b\nc\nd", "", [(0, 2, 1)]),
    ]
    rows = [
        (doc_id, text, None) for doc_id, text, *_ in cases * 2
    ] + EDGE_CASE_DOCUMENTS
    deduped_df = remove_repeated_runs(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows))
    )
    assert_extra_columns_preserved(deduped_df)
    assert to_multiset(
        [
            (row.doc_id, row.text, *map(tuple, row.removed_runs))
            for row in deduped_df.collect()
        ]
    ) == to_multiset(
        [(doc_id, text, *runs) for doc_id, _, text, runs in cases * 2]
        + [row[:2] for row in EDGE_CASE_DOCUMENTS]
    )


def _collect_deduplicated_texts(frame, texts):
    deduped_df = remove_repeated_runs(
        frame("doc_id long, text string", *enumerate(texts))
    )
    return [row.text for row in sorted(deduped_df.collect())]


def test_keeps_repeated_footer_only_in_first_document(frame):
    footers = [f"\n{generate_text(100, 9)}", "\nShare this", ""]
    bodies = [generate_text(seed, 30) for seed in range(60)]
    texts = [body + footers[i % 3] for i, body in enumerate(bodies)]
    assert _collect_deduplicated_texts(frame, texts) == texts[:3] + bodies[3:]


def test_removes_short_repeats_and_exact_duplicates_but_keeps_coincidental_matches(
    frame,
):
    first_texts = [f"Yes.\n{generate_text(1, 20)}\nka ri\nto men", "Hello"]
    later_texts = [f"x\n{generate_text(1, 20)}", "y\nka ri\nto men", "Hello", "z\nYes."]
    assert _collect_deduplicated_texts(frame, first_texts + later_texts) == [
        *first_texts,
        "x",
        "y",
        "",
        "z\nYes.",
    ]


def test_removes_fifty_word_repeats_regardless_of_line_breaks(frame):
    words = generate_text(1, 59).split()
    head = " ".join(words[:17])
    middle = " ".join(words[17:42])
    tail = " ".join(words[42:])
    at_threshold = " ".join(words[4:54])
    below_threshold = " ".join(words[:49])
    original = f"a {head}\n{middle}\n{tail} b"
    texts = [
        original,
        f" c {head}\n{middle}\n{tail} d\r",
        f"e {at_threshold} f",
        f"g {below_threshold} h",
    ]
    assert _collect_deduplicated_texts(frame, texts) == [
        original,
        " c\nd\r",
        "e f",
        texts[3],
    ]


@pytest.mark.parametrize("window", [7, 50])
def test_passage_dedup_matches_brute_force(shuffling_spark, window):
    rng = random.Random(7)
    source_words = (
        f"{generate_text(7, 900)} {'on and ' * 60}{generate_text(8, 900)}".split()
    )

    def sample_excerpts():
        starts = rng.sample(range(len(source_words)), 3)
        words = (
            word
            for start in starts
            for word in source_words[start : start + rng.randint(30, 120)]
        )
        return "".join(
            word + rng.choices([" ", "  ", "\n", "\n\n"], [30, 1, 1, 1])[0]
            for word in words
        )

    texts = [sample_excerpts() for _ in range(40)]
    thresholds = RunThresholds(passage_words=window)
    rows = [*enumerate(texts[:-1]), (None, texts[-1])]
    deduped_df = remove_repeated_runs(
        shuffling_spark.createDataFrame(rows, "doc_id long, text string"), thresholds
    )
    results = sorted(
        deduped_df.collect(), key=lambda row: (row.doc_id is None, row.doc_id)
    )
    assert [_split_lines(row.text) for row in results] == list(
        _dedup_lines_brute_force(texts, thresholds)
    )
    assert all(
        row.n_lines - row.n_removed_lines == len(_split_lines(row.text))
        for row in results
    )


def test_compares_near_duplicates_without_materializing_a_row_per_window(
    frame, monkeypatch
):
    materialized = {}

    def spy_materialize(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(line_dedup, "materialize", spy_materialize)
    words = generate_text(3, 200).split()
    texts = [
        " ".join([*words[:i], f"edit{i}", *words[i + 1 :]]) for i in range(60, 140, 4)
    ]
    assert list(map(_split_lines, _collect_deduplicated_texts(frame, texts))) == list(
        _dedup_lines_brute_force(texts, BEYOND_CHANCE)
    )
    assert materialized["word-windows"].count() <= materialized["first-spans"].count()


def test_keeps_only_first_occurrence_of_passage_across_many_contexts(frame):
    passage = generate_text(4, 60)
    doc_ids = range(600)
    rows = [(doc_id, f"before{doc_id} {passage} after{doc_id}") for doc_id in doc_ids]
    rows += [(600 + i, f"a{i} {generate_text(5, 60)} z{i}") for i in range(2)]
    deduped_df = remove_repeated_runs(frame("doc_id long, text string", *rows, *rows))
    expected = [
        (doc_id, f"before{doc_id} after{doc_id}", (1, 60, 0)) for doc_id in doc_ids[1:]
    ]
    expected += [rows[0], rows[600], (601, "a1 z1", (1, 60, 600))]
    assert to_multiset(
        [
            (row.doc_id, row.text, *map(tuple, row.removed_passages))
            for row in deduped_df.collect()
        ]
    ) == to_multiset(expected * 2)


def test_empty_input_returns_no_rows(frame):
    assert remove_repeated_runs(frame(DOCUMENT_SCHEMA)).collect() == []


def test_sample_documents_match_brute_force(spark, small_tables):
    texts = [
        doc.text
        for doc in sorted(read_table(spark, small_tables, "documents").collect())
    ]
    results = sorted(deduplicated_texts(spark, small_tables).collect())
    assert [_split_lines(row.text) for row in results] == list(
        _dedup_lines_brute_force(texts, BEYOND_CHANCE)
    )
    assert any(row.n_removed_lines for row in results)
