"""Tests for benchmark decontamination. All benchmark items and documents here are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from smeltery import workspace
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.queries import benchmark_overlap, read_table
from tests.comparing import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

_ITEM_SCHEMA = "item_id long, text string"


def _tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def _find_contamination_brute_force(texts, items, window=10):
    """Yield the word count, matched word count and matching benchmark item IDs for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(words := _tokenize(text)) - window, 0) + 1):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    ngram_lengths = set(map(len, item_ids_by_ngram)) - {0}
    for words in map(_tokenize, texts):
        hit_positions, item_ids = set(), set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if matched_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        yield len(words), len(hit_positions), tuple(sorted(map(str, item_ids - {None})))


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 120])
def test_overlapping_and_nested_ngrams_match_brute_force_in_single_and_multi_pass(
    frame, automaton_bytes
):
    rng = random.Random(5)

    def make_random_text(num_words):
        return "".join(
            rng.choice(["a", "A", "ab", "b", "é", "É"]) + rng.choice(" _-\n")
            for _ in range(num_words)
        )

    items = [(item_id, make_random_text(rng.randint(3, 9))) for item_id in range(15)]
    items += [
        (None, "é é É"),
        (3, None),
        (4, " ?! "),
        (7, items[10][1]),
        items[0],
        (20, "\U0001f4f1"),
    ]
    rows = [
        (doc_id, make_random_text(rng.randint(0, 60)), "en") for doc_id in range(150)
    ] + EDGE_CASE_DOCUMENTS
    docs_df = with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows))
    result_df = find_contamination(
        docs_df,
        with_conflicting_columns(frame(_ITEM_SCHEMA, *items)),
        window=4,
        automaton_bytes=automaton_bytes,
    )
    assert_extra_columns_preserved(result_df)
    actual = [
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_df.collect()
    ]
    expected = zip(
        rows, _find_contamination_brute_force([row[1] for row in rows], items, 4)
    )
    assert to_multiset(actual) == to_multiset(
        [(row[0], *stats, stats[1] > 0) for row, stats in expected]
    )


def test_hit_spans_locate_questions_and_answers_in_original_text(frame):
    items_df = frame(
        "item_id string, question string, answer string",
        ("q1", "Which café is best?", "The old one."),
    )
    text = f"\U0001f4f1 {generate_text(1, 50_000)} WHICH  café -- is\nbest; not the oldest one but (the old one)"
    (row,) = find_contamination(
        frame("text string", (text,)), items_df, ["question", "answer"]
    ).collect()
    assert [text[span.start : span.end] for span in row.hit_spans] == [
        "WHICH  café -- is\nbest",
        "the old one",
    ]
    assert row.item_ids == ["q1"]


def test_multi_pass_materializes_hits_without_copying_corpus(
    frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "_scratch_root", lambda spark: str(tmp_path))
    items = [(item_id, generate_text(item_id, 12)) for item_id in range(8)]
    contaminated_text = " | ".join(text for _, text in items)
    texts = [generate_text(100 + i, 5000) for i in range(40)] + [
        contaminated_text
    ] * 200
    result_df = find_contamination(
        frame("text string", *zip(texts)),
        frame(_ITEM_SCHEMA, *items),
        automaton_bytes=200,
    )
    assert to_multiset(result_df.selectExpr("n_hit", "size(item_ids)")) == {
        (0, 0): 40,
        (96, 8): 200,
    }
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < sum(map(len, texts)) / 50
    )


def test_empty_tables(frame):
    assert find_contamination(
        frame("text string", ("a b",)), frame(_ITEM_SCHEMA)
    ).collect() == [("a b", 2, 0, [], [], False)]
    assert (
        find_contamination(
            frame(DOCUMENT_SCHEMA), frame(_ITEM_SCHEMA, (1, "a"))
        ).collect()
        == []
    )


def test_benchmark_overlap_matches_brute_force_on_sample_documents(
    spark, medium_tables
):
    docs, items = (
        read_table(spark, medium_tables, name).collect()
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc.doc_id,
            num_words,
            num_hits,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_hits > 0,
        )
        for doc, (num_words, num_hits, item_ids) in zip(
            docs, _find_contamination_brute_force([doc.text for doc in docs], items)
        )
    ]
    assert any(row[-1] for row in expected)
    assert to_multiset(
        benchmark_overlap(spark, medium_tables).drop("spans")
    ) == to_multiset(expected)
