"""Tests for near-duplicate detection. All documents are synthetic."""

import re
from itertools import combinations

import numpy as np
import pytest

from smeltery.llm.hyperminhash import (
    DENSIFIED_FLAG,
    estimate_jaccard,
    expected_collisions,
    build_sketch,
)
from smeltery.llm.near_dedup import group_near_duplicates
from smeltery.llm.queries import near_duplicate_groups, read_table
from smeltery.workspace import create_local_df
from tests.comparing import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

_RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def _make_set_elements(trial, start, stop):
    return [f"{trial} {i}".encode() for i in range(start, stop)]


def _extract_shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def _dedup_brute_force(rows):
    shingle_sets = [_extract_shingles(row[1]) for row in rows]
    components = np.arange(len(rows))
    for a, b in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        ):
            components[components == components[b]] = components[a]
    for row, shingles, component in zip(rows, shingle_sets, components):
        min_doc_id = min(
            {rows[i][0] for i in np.flatnonzero(components == component)} - {None},
            default=None,
        )
        yield row[0], len(shingles), min_doc_id, row[0] == min_doc_id


@pytest.mark.parametrize("union", [8, 200, 4000])
def test_estimate_and_register_match_rate_approximate_jaccard_similarity(union):
    size = union * 7 // 8
    left = np.array(
        [build_sketch(_make_set_elements(trial, 0, size)) for trial in range(60)]
    )
    right = np.array(
        [
            build_sketch(_make_set_elements(trial, union - size, union))
            for trial in range(60)
        ]
    )
    assert estimate_jaccard(left, size, right, size)[0].mean() == pytest.approx(
        0.75, abs=0.015
    )
    assert np.mean(left % DENSIFIED_FLAG == right % DENSIFIED_FLAG) == pytest.approx(
        0.75, abs=0.015
    )


def test_expected_collisions_match_observed_for_disjoint_sets():
    sketches = np.array(
        [build_sketch(_make_set_elements(trial, 0, 1000)) for trial in range(200)]
    )
    collisions = [
        np.sum((left == right) & (left < DENSIFIED_FLAG))
        for left, right in combinations(sketches, 2)
    ]
    assert np.mean(collisions) == pytest.approx(
        expected_collisions(1000, 1000), rel=0.15
    )


def test_tiling_skewed_buckets_preserves_connected_components(shuffling_spark):
    original = generate_text(1, 100)
    passage = generate_text(2, 80)
    # Similarity to the original and to each other is near the threshold, so hub comparisons resolve only some variants.
    texts = [replace_words(original, seed, 1 + seed % 4) for seed in range(120)]
    texts += [replace_words(texts[seed], seed + 500, 2) for seed in range(0, 120, 2)]
    texts += [
        f"{passage} {generate_text(seed, 5 + seed % 25)}" for seed in range(100, 180)
    ]
    chain_words = generate_text(3, 500).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 400, 12)]
    rows = [
        ((i * 7919) % 1009, text) for i, text in enumerate(texts + [texts[3]] * 150)
    ]
    docs_df = create_local_df(shuffling_spark, rows, "doc_id long, text string")
    assert to_multiset(
        group_near_duplicates(docs_df, tile_shingles=2000).select(*_RESULT_COLUMNS)
    ) == to_multiset(_dedup_brute_force(rows))


def test_handles_edge_case_rows_and_threshold_boundaries_with_conflicting_columns(
    frame,
):
    words = [f"w{i}" for i in range(105)]
    texts = [
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        "1 2 3 4 5 6 7",
        "1 2 3 4 5 6 7 8",
        "x " * 5,
        "x " * 50,
        "",
        None,
    ]
    texts += [
        " ".join(words[:79]),
        " ".join(words[:104]),
        " ".join(words[::-1][:79]),
        " ".join(words[::-1]),
    ]
    texts += [replace_words(generate_text(907, 30_000), 1, 500), generate_text(904, 60)]
    rows = [
        (doc_id, text, "en") for doc_id, text in enumerate(texts)
    ] + EDGE_CASE_DOCUMENTS
    grouped_df = group_near_duplicates(
        with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows))
    )
    assert_extra_columns_preserved(grouped_df)
    assert to_multiset(grouped_df.select(*_RESULT_COLUMNS)) == to_multiset(
        _dedup_brute_force(rows)
    )


def test_empty_input_returns_no_rows(frame):
    assert group_near_duplicates(frame(DOCUMENT_SCHEMA)).collect() == []


def test_sample_documents_match_brute_force(spark, medium_tables):
    rows = (
        read_table(spark, medium_tables, "documents").select("doc_id", "text").collect()
    )
    assert to_multiset(near_duplicate_groups(spark, medium_tables)) == to_multiset(
        _dedup_brute_force(rows)
    )
