"""Tests for license detection. All documents are synthetic, and some license texts are intentionally corrupted."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from smeltery.llm.license_templates import TEMPLATES, LicenseTemplate
from smeltery.llm.licenses import align, longest_increasing_subsequence, scan_licenses
from smeltery.llm.queries import document_licenses, read_table
from tests.comparing import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    generate_text,
    with_conflicting_columns,
)


def _render_template(template):
    return template.text.replace("{", "").replace("}", "")


_MIT_TEXT = _render_template(
    next(template for template in TEMPLATES if template.license == "MIT")
)


@pytest.fixture
def scan(frame):
    return lambda *texts: scan_licenses(frame("text string", *zip(texts))).collect()


@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    increasing = [
        subseq
        for size in range(8)
        for subseq in combinations(values, size)
        if list(subseq) == sorted(subseq)
    ]
    assert tuple(actual) in increasing and len(actual) == len(increasing[-1])


@given(st.text("abcdef", max_size=20), st.text("abcdef", max_size=20))
def test_align_pairs_equal_words_in_order(text, template):
    pairs = align(text, template, range(len(text)), range(len(template)))
    assert all(text[a] == template[b] for a, b in pairs)
    assert all(
        a < next_a and b < next_b for (a, b), (next_a, next_b) in pairwise(pairs)
    )
    assert len(align(text, text, range(len(text)), range(len(text)))) == len(text)


def test_align_matches_repeated_words_within_gaps():
    assert align("-ab-X-ab-", "abXab", range(9), range(5)) == [
        (1, 0),
        (2, 1),
        (4, 2),
        (6, 3),
        (7, 4),
    ]


def test_detects_every_template_embedded_in_text(scan):
    results = scan(
        *(
            f"{generate_text(1, 30)}\n{_render_template(template).upper()}\n{generate_text(2, 30)}"
            for template in TEMPLATES
        )
    )
    assert [(row.license, row.coverage, len(row.license_spans)) for row in results] == [
        (template.license, 1.0, 1) for template in TEMPLATES
    ]


def test_edits_reduce_coverage_and_truncation_prevents_match(scan):
    reworded = (
        _MIT_TEXT.replace("merge, publish, ", "")
        .replace("any person", "anybody at all")
        .replace("\n", "\n * ")
    )
    reworded_row, truncated_row = scan(reworded, _MIT_TEXT[: len(_MIT_TEXT) // 2])
    assert reworded_row.license == "MIT" and 0.9 < reworded_row.coverage < 1
    assert truncated_row.license is None


def test_reports_every_occurrence_with_code_point_offsets(scan):
    text = (
        f"\U0001f4f1é {_MIT_TEXT} {_MIT_TEXT}" + " Released under the MIT Licence." * 3
    )
    (row,) = scan(text)
    assert [text[span.start : span.end] for span in row.license_spans] == (
        [_MIT_TEXT[:-1]] * 2 + ["Released under the MIT Licence"] * 3
    )


def test_selects_most_restrictive_grant_and_ignores_mentions(scan):
    results = scan(
        "All rights reserved. Released under the MIT License. Released under the ISC License.",
        "Released under the MIT License. The pictures are licensed under CC BY-NC 4.0.",
        "She studied at MIT under the best teachers, and lost her license.",
        "Licensed under the Apache License, Version 1.1.",
        "It is compatible with the GNU Affero General Public License, version 3.",
    )
    assert [row.license for row in results] == ["MIT", "CC-BY-NC-4.0", None, None, None]


def test_edge_case_rows_have_no_license(frame):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (1, f"{generate_text(3, 50_000)} All rights reserved", None),
    ]
    scanned_df = scan_licenses(with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows)))
    assert_extra_columns_preserved(scanned_df)
    expected = [(None, None, 0)] * len(EDGE_CASE_DOCUMENTS) + [("reserved", 1.0, 1)]
    assert to_multiset(
        scanned_df.selectExpr("category", "coverage", "size(license_spans)")
    ) == to_multiset(expected)
    assert scan_licenses(frame(DOCUMENT_SCHEMA)).collect() == []


def test_rejects_template_without_phrase_in_braces(frame):
    with pytest.raises(ValueError, match="braces"):
        scan_licenses(
            frame(DOCUMENT_SCHEMA),
            [LicenseTemplate("Own", "permissive", "do as you like")],
        )


def test_detects_sample_notices_without_false_positives(spark, medium_tables):
    expected_df = read_table(spark, medium_tables, "documents").filter(
        "text RLIKE '[Ll]icense|rights reserved'"
    )
    actual_df = document_licenses(spark, medium_tables).filter("license IS NOT NULL")
    assert (
        to_multiset(actual_df.select("doc_id"))
        == to_multiset(expected_df.select("doc_id"))
        != to_multiset([])
    )


def test_distinguishes_creative_commons_variants_and_versions(frame):
    license_by_notice = {
        "Text is available under the Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": "CC-BY-NC-SA-4.0",
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivs 2.5 License.": "CC-BY-NC-ND-2.5",
        "Photo released under CC BY 2.0": "CC-BY-2.0",
        "Distributed under https://creativecommons.org/licenses/by-nd/4.0/": "CC-BY-ND-4.0",
        "Distributed under the Boost Software License, Version 1.0.": "BSL-1.0",
        "Made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        "An essay on CC BY-SA 3.0 and what came of it.": None,
    }
    scanned_df = scan_licenses(frame("text string", *zip(license_by_notice)))
    assert dict(scanned_df.select("text", "license").collect()) == license_by_notice
