"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from smeltery.llm.pii import detect_pii, train_pii_classifier, redact_pii
from smeltery.llm.queries import pii_summary, read_table
from smeltery.llm.weak_supervision import estimate_reliabilities
from tests.comparing import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    generate_text,
    with_conflicting_columns,
)


def _extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def _is_valid_card_number(value):
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits)) % 10
        == 0
    )


_REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": ("[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(_extract_digits(value)) <= 15,
    ),
}


def _find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def _generate_labeled_sentences(seed, count):
    """Yield (sentence, kind, value) tuples with one value per sentence. The kind is None for non-PII values."""
    rng = random.Random(seed)
    templates = [
        ("phone", "call", "###-###-####"),
        ("phone", "at", "(###) ###-####"),
        ("ssn", "SSN:", "1##-1#-1###"),
        ("birth_date", "born on", "19##-0#-1#"),
        ("address", "at", "1## Mill Road"),
        ("secret", "token =", "a#f#c#e#b#d#a#f#c#e#b#d#"),
        ("iban", "to", "GB82 WEST 1234 5698 7654 32"),
        ("name", "Dear", "Orla Quill"),
        ("name", "with", "Maria Quill"),
        (None, "commit", "a#f#c#e#b#d#a#f#c#e#b#d#"),
        (None, "order", "###-###-####"),
        (None, "printed on", "19##-0#-1#"),
        (None, "the", "General Public License"),
        (None, "near", "Green Valley"),
    ]
    for i in range(count):
        kind, prefix, value_format = templates[i % len(templates)]
        value = re.sub("#", lambda _: str(rng.randint(1, 9)), value_format)
        yield f"{generate_text(seed + i, 8)} {prefix} {value} {generate_text(-seed - i - 1, 5)}", kind, value


def test_rule_based_spans_match_reference_rules(frame):
    rng = random.Random(10)
    fragments = [*"0129", *"..  --++@@()_a\né\U0001f4f1", "255.", "256.", "0001."]
    fragments += ["a@b.c", "1.2.3.4", "4111 1111", "0" * 6]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    texts += [
        "a@b.c_d@e.f",
        "+4111 1111 1117@a.b",
        "1.2.3.4.5.6.7.8",
        "0" * 19,
        "0" * 20,
        "0" * 40 + "1.1.1.1",
    ]
    detected_df = detect_pii(frame("text string", *zip(texts)))
    assert_no_python_udfs(detected_df)
    spans_by_text = {
        row.text: [tuple(span)[:3] for span in row.pii_spans if span.is_certain]
        for row in detected_df.collect()
    }
    assert spans_by_text == {text: _find_reference_spans(text) for text in texts}
    assert {span[0] for spans in spans_by_text.values() for span in spans} == set(
        _REFERENCE_RULES
    )


def test_estimates_reliabilities_without_labels():
    rng = np.random.default_rng(11)
    true_reliabilities = np.array([0.95, 0.85, 0.7, 0.6])
    labels = rng.choice([-1, 1], size=(40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < true_reliabilities, labels, -labels) * (
        rng.random((40_000, 4)) < 0.7
    )
    estimated = estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True), np.full(4, 0.75)
    )
    assert estimated == pytest.approx(true_reliabilities, abs=0.02)


def test_classifier_detects_additional_pii_kinds_in_held_out_sentences(frame):
    schema = "text string, kind string, value string"
    classifier = train_pii_classifier(
        frame(schema, *_generate_labeled_sentences(0, 420)), training_examples=300
    )
    rows = detect_pii(
        frame(schema, *_generate_labeled_sentences(1000, 280)), classifier
    ).collect()
    misclassified = [
        row
        for row in rows
        if [
            (span.kind, row.text[span.start : span.end])
            for span in row.pii_spans
            if not span.is_certain
        ]
        != ([(row.kind, row.value)] if row.kind else [])
    ]
    assert len(misclassified) <= 0.02 * len(rows), misclassified[:3]


def test_handles_edge_case_rows_and_long_repetitive_texts_with_conflicting_columns(
    frame,
):
    expected_counts = {
        "1 " * 100_000: 0,
        "a." * 100_000 + "@": 0,
        "a@b" + ".c" * 100_000: 1,
        "+1" + "(" * 100_000: 0,
    }
    expected_counts |= {"7" * 200_000: 0, "é a@b.org " * 5000: 5000}
    rows = [(None, text, None) for text in expected_counts] + EDGE_CASE_DOCUMENTS
    detected_df = detect_pii(with_conflicting_columns(frame(DOCUMENT_SCHEMA, *rows)))
    assert_extra_columns_preserved(detected_df)
    assert to_multiset(
        detected_df.selectExpr("text", "size(pii_spans)")
    ) == to_multiset([(row[1], expected_counts.get(row[1], 0)) for row in rows])


def test_redaction_merges_overlapping_spans_and_preserves_surrounding_text(frame):
    rng = random.Random(12)
    rows = [(None, [], None), ("", [], ""), ("plain", None, "plain")]
    for length, n_spans in [
        (rng.randint(1, 30), rng.randint(1, 6)) for _ in range(300)
    ] + [(400_000, 20_000)]:
        text = "".join(rng.choices("ab é\0\n\ufeff\ufffe\U0001f4f1", k=length))
        starts = sorted(rng.choices(range(length), k=n_spans))
        spans = [
            (rng.choice(["ip", "card"]), start, min(start + rng.randint(1, 8), length))
            for start in starts
        ]
        segments, cursor = [], 0
        for kind, start, end in spans:
            segments += (
                [text[cursor:start], f"<{kind.upper()}>"] if start >= cursor else []
            )
            cursor = max(cursor, end)
        rows.append((text, spans, "".join([*segments, text[cursor:]])))
    schema = "text string, pii_spans array<struct<kind: string, start: long, end: long>>, redacted string"
    redacted_df = redact_pii(
        with_conflicting_columns(
            frame(schema, *((*row[:2], "stale") for row in rows * 2))
        )
    )
    assert_no_python_udfs(redacted_df)
    assert_extra_columns_preserved(redacted_df)
    assert to_multiset(redacted_df.select("text", "redacted")) == to_multiset(
        [row[::2] for row in rows * 2]
    )


def test_redacts_detected_spans(frame):
    docs_df = frame("text string", ("Écris à a@b.org, or call +4111 1111 1117.",))
    assert (
        redact_pii(detect_pii(docs_df)).first().redacted
        == "Écris à <EMAIL>, or call <PHONE>."
    )


def test_empty_input_returns_no_rows(frame):
    assert redact_pii(detect_pii(frame(DOCUMENT_SCHEMA))).collect() == []


def test_sample_documents_match_reference_rules_and_clean_documents_have_no_spans(
    spark, small_tables
):
    results = {row.doc_id: row for row in pii_summary(spark, small_tables).collect()}
    for doc in read_table(spark, small_tables, "documents").collect():
        spans, row = _find_reference_spans(doc.text), results[doc.doc_id]
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in _REFERENCE_RULES
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        assert row.spans == "" or re.search("[0-9]", doc.text)
