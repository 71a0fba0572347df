"""Tests for the corpus pipeline. The documents and the benchmark are synthetic."""

import numpy as np
import pytest

from corpus_pipeline import STAGES, cut_repeated_lines, run
from smeltery.llm.pieces import Decoder, Vocabulary
from tests.awkward import write_table
from tests.comparing import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    replace_words,
    generate_text,
    with_conflicting_columns,
)

_TABLE_SCHEMA = f"{DOCUMENT_SCHEMA}, source string, n_chars long"
_BENCHMARK_TEXT = generate_text(500, 15)


def _write_texts(path, texts_by_id):
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in texts_by_id.items()
    ]
    write_table(path / "documents.parquet", _TABLE_SCHEMA, rows)
    write_table(
        path / "benchmark.parquet", "item_id long, text string", [(1, _BENCHMARK_TEXT)]
    )
    return str(path)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {
        doc_id: f"{generate_text(doc_id, 40)}\n{generate_text(doc_id + 100, 60)}"
        for doc_id in range(40)
    } | {40: generate_text(40, 45)}
    dirty_texts = {
        50: "too short",
        51: None,
        52: clean_texts[1],
        53: f"{generate_text(53, 80)}\n{generate_text(102, 60)}",
        54: replace_words(clean_texts[40], 1, 1),
        55: f"{generate_text(55, 40)} {_BENCHMARK_TEXT} {generate_text(56, 40)}",
    }
    decoder = Decoder(Vocabulary())
    expected = clean_texts | {53: generate_text(53, 80)}
    results = run(spark, _write_texts(tmp_path, clean_texts | dirty_texts)).collect()
    assert to_multiset(
        [
            (row.doc_id, decoder.decode(np.array(row.ids)), row.n_chars)
            for row in results
        ]
    ) == to_multiset([(doc_id, text, len(text)) for doc_id, text in expected.items()])
    assert all(row.round_trips for row in results)


def test_removing_passage_within_line_updates_n_chars(spark, frame, tmp_path):
    texts = [generate_text(1, 60), f"before {generate_text(1, 60)} after"]
    docs_df = frame(
        _TABLE_SCHEMA,
        *((doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)),
    )
    results = sorted(cut_repeated_lines(spark, docs_df, str(tmp_path)).collect())
    assert [(row.text, row.n_chars) for row in results] == [
        (texts[0], len(texts[0])),
        ("before after", 12),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    result_df = run(spark, _write_texts(tmp_path, {}))
    assert result_df.collect() == [] and result_df.columns[-3:] == [
        "ids",
        "n_tokens",
        "round_trips",
    ]


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_input_columns(
    spark, frame, tmp_path, name, stage
):
    docs_df = with_conflicting_columns(
        frame(_TABLE_SCHEMA, *((*row, None, None) for row in EDGE_CASE_DOCUMENTS))
    )
    result_df = stage(spark, docs_df, _write_texts(tmp_path, {}))
    assert_extra_columns_preserved(result_df)
    assert name == STAGES[-1][0] or result_df.dtypes == docs_df.dtypes
    expected_rows_by_stage = {
        "quality_rules": [
            row for row in EDGE_CASE_DOCUMENTS if len((row[1] or "").split()) >= 10
        ],
        "near_dedup": set(EDGE_CASE_DOCUMENTS),
    }
    assert to_multiset(
        result_df.select("doc_id", "text", "lang", "kept")
    ) == to_multiset(
        [
            (*row, "extra")
            for row in expected_rows_by_stage.get(name, EDGE_CASE_DOCUMENTS)
        ]
    )
