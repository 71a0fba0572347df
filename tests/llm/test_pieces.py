"""Tests that encoding and decoding match the sentencepiece library. All texts are synthetic."""

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.pieces import (
    DEFAULT_MODEL,
    Decoder,
    Encoder,
    Vocabulary,
    decode_ids,
    encode_texts,
)
from smeltery.llm.queries import read_table, token_digests
from tests.comparing import to_multiset
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    assert_extra_columns_preserved,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@settings(max_examples=300, deadline=None)
@given(st.text())
def test_encode_matches_sentencepiece_for_arbitrary_text(library, encoder, text):
    assert encoder.encode(text).tolist() == library.encode(text)


def test_encode_matches_sentencepiece_for_concatenated_pieces_and_tied_merges(
    library, vocabulary, encoder
):
    rng = random.Random(8)
    texts = ["".join(rng.choices(vocabulary.pieces, k=4)) for _ in range(5000)]
    texts += [text.replace(" ", "") for text in texts[:2000]]
    texts += [
        unit * repeats + suffix
        for unit in (*" ▁a-=.*\n0", "ab")
        for repeats in range(70)
        for suffix in ("", "the")
    ]
    assert [encoder.encode(text).tolist() for text in texts] == library.encode(texts)


def test_decode_matches_sentencepiece_for_random_ids(library, vocabulary):
    rng = random.Random(9)
    decoder = Decoder(vocabulary)
    edge_case_ids = [
        0,
        1,
        2,
        *library.encode("  a ①"),
        *(vocabulary.byte_ids[byte] for byte in b" \xc3\xa9\xed\xa0\xf0"),
    ]
    for _ in range(3000):
        ids = rng.choices(
            [*edge_case_ids, rng.randrange(len(vocabulary.pieces))], k=rng.randrange(7)
        )
        assert decoder.decode(np.array(ids, np.int32)) == library.decode(ids)


def test_edge_case_rows_round_trip_with_conflicting_columns(frame, library, vocabulary):
    decoded_df = decode_ids(
        encode_texts(
            with_conflicting_columns(frame(DOCUMENT_SCHEMA, *EDGE_CASE_DOCUMENTS)),
            vocabulary,
        ),
        vocabulary,
    )
    assert_extra_columns_preserved(decoded_df)
    rows = decoded_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert (row.ids, row.n_tokens, row.decoded) == (
            library.encode(row.text or ""),
            len(row.ids),
            row.text or "",
        )


def test_verify_flags_round_trip_failure_for_literal_whitespace_marker(
    frame, vocabulary
):
    verified_df = encode_texts(
        frame("text string", ("a b",), (None,), ("a▁b",)), vocabulary, verify=True
    )
    assert [row.round_trips for row in verified_df.collect()] == [True, True, False]


def test_decode_handles_missing_and_invalid_ids(frame, library, vocabulary):
    decoded_df = decode_ids(
        frame("ids array<int>", (None,), ([],), ([None, -1, 10**6],)), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        "",
        "",
        library.decode([library.unk_id()] * 3),
    ]


def test_empty_input_returns_no_rows(frame, vocabulary):
    assert (
        decode_ids(
            encode_texts(frame(DOCUMENT_SCHEMA), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_sample_document_digests_match_sentencepiece(spark, small_tables, library):
    expected = []
    for doc in read_table(spark, small_tables, "documents").collect():
        ids = library.encode(doc.text)
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )
        expected.append((doc.doc_id, len(ids), *digests))
    assert to_multiset(token_digests(spark, small_tables)) == to_multiset(expected)
