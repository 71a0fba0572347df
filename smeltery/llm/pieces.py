"""SentencePiece encoding and decoding for BPE models, using dynamic programming over each prefix's last token.

A token sequence is a valid BPE encoding if and only if each adjacent pair, encoded on its own, yields the same
two tokens. Each prefix of a text therefore has a unique last token: the only piece ending there that is
compatible with the preceding token. Merges are never replayed over the text, so encoding runs in linear time.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from itertools import groupby, pairwise
from operator import eq

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.rows import map_batches, utf8

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_SYMBOL = "▁"
_WORD_PATTERN = re.compile(" *+[^ ]++| ++")
_UNDECODED_BYTE = re.compile("[\udc80-\udcff]")
_NO_MERGE_SCORE = -math.inf
_MAX_CACHE_ENTRIES = 1 << 19
_MAX_CACHED_WORD_LENGTH = 40


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, verify: bool = False
) -> DataFrame:
    """Tokenize each ``text`` and append its ``ids`` and ``n_tokens``, without truncation or BOS/EOS ids.

    The ids match the sentencepiece library, including on score ties. With ``verify``, the ids are decoded and
    ``round_trips`` records whether the result equals the text. A null text is treated as empty and has no ids.
    Rows are encoded independently without a shuffle, so duplicate rows are preserved and empty input gives
    empty output. Existing columns with the output names are overwritten.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary) if verify else None

    def encode_batch(batch: pa.Array) -> pa.Array:
        texts = [text.decode(errors="replace") for text in batch.to_pylist()]
        ids = list(map(encoder.encode, texts))
        columns = {
            "ids": pa.array(ids, pa.list_(pa.int32())),
            "n_tokens": pa.array(map(len, ids), pa.int64()),
        }
        if verify:
            columns["round_trips"] = pa.array(
                map(eq, map(decoder.decode, ids), texts), pa.bool_()
            )
        return pa.record_batch(columns).to_struct_array()

    schema = "ids array<int>, n_tokens long" + (
        ", round_trips boolean" if verify else ""
    )
    return map_batches(docs, encode_batch, schema, utf8("text"))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, matching the sentencepiece library.

    A null array decodes to an empty string. Null and out-of-vocabulary elements map to the unknown id,
    control ids produce no output, and each invalid UTF-8 byte becomes U+FFFD. An existing ``decoded``
    column is overwritten.
    """
    decoder = Decoder(vocabulary)

    def decode_batch(ids: pa.Array) -> pa.Array:
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_numpy()])
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        texts = [
            decoder.decode(flat_ids[start:end]) for start, end in pairwise(offsets)
        ]
        return pa.StructArray.from_arrays([pa.array(texts, pa.string())], ["decoded"])

    return map_batches(
        encoded, decode_batch, "decoded string", F.col("ids").cast("array<int>")
    )


class Vocabulary:
    """The vocabulary of a SentencePiece model file, by default ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

    The model must use rank-based merges, byte fallback, a dummy prefix space and identity normalization;
    otherwise ``ValueError`` is raised. Pieces are stored with a plain space in place of the model's space symbol.
    """

    def __init__(self, model_path: str | None = None) -> None:
        model_path = model_path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_MODEL
        )
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.pieces = [
            model.id_to_piece(id_).replace(_SPACE_SYMBOL, " ") for id_ in ids
        ]
        self.unknown_id = model.unk_id()
        self.unknown_text = model.decode([model.unk_id()])
        self.control_ids = [id_ for id_ in ids if model.is_control(id_)]
        self.byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special_ids = {self.unknown_id, *self.control_ids, *self.byte_ids}
        self.scores = {
            id_: model.get_score(id_) for id_ in ids if id_ not in special_ids
        }

        probe = " ﬁ  A\n"
        if not (
            all(map(model.is_byte, self.byte_ids))
            and model.normalize(probe) == f" {probe}".replace(" ", _SPACE_SYMBOL)
            and all(
                score.is_integer() and _WORD_PATTERN.fullmatch(self.pieces[id_])
                for id_, score in self.scores.items()
            )
        ):
            raise ValueError(
                f"{model_path} is no BPE model with byte fallback and an identity normaliser."
            )


class Encoder:
    """Encodes text as token ids. Pieces never cross word boundaries, so short words are memoized in a bounded cache."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._pieces = vocabulary.pieces
        self._byte_ids = vocabulary.byte_ids
        self._lengths = list(map(len, self._pieces))
        self._scores = {
            self._pieces[id_]: score for id_, score in vocabulary.scores.items()
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for id_ in vocabulary.scores:
            if self._history(self._pieces[id_]):
                self._automaton.add_word(self._pieces[id_], id_)
        self._automaton.make_automaton()
        self._histories = {}
        self._compatible = {}
        self._encoded = {}

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text``."""
        for cache in (self._compatible, self._encoded):
            if len(cache) > _MAX_CACHE_ENTRIES:
                cache.clear()
        words = (
            _WORD_PATTERN.findall(" " + text.replace(_SPACE_SYMBOL, " "))
            if text
            else []
        )
        get_cached = self._encoded.get
        return np.frombuffer(
            b"".join([get_cached(word) or self._encode_word(word) for word in words]),
            np.int32,
        )

    def _history(self, piece: str) -> list[tuple[str, str, float]] | None:
        """Return a piece's merge history: its first and last parts before each merge, and that merge's score.

        Returns None if the piece is unreachable by merging and so never appears in an encoding.
        """
        parts, history = list(piece), []
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == _NO_MERGE_SCORE:
                return None
            history.append((parts[0], parts[-1], best_score))
            i = scores.index(best_score)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [*history, (piece, piece, _NO_MERGE_SCORE)]

    def _is_compatible(self, *pair: int) -> bool:
        """Check that two adjacent tokens both form before any merge across their boundary. Ties merge leftmost."""
        for id_ in pair:
            if id_ not in self._histories:
                self._histories[id_] = self._history(self._pieces[id_])
        left, right = (iter(self._histories[id_]) for id_ in pair)
        (_, tail, left_score), (head, _, right_score) = next(left), next(right)
        while True:
            boundary_score = self._scores.get(tail + head, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                _, tail, left_score = next(left)
            else:
                head, _, right_score = next(right)

    def _encode_word(self, word: str) -> bytes:
        lengths = self._lengths
        pair_cache = self._compatible
        vocab_size = len(self._pieces)
        # The last token of the prefix ending at each character. It stays None for out-of-vocabulary characters
        # and in the trailing sentinel slot, which represents the empty prefix at index -1.
        last_tokens = [None] * (len(word) + 1)
        for end, id_ in self._automaton.iter(word):
            if last_tokens[end] is None:
                prev_id = last_tokens[end - lengths[id_]]
                is_compatible = prev_id is None or pair_cache.get(
                    prev_id * vocab_size + id_
                )
                if is_compatible is None:
                    is_compatible = pair_cache[prev_id * vocab_size + id_] = (
                        self._is_compatible(prev_id, id_)
                    )
                if is_compatible:
                    last_tokens[end] = id_

        ids, end = array("i"), len(word) - 1
        while end >= 0:
            if (id_ := last_tokens[end]) is None:
                ids.extend(
                    self._byte_ids[byte] for byte in reversed(word[end].encode())
                )
                end -= 1
            else:
                ids.append(id_)
                end -= lengths[id_]
        ids.reverse()
        encoded = ids.tobytes()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._encoded[word] = encoded
        return encoded


class Decoder:
    """Decodes token ids into text."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        surfaces = [piece.encode() for piece in vocabulary.pieces]
        self._starts_word = [surface.startswith(b" ") for surface in surfaces]
        self._unknown_id = vocabulary.unknown_id
        surfaces[vocabulary.unknown_id] = vocabulary.unknown_text.encode()
        for byte, id_ in enumerate(vocabulary.byte_ids):
            surfaces[id_] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_control = np.isin(np.arange(len(surfaces)), vocabulary.control_ids)

    def decode(self, ids: np.ndarray) -> str:
        """Decode a sequence of ids, stripping the prefix space added during encoding."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        runs = [ids] if len(ids) else []
        if self._is_control[ids].any():
            # Bytes do not combine into a character across a control id.
            runs = [
                list(run)
                for is_control, run in groupby(ids, self._is_control.__getitem__)
                if not is_control
            ]
        text = "".join(map(self._decode_run, runs))
        return text[1:] if runs and self._starts_word[runs[0][0]] else text

    def _decode_run(self, ids: np.ndarray) -> str:
        surfaces = pa.ListArray.from_arrays([0, len(ids)], self._surfaces.take(ids))
        encoded = pc.binary_join(surfaces, pa.scalar(b"", pa.binary()))[0].as_py()
        try:
            return encoded.decode()
        except UnicodeDecodeError:
            return _UNDECODED_BYTE.sub(
                "\ufffd", encoded.decode(errors="surrogateescape")
            )
