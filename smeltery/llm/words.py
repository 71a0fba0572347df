"""Word tokenization for case- and punctuation-insensitive matching, with offsets into the original text."""

from __future__ import annotations

import numpy as np

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


def tokenize_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_NORMALIZATION_TABLE).split()


def word_offsets(text: bytes) -> tuple[list[int], list[int]]:
    """Return the start and end code point offsets of each token from ``tokenize_words``."""
    normalized = np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8)
    leading_bytes = normalized[normalized >> 6 != 0b10]
    boundaries = np.flatnonzero(
        np.diff(leading_bytes != _SPACE, prepend=False, append=False)
    )
    return boundaries[::2].tolist(), boundaries[1::2].tolist()
