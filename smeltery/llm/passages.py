"""Winnowing fingerprints over word windows, for detecting duplicate passages regardless of line breaks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

_NGRAM_WORDS = 16
_MULTIPLIER = 0x9E3779B185EBCA87
_DIGEST_MULTIPLIER = 0xC2B2AE3D27D4EB4F
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    ).take(encoded.indices.to_numpy())


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a one-item window to ``width`` items by merging it with shifted copies."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _hash_ngrams(hashes: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    for shift in _doubling_shifts(width):
        mixed = hashes[:-shift] >> 29
        mixed ^= hashes[:-shift]
        mixed *= multiplier
        hashes = np.add(mixed, hashes[shift:], out=mixed)
    return hashes


def _build_struct_lists(
    fields: dict[str, np.ndarray | pa.Array], offsets: np.ndarray
) -> pa.Array:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)


def winnow_words(words: pa.Array, offsets: np.ndarray, window: int) -> pa.Array:
    """Return each text's spans ``(start, end, digest, fingerprint)``. Each ``window`` of words is in exactly one span.

    ``words`` is a flat array of the words of many texts, split at ``offsets``. A window's fingerprint is the minimum
    hash of its word n-grams, so identical windows share a fingerprint. A span groups adjacent windows whose minimum
    is at the same position. Its digest distinguishes it from other spans with the same fingerprint.
    """
    hashes = _hash_words(words)
    ngram_size = min(_NGRAM_WORDS, window)
    ngram_hashes = _hash_ngrams(hashes, ngram_size, _MULTIPLIER)
    # Pack the position into the low bits so that each minimum also carries its index.
    min_hashes = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    for shift in _doubling_shifts(window - ngram_size + 1):
        min_hashes = np.minimum(min_hashes[:-shift], min_hashes[shift:])

    # A window starting at or after its text's limit would extend into the next text.
    limits = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
    is_boundary[offsets] = is_boundary[limits] = True
    bounds = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < limits[text_idx]
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid] + window - 1
    text_starts = offsets[text_idx[is_valid]]

    span_bytes = map(
        hashes.tobytes().__getitem__,
        map(slice, (8 * starts).tolist(), (8 * ends).tolist()),
    )
    fields = {
        "start": (starts - text_starts).astype(np.int32),
        "end": (ends - text_starts).astype(np.int32),
        "digest": np.fromiter(
            map(xxhash.xxh3_64_intdigest, span_bytes), np.uint64, len(starts)
        ).view(np.int64),
        "fingerprint": ngram_hashes[min_hashes[starts] & _POSITION_MASK].view(np.int64),
    }
    return _build_struct_lists(fields, np.searchsorted(starts, offsets))


def hash_span_windows(
    words: pa.Array, offsets: np.ndarray, spans: pa.Array, window: int
) -> pa.Array:
    """Hash every ``window`` of words in each text's spans ``(start, end, fingerprint, is_common)``.

    Returns ``(start, fingerprint, is_common, digests)`` structs, with eight bytes of ``digests`` per window.
    Each span produces one struct, except that a common span produces one struct per window.
    """
    starts, ends, fingerprints, is_common = (
        part.to_numpy(zero_copy_only=False) for part in spans.flatten().flatten()
    )
    window_counts = ends - starts - window + 1
    span_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    text_idx = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())[
        span_idx
    ]
    window_idx = (
        np.arange(len(span_idx)) - (window_counts.cumsum() - window_counts)[span_idx]
    )
    window_starts = starts[span_idx] + window_idx
    digests = _hash_ngrams(_hash_words(words), window, _DIGEST_MULTIPLIER)[
        offsets[text_idx] + window_starts
    ]

    group_starts = np.flatnonzero((window_idx == 0) | is_common[span_idx])
    bounds = 8 * np.append(group_starts, len(span_idx)).astype(np.int32)
    fields = {
        "start": window_starts[group_starts].astype(np.int32),
        "fingerprint": fingerprints[span_idx[group_starts]],
        "is_common": is_common[span_idx[group_starts]],
        "digests": pa.Array.from_buffers(
            pa.binary(),
            len(group_starts),
            [None, pa.py_buffer(bounds), pa.py_buffer(digests)],
        ),
    }
    return _build_struct_lists(
        fields, np.searchsorted(text_idx[group_starts], np.arange(len(offsets)))
    )


def find_repeated_windows(spans: list[bytes]) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(span, first window, last window, source span)`` for each span containing previously seen windows.

    ``spans`` holds each span's window digests, ordered by position. The source is the earliest span that contains
    the first duplicate window.
    """
    first_span_by_digest: dict[int, int] = {}
    for span_idx, digests in enumerate(spans):
        windows = memoryview(digests).cast("q")
        duplicates = []
        for window_idx, digest in enumerate(windows):
            if digest in first_span_by_digest:
                duplicates.append(window_idx)
            else:
                first_span_by_digest[digest] = span_idx
        if duplicates:
            yield span_idx, duplicates[0], duplicates[-1], first_span_by_digest[
                windows[duplicates[0]]
            ]
