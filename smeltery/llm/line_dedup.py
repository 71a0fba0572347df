"""Deduplicate runs of lines and passages of words across a corpus using winnowing fingerprints.

Based on Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting" (2003).
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from smeltery.llm.passages import find_repeated_windows, hash_span_windows, winnow_words
from smeltery.llm.rows import (
    join_document_results,
    document_key,
    map_batches,
    map_rows,
    utf8,
)
from smeltery.operators.lone_keys import split_by_bloom_filter
from smeltery.workspace import as_struct, materialize

# Maximum distinct spans per fingerprint to compare within a single row. Larger groups use a join.
SPANS_PER_ROW = 256

# (start, exclusive end, source document ID)
_Range = tuple[int, int, int | None]

_HASH_BYTES = 16
_IS_SPACE = bytes(bytes([byte]).isspace() for byte in range(256))
_STRETCHES = "array<struct<start: int, end: int, digest: binary>>"
_OUTLINE = f"""
    hashes binary, word_counts array<int>, minima array<struct<position: int, fingerprint: long>>,
    short_lines {_STRETCHES}, spans array<struct<start: int, end: int, digest: long, fingerprint: long>>"""
_WINDOWS = "windows array<struct<start: int, fingerprint: long, is_common: boolean, digests: binary>>"
_RESULT = """
    text string, n_lines long, n_removed_lines long,
    removed_runs array<struct<first_line: int, last_line: int, source_doc_id: long>>,
    removed_passages array<struct<first_word: int, last_word: int, source_doc_id: long>>"""


@dataclass(frozen=True)
class RunThresholds:
    """Minimum size, in ``lines`` or ``words``, at which a duplicate run is removed.

    Shorter lines may match by chance and are kept, unless ``documents`` is set and at least that many contain them.
    If ``passage_words`` is set, duplicate passages of at least that many words are also removed, even mid-line.
    """

    lines: int = 3
    words: int = 4
    documents: int | None = None
    passage_words: int | None = None

    def is_reached_by(self, word_counts: list[int]) -> bool:
        """Return whether lines with these word counts meet the line or word threshold."""
        return len(word_counts) >= self.lines or sum(word_counts) >= self.words


BEYOND_CHANCE = RunThresholds(documents=20, passage_words=50)


def remove_repeated_runs(
    docs: DataFrame, length: RunThresholds = BEYOND_CHANCE
) -> DataFrame:
    """Remove duplicate runs of lines that meet the ``length`` thresholds from ``text``, keeping the first occurrence.

    Occurrences are ordered by ``doc_id`` (nulls last), text hash and line number, so duplicates within a
    document are removed too. Lines are compared with leading and trailing whitespace trimmed. Blank lines
    neither count toward a run nor break it, and are removed only when they fall inside one.

    Passages are compared word by word, ignoring whitespace. A partially covered line keeps its remaining words
    and is not counted as removed. ``removed_passages`` holds the passages' original zero-based word indices.

    Also appends ``n_lines`` and ``n_removed_lines`` (both excluding blank lines) and ``removed_runs``: each run's
    original zero-based line numbers and the document where its start first occurred. Null, empty and
    duplicate-free texts are unchanged. An exact duplicate of an earlier text loses all its lines, but rows with
    the same ID and text count as one document and share its result. Long texts are processed in full. Empty
    input yields empty output, and existing columns with the output names are overwritten.

    Each window of size ``length`` uses its minimum line hash as a fingerprint, so all occurrences of a run are
    guaranteed to share one. Matching positions are extended in both directions, and identical ranges are
    grouped rather than compared pairwise, so cost stays linear even if a line appears in a third of all documents.
    """

    def hash_candidate_ranges(
        hashes: bytes, word_counts: list[int], positions: list[int]
    ) -> tuple:
        bounds = {
            line_range
            for position in positions
            for line_range in _iter_candidate_ranges(position, word_counts, length)
        }
        return (
            [
                (
                    a,
                    b,
                    xxhash.xxh3_128_digest(hashes[a * _HASH_BYTES : b * _HASH_BYTES]),
                )
                for a, b in bounds
            ],
        )

    texts = docs.select(document_key(), "text")
    fingerprints = map_batches(
        texts,
        partial(_fingerprint_batch, length, to_arrow_type(as_struct(_OUTLINE))),
        _OUTLINE,
        utf8("text"),
    )
    fingerprints = materialize(fingerprints.drop("text"), "line-hashes")

    matched = fingerprints.join(_matched_positions(fingerprints), "key")
    candidates = map_rows(
        matched,
        hash_candidate_ranges,
        f"stretches {_STRETCHES}",
        "hashes",
        "word_counts",
        "positions",
    )
    line_ranges = materialize(
        candidates.select("key", F.inline("stretches")), "line-stretches"
    )
    if length.documents is not None:
        line_ranges = line_ranges.unionByName(
            _find_common_short_lines(fingerprints, length.documents)
        )

    duplicates = _collect_runs_by_document(
        _find_duplicate_occurrences(
            line_ranges, _find_first_repeated_occurrences(line_ranges)
        ),
        "removed_runs",
    )
    if length.passage_words:
        passages = _find_duplicate_passages(texts, fingerprints, length.passage_words)
        duplicates = duplicates.join(
            _collect_runs_by_document(passages, "removed_passages"), "key", "full"
        )
    else:
        duplicates = duplicates.withColumn(
            "removed_passages",
            F.lit(None).cast(duplicates.schema["removed_runs"].dataType),
        )
    remove_ranges = partial(
        _remove_duplicate_ranges_batch, to_arrow_type(as_struct(_RESULT))
    )
    annotated_docs = join_document_results(docs, duplicates)
    return map_batches(
        annotated_docs,
        remove_ranges,
        _RESULT,
        F.col("text").cast("binary"),
        "removed_runs",
        "removed_passages",
    )


def _split_lines_and_words(texts: pa.Array) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return a batch's trimmed non-blank lines, their words, and per-text line offsets. Whitespace is ASCII only."""
    raw_lines = pc.split_pattern(texts.cast(pa.large_binary()), b"\n")
    lines = pc.ascii_trim_whitespace(raw_lines.values.view(pa.large_string()))
    non_blank_indices = np.flatnonzero(pc.binary_length(lines).to_numpy())
    lines = lines.take(non_blank_indices)
    return (
        lines,
        pc.ascii_split_whitespace(lines),
        np.searchsorted(non_blank_indices, raw_lines.offsets.to_numpy()),
    )


def _fingerprint_batch(
    length: RunThresholds, output_type: pa.StructType, texts: pa.Array
) -> pa.Array:
    """Compute line hashes, fingerprints and spans for a batch of texts."""
    lines, words, offsets = _split_lines_and_words(texts)
    all_hashes = list(
        map(
            xxhash.xxh3_128_digest,
            lines.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
    )
    all_counts = np.diff(words.offsets.to_numpy()).tolist()

    def fingerprint_lines(hashes: list[bytes], word_counts: list[int]) -> tuple:
        minima = [
            (pos, int.from_bytes(hashes[pos][8:], signed=True))
            for pos in winnow(hashes, word_counts, length)
        ]
        short_lines = [
            (pos, pos + 1, hashes[pos])
            for pos, count in enumerate(word_counts)
            if count < length.words
        ]
        return b"".join(hashes), word_counts, minima, short_lines, []

    fingerprints = pa.array(
        [
            fingerprint_lines(all_hashes[a:b], all_counts[a:b])
            for a, b in pairwise(offsets.tolist())
        ],
        output_type,
    )
    if not length.passage_words:
        return fingerprints
    spans = winnow_words(
        words.values, words.offsets.to_numpy()[offsets], length.passage_words
    )
    return pa.StructArray.from_arrays(
        [*fingerprints.flatten()[:-1], spans], output_type.names
    )


def winnow(hashes: list, word_counts: list[int], length: RunThresholds) -> list[int]:
    """Return the position of the rightmost minimum hash in each minimal window that meets ``length``.

    A text below the thresholds is treated as a single window, so its exact duplicates are still detected.
    """
    positions = set()
    for start in range(len(hashes)):
        if word_counts[start] >= length.words:
            positions.add(start)
            continue
        for end in range(start + 1, min(start + length.lines, len(hashes)) + 1):
            if length.is_reached_by(word_counts[start:end]) or end - start == len(
                hashes
            ):
                positions.add(min(reversed(range(start, end)), key=hashes.__getitem__))
                break
    return sorted(positions)


def _filter_repeated_fingerprints(df: DataFrame) -> DataFrame:
    repeated = (
        df.groupBy("fingerprint")
        .agg(F.count("*").alias("sharers"))
        .filter("sharers > 1")
    )
    return df.join(materialize(repeated, "repeated-fingerprints"), "fingerprint")


def _matched_positions(fingerprints: DataFrame) -> DataFrame:
    """Collect, per document, the ``positions`` of fingerprints that occur more than once in the corpus."""
    matched = _filter_repeated_fingerprints(
        fingerprints.select("key", F.inline("minima"))
    )
    return materialize(
        matched.groupBy("key").agg(F.collect_set("position").alias("positions")),
        "matched-lines",
    )


def _iter_candidate_ranges(
    position: int, word_counts: list[int], length: RunThresholds
) -> Iterator[tuple[int, int]]:
    """Yield ranges of at most ``length.lines`` lines that contain ``position`` and meet ``length`` or span the text.

    Longer runs are covered by these ranges, each of which contains its own fingerprint. For the same reason,
    a range is skipped if it meets ``length`` both without its first line and without its last.
    """
    for start in range(max(position + 1 - length.lines, 0), position + 1):
        for end in range(position + 1, min(start + length.lines, len(word_counts)) + 1):
            counts = word_counts[start:end]
            if (
                len(counts) > 1
                and length.is_reached_by(counts[1:])
                and length.is_reached_by(counts[:-1])
            ):
                break
            if length.is_reached_by(counts) or len(counts) == len(word_counts):
                yield start, end


def _find_common_short_lines(fingerprints: DataFrame, documents: int) -> DataFrame:
    """Return a range for each occurrence of a short line whose document frequency is at least ``documents``."""
    lines = fingerprints.select("key", F.inline("short_lines"))
    doc_counts = lines.select("digest", "key").distinct().groupBy("digest").count()
    return lines.join(
        materialize(
            doc_counts.filter(F.col("count") >= documents).drop("count"), "common-lines"
        ),
        "digest",
    )


def _occurrence_sort_key() -> Column:
    return F.struct(
        F.isnull("key.doc_id").alias("lacks_id"), "key.doc_id", "key.content", "start"
    )


def _find_first_occurrences(
    stretches: DataFrame, *extra_keys: Column | str
) -> DataFrame:
    return stretches.groupBy("digest", *extra_keys).agg(
        F.min(_occurrence_sort_key()).alias("first"), F.count("*").alias("count")
    )


def _find_first_repeated_occurrences(
    stretches: DataFrame, *extra_keys: str
) -> DataFrame:
    return materialize(
        _find_first_occurrences(stretches, *extra_keys)
        .filter("count > 1")
        .drop("count"),
        "first-stretches",
    )


def _find_duplicate_occurrences(
    stretches: DataFrame, first_occurrences: DataFrame, *extra_keys: str
) -> DataFrame:
    duplicates = stretches.join(first_occurrences, ["digest", *extra_keys]).filter(
        _occurrence_sort_key() > F.col("first")
    )
    run = F.struct("start", "end", F.col("first.doc_id").cast("long").alias("source"))
    return duplicates.select("key", run.alias("run"))


def _collect_runs_by_document(runs: DataFrame, name: str) -> DataFrame:
    return runs.groupBy("key").agg(F.collect_set("run").alias(name))


def _find_duplicate_passages(
    texts: DataFrame, fingerprints: DataFrame, window: int
) -> DataFrame:
    """Return word ranges that together cover exactly the duplicate occurrences of every ``window``-word sequence.

    A span identical to an earlier one is returned in full. Window-level comparison is needed only when distinct
    spans share a fingerprint, as at passage boundaries, and uses only the first occurrence of each.
    """

    def hash_windows(batch: pa.Array, spans: pa.Array) -> pa.Array:
        _, words, offsets = _split_lines_and_words(batch)
        windows = hash_span_windows(
            words.values, words.offsets.to_numpy()[offsets], spans, window
        )
        return pa.StructArray.from_arrays([windows], ["windows"])

    spans = fingerprints.select("key", F.inline("spans"))
    spans = materialize(
        _filter_repeated_fingerprints(spans).drop("sharers"), "matched-spans"
    )
    size = (F.col("end") - F.col("start")).alias("size")
    first_occurrences = materialize(
        _find_first_occurrences(spans, "fingerprint", size), "first-spans"
    )
    candidate_spans = _filter_repeated_fingerprints(first_occurrences).selectExpr(
        "struct(first.doc_id, first.content) AS key",
        f"struct(first.start, first.start + size AS end, fingerprint, sharers > {SPANS_PER_ROW} AS is_common) AS run",
    )
    candidate_spans = materialize(
        _collect_runs_by_document(candidate_spans, "spans"), "unequal-spans"
    )
    _, candidate_texts = split_by_bloom_filter(texts, candidate_spans.select("key"))
    windows = map_batches(
        candidate_texts.join(candidate_spans, "key"),
        hash_windows,
        _WINDOWS,
        utf8("text"),
        "spans",
    )
    windows = materialize(windows.select("key", F.inline("windows")), "word-windows")
    common_windows = windows.filter("is_common").selectExpr(
        "*", f"start + {window} AS end", "digests AS digest"
    )
    return (
        _find_duplicate_occurrences(
            spans, first_occurrences.filter("count > 1"), "fingerprint"
        )
        .union(_find_duplicate_windows_by_row(windows.filter("NOT is_common"), window))
        .union(
            _find_duplicate_occurrences(
                common_windows,
                _find_first_repeated_occurrences(common_windows, "fingerprint"),
                "fingerprint",
            )
        )
    )


def _find_duplicate_windows_by_row(spans: DataFrame, window: int) -> DataFrame:
    """Group spans into one row per fingerprint. Each span's duplicate windows all overlap and form one output range."""

    def find_repeats(digests: list[bytes]) -> tuple:
        return (list(find_repeated_windows(digests)),)

    span = F.struct(_occurrence_sort_key().alias("place"), "digests")
    groups = spans.groupBy("fingerprint").agg(
        F.sort_array(F.collect_set(span)).alias("spans")
    )
    schema = "repeats array<struct<span: int, first: int, last: int, source: int>>"
    repeats = map_rows(
        groups.selectExpr("spans.place AS places", "spans.digests"),
        find_repeats,
        schema,
        "digests",
    )
    return repeats.select("places", F.inline("repeats")).selectExpr(
        "struct(places[span].doc_id AS doc_id, places[span].content AS content) AS key",
        f"""struct(places[span].start + first AS start, places[span].start + last + {window} AS end,
                   bigint(places[source].doc_id) AS source) AS run""",
    )


def _merge_ranges(stretches: list[_Range]) -> list[_Range]:
    """Merge adjacent or overlapping ranges, keeping the source of the first."""
    merged = []
    for start, end, source in sorted(stretches, key=itemgetter(0)):
        if not merged or start > merged[-1][1]:
            merged.append((start, end, source))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end, merged[-1][2])
    return merged


def _remove_word_ranges(line: bytes, bounds: list[int]) -> bytes:
    """Remove word ranges from a line. ``bounds`` holds alternating start and end indices."""
    is_space = np.frombuffer((b" " + line + b" .").translate(_IS_SPACE), bool)
    # The appended sentinel word provides the offset past the line's last word.
    offsets = (is_space[:-1] > is_space[1:]).nonzero()[0][[0, *bounds, -1]].tolist()
    remaining_text = b"".join(
        line[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return line[: offsets[0]] + remaining_text.rstrip() + line[len(line.rstrip()) :]


def _remove_passages(
    lines: list[bytes], passages: list[_Range]
) -> tuple[list[_Range], dict[int, bytes]]:
    """Return ranges for the lines fully covered by a passage, and the remaining text of partially covered lines."""
    offsets = [0, *accumulate(len(line.split()) for line in lines)]
    full_line_ranges = []
    bounds_by_line = defaultdict(list)
    for start, end, source in passages:
        for i in range(bisect_right(offsets, start) - 1, bisect_left(offsets, end)):
            if start <= offsets[i] and offsets[i + 1] <= end:
                full_line_ranges.append((i, i + 1, source))
            else:
                bounds_by_line[i] += (
                    max(start, offsets[i]) - offsets[i],
                    min(end, offsets[i + 1]) - offsets[i],
                )
    return full_line_ranges, {
        i: _remove_word_ranges(lines[i], bounds) for i, bounds in bounds_by_line.items()
    }


def _remove_duplicate_ranges(
    text: bytes | None, stretches: list[_Range], passages: list[_Range]
) -> tuple:
    """Merge a document's duplicate line ranges into runs, and remove those runs and its duplicate passages."""
    if text is None:
        return None, 0, 0, [], []
    lines = text.split(b"\n")
    line_numbers = [number for number, line in enumerate(lines) if line.strip()]
    passages = _merge_ranges(passages)
    full_line_ranges, partial_lines = (
        _remove_passages([lines[number] for number in line_numbers], passages)
        if passages
        else ([], {})
    )
    for i, line in partial_lines.items():
        lines[line_numbers[i]] = line
    merged = _merge_ranges(sorted(stretches, key=itemgetter(1)) + full_line_ranges)
    runs = [
        (line_numbers[start], line_numbers[end - 1], source)
        for start, end, source in merged
    ]
    output_lines, cursor = [], 0
    for first, last, _ in runs:
        output_lines += lines[cursor:first]
        cursor = last + 1
    deduplicated_text = b"\n".join(output_lines + lines[cursor:]).decode(
        errors="replace"
    )
    word_ranges = [(start, end - 1, source) for start, end, source in passages]
    return (
        deduplicated_text,
        len(line_numbers),
        sum(end - start for start, end, _ in merged),
        runs,
        word_ranges,
    )


def _ranges_from_arrow(list_array: pa.Array) -> list[list[_Range]]:
    """Convert each row to a list of ranges, empty for nulls. Columnar reads are much faster than ``to_pylist``."""
    starts, ends, sources = list_array.flatten().flatten()
    source_ids = sources.fill_null(0).to_numpy().astype(object)
    source_ids[sources.is_null().to_numpy(zero_copy_only=False)] = None
    ranges = list(zip(starts.to_numpy().tolist(), ends.to_numpy().tolist(), source_ids))
    return [
        ranges[a:b]
        for a, b in pairwise(
            [0, *list_array.value_lengths().fill_null(0).to_numpy().cumsum().tolist()]
        )
    ]


def _remove_duplicate_ranges_batch(
    output_type: pa.StructType, texts: pa.Array, stretches: pa.Array, passages: pa.Array
) -> pa.Array:
    results = map(
        _remove_duplicate_ranges,
        texts.to_numpy(zero_copy_only=False),
        _ranges_from_arrow(stretches),
        _ranges_from_arrow(passages),
    )
    return pa.array(list(results), output_type)
