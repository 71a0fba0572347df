"""Weakly supervised PII detection and redaction, using only built-in Spark functions."""

from __future__ import annotations

import codecs
from collections.abc import Callable
from itertools import groupby
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.pii_labelers import LABELERS, RECOGNIZERS, Candidate, PiiRecognizer
from smeltery.llm.rows import append_struct_fields
from smeltery.llm.weak_supervision import (
    TRAINING_EXAMPLES,
    SpanClassifier,
    hash_feature,
    train_classifier,
)

THRESHOLD = 0.6
CONTEXT_CHARACTERS = 32
PII_KINDS = tuple(dict.fromkeys(recognizer.kind for recognizer in RECOGNIZERS))

_UTF32_BYTES = 4


def train_pii_classifier(
    docs: DataFrame, training_examples: int = TRAINING_EXAMPLES
) -> SpanClassifier:
    """Apply the labelers to every candidate span in each ``text`` and train a classifier on their consensus.

    ``training_examples`` caps the training sample size. Labeler reliabilities are estimated from all candidates.
    """
    return _train_on_candidates(docs, _find_candidate_spans(), training_examples)


def _train_on_candidates(
    docs: DataFrame, candidates: Column, training_examples: int
) -> SpanClassifier:
    priors = [labeler.reliability for labeler in LABELERS]
    return train_classifier(
        docs.select(F.inline(candidates)), priors, training_examples
    )


def detect_pii(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Append ``pii_spans``, with each span's ``kind``, ``start``, ``end``, ``probability`` and ``is_certain`` flag.

    The leftmost non-overlapping email addresses, IPv4 addresses, numbers of 12 to 19 digits that pass the Luhn
    check, and ``+`` numbers of 9 to 15 digits are flagged ``is_certain`` and always reported. Any other candidate,
    such as a name, street address, account number or secret, is reported if its probability is at least
    ``threshold``. If no ``classifier`` is given, one is trained on ``docs``.

    Spans are sorted by start, then by ``PII_KINDS`` order; spans of different kinds may overlap. A null or empty
    text has no spans. Each text is scanned independently and in full, in near-linear time and without a shuffle.
    Duplicate rows are preserved, empty input gives empty output, and an existing ``pii_spans`` column is overwritten.
    """
    candidates = _find_candidate_spans()
    classifier = classifier or _train_on_candidates(docs, candidates, TRAINING_EXAMPLES)

    def get_fields(span: Column, *names: str) -> list[Column]:
        return [span[name].alias(name) for name in names]

    def score_span(span: Column) -> Column:
        probability = classifier.probability(span["features"]).alias("probability")
        return F.struct(
            *get_fields(span, "start", "rank", "end", "kind", "is_certain"), probability
        )

    scored = F.transform(candidates, score_span)
    detected = F.filter(
        scored, lambda span: span["is_certain"] | (span["probability"] >= threshold)
    )
    spans = F.transform(
        F.sort_array(detected),
        lambda span: F.struct(
            *get_fields(span, "kind", "start", "end", "probability", "is_certain")
        ),
    )
    return append_struct_fields(docs, F.struct(spans.alias("pii_spans")))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Append ``redacted``: each ``text`` with its ``pii_spans`` replaced by placeholders such as ``<EMAIL>``.

    Overlapping spans merge into one placeholder with the first span's kind. Texts without spans, including null
    and empty ones, are unchanged. Runs in near-linear time for any text length, without a shuffle. Duplicate rows
    are preserved, empty input gives empty output, and an existing ``redacted`` column is overwritten.
    """
    text = F.col("text").cast("string")
    spans = F.col("pii_spans")

    def redact(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # A fixed-width encoding avoids scanning from the start. Prepend a BOM because the decoder strips one.
            chunk = F.substr(
                utf32,
                (start * _UTF32_BYTES + 1).cast("int"),
                ((end - start) * _UTF32_BYTES).cast("int"),
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(utf32) / _UTF32_BYTES)
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    ends = _prefix_scan(spans["end"], F.greatest)
    redacted = _bind_once(
        F.encode(text, "UTF-32"),
        lambda utf32: _bind_once(ends, lambda max_ends: redact(utf32, max_ends)),
    )
    return append_struct_fields(
        docs,
        F.struct(F.when(F.size(spans) > 0, redacted).otherwise(text).alias("redacted")),
    )


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for reuse in ``body``. Spark does not eliminate common subexpressions inside lambdas."""
    return F.transform(F.array(value), body)[0]


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute prefix sums or maxima in O(log n) passes, since appending to an array would copy it every time."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2.0, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return _bind_once(
        numbers,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, scan_step
        ),
    )


def _find_candidate_spans() -> Column:
    """Return all candidate spans in a row's ``text``, with their ``votes`` and ``features``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))

    def concat_non_null(arrays: list[Column]) -> Column:
        return F.flatten(F.filter(F.array(*arrays), lambda spans: spans.isNotNull()))

    groups = [
        F.when(
            text.rlike(prefilter),
            concat_non_null(
                [_match_recognizer(text, recognizer) for recognizer in recognizers]
            ),
        )
        for prefilter, recognizers in groupby(
            RECOGNIZERS, lambda recognizer: recognizer.needs
        )
    ]
    return F.transform(
        concat_non_null(groups),
        lambda span: span.withField("features", _extract_features(span)),
    )


def _match_recognizer(text: Column, recognizer: PiiRecognizer) -> Column:
    """Return a recognizer's matches with labeler votes, or null. Offsets are prefix sums of gap and match lengths."""

    def build_span(value: Column, end: Column, before: Column, after: Column) -> Column:
        span = Candidate(
            value,
            F.right(before, F.lit(CONTEXT_CHARACTERS)),
            F.left(after, F.lit(CONTEXT_CHARACTERS)),
        )
        return F.struct(
            F.lit(recognizer.kind).alias("kind"),
            F.lit(PII_KINDS.index(recognizer.kind)).alias("rank"),
            (end - F.length(value)).cast("long").alias("start"),
            end.cast("long").alias("end"),
            (recognizer.check(value) if recognizer.is_certain else F.lit(False)).alias(
                "is_certain"
            ),
            F.array(*(labeler.vote(recognizer, span) for labeler in LABELERS)).alias(
                "votes"
            ),
            *(field.alias(name) for name, field in span._asdict().items()),
        )

    def locate_spans(matches: Column, gaps: Column) -> Column:
        lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(lengths, add),
            lambda end, i: build_span(matches[i], end, gaps[i], gaps[i + 1]),
        )

    def locate_spans_or_null(matches: Column) -> Column:
        return F.when(
            F.size(matches) > 0,
            _bind_once(
                F.split(text, recognizer.pattern),
                lambda gaps: locate_spans(matches, gaps),
            ),
        )

    return _bind_once(
        F.regexp_extract_all(text, F.lit(recognizer.pattern), 0), locate_spans_or_null
    )


def _extract_features(span: Column) -> Column:
    """Return a span's hashed features: its word shape, first word, adjacent words and labeler votes."""
    word_shape = F.regexp_replace(
        F.regexp_replace(span["value"], r"\p{L}++", "a"), "[0-9]++", "0"
    )
    features = {
        "outline": F.left(word_shape, F.lit(12)),
        "first word": F.regexp_extract(span["value"], r"^\p{L}*+", 0),
        "word before": F.regexp_extract(span["before"], r"(\p{L}++)\P{L}*+$", 1),
        "word after": F.regexp_extract(span["after"], r"\p{L}++", 0),
    }
    hashes = [
        hash_feature(span["kind"], F.lit(name), F.lower(feature))
        for name, feature in features.items()
    ]
    return F.concat(
        F.array(*hashes),
        F.transform(span["votes"], lambda vote, labeler: hash_feature(labeler, vote)),
    )
