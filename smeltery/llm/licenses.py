"""Detect license texts and notices by aligning documents to templates with patience diff."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise, takewhile

from pyspark.sql import DataFrame

from smeltery.llm.license_templates import CATEGORIES, TEMPLATES, LicenseTemplate
from smeltery.llm.rows import map_rows, utf8
from smeltery.llm.words import tokenize_words, word_offsets

MIN_COVERAGE = 0.8

_SCHEMA = """
    license string, category string, coverage double,
    license_spans array<struct<license: string, category: string, coverage: double, start: long, end: long>>"""

Pair = tuple[int, int]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Scan ``text`` and append ``license_spans`` plus the effective ``license``, ``category`` and ``coverage``.

    At each occurrence of a template's first required phrase, the surrounding words are aligned to the template.
    Coverage is the fraction of template words aligned, so matching tolerates differences in case, punctuation,
    line breaks and a few words. Overlapping matches are resolved by score: aligned words minus missing words.

    The effective license is the most restrictive match, with ties going to the earliest. "All rights reserved"
    applies only if no other license matches. Rows with no match, including null or empty texts, get an empty
    span list and nulls in the other three columns. Each row is scanned independently and in full, in linear
    time and without a shuffle. Duplicate rows are preserved, empty input yields empty output, and existing
    columns with the four output names are overwritten.
    """
    templates_by_required_words = defaultdict(list)
    for template in templates:
        tokenized = _TokenizedTemplate(template)
        templates_by_required_words[tokenized.required_words].append(tokenized)
    vocabulary = frozenset().union(*templates_by_required_words)

    def scan_text(text: bytes) -> tuple:
        # Normalize the British spelling. Both spellings have the same length, so offsets are preserved.
        words = tokenize_words(text.replace(b"icence", b"icense"))
        present = vocabulary.intersection(words)
        candidates = [
            tokenized
            for required, group in templates_by_required_words.items()
            if required <= present
            for tokenized in group
        ]
        matches = (
            sorted(_find_best_matches(words, candidates, min_coverage))
            if candidates
            else []
        )
        if not matches:
            return None, None, None, []
        starts, ends = word_offsets(text)
        spans = [
            (*license_info, starts[first], ends[last])
            for first, last, *license_info in matches
        ]
        eligible_spans = [span for span in spans if span[1] != "reserved"] or spans
        return (
            *max(eligible_spans, key=lambda span: CATEGORIES.index(span[1]))[:3],
            spans,
        )

    return map_rows(docs, scan_text, _SCHEMA, utf8("text"))


class _TokenizedTemplate:
    """A tokenized license template with the word ranges of its required phrases."""

    def __init__(self, template: LicenseTemplate) -> None:
        self.license = template.license
        self.category = template.category
        self.words: list[bytes] = []
        self.phrases: list[range] = []
        for part_index, part in enumerate(re.split("[{}]", template.text)):
            start = len(self.words)
            self.words += tokenize_words(part.encode())
            if part_index % 2 and len(self.words) > start:
                self.phrases.append(range(start, len(self.words)))
        if not self.phrases or self.category not in CATEGORIES:
            raise ValueError(
                f"The template of {self.license} needs a phrase in braces and one of {CATEGORIES}."
            )
        self.seed = self.words[self.phrases[0].start : self.phrases[0].stop]
        self.required_words = frozenset(
            self.words[index] for phrase in self.phrases for index in phrase
        )

    def aligned_at(self, words: list[bytes], position: int) -> list[int]:
        """Return aligned indices in ``words`` for a seed at ``position``; empty unless all required phrases match."""
        seed_range = self.phrases[0]
        seed_end = position + len(self.seed)
        if words[position:seed_end] != self.seed:
            return []
        prefix = range(seed_range.start)
        suffix = range(seed_range.stop, len(self.words))
        pairs = [
            *align(
                words,
                self.words,
                range(max(position - _max_span_words(prefix), 0), position),
                prefix,
            ),
            *zip(range(position, seed_end), seed_range),
            *align(
                words,
                self.words,
                range(seed_end, min(seed_end + _max_span_words(suffix), len(words))),
                suffix,
            ),
        ]
        offsets = {
            template_pos: text_pos - template_pos for text_pos, template_pos in pairs
        }
        for phrase in self.phrases:
            if phrase.start not in offsets or any(
                offsets.get(pos) != offsets[phrase.start] for pos in phrase
            ):
                return []
        return [text_pos for text_pos, _ in pairs]


def _max_span_words(template_range: range) -> int:
    """Return the maximum number of document words that a template range may span."""
    return len(template_range) * 3 // 2 + 3


def _find_best_matches(
    words: list[bytes], templates: list[_TokenizedTemplate], min_coverage: float
) -> Iterator[tuple]:
    """Yield (first word, last word, license, category, coverage) per match, skipping seeds inside a better match."""
    templates_by_seed_word = defaultdict(list)
    for template in templates:
        templates_by_seed_word[template.seed[0]].append(template)
    matches = []
    for position, word in enumerate(words):
        for template in templates_by_seed_word.get(word, ()):
            aligned = template.aligned_at(words, position)
            if (
                aligned
                and (coverage := len(aligned) / len(template.words)) >= min_coverage
            ):
                cost = len(template.words) - 2 * len(aligned)
                matches.append(
                    (
                        cost,
                        position,
                        aligned[0],
                        aligned[-1],
                        template.license,
                        template.category,
                        coverage,
                    )
                )
    covered_positions = set()
    for _, position, first, last, *license_info in sorted(matches):
        if position not in covered_positions:
            covered_positions.update(range(first, last + 1))
            yield first, last, *license_info


def align(
    text: Sequence, template: Sequence, text_range: range, template_range: range
) -> list[Pair]:
    """Return the ordered index pairs of matching words in two ranges, using Bram Cohen's patience diff.

    The anchors are the longest increasing subsequence of the words that are unique in both ranges.
    Gaps between anchors are aligned the same way, since a word repeated in the full range may be
    unique within a gap. A gap with no anchors falls back to its common prefix, or else its common suffix.
    """

    def is_equal(pair: Pair) -> bool:
        return text[pair[0]] == template[pair[1]]

    pairs, gaps = [], [(text_range, template_range)]
    while gaps:
        left, right = gaps.pop()
        if not (left and right):
            continue
        template_positions = _unique_word_positions(template, right)
        unique_pairs = [
            (pos, template_positions[word])
            for word, pos in _unique_word_positions(text, left).items()
            if word in template_positions
        ]
        anchors = (
            longest_increasing_subsequence(unique_pairs)
            or list(takewhile(is_equal, zip(left, right)))
            or sorted(takewhile(is_equal, zip(reversed(left), reversed(right))))
        )
        if anchors:
            pairs += anchors
            bounds = [
                (left.start - 1, right.start - 1),
                *anchors,
                (left.stop, right.stop),
            ]
            gaps += [
                (range(a + 1, next_a), range(b + 1, next_b))
                for (a, b), (next_a, next_b) in pairwise(bounds)
            ]
    return sorted(pairs)


def _unique_word_positions(words: Sequence, word_range: range) -> dict:
    counts = Counter(words[word_range.start : word_range.stop])
    return {words[pos]: pos for pos in word_range if counts[words[pos]] == 1}


def longest_increasing_subsequence(pairs: list[Pair]) -> list[Pair]:
    """Return the longest subsequence of pairs with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        pair, chain = chain
        longest.append(pair)
    return longest[::-1]
