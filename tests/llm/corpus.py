"""Synthetic text and edge-case rows for testing the corpus operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
_SYLLABLES = "ka ri to men su la vor ne di pa os el".split()
_STOP_WORDS = "the of and to in a".split()
# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = """
    key document_key node digest count component bits rate language hashes minima positions stretches col pos
    host Path rule verdict license category n_chars N_WORDS kept perplexity contaminated hit_spans removed_runs
    n_shingles component_id ids decoded pii_spans votes turns first total""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate a single line of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with synthetic words."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), num_replacements):
        words[position] = "".join(rng.choices(_SYLLABLES, k=4))
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (901, None, "en"),
    (902, "", None),
    (903, " \t\r\n\v\f", "en"),
    (None, generate_text(904, 60), "en"),
    (None, None, None),
    (905, generate_text(905, 70), None),
    (905, generate_text(905, 70), None),
    (905, generate_text(906, 30), "en"),
    (-(2**63), "É é\u00a0x \U0001f4f1 \0 ǅ İ", "fr"),
    (2**63 - 1, "x" * 200_000, "en"),
    (907, generate_text(907, 30_000), "en"),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators, plus one whose name needs quoting."""
    existing_names = {name.lower() for name in df.columns}
    extra_names = (
        name
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b `c"]
        if name.lower() not in existing_names
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_names))


def assert_extra_columns_preserved(result_df: DataFrame) -> None:
    """Assert that column names are unique and all columns from ``with_conflicting_columns`` are still present."""
    column_names = [name.lower() for name in result_df.columns]
    assert len(set(column_names)) == len(column_names)
    assert set(column_names) >= {*map(str.lower, CONFLICTING_COLUMN_NAMES), "a.b `c"}


def assert_no_python_udfs(result_df: DataFrame) -> None:
    """Assert that the physical plan of ``result_df`` has no Python, pandas or Arrow execution nodes."""
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "Arrow"))
