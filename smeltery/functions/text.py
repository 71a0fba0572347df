"""Word tokenization for messages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words (maximal runs of Unicode letters and decimal digits), in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{Nd}]++"), 0)
