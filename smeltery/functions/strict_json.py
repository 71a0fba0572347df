"""Strict JSON parsing that rejects non-standard input.

Spark's parsers accept single quotes and ``NaN`` and ignore trailing content after the first value. That
could execute SQL from a malformed model response or load only the first of two concatenated records.
Parser options disable the first two behaviors. To detect trailing content, a sentinel field (``_SEAL``)
containing the input's hash is appended. The parser finds the sentinel at the expected position only if
nothing follows the JSON object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from smeltery.functions.sql_text import literal

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SEAL, _MISFIT = "__seal", "__misfit"
_PARSE_OPTIONS = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": _MISFIT}
_SENTINEL_SCHEMA = f"array<struct<{_SEAL}: bigint>>"
_OBJECT_START_PATTERN = r"^[ \t\r\n]*+\{"


def parse_json_fields(text: Column, schema: DataType | str) -> Column:
    """Parse fields of the first JSON value. A field of the wrong type becomes null without affecting the others."""
    return F.from_json(text, schema, _PARSE_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object, ignoring surrounding whitespace."""
    sentinel = F.xxhash64(text)
    with_sentinel = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SEAL}":'), sentinel.cast("string"), F.lit("}]")
    )
    parsed_sentinel = F.get(parse_json_fields(with_sentinel, _SENTINEL_SCHEMA), 1)[
        _SEAL
    ]
    starts_with_brace = text.startswith("{") | text.rlike(_OBJECT_START_PATTERN)
    return F.when(starts_with_brace, parsed_sentinel.eqNullSafe(sentinel)).otherwise(
        False
    )


def parse_json_fields_sql(text: str, schema: str) -> str:
    """Build the SQL equivalent of ``parse_json_fields``, for use in views."""
    options = ", ".join(
        literal(part) for option in _PARSE_OPTIONS.items() for part in option
    )
    return f"from_json({text}, {literal(schema)}, map({options}))"


def is_json_object_sql(text: str) -> str:
    """Build the SQL equivalent of ``is_json_object``, for use in views."""
    with_sentinel = f"""concat('[', {text}, ',{{"{_SEAL}":', xxhash64({text}), '}}]')"""
    parsed_sentinel = (
        f"get({parse_json_fields_sql(with_sentinel, _SENTINEL_SCHEMA)}, 1).{_SEAL}"
    )
    return f"({text} RLIKE {literal(_OBJECT_START_PATTERN)} AND {parsed_sentinel} <=> xxhash64({text}))"


def parse_json_object(text: Column, fields: StructType) -> Column:
    """Parse ``text`` into a struct starting with ``fields``, or return null if it is not exactly one JSON object.

    Most inputs are parsed once, with the sentinel appended as the last field. If that is inconclusive, as
    with malformed JSON, trailing whitespace or type mismatches, the input is validated and parsed separately.
    """
    schema = StructType([*fields]).add(_SEAL, "long").add(_MISFIT, "string")
    sentinel = F.xxhash64(text)
    without_closing_brace = F.left(text.cast("binary"), F.octet_length(text) - 1).cast(
        "string"
    )
    with_sentinel = F.concat(
        without_closing_brace,
        F.lit(f',"{_SEAL}":'),
        sentinel.cast("string"),
        F.lit("}"),
    )
    fast_path = F.when(
        text.endswith("}"), F.array(parse_json_fields(with_sentinel, schema))
    )
    validated = F.filter(
        fast_path, lambda parsed: (parsed[_SEAL] == sentinel) & parsed[_MISFIT].isNull()
    )
    return F.coalesce(
        F.get(validated, 0),
        F.when(is_json_object(text), parse_json_fields(text, schema)),
    )


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` so the optimizer does not inline it into every downstream filter that references it."""
    return F.explode(F.array(expr))


def extract_string_field(field: Column) -> Column:
    """Return the string value of a ``variant`` field, or null if it is not a JSON string."""
    return F.when(F.schema_of_variant(field) == "STRING", field.cast("string"))
