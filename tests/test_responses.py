"""Tests for response parsing. All model outputs are synthetic, and many are intentionally malformed."""

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.operators.responses import extract_responses

_MODEL_OUTPUTS = [
    '{"action":"query","sql":"SELECT 1","reply":"ok"}',
    ' \r\n{"action":"query","sql":" "}\t',
    '{"action":"query","sql":"SELECT 1","sql":null}',
    '{"action":"chat","action":"query","sql":"\\u0053\\n"}',
    '{"Action":"query","SQL":"SELECT 1","reply":5}',
    '{"action":["query"],"sql":{"a":1,"a":2},"reply":"kept"}',
    '{"notes":{"action":"query","a":1,"a":2},"reply":"{}"}',
    '{"action":"query","sql":"SELECT 1"} thanks',
    '{"action":"query","sql":"SELECT 1"}{}',
    '{"action":"query","sql":"SELECT 1"},{}',
    '{"action":"query","sql":"SELECT 1"},{}] tail',
    '{"action":"query","sql":"SELECT 1",}',
    '{"action":"query","sql":"SELECT 1","n":NaN}',
    '{"action":"query","sql":"SELECT 1","n":01}',
    '{"action":"query","sql":"SELECT\t1"}',
    '{"action":"query","sql":"SELECT 1"',
    '{"action":"query","sql":"SELECT 1"}}',
    '{"action":"query","notes":{"sql":"SELECT 1"}',
    '{"action":"query","sql":"SELECT 1}',
    '[{"action":"query","sql":"SELECT 1"}',
    '{"action":"query","sql":"SELECT 1","__seal":"x"}',
    '{action:"query"}',
    "{'action':'query','sql':'SELECT 1'}",
    '```json\n{"action":"query","sql":"SELECT 1"}\n```',
    '\xa0{"action":"query"}',
    '{/**/"action":"query"}',
    "[{}]",
    '"{}"',
    "null",
    "",
]


def _reject_json_constant(name):
    raise ValueError(name)


def _parse_in_python(text):
    try:
        parsed = json.loads(text, parse_constant=_reject_json_constant)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "chat", "", text, False
    action, sql, reply = (
        value if isinstance(value := parsed.get(name), str) else None
        for name in ("action", "sql", "reply")
    )
    return action, sql, reply or "", action == "query" and bool(sql)


def _assert_matches_python_parser(frame, texts):
    outputs = frame(
        "output_text string, error_text string", *((text, None) for text in texts)
    )
    assert extract_responses(outputs).drop("kind").collect() == list(
        map(_parse_in_python, texts)
    )


def test_parses_only_a_single_strict_json_object(frame):
    _assert_matches_python_parser(frame, _MODEL_OUTPUTS)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 50), st.integers(0, 2), st.text('{}[]",:\\ 1e-n', max_size=2)
        ),
        min_size=100,
        max_size=100,
    )
)
def test_fuzzed_outputs_match_python_parser(frame, edits):
    valid = _MODEL_OUTPUTS[0]
    _assert_matches_python_parser(
        frame,
        [
            valid[:pos] + inserted + valid[pos + num_removed :]
            for pos, num_removed, inserted in edits
        ],
    )


def test_model_error_takes_precedence_over_output(frame):
    outputs = frame(
        "output_text string, error_text string",
        (_MODEL_OUTPUTS[0], "busy"),
        (None, ""),
        (None, None),
    )
    assert extract_responses(outputs).collect() == [
        ("chat", "", "Error calling LLM: busy", False, "model_error"),
        ("chat", "", "Error calling LLM: ", False, "model_error"),
        ("chat", "", "", False, "unparsed"),
    ]
