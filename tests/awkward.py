"""Small input tables in which nearly every row is an edge case.

All people, messages and model outputs are synthetic test data, and some text is intentionally corrupted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import date, datetime
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.tables import SCHEMAS

NAN, INFINITY = float("nan"), float("inf")


def march_datetime(
    day: int, hour: int = 0, minute: int = 0, microsecond: int = 0
) -> datetime:
    """Return a naive datetime in March 2025. New York has a DST gap from 2:00 to 3:00 on March 9."""
    return datetime(2025, 3, day, hour, minute, 0, microsecond)


def write_table(path: Path, schema: str, rows: list[tuple]) -> None:
    """Write ``rows`` to a single Parquet file, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip_longest(arrow_schema.names, row)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, arrow_schema), path)


def write_tables(data_dir: Path, tables: Mapping[str, list[tuple]]) -> str:
    """Write input tables to ``data_dir`` and return its path."""
    for name, rows in tables.items():
        write_table(data_dir / f"{name}.parquet", SCHEMAS[name], rows)
    return str(data_dir)


def query_output(sql: object, reply: object = "Here.") -> str:
    """Build a JSON model output with a ``query`` action for ``sql``."""
    return json.dumps({"action": "query", "sql": sql, "reply": reply})


_SPEC = ("8 GB", "256 GB")
_PRODUCTS = [
    (
        1,
        " ACME ",
        "X1",
        "RED",
        *_SPEC,
        "4.505",
        "100",
        "120",
        march_datetime(9, 1, 30),
        march_datetime(9, 2, 30, 1),
        'a,"b"\nc',
    ),
    (
        1,
        "ACME",
        "X1 ",
        "RED",
        *_SPEC,
        "4.505",
        "100",
        "120",
        march_datetime(9, 1, 30),
        march_datetime(9, 2, 30, 1),
        'a,"b"\nc',
    ),
    (
        1,
        "ZEN",
        "X1",
        "RED",
        *_SPEC,
        "1",
        "90",
        "120",
        march_datetime(20),
        march_datetime(22),
    ),
    (
        2,
        "ACME",
        "X1",
        "BLUE",
        *_SPEC,
        "4.504",
        "100.00",
        "1.2e2",
        march_datetime(9, 2, 15),
        march_datetime(9, 5),
    ),
    (
        2,
        "ACME",
        "X1",
        "BLUE",
        *_SPEC,
        "4.504",
        "1",
        "120",
        march_datetime(8),
        march_datetime(25),
    ),
    (
        3,
        "acme",
        "",
        None,
        "8 gb",
        "256GB",
        "43",
        "1,299",
        "N/A",
        None,
        march_datetime(12, 12),
    ),
    (
        4,
        "acme",
        None,
        "",
        "8 GB\t",
        "256 GB",
        "9.994",
        "NaN",
        "",
        march_datetime(12),
        None,
        "\r\n\\ \t",
    ),
    (
        5,
        "",
        "É",
        "e\u0301",
        "1 TB",
        "\xa01 TB",
        "9.995",
        "-0.505",
        "\t.5\n",
        march_datetime(25),
        march_datetime(25, 1),
    ),
    (
        6,
        None,
        "\U0001f4f1",
        None,
        None,
        None,
        "0.994",
        "9999999999999999.99",
        "-1",
        march_datetime(26),
        march_datetime(26, 1),
    ),
    (
        6,
        None,
        "\uffff",
        None,
        None,
        None,
        "5.005",
        "9999999999999999.99",
        "-1",
        march_datetime(26),
        march_datetime(26, 1),
        "#",
    ),
    (
        7,
        "  ",
        "Q",
        None,
        None,
        None,
        "+5.",
        "99999999999999999999",
        "0",
        march_datetime(1),
        march_datetime(1, 1, 0, 1),
        "  ",
    ),
    (
        8,
        "OLD",
        "Q",
        None,
        None,
        None,
        "4,3",
        "10",
        "10",
        march_datetime(2),
        march_datetime(2, 1),
    ),
    (
        8,
        "NEW",
        "Q",
        None,
        None,
        None,
        "3",
        "9",
        "10",
        march_datetime(15),
        march_datetime(17),
    ),
    (
        8,
        "NEW",
        "Q",
        None,
        None,
        None,
        "3",
        "10",
        "10",
        march_datetime(15),
        march_datetime(30),
    ),
    (
        None,
        "ZEN",
        "Z",
        None,
        None,
        None,
        "5",
        "7",
        "7",
        march_datetime(3),
        march_datetime(3),
    ),
    (None, None, "Z"),
    (-(2**63), "ZEN", "Z", "RED", None, None, "5", "7", "7"),
    (),
    (),
]
_ADA = ("Ada@x.example", "+1", "lead", march_datetime(1), march_datetime(2))
_CONTACTS = [
    (1, 10, " Ada ", *_ADA, 9.0, None, {"city": " A "}, ["a"], {"k": "1", "l": None}),
    (1, 10, "Ada", *_ADA, 1.0, None, {"city": "B"}, [None], {"l": None, "k": "1"}),
    (1, 11, "Ada", None, "+1", "lead", march_datetime(14), march_datetime(15)),
    (1, 11, "Ada", "", "+1", None, march_datetime(13), march_datetime(28)),
    (2, 20, "   ", " ada@X.example", None, None, None, march_datetime(9, 2), NAN),
    (3, None, "\tBo", "+2", "", "Lead", march_datetime(5), None),
    (3, None, "\tBo", "+2", "", "lead", march_datetime(5), march_datetime(12)),
    (4, 99, "Cy", "", "+2"),
    (
        None,
        10,
        "Di",
        "di@x.example",
        "+1",
        None,
        march_datetime(5),
        march_datetime(5, 1),
    ),
    (None, None, None, None, None, None, None, None, NAN),
    (),
]
_ACCOUNTS = [
    (
        -(2**63),
        10,
        " Main ",
        "basic",
        Decimal("-0.50"),
        True,
        date(1999, 12, 31),
        march_datetime(9, 2, 30, 123456),
    ),
    (5, 10, "", None, Decimal("0.00"), False),
    (6, None, "Né\u0301 \U0001f4f1", "plus\xa0"),
    (7, 20),
    (2**63 - 1, 77, "x" * 40_000, " "),
]
_REQUESTS = [
    (1, march_datetime(9, 1, 59), "query", "Top sellers, top 5!", [1.0, 0.0]),
    (1, march_datetime(9, 1, 59), "query", "Top sellers, top 5!", [1.0, 0.0]),
    (2, march_datetime(9, 2), "query", " ", [0.0, 0.0]),
    (3, march_datetime(10), "query", " top SELLERS, TOP 5! ", [3.0, 4.0, 12.0]),
    (4, march_datetime(10), "query", "Çà va? 雲 ٤٢ x² \U0001f44b", None),
    (5, march_datetime(13, 23, 55), "query", "negative", [-1.0, None]),
    (6, march_datetime(17), "query", "not a number", [NAN, 1.0]),
    (7, march_datetime(25), "query", "long " * 1000, []),
    (8, march_datetime(25), "query", "never answered", [INFINITY]),
    (9, march_datetime(25), "etl", None, None),
    (10, march_datetime(25), "QUERY", "shouting", [1.0]),
    (11, march_datetime(25), "query", "", [1.0]),
    (12, march_datetime(25), None, "no action"),
    (13, march_datetime(25), "query", None),
    (14, march_datetime(26), "query", "remove it", [0.5, 0.5]),
]
_OUTPUTS = [
    (1, 1, march_datetime(9, 1, 58), None, "busy"),
    (
        2,
        1,
        march_datetime(9, 2, 14),
        query_output(
            "SELECT brand, model, color, profit FROM gold ORDER BY product_id;"
        ),
    ),
    (
        3,
        2,
        march_datetime(9, 2, 15, 1),
        '\n{"action": "chat", "sql": "SELECT 1", "reply": "caf\\u00e9"}\t',
    ),
    (4, 3, march_datetime(10), query_output("SELECT 1") + " thanks"),
    (5, 4, march_datetime(10, 0, 1), query_output("SELECT 1"), "timed out"),
    (6, 5, march_datetime(14, 0, 5), query_output(7, reply=["a"])),
    (7, 6, march_datetime(13), "{}"),
    (
        8,
        7,
        march_datetime(25, 0, 1),
        query_output("SELECT brand FROM gold WHERE false", reply=None),
    ),
    (9, 9, march_datetime(25, 0, 2), query_output("SELECT count(*) AS n FROM gold")),
    (10, 14, march_datetime(26, 0, 1), query_output("DROP TABLE gold")),
    (11, 404, march_datetime(27), "{'action': 'query', 'sql': 'SELECT 1'}"),
    (12, 404, march_datetime(27), f"[{query_output('SELECT 1')}]"),
    (13, 404, march_datetime(27), "null"),
    (14, 404, march_datetime(27), ""),
    (15, 404, march_datetime(27), None),
    (16, 404, march_datetime(27), query_output("")),
]
_EXAMPLE_ROWS = [
    (5, "top sellers", "ACME", 'X1 6.7"', "10", [2.0, 0.0]),
    (3, "top sellers", "Zén", None, None, [1.0, 0.0]),
    (1, "no vector", None, None, None, None),
    (2, "?", None, None, None, [0.0]),
    (4, "short", None, None, None, [1.0]),
    (6, "upward", None, None, None, [None, 1.0]),
    (7, "broken", None, None, None, [INFINITY, 1.0]),
]
_RUN_ROWS = [
    ("s1", "to-silver", "silver_table", "STARTED", march_datetime(9, 1, 30), "a"),
    ("s1", "to-silver", "silver_table", "STARTED", march_datetime(9, 1, 40), "a"),
    ("s1", "to-silver", "silver_table", "FAILED", march_datetime(9, 2), "a", 99),
    (
        "s1",
        "to-silver",
        "silver_table",
        "SUCCEEDED",
        march_datetime(9, 2, 30, 500_000),
        "a",
        5,
    ),
    (
        "s1",
        "to-silver",
        "silver_table",
        "SUCCEEDED",
        march_datetime(9, 2, 30, 500_000),
        "a",
        7,
    ),
    ("s2", "to-silver", "silver_table", "STARTED", march_datetime(9, 2), "a"),
    ("s2", "to-silver", "silver_table", "SUCCEEDED", march_datetime(9, 2, 10), "a"),
    ("s3", "to-silver", "silver_table", "SUCCEEDED", march_datetime(9, 1), "a", 1),
    ("s3", "to-silver", "silver_table", "STARTED", march_datetime(20), "a"),
    ("s4", "to-silver", "silver_table", "STARTED", march_datetime(9), "a"),
    ("s5", "to-silver", "silver_table", "FAILED", march_datetime(30), "a"),
    ("g1", "to-gold", "gold_table", "STARTED", march_datetime(9, 2), "a"),
    ("g1", "to-gold", "gold_table", "SUCCEEDED", march_datetime(17), "a", 3),
    ("g1", "to-gold", "gold_table", "FAILED", march_datetime(17), "a"),
    ("g2", "to-gold", "gold_table", "STARTED", march_datetime(9, 2, 10), "a"),
    ("g2", "to-gold", "gold_table", "STARTED", march_datetime(9, 2, 10), "A"),
    ("g3", "to-gold", "gold_table", "STARTED", march_datetime(31), "a"),
    ("g4", "to-gold", "gold_table", "started", march_datetime(9, 2), "a"),
    ("NA", "crawl-gold", "NA", "STARTED", march_datetime(31, 0, 15), "a"),
]

EDGE_CASE_ROWS = {
    "phone_products": _PRODUCTS,
    "crm_contacts": _CONTACTS,
    "db_accounts": _ACCOUNTS,
    "chat_requests": _REQUESTS,
    "model_outputs": _OUTPUTS,
    "prompt_examples": _EXAMPLE_ROWS,
    "run_log": _RUN_ROWS,
}
