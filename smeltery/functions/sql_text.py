"""Quoting and escaping of SQL identifiers and string literals.

Operators that apply an expression to every column of a table build it as a SQL string, because one
``selectExpr`` is far cheaper than several JVM calls per column.
"""

from __future__ import annotations

from collections.abc import Iterable


def quote(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Format ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def make_unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Return column names based on ``names`` that do not collide with each other or with ``taken``.

    Spark compares names case-insensitively. A duplicate name is suffixed with its position, and an
    empty name becomes ``_c<position>``.
    """
    used_names = {name.lower() for name in taken}
    result = []
    for position, name in enumerate(names):
        name = name or f"_c{position}"
        while name.lower() in used_names:
            name = f"{name}_{position}"
        used_names.add(name.lower())
        result.append(name)
    return result
