"""Helpers for generating SQL expressions from table specs."""

import json
from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str | None) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    if text is None:
        return "CAST(NULL AS string)"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def collection_literal(value: list | dict, sql_type: str) -> str:
    """Build an array or map literal. Encoding it as JSON leaves a single node to analyse, regardless of size."""
    return f"from_json({literal(json.dumps(value))}, {literal(sql_type)})"


def case_when(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression from ``(condition, value)`` pairs, evaluated in order."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def filled_count(columns: Iterable[str]) -> str:
    """Build SQL that counts the non-null ``columns`` in a row."""
    return f"size(array_remove(array({', '.join(f'{quoted(column)} IS NULL' for column in columns)}), true))"


def unpivot_sql(
    expressions: Mapping[str, str], name_column: str, value_column: str
) -> str:
    """Build a ``stack`` call that unpivots ``expressions`` into one name-value row each."""
    pairs = ", ".join(f"{literal(name)}, {expr}" for name, expr in expressions.items())
    return f"stack({len(expressions)}, {pairs}) AS ({name_column}, {value_column})"
