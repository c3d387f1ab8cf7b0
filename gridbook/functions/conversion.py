"""Parse raw field strings into typed values, and convert those values to their storage types.

The functions return SQL strings: a load converts dozens of columns, and one ``selectExpr`` is planned
much faster than the equivalent ``Column`` trees.
"""

from collections.abc import Mapping
from enum import Enum
from typing import NamedTuple

# The Spark type of each XML Schema type that a field may declare.
SQL_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "date": "date",
    "dateTime": "timestamp_ntz",
    "byte": "tinyint",
    "short": "smallint",
    "int": "int",
    "nonNegativeInteger": "decimal(20,0)",
    "float": "float",
    "double": "double",
    "decimal": "double",
}
INTEGER_TYPES = ("byte", "short", "int", "nonNegativeInteger")
REAL_TYPES = ("float", "double", "decimal")

# Spark's casts are lenient ('2020' is a date, '1f' a float), so validate strings against a regex first.
INTEGER_PATTERN = r"\s*[+-]?\d+\s*"
REAL_PATTERN = r"\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*"
DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
TIMESTAMP_PATTERN = DATE_PATTERN + r"T\d\d:\d\d:\d\d(?:\.\d+)?"
UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


class FlagReading(str, Enum):
    """How boolean fields are parsed."""

    MEANING = "meaning"
    """``0`` and ``false`` are false; any other text is true."""

    PRESENCE = "presence"
    """Any text is true, even ``0``. This reproduces databases that older loaders filled."""


def matches(expr: str, pattern: str) -> str:
    """Build a SQL predicate that checks whether ``expr`` fully matches ``pattern``."""
    return rf"{expr} RLIKE r'\A{pattern}\z'"


def build_cast_sql(
    expr: str,
    xsd_type: str,
    boolean_mode: FlagReading = FlagReading.MEANING,
    drop_offsets: bool = False,
    bare_days: bool = False,
) -> str:
    """Build SQL that casts the string expression ``expr`` to ``xsd_type``, yielding null for invalid values.

    Timestamps are stored without a time zone, so one with a UTC offset is invalid unless ``drop_offsets`` is set.
    With ``bare_days``, a date-only value is accepted as a timestamp at midnight.
    """
    if xsd_type == "dateTime" and drop_offsets:
        expr = rf"regexp_replace({expr}, r'{UTC_OFFSET_PATTERN}\z', '')"
    if xsd_type == "string":
        return expr
    if xsd_type == "boolean":
        return (
            f"{expr} != ''"
            if boolean_mode == FlagReading.PRESENCE
            else f"{expr} NOT IN ('0', 'false')"
        )

    cast_sql = f"try_cast({expr} AS {SQL_TYPES[xsd_type]})"
    if xsd_type in INTEGER_TYPES:
        is_valid = matches(expr, INTEGER_PATTERN)
        if xsd_type == "nonNegativeInteger":
            is_valid += f" AND {cast_sql} >= 0 AND {cast_sql} < {2**64}"
    elif xsd_type in REAL_TYPES:
        is_valid = matches(expr, REAL_PATTERN)
        cast_sql = f"CAST(try_cast({expr} AS double) AS {SQL_TYPES[xsd_type]})"
    else:
        is_valid = matches(
            expr,
            (
                DATE_PATTERN
                if xsd_type == "date"
                else (
                    f"(?:{TIMESTAMP_PATTERN}|{DATE_PATTERN})"
                    if bare_days
                    else TIMESTAMP_PATTERN
                )
            ),
        )
    return f"IF({is_valid}, {cast_sql}, NULL)"


class StoredType(NamedTuple):
    """A storage type and the SQL template that converts a typed value ``{0}`` to it."""

    sql_type: str
    template: str = "{0}"


StoredTypes = Mapping[str, StoredType]

DECLARED_TYPES: StoredTypes = {
    xsd_type: StoredType(sql_type) for xsd_type, sql_type in SQL_TYPES.items()
}

# Only strings, 64-bit integers and doubles, which every SQL row store supports. Unsigned values from 2^63 up
# keep their bit pattern and wrap around to negative numbers; adding 2^64 restores them.
PLAIN_TYPES: StoredTypes = {
    "string": StoredType("string"),
    "date": StoredType("string", "CAST({0} AS string)"),
    "dateTime": StoredType(
        "string",
        "IF(length(CAST({0} AS string)) > 19, rpad(CAST({0} AS string), 26, '0'), CAST({0} AS string))",
    ),
    "nonNegativeInteger": StoredType(
        "bigint", f"CAST(IF({{0}} < {2**63}, {{0}}, {{0}} - {2**64}) AS bigint)"
    ),
    **dict.fromkeys(
        ("boolean", "byte", "short", "int"), StoredType("bigint", "CAST({0} AS bigint)")
    ),
    **dict.fromkeys(REAL_TYPES, StoredType("double", "CAST({0} AS double)")),
}
