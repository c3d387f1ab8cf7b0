"""Column helpers for registry data: comma-separated lists, region keys, totals and validation rules."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridbook.functions.sql import literal


def split_distinct(column: str) -> Column:
    """Split a comma-separated string into an array of distinct, trimmed, non-empty values."""
    return F.expr(
        f"array_distinct(array_remove(transform(split(coalesce({column}, ''), ','), e -> trim(e)), ''))"
    )


def municipality_key(region_code: str) -> Column:
    """Derive the registry's 8-digit key from the first five and last three characters of a 12-digit region code."""
    return F.expr(f"concat(left({region_code}, 5), right({region_code}, 3))")


def total(expr: str) -> Column:
    """Sum an expression as a double, returning 0 when there are no non-null values."""
    return F.expr(f"coalesce(sum(CAST({expr} AS double)), 0D)")


def violated_rules(rules: Mapping[str, str]) -> Column:
    """Return an array with the names of the ``rules`` whose SQL condition is true for the row."""
    checks = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in rules.items()
    )
    return F.expr(f"array_compact(array({checks}))")
