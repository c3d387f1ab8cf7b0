"""Read each municipality's key, name and population from the flat census CSV."""

import csv
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.errors import GridbookError
from gridbook.functions.conversion import matches
from gridbook.functions.sql import quoted
from gridbook.functions.values import municipality_key

# CSV header names for the region code, municipality name and population.
SOURCE_COLUMNS = ("1_variable_attribute_code", "1_variable_attribute_label", "value")
CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"'}


def read_census_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return ``ags``, ``municipality`` and ``population`` for each data line of a census file."""
    return _select_census_columns(
        spark.read.options(**CSV_OPTIONS, header=True).csv(path), SOURCE_COLUMNS
    )


def parse_census_lines(lines: DataFrame) -> DataFrame:
    """Parse a census file stored as ``line_no`` and ``line_text`` rows.

    Returns the same columns as ``read_census_csv``, followed by ``line_no``. Data rows are not validated.
    """
    header_row = lines.orderBy("line_no").first()
    header = (
        next(csv.reader([header_row.line_text.lstrip("\ufeff")], delimiter=";"))
        if header_row
        else list(SOURCE_COLUMNS)
    )
    missing = [name for name in SOURCE_COLUMNS if name not in header]
    if missing:
        raise GridbookError(f"the census header lacks {', '.join(missing)}")

    schema = ", ".join(f"column_{index} string" for index in range(len(header)))
    data_lines = lines.where(f"line_no > {header_row.line_no}") if header_row else lines
    parsed_df = data_lines.withColumn(
        "csv", F.from_csv("line_text", schema, CSV_OPTIONS)
    ).select("line_no", "csv.*")
    return _select_census_columns(
        parsed_df,
        [f"column_{header.index(name)}" for name in SOURCE_COLUMNS],
        extra=["line_no"],
    )


def _select_census_columns(
    df: DataFrame, source_columns: Sequence[str], extra: Sequence[str] = ()
) -> DataFrame:
    code, label, value = (f"nullif({quoted(name)}, '')" for name in source_columns)
    is_integer = matches(value, r"[+-]?\d+")
    return df.select(
        municipality_key(code).alias("ags"),
        F.expr(f"{label} AS municipality"),
        F.expr(f"IF({is_integer}, try_cast({value} AS bigint), NULL) AS population"),
        *extra,
    )
