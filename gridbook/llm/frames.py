"""Helpers for adding result columns to a DataFrame with an arbitrary schema."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.functions.sql import quoted

ColumnBuilder = Callable[[Column], Mapping[str, Column]]

DIGEST_BYTES = 16
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def column(name: str) -> Column:
    """Return the column with this exact name, which may contain dots or spaces."""
    return F.col(quoted(name))


def make_temp_column_names(df: DataFrame, *base_names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of ``df``."""
    existing_names, prefix = {name.lower() for name in df.columns}, "_"
    while any(prefix + base_name in existing_names for base_name in base_names):
        prefix += "_"
    return [prefix + base_name for base_name in base_names]


def digest(text: Column) -> Column:
    """Return a truncated SHA-256 hash to shuffle in place of the text, or null if the text is null."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 2 * DIGEST_BYTES))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action. Intended for steps that stage their results."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def with_derived_columns(
    df: DataFrame, value: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from ``value``, which is evaluated once per row."""
    (value_col,) = make_temp_column_names(df, "value")
    return (
        df.withColumn(value_col, value)
        .withColumns(dict(build_columns(F.col(value_col))))
        .drop(value_col)
    )


def with_lookup_columns(
    df: DataFrame, key: Column, lookup_df: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left-join ``lookup_df``, matching ``key`` to its first column, and add the columns from ``build_columns``.

    ``build_columns`` receives the remaining lookup columns as a struct, or null for unmatched rows.

    ``lookup_df`` should be staged. Both sides of the join are then plain shuffles, so adaptive query execution can
    split a hot key across tasks, and a broadcast join is chosen only based on the table's actual size.
    """
    key_col, match_col = make_temp_column_names(df, "key", "found")
    packed_df = lookup_df.select(
        F.col(lookup_df.columns[0]).alias(key_col),
        F.struct(*lookup_df.columns[1:]).alias(match_col),
    )
    joined_df = df.withColumn(key_col, key).join(packed_df, key_col, "left")
    return joined_df.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )
