"""Table profiling and statistics. Each function runs as one Spark job that scans each table once."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType, StringType

from gridbook.functions.sql import literal, quoted, unpivot_sql
from gridbook.operators.rows import create_small_df, union_all

Tables = Mapping[str, DataFrame]

# A HyperLogLog sketch with 2^12 registers has a standard error of 1.6%.
SKETCH_BITS = 12
SKETCHES_PER_MERGE = 256


def _cast_to_strings_sql(df: DataFrame) -> dict[str, str]:
    """Build SQL that casts each column to a string, preserving equality. Adding zero normalizes -0.0 to 0.0."""
    zero_suffixes = {
        field.name: " + 0" if isinstance(field.dataType, FractionalType) else ""
        for field in df.schema
    }
    return {
        column: f"CAST({quoted(column)}{zero_suffixes[column]} AS string)"
        for column in df.columns
    }


def count_distinct_rows(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``row_count`` and ``distinct_rows`` per non-empty table, using one shared aggregation."""
    serialized_dfs = (
        df.selectExpr(
            f"{literal(name)} AS table_name",
            f"to_json(array({', '.join(_cast_to_strings_sql(df).values())})) AS content",
        )
        for name, df in tables.items()
    )
    row_counts_df = union_all(serialized_dfs).groupBy("table_name", "content").count()
    return row_counts_df.groupBy("table_name").agg(
        F.expr("sum(count) AS row_count"), F.expr("count(*) AS distinct_rows")
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Count the nulls in each column.

    Returns ``table_name``, ``column_name``, ``column_no``, ``column_type``, ``row_count`` and ``null_count``.
    """
    return _profile_columns(tables, lambda column, data_type: [])


def compute_value_statistics(tables: Tables) -> DataFrame:
    """Return the ``count_nulls`` columns plus numeric min and max, max string length and approximate distinct count."""

    def build_metrics(column: str, data_type: DataType) -> list[str]:
        numeric_sql = column if isinstance(data_type, NumericType) else "NULL"
        length_sql = (
            f"length({column})" if isinstance(data_type, StringType) else "NULL"
        )
        hash_sql = f"IF({column} IS NULL, NULL, xxhash64({column}))"
        return [
            f"CAST(min({numeric_sql}) AS double) AS min_number",
            f"CAST(max({numeric_sql}) AS double) AS max_number",
            f"CAST(max({length_sql}) AS bigint) AS max_length",
            f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_BITS})) AS distinct_estimate",
        ]

    return _profile_columns(tables, build_metrics)


def _profile_columns(
    tables: Tables, build_metrics: Callable[[str, DataType], list[str]]
) -> DataFrame:
    def profile_table(name: str, df: DataFrame) -> DataFrame:
        column_structs = []
        for column_no, field in enumerate(df.schema, 1):
            exprs = [
                f"{literal(field.name)} AS column_name",
                f"{column_no} AS column_no",
                f"{literal(field.dataType.simpleString())} AS column_type",
                "count(*) AS row_count",
                f"count(*) - count({quoted(field.name)}) AS null_count",
                *build_metrics(quoted(field.name), field.dataType),
            ]
            column_structs.append(f"struct({', '.join(exprs)})")
        profile_df = df.selectExpr(f"array({', '.join(column_structs)}) AS profile")
        return profile_df.selectExpr(
            f"{literal(name)} AS table_name", "inline(profile)"
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def count_distinct_values(tables: Tables) -> DataFrame:
    """Return ``table_name``, ``column_name``, ``row_count``, ``filled_count`` and exact ``distinct_count`` per column.

    Values are unpivoted into a single string column, so all columns of all tables share one aggregation.
    """

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            unpivot_sql(_cast_to_strings_sql(df), "column_name", "value"),
        )

    spark = next(iter(tables.values())).sparkSession
    zero_counts = (
        (name, column, 0) for name, df in tables.items() for column in df.columns
    )
    value_counts_df = (
        union_all(unpivot_table(*table) for table in tables.items())
        .groupBy("table_name", "column_name", "value")
        .count()
    )
    return (
        union_all(
            [
                value_counts_df,
                create_small_df(
                    spark,
                    zero_counts,
                    "table_name string, column_name string, count bigint",
                ),
            ]
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, 0, count)) AS filled_count"),
            F.expr("count(value) AS distinct_count"),
        )
    )


def compare_tables(sources: Tables, targets: Tables) -> DataFrame:
    """Count each table's source rows, target rows, distinct target rows and unmatched rows on either side."""

    def compare_table(name: str) -> DataFrame:
        source_df = sources[name]
        target_df = targets[name]
        combined_df = source_df.selectExpr("*", "false AS _copied").unionByName(
            target_df.selectExpr("*", "true AS _copied")
        )
        counts_df = combined_df.groupBy(*map(quoted, target_df.columns)).agg(
            F.expr("count_if(NOT _copied) AS _in_source"),
            F.expr("count_if(_copied) AS _in_target"),
        )
        return counts_df.selectExpr(
            f"{literal(name)} AS table_name",
            f"{len(target_df.columns)} AS column_count",
            "coalesce(sum(_in_source), 0) AS source_rows",
            "coalesce(sum(_in_target), 0) AS target_rows",
            "count_if(_in_target > 0) AS distinct_rows",
            "coalesce(sum(abs(_in_source - _in_target)), 0) AS differing_rows",
        )

    return union_all(map(compare_table, sources))


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find the values that make up at least ``share`` of a string column's non-null rows.

    Estimated counts are off by less than ``error``, as a fraction of those rows.

    A single pass builds a frequent-items sketch per column, so raw values are never shuffled. The
    per-partition sketches are merged in two levels, so that no task receives all of them.
    """
    max_items_tracked = int(8 / error)
    top_k = int(1 / (share - error)) + 1
    sketches_sql = ", ".join(
        f"({literal(c)} AS column_name, count({c}) AS filled, approx_top_k_accumulate({c}, {max_items_tracked}) AS sketch)"
        for c in columns
    )
    return (
        df.selectExpr(
            *columns, f"spark_partition_id() div {SKETCHES_PER_MERGE} AS _merge"
        )
        .groupBy("_merge")
        .agg(F.expr(f"array({sketches_sql}) AS parts"))
        .selectExpr("inline(parts)")
        .groupBy("column_name")
        .agg(
            F.expr("sum(filled) AS filled_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "column_name",
            "filled_rows",
            f"inline(approx_top_k_estimate(sketch, {top_k + 1}))",
        )
        .where(f"item IS NOT NULL AND count >= filled_rows * {share - error / 2}D")
        .selectExpr(
            "column_name",
            "item AS column_value",
            "filled_rows",
            "count AS count_estimate",
        )
    )
