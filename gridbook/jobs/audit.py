"""Validate stored tables against their primary and foreign keys, which Parquet tables record but do not enforce."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.database import TableDefinition
from gridbook.functions.sql import literal, quoted
from gridbook.operators.rows import create_small_df, union_all

KEY_USAGE_SCHEMA = "table_name string, column_name string, domain string, role string, value_text string"


def find_constraint_violations(
    tables: Mapping[str, DataFrame], definitions: Iterable[TableDefinition]
) -> DataFrame:
    """Return each value with a ``null_key``, ``repeated_key`` or ``orphan`` violation, and its row count.

    Primary and foreign key values are unpivoted into one column and grouped by the ``table.column`` they belong to.
    A foreign key to a table missing from ``tables`` cannot be validated. It produces one ``missing_table`` row
    with a null value and the number of rows in which the foreign key is non-null.
    """
    definitions = [table for table in definitions if table.name in tables]
    referenced_columns = {
        target for table in definitions for target in table.references.values()
    }

    def get_key_usages(table: TableDefinition) -> list[tuple[str, str, str]]:
        qualified = {column: f"{table.name}.{column}" for column in table.columns}
        usages = [
            (column, qualified[column], "key")
            for column in table.columns
            if column == table.key
        ]
        usages += [
            (column, qualified[column], "offer")
            for column in qualified
            if column != table.key and qualified[column] in referenced_columns
        ]
        return usages + [
            (column, target, "refer")
            for column, target in table.references.items()
            if target.split(".")[0] in tables
        ]

    def unpivot_keys(table: TableDefinition) -> DataFrame:
        usages = [
            (*map(literal, (table.name, *usage)), f"CAST({quoted(usage[0])} AS string)")
            for usage in get_key_usages(table)
        ]
        stack_args = ", ".join(expr for usage in usages for expr in usage)
        return tables[table.name].selectExpr(
            f"stack({len(usages)}, {stack_args}) AS ({', '.join(empty_df.columns)})"
        )

    def report_missing_table(table: TableDefinition, column: str) -> DataFrame:
        labels = map(literal, (table.name, column, "missing_table", None))
        return tables[table.name].selectExpr(*labels, f"count({quoted(column)})")

    unresolved_refs = [
        (t, column)
        for t in definitions
        for column, target in t.references.items()
        if target.split(".")[0] not in tables
    ]
    empty_df = create_small_df(
        next(iter(tables.values())).sparkSession, [], KEY_USAGE_SCHEMA
    )
    rule_expr = """CASE
        WHEN role = 'key' AND value_text IS NULL THEN 'null_key'
        WHEN role = 'key' AND row_count > 1 THEN 'repeated_key'
        WHEN value_text IS NOT NULL AND bool_and(role = 'refer') OVER (PARTITION BY domain, value_text) THEN 'orphan'
        END"""
    violations = (
        union_all(
            [
                empty_df,
                *(
                    unpivot_keys(table)
                    for table in definitions
                    if get_key_usages(table)
                ),
            ]
        )
        .groupBy(*empty_df.columns)
        .agg(F.expr("count(*) AS row_count"))
        .selectExpr(
            "table_name",
            "column_name",
            f"{rule_expr} AS rule",
            "value_text",
            "row_count",
        )
        .where("rule IS NOT NULL")
    )
    return union_all(
        [
            violations,
            *(
                report_missing_table(*ref).toDF(*violations.columns)
                for ref in unresolved_refs
            ),
        ]
    )
