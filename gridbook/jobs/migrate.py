"""Schema migration of stored tables to newer specs, without reloading their exports."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType

from gridbook.database import ORIGIN, Database, TableDefinition
from gridbook.functions.conversion import (
    INTEGER_TYPES,
    REAL_TYPES,
    SQL_TYPES,
    build_cast_sql,
)
from gridbook.functions.sql import literal, quoted, unpivot_sql
from gridbook.operators.profiling import count_nulls
from gridbook.operators.rows import create_small_df, union_all
from gridbook.specs import TableSpec
from gridbook.workspace import map_concurrently

BLOCKERS_TABLE = "migration_blockers"
BLOCKER_SCHEMA = "table_name string, column_name string, rule string, value_text string, row_count bigint"
CHANGE_SCHEMA = "table_name string, column_name string, change string, blocked boolean"

# SQL templates that format these types as they appear in an export. Other types use Spark's default string cast.
FIELD_TEXT_TEMPLATES = {
    "boolean": "CAST(CAST({0} AS int) AS string)",
    "timestamp_ntz": "replace(CAST({0} AS string), ' ', 'T')",
    "string": "nullif({0}, '')",
}


def migrate(database: Database, target_specs: Mapping[str, TableSpec]) -> DataFrame:
    """Atomically migrate each named table to the columns, column order and types of its spec.

    Added columns are null. Numeric casts must be lossless, and other retyped values are parsed as field text.
    A table is ``blocked`` and left unchanged if a cast fails or its key would be null or duplicated; the offending
    values are written to the log table ``migration_blockers``. Returns a change report for all old and new columns.
    """
    spark = database.spark
    with database.writing():
        plans = [
            TableMigration(database, name, spec) for name, spec in target_specs.items()
        ]
        blockers = [
            create_small_df(spark, [], BLOCKER_SCHEMA),
            *(df for plan in plans for df in plan.blockers()),
        ]
        blockers = database.logs.save(BLOCKERS_TABLE, union_all(blockers))
        blocked_tables = {
            name for (name,) in blockers.select("table_name").distinct().collect()
        }
        map_concurrently(
            spark,
            TableMigration.apply,
            [plan for plan in plans if plan.name not in blocked_tables],
        )

    changes = [
        (plan.name, *change, plan.name in blocked_tables)
        for plan in plans
        for change in plan.changes.items()
    ]
    cast_failures = blockers.where("rule = 'misfit'").groupBy(
        "table_name", "column_name"
    )
    null_counts = count_nulls(database.read_all())
    return (
        create_small_df(spark, changes, CHANGE_SCHEMA)
        .join(
            cast_failures.agg(F.sum("row_count").alias("misfits")),
            ["table_name", "column_name"],
            "left",
        )
        .join(null_counts, ["table_name", "column_name"], "left")
        .selectExpr(
            "table_name",
            "column_name",
            "change",
            "coalesce(misfits, 0) AS misfits",
            "blocked",
            "max(row_count) OVER (PARTITION BY table_name) AS row_count",
            "column_no",
            "column_type",
            "row_count - null_count AS filled_count",
        )
    )


class TableMigration:
    """Migration plan for one table: the per-column ``changes`` and the SQL expressions for the new ``values``."""

    def __init__(self, database: Database, name: str, spec: TableSpec):
        self.database = database
        self.name = name
        self.rows = database.read(name, origin=True)
        self.target = replace(TableDefinition.of_spec(spec), name=name)
        current_columns = database.definition(name).columns
        self.changes = dict.fromkeys(current_columns, "dropped")
        self.values = {}
        for field in spec.fields:
            if field.name not in current_columns:
                change, value_sql = "added", "NULL"
            elif current_columns[field.name] == self.target.columns[field.name]:
                change, value_sql = "kept", quoted(field.name)
            else:
                change = "retyped"
                value_sql = _cast_column_sql(
                    field.name, self.rows.schema[field.name].dataType, field.xsd_type
                )
            self.changes[field.name], self.values[field.name] = change, value_sql

    def blockers(self) -> list[DataFrame]:
        """Return the values that fail to cast and the keys that would be null or duplicated, in ``BLOCKER_SCHEMA``."""
        key, blocker_dfs = self.target.key, []
        cast_failure_exprs = {
            column: f"IF({self.values[column]} IS NULL, {_field_text_sql(column, self.rows.schema[column].dataType)}, NULL)"
            for column, change in self.changes.items()
            if change == "retyped"
        }
        if cast_failure_exprs:
            blocker_dfs.append(
                self._counted(cast_failure_exprs, "misfit").where(
                    "value_text IS NOT NULL"
                )
            )
        if key and self.changes[key] != "kept":
            key_counts = self._counted(
                {key: f"CAST({self.values[key]} AS string)"}, "broken_key"
            )
            blocker_dfs.append(key_counts.where("value_text IS NULL OR row_count > 1"))
        return blocker_dfs

    def apply(self) -> None:
        current = self.database.definition(self.name)
        if (self.target, self.target.schema) != (current, current.schema):
            select_exprs = (
                f"{value_sql} AS {quoted(column)}"
                for column, value_sql in self.values.items()
            )
            self.database.redefine(
                self.target, self.rows.selectExpr(*select_exprs, ORIGIN)
            )

    def _counted(self, text_exprs: Mapping[str, str], rule: str) -> DataFrame:
        return (
            self.rows.selectExpr(unpivot_sql(text_exprs, "column_name", "value_text"))
            .groupBy("column_name", "value_text")
            .agg(F.expr("count(*) AS row_count"))
            .selectExpr(
                "*", f"{literal(self.name)} AS table_name", f"{literal(rule)} AS rule"
            )
        )


def _field_text_sql(column: str, source_type: DataType) -> str:
    return FIELD_TEXT_TEMPLATES.get(
        source_type.simpleString(), "CAST({0} AS string)"
    ).format(quoted(column))


def _cast_column_sql(column: str, source_type: DataType, xsd_type: str) -> str:
    """Build SQL that casts a column to ``xsd_type``, yielding null if the cast is invalid or lossy."""
    if not (
        isinstance(source_type, NumericType) and xsd_type in INTEGER_TYPES + REAL_TYPES
    ):
        return f"({build_cast_sql(_field_text_sql(column, source_type), xsd_type, bare_days=True)})"
    cast_sql = f"try_cast({quoted(column)} AS {SQL_TYPES[xsd_type]})"
    is_valid_sql = (
        f"try_cast({cast_sql} AS {source_type.simpleString()}) = {quoted(column)}"
    )
    if xsd_type == "nonNegativeInteger":
        is_valid_sql += f" AND {cast_sql} >= 0 AND {cast_sql} < {2**64}"
    return f"IF({is_valid_sql}, {cast_sql}, NULL)"
