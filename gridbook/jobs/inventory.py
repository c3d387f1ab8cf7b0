"""Inspect a database: column metadata from the catalog, row lineage and column statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridbook.database import ORIGIN, Database
from gridbook.functions.sql import filled_count, literal, quoted
from gridbook.operators.profiling import compute_value_statistics
from gridbook.operators.rows import create_small_df, union_all
from gridbook.workspace import map_concurrently

STATISTICS_TABLE = "column_statistics"
COLUMN_SCHEMA = "table_name string, column_name string, column_no int, column_type string, is_key boolean, refers_to string"


def describe_tables(database: Database) -> DataFrame:
    """Return one ``COLUMN_SCHEMA`` row per table column, read from the Spark catalog."""
    spark = database.spark

    def describe_table(name: str) -> list[tuple]:
        identifier = database.identifier(name)
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {identifier}").collect())
        table = properties["gridbook.name"]
        key = properties.get("gridbook.key")
        return [
            (
                table,
                column,
                column_no,
                sql_type,
                column == key,
                properties.get(f"gridbook.references.{column}"),
            )
            for column_no, (column, sql_type) in enumerate(
                spark.table(identifier).dtypes, 1
            )
        ]

    descriptions = map_concurrently(spark, describe_table, database.tables())
    return create_small_df(
        spark, (row for rows in descriptions for row in rows), COLUMN_SCHEMA
    )


def stored_rows(
    database: Database, table_names: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return ``table_name``, lineage columns, ``key_text`` and ``filled_fields`` for each row of the given tables.

    Each of ``extra_columns`` is also included, and is null for tables that lack it.
    """

    def select_row_metadata(name: str) -> DataFrame:
        table = database.definition(name)
        return database.read(name, origin=True).selectExpr(
            f"{literal(name)} AS table_name",
            f"{ORIGIN}.*",
            f"CAST({quoted(table.key) if table.key else 'NULL'} AS string) AS key_text",
            f"{filled_count(table.columns)} AS filled_fields",
            *(quoted(column) for column in extra_columns if column in table.columns),
        )

    return union_all(map_concurrently(database.spark, select_row_metadata, table_names))


def record_statistics(database: Database) -> DataFrame:
    """Profile every column of every table, save the result as a log table and return it."""
    return database.logs.save(
        STATISTICS_TABLE, compute_value_statistics(database.read_all())
    )


def finalize_load(database: Database) -> None:
    """Refresh the statistics for every column and prune the table versions replaced by this run."""
    with database.writing():
        record_statistics(database)
        database.prune()
        database.logs.prune()
