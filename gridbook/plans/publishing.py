"""Plans for exporting and copying a database, with round-trip validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.database import Database
from gridbook.functions.sql import literal
from gridbook.jobs.export import (
    export_database,
    load_and_export_archives,
    read_export,
    restore_database,
)
from gridbook.jobs.inventory import record_statistics
from gridbook.operators.profiling import (
    compare_tables,
    count_distinct_values,
    count_nulls,
)
from gridbook.operators.rows import create_small_df, union_all
from gridbook.plans.wiring import stage_archive_files, build_registry_database
from gridbook.sources.tables import KEPT_SOLAR_SQL, STORED_TABLES, read_declared_specs
from gridbook.workspace import output_folder

_DATABASE_SQL = {
    "solar_units": KEPT_SOLAR_SQL,
    **{name: name for name in STORED_TABLES},
}
_CSV_SENSITIVE_COLUMNS = (
    "unit_no",
    "updated_at",
    "municipality_key",
    "commissioned_on",
    "operating_status",
    "unit_name",
    "gross_kw",
    "remote_control",
    "land_types",
)


def archive_to_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archives into a database and export it as CSV and Parquet. Return per-field counts for both formats."""
    output_dir = output_folder(spark, "published")
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    load_and_export_archives(
        stage_archive_files(spark, data_dir),
        specs,
        database,
        output_dir / "csv",
        output_dir / "parquet",
    )
    return union_all(
        count_distinct_values(read_export(spark, output_dir / file_format)).selectExpr(
            "table_name",
            "column_name AS field_name",
            f"'{file_format}' AS file_format",
            "* EXCEPT (table_name, column_name)",
        )
        for file_format in ("csv", "parquet")
    )


def export_database_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the database as CSV and read back the solar columns most prone to corruption in a CSV round trip."""
    output_dir = output_folder(spark, "csv")
    export_database(build_registry_database(spark, data_dir), csv_dir=output_dir)
    return read_export(spark, output_dir)["solar_units"].select(*_CSV_SENSITIVE_COLUMNS)


EXPORT_DATABASE_CSV_SQL = (
    f"SELECT {', '.join(_CSV_SENSITIVE_COLUMNS)} FROM {KEPT_SOLAR_SQL}"
)


def export_database_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the database as Parquet. Return each exported column's position, type and counts."""
    output_dir = output_folder(spark, "parquet")
    export_database(build_registry_database(spark, data_dir), parquet_dir=output_dir)
    return count_nulls(read_export(spark, output_dir))


def copy_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the database and return a row-by-row comparison of each source table with its copy."""
    source_db = build_registry_database(spark, data_dir)
    target_db = Database.fresh(spark)
    export_database(source_db, target=target_db)
    return compare_tables(source_db.read_all(), target_db.read_all())


COPY_DATABASE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, (SELECT count(*)::INT FROM (DESCRIBE SELECT * FROM {source_sql})) AS column_count,
        count(*) AS source_rows, count(*) AS target_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM {source_sql})) AS distinct_rows, 0::BIGINT AS differing_rows
    FROM {source_sql}""" for name, source_sql in _DATABASE_SQL.items())


def restore_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the database from its CSV export. Return a row-by-row comparison of each table with its original."""
    source_db = build_registry_database(spark, data_dir)
    output_dir = output_folder(spark, "csv")
    restored_db = Database.fresh(spark)
    export_database(source_db, csv_dir=output_dir)
    restore_database(output_dir, restored_db)
    return compare_tables(source_db.read_all(), restored_db.read_all())


RESTORE_FROM_CSV_SQL = COPY_DATABASE_SQL


def export_chosen_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run exports with no target, Parquet only and all three targets. Return each step's duration and row count."""
    source_db = build_registry_database(spark, data_dir)
    output_dir = output_folder(spark, "exports")
    target_db = Database.fresh(spark)
    runs = {
        "none": {},
        "parquet": {"parquet_dir": output_dir / "parquet" / "parquet"},
        "all": {
            "csv_dir": output_dir / "all" / "csv",
            "parquet_dir": output_dir / "all" / "parquet",
            "target": target_db,
        },
    }
    steps = [
        (run_name, *step)
        for run_name, targets in runs.items()
        for step in export_database(source_db, **targets)
    ]

    def count_written_rows(run_name: str, target: str) -> DataFrame:
        tables = (
            target_db.read_all()
            if target == "database"
            else read_export(spark, output_dir / run_name / target)
        )
        written_df = union_all(df.select() for df in tables.values())
        return written_df.selectExpr(
            f"{literal(run_name)} AS run_name",
            f"{literal(target)} AS target",
            "count(*) AS row_count",
        )

    steps_df = create_small_df(
        spark,
        steps,
        "run_name string, target string, step_no int, table_count int, seconds double",
    )
    counts_df = union_all(
        count_written_rows(run_name, target) for run_name, target, *_ in steps
    )
    return counts_df.join(F.broadcast(steps_df), ["run_name", "target"]).select(
        "run_name", "target", "step_no", "table_count", "row_count", "seconds"
    )


def column_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the database and persist statistics for every column alongside it."""
    return record_statistics(
        build_registry_database(spark, data_dir, copied=True)
    ).drop("column_no", "column_type")
