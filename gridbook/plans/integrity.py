"""Plans for export validation, primary key checks and referential integrity."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.database import Database, TableDefinition
from gridbook.jobs.audit import find_constraint_violations
from gridbook.jobs.references import (
    get_linked_tables,
    find_orphan_values,
    remove_orphans,
)
from gridbook.jobs.store import append_records, create_tables
from gridbook.jobs.validation import (
    find_archive_errors,
    find_parse_errors,
    find_key_violations,
    find_unconvertible_values,
    find_unexpected_fields,
)
from gridbook.plans.wiring import stage_archive_files, read_export_records
from gridbook.sources.files import scan_files
from gridbook.sources.tables import (
    KEPT_SOLAR_SQL,
    STORED_TABLES,
    read_declared_specs,
    kept_solar,
    read_table,
)


def fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all export files without loading them, and write each error's location and cause to a table."""
    return Database.fresh(spark).save(
        "violations",
        find_parse_errors(read_export_records(spark, data_dir, carry=["file_name"])),
    )


def archive_fault_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all errors in every archive, unlike a strict load, which reports only the first."""
    return find_archive_errors(
        stage_archive_files(spark, data_dir), read_declared_specs(spark, data_dir)
    )


def bad_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw values that cannot be cast to their declared type."""
    return find_unconvertible_values(read_export_records(spark, data_dir))


def undeclared_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fields that are not declared in any spec, and the exports that contain them."""
    return find_unexpected_fields(
        read_export_records(spark, data_dir, carry=["export_date"])
    )


def key_violations(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Find null and duplicate unit numbers within each export. If ``strict`` is set, fail on any violation."""
    return find_key_violations(
        read_table(spark, data_dir, "solar_units"),
        "unit_no",
        "export_date",
        "row_id",
        strict,
    )


KEY_VIOLATIONS_SQL = """
WITH contents AS (SELECT DISTINCT * EXCLUDE (row_id) FROM solar_units)
SELECT export_date, unit_no, CASE WHEN unit_no IS NULL THEN 'null_key' ELSE 'repeated_key' END AS rule,
    count(*) AS row_count,
    (SELECT count(*) FROM contents c
        WHERE c.export_date = s.export_date AND c.unit_no IS NOT DISTINCT FROM s.unit_no) AS versions,
    min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM solar_units s GROUP BY export_date, unit_no HAVING unit_no IS NULL OR count(*) > 1
"""


def reference_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign key values in the exported tables."""
    specs = read_declared_specs(spark, data_dir)
    return find_orphan_values(
        scan_files(
            read_table(spark, data_dir, "export_files"), specs, get_linked_tables(specs)
        ).kept()
    )


def cascade_orphan_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the exported tables without orphans. Save the removed records to a log table and return them."""
    valid_records, orphans_df = remove_orphans(
        read_export_records(spark, data_dir).kept()
    )
    database = Database.fresh(spark)
    create_tables(database, valid_records.layout.specs)
    append_records(valid_records, database)
    return database.logs.save("removed_orphans", orphans_df)


def database_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the existing database for primary and foreign key violations and missing referenced tables."""
    tables = {
        table.row_tag: read_table(spark, data_dir, name)
        for name, table in STORED_TABLES.items()
    }
    tables["SolarUnit"] = kept_solar(spark, data_dir)
    return find_constraint_violations(
        tables, map(TableDefinition.of_spec, read_declared_specs(spark, data_dir))
    )


_AUDITED_TABLES = ("SolarUnit", *(table.row_tag for table in STORED_TABLES.values()))
_CELLS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{row_tag}' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM {source_sql})
    UNPIVOT INCLUDE NULLS (value_text FOR column_name IN (COLUMNS(*)))"""
    for row_tag, source_sql in [
        ("SolarUnit", KEPT_SOLAR_SQL),
        *((t.row_tag, name) for name, t in STORED_TABLES.items()),
    ]
)
DATABASE_AUDIT_SQL = f"""
WITH counted AS (SELECT *, count(*) AS row_count FROM ({_CELLS_SQL}) GROUP BY ALL),
fields AS (SELECT row_tag, unnest(field_list, recursive := true) FROM table_specs)
SELECT table_name, column_name, CASE WHEN value_text IS NULL THEN 'null_key' ELSE 'repeated_key' END AS rule,
    value_text, row_count
FROM counted JOIN table_specs ON row_tag = table_name AND key_field = column_name
WHERE value_text IS NULL OR row_count > 1
UNION ALL
SELECT c.table_name, c.column_name, 'orphan', c.value_text, c.row_count
FROM counted c JOIN fields ON row_tag = c.table_name AND field_name = c.column_name
ANTI JOIN counted p ON p.table_name = ref_table AND p.column_name = ref_field AND p.value_text = c.value_text
WHERE c.value_text IS NOT NULL AND ref_table IN {_AUDITED_TABLES}
UNION ALL
SELECT row_tag, field_name, 'missing_table', NULL, coalesce(sum(row_count), 0)::BIGINT
FROM fields LEFT JOIN counted ON row_tag = table_name AND field_name = column_name AND value_text IS NOT NULL
WHERE row_tag IN {_AUDITED_TABLES} AND ref_table NOT IN {_AUDITED_TABLES} GROUP BY row_tag, field_name
"""
