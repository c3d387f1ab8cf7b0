"""Plans for deduplication, change tracking and deletions across successive solar unit exports."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.analytics.history import (
    diff_exports,
    find_unreported_deletions,
    summarize_column_changes,
    build_version_history,
)
from gridbook.database import Database, TableDefinition
from gridbook.jobs.maintenance import drop_deleted, write_deduplicated, upsert
from gridbook.operators.rows import union_all
from gridbook.sources.tables import UNITS_SQL, kept_solar, read_table

_EXPORTS_SQL = """
    days AS (
        SELECT export_date, row_number() OVER w AS day_no, lead(export_date) OVER w AS next_date
        FROM (SELECT DISTINCT export_date FROM solar_units) WINDOW w AS (ORDER BY export_date)),
    exports AS (
        SELECT * FROM solar_units WHERE unit_no IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY export_date, unit_no ORDER BY row_id) = 1)"""
_CELLS_SQL = """(
    FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, export_date, unit_no))::VARCHAR FROM solar_units)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id)))))"""


def first_row_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each unit's first loaded row to a table and return it with the number of duplicates dropped."""
    solar_df = read_table(spark, data_dir, "solar_units")
    deduplicated_df = write_deduplicated(
        solar_df, Database.fresh(spark), "solar_units", "unit_no", "row_id"
    )
    return deduplicated_df.select(
        "unit_no",
        "row_id",
        "export_date",
        "updated_at",
        "operator_no",
        "gross_kw",
        "unit_name",
        "ignored_rows",
    )


FIRST_ROW_WINS_SQL = """
SELECT unit_no, row_id, export_date, updated_at, operator_no, gross_kw, unit_name,
    count(*) OVER unit - 1 AS ignored_rows
FROM solar_units WHERE unit_no IS NOT NULL WINDOW unit AS (PARTITION BY unit_no) QUALIFY row_id = min(row_id) OVER unit
"""


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exports in date order, keeping the latest row for each unit."""
    solar_df = read_table(spark, data_dir, "solar_units")
    database = Database.fresh(spark)
    database.create(TableDefinition.of_frame("solar_units", solar_df, "unit_no"))
    for export_date in solar_df.selectExpr(
        "array_sort(collect_set(export_date))"
    ).first()[0]:
        upsert(
            solar_df.where(solar_df.export_date == export_date),
            database,
            "solar_units",
            "unit_no",
            ["updated_at", "row_id"],
        )
    return database.read("solar_units").select(
        "unit_no",
        "row_id",
        "updated_at",
        "operator_no",
        "operating_status",
        "decommissioned_on",
        "gross_kw",
    )


UPSERT_LATEST_SQL = """
SELECT unit_no, row_id, updated_at, operator_no, operating_status, decommissioned_on, gross_kw
FROM solar_units WHERE unit_no IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY unit_no ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1
"""


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units added, removed or changed between consecutive exports."""
    return diff_exports(read_table(spark, data_dir, "solar_units"))


EXPORT_DIFF_SQL = f"""
WITH {_EXPORTS_SQL},
cells AS {_CELLS_SQL},
pairs AS (
    SELECT export_date, unit_no, old_id, new_id
    FROM (SELECT next_date AS export_date, unit_no, row_id AS old_id FROM exports JOIN days USING (export_date))
    FULL JOIN (SELECT export_date, unit_no, row_id AS new_id FROM exports) USING (export_date, unit_no)
    WHERE export_date > (SELECT min(export_date) FROM days)),
changes AS (
    SELECT new_id, string_agg(a.column_name, ',' ORDER BY a.column_name) AS changed_columns
    FROM pairs JOIN cells a ON a.row_id = old_id JOIN cells b ON b.row_id = new_id AND b.column_name = a.column_name
    WHERE a.cell IS DISTINCT FROM b.cell GROUP BY new_id)
SELECT export_date, unit_no,
    CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' ELSE 'changed' END AS difference,
    changed_columns
FROM pairs LEFT JOIN changes USING (new_id) WHERE old_id IS NULL OR new_id IS NULL OR changed_columns IS NOT NULL
"""


def unit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 table tracking each unit's operator, status and power."""
    history_df = build_version_history(
        read_table(spark, data_dir, "solar_units"),
        ["operator_no", "operating_status", "gross_kw"],
    )
    return Database.fresh(spark).save("unit_history", history_df)


UNIT_HISTORY_SQL = f"""
WITH {_EXPORTS_SQL},
runs AS (
    SELECT *, day_no - row_number() OVER (PARTITION BY unit_no, operator_no, operating_status,
        gross_kw ORDER BY day_no) AS run
    FROM exports JOIN days USING (export_date))
SELECT unit_no, row_number() OVER (PARTITION BY unit_no ORDER BY min(day_no))::INT AS version_no,
    operator_no, operating_status, gross_kw, min(export_date) AS valid_from, last(next_date ORDER BY day_no) AS valid_to
FROM runs GROUP BY unit_no, operator_no, operating_status, gross_kw, run
"""


def ignored_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the updates missed by keeping each unit's first row instead of its last."""
    return summarize_column_changes(read_table(spark, data_dir, "solar_units"))


IGNORED_UPDATES_SQL = f"""
WITH cells AS {_CELLS_SQL},
ends AS (
    SELECT old_id, a.column_name, a.cell AS old_cell, b.cell AS new_cell
    FROM (SELECT min(row_id) AS old_id, max(row_id) AS new_id FROM solar_units WHERE unit_no NOTNULL GROUP BY unit_no)
    JOIN cells a ON a.row_id = old_id JOIN cells b ON b.row_id = new_id AND b.column_name = a.column_name)
SELECT column_name, count(*) FILTER (old_cell != new_cell) AS changed,
    count(new_cell) FILTER (old_cell IS NULL) AS filled, count(old_cell) FILTER (new_cell IS NULL) AS cleared,
    count(old_id) FILTER (old_cell IS NOT DISTINCT FROM new_cell) AS unchanged
FROM (DESCRIBE SELECT * EXCLUDE (row_id, export_date, unit_no) FROM solar_units) LEFT JOIN ends USING (column_name)
GROUP BY ALL
"""


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the solar and wind tables, excluding units that have a deletion notice."""
    tables = {
        "solar_units": kept_solar(spark, data_dir),
        "wind_units": read_table(spark, data_dir, "wind_units"),
    }
    database = Database.fresh(spark)
    drop_deleted(
        tables, read_table(spark, data_dir, "deleted_units"), database, "unit_no"
    )
    return union_all(
        database.read(f"{technology}_units").selectExpr(
            f"'{technology}' AS technology",
            "unit_no",
            "operator_no",
            "operating_status",
            "gross_kw",
        )
        for technology in ("solar", "wind")
    )


APPLY_DELETIONS_SQL = f"""
SELECT technology, unit_no, operator_no, operating_status, gross_kw FROM {UNITS_SQL}
ANTI JOIN deleted_units USING (unit_no)
"""


def vanished_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units that are missing from the latest export but have no deletion notice."""
    return find_unreported_deletions(
        read_table(spark, data_dir, "solar_units"),
        read_table(spark, data_dir, "deleted_units"),
    )


VANISHED_UNITS_SQL = """
SELECT unit_no, min(export_date) AS first_seen, max(export_date) AS last_seen, count(DISTINCT export_date) AS exports,
    last(operator_no ORDER BY row_id) AS operator_no, last(gross_kw ORDER BY row_id) AS gross_kw
FROM solar_units ANTI JOIN deleted_units USING (unit_no) WHERE unit_no IS NOT NULL
GROUP BY unit_no HAVING last_seen < (SELECT max(export_date) FROM solar_units)
"""
