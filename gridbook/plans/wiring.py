"""Shared plan helpers for preparing job inputs from a data folder and writing supplementary reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridbook.database import Database, TableDefinition
from gridbook.errors import format_findings
from gridbook.sources.archives import save_archives
from gridbook.sources.files import scan_files
from gridbook.sources.records import Records
from gridbook.sources.tables import (
    STORED_TABLES,
    read_declared_specs,
    kept_solar,
    read_table,
    table_path,
)
from gridbook.workspace import map_concurrently, new_folder, output_folder

log = logging.getLogger(__name__)


def read_export_records(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] | None = None,
    carry: Sequence[str] = (),
) -> Records:
    """Parse ``export_files`` into records for the given ``tables``, or for all declared tables by default."""
    return scan_files(
        read_table(spark, data_dir, "export_files"),
        read_declared_specs(spark, data_dir),
        tables,
        carry,
    )


def stage_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``export_archives`` to the shared folder as ZIP files, and return rows with ``archive_id`` and ``path``."""
    folder = new_folder(spark, "downloads")
    files = save_archives(read_table(spark, data_dir, "export_archives"), folder)
    folder.remove_at_exit()
    return files


def build_registry_database(
    spark: SparkSession, data_dir: str, copied: bool = False
) -> Database:
    """Build a database from the deduplicated solar rows and the stored tables.

    Stored tables are attached in place as external tables unless ``copied`` is set.
    """
    database = Database.fresh(spark)

    def add_table(name: str) -> None:
        is_stored = name in STORED_TABLES
        df = (
            read_table(spark, data_dir, name)
            if is_stored
            else kept_solar(spark, data_dir)
        )
        definition = TableDefinition.of_frame(
            name, df, STORED_TABLES[name].key if is_stored else "unit_no"
        )
        if is_stored and not copied:
            database.create(definition, attached=table_path(data_dir, name))
        else:
            database.create(definition)
            database.append(name, df)

    map_concurrently(spark, add_table, ["solar_units", *STORED_TABLES])
    return database


def write_report(name: str, findings: DataFrame) -> None:
    """Write a plan's supplementary findings as Parquet and log a sample."""
    spark = findings.sparkSession
    folder = str(output_folder(spark, name))
    findings.write.parquet(folder)
    if log.isEnabledFor(logging.INFO):
        log.info(format_findings(spark.read.parquet(folder), name) or f"{name}: none")
