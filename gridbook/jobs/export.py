"""Export a database to CSV files, Parquet files or another database. The source is never modified."""

import json
import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridbook.database import Database, TableDefinition
from gridbook.errors import GridbookError, raise_on_violations
from gridbook.functions.sql import quoted
from gridbook.jobs.load_archives import Archives, load_archives
from gridbook.paths import SharedPath
from gridbook.specs import SpecList
from gridbook.workspace import map_concurrently

log = logging.getLogger(__name__)

MANIFEST_FILE = "tables.json"
DDL_FILE = "schema.sql"

# RFC 4180 CSV: null is written as an empty field and the empty string as "".
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
# Values may contain line breaks, so CSV files are not splittable on read and their size must be limited.
WRITE_OPTIONS = {"csv": {**CSV_DIALECT, "maxRecordsPerFile": "1000000"}, "parquet": {}}


class ExportStep(NamedTuple):
    """Table count and duration of the export to one target."""

    target: str
    step_no: int
    table_count: int
    seconds: float


def export_database(
    source: Database,
    csv_dir: object | None = None,
    parquet_dir: object | None = None,
    target: Database | None = None,
) -> list[ExportStep]:
    """Export every table to each given target, in parameter order, and return the metrics per target."""
    steps = []
    for target_type, destination in (
        ("csv", csv_dir),
        ("parquet", parquet_dir),
        ("database", target),
    ):
        if destination is None:
            continue
        start_time = time.perf_counter()
        tables = (
            copy_tables(source, destination)
            if target_type == "database"
            else export_files(source, destination, target_type)
        )
        steps.append(
            ExportStep(
                target_type,
                len(steps) + 1,
                len(tables),
                time.perf_counter() - start_time,
            )
        )
        log.info(
            "exported %d tables as %s in %.1f s",
            len(tables),
            target_type,
            steps[-1].seconds,
        )
    return steps


def load_and_export_archives(
    archives: Archives,
    specs: SpecList,
    database: Database,
    csv_dir: object,
    parquet_dir: object,
) -> list[ExportStep]:
    """Run the pipeline end to end: load archives into ``database``, then export it to CSV and Parquet."""
    load_archives(archives, specs, database, analyze=False)
    return export_database(database, csv_dir, parquet_dir)


def export_files(source: Database, export_dir: object, file_format: str) -> list[str]:
    """Write each table to its own new subdirectory, as ``csv`` or ``parquet``, and return the table names.

    Table definitions are written alongside the data, as Spark SQL DDL and as a JSON manifest. The manifest is
    written last and marks the export as complete.
    """
    spark, table_names = source.spark, source.tables()
    export_dir = SharedPath(spark, export_dir)

    def export_table(name: str) -> None:
        df = source.read(name)
        if file_format == "csv" and len(df.columns) == 1:
            raise_on_violations(
                df.where(df[0].isNull()),
                f"CSV would lose these rows of {name} as blank lines",
            )
        df.write.format(file_format).options(**WRITE_OPTIONS[file_format]).save(
            str(export_dir / name)
        )

    map_concurrently(spark, export_table, table_names)
    definitions = [source.definition(name) for name in table_names]
    options = _get_read_options(file_format)
    statements = (
        t.create_statement(quoted(t.name), file_format, export_dir / t.name, options)
        for t in definitions
    )
    manifest = {"format": file_format, "tables": list(map(asdict, definitions))}
    export_dir.add_text_file(
        DDL_FILE, "".join(f"{statement};\n" for statement in statements)
    )
    export_dir.add_text_file(MANIFEST_FILE, json.dumps(manifest, indent=2))
    return table_names


def restore_database(export_dir: object, target: Database) -> list[str]:
    """Restore the tables of an export, including their primary and foreign keys, and return their names."""
    _, definitions = _read_manifest(SharedPath(target.spark, export_dir))
    return _populate_tables(
        target, definitions, read_export(target.spark, export_dir).__getitem__
    )


def read_export(spark: SparkSession, export_dir: object) -> dict[str, DataFrame]:
    """Read the tables of an export. Parquet uses its embedded schema; CSV uses the schema from the manifest."""
    export_dir = SharedPath(spark, export_dir)
    file_format, definitions = _read_manifest(export_dir)

    def read_table(table: TableDefinition) -> tuple[str, DataFrame]:
        reader = spark.read.format(file_format).options(
            **_get_read_options(file_format)
        )
        if file_format == "csv":
            reader = reader.schema(table.schema)
        return table.name, reader.load(str(export_dir / table.name))

    return dict(map_concurrently(spark, read_table, definitions))


def copy_tables(source: Database, target: Database) -> list[str]:
    """Copy all tables with their definitions and row lineage, and return their names."""
    return _populate_tables(
        target,
        list(map(source.definition, source.tables())),
        lambda name: source.read(name, origin=True),
    )


def _populate_tables(
    target: Database,
    definitions: Sequence[TableDefinition],
    read_table: Callable[[str], DataFrame],
) -> list[str]:
    table_names = [table.name for table in definitions]
    populated_tables = [
        name for name in table_names if target.has(name) and target.batches(name)
    ]
    if populated_tables:
        raise GridbookError(
            f"{target.location} already holds {', '.join(populated_tables)}"
        )
    target.create_all(definitions)
    map_concurrently(
        target.spark, lambda name: target.append(name, read_table(name)), table_names
    )
    return table_names


def _read_manifest(export_dir: SharedPath) -> tuple[str, list[TableDefinition]]:
    if not (export_dir / MANIFEST_FILE).exists():
        raise GridbookError(f"{export_dir} holds no complete export")
    manifest = json.loads((export_dir / MANIFEST_FILE).read_text())
    return manifest["format"], [
        TableDefinition(**table) for table in manifest["tables"]
    ]


def _get_read_options(file_format: str) -> dict[str, str]:
    if file_format != "csv":
        return {}
    # Spark reads "" as null unless nullValue is overridden, so use a random sentinel that cannot occur in the data.
    return {
        **CSV_DIALECT,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid.uuid4().hex,
    }
