"""Load export files in lenient mode: quarantine invalid files and records, and store everything else."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.database import Database, TableDefinition
from gridbook.functions.routing import table_name
from gridbook.jobs.inventory import stored_rows
from gridbook.jobs.store import StagedRecords, create_tables
from gridbook.operators.rows import create_small_df, union_all
from gridbook.sources.files import scan_files
from gridbook.sources.records import ParseOptions
from gridbook.specs import SpecList
from gridbook.workspace import scratch_folder

# One row per file (with record_no 0) and one row per quarantined record.
FILE_LOG_TABLE = TableDefinition(
    "file_log",
    {
        "file_id": "bigint",
        "record_no": "bigint",
        "file_name": "string",
        "table_name": "string",
        "records": "bigint",
        "fault": "string",
        "detail": "string",
    },
)


def load_files(
    files: DataFrame,
    specs: SpecList,
    database: Database,
    *,
    tables: Sequence[str] | None = None,
    file_order: Sequence[str] = ("file_id",),
    once: bool = False,
    analyze: bool = True,
    options: ParseOptions = ParseOptions(),
) -> None:
    """Merge extracted export files into ``database``, optionally limited to ``tables``.

    Existing rows are never updated. Records with a new key are deduplicated, keeping the first by
    ``file_order``. Tables without a key append every record on every run, unless ``once`` is set, in which
    case a previously loaded ``file_id`` adds no rows to any table.
    """
    passthrough_columns = [
        "file_name",
        *(column for column in file_order if column not in ("file_id", "file_name")),
    ]
    records = scan_files(files, specs, tables, passthrough_columns, options)
    with database.writing(), scratch_folder(database.spark) as scratch_dir:
        create_tables(database, list(records.layout.tables.values()))
        database.logs.create(FILE_LOG_TABLE)
        staged = StagedRecords(records, scratch_dir)
        staged.insert_or_ignore(database, [*file_order, "record_no"], once)
        log_entries = staged.notes
        if once:
            log_entries = log_entries.join(
                database.logs.read(FILE_LOG_TABLE.name),
                ["file_id", "record_no"],
                "left_anti",
            )
        database.logs.append(
            FILE_LOG_TABLE.name, log_entries.select("*", table_name(specs))
        )
        if analyze:
            database.analyze()


def read_quarantine(database: Database) -> DataFrame:
    """Return the rejected files and quarantined records from all loads, with their lineage and error."""
    return (
        database.logs.read(FILE_LOG_TABLE.name)
        .where("fault IS NOT NULL")
        .drop("records")
    )


def summarize_loads(database: Database, specs: SpecList) -> DataFrame:
    """Count the processed files and the quarantined, ignored and stored records per declared table across all loads."""
    metric_sources = [
        create_small_df(database.spark, zip(specs.names), "table_name string"),
        database.logs.read(FILE_LOG_TABLE.name).where("table_name IS NOT NULL"),
        stored_rows(database, specs.names)
        .where("file_id IS NOT NULL")
        .select("table_name", "filled_fields"),
    ]
    return (
        union_all(metric_sources)
        .groupBy("table_name")
        .agg(
            F.expr("count_if(record_no = 0) AS files"),
            F.expr("count_if(record_no = 0 AND fault IS NOT NULL) AS rejected_files"),
            F.expr("coalesce(sum(records), 0) AS records"),
            F.expr("count_if(record_no > 0) AS quarantined"),
            F.expr(
                "coalesce(sum(records), 0) - count_if(record_no > 0) - count(filled_fields) AS ignored"
            ),
            F.expr("count(filled_fields) AS stored"),
            F.expr("coalesce(sum(filled_fields), 0) AS filled_values"),
        )
    )
