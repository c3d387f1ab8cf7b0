"""Streaming ingestion of exports. The target tables serve as the state, so late data is never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gridbook.database import Database
from gridbook.functions.routing import with_table_routing, table_name
from gridbook.jobs.intake import XML_BYTES_EXPR
from gridbook.jobs.load_archives import (
    DELIVERIES_TABLE,
    OUTCOMES_TABLE,
    LoadOptions,
    load_archives,
    register_deliveries,
)
from gridbook.jobs.load_files import load_files
from gridbook.jobs.store import create_tables
from gridbook.sources.archives import find_archives
from gridbook.sources.records import ParseOptions
from gridbook.specs import SpecList
from gridbook.streaming.runner import Run
from gridbook.streaming.sinks import replace_table

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
ALLOWED_LATENESS_DAYS = 2


def load_arriving_files(
    files: DataFrame,
    specs: SpecList,
    database: Database,
    run: Run,
    options: ParseOptions = ParseOptions(),
) -> StreamingQuery:
    """Load a stream of export files with insert-or-ignore semantics, keeping the first record received per key."""

    def load_batch(batch_df: DataFrame, _: int) -> None:
        load_files(
            batch_df,
            specs,
            database,
            file_order=["received_at", "file_id"],
            once=True,
            analyze=False,
            options=options,
        )

    create_tables(database, specs)
    return run.start(database.spark, files.writeStream.foreachBatch(load_batch))


def load_arriving_archives(
    folder: str,
    specs: SpecList,
    database: Database,
    run: Run,
    arrival: Sequence[str] = ("modified_at", "path"),
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Watch a directory and load each new ZIP file once in strict mode, numbering the archives in arrival order.

    Files in the same batch are ordered by the SQL expressions in ``arrival``. A download must not get its ``.zip``
    extension until it is complete. The stream reads only file metadata; tasks fetch the archive members directly.
    """
    spark = database.spark
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    listing_df = reader.load(
        folder, pathGlobFilter="*.zip", recursiveFileLookup=True, maxFileAge="36500d"
    )

    def load_batch(batch_df: DataFrame, _: int) -> None:
        # Spark's file source skips empty files, but they are failed downloads and must be logged.
        processed_df = database.logs.read(DELIVERIES_TABLE.name).join(
            database.logs.read(OUTCOMES_TABLE.name), "archive_id", "semi"
        )
        empty_files_df = (
            find_archives(spark, folder)
            .where("file_bytes = 0")
            .join(processed_df, batch_df.columns, "left_anti")
        )
        files_df = batch_df.unionByName(empty_files_df.drop("file_bytes")).selectExpr(
            "*", f"struct({', '.join(arrival)}) AS arrival"
        )
        with database.writing():
            archives = register_deliveries(files_df, database, ["arrival"])
        load_archives(archives, specs, database, analyze=False, options=options)

    create_tables(database, specs, options.types)
    database.logs.create_all([DELIVERIES_TABLE, OUTCOMES_TABLE])
    new_files_df = listing_df.selectExpr("path", "modificationTime AS modified_at")
    return run.start(spark, new_files_df.writeStream.foreachBatch(load_batch))


def count_daily_files(
    files: DataFrame, specs: SpecList, database: Database, name: str, run: Run
) -> StreamingQuery:
    """Maintain table ``name`` with file counts, bytes received and lateness metrics per day and table."""
    metrics_df = (
        with_table_routing(files, specs, "file_name")
        .selectExpr("*", "to_date(received_at) AS received_on", XML_BYTES_EXPR)
        .groupBy("received_on", table_name(specs))
        .agg(
            F.expr("count(*) AS files"),
            F.expr("sum(xml_bytes) AS xml_bytes"),
            F.expr(
                f"count_if(datediff(received_on, export_date) >= {ALLOWED_LATENESS_DAYS}) AS late_files"
            ),
            F.expr("max(datediff(received_on, export_date)) AS max_delay_days"),
        )
    )
    return replace_table(metrics_df, database, name, run)
