"""Plans for loading archives and files into a new database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.database import Database, TableDefinition
from gridbook.functions.conversion import PLAIN_TYPES
from gridbook.functions.sql import literal
from gridbook.jobs.census import write_census
from gridbook.jobs.inventory import (
    STATISTICS_TABLE,
    describe_tables,
    finalize_load,
    stored_rows,
)
from gridbook.jobs.load_archives import (
    JOURNAL_TABLE,
    MEMBER_KEY,
    LoadOptions,
    load_archives,
    build_load_queue,
    load_up_to_member,
)
from gridbook.jobs.load_files import load_files, summarize_loads
from gridbook.jobs.store import create_tables
from gridbook.operators.profiling import count_distinct_rows
from gridbook.operators.rows import create_small_df, union_all
from gridbook.plans.wiring import stage_archive_files
from gridbook.sources.archives import list_members, scan_members
from gridbook.sources.census import parse_census_lines
from gridbook.sources.tables import STORED_TABLES, read_declared_specs, read_table
from gridbook.specs import SpecList
from gridbook.workspace import (
    map_concurrently,
    materialize,
    scratch_folder,
    run_concurrently,
)

_COLUMN_STATS_SCHEMA = (
    "export_date date, table_name string, column_name string, "
    "row_count bigint, null_count bigint, distinct_estimate bigint"
)


def archive_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: store archive data, census data and statistics in one database. Return row-level lineage."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    with scratch_folder(spark) as temp_dir:
        archives_df, _ = run_concurrently(
            spark,
            lambda: stage_archive_files(spark, data_dir),
            lambda: write_census(
                parse_census_lines(read_table(spark, data_dir, "census_lines")),
                temp_dir / "census",
            ),
        )
        load_archives(archives_df, specs, database, str(temp_dir / "census"))
    return stored_rows(database, specs.names).drop("file_id")


def archive_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each archive and return its status, what it inserted, and the location and cause of any failure."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    return load_archives(
        stage_archive_files(spark, data_dir), specs, database, analyze=False
    ).drop("path", "detail")


def archive_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load and resume it using only persisted state. Return row and value counts per table and archive."""
    specs = read_declared_specs(spark, data_dir)
    archives_df = stage_archive_files(spark, data_dir)
    resumed_db = _interrupt_and_resume_load(archives_df, specs)
    # A scheduler may rerun a completed load, which should be a no-op.
    load_archives(archives_df, specs, resumed_db, analyze=False)
    return (
        stored_rows(resumed_db, specs.names)
        .groupBy("table_name", "archive_id")
        .agg(
            F.expr("count(*) AS stored_rows"),
            F.expr("sum(filled_fields) AS filled_values"),
        )
    )


def archive_load_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the main load mid-archive, resume it and add the census data. Return each member's load status."""
    specs = read_declared_specs(spark, data_dir)
    archives_df = stage_archive_files(spark, data_dir)
    with scratch_folder(spark) as temp_dir:
        write_census(
            parse_census_lines(read_table(spark, data_dir, "census_lines")),
            temp_dir / "census",
        )
        database = _interrupt_and_resume_load(
            archives_df, specs, str(temp_dir / "census")
        )
    return database.logs.read(JOURNAL_TABLE.name).drop(
        "member_name", "reason", "record_no", "detail"
    )


def _interrupt_and_resume_load(
    archives_df: DataFrame, specs: SpecList, census_path: str | None = None
) -> Database:
    """Stop a load after an archive's first member, then resume. Prefer an archive whose second member is also valid."""
    spark = archives_df.sparkSession
    queue_df = build_load_queue(materialize(list_members(archives_df, specs)), specs)
    first_members_df = materialize(queue_df.where("load_no <= 2"))
    errors_df = (
        scan_members(first_members_df, specs)
        .frame.where("fault IS NOT NULL")
        .select(*MEMBER_KEY)
    )
    candidates = first_members_df.join(errors_df, MEMBER_KEY, "left_anti").groupBy(
        "archive_id"
    )
    candidates = candidates.agg(
        F.expr("count(*) AS members"), F.expr("min(load_no) AS load_no")
    ).where("load_no = 1")
    stop_member = (
        candidates.orderBy(F.desc("members"), "archive_id")
        .select("archive_id", "load_no")
        .first()
    )

    database = Database.fresh(spark)
    if stop_member:
        load_up_to_member(archives_df, specs, database, stop_member)
    resumed_db = Database(spark, database.location)
    load_archives(archives_df, specs, resumed_db, census_path, analyze=False)
    return resumed_db


def row_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archives using only text, integer and real column types. Return the Upgrade table."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    load_archives(
        stage_archive_files(spark, data_dir),
        specs,
        database,
        options=LoadOptions(types=PLAIN_TYPES),
    )
    return database.read("Upgrade")


def files_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all export files, quarantining invalid data. Return a per-table summary of file and record outcomes."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    load_files(read_table(spark, data_dir, "export_files"), specs, database)
    return summarize_loads(database, specs)


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the export files into copies of the keyed stored tables. Return all rows, with lineage for new ones."""
    keyed_tables = [name for name, table in STORED_TABLES.items() if table.key]
    database = _merge_into_table_copies(spark, data_dir, keyed_tables)
    merged_df = stored_rows(database, database.tables(), ["updated_at"])
    return merged_df.select(
        "table_name", "key_text", "file_id", "record_no", "updated_at"
    )


def keyless_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append exported grid changes to a copy of the stored table. It has no primary key, so duplicates are kept."""
    return _merge_into_table_copies(spark, data_dir, ["grid_changes"]).read(
        "GridChange"
    )


def _merge_into_table_copies(
    spark: SparkSession, data_dir: str, table_names: list[str]
) -> Database:
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)

    def copy_table(name: str) -> str:
        spec = specs.named(STORED_TABLES[name].row_tag)
        source_df = read_table(spark, data_dir, name).select(*spec.field_names)
        database.create(TableDefinition.of_frame(spec.row_tag, source_df, spec.key))
        database.append(spec.row_tag, source_df)
        return spec.row_tag

    tables = map_concurrently(spark, copy_table, table_names)
    load_files(
        read_table(spark, data_dir, "export_files"),
        specs,
        database,
        tables=tables,
        analyze=False,
    )
    return database


def repeat_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same load twice and return row counts. Keyed tables load idempotently; keyless tables double in size."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    files_df = read_table(spark, data_dir, "export_files")
    load_files(files_df, specs, database, analyze=False)
    first_snapshot = database.read_all()
    load_files(files_df, specs, database, analyze=False)

    declared_tables = [(spec.row_tag, spec.key is not None) for spec in specs]
    first_load_df = union_all(
        df.selectExpr(f"{literal(name)} AS table_name")
        for name, df in first_snapshot.items()
    )
    second_counts_df = count_distinct_rows(database.read_all()).withColumnRenamed(
        "row_count", "rows_after_second"
    )
    return (
        create_small_df(spark, declared_tables, "table_name string, keyed boolean")
        .join(
            first_load_df.groupBy("table_name").agg(
                F.expr("count(*) AS rows_after_first")
            ),
            "table_name",
            "left",
        )
        .join(second_counts_df, "table_name", "left")
        .fillna(0)
    )


def database_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load exports in date order, running maintenance after each. Return the statistics persisted after each load."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    files_df = read_table(spark, data_dir, "export_files")
    snapshots = [create_small_df(spark, [], _COLUMN_STATS_SCHEMA)]
    for (export_date,) in sorted(files_df.select("export_date").distinct().collect()):
        load_files(
            files_df.where(F.col("export_date") == export_date),
            specs,
            database,
            analyze=False,
        )
        finalize_load(database)
        stats_df = (
            Database(spark, database.location)
            .logs.read(STATISTICS_TABLE)
            .withColumn("export_date", F.lit(export_date))
        )
        snapshots.append(materialize(stats_df.select(*snapshots[0].columns)))
    return union_all(snapshots).withColumnRenamed("column_name", "field_name")


def create_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an empty table for every spec. Return their columns, primary keys and foreign keys from the catalog."""
    database = Database.fresh(spark)
    create_tables(database, read_declared_specs(spark, data_dir))
    return describe_tables(database)


CREATE_DECLARED_TABLES_SQL = """
SELECT row_tag AS table_name, f.field_name AS column_name, column_no::INT AS column_no,
    CASE f.xsd_type WHEN 'dateTime' THEN 'timestamp_ntz' WHEN 'byte' THEN 'tinyint' WHEN 'short' THEN 'smallint'
        WHEN 'nonNegativeInteger' THEN 'decimal(20,0)' WHEN 'decimal' THEN 'double'
        ELSE coalesce(f.xsd_type, 'string') END AS column_type,
    f.field_name IS NOT DISTINCT FROM key_field AS is_key, f.ref_table || '.' || f.ref_field AS refers_to
FROM (SELECT *, unnest(field_list) AS f, generate_subscripts(field_list, 1) AS column_no FROM table_specs)
"""
