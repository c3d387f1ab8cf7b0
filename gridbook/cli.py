"""Command-line interface with one subcommand per job."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import gridbook.plans
from gridbook.database import Database
from gridbook.errors import GridbookError, raise_on_violations
from gridbook.functions.conversion import DECLARED_TYPES, PLAIN_TYPES, FlagReading
from gridbook.jobs.audit import find_constraint_violations
from gridbook.jobs.census import write_census
from gridbook.jobs.derive_specs import DERIVED_SPECS, LIST_DRIFT, derive_specs
from gridbook.jobs.export import export_database, restore_database
from gridbook.jobs.load_archives import LoadOptions, load_archives
from gridbook.jobs.load_files import load_files, summarize_loads
from gridbook.operators.rows import create_small_df
from gridbook.paths import SharedPath
from gridbook.session import build_session
from gridbook.sources.census import read_census_csv
from gridbook.sources.files import read_xml_folder
from gridbook.sources.pages import extract_first_links
from gridbook.sources.records import ParseOptions
from gridbook.sources.schemas import unpack_documentation
from gridbook.specs import read_specs, read_table_list
from gridbook.streaming.loads import load_arriving_archives
from gridbook.streaming.runner import Run

Plan = Callable[[SparkSession, str], DataFrame]


def get_plans() -> dict[str, Plan]:
    """Return the public functions in ``gridbook.plans``, keyed by name."""
    module_infos = pkgutil.iter_modules(gridbook.plans.__path__, "gridbook.plans.")
    modules = [
        importlib.import_module(module.name)
        for module in module_infos
        if module.name != "gridbook.plans.wiring"
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parse_options(args: argparse.Namespace) -> ParseOptions:
    return ParseOptions(FlagReading(args.flags), args.indented, args.drop_offsets)


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    types = PLAIN_TYPES if args.plain_types else DECLARED_TYPES
    return LoadOptions(
        _build_parse_options(args), types, not args.partial, args.step_bytes
    )


def _open_existing_database(spark: SparkSession, location: str) -> Database:
    if not SharedPath(spark, location).names():
        raise GridbookError(f"there is no database at {location}")
    return Database(spark, location)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load export archives into a database, and fail if any did not load completely."""
    database = Database(spark, args.database, args.name)
    specs = read_specs(spark, args.specs)
    load_kwargs = {
        "options": _build_load_options(args),
        "raise_on_failure": True,
        "strict_census": args.strict_census,
    }
    load_archives(args.archives, specs, database, args.census, **load_kwargs)


def _load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of XML files in name order, quarantining invalid files and records."""
    database = Database(spark, args.database, args.name)
    specs = read_specs(spark, args.specs)
    files = read_xml_folder(spark, args.folder)
    load_files(
        files,
        specs,
        database,
        file_order=["file_name", "file_id"],
        once=True,
        options=_build_parse_options(args),
    )
    summarize_loads(database, specs).show(len(specs), truncate=False)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load each archive that appears in a download folder."""
    database = Database(spark, args.database, args.name)
    options = _build_load_options(args)
    specs = read_specs(spark, args.specs)
    runner = Run(args.checkpoint, args.interval)
    load_arriving_archives(
        args.folder, specs, database, runner, options=options
    ).awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a database to any of a CSV folder, a Parquet folder and another database."""
    source = _open_existing_database(spark, args.database)
    export_database(
        source,
        args.csv_dir,
        args.parquet_dir,
        Database(spark, args.target) if args.target else None,
    )


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a database from an exported CSV or Parquet folder."""
    restore_database(args.folder, Database(spark, args.database))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fail if a database violates its primary key or foreign key constraints."""
    database = _open_existing_database(spark, args.database)
    violations = find_constraint_violations(
        database.read_all(), map(database.definition, database.tables())
    )
    raise_on_violations(violations, f"{args.database} breaks constraints")


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact a database's small files, and print the folders that are now unused."""
    database = _open_existing_database(spark, args.database)
    with database.writing():
        database.compact()
        for folder in [*database.dead_folders(), *database.logs.dead_folders()]:
            print(folder)


def _derive_specs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive specs from a documentation ZIP, and write them if they match the declared table list."""
    release = create_small_df(
        spark,
        [(1, str(SharedPath(spark, args.documentation)))],
        "release_id bigint, path string",
    )
    report_db = Database.fresh(spark)
    outcomes = derive_specs(
        unpack_documentation(release), read_table_list(spark, args.specs), report_db
    )
    raise_on_violations(
        report_db.read(LIST_DRIFT).drop("release_id"),
        f"{args.specs} must be changed first",
    )
    if outcomes.where("outcome = 'saved'").isEmpty():
        raise GridbookError(
            f"{args.documentation} has no schema bundle, or a broken schema"
        )
    report_db.read(DERIVED_SPECS).drop("release_id").write.parquet(args.output)


def _census(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the flat census CSV to the Parquet input that a load expects."""
    write_census(read_census_csv(spark, args.csv), args.output)


def _find_link(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the download link in a saved web page."""
    page = spark.read.text(args.page, wholetext=True).selectExpr(
        "_metadata.file_path AS page_id", "value AS html"
    )
    first_match = extract_first_links(page, args.pattern).where("found").first()
    if first_match is None:
        raise GridbookError(f"{args.page} has no match of {args.pattern}")
    print(first_match.link)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a plan on a folder of tables, and show or write its result."""
    result = get_plans()[args.plan](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gridbook", description=gridbook.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[SparkSession, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command_parser.set_defaults(job=job)
        return command_parser

    load_parser = add_command("load", _load)
    watch_parser = add_command("watch", _watch)
    derive_parser = add_command("derive-specs", _derive_specs)
    load_files_parser = add_command("load-files", _load_files)
    for specs_parser in (load_parser, load_files_parser, watch_parser, derive_parser):
        specs_parser.add_argument(
            "--specs",
            required=True,
            help="the table declarations: a YAML index or Parquet",
        )
    for ingest_parser in (load_parser, load_files_parser, watch_parser):
        ingest_parser.add_argument(
            "--database", required=True, help="the folder of the database"
        )
        ingest_parser.add_argument(
            "--name", help="the name of the database in Spark's catalog"
        )
        ingest_parser.add_argument(
            "--flags",
            choices=[mode.value for mode in FlagReading],
            default="meaning",
            help="how to read flags",
        )
        ingest_parser.add_argument(
            "--indented",
            action="store_true",
            help="permit white space between elements",
        )
        ingest_parser.add_argument(
            "--drop-offsets", action="store_true", help="ignore zone offsets on times"
        )
    for archive_parser in (load_parser, watch_parser):
        archive_parser.add_argument(
            "--step-bytes", type=int, help="the unpacked bytes that one commit covers"
        )
        archive_parser.add_argument(
            "--plain-types",
            action="store_true",
            help="store only text, integers and doubles",
        )
        archive_parser.add_argument(
            "--partial", action="store_true", help="accept archives that lack tables"
        )
    load_parser.add_argument(
        "archives", nargs="+", help="ZIP files, or folders of them"
    )
    load_parser.add_argument("--census", help="a Parquet file with the census")
    load_parser.add_argument(
        "--strict-census",
        action="store_true",
        help="refuse a census that has an invalid row",
    )
    load_files_parser.add_argument("folder", help="a folder of XML files")
    watch_parser.add_argument("folder", help="the download folder")
    watch_parser.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    watch_parser.add_argument(
        "--interval",
        help="for example '10 minutes'; without it, stop after catching up",
    )
    derive_parser.add_argument(
        "documentation", help="a ZIP file that holds a bundle of schemas"
    )
    derive_parser.add_argument(
        "--output", required=True, help="a new Parquet folder for the derived specs"
    )

    export_parser = add_command("export", _export)
    export_parser.add_argument("database", help="the folder of the database")
    export_parser.add_argument("--csv-dir", help="a folder for CSV files")
    export_parser.add_argument("--parquet-dir", help="a folder for Parquet files")
    export_parser.add_argument("--target", help="the folder of another database")

    restore_parser = add_command("restore", _restore)
    restore_parser.add_argument("folder", help="a folder that export has written")
    restore_parser.add_argument(
        "--database", required=True, help="the folder of the new database"
    )

    for maintenance_parser in (
        add_command("audit", _audit),
        add_command("compact", _compact),
    ):
        maintenance_parser.add_argument("database", help="the folder of the database")

    census_parser = add_command("census", _census)
    census_parser.add_argument("csv", help="the census file")
    census_parser.add_argument("--output", required=True, help="a new Parquet folder")

    find_link_parser = add_command("find-link", _find_link)
    find_link_parser.add_argument("page", help="an HTML file")
    find_link_parser.add_argument(
        "--pattern",
        default=r'href="([^"]+\.zip)"',
        help="a pattern whose first group is the link",
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "plan", choices=sorted(get_plans()), metavar="PLAN", help="one of %(choices)s"
    )
    run_parser.add_argument("data_dir", help="a folder of <table>.parquet files")
    run_parser.add_argument("--output", help="a new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("gridbook").setLevel(logging.INFO)
    try:
        args.job(build_session(), args)
    except GridbookError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
