"""Plans that compare the published XSD schemas with the declared specs and the data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.database import Database
from gridbook.jobs.bootstrap import load_with_derived_specs
from gridbook.jobs.derive_specs import (
    DERIVED_SPECS,
    assess_spec_change_impact,
    derive_specs,
    detect_field_drift,
    list_drift,
    get_latest_specs,
    find_unlisted_codes,
)
from gridbook.jobs.load_files import read_quarantine
from gridbook.jobs.migrate import migrate
from gridbook.jobs.validation import infer_boolean_fields
from gridbook.operators.profiling import count_nulls
from gridbook.operators.rows import create_small_df
from gridbook.plans.wiring import read_export_records
from gridbook.sources.schemas import parse_bundle_schemas, explode_schema_fields
from gridbook.sources.tables import (
    STORED_TABLES,
    read_declared_specs,
    kept_solar,
    read_table,
)
from gridbook.specs import parse_table_entries
from gridbook.workspace import map_concurrently

_COMPLETENESS_SCHEMA = (
    "release_id bigint, root_tag string, table_name string, column_name string, column_no int, column_type string, "
    "is_key boolean, filled_count bigint, row_count bigint, quarantined bigint"
)


def xsd_to_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the specs of each release that matches the declared table list, and return the outcome per release."""
    return derive_specs(
        read_table(spark, data_dir, "xsd_files"),
        read_declared_specs(spark, data_dir),
        Database.fresh(spark),
    )


def xsd_field_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields of every valid schema with their positions and types."""
    return explode_schema_fields(
        parse_bundle_schemas(read_table(spark, data_dir, "xsd_files"))
    ).drop("allowed")


def spec_list_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per release, the tables to add to or remove from the declared list and any missing key fields."""
    return list_drift(
        read_table(spark, data_dir, "xsd_files"), read_declared_specs(spark, data_dir)
    )


def spec_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns that adopting each schema would add, drop or change the type of."""
    return detect_field_drift(
        read_table(spark, data_dir, "xsd_files"), read_declared_specs(spark, data_dir)
    )


def spec_adoption_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export records that the latest usable specs would newly accept, newly reject or fail differently."""
    declared_specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    derive_specs(read_table(spark, data_dir, "xsd_files"), declared_specs, database)
    return assess_spec_change_impact(
        read_table(spark, data_dir, "export_files"),
        declared_specs,
        get_latest_specs(database),
    )


def docs_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive specs for a list of tables and keys, load the exports with them, and return per-column completeness."""
    tables = parse_table_entries(
        read_table(spark, data_dir, "table_specs").select(
            "spec_no", "root_tag", "key_field"
        )
    )
    documents = read_table(spark, data_dir, "xsd_files")
    files = read_table(spark, data_dir, "export_files")
    database = Database.fresh(spark)
    empty_df = create_small_df(spark, [], _COMPLETENESS_SCHEMA)
    specs = load_with_derived_specs(documents, tables, files, database)
    if not specs:
        return empty_df
    latest_release_id = (
        database.logs.read(DERIVED_SPECS).agg(F.max("release_id")).scalar()
    )
    quarantine_counts = (
        read_quarantine(database).where("record_no > 0").groupBy("table_name").count()
    )
    return (
        count_nulls(database.read_all())
        .join(
            specs.to_frame(spark).withColumnRenamed("row_tag", "table_name"),
            "table_name",
        )
        .join(quarantine_counts, "table_name", "left")
        .withColumn("release_id", latest_release_id)
        .selectExpr(
            "*",
            "column_name <=> key_field AS is_key",
            "row_count - null_count AS filled_count",
        )
        .selectExpr("*", "coalesce(count, 0) AS quarantined")
        .select(*empty_df.columns)
    )


def migrate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the database to the latest usable release's specs, and return the outcome per column."""
    declared_specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    tables = {
        table.row_tag: read_table(spark, data_dir, name)
        for name, table in STORED_TABLES.items()
    }
    tables["SolarUnit"] = kept_solar(spark, data_dir)
    keys = {spec.row_tag: spec.key for spec in declared_specs}
    map_concurrently(
        spark, lambda name: database.save(name, tables[name], keys.get(name)), tables
    )
    derive_specs(
        read_table(spark, data_dir, "xsd_files"), declared_specs, database.logs
    )
    target_specs = {
        old.row_tag: new
        for old, new in zip(declared_specs, get_latest_specs(database.logs))
        if old.row_tag in tables
    }
    return migrate(database, target_specs)


def enumeration_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the codes in the unit tables that no published schema allows, with the affected rows."""
    tables = {
        "SolarUnit": read_table(spark, data_dir, "solar_units"),
        "WindUnit": read_table(spark, data_dir, "wind_units"),
    }
    return find_unlisted_codes(read_table(spark, data_dir, "xsd_files"), tables)


def boolean_domain_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields declared as integers or strings, and infer which of them the exports use as booleans."""
    return infer_boolean_fields(read_export_records(spark, data_dir))
