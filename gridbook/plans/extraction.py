"""Plans that extract typed rows and raw text directly from the XML, without loading a database."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.analytics.plants import select_common_columns
from gridbook.jobs.validation import (
    compare_boolean_parse_modes,
    extract_field_texts,
    is_flag,
    get_valid_rows,
)
from gridbook.plans.wiring import read_export_records
from gridbook.sources.archives import scan_downloads
from gridbook.sources.files import scan_files
from gridbook.sources.tables import read_declared_specs, read_table
from gridbook.specs import FieldSpec

UNIT_TABLES = ("NuclearUnit", "SolarUnit", "StorageUnit", "WindUnit")


def solar_xml_to_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse the export files' valid SolarUnit records using the declared schema. If ``strict``, fail on any error."""
    records = read_export_records(
        spark, data_dir, ["SolarUnit"], carry=["file_name"] if strict else []
    )
    return get_valid_rows(records, "SolarUnit", strict)


def archive_table_scan(
    spark: SparkSession, data_dir: str, table_name: str = "GridPoint"
) -> DataFrame:
    """Read one table's valid records from the archives, without decompressing the members of other tables."""
    archives_df = read_table(spark, data_dir, "export_archives")
    return get_valid_rows(
        scan_downloads(archives_df, read_declared_specs(spark, data_dir), [table_name]),
        table_name,
    )


def name_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all free-text name fields verbatim."""

    def is_name_field(field: FieldSpec) -> bool:
        return field.xsd_type == "string" and field.name.endswith("_name")

    specs = read_declared_specs(spark, data_dir)
    return extract_field_texts(
        scan_files(
            read_table(spark, data_dir, "export_files"),
            specs,
            specs.having(is_name_field),
        ),
        is_name_field,
    )


def flag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare parsing each boolean field by value with treating any non-empty string as true."""
    specs = read_declared_specs(spark, data_dir)
    return compare_boolean_parse_modes(
        scan_files(
            read_table(spark, data_dir, "export_files"), specs, specs.having(is_flag)
        )
    )


def all_units_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the units of all technologies on their common columns."""
    return select_common_columns(
        read_export_records(spark, data_dir, UNIT_TABLES).kept()
    )
