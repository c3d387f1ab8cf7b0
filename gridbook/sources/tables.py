"""Readers for a directory of registry tables, each stored as ``<name>.parquet``."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridbook.operators.dedup import get_first_per_key
from gridbook.specs import SpecList, read_specs

# Load metadata columns in solar_units, which is a log of parsed rows. They are not unit attributes.
LOAD_COLUMNS = ("row_id", "export_date")


class StoredTable(NamedTuple):
    """The spec name and key column of a table in an existing database."""

    row_tag: str
    key: str | None


STORED_TABLES = {
    "wind_units": StoredTable("WindUnit", "unit_no"),
    "market_actors": StoredTable("MarketActor", "actor_no"),
    "grid_locations": StoredTable("GridLocation", "location_no"),
    "deleted_units": StoredTable("DeletedUnit", "unit_no"),
    "catalog_values": StoredTable("CatalogValue", "code"),
    "grid_changes": StoredTable("GridChange", None),
}

KEPT_SOLAR_SQL = """(
    SELECT * EXCLUDE (row_id, export_date) FROM solar_units WHERE unit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unit_no ORDER BY row_id) = 1)"""
UNITS_SQL = f"""(
    SELECT 'solar' AS technology, * FROM {KEPT_SOLAR_SQL}
    UNION ALL BY NAME SELECT 'wind' AS technology, * FROM wind_units)"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_declared_specs(spark: SparkSession, data_dir: str) -> SpecList:
    return read_specs(spark, table_path(data_dir, "table_specs"))


def deduplicate_units(unit_rows: DataFrame) -> DataFrame:
    """Keep the row with the lowest ``row_id`` per non-null ``unit_no`` and drop the load metadata columns."""
    return get_first_per_key(
        unit_rows.where("unit_no IS NOT NULL"), ["unit_no"], ["row_id"]
    ).drop(*LOAD_COLUMNS)


def kept_solar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the solar units, deduplicated to one row per unit."""
    return deduplicate_units(read_table(spark, data_dir, "solar_units"))


def read_all_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union solar and wind units, labeled by ``technology``. Columns missing from either side are null-filled."""
    solar_df = kept_solar(spark, data_dir).selectExpr("'solar' AS technology", "*")
    wind_df = read_table(spark, data_dir, "wind_units").selectExpr(
        "'wind' AS technology", "*"
    )
    return solar_df.unionByName(wind_df, allowMissingColumns=True)
