"""Reports that span the unit tables of several technologies and their subsidies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.routing import table_name
from gridbook.functions.sql import case_when, quoted
from gridbook.functions.values import split_distinct, total
from gridbook.operators.skew import salted_join
from gridbook.sources.records import Records

SUBSIDY_TOLERANCE = 0.01


def select_common_columns(records: Records) -> DataFrame:
    """Select the fields common to all scanned tables. Fields whose types differ across tables are cast to string."""
    layout = records.layout
    first_table, *other_tables = layout.tables.values()

    def merge_field_sql(name: str) -> str:
        sources = {
            table_no: columns[name] for table_no, columns in layout.column_of.items()
        }
        if len({layout.column_types[column] for column in sources.values()}) > 1:
            sources = {
                table_no: f"CAST({column} AS string)"
                for table_no, column in sources.items()
            }
        case_expr = case_when(
            (f"table_no = {table_no}", value) for table_no, value in sources.items()
        )
        return f"{case_expr} AS {quoted(name)}"

    common_fields = [
        name
        for name in first_table.field_names
        if all(name in table.field_names for table in other_tables)
    ]
    return records.frame.select(
        table_name(layout.specs),
        *(F.expr(merge_field_sql(name)) for name in common_fields),
    )


def compute_storage_uptake(solar: DataFrame, storage: DataFrame) -> DataFrame:
    """Count solar units with a registered battery and sum the battery power, per commissioning year."""
    batteries = storage.groupBy(F.expr("solar_unit_no AS unit_no")).agg(
        total("net_kw").alias("storage_kw")
    )
    return (
        solar.join(batteries, "unit_no", "left")
        .groupBy(F.expr("year(commissioned_on) AS commissioned_year"))
        .agg(
            F.expr("count(*) AS solar_count"),
            F.expr("count(storage_kw) AS paired_count"),
            F.expr("count(storage_kw) / count(*) AS paired_share"),
            total("storage_kw").alias("storage_kw"),
        )
    )


def reconcile_subsidies(plants: DataFrame, solar: DataFrame) -> DataFrame:
    """Compare each subsidised plant's declared capacity with its units: ``match``, ``mismatch`` or ``incomplete``."""
    plant_units = plants.select(
        "subsidy_no",
        "installed_kw",
        F.explode_outer(split_distinct("unit_nos")).alias("unit_no"),
    )
    status_expr = f"""CASE
        WHEN installed_kw IS NULL OR listed_units = 0 OR found_units < listed_units THEN 'incomplete'
        WHEN abs(unit_kw - installed_kw) <= {SUBSIDY_TOLERANCE}D * abs(installed_kw) THEN 'match'
        ELSE 'mismatch' END"""
    return (
        salted_join(
            plant_units, solar.select("unit_no", "gross_kw"), ["unit_no"], "left"
        )
        .groupBy("subsidy_no", "installed_kw")
        .agg(
            F.expr("count(unit_no) AS listed_units"),
            F.expr("count(gross_kw) AS found_units"),
            total("gross_kw").alias("unit_kw"),
        )
        .selectExpr("*", f"{status_expr} AS verdict")
    )
