"""Plans that report installed capacity by region, period, operator and catalog code."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.analytics import capacity, codes, plants
from gridbook.database import Database
from gridbook.jobs.census import filter_valid_census
from gridbook.plans.census import VALID_CENSUS_SQL
from gridbook.plans.wiring import read_export_records
from gridbook.sources.census import parse_census_lines
from gridbook.sources.tables import (
    KEPT_SOLAR_SQL,
    UNITS_SQL,
    read_all_units,
    kept_solar,
    read_table,
)

LABEL_COLUMNS = {
    "state_code": "state_label",
    "operating_status": "status_label",
    "site_type": "site_label",
    "orientation": "orientation_label",
    "usage_sector": "sector_label",
}
CODED_COLUMNS = ("check_status", "feed_in_type", *LABEL_COLUMNS)


def capacity_per_inhabitant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute operating solar and wind capacity per capita for each municipality."""
    census_df = filter_valid_census(
        parse_census_lines(read_table(spark, data_dir, "census_lines"))
    )
    return capacity.compute_capacity_per_capita(
        read_all_units(spark, data_dir),
        read_table(spark, data_dir, "deleted_units"),
        census_df,
    )


CAPACITY_PER_INHABITANT_SQL = f"""
SELECT *, (solar_kw + wind_kw) / nullif(population, 0) AS kw_per_person FROM (
    SELECT ags, c.municipality, population, count(unit_no) AS units,
        coalesce(sum(gross_kw::DOUBLE) FILTER (technology = 'solar'), 0) AS solar_kw,
        coalesce(sum(gross_kw::DOUBLE) FILTER (technology = 'wind'), 0) AS wind_kw
    FROM {VALID_CENSUS_SQL} c LEFT JOIN (
        FROM {UNITS_SQL} ANTI JOIN deleted_units USING (unit_no)
        WHERE commissioned_on IS NOT NULL AND decommissioned_on IS NULL) ON municipality_key = ags
    GROUP BY ALL)
"""


def monthly_capacity_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute added, retired and cumulative installed capacity per month."""
    return capacity.compute_monthly_growth(read_all_units(spark, data_dir))


MONTHLY_CAPACITY_GROWTH_SQL = f"""
WITH lives AS (
    SELECT technology, gross_kw::DOUBLE AS kw,
        date_trunc('month', commissioned_on)::DATE AS started, date_trunc('month', decommissioned_on)::DATE AS ended
    FROM {UNITS_SQL} WHERE gross_kw > 0 AND commissioned_on <= coalesce(decommissioned_on, commissioned_on)),
months AS (
    SELECT technology,
        unnest(generate_series(min(started), max(coalesce(ended, started)), INTERVAL 1 MONTH))::DATE AS month_start
    FROM lives GROUP BY technology)
SELECT technology, month_start, count(*) FILTER (started = month_start) AS added_units,
    coalesce(sum(kw) FILTER (started = month_start), 0) AS added_kw,
    coalesce(sum(kw) FILTER (ended = month_start), 0) AS retired_kw,
    coalesce(sum(kw) FILTER (started <= month_start AND (ended IS NULL OR ended > month_start)), 0) AS installed_kw
FROM months JOIN lives USING (technology) GROUP BY ALL
"""


def regional_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit counts, operator counts and capacity at municipality, district, state and national level."""
    return capacity.aggregate_by_region(read_all_units(spark, data_dir))


REGIONAL_TOTALS_SQL = f"""
SELECT technology, region_level, region_key, count(*) AS units, count(DISTINCT operator_no) AS operators,
    coalesce(sum(gross_kw::DOUBLE), 0) AS gross_kw
FROM (
    SELECT *, unnest(['municipality', 'district', 'state', 'nation']) AS region_level,
        unnest([municipality_key, municipality_key[:5], municipality_key[:2], 'all']) AS region_key
    FROM {UNITS_SQL})
WHERE region_level = 'nation' OR regexp_full_match(municipality_key, '[0-9]{{8}}') GROUP BY ALL
"""


def top_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten operators by capacity in each state, with their share of the state total."""
    return capacity.get_top_operators(
        read_all_units(spark, data_dir), read_table(spark, data_dir, "market_actors")
    )


TOP_OPERATORS_SQL = f"""
SELECT state_code, row_number() OVER (PARTITION BY state_code ORDER BY watts DESC, operator_no)::INT AS rank_no,
    operator_no, company_name, units, watts, watts / sum(watts) OVER (PARTITION BY state_code) AS share
FROM (
    SELECT state_code, operator_no, count(*) AS units, sum(round(gross_kw::DOUBLE * 1000)::BIGINT)::BIGINT AS watts
    FROM {UNITS_SQL} WHERE state_code IS NOT NULL AND operator_no IS NOT NULL AND gross_kw::DOUBLE >= 0.001
    GROUP BY ALL)
LEFT JOIN market_actors ON actor_no = operator_no QUALIFY rank_no <= 10
"""


def capacity_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unit counts and capacity by quarter-degree grid cell."""
    return capacity.aggregate_by_grid_cell(read_all_units(spark, data_dir))


CAPACITY_MAP_CELLS_SQL = f"""
SELECT technology, floor(4 * longitude::DOUBLE)::INT AS cell_x, floor(4 * latitude::DOUBLE)::INT AS cell_y,
    count(*) AS units, coalesce(sum(u.gross_kw::DOUBLE), 0) AS gross_kw, max(u.gross_kw) AS largest_kw
FROM {UNITS_SQL} u WHERE abs(longitude) <= 180 AND abs(latitude) <= 90 GROUP BY ALL
"""


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of solar unit size by site type and year."""
    return capacity.compute_size_quantiles(kept_solar(spark, data_dir))


def approx_operator_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an operator sketch per state and export, then estimate distinct operator counts from the saved sketches."""
    sketches_df = capacity.operator_sketches(read_table(spark, data_dir, "solar_units"))
    return capacity.estimate_distinct_operators(
        Database.fresh(spark).save("operator_sketches", sketches_df)
    )


def decoded_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the solar units with their codes replaced by catalog labels."""
    catalog_df = read_table(spark, data_dir, "catalog_values")
    solar_df = kept_solar(spark, data_dir).select(
        "unit_no", "land_types", *LABEL_COLUMNS
    )
    labelled_df = codes.with_labels(
        codes.with_list_labels(solar_df, catalog_df, "land_types", "land_labels"),
        catalog_df,
        LABEL_COLUMNS,
    )
    return labelled_df.select("unit_no", *LABEL_COLUMNS.values(), "land_labels")


_LABELS_SQL = [
    f"(SELECT label FROM catalog_values WHERE code = {c}) AS {name}"
    for c, name in LABEL_COLUMNS.items()
]
DECODED_UNITS_SQL = f"""
SELECT unit_no, {", ".join(_LABELS_SQL)},
    (SELECT string_agg(label, ', ' ORDER BY code) FROM catalog_values
        WHERE list_contains(entries, code::VARCHAR)) AS land_labels
FROM (SELECT *, [trim(e, ' ') FOR e IN string_split(land_types, ',')] AS entries FROM {KEPT_SOLAR_SQL})
"""


def code_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate solar unit counts and capacity by code, with each code's label and category."""
    categories_df = (
        read_export_records(spark, data_dir, ["CatalogCategory"])
        .kept()
        .table("CatalogCategory")
    )
    return codes.summarize_code_usage(
        kept_solar(spark, data_dir),
        read_table(spark, data_dir, "catalog_values"),
        categories_df,
        CODED_COLUMNS,
    )


def solar_storage_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported solar units that have battery storage, per year."""
    columns_by_table = {
        "SolarUnit": ["unit_no", "commissioned_on"],
        "StorageUnit": ["solar_unit_no", "net_kw"],
    }
    tables = (
        read_export_records(spark, data_dir, list(columns_by_table))
        .kept()
        .tables(columns_by_table)
    )
    return plants.compute_storage_uptake(tables["SolarUnit"], tables["StorageUnit"])


def subsidy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each exported subsidy plant's declared capacity with the total capacity of its units."""
    columns_by_table = {
        "SubsidyPlant": ["subsidy_no", "installed_kw", "unit_nos"],
        "SolarUnit": ["unit_no", "gross_kw"],
    }
    tables = (
        read_export_records(spark, data_dir, list(columns_by_table))
        .kept()
        .tables(columns_by_table)
    )
    return plants.reconcile_subsidies(tables["SubsidyPlant"], tables["SolarUnit"])
