"""Plans for grid locations, connection points and grid operators."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.analytics import grid
from gridbook.operators.rows import union_all
from gridbook.plans.wiring import read_export_records
from gridbook.sources.tables import UNITS_SQL, read_all_units, read_table

LATEST_CHANGE_FIRST_SQL = """
    changed_at DESC NULLS LAST, registered_at DESC NULLS LAST, new_grid_operator_no DESC NULLS LAST"""


def location_unit_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each location's unit list into a link table and reconcile it with the units' ``location_no``."""
    return grid.build_unit_location_links(
        read_all_units(spark, data_dir), read_table(spark, data_dir, "grid_locations")
    )


LOCATION_UNIT_LINKS_SQL = f"""
WITH units AS {UNITS_SQL},
listed AS (
    SELECT DISTINCT *, true AS is_listed
    FROM (SELECT location_no, trim(unnest(string_split(unit_nos, ',')), ' ') AS unit_no FROM grid_locations)
    WHERE unit_no != ''),
named AS (SELECT DISTINCT location_no, unit_no, true AS is_named FROM units WHERE location_no IS NOT NULL)
SELECT location_no, unit_no,
    CASE WHEN is_listed AND is_named THEN 'both' WHEN is_listed THEN 'listed_only' ELSE 'named_only' END AS link,
    unit_no IN (SELECT unit_no FROM units) AS unit_known,
    location_no IN (SELECT location_no FROM grid_locations) AS location_known
FROM listed FULL JOIN named USING (location_no, unit_no)
"""


def connected_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations into electrical sites, the connected components formed by shared connection points."""
    return grid.find_electrical_sites(read_table(spark, data_dir, "grid_locations"))


CONNECTED_LOCATIONS_SQL = """
WITH RECURSIVE uses AS (
    FROM (SELECT location_no, trim(unnest(string_split(point_nos, ',')), ' ') AS point_no FROM grid_locations)
    WHERE point_no != ''),
reach(location_no, other_no) AS (
    SELECT location_no, location_no FROM grid_locations
    UNION SELECT r.location_no, b.location_no
    FROM reach r JOIN uses a ON a.location_no = other_no JOIN uses b USING (point_no))
SELECT r.location_no, min(other_no) AS site_no, count(DISTINCT other_no) AS site_locations,
    count(DISTINCT point_no) AS site_points
FROM reach r LEFT JOIN uses ON uses.location_no = other_no GROUP BY ALL
"""


def latest_grid_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently assigned grid operator for each unit."""
    return grid.get_latest_operators(
        read_table(spark, data_dir, "grid_changes"),
        read_table(spark, data_dir, "market_actors"),
    )


LATEST_GRID_OPERATOR_SQL = f"""
SELECT unit_no, new_grid_operator_no AS grid_operator_no,
    (SELECT company_name FROM market_actors WHERE actor_no = new_grid_operator_no) AS operator_name,
    changed_at, count(*) OVER (PARTITION BY unit_no) AS changes
FROM (SELECT DISTINCT * FROM grid_changes WHERE unit_no IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY unit_no ORDER BY {LATEST_CHANGE_FIRST_SQL}) = 1
"""


def grid_operator_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gross power by grid operator as of each year end."""
    return grid.compute_year_end_power(
        read_all_units(spark, data_dir), read_table(spark, data_dir, "grid_changes")
    )


GRID_OPERATOR_YEAR_END_SQL = f"""
WITH in_force AS (
    FROM (
        SELECT *, unnest(generate_series(year(changed_at),
            (SELECT max(year(changed_at)) FROM grid_changes)))::INT AS report_year
        FROM grid_changes)
    QUALIFY row_number() OVER (PARTITION BY unit_no, report_year ORDER BY {LATEST_CHANGE_FIRST_SQL}) = 1)
SELECT report_year, new_grid_operator_no AS grid_operator_no, count(*) AS units,
    coalesce(sum(gross_kw::DOUBLE), 0) AS gross_kw
FROM {UNITS_SQL} JOIN in_force USING (unit_no)
WHERE new_grid_operator_no IS NOT NULL AND year(commissioned_on) <= report_year
    AND (decommissioned_on IS NULL OR year(decommissioned_on) > report_year)
GROUP BY ALL
"""


def grid_change_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find grid changes whose old operator differs from the new operator in the unit's previous change."""
    return grid.find_handover_gaps(read_table(spark, data_dir, "grid_changes"))


GRID_CHANGE_GAPS_SQL = """
SELECT unit_no, (row_number() OVER log)::INT AS step_no, changed_at,
    lag(new_grid_operator_no) OVER log AS expected_operator_no, old_grid_operator_no AS stated_operator_no
FROM (SELECT DISTINCT * EXCLUDE (location_no, point_no, change_kind) FROM grid_changes)
WHERE unit_no IS NOT NULL AND changed_at IS NOT NULL
WINDOW log AS (PARTITION BY unit_no
    ORDER BY changed_at, registered_at NULLS FIRST, old_grid_operator_no NULLS FIRST, new_grid_operator_no NULLS FIRST)
QUALIFY expected_operator_no != stated_operator_no
"""


def grid_voltage_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the net power of exported units by grid and voltage level."""
    unit_tables = ("SolarUnit", "StorageUnit", "WindUnit")
    fields = {
        **dict.fromkeys(unit_tables, ["location_no", "net_kw"]),
        "GridLocation": ["location_no", "point_nos"],
        "GridPoint": ["point_no", "grid_no", "voltage_level"],
        "Grid": ["grid_no", "grid_name"],
    }
    tables = read_export_records(spark, data_dir, list(fields)).kept().tables(fields)
    units_df = union_all(tables[name] for name in unit_tables)
    return grid.aggregate_power_by_voltage(
        units_df, tables["GridLocation"], tables["GridPoint"], tables["Grid"]
    )
