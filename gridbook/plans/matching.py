"""Plans for spatial matching and entity resolution of turbines and companies without a shared join key."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.analytics import companies, wind
from gridbook.sources.tables import UNITS_SQL, read_all_units, read_table

# The SQL in this module uses brute-force pairwise comparison, so it is only suitable for test-sized tables.
_TURBINES_SQL = """
    turbines AS (
        SELECT *, radians(longitude::DOUBLE) AS lon, radians(latitude::DOUBLE) AS lat
        FROM wind_units WHERE abs(longitude) <= 180 AND abs(latitude) <= 90),
    distances AS (
        SELECT a.unit_no, b.unit_no AS other_no, 2 * 6371000 * asin(sqrt(least(1,
            sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) AS distance_m
        FROM turbines a JOIN turbines b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001 AND a.unit_no != b.unit_no)"""
_UPPER_SQL = "'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"


def nearest_turbine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each turbine's nearest neighbour within 5 km to detect tight spacing and duplicate coordinates."""
    return wind.compute_turbine_spacing(read_table(spark, data_dir, "wind_units"))


NEAREST_TURBINE_SQL = f"""
WITH {_TURBINES_SQL},
tied AS (FROM distances WHERE distance_m <= 5000
    QUALIFY distance_m <= min(distance_m) OVER (PARTITION BY unit_no) + 1e-6)
SELECT unit_no, other_no AS nearest_unit_no, distance_m,
    CASE WHEN rotor_diameter_m > 0 THEN distance_m / rotor_diameter_m END AS rotor_spacing
FROM turbines LEFT JOIN tied USING (unit_no) QUALIFY row_number() OVER (PARTITION BY unit_no ORDER BY other_no) = 1
"""


def wind_park_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster turbines into wind farms, the connected components formed by linking turbines at most 500 m apart."""
    return wind.find_wind_farms(read_table(spark, data_dir, "wind_units"))


WIND_PARK_CLUSTERS_SQL = f"""
WITH RECURSIVE {_TURBINES_SQL},
reach(unit_no, member_no) AS (
    SELECT unit_no, unit_no FROM turbines
    UNION SELECT r.unit_no, other_no FROM reach r JOIN distances d ON d.unit_no = member_no AND distance_m <= 500)
SELECT r.unit_no, min(member_no) AS park_no, count(*) AS park_units, coalesce(sum(gross_kw::DOUBLE), 0) AS park_kw
FROM reach r JOIN turbines t ON t.unit_no = member_no GROUP BY ALL
"""


def repowering_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match decommissioned turbines to higher-capacity ones commissioned within 1 km around the shutdown date."""
    return wind.find_replacements(read_table(spark, data_dir, "wind_units"))


REPOWERING_PAIRS_SQL = f"""
WITH {_TURBINES_SQL}
SELECT a.unit_no AS old_unit_no, b.unit_no AS new_unit_no, distance_m,
    (b.commissioned_on - a.decommissioned_on)::INT AS gap_days, b.gross_kw::DOUBLE - a.gross_kw::DOUBLE AS gain_kw
FROM distances JOIN turbines a USING (unit_no) JOIN turbines b ON b.unit_no = other_no
WHERE distance_m <= 1000 AND b.gross_kw > a.gross_kw AND gap_days BETWEEN -365 AND 730
"""


def turbine_model_harmonisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a turbine model to its canonical manufacturer and model."""
    return wind.build_canonical_model_lookup(
        read_table(spark, data_dir, "wind_units"),
        read_table(spark, data_dir, "catalog_values"),
    )


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of companies in the same postcode whose names are spelling variants."""
    return companies.find_spelling_variants(
        read_table(spark, data_dir, "market_actors")
    )


def company_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group market actors linked by a shared VAT number, email or phone number, and sum each group's power."""
    return companies.find_ownership_groups(
        read_table(spark, data_dir, "market_actors"), read_all_units(spark, data_dir)
    )


COMPANY_GROUPS_SQL = f"""
WITH RECURSIVE holdings AS (
    FROM (
        SELECT actor_no, unnest([1, 2, 3]) AS kind,
            translate(replace(unnest([vat_no, email, phone]), ' ', ''), {_UPPER_SQL}) AS held
        FROM market_actors)
    WHERE held != '' QUALIFY count(*) OVER (PARTITION BY kind, held) <= 25),
reach(actor_no, member_no) AS (
    SELECT actor_no, actor_no FROM market_actors
    UNION SELECT r.actor_no, b.actor_no
    FROM reach r JOIN holdings a ON a.actor_no = member_no JOIN holdings b USING (kind, held))
SELECT actor_no, min(member_no) AS group_no, count(DISTINCT member_no) AS group_actors,
    coalesce(sum(gross_kw::DOUBLE), 0) AS group_kw
FROM reach LEFT JOIN {UNITS_SQL} ON operator_no = member_no GROUP BY actor_no HAVING group_actors > 1
"""
