"""Plans for data quality checks: implausible, missing or unusually frequent values, late or duplicate registrations."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.analytics import quality
from gridbook.operators.profiling import find_frequent_values
from gridbook.sources.tables import (
    KEPT_SOLAR_SQL,
    UNITS_SQL,
    read_all_units,
    kept_solar,
    read_table,
)


def unit_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find units with implausible power, dates or coordinates."""
    return quality.find_implausible_units(read_all_units(spark, data_dir))


UNIT_PLAUSIBILITY_SQL = f"""
WITH units AS (SELECT * REPLACE (gross_kw::DOUBLE AS gross_kw, net_kw::DOUBLE AS net_kw) FROM {UNITS_SQL})
SELECT technology, unit_no, 'power_not_positive' AS rule FROM units WHERE gross_kw <= 0
UNION ALL SELECT technology, unit_no, 'net_above_gross' FROM units WHERE net_kw > 1.01 * gross_kw
UNION ALL SELECT technology, unit_no, 'scale_slip' FROM units WHERE net_kw > 0 AND gross_kw > 100 * net_kw
UNION ALL SELECT technology, unit_no, 'ends_before_start' FROM units WHERE decommissioned_on < commissioned_on
UNION ALL SELECT technology, unit_no, 'outside_country' FROM units
    WHERE longitude NOT BETWEEN 5 AND 16 OR latitude NOT BETWEEN 46 AND 57
"""


def not_available_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values as given, declared missing, silently missing or contradictory based on their not-available flags."""
    return quality.check_not_available_flags(
        {
            "solar_units": (kept_solar(spark, data_dir), ["house_no"]),
            "wind_units": (read_table(spark, data_dir, "wind_units"), ["house_no"]),
            "market_actors": (
                read_table(spark, data_dir, "market_actors"),
                ["vat_no", "agency_no"],
            ),
        }
    )


NOT_AVAILABLE_FLAGS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(*) FILTER (present AND NOT flagged) AS given,
        count(*) FILTER (flagged AND NOT present) AS declared_missing,
        count(*) FILTER (NOT present AND NOT flagged) AS silently_missing,
        count(*) FILTER (present AND flagged) AS contradictory
    FROM (SELECT regexp_matches(coalesce({column}, ''), '[^ ]') AS present,
        coalesce({column}_nv::INT, 0) != 0 AS flagged
        FROM {source_sql})"""
    for table, source_sql, column in [
        ("solar_units", KEPT_SOLAR_SQL, "house_no"),
        ("wind_units", "wind_units", "house_no"),
        ("market_actors", "market_actors", "vat_no"),
        ("market_actors", "market_actors", "agency_no"),
    ]
)


def registration_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute registration delay statistics for solar units by commissioning year."""
    return quality.compute_registration_delays(kept_solar(spark, data_dir))


REGISTRATION_DELAY_SQL = f"""
SELECT year(commissioned_on)::INT AS commissioned_year, count(*) AS units,
    count(*) FILTER (delay < 0) AS early_units, count(*) FILTER (delay > 30) AS late_units,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_days,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT *, (registered_on - commissioned_on)::INT AS delay FROM {KEPT_SOLAR_SQL}) WHERE delay IS NOT NULL
GROUP BY 1
"""


def duplicate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find solar plants that appear to be registered under multiple unit numbers."""
    return quality.find_duplicate_registrations(kept_solar(spark, data_dir))


DUPLICATE_REGISTRATIONS_SQL = f"""
SELECT unit_no, first_value(unit_no) OVER (plant ORDER BY registered_on NULLS LAST, unit_no) AS original_unit_no,
    count(*) OVER plant AS group_size
FROM {KEPT_SOLAR_SQL}
WHERE operator_no IS NOT NULL AND postcode IS NOT NULL AND commissioned_on IS NOT NULL AND gross_kw IS NOT NULL
WINDOW plant AS (PARTITION BY operator_no, postcode, commissioned_on, gross_kw) QUALIFY group_size > 1
"""


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values with at least 0.5% frequency in the solar key and text columns to detect hot keys and placeholders."""
    columns = [
        "operator_no",
        "location_no",
        "municipality_key",
        "postcode",
        "unit_name",
    ]
    return find_frequent_values(
        read_table(spark, data_dir, "solar_units"), columns, share=0.005, error=0.001
    )
