"""Data quality checks for self-reported registry data."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.sql import literal
from gridbook.functions.values import violated_rules
from gridbook.operators.rows import union_all
from gridbook.operators.skew import salted_join
from gridbook.workspace import materialize

PLAUSIBILITY_RULES = {
    "power_not_positive": "gross_kw <= 0",
    "net_above_gross": "net_kw > 1.01D * gross_kw",
    "scale_slip": "net_kw > 0 AND gross_kw > 100D * net_kw",
    "ends_before_start": "decommissioned_on < commissioned_on",
    "outside_country": "longitude < 5 OR longitude > 16 OR latitude < 46 OR latitude > 57",
}
DUPLICATE_KEY_COLUMNS = ["operator_no", "postcode", "commissioned_on", "gross_kw"]
REGISTRATION_DEADLINE_DAYS = 30


def find_implausible_units(
    units: DataFrame, rules: Mapping[str, str] = PLAUSIBILITY_RULES
) -> DataFrame:
    """Return one row per unit and violated ``rule``. A condition that evaluates to null is not a violation."""
    return units.select(
        "technology", "unit_no", F.explode(violated_rules(rules)).alias("rule")
    )


def check_not_available_flags(
    tables: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Check each text column listed in ``tables`` for consistency with its not-available flag ``<column>_nv``."""

    def build_counts_sql(column: str) -> str:
        present = f"(trim({column}) != '') IS TRUE"
        flagged = f"CAST({column}_nv AS boolean) IS TRUE"
        return f"""struct({literal(column)} AS column_name,
            count_if({present} AND NOT {flagged}) AS given,
            count_if(NOT {present} AND {flagged}) AS declared_missing,
            count_if(NOT {present} AND NOT {flagged}) AS silently_missing,
            count_if({present} AND {flagged}) AS contradictory)"""

    def summarize_table(name: str, df: DataFrame, columns: Sequence[str]) -> DataFrame:
        flag_counts = df.selectExpr(
            f"array({', '.join(map(build_counts_sql, columns))}) AS counts"
        )
        return flag_counts.selectExpr(
            f"{literal(name)} AS table_name", "inline(counts)"
        )

    return union_all(summarize_table(name, *table) for name, table in tables.items())


def compute_registration_delays(units: DataFrame) -> DataFrame:
    """Summarize days from commissioning to registration per year, computing exact quantiles from a histogram."""
    window = "PARTITION BY commissioned_year"
    return (
        units.selectExpr(
            "year(commissioned_on) AS commissioned_year",
            "datediff(registered_on, commissioned_on) AS days",
        )
        .where("days IS NOT NULL")
        .groupBy("commissioned_year", "days")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER ({window} ORDER BY days) AS reached",
            f"sum(count) OVER ({window}) AS in_year",
        )
        .groupBy("commissioned_year")
        .agg(
            F.expr("sum(count) AS units"),
            F.expr("sum(IF(days < 0, count, 0)) AS early_units"),
            F.expr(
                f"sum(IF(days > {REGISTRATION_DEADLINE_DAYS}, count, 0)) AS late_units"
            ),
            F.expr("min(days) FILTER (WHERE 2 * reached >= in_year) AS median_days"),
            F.expr("min(days) FILTER (WHERE 10 * reached >= 9 * in_year) AS p90_days"),
        )
    )


def find_duplicate_registrations(units: DataFrame) -> DataFrame:
    """Map units with the same operator, postcode, commissioning date and capacity to the one registered first."""
    keys_not_null = " AND ".join(
        f"{column} IS NOT NULL" for column in DUPLICATE_KEY_COLUMNS
    )
    candidates = materialize(
        units.where(keys_not_null).select(
            "unit_no", "registered_on", *DUPLICATE_KEY_COLUMNS
        )
    )
    duplicate_groups = (
        candidates.groupBy(*DUPLICATE_KEY_COLUMNS)
        .agg(
            F.expr(
                "min(struct(registered_on IS NULL, registered_on, unit_no)).unit_no AS original_unit_no"
            ),
            F.expr("count(*) AS group_size"),
        )
        .where("group_size > 1")
    )
    return salted_join(candidates, duplicate_groups, DUPLICATE_KEY_COLUMNS).select(
        "unit_no", "original_unit_no", "group_size"
    )
