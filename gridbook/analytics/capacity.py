"""Installed capacity by region, time and operator. ``units`` has one row per unit and a ``technology`` column."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.geo import HAS_VALID_COORDINATES
from gridbook.functions.values import total
from gridbook.workspace import materialize


def compute_capacity_per_capita(
    units: DataFrame, deleted: DataFrame, census: DataFrame
) -> DataFrame:
    """Compute total and per-capita active solar and wind capacity for every municipality in the census."""
    capacity = (
        units.where("commissioned_on IS NOT NULL AND decommissioned_on IS NULL")
        .join(deleted, "unit_no", "left_anti")
        .groupBy(F.expr("municipality_key AS ags"))
        .agg(
            F.expr("count(*) AS units"),
            total("IF(technology = 'solar', gross_kw, NULL)").alias("solar_kw"),
            total("IF(technology = 'wind', gross_kw, NULL)").alias("wind_kw"),
        )
    )
    return (
        census.join(capacity, "ags", "left")
        .selectExpr(
            *census.columns,
            *(f"coalesce({c}, 0) AS {c}" for c in ("units", "solar_kw", "wind_kw")),
        )
        .selectExpr("*", "try_divide(solar_kw + wind_kw, population) AS kw_per_person")
    )


def compute_monthly_growth(units: DataFrame) -> DataFrame:
    """Compute added, retired and installed capacity per technology and month, filling in months with no events."""
    events_expr = (
        "stack(2, commissioned_on, true, decommissioned_on, false) AS (day, added)"
    )
    window = "OVER (PARTITION BY technology ORDER BY month)"
    active_units_expr = f"sum(added_units - retired_units) {window}"
    gap_end_expr = f"coalesce(add_months(lead(month) {window}, -1), month)"
    return (
        units.where(
            "commissioned_on IS NOT NULL AND gross_kw > 0 AND (decommissioned_on < commissioned_on) IS NOT TRUE"
        )
        .selectExpr("technology", "gross_kw", events_expr)
        .where("day IS NOT NULL")
        .groupBy("technology", F.expr("trunc(day, 'month') AS month"))
        .agg(
            F.expr("count_if(added) AS added_units"),
            F.expr("count_if(NOT added) AS retired_units"),
            total("IF(added, gross_kw, NULL)").alias("added_kw"),
            total("IF(added, NULL, gross_kw)").alias("retired_kw"),
        )
        .selectExpr(
            "*",
            f"IF({active_units_expr} > 0, sum(added_kw - retired_kw) {window}, 0) AS installed_kw",
            f"CAST(months_between({gap_end_expr}, month) AS int) AS quiet_months",
        )
        .selectExpr("*", "explode(sequence(0, quiet_months)) AS later")
        .selectExpr(
            "technology",
            "add_months(month, later) AS month_start",
            *(
                f"IF(later = 0, {column}, 0) AS {column}"
                for column in ("added_units", "added_kw", "retired_kw")
            ),
            "installed_kw",
        )
    )


def aggregate_by_region(units: DataFrame) -> DataFrame:
    """Roll up unit count, distinct operators and capacity by municipality, district, state and nation.

    Units without a valid 8-digit municipality key are included only in the national totals.
    """
    regions_expr = """stack(4, 'municipality', key, 'district', left(key, 5), 'state', left(key, 2), 'nation', 'all')
        AS (region_level, region_key)"""
    key_expr = (
        r"IF(municipality_key RLIKE r'\A[0-9]{8}\z', municipality_key, NULL) AS key"
    )
    return (
        units.groupBy("technology", F.expr(key_expr), "operator_no")
        .agg(F.expr("count(*) AS units"), total("gross_kw").alias("gross_kw"))
        .selectExpr("*", regions_expr)
        .where("region_key IS NOT NULL")
        .groupBy("technology", "region_level", "region_key")
        .agg(
            F.expr("sum(units) AS units"),
            F.expr("count(DISTINCT operator_no) AS operators"),
            total("gross_kw").alias("gross_kw"),
        )
    )


def get_top_operators(
    units: DataFrame, actors: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each state's top operators by capacity. Summing integer watts keeps ranks independent of row order."""
    operator_totals = (
        units.where(
            "state_code IS NOT NULL AND operator_no IS NOT NULL AND gross_kw >= 0.001D"
        )
        .groupBy("state_code", "operator_no")
        .agg(
            F.expr("count(*) AS units"),
            F.expr("sum(floor(CAST(gross_kw AS double) * 1000 + 0.5D)) AS watts"),
        )
    )
    operator_totals = materialize(operator_totals)
    rank_expr = (
        "row_number() OVER (PARTITION BY state_code ORDER BY watts DESC, operator_no)"
    )
    top_operators = operator_totals.selectExpr("*", f"{rank_expr} AS rank_no").where(
        f"rank_no <= {top_n}"
    )
    state_totals = operator_totals.groupBy("state_code").agg(
        F.expr("sum(watts) AS state_watts")
    )
    # 16-bit state codes bound the number of top operators. Broadcast them to look up names without shuffling actors.
    names = actors.selectExpr("actor_no AS operator_no", "company_name")
    names = names.join(
        F.broadcast(top_operators.select("operator_no")), "operator_no", "left_semi"
    )
    return (
        top_operators.join(state_totals, "state_code")
        .join(names, "operator_no", "left")
        .selectExpr(
            "state_code",
            "rank_no",
            "operator_no",
            "company_name",
            "units",
            "watts",
            "watts / state_watts AS share",
        )
    )


def aggregate_by_grid_cell(units: DataFrame, cells_per_degree: int = 4) -> DataFrame:
    """Aggregate unit count and capacity by technology and longitude/latitude grid cell."""
    cell_columns = [
        F.expr(
            f"CAST(floor(CAST({coordinate} AS double) * {cells_per_degree}) AS int) AS {name}"
        )
        for coordinate, name in (("longitude", "cell_x"), ("latitude", "cell_y"))
    ]
    return (
        units.where(HAS_VALID_COORDINATES)
        .groupBy("technology", *cell_columns)
        .agg(
            F.expr("count(*) AS units"),
            total("gross_kw").alias("gross_kw"),
            F.expr("max(gross_kw) AS largest_kw"),
        )
    )


def compute_size_quantiles(solar: DataFrame) -> DataFrame:
    """Compute approximate unit size quantiles per site type and year, using mergeable sketches (0.1% rank error)."""
    return (
        solar.where("commissioned_on IS NOT NULL AND gross_kw > 0")
        .groupBy("site_type", F.expr("year(commissioned_on) AS commissioned_year"))
        .agg(
            F.expr("count(*) AS units"),
            F.expr(
                "approx_percentile(gross_kw, array(0.1, 0.5, 0.9, 0.99), 1000) AS kw"
            ),
        )
        .selectExpr(
            "* EXCEPT (kw)",
            "kw[0] AS p10_kw",
            "kw[1] AS p50_kw",
            "kw[2] AS p90_kw",
            "kw[3] AS p99_kw",
        )
    )


def operator_sketches(unit_rows: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of operators per state and export (at most 16 kB, 0.8% standard error)."""
    return (
        unit_rows.where("state_code IS NOT NULL AND operator_no IS NOT NULL")
        .groupBy("state_code", "export_date")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("hll_sketch_agg(xxhash64(operator_no), 14) AS sketch"),
        )
    )


def estimate_distinct_operators(sketches: DataFrame) -> DataFrame:
    """Estimate distinct operators per state and export. Rows with a null ``export_date`` cover all exports."""
    return sketches.groupingSets(
        [["state_code", "export_date"], ["state_code"]], "state_code", "export_date"
    ).agg(
        F.expr("sum(row_count) AS row_count"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS operator_estimate"),
    )
