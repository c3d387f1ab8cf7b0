"""Reports on locations, connection points and grid operator assignments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.values import split_distinct, total
from gridbook.operators.components import aggregate_by_component
from gridbook.operators.ordering import with_sequence_columns
from gridbook.operators.rows import union_all
from gridbook.operators.skew import salted_join
from gridbook.workspace import materialize

# Sort key for a unit's changes. The highest value takes precedence, and nulls sort lowest.
CHANGE_ORDER = ("changed_at", "registered_at", "new_grid_operator_no")
_LATEST_CHANGE_EXPR = f"max(struct({', '.join(CHANGE_ORDER)})) AS latest"


def _explode_list_column(
    locations: DataFrame, list_col: str, output_col: str
) -> DataFrame:
    return locations.select(
        "location_no", F.explode(split_distinct(list_col)).alias(output_col)
    )


def build_unit_location_links(units: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each location-unit pair and whether it is referenced by the location, the unit or ``both``."""
    units = materialize(units.select("unit_no", "location_no"))
    from_locations = _explode_list_column(locations, "unit_nos", "unit_no").selectExpr(
        "*", "true AS listed"
    )
    from_units = units.where("location_no IS NOT NULL").selectExpr("*", "true AS named")
    references = [
        salted_join(
            from_locations,
            units.selectExpr("unit_no", "true AS unit_known"),
            ["unit_no"],
            "left",
        ),
        salted_join(
            from_units,
            locations.selectExpr("location_no", "true AS location_known"),
            ["location_no"],
            "left",
        ),
    ]
    link_expr = "CASE WHEN count(named) = 0 THEN 'listed_only' WHEN count(listed) = 0 THEN 'named_only' ELSE 'both' END"
    return (
        union_all(references)
        .groupBy("location_no", "unit_no")
        .agg(
            F.expr(f"{link_expr} AS link"),
            F.expr("count(coalesce(named, unit_known)) > 0 AS unit_known"),
            F.expr("count(coalesce(listed, location_known)) > 0 AS location_known"),
        )
    )


def find_electrical_sites(locations: DataFrame) -> DataFrame:
    """Assign each location to a site: a connected component of locations linked by shared connection points."""
    links = _explode_list_column(locations, "point_nos", "point_no")
    # Count each point once, at its lowest location_no, and link its other locations only to that one.
    points = materialize(
        links.groupBy("point_no").agg(
            F.expr("min(location_no) AS owner"), F.expr("count(*) AS users")
        )
    )
    edges = salted_join(links, points.where("users > 1"), ["point_no"]).selectExpr(
        "location_no AS a", "owner AS b"
    )
    point_counts = points.groupBy(F.expr("owner AS location_no")).agg(
        F.expr("count(*) AS points")
    )
    aggregations = {
        "site_no": "min(location_no)",
        "site_locations": "count(*)",
        "site_points": "coalesce(sum(points), 0)",
    }
    vertices = locations.select("location_no").join(point_counts, "location_no", "left")
    return aggregate_by_component(vertices, "location_no", edges, aggregations)


def get_latest_operators(changes: DataFrame, actors: DataFrame) -> DataFrame:
    """Return each unit's latest grid operator, the operator's name and the unit's count of distinct changes."""
    changes = changes.where("unit_no IS NOT NULL")
    latest = (
        changes.distinct()
        .groupBy("unit_no")
        .agg(F.expr(_LATEST_CHANGE_EXPR), F.expr("count(*) AS changes"))
        .select("unit_no", "latest.*", "changes")
    )
    names = actors.selectExpr(
        "actor_no AS new_grid_operator_no", "company_name AS operator_name"
    )
    return salted_join(
        latest, names, ["new_grid_operator_no"], "left", measured_on=changes
    ).selectExpr(
        "unit_no",
        "new_grid_operator_no AS grid_operator_no",
        "operator_name",
        "changed_at",
        "changes",
    )


def compute_year_end_power(units: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the active unit count and capacity assigned to each grid operator at the end of each year.

    Assignments are aggregated as year ranges before being exploded, which avoids one row per unit and year.
    """
    changes = changes.where("changed_at IS NOT NULL")
    max_year = changes.selectExpr("max(year(changed_at))").scalar()
    assignments = (
        changes.groupBy("unit_no", F.expr("year(changed_at) AS since"))
        .agg(F.expr(_LATEST_CHANGE_EXPR))
        .selectExpr(
            "unit_no",
            "since",
            "lead(since) OVER (PARTITION BY unit_no ORDER BY since) - 1 AS until",
            "latest.new_grid_operator_no AS grid_operator_no",
        )
        .where("grid_operator_no IS NOT NULL")
    )
    return (
        units.where("commissioned_on IS NOT NULL")
        .join(assignments, "unit_no")
        .groupBy(
            "grid_operator_no",
            F.expr("greatest(since, year(commissioned_on)) AS since"),
            F.expr("least(until, year(decommissioned_on) - 1) AS until"),
        )
        .agg(F.expr("count(*) AS units"), total("gross_kw").alias("gross_kw"))
        .withColumn("until", F.least("until", max_year))
        .selectExpr(
            "*",
            "explode(IF(since <= until, sequence(since, until), NULL)) AS report_year",
        )
        .groupBy("report_year", "grid_operator_no")
        .agg(F.expr("sum(units) AS units"), total("gross_kw").alias("gross_kw"))
    )


def find_handover_gaps(changes: DataFrame) -> DataFrame:
    """Find changes whose old operator differs from the new operator of the unit's previous change."""
    order_by = [
        "changed_at",
        "registered_at",
        "old_grid_operator_no",
        "new_grid_operator_no",
    ]
    events = changes.where("unit_no IS NOT NULL AND changed_at IS NOT NULL").select(
        "unit_no", *order_by
    )
    lag_cols = {"expected_operator_no": "new_grid_operator_no"}
    return (
        with_sequence_columns(
            events.distinct(),
            ["unit_no"],
            order_by,
            "step_no",
            previous=lag_cols,
            measured_on=events,
        )
        .where("expected_operator_no != old_grid_operator_no")
        .selectExpr(
            "unit_no",
            "CAST(step_no AS int) AS step_no",
            "changed_at",
            "expected_operator_no",
            "old_grid_operator_no AS stated_operator_no",
        )
    )


def aggregate_power_by_voltage(
    units: DataFrame, locations: DataFrame, points: DataFrame, grids: DataFrame
) -> DataFrame:
    """Sum net power by grid and voltage level, splitting each unit's power equally across its location's points.

    Units are pre-aggregated by location before the join to connection points, to avoid a many-to-many fan-out.
    """
    group_cols = ["grid_no", "voltage_level"]
    location_points = materialize(
        salted_join(
            _explode_list_column(locations, "point_nos", "point_no"),
            points,
            ["point_no"],
        )
    )
    units = units.selectExpr("location_no", "net_kw", "true AS is_unit")
    location_shares = (
        union_all([units, location_points.select("location_no", "point_no")])
        .groupBy("location_no")
        .agg(
            F.expr("count(is_unit) AS units"),
            F.try_divide(total("net_kw"), F.count("point_no")).alias("share_kw"),
        )
        .where("units > 0")
    )
    allocations = materialize(
        salted_join(location_points, location_shares, ["location_no"])
    )
    by_point = allocations.groupBy(*group_cols, "point_no").agg(
        F.expr("sum(share_kw) AS net_kw")
    )
    by_location = allocations.select(*group_cols, "location_no", "units").distinct()
    return (
        union_all([by_point, by_location])
        .groupBy(*group_cols)
        .agg(
            F.expr("count(point_no) AS points"),
            F.expr("sum(units) AS units"),
            total("net_kw").alias("net_kw"),
        )
        .join(grids, "grid_no", "left")
        .select(*group_cols, "grid_name", "points", "units", "net_kw")
    )
