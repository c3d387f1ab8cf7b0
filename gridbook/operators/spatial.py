"""Exact spatial neighbour searches, implemented as equi-joins on grid cells.

Points have an ``id`` and the columns of ``geo.with_cartesian_coordinates``. In dense areas, the searches
switch to finer grids instead of comparing every pair in a cell.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.geo import distance
from gridbook.operators.components import connected_components
from gridbook.operators.dedup import get_first_per_key
from gridbook.operators.rows import union_all
from gridbook.operators.skew import many_to_many_join, salted_join
from gridbook.workspace import stage

AXES = ("x", "y", "z")
CELL_COLUMNS = [f"cell_{axis}" for axis in AXES]
POSITION_COLUMNS = ["longitude", "latitude"]
POINT_COLUMNS = ["id", *POSITION_COLUMNS, *AXES]

TIE_TOLERANCE_M = 1e-6
MIN_CELL_SIZE_M = 1e-3
REFINEMENT_FACTOR = 4


def _assign_cells(points_df: DataFrame, cell_size: float) -> DataFrame:
    return points_df.selectExpr(
        "*", *(f"floor({axis} / {cell_size}D) AS cell_{axis}" for axis in AXES)
    )


def _find_dense_cells(
    points_df: DataFrame, cell_size: float, density_threshold: int
) -> DataFrame:
    cell_counts_df = (
        _assign_cells(points_df, cell_size)
        .groupBy(*CELL_COLUMNS)
        .agg(F.expr("count(*) AS points"), F.expr("min(id) AS delegate"))
    )
    return cell_counts_df.where(f"points > {density_threshold}").drop("points")


def distance_join(
    probes_df: DataFrame,
    targets_df: DataFrame,
    radius: float,
    equal: Sequence[str] = (),
    summary: Mapping[str, str] | None = None,
    promising: str = "true",
) -> DataFrame:
    """Join probes to targets within ``radius`` metres, returning ``probe``, ``target`` and ``distance_m``.

    ``equal`` lists additional join keys. Cells are twice the radius wide, so each probe searches at most two
    along each axis. If ``summary`` provides SQL aggregates over each cell's targets, cells that fail the
    ``promising`` predicate are pruned.
    """
    cell_size = 2.0 * radius
    search_radius = radius + TIE_TOLERANCE_M
    probe_cells_df = probes_df.selectExpr("struct(*) AS probe", *equal)
    for axis in AXES:
        min_cell_sql, max_cell_sql = (
            f"floor((probe.{axis} {sign} {search_radius}D) / {cell_size}D)"
            for sign in "-+"
        )
        probe_cells_df = probe_cells_df.selectExpr(
            "*", f"explode(sequence({min_cell_sql}, {max_cell_sql})) AS cell_{axis}"
        )
    target_cells_df = _assign_cells(targets_df, cell_size).selectExpr(
        f"struct({', '.join(targets_df.columns)}) AS target", *equal, *CELL_COLUMNS
    )
    if summary:
        cell_stats = _assign_cells(targets_df, cell_size).groupBy(*equal, *CELL_COLUMNS)
        cell_stats = cell_stats.agg(
            *(F.expr(f"{agg_sql} AS {name}") for name, agg_sql in summary.items())
        )
        probe_cells_df = (
            salted_join(probe_cells_df, cell_stats, [*equal, *CELL_COLUMNS])
            .where(promising)
            .drop(*summary)
        )
    chord_squared_sql = " + ".join(
        f"(probe.{a} - target.{a}) * (probe.{a} - target.{a})" for a in AXES
    )
    return (
        many_to_many_join(target_cells_df, probe_cells_df, [*equal, *CELL_COLUMNS])
        .where(f"{chord_squared_sql} <= {search_radius**2}D")
        .selectExpr("probe", "target", f"{distance('probe', 'target')} AS distance_m")
        .where(f"distance_m <= {radius}D")
    )


def find_nearest_neighbours(
    points_df: DataFrame, radius: float, density_threshold: int = 500
) -> DataFrame:
    """Return ``id``, ``nearest_id`` and ``distance_m`` for each point that has a neighbour within ``radius``.

    Distances within a micrometre of the minimum count as ties, which are broken by lowest id. If a cell has
    more than ``density_threshold`` points, the search starts at a radius small enough to avoid dense cells and
    expands it for unmatched points. Those points are far apart, so only a few of them probe any one cell.
    """
    points_df = points_df.select(*POINT_COLUMNS)
    if _find_dense_cells(points_df, 2.0 * radius, density_threshold).isEmpty():
        return _find_nearest_within_radius(points_df, points_df, radius)

    # Only the two lowest ids at a position can be a nearest neighbour. The other points reuse the second's result.
    row_number_sql = "row_number() OVER (PARTITION BY longitude, latitude ORDER BY id)"
    candidates_df = stage(
        points_df.selectExpr("*", f"{row_number_sql} AS place")
        .where("place <= 2")
        .drop("place")
    )
    radii = [float(radius)]
    while (
        radii[-1] > MIN_CELL_SIZE_M
        and not _find_dense_cells(
            candidates_df, 2 * radii[-1], density_threshold
        ).isEmpty()
    ):
        radii.append(radii[-1] / REFINEMENT_FACTOR)

    match_dfs: list[DataFrame] = []
    for search_radius in reversed(radii):
        unmatched_df = (
            candidates_df.join(union_all(match_dfs), "id", "left_anti")
            if match_dfs
            else candidates_df
        )
        match_dfs.append(
            stage(
                _find_nearest_within_radius(unmatched_df, candidates_df, search_radius)
            )
        )

    match_sql = "struct(id, nearest_id, distance_m)"
    matches_by_position = candidates_df.join(union_all(match_dfs), "id").groupBy(
        *POSITION_COLUMNS
    )
    matches_by_position = matches_by_position.agg(
        F.expr(f"min({match_sql}) AS of_first"),
        F.expr(f"max({match_sql}) AS of_others"),
    )
    return (
        salted_join(points_df, matches_by_position, POSITION_COLUMNS)
        .selectExpr("id", "IF(id = of_first.id, of_first, of_others) AS answer")
        .select("id", "answer.nearest_id", "answer.distance_m")
    )


def _find_nearest_within_radius(
    probes_df: DataFrame, targets_df: DataFrame, radius: float
) -> DataFrame:
    pairs_df = distance_join(probes_df, targets_df, radius + TIE_TOLERANCE_M).where(
        "probe.id != target.id"
    )
    # Ties fall in the two lowest distance buckets of width TIE_TOLERANCE_M. Spark applies this limit before the shuffle.
    bucket_rank_sql = f"dense_rank() OVER (PARTITION BY id ORDER BY floor(distance_m / {TIE_TOLERANCE_M}D))"
    nearest_df = (
        pairs_df.selectExpr("probe.id", "target.id AS nearest_id", "distance_m")
        .selectExpr("*", f"{bucket_rank_sql} AS band")
        .where("band <= 2")
        .selectExpr(
            "* EXCEPT (band)", "min(distance_m) OVER (PARTITION BY id) AS least"
        )
        .where(f"least <= {radius}D AND distance_m <= least + {TIE_TOLERANCE_M}D")
    )
    return get_first_per_key(nearest_df, ["id"], ["nearest_id"]).drop("least")


def build_proximity_edges(
    points_df: DataFrame, radius: float, density_threshold: int = 16
) -> DataFrame:
    """Build edges ``(a, b)`` that yield the same connected components as all pairs within ``radius``.

    Cells are small enough that their points are all within ``radius`` of each other. A cell with more than
    ``density_threshold`` points is therefore one ``group``, and only needs an edge from each point to a
    representative point.
    """
    points_df = points_df.select(*POINT_COLUMNS)
    cell_size = radius / 2
    if _find_dense_cells(points_df, cell_size, density_threshold).isEmpty():
        return _build_pairwise_edges(points_df, radius)

    points_df = stage(
        _assign_representatives(points_df, cell_size, density_threshold).selectExpr(
            "*", "delegate AS group"
        )
    )
    sparse_edges_df = _build_pairwise_edges(
        points_df.where("spread = 0").select(*POINT_COLUMNS), radius
    )
    return union_all(
        [
            points_df.selectExpr("group AS a", "id AS b"),
            sparse_edges_df,
            _build_dense_cell_edges(points_df, radius, cell_size),
        ]
    )


def _build_dense_cell_edges(
    points_df: DataFrame, radius: float, cell_size: float
) -> DataFrame:
    """Build edges from dense cells to the points and other dense cells within ``radius``.

    The distance between two representatives usually determines whether their cells are connected. If it is
    inconclusive and no other path connects them, only those cells are subdivided and checked again.
    """
    representatives_df = points_df.where("id = delegate").select(
        *POINT_COLUMNS, "spread", "group"
    )
    pairs_df = distance_join(
        representatives_df.where("spread > 0"),
        representatives_df,
        radius + 2 * _cell_diameter(cell_size),
    )
    pairs_df = pairs_df.where("target.spread = 0 OR probe.id < target.id")
    points_df = get_first_per_key(points_df, POSITION_COLUMNS, ["id"])
    edge_dfs = []
    while True:
        pairs_df = stage(
            pairs_df.selectExpr("*", "probe.group AS a", "target.group AS b").where(
                _may_be_within_radius_sql(radius)
            )
        )
        edge_dfs.append(
            pairs_df.where(f"distance_m <= {radius}D").select("a", "b").distinct()
        )
        components_df = stage(connected_components(union_all(edge_dfs)))
        unresolved_df = stage(
            pairs_df.join(components_df.toDF("a", "with_a"), "a", "left")
            .join(components_df.toDF("b", "with_b"), "b", "left")
            .where("(with_a = with_b) IS NOT TRUE")
            .select("probe", "target")
        )
        if unresolved_df.isEmpty():
            return union_all(edge_dfs)

        cell_size /= REFINEMENT_FACTOR
        dense_points_df = points_df.where("spread > 0").selectExpr(
            *POINT_COLUMNS, "group", "delegate AS parent"
        )
        points_df = stage(
            _assign_representatives(
                dense_points_df, cell_size, 1 if cell_size > MIN_CELL_SIZE_M else 2**62
            )
        )
        subcells_df = points_df.where("id = delegate").selectExpr(
            "parent", f"struct({', '.join(representatives_df.columns)}) AS part"
        )
        for endpoint in ("probe", "target"):
            unresolved_df = unresolved_df.selectExpr(
                "*", f"{endpoint}.id AS parent"
            ).join(subcells_df, "parent", "left")
            unresolved_df = unresolved_df.withColumn(
                endpoint, F.coalesce("part", endpoint)
            ).select("probe", "target")
        pairs_df = unresolved_df.selectExpr(
            "*", f"{distance('probe', 'target')} AS distance_m"
        )


def _may_be_within_radius_sql(radius: float) -> str:
    return f"distance_m <= {radius}D + probe.spread + target.spread"


def _build_pairwise_edges(points_df: DataFrame, radius: float) -> DataFrame:
    return (
        distance_join(points_df, points_df, radius)
        .selectExpr("probe.id AS a", "target.id AS b")
        .where("a < b")
    )


def _cell_diameter(cell_size: float) -> float:
    """Return an upper bound on the surface distance within a cell: its diagonal plus a margin for curvature."""
    return 1.01 * math.sqrt(3) * cell_size


def _assign_representatives(
    points_df: DataFrame, cell_size: float, density_threshold: int
) -> DataFrame:
    """Add each point's representative (``delegate``) and that representative's covering radius (``spread``).

    Points outside dense cells represent themselves.
    """
    return salted_join(
        _assign_cells(points_df, cell_size),
        _find_dense_cells(points_df, cell_size, density_threshold),
        CELL_COLUMNS,
        "left",
    ).selectExpr(
        *points_df.columns,
        "coalesce(delegate, id) AS delegate",
        f"IF(delegate IS NULL, 0D, {_cell_diameter(cell_size)}D) AS spread",
    )
