"""Exact near-duplicate detection for embeddings using a pigeonhole-based subspace join.

Unit vectors with cosine similarity c have squared distance 2 - 2c. If their coordinates are split into blocks, at
least one block is within its proportional share of this distance budget. A random rotation first spreads the
variance evenly, so that no block matches every pair. Each block is range-joined on a grid, and the union of the
candidate pairs is verified, so every match is counted exactly once.

The grid has two levels. A large group is shuffled by grid cell for each block, and a candidate pair is assigned to
the first block that finds it. Each task then builds a local grid over its input. A smaller group needs only the
local grid, so one copy of a vector serves all blocks.

Pairs are never shuffled. Each task emits a match count and a single connected-component edge per matched vector.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.llm.batches import limit_arrow_batch_size
from gridbook.llm.frames import (
    column,
    digest,
    with_lookup_columns,
    get_shuffle_partitions,
)
from gridbook.operators.components import aggregate_by_component, label_local_components
from gridbook.operators.dedup import get_first_per_key
from gridbook.paths import SharedPath
from gridbook.workspace import scratch_folder, stage

# Coordinates are quantized to multiples of 1 / UNIT. Sums are exact in doubles, so all tasks agree on every distance.
UNIT = 2**22
# Grid depth is log2 of the cell count. Shuffling to a coarser grid than this replicates more vectors than tiling does.
COARSEST_GRID = 8
FINEST_GRID = 16
EVERY_BLOCK = -1
ROWS_PLACED_AT_ONCE = 256
ROWS_COMPARED_AT_ONCE = 64
ROWS_PER_TASK_CELL = 24
CELL = ["group", "block", "cell"]
TILE = [*CELL, "low", "high"]


def dedup_embeddings(
    df: DataFrame,
    min_cosine: float,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    within: Sequence[str] = (),
    block_dimensions: int = 8,
    tile_rows: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept``, matching rows with cosine similarity of at least ``min_cosine``.

    ``n_links`` is the number of other rows matched directly, ``component_id`` is the smallest id in the row's
    connected component, and ``kept`` is true if that is the row's own id. There are no false negatives. Only vectors
    of the same length with equal ``within`` columns are compared. ``block_dimensions``, ``tile_rows`` and ``seed``
    affect performance, not the result.

    A row never matches if a ``within`` column is null, or its vector is null, empty, zero or has a null or
    non-finite element. Identical vectors, including those in duplicate rows, are searched once and match each other.
    A row with a null id is matched normally, but its id is ignored when choosing ``component_id``.
    """
    if not -1 < min_cosine <= 1:
        raise ValueError("min_cosine must be above -1 and at most 1")
    vector = column(vector_col)
    identifier = column(id_col)
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    for name in within:
        is_valid &= column(name).isNotNull()
    group = F.to_json(F.struct(F.size(vector), *map(column, within)))
    key = F.when(is_valid, digest(F.concat(group, F.to_json(vector))))
    valid_df = (
        df.where(is_valid)
        .select(key, identifier, group, vector)
        .toDF("key", "id", "group", "vector")
    )

    with scratch_folder(df.sparkSession) as scratch:
        valid_df = stage(valid_df, scratch)
        key_counts = valid_df.groupBy("key").agg(F.count("*").alias("copies"))
        distinct_df = stage(
            get_first_per_key(valid_df, ["key"], ["id NULLS LAST"]).join(
                key_counts, "key"
            ),
            scratch,
        )
        matches = stage(
            _find_similar_vectors(
                distinct_df,
                SubspaceJoin(min_cosine, block_dimensions, seed),
                tile_rows,
                scratch,
            ),
            scratch,
        )
        edges = matches.selectExpr("key AS a", "root AS b").distinct()
        components = aggregate_by_component(
            distinct_df.select("key", "id"), "key", edges, {"component_id": "min(id)"}
        )
        link_counts = matches.select("key", "links").union(
            distinct_df.selectExpr("key", "copies - 1")
        )
        results = stage(
            components.join(
                link_counts.groupBy("key").agg(F.sum("links").alias("n_links")), "key"
            )
        )
    return with_lookup_columns(
        df,
        key,
        results,
        lambda result: {
            "n_links": F.coalesce(result["n_links"], F.lit(0)),
            "component_id": F.coalesce(result["component_id"], identifier),
            "kept": identifier.eqNullSafe(
                F.coalesce(result["component_id"], identifier)
            ),
        },
    )


def _find_similar_vectors(
    distinct_df: DataFrame, join: "SubspaceJoin", tile_rows: int, scratch: SharedPath
) -> DataFrame:
    """Partition vectors by grid cell, split skewed cells into tiles of about ``tile_rows``^2 pairs, and compare."""
    spark = distinct_df.sparkSession
    limit_arrow_batch_size(spark)
    depth_sql = f"CAST(least(log2(count(*) / {tile_rows}), {FINEST_GRID}) AS int)"
    grid_depth = F.expr(
        f"IF({depth_sql} < {COARSEST_GRID}, 0, {depth_sql}) AS halvings"
    )
    grid_df = distinct_df.drop("id").join(
        stage(distinct_df.groupBy("group").agg(grid_depth), scratch), "group"
    )
    assigned_df = grid_df.mapInArrow(
        join.place, f"{grid_df.schema.toDDL()}, block int, cell bigint, home boolean"
    )
    skewed_cells = (
        assigned_df.groupBy(*CELL)
        .agg(
            F.expr("count_if(home) AS residents"),
            F.expr("count_if(NOT home) AS visitors"),
        )
        .where(f"residents + visitors > {tile_rows}")
        .selectExpr(
            *CELL,
            f"ceil(residents / {tile_rows}) AS strips",
            f"ceil(visitors / {tile_rows}) AS bands",
        )
    )
    # Salt a cell's own rows into `strips` buckets and its replicas into `bands`. A tile joins a strip with either kind.
    salt_sql = "IF(home OR bands = 0, pmod(xxhash64(key), strips), strips + pmod(xxhash64(key), bands)) AS part"
    tiled_df = (
        assigned_df.join(stage(skewed_cells, scratch), CELL, "left")
        .fillna({"strips": 1, "bands": 0})
        .where("strips > 0")
        .selectExpr(
            "*",
            salt_sql,
            "explode(sequence(0, strips + IF(home, bands, 0) - 1)) AS partner",
        )
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
        .select(*TILE, "part", "key", "copies", "vector", "home")
    )
    tiles = tiled_df.repartition(get_shuffle_partitions(spark), *TILE).groupBy(*TILE)
    return tiles.applyInArrow(
        lambda tile: join.compare(tile), "key binary, links bigint, root binary"
    )


@dataclass
class SubspaceJoin:
    """A cosine similarity join that rotates vectors, splits them into blocks and indexes each block on a grid."""

    min_cosine: float
    block_dimensions: int
    seed: int

    def __post_init__(self):
        self._rotations: dict[int, np.ndarray] = {}

    def place(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each row, per block, to its ``home`` cell and every higher-numbered ``cell`` within range."""
        for batch in batches:
            shapes = np.column_stack(
                [pc.list_value_length(batch["vector"]), batch["halvings"]]
            )
            for shape in np.unique(shapes, axis=0):
                shape_batch = batch.filter((shapes == shape).all(axis=1))
                for start in range(0, len(shape_batch), ROWS_PLACED_AT_ONCE):
                    chunk = shape_batch.slice(start, ROWS_PLACED_AT_ONCE)
                    for block, row_idx, cell_ids, is_home in self._places(
                        chunk["vector"], *shape
                    ):
                        new_cols = {
                            "block": np.full(len(row_idx), block, np.int32),
                            "cell": cell_ids,
                            "home": is_home,
                        }
                        yield pa.record_batch(
                            dict(zip(chunk.column_names, chunk.take(row_idx).columns))
                            | new_cols
                        )

    def _places(self, vectors: pa.Array, size: int, grid_depth: int) -> Iterator[tuple]:
        if not grid_depth:
            yield EVERY_BLOCK, np.arange(len(vectors)), np.zeros(
                len(vectors), np.int64
            ), np.ones(len(vectors), bool)
            return
        for block, (points, budget) in enumerate(
            self._blocks(_normalize_vectors(vectors))
        ):
            row_idx, cell_ids, home_cells = _find_overlapping_cells(
                points, budget, size, grid_depth
            )
            mask = cell_ids >= home_cells[row_idx]
            yield block, row_idx[mask], cell_ids[mask], (
                cell_ids == home_cells[row_idx]
            )[mask]

    def compare(self, tile: pa.Table) -> pa.Table:
        """Return each matched vector in a tile with its match count (``links``) and local component ``root``."""
        tile = tile.sort_by("key")
        copies = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for pairs in self._links(tile):
            np.add.at(link_counts, pairs.ravel(), copies[pairs[::-1]].ravel())
            roots = label_local_components(roots[pairs], len(tile))[roots]
        return pa.table(
            {"key": tile["key"], "links": link_counts, "root": tile["key"].take(roots)}
        ).filter(link_counts > 0)

    def _links(self, tile: pa.Table) -> Iterator[np.ndarray]:
        """Range-join a tile on its blocks and yield verified pairs in chunks, skipping those of earlier blocks."""
        unit_vectors = _normalize_vectors(tile["vector"].combine_chunks())
        is_home = tile["home"].to_numpy()
        block, low, high = (tile[name][0].as_py() for name in ("block", "low", "high"))
        blocks = self._blocks(unit_vectors)
        salts = tile["part"].to_numpy()
        earlier_blocks, current_blocks = (
            ([], blocks) if block == EVERY_BLOCK else (blocks[:block], [blocks[block]])
        )
        left_idx = np.flatnonzero(is_home & (salts == low))
        right_idx = np.flatnonzero(salts == high)
        candidates = np.zeros((len(left_idx), len(right_idx)), bool)
        for points, budget in current_blocks:
            for pairs in _range_join(
                points[left_idx], points[right_idx], budget, unit_vectors.shape[1]
            ):
                candidates[pairs] = True

        for rows in _iter_row_chunks(np.flatnonzero(candidates.any(axis=1))):
            has_candidate = candidates[rows].any(axis=0)
            left = left_idx[rows]
            right = right_idx[has_candidate]
            pair_mask = candidates[rows][:, has_candidate]
            if low == high:
                pair_mask &= ~is_home[right] | (left[:, None] < right)
            for points, budget in earlier_blocks:
                pair_mask &= ~_within_budget(points[left], points[right], budget)
            a, b = np.nonzero(
                pair_mask
                & (unit_vectors[left] @ unit_vectors[right].T >= self.min_cosine)
            )
            yield np.stack([left[a], right[b]])

    def _blocks(self, unit_vectors: np.ndarray) -> list[tuple[np.ndarray, float]]:
        """Return each block's rotated coordinates and squared-distance budget, padded for worst-case rounding error."""
        size = unit_vectors.shape[1]
        if size not in self._rotations:
            rotation, _ = np.linalg.qr(
                np.random.default_rng(self.seed).standard_normal((size, size))
            )
            self._rotations[size] = np.rint(rotation * UNIT)
        rotated = np.rint(np.rint(unit_vectors * UNIT) @ self._rotations[size] / UNIT)
        axis_budget = (
            UNIT * math.sqrt((2 - 2 * self.min_cosine) / size) + 2 * math.sqrt(size) + 2
        ) ** 2
        blocks = np.array_split(
            rotated, math.ceil(size / self.block_dimensions), axis=1
        )
        return [(points, axis_budget * points.shape[1]) for points in blocks]


def _normalize_vectors(list_array: pa.Array) -> np.ndarray:
    vectors = (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _find_overlapping_cells(
    points: np.ndarray, budget: float, size: int, grid_depth: int
) -> tuple[np.ndarray, ...]:
    """Return the (row, cell) pairs within ``budget`` and each point's home cell, of 2^grid_depth equiprobable cells."""
    distribution = NormalDist(0, UNIT / math.sqrt(size))
    num_axes = points.shape[1]
    row_idx = np.arange(len(points))
    sq_dist = np.zeros(len(points))
    cell_ids = home_cells = np.zeros(len(points), np.int64)
    for axis in range(min(num_axes, grid_depth)):
        num_bins = 2 ** len(range(axis, grid_depth, num_axes))
        bin_edges = np.array([-math.inf, *distribution.quantiles(num_bins), math.inf])
        coords = points[row_idx, axis, None]
        bin_sq_dist = (
            sq_dist[:, None]
            + (coords - coords.clip(bin_edges[:-1], bin_edges[1:])) ** 2
        )
        idx, bin_idx = np.nonzero(bin_sq_dist <= budget)
        row_idx = row_idx[idx]
        sq_dist = bin_sq_dist[idx, bin_idx]
        cell_ids = cell_ids[idx] * num_bins + bin_idx
        home_cells = home_cells * num_bins + bin_edges.searchsorted(points[:, axis]) - 1
    return row_idx, cell_ids, home_cells


def _range_join(
    left: np.ndarray, right: np.ndarray, budget: float, size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield index pairs within squared distance ``budget``, comparing each cell only with points in range of it."""
    grid_depth = max((len(left) // ROWS_PER_TASK_CELL).bit_length() - 1, 0)
    *_, left_cells = _find_overlapping_cells(left, 0, size, grid_depth)
    right_idx, right_cells, _ = _find_overlapping_cells(right, budget, size, grid_depth)
    for cell in np.unique(left_cells):
        candidate_idx = right_idx[right_cells == cell]
        for rows in _iter_row_chunks(np.flatnonzero(left_cells == cell)):
            a, b = np.nonzero(_within_budget(left[rows], right[candidate_idx], budget))
            yield rows[a], candidate_idx[b]


def _within_budget(left: np.ndarray, right: np.ndarray, budget: float) -> np.ndarray:
    slack = (2 * left) @ right.T
    slack -= np.einsum("ij,ij->i", right, right)
    return slack >= (np.einsum("ij,ij->i", left, left) - math.floor(budget))[:, None]


def _iter_row_chunks(rows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        rows[start : start + ROWS_COMPARED_AT_ONCE]
        for start in range(0, len(rows), ROWS_COMPARED_AT_ONCE)
    )
