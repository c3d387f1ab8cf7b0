"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into its lowest-hash neighbour. This removes a constant fraction of the
nodes regardless of graph topology, so even long chains need only a logarithmic number of iterations.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.operators.skew import salted_join
from gridbook.workspace import materialize, stage

# At or below this edge count, finishing in a single task is faster than running more iterations.
LAST_EDGES = 250_000


def connected_components(edges: DataFrame, last_edges: int = LAST_EDGES) -> DataFrame:
    """Label each ``node`` in the undirected edge list ``(a, b)`` with a representative node as its ``component``.

    The choice of representative is arbitrary. Self-loops are ignored.
    """
    edges = materialize(edges.select("a", "b").where("a != b"))
    contractions: list[DataFrame] = []
    while edges.count() > last_edges:
        neighbours_df = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        representative_expr = (
            f"min_by(neighbour, xxhash64(neighbour, {len(contractions)})) AS merged"
        )
        contractions.append(
            stage(neighbours_df.groupBy("node").agg(F.expr(representative_expr)))
        )
        # Both join sides are plain file scans, so AQE can split the skewed partitions of high-degree nodes.
        edges = stage(
            edges.join(contractions[-1].toDF("a", "merged_a"), "a")
            .join(contractions[-1].toDF("b", "merged_b"), "b")
            .where("merged_a != merged_b")
            .selectExpr(
                "least(merged_a, merged_b) AS a", "greatest(merged_a, merged_b) AS b"
            )
            .distinct()
        )

    labels_df = edges.repartition(1).mapInArrow(
        _label_remaining_components, edges.toDF("node", "component").schema
    )
    for contraction_df in reversed(contractions):
        relabelled_df = contraction_df.join(
            labels_df.toDF("merged", "component"), "merged", "left"
        )
        labels_df = stage(
            relabelled_df.selectExpr("node", "coalesce(component, merged) AS component")
        )
    return labels_df


def aggregate_by_component(
    nodes: DataFrame, key: str, edges: DataFrame, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Return each node's ``key`` with the SQL aggregates ``agg_exprs`` computed over its connected component."""
    labels_df = connected_components(edges).toDF(key, "component")
    labelled_df = materialize(
        nodes.join(labels_df, key, "left").withColumn(
            "component", F.coalesce("component", key)
        )
    )
    agg_df = labelled_df.groupBy("component").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    return salted_join(
        labelled_df.select(key, "component"), agg_df, ["component"]
    ).drop("component")


def label_local_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the lowest node ID in its component, within a single task.

    Runs union-find on the 2 x n array ``edges``: link each edge's higher root to its lower root and apply
    path compression until no edges remain.
    """
    root = np.arange(num_nodes)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    return root


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute connected components for an edge list that fits in memory."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch.column(side) for side in (0, 1) for batch in batches]
    ).dictionary_encode()
    root = label_local_components(
        endpoints.indices.to_numpy().reshape(2, -1), len(endpoints.dictionary)
    )
    yield pa.RecordBatch.from_arrays(
        [endpoints.dictionary, endpoints.dictionary.take(root)], ["node", "component"]
    )
