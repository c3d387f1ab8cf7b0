"""Test the generic operators against brute-force results, using low thresholds to trigger the large-data code paths."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridbook.analytics.wind import find_replacement_candidates, find_replacements
from gridbook.functions.geo import with_cartesian_coordinates
from gridbook.operators.components import connected_components
from gridbook.operators.dedup import get_first_per_key, prefilter_by_keys
from gridbook.operators.ordering import with_sequence_columns
from gridbook.operators.profiling import compare_tables, find_frequent_values
from gridbook.operators.rows import repartition_small_scan, create_small_df
from gridbook.operators.similarity import find_candidate_pairs, find_similar_pairs
from gridbook.operators.skew import find_hot_buckets, many_to_many_join, salted_join
from gridbook.operators.spatial import (
    distance_join,
    find_nearest_neighbours,
    build_proximity_edges,
)
from gridbook.plans.matching import similar_company_names
from tests.support.compare import assert_rows_equal, collect_rows


def find_connected_components(edges) -> set[frozenset]:
    component_by_node = {}
    for a, b in (edge for edge in edges if edge[0] != edge[1]):
        if b not in component_by_node.get(a, ()):
            merged = component_by_node.get(a, frozenset([a])) | component_by_node.get(
                b, frozenset([b])
            )
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


@pytest.fixture(scope="module")
def skewed(spark):
    return spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7L WHEN id % 5 > 0 THEN id % 400 END AS key"
    )


def test_first_per_key_prunes_before_the_shuffle(skewed, capsys):
    get_first_per_key(skewed, ["key"], ["id DESC"]).explain()
    assert (
        "row_number(), 1, Partial" in capsys.readouterr().out.partition("Exchange")[2]
    )


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (200, False)])
def test_only_scans_with_few_row_groups_are_repartitioned(
    spark, tmp_path, capsys, row_groups, shuffled
):
    pq.write_table(
        pa.table({"id": range(100_000)}),
        tmp_path / "rows.parquet",
        row_group_size=100_000 // row_groups,
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "1")
    repartition_small_scan(
        session.read.parquet(str(tmp_path / "rows.parquet"))
    ).explain()
    assert ("Exchange" in capsys.readouterr().out) == (
        shuffled and spark.sparkContext.defaultParallelism > 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    right_df = spark.range(300).selectExpr("id div 2 AS key", "id AS value")
    assert len(find_hot_buckets(skewed, ["key"], tolerated=50)) == 2
    assert_rows_equal(
        salted_join(skewed, right_df, ["key"], how, tolerated=50),
        collect_rows(skewed.join(right_df, "key", how)),
    )


def test_salted_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError):
        salted_join(
            skewed, spark.range(9).selectExpr("int(id) AS key"), ["key"], tolerated=50
        )


def test_many_to_many_join_splits_hot_key_across_partitions(skewed):
    right_df = skewed.toDF("other_id", "key")
    joined_df = many_to_many_join(skewed, right_df, ["key"], tolerated=20)
    partition_sizes = [
        size
        for _, size in collect_rows(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert (
        sum(partition_sizes) == skewed.join(right_df, "key").count()
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("probes", [1, 180])
def test_many_to_many_join_can_split_right_side_hot_key(skewed, probes):
    left_df = skewed.where(f"id < {probes}").toDF("probe", "key")
    joined_df = many_to_many_join(
        left_df, skewed, ["key"], tolerated=20, split_both=True
    )
    partition_sizes = [
        size
        for _, size in collect_rows(
            joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3
    assert_rows_equal(joined_df, collect_rows(skewed.join(left_df, "key")))


def test_prefilter_applies_only_to_small_key_sets(spark, skewed):
    keys_df = spark.range(5).toDF("key")
    assert_rows_equal(
        prefilter_by_keys(skewed, keys_df, ["key"]),
        collect_rows(skewed.where("key < 5")),
    )
    assert prefilter_by_keys(skewed, keys_df, ["key"], few=4) is skewed


@pytest.mark.parametrize("keys", [["key"], []])
def test_sequence_columns_continue_across_range_partitions(spark, skewed, keys):
    df = skewed.selectExpr(
        "*", "nullif(id % 11, 3) AS step", "nullif(id % 7, 0) AS size"
    )
    groups, expected = defaultdict(list), []
    for row in sorted(
        collect_rows(df), key=lambda row: (-1 if row[2] is None else row[2], row[0])
    ):
        preceding = groups[row[1] if keys else None]
        expected.append(
            (
                *row,
                len(preceding) + 1,
                sum(filter(None, preceding)),
                preceding[-1] if preceding else None,
            )
        )
        preceding.append(row[3])

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result_df = with_sequence_columns(
            df,
            keys,
            ["step", "id"],
            "no",
            {"before": "size"},
            {"last_size": "size"},
            tolerated=50,
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("last_edges", [0, 40, 10_000])
def test_connected_components_of_chains_stars_and_loops(spark, last_edges):
    rng = random.Random(1)
    chain = rng.sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(501, 700)),
        (800, 800),
        (801, 802),
        (802, 801),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(
            create_small_df(spark, [*edges, (None, 3)], "a int, b int"), last_edges
        )
    ):
        nodes_by_component[component].add(node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def haversine_metres(a, b) -> float:
    haversines = [math.sin(math.radians(q - p) / 2) ** 2 for p, q in zip(a, b)]
    return (
        2
        * 6_371_000
        * math.asin(
            math.sqrt(
                haversines[1]
                + math.cos(math.radians(a[1]))
                * math.cos(math.radians(b[1]))
                * haversines[0]
            )
        )
    )


@pytest.fixture(scope="module")
def scatter(spark):
    """Return test points and their pairwise distances.

    Covers closely spaced dense clusters, isolated points, duplicate coordinates, the antimeridian and a pole.
    """
    rng = random.Random(2)
    coords = [(9.0, 50.0)] * 30 + [
        (180.0, 1.0),
        (-180.0, 1.0),
        (-179.999, 1.0),
        (0.0, 90.0),
        (77.0, 90.0),
        (77.0, 90.0),
    ]
    coords += [(20.0, 10.0), (20.0078125, 10.0), (19.9921875, 10.0), (30.0, -5.0)]
    coords += [(8 + rng.random() / 5, 49.99 + rng.random() / 30) for _ in range(60)]
    for cluster in range(12):
        min_lon = 8 + cluster * 0.00835 + rng.random() * 0.0003
        coords += [
            (min_lon + rng.random() * 0.0015, 50 + rng.random() * 0.001)
            for _ in range(25)
        ]
    coords = [
        tuple(np.float32(coord).tolist()) for coord in rng.sample(coords, len(coords))
    ]
    points_df = with_cartesian_coordinates(
        create_small_df(
            spark,
            ((i, *coord) for i, coord in enumerate(coords)),
            "id int, longitude float, latitude float",
        )
    )
    return points_df, [
        {j: haversine_metres(a, b) for j, b in enumerate(coords) if j != i}
        for i, a in enumerate(coords)
    ]


def test_distance_join_matches_brute_force(scatter):
    points_df, distances = scatter
    result_df = (
        distance_join(points_df, points_df, 700)
        .where("probe.id != target.id")
        .selectExpr("probe.id", "target.id AS other", "distance_m")
    )
    assert_rows_equal(
        result_df,
        [
            (i, j, d)
            for i, neighbours in enumerate(distances)
            for j, d in neighbours.items()
            if d <= 700
        ],
    )


@pytest.mark.parametrize("crowd", [20, 1000])
def test_nearest_neighbours(scatter, crowd):
    points_df, distances = scatter
    expected = []
    for i, neighbours in enumerate(distances):
        min_distance = min(neighbours.values())
        if min_distance <= 5000:
            expected.append(
                (
                    i,
                    *min(
                        pair
                        for pair in neighbours.items()
                        if pair[1] <= min_distance + 1e-6
                    ),
                )
            )
    assert_rows_equal(find_nearest_neighbours(points_df, 5000, crowd), expected)


@pytest.mark.parametrize("crowd", [2, 1000])
def test_proximity_edges_preserve_connected_components(scatter, crowd):
    points_df, distances = scatter
    all_edges = [
        (i, j)
        for i, neighbours in enumerate(distances)
        for j, d in neighbours.items()
        if d <= 500 and i < j
    ]
    edges = collect_rows(build_proximity_edges(points_df, 500, crowd))
    assert find_connected_components(edges) == find_connected_components(all_edges)
    assert crowd > 2 or len(edges) < len(all_edges) / 4


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b):
            costs.append(
                min(costs[j] + 1, prev_costs[j + 1] + 1, prev_costs[j] + (x != y))
            )
    return costs[-1]


def brute_force_similar_pairs(rows) -> list[tuple]:
    pairs = (
        (a[0], b[0], a[1], edit_distance(a[2], b[2]))
        for a, b in combinations(sorted(rows), 2)
        if a[1] == b[1]
    )
    return [pair for pair in pairs if pair[3] <= 2]


@pytest.mark.parametrize(("small_block", "crowd"), [(1000, 32), (20, 8), (20, 1)])
def test_similar_pairs_match_brute_force(spark, small_block, crowd):
    rng = random.Random(3)
    alphabet = "abäö𝟚"
    texts = []
    for length in (0, 1, 3, 6, 7, 8, 9, 10, 11, 20, 64, 66):
        base = rng.choices(alphabet, k=length)
        for _ in range(14):
            text = list(base)
            for _ in range(rng.randrange(3)):
                pos = rng.randint(0, len(text))
                text[pos : pos + rng.randrange(2)] = rng.choices(
                    alphabet, k=rng.randrange(2)
                )
            texts.append("".join(text))
    rows = [
        (row_id, "large" if row_id % 12 > 0 else "small", text)
        for row_id, text in zip(rng.sample(range(999), len(texts)), texts)
    ]
    result_df = find_similar_pairs(
        create_small_df(spark, rows, "id int, block string, text string"),
        small_block,
        crowd,
    )
    assert_rows_equal(result_df, brute_force_similar_pairs(rows))


def test_long_names_with_common_prefix_avoid_all_pairs_comparison(spark):
    name_expr = "IF(id % 100 = 0, 'X', 'W') || repeat('INDPARK', 9) || left(md5(string(id)), 12) || 'GMBH'"
    assert (
        find_candidate_pairs(
            spark.range(4000).selectExpr("'one' AS block", f"{name_expr} AS text")
        ).count()
        < 4000
    )


def test_identical_colocated_turbines_avoid_all_pairs_comparison(spark):
    turbines_df = spark.range(10_001).selectExpr(
        "string(id) AS unit_no",
        "8F AS longitude",
        "50F AS latitude",
        "IF(id = 0, 3000F, 2000F) AS gross_kw",
        "date'2020-01-01' + int(id % 3) AS commissioned_on",
        "date'2020-01-01' AS decommissioned_on",
    )
    assert (
        find_replacement_candidates(
            turbines_df.where("gross_kw = 2000"), 1000, 365, 730
        ).count()
        == 0
    )
    assert find_replacement_candidates(turbines_df, 1000, 365, 730).count() == 4
    assert find_replacements(turbines_df).count() == 10_000


def test_similar_company_names(spark, registry):
    def normalise_name(name: str) -> str:
        return "".join(
            char.upper() if char.isascii() else char
            for char in name
            if char not in " ."
        )

    actors = [
        (a.actor_no, a.postcode, normalise_name(a.company_name or ""))
        for a in registry.rows("market_actors")
    ]
    expected = brute_force_similar_pairs(
        [actor for actor in actors if actor[1] is not None and actor[2]]
    )
    assert_rows_equal(similar_company_names(spark, registry.path), expected)


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value_expr = """CASE WHEN id % 3 = 0 THEN NULL WHEN id % 199 = 0 THEN 'just' WHEN id % 260 = 1 THEN 'almost'
        ELSE string(id) END"""
    df = spark.range(0, 300_000, 1, 6).selectExpr(
        f"{value_expr} AS value", "string(NULL) AS blank"
    )
    exact_counts = Counter(value for value, _ in collect_rows(df) if value)
    ((column, frequent_value, non_null_count, estimate),) = collect_rows(
        find_frequent_values(df, ["value", "blank"], share=0.005, error=0.001)
    )
    assert (column, frequent_value, non_null_count) == (
        "value",
        "just",
        exact_counts.total(),
    )
    assert abs(estimate - exact_counts["just"]) <= 0.001 * non_null_count


def test_compare_tables_counts_duplicates_in_both_directions(spark):
    source_df = create_small_df(
        spark, [(1, None), (1, None), (2, "b")], "id int, name string"
    )
    target_df = create_small_df(
        spark, [(1, None), (2, "B"), (2, "B")], "id int, name string"
    )
    assert_rows_equal(
        compare_tables({"t": source_df}, {"t": target_df}), [("t", 2, 3, 3, 2, 4)]
    )
