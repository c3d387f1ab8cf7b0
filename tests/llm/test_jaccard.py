import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridbook.llm.jaccard import (
    PrefixJoin,
    drop_near_duplicates,
    group_near_duplicates,
    find_similar_pairs,
)
from gridbook.llm.prefixes import MAX_MATCHES, Similarity
from gridbook.llm.queries import near_duplicate_groups
from gridbook.operators.rows import create_small_df
from gridbook.workspace import scratch_folder
from tests.llm.odd_rows import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.support.compare import assert_rows_equal

DOCUMENT_SCHEMA = "doc_id bigint, text string"


def shingle_set(text, width):
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {""}


def brute_force_links(texts, threshold_pct, width):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    return shingles, [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 100 * overlap >= threshold_pct * len(shingles[a] | shingles[b])
    ]


def brute_force_groups(texts, threshold_pct, width):
    shingles, edges = brute_force_links(texts, threshold_pct, width)
    component_ids = {doc_id: doc_id for doc_id in texts}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return [(doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id in texts]


def make_near_duplicate_texts(seed):
    """Generate small-vocabulary texts by lightly editing earlier ones, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    texts = [
        [f"w{rng.randrange(9)}" for _ in range(size)]
        for size in (1, 3, 6, 12, 25, 40, 60, 90)
    ]
    while len(texts) < 400:
        words = list(rng.choice(texts))
        position = rng.randint(0, len(words))
        words[position : position + rng.randint(0, 2)] = [
            f"w{rng.randrange(12)}"
        ] * rng.randint(0, 2)
        texts.append(words)
    return dict(zip(rng.sample(range(1000), 400), dict.fromkeys(map(" ".join, texts))))


@pytest.mark.parametrize("percent, width", [(85, 4), (50, 2), (100, 1)])
def test_pairs_match_brute_force(spark, percent, width):
    texts = make_near_duplicate_texts(percent)
    pairs = find_similar_pairs(
        create_small_df(spark, texts.items(), DOCUMENT_SCHEMA), percent / 100, width
    ).collect()
    assert sorted(sorted(pair[:2]) for pair in pairs) == sorted(
        map(sorted, brute_force_links(texts, percent, width)[1])
    )


def test_groups_match_brute_force(spark):
    texts = make_near_duplicate_texts(1)
    groups_df = group_near_duplicates(
        create_small_df(spark, texts.items(), DOCUMENT_SCHEMA)
    )
    assert_rows_equal(groups_df.drop("text"), brute_force_groups(texts, 80, 5))


def test_prefixes_are_extended_only_while_cost_is_low():
    similarity = Similarity(5, Fraction(4, 5))
    assert similarity.cheapest_matches(np.full(100, 3)) == MAX_MATCHES
    assert similarity.cheapest_matches(np.array([3] * 23 + [5000] * 77)) == 3
    assert similarity.cheapest_matches(np.array([3] * 21 + [5000] * 79)) == 1


def test_large_near_duplicate_cluster_scales_linearly(spark):
    body = " ".join(f"w{i}" for i in range(60))
    texts_df = spark.range(2000).select(
        F.concat(F.lit(f"{body} end"), "id").alias("text")
    )
    with scratch_folder(spark) as scratch:
        join = PrefixJoin(texts_df, Similarity(5, Fraction(4, 5)), scratch)
        assert join.verified(join.candidates_with_hubs()).count() == 1999
        assert (
            join.candidates_across(
                join.postings.withColumn("component", F.lit(0))
            ).count()
            == 0
        )


def test_cluster_just_below_threshold_avoids_all_pairs_verification(spark):
    words = [f"w{i}" for i in range(52)]
    texts = {
        doc_id: " ".join(
            [*words[: 4 + doc_id % 44], f"edit{doc_id}", *words[5 + doc_id % 44 :]]
        )
        for doc_id in range(600)
    }
    num_edges = len(brute_force_links(texts, 80, 5)[1])
    with scratch_folder(spark) as scratch:
        join = PrefixJoin(
            create_small_df(spark, texts.items(), DOCUMENT_SCHEMA),
            Similarity(5, Fraction(4, 5)),
            scratch,
        )
        candidates_df = join.candidates_across(
            join.postings.withColumn("component", F.col("key"))
        )
        assert num_edges <= candidates_df.count() < 1.2 * num_edges


EDGE_CASE_ROWS = [
    (1, None, 0, 1),
    (2, "", 0, 2),
    (3, " \t\n", 0, 3),
    (4, " \t\n", 0, 4),
    (5, "Two words", 1, 5),
    (5, "Two words", 1, 5),
    (5, "two  WORDS\r\n", 1, 5),
    (None, "two words", 1, 5),
    (6, "two\N{NO-BREAK SPACE}words", 1, 6),
    (7, "É", 1, 7),
    (8, "é", 1, 8),
    (None, "no name", 1, None),
    (10, " ".join(map(str, range(200_000))), 199_996, 9),
    (9, " ".join(map(str, range(100, 200_000))), 199_896, 9),
]


def test_groups_edge_case_rows(spark):
    documents_df = add_conflicting_columns(
        create_small_df(spark, [row[:2] for row in EDGE_CASE_ROWS], DOCUMENT_SCHEMA)
    )
    rows = check_and_drop_conflicting_columns(group_near_duplicates(documents_df))
    assert_rows_equal(
        [(row.doc_id, row.text, row.n_shingles, row.component_id) for row in rows],
        EDGE_CASE_ROWS,
    )


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = add_conflicting_columns(
        create_small_df(spark, [row[:2] for row in EDGE_CASE_ROWS], DOCUMENT_SCHEMA)
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows_equal(
        [row[:1] for row in check_and_drop_conflicting_columns(deduplicated_df)],
        [(doc_id,) for doc_id in [None, *range(1, 10)]],
    )


def test_handles_empty_input(spark):
    assert (
        group_near_duplicates(create_small_df(spark, [], DOCUMENT_SCHEMA)).count() == 0
    )


def test_near_duplicate_groups_on_sample_data(spark, sample_dir, sample_documents):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    assert_rows_equal(
        near_duplicate_groups(spark, str(sample_dir)), brute_force_groups(texts, 85, 4)
    )
