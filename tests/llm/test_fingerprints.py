import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridbook.llm import fingerprints
from gridbook.llm.fingerprints import fingerprint_texts, fingerprint_similarity
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import add_conflicting_columns

# Term weights for pairs of texts over the same synthetic vocabulary.
WEIGHTS = [
    ([1] * 30, [3] * 30),
    ([40, 1, 1, 0], [10, 1, 0, 5]),
    ([5, 2] * 40, [4, 3] * 40),
    ([1, 0], [0, 1]),
]


def make_weighted_texts_df(spark, num_trials):
    rows = [
        (
            pair_id,
            trial,
            side,
            " ".join(
                f"t{trial}x{term} " * weight for term, weight in enumerate(weights)
            ),
        )
        for pair_id, pair in enumerate(WEIGHTS)
        for side, weights in enumerate(pair)
        for trial in range(num_trials)
    ]
    return create_small_df(spark, rows, "pair int, trial int, side int, text string")


def test_collision_rate_matches_weighted_jaccard_similarity(spark):
    fingerprints_df = fingerprint_texts(
        make_weighted_texts_df(spark, 300), ["pair", "trial", "side"]
    )
    pivoted_df = (
        fingerprints_df.groupBy("pair", "trial")
        .pivot("side", [0, 1])
        .agg(F.first("fingerprint"))
    )
    similarity_df = pivoted_df.select(
        "pair", fingerprint_similarity(F.col("0"), F.col("1")).alias("share")
    )
    for pair_id, mean, stddev in (
        similarity_df.groupBy("pair").agg(F.avg("share"), F.stddev("share")).collect()
    ):
        expected = (
            np.min(WEIGHTS[pair_id], axis=0).sum()
            / np.max(WEIGHTS[pair_id], axis=0).sum()
        )
        assert mean == pytest.approx(expected, abs=0.012)
        assert stddev == pytest.approx((expected * (1 - expected) / 64) ** 0.5, rel=0.2)


def test_pruning_does_not_change_fingerprints(spark, sample_dir, monkeypatch):
    documents_df = spark.read.parquet(str(sample_dir / "documents.parquet"))
    pruned_result = dict(fingerprint_texts(documents_df, samples=16).collect())
    monkeypatch.setattr(fingerprints, "HOPELESS_MEANS", 1e12)
    assert dict(fingerprint_texts(documents_df, samples=16).collect()) == pruned_result


def test_handles_edge_case_rows(spark):
    words = [f"w{i % 5000}" for i in range(200_000)] + ["often"] * 100_000
    equivalent_groups = [
        [None, "", " \n"],
        ["a b a ab", "a b a ab", "AB\ta  A b\n"],
        ["a b ab"],
        [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))],
    ]
    rows = [
        (group_id or None, text)
        for group_id, texts in enumerate(equivalent_groups)
        for text in texts
    ]
    documents_df = add_conflicting_columns(
        create_small_df(spark, rows, "weight int, text string")
    )
    row_counts = Counter(fingerprint_texts(documents_df, ["weight"]).collect())
    assert {
        group_id or 0: count for (group_id, _), count in row_counts.items()
    } == dict(enumerate(map(len, equivalent_groups)))
    assert len({fingerprint for _, fingerprint in row_counts}) == len(equivalent_groups)
    assert fingerprint_texts(documents_df.limit(0), ["weight"]).count() == 0
