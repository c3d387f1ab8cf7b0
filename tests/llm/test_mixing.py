import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridbook.llm.mixing import SourceSizeHistogram, mix_sources
from gridbook.llm.queries import MIX, source_mix
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id bigint, source string, tokens int"
SIZES = SourceSizeHistogram(
    np.array([100.0, 1_000.0, 50_000.0]), np.array([3.0, 1.0, 1.0])
)


def test_exponent_achieves_target_entropy():
    exponent = SIZES.exponent(budget=1_000, target_entropy=0.8, max_epochs=100)
    raw_weights = np.array([100, 100, 100, 1_000, 50_000]) ** exponent
    assert -sum(
        weight * math.log(weight) for weight in raw_weights / raw_weights.sum()
    ) == pytest.approx(0.8 * math.log(5))
    assert SIZES.exponent(1_000, 0.01, 100) == pytest.approx(1)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = SIZES.exponent(budget=50_000, target_entropy=1.0, max_epochs=3)
    assert 50_000 * SIZES.weights(exponent)[0] / 100 == pytest.approx(3)
    with pytest.raises(ValueError, match="max_epochs"):
        SIZES.exponent(budget=500_000, target_entropy=1.0, max_epochs=3)


def test_each_source_fills_its_token_budget_epoch_by_epoch(spark):
    sources = ["hot"] * 3000 + ["middle"] * 400 + [None] * 60
    rows = [
        (doc_id, source, 1 + doc_id * 7 % 19) for doc_id, source in enumerate(sources)
    ]
    documents_df = create_small_df(spark, rows, DOCUMENT_SCHEMA)
    total_tokens = sum(row[2] for row in rows)
    options = {"target_entropy": 0.9, "max_epochs": 3.5, "block_tokens": 300}
    mixed_rows = check_and_drop_conflicting_columns(
        mix_sources(add_conflicting_columns(documents_df), F.col("tokens"), **options)
    )

    weights = {row.source: row.source_weight for row in mixed_rows}
    assert sum(weights.values()) == pytest.approx(1)
    assert weights[None] * total_tokens == pytest.approx(
        3.5 * sum(row[2] for row in rows if row[1] is None)
    )
    counts_by_doc = Counter(row.doc_id for row in mixed_rows)
    for source, weight in weights.items():
        for position in (0.3, 1.0):
            sampled_tokens = sum(
                row.tokens
                for row in mixed_rows
                if row.source == source and row.mix_position < position
            )
            assert sampled_tokens == pytest.approx(
                position * weight * total_tokens, abs=19 / 2
            )
        repeat_counts = [counts_by_doc[row[0]] for row in rows if row[1] == source]
        assert max(repeat_counts) - min(repeat_counts) == 1

    sampled_keys = {(row.doc_id, row.epoch) for row in mixed_rows}
    repartitioned_keys = (
        mix_sources(documents_df.repartition(3), F.col("tokens"), **options)
        .select("doc_id", "epoch")
        .collect()
    )
    assert (
        len(sampled_keys) == len(mixed_rows) and set(repartitioned_keys) == sampled_keys
    )


def test_duplicate_rows_are_distributed_evenly_across_blocks(spark):
    documents_df = spark.range(330_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "'a' AS source"
    )
    mixed_df = mix_sources(documents_df, F.lit(1), block_tokens=1000)
    decile_counts = (
        mixed_df.groupBy(F.floor(F.col("mix_position") * 10))
        .agg(F.expr("count_if(doc_id IS NULL)"))
        .collect()
    )
    assert [num_duplicates for _, num_duplicates in decile_counts] == pytest.approx(
        [11_000] * 10, rel=0.05
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 2_000_000_000),
        (None, "a", 2_000_000_000),
    ]
    documents_df = create_small_df(
        spark, [*valid_rows, (2, "a", None), (3, "b", 0)], DOCUMENT_SCHEMA
    )
    assert Counter(
        row[:3] for row in mix_sources(documents_df, F.col("tokens")).collect()
    ) == Counter(valid_rows)
    assert mix_sources(documents_df.limit(0), F.col("tokens")).count() == 0


def test_source_mix_on_sample_data(spark, sample_dir, sample_documents):
    texts = {row["doc_id"]: row["text"] for row in sample_documents}
    mixed_rows = source_mix(spark, str(sample_dir)).collect()
    assert all(row.text == texts[row.doc_id] for row in mixed_rows)
    budget = MIX["budget_share"] * sum(len(text.split()) for text in texts.values())
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        budget, rel=0.03
    )
