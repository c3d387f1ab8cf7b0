import math
import zlib
from collections import Counter

import numpy as np
import pytest

from gridbook.llm.queries import shard_slots
from gridbook.llm.sharding import (
    sample_communication_matrix,
    shuffle_into_shards,
    write_shards,
)
from gridbook.operators.rows import create_small_df
from tests.llm.odd_rows import (
    add_conflicting_columns,
    check_and_drop_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards):
    expected = [
        (position % num_shards, position // num_shards) for position in range(len(rows))
    ]
    assert sorted((row.shard, row.slot) for row in rows) == sorted(expected)


def test_communication_matrix_follows_hypergeometric_distribution():
    rng, num_trials = np.random.default_rng(0), 4000
    frequencies = Counter(
        sample_communication_matrix(np.array([3, 6, 4]), np.array([8, 5]), rng)[1, 1]
        for _ in range(num_trials)
    )
    for count in range(6):
        expected_probability = (
            math.comb(5, count) * math.comb(8, 6 - count) / math.comb(13, 6)
        )
        assert frequencies[count] / num_trials == pytest.approx(
            expected_probability, abs=0.025
        )


def test_communication_matrix_totals_are_exact_for_a_trillion_rows():
    source_sizes = np.array([10**12 - 7, 0, 7])
    target_sizes = np.array([25 * 10**10] * 4)
    matrix = sample_communication_matrix(
        source_sizes, target_sizes, np.random.default_rng(0)
    )
    assert (
        (matrix >= 0).all()
        and (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
    )


def test_shuffle_is_uniform_with_duplicate_rows(spark):
    df = spark.range(30_001).selectExpr("IF(id < 10000, -1, id) AS id")
    sharded_rows = shuffle_into_shards(df, 3, ["id"], tasks=13).collect()
    assert_shards_balanced_and_contiguous(sharded_rows, 3)
    bin_counts = Counter(
        (max(row.id, 0) * 3 // 30_001, row.shard, row.slot * 10 // 10_001)
        for row in sharded_rows
    )
    expected = len(sharded_rows) / 90
    assert (
        len(bin_counts) == 90
        and sum((count - expected) ** 2 / expected for count in bin_counts.values())
        < 100
    )


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    baseline, repartitioned, reseeded = (
        sorted(
            shuffle_into_shards(
                spark.range(0, 500, 1, num_partitions), 4, ["id"], seed
            ).collect()
        )
        for num_partitions, seed in ((1, 1), (7, 1), (1, 2))
    )
    assert baseline == repartitioned != reseeded


def test_physical_plan_has_single_shuffle(spark, sample_dir, capsys):
    shard_slots(spark, str(sample_dir)).explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1


@pytest.mark.parametrize("count, shards", [(0, 8), (5, 8), (5, 1)])
def test_handles_edge_case_rows(spark, count, shards):
    rows = [(None, None), (1, ""), (2, "long " * 300_000), (3, "twice"), (3, "twice")][
        :count
    ]
    documents_df = add_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )
    sharded_rows = check_and_drop_conflicting_columns(
        shuffle_into_shards(documents_df, shards, ["doc_id", "text"])
    )
    assert Counter(row[:2] for row in sharded_rows) == Counter(rows)
    assert_shards_balanced_and_contiguous(sharded_rows, shards)


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    write_shards(
        shuffle_into_shards(spark.range(100), 3, ["id"]), str(tmp_path / "shards")
    )
    assert sorted(shard_dir.name for shard_dir in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_shards_balanced_and_contiguous(
        spark.read.parquet(str(tmp_path / "shards")).collect(), 3
    )


def test_shard_slots_on_sample_data(spark, sample_dir, sample_documents):
    rows = shard_slots(spark, str(sample_dir)).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    encoded_texts = {row["doc_id"]: row["text"].encode() for row in sample_documents}
    assert {row[:3] for row in rows} == {
        (doc_id, len(data) + 1, zlib.crc32(data))
        for doc_id, data in encoded_texts.items()
    }
