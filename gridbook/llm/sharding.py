"""Uniform random shuffle into shards of exactly equal size, using a communication matrix (Gustedt, 2008).

In a uniform permutation, the row counts sent from each sender partition to each receiver partition follow a
multivariate hypergeometric distribution. Sampling those counts first, permuting each sender, exchanging that many
rows and permuting each receiver therefore gives a uniform permutation without a global sort or global row numbers.

Each sender is permuted by sorting its rows' random hashes, which requires only the hash column. Full rows are then
assigned to receivers using their sender's hash range bounds, so they cross the network only once.

Rows are processed only by native Spark functions. Only the matrix is sampled in Python, from one count per partition.
"""

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbook.llm.draws import break_ties
from gridbook.llm.frames import column, get_shuffle_partitions, make_temp_column_names
from gridbook.workspace import scratch_folder, stage

# Limits the size of the broadcast matrix and range bounds, by using fewer senders when there are many receivers.
MAX_MATRIX_CELLS = 1 << 22


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    key_cols: Sequence[str],
    seed: int = 0,
    tasks: int | None = None,
) -> DataFrame:
    """Shuffle rows, adding a ``shard`` and a contiguous ``slot`` within it, both zero-based. Shard sizes differ by at most 1.

    Senders and local ordering come from hashes of ``key_cols`` rather than the input partitioning, so a recomputed
    partition yields the same rows. The result depends only on those columns, ``seed`` and ``tasks``, which defaults
    to the session's shuffle partition count. With enough tasks, each shard is split across several of them.

    Nulls are hashed like any other value. Duplicate rows, however many, each get an independent sender and slot;
    rows that tie on ``key_cols`` but differ elsewhere may swap slots between runs. With fewer rows than shards, the
    last shards are empty.
    """
    if not 1 <= num_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"shards must be between 1 and {MAX_MATRIX_CELLS}")
    tasks = min(
        tasks or get_shuffle_partitions(df.sparkSession), int(MAX_MATRIX_CELLS**0.5)
    )
    tasks_per_shard = -(-tasks // num_shards)
    num_receivers = num_shards * tasks_per_shard
    num_senders = min(tasks, MAX_MATRIX_CELLS // num_receivers)
    hash_col, receiver_col = make_temp_column_names(df, "draw", "receiver")
    sender = F.pmod(hash_col, F.lit(num_senders)).cast("int")

    with scratch_folder(df.sparkSession) as scratch_dir:
        keyed_df, hashes_df = break_ties(
            df.withColumn(hash_col, F.xxhash64(F.lit(seed), *map(column, key_cols))),
            hash_col,
            scratch_dir,
        )
        hashes_df = hashes_df.select(sender, hash_col).toDF("sender", "draw")
        sender_sizes = np.zeros(num_senders, np.int64)
        for sender_id, count in hashes_df.groupBy("sender").count().collect():
            sender_sizes[sender_id] = count
        receiver_sizes = np.array(
            [
                _split_evenly(size, tasks_per_shard)
                for size in _split_evenly(sender_sizes.sum(), num_shards)
            ]
        )
        bounds_df = stage(
            _compute_range_bounds(
                hashes_df,
                sample_communication_matrix(
                    sender_sizes, receiver_sizes.ravel(), np.random.default_rng(seed)
                ),
            )
        )

    shuffled_df = _assign_receivers(
        keyed_df, bounds_df, num_receivers, sender, F.col(hash_col), receiver_col
    ).repartitionById(num_receivers, receiver_col)
    first_slot = _bigint_array_literal(receiver_sizes.cumsum(axis=1) - receiver_sizes)[
        F.col(receiver_col)
    ]
    return shuffled_df.withColumns(
        {
            "shard": F.floor(F.col(receiver_col) / tasks_per_shard).cast("int"),
            "slot": first_slot + _place(receiver_col, F.xxhash64(hash_col)),
        }
    ).drop(hash_col, receiver_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet files partitioned as ``shard=N``, without another shuffle. Each file is sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    sender_sizes: np.ndarray, receiver_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample how many rows each sender sends to each receiver, given the sender and receiver partition sizes."""
    matrix = np.zeros((len(sender_sizes), len(receiver_sizes)), np.int64)
    for sender_id, count in enumerate(sender_sizes):
        matrix[sender_id] = _sample_hypergeometric(receiver_sizes, count, rng)
        receiver_sizes = receiver_sizes - matrix[sender_id]
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, num_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size. NumPy's sampler is limited to a billion.

    Each round selects items with probability 0.5. If they fit, all are sampled; otherwise they become the population.
    """
    sampled = np.zeros_like(population)
    while num_samples:
        selected = rng.binomial(population, 0.5)
        if selected.sum() > num_samples:
            population = selected
        else:
            sampled = sampled + selected
            population = population - selected
            num_samples = num_samples - selected.sum()
    return sampled


def _compute_range_bounds(hashes_df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Split each sender's sorted hashes into ranges sized by ``matrix``, returning their lower bounds and receivers."""
    num_senders, num_receivers = matrix.shape
    start_ranks = F.from_json(
        F.lit(json.dumps((matrix.cumsum(axis=1) - matrix).tolist())),
        "array<array<bigint>>",
    )
    rank_bounds_df = hashes_df.sparkSession.range(1).select(
        F.posexplode(start_ranks), F.sequence(F.lit(0), F.lit(num_receivers - 1))
    )
    ranked_df = hashes_df.repartitionById(num_senders, "sender").withColumn(
        "rank", _place("sender", F.col("draw"))
    )
    return (
        _assign_receivers(
            ranked_df,
            rank_bounds_df,
            num_receivers,
            F.col("sender"),
            F.col("rank"),
            "receiver",
        )
        .groupBy("sender", "receiver")
        .agg(F.min("draw").alias("first"))
        .groupBy("sender")
        .agg(
            *(
                F.sort_array(F.collect_list(name)).alias(name)
                for name in ("first", "receiver")
            )
        )
    )


def _assign_receivers(
    df: DataFrame,
    bounds_df: DataFrame,
    max_ranges: int,
    sender: Column,
    value: Column,
    receiver_col: str,
) -> DataFrame:
    """Add ``receiver_col``, using binary search to find the range that contains each row's ``value``.

    ``bounds_df`` has one row per sender: its id, the sorted starts of up to ``max_ranges`` ranges, and their receivers.
    """
    sender_col, starts_col, targets_col, index_col = make_temp_column_names(
        df, "number", "starts", "targets", "found"
    )
    df = df.join(
        F.broadcast(bounds_df.toDF(sender_col, starts_col, targets_col)),
        sender == F.col(sender_col),
    )
    df = df.withColumn(index_col, F.lit(0))
    for bit in reversed(range((max_ranges - 1).bit_length())):
        probe = F.col(index_col) + (1 << bit)
        df = df.withColumn(
            index_col,
            F.when(F.get(starts_col, probe) <= value, probe).otherwise(
                F.col(index_col)
            ),
        )
    return df.withColumn(receiver_col, F.get(targets_col, F.col(index_col))).drop(
        sender_col, starts_col, targets_col, index_col
    )


def _place(partition_col: str, order_by: Column) -> Column:
    """Return the zero-based, 64-bit row number within each partition."""
    return F.count("*").over(
        Window.partitionBy(partition_col)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _split_evenly(total: int, num_parts: int) -> np.ndarray:
    return total // num_parts + (np.arange(num_parts) < total % num_parts)


def _bigint_array_literal(values: np.ndarray) -> Column:
    return F.from_json(F.lit(json.dumps(values.ravel().tolist())), "array<bigint>")
