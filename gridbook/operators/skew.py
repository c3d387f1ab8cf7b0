"""Salted joins that distribute hot keys across many tasks.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a shuffle, and
detects skew by input bytes. It therefore misses joins to an aggregate, and joins whose output is far larger
than their input. This module handles those cases with salting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from gridbook.functions.sql import collection_literal

NUM_BUCKETS = 4096
ROWS_PER_SALT = 100_000
PAIRED_ROWS_PER_SALT = 1_000


def _bucket_sql(join_keys: Sequence[str]) -> str:
    return f"CAST(pmod(xxhash64({', '.join(join_keys)}), {NUM_BUCKETS}) AS int)"


def find_hot_buckets(
    df: DataFrame, join_keys: Sequence[str], tolerated: int = ROWS_PER_SALT
) -> dict[int, int]:
    """Map each skewed hash bucket of ``join_keys`` to the number of salts it needs.

    Counting a fixed number of buckets instead of individual keys keeps the shuffle and the collect small.
    """
    bucket_counts = dict(
        df.selectExpr(f"{_bucket_sql(join_keys)} AS bucket")
        .groupBy("bucket")
        .count()
        .collect()
    )
    threshold = max(tolerated, 4 * sum(bucket_counts.values()) / NUM_BUCKETS)
    return {
        bucket: math.ceil(count / threshold)
        for bucket, count in bucket_counts.items()
        if count > threshold
    }


def _add_salt(
    skewed_df: DataFrame,
    other_df: DataFrame,
    join_keys: Sequence[str],
    hot_buckets: dict[int, int],
    salt_column: str = "_salt",
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot buckets of ``skewed_df``, and replicate their rows in ``other_df`` once per salt value."""
    if skewed_df.select(*join_keys).dtypes != other_df.select(*join_keys).dtypes:
        raise TypeError(
            f"the keys {', '.join(join_keys)} must have the same types on both sides"
        )
    num_salts_sql = f"{collection_literal([hot_buckets.get(bucket, 1) for bucket in range(NUM_BUCKETS)], 'array<int>')}[{_bucket_sql(join_keys)}]"
    return (
        skewed_df.selectExpr(
            "*", f"CAST(pmod(xxhash64(*), {num_salts_sql}) AS int) AS {salt_column}"
        ),
        other_df.selectExpr(
            "*", f"explode(sequence(0, {num_salts_sql} - 1)) AS {salt_column}"
        ),
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    measured_on: DataFrame | None = None,
    tolerated: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of ``left_df``.

    The salt is a hash of the whole row, so only distinct rows are spread across tasks. Skew is measured first,
    on ``measured_on`` if given as a cheaper proxy for ``left_df``. Without hot keys this is a plain join.
    """
    hot_buckets = find_hot_buckets(
        left_df if measured_on is None else measured_on, join_keys, tolerated
    )
    if not hot_buckets:
        return left_df.join(right_df, list(join_keys), how)
    left_df, right_df = _add_salt(left_df, right_df, join_keys, hot_buckets)
    return left_df.join(right_df, [*join_keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    tolerated: int = PAIRED_ROWS_PER_SALT,
    split_both: bool = False,
) -> DataFrame:
    """Perform an inner many-to-many join that distributes its output across the cluster, even for one hot key.

    Each task gets a subset of a hot key's ``left_df`` rows and all matching ``right_df`` rows. With
    ``split_both``, ``right_df`` is salted too, at the cost of also counting its keys.
    """
    left_hot_buckets = find_hot_buckets(left_df, join_keys, tolerated)
    salt_columns = []
    if split_both and (
        right_hot_buckets := find_hot_buckets(right_df, join_keys, tolerated)
    ):
        right_df, left_df = _add_salt(
            right_df, left_df, join_keys, right_hot_buckets, "_other_salt"
        )
        salt_columns.append("_other_salt")
    if left_hot_buckets:
        left_df, right_df = _add_salt(left_df, right_df, join_keys, left_hot_buckets)
        salt_columns.append("_salt")
    join_keys = [*join_keys, *salt_columns]
    # Repartition explicitly: Spark would run small inputs in few tasks, even when the join output is large.
    spark = left_df.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return right_df.join(
        left_df.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    ).drop(*salt_columns)
