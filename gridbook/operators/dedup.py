"""Deduplication by key, within a batch and against an existing table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.workspace import materialize

MAX_BROADCAST_KEYS = 4_000_000
MAX_BROADCAST_DUPLICATES = 1_000_000


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, ordered by the SQL sort expressions in ``order_by``.

    Spark plans this as a window group limit on both sides of the shuffle. Each input partition emits at
    most one row per key, so hot keys do not skew the shuffle.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_expr} AS _place")
        .where("_place = 1")
        .drop("_place")
    )


def prefilter_by_keys(
    existing_df: DataFrame,
    incoming_df: DataFrame,
    keys: Sequence[str],
    few: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return a superset of the ``existing_df`` rows whose key appears in ``incoming_df``, which is read twice.

    Merging a batch into a large table would shuffle every existing key. If ``incoming_df`` has at most ``few``
    rows, its key hashes are broadcast to filter ``existing_df`` without a shuffle.
    """
    if incoming_df.count() > few:
        return existing_df
    hash_expr = f"xxhash64({', '.join(keys)}) AS _hash"
    incoming_hashes_df = F.broadcast(incoming_df.selectExpr(hash_expr))
    return (
        existing_df.selectExpr("*", hash_expr)
        .join(incoming_hashes_df, "_hash", "left_semi")
        .drop("_hash")
    )


def drop_sparse_duplicates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    few: int = MAX_BROADCAST_DUPLICATES,
) -> DataFrame:
    """Deduplicate like ``get_first_per_key``, for non-null keys with rare duplicates. ``order_col`` must be unique.

    Duplicates are detected from the key and order columns only. If at most ``few`` keys have duplicates, those
    keys are broadcast and the extra rows are filtered out without shuffling full rows.
    """
    key_bounds_df = df.groupBy(*keys).agg(
        F.min(order_col).alias("_first"), F.max(order_col).alias("_last")
    )
    duplicate_keys_df = materialize(key_bounds_df.where("_first < _last").drop("_last"))
    if duplicate_keys_df.count() > few:
        return get_first_per_key(df, keys, [order_col])
    joined_df = df.join(F.broadcast(duplicate_keys_df), list(keys), "left")
    return joined_df.where(f"_first IS NULL OR {order_col} = _first").drop("_first")
