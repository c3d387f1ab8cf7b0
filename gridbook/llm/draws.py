"""Random values that are unique per row and deterministic when a partition is recomputed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.llm.frames import column
from gridbook.operators.ordering import with_sequence_columns
from gridbook.paths import SharedPath
from gridbook.workspace import materialize, stage


def break_ties(
    df: DataFrame, hash_col: str, scratch: SharedPath
) -> tuple[DataFrame, DataFrame]:
    """Rehash rows that collide on ``hash_col`` until all hashes are unique.

    Returns the rows and a DataFrame of just their hashes, valid while ``scratch`` exists. Only colliding rows are
    materialized and numbered, in parallel if there are many. New hashes depend on those numbers, not on partitioning.
    """
    payload = F.struct(*(column(name) for name in df.columns if name != hash_col))
    while True:
        hash_counts = stage(df.groupBy(hash_col).count(), scratch)
        duplicate_hashes = hash_counts.where("count > 1").select(hash_col)
        if duplicate_hashes.isEmpty():
            return df, hash_counts.select(hash_col)
        duplicate_hashes = stage(duplicate_hashes)
        colliding_df = df.join(duplicate_hashes, hash_col, "left_semi").select(
            hash_col, F.monotonically_increasing_id(), payload
        )
        numbered_df = with_sequence_columns(
            materialize(colliding_df.toDF("draw", "serial", "others")),
            ["draw"],
            ["serial"],
            "copy",
        )
        rehashed_df = materialize(
            numbered_df.select("others.*", F.xxhash64("draw", "copy").alias(hash_col))
        )
        df = rehashed_df.unionByName(df.join(duplicate_hashes, hash_col, "left_anti"))
