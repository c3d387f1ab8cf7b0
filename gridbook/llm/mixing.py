"""Temperature sampling of sources: each weight is proportional to token share raised to an exponent in [0, 1].

An exponent of 1 preserves the original distribution, and lower values flatten it. The exponent is found by
bisection. Each source gets a token budget proportional to its weight and fills it from blocks of documents that
are reshuffled every epoch, so no document repeats until all others from its source have been sampled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridbook.llm.draws import break_ties
from gridbook.llm.frames import column, make_temp_column_names
from gridbook.operators.ordering import with_sequence_columns
from gridbook.operators.skew import find_hot_buckets
from gridbook.workspace import scratch_folder, stage

BISECTION_ITERATIONS = 50


@dataclass(frozen=True)
class SourceSizeHistogram:
    """Histogram of source sizes: the distinct token totals and the number of sources with each total.

    A corpus of N tokens has fewer than sqrt(2 N) distinct totals, so this stays small for any number of sources.
    """

    tokens: np.ndarray
    sources: np.ndarray

    def weights(self, exponent: float) -> np.ndarray:
        """Return the normalized sampling weight of a single source of each size."""
        raw_weights = self.tokens**exponent
        return raw_weights / (raw_weights @ self.sources)

    def entropy(self, exponent: float) -> float:
        """Return the normalized entropy of the weights, which is 1 for a uniform distribution."""
        weights = self.weights(exponent)
        num_sources = self.sources.sum()
        return (
            1.0
            if num_sources == 1
            else -(weights * np.log(weights)) @ self.sources / math.log(num_sources)
        )

    def most_epochs(self, exponent: float, budget: float) -> float:
        """Return the maximum number of epochs across all sources."""
        return (budget * self.weights(exponent) / self.tokens).max()

    def exponent(
        self, budget: float, target_entropy: float, max_epochs: float
    ) -> float:
        """Find the largest exponent that meets ``target_entropy``, increased if needed to respect ``max_epochs``."""
        if budget > max_epochs * (self.tokens @ self.sources):
            raise ValueError(
                "the budget needs more than max_epochs of the whole corpus"
            )
        entropy_bound, _ = _bisect(
            lambda exponent: self.entropy(exponent) < target_entropy
        )
        _, epoch_bound = _bisect(
            lambda exponent: self.most_epochs(exponent, budget) <= max_epochs
        )
        return max(entropy_bound, epoch_bound)


def _bisect(predicate: Callable[[float], bool]) -> tuple[float, float]:
    """Return tight lower and upper bounds on the point in [0, 1] where ``predicate`` becomes true."""
    low, high = 0.0, 1.0
    for _ in range(BISECTION_ITERATIONS):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return low, high


def word_count(text: Column) -> Column:
    """Count whitespace-delimited words, as a proxy when token counts are unavailable."""
    return F.regexp_count(text, F.lit(r"\S+"))


def mix_sources(
    documents: DataFrame,
    token_count: Column,
    target_entropy: float = 0.95,
    max_epochs: float = 2.0,
    budget_share: float = 1.0,
    source_col: str = "source",
    id_col: str = "doc_id",
    block_tokens: int = 50_000,
    seed: int = 0,
) -> DataFrame:
    """Sample a training mix of ``budget_share`` times the corpus's tokens, with a row per sampled document and epoch.

    Source weights are flattened until their normalized entropy reaches ``target_entropy``, or until a source would
    exceed ``max_epochs``. Every source meets its budget to within half a document. Adds ``epoch`` (zero-based),
    ``source_weight`` and ``mix_position``, the fraction of the source's budget consumed at the document's
    midpoint. Any range of positions contains the sources in proportion to their weights.

    Null is treated as a source of its own. Documents with a null or non-positive ``token_count`` are dropped, and
    documents are never truncated. Duplicate rows and null ids count as separate documents, and hot keys are spread
    across blocks. Sampling depends only on ids, token counts and ``seed``, except for the choice among rows that
    tie on all of them.
    """
    if budget_share <= 0 or block_tokens < 1:
        raise ValueError("budget_share and block_tokens must be positive")
    key_col, size_col, hash_col, num_blocks_col, block_col, offset_col, plan_col = (
        make_temp_column_names(
            documents, "source", "size", "draw", "blocks", "block", "before", "plan"
        )
    )
    df = documents.withColumns(
        {
            key_col: F.to_json(F.array(column(source_col))),
            size_col: token_count.cast("bigint"),
        }
    )
    df = df.where(F.col(size_col) > 0).withColumn(
        hash_col, F.xxhash64(F.lit(seed), column(id_col), size_col)
    )

    with scratch_folder(documents.sparkSession) as scratch_dir:
        sizes_df = stage(
            df.select(key_col, size_col, hash_col).toDF("source", "tokens", "draw"),
            scratch_dir,
        )
        if find_hot_buckets(sizes_df, ["draw"]):
            df, _ = break_ties(df, hash_col, scratch_dir)
            sizes_df = stage(
                df.select(key_col, size_col, hash_col).toDF(*sizes_df.columns),
                scratch_dir,
            )
        totals_df = sizes_df.groupBy("source").agg(F.sum("tokens").alias("total"))
        totals_df = stage(
            totals_df.withColumn("blocks", F.ceil(F.col("total") / block_tokens))
        )
        budgets_df = _allocate_token_budgets(
            totals_df, target_entropy, max_epochs, budget_share
        )
        assigned_df = sizes_df.join(budgets_df, "source").withColumn(
            "block", F.pmod("draw", "blocks")
        )
        block_sizes_df = assigned_df.groupBy(*budgets_df.columns, "block").agg(
            F.sum("tokens").alias("tokens")
        )
        plans_df = stage(_plan_block_sampling(stage(block_sizes_df, scratch_dir), seed))

    block_window = (
        Window.partitionBy(key_col, block_col)
        .orderBy(hash_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col(plan_col)["start"] + F.col(offset_col)
    return (
        df.join(
            totals_df.select("source", "blocks").toDF(key_col, num_blocks_col), key_col
        )
        .withColumn(block_col, F.pmod(hash_col, num_blocks_col))
        .join(plans_df.toDF(key_col, block_col, plan_col), [key_col, block_col])
        .withColumn(
            offset_col, F.sum(size_col).over(block_window) - F.col(size_col) / 2
        )
        .withColumn(plan_col, F.explode(plan_col))
        .where(midpoint < F.col(plan_col)["budget"])
        .withColumns(
            {
                "epoch": F.col(plan_col)["epoch"],
                "source_weight": F.col(plan_col)["weight"],
                "mix_position": midpoint / F.col(plan_col)["budget"],
            }
        )
        .drop(
            key_col, size_col, hash_col, num_blocks_col, block_col, offset_col, plan_col
        )
    )


def _allocate_token_budgets(
    totals_df: DataFrame, target_entropy: float, max_epochs: float, budget_share: float
) -> DataFrame:
    """Add each source's sampling ``weight`` and token ``budget``."""
    size_counts = sorted(totals_df.groupBy("total").count().collect())
    histogram = SourceSizeHistogram(*np.array(size_counts or [(1, 1)], np.float64).T)
    budget = budget_share * float(histogram.tokens @ histogram.sources)
    exponent = histogram.exponent(budget, target_entropy, max_epochs)
    weight = F.pow("total", exponent) / float(
        histogram.tokens**exponent @ histogram.sources
    )
    return totals_df.withColumns({"weight": weight, "budget": weight * budget})


def _plan_block_sampling(blocks_df: DataFrame, seed: int) -> DataFrame:
    """For each sampled block, list the epochs that include it and its start offsets in the source's token budget."""
    epochs_df = blocks_df.selectExpr(
        "*", "explode(sequence(0, CAST(budget / total AS int))) AS epoch"
    )
    epochs_df = epochs_df.withColumn(
        "turn", F.xxhash64(F.lit(seed), "source", "epoch", "block")
    )
    return (
        with_sequence_columns(
            epochs_df,
            ["source"],
            ["epoch", "turn", "block"],
            "place",
            {"start": "tokens"},
        )
        .where("start < budget")
        .groupBy("source", "block")
        .agg(
            F.collect_list(F.struct("epoch", "start", "weight", "budget")).alias("plan")
        )
    )
