"""Imputation of missing solar unit attributes from peer groups.

Both models are lookup tables built by aggregation. Each unit gets the estimate of its most specific peer
group with enough support, falling back to broader groups and finally to all units. Training is a single
aggregation, is independent of partitioning, and is robust to outliers because it uses modes and
medians.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.workspace import materialize, stage

# Hold out 20% of the units for model evaluation.
HOLDOUT_CONDITION = "right(unit_no, 1) IN ('0', '5')"
MIN_GROUP_SIZE = 20

PeerGroups = Sequence[Sequence[str]]


def _size_class_sql(bins_per_doubling: int) -> str:
    return f"floor({bins_per_doubling} * log2(power_kw))"


def _with_corrected_power(units: DataFrame) -> DataFrame:
    """Add ``power_kw``: gross power, corrected using net or inverter power if missing or off by a factor of 1,000."""
    reference_kw = (
        "CASE WHEN net_kw > 0 THEN net_kw WHEN inverter_kw > 0 THEN inverter_kw END"
    )
    scale_factor = f"coalesce(pow(1000, round(log(1000, try_divide(gross_kw, {reference_kw})))), 1)"
    return units.selectExpr(
        "*",
        f"IF(gross_kw > 0, try_divide(gross_kw, {scale_factor}), {reference_kw}) AS power_kw",
    )


def _group_id_sql(level: int, features: Sequence[str]) -> str:
    """Build SQL for a peer group id. ``xxhash64`` skips nulls, so each feature's null indicator is hashed too."""
    return f"xxhash64({', '.join([str(level), *(f'{feature} IS NULL, {feature}' for feature in features)])})"


def _estimate_from_peers(
    units: DataFrame, peers: PeerGroups, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Estimate ``target`` for units that are held out or have no ``stated`` value, training on non-holdout units.

    ``aggregate`` reduces unit counts per ``peer_group`` and ``target`` to each group's ``answer`` and ``support``.
    """
    level_cols = [f"peers_{level}" for level in range(len(peers) + 1)]
    group_exprs = [
        f"{_group_id_sql(level, features)} AS {level_cols[level]}"
        for level, features in enumerate([*peers, []])
    ]
    units = materialize(
        units.selectExpr("unit_no", "stated", "target", "power_kw", *group_exprs)
    )
    seen = (
        units.where(f"target IS NOT NULL AND NOT {HOLDOUT_CONDITION}")
        .selectExpr(
            "target",
            f"posexplode(array({', '.join(level_cols)})) AS (level, peer_group)",
        )
        .groupBy("level", "peer_group", "target")
        .agg(F.expr("count(*) AS units"))
    )
    eligible_groups = aggregate(seen).where(
        f"support >= {MIN_GROUP_SIZE} OR level = {len(peers)}"
    )
    model = stage(eligible_groups.select("peer_group", "answer"))

    to_predict = units.where(f"stated IS NULL OR {HOLDOUT_CONDITION}")
    for name in level_cols:
        to_predict = to_predict.join(model.toDF(name, f"{name}_answer"), name, "left")
    estimate_cols = [f"{name}_answer" for name in level_cols]
    return to_predict.selectExpr(
        "unit_no",
        "stated",
        "power_kw",
        f"coalesce({', '.join(estimate_cols)}) AS estimate",
        f"{estimate_cols[-1]} AS overall",
    )


def _compute_mode(seen: DataFrame) -> DataFrame:
    mode = F.expr("min_by(target, struct(-units, target)) AS answer")
    return seen.groupBy("level", "peer_group").agg(
        mode, F.expr("sum(units) AS support")
    )


def _compute_median(seen: DataFrame) -> DataFrame:
    window = "PARTITION BY level, peer_group"
    return (
        seen.selectExpr(
            "*",
            f"sum(units) OVER ({window} ORDER BY target) AS reached",
            f"sum(units) OVER ({window}) AS support",
        )
        .where("2 * reached >= support")
        .groupBy("level", "peer_group", "support")
        .agg(F.expr("min(target) AS answer"))
    )


def predict_sectors(solar: DataFrame) -> DataFrame:
    """Predict the usage sector from size and site type for units that are held out or have no sector."""
    peers = [
        ["site_type", _size_class_sql(3)],
        ["site_type", _size_class_sql(1)],
        [_size_class_sql(1)],
        ["site_type"],
    ]
    units = _with_corrected_power(solar).selectExpr(
        "*", "usage_sector AS stated", "usage_sector AS target"
    )
    return _estimate_from_peers(units, peers, _compute_mode).selectExpr(
        "unit_no",
        "stated AS stated_sector",
        "estimate AS predicted_sector",
        "overall AS commonest_sector",
    )


def sector_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the holdout accuracy of the model and of a majority-class baseline."""
    return predictions.where("stated_sector IS NOT NULL").selectExpr(
        "count(*) AS held_out_units",
        "avg(IF(predicted_sector = stated_sector, 1, 0)) AS accuracy",
        "avg(IF(commonest_sector = stated_sector, 1, 0)) AS commonest_accuracy",
    )


def predict_modules(solar: DataFrame) -> DataFrame:
    """Predict held-out and missing module counts from the median module power of units from the same period."""
    year_expr = "year(coalesce(commissioned_on, planned_on, registered_on))"
    peers = [[year_expr], [f"{year_expr} div 4"]]
    # Bin log(modules per kW) in 0.5% steps so that an exact median can be computed from a small histogram.
    target_expr = "IF(module_count > 0, try_cast(round(200 * ln(try_divide(module_count, power_kw))) AS int), NULL)"
    units = _with_corrected_power(solar.where("gross_kw > 0")).selectExpr(
        "*", "module_count AS stated", f"{target_expr} AS target"
    )
    module_count_expr = (
        f"least(greatest(1D, nanvl(power_kw * exp(estimate / 200), 1D)), {2**31 - 1}D)"
    )
    return _estimate_from_peers(units, peers, _compute_median).selectExpr(
        "unit_no",
        "stated AS stated_modules",
        f"{module_count_expr} AS predicted_modules",
    )


def module_error(predictions: DataFrame) -> DataFrame:
    """Return one row with the median relative error on the holdout set."""
    return predictions.where("stated_modules > 0").selectExpr(
        "count(*) AS held_out_units",
        "approx_percentile(abs(predicted_modules - stated_modules) / stated_modules, 0.5) AS median_relative_error",
    )
