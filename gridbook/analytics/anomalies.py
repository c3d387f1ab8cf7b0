"""Anomaly ranking of units by how far their self-reported values deviate from their peer group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.sql import collection_literal
from gridbook.operators.ordering import with_sequence_columns
from gridbook.workspace import materialize

# Metric name -> (SQL expression, minimum standard deviation). Most units have identical values for some
# metrics, so without a minimum a harmless deviation would get an infinite score.
ANOMALY_METRICS = {
    "power": ("ln(gross_kw)", 0.5),
    "power_not_positive": ("IF(gross_kw <= 0, 1, 0)", 0.03),
    "net_to_gross": ("ln(try_divide(net_kw, gross_kw))", 0.1),
    "net_above_gross": ("greatest(ln(try_divide(net_kw, gross_kw)), 0)", 0.02),
    "inverter_to_gross": ("ln(try_divide(inverter_kw, gross_kw))", 0.15),
    "power_per_module": ("ln(try_divide(gross_kw, module_count))", 0.25),
    "power_per_hectare": ("ln(try_divide(gross_kw, area_ha))", 0.25),
    "power_per_rotor_area": (
        "ln(try_divide(gross_kw, pow(rotor_diameter_m, 2)))",
        0.15,
    ),
    "hub_to_rotor": ("ln(try_divide(hub_height_m, rotor_diameter_m))", 0.1),
    "longitude": ("longitude", 2.0),
    "latitude": ("latitude", 2.0),
    "ends_before_start": ("IF(decommissioned_on < commissioned_on, 1, 0)", 0.05),
}
PEER_GROUP_EXPR = "concat_ws('/', technology, site_type, siting)"
MIN_GROUP_SIZE = 30

# Interquartile range (IQR) of the standard normal distribution.
NORMAL_IQR = 1.349


def rank_anomalies(units: DataFrame) -> DataFrame:
    """Return each unit's ``anomaly_score``, ``main_reason`` and ``rank_no``, where 1 is the most anomalous.

    Each metric is standardized using its median and IQR, which are robust to outliers. These are computed
    per technology and kind of site, falling back to technology alone for small peer groups. The score is
    the Euclidean norm of the unit's robust z-scores.
    """
    metrics_sql = ", ".join(
        f"nanvl(CAST({expr} AS double), NULL)" for expr, _ in ANOMALY_METRICS.values()
    )
    units = materialize(
        units.selectExpr(
            "technology",
            "unit_no",
            f"{PEER_GROUP_EXPR} AS peers",
            f"array({metrics_sql}) AS measured",
        )
    )

    quartile_exprs = (
        f"approx_percentile(measured[{index}], array(0.25, 0.5, 0.75), 1000)"
        for index in range(len(ANOMALY_METRICS))
    )
    peer_stats = materialize(
        units.groupingSets(
            [["technology", "peers"], ["technology"]], "technology", "peers"
        )
        .agg(
            F.expr(f"array({', '.join(quartile_exprs)}) AS quartiles"),
            F.expr("count(*) AS units"),
        )
        .where(f"peers IS NULL OR units >= {MIN_GROUP_SIZE}")
    )
    min_stddevs = collection_literal(
        [min_stddev for _, min_stddev in ANOMALY_METRICS.values()], "array<double>"
    )
    stddev_expr = f"greatest((q[2] - q[0]) / {NORMAL_IQR}D, {min_stddevs}[i])"
    z_score_expr = f"coalesce(nanvl(abs(measured[i] - q[1]) / {stddev_expr}, NULL), 0)"
    z_scores_expr = (
        f"transform(coalesce(quartiles, fallback), (q, i) -> {z_score_expr})"
    )
    reason_expr = f"{collection_literal(list(ANOMALY_METRICS), 'array<string>')}[array_position(deviations, array_max(deviations)) - 1]"
    # A 16-bit site code bounds the number of peer groups per technology, so the statistics are safe to broadcast.
    scored = (
        units.join(
            F.broadcast(peer_stats.select("peers", "quartiles")), "peers", "left"
        )
        .join(
            F.broadcast(
                peer_stats.where("peers IS NULL").selectExpr(
                    "technology", "quartiles AS fallback"
                )
            ),
            "technology",
        )
        .selectExpr("technology", "unit_no", f"{z_scores_expr} AS deviations")
        .selectExpr(
            "technology",
            "unit_no",
            "-sqrt(aggregate(deviations, 0D, (sum, d) -> sum + d * d)) AS falling",
            f"{reason_expr} AS main_reason",
        )
    )
    ranked = with_sequence_columns(
        scored, [], ["falling", "technology", "unit_no"], "rank_no"
    )
    return ranked.selectExpr(
        "technology", "unit_no", "-falling AS anomaly_score", "main_reason", "rank_no"
    )
