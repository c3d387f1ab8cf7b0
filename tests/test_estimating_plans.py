"""Tests that compare approximations with exact results and evaluate models on holdout data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from statistics import mean, median

import numpy as np

from gridbook.plans import capacity, matching, models, quality
from tests.support.compare import assert_rows_equal, collect_rows

MIN_TRAINING_ROWS = 1000


def is_held_out(unit) -> bool:
    return unit.unit_no.endswith(("0", "5"))


def test_approx_operator_counts(spark, registry):
    operators = defaultdict(list)
    for row in registry.rows("solar_units"):
        if row.state_code is not None and row.operator_no is not None:
            operators[row.state_code, row.export_date].append(row.operator_no)
            operators[row.state_code, None].append(row.operator_no)
    actual = collect_rows(capacity.approx_operator_counts(spark, registry.path))
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*group, len(rows)) for group, rows in operators.items()],
    )
    for state, export_date, _, estimate in actual:
        exact = len(set(operators[state, export_date]))
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_size_quantiles(spark, registry):
    sizes = defaultdict(list)
    for unit in registry.kept_solar:
        if unit.commissioned_on and (unit.gross_kw or 0) > 0:
            sizes[unit.site_type, unit.commissioned_on.year].append(unit.gross_kw)
    actual = collect_rows(capacity.approx_size_quantiles(spark, registry.path))
    assert_rows_equal(
        [row[:3] for row in actual],
        [(*group, len(values)) for group, values in sizes.items()],
    )
    for site, year, n, *estimates in actual:
        values, rank_tol = sorted(sizes[site, year]), 0.01 * n + 1
        assert estimates == sorted(estimates) and set(estimates) <= set(values)
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), estimates):
            assert (
                bisect_left(values, estimate) + 1 - rank_tol
                <= quantile * n
                <= bisect_right(values, estimate) + rank_tol
            )


def test_approx_frequent_values(spark, registry):
    actual = collect_rows(quality.approx_frequent_values(spark, registry.path))
    for column in (
        "operator_no",
        "location_no",
        "municipality_key",
        "postcode",
        "unit_name",
    ):
        exact = Counter(
            vars(row)[column]
            for row in registry.rows("solar_units")
            if vars(row)[column] is not None
        )
        reported, total = {
            value: counts for name, value, *counts in actual if name == column
        }, exact.total()
        assert {
            value for value, count in exact.items() if count >= 0.005 * total
        } <= set(reported)
        for value, (non_null_count, estimate) in reported.items():
            assert (
                non_null_count == total
                and exact[value] >= 0.004 * total
                and abs(estimate - exact[value]) <= 0.001 * total
            )


def test_predict_usage_sector(spark, registry):
    actual = collect_rows(models.predict_usage_sector(spark, registry.path))
    units = registry.kept_solar
    expected = [
        (unit.unit_no, unit.usage_sector)
        for unit in units
        if is_held_out(unit) or unit.usage_sector is None
    ]
    train_counts = Counter(
        unit.usage_sector
        for unit in units
        if not is_held_out(unit) and unit.usage_sector is not None
    )
    assert_rows_equal([row[:2] for row in actual], expected)
    assert {predicted for *_, predicted in actual} <= set(train_counts)
    if train_counts.total() >= MIN_TRAINING_ROWS:
        holdout = [
            (label, predicted) for _, label, predicted in actual if label is not None
        ]
        majority_class = train_counts.most_common(1)[0][0]
        assert (
            mean(y == y_pred for y, y_pred in holdout)
            >= mean(y == majority_class for y, _ in holdout) + 0.1
        )


def test_impute_module_count(spark, registry):
    actual = collect_rows(models.impute_module_count(spark, registry.path))
    units = [unit for unit in registry.kept_solar if (unit.gross_kw or 0) > 0]
    expected = [
        (unit.unit_no, unit.module_count)
        for unit in units
        if is_held_out(unit) or unit.module_count is None
    ]
    assert_rows_equal([row[:2] for row in actual], expected)
    assert all(1 <= predicted < float("inf") for *_, predicted in actual)
    if len(units) - len(expected) >= MIN_TRAINING_ROWS:
        assert (
            median(
                abs(predicted - label) / label
                for _, label, predicted in actual
                if (label or 0) > 0
            )
            <= 0.1
        )


def test_municipality_profiles(spark, registry):
    size_bins = defaultdict(list)
    for unit in registry.kept_solar:
        if unit.municipality_key is not None and (unit.gross_kw or 0) > 0:
            size_bins[unit.municipality_key].append(
                bisect_right([2, 15, 100], unit.gross_kw)
            )
    actual = collect_rows(models.municipality_profiles(spark, registry.path))
    expected = [
        (key, len(bins), *(bins.count(i) / len(bins) for i in range(4)))
        for key, bins in size_bins.items()
    ]
    assert_rows_equal([row[:-1] for row in actual], expected)

    def sum_of_squares(rows) -> float:
        return (
            len(rows) * np.var([row[2:6] for row in rows], axis=0).sum() if rows else 0
        )

    vectors = {row[2:6] for row in actual}
    assert {row[-1] for row in actual} == set(range(min(5, len(vectors))))
    assert len({row[2:] for row in actual}) == len(vectors)
    assert sum(
        sum_of_squares([row for row in actual if row[-1] == i]) for i in range(5)
    ) <= 0.6 * sum_of_squares(actual)


def test_unit_anomaly_scores_rank_every_unit(spark, registry):
    actual = sorted(
        models.unit_anomaly_scores(spark, registry.path).collect(),
        key=lambda row: row.rank_no,
    )
    units = [("solar", u.unit_no) for u in registry.kept_solar] + [
        ("wind", u.unit_no) for u in registry.rows("wind_units")
    ]
    assert_rows_equal([(row.technology, row.unit_no) for row in actual], units)
    assert [row.rank_no for row in actual] == list(range(1, len(units) + 1))
    scores = [row.anomaly_score for row in actual]
    assert scores == sorted(scores, reverse=True) and all(
        0 <= score < float("inf") for score in scores
    )


def test_turbine_model_harmonisation_covers_every_spelling(spark, registry):
    spellings = Counter(
        (u.manufacturer, u.model_name)
        for u in registry.rows("wind_units")
        if u.model_name is not None
    )
    actual_df = matching.turbine_model_harmonisation(spark, registry.path)
    assert_rows_equal(
        actual_df.select("manufacturer", "model_name", "units"),
        [(*spelling, n) for spelling, n in spellings.items()],
    )
