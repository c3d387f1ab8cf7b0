"""Tests for the ML models, using data with known ground truth."""

import pytest
from pyspark.sql import functions as F

from gridbook.analytics import anomalies, estimation, profiles, wind
from gridbook.operators.rows import create_small_df
from gridbook.sources.tables import read_all_units, kept_solar
from tests.support.compare import assert_rows_equal, collect_rows


@pytest.mark.parametrize(
    ("predict", "label", "answer"),
    [
        (estimation.predict_sectors, "usage_sector", "predicted_sector"),
        (estimation.predict_modules, "module_count", "predicted_modules"),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, sample_dir, predict, label, answer
):
    solar_df = kept_solar(spark, str(sample_dir))
    perturbed_df = solar_df.withColumn(
        label, F.expr(f"IF({estimation.HOLDOUT_CONDITION}, 9999S, {label})")
    ).repartition(5)
    assert_rows_equal(
        predict(perturbed_df).select("unit_no", answer),
        collect_rows(predict(solar_df).select("unit_no", answer)),
    )


def test_evaluation_metrics_use_holdout_units(spark):
    sectors_df = create_small_df(
        spark,
        [(1, 1, 2), (2, 2, 2), (None, 1, 2)],
        "stated_sector int, predicted_sector int, commonest_sector int",
    )
    assert_rows_equal(estimation.sector_accuracy(sectors_df), [(2, 1.0, 0.5)])
    modules_df = create_small_df(
        spark,
        [(10, 11.0), (10, 8.0), (1, 9.0), (0, 1.0)],
        "stated_modules int, predicted_modules double",
    )
    assert_rows_equal(estimation.module_error(modules_df), [(3, 0.2)])


def test_injected_anomalies_rank_highest(spark, sample_dir):
    # Inject synthetic errors: watts entered as kilowatts, and swapped coordinates.
    scale_condition = "unit_no LIKE '%11' AND gross_kw > 0"
    swap_condition = "unit_no LIKE '%22' AND longitude < 20"
    units_df = read_all_units(spark, str(sample_dir)).withColumns(
        {
            "planted": F.expr(f"{scale_condition} OR {swap_condition}"),
            "gross_kw": F.expr(f"IF({scale_condition}, 1000, 1) * gross_kw"),
            "longitude": F.expr(f"IF({swap_condition}, latitude, longitude)"),
            "latitude": F.expr(f"IF({swap_condition}, longitude, latitude)"),
        }
    )
    ranks = [
        row.rank_no
        for row in anomalies.rank_anomalies(units_df)
        .join(units_df.where("planted"), ["technology", "unit_no"])
        .collect()
    ]
    assert len(ranks) > 15 and max(ranks) < 0.05 * units_df.count()


@pytest.mark.parametrize("distinct", [1, 5, 6])
def test_rare_size_distributions_form_separate_clusters(spark, distinct):
    distributions = [(1.0, 0.0, 0.0, 0.0)] * 500 + [
        (1 - n / 1000, n / 1000, 0.0, 0.0) for n in range(distinct)
    ]
    clustered_df = profiles.cluster_size_distributions(
        create_small_df(
            spark,
            distributions,
            ", ".join(f"{column} double" for column in profiles.SHARE_COLUMNS),
        )
    )
    centroids = profiles.cluster_centres(clustered_df).collect()
    assert sorted(centroid.cluster_no for centroid in centroids) == list(
        range(min(5, distinct))
    )
    assert sum(centroid.municipalities for centroid in centroids) == len(distributions)


def test_model_name_variants_map_to_canonical_model(spark):
    expected = {
        (1, "NOR-82"): (1, "NOR-82", None, "normalised"),
        (1, "nor 082/2300"): (1, "NOR-82", 2300.0, "normalised"),
        (1, "North Rotor NOR82 - 2,5 MW"): (1, "NOR-82", 2500.0, "normalised"),
        (1, "NOR-83"): (1, "NOR-83", None, "normalised"),
        (1, "NOT-82"): (1, "NOR-82", None, "series_corrected"),
        (None, "NOR82"): (1, "NOR-82", None, "maker_inferred"),
        (99, "NOR - 82"): (1, "NOR-82", None, "maker_inferred"),
        (2, "süd-82"): (2, "SÜD-82", None, "normalised"),
        (2, "ABC-3.6-120"): (2, "ABC-3.6-120", None, "normalised"),
        (2, "abc 3,6 / 107"): (2, "ABC-3.6-107", None, "normalised"),
        (2, "ABC-3.0-101"): (2, "ABC-3.0-101", None, "normalised"),
        (2, "3.4M104"): (2, "3.4-M-104", None, "normalised"),
        (2, "3.2M114"): (2, "3.2-M-114", None, "normalised"),
        (1, "NOR-82 E2"): (1, "NOR-82-E-2", None, "normalised"),
        (None, "old mill?"): (None, "OLD MILL", None, "unparsed"),
    }
    turbines_df = create_small_df(
        spark,
        [*expected, *[(1, "NOR-82")] * 20, (1, None)],
        "manufacturer int, model_name string",
    )
    catalog_df = create_small_df(
        spark, [(1, "North Rotor"), (2, "South Rotor")], "code bigint, label string"
    )
    actual_df = wind.build_canonical_model_lookup(turbines_df, catalog_df).drop(
        "manufacturer_name", "units"
    )
    assert_rows_equal(
        actual_df, [(*spelling, *model) for spelling, model in expected.items()]
    )
