"""Plans for training models on the unit tables and writing and logging their summary reports."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.analytics import anomalies, estimation, profiles
from gridbook.plans.wiring import write_report
from gridbook.sources.tables import read_all_units, kept_solar


def predict_usage_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the usage sector for unlabelled and holdout solar units, and report holdout accuracy."""
    predictions_df = estimation.predict_sectors(kept_solar(spark, data_dir))
    write_report("sector_accuracy", estimation.sector_accuracy(predictions_df))
    return predictions_df.drop("commonest_sector")


def impute_module_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the module count for unlabelled and holdout solar units, and report holdout error."""
    predictions_df = estimation.predict_modules(kept_solar(spark, data_dir))
    write_report("module_error", estimation.module_error(predictions_df))
    return predictions_df


def municipality_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities by solar unit size distribution, and report cluster centres and sizes."""
    clustered_df = profiles.cluster_size_distributions(
        profiles.compute_size_distribution(kept_solar(spark, data_dir))
    )
    write_report("cluster_centres", profiles.cluster_centres(clustered_df))
    return clustered_df


def unit_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all solar and wind units by anomaly score, with the main reason for each score."""
    return anomalies.rank_anomalies(read_all_units(spark, data_dir))
