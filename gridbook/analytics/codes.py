"""Lookups of coded columns in the registry's catalog (``code``, ``label``, ``category_code``)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.sql import unpivot_sql
from gridbook.functions.values import split_distinct, total
from gridbook.workspace import stage


def with_labels(
    units: DataFrame, catalog: DataFrame, label_columns: Mapping[str, str]
) -> DataFrame:
    """Add a label column for each coded column in ``label_columns``. Codes missing from the catalog map to null."""
    lookup = catalog.select("code", "label")
    for code_col, label_col in label_columns.items():
        units = units.withColumn("code", F.col(code_col).cast("bigint")).join(
            lookup.toDF("code", label_col), "code", "left"
        )
    return units.drop("code")


def with_list_labels(
    units: DataFrame, catalog: DataFrame, code_col: str, label_col: str
) -> DataFrame:
    """Add the labels for a comma-separated list of codes, sorted by code.

    Each distinct list is decoded once. The result is staged so that Spark can broadcast it if it is small,
    or otherwise split skewed partitions in the join.
    """
    lookup = catalog.selectExpr(
        "CAST(code AS string) AS entry", "struct(code, label) AS known"
    )
    decoded = (
        units.select(code_col)
        .distinct()
        .withColumn("entry", F.explode(split_distinct(code_col)))
        .join(lookup.where("known.label IS NOT NULL"), "entry")
        .groupBy(code_col)
        .agg(
            F.expr(
                f"array_join(array_sort(collect_list(known)).label, ', ') AS {label_col}"
            )
        )
    )
    return units.join(stage(decoded), code_col, "left")


def summarize_code_usage(
    units: DataFrame, catalog: DataFrame, categories: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return unit count and capacity for each code used in ``columns``, with its label and category name."""
    code_exprs = {column: f"CAST({column} AS bigint)" for column in columns}
    return (
        units.selectExpr("gross_kw", unpivot_sql(code_exprs, "field_name", "code"))
        .where("code IS NOT NULL")
        .groupBy("field_name", "code")
        .agg(F.expr("count(*) AS units"), total("gross_kw").alias("gross_kw"))
        .join(catalog, "code", "left")
        .join(categories, "category_code", "left")
        .select("field_name", "code", "label", "category_name", "units", "gross_kw")
    )
