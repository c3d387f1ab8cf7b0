"""Change tracking for units across full exports, based on parsed rows with ``row_id`` and ``export_date``.

Each export is first deduplicated to one row per unit. A unit then has at most one row per export, so
window partitions stay small no matter how often a unit number was duplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.sql import collection_literal, literal, quoted
from gridbook.operators.dedup import drop_sparse_duplicates
from gridbook.operators.rows import create_small_df, union_all
from gridbook.sources.tables import LOAD_COLUMNS


def _get_attribute_columns(df: DataFrame) -> list[str]:
    return [column for column in df.columns if column not in (*LOAD_COLUMNS, "unit_no")]


def _with_adjacent_exports(df: DataFrame) -> DataFrame:
    """Deduplicate by unit and export, and add the ``previous_export`` and ``next_export`` dates."""
    # One row per export date, so this is small enough to broadcast.
    export_dates = (
        df.selectExpr("array_sort(collect_set(export_date)) AS days")
        .selectExpr("days", "posexplode(days) AS (place, export_date)")
        .selectExpr(
            "export_date",
            "get(days, place - 1) AS previous_export",
            "get(days, place + 1) AS next_export",
        )
    )
    deduplicated = drop_sparse_duplicates(
        df.where("unit_no IS NOT NULL"), ["unit_no", "export_date"], "row_id"
    )
    return deduplicated.join(F.broadcast(export_dates), "export_date")


_UNIT_WINDOW = "OVER (PARTITION BY unit_no ORDER BY export_date)"
_IN_PREVIOUS_EXPORT_EXPR = (
    f"lag(export_date) {_UNIT_WINDOW} <=> previous_export AS continued"
)
_IN_NEXT_EXPORT_EXPR = f"lead(export_date) {_UNIT_WINDOW} <=> next_export AS continues"


def diff_exports(df: DataFrame) -> DataFrame:
    """Return units ``added``, ``removed`` or ``changed`` between consecutive exports, with the changed columns."""
    attribute_cols = sorted(_get_attribute_columns(df))
    state_expr = f"struct({', '.join(map(quoted, attribute_cols))})"
    changed_sql = ", ".join(
        f"IF(state.{quoted(c)} <=> earlier.{quoted(c)}, NULL, {literal(c)})"
        for c in attribute_cols
    )
    events_expr = """stack(2,
        export_date, CASE WHEN NOT continued THEN 'added' WHEN changes != '' THEN 'changed' END, nullif(changes, ''),
        next_export, IF(continues, NULL, 'removed'), NULL) AS (export_date, difference, changed_columns)"""
    return (
        _with_adjacent_exports(df)
        .selectExpr(
            "unit_no",
            "export_date",
            "previous_export",
            "next_export",
            f"{state_expr} AS state",
        )
        .selectExpr(
            "*",
            _IN_PREVIOUS_EXPORT_EXPR,
            _IN_NEXT_EXPORT_EXPR,
            f"lag(state) {_UNIT_WINDOW} AS earlier",
        )
        .selectExpr(
            "*",
            f"IF(continued AND earlier IS NOT NULL, concat_ws(',', {changed_sql}), '') AS changes",
        )
        .selectExpr("unit_no", events_expr)
        .where("difference IS NOT NULL")
        .select("export_date", "unit_no", "difference", "changed_columns")
    )


def build_version_history(df: DataFrame, tracked_cols: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per unit and run of consecutive exports with unchanged ``tracked_cols``."""
    unchanged_expr = " AND ".join(
        f"{column} <=> lag({column}) {_UNIT_WINDOW}" for column in tracked_cols
    )
    return (
        _with_adjacent_exports(df)
        .selectExpr("*", _IN_PREVIOUS_EXPORT_EXPR, f"{unchanged_expr} AS same")
        .selectExpr(
            "*",
            f"count_if(previous_export IS NULL OR NOT (continued AND same)) {_UNIT_WINDOW} AS version_no",
        )
        .groupBy(
            "unit_no", F.expr("CAST(version_no AS int) AS version_no"), *tracked_cols
        )
        .agg(
            F.expr("min(export_date) AS valid_from"),
            F.expr("max_by(next_export, export_date) AS valid_to"),
        )
    )


def summarize_column_changes(df: DataFrame) -> DataFrame:
    """Count, per column, the units whose value was ``changed``, ``filled`` or ``cleared`` from first to last row."""
    attribute_cols = _get_attribute_columns(df)
    change_types = ["changed", "filled", "cleared", "unchanged"]
    state_expr = f"struct({', '.join(map(quoted, attribute_cols))})"
    pattern_sql = ", ".join(
        f"CASE WHEN first.{c} <=> last.{c} THEN 3Y WHEN last.{c} IS NULL THEN 2Y "
        f"WHEN first.{c} IS NULL THEN 1Y ELSE 0Y END"
        for c in map(quoted, attribute_cols)
    )
    # There are few distinct change patterns, so count them before exploding to one row per column.
    change_counts = (
        df.where("unit_no IS NOT NULL")
        .groupBy("unit_no")
        .agg(
            F.expr(f"min_by({state_expr}, row_id) AS first"),
            F.expr(f"max_by({state_expr}, row_id) AS last"),
        )
        .groupBy(F.expr(f"array({pattern_sql}) AS pattern"))
        .count()
        .selectExpr(
            f"explode(map_from_arrays({collection_literal(attribute_cols, 'array<string>')}, pattern)) AS (column_name, outcome)",
            "count",
        )
    )
    all_columns = create_small_df(
        df.sparkSession, zip(attribute_cols), "column_name string"
    )
    aggregations = (
        F.expr(f"sum(IF(outcome = {code}, count, 0)) AS {name}")
        for code, name in enumerate(change_types)
    )
    return (
        union_all([change_counts, all_columns])
        .groupBy("column_name")
        .agg(*aggregations)
    )


def find_unreported_deletions(df: DataFrame, deleted: DataFrame) -> DataFrame:
    """Find units that are missing from the latest export and have no deletion notice."""
    latest_export_date = df.selectExpr("max(export_date)").scalar()
    return (
        df.where("unit_no IS NOT NULL")
        .groupBy("unit_no")
        .agg(
            F.expr("min(export_date) AS first_seen"),
            F.expr("max(export_date) AS last_seen"),
            F.expr("CAST(size(collect_set(export_date)) AS bigint) AS exports"),
            F.expr("max_by(operator_no, row_id) AS operator_no"),
            F.expr("max_by(gross_kw, row_id) AS gross_kw"),
        )
        .where(F.col("last_seen") < latest_export_date)
        .join(deleted, "unit_no", "left_anti")
    )
