"""Row numbers, running totals and lag values for groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.operators.skew import ROWS_PER_SALT, find_hot_buckets
from gridbook.workspace import materialize


def with_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number_col: str,
    running_totals: Mapping[str, str] | None = None,
    previous: Mapping[str, str] | None = None,
    measured_on: DataFrame | None = None,
    tolerated: int = ROWS_PER_SALT,
) -> DataFrame:
    """Add window columns partitioned by ``keys`` (global if empty) and sorted ascending by ``order_by``.

    ``row_number_col`` is 1-based. ``running_totals`` and ``previous`` map output names to source columns, adding
    the sum over all preceding rows and the previous row's value respectively. ``order_by`` must have no ties.

    If there are hot keys, rows are range-partitioned and processed in parallel, and each range is then offset
    by the totals of the preceding ranges. Pass ``measured_on`` to measure group sizes on a cheaper proxy
    for ``df``, which is otherwise read more than once.
    """
    totals, previous = dict(running_totals or {}), dict(previous or {})
    if keys and not find_hot_buckets(
        df if measured_on is None else measured_on, keys, tolerated
    ):
        return _apply_sequence_window(
            df, keys, order_by, row_number_col, totals, previous
        )

    group_expr = f"struct({', '.join(keys) or '0'})"
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).selectExpr(
            "*", f"{group_expr} AS _group", "spark_partition_id() AS _range"
        )
    )
    range_stats_df = partitioned_df.groupBy("_group", "_range").agg(
        F.expr("count(*) AS _rows"),
        *(F.expr(f"sum({column}) AS {name}") for name, column in totals.items()),
        *(
            F.expr(f"max_by({column}, struct({', '.join(order_by)})) AS {name}")
            for name, column in previous.items()
        ),
    )
    offset_cols = {f"_carried_{name}": name for name in ["_rows", *totals]}
    lag_cols = {f"_carried_{name}": name for name in previous}
    # Only a range's first group can start in an earlier range, so at most one row per range is broadcast.
    carryover_df = (
        _apply_sequence_window(
            range_stats_df, ["_group"], ["_range"], "_range_no", offset_cols, lag_cols
        )
        .where("_range_no > 1")
        .select("_group", "_range", *offset_cols, *lag_cols)
    )
    return (
        _apply_sequence_window(
            partitioned_df,
            ["_group", "_range"],
            order_by,
            row_number_col,
            totals,
            previous,
        )
        .join(F.broadcast(carryover_df), ["_group", "_range"], "left")
        .selectExpr(
            *df.columns,
            f"{row_number_col} + coalesce(_carried__rows, 0) AS {row_number_col}",
            *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in totals),
            *(
                f"IF({row_number_col} = 1, _carried_{name}, {name}) AS {name}"
                for name in previous
            ),
        )
    )


def _apply_sequence_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_number_col: str,
    totals: Mapping[str, str],
    previous: Mapping[str, str],
) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    preceding_window = f"{window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return df.selectExpr(
        "*",
        f"CAST(row_number() OVER ({window}) AS bigint) AS {row_number_col}",
        *(
            f"coalesce(sum({column}) OVER ({preceding_window}), 0) AS {name}"
            for name, column in totals.items()
        ),
        *(
            f"lag({column}) OVER ({window}) AS {name}"
            for name, column in previous.items()
        ),
    )
