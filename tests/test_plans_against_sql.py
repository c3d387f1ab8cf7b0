"""Verify that each plan with a matching ``*_SQL`` constant returns the same result as that SQL in DuckDB."""

import inspect
from functools import partial
from unittest.mock import patch

import pytest

from gridbook.cli import get_plans
from gridbook.database import Database
from gridbook.operators import components
from tests.support.compare import assert_rows_equal

PLANS = get_plans()
SQL_BY_PLAN = {
    name: getattr(inspect.getmodule(plan), f"{name.upper()}_SQL", None)
    for name, plan in PLANS.items()
}


@pytest.mark.parametrize("name", [name for name in PLANS if SQL_BY_PLAN[name]])
def test_plan_equals_its_sql(spark, registry, name):
    result = get_plans()[name](spark, registry.path)
    expected = registry.sql(SQL_BY_PLAN[name])
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())


@pytest.mark.parametrize(
    "name", ["connected_locations", "wind_park_clusters", "company_groups"]
)
def test_distributed_connected_components_match_sql(spark, registry, name, monkeypatch):
    monkeypatch.setattr(
        components,
        "connected_components",
        partial(components.connected_components, last_edges=3),
    )
    test_plan_equals_its_sql(spark, registry, name)


def count_full_row_shuffles(df) -> int:
    def count_shuffles(node) -> int | None:
        """Count shuffles above the full-row scan, or return None if a semi join filters its rows first."""
        if node.children().isEmpty():
            return 0 if "unit_name" in node.schema().toDDL() else None
        child_shuffles = count_shuffles(node.children().head())
        if (
            child_shuffles is None
            or "LeftSemi" in node.simpleString(5)
            and not child_shuffles
        ):
            return None
        return child_shuffles + (node.nodeName() == "Exchange")

    return count_shuffles(df._jdf.queryExecution().executedPlan().initialPlan()) or 0


@pytest.mark.parametrize(
    ("name", "shuffles"), [("export_diff", 1), ("key_violations", 0)]
)
def test_avoids_unnecessary_full_row_shuffles(spark, sample_dir, name, shuffles):
    assert count_full_row_shuffles(PLANS[name](spark, str(sample_dir))) == shuffles


def test_deduplication_shuffles_once_preserves_columns_and_logs_null_keys(
    spark, sample_dir, reopened
):
    with patch.object(
        Database, "save", autospec=True, side_effect=Database.save
    ) as save_spy:
        PLANS["first_row_wins"](spark, str(sample_dir))
    _, _, deduplicated_df, _ = save_spy.call_args.args
    assert count_full_row_shuffles(deduplicated_df) == 1

    database = reopened()
    source_df = spark.read.parquet(str(sample_dir / "solar_units.parquet"))
    assert set(database.read("solar_units").columns) == {
        *source_df.columns,
        "ignored_rows",
    }
    null_key_rows = source_df.where("unit_no IS NULL").select("row_id").collect()
    assert null_key_rows and sorted(
        database.logs.read("solar_units_null_keys").select("row_id").collect()
    ) == sorted(null_key_rows)
