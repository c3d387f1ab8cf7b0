"""Referential integrity between exported tables: find orphaned foreign key values and remove their records.

All declared references are checked together. Values are compared as text, which is exact for strings and lets
integers of different widths compare by value.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.functions.routing import table_name
from gridbook.functions.sql import case_when, collection_literal, literal
from gridbook.operators.rows import union_all
from gridbook.sources.records import Records
from gridbook.specs import SpecList
from gridbook.workspace import stage

REFERENCE_JOIN_KEYS = ["target", "value_text"]
REFERENCE_VALUES_TYPE = (
    "array<struct<field_no: int, target: string, value_text: string>>"
)


def get_linked_tables(specs: SpecList) -> list[str]:
    """Return the names of the tables on either side of a foreign key reference."""
    parents = {field.ref_table for spec in specs for field in spec.fields}
    children = specs.having(lambda field: field.ref_table is not None)
    return [name for name in specs.names if name in parents or name in children]


def find_orphan_values(records: Records) -> DataFrame:
    """For each foreign key field, return the values missing from the parent table, with their row counts."""
    specs = records.layout.specs
    field_name = _get_field_attribute(specs, "name")
    ref_table = _get_field_attribute(specs, "ref_table")
    # Pre-aggregate to avoid skew: even a hot key is reduced to one row per field that uses it.
    value_counts = (
        _explode_reference_values(records)
        .groupBy(*REFERENCE_JOIN_KEYS, "table_no", "field_no")
        .agg(F.expr("count(*) AS row_count"))
    )
    return (
        value_counts.selectExpr(
            "*",
            "bool_or(field_no IS NULL) OVER (PARTITION BY target, value_text) AS offered",
        )
        .where("NOT offered")
        .select(
            table_name(specs),
            field_name.alias("field_name"),
            "value_text",
            ref_table,
            "row_count",
        )
    )


def remove_orphans(records: Records) -> tuple[Records, DataFrame]:
    """Remove records with orphaned foreign keys, cascading until no orphans remain.

    Returns the remaining records, and the removed records with their ``round_no`` and first unmatched
    ``field_name``. Each pass after the first checks only the keys removed by the previous pass.
    Those keys are staged, so Spark can broadcast them when they are few and split skewed partitions otherwise.
    """
    specs = records.layout.specs
    origin_cols = list(records.origin)
    records = replace(records, frame=stage(records.without_texts().frame))
    reference_values = stage(_explode_reference_values(records))
    foreign_keys = reference_values.where("field_no IS NOT NULL")
    parent_keys = reference_values.where("field_no IS NULL")

    orphans_by_round: list[DataFrame] = []
    candidate_keys = foreign_keys
    remaining_parent_keys = parent_keys
    while not orphans_by_round or not orphans_by_round[-1].isEmpty():
        missing_keys = stage(
            candidate_keys.select(*REFERENCE_JOIN_KEYS)
            .distinct()
            .join(remaining_parent_keys, REFERENCE_JOIN_KEYS, "left_anti")
        )
        unmatched_df = foreign_keys.join(missing_keys, REFERENCE_JOIN_KEYS, "left_semi")
        if orphans_by_round:
            unmatched_df = unmatched_df.join(
                union_all(orphans_by_round), origin_cols, "left_anti"
            )
        orphans_df = unmatched_df.groupBy(*origin_cols, "table_no").agg(
            F.expr("min(field_no) AS field_no")
        )
        orphans_by_round.append(
            stage(orphans_df.withColumn("round_no", F.lit(len(orphans_by_round) + 1)))
        )
        candidate_keys = parent_keys.join(
            orphans_by_round[-1], origin_cols, "left_semi"
        )
        remaining_parent_keys = parent_keys.join(
            union_all(orphans_by_round), origin_cols, "left_anti"
        )

    removed_df = union_all(orphans_by_round)
    remaining_records = replace(
        records, frame=records.frame.join(removed_df, origin_cols, "left_anti")
    )
    field_name = _get_field_attribute(specs, "name").alias("field_name")
    return remaining_records, removed_df.select(
        table_name(specs), *origin_cols, "round_no", field_name
    )


def _explode_reference_values(records: Records) -> DataFrame:
    """Return one row per foreign or parent key value, with its ``target``. Parent keys have a null ``field_no``."""
    layout = records.layout
    targets = {field.target for spec in layout.tables.values() for field in spec.fields}

    def build_reference_array_sql(table_no: int) -> str:
        spec, entries = layout.tables[table_no], []
        for field_no, field in enumerate(spec.fields):
            value_sql = f"CAST({layout.column_of[table_no][field.name]} AS string)"
            qualified_name = f"{spec.row_tag}.{field.name}"
            if field.target:
                entries.append(f"({field_no}, {literal(field.target)}, {value_sql})")
            if qualified_name in targets:
                entries.append(f"(NULL, {literal(qualified_name)}, {value_sql})")
        return f"CAST(array({', '.join(entries)}) AS {REFERENCE_VALUES_TYPE})"

    references_sql = case_when(
        [
            (f"table_no = {table_no}", build_reference_array_sql(table_no))
            for table_no in layout.tables
        ],
        f"CAST(NULL AS {REFERENCE_VALUES_TYPE})",
    )
    return records.frame.selectExpr(
        *records.origin, "table_no", f"inline({references_sql})"
    ).where("value_text IS NOT NULL")


def _get_field_attribute(specs: SpecList, attribute: str) -> Column:
    """Look up an attribute of the field identified by the ``table_no`` and ``field_no`` columns."""
    values = [[getattr(field, attribute) for field in spec.fields] for spec in specs]
    return F.expr(
        f"{collection_literal(values, 'array<array<string>>')}[table_no][field_no]"
    ).alias(attribute)
