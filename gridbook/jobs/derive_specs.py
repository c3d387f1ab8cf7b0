"""Keep the declared specs in sync with the schemas published by the registry."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, IntegerType, ShortType

from gridbook.database import Database
from gridbook.functions.routing import table_name
from gridbook.functions.sql import literal, quoted, unpivot_sql
from gridbook.operators.rows import union_all
from gridbook.operators.skew import salted_join
from gridbook.sources.files import FILE_ORIGIN_COLUMNS, scan_files
from gridbook.sources.schemas import (
    select_schema_bundles,
    parse_bundle_schemas,
    explode_schema_fields,
)
from gridbook.specs import SpecList, TableList, tables_to_df
from gridbook.workspace import map_concurrently, materialize

DERIVED_SPECS = "derived_specs"
LIST_DRIFT = "list_drift"
RELEASES = "releases"


def _build_declarations(schemas: DataFrame, specs: TableList) -> DataFrame:
    """Return the declarations with a broadcast hint. They are configuration, whose size is checked on read."""
    return F.broadcast(tables_to_df(schemas.sparkSession, specs).drop("row_tag"))


def list_drift(documents: DataFrame, specs: TableList) -> DataFrame:
    """Report table list drift per usable release: tables to ``add`` or ``remove``, and keys missing from a schema."""
    return _select_drift_findings(_validate_root_tags(documents, specs))


def detect_field_drift(documents: DataFrame, specs: SpecList) -> DataFrame:
    """Return the fields ``added``, ``dropped`` or ``retyped`` in each valid schema of a declared table."""
    schemas = parse_bundle_schemas(documents).where("problem IS NULL")
    type_pairs_expr = """map_zip_with(
        map_from_arrays(field_list.field_name, field_list.xsd_type),
        map_from_arrays(fields.field_name, fields.xsd_type),
        (name, declared, derived) -> named_struct('declared_type', declared, 'derived_type', derived))"""
    finding_expr = "CASE WHEN declared_type IS NULL THEN 'added' WHEN derived_type IS NULL THEN 'dropped' ELSE 'retyped' END"
    id_columns = ["xsd_id", "release_id", "root_tag"]
    return (
        schemas.join(_build_declarations(schemas, specs), "root_tag")
        .selectExpr(*id_columns, f"explode({type_pairs_expr}) AS (field_name, types)")
        .select("*", "types.*")
        .where("declared_type IS DISTINCT FROM derived_type")
        .selectExpr(
            *id_columns,
            "field_name",
            f"{finding_expr} AS finding",
            "declared_type",
            "derived_type",
        )
    )


def derive_specs(
    documents: DataFrame, specs: TableList, database: Database
) -> DataFrame:
    """Save the specs of each release that matches the declared table list, and return every release's outcome.

    A release is saved in full or not at all. ``derived_specs`` has the columns that ``SpecList.from_frame``
    reads, plus ``release_id``. Load order, primary keys and foreign keys come from the declarations because
    the schemas do not define them; a list of just root tags and keys is sufficient. ``list_drift`` reports
    what must change before another release can be saved.
    """
    findings = _validate_root_tags(documents, specs)
    outcomes = findings.groupBy("release_id", "outcome").agg(
        F.expr("sum(schema_files) AS schema_files"),
        F.expr("sum(broken_files) AS broken_files"),
        F.expr("count_if(outcome = 'saved') AS specs_saved"),
        F.expr("sum(IF(outcome = 'saved', size(latest.fields), 0)) AS fields_saved"),
    )
    declared_field_expr = (
        "get(filter(field_list, declared -> declared.field_name = f.field_name), 0)"
    )
    field_expr = f"struct(f.field_name, f.xsd_type, {declared_field_expr}.ref_table AS ref_table, {declared_field_expr}.ref_field AS ref_field)"
    derived_specs = (
        findings.where("outcome = 'saved'")
        .select("release_id", "root_tag", "latest.row_tag", "latest.fields")
        .join(_build_declarations(findings, specs), "root_tag")
        .selectExpr(
            "release_id",
            "spec_no",
            "root_tag",
            "row_tag",
            "key_field",
            f"transform(fields, f -> {field_expr}) AS field_list",
        )
    )
    tables = {
        DERIVED_SPECS: derived_specs,
        LIST_DRIFT: _select_drift_findings(findings),
        RELEASES: outcomes.select(
            "release_id",
            "schema_files",
            "broken_files",
            "outcome",
            "specs_saved",
            "fields_saved",
        ),
    }
    map_concurrently(
        database.spark, lambda name: database.save(name, tables[name]), tables
    )
    return database.read(RELEASES)


def get_latest_specs(database: Database) -> SpecList:
    """Return the specs of the highest ``release_id`` saved by ``derive_specs``, or an empty list if there is none."""
    derived_specs = database.read(DERIVED_SPECS)
    return SpecList.from_frame(
        derived_specs.where(
            F.col("release_id") == derived_specs.selectExpr("max(release_id)").scalar()
        )
    )


def assess_spec_change_impact(
    files: DataFrame, current_specs: SpecList, proposed_specs: SpecList
) -> DataFrame:
    """Count the records whose validation result would change under ``proposed_specs``, by table and old and new result.

    A result is a record error code or ``sound`` (valid). Specs are matched by root tag, and a table keeps its
    current name even if its row tag would change. Only the tables whose spec would change are parsed.
    """
    changed_root_tags = {
        spec.root_tag for spec in proposed_specs if spec not in current_specs
    }

    def validate_records(specs: SpecList, result_column: str) -> DataFrame:
        tables = [spec.row_tag for spec in specs if spec.root_tag in changed_root_tags]
        records = scan_files(files, specs, tables).frame.where("record_no > 0")
        return records.select(
            *FILE_ORIGIN_COLUMNS,
            table_name(specs),
            F.expr(f"coalesce(fault, 'sound') AS {result_column}"),
        )

    return (
        validate_records(current_specs, "current_verdict")
        .join(
            validate_records(proposed_specs, "proposed_verdict")
            .drop("table_name")
            .hint("merge"),
            list(FILE_ORIGIN_COLUMNS),
        )
        .where("current_verdict != proposed_verdict")
        .groupBy("table_name", "current_verdict", "proposed_verdict")
        .agg(F.expr("count(*) AS records"))
    )


def _validate_root_tags(documents: DataFrame, specs: TableList) -> DataFrame:
    """Return one row per release and declared or discovered root tag, with its ``finding`` and release ``outcome``."""
    bundles = select_schema_bundles(documents)
    schemas = parse_bundle_schemas(documents, bundles)
    declared_keys = _build_declarations(schemas, specs).selectExpr(
        "root_tag", "key_field", "true AS declared"
    )
    expected_root_tags = bundles.select(
        "release_id",
        "bundle_name",
        F.explode(F.lit([spec.root_tag for spec in specs])).alias("root_tag"),
    )
    finding_expr = """CASE
        WHEN declared IS NULL THEN 'add' WHEN schema_files = 0 THEN 'remove'
        WHEN lacks_key THEN 'key_not_a_field' END"""
    findings = materialize(
        union_all([schemas, expected_root_tags])
        .join(declared_keys, "root_tag", "left")
        .groupBy("release_id", "root_tag", "key_field", "declared")
        .agg(
            F.expr("count(bundle_name) > 0 AS bundled"),
            F.expr("count(xsd_id) AS schema_files"),
            F.expr("count(problem) AS broken_files"),
            F.expr(
                "bool_or(NOT array_contains(fields.field_name, key_field)) AS lacks_key"
            ),
            F.expr("max_by(struct(row_tag, fields), xsd_id) AS latest"),
        )
        .selectExpr("*", f"{finding_expr} AS finding")
    )
    outcome_expr = """CASE
        WHEN NOT bool_or(bundled) THEN 'no_bundle' WHEN sum(broken_files) > 0 THEN 'broken'
        WHEN count(finding) > 0 THEN 'drift' ELSE 'saved' END"""
    return salted_join(
        findings,
        findings.groupBy("release_id").agg(F.expr(f"{outcome_expr} AS outcome")),
        ["release_id"],
    )


def _select_drift_findings(findings: DataFrame) -> DataFrame:
    drift_findings = findings.where("outcome = 'drift' AND finding IS NOT NULL")
    return drift_findings.select("release_id", "root_tag", "finding", "key_field")


def find_unlisted_codes(
    documents: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find codes in ``tables`` (keyed by row tag) that no valid schema of any release enumerates for their field."""
    field_key = ["table_name", "field_name"]
    allowed_codes = materialize(
        explode_schema_fields(
            parse_bundle_schemas(documents).where(F.col("row_tag").isin(*tables))
        )
        .selectExpr(
            "row_tag AS table_name",
            "field_name",
            "explode(array_compact(allowed)) AS code_text",
        )
        .distinct()
    )

    def unpivot_codes(name: str, df: DataFrame) -> DataFrame:
        integer_columns = [
            f.name
            for f in df.schema
            if isinstance(f.dataType, (ByteType, ShortType, IntegerType))
        ]
        cast_exprs = {
            column: f"CAST({quoted(column)} AS bigint)" for column in integer_columns
        }
        return df.selectExpr(
            f"{literal(name)} AS table_name",
            unpivot_sql(cast_exprs, "field_name", "code"),
        )

    return (
        union_all(unpivot_codes(*table) for table in tables.items())
        .where("code IS NOT NULL")
        .groupBy(*field_key, "code")
        .agg(F.expr("count(*) AS row_count"))
        .selectExpr("*", "CAST(code AS string) AS code_text")
        .join(allowed_codes, [*field_key, "code_text"], "left_anti")
        .join(allowed_codes.select(*field_key).distinct(), field_key, "left_semi")
        .select(*field_key, "code", "row_count")
    )
