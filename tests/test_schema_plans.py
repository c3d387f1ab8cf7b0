"""Test schema derivation and drift detection against a document-by-document reference model."""

from collections import Counter
from dataclasses import replace

from gridbook.functions.conversion import SQL_TYPES
from gridbook.jobs.derive_specs import assess_spec_change_impact
from gridbook.plans import schemas
from gridbook.sources.tables import STORED_TABLES
from gridbook.specs import SpecList
from tests.support.compare import assert_rows_equal
from tests.support.documents import (
    MOVES,
    OWNERS,
    PLANTS,
    SPECS,
    make_files_df,
    make_full_export,
)
from tests.support.model import Registry


def compute_expected_findings(registry, release_schemas) -> set[tuple]:
    key_by_root = {spec.root_tag: spec.key_field for spec in registry.specs}
    release_roots = {schema.root_tag for schema in release_schemas}
    return (
        {(root, "add", None) for root in release_roots - set(key_by_root)}
        | {
            (root, "remove", key_by_root[root])
            for root in set(key_by_root) - release_roots
        }
        | {
            (s.root_tag, "key_not_a_field", key_by_root[s.root_tag])
            for s in release_schemas
            if key_by_root.get(s.root_tag) not in (None, *s.types)
        }
    )


def test_xsd_field_table(spark, registry):
    expected = [
        (s.xsd_id, s.release_id, s.root_tag, s.row_tag, name, position, xsd_type)
        for s in registry.sound_schemas
        for position, (name, xsd_type) in enumerate(s.types.items(), 1)
    ]
    assert_rows_equal(schemas.xsd_field_table(spark, registry.path), expected)


def test_bundles_are_filtered_before_schema_parsing(spark, sample_dir, capsys):
    schemas.xsd_field_table(spark, str(sample_dir)).explain()
    after_parsing, _, before_parsing = capsys.readouterr().out.partition("MapInArrow")
    assert "LeftSemi" in before_parsing and "Join" not in after_parsing


def test_spec_list_drift(spark, registry):
    expected = [
        (release_id, *finding)
        for release_id, release_schemas in registry.releases.items()
        if release_schemas is not None
        and all(schema.types for schema in release_schemas)
        for finding in compute_expected_findings(registry, release_schemas)
    ]
    assert_rows_equal(schemas.spec_list_drift(spark, registry.path), expected)


def test_spec_field_drift(spark, registry):
    declared_types = {spec.root_tag: spec.types for spec in registry.specs}
    expected = []
    for schema in (
        schema for schema in registry.sound_schemas if schema.root_tag in declared_types
    ):
        for name in {*schema.types, *declared_types[schema.root_tag]}:
            old_type = declared_types[schema.root_tag].get(name)
            new_type = schema.types.get(name)
            if old_type != new_type:
                finding = (
                    "added"
                    if old_type is None
                    else "dropped" if new_type is None else "retyped"
                )
                expected.append(
                    (
                        schema.xsd_id,
                        schema.release_id,
                        schema.root_tag,
                        name,
                        finding,
                        old_type,
                        new_type,
                    )
                )
    assert_rows_equal(schemas.spec_field_drift(spark, registry.path), expected)


def test_xsd_to_specs(spark, registry):
    expected = []
    for release_id, release_schemas in registry.releases.items():
        invalid_count = sum(not schema.types for schema in release_schemas or [])
        if release_schemas is None:
            outcome = "no_bundle"
        else:
            outcome = (
                "broken"
                if invalid_count
                else (
                    "drift"
                    if compute_expected_findings(registry, release_schemas)
                    else "saved"
                )
            )
        field_counts = (
            {schema.root_tag: len(schema.types) for schema in release_schemas}
            if outcome == "saved"
            else {}
        )
        expected.append(
            (
                release_id,
                len(release_schemas or []),
                invalid_count,
                outcome,
                len(field_counts),
                sum(field_counts.values()),
            )
        )
    assert_rows_equal(schemas.xsd_to_specs(spark, registry.path), expected)


def test_enumeration_violations(spark, registry):
    allowed_values = {
        (schema.row_tag, *pair)
        for schema in registry.sound_schemas
        for pair in schema.allowed
    }
    enum_fields = {entry[:2] for entry in allowed_values}
    violations = Counter(
        (row_tag, name, value)
        for row_tag, table in (("SolarUnit", "solar_units"), ("WindUnit", "wind_units"))
        for row in registry.rows(table)
        for name, value in vars(row).items()
        if type(value) is int
        and (row_tag, name) in enum_fields
        and (row_tag, name, str(value)) not in allowed_values
    )
    assert_rows_equal(
        schemas.enumeration_violations(spark, registry.path),
        [(*code, n) for code, n in violations.items()],
    )


def get_latest_schemas(registry) -> dict:
    releases = [
        release
        for _, release in sorted(registry.releases.items())
        if release and all(s.types for s in release)
    ]
    compatible_releases = [
        release
        for release in releases
        if not compute_expected_findings(registry, release)
    ]
    return {
        schema.root_tag: schema
        for release in compatible_releases[-1:]
        for schema in release
    }


def with_derived_schemas(registry, derived_schemas) -> Registry:
    updated_registry = Registry(registry.folder)
    for spec in updated_registry.specs:
        schema = derived_schemas.get(spec.root_tag, spec)
        spec.row_tag, spec.types = schema.row_tag, schema.types
    return updated_registry


def test_spec_adoption_trial(spark, registry):
    pairs = zip(
        registry.records,
        with_derived_schemas(registry, get_latest_schemas(registry)).records,
    )
    changes = Counter(
        (a.table, a.fault or "sound", b.fault or "sound")
        for a, b in pairs
        if a.fault != b.fault
    )
    assert_rows_equal(
        schemas.spec_adoption_trial(spark, registry.path),
        [(*change, n) for change, n in changes.items()],
    )


def test_renaming_row_tag_invalidates_all_table_records(spark):
    proposed_specs = SpecList([OWNERS, replace(PLANTS, row_tag="PowerPlant"), MOVES])
    impact_df = assess_spec_change_impact(
        make_files_df(spark, make_full_export("owner", "abc")), SPECS, proposed_specs
    )
    assert_rows_equal(impact_df, [("Plant", "sound", "wrong_tag", 3)])


def test_docs_to_database(spark, registry):
    derived_schemas = get_latest_schemas(registry)
    expected = []
    updated_registry = with_derived_schemas(registry, derived_schemas)
    for spec in updated_registry.specs:
        spec.types = {
            name: xsd_type.replace("dateTime", "dayOrTime")
            for name, xsd_type in spec.types.items()
        }
    for spec in updated_registry.specs if derived_schemas else []:
        schema, loaded_records = derived_schemas[spec.root_tag], updated_registry.kept(
            spec.row_tag
        )
        invalid_count = sum(
            bool(record.fault)
            for record in updated_registry.records
            if record.table == spec.row_tag
        )
        for position, (name, xsd_type) in enumerate(schema.types.items(), 1):
            column = (
                name,
                position,
                SQL_TYPES[xsd_type],
                name == spec.key_field,
                sum(r[name] is not None for r in loaded_records),
            )
            expected.append(
                (
                    schema.release_id,
                    spec.root_tag,
                    spec.row_tag,
                    *column,
                    len(loaded_records),
                    invalid_count,
                )
            )
    assert_rows_equal(schemas.docs_to_database(spark, registry.path), expected)


def test_migrate_database(spark, registry):
    derived_schemas = get_latest_schemas(registry)
    report = schemas.migrate_database(spark, registry.path).collect()
    stored_rows = {
        table.row_tag: registry.rows(name) for name, table in STORED_TABLES.items()
    }
    stored_rows["SolarUnit"] = registry.kept_solar
    assert {row.table_name for row in report} == set(
        stored_rows if derived_schemas else []
    )
    root_tags = {spec.row_tag: spec.root_tag for spec in registry.specs}
    for row in report:
        types = derived_schemas[root_tags[row.table_name]].types
        values = [
            vars(stored_row).get(row.column_name)
            for stored_row in stored_rows[row.table_name]
        ]
        assert row.row_count == len(values) and (row.blocked or not row.misfits)
        assert (row.change == "dropped") == (row.column_name not in types)
        assert (row.column_no is None) == (
            row.change == ("added" if row.blocked else "dropped")
        )
        assert row.filled_count == (row.column_no and len(values) - values.count(None))
        if row.column_no and not row.blocked:
            assert list(types)[row.column_no - 1] == row.column_name
            assert row.column_type == SQL_TYPES[types[row.column_name]]
