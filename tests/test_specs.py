"""Test reading, validating and deriving table specs."""

import pytest

from gridbook.errors import SpecError
from gridbook.jobs.derive_specs import DERIVED_SPECS, derive_specs
from gridbook.sources.tables import read_declared_specs, read_table
from gridbook.specs import FieldSpec, SpecList, TableSpec, read_specs
from tests.support.documents import OWNERS, SPECS


@pytest.mark.parametrize(
    "declare",
    [
        lambda: FieldSpec("a", "long"),
        lambda: TableSpec("As", "A", ()),
        lambda: TableSpec("As", "../A", (FieldSpec("a"),)),
        lambda: TableSpec("As", "A", (FieldSpec("a"),), key="A"),
        lambda: TableSpec("As", "A", (FieldSpec("a"), FieldSpec("A"))),
        lambda: SpecList([OWNERS, OWNERS]),
        lambda: SPECS.named("owner"),
    ],
)
def test_invalid_specs_raise_spec_error(declare):
    with pytest.raises(SpecError):
        declare()


def test_specs_round_trip_through_parquet(spark, tmp_path):
    SPECS.to_frame(spark).orderBy("root_tag").write.parquet(str(tmp_path / "specs"))
    assert list(read_specs(spark, str(tmp_path / "specs"))) == list(SPECS)


def test_read_specs_from_yaml(spark, tmp_path):
    pytest.importorskip("yaml")
    (tmp_path / "index.yaml").write_text(
        "- {spec: a.yaml, primary: id}\n- spec: b.yaml\n"
    )
    (tmp_path / "a.yaml").write_text(
        "root: Owners\nelement: Owner\nfields: [{name: id, xsd: short}, {name: name}]\n"
    )
    (tmp_path / "b.yaml").write_text(
        "root: Moves\nelement: Move\nfields:\n"
        "- {name: plant, references: {table: Plant, column: 'no'}}\n- {name: at, xsd: dateTime}\n"
    )
    assert list(read_specs(spark, str(tmp_path / "index.yaml"))) == [
        SPECS.named("Owner"),
        SPECS.named("Move"),
    ]


def test_derived_specs_preserve_declared_order_keys_and_references(
    spark, sample_dir, database
):
    declared_specs = read_declared_specs(spark, str(sample_dir))
    outcomes_df = derive_specs(
        read_table(spark, str(sample_dir), "xsd_files"), declared_specs, database
    )
    saved_release_ids = {
        row.release_id for row in outcomes_df.where("outcome = 'saved'").collect()
    }
    derived_df = database.read(DERIVED_SPECS)
    assert (
        saved_release_ids
        and {row.release_id for row in derived_df.collect()} == saved_release_ids
    )

    def get_constraints(specs: SpecList) -> list:
        return [
            (
                spec.root_tag,
                spec.key,
                [(f.name, f.ref_table) for f in spec.fields if f.ref_table],
            )
            for spec in specs
        ]

    assert get_constraints(
        SpecList.from_frame(derived_df.where(f"release_id = {min(saved_release_ids)}"))
    ) == get_constraints(declared_specs)
