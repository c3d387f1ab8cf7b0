"""End-to-end tests for the CLI commands."""

from gridbook.cli import main
from gridbook.jobs.export import read_export
from gridbook.jobs.load_files import read_quarantine
from gridbook.specs import read_specs
from tests.support.compare import assert_rows_equal
from tests.support.documents import SPECS, make_full_export, make_xsd, make_zip


def spec_to_xsd(spec) -> str:
    fields = (
        f"<xs:element name='{field.name}' type='xs:{field.xsd_type}'/>"
        for field in spec.fields
    )
    return make_xsd(spec.root_tag, spec.row_tag, fields)


def run(*args) -> int:
    return main(list(map(str, args)))


def test_derives_specs_loads_archive_and_exports_csv(spark, tmp_path, capsys):
    declared_path = tmp_path / "declared"
    derived_path = tmp_path / "derived"
    docs_zip = tmp_path / "docs.zip"
    SPECS.to_frame(spark).write.parquet(str(declared_path))
    for specs, exit_code in ((SPECS[:2], 1), (SPECS, 0)):
        docs_zip.write_bytes(
            make_zip(
                [
                    (
                        "a/xsd.zip",
                        make_zip(
                            (f"{s.root_tag}.xsd", spec_to_xsd(s).encode("utf-16"))
                            for s in specs
                        ),
                    )
                ]
            )
        )
        assert (
            run(
                "derive-specs",
                docs_zip,
                "--specs",
                declared_path,
                "--output",
                derived_path,
            )
            == exit_code
        )
    assert "root_tag=Moves, finding=remove" in capsys.readouterr().err
    assert list(read_specs(spark, str(derived_path))) == list(SPECS)

    census_path = tmp_path / "census"
    database_path = tmp_path / "registry"
    (tmp_path / "flat.csv").write_text(
        "\ufeffvalue;1_variable_attribute_code;1_variable_attribute_label\n5;010010000001;Au\n"
    )
    (tmp_path / "export.zip").write_bytes(make_zip(make_full_export("owner", "ab")))
    assert run("census", tmp_path / "flat.csv", "--output", census_path) == 0
    assert (
        run(
            "load",
            tmp_path / "export.zip",
            "--specs",
            derived_path,
            "--database",
            database_path,
            "--census",
            census_path,
        )
        == 0
    )
    assert run("export", database_path, "--csv-dir", tmp_path / "csv") == 0
    counts = {
        name: df.count() for name, df in read_export(spark, tmp_path / "csv").items()
    }
    assert counts == {"Move": 2, "Owner": 1, "Plant": 2, "census": 1}


def test_derives_specs_from_minimal_yaml_index(spark, database, tmp_path):
    index_path, docs_zip, derived_path, export_zip = (
        tmp_path / name for name in ("index.yaml", "docs.zip", "derived", "export.zip")
    )
    index_path.write_text(
        "- {root: Owners, primary: id}\n- {spec: Plants.yaml, primary: 'no'}\n- root: Moves\n"
    )
    docs_zip.write_bytes(
        make_zip(
            [
                (
                    "xsd.zip",
                    make_zip(
                        (f"{spec.root_tag}.xsd", spec_to_xsd(spec)) for spec in SPECS
                    ),
                )
            ]
        )
    )
    export_zip.write_bytes(make_zip(make_full_export("owner", "aab")))
    assert (
        run("load", export_zip, "--specs", index_path, "--database", database.location)
        == 1
    )
    assert (
        run("derive-specs", docs_zip, "--specs", index_path, "--output", derived_path)
        == 0
    )
    assert (
        run(
            "load", export_zip, "--specs", derived_path, "--database", database.location
        )
        == 0
    )
    assert [database.read(name).count() for name in SPECS.names] == [1, 2, 3]


def test_watch_resumes_after_batch_load(spark, database, tmp_path):
    downloads_dir = tmp_path / "down loads"
    common_args = ["--specs", tmp_path / "specs", "--database", database.location]
    SPECS.to_frame(spark).write.parquet(str(tmp_path / "specs"))
    downloads_dir.mkdir()
    (downloads_dir / "first.zip").write_bytes(make_zip(make_full_export("owner", "a")))
    assert run("load", downloads_dir, *common_args) == 0
    (downloads_dir / "second.zip").write_bytes(make_zip(make_full_export("owner", "b")))
    assert (
        run(
            "watch",
            downloads_dir,
            "--checkpoint",
            tmp_path / "checkpoint",
            *common_args,
        )
        == 0
    )
    assert_rows_equal(database.read("Move").select("plant"), zip("ab"))


def test_standalone_xml_files_are_loaded_restored_and_audited(
    spark, database, tmp_path, capsys
):
    SPECS.to_frame(spark).write.parquet(str(tmp_path / "specs"))
    (tmp_path / "xml").mkdir()
    for name, text in make_full_export("Söhne", "ab"):
        (tmp_path / "xml" / name).write_bytes(
            text.replace("<no>b", "<no>B").encode("utf-16")
        )
    (tmp_path / "xml" / "Plants_2.xml").touch()
    for _ in range(2):
        assert (
            run(
                "load-files",
                tmp_path / "xml",
                "--specs",
                tmp_path / "specs",
                "--database",
                database.location,
            )
            == 0
        )
    assert_rows_equal(database.read("Owner"), [(1, "Söhne")])
    assert_rows_equal(
        read_quarantine(database).select("file_name", "fault"),
        [("Plants_2.xml", "malformed")],
    )

    assert run("export", database.location, "--parquet-dir", tmp_path / "parquet") == 0
    assert (
        run("restore", tmp_path / "parquet", "--database", tmp_path / "restored") == 0
    )
    assert run("audit", tmp_path / "restored") == 1
    assert (
        "table_name=Move, column_name=plant, rule=orphan, value_text=b, row_count=1"
        in capsys.readouterr().err
    )


def test_find_link_and_run(spark, sample_dir, tmp_path, capsys):
    (tmp_path / "page.html").write_text(
        '<a href="help.html">\n<a href="https://example.org/export_1.zip">'
    )
    assert run("find-link", tmp_path / "page.html") == 0
    assert capsys.readouterr().out == "https://example.org/export_1.zip\n"
    assert run("find-link", tmp_path / "page.html", "--pattern", "(none)") == 1
    assert (
        run("run", "census_preview", sample_dir, "--output", tmp_path / "preview") == 0
    )
    assert spark.read.parquet(str(tmp_path / "preview")).count() == 20
