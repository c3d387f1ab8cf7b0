"""Tests for atomic table writes, the catalog, exports and census constraints."""

import os
from datetime import date, datetime
from decimal import Decimal
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq
import pytest

from gridbook.database import Database, TableDefinition
from gridbook.errors import GridbookError, IntegrityError, SpecError
from gridbook.jobs.audit import find_constraint_violations
from gridbook.jobs.census import load_census, write_census
from gridbook.jobs.export import export_database, read_export
from gridbook.jobs.maintenance import write_deduplicated, upsert
from gridbook.jobs.migrate import BLOCKERS_TABLE, migrate
from gridbook.operators.rows import create_small_df
from gridbook.sources.census import read_census_csv
from gridbook.specs import FieldSpec, TableSpec
from gridbook.workspace import new_folder, scratch_folder, get_shared_folder, stage
from tests.support.compare import assert_rows_equal
from tests.support.documents import SPECS

NUMBERS = TableDefinition("Numbers", {"id": "bigint"}, "id")
EDGE_CASE_TEXTS = [
    None,
    "",
    "NULL",
    " a ",
    "a\rb",
    "a\r\nb",
    "\n",
    "a\\",
    '\\"',
    '"',
    '""',
    ",",
    "\0",
    "#a",
    "\ufeffa",
    "007",
    "屋𝟚",
]


def make_failing_df(spark):
    return spark.range(0, 80, 1, 8).selectExpr(
        "IF(id = 79, raise_error('lost'), id) AS id"
    )


@pytest.mark.parametrize("write", [Database.append, Database.replace])
def test_failed_write_leaves_table_unchanged(spark, database, write):
    database.save("Numbers", spark.range(1), "id")
    with pytest.raises(Exception, match="lost"):
        write(database, "Numbers", make_failing_df(spark))
    assert_rows_equal(Database(spark, database.location).read("Numbers"), [(0,)])


def test_named_writes_are_idempotent_and_visible_in_sql(spark, database):
    database.create(NUMBERS)
    for write, expected in (
        (database.append, [(0,), (1,)]),
        (database.replace, [(0,)]),
    ):
        write("Numbers", spark.range(len(expected)), write.__name__)
        write("Numbers", spark.range(9), write.__name__)
        assert_rows_equal(spark.table(database.identifier("Numbers")), expected)


def test_compaction_preserves_rows_and_last_batch_name(spark, database):
    database.create(NUMBERS)
    for batch_no in range(3):
        database.append(
            "Numbers", spark.range(batch_no, batch_no + 1), f"stream-{batch_no}"
        )
    database.compact()
    database.append("Numbers", spark.range(2, 3), "stream-2")
    assert database.batches("Numbers") == ["stream-2"]
    assert_rows_equal(database.read("Numbers"), zip(range(3)))


def test_database_reopens_from_location(spark, database):
    database.save("Numbers", spark.range(3), "id")
    database.logs.save("notes", spark.range(1))
    reopened = Database(spark, database.location, "found_again")
    reopened.analyze(columns=True)
    assert (
        reopened.tables() == ["Numbers"] and reopened.definition("Numbers") == NUMBERS
    )
    assert (
        dict(spark.sql("DESCRIBE EXTENDED found_again.Numbers id").collect())[
            "distinct_count"
        ]
        == "3"
    )
    with pytest.raises(GridbookError, match="another place"):
        Database(spark, database.location / "elsewhere", "found_again")


def test_prune_deletes_only_own_obsolete_versions(spark, database):
    Database(spark, database.location).save("Numbers", spark.range(1), "id")
    for row_count in (2, 3, 4):
        database.replace("Numbers", spark.range(row_count))
    for versions_to_keep, expected_obsolete in ((1, 3), (0, 2), (0, 2)):
        database.prune(versions_to_keep)
        assert len(database.dead_folders()) == expected_obsolete
        assert Database(spark, database.location).read("Numbers").count() == 4


def test_concurrent_writer_is_rejected_until_lease_is_released_or_expires(
    spark, database, tmp_path
):
    other_db = Database(spark, database.location)
    with database.writing():
        with pytest.raises(GridbookError, match="is writing"), other_db.writing():
            pass
        os.utime(next(tmp_path.glob("*/_leases/[0-9]")), (0, 0))
        with other_db.writing(), pytest.raises(
            GridbookError, match="is writing"
        ), database.writing():
            pass
    with other_db.writing():
        pass


def test_rejects_storage_without_atomic_rename(spark):
    with pytest.raises(GridbookError, match="atomic"):
        Database(spark, "s3a://bucket/registry")


def test_audit_reports_violations_and_unchecked_constraints(spark):
    plants_df = create_small_df(
        spark, [("a", 1), ("a", None), (None, 2)], "no string, owner int"
    )
    assert_rows_equal(
        find_constraint_violations(
            {"Plant": plants_df}, map(TableDefinition.of_spec, SPECS)
        ).drop("table_name"),
        [
            ("no", "repeated_key", "a", 2),
            ("no", "null_key", None, 1),
            ("owner", "missing_table", None, 2),
        ],
    )


def test_schema_migration_is_atomic_per_table(spark, database):
    schema = "no string, kw float, day date, on boolean, gone int"
    day = date(2024, 2, 29)
    tables = {
        "Fits": [("1", 2.0, day, True, 1), ("2", None, None, False, 1)],
        "Misfit": [("1", 2.5, day, True, 1), ("2", 300.0, day, True, 1)],
        "Clash": [("1", 2.0, day, True, 1), ("01", 2.0, day, True, 1)],
    }
    for name, rows in tables.items():
        database.save(name, create_small_df(spark, rows, schema), "no")
    target_types = {
        "new": "date",
        "no": "int",
        "kw": "byte",
        "day": "dateTime",
        "on": "string",
    }
    spec = TableSpec(
        "Rows", "Row", tuple(FieldSpec(*field) for field in target_types.items()), "no"
    )
    report_df = migrate(database, dict.fromkeys(tables, spec)).where(
        "column_name = 'kw'"
    )
    assert_rows_equal(
        report_df.select("table_name", "misfits", "blocked", "column_type"),
        [
            ("Fits", 0, False, "tinyint"),
            ("Misfit", 2, True, "float"),
            ("Clash", 0, True, "float"),
        ],
    )
    reopened = Database(spark, database.location)
    tables["Fits"] = [
        (None, 1, 2, datetime(2024, 2, 29), "1"),
        (None, 2, None, None, "0"),
    ]
    for name, rows in tables.items():
        assert_rows_equal(reopened.read(name), rows)
        assert_rows_equal(spark.table(reopened.identifier(name)), rows)
    assert_rows_equal(
        reopened.logs.read(BLOCKERS_TABLE).select("value_text"),
        zip(["2.5", "300.0", "1"]),
    )


def test_create_rejects_definition_incompatible_with_existing_table(database):
    database.create(NUMBERS)
    database.create(TableDefinition("Numbers", {"id": "int"}, "id"))
    for incompatible in (
        TableDefinition("Numbers", {"id": "string"}, "id"),
        TableDefinition("Numbers", {"id": "bigint"}),
    ):
        with pytest.raises(SpecError):
            database.create(incompatible)


def test_attached_tables_are_read_only(spark, database, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "outside"))
    database.create(NUMBERS, attached=str(tmp_path / "outside"))
    with pytest.raises(GridbookError, match="read-only"):
        database.append("Numbers", spark.range(1))
    assert database.read("Numbers").count() == 2


def test_intermediate_data_is_staged_in_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert str(tmp_path) in str(new_folder(session, "any"))
    with scratch_folder(session) as scratch:
        assert stage(session.range(3), scratch).count() == 3 and any(tmp_path.iterdir())
    assert not any(tmp_path.iterdir())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(GridbookError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_export_round_trip_is_lossless(spark, database, tmp_path):
    values = (
        0.1,
        1e-300,
        Decimal(2**64 - 1),
        date(1, 1, 1),
        datetime(2021, 3, 28, 2, 30, 0, 1),
        True,
    )
    schema = "text string, f float, d double, n decimal(20,0), day date, at timestamp_ntz, flag boolean"
    df = create_small_df(
        spark, [(text, *values) for text in EDGE_CASE_TEXTS] + [(None,) * 7] * 2, schema
    )
    database.save("Odd", df)
    database.create(NUMBERS)
    target_db = Database(spark, tmp_path / "copy")
    steps = export_database(database, tmp_path / "csv", tmp_path / "parquet", target_db)

    assert [step[:3] for step in steps] == [
        ("csv", 1, 2),
        ("parquet", 2, 2),
        ("database", 3, 2),
    ]
    for tables in (
        read_export(spark, tmp_path / "csv"),
        read_export(spark, tmp_path / "parquet"),
        target_db.read_all(),
    ):
        assert tables["Odd"].dtypes == df.dtypes and tables["Numbers"].count() == 0
        assert_rows_equal(tables["Odd"], df.collect())
    duckdb_relation = duckdb.read_csv(
        str(tmp_path / "csv/Odd/*.csv"),
        allow_quoted_nulls=False,
        lineterminator="\\n",
        quotechar='"',
        escapechar='"',
    )
    assert_rows_equal(
        duckdb_relation.select("text").fetchall(), zip([*EDGE_CASE_TEXTS, None, None])
    )


def test_exported_ddl_creates_readable_tables(spark, database, tmp_path):
    database.save(
        "exported_texts",
        create_small_df(spark, enumerate(EDGE_CASE_TEXTS), "id int, text string"),
    )
    export_database(database, csv_dir=tmp_path / "csv")
    spark.catalog.setCurrentDatabase(Database(spark, tmp_path / "other").name)
    try:
        spark.sql((tmp_path / "csv/schema.sql").read_text())
        assert_rows_equal(spark.table("exported_texts"), enumerate(EDGE_CASE_TEXTS))
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_exports_never_overwrite(spark, database, tmp_path):
    database.save("Numbers", spark.range(2), "id")
    assert export_database(database) == []
    for target_kwargs in (
        {"parquet_dir": tmp_path / "out"},
        {"target": Database(spark, tmp_path / "copy")},
    ):
        export_database(database, **target_kwargs)
        with pytest.raises(Exception, match="already"):
            export_database(database, **target_kwargs)


def test_census_load_is_atomic(spark, database, tmp_path):
    lines = [
        "1_variable_attribute_code;1_variable_attribute_label;value",
        '010010000001;"Au; Ost";12',
        "010010000002;B;-",
    ]
    (tmp_path / "census.csv").write_text("\n".join(lines))
    write_census(
        read_census_csv(spark, str(tmp_path / "census.csv")).toDF("a", "b", "c"),
        tmp_path / "census",
    )
    assert (
        pq.read_metadata(next((tmp_path / "census").glob("*.parquet")))
        .row_group(0)
        .column(0)
        .compression
        == "ZSTD"
    )

    with pytest.raises(IntegrityError, match="01001002.*null_population"):
        load_census(database, tmp_path / "census")
    assert database.read("census").isEmpty()
    load_census(database, tmp_path / "census", skip_invalid=True)
    assert_rows_equal(database.read("census"), [("01001001", "Au; Ost", 12)])


def test_upserts_are_commutative_and_idempotent(spark, database):
    exports = [
        [("a", 2, 1), ("b", None, 2), (None, 9, 3)],
        [("a", 1, 4), ("b", 0, 5), ("b", 0, 6)],
    ]
    for name, order in (("forward", [0, 1, 1]), ("backward", [1, 0])):
        for index in order:
            upsert(
                create_small_df(spark, exports[index], "key string, at int, id int"),
                database,
                name,
                "key",
                ["at", "id"],
            )
        assert_rows_equal(database.read(name), [("a", 2, 1), ("b", 0, 6)])


def test_deduplication_logs_rows_with_null_keys(spark, database):
    df = create_small_df(
        spark,
        [(2, "a", "late"), (1, "a", None), (3, None, "lost")],
        "id int, key string, note string",
    )
    assert_rows_equal(
        write_deduplicated(df, database, "units", "key", "id"), [("a", 1, None, 1)]
    )
    assert_rows_equal(database.logs.read("units_null_keys"), [(3, None, "lost")])
