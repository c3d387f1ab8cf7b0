"""Tests for load failure recovery and idempotency, using handcrafted exports with synthetic errors."""

import os
import zipfile

import pytest

from gridbook.database import Database
from gridbook.errors import IntegrityError
from gridbook.functions.conversion import PLAIN_TYPES
from gridbook.jobs import store
from gridbook.jobs.census import REJECTED_ROWS_TABLE, write_census
from gridbook.jobs.intake import check_table_coverage
from gridbook.jobs.load_archives import (
    JOURNAL_TABLE,
    OUTCOMES_TABLE,
    LoadOptions,
    load_archives,
    load_up_to_member,
)
from gridbook.jobs.load_files import load_files, read_quarantine
from gridbook.jobs.references import remove_orphans
from gridbook.jobs.validation import find_key_violations
from gridbook.operators.rows import create_small_df
from gridbook.sources import archives
from gridbook.sources.files import scan_files
from gridbook.sources.pages import extract_first_links
from gridbook.sources.zip_access import StorageError, directory_rows
from gridbook.specs import FieldSpec, SpecList, TableSpec
from tests.support.compare import assert_rows_equal
from tests.support.documents import (
    MOVES,
    PLANTS,
    SPECS,
    document,
    make_files_df,
    make_full_export,
    make_zip,
)
from tests.support.failures import SimulatedCrash, crashing_write

LOAD_COUNT_COLUMNS = [
    "archive_id",
    "outcome",
    "members_loaded",
    "records_read",
    "rows_added",
]


@pytest.fixture
def downloads(tmp_path):
    """Return a folder with two archives whose name order is the reverse of their modification time order."""
    folder = tmp_path / "down loads"
    folder.mkdir()
    for mtime, name, members in (
        (1, "z.zip", make_full_export("old", "ab")),
        (2, "a%20.zip", make_full_export("new", "bc")),
    ):
        (folder / name).write_bytes(make_zip(members))
        os.utime(folder / name, (mtime, mtime))
    return folder


@pytest.mark.parametrize(
    "failing_table", ["Plant", JOURNAL_TABLE.name, OUTCOMES_TABLE.name]
)
def test_crashed_load_resumes_without_data_loss_or_duplicates(
    spark, database, downloads, failing_table
):
    with crashing_write("append", failing_table), pytest.raises(SimulatedCrash):
        load_archives(str(downloads), SPECS, database)
    assert database.read("Move").count() == 4

    for _ in range(2):
        outcomes_df = load_archives(
            str(downloads), SPECS, Database(spark, database.location), analyze=False
        )
        assert_rows_equal(
            outcomes_df.select(LOAD_COUNT_COLUMNS),
            [(1, "loaded", 3, 5, 5), (2, "loaded", 3, 5, 3)],
        )
        assert_rows_equal(database.read("Owner"), [(1, "old")])
        assert_rows_equal(database.read("Plant").select("no"), zip("abc"))
        assert_rows_equal(database.read("Move").select("plant"), zip("abbc"))


def test_mid_archive_restart_parses_only_remaining_members(spark, database, tmp_path):
    path = tmp_path / "only.zip"
    content = make_zip(make_full_export("old", "ab"), zipfile.ZIP_STORED)
    (tmp_path / "refused.zip").write_bytes(b"")
    path.write_bytes(content)
    archives_df = create_small_df(
        spark,
        [(1, str(tmp_path / "refused.zip")), (2, str(path))],
        "archive_id bigint, path string",
    )
    load_up_to_member(archives_df, SPECS, database, (2, 1))
    assert [database.read(name).count() for name in SPECS.names] == [1, 0, 0]

    path.write_bytes(content.replace(b"<Owners>", b"<Broken>"))
    outcomes_df = load_archives(archives_df, SPECS, Database(spark, database.location))
    assert_rows_equal(
        outcomes_df.select(LOAD_COUNT_COLUMNS),
        [(1, "refused", 0, 0, 0), (2, "loaded", 3, 5, 5)],
    )
    assert_rows_equal(
        database.logs.read(JOURNAL_TABLE.name).select("load_no", "run_no"),
        [(1, 1), (2, 2), (3, 2)],
    )
    stats_df = Database(spark, database.location).statistics()
    assert_rows_equal(
        stats_df,
        [
            (name, count, database.size(name))
            for name, count in zip(SPECS.names, [1, 2, 2])
        ],
    )


def test_multi_step_load_stops_archive_at_first_invalid_member(database, downloads):
    invalid_export = [
        *make_full_export("old", "ab"),
        ("Plants_2.xml", document(PLANTS, {"no": "d"}, {"kw": 1})),
    ]
    (downloads / "z.zip").write_bytes(make_zip(invalid_export))
    outcomes_df = load_archives(
        str(downloads),
        SPECS,
        database,
        options=LoadOptions(step_bytes=1),
        analyze=False,
    )
    assert len(database.logs.batches(JOURNAL_TABLE.name)) >= 6
    assert_rows_equal(
        outcomes_df.select(LOAD_COUNT_COLUMNS),
        [(1, "loaded", 3, 5, 5), (2, "stopped", 2, 3, 1)],
    )
    assert_rows_equal(database.read("Plant").select("no"), zip("abc"))
    assert_rows_equal(database.read("Move").select("plant"), zip("bc"))


def test_invalid_census_rows_are_logged_or_raise_in_strict_mode(
    spark, database, downloads, tmp_path
):
    census_path = str(tmp_path / "census")
    write_census(
        create_small_df(
            spark, [("1", "Au", 5), ("2", "Ost", -1)], "a string, b string, c bigint"
        ),
        census_path,
    )
    with pytest.raises(IntegrityError, match="out_of_range"):
        load_archives(str(downloads), SPECS, database, census_path, strict_census=True)
    assert (database.read("census").count(), database.read("Move").count()) == (0, 4)
    load_archives(str(downloads), SPECS, database, census_path, analyze=False)
    assert_rows_equal(database.read("census"), [("1", "Au", 5)])
    assert_rows_equal(
        database.logs.read(REJECTED_ROWS_TABLE), [("2", "Ost", -1, ["out_of_range"])]
    )


def test_overwritten_archive_is_reloaded_and_its_error_reported(database, downloads):
    path = downloads / "z.zip"
    options = LoadOptions(types=PLAIN_TYPES)
    load_archives(str(path), SPECS, database, options=options, raise_on_failure=True)
    path.write_bytes(
        make_zip(
            [
                *make_full_export("new", "c"),
                ("Plants_2.xml", document(PLANTS, {"no": "d"}, {"kw": 1})),
            ]
        )
    )
    with pytest.raises(
        IntegrityError,
        match=r"z\.zip, reason=null_key, member_name=Plants_2\.xml, record_no=2",
    ):
        load_archives(
            str(path), SPECS, database, options=options, raise_on_failure=True
        )
    assert_rows_equal(database.read("Plant").select("no"), zip("abc"))
    assert_rows_equal(database.read("Move").select("plant"), zip("ab"))
    assert database.read("Owner").dtypes == [("id", "bigint"), ("name", "string")]


def test_partial_archive_loads_when_missing_tables_are_allowed(database, tmp_path):
    (tmp_path / "part.zip").write_bytes(make_zip(make_full_export("old", "ab")[:1]))
    options = LoadOptions(require_all_tables=False)
    outcomes_df = load_archives(
        str(tmp_path / "part.zip"), SPECS, database, options=options, analyze=False
    )
    assert_rows_equal(outcomes_df.select(LOAD_COUNT_COLUMNS), [(1, "loaded", 1, 2, 2)])


def test_single_archive_is_read_across_multiple_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archives, "NEIGHBOUR_BYTES", 10)
    (tmp_path / "one.zip").write_bytes(
        make_zip((f"Moves_{i}.xml", document(MOVES, {})) for i in range(40))
    )
    archive_df = create_small_df(
        spark, [(1, str(tmp_path / "one.zip"))], "archive_id bigint, path string"
    )
    records_df = (
        archives.scan_members(archives.list_members(archive_df, SPECS), SPECS)
        .sound()
        .frame
    )
    partition_ids = [
        partition_id
        for (partition_id,) in records_df.selectExpr("spark_partition_id()").collect()
    ]
    assert len(partition_ids) == 40 and len(set(partition_ids)) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_missing_archive_raises_storage_error(tmp_path):
    with pytest.raises(StorageError):
        list(directory_rows(str(tmp_path / "gone.zip")))


@pytest.mark.parametrize("large_table", [0, store.LARGE_TABLE_BYTES])
def test_file_load_is_idempotent_and_deduplicates_only_valid_records(
    spark, database, monkeypatch, large_table
):
    monkeypatch.setattr(store, "LARGE_TABLE_BYTES", large_table)
    files = [
        ("Plants.xml", document(PLANTS, {"no": "b", "kw": "x"})),
        ("notes.txt", ""),
        *make_full_export("old", "ab"),
    ]
    for batch in (files, files + make_full_export("new", "bc")):
        load_files(
            make_files_df(spark, batch), SPECS, database, once=True, analyze=False
        )
    assert_rows_equal(database.read("Plant").select("no"), zip("abc"))
    assert_rows_equal(database.read("Move").select("plant"), zip("abbc"))
    assert_rows_equal(
        read_quarantine(database).select("file_id", "record_no", "fault"),
        [(1, 1, "bad_value"), (2, 0, "no_spec")],
    )


def test_orphan_removal_cascades_and_keeps_rows_with_a_remaining_parent(spark):
    node_spec = TableSpec(
        "Nodes",
        "Node",
        (FieldSpec("name"), FieldSpec("parent", "string", "Node", "name")),
    )
    edges = [
        ("a", "gone"),
        ("b", "a"),
        ("c", "b"),
        ("twin", "c"),
        ("twin", ""),
        ("d", "twin"),
        ("loop", "loop"),
    ]
    files_df = make_files_df(
        spark,
        [
            (
                "Nodes.xml",
                document(node_spec, *({"name": n, "parent": p} for n, p in edges)),
            )
        ],
    )
    remaining, removed_df = remove_orphans(
        scan_files(files_df, SpecList([node_spec])).kept()
    )
    assert_rows_equal(
        removed_df.select("record_no", "round_no"), [(i, i) for i in range(1, 5)]
    )
    assert_rows_equal(remaining.table("Node", ["name"]), zip(["twin", "d", "loop"]))


def test_strict_checks_raise_with_violation_details(spark):
    files_df = make_files_df(spark, make_full_export("old", "a")[1:]).selectExpr(
        "*", "date'2025-01-01' AS export_date"
    )
    with pytest.raises(IntegrityError, match="2025-01-01, table_name=Move"):
        check_table_coverage(files_df, SPECS, strict=True)

    df = create_small_df(
        spark, [(1, 7, "a"), (2, 7, "a"), (3, 8, "a")], "id int, export int, key string"
    )
    assert find_key_violations(
        df.where("id > 1"), "key", "export", "id", strict=True
    ).isEmpty()
    with pytest.raises(IntegrityError, match="export=7, key=a"):
        find_key_violations(df, "key", "export", "id", strict=True)

    pages_df = create_small_df(
        spark,
        [(1, "<a href='x/export_1.2.zip'>"), (2, None)],
        "page_id int, html string",
    )
    assert (
        extract_first_links(pages_df.limit(1), r"'(\S+_[\d.]+\.zip)'", strict=True)
        .first()
        .link
        == "x/export_1.2.zip"
    )
    with pytest.raises(IntegrityError, match="page_id=2"):
        extract_first_links(pages_df, r"(\S+\.zip)", strict=True)
