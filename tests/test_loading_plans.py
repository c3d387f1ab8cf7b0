"""Tests that compare load and export plans with a record-by-record reference model."""

from collections import Counter

from gridbook.jobs.census import CENSUS_TABLE, REJECTED_ROWS_TABLE
from gridbook.jobs.load_files import read_quarantine
from gridbook.plans import intake, loading, publishing, streams
from gridbook.sources.tables import KEPT_SOLAR_SQL, STORED_TABLES
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.model import deduplicate_keep_first

DATABASE_SQL = {"solar_units": KEPT_SOLAR_SQL, **{name: name for name in STORED_TABLES}}
SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz", "INTEGER": "int"}


def count_records_read(archive) -> int:
    return sum(len(member.records) for member in archive.loaded)


def assert_tables_and_statistics_match(database, registry, records):
    """Assert that each table has its declared columns and key, and that its row count statistic matches ``records``."""
    counts = Counter(record.table for record in records)
    statistics = {
        row.table_name: row.row_count for row in database.statistics().collect()
    }
    for spec in registry.specs:
        table = database.definition(spec.row_tag)
        assert (list(table.columns), table.key) == (list(spec.types), spec.key_field)
        assert statistics[spec.row_tag] == counts[spec.row_tag]


def test_archive_to_database(spark, registry, reopened):
    stored = registry.stored_from(registry.archives)
    expected = [
        (
            r.table,
            r.source.archive_id,
            r.document.member_no,
            r.no,
            r.key_text,
            len(r.texts),
        )
        for r in stored
    ]
    assert_rows_equal(loading.archive_to_database(spark, registry.path), expected)

    database = reopened()
    assert_tables_and_statistics_match(database, registry, stored)
    census_row_count = (
        database.read(CENSUS_TABLE.name).count()
        + database.logs.read(REJECTED_ROWS_TABLE).count()
    )
    assert census_row_count == len(registry.rows("census_lines")[1:])


def test_archive_load_outcomes(spark, registry):
    added = Counter(
        record.source.archive_id for record in registry.stored_from(registry.archives)
    )
    expected = [
        (
            a.archive_id,
            *a.ending,
            len(a.loaded),
            count_records_read(a),
            added[a.archive_id],
        )
        for a in registry.archives
    ]
    assert_rows_equal(loading.archive_load_outcomes(spark, registry.path), expected)


def test_archive_load_resume(spark, registry):
    row_counts, value_counts = Counter(), Counter()
    for record in registry.stored_from(registry.archives):
        row_counts[record.table, record.source.archive_id] += 1
        value_counts[record.table, record.source.archive_id] += len(record.texts)
    assert_rows_equal(
        loading.archive_load_resume(spark, registry.path),
        [(*key, row_counts[key], value_counts[key]) for key in row_counts],
    )


def test_archive_load_journal(spark, registry):
    added = Counter(
        record.document for record in registry.stored_from(registry.archives)
    )
    expected = []
    for archive in (
        archive for archive in registry.archives if archive.ending[0] != "refused"
    ):
        for load_no, member in enumerate(
            sorted(archive.members, key=lambda member: member.spec.spec_no), 1
        ):
            is_stored = member in archive.loaded
            state = (
                "stored"
                if is_stored
                else "faulty" if load_no == len(archive.loaded) + 1 else "not_reached"
            )
            bytes_loaded = sum(
                archive.sizes[m.member_no - 1] for m in archive.loaded[:load_no]
            )
            counts = (
                added[member],
                is_stored * len(member.records) - added[member],
                bytes_loaded,
            )
            expected.append(
                (
                    archive.archive_id,
                    member.member_no,
                    load_no,
                    member.table,
                    state,
                    *counts,
                )
            )
    journal = loading.archive_load_journal(spark, registry.path).collect()
    assert_rows_equal([row[:-1] for row in journal], expected)
    assert all((row.state == "stored") == (row.run_no in (1, 2)) for row in journal)
    run1_archives, run2_archives = (
        {row.archive_id for row in journal if row.run_no == run} for run in (1, 2)
    )
    assert len(run1_archives & run2_archives) == any(
        len(archive.loaded) > 1 for archive in registry.archives
    )


def test_database_upkeep(spark, registry):
    actual = collect_rows(loading.database_upkeep(spark, registry.path))
    expected = []
    estimates = {row[:3]: row[-1] for row in actual}
    stored = deduplicate_keep_first(
        sorted(registry.sound(), key=lambda record: record.source.export_date)
    )
    for export_date in {file.source.export_date for file in registry.files}:
        for spec in registry.specs:
            records = [
                record
                for record in stored
                if record.table == spec.row_tag
                and record.source.export_date <= export_date
            ]
            for name in spec.types:
                values = [record[name] for record in records]
                expected.append(
                    (export_date, spec.row_tag, name, len(values), values.count(None))
                )
                distinct_count = len(set(values) - {None})
                assert abs(
                    estimates[export_date, spec.row_tag, name] - distinct_count
                ) <= max(1, 0.08 * distinct_count)
    assert_rows_equal([row[:-1] for row in actual], expected)


def test_stream_archive_load(spark, registry):
    sorted_archives = sorted(registry.archives, key=lambda archive: archive.received_at)
    added = Counter(
        record.source.archive_id for record in registry.stored_from(sorted_archives)
    )
    expected = [
        (
            a.archive_id,
            arrival_no,
            a.ending[0],
            added[a.archive_id],
            count_records_read(a) - added[a.archive_id],
        )
        for arrival_no, a in enumerate(sorted_archives, 1)
    ]
    assert_rows_equal(streams.stream_archive_load(spark, registry.path), expected)


def test_archive_member_listing(spark, registry):
    expected = [
        (
            archive.archive_id,
            m.member_no,
            m.name,
            archive.sizes[m.member_no - 1],
            m.table,
        )
        for archive in registry.archives
        for m in archive.members
    ]
    assert_rows_equal(intake.archive_member_listing(spark, registry.path), expected)


def test_row_store_load(spark, registry, reopened):
    def to_primitive(value):
        return (
            str(value)
            if hasattr(value, "isoformat")
            else int(value) if isinstance(value, bool) else value
        )

    stored = [
        record
        for record in registry.stored_from(registry.archives)
        if record.table == "Upgrade"
    ]
    assert_rows_equal(
        loading.row_store_load(spark, registry.path),
        [map(to_primitive, record.values.values()) for record in stored],
    )

    database = reopened()
    assert_tables_and_statistics_match(
        database, registry, registry.stored_from(registry.archives)
    )
    dtypes = {
        dtype
        for name in database.tables()
        for dtype in database.definition(name).columns.values()
    }
    assert dtypes <= {"string", "bigint", "double"}


def test_archive_to_folders(spark, registry):
    stored = registry.stored_from(registry.archives)
    expected = []
    for spec in registry.specs:
        records = [record for record in stored if record.table == spec.row_tag]
        for name in spec.types:
            values = [record[name] for record in records if record[name] is not None]
            expected += [
                (spec.row_tag, name, fmt, len(records), len(values), len(set(values)))
                for fmt in ("csv", "parquet")
            ]
    assert_rows_equal(publishing.archive_to_folders(spark, registry.path), expected)


def test_files_to_database(spark, registry, reopened):
    expected = []
    for table in (spec.row_tag for spec in registry.specs):
        files = [file for file in registry.files if file.table == table]
        n_records = sum(len(file.records) for file in files)
        n_valid, stored = len(registry.sound(table)), registry.kept(table)
        n_rejected = sum(bool(file.fault) for file in files)
        n_values = sum(len(record.texts) for record in stored)
        expected.append(
            (
                table,
                len(files),
                n_rejected,
                n_records,
                n_records - n_valid,
                n_valid - len(stored),
                len(stored),
                n_values,
            )
        )
    assert_rows_equal(loading.files_to_database(spark, registry.path), expected)

    database = reopened()
    assert_tables_and_statistics_match(database, registry, registry.kept())
    faults = [
        (file.source.file_id, 0, file.fault) for file in registry.files if file.fault
    ]
    faults += [
        (r.source.file_id, r.no, r.fault)
        for file in registry.files
        for r in file.records
        if r.fault
    ]
    assert_rows_equal(
        read_quarantine(database).select("file_id", "record_no", "fault"), faults
    )


def test_ingest_report(spark, registry):
    stored_counts = Counter(record.document for record in registry.kept())
    expected = []
    for file in registry.files:
        n_records = len(file.records)
        n_invalid = sum(bool(record.fault) for record in file.records)
        counts = (
            n_records,
            n_invalid,
            n_records - n_invalid - stored_counts[file],
            stored_counts[file],
        )
        expected.append(
            (
                file.source.file_id,
                file.table,
                len(file.source.xml_text.encode()),
                bool(file.fault),
                *counts,
            )
        )
    assert_rows_equal(intake.ingest_report(spark, registry.path), expected)


def test_stream_insert_or_ignore(spark, registry):
    stored = deduplicate_keep_first(
        sorted(registry.sound(), key=lambda record: record.source.received_at)
    )
    expected = [
        (r.table, r.source.file_id, r.no, r.key_text, len(r.texts)) for r in stored
    ]
    assert_rows_equal(streams.stream_insert_or_ignore(spark, registry.path), expected)


def test_incremental_load(spark, registry):
    expected = []
    for name, (table, key) in STORED_TABLES.items():
        if key:
            rows = {
                r.key_text: (r.source.file_id, r.no, r.values.get("updated_at"))
                for r in registry.kept(table)
            }
            rows |= {
                str(vars(row)[key]): (None, None, vars(row).get("updated_at"))
                for row in registry.rows(name)
            }
            expected += [
                (table, key_text, *values) for key_text, values in rows.items()
            ]
    assert_rows_equal(loading.incremental_load(spark, registry.path), expected)


def test_keyless_append(spark, registry):
    rows = [
        *map(vars, registry.rows("grid_changes")),
        *(record.values for record in registry.sound("GridChange")),
    ]
    assert_rows_equal(
        loading.keyless_append(spark, registry.path), [row.values() for row in rows]
    )


def test_repeat_load(spark, registry):
    expected = []
    for spec in registry.specs:
        rows = [tuple(record.values.values()) for record in registry.kept(spec.row_tag)]
        has_key = bool(spec.key_field)
        expected.append(
            (
                spec.row_tag,
                has_key,
                len(rows),
                len(rows) * (1 if has_key else 2),
                len(set(rows)),
            )
        )
    assert_rows_equal(loading.repeat_load(spark, registry.path), expected)


def get_database_columns(registry):
    """Yield the table, name, 1-based position, Spark type and values of each database column."""
    for table, source in DATABASE_SQL.items():
        relation = registry.sql(f"SELECT * FROM {source}")
        rows = relation.fetchall()
        for index, (name, dtype) in enumerate(zip(relation.columns, relation.types)):
            dtype = SPARK_TYPES.get(str(dtype), str(dtype).lower())
            yield table, name, index + 1, dtype, [row[index] for row in rows]


def test_export_database_parquet(spark, registry):
    expected = [
        (*column, len(values), values.count(None))
        for *column, values in get_database_columns(registry)
    ]
    assert_rows_equal(
        publishing.export_database_parquet(spark, registry.path), expected
    )


def test_export_chosen_targets(spark, registry):
    total_rows = sum(
        len(values)
        for _, _, position, _, values in get_database_columns(registry)
        if position == 1
    )
    steps = [
        ("parquet", "parquet", 1),
        ("all", "csv", 1),
        ("all", "parquet", 2),
        ("all", "database", 3),
    ]
    actual = collect_rows(publishing.export_chosen_targets(spark, registry.path))
    assert_rows_equal(
        [row[:-1] for row in actual], [(*step, 7, total_rows) for step in steps]
    )
    assert all(seconds > 0 for *_, seconds in actual)


def test_column_statistics(spark, registry):
    actual = collect_rows(publishing.column_statistics(spark, registry.path))
    expected = []
    estimates = {row[:2]: row[-1] for row in actual}
    for table, name, _, dtype, values in get_database_columns(registry):
        non_null = [value for value in values if value is not None]
        numbers = (
            list(map(float, non_null))
            if dtype.endswith("int") or dtype == "float"
            else []
        )
        lengths = list(map(len, non_null)) if dtype == "string" else []
        bounds = (
            min(numbers, default=None),
            max(numbers, default=None),
            max(lengths, default=None),
        )
        expected.append((table, name, len(values), values.count(None), *bounds))
        assert abs(estimates[table, name] - len(set(non_null))) <= max(
            1, 0.08 * len(set(non_null))
        )
    assert_rows_equal([row[:-1] for row in actual], expected)
