"""Test reports on the exported records against a record-by-record reference model."""

from collections import Counter, defaultdict
from itertools import count

from gridbook.plans import capacity, extraction, grid, integrity, schemas
from tests.support.compare import assert_rows_equal
from tests.support.model import INTEGER_RANGES, parse_comma_list, is_integer


def sum_kilowatts(values) -> float:
    return float(sum(value or 0 for value in values))


def test_solar_xml_to_rows(spark, registry):
    expected = [
        (r.source.file_id, r.no, *r.values.values())
        for r in registry.sound("SolarUnit")
    ]
    assert_rows_equal(extraction.solar_xml_to_rows(spark, registry.path), expected)


def test_archive_table_scan(spark, registry):
    members = [
        member
        for archive in registry.archives
        for member in archive.members
        if member.table == "GridPoint"
    ]
    expected = [
        (m.source.archive_id, m.member_no, r.no, *r.values.values())
        for m in members
        for r in m.records
        if not r.fault
    ]
    assert_rows_equal(extraction.archive_table_scan(spark, registry.path), expected)


def test_archive_table_scan_reads_archives_directly_without_shuffle(
    spark, sample_dir, capsys
):
    df = extraction.archive_table_scan(spark, str(sample_dir))
    df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert df.inputFiles() and all(
        "export_archives" in path for path in df.inputFiles()
    )


def test_name_text_extraction(spark, registry):
    expected = [
        (r.source.file_id, r.no, r.table, name, text, r.tags.count(name), len(text))
        for r in registry.sound()
        for name, text in r.texts.items()
        if name.endswith("_name")
    ]
    assert_rows_equal(extraction.name_text_extraction(spark, registry.path), expected)


def test_flag_readings(spark, registry):
    expected = []
    for spec in registry.specs:
        for name in (
            name for name, xsd_type in spec.types.items() if xsd_type == "boolean"
        ):
            counts = Counter(record[name] for record in registry.sound(spec.row_tag))
            expected.append(
                (
                    spec.row_tag,
                    name,
                    counts[True],
                    counts[False],
                    counts[None],
                    counts[True] + counts[False],
                )
            )
    assert_rows_equal(extraction.flag_readings(spark, registry.path), expected)


def test_boolean_domain_inference(spark, registry):
    expected = []
    for spec in registry.specs:
        for name, xsd_type in spec.types.items():
            if xsd_type in (*INTEGER_RANGES, "string"):
                distinct_values = {
                    str(record[name])
                    for record in registry.sound(spec.row_tag)
                    if name in record.texts
                }
                expected.append(
                    (
                        spec.row_tag,
                        name,
                        xsd_type,
                        len(distinct_values),
                        "boolean" if distinct_values == {"0", "1"} else xsd_type,
                    )
                )
    assert_rows_equal(schemas.boolean_domain_inference(spark, registry.path), expected)


def test_all_units_union(spark, registry):
    expected = [
        (
            r.table,
            *(
                r[name]
                for name in (
                    "unit_no",
                    "updated_at",
                    "location_no",
                    "operator_no",
                    "municipality_key",
                )
            ),
            None if r["house_no"] is None else str(r["house_no"]),
            *(
                r[name]
                for name in (
                    "commissioned_on",
                    "decommissioned_on",
                    "gross_kw",
                    "net_kw",
                )
            ),
        )
        for r in registry.kept("NuclearUnit", "SolarUnit", "StorageUnit", "WindUnit")
    ]
    assert_rows_equal(extraction.all_units_union(spark, registry.path), expected)


def test_fault_report(spark, registry):
    expected = [
        (f.source.file_id, 0, f.name, f.table, f.fault)
        for f in registry.files
        if f.fault
    ]
    expected += [
        (r.source.file_id, r.no, r.document.name, r.table, r.fault)
        for r in registry.records
        if r.fault
    ]
    assert_rows_equal(
        integrity.fault_report(spark, registry.path)
        .where("detail != ''")
        .drop("detail"),
        expected,
    )


def test_archive_fault_report(spark, registry):
    expected = [
        (a.archive_id, 0, 0, None, None, "unreadable")
        for a in registry.archives
        if "unreadable" in a.ending
    ]
    for m in (member for archive in registry.archives for member in archive.members):
        faults = [(0, m.fault), *((record.no, record.fault) for record in m.records)]
        expected += [
            (m.source.archive_id, m.member_no, record_no, m.name, m.table, fault)
            for record_no, fault in faults
            if fault
        ]
    assert_rows_equal(
        integrity.archive_fault_report(spark, registry.path)
        .where("detail != ''")
        .drop("detail"),
        expected,
    )


def test_bad_values(spark, registry):
    expected = []
    for record in (
        record for record in registry.records if record.fault == "bad_value"
    ):
        for name, text in record.texts.items():
            xsd_type = record.document.spec.types[name]
            if record[name] is None:
                reason = (
                    "out_of_range"
                    if xsd_type in INTEGER_RANGES and is_integer(text)
                    else "bad_form"
                )
                expected.append(
                    (
                        record.source.file_id,
                        record.no,
                        record.table,
                        name,
                        xsd_type,
                        text,
                        reason,
                    )
                )
    assert_rows_equal(integrity.bad_values(spark, registry.path), expected)


def test_undeclared_fields(spark, registry):
    files_by_field = defaultdict(list)
    for record in (
        record for record in registry.records if record.fault != "wrong_tag"
    ):
        for name in set(record.tags) - set(record.values):
            files_by_field[record.table, name].append(record.source)
    expected = [
        (
            *field,
            len(files),
            len({f.file_id for f in files}),
            *(agg(f.export_date for f in files) for agg in (min, max)),
        )
        for field, files in files_by_field.items()
    ]
    assert_rows_equal(integrity.undeclared_fields(spark, registry.path), expected)


def find_unmatched_foreign_keys(records):
    existing_values = {
        (record.table, name, value)
        for record in records
        for name, value in record.values.items()
    }
    for record in records:
        for name, target in record.document.spec.links.items():
            if (
                record[name] is not None
                and (*target, record[name]) not in existing_values
            ):
                yield record, name, target[0]


def test_reference_orphans(spark, registry):
    orphan_counts = Counter(
        (r.table, name, str(r[name]), parent)
        for r, name, parent in find_unmatched_foreign_keys(registry.kept())
    )
    assert_rows_equal(
        integrity.reference_orphans(spark, registry.path),
        [(*orphan, row_count) for orphan, row_count in orphan_counts.items()],
    )


def test_cascade_orphan_removal(spark, registry):
    remaining, expected = registry.kept(), []
    for round_no in count(1):
        removed = {
            record: name
            for record, name, _ in reversed(
                list(find_unmatched_foreign_keys(remaining))
            )
        }
        if not removed:
            break
        expected += [
            (r.table, r.source.file_id, r.no, round_no, name)
            for r, name in removed.items()
        ]
        remaining = [record for record in remaining if record not in removed]
    assert_rows_equal(integrity.cascade_orphan_removal(spark, registry.path), expected)


def test_code_usage(spark, registry):
    categories = {
        record.key: record["category_name"]
        for record in registry.kept("CatalogCategory")
    }
    catalog = {
        row.code: (row.label, categories.get(row.category_code))
        for row in registry.rows("catalog_values")
    }
    kw_by_code = defaultdict(list)
    for unit in registry.kept_solar:
        for name in (
            "check_status",
            "state_code",
            "operating_status",
            "feed_in_type",
            "site_type",
            "orientation",
            "usage_sector",
        ):
            kw_by_code[name, vars(unit)[name]].append(unit.gross_kw)
    expected = [
        (
            name,
            code,
            *catalog.get(code, (None, None)),
            len(kw_values),
            sum_kilowatts(kw_values),
        )
        for (name, code), kw_values in kw_by_code.items()
        if code is not None
    ]
    assert_rows_equal(capacity.code_usage(spark, registry.path), expected)


def test_solar_storage_pairing(spark, registry):
    units_by_year, expected = defaultdict(set), []
    for unit in registry.kept("SolarUnit"):
        units_by_year[unit["commissioned_on"] and unit["commissioned_on"].year].add(
            unit.key
        )
    for year, units in units_by_year.items():
        batteries = [
            battery
            for battery in registry.kept("StorageUnit")
            if battery["solar_unit_no"] in units
        ]
        paired_count = len({battery["solar_unit_no"] for battery in batteries})
        expected.append(
            (
                year,
                len(units),
                paired_count,
                paired_count / len(units),
                sum_kilowatts(b["net_kw"] for b in batteries),
            )
        )
    assert_rows_equal(capacity.solar_storage_pairing(spark, registry.path), expected)


def test_subsidy_reconciliation(spark, registry):
    kw_by_unit = {unit.key: unit["gross_kw"] for unit in registry.kept("SolarUnit")}
    expected = []
    for plant in registry.kept("SubsidyPlant"):
        declared_kw, unit_nos = plant["installed_kw"], parse_comma_list(
            plant["unit_nos"]
        )
        matched_kw = [
            kw_by_unit[unit_no]
            for unit_no in unit_nos
            if kw_by_unit.get(unit_no) is not None
        ]
        if declared_kw is None or not unit_nos or len(matched_kw) < len(unit_nos):
            status = "incomplete"
        else:
            status = (
                "match"
                if abs(sum(matched_kw) - declared_kw) <= 0.01 * abs(declared_kw)
                else "mismatch"
            )
        expected.append(
            (
                plant.key,
                declared_kw,
                len(unit_nos),
                len(matched_kw),
                sum_kilowatts(matched_kw),
                status,
            )
        )
    assert_rows_equal(capacity.subsidy_reconciliation(spark, registry.path), expected)


def test_grid_voltage_capacity(spark, registry):
    points = {point.key: point for point in registry.kept("GridPoint")}
    points_by_location = {
        location.key: [
            points[point_no]
            for point_no in parse_comma_list(location["point_nos"])
            if point_no in points
        ]
        for location in registry.kept("GridLocation")
    }
    grid_names = {record.key: record["grid_name"] for record in registry.kept("Grid")}
    allocations = defaultdict(list)
    for unit in registry.kept("SolarUnit", "StorageUnit", "WindUnit"):
        connected_points = points_by_location.get(unit["location_no"], [])
        for point in connected_points:
            allocations[point["grid_no"], point["voltage_level"]].append(
                (point, unit, (unit["net_kw"] or 0) / len(connected_points))
            )
    expected = []
    for (grid_no, voltage_level), group in allocations.items():
        group_points, group_units, kw_values = zip(*group)
        expected.append(
            (
                grid_no,
                voltage_level,
                grid_names.get(grid_no),
                len(set(group_points)),
                len(set(group_units)),
                sum_kilowatts(kw_values),
            )
        )
    assert_rows_equal(grid.grid_voltage_capacity(spark, registry.path), expected)
