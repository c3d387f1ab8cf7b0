"""Read export archives: ZIP files with one or more XML members per table. Each member is a unit of work."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridbook.functions.routing import resolve_table_no, with_table_routing
from gridbook.functions.sql import literal
from gridbook.operators.rows import flat_map_rows, repartition_small_scan
from gridbook.paths import SharedPath
from gridbook.sources.listing import find_files, estimate_parse_tasks
from gridbook.sources.records import (
    ParseOptions,
    RecordLayout,
    Records,
    table_filter_sql,
)
from gridbook.sources.xml_text import ROW_SCHEMA, parse_document
from gridbook.sources.zip_access import (
    DIRECTORY_SCHEMA,
    MemberReader,
    directory_rows,
    resolve_file_system,
    write_file,
)
from gridbook.specs import SpecList

ARCHIVE_ORIGIN = ("archive_id", "member_no", "record_no")

# Bucket size for grouping small adjacent members of an archive into the same partition.
NEIGHBOUR_BYTES = 1 << 20


def find_archives(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """List ``path``, ``modified_at`` and ``file_bytes`` for the given files and ``*.zip`` under the given folders."""
    return (
        find_files(spark, paths)
        .where("named OR endswith(path, '.zip')")
        .drop("named")
        .distinct()
    )


def save_archives(
    downloads: DataFrame,
    folder: SharedPath,
    file_name: str = "concat(archive_id, '.zip')",
) -> DataFrame:
    """Write each row's ``zip_bytes`` to a file, and return the rows with ``path`` in place of ``zip_bytes``.

    ``file_name`` is a SQL expression evaluated per row.
    """

    def write_archive(path: str, content: bytes) -> Iterable[tuple]:
        write_file(path, content)
        yield (path,)

    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    folder.make_folder()
    with_paths = downloads.selectExpr(
        "*", f"concat({literal(f'{folder}/')}, {file_name}) AS path"
    )
    written_paths = flat_map_rows(
        with_paths, write_archive, ["path", "zip_bytes"], "path string", carry=[]
    )
    written_paths.write.format("noop").mode("append").save()
    return with_paths.drop("zip_bytes")


def list_members(archives: DataFrame, specs: SpecList) -> DataFrame:
    """List the members of each archive and route them to tables.

    ``archives`` must have an ``archive_id`` and either a ``path`` or ``zip_bytes``. Each archive also gets
    a row with ``member_no`` 0, where ``unreadable`` holds the error if its ZIP directory cannot be read.
    """
    if "path" in archives.columns:
        source_column = "path"
        carry = ["archive_id", "path"]
        archives = repartition_small_scan(archives.select("archive_id", "path"))
    else:
        source_column, carry = "zip_bytes", ["archive_id"]
    return with_table_routing(
        flat_map_rows(
            archives, directory_rows, [source_column], DIRECTORY_SCHEMA, carry
        ),
        specs,
        "member_name",
    )


def scan_members(
    members: DataFrame,
    specs: SpecList,
    tables: Sequence[str] | None = None,
    options: ParseOptions = ParseOptions(),
) -> Records:
    """Parse the listed members of archive files into typed records.

    Members whose table is not in ``tables`` are not decompressed.
    Only the listing is shuffled: each task fetches its members from storage, so one huge archive is
    distributed across the cluster as evenly as many small ones.
    """
    layout = RecordLayout(specs, tables)
    document_layouts = layout.shapes(options)
    reader = MemberReader()

    def read_member(table_no: int, path: str, member_no: int) -> Iterable[tuple]:
        return parse_document(
            partial(reader.open, path, member_no), document_layouts[table_no]
        )

    selected_members = members.where(
        f"name_fault IS NULL AND {table_filter_sql(layout.tables)}"
    )
    num_tasks = estimate_parse_tasks(selected_members, "member_bytes")
    repartitioned = selected_members.repartition(
        num_tasks, "archive_id", F.expr(f"bytes_before div {NEIGHBOUR_BYTES}")
    )
    rows = flat_map_rows(
        repartitioned.sortWithinPartitions("archive_id", "member_no"),
        read_member,
        arguments=["table_no", "path", "member_no"],
        schema=ROW_SCHEMA,
        carry=["archive_id", "member_no", "member_name", "table_no"],
        texts=layout.text_columns,
    )
    return Records.from_texts(rows, layout, ARCHIVE_ORIGIN, options)


def scan_downloads(
    downloads: DataFrame,
    specs: SpecList,
    tables: Sequence[str],
    options: ParseOptions = ParseOptions(),
) -> Records:
    """Parse the given ``tables`` into typed records from archives stored as ``archive_id`` and ``zip_bytes`` rows.

    The task that holds an archive extracts the selected members, so nothing is copied or shuffled. When reading
    most of an archive's tables, ``save_archives`` followed by ``scan_members`` parallelises better.
    """
    layout = RecordLayout(specs, tables)
    document_layouts = layout.shapes(options)

    def read_archive(content: bytes) -> Iterable[tuple]:
        reader = MemberReader()
        for member_no, name, *_ in directory_rows(content):
            if (
                member_no
                and (table_no := resolve_table_no(specs, name)) in document_layouts
            ):
                for row in parse_document(
                    partial(reader.open, content, member_no), document_layouts[table_no]
                ):
                    yield member_no, name, table_no, *row

    schema = f"member_no int, member_name string, table_no int, {ROW_SCHEMA}"
    rows = flat_map_rows(
        downloads,
        read_archive,
        ["zip_bytes"],
        schema,
        carry=["archive_id"],
        texts=layout.text_columns,
    )
    return Records.from_texts(rows, layout, ARCHIVE_ORIGIN, options)
