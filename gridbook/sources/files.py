"""Read extracted export files: rows of ``file_id``, ``file_name`` and a ``path`` or ``xml_text`` (string or binary)."""

import io
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridbook.functions.routing import FILE_NAME_ERRORS, with_table_routing
from gridbook.functions.sql import literal
from gridbook.operators.rows import flat_map_rows, repartition_small_scan
from gridbook.sources.listing import find_files, estimate_parse_tasks
from gridbook.sources.records import (
    ParseOptions,
    RecordLayout,
    Records,
    table_filter_sql,
)
from gridbook.sources.xml_text import ROW_SCHEMA, parse_document, make_fault_row
from gridbook.sources.zip_access import open_file
from gridbook.specs import SpecList

FILE_ORIGIN_COLUMNS = ("file_id", "record_no")


def read_xml_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List all files in a folder by ``path``, regardless of size. ``file_id`` hashes the path and modification time."""
    files = find_files(spark, folder, recursive=False)
    return files.repartition(
        estimate_parse_tasks(files, "file_bytes"), "path"
    ).selectExpr(
        "xxhash64(path, modified_at) AS file_id",
        "modified_at AS received_at",
        "substring_index(path, '/', -1) AS file_name",
        "path",
    )


def scan_files(
    files: DataFrame,
    specs: SpecList,
    tables: Sequence[str] | None = None,
    carry: Sequence[str] = (),
    options: ParseOptions = ParseOptions(),
) -> Records:
    """Parse files into typed records, recording errors in ``fault`` instead of raising.

    If ``tables`` is given, files of other tables are filtered out before parsing. The columns named
    in ``carry`` are passed through to every row of their file.
    """
    layout = RecordLayout(specs, tables)
    document_layouts = layout.shapes(options)
    read_from_path = "xml_text" not in files.columns
    source_column, source_expr = (
        ("path", "path") if read_from_path else ("xml_text", "CAST(xml_text AS binary)")
    )
    # Once the XML is decoded to a string, the encoding in its declaration no longer applies.
    encoding = "utf-8" if dict(files.dtypes).get("xml_text") == "string" else None

    def read_file(
        table_no: int | None, name_fault: str | None, source: str | bytes
    ) -> Iterable[tuple]:
        if name_fault:
            return [make_fault_row(name_fault, FILE_NAME_ERRORS[name_fault])]
        return parse_document(
            partial(open_file if read_from_path else io.BytesIO, source),
            document_layouts[table_no],
            encoding,
        )

    required_columns = dict.fromkeys(["file_id", "file_name", source_column, *carry])
    documents = with_table_routing(
        files.selectExpr(*required_columns), specs, "file_name"
    )
    if tables is not None:
        # Routing already implies these prefixes, but only this form is pushed down to the scan to skip row groups.
        prefix_filters = [
            f"startswith(file_name, {literal(spec.root_tag)})"
            for spec in layout.tables.values()
        ]
        documents = documents.where(
            f"({' OR '.join(prefix_filters) or 'false'}) AND {table_filter_sql(layout.tables)}"
        )
    rows = flat_map_rows(
        repartition_small_scan(documents),
        read_file,
        arguments=["table_no", "name_fault", source_expr],
        schema=ROW_SCHEMA,
        carry=["file_id", *carry, "table_no"],
        texts=layout.text_columns,
    )
    return Records.from_texts(rows, layout, FILE_ORIGIN_COLUMNS, options)
