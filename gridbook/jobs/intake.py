"""Ingestion checks on export files, run before or alongside a load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.errors import raise_on_violations
from gridbook.functions.routing import with_table_routing, table_name
from gridbook.operators.ordering import with_sequence_columns
from gridbook.sources.files import scan_files
from gridbook.sources.records import IS_VALID_RECORD
from gridbook.specs import SpecList
from gridbook.workspace import materialize

XML_BYTES_EXPR = "CAST(octet_length(xml_text) AS bigint) AS xml_bytes"


def route_files(files: DataFrame, specs: SpecList) -> DataFrame:
    """Return each file with its target table and file name ``verdict``: ``ok``, ``no_spec`` or ``not_xml``."""
    verdict_expr = F.expr("coalesce(name_fault, 'ok') AS verdict")
    return with_table_routing(files, specs, "file_name").select(
        "file_id", "file_name", table_name(specs), verdict_expr
    )


def check_table_coverage(
    files: DataFrame, specs: SpecList, strict: bool = False
) -> DataFrame:
    """Count the XML files per export and declared table. With ``strict``, raise an error if a table has none."""
    count_exprs = ", ".join(
        f"count_if(table_no = {table_no} AND name_fault IS NULL)"
        for table_no in range(len(specs))
    )
    coverage = (
        with_table_routing(files, specs, "file_name")
        .groupBy("export_date")
        .agg(F.expr(f"array({count_exprs}) AS counts"))
        .selectExpr(
            "export_date",
            "array_min(counts) > 0 AS export_complete",
            "posexplode(counts) AS (table_no, files)",
        )
        .select(
            "export_date",
            table_name(specs),
            "files",
            F.expr("files > 0 AS covered"),
            "export_complete",
        )
    )
    if strict:
        raise_on_violations(
            coverage.where("NOT covered").select("export_date", "table_name"),
            "exports lack tables",
        )
    return coverage


def compute_load_order(files: DataFrame, specs: SpecList) -> DataFrame:
    """Number the loadable files of each export in load order, with cumulative byte offsets for tracking progress."""
    loadable_files = with_table_routing(files, specs, "file_name").where(
        "name_fault IS NULL"
    )
    file_sizes = materialize(
        loadable_files.selectExpr("file_id", "export_date", "table_no", XML_BYTES_EXPR)
    )
    partition_columns = ["export_date", "table_no"]
    numbered_files = with_sequence_columns(
        file_sizes,
        partition_columns,
        ["file_id"],
        "table_file_no",
        {"table_bytes_before": "xml_bytes"},
    )

    preceding_window = "OVER (PARTITION BY export_date ORDER BY table_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    table_offsets = (
        file_sizes.groupBy(*partition_columns)
        .agg(F.expr("count(*) AS files"), F.expr("sum(xml_bytes) AS xml_bytes"))
        .selectExpr(
            *partition_columns,
            f"coalesce(sum(files) {preceding_window}, 0) AS earlier_files",
            f"coalesce(sum(xml_bytes) {preceding_window}, 0) AS earlier_bytes",
        )
    )
    return numbered_files.join(table_offsets, partition_columns).select(
        "file_id",
        "export_date",
        table_name(specs),
        F.expr("earlier_files + table_file_no AS load_no"),
        "table_file_no",
        F.expr("earlier_bytes + table_bytes_before AS bytes_before"),
    )


def compute_file_metrics(files: DataFrame, specs: SpecList) -> DataFrame:
    """Return each file's size and record counts by load outcome, assuming an empty database. Files are parsed once."""
    records = scan_files(
        files.selectExpr("*", XML_BYTES_EXPR), specs, carry=["xml_bytes"]
    )
    return (
        records.without_ignored()
        .frame.groupBy("file_id", "table_no", "xml_bytes")
        .agg(
            F.expr("bool_or(record_no = 0 AND fault IS NOT NULL) AS rejected"),
            F.expr("sum(records) AS records"),
            F.expr("count_if(record_no > 0 AND fault IS NOT NULL) AS quarantined"),
            F.expr(f"count_if({IS_VALID_RECORD}) AS stored"),
        )
        .withColumn("ignored", F.expr("records - quarantined - stored"))
        .select(
            "file_id",
            table_name(specs),
            "xml_bytes",
            "rejected",
            "records",
            "quarantined",
            "ignored",
            "stored",
        )
    )
