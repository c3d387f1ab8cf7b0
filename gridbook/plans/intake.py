"""Plans for inspecting incoming data: links, archive members, files and their sizes."""

from pyspark.sql import DataFrame, SparkSession

from gridbook.functions.routing import table_name
from gridbook.jobs.intake import (
    compute_load_order,
    compute_file_metrics,
    route_files,
    check_table_coverage,
)
from gridbook.plans.wiring import write_report
from gridbook.sources.archives import list_members
from gridbook.sources.pages import extract_first_links
from gridbook.sources.tables import read_declared_specs, read_table
from gridbook.workspace import materialize

ROUTED_FILES_SQL = """(
    SELECT f.*, spec_no, row_tag AS table_name FROM export_files f
    LEFT JOIN table_specs ON starts_with(file_name, root_tag)
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY spec_no) = 1)"""


def export_link_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first link from each fetched page."""
    return extract_first_links(read_table(spark, data_dir, "pages"))


EXPORT_LINK_DISCOVERY_SQL = """
SELECT page_id, nullif(regexp_extract(html, 'href="([^"]+)"', 1), '') AS link, link IS NOT NULL AS found FROM pages
"""


def archive_member_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archive members in directory order with size and target table. Write unreadable archives to a report."""
    specs = read_declared_specs(spark, data_dir)
    members_df = materialize(
        list_members(read_table(spark, data_dir, "export_archives"), specs)
    )
    unreadable_df = members_df.where("unreadable IS NOT NULL").selectExpr(
        "archive_id", "unreadable AS detail"
    )
    write_report("unreadable_archives", unreadable_df)
    return members_df.where("member_no > 0").select(
        "archive_id", "member_no", "member_name", "member_bytes", table_name(specs)
    )


def file_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each export file to its target table and flag file names that a load would reject."""
    return route_files(
        read_table(spark, data_dir, "export_files"),
        read_declared_specs(spark, data_dir),
    )


FILE_ROUTING_SQL = f"""
SELECT file_id, file_name, table_name,
    CASE WHEN table_name IS NULL THEN 'no_spec' WHEN file_name LIKE '%.xml' THEN 'ok' ELSE 'not_xml' END AS verdict
FROM {ROUTED_FILES_SQL}
"""


def export_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each export contains a file for every declared table."""
    return check_table_coverage(
        read_table(spark, data_dir, "export_files"),
        read_declared_specs(spark, data_dir),
    )


EXPORT_COVERAGE_SQL = f"""
SELECT *, files > 0 AS covered, min(files) OVER (PARTITION BY export_date) > 0 AS export_complete FROM (
    SELECT export_date, table_name, count(*) FILTER (file_name LIKE '%.xml') AS files
    FROM (SELECT DISTINCT export_date, unnest((SELECT list(row_tag) FROM table_specs)) AS table_name FROM export_files)
    LEFT JOIN {ROUTED_FILES_SQL} USING (export_date, table_name) GROUP BY ALL)
"""


def load_order_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the load order of each export's loadable files."""
    return compute_load_order(
        read_table(spark, data_dir, "export_files"),
        read_declared_specs(spark, data_dir),
    )


LOAD_ORDER_PLAN_SQL = f"""
SELECT file_id, export_date, table_name, row_number() OVER loading AS load_no,
    row_number() OVER (PARTITION BY export_date, table_name ORDER BY file_id) AS table_file_no,
    (sum(strlen(xml_text)) OVER loading - strlen(xml_text))::BIGINT AS bytes_before
FROM {ROUTED_FILES_SQL} WHERE table_name IS NOT NULL AND file_name LIKE '%.xml'
WINDOW loading AS (PARTITION BY export_date ORDER BY spec_no, file_id)
"""


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-file ingestion metrics: bytes read and records stored, ignored or quarantined."""
    return compute_file_metrics(
        read_table(spark, data_dir, "export_files"),
        read_declared_specs(spark, data_dir),
    )
