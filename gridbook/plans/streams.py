"""Backfills that replay stored tables through the streaming jobs, restarting each job after every batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridbook.database import Database
from gridbook.jobs.inventory import stored_rows
from gridbook.jobs.load_archives import OUTCOMES_TABLE
from gridbook.plans.grid import LATEST_CHANGE_FIRST_SQL
from gridbook.plans.intake import ROUTED_FILES_SQL
from gridbook.sources.archives import save_archives
from gridbook.sources.tables import read_declared_specs, read_table
from gridbook.streaming import feeds
from gridbook.streaming.loads import (
    count_daily_files,
    load_arriving_archives,
    load_arriving_files,
)
from gridbook.streaming.replay import Feed, replay

# Replayed archives are named <received_at in microseconds>_<archive_id>.zip to preserve their arrival order.
_ARCHIVE_NAME = "concat(timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', received_at), '_', archive_id, '.zip')"
_RECEIVED, _ARCHIVE_ID = (
    f"CAST(regexp_extract(path, '(-?[0-9]+)_(-?[0-9]+)[.]zip$', {group}) AS bigint)"
    for group in (1, 2)
)


def stream_insert_or_ignore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files in arrival order, and return the origin of every stored row."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    feed = Feed.of_rows(
        read_table(spark, data_dir, "export_files"), arrival=["received_at", "file_id"]
    )
    replay(partial(load_arriving_files, feed.stream(), specs, database), feed)
    return stored_rows(database, specs.names).drop("archive_id", "member_no")


def stream_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archives as they land in a download folder, and return the arrival number and outcome of each."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    feed = Feed(spark, deliveries=2)
    downloads = feed.divided(
        read_table(spark, data_dir, "export_archives"), ["received_at", "archive_id"]
    )
    save_archives(
        downloads, feed.waiting, f"concat('delivery=', delivery, '/', {_ARCHIVE_NAME})"
    )
    replay(
        partial(
            load_arriving_archives,
            str(feed.watched),
            specs,
            database,
            arrival=[_RECEIVED, _ARCHIVE_ID],
        ),
        feed,
    )
    return database.logs.read(OUTCOMES_TABLE.name).selectExpr(
        f"{_ARCHIVE_ID} AS archive_id",
        "archive_id AS arrival_no",
        "outcome",
        "rows_added",
        "records_read - rows_added AS rows_ignored",
    )


def stream_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running metrics on the files received per day and table."""
    specs = read_declared_specs(spark, data_dir)
    database = Database.fresh(spark)
    feed = Feed.of_rows(read_table(spark, data_dir, "export_files"))
    replay(
        partial(count_daily_files, feed.stream(), specs, database, "daily_files"), feed
    )
    return database.read("daily_files")


STREAM_DAILY_INGEST_SQL = f"""
SELECT received_at::DATE AS received_on, table_name, count(*) AS files, sum(strlen(xml_text))::BIGINT AS xml_bytes,
    count(*) FILTER (received_at::DATE - export_date >= 2) AS late_files,
    max(received_at::DATE - export_date)::INT AS max_delay_days
FROM {ROUTED_FILES_SQL} GROUP BY ALL
"""


def stream_changes_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of grid operator changes and return the stored rows."""
    database = Database.fresh(spark)
    feed = Feed.of_rows(read_table(spark, data_dir, "grid_changes"))
    replay(partial(feeds.store_distinct, feed.stream(), database, "grid_changes"), feed)
    return database.read("grid_changes")


STREAM_CHANGES_ONCE_SQL = "SELECT DISTINCT * FROM grid_changes"


def stream_current_grid_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current unit count per grid operator as changes arrive out of order."""
    database = Database.fresh(spark)
    feed = Feed.of_rows(read_table(spark, data_dir, "grid_changes"))
    replay(partial(feeds.OPERATOR_ASSIGNMENTS.start, feed.stream(), database), feed)
    return feeds.read_units_per_operator(database)


STREAM_CURRENT_GRID_OPERATORS_SQL = f"""
SELECT new_grid_operator_no AS grid_operator_no, count(*) AS units, max(changed_at) AS last_changed_at FROM (
    FROM grid_changes WHERE unit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unit_no ORDER BY {LATEST_CHANGE_FIRST_SQL}) = 1)
GROUP BY ALL
"""


def stream_municipality_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the operating solar capacity per municipality as new unit versions replace old ones."""
    solar_units = read_table(spark, data_dir, "solar_units").select(
        "row_id",
        "unit_no",
        "updated_at",
        "municipality_key",
        "commissioned_on",
        "decommissioned_on",
        "gross_kw",
    )
    database = Database.fresh(spark)
    feed = Feed.of_rows(solar_units)
    replay(partial(feeds.MUNICIPALITY_POWER.start, feed.stream(), database), feed)
    return feeds.read_power_per_municipality(database)


STREAM_MUNICIPALITY_CAPACITY_SQL = """
SELECT municipality_key, count(*) AS units, coalesce(sum(gross_kw::DOUBLE), 0) AS gross_kw FROM (
    FROM solar_units WHERE unit_no IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY unit_no ORDER BY updated_at DESC NULLS LAST, row_id DESC) = 1)
WHERE commissioned_on IS NOT NULL AND decommissioned_on IS NULL GROUP BY ALL
"""


def stream_deleted_but_exported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each solar row that was exported after the unit's deletion notice."""
    database = Database.fresh(spark)
    units = Feed.of_rows(
        read_table(spark, data_dir, "solar_units").select(
            "row_id", "unit_no", "export_date"
        )
    )
    deletions = Feed.of_rows(read_table(spark, data_dir, "deleted_units"))
    replay(
        partial(
            feeds.alert_on_deleted,
            units.stream(),
            deletions.stream(),
            database,
            "alerts",
        ),
        units,
        deletions,
    )
    return database.read("alerts")


STREAM_DELETED_BUT_EXPORTED_SQL = """
SELECT row_id, unit_no, export_date, d.updated_at AS deleted_at, (export_date - d.updated_at::DATE)::INT AS days_since
FROM solar_units JOIN deleted_units d USING (unit_no) WHERE d.updated_at::DATE < export_date
"""
