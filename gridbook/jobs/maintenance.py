"""Jobs that keep unit tables up to date across full exports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.database import Database, TableDefinition
from gridbook.operators.dedup import get_first_per_key
from gridbook.workspace import map_concurrently


def write_deduplicated(
    df: DataFrame, database: Database, name: str, key: str, order_by: str
) -> DataFrame:
    """Write the first row per key to table ``name`` and return it, counting dropped duplicates in ``ignored_rows``.

    Rows with a null key cannot be stored. They are written to the log table ``<name>_null_keys`` for review.
    """
    keyed_df = df.where(f"{key} IS NOT NULL")
    duplicate_counts = (
        keyed_df.groupBy(key)
        .agg(F.expr("count(*) - 1 AS ignored_rows"))
        .where("ignored_rows > 0")
    )
    deduplicated_df = (
        get_first_per_key(keyed_df, [key], [order_by])
        .join(duplicate_counts, key, "left")
        .fillna(0, "ignored_rows")
    )
    database.logs.save(f"{name}_null_keys", df.where(f"{key} IS NULL"))
    return database.save(name, deduplicated_df, key)


def upsert(
    df: DataFrame, database: Database, name: str, key: str, version_cols: Sequence[str]
) -> None:
    """Upsert ``df`` into a table, keeping the latest row per key by ``version_cols``. Nulls sort as oldest.

    The result is written as a new table version, so a failed merge leaves the previous version intact.
    This suits full exports, which touch nearly every row; use ``streaming.current_totals`` for small batches.
    """
    database.create(TableDefinition.of_frame(name, df, key))
    combined_df = database.read(name).unionByName(df.where(f"{key} IS NOT NULL"))
    database.replace(
        name,
        get_first_per_key(
            combined_df, [key], [f"{column} DESC NULLS LAST" for column in version_cols]
        ),
    )


def drop_deleted(
    tables: Mapping[str, DataFrame],
    deleted_keys: DataFrame,
    database: Database,
    key: str,
) -> None:
    """Save each of ``tables`` under its name, excluding rows whose key is in ``deleted_keys``."""

    def save_remaining_rows(name: str) -> None:
        database.save(
            name,
            tables[name]
            .join(deleted_keys, key, "left_anti")
            .select(*tables[name].columns),
            key,
        )

    map_concurrently(database.spark, save_remaining_rows, tables)
