"""Insert-or-ignore writes, the final step of every load.

Each record is written twice. A single Spark job cannot write multiple schemas, so parsed records are first staged,
partitioned by table, without a shuffle. Each partition is then deduplicated and written directly to its table.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from gridbook.database import ORIGIN, ORIGIN_FIELDS, Database, TableDefinition
from gridbook.functions.conversion import DECLARED_TYPES, StoredTypes
from gridbook.functions.sql import quoted
from gridbook.operators.dedup import get_first_per_key, prefilter_by_keys
from gridbook.paths import SharedPath
from gridbook.sources.records import IS_VALID_RECORD, Records
from gridbook.specs import TableSpec
from gridbook.workspace import map_concurrently, scratch_folder

NO_TABLE = -1

# Above this size, it is worth checking whether the batch is small before shuffling all of the table's keys.
LARGE_TABLE_BYTES = 1 << 30


def create_tables(
    database: Database, specs: Sequence[TableSpec], types: StoredTypes = DECLARED_TYPES
) -> None:
    """Create any missing declared tables, so they exist even if no records are loaded."""
    database.create_all([TableDefinition.of_spec(spec, types) for spec in specs])


class StagedRecords:
    """Records parsed once and staged in ``scratch``. ``notes`` holds the document rows and invalid records."""

    def __init__(self, records: Records, scratch: SharedPath):
        self._records = records.without_texts()
        self._folder = scratch.unique_child("records")
        routed_df = self._records.frame.selectExpr(
            "*", f"IF({IS_VALID_RECORD}, table_no, {NO_TABLE}) AS target"
        )
        routed_df.write.partitionBy("target").parquet(str(self._folder))
        self._targets = {
            int(name.removeprefix("target=")) for name in self._folder.names()
        }
        self.notes = self._part(NO_TABLE)

    def insert_or_ignore(
        self,
        database: Database,
        order: Sequence[str] | None = None,
        once: bool = False,
        types: StoredTypes = DECLARED_TYPES,
        admit: Callable[[DataFrame], DataFrame] = lambda records: records,
    ) -> None:
        """Insert the first record by ``order`` for each new key, and all records of keyless tables.

        Records are first filtered by ``admit``. With ``once``, a keyless table skips records whose origin it
        already contains, which makes retries after a failure idempotent. Each table gets one atomic append.
        """
        order_sql = f"struct({', '.join(order or self._records.origin)}) AS _order"

        def write_table(table_no: int) -> None:
            spec = self._records.layout.tables[table_no]
            name, join_key = spec.row_tag, spec.key or ORIGIN
            df = self._typed(admit(self._part(table_no)), name, types, order_sql)
            if spec.key:
                df = get_first_per_key(df, [quoted(spec.key)], ["_order"])
            if (spec.key or once) and database.batches(name):
                existing_keys = database.read(name, origin=True).selectExpr(
                    quoted(join_key)
                )
                if database.size(name) > LARGE_TABLE_BYTES:
                    incoming_keys = (
                        self._typed(self._part(table_no), name, types)
                        .selectExpr(quoted(join_key))
                        .to(existing_keys.schema)
                    )
                    existing_keys = prefilter_by_keys(
                        existing_keys, incoming_keys, [quoted(join_key)]
                    )
                df = df.join(existing_keys, join_key, "left_anti")
            database.append(name, df)

        map_concurrently(database.spark, write_table, self._targets - {NO_TABLE})

    def append(self, database: Database) -> None:
        """Append all valid records to their tables without deduplicating."""

        def append_table(table_no: int) -> None:
            name = self._records.layout.tables[table_no].row_tag
            database.append(
                name, self._typed(self._part(table_no), name, DECLARED_TYPES)
            )

        map_concurrently(database.spark, append_table, self._targets - {NO_TABLE})

    def _part(self, target: int) -> DataFrame:
        df = self._records.frame
        paths = (
            [str(self._folder / f"target={target}")] if target in self._targets else []
        )
        return df.sparkSession.read.schema(df.schema).parquet(*paths)

    def _typed(
        self, partition_df: DataFrame, name: str, types: StoredTypes, *extra: str
    ) -> DataFrame:
        origin_cols = self._records.origin
        origin_exprs = (
            f"CAST({field if field in origin_cols else 'NULL'} AS {sql_type}) AS {field}"
            for field, sql_type in ORIGIN_FIELDS.items()
        )
        extra = f"struct({', '.join(origin_exprs)}) AS {ORIGIN}", *extra
        return replace(self._records, frame=partition_df).table(
            name, extra=extra, types=types
        )


def append_records(records: Records, database: Database) -> None:
    """Append valid records to their tables. The records must already be deduplicated by key."""
    with scratch_folder(database.spark) as scratch:
        StagedRecords(records, scratch).append(database)
