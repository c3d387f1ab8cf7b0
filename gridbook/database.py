"""A database stored as a folder of Parquet tables and registered in the Spark catalog.

::

    <database>/<table>/_definition.json       columns, primary key and foreign keys
    <database>/<table>/version-000000/<batch>/*.parquet
    <database>/<table>/version-000001/...     a replacement, with the definition that applies from then on

Rows are written to a hidden staging folder and then renamed into place, so writes are atomic and
nothing is ever overwritten. Like Spark's streaming checkpoints, this requires a file system
with atomic renames. Read-modify-write jobs hold a lease so that they run one at a time.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from gridbook.errors import GridbookError, SpecError
from gridbook.functions.conversion import DECLARED_TYPES, StoredTypes
from gridbook.functions.sql import literal, quoted
from gridbook.lease import lease
from gridbook.operators.rows import create_small_df, union_all
from gridbook.paths import SharedPath
from gridbook.specs import TABLE_NAME, TableSpec
from gridbook.workspace import map_concurrently, output_folder

DEFINITION_FILE = "_definition.json"
DRAFT = "_draft"
TABLE_STATISTICS = "table_statistics"
# URI schemes of object stores that rename a folder file by file.
WITHOUT_ATOMIC_RENAME = (
    "cos:",
    "gs:",
    "oss:",
    "s3:",
    "s3a:",
    "s3n:",
    "swift:",
    "wasb:",
    "wasbs:",
)
TYPE_WIDENINGS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))

# Row-level lineage column. It is stored in the files but is not part of the table schema.
ORIGIN = "_origin"
ORIGIN_FIELDS = {
    "file_id": "bigint",
    "archive_id": "bigint",
    "member_no": "int",
    "record_no": "bigint",
}
ORIGIN_TYPE = (
    "struct<"
    + ", ".join(f"{name}: {sql_type}" for name, sql_type in ORIGIN_FIELDS.items())
    + ">"
)


@dataclass(frozen=True)
class TableDefinition:
    """A table's ordered columns with their SQL types, primary key, and foreign key targets as ``table.column``."""

    name: str
    columns: Mapping[str, str]
    key: str | None = None
    references: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if not TABLE_NAME.fullmatch(self.name):
            raise SpecError(f"{self.name!r} cannot be the name of a table")

    @classmethod
    def of_spec(
        cls, spec: TableSpec, types: StoredTypes = DECLARED_TYPES
    ) -> TableDefinition:
        columns = {f.name: types[f.xsd_type].sql_type for f in spec.fields}
        references = {f.name: f.target for f in spec.fields if f.target}
        return cls(spec.row_tag, columns, spec.key, references)

    @classmethod
    def of_frame(
        cls, name: str, df: DataFrame, key: str | None = None
    ) -> TableDefinition:
        return cls(
            name,
            {column: sql_type for column, sql_type in df.dtypes if column != ORIGIN},
            key,
        )

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{quoted(name)} {sql_type}" for name, sql_type in self.columns.items()
        )

    def to_json(self, attached: str | None = None) -> str:
        return json.dumps({**asdict(self), "attached": attached}, indent=2)

    def can_hold(self, other: TableDefinition) -> bool:
        """Return whether this table can store ``other`` losslessly: same key and columns, with equal or wider types."""
        return (self.key, list(self.columns)) == (
            other.key,
            list(other.columns),
        ) and all(
            target_type == source_type
            or any(
                source_type in widening
                and target_type in widening[widening.index(source_type) :]
                for widening in TYPE_WIDENINGS
            )
            for target_type, source_type in zip(
                self.columns.values(), other.columns.values()
            )
        )

    def create_statement(
        self,
        identifier: str,
        file_format: str,
        location: object,
        options: Mapping[str, str],
    ) -> str:
        """Build the CREATE TABLE statement for an external table over the files at ``location``."""
        properties = {"gridbook.name": self.name, "gridbook.key": self.key}
        properties.update(
            {
                f"gridbook.references.{name}": target
                for name, target in self.references.items()
            }
        )
        return (
            f"CREATE TABLE IF NOT EXISTS {identifier} ({self.schema}) USING {file_format} "
            f"OPTIONS ({_format_properties({**options, 'path': str(location)})}) TBLPROPERTIES ({_format_properties(properties)})"
        )


def _format_properties(properties: Mapping[str, str | None]) -> str:
    return ", ".join(
        f"{literal(name)} = {literal(value)}"
        for name, value in properties.items()
        if value is not None
    )


def _format_version_name(version: int) -> str:
    return f"version-{version:06d}"


def _require_atomic_rename(location: object) -> None:
    if str(location).startswith(WITHOUT_ATOMIC_RENAME):
        raise GridbookError(
            f"{location} is in a store without atomic renames; keep the database elsewhere and export"
        )


class Database:
    """Opens or creates the database at ``location``. Its tables can be queried in SQL as ``<name>.<table>``."""

    def __init__(self, spark: SparkSession, location: object, name: str | None = None):
        self.spark = spark
        _require_atomic_rename(location)
        self.location = SharedPath(spark, location)
        _require_atomic_rename(self.location)
        self._given_name = name
        self.name = (
            name
            or "gridbook_"
            + hashlib.sha256(str(self.location).encode()).hexdigest()[:16]
        )
        self._definitions: dict[str, TableDefinition] = {}
        self._attached: dict[str, str | None] = {}
        self._versions: dict[str, int] = {}
        self._own_versions: set[str] = set()

        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {literal(str(self.location))}"
        )
        if name and str(
            SharedPath(spark, unquote(spark.catalog.getDatabase(name).locationUri))
        ) != str(self.location):
            raise GridbookError(
                f"the catalog already has a database {name} in another place"
            )
        map_concurrently(spark, self._register, self.tables())

    @classmethod
    def fresh(cls, spark: SparkSession) -> Database:
        """Create an empty database in the session's shared folder."""
        return cls(spark, output_folder(spark, "database"))

    @cached_property
    def logs(self) -> Database:
        """The database for metadata such as load outcomes. It is named ``<name>_logs`` in SQL and never exported."""
        return Database(
            self.spark,
            self.location / "_logs",
            self._given_name and f"{self._given_name}_logs",
        )

    def writing(self) -> AbstractContextManager[None]:
        """Hold the write lease for the duration of a ``with`` block. Fails if another job holds it."""
        return lease(self.location / "_leases", self.spark.sparkContext.applicationId)

    def tables(self) -> list[str]:
        """Return all table names, in their declared case."""
        return [name for name in self.location.names() if self.has(name)]

    def has(self, name: str) -> bool:
        definition_path = self.location / name / DEFINITION_FILE
        if name not in self._definitions and definition_path.exists():
            versioned_path = (
                self.location
                / name
                / _format_version_name(self._version(name))
                / DEFINITION_FILE
            )
            metadata = json.loads(
                (
                    versioned_path if versioned_path.exists() else definition_path
                ).read_text()
            )
            self._attached[name] = metadata.pop("attached")
            self._definitions[name] = TableDefinition(**metadata)
        return name in self._definitions

    def definition(self, name: str) -> TableDefinition:
        if not self.has(name):
            raise GridbookError(f"there is no table {name} in {self.location}")
        return self._definitions[name]

    def identifier(self, name: str) -> str:
        """Return the table's qualified SQL identifier."""
        return f"{quoted(self.name)}.{quoted(name)}"

    def create(self, definition: TableDefinition, attached: str | None = None) -> None:
        """Create a table if it does not exist, either empty or read-only over the Parquet data at ``attached``."""
        if self._define(definition, attached):
            self._register(definition.name)

    def create_all(self, definitions: Sequence[TableDefinition]) -> None:
        """Create any missing tables and register them in the catalog in the given order, parent tables first."""
        for definition, is_new in zip(
            definitions, map_concurrently(self.spark, self._define, definitions)
        ):
            if is_new:
                self._register(definition.name)

    def read(
        self, name: str, origin: bool = False, batch: str | None = None
    ) -> DataFrame:
        """Read a snapshot of the table, or of one ``batch``. ``origin`` adds the lineage column."""
        schema = self.definition(name).schema + (
            f", {ORIGIN} {ORIGIN_TYPE}" if origin else ""
        )
        folder = self._data(name) / batch if batch else self._data(name)
        return self.spark.read.schema(schema).parquet(
            str(folder), recursiveFileLookup=True
        )

    def read_all(self) -> dict[str, DataFrame]:
        """Return a DataFrame for every table, keyed by table name."""
        names = self.tables()
        return dict(zip(names, map_concurrently(self.spark, self.read, names)))

    def origins(self, names: Iterable[str]) -> DataFrame:
        """Read the lineage fields of every row in the named tables, in one scan that prunes all other columns."""
        folders = [str(self._data(name)) for name in names]
        reader = self.spark.read.schema(f"{ORIGIN} {ORIGIN_TYPE}")
        return reader.parquet(*folders, recursiveFileLookup=True).select(f"{ORIGIN}.*")

    def batches(self, name: str) -> list[str]:
        """Return the batch names in the table's current version."""
        return self._data(name).names()

    def size(self, name: str) -> int:
        """Return the size of the table's current version in bytes."""
        return self._data(name).size()

    def append(self, name: str, df: DataFrame, batch: str | None = None) -> None:
        """Append rows atomically. Appending again with the same ``batch`` name is a no-op."""
        data_dir = self._data(name)
        target = data_dir / batch if batch else data_dir.unique_child("batch")
        if not target.exists():
            with self._drafting(name, target) as staging_dir:
                self._write(self.definition(name), df, staging_dir)
            self.spark.sql(f"REFRESH TABLE {self.identifier(name)}")

    def replace(self, name: str, df: DataFrame, batch: str | None = None) -> None:
        """Atomically commit ``df``, which may be derived from the table itself, as the table's next version.

        Earlier versions are retained for active readers until ``prune`` is called. This is a no-op
        if the current version was already written with the same ``batch`` name.
        """
        if not batch or batch not in self.batches(name):
            self._add_version(self.definition(name), df, batch or "batch")

    def redefine(self, definition: TableDefinition, df: DataFrame) -> None:
        """Atomically replace both the definition and the data of an existing table."""
        self._add_version(definition, df, "batch")
        self._definitions[definition.name] = definition
        # The table is external, so this drops only its entry in the catalog.
        self.spark.sql(f"DROP TABLE {self.identifier(definition.name)}")
        self._register(definition.name)

    def save(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Replace a table's contents with ``df``, creating the table if needed, and read it back."""
        self.create(TableDefinition.of_frame(name, df, key))
        self.replace(name, df)
        return self.read(name)

    def compact(self) -> None:
        """Compact each multi-batch table into a single batch. Replaying a stream's last batch remains a no-op."""

        def compact_table(name: str) -> None:
            batches = [] if self._attached[name] else self.batches(name)
            if len(batches) > 1:
                self._add_version(
                    self.definition(name), self.read(name, origin=True), batches[-1]
                )

        map_concurrently(self.spark, compact_table, self.tables())

    def dead_folders(self, keep: int = 0) -> list[SharedPath]:
        """List uncommitted staging folders and each table's superseded versions, except the latest ``keep``."""
        stale_folders = []
        for name in self.tables():
            oldest_retained = _format_version_name(
                max(self._version(name) - max(keep, 0), 0)
            )
            for entry in (self.location / name).names(hidden=True):
                if (
                    entry.startswith(DRAFT)
                    or _format_version_name(0) <= entry < oldest_retained
                ):
                    stale_folders.append(self.location / name / entry)
        return stale_folders

    def prune(self, keep: int = 0) -> None:
        """Delete only the ``dead_folders`` this instance wrote, since those of other writers may still be in use."""
        for folder in self.dead_folders(keep):
            if str(folder) in self._own_versions:
                folder.remove()
                self._own_versions.remove(str(folder))

    def analyze(self, columns: bool | None = None) -> None:
        """Record every table's row count and size in bytes, reading only the Parquet footers.

        Column statistics (``columns``) require a full scan and are stored in the catalog. By default they are
        computed only if the session's cost-based optimizer is enabled, as nothing else reads them there.
        """
        if columns is None:
            columns = self.spark.conf.get("spark.sql.cbo.enabled") == "true"
        tables = self.read_all()
        sizes = ((name, 0, self.size(name)) for name in tables)
        stats_dfs = [
            create_small_df(
                self.spark, sizes, "table_name string, row_count bigint, bytes bigint"
            )
        ]
        stats_dfs += [
            tables[name].selectExpr(f"{literal(name)} AS table_name", "1L AS row_count")
            for name in tables
        ]
        self.logs.save(
            TABLE_STATISTICS,
            union_all(stats_dfs)
            .groupBy("table_name")
            .sum()
            .toDF(*stats_dfs[0].columns),
        )
        if columns:
            statement = "ANALYZE TABLE {} COMPUTE STATISTICS FOR ALL COLUMNS"
            map_concurrently(
                self.spark,
                lambda name: self.spark.sql(statement.format(self.identifier(name))),
                tables,
            )

    def statistics(self) -> DataFrame:
        """Return each table's ``row_count`` and ``bytes`` as of the last ``analyze`` in any session."""
        return self.logs.read(TABLE_STATISTICS)

    def _define(self, definition: TableDefinition, attached: str | None = None) -> bool:
        """Store a new table definition and return True, or return False if a compatible one already exists."""
        name = definition.name
        if self.has(name):
            if not self.definition(name).can_hold(definition):
                raise SpecError(
                    f"table {name} exists with other columns or another key"
                )
            return False
        initial_version_dir = self.location / name / _format_version_name(0)
        if not initial_version_dir.exists():
            initial_version_dir.make_folder()
            self._own_versions.add(str(initial_version_dir))
        (self.location / name).add_text_file(
            DEFINITION_FILE, definition.to_json(attached)
        )
        self._attached[name], self._versions[name], self._definitions[name] = (
            attached,
            0,
            definition,
        )
        return True

    @contextmanager
    def _drafting(self, name: str, target: SharedPath) -> Iterator[SharedPath]:
        """Yield a hidden staging folder that is renamed to ``target`` on success and deleted on failure."""
        staging_dir = (self.location / name).unique_child(DRAFT)
        try:
            yield staging_dir
            staging_dir.move_to(target)
        finally:
            staging_dir.remove()

    def _add_version(
        self, definition: TableDefinition, df: DataFrame, batch: str
    ) -> None:
        name = definition.name
        version = self._version(definition.name) + 1
        target = self.location / name / _format_version_name(version)
        with self._drafting(name, target) as staging_dir:
            self._write(definition, df, staging_dir / batch)
            staging_dir.add_text_file(DEFINITION_FILE, definition.to_json())
        self._own_versions.add(str(target))
        self._versions[name] = version
        self.spark.sql(
            f"ALTER TABLE {self.identifier(name)} SET LOCATION {literal(str(target))}"
        )

    def _version(self, name: str) -> int:
        """Return the latest version number, listing the folder only if the cached version is missing or stale."""
        folder = self.location / name
        cached_version = self._versions.get(name)
        if (
            cached_version is None
            or (folder / _format_version_name(cached_version + 1)).exists()
        ):
            self._versions[name] = max(
                int(version.removeprefix("version-")) for version in folder.names()
            )
        return self._versions[name]

    def _data(self, name: str) -> SharedPath:
        attached = self._attached[self.definition(name).name]
        if attached:
            return SharedPath(self.spark, attached)
        return self.location / name / _format_version_name(self._version(name))

    def _register(self, name: str) -> None:
        definition = self.definition(name)
        options = {"recursiveFileLookup": "true"}
        self.spark.sql(
            definition.create_statement(
                self.identifier(name), "parquet", self._data(name), options
            )
        )

    def _write(
        self, definition: TableDefinition, df: DataFrame, folder: SharedPath
    ) -> None:
        name = definition.name
        columns = definition.columns
        if self._attached[name]:
            raise GridbookError(f"table {name} is attached read-only")
        cast_exprs = [
            f"CAST({quoted(column)} AS {sql_type}) AS {quoted(column)}"
            for column, sql_type in columns.items()
        ]
        origin_columns = [ORIGIN] if ORIGIN in df.columns else []
        df.selectExpr(*cast_exprs, *origin_columns).write.parquet(str(folder))
