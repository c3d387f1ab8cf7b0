"""Table specs, which define the schema of every loaded table. Schemas are never inferred from the data."""

from __future__ import annotations

import posixpath
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import astuple, dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession

from gridbook.errors import SpecError
from gridbook.functions.conversion import SQL_TYPES
from gridbook.operators.rows import create_small_df
from gridbook.paths import SharedPath

SPEC_SCHEMA = (
    "spec_no bigint, root_tag string, row_tag string, key_field string, "
    "field_list array<struct<field_name: string, xsd_type: string, ref_table: string, ref_field: string>>"
)
MAX_TABLES = 10_000
TABLE_NAME = re.compile(r"[A-Za-z0-9][A-Za-z0-9_]*")


def _require_unique_names(names: Iterable[str], label: str) -> None:
    duplicates = [
        name
        for name, count in Counter(name.lower() for name in names).items()
        if count > 1
    ]
    if duplicates:
        raise SpecError(
            f"{label} must differ in more than case: {', '.join(duplicates)}"
        )


@dataclass(frozen=True)
class FieldSpec:
    """A column definition with an optional foreign key reference."""

    name: str
    xsd_type: str = "string"
    ref_table: str | None = None
    ref_field: str | None = None

    def __post_init__(self):
        if self.xsd_type not in SQL_TYPES:
            raise SpecError(f"field {self.name} has the unknown type {self.xsd_type!r}")

    @property
    def target(self) -> str | None:
        """The referenced ``table.column``, or None if the field is not a foreign key."""
        return f"{self.ref_table}.{self.ref_field}" if self.ref_table else None


@dataclass(frozen=True)
class TableSpec:
    """A table definition.

    ``root_tag`` is the XML root element and file name prefix; ``row_tag`` is the record element and table name.
    """

    root_tag: str
    row_tag: str
    fields: tuple[FieldSpec, ...]
    key: str | None = None

    def __post_init__(self):
        if not TABLE_NAME.fullmatch(self.row_tag):
            raise SpecError(f"{self.row_tag!r} cannot be the name of a table")
        if not self.fields:
            raise SpecError(f"{self.row_tag} has no fields")
        _require_unique_names(self.field_names, f"the fields of {self.row_tag}")
        if self.key is not None and self.key not in self.field_names:
            raise SpecError(f"the key {self.key} is not a field of {self.row_tag}")

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]


class SpecList(Sequence[TableSpec]):
    """Table specs in load order. DataFrames reference a spec by its index, in the ``table_no`` column."""

    def __init__(self, tables: Iterable[TableSpec]):
        self._tables = tuple(tables)
        self.names = [table.row_tag for table in self._tables]
        _require_unique_names(self.names, "table names")

    def __len__(self) -> int:
        return len(self._tables)

    def __getitem__(self, table_no):
        return self._tables[table_no]

    def number(self, name: str) -> int:
        if name not in self.names:
            raise SpecError(f"no table {name} is declared")
        return self.names.index(name)

    def named(self, name: str) -> TableSpec:
        return self[self.number(name)]

    def having(self, predicate: Callable[[FieldSpec], bool]) -> list[str]:
        """Return the names of the tables with at least one field matching ``predicate``."""
        return [table.row_tag for table in self if any(map(predicate, table.fields))]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a ``SPEC_SCHEMA`` DataFrame with one row per table."""
        return tables_to_df(spark, self)

    @classmethod
    def from_frame(cls, specs_df: DataFrame) -> SpecList:
        """Read the specs from a configuration table in ``SPEC_SCHEMA``."""
        return cls(table.spec() for table in parse_table_entries(specs_df))


class TableEntry(NamedTuple):
    """A table list entry. Its ``root_tag`` and ``key`` are enough to derive the rest of the spec from schemas."""

    root_tag: str
    key: str | None = None
    row_tag: str | None = None
    fields: tuple[FieldSpec, ...] = ()

    def spec(self) -> TableSpec:
        if self.row_tag is None:
            raise SpecError(
                f"the fields of {self.root_tag} are not declared; derive them from the documentation"
            )
        return TableSpec(self.root_tag, self.row_tag, self.fields, self.key)


TableList = Sequence[TableEntry | TableSpec]


def tables_to_df(spark: SparkSession, tables: TableList) -> DataFrame:
    """Return a ``SPEC_SCHEMA`` DataFrame with one row per table."""
    rows = (
        (
            spec_no,
            table.root_tag,
            table.row_tag,
            table.key,
            [astuple(field) for field in table.fields],
        )
        for spec_no, table in enumerate(tables, 1)
    )
    return create_small_df(spark, rows, SPEC_SCHEMA)


def parse_table_entries(specs_df: DataFrame) -> list[TableEntry]:
    """Parse a configuration table in ``SPEC_SCHEMA``. The ``row_tag`` and ``field_list`` columns are optional."""
    aligned_df = specs_df.unionByName(
        create_small_df(specs_df.sparkSession, [], SPEC_SCHEMA),
        allowMissingColumns=True,
    )
    rows = aligned_df.orderBy("spec_no").take(MAX_TABLES + 1)
    if len(rows) > MAX_TABLES:
        raise SpecError(f"more than {MAX_TABLES} tables are declared")
    return [
        TableEntry(
            r.root_tag,
            r.key_field,
            r.row_tag,
            (*map(_parse_stored_field, r.field_list or ()),),
        )
        for r in rows
    ]


def read_table_list(spark: SparkSession, path: str) -> list[TableEntry]:
    """Read the table list from Parquet in ``SPEC_SCHEMA``, or from a YAML index (see the README)."""
    if path.endswith((".yaml", ".yml")):
        return list(_read_yaml_tables(spark, path))
    return parse_table_entries(spark.read.schema(SPEC_SCHEMA).parquet(path))


def read_specs(spark: SparkSession, path: str) -> SpecList:
    """Read a table list as specs. Every table must declare its fields."""
    return SpecList(table.spec() for table in read_table_list(spark, path))


def _parse_stored_field(field: Row) -> FieldSpec:
    return FieldSpec(
        field.field_name, field.xsd_type or "string", field.ref_table, field.ref_field
    )


def _read_yaml_tables(spark: SparkSession, index_path: str) -> Iterable[TableEntry]:
    try:
        from yaml import safe_load
    except ImportError as error:
        raise SpecError("YAML declarations need the PyYAML package") from error

    index_file = SharedPath(spark, index_path)
    spec_dir = SharedPath(spark, posixpath.dirname(str(index_file)))
    for entry in safe_load(index_file.read_text()):
        if "spec" in entry and (spec_dir / entry["spec"]).exists():
            table = safe_load((spec_dir / entry["spec"]).read_text())
            fields = tuple(map(_parse_yaml_field, table["fields"]))
            yield TableEntry(
                table["root"], entry.get("primary"), table["element"], fields
            )
        else:
            yield TableEntry(
                entry.get("root") or posixpath.splitext(entry["spec"])[0],
                entry.get("primary"),
            )


def _parse_yaml_field(field: dict) -> FieldSpec:
    reference = field.get("references") or {}
    return FieldSpec(
        field["name"],
        field.get("xsd", "string"),
        reference.get("table"),
        reference.get("column"),
    )
