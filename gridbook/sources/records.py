"""Typed records from multiple tables in a single DataFrame.

All tables are parsed, cast, validated and deduplicated in one pass, however many are declared. To
make that possible they share columns: each table's n-th field of a given type maps to the column
``<type>_<n>``. ``Records.table`` restores the declared column names for one table.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from gridbook.functions.conversion import (
    DECLARED_TYPES,
    FlagReading,
    StoredTypes,
    build_cast_sql,
)
from gridbook.functions.routing import table_name
from gridbook.functions.sql import case_when, collection_literal, literal, quoted
from gridbook.operators.dedup import get_first_per_key
from gridbook.operators.rows import SEPARATOR
from gridbook.sources.xml_text import XML_WHITESPACE, DocumentLayout
from gridbook.specs import FieldSpec, SpecList
from gridbook.workspace import materialize

IS_VALID_RECORD = "record_no > 0 AND fault IS NULL"


@dataclass(frozen=True)
class ParseOptions:
    """The boolean parse mode, and whether to accept indentation, time zone offsets and date-only timestamps."""

    flags: FlagReading = FlagReading.MEANING
    indented: bool = False
    drop_offsets: bool = False
    bare_days: bool = False


class RecordLayout:
    """Maps the fields of the selected ``tables`` (all by default) to shared columns."""

    def __init__(self, specs: SpecList, tables: Iterable[str] | None = None):
        self.specs = specs
        self.tables = {
            specs.number(name): specs.named(name)
            for name in (specs.names if tables is None else tables)
        }
        self.column_types: dict[str, str] = {}
        self.column_of: dict[int, dict[str, str]] = {}
        for table_no, spec in self.tables.items():
            type_counts = Counter()
            self.column_of[table_no] = {}
            for field in spec.fields:
                column = f"{field.xsd_type}_{type_counts[field.xsd_type]}"
                type_counts[field.xsd_type] += 1
                self.column_of[table_no][field.name] = column
                self.column_types[column] = field.xsd_type
        self.place_of = {
            column: index for index, column in enumerate(self.column_types)
        }
        self.text_columns = [f"{column}_text" for column in self.column_types]

    def shapes(self, options: ParseOptions) -> dict[int, DocumentLayout]:
        return {
            table_no: DocumentLayout(
                root_tag=spec.root_tag,
                row_tag=spec.row_tag,
                places={
                    name: self.place_of[column]
                    for name, column in self.column_of[table_no].items()
                },
                width=len(self.place_of),
                repeatable={
                    field.name for field in spec.fields if field.xsd_type == "string"
                },
                padding=XML_WHITESPACE if options.indented else "",
            )
            for table_no, spec in self.tables.items()
        }

    def columns_holding(self, predicate: Callable[[FieldSpec], bool]) -> list[str]:
        """Return the shared columns that hold a field matching ``predicate`` in any table."""
        return sorted(
            {
                self.column_of[no][f.name]
                for no, spec in self.tables.items()
                for f in spec.fields
                if predicate(f)
            }
        )

    def stored(self, column: str, types: StoredTypes) -> str:
        """Build SQL that converts ``column`` to its storage type in ``types``."""
        return types[self.column_types[column]].template.format(column)

    def key_text(self, types: StoredTypes = DECLARED_TYPES) -> str:
        """Build SQL that casts a record's typed key to string, so keys of all types are comparable in one column."""
        tables_by_column = defaultdict(list)
        for table_no, spec in self.tables.items():
            if spec.key:
                tables_by_column[self.column_of[table_no][spec.key]].append(table_no)
        key_exprs = {
            column: f"CAST({self.stored(column, types)} AS string)"
            for column in tables_by_column
        }
        return case_when(
            [
                (table_filter_sql(tables_by_column[column]), key_exprs[column])
                for column in key_exprs
            ],
            literal(None),
        )

    def field_lookup(
        self, columns: Collection[str], get_label: Callable[[FieldSpec], str | None]
    ) -> str:
        """Build SQL for an array with the label of the field that each of ``columns`` holds in the row's table."""
        rows = []
        for table_no, spec in enumerate(self.specs):
            column_by_field = self.column_of.get(table_no, {})
            labels = {
                column_by_field.get(field.name): get_label(field)
                for field in spec.fields
            }
            rows.append([labels.get(column) for column in columns])
        return f"{collection_literal(rows, 'array<array<string>>')}[table_no]"


def table_filter_sql(table_nos: Iterable[int]) -> str:
    """Build a SQL predicate that matches rows of the given tables."""
    in_list = ", ".join(map(str, table_nos))
    return f"table_no IN ({in_list})" if in_list else "false"


@dataclass(frozen=True)
class Records:
    """Parsed XML with one row per record and one per document (``record_no`` 0, with the count in ``records``).

    All rows have ``table_no``, ``fault`` and ``detail``. Record rows also have the shared columns, each with its
    raw ``<column>_text``. ``origin`` names the lineage columns that identify a row and define the load order.
    """

    frame: DataFrame
    layout: RecordLayout
    origin: tuple[str, ...]

    @classmethod
    def from_texts(
        cls,
        rows: DataFrame,
        layout: RecordLayout,
        origin: Sequence[str],
        options: ParseOptions,
    ) -> Records:
        """Cast the raw rows from the ``xml_text`` parser, and flag invalid values and null keys."""
        cast_options = options.flags, options.drop_offsets, options.bare_days
        cast_exprs = [
            f"{build_cast_sql(f'{column}_text', xsd_type, *cast_options)} AS {column}"
            for column, xsd_type in layout.column_types.items()
        ]
        # The explode blocks predicate pushdown, which would otherwise inline every cast into each filter on ``fault``.
        df = (
            rows.selectExpr("*", *cast_exprs)
            .selectExpr(
                "* EXCEPT (text_fault)",
                f"explode(array({_fault_sql(layout)})) AS fault",
            )
            .selectExpr(
                "* EXCEPT (text_detail)", f"{_fault_detail_sql(layout)} AS detail"
            )
        )
        return cls(df, layout, tuple(origin))

    def where(self, condition: str) -> Records:
        return replace(self, frame=self.frame.where(condition))

    def without_texts(self) -> Records:
        """Drop the validation-only columns before records are written."""
        return replace(
            self, frame=self.frame.drop("field_tags", *self.layout.text_columns)
        )

    def sound(self) -> Records:
        """Return the valid records, including those with duplicate keys."""
        return self.where(IS_VALID_RECORD)

    def identity(self, types: StoredTypes = DECLARED_TYPES) -> str:
        """Build SQL for the per-table deduplication key: a valid record's key, or else the row's unique origin."""
        return f"coalesce(IF({IS_VALID_RECORD}, {self.layout.key_text(types)}, NULL), {origin_key_sql(self.origin)})"

    def without_ignored(self) -> Records:
        """Deduplicate valid records by table and key, keeping the first in load order. Other rows are retained."""
        keyed_df = self.frame.selectExpr("*", f"{self.identity()} AS identity")
        return replace(
            self,
            frame=get_first_per_key(
                keyed_df, ["table_no", "identity"], self.origin
            ).drop("identity"),
        )

    def kept(self) -> Records:
        """Return the valid, deduplicated records that a load into an empty database would store."""
        return self.sound().without_ignored()

    def table(
        self,
        name: str,
        fields: Sequence[str] | None = None,
        extra: Sequence[str] = (),
        types: StoredTypes = DECLARED_TYPES,
    ) -> DataFrame:
        """Return one table's rows, selecting the ``extra`` SQL expressions and then ``fields`` (all by default)."""
        table_no = self.layout.specs.number(name)
        column_by_field = self.layout.column_of[table_no]
        columns = [
            f"{self.layout.stored(column_by_field[f], types)} AS {quoted(f)}"
            for f in fields or column_by_field
        ]
        return self.frame.where(f"table_no = {table_no}").selectExpr(*extra, *columns)

    def tables(self, fields: Mapping[str, Sequence[str]]) -> dict[str, DataFrame]:
        """Return a DataFrame per table with the given fields, parsing the documents only once."""
        layout = self.layout
        required_columns = {
            layout.column_of[layout.specs.number(name)][f]
            for name in fields
            for f in fields[name]
        }
        materialized = replace(
            self,
            frame=materialize(
                self.frame.selectExpr("table_no", *sorted(required_columns))
            ),
        )
        return {name: materialized.table(name, fields[name]) for name in fields}

    def cells(
        self,
        predicate: Callable[[FieldSpec], bool],
        value_template: str = "CAST({value} AS string)",
        extra: Sequence[str] = (),
    ) -> DataFrame:
        """Unpivot fields matching ``predicate`` to rows of ``table_name``, ``field_name``, ``xsd_type`` and ``value``.

        ``value_template`` is a SQL template over the field's typed ``{value}`` and its raw ``{text}``. Rows
        where it evaluates to null are dropped. The columns named in ``extra`` are passed through.
        """
        layout = self.layout
        columns = layout.columns_holding(predicate)
        values_sql = ", ".join(
            value_template.format(value=column, text=f"{column}_text")
            for column in columns
        )
        values_sql = values_sql or value_template.format(
            value=literal(None), text=literal(None)
        )
        field_names = layout.field_lookup(
            columns, lambda field: field.name if predicate(field) else None
        )
        xsd_types = layout.field_lookup(columns, lambda field: field.xsd_type)
        return (
            self.frame.selectExpr(
                *extra, "table_no", f"posexplode(array({values_sql})) AS (place, value)"
            )
            .selectExpr(
                "*",
                f"get({field_names}, place) AS field_name",
                f"get({xsd_types}, place) AS xsd_type",
            )
            .where("value IS NOT NULL AND field_name IS NOT NULL")
            .select(*extra, table_name(layout.specs), "field_name", "xsd_type", "value")
        )


def origin_key_sql(columns: Iterable[str]) -> str:
    """Build SQL that concatenates the origin columns into one string.

    The separator is not a legal XML character, so the result never collides with a record key.
    """
    return f"concat_ws({literal(SEPARATOR)}, {', '.join(f'CAST({column} AS string)' for column in columns)})"


def can_misfit(field: FieldSpec) -> bool:
    """Return whether casting raw text to the field's type can fail."""
    return field.xsd_type not in ("string", "boolean")


def _fault_sql(layout: RecordLayout) -> str:
    cast_failures = [
        f"({column} IS NULL AND {column}_text IS NOT NULL)"
        for column in layout.columns_holding(can_misfit)
    ]
    requires_key = table_filter_sql(
        table_no for table_no, spec in layout.tables.items() if spec.key
    )
    return case_when(
        [
            ("text_fault IS NOT NULL OR record_no = 0", "text_fault"),
            (" OR ".join(cast_failures) or "false", "'bad_value'"),
            (f"{requires_key} AND {layout.key_text()} IS NULL", "'null_key'"),
        ]
    )


def _fault_detail_sql(layout: RecordLayout) -> str:
    columns = layout.columns_holding(can_misfit)
    error_prefixes = layout.field_lookup(
        columns, lambda field: f"{field.name} is not a valid {field.xsd_type}: "
    )
    invalid_values = ", ".join(
        f"IF({column} IS NULL, {column}_text, NULL)" for column in columns
    )
    message = f"array_join(zip_with({error_prefixes}, array({invalid_values}), (complaint, text) -> complaint || text), '; ')"
    return case_when(
        [
            ("fault = 'bad_value'", message),
            ("fault = 'null_key'", "'the key is missing'"),
        ],
        "text_detail",
    )
