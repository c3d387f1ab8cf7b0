"""Route files to their target tables by file name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridbook.functions.sql import case_when, collection_literal, literal
from gridbook.specs import SpecList

FILE_NAME_ERRORS = {
    "no_spec": "no declared table matches the name",
    "not_xml": "the name does not end in .xml",
}


def table_name(specs: SpecList) -> Column:
    """Return a column that maps ``table_no`` to its table name."""
    return F.expr(
        f"{collection_literal(specs.names, 'array<string>')}[table_no] AS table_name"
    )


def resolve_table_no(specs: SpecList, file_name: str) -> int | None:
    """Return the ``table_no`` that ``with_table_routing`` assigns to a file name, or None if the name is invalid."""
    matches = (
        table_no
        for table_no, spec in enumerate(specs)
        if file_name.startswith(spec.root_tag)
    )
    return next(matches, None) if file_name.endswith(".xml") else None


def with_table_routing(
    files: DataFrame, specs: SpecList, name_column: str
) -> DataFrame:
    """Add ``table_no``, the index of the first spec whose root tag prefixes the file name, and ``name_fault``.

    ``name_fault`` is ``no_spec`` or ``not_xml`` for a file that cannot be loaded. The specs compile to one
    CASE expression, so routing needs neither a join nor a shuffle.
    """
    table_no_sql = case_when(
        (
            (f"startswith({name_column}, {literal(spec.root_tag)})", str(table_no))
            for table_no, spec in enumerate(specs)
        ),
        otherwise="CAST(NULL AS int)",
    )
    error_sql = case_when(
        [
            ("table_no IS NULL", "'no_spec'"),
            (f"NOT endswith({name_column}, '.xml')", "'not_xml'"),
        ]
    )
    return files.selectExpr("*", f"{table_no_sql} AS table_no").selectExpr(
        "*", f"{error_sql} AS name_fault"
    )
