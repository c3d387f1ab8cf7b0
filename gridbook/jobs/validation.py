"""Data quality checks on parsed records: parse errors, invalid values, undeclared fields and field profiling."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.errors import raise_on_violations
from gridbook.functions.conversion import (
    INTEGER_TYPES,
    INTEGER_PATTERN,
    FlagReading,
    build_cast_sql,
    matches,
)
from gridbook.functions.routing import FILE_NAME_ERRORS, table_name
from gridbook.functions.sql import collection_literal, literal, quoted
from gridbook.operators.dedup import prefilter_by_keys
from gridbook.operators.rows import create_small_df
from gridbook.sources.archives import ARCHIVE_ORIGIN, list_members, scan_members
from gridbook.sources.records import Records, can_misfit
from gridbook.specs import FieldSpec, SpecList
from gridbook.workspace import materialize

FIELD_KEY = ["table_name", "field_name"]


def find_parse_errors(records: Records, name_column: str = "file_name") -> DataFrame:
    """Return all invalid documents (``record_no`` 0) and invalid records. The input must include ``name_column``."""
    errors_df = records.frame.where("fault IS NOT NULL")
    return errors_df.select(
        *records.origin,
        name_column,
        table_name(records.layout.specs),
        "fault",
        "detail",
    )


def find_archive_errors(archives: DataFrame, specs: SpecList) -> DataFrame:
    """Return the errors in all archive members, plus each ``unreadable`` archive with ``member_no`` 0."""
    members = materialize(list_members(archives, specs))
    listing_errors = (
        members.selectExpr(
            "*",
            "0L AS record_no",
            "IF(member_no = 0, 'unreadable', name_fault) AS fault",
        )
        .where("unreadable IS NOT NULL OR member_no > 0 AND name_fault IS NOT NULL")
        .withColumn(
            "detail",
            F.expr(
                f"coalesce(unreadable, {collection_literal(FILE_NAME_ERRORS, 'map<string, string>')}[fault])"
            ),
        )
        .select(*ARCHIVE_ORIGIN, "member_name", table_name(specs), "fault", "detail")
    )
    return listing_errors.unionByName(
        find_parse_errors(scan_members(members, specs), "member_name")
    )


def get_valid_rows(records: Records, table: str, strict: bool = False) -> DataFrame:
    """Return a table's valid records with their origin. With ``strict``, raise on any parse error, naming the file."""
    if strict:
        raise_on_violations(find_parse_errors(records), "the files have faults")
    return records.sound().table(table, extra=records.origin)


def find_unconvertible_values(records: Records) -> DataFrame:
    """Return each raw value that caused a ``bad_value`` error, classified as ``out_of_range`` or ``bad_form``."""
    failed_cast_template = "IF({value} IS NULL, {text}, NULL)"
    is_integer_sql = f"xsd_type IN ({', '.join(map(literal, INTEGER_TYPES))}) AND {matches('value', INTEGER_PATTERN)}"
    return (
        records.where("fault = 'bad_value'")
        .cells(can_misfit, failed_cast_template, records.origin)
        .selectExpr(
            "* EXCEPT (value)",
            "value AS raw_text",
            f"IF({is_integer_sql}, 'out_of_range', 'bad_form') AS problem",
        )
    )


def find_unexpected_fields(records: Records) -> DataFrame:
    """Return undeclared fields and when they were first and last seen. The records must include ``export_date``."""
    specs = records.layout.specs
    declared_fields_sql = collection_literal(
        [spec.field_names for spec in specs], "array<array<string>>"
    )
    return (
        records.frame.where("field_tags IS NOT NULL")
        .selectExpr(
            "*",
            f"explode(array_except(field_tags, {declared_fields_sql}[table_no])) AS field_name",
        )
        .groupBy(table_name(specs), "field_name")
        .agg(
            F.expr("count(*) AS records"),
            F.expr("count(DISTINCT file_id) AS files"),
            F.expr("min(export_date) AS first_export"),
            F.expr("max(export_date) AS last_export"),
        )
    )


def extract_field_texts(
    records: Records, field_filter: Callable[[FieldSpec], bool]
) -> DataFrame:
    """Return the raw text of each matching field in valid records, with its occurrence count as ``pieces``."""
    occurrences_sql = (
        "IF(field_tags IS NULL, 1, size(filter(field_tags, tag -> tag = field_name)))"
    )
    return (
        records.sound()
        .cells(field_filter, "{text}", [*records.origin, "field_tags"])
        .selectExpr(
            *records.origin,
            *FIELD_KEY,
            "value AS field_text",
            f"{occurrences_sql} AS pieces",
            "length(value) AS char_count",
        )
    )


def is_flag(field: FieldSpec) -> bool:
    return field.xsd_type == "boolean"


def compare_boolean_parse_modes(records: Records) -> DataFrame:
    """Count each boolean field's values in valid records under the ``meaning`` and ``presence`` parse modes."""
    casts_sql = ", ".join(
        f"{build_cast_sql('{text}', 'boolean', mode)} AS {mode.value}"
        for mode in FlagReading
    )
    counts = (
        records.sound()
        .cells(is_flag, f"struct({casts_sql})")
        .groupBy(*FIELD_KEY)
        .agg(
            F.expr("count_if(value.meaning) AS true_count"),
            F.expr("count_if(NOT value.meaning) AS false_count"),
            F.expr("count_if(value.meaning IS NULL) AS null_count"),
            F.expr("count_if(value.presence) AS presence_true_count"),
        )
    )
    return (
        _get_declared_fields(records, is_flag)
        .select(*FIELD_KEY)
        .join(counts, FIELD_KEY, "left")
        .fillna(0)
    )


def infer_boolean_fields(records: Records) -> DataFrame:
    """Count the distinct values of each integer and string field, inferring ``boolean`` if they are exactly 0 and 1."""

    def is_boolean_candidate(field: FieldSpec) -> bool:
        return field.xsd_type in (*INTEGER_TYPES, "string")

    field_stats = (
        records.sound()
        .cells(is_boolean_candidate)
        .select(*FIELD_KEY, "value")
        .distinct()
        .groupBy(*FIELD_KEY)
        .agg(
            F.expr("count(*) AS distinct_values"),
            F.expr("bool_and(value IN ('0', '1')) AS only_bits"),
        )
    )
    return (
        _get_declared_fields(records, is_boolean_candidate)
        .join(field_stats, FIELD_KEY, "left")
        .selectExpr(
            *FIELD_KEY,
            "declared_type",
            "coalesce(distinct_values, 0) AS distinct_values",
            "IF(distinct_values = 2 AND only_bits, 'boolean', declared_type) AS inferred_type",
        )
    )


def find_key_violations(
    df: DataFrame, key: str, group_col: str, row_id_col: str, strict: bool = False
) -> DataFrame:
    """Return null and duplicate keys within each ``group_col`` group, with their number of distinct row ``versions``.

    Violating keys are found from just two columns, and if they are few, only their rows are shuffled in full.
    Identical rows are then grouped on all their columns, so even the versions of a hot key are evenly distributed.
    With ``strict``, raise on any violation.
    """
    content_cols = [quoted(column) for column in df.columns if column != row_id_col]
    violating_keys = materialize(
        df.groupBy(group_col, key).count().where(f"{key} IS NULL OR count > 1")
    )
    violations = (
        prefilter_by_keys(df, violating_keys, [group_col, key])
        .groupBy(*content_cols)
        .agg(
            F.expr("count(*) AS _rows"),
            F.min(row_id_col).alias("_first"),
            F.max(row_id_col).alias("_last"),
        )
        .groupBy(group_col, key)
        .agg(
            F.expr(f"IF({key} IS NULL, 'null_key', 'repeated_key') AS rule"),
            F.expr("sum(_rows) AS row_count"),
            F.expr("count(*) AS versions"),
            F.expr("min(_first) AS first_row_id"),
            F.expr("max(_last) AS last_row_id"),
        )
        .where(f"{key} IS NULL OR row_count > 1")
    )
    if strict:
        raise_on_violations(
            violations.select(group_col, key, "rule"),
            f"{key} is not a filled, unique key",
        )
    return violations


def _get_declared_fields(
    records: Records, field_filter: Callable[[FieldSpec], bool]
) -> DataFrame:
    fields = (
        (s.row_tag, f.name, f.xsd_type)
        for s in records.layout.tables.values()
        for f in s.fields
        if field_filter(f)
    )
    return create_small_df(
        records.frame.sparkSession,
        fields,
        "table_name string, field_name string, declared_type string",
    )
