"""Parse XML schemas from documentation releases into tables of typed fields.

Documents are rows of ``xsd_id`` (listing order), ``release_id``, ``bundle_name``, ``file_name`` and
``xsd_text``, which is either a string or the raw bytes of the file.
"""

from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridbook.functions.conversion import SQL_TYPES
from gridbook.functions.sql import case_when, literal
from gridbook.operators.rows import flat_map_rows, repartition_small_scan
from gridbook.sources.zip_access import open_archive
from gridbook.workspace import stage

SCHEMA_BUNDLE = "xsd.zip"
XS = "{http://www.w3.org/2001/XMLSchema}"
OUTLINE_SCHEMA = (
    "problem string, root_tag string, row_tag string, "
    "elements array<struct<name: string, type: string, base: string, allowed: array<string>>>"
)


def unpack_documentation(releases: DataFrame) -> DataFrame:
    """Extract the files in the schema bundles of documentation ZIPs, given as ``release_id`` and ``path`` rows."""

    def read_bundle_files(path: str) -> Iterator[tuple]:
        release_zip = open_archive(path)
        for bundle in release_zip.infolist():
            if bundle.filename.endswith(SCHEMA_BUNDLE):
                bundle_zip = open_archive(release_zip.read(bundle))
                yield from (
                    (bundle.filename, entry.filename, bundle_zip.read(entry))
                    for entry in bundle_zip.infolist()
                )

    def enumerate_bundle_files(path: str) -> Iterable[tuple]:
        return ((index, *row) for index, row in enumerate(read_bundle_files(path), 1))

    schema = "place bigint, bundle_name string, file_name string, xsd_text binary"
    files = flat_map_rows(
        releases, enumerate_bundle_files, ["path"], schema, carry=["release_id"]
    )
    return files.selectExpr(
        "shiftleft(CAST(release_id AS bigint), 32) + place AS xsd_id",
        "* EXCEPT (place)",
    )


def select_schema_bundles(documents: DataFrame) -> DataFrame:
    """Return each release with the name of its first schema bundle, or null if it has none.

    The result is staged, so Spark decides whether to broadcast it based on its actual size.
    """
    first_bundle_sql = f"min_by(bundle_name, xsd_id) FILTER (WHERE endswith(bundle_name, {literal(SCHEMA_BUNDLE)}))"
    return stage(
        documents.groupBy("release_id").agg(
            F.expr(first_bundle_sql).alias("bundle_name")
        )
    )


def parse_bundle_schemas(
    documents: DataFrame, bundles: DataFrame | None = None
) -> DataFrame:
    """Parse the first schema bundle of each release into one row per ``.xsd`` file.

    ``problem`` holds the error for an invalid schema. A valid one has a ``root_tag``, a ``row_tag`` and ordered
    ``fields``, each with its ``field_name``, ``xsd_type`` and ``allowed`` enumeration values.
    Files in other bundles are not parsed. Pass a ``select_schema_bundles`` result as ``bundles`` to reuse it.
    """
    bundles = select_schema_bundles(documents) if bundles is None else bundles
    candidates = documents.where(
        f"endswith(bundle_name, {literal(SCHEMA_BUNDLE)}) AND endswith(file_name, '.xsd')"
    )
    selected_documents = repartition_small_scan(candidates).join(
        bundles, ["release_id", "bundle_name"], "left_semi"
    )
    id_columns = ["xsd_id", "release_id"]
    outlines = flat_map_rows(
        selected_documents,
        _parse_outline,
        ["xsd_text"],
        OUTLINE_SCHEMA,
        carry=id_columns,
    )

    is_boolean = "array_sort(array_distinct(e.allowed)) = array('0', '1')"
    xsd_type = f"regexp_replace(coalesce(e.type, IF({is_boolean}, 'boolean', e.base), ''), '^xs:', '')"
    problem_sql = case_when(
        [
            ("problem IS NOT NULL", "problem"),
            (
                "root_tag IS NULL OR row_tag IS NULL OR exists(names, name -> name IS NULL)",
                "'an element has no name'",
            ),
            ("size(names) = 0", "'there are no fields'"),
            (
                f"exists(types, t -> t NOT IN ({', '.join(map(literal, SQL_TYPES))}))",
                "'a field has no known type'",
            ),
        ]
    )
    # A duplicate field name keeps the position of its first declaration and the type of its last.
    fields_sql = """IF(size(array_distinct(names)) = size(names),
        zip_with(elements, types, (e, t) -> struct(e.name AS field_name, t AS xsd_type, e.allowed AS allowed)),
        transform(array_distinct(names), name -> struct(
            name AS field_name,
            element_at(types, -CAST(array_position(reverse(names), name) AS int)) AS xsd_type,
            flatten(filter(elements, e -> e.name = name).allowed) AS allowed)))"""
    typed_df = outlines.selectExpr(
        "*", "elements.name AS names", f"transform(elements, e -> {xsd_type}) AS types"
    )
    result_sql = (
        f"inline(array(struct({problem_sql} AS problem, {fields_sql} AS fields)))"
    )
    return typed_df.selectExpr(*id_columns, "root_tag", "row_tag", result_sql)


def explode_schema_fields(schemas: DataFrame) -> DataFrame:
    """Return one row per field of each valid schema, with a 1-based ``field_no``."""
    id_columns = ["xsd_id", "release_id", "root_tag", "row_tag"]
    return schemas.selectExpr(
        *id_columns, "posexplode(IF(problem IS NULL, fields, NULL)) AS (place, field)"
    ).selectExpr(
        *id_columns,
        "field.field_name",
        "place + 1 AS field_no",
        "field.xsd_type",
        "field.allowed",
    )


def _parse_outline(document: str | bytes) -> Iterable[tuple]:
    """Parse an XSD document into a single ``OUTLINE_SCHEMA`` row with its elements and their raw attributes."""
    try:
        root_element = ElementTree.fromstring(document).find(f"{XS}element")
    except (ElementTree.ParseError, LookupError, ValueError) as error:
        return [(f"not well-formed: {error}", None, None, [])]
    row_element = (
        _first(root_element, "complexType", "sequence", "element")
        if root_element is not None
        else None
    )
    if row_element is None:
        return [("there is no row element", None, None, [])]

    group = _first(row_element, "complexType", "sequence")
    group = _first(row_element, "complexType", "choice") if group is None else group
    elements = []
    for element in [] if group is None else group.findall(f"{XS}element"):
        base, allowed = None, []
        restriction = (
            _first(element, "simpleType", "restriction") if len(element) else None
        )
        if restriction is not None:
            base = restriction.get("base")
            allowed = [e.get("value") for e in restriction.findall(f"{XS}enumeration")]
        elements.append((element.get("name"), element.get("type"), base, allowed))
    return [(None, root_element.get("name"), row_element.get("name"), elements)]


def _first(start: ElementTree.Element, *path: str) -> ElementTree.Element | None:
    """Return the first XSD element at ``path`` under ``start``, or ``None`` if there is no match."""
    matches = [start]
    for tag in path:
        matches = [child for parent in matches for child in parent.findall(XS + tag)]
    return matches[0] if matches else None
