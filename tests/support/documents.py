"""Builders for small test exports of a three-table registry."""

import io
import warnings
import zipfile
from collections.abc import Iterable

from gridbook.operators.rows import create_small_df
from gridbook.specs import FieldSpec, SpecList, TableSpec

OWNERS = TableSpec(
    "Owners", "Owner", (FieldSpec("id", "short"), FieldSpec("name")), key="id"
)
PLANTS = TableSpec(
    "Plants",
    "Plant",
    (
        FieldSpec("no"),
        FieldSpec("owner", "int", "Owner", "id"),
        FieldSpec("kw", "float"),
        FieldSpec("on", "boolean"),
    ),
    key="no",
)
MOVES = TableSpec(
    "Moves",
    "Move",
    (FieldSpec("plant", "string", "Plant", "no"), FieldSpec("at", "dateTime")),
)
SPECS = SpecList([OWNERS, PLANTS, MOVES])


def document(spec: TableSpec, *records: dict) -> str:
    bodies = (
        "".join(f"<{name}>{text}</{name}>" for name, text in record.items())
        for record in records
    )
    rows = "".join(f"<{spec.row_tag}>{body}</{spec.row_tag}>" for body in bodies)
    return f"<{spec.root_tag}>{rows}</{spec.root_tag}>"


def make_xsd(
    root_tag: str, row_tag: str, fields: Iterable[str], group: str = "sequence"
) -> str:
    content = "".join(fields)
    for name, group_tag in ((row_tag, group), (root_tag, "sequence")):
        complex_type = f"<xs:complexType><xs:{group_tag}>{content}</xs:{group_tag}></xs:complexType>"
        content = f"<xs:element name='{name}'>{complex_type}</xs:element>"
    return (
        f"<xs:schema xmlns:xs='http://www.w3.org/2001/XMLSchema'>{content}</xs:schema>"
    )


def make_files_df(spark, files: Iterable[tuple[str, str]], first_id: int = 1):
    rows = ((file_id, *file) for file_id, file in enumerate(files, first_id))
    return create_small_df(
        spark, rows, "file_id bigint, file_name string, xml_text string"
    )


def make_full_export(
    owner_name: str, plant_nos: Iterable[str]
) -> list[tuple[str, str]]:
    """Build export files containing one owner, its plants, and one move per plant."""
    return [
        (
            "Moves.xml",
            document(MOVES, *({"plant": plant_no} for plant_no in plant_nos)),
        ),
        (
            "Plants_1.xml",
            document(PLANTS, *({"no": plant_no, "owner": 1} for plant_no in plant_nos)),
        ),
        ("Owners.xml", document(OWNERS, {"id": 1, "name": owner_name})),
    ]


def make_zip(
    members: Iterable[tuple[str, str | bytes]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", compression
    ) as archive, warnings.catch_warnings():
        warnings.filterwarnings("ignore", "Duplicate name")
        for name, data in members:
            archive.writestr(name, data)
    return buffer.getvalue()
