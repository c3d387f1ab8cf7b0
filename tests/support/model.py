"""DOM-based reference loader that processes documents and records sequentially. Shares no code with the library."""

import io
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from datetime import date, datetime
from decimal import Decimal
from functools import cache, cached_property
from pathlib import Path
from types import SimpleNamespace
from xml.dom import Node, expatbuilder
from xml.parsers.expat import ExpatError

import duckdb
import numpy as np
import pyarrow.parquet as pq

INTEGER_RANGES = {
    "byte": range(-(2**7), 2**7),
    "short": range(-(2**15), 2**15),
    "int": range(-(2**31), 2**31),
    "nonNegativeInteger": range(2**64),
}
XSD_TYPES = {
    *INTEGER_RANGES,
    "float",
    "double",
    "decimal",
    "date",
    "dateTime",
    "boolean",
    "string",
}
XS = "http://www.w3.org/2001/XMLSchema"


def is_integer(text: str) -> bool:
    return bool(re.fullmatch("[+-]?[0-9]+", text.strip(" \t\r\n")))


def parse_value(text: str, xsd_type: str):
    """Parse text as the given XSD type, returning None if it is invalid."""
    try:
        if (
            xsd_type in INTEGER_RANGES
            and is_integer(text)
            and int(text) in INTEGER_RANGES[xsd_type]
        ):
            return Decimal(int(text)) if xsd_type == "nonNegativeInteger" else int(text)
        if xsd_type in ("float", "double", "decimal") and set(text) <= set(
            "0123456789+-.eE \t\r\n"
        ):
            return (
                float(np.float32(float(text))) if xsd_type == "float" else float(text)
            )
        digit_mask = re.sub("[0-9]", "9", text)
        if xsd_type == "dayOrTime":
            return parse_value(
                f"{text}T00:00:00" if digit_mask == "9999-99-99" else text, "dateTime"
            )
        if xsd_type == "date" and digit_mask == "9999-99-99":
            return date.fromisoformat(text)
        if xsd_type == "dateTime" and re.fullmatch(
            r"9999-99-99T99:99:99(\.9+)?", digit_mask
        ):
            return datetime.fromisoformat(text[:19]).replace(
                microsecond=int(text[20:26].ljust(6, "0"))
            )
    except ValueError:
        return None
    return {"string": text, "boolean": text not in ("0", "false")}.get(xsd_type)


def parse_comma_list(text: str | None) -> set[str]:
    return {entry.strip(" ") for entry in (text or "").split(",")} - {""}


def _child_elements(node, schema_tag: str | None = None) -> list:
    elements = [
        child for child in node.childNodes if child.nodeType == Node.ELEMENT_NODE
    ]
    return [
        e
        for e in elements
        if schema_tag is None or (e.namespaceURI, e.localName) == (XS, schema_tag)
    ]


def _text(node) -> str:
    return "".join(
        c.data
        for c in node.childNodes
        if c.nodeType in (Node.TEXT_NODE, Node.CDATA_SECTION_NODE)
    )


@dataclass(eq=False)
class Document:
    source: SimpleNamespace
    name: str
    spec: SimpleNamespace | None
    member_no: int | None = None
    fault: str | None = None
    records: list = field(default_factory=list)

    @property
    def table(self) -> str | None:
        return self.spec and self.spec.row_tag


class Record:
    def __init__(self, document: Document, no: int, element):
        self.document = document
        self.no = no
        self.source = document.source
        self.table = document.table
        types = document.spec.types
        children = _child_elements(element)
        self.tags = [child.tagName for child in children]
        texts_by_field = {
            name: [_text(c) for c in children if c.tagName == name and _text(c)]
            for name in types
        }
        self.texts = {
            name: "".join(texts) for name, texts in texts_by_field.items() if texts
        }
        self.values = {
            name: (
                parse_value(self.texts[name], types[name])
                if name in self.texts
                else None
            )
            for name in types
        }
        self.key = self.values.get(document.spec.key_field)
        self.key_text = None if self.key is None else str(self.key)
        checks = {
            "wrong_tag": element.tagName != self.table,
            "stray_text": _text(element),
            "unknown_field": set(self.tags) - set(types),
            "nested": any(map(_child_elements, children)),
            "repeated": any(
                len(texts) > 1 and types[name] != "string"
                for name, texts in texts_by_field.items()
            ),
            "bad_value": any(self.values[name] is None for name in self.texts),
            "null_key": document.spec.key_field and self.key is None,
        }
        self.fault = next((fault for fault, failed in checks.items() if failed), None)

    def __getitem__(self, name: str):
        return self.values[name]


def deduplicate_keep_first(records) -> list[Record]:
    first_by_key = {}
    for record in records:
        first_by_key.setdefault(
            record if record.key is None else (record.table, record.key), record
        )
    return list(first_by_key.values())


class Registry:
    """The input tables in a directory and their expected load results."""

    def __init__(self, folder: Path):
        self.folder, self.path = folder, str(folder)
        self.rows = cache(self._rows)

    def _rows(self, name: str) -> list[SimpleNamespace]:
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(self.folder / f"{name}.parquet").to_pylist()
        ]

    def sql(self, query: str) -> duckdb.DuckDBPyRelation:
        return self._connection.sql(query)

    @cached_property
    def _connection(self):
        connection = duckdb.connect()
        for file in self.folder.glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection

    @cached_property
    def specs(self) -> list[SimpleNamespace]:
        specs = sorted(self.rows("table_specs"), key=lambda spec: spec.spec_no)
        for spec in specs:
            spec.types = {
                f["field_name"]: f["xsd_type"] or "string" for f in spec.field_list
            }
            spec.links = {
                f["field_name"]: (f["ref_table"], f["ref_field"])
                for f in spec.field_list
                if f["ref_table"]
            }
        return specs

    def _document(
        self, source, name: str, content: str | bytes, member_no: int | None = None
    ) -> Document:
        document = Document(
            source,
            name,
            next((s for s in self.specs if name.startswith(s.root_tag)), None),
            member_no,
        )
        if document.spec is None or not name.endswith(".xml"):
            document.fault = "not_xml" if document.spec else "no_spec"
            return document
        try:
            root = expatbuilder.parseString(content, namespaces=False).documentElement
        except (ExpatError, LookupError):
            document.fault = "malformed"
            return document
        if root.tagName != document.spec.root_tag or _text(root):
            document.fault = (
                "stray_text" if root.tagName == document.spec.root_tag else "wrong_root"
            )
        else:
            document.records = [
                Record(document, no, element)
                for no, element in enumerate(_child_elements(root), 1)
            ]
        return document

    @cached_property
    def files(self) -> list[Document]:
        files = sorted(self.rows("export_files"), key=lambda file: file.file_id)
        return [self._document(file, file.file_name, file.xml_text) for file in files]

    @cached_property
    def records(self) -> list[Record]:
        return [record for file in self.files for record in file.records]

    def sound(self, *tables: str) -> list[Record]:
        return [
            record
            for record in self.records
            if not record.fault and (not tables or record.table in tables)
        ]

    def kept(self, *tables: str) -> list[Record]:
        return deduplicate_keep_first(self.sound(*tables))

    @cached_property
    def archives(self) -> list[SimpleNamespace]:
        """Archives sorted by ID, each with its ``members``, ``loaded`` members and load outcome (``ending``)."""
        archives = sorted(
            self.rows("export_archives"), key=lambda archive: archive.archive_id
        )
        for archive in archives:
            archive.members, archive.loaded = [], []
            archive.ending = self._load(archive)
        return archives

    def _load(self, archive) -> tuple:
        try:
            zip_file = zipfile.ZipFile(io.BytesIO(archive.zip_bytes))
        except zipfile.BadZipFile:
            return "refused", "unreadable", None, None
        archive.sizes = [entry.file_size for entry in zip_file.infolist()]
        for member_no, entry in enumerate(zip_file.infolist(), 1):
            try:
                content = zip_file.read(entry)
            except (zipfile.BadZipFile, zlib.error):
                content = b""
            archive.members.append(
                self._document(archive, entry.filename, content, member_no)
            )
        for member in archive.members:
            if member.fault in ("no_spec", "not_xml"):
                return "refused", member.fault, member.name, None
        if len({member.table for member in archive.members}) < len(self.specs):
            return "refused", "missing_table", None, None
        for member in sorted(archive.members, key=lambda member: member.spec.spec_no):
            invalid_records = [record for record in member.records if record.fault]
            if member.fault or invalid_records:
                return (
                    "stopped",
                    member.fault or invalid_records[0].fault,
                    member.name,
                    invalid_records[0].no if invalid_records else None,
                )
            archive.loaded.append(member)
        return "loaded", None, None, None

    def stored_from(self, archives) -> list[Record]:
        return deduplicate_keep_first(
            record
            for archive in archives
            for member in archive.loaded
            for record in member.records
        )

    @cached_property
    def releases(self) -> dict[int, list[SimpleNamespace] | None]:
        """Schemas from each release's first XSD bundle (None if it has none). Invalid schemas have empty ``types``."""
        documents = sorted(self.rows("xsd_files"), key=lambda document: document.xsd_id)
        releases = {}
        for release_id in {document.release_id for document in documents}:
            release_docs = [
                d
                for d in documents
                if d.release_id == release_id and d.bundle_name.endswith("xsd.zip")
            ]
            schemas = [
                _parse_schema(d)
                for d in release_docs
                if d.bundle_name == release_docs[0].bundle_name
                and d.file_name.endswith(".xsd")
            ]
            releases[release_id] = schemas if release_docs else None
        return releases

    @property
    def sound_schemas(self) -> list[SimpleNamespace]:
        return [
            schema
            for schemas in self.releases.values()
            for schema in schemas or []
            if schema.types
        ]

    @cached_property
    def kept_solar(self) -> list[SimpleNamespace]:
        rows = sorted(self.rows("solar_units"), key=lambda row: -row.row_id)
        return list(
            {row.unit_no: row for row in rows if row.unit_no is not None}.values()
        )


def _find_by_path(node, *path: str) -> list:
    return (
        [
            match
            for child in _child_elements(node, path[0])
            for match in _find_by_path(child, *path[1:])
        ]
        if path
        else [node]
    )


def _parse_schema(document) -> SimpleNamespace:
    schema = SimpleNamespace(
        xsd_id=document.xsd_id, release_id=document.release_id, types={}, allowed=set()
    )
    try:
        root = _find_by_path(
            expatbuilder.parseString(document.xsd_text).documentElement, "element"
        )[0]
        row = _find_by_path(root, "complexType", "sequence", "element")[0]
        group = (
            _find_by_path(row, "complexType", "sequence")
            + _find_by_path(row, "complexType", "choice")
        )[0]
        schema.root_tag, schema.row_tag = (
            root.attributes["name"].value,
            row.attributes["name"].value,
        )
        for element in _find_by_path(group, "element"):
            name = element.attributes["name"].value
            values = {
                e.getAttribute("value")
                for e in _find_by_path(
                    element, "simpleType", "restriction", "enumeration"
                )
            }
            if element.hasAttribute("type"):
                type_name = element.getAttribute("type")
            elif values == {"0", "1"}:
                type_name = "boolean"
            else:
                type_name = _find_by_path(element, "simpleType", "restriction")[
                    0
                ].getAttribute("base")
            schema.types[name] = [
                xsd_type
                for xsd_type in XSD_TYPES
                if type_name in (xsd_type, f"xs:{xsd_type}")
            ][0]
            schema.allowed |= {(name, value) for value in values}
    except (ExpatError, LookupError):
        schema.types = {}
    return schema
