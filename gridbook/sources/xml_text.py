"""Parse one XML document into the raw field values of its records, inside a Spark task.

Spark's built-in XML reader is unsuitable here: it ignores the root element and text between
elements, does not number records, and accepts malformed documents. All later steps, from type
conversion to key handling, use Spark expressions in ``records``.

Most records are *plain*: declared fields in declared order, containing text without markup. A regex
fast path extracts these several times faster than a parser and replaces them with numbered
placeholders. Unless every placeholder is then parsed as a child of the root element, the document is
reparsed in full, so the fast path never changes the result.
"""

import codecs
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from itertools import count, islice
from operator import itemgetter
from typing import BinaryIO
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from gridbook.operators.rows import SEPARATOR

# Each row has these columns, followed by its field values as one delimited string.
ROW_SCHEMA = "record_no bigint, records bigint, text_fault string, text_detail string, field_tags array<string>"

XML_WHITESPACE = " \t\r\n"
# Text that an XML parser would return unchanged.
PLAIN_TEXT = r"[^<>&\x00-\x08\x0b-\x1f\ufffe\uffff]+"
MARK = f"plain-{uuid.uuid4().hex}"
READ_BYTES = 1 << 18
HELD_RECORDS = 200_000

StreamOpener = Callable[[], AbstractContextManager[BinaryIO]]


class InvalidDocumentError(Exception):
    """Raised when an entire document is invalid. The arguments are a fault code and a human-readable message."""


class _NeedsFullParse(Exception):
    """Raised when the regex fast path cannot be trusted and the document must be fully parsed."""


class DocumentLayout:
    """The expected XML structure for one table, and each field's position among the ``width`` output values."""

    def __init__(
        self,
        root_tag: str,
        row_tag: str,
        places: Mapping[str, int],
        width: int,
        repeatable: set[str],
        padding: str,
    ):
        self.root_tag = root_tag
        self.row_tag = row_tag
        self.places = places
        self.width = width
        self.repeatable = repeatable
        self.padding = padding
        fields_pattern = "".join(
            f"(?:<{name}>({PLAIN_TEXT})</{name}>|)" for name in map(re.escape, places)
        )
        # The last group is always empty. It fills the positions of other tables' fields and the trailing value.
        self.plain_record = re.compile(f"<{row_tag}>{fields_pattern}</{row_tag}>()")
        group_by_position = {
            position: group for group, position in enumerate(places.values())
        }
        self.in_places = itemgetter(
            *(group_by_position.get(position, -1) for position in range(width)), -1
        )

    def is_stray(self, text: str | None) -> bool:
        return bool(text and text.strip(self.padding))


def parse_document(
    open_stream: StreamOpener,
    layout: DocumentLayout,
    encoding: str | None = None,
    lift: bool = True,
) -> Iterator[tuple]:
    """Yield ``ROW_SCHEMA`` rows: a header with ``record_no`` 0, then one per record if the document is valid.

    An error can occur as late as the last byte, so records are buffered until parsing ends. To bound memory,
    records beyond ``HELD_RECORDS`` are only counted on the first pass and reread once the document is validated.
    """
    try:
        with open_stream() as stream:
            rows = _parse_records(stream, layout, encoding, lift)
            buffered_rows = list(islice(rows, HELD_RECORDS))
            record_count = len(buffered_rows) + sum(1 for _ in rows)
    except (InvalidDocumentError, _NeedsFullParse) as error:
        if lift:
            yield from parse_document(open_stream, layout, encoding, lift=False)
        else:
            yield make_fault_row(*error.args)
        return

    yield 0, record_count, None, None, None, None
    yield from buffered_rows
    if record_count > len(buffered_rows):
        with open_stream() as stream:
            yield from islice(
                _parse_records(stream, layout, encoding, lift), len(buffered_rows), None
            )


def make_fault_row(fault: str, detail: str) -> tuple:
    return 0, 0, fault, detail, None, None


def _parse_records(
    stream: BinaryIO, layout: DocumentLayout, encoding: str | None, lift: bool
) -> Iterator[tuple]:
    """Yield one row per record, removing each child of the root element from the tree once it is fully parsed."""
    builder = TreeBuilder()
    document = builder.start("document", {})
    # ElementTree's own parser would rewrite tags based on xmlns, but attributes must not affect the result.
    parser = expat.ParserCreate(encoding)
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data

    extracted: dict[str, list[str]] = {}
    chunks = iter(lambda: stream.read(READ_BYTES), b"")
    if lift:
        chunks = _extract_plain_records(chunks, layout, extracted)
        parser.XmlDeclHandler = _require_unicode

    counter = count(1)
    has_stray_text = False
    finished = False
    while not finished:
        chunk = next(chunks, None)
        finished = chunk is None
        try:
            parser.Parse(chunk or b"", finished)
        except (expat.ExpatError, LookupError, ValueError) as error:
            raise InvalidDocumentError("malformed", str(error)) from error
        for root in document:
            parsed_children = root[:] if finished else root[:-1]
            del root[: len(parsed_children)]
            for child in parsed_children:
                has_stray_text = has_stray_text or layout.is_stray(child.tail)
                if not lift or child.tag != MARK:
                    yield _record_to_row(next(counter), child, layout)
                elif child.get("no") in extracted:
                    yield from [
                        (next(counter), None, None, None, None, values)
                        for values in extracted.pop(child.get("no"))
                    ]
                else:
                    raise _NeedsFullParse

    root = document[0]
    if extracted:
        raise _NeedsFullParse
    if root.tag != layout.root_tag:
        raise InvalidDocumentError(
            "wrong_root", f"the document is a <{root.tag}>, not a <{layout.root_tag}>"
        )
    if has_stray_text or layout.is_stray(root.text):
        raise InvalidDocumentError("stray_text", "there is text between the records")


def _require_unicode(version: str, encoding: str | None, standalone: int) -> None:
    if encoding and not encoding.upper().startswith(("UTF-8", "UTF-16")):
        raise _NeedsFullParse


def _extract_plain_records(
    chunks: Iterator[bytes], layout: DocumentLayout, extracted: dict[str, list[str]]
) -> Iterator[bytes]:
    """Replace each run of plain records with a placeholder, storing its values in ``extracted`` by placeholder ID."""
    decoder, placeholder_ids = None, count()
    for chunk in chunks:
        if decoder is None:
            codec = {
                codecs.BOM_UTF16_LE: "utf-16-le",
                codecs.BOM_UTF16_BE: "utf-16-be",
            }.get(chunk[:2], "utf-8")
            decoder = codecs.getincrementaldecoder(codec)()
        try:
            text = decoder.decode(chunk)
        except UnicodeError as error:
            raise _NeedsFullParse from error
        fragments, last_end = [], 0
        for match in layout.plain_record.finditer(text):
            if match.start() > last_end or not fragments:
                placeholder_id = str(next(placeholder_ids))
                records = extracted[placeholder_id] = []
                fragments += (
                    text[last_end : match.start()],
                    f"<{MARK} no='{placeholder_id}'/>",
                )
            records.append(SEPARATOR.join(layout.in_places(match.groups(""))))
            last_end = match.end()
        yield "".join([*fragments, text[last_end:]]).encode(codec)
    if decoder and decoder.getstate()[0]:
        raise _NeedsFullParse


def _record_to_row(record_no: int, record: Element, layout: DocumentLayout) -> tuple:
    """Convert a parsed record to a row.

    Unlike a fast-path row, it includes ``field_tags``, because its values do not show which elements were present.
    """
    if record.tag != layout.row_tag:
        return (
            record_no,
            None,
            "wrong_tag",
            f"the record is a <{record.tag}>, not a <{layout.row_tag}>",
            None,
            None,
        )

    values = [""] * (layout.width + 1)
    tags = [field.tag for field in record]
    needs_check = record.text
    for field, position in zip(record, map(layout.places.get, tags)):
        needs_check = (
            needs_check
            or position is None
            or values[position]
            or field.tail
            or len(field)
        )
        if position is not None and field.text:
            values[position] += field.text
    fault, detail = (
        next(_find_structure_faults(record, layout), (None, None))
        if needs_check
        else (None, None)
    )
    return record_no, None, fault, detail, tags, SEPARATOR.join(values)


def _find_structure_faults(
    record: Element, layout: DocumentLayout
) -> Iterator[tuple[str, str]]:
    """Yield ``(fault, detail)`` for each structural error in a record, most severe first."""
    if layout.is_stray(record.text) or any(
        layout.is_stray(field.tail) for field in record
    ):
        yield "stray_text", "there is text between the fields"
    yield from (
        ("unknown_field", f"{f.tag} is not declared")
        for f in record
        if f.tag not in layout.places
    )
    yield from (("nested", f"{f.tag} holds an element") for f in record if len(f))
    tags = sorted(f.tag for f in record if f.text and f.tag not in layout.repeatable)
    yield from (
        ("repeated", f"{tag} is given twice")
        for tag, next_tag in zip(tags, tags[1:])
        if tag == next_tag
    )
