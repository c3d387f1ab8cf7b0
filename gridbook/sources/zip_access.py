"""Random access to ZIP files on shared storage from inside Spark tasks.

A task fetches only the central directory and its assigned members, so an archive can be far larger
than executor memory, and many tasks can read it concurrently.
"""

import io
import lzma
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote
from zipfile import BadZipFile, ZipFile

from pyarrow.fs import FileSystem, LocalFileSystem

from gridbook.sources.xml_text import InvalidDocumentError

DIRECTORY_SCHEMA = "member_no int, member_name string, member_bytes bigint, bytes_before bigint, unreadable string"
FETCH_BYTES = 1 << 20

# Exceptions raised by corrupt, encrypted or unsupported ZIP data.
CORRUPT_ARCHIVE_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)


class StorageError(Exception):
    """A storage failure, as opposed to a corrupt archive. It fails the task so that Spark retries it."""


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path to an Arrow file system and the path within it."""
    local_match = re.fullmatch(r"(?:file:(?://)?)?(/.*)", uri)
    if local_match:
        return LocalFileSystem(), local_match.group(1)
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


def write_file(uri: str, content: bytes) -> None:
    """Write to a hidden temporary file and then rename it, so that task retries are safe."""
    fs, path = resolve_file_system(uri)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    fs.move(temp_path, path)


class _StoredFile(io.RawIOBase):
    """A seekable file that raises ``StorageError`` to distinguish storage failures from corrupt content."""

    def __init__(self, uri: str):
        self._uri, self._position = uri, 0
        with self._storage():
            fs, path = resolve_file_system(uri)
            self._file = fs.open_input_file(path)
            self._size = self._file.size()

    @contextmanager
    def _storage(self) -> Iterator[None]:
        try:
            yield
        except CORRUPT_ARCHIVE_ERRORS as error:
            raise StorageError(f"cannot read {self._uri}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer) -> int:
        bytes_to_read = min(len(buffer), self._size - self._position)
        with self._storage():
            data = (
                self._file.read_at(bytes_to_read, self._position)
                if bytes_to_read > 0
                else b""
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def open_file(uri: str) -> BinaryIO:
    """Open a file on shared storage, fetching data on demand."""
    return io.BufferedReader(_StoredFile(uri), FETCH_BYTES)


def open_archive(source: str | bytes) -> ZipFile:
    """Open a ZIP file from a path or from in-memory bytes."""
    return ZipFile(open_file(source) if isinstance(source, str) else io.BytesIO(source))


def directory_rows(source: str | bytes) -> Iterator[tuple]:
    """Yield ``DIRECTORY_SCHEMA`` rows: an archive header with ``member_no`` 0, then one per directory entry."""
    try:
        entries = open_archive(source).infolist()
    except CORRUPT_ARCHIVE_ERRORS as error:
        yield 0, None, None, None, repr(error)
        return
    yield 0, None, None, None, None
    bytes_before = 0
    for member_no, entry in enumerate(entries, 1):
        yield member_no, entry.filename, entry.file_size, bytes_before, None
        bytes_before += entry.file_size


class MemberReader:
    """Opens archive members by number, caching the central directory across consecutive reads of one archive."""

    def __init__(self):
        self._source = self._archive = None

    @contextmanager
    def open(self, source: str | bytes, member_no: int) -> Iterator[BinaryIO]:
        if source != self._source:
            self._archive, self._source = open_archive(source), source
        try:
            with self._archive.open(self._archive.infolist()[member_no - 1]) as stream:
                yield stream
        except CORRUPT_ARCHIVE_ERRORS as error:
            raise InvalidDocumentError(
                "malformed", f"the member cannot be unpacked: {error}"
            ) from error
