"""Path utilities for any file system that the Spark session can access."""

from __future__ import annotations

import copy
import time
import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: object):
        self._java_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._java_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._text = self._files.makeQualified(hadoop_path).toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        child = copy.copy(self)
        child._text = f"{self._text}/{name}"
        return child

    @property
    def _location(self):
        return self._java_path(self._text)

    def unique_child(self, prefix: str) -> SharedPath:
        """Return a unique path in this directory."""
        return self / f"{prefix}-{uuid.uuid4().hex}"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def names(self, hidden: bool = False) -> list[str]:
        """Return the sorted names in this directory. Set ``hidden`` to include those that Spark treats as hidden."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(
            name for name in entry_names if hidden or not name.startswith(("_", "."))
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._location).getLength()

    def modified_at(self) -> float:
        """Return the last modification time in seconds since the Unix epoch."""
        return self._files.getFileStatus(self._location).getModificationTime() / 1000

    def touch(self) -> None:
        self._files.setTimes(self._location, round(time.time() * 1000), -1)

    def make_folder(self) -> None:
        self._files.mkdirs(self._location)

    def move_to(self, target: SharedPath) -> None:
        """Move this path with a single rename. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self} to {target}")

    def remove(self) -> None:
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._location)

    def read_bytes(self) -> bytes:
        stream = self._files.open(self._location)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def add_text_file(self, name: str, text: str) -> None:
        """Atomically create a small file in this directory by writing a temporary file and renaming it."""
        temp_path = self.unique_child("_draft")
        stream = self._files.create(temp_path._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_path.move_to(self / name)
