"""Directory and small metadata file helpers for the file system Spark is configured to use."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha224
from typing import Any

from pyspark.sql import SparkSession

# NUL cannot appear in a path, so it is safe to use as a delimiter.
_PATH_LIST_SEPARATOR = "\0"


def safe_name(text: str) -> str:
    """Return a safe directory name: the text itself if already safe, else a slug plus a hash."""
    slug = re.sub(r"[^a-z0-9_]+", "-", text.lower()).strip("-_")[:80]
    return (
        text if text and slug == text else f"{slug}-{sha224(text.encode()).hexdigest()}"
    )


@dataclass(frozen=True)
class Folder:
    """A directory on local disk, HDFS or an object store."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def has(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    def names(self) -> Iterator[str]:
        """Yield the names Spark would read: partition directories and non-hidden entries."""
        if self._file_system.exists(self._location):
            for path in self._paths(self._file_system.listStatus(self._location)):
                name = path.rpartition("/")[2]
                if "=" in name or not name.startswith((".", "_")):
                    yield name

    def children_having(self, name: str) -> set[str]:
        """Return the names of the subdirectories that contain an entry called ``name``."""
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path.rstrip("/"))
        matches = self._file_system.globStatus(
            Folder(self.spark, escaped_path)._entry(f"*/{name}")
        )
        return {status.getPath().getParent().getName() for status in matches or ()}

    def create(self) -> Folder:
        self._file_system.mkdirs(self._location)
        return self

    def write_note(self, name: str, content: Any) -> None:
        """Write a new, small JSON metadata file."""
        text = json.dumps(content, default=lambda value: value.isoformat())
        self.write_file(name, f"{text}\n".encode())

    def write_file(self, name: str, content: bytes) -> None:
        """Write a new, small file atomically, so readers never see partial content."""
        temp_path = self._entry(f".{uuid.uuid4().hex}")
        with closing(self._file_system.create(temp_path, False)) as stream:
            stream.write(content)
        if not self._file_system.rename(temp_path, self._entry(name)):
            raise OSError(f"could not publish {name} in {self.path}")

    def read_note(self, name: str) -> Any:
        with closing(self._file_system.open(self._entry(name))) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    @contextmanager
    def temporary_child(self) -> Iterator[Folder]:
        """Create a randomly named temporary subdirectory and delete it on exit."""
        temp_dir = (self / f"martflow-temporary-{uuid.uuid4().hex}").create()
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._location, True)

    def _paths(self, statuses) -> list[str]:
        """Fetch a listing's paths from the JVM in bulk, avoiding four Py4J calls per entry."""
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_PATH_LIST_SEPARATOR)
        )
        return joined.split(_PATH_LIST_SEPARATOR) if joined else []

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
