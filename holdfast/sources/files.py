"""Read and write small files and list directories on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A path on HDFS, an object store or a mounted disk, accessed with the session's Hadoop configuration."""

    def __init__(
        self, spark: SparkSession, path: str, system: JavaObject | None = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = system or self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        """Return a child path, reusing this file system to avoid copying the Hadoop configuration."""
        return Folder(self.spark, f"{self.path}/{name}", self._system)

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def absolute(self) -> Folder:
        """Return the fully qualified path, which is independent of the session and working directory."""
        return Folder(self.spark, self._system.makeQualified(self._location).toString())

    def uri(self) -> str:
        """Return the URI with its scheme, for readers that do not know the session's default file system."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def draft(self) -> FreshFolder:
        """Return a unique staging path in this directory, hidden from readers until it is published."""
        return FreshFolder(self, "_draft")

    def publish(self, source: Folder, name: str) -> None:
        """Move ``source`` to ``name`` in this directory with a single rename. Fail if the target exists."""
        target = self / name
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(source._location, target._location):
            raise OSError(f"could not rename {source.path} to {target.path}")

    def write_json(self, name: str, document: Any) -> None:
        self.write_bytes(name, json.dumps(document, indent=2, default=str).encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        staging_file = self.draft()
        stream = self._system.create(staging_file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.publish(staging_file, name)

    def read_json(self, name: str) -> Any:
        stream = self._system.open((self / name)._location)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


class FreshFolder(Folder):
    """A path with a newly generated unique name. Only these paths support deletion."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._location, True)

    @contextmanager
    def removed_on_failure(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.remove()
            raise
