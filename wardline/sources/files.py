"""File system operations that Spark's readers and writers don't provide."""

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A path on the cluster's file system, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def largest_file(self, skip_suffixes: tuple[str, ...] = ()) -> int:
        """Return the size in bytes of the largest file at this path or glob, listing directories non-recursively."""
        fs, path = self.hadoop()
        matched_paths = (match.getPath() for match in fs.globStatus(path) or [])
        files = (
            status
            for matched_path in matched_paths
            for status in fs.listStatus(matched_path)
        )
        return max(
            (
                file.getLen()
                for file in files
                if not file.getPath().getName().endswith(skip_suffixes)
            ),
            default=0,
        )

    def children(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern, in sorted order."""
        return [match.getPath().getName() for match in self._glob(pattern)]

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Never overwrites the target."""
        (fs, source), (_, destination) = self.hadoop(), target.hadoop()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(source, destination):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def read_text(self) -> str:
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        fs, path = self.hadoop()
        temp_path = self._java("org.apache.hadoop.fs.Path")(
            path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(self.path)

    def new_folder(self) -> Callable[[], object]:
        """Create this directory, which must not already exist, and return a callback that deletes it."""
        fs, path = self.hadoop()
        if fs.exists(path):
            raise FileExistsError(self.path)
        fs.mkdirs(path)
        return lambda: fs.delete(path, True)

    def temporary_child(self) -> "Location":
        """Create a temporary subdirectory that is deleted when the application exits."""
        child = self / f"wardline-{uuid.uuid4().hex}"
        fs, path = child.hadoop()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return child

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator["Location"]:
        """Create a temporary subdirectory that is deleted recursively when the context exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        cleanup = child.new_folder()
        try:
            yield child
        finally:
            cleanup()

    def hadoop(self) -> tuple[JavaObject, JavaObject]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this location."""
        path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _glob(self, pattern: str) -> Sequence[JavaObject]:
        fs, path = self.hadoop()
        if not fs.isDirectory(path):
            return []
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        return (
            fs.globStatus(
                self._java("org.apache.hadoop.fs.Path")(f"{escaped_path}/{pattern}")
            )
            or []
        )

    def _java(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, name)
