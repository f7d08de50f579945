"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import hashlib
import posixpath
import uuid
from collections.abc import Iterable
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
# Enable the success marker explicitly, since the cluster configuration may disable it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# By default, a file stream ignores new files whose timestamp is over a week older than the newest file's.
NO_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_PATH_CLASS = "org.apache.hadoop.fs.Path"


class Location:
    """A path on a Hadoop file system. Use ``location / "name"`` for a child and ``str(location)`` for the path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, _PATH_CLASS)(path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, posixpath.join(self._text, name))

    def qualified(self) -> "Location":
        """Return this location as a fully qualified path, including its scheme."""
        return Location(self._spark, self._fs.makeQualified(self._path).toString())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_complete(self) -> bool:
        """Return whether this directory has the success marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """List this directory's entries in sorted order, excluding those Spark's readers treat as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_or_folder(self) -> "Location":
        """Return this directory's file if it has exactly one, otherwise the directory itself."""
        names = self.names()
        return self / names[0] if len(names) == 1 else self

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path, which may be a glob."""
        statuses = self._fs.globStatus(self._path) or ()
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. An existing target is never overwritten."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; fails if it exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fails if it exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()


def compute_input_fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Hash the input paths and sizes, to detect different or appended inputs without reading them."""
    locations = (Location(spark, path) for path in paths)
    listing = "".join(
        f"{location.qualified()} {location.size()}\n" for location in locations
    )
    return hashlib.sha256(listing.encode()).hexdigest()


class TemporaryFolder(Location):
    """A new, uniquely named directory that is deleted on application exit. No other location supports deletion."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, posixpath.join(parent, f"tagtide-{uuid.uuid4().hex}"))
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
