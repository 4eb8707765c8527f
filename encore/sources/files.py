"""Directory listings and marker files, using the Hadoop FileSystem API to support any storage Spark can write to."""

import re
from functools import cached_property
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_VERSION_PATTERN = re.compile(r"(\d{10})-\w+-\w+")


def escape_path_segment(text: str) -> str:
    """Percent-encode ``text`` as a single path segment, preventing path traversal and glob expansion."""
    return quote(text, safe="").replace(".", "%2E") or "%"


class Location:
    """A file or directory on shared storage. ``location / name`` returns a child; ``str(location)`` is the path."""

    def __init__(self, spark: SparkSession, path: "str | Location"):
        self.spark = spark
        self._text = str(path).rstrip("/")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._text)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a small file unless it exists. The write is atomic, so the file can serve as a completion marker."""
        if self.exists():
            return
        staging_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(staging_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._files.rename(staging_path, self._path) and not self.exists():
            raise OSError(f"could not create {self}")

    def create_table(self, df: DataFrame) -> None:
        """Atomically write ``df`` to this location as a new Parquet directory."""
        staging_dir = Location(
            self.spark, f"{self._text.rpartition('/')[0]}/_draft-{uuid4().hex}"
        )
        df.write.parquet(str(staging_dir))
        if self.exists() or not self._files.rename(staging_dir._path, self._path):
            raise OSError(f"could not create {self}")

    def versions(self) -> list["Location"]:
        """List the versions in this directory, newest first, including any incomplete ones."""
        return [
            self / name
            for name in reversed(self.names())
            if _VERSION_PATTERN.fullmatch(name)
        ]

    def next_number(self) -> int:
        """Return the next version number for this directory, starting at 1."""
        return (
            max(
                (
                    int(match[1])
                    for match in map(_VERSION_PATTERN.fullmatch, self.names())
                    if match
                ),
                default=0,
            )
            + 1
        )

    def next_version(self, kind: str) -> "Location":
        """Return a unique location that sorts after all existing versions, so that nothing is overwritten."""
        return self / f"{self.next_number():010d}-{uuid4().hex[:8]}-{kind}"


class TemporaryFolder(Location):
    """A new, uniquely named directory in ``parent``, deleted on application exit unless discarded earlier."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, parent / f"{prefix}-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete this directory immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
