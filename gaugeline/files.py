"""Hadoop file system operations that PySpark does not expose."""

from __future__ import annotations

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on storage accessible to the whole cluster."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._location}/{name}")

    @property
    def parent(self) -> SharedPath:
        """The parent directory of this path."""
        return SharedPath(
            self._spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def any_visible_file(self) -> str | None:
        """Return this path if it is a file, else any file under it that Spark would not skip."""
        if self.is_file():
            return self._location
        visible = (
            self / name for name in self.names() if not name.startswith(("_", "."))
        )
        return next(filter(None, (entry.any_visible_file() for entry in visible)), None)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def read_text(self) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small UTF-8 file; fail if it exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: SharedPath) -> None:
        """Move this path to `target`, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Use only on directories created in the same run."""
        self._fs.delete(self._path, True)
