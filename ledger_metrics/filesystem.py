"""Minimal Hadoop FileSystem wrappers that work on any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, accessed using a SparkSession's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.exists(path)

    def is_file(self) -> bool:
        filesystem, path = self._resolve()
        return filesystem.isFile(path)

    def qualified(self) -> "Location":
        """Return the fully qualified location: an absolute path with a scheme."""
        filesystem, path = self._resolve()
        return Location(self.spark, filesystem.makeQualified(path).toString())

    def names(self, pattern: str) -> list[str]:
        """List the names of directory entries matching a glob, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob, or None, without fetching the other names."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self) -> str:
        filesystem, path = self._resolve()
        stream = filesystem.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a text file atomically. Raise FileExistsError if it already exists."""
        filesystem, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.pending")
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        Location(self.spark, temp_path.toString()).move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory. Raise FileExistsError if the target exists."""
        (filesystem, path), (_, target_path) = self._resolve(), target._resolve()
        if filesystem.exists(target_path) or not filesystem.rename(path, target_path):
            raise FileExistsError(target.path)

    def new_subfolder(self, label: str) -> "Location":
        """Create an empty subdirectory with a unique name."""
        subdir = self / f"{label}-{uuid.uuid4().hex}"
        filesystem, path = subdir._resolve()
        filesystem.mkdirs(path)
        return subdir

    def _matches(self, pattern: str):
        filesystem, path = (self / pattern)._resolve()
        return filesystem.globStatus(path) or []

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class TemporaryFolder(Location):
    """A uniquely named temporary directory, deleted by `remove` or on process exit."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent.spark, parent.new_subfolder(label).path)
        filesystem, path = self._resolve()
        filesystem.deleteOnExit(path)

    def remove(self) -> None:
        filesystem, path = self._resolve()
        filesystem.delete(path, True)
        filesystem.cancelDeleteOnExit(path)
