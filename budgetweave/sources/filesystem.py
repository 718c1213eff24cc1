"""Basic file operations for any file system that Spark can write to."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory on the Hadoop file system identified by its URI."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def changed_at(self) -> int | None:
        """Return the modification time in epoch milliseconds, or None if the path does not exist."""
        if not self.exists():
            return None
        return self._files.getFileStatus(self._path).getModificationTime()

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        """Create this directory and any missing parents."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = SharedPath(self._spark, f"{self}.{uuid4().hex}.tmp")
        with closing(self._files.create(temp_path._path, False)) as stream:
            stream.write(text.encode())
        temp_path.move_to(self)

    def move_to(self, target: "SharedPath") -> None:
        """Rename this file or directory. Raise instead of overwriting an existing target."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")


class ScratchFolder(SharedPath):
    """A new, uniquely named temporary directory, deleted on application exit or by :meth:`remove`.

    It is the only path type that supports deletion, so a job cannot delete data it did not create.
    """

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str) -> None:
        super().__init__(spark, f"{parent_dir}/{prefix}-{uuid4().hex}")
        self.make_folder()
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
