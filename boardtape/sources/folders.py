"""Hadoop FileSystem wrappers for file operations that the DataFrame API does not provide."""

from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class FolderStats(NamedTuple):
    files: int
    size: int
    modified: int


class Folder:
    """A folder on a Hadoop-compatible file system. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        raw_path = self._hadoop_path(str(path))
        self._system = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._system.makeQualified(raw_path)
        self.path: str = self._location.toString()

    def create(self) -> "Folder":
        self._system.mkdirs(self._location)
        return self

    def has(self, name: str) -> bool:
        return self._system.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden and metadata files."""
        if not self._system.exists(self._location):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def extent(self) -> FolderStats:
        """Return the recursive file count and size in bytes, and the modification time of the path itself."""
        summary = self._system.getContentSummary(self._location)
        modification_time = self._system.getFileStatus(
            self._location
        ).getModificationTime()
        return FolderStats(
            summary.getFileCount(), summary.getLength(), modification_time
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f".{uuid4().hex}"
        stream = self._system.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.hand_over(temp_name, self, name)

    def hand_over(self, name: str, target_folder: "Folder", new_name: str) -> None:
        """Move an entry into ``target_folder``. Raises ``FileExistsError`` if ``new_name`` already exists there."""
        target_path = target_folder._entry(new_name)
        if self._system.exists(target_path):
            raise FileExistsError(
                f"{target_folder.path}/{new_name} was created by another writer"
            )
        if not self._system.rename(self._entry(name), target_path):
            raise OSError(f"could not create {target_folder.path}/{new_name}")

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)


class UniqueFolder(Folder):
    """A folder under ``parent`` with a unique, randomly generated name.

    The library only ever deletes folders of this type, and only through the instance that created them.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


class TemporaryFolder(UniqueFolder):
    """A new folder that is deleted when Spark exits, unless it is removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent, "boardtape")
        self.create()
        self._system.deleteOnExit(self._location)
