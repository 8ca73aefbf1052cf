"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Location:
    """A path on HDFS, an object store or local disk, for marker files and reports, not datasets."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def fingerprint(self) -> list[int] | None:
        """Return file count, size and mtime for change detection; None if the path is missing."""
        if not self.exists():
            return None
        summary = self._system.getContentSummary(self._path)
        modified_at = self._system.getFileStatus(self._path).getModificationTime()
        return [summary.getFileCount(), summary.getLength(), modified_at]

    def files(self) -> list[str]:
        """Return the sorted full paths of this file, or of all files under this directory."""
        paths = []
        iterator = self.exists() and self._system.listFiles(self._path, True)
        while iterator and iterator.hasNext():
            paths.append(iterator.next().getPath().toString())
        return sorted(paths)

    def names(self, pattern: str = "*", holding: str | None = None) -> list[str]:
        """List sorted names matching a glob; with ``holding``, only directories with that file."""
        if holding is None:
            paths = [status.getPath() for status in self._glob(pattern)]
        else:
            paths = [
                status.getPath().getParent()
                for status in self._glob(f"{pattern}/{holding}")
            ]
        return sorted(path.getName() for path in paths)

    def _glob(self, pattern: str) -> list:
        return list(self._system.globStatus((self / pattern)._path) or [])

    def read_text(self) -> str:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def read_start(self, num_bytes: int) -> bytes:
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(num_bytes))

    def rename(self, name: str) -> None:
        """Rename this file within its directory. The target must not exist."""
        target = Location(self.spark, f"{self.path.rpartition('/')[0]}/{name}")
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(target.path)

    def write_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write. It must not exist."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        temp_file.rename(self._path.getName())

    def make_folder_until_exit(self) -> None:
        """Create this directory and delete it when the application exits. It must not exist."""
        self._make_new_folder()
        self._system.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create this directory and delete it when the context exits. It must not exist."""
        self._make_new_folder()
        try:
            yield self.path
        finally:
            self._system.delete(self._path, True)

    def _make_new_folder(self) -> None:
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
